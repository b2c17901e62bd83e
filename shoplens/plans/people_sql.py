"""Reference SQL for customer identities and the referral network, for cross-checking in DuckDB."""

_ORDERS_CTE = r"""
WITH RECURSIVE pm AS (
    SELECT post_id, meta_key, arg_min(coalesce(meta_value, ''), meta_id) AS v FROM shop_postmeta GROUP BY ALL
),
money AS (
    SELECT post_id, sum(CASE WHEN meta_key = '_order_total' THEN 1 ELSE -1 END
        * coalesce(TRY_CAST(CASE WHEN regexp_full_match(v, '[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN v END AS DECIMAL(18, 2)), 0)) AS net
    FROM pm WHERE meta_key IN ('_order_total', '_order_tax', '_order_shipping_tax', '_cart_tax') GROUP BY post_id
),
o AS (
    SELECT p.ID AS order_id, post_date AS ts, lower(e.v) AS email, coalesce(net, 0) AS net,
           CASE WHEN regexp_full_match(u.v, '-?[0-9]+') THEN TRY_CAST(u.v AS BIGINT) END AS buyer
    FROM shop_posts p JOIN pm e ON e.post_id = p.ID AND e.meta_key = '_billing_email' AND e.v <> ''
    LEFT JOIN pm u ON u.post_id = p.ID AND u.meta_key = '_customer_user' LEFT JOIN money m ON m.post_id = p.ID
    WHERE post_type = 'shop_order' AND post_status IN ('wc-completed', 'wc-processing')
)
"""

CUSTOMER_IDENTITIES_SQL = _ORDERS_CTE + """
, links AS (SELECT email, buyer AS account FROM o WHERE buyer > 0 UNION SELECT lower(user_email), ID FROM site_users),
kept AS (
    SELECT email, account FROM (
        SELECT *, count(*) OVER (PARTITION BY email) AS a, count(*) OVER (PARTITION BY account) AS b FROM links
    ) WHERE a <= 5 AND b <= 5 AND contains(email, '@')
),
near AS (SELECT DISTINCT x.email, y.email AS other FROM kept x JOIN kept y USING (account)),
reach(email, other) AS (
    SELECT DISTINCT email, email FROM o UNION SELECT r.email, n.other FROM reach r JOIN near n ON n.email = r.other
),
e AS (SELECT email, count(*) AS orders, min(ts) AS ts FROM o GROUP BY email)
SELECT r.email, min(x.email) AS person, any_value(own.orders) AS orders, min(x.ts) AS first_order_ts
FROM reach r JOIN e x ON x.email = r.other JOIN e own ON own.email = r.email GROUP BY r.email
"""

REFERRAL_NETWORK_SQL = _ORDERS_CTE + """
, c AS (SELECT email, sum(net) AS net, arg_min(order_id, (ts, order_id)) AS order_id, arg_min({'b': buyer}, (ts, order_id)).b AS buyer FROM o GROUP BY email),
codes AS (
    SELECT lower(post_title) AS code, min(ID) AS coupon_id FROM shop_posts
    WHERE post_type = 'shop_coupon' AND post_status <> 'trash' GROUP BY 1
),
won AS (
    SELECT c.email, c.net, arg_min(u.ID, order_item_id) AS winner, arg_min(lower(u.user_email), order_item_id) AS winner_email
    FROM c JOIN order_line_items i ON i.order_id = c.order_id AND order_item_type = 'coupon'
    JOIN codes ON code = lower(order_item_name) JOIN pm r ON r.post_id = coupon_id AND r.meta_key = '_referrer_user_id'
    JOIN site_users u ON CAST(u.ID AS VARCHAR) = r.v
    WHERE u.ID IS DISTINCT FROM c.buyer AND lower(u.user_email) <> c.email GROUP BY c.email, c.net
),
reach(user_id, self, email) AS (
    SELECT winner, winner_email, email FROM won
    UNION SELECT r.user_id, r.self, w.email FROM reach r JOIN won w ON w.winner_email = r.email
)
SELECT user_id, count(*) FILTER (w.winner = user_id) AS direct_customers, count(*) FILTER (w.winner <> user_id) AS indirect_customers,
       coalesce(sum(w.net) FILTER (w.winner = user_id), 0)::DECIMAL(18, 2) AS direct_revenue,
       coalesce(sum(w.net) FILTER (w.winner <> user_id), 0)::DECIMAL(18, 2) AS indirect_revenue
FROM reach r JOIN won w ON w.email = r.email WHERE r.email <> self GROUP BY user_id
"""
