"""Reference SQL for the referral and CRM reports, for cross-checking in DuckDB."""

from shoplens.plans.reward_sql import _REFERRAL_CTE
from shoplens.plans.sales_sql import _SALES_CTE
from shoplens.plans.wallet_sql import _MATCH_CTE

# Every completed order credits its first eligible code, rewarded before or not.
_CREDITED_CTE = _REFERRAL_CTE.replace("WHERE NOT o.processed\n      AND", "WHERE") + """
, credited AS (SELECT * FROM eligible WHERE rn = 1)
"""

REFERRAL_FUNNEL_SQL = _CREDITED_CTE + r"""
, entries AS (
    SELECT user_id, unnest(regexp_extract_all(v, 's:[0-9]+:"([^"]*)";', 1)) AS code FROM (
        SELECT user_id, arg_min(meta_value, umeta_id) AS v FROM site_usermeta WHERE meta_key = 'earned_referral_coupons' GROUP BY user_id
    ) WHERE regexp_matches(v, '^a:[0-9]+:\{')
),
names AS (
    SELECT TRY_CAST(meta_value AS BIGINT) AS user_id FROM pm JOIN shop_posts p ON p.ID = pm.post_id
    WHERE meta_key = '_referrer_user_id' AND post_type = 'shop_coupon' AND post_status <> 'trash' AND regexp_full_match(meta_value, '-?[0-9]+')
    UNION SELECT user_id FROM entries
),
uses AS (
    SELECT referrer_id, count(DISTINCT i.order_id) AS n FROM order_line_items i JOIN orders o ON o.order_id = i.order_id
    JOIN referral r ON r.code_key = lower(i.order_item_name) WHERE order_item_type = 'coupon' GROUP BY referrer_id
),
got AS (SELECT referrer_id, count(*) AS n FROM credited GROUP BY referrer_id),
rewards AS (
    SELECT user_id, count(*) AS n, count(*) FILTER (TRY_CAST(u.meta_value AS INTEGER) > 0) AS used
    FROM entries e LEFT JOIN live l ON l.code_key = lower(e.code)
    LEFT JOIN pm u ON u.post_id = l.coupon_id AND u.meta_key = 'usage_count' GROUP BY user_id
)
SELECT u.ID AS user_id, coalesce(uses.n, 0) AS code_uses, coalesce(got.n, 0) AS attributed_orders,
       coalesce(rewards.n, 0) AS rewards_issued, coalesce(rewards.used, 0) AS rewards_used
FROM site_users u JOIN names ON names.user_id = u.ID LEFT JOIN uses ON uses.referrer_id = u.ID
LEFT JOIN got ON got.referrer_id = u.ID LEFT JOIN rewards ON rewards.user_id = u.ID
"""

REFERRAL_ABUSE_AUDIT_SQL = _CREDITED_CTE + """
, e AS (
    SELECT o.order_id, o.buyer_id, p.post_date, lower(pm.meta_value) AS email
    FROM orders o JOIN shop_posts p ON p.ID = o.order_id JOIN pm ON pm.post_id = o.order_id AND meta_key = '_billing_email'
    WHERE meta_value <> ''
),
c AS (
    SELECT c.order_id, c.referrer_id, lower(c.code) AS code, lower(c.referrer_email) AS referrer_email, e.email,
           row_number() OVER (PARTITION BY e.email, lower(c.code) ORDER BY post_date, c.order_id) AS k
    FROM credited c JOIN e ON e.order_id = c.order_id
),
r AS (
    SELECT order_id, referrer_id,
           CASE WHEN email = referrer_email THEN 'own_email'
                WHEN (referrer_id, email) IN (SELECT (buyer_id, email) FROM e) THEN 'shared_email'
                WHEN k > 1 THEN 'used_before' END AS reason
    FROM c
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

CRM_COUPON_GAPS_SQL = _MATCH_CTE + """
, codes AS (
    SELECT profile_id, unnest(from_json(body, '{"data": [{"attributes": {"unique_code": "VARCHAR"}}]}').data).attributes.unique_code AS code
    FROM crm_coupon_pages WHERE http_status = 200 AND json_valid(body)
),
given AS (
    SELECT DISTINCT m.user_id, lower(c.code) AS code FROM matches m JOIN codes c ON c.profile_id = m.profile_id WHERE c.code <> ''
),
shop AS (SELECT lower(code) AS k, min(coupon_id) AS coupon_id FROM coupons WHERE status <> 'trash' GROUP BY lower(code)),
r AS (
    SELECT user_id, g.code,
           CASE WHEN c.coupon_id IS NULL THEN 'missing' WHEN c.status <> 'publish' THEN 'unpublished'
                WHEN c.expires_at < TIMESTAMPTZ '2024-12-01 00:00:00+00' THEN 'expired'
                WHEN c.usage_limit > 0 AND c.usage_count >= c.usage_limit THEN 'used_up' END AS reason
    FROM given g LEFT JOIN shop ON shop.k = g.code LEFT JOIN coupons c ON c.coupon_id = shop.coupon_id
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

CRM_SEGMENT_UPDATES_SQL = _SALES_CTE + """
elements AS (
    SELECT page_id, unnest(from_json(body, '{"data": [{"id": "VARCHAR", "attributes": {"email": "VARCHAR"}}]}').data) AS p,
           generate_subscripts(from_json(body, '{"data": [{"id": "VARCHAR"}]}').data, 1) AS pos
    FROM crm_profile_pages WHERE json_valid(body)
),
firsts AS (
    SELECT lower(p.attributes.email) AS email, arg_min(p.id, page_id * 1000000 + pos) AS profile_id
    FROM elements WHERE p.id IS NOT NULL AND p.attributes.email IS NOT NULL GROUP BY ALL
),
c AS (SELECT email, count(*) AS n, sum(net) AS net, max(order_ts) AS last_ts FROM q WHERE email IS NOT NULL GROUP BY email)
SELECT c.email, profile_id,
       CASE WHEN n = 1 THEN 'new_customers' WHEN n = 2 THEN 'returning_2' WHEN n > 10 THEN 'loyal_customers' ELSE 'repeat_' || n END AS segment,
       n AS lifetime_orders, CAST(net AS DECIMAL(18, 2)) AS net_revenue, last_ts AS last_order_ts
FROM c JOIN firsts ON firsts.email = c.email
"""
