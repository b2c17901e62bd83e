"""Reference SQL for the basket, retention, coupon and statement queries, for cross-checking in DuckDB."""

# Typed orders of every status with their net revenue, and item attributes; the lowest meta id holds.
_SALES_CTE = r"""
WITH pm AS (
    SELECT post_id, meta_key, arg_min(meta_value, meta_id) AS v FROM shop_postmeta
    WHERE meta_value IS NOT NULL OR meta_key IS NOT NULL GROUP BY ALL
),
im AS (SELECT order_item_id, meta_key, arg_min(meta_value, meta_id) AS v FROM order_line_meta GROUP BY ALL),
money AS (
    SELECT post_id, meta_key,
           CASE WHEN regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')
                THEN CAST(round(CAST(v AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) ELSE 0 END AS m
    FROM pm WHERE meta_key IN ('_order_total', '_order_tax', '_order_shipping_tax', '_cart_tax')
),
sums AS (
    SELECT post_id, sum(m) FILTER (meta_key = '_order_total') AS total, sum(m) FILTER (meta_key <> '_order_total') AS tax
    FROM money GROUP BY post_id
),
o AS (
    SELECT p.ID AS order_id, p.post_date AS order_ts, p.post_type, p.post_status AS status,
           nullif(lower(e.v), '') AS email, coalesce(s.total, 0) AS total, coalesce(s.tax, 0) AS tax,
           coalesce(s.total, 0) - coalesce(s.tax, 0) AS net
    FROM shop_posts p
    LEFT JOIN pm e ON e.post_id = p.ID AND e.meta_key = '_billing_email'
    LEFT JOIN sums s ON s.post_id = p.ID
    WHERE p.post_type IN ('shop_order', 'shop_order_refund')
),
q AS (SELECT * FROM o WHERE post_type = 'shop_order' AND status IN ('wc-completed', 'wc-processing')),
items AS (
    SELECT i.*, CASE WHEN regexp_full_match(p.v, '-?[0-9]+') THEN TRY_CAST(p.v AS BIGINT) END AS product_id,
           CASE WHEN regexp_full_match(a.v, '-?[0-9]+(\.[0-9]+)?')
                THEN CAST(round(CAST(a.v AS DECIMAL(38, 10)), 2) AS DECIMAL(18, 2)) ELSE 0 END AS amount
    FROM order_line_items i
    LEFT JOIN im p ON p.order_item_id = i.order_item_id AND p.meta_key = '_product_id'
    LEFT JOIN im a ON a.order_item_id = i.order_item_id AND a.meta_key = CASE i.order_item_type
        WHEN 'line_item' THEN '_line_total' WHEN 'shipping' THEN 'cost' WHEN 'coupon' THEN 'discount_amount' END
),
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = _SALES_CTE + """
b AS (
    SELECT DISTINCT q.order_id, product_id FROM items JOIN q ON q.order_id = items.order_id
    WHERE order_item_type = 'line_item' AND product_id IS NOT NULL
),
c AS (SELECT product_id, count(*) AS n FROM b GROUP BY ALL),
t AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS together
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL
)
SELECT product_a, product_b, together AS orders_together, a.n AS orders_a, b2.n AS orders_b,
       together * (SELECT count(DISTINCT order_id) FROM b) / CAST(a.n * b2.n AS DOUBLE) AS lift
FROM t JOIN c a ON a.product_id = product_a JOIN c b2 ON b2.product_id = product_b
"""

CUSTOMER_RETENTION_SQL = _SALES_CTE + """
f AS (SELECT email, min(order_ts) AS first_ts FROM q WHERE email IS NOT NULL GROUP BY email),
s AS (SELECT date_trunc('month', first_ts) AS m, count(*) AS n FROM f GROUP BY m),
g AS (
    SELECT date_trunc('month', first_ts) AS m, date_diff('month', first_ts, order_ts) AS k,
           count(DISTINCT q.email) AS active, count(*) AS orders, sum(net) AS net
    FROM q JOIN f ON f.email = q.email GROUP BY ALL
)
SELECT CAST(g.m AS DATE) AS cohort_month, CAST(k AS INTEGER) AS months_since, s.n AS cohort_size, active AS active_customers,
       orders, CAST(net AS DECIMAL(18, 2)) AS net_revenue, ((2000 * active + s.n) // (2 * s.n)) / 10.0 AS retention
FROM g JOIN s ON s.m = g.m
"""

ACQUISITION_PRODUCTS_SQL = _SALES_CTE + """
r AS (SELECT *, row_number() OVER (PARTITION BY email ORDER BY order_ts, order_id) AS k FROM q WHERE email IS NOT NULL),
later AS (SELECT email, count(*) AS n, sum(net) AS net FROM r WHERE k > 1 GROUP BY email),
h AS (
    SELECT r.email, product_id, max(order_item_name) AS item_name FROM r JOIN items ON items.order_id = r.order_id
    WHERE k = 1 AND order_item_type = 'line_item' AND product_id IS NOT NULL GROUP BY ALL
),
w AS (
    SELECT product_id, max(item_name) AS item_name, count(*) AS won, count(later.n) AS back, coalesce(sum(later.net), 0) AS net
    FROM h LEFT JOIN later ON later.email = h.email GROUP BY product_id
)
SELECT product_id, coalesce(p.post_title, item_name) AS name, won AS new_customers, back AS returned_customers,
       ((2000 * back + won) // (2 * won)) / 10.0 AS return_rate, CAST(net AS DECIMAL(18, 2)) AS later_revenue
FROM w LEFT JOIN shop_posts p ON p.ID = product_id AND p.post_type = 'product'
"""

MONTHLY_SALES_STATEMENT_SQL = _SALES_CTE + """
s AS (
    SELECT date_trunc('month', order_ts) AS m, * FROM o WHERE post_type = 'shop_order'
      AND status IN ('wc-completed', 'wc-processing', 'wc-refunded')
),
r AS (
    SELECT date_trunc('month', order_ts) AS m, -sum(total) AS refunds FROM o
    WHERE post_type = 'shop_order_refund' AND status <> 'trash' GROUP BY ALL
),
i AS (
    SELECT m, sum(amount) FILTER (order_item_type = 'line_item') AS goods, sum(amount) FILTER (order_item_type = 'shipping') AS shipping,
           sum(amount) FILTER (order_item_type = 'coupon') AS discounts
    FROM s JOIN items ON items.order_id = s.order_id GROUP BY m
),
t AS (SELECT m, count(*) AS orders, sum(tax) AS tax, sum(total) AS gross FROM s GROUP BY m),
months AS (SELECT m FROM t UNION SELECT m FROM r)
SELECT CAST(months.m AS DATE) AS month, coalesce(orders, 0) AS orders, coalesce(goods, 0) AS goods,
       coalesce(shipping, 0) AS shipping, coalesce(discounts, 0) AS discounts, coalesce(tax, 0) AS tax,
       coalesce(gross, 0) AS gross, coalesce(refunds, 0) AS refunds, coalesce(gross, 0) - coalesce(refunds, 0) AS after_refunds
FROM months LEFT JOIN t ON t.m = months.m LEFT JOIN r ON r.m = months.m LEFT JOIN i ON i.m = months.m
"""

COUPON_USAGE_BY_SOURCE_SQL = _SALES_CTE + """
ref AS (
    SELECT DISTINCT lower(post_title) AS code FROM shop_posts JOIN pm ON pm.post_id = ID AND meta_key = '_referrer_user_id'
    WHERE post_type = 'shop_coupon' AND v NOT IN ('', '0')
)
SELECT lower(order_item_name) AS code,
       CASE WHEN lower(order_item_name) IN (SELECT code FROM ref WHERE code IS NOT NULL) THEN 'referral'
            WHEN lower(order_item_name) LIKE 'gift-%' THEN 'reward' ELSE 'promo' END AS source,
       count(DISTINCT q.order_id) AS orders, CAST(sum(amount) AS DECIMAL(18, 2)) AS discount
FROM items JOIN q ON q.order_id = items.order_id WHERE order_item_type = 'coupon' GROUP BY ALL
"""
