"""Reference SQL for the customer report queries, for cross-checking in DuckDB.

Each constant is one SELECT over the raw tables registered as views under
their own names, written from the report rules rather than from the Spark
plans. Ratios are rounded with integer arithmetic so ties round half-up
exactly, as the Spark code does in decimal.
"""

# Typed, qualifying orders and the default periods (Q4 2024 and its one day
# longer previous period), shared by every query below.
ORDERS_CTE = r"""
WITH om AS (
    SELECT post_id, meta_key, meta_value FROM (
        SELECT post_id, meta_key, meta_value,
               row_number() OVER (PARTITION BY post_id, meta_key ORDER BY meta_id) AS rn
        FROM shop_postmeta
        WHERE meta_key IN ('_billing_email', '_payment_method', '_order_total', '_order_tax',
                           '_order_shipping_tax', '_cart_tax', '_customer_user',
                           '_referral_reward_processed')
    ) WHERE rn = 1
),
oa AS (
    SELECT post_id,
           max(CASE WHEN meta_key = '_billing_email' THEN meta_value END) AS billing_email,
           max(CASE WHEN meta_key = '_payment_method' THEN meta_value END) AS payment_method,
           max(CASE WHEN meta_key = '_order_total' THEN meta_value END) AS t_total,
           max(CASE WHEN meta_key = '_order_tax' THEN meta_value END) AS t_tax,
           max(CASE WHEN meta_key = '_order_shipping_tax' THEN meta_value END) AS t_ship,
           max(CASE WHEN meta_key = '_cart_tax' THEN meta_value END) AS t_cart
    FROM om GROUP BY post_id
),
orders AS (
    SELECT p.ID AS order_id, p.post_date AS order_ts, p.post_status AS status,
           oa.billing_email, oa.payment_method,
           CAST(CASE WHEN regexp_full_match(coalesce(t_total, ''), '-?[0-9]+(\.[0-9]+)?')
                THEN round(CAST(t_total AS DECIMAL(38, 10)), 2) ELSE 0 END AS DECIMAL(18, 2)) AS total,
           CAST(CASE WHEN regexp_full_match(coalesce(t_tax, ''), '-?[0-9]+(\.[0-9]+)?')
                THEN round(CAST(t_tax AS DECIMAL(38, 10)), 2) ELSE 0 END AS DECIMAL(18, 2)) AS order_tax,
           CAST(CASE WHEN regexp_full_match(coalesce(t_ship, ''), '-?[0-9]+(\.[0-9]+)?')
                THEN round(CAST(t_ship AS DECIMAL(38, 10)), 2) ELSE 0 END AS DECIMAL(18, 2)) AS shipping_tax,
           CAST(CASE WHEN regexp_full_match(coalesce(t_cart, ''), '-?[0-9]+(\.[0-9]+)?')
                THEN round(CAST(t_cart AS DECIMAL(38, 10)), 2) ELSE 0 END AS DECIMAL(18, 2)) AS cart_tax
    FROM shop_posts p LEFT JOIN oa ON oa.post_id = p.ID
    WHERE p.post_type = 'shop_order'
),
q AS (
    SELECT *,
           CASE WHEN lower(billing_email) <> '' THEN lower(billing_email) END AS email,
           order_tax + shipping_tax + cart_tax AS tax,
           total - (order_tax + shipping_tax + cart_tax) AS net
    FROM orders WHERE status IN ('wc-completed', 'wc-processing')
),
periods AS (
    SELECT * FROM (VALUES ('q4', 'current', DATE '2024-10-01', DATE '2025-01-01'),
                          ('q4', 'comparison', DATE '2024-06-30', DATE '2024-10-01'))
        AS t(period_id, role, pstart, pend)
),
hist AS (
    SELECT email, min(order_ts) AS first_ts, max(order_ts) AS last_ts, count(*) AS lifetime_orders
    FROM q WHERE email IS NOT NULL GROUP BY email
),
tagged AS (
    SELECT p.period_id, p.role, p.pstart, p.pend, q.*
    FROM q JOIN periods p ON q.order_ts >= p.pstart AND q.order_ts < p.pend
),
cust AS (
    SELECT t.period_id, t.role, t.email, count(*) AS n, sum(t.net) AS net,
           min(h.first_ts) >= min(t.pstart) AS is_new, min(h.lifetime_orders) AS lifetime_orders
    FROM tagged t JOIN hist h ON h.email = t.email
    GROUP BY t.period_id, t.role, t.email
),
per AS (
    SELECT p.period_id, p.role,
           (SELECT count(*) FROM tagged t WHERE t.period_id = p.period_id AND t.role = p.role) AS all_orders,
           coalesce(sum(c.n), 0) AS ident_orders,
           count(c.email) AS uniq,
           count(*) FILTER (WHERE c.is_new) AS new_c,
           coalesce(sum(c.net), 0) AS net,
           coalesce(sum(c.net) FILTER (WHERE c.is_new), 0) AS new_net,
           coalesce(sum(c.net) FILTER (WHERE NOT c.is_new), 0) AS ret_net
    FROM periods p LEFT JOIN cust c ON c.period_id = p.period_id AND c.role = p.role
    GROUP BY p.period_id, p.role
)
"""

QUALIFYING_ORDERS_SQL = ORDERS_CTE + "SELECT order_id, order_ts, status, email FROM q"

IDENTIFIED_ORDERS_SQL = ORDERS_CTE + "SELECT order_id, order_ts, email FROM q WHERE email IS NOT NULL"

NET_REVENUE_ORDERS_SQL = ORDERS_CTE + """
SELECT order_id, email, total, CAST(tax AS DECIMAL(18, 2)) AS tax, CAST(net AS DECIMAL(18, 2)) AS net
FROM q WHERE email IS NOT NULL
"""

ORDER_COUNT_SQL = ORDERS_CTE + """
SELECT period_id, role, CAST(all_orders AS BIGINT) AS total_orders FROM per
"""

FIRST_ORDERS_SQL = ORDERS_CTE + "SELECT email, first_ts, last_ts, lifetime_orders FROM hist"

NEW_RETURNING_ORDERS_SQL = ORDERS_CTE + """
SELECT t.period_id, t.role, t.order_id, t.email, h.first_ts >= t.pstart AS is_new
FROM tagged t JOIN hist h ON h.email = t.email
"""

KEY_METRICS_SQL = ORDERS_CTE + """
SELECT period_id, role,
       CAST(CASE WHEN ident_orders > 0 THEN all_orders ELSE 0 END AS BIGINT) AS total_orders,
       CAST(uniq AS BIGINT) AS unique_customers,
       CAST(new_c AS BIGINT) AS new_customers,
       CAST(uniq - new_c AS BIGINT) AS returning_customers
FROM per
"""

REVENUE_TOTALS_SQL = ORDERS_CTE + """
SELECT p.period_id, p.role,
       CAST(coalesce(sum(t.total), 0) AS DECIMAL(18, 2)) AS gross,
       CAST(coalesce(sum(t.tax), 0) AS DECIMAL(18, 2)) AS tax,
       CAST(coalesce(sum(t.net), 0) AS DECIMAL(18, 2)) AS net
FROM periods p LEFT JOIN tagged t
  ON t.period_id = p.period_id AND t.role = p.role AND t.email IS NOT NULL
GROUP BY p.period_id, p.role
"""

# Half-up rounding of 100 * a / b to one place, for a >= 0 and b > 0, in integers.
REVENUE_SPLIT_SQL = ORDERS_CTE + """
SELECT period_id, role,
       CAST(new_net AS DECIMAL(18, 2)) AS new_net,
       CAST(ret_net AS DECIMAL(18, 2)) AS returning_net,
       CASE WHEN net > 0 THEN ((2000 * CAST(new_net * 100 AS HUGEINT) + CAST(net * 100 AS HUGEINT))
                               // (2 * CAST(net * 100 AS HUGEINT))) / 10.0 ELSE 0 END AS new_share,
       CASE WHEN net > 0 THEN ((2000 * CAST(ret_net * 100 AS HUGEINT) + CAST(net * 100 AS HUGEINT))
                               // (2 * CAST(net * 100 AS HUGEINT))) / 10.0 ELSE 0 END AS returning_share
FROM per
"""

AVERAGE_ORDER_VALUE_SQL = ORDERS_CTE + """
SELECT period_id, role,
       CAST(CASE WHEN all_orders > 0 AND ident_orders > 0
                 THEN ((2 * CAST(net * 100 AS HUGEINT) + all_orders) // (2 * all_orders)) / 100.0
                 ELSE 0 END AS DECIMAL(18, 2)) AS aov
FROM per
"""

CUSTOMER_INSIGHTS_SQL = ORDERS_CTE + """
, shares AS (
    SELECT *, CASE WHEN uniq > 0 THEN ((2000 * new_c + uniq) // (2 * uniq)) / 10.0 ELSE 0 END AS new_share
    FROM per
)
SELECT period_id, role, 'new' AS segment, CAST(new_c AS BIGINT) AS customers,
       CAST(CASE WHEN new_c > 0 THEN ((2 * CAST(new_net * 100 AS HUGEINT) + new_c) // (2 * new_c)) / 100.0
                 ELSE 0 END AS DECIMAL(18, 2)) AS revenue_per_customer,
       new_share AS share
FROM shares
UNION ALL
SELECT period_id, role, 'returning', CAST(uniq - new_c AS BIGINT),
       CAST(CASE WHEN uniq - new_c > 0
                 THEN ((2 * CAST(ret_net * 100 AS HUGEINT) + (uniq - new_c)) // (2 * (uniq - new_c))) / 100.0
                 ELSE 0 END AS DECIMAL(18, 2)),
       100 - new_share
FROM shares
"""

CUSTOMER_REVENUE_SQL = ORDERS_CTE + """
SELECT period_id, role, email, is_new, CAST(n AS BIGINT) AS orders_in_period,
       CAST(net AS DECIMAL(18, 2)) AS net_revenue
FROM cust
"""

ORDER_FREQUENCY_SQL = ORDERS_CTE + """
SELECT period_id, role, email, CAST(n AS BIGINT) AS period_orders, CAST(lifetime_orders AS BIGINT) AS lifetime_orders
FROM cust
"""

_HISTOGRAM = """
, buckets AS (
    SELECT * FROM (VALUES (1, 'new_customers'), (2, 'returning_2'), (3, 'repeat_3'), (4, 'repeat_4'),
                          (5, 'repeat_5'), (6, 'repeat_6'), (7, 'repeat_7'), (8, 'repeat_8'),
                          (9, 'repeat_9'), (10, 'repeat_10'), (11, 'loyal_customers')) AS b(k, bucket)
),
counted AS (
    SELECT period_id, role, least({count_col}, 11) AS k, count(*) AS c FROM cust GROUP BY ALL
),
active AS (
    SELECT period_id, role, sum(c) AS a FROM counted GROUP BY ALL
)
SELECT a.period_id, a.role, b.bucket, CAST(coalesce(c.c, 0) AS BIGINT) AS customers,
       ((2000 * coalesce(c.c, 0) + a.a) // (2 * a.a)) / 10.0 AS share
FROM active a CROSS JOIN buckets b
LEFT JOIN counted c ON c.period_id = a.period_id AND c.role = a.role AND c.k = b.k
"""

LIFETIME_SEGMENTS_SQL = ORDERS_CTE + _HISTOGRAM.format(count_col="lifetime_orders")

PERIOD_SEGMENTS_SQL = ORDERS_CTE + _HISTOGRAM.format(count_col="n")

SEGMENT_MEMBERS_SQL = ORDERS_CTE + """
SELECT email, lifetime_orders, last_ts AS last_order_ts,
       CAST(row_number() OVER (ORDER BY last_ts, email) AS INTEGER) AS rank
FROM hist WHERE lifetime_orders >= 11
"""

COHORT_ORDERS_ALL_SQL = ORDERS_CTE + """
SELECT t.period_id, t.role, t.order_id, t.email, c.n AS orders_in_period
FROM tagged t JOIN cust c ON c.period_id = t.period_id AND c.role = t.role AND c.email = t.email
"""

TAG_COMPARISON_SQL = ORDERS_CTE + """
SELECT order_id, role, pstart AS range_start, CAST(pend - INTERVAL 1 DAY AS DATE) AS range_end
FROM tagged
"""

MONTHLY_KEY_METRICS_HISTORY_SQL = ORDERS_CTE + """
, m AS (
    SELECT date_trunc('month', order_ts)::DATE AS month, email, net FROM q
),
mc AS (
    SELECT m.month, m.email, count(*) AS n, sum(m.net) AS net, min(h.first_ts) >= min(m.month) AS is_new
    FROM m LEFT JOIN hist h ON h.email = m.email GROUP BY m.month, m.email
),
agg AS (
    SELECT month, sum(n) AS all_orders, sum(n) FILTER (WHERE email IS NOT NULL) AS ident,
           count(email) AS uniq, count(*) FILTER (WHERE email IS NOT NULL AND is_new) AS new_c,
           sum(net) FILTER (WHERE email IS NOT NULL) AS net
    FROM mc GROUP BY month
),
spine AS (
    SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM agg
)
SELECT s.month,
       CAST(CASE WHEN coalesce(ident, 0) > 0 THEN all_orders ELSE 0 END AS BIGINT) AS total_orders,
       CAST(CASE WHEN coalesce(ident, 0) > 0 THEN uniq ELSE 0 END AS BIGINT) AS unique_customers,
       CAST(CASE WHEN coalesce(ident, 0) > 0 THEN new_c ELSE 0 END AS BIGINT) AS new_customers,
       CAST(CASE WHEN coalesce(ident, 0) > 0 THEN uniq - new_c ELSE 0 END AS BIGINT) AS returning_customers,
       CAST(CASE WHEN coalesce(ident, 0) > 0 THEN net ELSE 0 END AS DECIMAL(18, 2)) AS net_revenue
FROM spine s LEFT JOIN agg a ON a.month = s.month
"""

# The ten presets as of 2025-01-10 (a Friday), as half-open day ranges.
_PRESETS_AS_OF_2025_01_10 = """
, presets AS (
    SELECT * FROM (VALUES
        ('today', DATE '2025-01-10', DATE '2025-01-11'),
        ('yesterday', DATE '2025-01-09', DATE '2025-01-10'),
        ('week_to_date', DATE '2025-01-06', DATE '2025-01-11'),
        ('last_week', DATE '2024-12-30', DATE '2025-01-06'),
        ('month_to_date', DATE '2025-01-01', DATE '2025-01-11'),
        ('last_month', DATE '2024-12-01', DATE '2025-01-01'),
        ('quarter_to_date', DATE '2025-01-01', DATE '2025-01-11'),
        ('last_quarter', DATE '2024-10-01', DATE '2025-01-01'),
        ('year_to_date', DATE '2025-01-01', DATE '2025-01-11'),
        ('last_year', DATE '2024-01-01', DATE '2025-01-01')
    ) AS t(preset, pstart, pend)
)
"""

TAG_PERIODS_SQL = ORDERS_CTE + _PRESETS_AS_OF_2025_01_10 + """
SELECT q.order_id, p.preset AS period_id, p.pstart AS period_start, p.pend AS period_end_excl
FROM q JOIN presets p ON q.order_ts >= p.pstart AND q.order_ts < p.pend
"""

PRESET_DASHBOARD_SQL = ORDERS_CTE + _PRESETS_AS_OF_2025_01_10 + """
, pt AS (
    SELECT p.preset, p.pstart, q.email, q.net
    FROM presets p JOIN q ON q.order_ts >= p.pstart AND q.order_ts < p.pend
),
pc AS (
    SELECT pt.preset, count(*) AS all_orders, count(pt.email) AS ident,
           count(DISTINCT pt.email) AS uniq,
           count(DISTINCT CASE WHEN h.first_ts >= pt.pstart THEN pt.email END) AS new_c,
           sum(pt.net) FILTER (WHERE pt.email IS NOT NULL) AS net
    FROM pt LEFT JOIN hist h ON h.email = pt.email GROUP BY pt.preset
)
SELECT p.preset, p.pstart AS start, p.pend AS end_excl,
       CAST(CASE WHEN coalesce(ident, 0) > 0 THEN all_orders ELSE 0 END AS BIGINT) AS total_orders,
       CAST(CASE WHEN coalesce(ident, 0) > 0 THEN uniq ELSE 0 END AS BIGINT) AS unique_customers,
       CAST(CASE WHEN coalesce(ident, 0) > 0 THEN new_c ELSE 0 END AS BIGINT) AS new_customers,
       CAST(CASE WHEN coalesce(ident, 0) > 0 THEN net ELSE 0 END AS DECIMAL(18, 2)) AS net_revenue
FROM presets p LEFT JOIN pc ON pc.preset = p.preset
"""

COMPARE_REVENUE_SQL = ORDERS_CTE + """
, tax_per AS (
    SELECT p.role, coalesce(sum(t.tax), 0) AS tax
    FROM periods p LEFT JOIN tagged t ON t.role = p.role AND t.email IS NOT NULL GROUP BY p.role
),
m AS (
    SELECT 'net_revenue' AS metric, role, net AS v FROM per
    UNION ALL SELECT 'tax', role, tax FROM tax_per
    UNION ALL SELECT 'new_revenue', role, new_net FROM per
    UNION ALL SELECT 'returning_revenue', role, ret_net FROM per
),
w AS (
    SELECT metric, max(v) FILTER (WHERE role = 'current') AS cur, max(v) FILTER (WHERE role = 'comparison') AS prev
    FROM m GROUP BY metric
)
SELECT metric, CAST(cur AS DECIMAL(18, 2)) AS current, CAST(prev AS DECIMAL(18, 2)) AS comparison,
       CASE WHEN metric = 'tax' THEN NULL
            WHEN prev = 0 THEN (CASE WHEN cur > 0 THEN 100.0 ELSE 0.0 END)
            ELSE round(CAST((cur - prev) * 100 AS DECIMAL(38, 10)) / prev, 1) END AS change
FROM w
"""

NEW_VS_RETURNING_SQL = ORDERS_CTE + """
SELECT p.period_id, p.role,
       CAST(CASE WHEN ident_orders > 0 THEN all_orders ELSE 0 END AS BIGINT) AS total_orders,
       CAST(uniq AS BIGINT) AS unique_customers, CAST(new_c AS BIGINT) AS new_customers,
       CAST(uniq - new_c AS BIGINT) AS returning_customers,
       pr.pstart AS start, pr.pend AS end_excl,
       CAST(net AS DECIMAL(18, 2)) AS net,
       CAST(new_net AS DECIMAL(18, 2)) AS new_net,
       CAST(ret_net AS DECIMAL(18, 2)) AS returning_net,
       CASE WHEN net > 0 THEN ((2000 * CAST(new_net * 100 AS HUGEINT) + CAST(net * 100 AS HUGEINT))
                               // (2 * CAST(net * 100 AS HUGEINT))) / 10.0 ELSE 0 END AS new_share,
       CASE WHEN net > 0 THEN ((2000 * CAST(ret_net * 100 AS HUGEINT) + CAST(net * 100 AS HUGEINT))
                               // (2 * CAST(net * 100 AS HUGEINT))) / 10.0 ELSE 0 END AS returning_share
FROM per p JOIN periods pr ON pr.period_id = p.period_id AND pr.role = p.role
"""

DAILY_NEW_CUSTOMERS_SQL = ORDERS_CTE + """
SELECT CAST(first_ts AS DATE) AS day, count(*) AS new_customers FROM hist GROUP BY 1
"""

# Exact counts: the sketch estimates must equal them below a thousand customers.
APPROX_KEY_METRICS_SQL = ORDERS_CTE + """
SELECT p.period_id, p.role, CAST(p.all_orders AS BIGINT) AS total_orders,
       CAST(p.uniq AS DOUBLE) AS approx_unique,
       CAST((SELECT count(*) FROM hist h JOIN periods pr ON pr.period_id = p.period_id AND pr.role = p.role
              WHERE h.first_ts >= pr.pstart AND h.first_ts < pr.pend) AS DOUBLE) AS approx_new
FROM per p
"""

APPROX_MONTHLY_UNIQUE_CUSTOMERS_SQL = ORDERS_CTE + """
SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month, CAST(count(DISTINCT email) AS DOUBLE) AS approx_customers
FROM q WHERE email IS NOT NULL GROUP BY 1
"""
