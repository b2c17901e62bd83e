"""Reference SQL for the payment and product queries, for cross-checking in DuckDB."""

from shoplens.plans.customer_sql import COMPARE_REVENUE_SQL as CUSTOMER_SQL_COMPARE_REVENUE
from shoplens.plans.customer_sql import ORDERS_CTE

# Identified in-period orders per raw gateway id, then titled and folded.
_PAYMENTS_CTE = r"""
, pc AS (
    SELECT period_id, role, payment_method AS gateway_id, count(*) AS orders
    FROM tagged
    WHERE email IS NOT NULL AND payment_method IS NOT NULL AND payment_method <> ''
    GROUP BY ALL
),
titled AS (
    SELECT pc.*, coalesce(g.title, pc.gateway_id) AS title0
    FROM pc LEFT JOIN payment_gateways g ON g.gateway_id = pc.gateway_id
),
carded AS (
    SELECT *,
           (contains(lower(title0), 'credit') OR contains(lower(title0), 'debit')
            OR contains(lower(title0), 'payplug') OR contains(lower(title0), 'amex')
            OR contains(lower(title0), 'american express')
            OR contains(lower(gateway_id), 'credit') OR contains(lower(gateway_id), 'debit')
            OR contains(lower(gateway_id), 'payplug') OR contains(lower(gateway_id), 'amex')
            OR contains(lower(gateway_id), 'american_express')) AS is_card
    FROM titled
),
folded AS (
    SELECT period_id, role,
           CASE WHEN is_card THEN 'Credit / Debit Card (All Types)' ELSE title0 END AS title,
           min(CASE WHEN is_card THEN 'all_credit_cards_combined' ELSE gateway_id END) AS method_id,
           sum(orders) AS orders
    FROM carded GROUP BY ALL HAVING sum(orders) > 0
)
"""

PAYMENT_COUNTS_SQL = ORDERS_CTE + _PAYMENTS_CTE + """
SELECT period_id, role, gateway_id, CAST(orders AS BIGINT) AS orders FROM pc
"""

PAYMENT_MIX_SQL = ORDERS_CTE + _PAYMENTS_CTE + """
SELECT period_id, role, method_id, title, CAST(orders AS BIGINT) AS orders,
       CAST(row_number() OVER (PARTITION BY period_id, role ORDER BY orders DESC, method_id) AS INTEGER) AS rank
FROM folded
"""

PAYMENT_SHARE_SQL = ORDERS_CTE + _PAYMENTS_CTE + """
SELECT f.period_id, f.role, f.title, CAST(f.orders AS BIGINT) AS orders,
       CASE WHEN p.all_orders > 0 THEN ((2000 * f.orders + p.all_orders) // (2 * p.all_orders)) / 10.0
            ELSE 0 END AS share
FROM folded f JOIN per p ON p.period_id = f.period_id AND p.role = f.role
"""

# Typed order lines and the cohort of every identified in-period order.
_LINES_CTE = r"""
, lm AS (
    SELECT order_item_id, meta_key, meta_value FROM (
        SELECT order_item_id, meta_key, meta_value,
               row_number() OVER (PARTITION BY order_item_id, meta_key ORDER BY meta_id) AS rn
        FROM order_line_meta WHERE meta_key IN ('_product_id', '_qty', '_line_total')
    ) WHERE rn = 1
),
la AS (
    SELECT order_item_id,
           max(CASE WHEN meta_key = '_product_id' THEN meta_value END) AS pid,
           max(CASE WHEN meta_key = '_qty' THEN meta_value END) AS q,
           max(CASE WHEN meta_key = '_line_total' THEN meta_value END) AS lt
    FROM lm GROUP BY order_item_id
),
lines AS (
    SELECT i.order_item_id AS item_id, i.order_id, i.order_item_name AS item_name,
           CASE WHEN regexp_full_match(pid, '-?[0-9]+') THEN TRY_CAST(pid AS BIGINT) END AS product_id,
           CASE WHEN regexp_full_match(q, '-?[0-9]+(\.[0-9]+)?')
                THEN CAST(trunc(CAST(q AS DECIMAL(38, 10))) AS BIGINT) END AS qty,
           CASE WHEN regexp_full_match(lt, '-?[0-9]+(\.[0-9]+)?')
                THEN round(CAST(lt AS DECIMAL(38, 10)), 2) END AS line_total
    FROM order_line_items i JOIN la ON la.order_item_id = i.order_item_id
    WHERE i.order_item_type = 'line_item'
),
plines AS (SELECT * FROM lines WHERE product_id IS NOT NULL),
co AS (
    SELECT t.period_id, t.role, t.order_id,
           CASE WHEN c.n = 1 THEN 'new' ELSE 'returning' END AS cohort
    FROM tagged t JOIN cust c ON c.period_id = t.period_id AND c.role = t.role AND c.email = t.email
),
sales AS (
    SELECT co.period_id, co.role, l.product_id, max(l.item_name) AS item_name,
           CAST(coalesce(sum(l.qty), 0) AS BIGINT) AS units,
           CAST(coalesce(sum(l.line_total), 0) AS DECIMAL(18, 2)) AS net_sales
    FROM plines l JOIN co ON co.order_id = l.order_id
    GROUP BY ALL
),
named AS (
    SELECT s.*, coalesce(p.post_title, s.item_name) AS name
    FROM sales s LEFT JOIN shop_posts p ON p.ID = s.product_id AND p.post_type = 'product'
)
"""

PRODUCT_SALES_SQL = ORDERS_CTE + _LINES_CTE + """
SELECT period_id, role, product_id, item_name, units, net_sales FROM sales
"""

PRODUCT_SALES_NAMED_SQL = ORDERS_CTE + _LINES_CTE + """
SELECT period_id, role, product_id, name, units, net_sales FROM named
"""

RANK_PRODUCTS_SQL = ORDERS_CTE + _LINES_CTE + """
SELECT product_id, name, units, net_sales,
       CAST(row_number() OVER (ORDER BY net_sales DESC, product_id) AS INTEGER) AS rank
FROM named WHERE role = 'current'
"""

# One decimal, half-up, of (cur - prev) / prev * 100, computed in integers (cur, prev >= 0).
_COMPARED = """
, cur AS (SELECT * FROM named WHERE role = 'current'),
prev AS (SELECT * FROM named WHERE role = 'comparison'),
any_prev AS (SELECT count(*) > 0 AS has_prev FROM prev)
SELECT c.product_id, c.name, c.units, c.net_sales,
       CASE WHEN has_prev THEN CAST(coalesce(p.units, 0) AS BIGINT) END AS prev_units,
       CASE WHEN has_prev THEN CAST(coalesce(p.net_sales, 0) AS DECIMAL(18, 2)) END AS prev_net_sales,
       CASE WHEN NOT has_prev THEN NULL
            WHEN coalesce(p.units, 0) = 0 THEN (CASE WHEN c.units > 0 THEN 100.0 ELSE 0.0 END)
            ELSE round((c.units - p.units) * 100.0 / p.units, 1) END AS units_change,
       CASE WHEN NOT has_prev THEN NULL
            WHEN coalesce(p.net_sales, 0) = 0 THEN (CASE WHEN c.net_sales > 0 THEN 100.0 ELSE 0.0 END)
            ELSE round(CAST((c.net_sales - p.net_sales) * 100 AS DECIMAL(38, 10)) / p.net_sales, 1) END
            AS sales_change
FROM cur c CROSS JOIN any_prev LEFT JOIN prev p ON p.product_id = c.product_id
"""

COMPARE_PRODUCTS_SQL = ORDERS_CTE + _LINES_CTE + _COMPARED

PRODUCT_COHORT_MATRIX_SQL = ORDERS_CTE + _LINES_CTE + """
, cm AS (
    SELECT co.cohort, l.product_id, l.qty, l.line_total
    FROM plines l JOIN co ON co.order_id = l.order_id WHERE co.role = 'current'
)
SELECT cohort, product_id, CAST(coalesce(sum(qty), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(line_total), 0) AS DECIMAL(18, 2)) AS net_sales
FROM cm GROUP BY ALL
UNION ALL
SELECT 'all', product_id, CAST(coalesce(sum(qty), 0) AS BIGINT),
       CAST(coalesce(sum(line_total), 0) AS DECIMAL(18, 2))
FROM cm GROUP BY ALL
"""

COMPARE_KEY_METRICS_SQL = ORDERS_CTE + """
, km AS (
    SELECT role, CASE WHEN ident_orders > 0 THEN all_orders ELSE 0 END AS total_orders,
           uniq AS unique_customers, new_c AS new_customers, uniq - new_c AS returning_customers
    FROM per
),
m AS (
    UNPIVOT km ON total_orders, unique_customers, new_customers, returning_customers
    INTO NAME metric VALUE v
),
w AS (
    SELECT metric, max(v) FILTER (WHERE role = 'current') AS cur, max(v) FILTER (WHERE role = 'comparison') AS prev
    FROM m GROUP BY metric
)
SELECT metric, CAST(cur AS BIGINT) AS current, CAST(prev AS BIGINT) AS comparison,
       CASE WHEN prev = 0 THEN (CASE WHEN cur > 0 THEN 100.0 ELSE 0.0 END)
            ELSE round(CAST((cur - prev) * 100 AS DECIMAL(38, 10)) / prev, 1) END AS change
FROM w
"""

PAYMENT_MIX_HISTORY_SQL = ORDERS_CTE + r"""
, mq AS (SELECT *, CAST(date_trunc('month', order_ts) AS DATE) AS month FROM q),
totals AS (SELECT month, count(*) AS all_orders FROM mq GROUP BY month),
pcm AS (
    SELECT month, payment_method AS gateway_id, count(*) AS orders FROM mq
    WHERE email IS NOT NULL AND payment_method IS NOT NULL AND payment_method <> '' GROUP BY ALL
),
titled_m AS (
    SELECT pcm.*, coalesce(g.title, pcm.gateway_id) AS title0
    FROM pcm LEFT JOIN payment_gateways g ON g.gateway_id = pcm.gateway_id
),
folded_m AS (
    SELECT month,
           CASE WHEN (contains(lower(title0), 'credit') OR contains(lower(title0), 'debit')
                      OR contains(lower(title0), 'payplug') OR contains(lower(title0), 'amex')
                      OR contains(lower(title0), 'american express')
                      OR contains(lower(gateway_id), 'credit') OR contains(lower(gateway_id), 'debit')
                      OR contains(lower(gateway_id), 'payplug') OR contains(lower(gateway_id), 'amex')
                      OR contains(lower(gateway_id), 'american_express'))
                THEN 'Credit / Debit Card (All Types)' ELSE title0 END AS title,
           orders
    FROM titled_m
)
SELECT f.month, f.title, CAST(sum(f.orders) AS BIGINT) AS orders,
       ((2000 * sum(f.orders) + min(t.all_orders)) // (2 * min(t.all_orders))) / 10.0 AS share
FROM folded_m f JOIN totals t ON t.month = f.month
GROUP BY f.month, f.title
"""

PRODUCT_REPORT_SQL = (
    "WITH compared AS (" + COMPARE_PRODUCTS_SQL + ")\n"
    + "SELECT *, CAST(row_number() OVER (ORDER BY net_sales DESC, product_id) AS INTEGER) AS rank FROM compared"
)

STACK_BREAKDOWNS_SQL = ORDERS_CTE + _PAYMENTS_CTE + """
, shares AS (
    SELECT *, CASE WHEN uniq > 0 THEN ((2000 * new_c + uniq) // (2 * uniq)) / 10.0 ELSE 0 END AS new_share FROM per
),
insights AS (
    SELECT period_id, role, 'new' AS label, 1 AS row_order, new_c AS cnt,
           CASE WHEN new_c > 0 THEN ((2 * CAST(new_net * 100 AS HUGEINT) + new_c) // (2 * new_c)) / 100.0 ELSE 0 END AS rpc,
           new_share AS share
    FROM shares
    UNION ALL
    SELECT period_id, role, 'returning', 2, uniq - new_c,
           CASE WHEN uniq - new_c > 0
                THEN ((2 * CAST(ret_net * 100 AS HUGEINT) + (uniq - new_c)) // (2 * (uniq - new_c))) / 100.0 ELSE 0 END,
           100 - new_share
    FROM shares
),
buckets AS (
    SELECT * FROM (VALUES (1, 'new_customers'), (2, 'returning_2'), (3, 'repeat_3'), (4, 'repeat_4'),
                          (5, 'repeat_5'), (6, 'repeat_6'), (7, 'repeat_7'), (8, 'repeat_8'),
                          (9, 'repeat_9'), (10, 'repeat_10'), (11, 'loyal_customers')) AS b(k, bucket)
),
hist_rows AS (
    SELECT 'lifetime_segments' AS section, period_id, role, least(lifetime_orders, 11) AS k FROM cust
    UNION ALL
    SELECT 'period_segments', period_id, role, least(n, 11) FROM cust
),
counted AS (SELECT section, period_id, role, k, count(*) AS c FROM hist_rows GROUP BY ALL),
active AS (SELECT section, period_id, role, sum(c) AS a FROM counted GROUP BY ALL),
histograms AS (
    SELECT a.section, a.period_id, a.role, b.bucket AS label, b.k AS row_order, coalesce(c.c, 0) AS cnt,
           ((2000 * coalesce(c.c, 0) + a.a) // (2 * a.a)) / 10.0 AS share
    FROM active a CROSS JOIN buckets b
    LEFT JOIN counted c ON c.section = a.section AND c.period_id = a.period_id AND c.role = a.role AND c.k = b.k
),
payments AS (
    SELECT f.period_id, f.role, f.title AS label,
           row_number() OVER (PARTITION BY f.period_id, f.role ORDER BY f.orders DESC, f.method_id) AS row_order,
           f.orders AS cnt,
           CASE WHEN p.all_orders > 0 THEN ((2000 * f.orders + p.all_orders) // (2 * p.all_orders)) / 10.0 ELSE 0 END AS share
    FROM folded f JOIN per p ON p.period_id = f.period_id AND p.role = f.role
)
SELECT 'insights' AS section, period_id, role, label, CAST(row_order AS INTEGER) AS row_order, CAST(cnt AS BIGINT) AS count,
       CAST(rpc AS DECIMAL(18, 2)) AS revenue_per_customer, share
FROM insights
UNION ALL
SELECT section, period_id, role, label, CAST(row_order AS INTEGER), CAST(cnt AS BIGINT), NULL, share FROM histograms
UNION ALL
SELECT 'payments', period_id, role, label, CAST(row_order AS INTEGER), CAST(cnt AS BIGINT), NULL, share FROM payments
"""

CUSTOMER_REPORT_SQL = (
    "SELECT 'key_metrics' AS section, metric AS label, CAST(current AS DECIMAL(20, 2)) AS current, "
    "CAST(comparison AS DECIMAL(20, 2)) AS comparison, change, NULL AS period_id, NULL AS role, "
    "CAST(NULL AS INTEGER) AS row_order, CAST(NULL AS BIGINT) AS count, "
    "CAST(NULL AS DECIMAL(18, 2)) AS revenue_per_customer, CAST(NULL AS DOUBLE) AS share FROM ("
    + COMPARE_KEY_METRICS_SQL
    + ")\nUNION ALL\nSELECT 'revenue', metric, CAST(current AS DECIMAL(20, 2)), CAST(comparison AS DECIMAL(20, 2)), "
    "change, NULL, NULL, NULL, NULL, NULL, NULL FROM ("
    + CUSTOMER_SQL_COMPARE_REVENUE
    + ")\nUNION ALL\nSELECT section, label, NULL, NULL, NULL, period_id, role, row_order, count, "
    "revenue_per_customer, share FROM ("
    + STACK_BREAKDOWNS_SQL
    + ")"
)
