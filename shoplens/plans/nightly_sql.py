"""Reference SQL for the nightly job's load record, for cross-checking in DuckDB."""

NIGHTLY_SHOP_REFRESH_SQL = r"""
WITH pm AS (SELECT post_id, meta_key, arg_min(meta_value, meta_id) AS v FROM shop_postmeta GROUP BY ALL),
im AS (SELECT order_item_id, meta_key, arg_min(meta_value, meta_id) AS v FROM order_line_meta GROUP BY ALL),
posts AS (
    SELECT p.ID, p.post_type,
           CASE WHEN regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?') THEN round(CAST(v AS DECIMAL(38, 10)), 2) ELSE 0 END AS m
    FROM shop_posts p LEFT JOIN pm ON pm.post_id = p.ID
         AND meta_key = CASE p.post_type WHEN 'shop_order' THEN '_order_total' WHEN 'shop_coupon' THEN 'coupon_amount' END
),
lines AS (
    SELECT i.order_item_id, coalesce(regexp_full_match(p.v, '-?[0-9]+') AND TRY_CAST(p.v AS BIGINT) IS NOT NULL, false) AS ok,
           CASE WHEN regexp_full_match(t.v, '-?[0-9]+(\.[0-9]+)?') THEN round(CAST(t.v AS DECIMAL(38, 10)), 2) ELSE 0 END AS m
    FROM order_line_items i
    LEFT JOIN im p ON p.order_item_id = i.order_item_id AND p.meta_key = '_product_id'
    LEFT JOIN im t ON t.order_item_id = i.order_item_id AND t.meta_key = '_line_total'
    WHERE order_item_type = 'line_item'
),
r AS (
    SELECT 'orders' AS table_name, count(*) AS source_rows, 0 AS rejected_rows, coalesce(sum(m), 0) AS amount
    FROM posts WHERE post_type = 'shop_order'
    UNION ALL SELECT 'products', count(*), 0, NULL FROM posts WHERE post_type = 'product'
    UNION ALL SELECT 'coupons', count(*), 0, coalesce(sum(m), 0) FROM posts WHERE post_type = 'shop_coupon'
    UNION ALL SELECT 'order_lines', count(*), count(*) FILTER (NOT ok), coalesce(sum(m) FILTER (ok), 0) FROM lines
    UNION ALL SELECT 'order_coupons', count(*), 0, NULL FROM order_line_items WHERE order_item_type = 'coupon'
    UNION ALL SELECT 'users', count(*), 0, NULL FROM site_users
)
SELECT table_name, source_rows, source_rows - rejected_rows AS loaded_rows, rejected_rows,
       CAST(amount AS DECIMAL(18, 2)) AS amount_total
FROM r
"""
