r"""Reference SQL for the load jobs and CRM loaders, for cross-checking in DuckDB.

Serialised lists are read with ``s:N:"([^"]*)";`` (list strings hold no
quotes in the exports), money and integers with plain-number patterns, and
JSON bodies with ``json_valid`` and ``from_json``.
"""

# Lowest-meta_id attribute rows of posts, order items and users.
_META_CTE = r"""
WITH pm AS (
    SELECT post_id, meta_key, meta_value FROM (
        SELECT post_id, meta_key, meta_value,
               row_number() OVER (PARTITION BY post_id, meta_key ORDER BY meta_id) AS rn
        FROM shop_postmeta
    ) WHERE rn = 1
),
um AS (
    SELECT user_id, meta_key, meta_value FROM (
        SELECT user_id, meta_key, meta_value,
               row_number() OVER (PARTITION BY user_id, meta_key ORDER BY umeta_id) AS rn
        FROM site_usermeta
    ) WHERE rn = 1
),
coupon_attrs AS (
    SELECT post_id,
           max(CASE WHEN meta_key = 'discount_type' THEN meta_value END) AS discount_type,
           max(CASE WHEN meta_key = 'coupon_amount' THEN meta_value END) AS amount,
           max(CASE WHEN meta_key = 'individual_use' THEN meta_value END) AS individual_use,
           max(CASE WHEN meta_key = 'usage_limit' THEN meta_value END) AS usage_limit,
           max(CASE WHEN meta_key = 'usage_limit_per_user' THEN meta_value END) AS usage_limit_per_user,
           max(CASE WHEN meta_key = 'usage_count' THEN meta_value END) AS usage_count,
           max(CASE WHEN meta_key = 'date_expires' THEN meta_value END) AS date_expires,
           max(CASE WHEN meta_key = 'customer_email' THEN meta_value END) AS customer_email,
           max(CASE WHEN meta_key = '_referrer_user_id' THEN meta_value END) AS referrer
    FROM pm GROUP BY post_id
),
coupons AS (
    SELECT p.ID AS coupon_id, p.post_title AS code, p.post_status AS status, p.post_date AS created_at,
           a.discount_type,
           CAST(CASE WHEN regexp_full_match(a.amount, '-?[0-9]+(\.[0-9]+)?')
                THEN round(CAST(a.amount AS DECIMAL(38, 10)), 2) ELSE 0 END AS DECIMAL(18, 2)) AS amount,
           coalesce(a.individual_use = 'yes', false) AS individual_use,
           coalesce(CASE WHEN regexp_full_match(a.usage_limit, '-?[0-9]+') THEN TRY_CAST(a.usage_limit AS INTEGER) END, 0) AS usage_limit,
           coalesce(CASE WHEN regexp_full_match(a.usage_limit_per_user, '-?[0-9]+') THEN TRY_CAST(a.usage_limit_per_user AS INTEGER) END, 0) AS usage_limit_per_user,
           coalesce(CASE WHEN regexp_full_match(a.usage_count, '-?[0-9]+') THEN TRY_CAST(a.usage_count AS INTEGER) END, 0) AS usage_count,
           CASE WHEN regexp_full_match(a.date_expires, '-?[0-9]+') THEN to_timestamp(CAST(a.date_expires AS BIGINT)) END AS expires_at,
           CASE WHEN regexp_matches(a.customer_email, '^a:[0-9]+:\{')
                THEN regexp_extract_all(a.customer_email, 's:[0-9]+:"([^"]*)";', 1)
                ELSE CAST([] AS VARCHAR[]) END AS allowed_emails,
           CASE WHEN regexp_full_match(a.referrer, '-?[0-9]+') THEN TRY_CAST(a.referrer AS BIGINT) END AS referrer_user_id
    FROM shop_posts p LEFT JOIN coupon_attrs a ON a.post_id = p.ID
    WHERE p.post_type = 'shop_coupon'
),
users AS (
    SELECT u.ID AS user_id, u.user_login AS login, u.user_email AS email,
           (SELECT CASE WHEN meta_value <> '' THEN meta_value END FROM um
             WHERE um.user_id = u.ID AND um.meta_key = 'my_unique_referral_code') AS referral_code,
           (SELECT meta_value FROM um WHERE um.user_id = u.ID AND um.meta_key = '_billing_birthdate') AS birthdate,
           coalesce((SELECT CASE WHEN regexp_matches(meta_value, '^a:[0-9]+:\{')
                                 THEN regexp_extract_all(meta_value, 's:[0-9]+:"([^"]*)";', 1) END
                     FROM um WHERE um.user_id = u.ID AND um.meta_key = 'earned_referral_coupons'),
                    CAST([] AS VARCHAR[])) AS earned_codes
    FROM site_users u
),
profiles AS (
    SELECT page_id, pos, p.id AS profile_id, p.attributes.email AS email,
           coalesce(json_extract_string(p.attributes.properties, '$.Compleanno'), '') AS birthday
    FROM (
        SELECT page_id, unnest(range(len(doc.data))) AS pos, unnest(doc.data) AS p
        FROM (
            SELECT page_id,
                   from_json(body, '{"data": [{"id": "VARCHAR", "attributes": {"email": "VARCHAR", "properties": "JSON"}}]}') AS doc
            FROM crm_profile_pages WHERE json_valid(body)
        )
    ) WHERE p.id IS NOT NULL
)
"""

BUILD_COUPONS_SQL = _META_CTE + "SELECT * FROM coupons"

BUILD_USERS_SQL = _META_CTE + "SELECT * FROM users"

BUILD_REWARD_LEDGER_SQL = _META_CTE + """
, entries AS (
    SELECT user_id, unnest(range(len(earned_codes))) + 1 AS seq, unnest(earned_codes) AS code FROM users
),
by_code AS (
    SELECT lower(code) AS k, arg_min(amount, coupon_id) AS amount, arg_min(created_at, coupon_id) AS issued_at
    FROM coupons GROUP BY lower(code)
)
SELECT e.user_id, CAST(e.seq AS INTEGER) AS seq, e.code, CAST(NULL AS BIGINT) AS order_id, b.amount, b.issued_at
FROM entries e LEFT JOIN by_code b ON b.k = lower(e.code)
"""

BUILD_ORDERS_SQL = r"""
WITH pm AS (
    SELECT post_id, meta_key, meta_value FROM (
        SELECT post_id, meta_key, meta_value,
               row_number() OVER (PARTITION BY post_id, meta_key ORDER BY meta_id) AS rn
        FROM shop_postmeta
    ) WHERE rn = 1
),
a AS (
    SELECT post_id,
           max(CASE WHEN meta_key = '_billing_email' THEN meta_value END) AS billing_email,
           max(CASE WHEN meta_key = '_payment_method' THEN meta_value END) AS payment_method,
           max(CASE WHEN meta_key = '_order_total' THEN meta_value END) AS t1,
           max(CASE WHEN meta_key = '_order_tax' THEN meta_value END) AS t2,
           max(CASE WHEN meta_key = '_order_shipping_tax' THEN meta_value END) AS t3,
           max(CASE WHEN meta_key = '_cart_tax' THEN meta_value END) AS t4,
           max(CASE WHEN meta_key = '_customer_user' THEN meta_value END) AS cu,
           max(CASE WHEN meta_key = '_referral_reward_processed' THEN meta_value END) AS rp
    FROM pm GROUP BY post_id
)
SELECT p.ID AS order_id, p.post_date AS order_ts, p.post_status AS status, a.billing_email,
       CASE WHEN regexp_full_match(a.cu, '-?[0-9]+') THEN TRY_CAST(a.cu AS BIGINT) END AS user_id,
       a.payment_method,
       CAST(CASE WHEN regexp_full_match(a.t1, '-?[0-9]+(\.[0-9]+)?') THEN round(CAST(a.t1 AS DECIMAL(38, 10)), 2) ELSE 0 END AS DECIMAL(18, 2)) AS total,
       CAST(CASE WHEN regexp_full_match(a.t2, '-?[0-9]+(\.[0-9]+)?') THEN round(CAST(a.t2 AS DECIMAL(38, 10)), 2) ELSE 0 END AS DECIMAL(18, 2)) AS order_tax,
       CAST(CASE WHEN regexp_full_match(a.t3, '-?[0-9]+(\.[0-9]+)?') THEN round(CAST(a.t3 AS DECIMAL(38, 10)), 2) ELSE 0 END AS DECIMAL(18, 2)) AS shipping_tax,
       CAST(CASE WHEN regexp_full_match(a.t4, '-?[0-9]+(\.[0-9]+)?') THEN round(CAST(a.t4 AS DECIMAL(38, 10)), 2) ELSE 0 END AS DECIMAL(18, 2)) AS cart_tax,
       coalesce(a.rp = 'yes', false) AS reward_processed
FROM shop_posts p LEFT JOIN a ON a.post_id = p.ID
WHERE p.post_type = 'shop_order'
"""

BUILD_ORDER_LINES_SQL = r"""
WITH lm AS (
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
)
SELECT i.order_item_id AS item_id, i.order_id, i.order_item_name AS item_name,
       TRY_CAST(pid AS BIGINT) AS product_id,
       CASE WHEN regexp_full_match(q, '-?[0-9]+(\.[0-9]+)?') THEN CAST(trunc(CAST(q AS DECIMAL(38, 10))) AS BIGINT) END AS qty,
       CAST(CASE WHEN regexp_full_match(lt, '-?[0-9]+(\.[0-9]+)?') THEN round(CAST(lt AS DECIMAL(38, 10)), 2) END AS DECIMAL(18, 2)) AS line_total
FROM order_line_items i JOIN la ON la.order_item_id = i.order_item_id
WHERE i.order_item_type = 'line_item' AND regexp_full_match(pid, '-?[0-9]+') AND TRY_CAST(pid AS BIGINT) IS NOT NULL
"""

RAW_QUALITY_AUDIT_SQL = r"""
WITH counts AS (
    SELECT 'shop_postmeta' AS table_name, 'duplicate_key' AS defect,
           (SELECT count(*) FROM (SELECT post_id, meta_key FROM shop_postmeta GROUP BY ALL HAVING count(*) > 1)) AS n
    UNION ALL SELECT 'order_line_meta', 'duplicate_key',
           (SELECT count(*) FROM (SELECT order_item_id, meta_key FROM order_line_meta GROUP BY ALL HAVING count(*) > 1))
    UNION ALL SELECT 'site_usermeta', 'duplicate_key',
           (SELECT count(*) FROM (SELECT user_id, meta_key FROM site_usermeta GROUP BY ALL HAVING count(*) > 1))
    UNION ALL SELECT 'shop_postmeta', 'orphan_meta',
           (SELECT count(*) FROM shop_postmeta m WHERE NOT EXISTS (SELECT 1 FROM shop_posts p WHERE p.ID = m.post_id))
    UNION ALL SELECT 'order_line_meta', 'orphan_meta',
           (SELECT count(*) FROM order_line_meta m
             WHERE NOT EXISTS (SELECT 1 FROM order_line_items i WHERE i.order_item_id = m.order_item_id))
    UNION ALL SELECT 'site_usermeta', 'orphan_meta',
           (SELECT count(*) FROM site_usermeta m WHERE NOT EXISTS (SELECT 1 FROM site_users u WHERE u.ID = m.user_id))
    UNION ALL SELECT 'shop_postmeta', 'bad_money',
           (SELECT count(*) FROM shop_postmeta
             WHERE meta_key IN ('_order_total', '_order_tax', '_order_shipping_tax', '_cart_tax')
               AND NOT coalesce(regexp_full_match(meta_value, '-?[0-9]+(\.[0-9]+)?'), false))
    UNION ALL SELECT 'order_line_meta', 'bad_money',
           (SELECT count(*) FROM order_line_meta
             WHERE meta_key = '_line_total' AND NOT coalesce(regexp_full_match(meta_value, '-?[0-9]+(\.[0-9]+)?'), false))
    UNION ALL SELECT 'shop_posts', 'missing_email',
           (SELECT count(*) FROM shop_posts p
             WHERE p.post_type = 'shop_order'
               AND coalesce((SELECT arg_min(meta_value, meta_id) FROM shop_postmeta m
                             WHERE m.post_id = p.ID AND m.meta_key = '_billing_email'), '') = '')
)
SELECT table_name, defect, CAST(n AS BIGINT) AS n FROM counts
"""

LOAD_CRM_PROFILES_SQL = _META_CTE + "SELECT page_id, CAST(pos AS INTEGER) AS pos, profile_id, email, birthday FROM profiles"

LOAD_CRM_COUPON_CODES_SQL = """
WITH ok AS (
    SELECT page_id, profile_id,
           from_json(body, '{"data": [{"attributes": {"unique_code": "VARCHAR"}}]}').data AS data
    FROM crm_coupon_pages WHERE http_status = 200 AND json_valid(body)
)
SELECT page_id, profile_id, unnest(data).attributes.unique_code AS unique_code FROM ok WHERE len(data) > 0
UNION ALL
SELECT page_id, profile_id, NULL FROM ok WHERE data IS NULL OR len(data) = 0
"""
