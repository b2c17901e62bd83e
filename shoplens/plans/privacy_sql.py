"""Reference SQL for the privacy job, for cross-checking in DuckDB."""

ERASE_INACTIVE_CUSTOMERS_SQL = r"""
WITH recent AS (SELECT ID FROM shop_posts WHERE post_type = 'shop_order' AND post_date >= TIMESTAMP '2023-01-01'),
billing AS (SELECT post_id, lower(meta_value) AS email FROM shop_postmeta WHERE meta_key = '_billing_email'),
buyers AS (
    SELECT arg_min(coalesce(meta_value, ''), meta_id) AS user_id FROM shop_postmeta JOIN recent ON ID = post_id
    WHERE meta_key = '_customer_user' GROUP BY post_id
),
active AS (
    SELECT email FROM billing JOIN recent ON ID = post_id WHERE email IS NOT NULL
    UNION SELECT lower(user_email) FROM site_users
    WHERE user_registered >= TIMESTAMP '2023-01-01' OR CAST(ID AS VARCHAR) IN (SELECT user_id FROM buyers)
       OR ID IN (SELECT user_id FROM account_visits WHERE ts >= TIMESTAMPTZ '2023-01-01 00:00:00+00')
),
erased AS (
    SELECT email FROM (SELECT email FROM billing UNION SELECT lower(user_email) FROM site_users)
    WHERE email <> '' AND email NOT IN (SELECT email FROM active)
),
gone AS (SELECT ID FROM site_users WHERE lower(user_email) IN (FROM erased)),
fields AS (
    SELECT 'shop_postmeta' AS table_name, meta_key AS field, lower(meta_value) IN (FROM erased) AS hit
    FROM shop_postmeta WHERE meta_key = '_billing_email'
    UNION ALL SELECT 'shop_postmeta', 'customer_email', meta_id IN (
        SELECT meta_id FROM (
            SELECT meta_id, lower(unnest(regexp_extract_all(meta_value, 's:[0-9]+:"([^"]*)";', 1))) AS e FROM shop_postmeta
            WHERE meta_key = 'customer_email' AND regexp_matches(meta_value, '^a:[0-9]+:\{')
        ) WHERE e IN (FROM erased)
    ) FROM shop_postmeta WHERE meta_key = 'customer_email'
    UNION ALL SELECT 'site_users', field, v <> '' AND (ID IN (FROM gone) OR lower(v) IN (FROM erased))
    FROM (UNPIVOT (SELECT ID, user_email, user_login, display_name FROM site_users) ON user_email, user_login, display_name INTO NAME field VALUE v)
    UNION ALL SELECT 'site_usermeta', meta_key, meta_value <> '' AND (user_id IN (FROM gone) OR lower(meta_value) IN (FROM erased))
    FROM site_usermeta WHERE meta_key IN ('first_name', 'last_name', '_billing_birthdate')
),
every(table_name, field) AS (
    VALUES ('shop_postmeta', '_billing_email'), ('shop_postmeta', 'customer_email'), ('site_users', 'user_email'), ('site_users', 'user_login'),
           ('site_users', 'display_name'), ('site_usermeta', 'first_name'), ('site_usermeta', 'last_name'), ('site_usermeta', '_billing_birthdate')
)
SELECT table_name, field, count(*) FILTER (hit) AS changed_rows FROM every LEFT JOIN fields USING (table_name, field) GROUP BY ALL
"""
