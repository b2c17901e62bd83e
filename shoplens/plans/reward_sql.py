"""Reference SQL for referral attribution and reward statements, for DuckDB."""

# Trigger orders, their applied codes in item order, and the live coupon per code.
_REFERRAL_CTE = r"""
WITH pm AS (
    SELECT post_id, meta_key, meta_value FROM (
        SELECT post_id, meta_key, meta_value,
               row_number() OVER (PARTITION BY post_id, meta_key ORDER BY meta_id) AS rn
        FROM shop_postmeta
    ) WHERE rn = 1
),
orders AS (
    SELECT p.ID AS order_id,
           coalesce((SELECT TRY_CAST(meta_value AS BIGINT) FROM pm
                     WHERE pm.post_id = p.ID AND pm.meta_key = '_customer_user'
                       AND regexp_full_match(meta_value, '-?[0-9]+')), 0) AS buyer_id,
           coalesce((SELECT meta_value = 'yes' FROM pm
                     WHERE pm.post_id = p.ID AND pm.meta_key = '_referral_reward_processed'), false) AS processed
    FROM shop_posts p WHERE p.post_type = 'shop_order'
),
triggers AS (
    SELECT o.order_id, o.buyer_id FROM orders o
    WHERE NOT o.processed
      AND o.order_id IN (SELECT order_id FROM order_status_log WHERE status = 'completed')
),
live AS (
    SELECT lower(post_title) AS code_key, min(ID) AS coupon_id
    FROM shop_posts WHERE post_type = 'shop_coupon' AND post_status <> 'trash'
    GROUP BY lower(post_title)
),
referral AS (
    SELECT l.code_key, TRY_CAST(pm.meta_value AS BIGINT) AS referrer_id
    FROM live l JOIN pm ON pm.post_id = l.coupon_id AND pm.meta_key = '_referrer_user_id'
    WHERE regexp_full_match(pm.meta_value, '-?[0-9]+')
),
eligible AS (
    SELECT t.order_id, t.buyer_id, i.order_item_name AS code, r.referrer_id,
           u.user_email AS referrer_email, u.user_login AS referrer_login,
           row_number() OVER (PARTITION BY t.order_id ORDER BY i.order_item_id) AS rn
    FROM triggers t
    JOIN order_line_items i ON i.order_id = t.order_id AND i.order_item_type = 'coupon'
    JOIN referral r ON r.code_key = lower(i.order_item_name)
    JOIN site_users u ON u.ID = r.referrer_id
    WHERE r.referrer_id <> t.buyer_id
)
"""

ATTRIBUTE_REFERRALS_SQL = _REFERRAL_CTE + """
SELECT order_id, buyer_id, code, referrer_id, referrer_email, referrer_login FROM eligible WHERE rn = 1
"""

COMPLETED_ORDER_EVENTS_SQL = """
SELECT order_id, min(ts) AS first_completed_ts, count(*) AS deliveries
FROM order_status_log WHERE status = 'completed' GROUP BY order_id
"""

BUILD_ORDER_COUPONS_SQL = """
SELECT order_id, CAST(row_number() OVER (PARTITION BY order_id ORDER BY order_item_id) - 1 AS INTEGER) AS pos,
       order_item_name AS code
FROM order_line_items WHERE order_item_type = 'coupon'
"""

BUILD_PRODUCTS_SQL = """
SELECT ID AS product_id, post_title AS name, post_status AS status FROM shop_posts WHERE post_type = 'product'
"""

# Codes: the last N base-36 digits of the first 15 hex digits of
# sha256('<key>:<kind>:<id>:0'), with the default demo key (no collisions at
# these sizes, so every code comes from the first attempt).
_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _code_sql(kind: str, id_expr: str, length: int, key: str = "shoplens-demo-key") -> str:
    n = f"CAST('0x' || substr(sha256('{key}:{kind}:' || CAST({id_expr} AS VARCHAR) || ':0'), 1, 15) AS BIGINT)"
    digits = [f"substr('{_ALPHABET}', CAST(({n} // {36 ** i}) % 36 AS INTEGER) + 1, 1)" for i in reversed(range(length))]
    return " || ".join(digits)


_REWARDS_CTE = _REFERRAL_CTE + f"""
, rewards AS (
    SELECT order_id, referrer_id, 'GIFT-' || {_code_sql("reward", "order_id", 6)} AS code,
           referrer_email, referrer_login
    FROM eligible WHERE rn = 1
)
"""

ISSUE_REWARDS_SQL = _REWARDS_CTE + """
SELECT order_id, referrer_id, code, CAST(10 AS DECIMAL(18, 2)) AS amount, 'fixed_cart' AS discount_type,
       true AS individual_use, 1 AS usage_limit, [referrer_email] AS allowed_emails,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS issued_at, TIMESTAMPTZ '2025-03-02 00:00:00+00' AS expires_at
FROM rewards
"""

MARK_REWARDED_ORDERS_SQL = _REWARDS_CTE + """
SELECT order_id, true AS reward_processed,
       'Referral Reward (' || code || ') of amount 10 sent to: ' || referrer_login AS note
FROM rewards
"""

REWARD_STREAM_SQL = _REWARDS_CTE + "SELECT order_id, referrer_id, code FROM rewards"

APPEND_REWARD_LEDGER_SQL = _REWARDS_CTE + r"""
, earned AS (
    SELECT user_id, arg_min(meta_value, umeta_id) AS v FROM site_usermeta
    WHERE meta_key = 'earned_referral_coupons' GROUP BY user_id
),
existing AS (
    SELECT u.ID AS user_id, unnest(range(len(l))) + 1 AS seq, unnest(l) AS code
    FROM site_users u JOIN (
        SELECT user_id, regexp_extract_all(v, 's:[0-9]+:"([^"]*)";', 1) AS l FROM earned
        WHERE regexp_matches(v, '^a:[0-9]+:\{')
    ) e ON e.user_id = u.ID
),
last_seq AS (SELECT user_id, max(seq) AS m FROM existing GROUP BY user_id)
SELECT user_id, CAST(seq AS INTEGER) AS seq, code, CAST(NULL AS BIGINT) AS order_id FROM existing
UNION ALL
SELECT r.referrer_id, CAST(coalesce(l.m, 0) + row_number() OVER (PARTITION BY r.referrer_id ORDER BY r.order_id) AS INTEGER),
       r.code, r.order_id
FROM rewards r LEFT JOIN last_seq l ON l.user_id = r.referrer_id
"""

ISSUE_REFERRAL_CODES_SQL = r"""
WITH um AS (
    SELECT user_id, arg_min(meta_value, umeta_id) AS v FROM site_usermeta
    WHERE meta_key = 'my_unique_referral_code' GROUP BY user_id
)
SELECT u.ID AS user_id, """ + _code_sql("referral", "u.ID", 8) + r""" AS code,
       'fixed_cart' AS discount_type, CAST(10 AS DECIMAL(18, 2)) AS amount, true AS individual_use,
       0 AS usage_limit, 1 AS usage_limit_per_user, CAST(NULL AS TIMESTAMPTZ) AS expires_at, u.ID AS referrer_user_id
FROM site_users u LEFT JOIN um ON um.user_id = u.ID
WHERE um.v IS NULL OR um.v = ''
"""

REWARD_BATCH_SQL = _REWARDS_CTE + """
SELECT order_id, referrer_id, code, CAST(10 AS DECIMAL(18, 2)) AS amount, 'fixed_cart' AS discount_type,
       true AS individual_use, 1 AS usage_limit, [referrer_email] AS allowed_emails,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS issued_at, TIMESTAMPTZ '2025-03-02 00:00:00+00' AS expires_at,
       'Referral Reward (' || code || ') of amount 10 sent to: ' || referrer_login AS note
FROM rewards
"""
