"""Reference SQL for the wallet, CRM and reward-statement queries, for DuckDB."""

from shoplens.plans.load_sql import _META_CTE

_MATCH_CTE = _META_CTE + """
, firsts AS (
    SELECT lower(email) AS k, arg_min(profile_id, page_id * 1000000 + pos) AS profile_id,
           arg_min(birthday, page_id * 1000000 + pos) AS birthday
    FROM profiles WHERE email IS NOT NULL GROUP BY lower(email)
),
matches AS (
    SELECT u.user_id, u.email, f.profile_id, f.birthday FROM users u JOIN firsts f ON f.k = lower(u.email)
),
with_rows AS (
    SELECT DISTINCT profile_id FROM crm_coupon_pages
    WHERE http_status = 200 AND json_valid(body)
      AND coalesce(len(from_json(body, '{"data": ["JSON"]}').data), 0) > 0
),
prompts AS (
    SELECT user_id, profile_id, birthday AS current_birthday FROM matches
    WHERE profile_id NOT IN (SELECT profile_id FROM with_rows)
)
"""

MATCH_CRM_PROFILES_SQL = _MATCH_CTE + "SELECT user_id, email, profile_id, birthday FROM matches"

BIRTHDAY_PROMPTS_SQL = _MATCH_CTE + "SELECT user_id, profile_id, current_birthday FROM prompts"

APPLY_BIRTHDAYS_SQL = _MATCH_CTE + """
, last_post AS (
    SELECT user_id, arg_max(birthday, (epoch_us(ts), submission_id)) AS new_birthdate
    FROM birthday_forms WHERE birthday IS NOT NULL AND birthday <> '' GROUP BY user_id
)
SELECT p.user_id, u.birthdate AS old_birthdate, l.new_birthdate
FROM prompts p JOIN last_post l ON l.user_id = p.user_id JOIN users u ON u.user_id = p.user_id
"""

COUPON_WALLET_SQL = _META_CTE + """
, listed AS (
    SELECT DISTINCT c.coupon_id, c.code, c.discount_type, c.amount, c.usage_limit, c.usage_count, c.expires_at,
           lower(e) AS k
    FROM coupons c, unnest(c.allowed_emails) AS t(e)
    WHERE c.status = 'publish' AND (c.expires_at IS NULL OR c.expires_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00')
)
SELECT u.user_id, l.code, l.discount_type,
       CASE WHEN l.discount_type = 'percent'
            THEN regexp_replace(regexp_replace(CAST(l.amount AS VARCHAR), '0+$', ''), '\\.$', '') || '%'
            ELSE CAST(l.amount AS VARCHAR) END AS discount_text,
       strftime(l.expires_at, '%d/%m/%Y') AS expires_text,
       l.usage_limit > 0 AND l.usage_count >= l.usage_limit AS fully_used
FROM users u JOIN listed l ON l.k = lower(u.email)
"""

SYNC_COUPON_EMAILS_SQL = _MATCH_CTE + """
, codes AS (
    SELECT profile_id, unnest(from_json(body, '{"data": [{"attributes": {"unique_code": "VARCHAR"}}]}').data).attributes.unique_code AS code
    FROM crm_coupon_pages WHERE http_status = 200 AND json_valid(body)
),
shop AS (
    SELECT lower(code) AS k, arg_min(coupon_id, coupon_id) AS coupon_id FROM coupons GROUP BY lower(code)
),
missing AS (
    SELECT s.coupon_id, m.email
    FROM matches m JOIN codes c ON c.profile_id = m.profile_id
    JOIN shop s ON s.k = lower(c.code)
    JOIN coupons cp ON cp.coupon_id = s.coupon_id
    WHERE c.code IS NOT NULL AND c.code <> '' AND NOT list_contains(cp.allowed_emails, m.email)
),
added AS (SELECT coupon_id, list_sort(list_distinct(list(email))) AS add FROM missing GROUP BY coupon_id)
SELECT c.coupon_id, c.code, c.allowed_emails AS old_emails, list_concat(c.allowed_emails, a.add) AS new_emails
FROM added a JOIN coupons c ON c.coupon_id = a.coupon_id
"""

REWARD_STATEMENT_SQL = _META_CTE + """
, live AS (
    SELECT lower(code) AS k, arg_min(coupon_id, coupon_id) AS coupon_id FROM coupons WHERE status <> 'trash' GROUP BY lower(code)
),
entries AS (
    SELECT user_id, unnest(range(len(earned_codes))) AS pos, unnest(earned_codes) AS code FROM users
),
kept AS (
    SELECT e.user_id, e.pos, e.code, c.amount, c.usage_count, c.expires_at
    FROM entries e JOIN live l ON l.k = lower(e.code) JOIN coupons c ON c.coupon_id = l.coupon_id
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY pos DESC) AS INTEGER) AS position, code, amount,
       coalesce(strftime(expires_at, '%d %b %Y'), 'Lifetime') AS expiry_text,
       CASE WHEN usage_count > 0 THEN 'USED'
            WHEN expires_at IS NOT NULL AND TIMESTAMPTZ '2025-01-01 00:00:00+00' > expires_at THEN 'EXPIRED'
            ELSE 'AVAILABLE' END AS status
FROM kept
"""

SYNC_REFERRAL_AMOUNTS_SQL = _META_CTE + """
, live AS (
    SELECT lower(code) AS k, arg_min(coupon_id, coupon_id) AS coupon_id FROM coupons WHERE status <> 'trash' GROUP BY lower(code)
)
SELECT u.user_id, c.coupon_id, c.code, c.amount AS old_amount, CAST(10 AS DECIMAL(18, 2)) AS new_amount
FROM users u JOIN live l ON l.k = lower(u.referral_code) JOIN coupons c ON c.coupon_id = l.coupon_id
WHERE u.referral_code IS NOT NULL AND c.amount <> 10
"""

# The throttle as a recursive scan: each user's distinct visits in (ts, id)
# order, carrying the start of the running 12-hour timer from row to row.
_THROTTLE_CTE = """
v AS (
    SELECT user_id, visit_id, ts, NOT coalesce(profile_lookup_failed, false) AS starts_timer,
           row_number() OVER (PARTITION BY user_id ORDER BY ts, visit_id) AS rn
    FROM (SELECT DISTINCT ON (visit_id) * FROM account_visits ORDER BY visit_id)
),
scan AS (
    SELECT user_id, rn, visit_id, ts, starts_timer, true AS accepted,
           CASE WHEN starts_timer THEN ts END AS timer
    FROM v WHERE rn = 1
    UNION ALL
    SELECT n.user_id, n.rn, n.visit_id, n.ts, n.starts_timer,
           s.timer IS NULL OR n.ts > s.timer + INTERVAL 12 HOUR,
           CASE WHEN (s.timer IS NULL OR n.ts > s.timer + INTERVAL 12 HOUR) AND n.starts_timer THEN n.ts ELSE s.timer END
    FROM scan s JOIN v n ON n.user_id = s.user_id AND n.rn = s.rn + 1
)
"""

THROTTLE_VISITS_SQL = "WITH RECURSIVE" + _THROTTLE_CTE + """
SELECT user_id, visit_id, ts, starts_timer FROM scan WHERE accepted
"""

BIRTHDAY_PROFILE_UPDATES_SQL = APPLY_BIRTHDAYS_SQL.replace(
    "SELECT p.user_id, u.birthdate AS old_birthdate, l.new_birthdate",
    "SELECT p.user_id, p.profile_id, json_object('data', json_object('type', 'profile', 'id', p.profile_id, "
    "'attributes', json_object('properties', json_object('Compleanno', l.new_birthdate))))::VARCHAR AS payload",
)

CRM_COUPON_SYNC_SQL = (
    _MATCH_CTE.replace("WITH pm AS", "WITH RECURSIVE pm AS", 1)
    + ","
    + _THROTTLE_CTE
    + SYNC_COUPON_EMAILS_SQL[len(_MATCH_CTE):]
    .replace(
        "FROM matches m JOIN codes c ON c.profile_id = m.profile_id",
        "FROM matches m JOIN codes c ON c.profile_id = m.profile_id\n"
        "    JOIN (SELECT DISTINCT user_id FROM scan WHERE accepted AND starts_timer) sy ON sy.user_id = m.user_id",
    )
    .replace(
        "SELECT c.coupon_id, c.code, c.allowed_emails AS old_emails, list_concat(c.allowed_emails, a.add) AS new_emails",
        "SELECT c.coupon_id, c.code, list_concat(c.allowed_emails, a.add) AS new_emails",
    )
)
