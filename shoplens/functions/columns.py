"""Typed-on-read parsing and report arithmetic as Spark column expressions.

Raw attributes arrive as text. Every parser here is total: malformed text gives
NULL (or the documented default) instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
_WIDE = DecimalType(38, 10)
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

# A plain decimal number: optional minus, digits, optional point and digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
PLAIN_INTEGER = r"^-?[0-9]+$"

# A PHP-serialised list of strings, e.g. a:1:{i:0;s:15:"ann@example.com";}.
# Each element is s:LEN:"text"; followed by the next index or the closing brace.
_SERIALIZED_ELEMENT = r's:[0-9]+:"(.*?)";(?=i:[0-9]+;|\}$)'

# Words that mark a payment gateway as a card gateway, matched as substrings of
# the lower-cased display title and of the lower-cased gateway id.
CARD_TITLE_WORDS = ("credit", "debit", "payplug", "amex", "american express")
CARD_ID_WORDS = ("credit", "debit", "payplug", "amex", "american_express")
CARD_METHOD_ID = "all_credit_cards_combined"
CARD_TITLE = "Credit / Debit Card (All Types)"


def _text(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_money(c: Column | str, default: object = None) -> Column:
    """Plain decimal text rounded half-up to cents; anything else gives ``default``."""
    text = _text(c)
    parsed = F.round(text.try_cast(_WIDE), 2).try_cast(MONEY)
    value = F.when(text.rlike(PLAIN_DECIMAL), parsed)
    return value if default is None else F.coalesce(value, F.lit(default).cast(MONEY))


def parse_long(c: Column | str) -> Column:
    """Integer text as a long, NULL when it is not a plain integer."""
    text = _text(c)
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast("bigint"))


def parse_int(c: Column | str, default: int | None = None) -> Column:
    """Integer text as an int (NULL when not a plain integer, or ``default``)."""
    text = _text(c)
    value = F.when(text.rlike(PLAIN_INTEGER), text.try_cast("int"))
    return value if default is None else F.coalesce(value, F.lit(default))


def parse_truncated_long(c: Column | str) -> Column:
    """Decimal text truncated toward zero (``2.5`` gives 2); NULL when malformed."""
    text = _text(c)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(_WIDE).try_cast("bigint"))


def parse_bool_yes(c: Column | str) -> Column:
    """True iff the text is exactly ``yes``; missing counts as false."""
    return F.coalesce(_text(c) == F.lit("yes"), F.lit(False))


def parse_epoch_instant(c: Column | str) -> Column:
    """Epoch seconds as a UTC instant; NULL for '', missing text or an instant outside the years 1 to 9999."""
    seconds = parse_long(c)
    return F.timestamp_seconds(F.when(seconds.between(*_EPOCH_RANGE), seconds))


def serialized_list(c: Column | str) -> Column:
    """Strings of a PHP-serialised list in list order; empty when missing or not a list."""
    text = _text(c)
    is_list = text.rlike(r"^a:[0-9]+:\{")
    elements = F.regexp_extract_all(text, F.lit(_SERIALIZED_ELEMENT), 1)
    return F.when(is_list, elements).otherwise(F.array().cast("array<string>"))


def lower_or_none(c: Column | str) -> Column:
    """Lower-cased identity text; NULL and '' both mean no identity."""
    lowered = F.lower(_text(c))
    return F.when(lowered != F.lit(""), lowered)


def share(part: Column, whole: Column, places: int = 1) -> Column:
    """round(100 * part / whole, places) half-up in decimal, as a double; 0 unless whole > 0."""
    ratio = part.cast(_WIDE) * F.lit(100) / whole.cast(_WIDE)
    return F.when(whole > 0, F.round(ratio, places)).otherwise(F.lit(0)).cast("double")


def pct_change(current: Column, previous: Column) -> Column:
    """Period-over-period change in percent, one decimal.

    round((cur - prev) / prev * 100, 1); when prev is 0 it is 100 if cur > 0,
    else 0. A negative base flips the sign, as plain arithmetic does.
    """
    cur = current.cast(_WIDE)
    prev = previous.cast(_WIDE)
    ratio = F.round((cur - prev) * F.lit(100) / prev, 1)
    return (
        F.when(prev == 0, F.when(cur > 0, F.lit(100)).otherwise(F.lit(0)))
        .otherwise(ratio)
        .cast("double")
    )


def card_like(gateway_id: Column, title: Column) -> Column:
    """True for gateways that the payment mix folds into one card row."""
    t = F.lower(F.coalesce(title, F.lit("")))
    i = F.lower(F.coalesce(gateway_id, F.lit("")))
    hits = [t.contains(w) for w in CARD_TITLE_WORDS] + [i.contains(w) for w in CARD_ID_WORDS]
    out = hits[0]
    for h in hits[1:]:
        out = out | h
    return out


def keyed_code(key: str, kind: str, entity: Column, attempt: Column, length: int) -> Column:
    """A stable pseudo-random code of ``length`` characters from A-Z and 0-9.

    The code is the last ``length`` base-36 digits of SHA-256 over
    ``key:kind:entity:attempt``, so a retried task computes the same code and a
    different key gives unrelated codes.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), entity.cast("string"), attempt.cast("string")), 256)
    # 60 bits of the digest hold about 11.6 base-36 digits, enough for 8.
    digits = F.conv(F.substring(digest, 1, 15), 16, 36)
    return F.upper(F.lpad(F.substring(digits, -length, length), length, "0"))


def format_utc(ts: Column, pattern: str, session_time_zone: str) -> Column:
    """An instant formatted as UTC wall time, whatever the session time zone."""
    local = ts.cast("timestamp_ntz")
    utc = F.convert_timezone(F.lit(session_time_zone), F.lit("UTC"), local)
    return F.date_format(utc, pattern)
