"""Reporting periods: date presets, comparison ranges and order tagging.

A period is a half-open day range ``[start, end_excl)`` on the site-local order
time. Ranges are resolved on the driver from parameters (they are constants of
the query), then tagged onto orders with a broadcast range join over a table
whose size is the number of requested periods.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PRESETS = (
    "today",
    "yesterday",
    "week_to_date",
    "last_week",
    "month_to_date",
    "last_month",
    "quarter_to_date",
    "last_quarter",
    "year_to_date",
    "last_year",
)

# Display names of the presets and comparison modes, as reports print them.
PRESET_NAMES = {
    "today": "Today",
    "yesterday": "Yesterday",
    "week_to_date": "Week to Date",
    "last_week": "Last Week",
    "month_to_date": "Month to Date",
    "last_month": "Last Month",
    "quarter_to_date": "Quarter to Date",
    "last_quarter": "Last Quarter",
    "year_to_date": "Year to Date",
    "last_year": "Last Year",
}
COMPARISON_NAMES = {"previous_period": "Previous Period", "previous_year": "Previous Year"}

ONE_DAY = dt.timedelta(days=1)

# Partition column of the typed order table (first day of the order's month).
MONTH_PARTITION = "order_month"


@dataclass(frozen=True)
class Period:
    period_id: str
    role: str
    start: dt.date
    end_excl: dt.date
    name: str = ""

    @property
    def last_day(self) -> dt.date:
        return self.end_excl - ONE_DAY


def _month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def _add_months(d: dt.date, months: int) -> dt.date:
    """First-of-month arithmetic: the month ``months`` away from ``d``'s month."""
    index = d.year * 12 + (d.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


def _quarter_start(d: dt.date) -> dt.date:
    return dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)


def _parse_date(value: object) -> dt.date | None:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        try:
            return dt.date.fromisoformat(value.strip())
        except ValueError:
            return None
    return None


def preset_range(
    preset: str, as_of: dt.date | str, custom_start: object = None, custom_end: object = None
) -> tuple[dt.date, dt.date]:
    """First and last day (inclusive) of a preset as of a site-local date.

    Weeks start on Monday. ``custom`` takes the given dates; a reversed custom
    range is kept (and is empty). A missing or unparsable custom date, or an
    unknown preset, falls back to month-to-date.
    """
    d = _parse_date(as_of)
    if d is None:
        raise ValueError(f"as_of is not a date: {as_of!r}")
    monday = d - dt.timedelta(days=d.weekday())
    if preset == "today":
        return d, d
    if preset == "yesterday":
        return d - ONE_DAY, d - ONE_DAY
    if preset == "week_to_date":
        return monday, d
    if preset == "last_week":
        return monday - dt.timedelta(days=7), monday - ONE_DAY
    if preset == "month_to_date":
        return _month_start(d), d
    if preset == "last_month":
        first = _add_months(d, -1)
        return first, _month_start(d) - ONE_DAY
    if preset == "quarter_to_date":
        return _quarter_start(d), d
    if preset == "last_quarter":
        this_q = _quarter_start(d)
        return _add_months(this_q, -3), this_q - ONE_DAY
    if preset == "year_to_date":
        return dt.date(d.year, 1, 1), d
    if preset == "last_year":
        return dt.date(d.year - 1, 1, 1), dt.date(d.year - 1, 12, 31)
    if preset == "custom":
        s, e = _parse_date(custom_start), _parse_date(custom_end)
        if s is not None and e is not None:
            return s, e
    return _month_start(d), d


def _minus_one_year(d: dt.date) -> dt.date:
    """Calendar year back, with 29 February becoming 1 March."""
    try:
        return d.replace(year=d.year - 1)
    except ValueError:
        return dt.date(d.year - 1, 3, 1)


def comparison_range(
    start: dt.date,
    last_day: dt.date,
    mode: str | None,
    custom_start: object = None,
    custom_end: object = None,
    equal_length: bool = False,
) -> tuple[dt.date, dt.date] | None:
    """Inclusive comparison range for a main range, or None for no comparison.

    ``previous_period`` for an N-day range runs from start - (N + 1) days to
    start - 1, one day longer than the main range, unless ``equal_length``.
    ``previous_year`` shifts both ends back one calendar year.
    """
    if mode == "previous_period":
        n_days = (last_day - start).days + 1
        back = n_days if equal_length else n_days + 1
        return start - dt.timedelta(days=back), start - ONE_DAY
    if mode == "previous_year":
        return _minus_one_year(start), _minus_one_year(last_day)
    if mode == "custom":
        s, e = _parse_date(custom_start), _parse_date(custom_end)
        if s is not None and e is not None:
            return s, e
    return None


def report_periods(
    period_id: str,
    start: dt.date | str,
    last_day: dt.date | str,
    comparison_mode: str | None = "previous_period",
    **comparison_args: object,
) -> list[Period]:
    """The current period and, when the mode yields one, its comparison period."""
    s, e = _parse_date(start), _parse_date(last_day)
    out = [Period(period_id, "current", s, e + ONE_DAY, range_name(s, e))]
    comp = comparison_range(s, e, comparison_mode, **comparison_args)
    if comp is not None:
        name = COMPARISON_NAMES.get(comparison_mode or "", range_name(*comp))
        out.append(Period(period_id, "comparison", comp[0], comp[1] + ONE_DAY, name))
    return out


def preset_report_periods(
    preset: str, as_of: dt.date | str, comparison_mode: str | None = "previous_period", **comparison_args: object
) -> list[Period]:
    """A preset's period (named as reports print it) and its comparison period."""
    first, last = preset_range(preset, as_of)
    periods = report_periods(preset, first, last, comparison_mode, **comparison_args)
    current = periods[0]
    named = Period(current.period_id, current.role, current.start, current.end_excl, PRESET_NAMES.get(preset, "Month to Date"))
    return [named, *periods[1:]]


def range_name(first: dt.date, last: dt.date) -> str:
    """Display name of a custom inclusive day range, e.g. 'Custom (Oct 01, 2024 - Dec 31, 2024)'."""
    return f"Custom ({first:%b %d, %Y} - {last:%b %d, %Y})"


def preset_periods(as_of: dt.date | str, presets: Sequence[str] = PRESETS) -> list[Period]:
    """One current-role period per preset, keyed by the preset and carrying its display name."""
    out = []
    for p in presets:
        first, last = preset_range(p, as_of)
        out.append(Period(p, "current", first, last + ONE_DAY, PRESET_NAMES.get(p, "Month to Date")))
    return out


PERIOD_SCHEMA = "period_id string, role string, start date, end_excl date, name string"


def periods_frame(spark: SparkSession, periods: Iterable[Period]) -> DataFrame:
    """The periods as a small DataFrame (one row per period)."""
    rows = [(p.period_id, p.role, p.start, p.end_excl, p.name) for p in periods]
    return spark.createDataFrame(rows, PERIOD_SCHEMA)


def _bounds(periods: Sequence[Period]) -> tuple[dt.date, dt.date]:
    return min(p.start for p in periods), max(p.end_excl for p in periods)


def tag_periods(orders: DataFrame, periods: Sequence[Period], ts_col: str = "order_ts") -> DataFrame:
    """Orders joined to every period that contains them (an order may get several).

    The overall date bounds are applied as literal filters first, so they reach
    the scan; the per-period test is a broadcast range join against the small
    period table.
    """
    periods = list(periods)
    if not periods:
        raise ValueError("at least one period is required")
    spark = orders.sparkSession
    lo, hi = _bounds(periods)
    ts = F.col(ts_col)
    lo_ts = F.lit(dt.datetime.combine(lo, dt.time())).cast("timestamp_ntz")
    hi_ts = F.lit(dt.datetime.combine(hi, dt.time())).cast("timestamp_ntz")
    bounded = orders.where((ts >= lo_ts) & (ts < hi_ts))
    if MONTH_PARTITION in orders.columns:
        # typed order tables are partitioned by month: prune whole partitions
        month = F.col(MONTH_PARTITION)
        bounded = bounded.where((month >= F.lit(lo.replace(day=1))) & (month <= F.lit(hi)))
    table = periods_frame(spark, periods).select("period_id", "role", "start", "end_excl")
    p_start = F.col("start").cast("timestamp_ntz")
    p_end = F.col("end_excl").cast("timestamp_ntz")
    return bounded.join(F.broadcast(table), (ts >= p_start) & (ts < p_end), "inner")


def period_keys(spark: SparkSession, periods: Sequence[Period]) -> DataFrame:
    """Small (period_id, role, start, end_excl) table to left-join report rows onto."""
    return periods_frame(spark, periods).select("period_id", "role", "start", "end_excl")


def one_period_id(periods: Sequence[Period]) -> Sequence[Period]:
    """``periods`` if they share one id; raises otherwise, for reports that have no column to tell ids apart."""
    ids = {p.period_id for p in periods}
    if len(ids) > 1:
        raise ValueError(f"this report takes one period id, not {sorted(ids)}")
    return periods
