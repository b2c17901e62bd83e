"""Column expressions shared by the operators (all built-in Spark functions)."""

from shoplens.functions.columns import (
    card_like,
    keyed_code,
    lower_or_none,
    parse_bool_yes,
    parse_epoch_instant,
    parse_int,
    parse_long,
    parse_money,
    parse_truncated_long,
    pct_change,
    serialized_list,
    share,
)

__all__ = [
    "card_like",
    "keyed_code",
    "lower_or_none",
    "parse_bool_yes",
    "parse_epoch_instant",
    "parse_int",
    "parse_long",
    "parse_money",
    "parse_truncated_long",
    "pct_change",
    "serialized_list",
    "share",
]
