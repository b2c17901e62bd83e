"""Unique coupon codes from a keyed hash, with collision retries.

A code is a pure function of (secret key, kind, entity id, attempt), so a
retried task or a rerun issues the same code. Candidates that collide with an
existing code, with a code assigned in an earlier round or with each other
(the lowest entity id keeps it) move to the next attempt. Each round touches
only the entities still without a code.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.columns import keyed_code
from shoplens.session import materialize

_CODE_CHARACTERS = 36


@dataclass(frozen=True)
class CodesInUse:
    """Codes that may not be issued again, for a source that can look them up.

    ``among`` takes candidates with a ``code_key`` column (lower-cased codes) and returns at least those of them in
    use, in the same column; ``count`` gives the number of all codes in use.
    """

    among: Callable[[DataFrame], DataFrame]
    count: Callable[[], int]


def _listed(keys: DataFrame) -> CodesInUse:
    taken = keys.select("code_key").distinct()
    return CodesInUse(lambda candidates: taken, taken.count)


def assign_unique_codes(
    entities: DataFrame,
    id_col: str,
    taken_keys: DataFrame | CodesInUse,
    key: str,
    kind: str,
    length: int,
    prefix: str = "",
) -> DataFrame:
    """(id, code) for every distinct entity id; codes unique ignoring case.

    ``taken_keys`` has one column ``code_key`` of lower-cased codes already in
    use, or looks them up. Raises if there are fewer codes of this length than entities and codes in use.
    """
    taken = taken_keys if isinstance(taken_keys, CodesInUse) else _listed(taken_keys)
    pending = entities.select(id_col).distinct().withColumn("attempt", F.lit(0))
    assigned: DataFrame | None = None
    first = True
    while True:
        cand = pending.withColumn(
            "code", F.concat(F.lit(prefix), keyed_code(key, kind, F.col(id_col), F.col("attempt"), length))
        ).withColumn("code_key", F.lower("code"))
        free = cand.join(taken.among(cand.select("code_key")), "code_key", "left_anti")
        if assigned is not None:
            free = free.join(assigned.select("code_key"), "code_key", "left_anti")
        owners = free.groupBy("code_key").agg(F.min(id_col).alias("_owner"))
        winners = free.join(owners, "code_key").where(F.col(id_col) == F.col("_owner")).select(id_col, "code", "code_key")
        winners = materialize(winners)
        assigned = winners if assigned is None else materialize(assigned.unionByName(winners))
        pending = (
            pending.join(winners.select(id_col), id_col, "left_anti")
            .withColumn("attempt", F.col("attempt") + 1)
        )
        if pending.isEmpty():
            return assigned.select(id_col, "code")
        if first and pending.count() + assigned.count() + taken.count() > _CODE_CHARACTERS**length:
            raise RuntimeError(f"there are too few {kind} codes of {length} characters")
        first = False
