"""A uniform shuffle of rows into shards of exact sizes.

Any order of the rows is equally likely, and so is any choice of rows for a shard.
That needs no global sort: first the number of rows that each source partition sends
to each shard is drawn, as it would come out of such a shuffle; then every partition
permutes its own rows and deals them out by these numbers; then every shard permutes
what it received. The matrix of numbers follows the multivariate hypergeometric law.
It is drawn by halving: a block of partitions knows how many rows it owes to each
shard, and a draw says how many of them come from its first half.

Random choices are hashes of a seed and a row's or block's number, so that a task that
runs again makes the same choices. Only DataFrame functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ranking import rank_within
from shoplens.operators.sizing import broadcast_if_small
from shoplens.session import materialize, new_version_dir

SHARDS = 8
# Counts further than this many standard deviations from the likeliest one have a chance below 1e-30.
_REACH = 12
_SPREAD_FROM = 1 << 6


def _uniform(*parts: Column | int | str) -> Column:
    """A number from 0 to below 1 that depends on ``parts`` alone."""
    bits = F.shiftrightunsigned(F.xxhash64(*[p if isinstance(p, Column) else F.lit(p) for p in parts]), 11)
    return bits.cast("double") * F.lit(2.0**-53)


def hypergeometric(good: Column, bad: Column, sample: Column, uniform: Column) -> Column:
    """How many of ``sample`` rows, drawn without putting back from ``good + bad``, are good.

    The chance of each count follows from that of its neighbour, so the counts are tried
    from the likeliest one upwards and then downwards until their chances add up to ``uniform``.
    """
    total = (good + bad).cast("double")
    low, high = F.greatest(F.lit(0), sample - bad), F.least(sample, good)
    share = good / F.greatest(total, F.lit(1.0))
    start = F.least(high, F.greatest(low, F.floor((sample + 1) * ((good + 1) / (total + 2)))))
    variance = sample * share * (1 - share) * (total - sample) / F.greatest(total - 1, F.lit(1.0))
    reach = (F.ceil(F.sqrt(F.greatest(variance, F.lit(0.0))) * _REACH) + 40).cast("bigint")
    top, bottom = F.least(high, start + reach), F.greatest(low, start - reach)

    def more(k: Column) -> Column:  # chance of k over that of k - 1
        return ((good - k + 1).cast("double") * (sample - k + 1)) / (k.cast("double") * (bad - sample + k))

    def fewer(k: Column) -> Column:  # chance of k over that of k + 1
        return ((k + 1).cast("double") * (bad - sample + k + 1)) / ((good - k).cast("double") * (sample - k))

    upwards = F.when(top > start, F.sequence(start + 1, top)).otherwise(F.array().cast("array<bigint>"))
    downwards = F.when(start > bottom, F.sequence(start - 1, bottom)).otherwise(F.array().cast("array<bigint>"))

    def state(chance: Column, rest: Column, found: Column) -> Column:
        return F.struct(chance.alias("chance"), rest.alias("rest"), found.alias("found"))

    def walk(ratio, first: Column, counts: Column) -> Column:
        """Subtract the chances of ``counts`` from ``rest``; ``found`` is the count that takes it below 0."""

        def step(s: Column, k: Column) -> Column:
            chance = s["chance"] * ratio(k)
            rest = s["rest"] - chance
            return state(chance, rest, F.when(s["found"].isNull() & (rest < 0), k).otherwise(s["found"]))

        return F.aggregate(counts, first, step)

    one = F.lit(1.0)
    sums = [walk(r, state(one, F.lit(0.0), F.lit(0).cast("bigint")), c)["rest"] for r, c in ((more, upwards), (fewer, downwards))]
    target = uniform * (1 - sums[0] - sums[1]) - 1
    above = walk(more, state(one, target, F.when(target < 0, start)), upwards)
    below = walk(fewer, state(one, above["rest"], above["found"]), downwards)
    return F.coalesce(below["found"], start)


def _split(owed: Column, rows: Column, seed: int, block: Column) -> Column:
    """How many of the rows that a block owes to each shard come from its first half, which has ``rows`` rows."""

    def step(s: Column, count: Column) -> Column:
        drawn = hypergeometric(count, s["later"] - count, s["open"], _uniform(seed, block, F.size(s["drawn"])))
        # a struct around the draw, so that it is made once
        return F.transform(
            F.array(drawn),
            lambda d: F.struct(
                F.concat(s["drawn"], F.array(d)).alias("drawn"), (s["open"] - d).alias("open"), (s["later"] - count).alias("later")
            ),
        )[0]

    total = F.aggregate(owed, F.lit(0).cast("bigint"), lambda a, b: a + b)
    first = F.struct(F.array().cast("array<bigint>").alias("drawn"), rows.alias("open"), total.alias("later"))
    return F.aggregate(owed, first, step)["drawn"]


def communication_matrix(sizes: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """How many rows each source partition sends to each shard: ``source`` and ``counts``, one number per shard.

    ``sizes`` has ``source`` and its number of rows ``n``. Shard sizes are at most one apart, the larger ones first.
    """
    n = F.aggregate("blocks", F.lit(0).cast("bigint"), lambda a, b: a + b["n"])
    shard_size = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.floor(n / shards).cast("bigint") + (s < n % shards).cast("bigint"),
    )
    blocks = sizes.agg(F.array_sort(F.collect_list(F.struct("source", F.col("n").cast("bigint").alias("n")))).alias("blocks"))
    blocks = blocks.select("blocks", shard_size.alias("counts"), F.lit(1).cast("bigint").alias("block"))
    partitions = sizes.count()
    for level in range(math.ceil(math.log2(max(1, partitions)))):
        if 1 << level == _SPREAD_FROM:
            blocks = blocks.repartition("block")
        half = F.ceil(F.size("blocks") / 2).cast("int")
        first = F.slice("blocks", 1, half)
        rows = F.aggregate(first, F.lit(0).cast("bigint"), lambda a, b: a + b["n"])
        drawn = materialize(
            blocks.select("*", first.alias("first"), _split(F.col("counts"), rows, seed, F.col("block")).alias("drawn"))
        )
        halves = F.array(
            F.struct(F.col("first").alias("blocks"), F.col("drawn").alias("counts"), (F.col("block") * 2).alias("block")),
            F.struct(
                F.expr("slice(blocks, size(first) + 1, size(blocks))").alias("blocks"),
                F.zip_with("counts", "drawn", lambda a, b: a - b).alias("counts"),
                (F.col("block") * 2 + 1).alias("block"),
            ),
        )
        blocks = drawn.select(F.inline(halves)).filter(F.size("blocks") > 0)
    return blocks.select(F.get("blocks", F.lit(0))["source"].alias("source"), "counts").filter(F.col("source").isNotNull())


def shuffle_into_shards(rows: DataFrame, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the place in its shard (gapless from 0), in uniformly random order.

    Shard sizes are at most one apart. Equal rows count one by one. Columns named ``shard`` or ``slot``
    are replaced; all others stay as they are. An empty table gives an empty result.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    numbered = materialize(
        rows.select(
            F.struct(*[F.col(f"`{c}`") for c in kept]).alias("content"),
            F.spark_partition_id().alias("source"),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    places = numbered.select("source", "number")
    matrix = materialize(communication_matrix(places.groupBy("source").agg(F.count(F.lit(1)).alias("n")), shards, seed))
    dealt = rank_within(places, ["source"], [F.xxhash64(F.lit(seed), F.lit("deal"), "number"), F.col("number")], "turn")
    ends = F.transform(
        F.sequence(F.lit(1), F.lit(shards)),
        lambda s: F.aggregate(F.slice("counts", 1, s), F.lit(0).cast("bigint"), lambda a, b: a + b),
    )
    bounds = matrix.select("source", ends.alias("ends"))
    shard = F.size(F.filter("ends", lambda end: end < F.col("turn")))
    sent = dealt.join(broadcast_if_small(bounds), "source").select("number", shard.alias("shard"))
    order = [F.xxhash64(F.lit(seed), F.lit("mix"), "number"), F.col("number")]
    placed = rank_within(sent, ["shard"], order, "slot").withColumn("slot", F.col("slot").cast("bigint") - 1)
    return numbered.select("content", "number").join(placed, "number").select("content.*", "shard", "slot")


def shard_documents(
    docs: DataFrame, shards: int = SHARDS, seed: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Shard and slot of every document, with its size and checksum for checking the shards' files.

    Columns: the id, ``size`` (UTF-8 bytes of the text, plus 1), ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard``.
    The law is ``rows``: all shards hold equally many documents, or one more. ``grown_shard`` is null, since one more shard
    means a new shuffle. A null text counts as empty. Rows repeated under one id are placed one by one. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col), (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = shuffle_into_shards(rows, shards, seed)
    return placed.select(
        id_col, "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def write_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 0, slots_per_file: int = 1_000_000) -> str:
    """Write whole documents to one folder per shard, in slot order within each file; returns the folder above them."""
    path = new_version_dir(docs.sparkSession, "shards")
    placed = shuffle_into_shards(docs, shards, seed).withColumn("part", F.floor(F.col("slot") / slots_per_file))
    files = placed.repartition("shard", "part").sortWithinPartitions("shard", "part", "slot").drop("part")
    files.write.mode("errorifexists").partitionBy("shard").parquet(path)
    return path
