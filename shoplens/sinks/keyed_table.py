"""Tables that grow by small batches and are looked up by key without reading all of them.

Rows lie in folders by key block: a range of ids for whole-number keys, so that rows of
one time lie together, and a hash for text keys, with as many blocks as the rows need. A lookup reads only the blocks of the keys
it is given. Every batch adds one part; when there are many parts of one size, they are
merged into one of the next, so that a row is rewritten only a few times however
long the table grows.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

IDS_PER_BLOCK = 1_000_000
TEXTS_PER_BLOCK = 100_000
MOST_TEXT_BLOCKS = 1024
PARTS_TO_MERGE = 8
# A lookup of keys in more blocks than this reads the table as a whole and lets the join pick the rows.
MOST_LISTED_BLOCKS = 2048
_BLOCK = "key_block"


@dataclass(frozen=True)
class KeyedTable:
    """A version of a keyed table: its ``folder``, ``schema``, ``key`` column and ``parts``.

    A part has a name, a size class and, for text keys, its number of blocks.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: str
    parts: tuple[tuple[str, int, int], ...] = ()

    def _by_range(self) -> bool:
        return isinstance(self.schema[self.key].dataType, (LongType, IntegerType))

    def _block(self, blocks: int) -> Column:
        key = F.col(self.key)
        block = F.floor(key / IDS_PER_BLOCK) if self._by_range() else F.pmod(F.xxhash64(key), F.lit(blocks))
        return block.cast("long")

    def _write(self, rows: DataFrame, size: int) -> tuple[str, int, int]:
        name = uuid.uuid4().hex
        blocks = 0 if self._by_range() else min(MOST_TEXT_BLOCKS, rows.count() // TEXTS_PER_BLOCK + 1)
        placed = rows.select(*self.schema.names).withColumn(_BLOCK, self._block(blocks)).hint("rebalance", _BLOCK)
        placed.write.mode("errorifexists").partitionBy(_BLOCK).parquet(f"{self.folder}/part={name}")
        return name, size, blocks

    def _read(self) -> DataFrame:
        stored = StructType([*self.schema.fields, StructField("part", StringType()), StructField(_BLOCK, LongType())])
        if not self.parts:
            return self.spark.createDataFrame([], stored)
        paths = [f"{self.folder}/part={part[0]}" for part in self.parts]
        return self.spark.read.schema(stored).option("basePath", self.folder).parquet(*paths)

    def read(self) -> DataFrame:
        """All rows."""
        return self._read().select(*self.schema.names)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """The rows whose key is in the first column of ``keys``."""
        wanted = keys.select(F.col(keys.columns[0]).alias(self.key)).distinct()
        found = self.spark.createDataFrame([], self.schema)
        for blocks in sorted({part[2] for part in self.parts}):
            rows = replace(self, parts=tuple(part for part in self.parts if part[2] == blocks))._read()
            if blocks != 1:
                listed = [r[0] for r in wanted.select(self._block(blocks)).distinct().limit(MOST_LISTED_BLOCKS + 1).collect()]
                rows = rows.where(F.col(_BLOCK).isin(listed)) if len(listed) <= MOST_LISTED_BLOCKS else rows
            found = found.unionByName(rows.select(*self.schema.names))
        return found.join(wanted, self.key, "left_semi").select(*self.schema.names)

    def appended(self, rows: DataFrame) -> KeyedTable:
        """The version of the table that also has ``rows``; this version stays readable."""
        parts = [*self.parts, self._write(rows, 0)]
        size = 0
        while len(same := [part for part in parts if part[1] == size]) >= PARTS_TO_MERGE:
            merged = self._write(replace(self, parts=tuple(same)).read(), size + 1)
            parts = [part for part in parts if part[1] != size] + [merged]
            size += 1
        return replace(self, parts=tuple(parts))


def keyed_table(rows: DataFrame, key: str, folder: str) -> KeyedTable:
    """Write ``rows`` as a new keyed table under ``folder``. Rows without a key can't be looked up."""
    return KeyedTable(rows.sparkSession, folder, rows.schema, key).appended(rows)
