"""Micro-batches over the order status log whose results are published once each, whatever fails."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.sinks.manifests import latest_manifest, publish_manifest
from shoplens.sources.raw import RAW_SCHEMAS


@dataclass(frozen=True)
class StreamLedger:
    """What a stream has published under ``folder``: one manifest per micro-batch, the newest of which holds."""

    spark: SparkSession
    folder: str

    def published(self) -> dict[str, Any]:
        """Content of the newest manifest, empty before the first."""
        newest = latest_manifest(self.spark, self.folder + "/manifests")
        return newest[1] if newest else {}

    def new_folder(self, name: str) -> str:
        """A fresh folder for data that a manifest will name."""
        return f"{self.folder}/{name}/{uuid.uuid4().hex}"

    def apply(self, stream_id: str, batch_id: int, write: Callable[[dict[str, Any]], dict[str, Any]]) -> None:
        """Publish what ``write`` makes of the state so far, unless this micro-batch was published before.

        After a failure, Spark repeats the last micro-batch with the same rows and number.
        """
        before = self.published()
        if before.get("stream") == stream_id and before["batch"] >= batch_id:
            return
        publish_manifest(self.spark, self.folder + "/manifests", write(before) | {"stream": stream_id, "batch": batch_id})


def run_available(
    ledger: StreamLedger,
    source_dir: str,
    checkpoint: str,
    write: Callable[[DataFrame, dict[str, Any]], dict[str, Any]],
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Hand every ``completed`` row of the status-log files available now to ``write``, micro-batch by micro-batch.

    ``write`` gets the rows and what was published before, and returns what to publish. Returns the finished query.
    """
    spark = ledger.spark
    events = (
        spark.readStream.schema(RAW_SCHEMAS["order_status_log"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
        .where(F.col("status") == F.lit("completed"))
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        stream_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        ledger.apply(stream_id, batch_id, lambda before: write(batch, before))

    query = events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
