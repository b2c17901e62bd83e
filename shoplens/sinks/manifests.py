"""Small numbered files that say which folders make up a published table or set of tables.

Data goes to new folders first; a manifest then publishes them all at once. Readers
follow the newest manifest, so a run that stops half-way changes nothing for them.
One writer at a time may publish to a folder.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

_SUFFIX = ".json"


def _file_system(spark: SparkSession, folder: str) -> tuple[Any, Any]:
    """The folder's file system, and the constructor of its paths."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def latest_manifest(spark: SparkSession, folder: str) -> tuple[int, dict[str, Any]] | None:
    """Number and content of the newest manifest in ``folder``, or None if nothing has been published."""
    fs, path = _file_system(spark, folder)
    if not fs.exists(path(folder)):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(path(folder))]
    numbers = [int(name.removesuffix(_SUFFIX)) for name in names if name.removesuffix(_SUFFIX).isdigit()]
    if not numbers:
        return None
    stream = fs.open(path(f"{folder}/{max(numbers)}{_SUFFIX}"))
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return max(numbers), json.loads(text)


def publish_manifest(spark: SparkSession, folder: str, content: dict[str, Any]) -> int:
    """Publish ``content`` under the next number; it is there as a whole or not at all. Returns the number."""
    fs, path = _file_system(spark, folder)
    newest = latest_manifest(spark, folder)
    number = newest[0] + 1 if newest else 0
    draft = path(f"{folder}/_draft-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(json.dumps(content).encode()))
    finally:
        stream.close()
    if not fs.rename(draft, path(f"{folder}/{number}{_SUFFIX}")):
        raise RuntimeError(f"manifest {number} in {folder} could not be published")
    return number
