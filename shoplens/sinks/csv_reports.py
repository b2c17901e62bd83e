"""CSV report files: a title block, then sections of quoted rows.

The report is a DataFrame of numbered lines, built with JVM-side string functions.
Each file of up to a million lines is sorted and written by a task of its own and then
moved to its name, so a long report is several files in order, none of them too long for
a spreadsheet. Fields are
quoted the way common spreadsheet exports quote them: when they contain a
comma, quote, backslash or whitespace. The first line starts with a UTF-8 byte
order mark so spreadsheet tools detect the encoding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import new_version_dir

LINES_PER_FILE = 1_000_000
BOM = "\ufeff"  # UTF-8 byte order mark, written before the first line


def csv_field(c: Column) -> Column:
    """One CSV field: quoted (with doubled quotes) when it needs quoting; NULL as empty."""
    text = F.coalesce(c.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.when(text.rlike(r'[,"\\\s]'), quoted).otherwise(text)


def csv_line(*fields: Column) -> Column:
    """Several fields as one CSV line."""
    return F.concat_ws(",", *[csv_field(f) for f in fields])


def literal_lines(spark: SparkSession, section: int, rows: Sequence[Sequence[str]], bom: bool = False) -> DataFrame:
    """Fixed lines (titles, headers, blanks) as (section, row, line).

    With ``bom`` the first line starts with the byte order mark, outside any
    quotes; use it for the report's first section.
    """
    data = [(section, i, list(r)) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, "section int, row int, fields array<string>").coalesce(1)
    line = F.when(F.size("fields") == 0, F.lit("")).otherwise(
        F.concat_ws(",", F.transform("fields", lambda x: csv_field(x)))
    )
    if bom:
        line = F.when(F.col("row") == 0, F.concat(F.lit(BOM), line)).otherwise(line)
    return df.select("section", "row", line.alias("line"))


def plain_number(c: Column) -> Column:
    """A number as a spreadsheet export prints it: 200.0 as 200, 34.50 as 34.5."""
    text = c.cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(text, "0+$", ""), r"\.$", "")
    return F.when(text.contains("."), trimmed).otherwise(text)


def write_report_files(
    lines: DataFrame, folder: str | None, file_name: str, lines_per_file: int = LINES_PER_FILE
) -> list[str]:
    """Write (section, row, line) rows in this order as UTF-8 text; returns the paths of the files in order.

    The first file has the given name. Rows from ``lines_per_file`` on, which only the last section may have, go on in
    files numbered from 2: put end to end, the files are the report.
    """
    spark = lines.sparkSession
    target_dir = folder or new_version_dir(spark, "reports")
    staging = target_dir + "/_staging"
    numbered = lines.withColumn("file", F.floor(F.col("row") / lines_per_file).cast("int"))
    in_order = numbered.repartition("file").sortWithinPartitions("file", "section", "row")
    in_order.select("file", F.col("line").alias("value")).write.mode("errorifexists").partitionBy("file").text(staging)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(staging).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    numbers = [s.getPath().getName() for s in fs.listStatus(path(staging))]
    stem, dot, ending = file_name.rpartition(".")
    written = []
    for number in sorted(int(name.removeprefix("file=")) for name in numbers if name.startswith("file=")):
        parts = [s.getPath() for s in fs.listStatus(path(f"{staging}/file={number}")) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"lines of one report file lie in {len(parts)} files under {staging}")
        written.append(f"{target_dir}/{file_name if not number else f'{stem}-{number + 1}{dot}{ending}'}")
        if not fs.rename(parts[0], path(written[-1])):
            raise RuntimeError(f"{written[-1]} could not be written")
    return written
