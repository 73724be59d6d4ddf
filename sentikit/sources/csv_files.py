"""CSV files whose quoted fields hold line breaks, each large file read by several tasks.

Spark's own multi-line reader gives a whole file to one task, since a line
break may or may not end a record.  Here the files are read as text lines,
which Spark splits at any line, the lines are numbered from the counts of the
spans before them, and the quote scan for uploaded files tells which lines
form a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentikit.session import saved_table
from sentikit.sources.uploads import BLOCK_LINES, position, upload_records


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """file_id, line_no (from 1) and line of every line of the text files under ``path``.

    Each task reads spans of files and its rows keep their order, so a line's
    number is its place in its span plus the lines of the file's earlier spans.
    There is one span per ``spark.sql.files.maxPartitionBytes`` of a file, so
    the window over a file's spans stays small.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    text = text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("span"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )
    text = saved_table(text, "text_lines")  # read twice, and spans may differ between two reads of the files
    spans = text.groupBy("file", "span").agg(F.min("row").alias("first_row"), F.count(F.lit(1)).alias("n_lines"))
    of_file = Window.partitionBy("file")
    earlier = of_file.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        "file",
        "span",
        F.min("first_row").over(of_file).alias("file_id"),
        (F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)) - F.col("first_row") + 1).alias("shift"),
    )
    return text.join(spans, ["file", "span"]).select("file_id", (F.col("row") + F.col("shift")).alias("line_no"), "line")


def read_csv_files(
    spark: SparkSession, path: str, columns: list[str] | None = None, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """The records of the CSV files under ``path`` as text columns, line breaks in quotes kept.

    Every file starts with a header, and its columns are found by name,
    ignoring case; a file without one of them gives nulls.  ``columns`` defaults
    to the names in the header of one of the files, nameless columns left out
    and repeated names read once.  Empty fields and missing ones at the end of a
    record are null, and fields beyond the header are dropped.
    """
    records = upload_records(file_lines(spark, path), block_lines).select("file_id", "record", "fields")
    records = saved_table(records, "csv_records")
    headers = records.where("record = 1")
    if columns is None:
        first = headers.orderBy("file_id").first()
        names = [name for name in first["fields"] if name] if first else []
        columns = list({name.lower(): name for name in reversed(names)}.values())[::-1]
    names = F.transform("fields", lambda name: F.coalesce(name, F.lit("")))
    places = headers.select("file_id", F.array(*[position(names, c.lower()) for c in columns]).alias("places"))
    data = records.where("record > 1").join(places, "file_id")
    return data.select(*[F.get("fields", F.get("places", F.lit(i))).alias(c) for i, c in enumerate(columns)])
