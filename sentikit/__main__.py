"""Command-line entry: featurize, train end to end, or score reviews.

    spark-submit --py-files sentikit.zip sentikit/__main__.py train --input reviews.csv --output out/
    python -m sentikit featurize --input reviews.parquet --output features/
    python -m sentikit score --model out/models/word2vec --input new_reviews.csv --output predictions/

Inputs ending in ``.csv`` are read as header CSV, all strings, with a
doubled quote as a literal quote (add ``--multiline`` when quoted fields
hold line breaks); anything else is read as Parquet.  The session comes from
``SparkSession.builder``, so master, memory and ``spark.checkpoint.dir`` are
set the usual way (spark-submit options or spark-defaults).
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentikit.plans import jobs
from sentikit.sources.csv_files import read_csv_files
from sentikit.sources.csv_io import read_csv_lines
from sentikit.sources.models import load_model


def read_input(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    if path.lower().endswith(".csv"):
        if multiline:
            return read_csv_files(spark, path)
        return read_csv_lines(spark, path)
    return spark.read.parquet(path)


def with_review_id(df: DataFrame) -> DataFrame:
    """CSV uploads may lack an id; number rows so predictions can be matched back."""
    if "review_id" in df.columns:
        return df.withColumn("review_id", F.col("review_id").cast("long"))
    return df.withColumn("review_id", F.monotonically_increasing_id())


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sentikit", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("featurize", "train", "score"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--input", required=True)
        cmd.add_argument("--output", required=True)
        cmd.add_argument("--multiline", action="store_true")
        if name == "score":
            cmd.add_argument("--model", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"sentikit-{args.command}").getOrCreate()
    data = with_review_id(read_input(spark, args.input, args.multiline))
    if args.command == "featurize":
        counts, nulls = jobs.featurize_reviews_job(spark, data, args.output)
        nulls.show(truncate=False)
        counts.orderBy("feature_set", "label").show(truncate=False)
    elif args.command == "train":
        results = jobs.end_to_end_training_job(spark, data, args.output, run_id=uuid.uuid4().hex)
        results.show(truncate=False)
    else:
        model = load_model(args.model)
        if "received_at" not in data.columns:
            data = data.withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
        scored = jobs.batch_scoring(model, data, args.output)
        scored.groupBy("predicted_sentiment").count().show(truncate=False)


if __name__ == "__main__":
    main()
