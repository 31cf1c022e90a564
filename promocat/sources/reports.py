"""Report documents: diff summaries and publish metadata, stored as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promocat.operators.fields import run_time

SUMMARY_COUNTS = ["added", "removed", "changed", "current_total", "previous_total"]


def write_summaries(summary: DataFrame, root: str) -> None:
    """Write one JSON document per (diff_date, run_id) with a ``counts`` struct.

    Dynamic partition overwrite replaces exactly the dates and runs present.
    """
    docs = summary.select("diff_date", "run_id", "status", "prev_snapshot_date",
                          F.struct(*SUMMARY_COUNTS).alias("counts"))
    (docs.repartition("diff_date", "run_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("diff_date", "run_id").json(root))


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Read the summary documents back with their declared layout."""
    schema = ("status string, prev_snapshot_date date, counts struct<added: bigint, removed: bigint, "
              "changed: bigint, current_total: bigint, previous_total: bigint>, diff_date date, run_id string")
    return spark.read.schema(schema).json(root)


def write_publish_metadata(choice: DataFrame, root: str) -> None:
    """Write publish metadata (time, count, QA flag) under ``<root>/bank_id=<bank>/``.

    Only banks with a passing run are written, and dynamic partition overwrite
    touches only their folders, so a bank whose newest run failed keeps the
    metadata of its last published run.
    """
    meta = choice.filter(F.col("published_run_id").isNotNull()).select(
        "bank_id", "published_dt", "published_run_id",
        run_time(F.col("published_dt")).alias("published_at"), "record_count", F.lit(True).alias("qa_passed"))
    (meta.repartition("bank_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bank_id").json(root))
