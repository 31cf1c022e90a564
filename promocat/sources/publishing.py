"""Published runs as numbered versions: readers take the newest, and a rollback adds an earlier one again.

A store holds ``log``, one row per bank and version, and ``records``, in a folder of its own for each publication.  The
log names that folder and is written last, so a version is complete once it appears, and nothing stored is ever changed.
One writer publishes at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RUN = ["bank_id", "dt", "run_id"]
LOG = ("bank_id string, version int, action string, dt date, run_id string, records bigint, passed boolean, published_at timestamp, "
       "batch string, request string")


def versions(spark: SparkSession, store: str) -> DataFrame:
    """The log of ``store``, with ``is_live`` for the newest version of each bank."""
    spark.createDataFrame([], LOG).write.mode("ignore").parquet(f"{store}/log")
    log = spark.read.schema(LOG).parquet(f"{store}/log")
    newest = Window.partitionBy("bank_id")
    return log.withColumn("is_live", F.col("version") == F.max("version").over(newest))


def _append(store: str, rows: DataFrame, order: list[str], last: DataFrame, action: str, batch: Column, request: Column) -> None:
    number = F.row_number().over(Window.partitionBy("bank_id").orderBy(*order)) + F.coalesce("version", F.lit(0))
    numbered = rows.drop("version").join(last.filter("is_live").select("bank_id", "version"), "bank_id", "left").select(
        "bank_id", number.alias("version"), F.lit(action).alias("action"), "dt", "run_id", "records", F.lit(True).alias("passed"),
        F.current_timestamp().alias("published_at"), batch.alias("batch"), request.cast("string").alias("request"))
    numbered.write.mode("append").parquet(f"{store}/log")


def publish(store: str, runs: DataFrame, records: DataFrame) -> None:
    """Publish ``runs`` (bank_id, dt, run_id) that passed their checks, in that order; published ones are left alone.

    ``records`` holds the records of any runs; those of the new ones are stored, each ``record_id`` once.
    """
    spark, batch = runs.sparkSession, uuid.uuid4().hex
    log = versions(spark, store)
    new = runs.select(*RUN).distinct().join(log.filter("action = 'publish'"), RUN, "left_anti")
    if new.isEmpty():
        return
    path = f"{store}/records/batch={batch}"
    (records.join(new, RUN, "left_semi").dropDuplicates(["record_id"]).write.partitionBy("bank_id").parquet(path))
    stored = spark.read.schema(records.schema).parquet(path).groupBy(*RUN).agg(F.count("*").alias("records"))
    counted = new.join(stored, RUN, "left").withColumn("records", F.coalesce("records", F.lit(0)))
    _append(store, counted, ["dt", "run_id"], log, "publish", F.lit(batch), F.lit(None))


def roll_back(spark: SparkSession, store: str, request: str) -> None:
    """Make the version before the newest live again, as one more version, for every bank that has two or more.

    ``request`` names the rollback; one that was done already changes nothing.
    """
    log = versions(spark, store)
    if not log.filter(F.col("request") == request).isEmpty():
        return
    live = log.filter("is_live").select("bank_id", (F.col("version") - 1).alias("version"))
    earlier = log.join(live, ["bank_id", "version"])
    _append(store, earlier, ["bank_id"], log, "rollback", F.col("batch"), F.lit(request))


def live_records(spark: SparkSession, store: str) -> DataFrame:
    """The records of every bank's live version."""
    live = versions(spark, store).filter("is_live").select(*RUN, "batch")
    return spark.read.parquet(f"{store}/records").join(live, [*RUN, "batch"], "left_semi")
