"""Feed sources and sinks: JSON feeds, tolerant reads, landing, one-run loads, curated files.

Layout of the raw and curated zones: ``<root>/source=<bank>/dt=<date>/run_id=<run>/``.
Partition columns make one run's read a pruned directory listing.  Writers take ranges of
(source, dt, run_id, record_id), so a large run is shared by several of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

PARTITIONS = ["source", "dt", "run_id"]


def read_feed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read feed files that each hold one JSON array of records, with a declared schema.

    A file is parsed as a stream and never held as one text.  ``record_pos`` grows in the order in which a file holds
    its records.  Fields that a record lacks are NULL, undeclared ones are ignored, and an empty array gives no rows.
    """
    rows = spark.read.schema(schema).option("multiLine", True).json(path)
    place = F.pmod(F.monotonically_increasing_id(), F.lit(1 << 33))  # counts the records of a task
    return rows.select(F.col("_metadata.file_path").alias("_file"), place.alias("record_pos"), *schema.names)


def read_feed_tolerant(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    """Read JSON-lines feeds inferring their schema; requested fields come back as
    text, and fields the files lack as NULL."""
    return select_tolerant(spark.read.json(path), [], fields)


def select_tolerant(df: DataFrame, keep: list[str], fields: list[str]) -> DataFrame:
    """Keep ``keep`` columns and every requested field as text, NULL when absent."""
    present = set(df.columns)
    cols = [F.col(c) for c in keep]
    for f in fields:
        cols.append((F.col(f).cast("string") if f in present else F.lit(None).cast("string")).alias(f))
    return df.select(*cols)


def load_run(feed: DataFrame, banks: DataFrame, day: str) -> tuple[DataFrame, DataFrame]:
    """Records of exactly one run per source for ``day`` and a per-bank report.

    The run loaded is the greatest ``run_id`` of the date.  The report has one
    row per bank: the run (NULL when missing), its distinct record count, and
    ``loaded`` or ``missing``.  On a partitioned store the date filter prunes
    the scan to that date's folders.
    """
    of_day = feed.filter(F.col("dt") == F.lit(day).cast("date"))
    runs = of_day.groupBy("source").agg(F.max("run_id").alias("run_id"))
    loaded = of_day.join(runs, ["source", "run_id"], "left_semi").dropDuplicates(["record_id"])
    counts = loaded.groupBy("source").agg(F.count("*").alias("record_count"))
    report = (banks.select("bank_id")
              .join(runs.withColumnRenamed("source", "bank_id"), "bank_id", "left")
              .join(counts.withColumnRenamed("source", "bank_id"), "bank_id", "left")
              .select("bank_id", "run_id", F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count"),
                      F.when(F.col("run_id").isNotNull(), "loaded").otherwise("missing").alias("status")))
    return loaded, report


def land_raw(feed: DataFrame, root: str) -> DataFrame:
    """Store records by source, date and run, each ``record_id`` once; return per-run counts.

    Copies of a re-landed record are identical, so one is kept.  Writing with
    dynamic partition overwrite replaces exactly the runs present in the input,
    which makes a rerun over the same input idempotent.  ``record_pos`` is
    stored so the file order of a run can be rebuilt.
    """
    landed = feed.groupBy(*PARTITIONS).agg(F.count("*").alias("landed_rows"))
    unique = feed.dropDuplicates(["record_id"])
    (unique.repartitionByRange(*PARTITIONS, "record_id").sortWithinPartitions("record_pos", "record_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITIONS).parquet(root))
    stored = feed.sparkSession.read.parquet(root)
    counts = stored.groupBy(*PARTITIONS).agg(F.count_distinct("record_id").alias("record_count"))
    return counts.join(landed, PARTITIONS).select(*PARTITIONS, "record_count", "landed_rows")


def write_curated(records: DataFrame, root: str) -> DataFrame:
    """Write distinct records as Parquet per source and run, then report what was stored.

    The input files that each run's records came from are stored beside them, under
    ``<root>_inputs``.  The report gives, per (source, dt, run_id), the stored ``rows`` and the
    number of input ``files``.  ``records`` must be read from files.
    """
    spark = records.sparkSession
    inputs = records.select(*PARTITIONS, F.col("_metadata.file_path").alias("input_file")).distinct()
    inputs.write.mode("overwrite").parquet(f"{root}_inputs")
    (records.dropDuplicates(["record_id"]).repartitionByRange(*PARTITIONS, "record_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(root))
    rows = spark.read.parquet(root).groupBy(*PARTITIONS).agg(F.count_distinct("record_id").alias("rows"))
    files = spark.read.parquet(f"{root}_inputs").groupBy(*PARTITIONS).agg(F.count("*").alias("files"))
    return rows.join(files, PARTITIONS)
