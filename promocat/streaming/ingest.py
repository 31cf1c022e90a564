"""Incremental landing of feed records with Structured Streaming.

New feed files arriving in a folder are read as a stream, copies of a
re-landed record are dropped across batches by ``record_id`` (state kept in
the checkpoint), and the unique records are appended to a Parquet sink
partitioned by source and date.  The checkpoint makes a stopped job resume
where it left off: each file is processed once and each record lands once.
Per-day counts are a batch query over the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def ingest_feed_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                       schema: StructType, max_bytes_per_batch: int = 256 << 20, writers_per_day: int = 4) -> None:
    """Process every file now in ``source_dir`` and stop (``availableNow``).

    Rerunning with the same ``checkpoint_dir`` picks up only files that
    arrived since; the deduplication state survives the restart.  A batch takes
    about ``max_bytes_per_batch`` of files, so what a task reads does not grow with the drop.
    """
    stream = (spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_batch)
              .parquet(source_dir))
    # Each (source, dt) is written by ``writers_per_day`` tasks chosen by record id: a batch
    # writes a few files per day and source instead of one per state partition, and a source
    # holding most of a day's records is still split over several tasks.
    spread = F.pmod(F.xxhash64("record_id"), F.lit(writers_per_day))
    unique = stream.dropDuplicates(["record_id"]).repartition("source", "dt", spread)
    query = (unique.writeStream.format("parquet").option("path", sink_dir)
             .option("checkpointLocation", checkpoint_dir).partitionBy("source", "dt")
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()


def ingest_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Per (source, dt): distinct records, records scraped on a day before ``dt`` (late),
    and distinct runs, over everything landed in the sink."""
    landed = spark.read.parquet(sink_dir)
    late = F.to_date(F.col("scraped_at")) < F.col("dt")
    return landed.groupBy("source", "dt").agg(
        F.count_distinct("record_id").alias("records"),
        F.count_distinct(F.when(late, F.col("record_id"))).alias("late_records"),
        F.count_distinct("run_id").alias("runs"))
