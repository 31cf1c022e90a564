"""Token ids in files of fixed-width bit-packed blocks.

A corpus is a folder of files in ascending order of doc_id.  Every row of a file is one block: the ids of some documents
in as many bits each as the largest id of the vocabulary needs, and the offsets of the documents in the block, so any id
can be read without its neighbours.  Spark writes the files, so they may lie in any store and survive a lost executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructType

from promocat.llm.words import text_encoder, text_groups

BLOCK_IDS = 1 << 18


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """``ids`` in ``width`` bits each, lowest bit first."""
    if width in (8, 16, 32):
        return ids.astype(f"<u{width // 8}").tobytes()
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    return np.packbits(bits, bitorder="little").tobytes()


def unpack_ids(data: bytes, width: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from the ``start``-th on; reads only the bytes that hold them."""
    if width in (8, 16, 32):
        return np.frombuffer(data, f"<u{width // 8}", count, start * width // 8).astype("<u4")
    first, last = start * width, (start + count) * width
    held = np.frombuffer(data, np.uint8, (last + 7) // 8 - first // 8, first // 8)
    bits = np.unpackbits(held, bitorder="little")[first % 8:first % 8 + count * width].reshape(-1, width)
    wide = np.zeros((count, 32), np.uint8)
    wide[:, :width] = bits
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


def write_ids(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode ``docs`` (doc_id, text) and write them to the new folder ``path``, in ascending order of doc_id.

    A null or empty text is its end id alone; null doc_ids come first; rows with the same doc_id lie side by side, by
    text.  Other columns are not stored.
    """
    ordered = (docs.select("doc_id", F.col("text").cast("binary").alias("text")).repartitionByRange("doc_id", F.xxhash64("text"))
               .sortWithinPartitions("doc_id", F.xxhash64("text")).withColumn("shard", F.spark_partition_id()))

    schema = StructType().add("shard", IntegerType()).add("block", LongType()).add("before", LongType()).add("width", IntegerType())
    schema = schema.add("n_ids", LongType()).add("doc_ids", ArrayType(docs.schema["doc_id"].dataType))
    schema = schema.add("offsets", ArrayType(LongType())).add("data", BinaryType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before, number = text_encoder(tokenizer, end_id), 0, 0
        width = max(encoder.tokenizer.get_vocab_size() - 1, end_id).bit_length()
        for batch in batches:
            at = 0
            for texts in text_groups(t.as_py() for t in batch.column("text")):
                ids, ends = encoder.encode(texts)
                starts = np.concatenate([[0], ends[:-1]])
                begin = 0
                while begin < len(ends):  # a document longer than a block has a block of its own
                    end = max(begin + 1, int(np.searchsorted(ends, starts[begin] + BLOCK_IDS, "right")))
                    own = ids[starts[begin]:ends[end - 1]]
                    doc_ids = batch.column("doc_id").slice(at + begin, end - begin)
                    yield pa.RecordBatch.from_arrays([
                        batch.column("shard").slice(at, 1), pa.array([number], pa.int64()), pa.array([before], pa.int64()),
                        pa.array([width], pa.int32()), pa.array([len(own)], pa.int64()),
                        pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids),
                        pa.array([np.append(starts[begin:end] - starts[begin], len(own))], pa.list_(pa.int64())),
                        pa.array([pack_ids(own, width)], pa.binary())], names=schema.names)
                    before, number, begin = before + len(own), number + 1, end
                at += len(texts)

    ordered.mapInArrow(run, schema).write.parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian unsigned 32-bit) of each document."""
    blocks = spark.read.parquet(path)
    sizes = sorted(map(tuple, blocks.groupBy("shard").agg(F.sum("n_ids")).collect()))  # one row for each file
    shards = dict(zip([s for s, _ in sizes], np.cumsum([0] + [n for _, n in sizes]).tolist()))

    schema = StructType().add("doc_id", blocks.schema["doc_ids"].dataType.elementType).add("start", LongType()).add("ids", BinaryType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                shard, before, width, n_ids, data = (batch.column(c)[i].as_py() for c in ("shard", "before", "width", "n_ids", "data"))
                ids, offsets = unpack_ids(data, width, 0, n_ids), batch.column("offsets")[i].values.to_numpy()
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_ids")[i].values, pa.array(shards[shard] + before + offsets[:-1]),
                    pa.array([ids[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())], names=schema.names)

    return blocks.mapInArrow(run, schema)


def id_digests(ids: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of documents read by ``read_ids``."""
    return ids.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
