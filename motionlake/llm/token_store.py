"""Token ids of a corpus in an entropy-coded, checksummed file format.

A store is a Parquet table. Each row is a chunk of successive documents in ascending ``doc_id``:
their ids (``doc_ids``) and token counts (``n_tokens``), and their token ids as independently coded
blocks (see ``id_coder``), each with its CRC-32. ``chunk`` numbers the chunks in document order.
Spark's writer commits the files, so a lost executor leaves nothing half-written behind.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionlake.llm import id_coder
from motionlake.llm.byte_bpe import encode_column, encoder
from motionlake.llm.common import read_table, tokenizer_dir, whole_texts
from motionlake.session import shared_dir

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
#: A chunk is closed when it has as many ids; a longer document is a chunk of its own.
CHUNK_IDS = id_coder.SIDE_BY_SIDE * id_coder.BLOCK_IDS
SCHEMA = "chunk long, doc_ids array<long>, n_tokens array<long>, blocks array<binary>, checksums array<long>"


def _chunk(number: int, doc_ids: list[int], packed: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(packed), "<u4")
    if ids.size and ids.max() > 0xFFFF:
        raise ValueError("the store holds token ids up to 65535")
    blocks = id_coder.encode(ids.astype(np.uint16))
    columns = [number], [doc_ids], [[len(p) // 4 for p in packed]], [blocks], [list(map(zlib.crc32, blocks))]
    kinds = pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary()), pa.list_(pa.int64())
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                           ["chunk", "doc_ids", "n_tokens", "blocks", "checksums"])


def write_store(texts: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Encode rows (doc_id, text) and write them to a new store at ``path``.

    Every text's ids end with ``end_id``. Rows with the same ``doc_id`` are put in order of text.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, number = encoder(vocabulary), TaskContext.get().partitionId() << 32
        doc_ids, packed, size = [], [], 0
        for batch in batches:
            for some_ids, some_packed in encode_column(batch, bpe, end):
                for doc_id, ids in zip(some_ids.to_pylist(), some_packed):
                    doc_ids.append(doc_id)
                    packed.append(ids)
                    size += len(ids) // 4
                    if size >= CHUNK_IDS:
                        yield _chunk(number, doc_ids, packed)
                        number, doc_ids, packed, size = number + 1, [], [], 0
        if doc_ids:
            yield _chunk(number, doc_ids, packed)

    ordered = texts.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, SCHEMA).write.option("compression", "uncompressed").parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in a store.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers. A block that differs from its checksum is an error.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):  # one chunk at a time
                start, doc_ids, sizes, blocks, checksums = (batch.column(c)[row].as_py() for c in ("start", "doc_ids", "n_tokens", "blocks", "checksums"))
                if list(map(zlib.crc32, blocks)) != checksums:
                    raise ValueError("a block of the token store is damaged")
                ends = np.cumsum(sizes)
                packed = id_coder.decode(blocks, int(ends[-1])).astype("<u4").tobytes()
                ids = [packed[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), sizes)]
                yield pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(ends - sizes + start, pa.int64()),
                                       pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())],
                                      ["doc_id", "start", "n_tokens", "ids"])

    store = spark.read.schema(SCHEMA).parquet(path)
    part = F.shiftright("chunk", 32)
    sizes = store.select("chunk", part.alias("_part"), F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("_size"))
    before = lambda w: F.coalesce(F.sum("_size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per written partition passes through one task; the chunks of each follow in parallel.
    parts = sizes.groupBy("_part").agg(F.sum("_size").alias("_size")).select("_part", before(Window.orderBy("_part")).alias("_base"))
    starts = sizes.withColumn("_inner", before(Window.partitionBy("_part").orderBy("chunk"))).join(parts, "_part")
    placed = store.join(starts.select("chunk", (F.col("_inner") + F.col("_base")).alias("start")), "chunk")
    return placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def store_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents to a new store in the shared folder and list what it holds:
    each document's place, token count and checksum of its ids."""
    path = f"{shared_dir(spark, 'token-store')}/table"
    write_store(whole_texts(read_table(spark, data_dir, "documents")), path, os.path.join(tokenizer_dir(tokenizers), VOCABULARY))
    return read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
