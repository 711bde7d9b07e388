"""Token-id files: one continuous stream of ids in document order, packed in blocks.

The stream is stored as Parquet rows, so Spark's writer places and commits the
files on any file system.  A row is a chunk of consecutive documents: their ids
and lengths, the packed words (``packed_ids``) and the word offset of each
block.  ``shard`` numbers the files in document order, and ``shard_start`` is
the chunk's place in its shard.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statstar.llm.packed_ids import pack, unpack
from statstar.llm.pieces import PieceMemo, WordEndVocabulary
from statstar.session import new_work_dir

END_OF_DOCUMENT = 1
# A chunk is closed once it holds this many ids; a longer document is one chunk.
CHUNK_IDS = 1 << 18

_CHUNKS = pa.schema([
    ("shard", pa.int32()), ("shard_start", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("blocks", pa.list_(pa.int64())), ("words", pa.binary()),
])
_CHUNK_COLUMNS = "shard int, shard_start long, n_ids long, doc_ids array<long>, lengths array<long>, blocks array<long>, words binary"


class _Ids:
    def __init__(self, path: str):
        self._vocabulary = WordEndVocabulary(path)
        as_bytes = lambda ids: np.array(ids, "<u4").tobytes()
        self._memo = PieceMemo(lambda piece: as_bytes(self._vocabulary.ids_of_piece(piece)))
        self._whole = lambda text: as_bytes(self._vocabulary.ids_of_text(text))

    def of(self, text: str) -> bytes:
        pieces = self._vocabulary.pieces(text)
        return self._whole(text) if pieces is None else b"".join(map(self._memo.__getitem__, pieces))


@cache
def _ids(path: str) -> _Ids:
    return _Ids(path)


def write_token_files(docs: DataFrame, path: str, out: str, end_id: int = END_OF_DOCUMENT) -> None:
    """Encode every text (null: empty), append ``end_id`` and write the stream to ``out``.

    Documents go in ascending doc_id order, rows with the same doc_id in any
    order among themselves.  An empty table writes an empty one.
    """
    end = np.array([end_id], "<u4").tobytes()

    def chunks(batches):
        shard, written, held = TaskContext.get().partitionId(), 0, []

        def close():
            nonlocal written, held
            ids = np.frombuffer(b"".join(encoded for _, encoded in held), "<u4")
            words, blocks = pack(ids)
            row = {
                "shard": shard, "shard_start": written, "n_ids": len(ids), "doc_ids": [doc for doc, _ in held],
                "lengths": [len(encoded) // 4 for _, encoded in held], "blocks": blocks, "words": words.astype("<u8").tobytes(),
            }
            written, held = written + len(ids), []
            return pa.RecordBatch.from_pylist([row], _CHUNKS)

        size = 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held.append((doc, _ids(path).of(text or "") + end))
                size += len(held[-1][1]) // 4
                if size >= CHUNK_IDS:
                    yield close()
                    size = 0
        if held:
            yield close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # Packed words hardly compress further.
    ordered.mapInArrow(chunks, _CHUNK_COLUMNS).write.option("compression", "none").parquet(out)


def read_token_files(spark: SparkSession, out: str) -> DataFrame:
    """Documents of token files: doc_id, start (ids before it in the stream), ids.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included.
    """

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                words, blocks = np.frombuffer(row["words"], "<u8"), np.array(row["blocks"], np.int64)
                ids = unpack(words, blocks, row["n_ids"]).astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["first"], pa.int64()),
                    pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary()),
                ], ["doc_id", "start", "ids"])

    stored = spark.read.parquet(out)
    # One row per shard: as many as the write had partitions.
    totals = stored.groupBy("shard").agg(F.sum("n_ids").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    placed = stored.join(F.broadcast(offsets), "shard").select(
        (F.col("offset") + F.col("shard_start")).alias("first"), "n_ids", "doc_ids", "lengths", "blocks", "words"
    )
    return placed.mapInArrow(documents, "doc_id long, start long, ids binary")


def tokenize_to_files(docs: DataFrame, path: str, out: str | None = None) -> DataFrame:
    """Write token files, read them back and list what they hold.

    Columns: doc_id, start, n_tokens (end id included), ids_crc32.  ``out`` is
    by default a new folder under the session's shared folder.
    """
    spark = docs.sparkSession
    out = out or new_work_dir(spark, "token-files")
    write_token_files(docs, path, out)
    return read_token_files(spark, out).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
