"""Token files: documents' token ids as bit planes.

A token file set is a folder of Parquet files whose rows are chunks of whole documents, in ascending doc_id order:

    shard, chunk   position of the chunk; (shard, chunk) ascends with doc_id
    n_ids          ids in the chunk
    width          bit planes, enough for the chunk's largest id
    planes         one zstandard frame for each plane
    doc_ids, sizes the chunk's documents and the number of ids of each

Ids are cut into blocks of BLOCK, the last one filled with zeros.  A block is transposed: plane k of a block holds
bit k of each of its ids, least significant first, eight ids to a byte.  Plane k of a chunk is plane k of all its
blocks in a row.  Rare high bits so become long runs of zeros.  shard, chunk and n_ids alone are the chunk index;
Parquet reads them without the planes.  Spark writes and commits the files, so they can lie in any store that it
reaches, and a lost task leaves nothing behind.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window as W, functions as F

from .encoding import SLICE_BYTES, encoder
from .words import slices

BLOCK = 8192
LEVEL = 3
SCHEMA = "shard int, chunk int, n_ids long, width int, planes array<binary>, doc_ids array<long>, sizes array<long>"


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Compressed bit planes of unsigned 32-bit ids."""
    width = int(ids.max()).bit_length() if len(ids) else 0
    padded = np.zeros(-(-len(ids) // BLOCK) * BLOCK, "<u4")
    padded[: len(ids)] = ids
    # byte b of every id, side by side; packbits takes any value but 0 as a set bit
    parts = [np.ascontiguousarray(padded.view(np.uint8)[b::4]) for b in range(-(-width // 8))]
    compress = zstandard.ZstdCompressor(level=LEVEL).compress
    return [compress(np.packbits(parts[k // 8] & np.uint8(1 << k % 8), bitorder="little").tobytes()) for k in range(width)]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ids that to_planes was given."""
    ids = np.zeros(n, np.uint32)
    expand = zstandard.ZstdDecompressor().decompress
    for k, plane in enumerate(planes):
        ids |= np.unpackbits(np.frombuffer(expand(plane), np.uint8), count=n, bitorder="little").astype(np.uint32) << np.uint32(k)
    return ids


def _with_ends(ids: np.ndarray, cuts: np.ndarray, end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Ids with end_id after each document, and each document's number of ids."""
    sizes = np.diff(cuts)
    return (ids, sizes) if end_id is None else (np.insert(ids, cuts[1:], np.uint32(end_id)), sizes + 1)


def _writer(tokenizer_file: str, end_id: int | None):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, chunk = encoder(tokenizer_file).encode, TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, texts in slices(batch.column("text"), SLICE_BYTES):
                ids, sizes = _with_ends(*encode(texts), end_id)
                planes = to_planes(ids)
                row = {"shard": shard, "chunk": chunk, "n_ids": len(ids), "width": len(planes), "planes": planes, "sizes": sizes.tolist()}
                row["doc_ids"] = batch.column("doc_id").slice(first, len(texts)).to_pylist()
                yield pa.RecordBatch.from_pylist([row], _ARROW)
                chunk += 1

    return write


_ARROW = pa.schema(
    [("shard", pa.int32()), ("chunk", pa.int32()), ("n_ids", pa.int64()), ("width", pa.int32())]
    + [("planes", pa.list_(pa.binary())), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64()))]
)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int | None = None) -> None:
    """Encode every text of docs (doc_id, text) and write a token file set to a new folder.

    Null and empty texts have no ids but end_id, which follows each document if given.  A null doc_id comes first;
    rows that repeat a doc_id lie side by side, ordered by text.  Columns other than these two are not written.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(_writer(tokenizer_file, end_id), SCHEMA).write.option("compression", "none").parquet(folder)


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, sizes = from_planes(row["planes"], row["n_ids"]), np.array(row["sizes"], np.int64)
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["start"] + ends - sizes),
                    pa.LargeListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int64()), pa.array(ids.astype(np.int64))).cast(pa.list_(pa.int64())),
                ],
                names=["doc_id", "start", "ids"],
            )


def _digester(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, sizes = from_planes(row["planes"], row["n_ids"]).astype("<u4"), np.array(row["sizes"], np.int64)
            ends = np.cumsum(sizes)
            crc = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends.tolist(), row["sizes"])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - sizes), pa.array(sizes), pa.array(crc, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def _chunks(spark: SparkSession, folder: str) -> DataFrame:
    """All chunks with `start`, the number of ids before each."""
    chunks = spark.read.schema(SCHEMA).parquet(folder)
    within = W.partitionBy("shard").orderBy("chunk").rowsBetween(W.unboundedPreceding, W.currentRow)
    index = chunks.select("shard", "chunk", "n_ids").withColumn("start", F.sum("n_ids").over(within) - F.col("n_ids"))
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("all"))
    shards = shards.select("shard", (F.sum("all").over(W.orderBy("shard")) - F.col("all")).alias("before"))
    index = index.join(shards, "shard").select("shard", "chunk", (F.col("start") + F.col("before")).alias("start"))
    return chunks.join(index, ["shard", "chunk"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids (array) of every document."""
    return _chunks(spark, folder).select("planes", "n_ids", "doc_ids", "sizes", "start").mapInArrow(_reader, "doc_id long, start long, ids array<long>")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 (of the ids as little-endian 32-bit integers) of every document."""
    chunks = _chunks(spark, folder).select("planes", "n_ids", "doc_ids", "sizes", "start")
    return chunks.mapInArrow(_digester, "doc_id long, start long, n_tokens long, ids_crc32 long")
