"""Hard negatives: for each anchor and its nearest rows of the same label, the nearest rows of other labels in a score range.

Scores are exact integer inner products, found by the method of Four Russians.  Vectors are rounded down to integers
and stored as bit planes, one byte for each plane and group of eight dimensions.  For each anchor and group, a table has
the sums of all 256 subsets of its eight components.  A plane's share of a score is the sum of the entries that its
bytes point to; planes are added from the highest, which counts negatively, doubling in between.

Anchors are taken in blocks of BLOCK_VALUES components.  Each block is broadcast and meets all stored planes twice:
once to find the positives, and once, with their scores known, for the negatives.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window as W, functions as F

from ..session import new_run_dir
from .ranking import Best

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
LEAST_PERCENT, MOST_PERCENT = 30, 90
BLOCK_VALUES = 1 << 16
ROWS_A_CHUNK = 2048
#: Components are smaller after scaling, so that scores of up to 512 dimensions fit into 64 bits.
LIMIT = 2**27

_PLANES = "vec_ids array<long>, labels array<long>, planes int, groups int, bits binary"


def to_integers(vectors: pa.Array, scale: int) -> np.ndarray:
    """One row of integers for each vector; shorter vectors end in zeros."""
    sizes = vectors.value_lengths().to_numpy()
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if len(values) and np.abs(values).max() >= LIMIT:
        raise ValueError(f"a component is {LIMIT} or more after scaling")
    out = np.zeros((len(vectors), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def to_planes(rows: np.ndarray) -> np.ndarray:
    """Bit planes of integers in two's complement: rows x planes x groups of eight dimensions, lowest plane first."""
    width = int(max(rows.max(initial=0), -1 - rows.min(initial=0))).bit_length() + 1
    bits = (rows[:, None, :] >> np.arange(width)[:, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray, groups: int) -> np.ndarray:
    """Sums of all subsets of each anchor's components, by group of eight dimensions: groups x 256 x anchors."""
    padded = np.zeros((len(anchors), 8 * max(groups, -(-anchors.shape[1] // 8))), np.int64)
    padded[:, : anchors.shape[1]] = anchors
    parts = padded[:, : 8 * groups].T.reshape(groups, 8, len(anchors))
    sums = np.zeros((groups, 256, len(anchors)), np.int64)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + parts[:, None, bit]
    return sums


def products(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of all stored rows with all anchors."""
    out = np.zeros((len(planes), sums.shape[2]), np.int64)
    for k in range(planes.shape[1])[::-1]:
        out *= 2
        for group, table in enumerate(sums):
            found = table[planes[:, k, group]]
            out = out - found if k == planes.shape[1] - 1 else np.add(out, found, out=out)
    return out


class Block(NamedTuple):
    """Some anchors; positive_scores has the score of each of their positives (anchors x POSITIVES, nothing: -1)."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    positive_scores: np.ndarray | None = None


def _high(scores: np.ndarray, good: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of at least the `size` highest good scores of each column."""
    if len(scores) > size:
        masked = np.where(good, scores, np.iinfo(np.int64).min)
        good = good & (scores >= np.partition(masked, len(scores) - size, axis=0)[len(scores) - size])
    return np.nonzero(good)


def _searcher(shared, size: int, percents: tuple[int, int]):
    """(group, vec_id, score): the first positives of each anchor, or the first negatives of each anchor and positive."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, best, tables = shared.value, Best(size), {}
        for batch in batches:
            for chunk in batch.to_pylist():
                ids, labels, groups = np.array(chunk["vec_ids"]), np.array(chunk["labels"]), chunk["groups"]
                if groups not in tables:
                    tables[groups] = subset_sums(block.vectors, groups)
                planes, sums = np.frombuffer(chunk["bits"], np.uint8).reshape(len(ids), chunk["planes"], groups), tables[groups]
                if block.positive_scores is None:
                    for label in np.intersect1d(labels, block.labels):
                        rows, anchors = np.flatnonzero(labels == label), np.flatnonzero(block.labels == label)
                        scores = products(planes[rows], sums[:, :, anchors])
                        row, anchor = _high(scores, ids[rows][:, None] != block.ids[anchors], size)
                        best.add(anchors[anchor], scores[row, anchor], ids[rows[row]])
                    continue
                scores, others = products(planes, sums), labels[:, None] != block.labels
                for k, positive in enumerate(block.positive_scores.T):
                    good = others & (positive >= 0) & (percents[0] * positive <= 100 * scores) & (100 * scores <= percents[1] * positive)
                    row, anchor = _high(scores, good, size)
                    best.add(anchor * block.positive_scores.shape[1] + k, scores[row, anchor], ids[row])
        group, score, vec_id = map(pa.array, best.rows)
        yield pa.RecordBatch.from_arrays([group, vec_id, score], names=["group", "vec_id", "score"])

    return search


def _packer(scale: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), ROWS_A_CHUNK):
                rows = batch.slice(k, ROWS_A_CHUNK)
                planes = to_planes(to_integers(rows.column("vector"), scale))
                chunk = {"vec_ids": rows.column("vec_id").to_pylist(), "labels": rows.column("label").to_pylist(), "bits": planes.tobytes()}
                yield pa.RecordBatch.from_pylist([chunk | {"planes": planes.shape[1], "groups": planes.shape[2]}], _ARROW)

    return pack


_LONGS = pa.list_(pa.int64())
_ARROW = pa.schema([("vec_ids", _LONGS), ("labels", _LONGS), ("planes", pa.int32()), ("groups", pa.int32()), ("bits", pa.binary())])


def _first(planes: DataFrame, block: Block, size: int, percents: tuple[int, int]) -> DataFrame:
    """group, place (from 1), vec_id and score of what _searcher finds, over all tasks."""
    shared = planes.sparkSession.sparkContext.broadcast(block)
    found = planes.mapInArrow(_searcher(shared, size, percents), "group long, vec_id long, score long")
    place = F.row_number().over(W.partitionBy("group").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("place", place).where(F.col("place") <= size)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    scale: int = SCALE,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    percents: tuple[int, int] = (LEAST_PERCENT, MOST_PERCENT),
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score for vectors (vec_id, vector, label).

    Each component becomes floor(scale * component).  An anchor's positives are the `positives` other rows of its label
    with the highest inner products; for each, the `negatives` highest rows of other labels count whose score is
    between `percents` of the positive's.  Ties go to the smaller vec_id.  Rows with a null vec_id or label, or a vector
    that is null or has a null, infinite or NaN component, take no part.  Shorter vectors end in zeros.  Rows that repeat
    a vec_id are one anchor, but each can be a positive or negative of others.  Other columns are ignored.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "negatives")
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    typed = [F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"), F.col("label").cast("long").alias("label")]
    usable.select(*typed).mapInArrow(_packer(scale), _PLANES).write.parquet(f"{folder}/planes")
    usable.where(is_anchor).select(*typed).dropDuplicates(["vec_id"]).write.parquet(f"{folder}/anchors")
    planes, anchors = spark.read.parquet(f"{folder}/planes"), spark.read.parquet(f"{folder}/anchors")
    values = anchors.agg(F.sum(F.size("vector") + 1)).first()[0] or 0
    blocks = max(1, -(-values // BLOCK_VALUES))
    for k in range(blocks):
        rows = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == k).toArrow()
        own = to_integers(rows.column("vector").combine_chunks(), scale) if len(rows) else np.zeros((0, 0), np.int64)
        block = Block(rows.column("vec_id").to_numpy(), rows.column("label").to_numpy(), own)
        nearest = _first(planes, block, positives, percents).select("group", "place", "vec_id", "score").collect()
        scores = np.full((len(rows), positives), -1, np.int64)
        for r in nearest:
            scores[r.group, r.place - 1] = r.score
        pairs = [(r.group * positives + r.place - 1, int(block.ids[r.group]), r.vec_id, r.score) for r in nearest]
        known = spark.createDataFrame(pairs, "group long, anchor_id long, positive_id long, positive_score long")
        found = _first(planes, block._replace(positive_scores=scores), negatives, percents)
        found.join(known, "group").select(
            "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.parquet(f"{folder}/found/{k}")
    return spark.read.parquet(*[f"{folder}/found/{k}" for k in range(blocks)])
