"""Ranked lexical search: the best documents for each item, by the Best Position Algorithm over impact lists.

An index holds, for each shard of a few megabytes of documents, which of them have a term and how often.  To answer
items, a shard's postings become one list for each term, highest impact first.  An item's lists are read from the top,
side by side.  Each new document is looked up in all of the item's lists at once, which gives its score and marks its
places.  A list's best position is the end of its unbroken run of marked places, often far below the last one read.  A
document not met yet can only stand after the best position of every list, so the impacts there bound its score.  The
search ends once that bound is strictly below the last score that still counts, so that ties are never lost.

One shard in FLOOR_SHARE is searched first.  The last scores that count there are floors for all others, so that few
rows of each shard are passed on.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window as W, functions as F

from ..session import new_run_dir
from .ranking import Best
from .words import find_words, slices

TOP = 50
FLOOR_SHARE = 64
BLOCK_CHARS = 4_000_000
STEP = 32
#: Stands for a null doc_id, which comes after all others.
NO_ID = np.iinfo(np.int64).max

SCHEMA = "doc_ids array<long>, n_docs long, n_terms long, lengths binary, terms binary, cuts binary, docs binary, counts binary"
_ARROW = pa.schema([("doc_ids", pa.list_(pa.int64())), ("n_docs", pa.int64()), ("n_terms", pa.int64())] + [(c, pa.binary()) for c in ("lengths", "terms", "cuts", "docs", "counts")])


def _indexer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in slices(batch.column("text")):
            words, n = find_words(texts, True), len(texts)
            lengths = np.diff(words.cuts)
            terms, term = np.unique(words.hashes, return_inverse=True)
            places, counts = np.unique(term * n + np.repeat(np.arange(n), lengths), return_counts=True)
            shard = {
                "doc_ids": batch.column("doc_id").slice(first, n).to_pylist(),
                "n_docs": int(np.count_nonzero(lengths)),
                "n_terms": len(words.hashes),
                "lengths": lengths.astype("<i4").tobytes(),
                "terms": terms.astype("<u8").tobytes(),
                "cuts": np.searchsorted(places, np.arange(len(terms) + 1) * n).astype("<i4").tobytes(),
                "docs": (places % n).astype("<i4").tobytes(),
                "counts": counts.astype("<i4").tobytes(),
            }
            yield pa.RecordBatch.from_pylist([shard], _ARROW)


def write_index(docs: DataFrame, folder: str) -> None:
    """Index docs (doc_id, text) in a new folder of Parquet files, one row a shard.

    Terms are runs of ASCII letters and digits and all other characters beyond ASCII, where A-Z count as a-z.  doc_ids and
    lengths (terms, repeats included) are the shard's documents.  Term terms[i] (a hash) stands in docs[cuts[i]:cuts[i + 1]],
    counts[...] times in each.  Numbers are little-endian.
    """
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_indexer, SCHEMA).write.parquet(folder)


class Queries(NamedTuple):
    """Some items: their distinct terms, each item's places among them, the terms' weights, and the corpus's sizes."""

    terms: np.ndarray
    items: list[np.ndarray]
    weights: np.ndarray
    n_docs: int
    n_terms: int
    floors: np.ndarray


class Shard:
    """Impact lists of the queries' terms in one shard."""

    def __init__(self, row: dict, queries: Queries):
        read = lambda name, kind: np.frombuffer(row[name], kind)
        self.ids = np.array([NO_ID if x is None else x for x in row["doc_ids"]], np.int64)
        lengths, terms, cuts = read("lengths", "<i4").astype(np.int64), read("terms", "<u8"), read("cuts", "<i4")
        at = np.minimum(np.searchsorted(terms, queries.terms), max(len(terms) - 1, 0))
        known = np.flatnonzero((terms[at] == queries.terms) & (queries.weights > 0)) if len(terms) else np.zeros(0, np.int64)
        sizes = (cuts[at[known] + 1] - cuts[at[known]]).astype(np.int64) if len(known) else known
        self.n = len(self.ids)
        self.size = np.zeros(len(queries.terms), np.int64)
        self.size[known] = sizes
        self.start = np.cumsum(self.size) - self.size
        from_ = np.repeat(cuts[at[known]] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        docs, tf, term = read("docs", "<i4")[from_].astype(np.int64), read("counts", "<i4")[from_].astype(np.int64), np.repeat(known, sizes)
        long = 50 + 50 * lengths * queries.n_docs // max(queries.n_terms, 1)
        impact = queries.weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * long[docs]))
        order = np.lexsort([-impact, term])
        self.keys, self.impact = term * self.n + docs, impact  # ascending, for direct access
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.sorted_docs, self.sorted_impact = docs[order], impact[order]

    def search(self, terms: np.ndarray, floor: int, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of at least the `top` best ones, as far as they reach `floor`."""
        terms = terms[self.size[terms] > 0]
        start, size = self.start[terms], self.size[terms]
        best, seen = start.copy(), np.zeros(len(self.place), bool)
        met = np.zeros(self.n, bool)
        found, scores, depth, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, STEP
        while len(terms):
            reach = np.minimum(size, depth + step) - np.minimum(size, depth)
            at = np.repeat(start + depth - (np.cumsum(reach) - reach), reach) + np.arange(reach.sum())
            docs = np.unique(self.sorted_docs[at])
            docs = docs[~met[docs]]
            met[docs] = True
            keys = terms[:, None] * self.n + docs
            direct = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            held = self.keys[direct] == keys
            seen[self.place[direct[held]]] = True
            found, scores = np.append(found, docs), np.append(scores, np.where(held, self.impact[direct], 0).sum(0))
            ends = start + size
            best = np.array([b + (int(np.argmin(seen[b:e])) if not seen[b:e].all() else e - b) for b, e in zip(best.tolist(), ends.tolist())])
            bound = self.sorted_impact[best[best < ends]].sum()
            if len(scores) >= top:
                floor = max(floor, int(np.partition(scores, len(scores) - top)[len(scores) - top]))
            if bound < floor or not bound:
                break
            depth, step = depth + step, 2 * step
        good = scores >= max(floor, 1)
        return found[good], scores[good]


def _counter(terms: np.ndarray):
    """Number of documents with each term, by task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(len(terms), np.int64)
        for batch in batches:
            for held, cuts in zip(batch.column("terms").to_pylist(), batch.column("cuts").to_pylist()):
                held = np.frombuffer(held, "<u8")
                if len(held):
                    at = np.minimum(np.searchsorted(held, terms), len(held) - 1)
                    df += np.where(held[at] == terms, np.diff(np.frombuffer(cuts, "<i4"))[at], 0)
        some = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(df[some])], names=["term", "df"])

    return count


def _searcher(shared, top: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries: Queries = shared.value
        best, floors = Best(top), queries.floors
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row, queries)
                found = [shard.search(terms, floor, top) for terms, floor in zip(queries.items, floors.tolist())]
                item = np.repeat(np.arange(len(found)), [len(d) for d, _ in found])
                if len(item):
                    best.add(item, np.concatenate([s for _, s in found]), shard.ids[np.concatenate([d for d, _ in found])])
                    floors = np.maximum(floors, best.last_scores(len(found)))
        yield pa.RecordBatch.from_arrays([*map(pa.array, best.rows)], names=["item", "score", "doc_id"])

    return search


def _first(index: DataFrame, queries: Queries, top: int) -> DataFrame:
    """item, rank, doc_id and score of the first documents over all shards."""
    found = index.mapInArrow(_searcher(index.sparkSession.sparkContext.broadcast(queries), top), "item long, score long, doc_id long")
    rank = F.row_number().over(W.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top)


def _blocks(items: DataFrame) -> Iterator[tuple[list, np.ndarray, list[np.ndarray]]]:
    """Ids, all distinct terms and each item's places among them, for one block of items at a time."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).collect()
        ids = [*dict.fromkeys(r.item_id for r in rows)]
        words = find_words(pa.array([r.text for r in rows], pa.string()), True)
        terms, at = np.unique(words.hashes, return_inverse=True)
        own = {i: [] for i in ids}
        for row, a, b in zip(rows, words.cuts[:-1], words.cuts[1:]):
            own[row.item_id].append(at[a:b])
        yield ids, terms, [np.unique(np.concatenate(x)) for x in own.values()]


def search(spark: SparkSession, folder: str, items: DataFrame, top: int = TOP) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the `top` best documents with a score above 0 for each of items (item_id, text).

    folder: an index by `write_index`.  Equal scores rank by doc_id, where null comes last.  Null texts and texts without
    terms find nothing.  Rows that repeat an item_id are one item with the terms of all of them; documents that repeat a
    doc_id each take a rank.  With N documents that have a term, L terms in all, and df documents with a given one, its
    weight is floor(1000 ln((2N + 2) / (2df + 1))); a document of n terms that has it tf times gets
    weight * (10^9 tf div (1000 tf + 20 (50 + 50nN div L))).
    """
    index = spark.read.schema(SCHEMA).parquet(folder)
    n_docs, n_terms = (x or 0 for x in index.agg(F.sum("n_docs"), F.sum("n_terms")).first())
    out = new_run_dir(spark, "search")
    schema, parts = "item_id long, rank int, doc_id long, score long", []
    for ids, terms, own in _blocks(items):
        df = np.zeros(len(terms), np.int64)
        counted = index.select("terms", "cuts").mapInArrow(_counter(terms), "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
        for r in counted.collect():
            df[r.term] = r.df
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
        queries = Queries(terms, own, weights, n_docs, n_terms, np.zeros(len(ids), np.int64))
        some = index.where(F.pmod(F.xxhash64("n_terms", "n_docs", F.element_at("doc_ids", 1)), F.lit(FLOOR_SHARE)) == 0)
        for r in _first(some, queries, top).where(F.col("rank") == top).select("item", "score").collect():
            queries.floors[r.item] = r.score
        names = spark.createDataFrame([*enumerate(ids)], "item long, item_id long")
        doc_id = F.when(F.col("doc_id") < int(NO_ID), F.col("doc_id")).alias("doc_id")
        parts.append(f"{out}/{len(parts)}")
        _first(index, queries, top).join(names, "item").select("item_id", "rank", doc_id, "score").write.parquet(parts[-1])
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)
