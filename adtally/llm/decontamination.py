"""Benchmark decontamination: documents that hold a test item.

Test items are indexed for BM25 in pieces of at most PIECE words.  Every document is cut into overlapping
passages, each passage is a query, and every piece that scores at least LEAST_SCORE of what its own text would
score is retrieved.  As in block-max WAND, the greatest gains of a term, first in the whole index and then in
each block of pieces, rule out passages and blocks before any posting is scored.  A retrieved item counts if
the document holds OVERLAP of the five-word shingles of the whole item, and also of its reply where the item asks
something and replies to it.  It counts as well if that share of its last sentence and of the text before it are
held, in whatever places.

The index of one block of items is broadcast; a block holds about BLOCK_CHARS characters of items, and every
document is matched with every block.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .words import shingle_hashes, slices, word_hashes

K1, B = 1.2, 0.75
PIECE = 64
PASSAGE = 2 * PIECE
LEAST_SCORE = 0.6
SHINGLE = 5
OVERLAP = 0.8
BLOCK_CHARS = 16_000_000
PIECES_A_BLOCK = 64


_REPLY = re.compile(r"\?\s+|\n\s*(?:answer|a):", re.IGNORECASE)


def _parts(text: str) -> tuple[str, str]:
    """All but the last sentence, and the last one; a single sentence is both."""
    ends = [m.end() for m in re.finditer(r"[.!?]+\s+|\n+", text.rstrip())]
    return (text[: ends[-1]], text[ends[-1] :]) if ends else (text, text)


def _reply(text: str) -> str:
    """What follows the last question mark or answer label; nothing in plain prose."""
    ends = [m.end() for m in _REPLY.finditer(text)]
    return text[ends[-1] :] if ends else ""


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... for sizes[0] numbers, then the same for the next."""
    return np.repeat(first - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())


class ItemIndex:
    """Inverted index of item pieces, with gains as shares of the score that retrieves a piece."""

    def __init__(self, item_ids: list, texts: list[str]):
        self.items = item_ids
        parts = [_parts(t) for t in texts]
        whole, reply = self._distinct(texts), self._distinct([_reply(t) for t in texts])
        reply = [r if len(r) else w for r, w in zip(reply, whole)]
        self.shingles = [self._distinct([q for q, _ in parts]), self._distinct([a for _, a in parts]), whole, reply]
        words, cuts = word_hashes(pa.array(texts, pa.string()), True)
        counts = np.diff(cuts)
        per_item = -(-counts // PIECE)
        self.item_of = np.repeat(np.arange(len(texts)), per_item)
        piece_of = np.repeat(cuts[:-1], counts)
        piece_of = (np.arange(len(words)) - piece_of) // PIECE + np.repeat(np.cumsum(per_item) - per_item, counts)
        self.terms, term = np.unique(words, return_inverse=True)
        n = len(self.item_of)
        keys, tf = np.unique(term * max(n, 1) + piece_of, return_counts=True)
        term, piece = keys // max(n, 1), keys % max(n, 1)
        df = np.bincount(term, minlength=len(self.terms))
        length = np.bincount(piece_of, minlength=n)
        idf = np.log1p((n - df + 0.5) / (df + 0.5))
        gain = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length[piece] / max(length.mean() if n else 1, 1)))
        full = np.bincount(piece, gain, minlength=n)
        self.gain = gain / (LEAST_SCORE * full[piece])
        self.piece, self.cuts = piece, np.searchsorted(term, np.arange(len(self.terms) + 1))
        blocks = n // PIECES_A_BLOCK + 1
        of_block = term * blocks + piece // PIECES_A_BLOCK  # ascending, as pieces ascend within a term
        at = np.flatnonzero(np.diff(of_block, prepend=-1))
        self.block, self.most = of_block[at] % blocks, np.maximum.reduceat(self.gain, at) if len(at) else self.gain
        self.block_cuts = np.searchsorted(of_block[at] // blocks, np.arange(len(self.terms) + 1))
        self.best = np.maximum.reduceat(self.gain, self.cuts[:-1]) if len(self.terms) else self.gain

    @staticmethod
    def _distinct(texts: list[str]) -> list[np.ndarray]:
        hashes, cuts = shingle_hashes(*word_hashes(pa.array(texts, pa.string()), True), SHINGLE)
        return [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]

    def retrieve(self, terms: np.ndarray) -> dict[int, float]:
        """Items of all pieces that a passage of these distinct terms retrieves, with the best score of each."""
        at = _ranges(self.block_cuts[terms], self.block_cuts[terms + 1] - self.block_cuts[terms])
        open_ = np.bincount(self.block[at], self.most[at]) >= 1 - 1e-9
        if not open_.any():
            return {}
        at = _ranges(self.cuts[terms], self.cuts[terms + 1] - self.cuts[terms])
        block = self.piece[at] // PIECES_A_BLOCK
        at = at[open_[block]]
        scores = np.bincount(self.piece[at], self.gain[at])
        found: dict[int, float] = {}
        for piece in np.flatnonzero(scores >= 1 - 1e-9).tolist():
            item = int(self.item_of[piece])
            found[item] = max(found.get(item, 0), float(scores[piece]) * LEAST_SCORE)
        return found

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float, float, float, float]]:
        """(row, item, score, question overlap, answer overlap, item overlap) of all verified matches."""
        words, cuts = word_hashes(texts, True)
        if not len(words) or not len(self.terms):
            return
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        known = self.terms[at] == words
        sums = np.concatenate([[0], np.cumsum(np.where(known, self.best[at], 0))])
        counts = np.diff(cuts)
        passages = np.maximum(1, -(-counts // PIECE) - 1) * (counts > 0)
        rows = np.repeat(np.arange(len(counts)), passages)
        starts = cuts[rows] + (_ranges(np.zeros(len(counts), np.int64), passages)) * PIECE
        ends = np.minimum(starts + PASSAGE, cuts[rows + 1])
        candidates: dict[tuple[int, int], float] = {}
        for k in np.flatnonzero(sums[ends] - sums[starts] >= 1 - 1e-6).tolist():
            inside = slice(starts[k], ends[k])
            for item, score in self.retrieve(np.unique(at[inside][known[inside]])).items():
                key = int(rows[k]), item
                candidates[key] = max(candidates.get(key, 0), score)
        held, held_row = np.zeros(0, np.uint64), -1
        for (row, item), score in sorted(candidates.items()):
            if row != held_row:
                own = words[cuts[row] : cuts[row + 1]]
                held, held_row = own, row
                wide = {w: shingle_hashes(own, np.array([0, len(own)]), w)[0] for w in range(1, SHINGLE + 1)} if len(own) else {}
            shares = []
            for part in self.shingles:
                wanted = part[item]
                # a part of fewer words than a shingle is one short shingle
                haves = wide.values() if len(wanted) == 1 else [wide[SHINGLE]] * (len(wanted) > 0)
                shares.append(max((float(np.isin(wanted, have).mean()) for have in haves), default=0.0))
            question, answer, whole, reply = shares
            if min(question, answer) >= OVERLAP or min(whole, reply) >= OVERLAP:
                yield row, item, score, question, answer, whole


def _indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of all items, one block of them at a time."""
    items = items.select("item_id", "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        yield ItemIndex([r[0] for r in rows], [r[1] for r in rows])


def _finder(shared, item_type: pa.DataType):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                found = [*index.search(texts)]
                row, item, *shares = zip(*found) if found else [()] * 6
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array([first + r for r in row], pa.int64())), pa.array([index.items[i] for i in item], item_type)]
                    + [pa.array(x, pa.float64()) for x in shares],
                    names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "item_overlap"],
                )

    return find


def leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """doc_id, item_id, score (share of the item's own score), and of every match the shares of shingles held:
    question_overlap (all but the last sentence), answer_overlap (the last sentence) and item_overlap (the whole item).

    docs needs doc_id and text, items item_id (a whole number) and text.  ASCII white space and punctuation separate
    words, and A-Z count as a-z.  Null, empty and blank texts match nothing; repeated rows each get their matches; without
    items the result is empty.
    """
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, item_overlap double"
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = spark.createDataFrame([], schema)
    for index in _indexes(items):
        found = found.union(docs.mapInArrow(_finder(spark.sparkContext.broadcast(index), pa.int64()), schema))
    return found


def _cleaner(shared):
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = np.ones(len(batch), bool)
            for first, texts in slices(batch.column("text")):
                for row, *_ in shared.value.search(texts):
                    good[first + row] = False
            yield batch.filter(pa.array(good))

    return clean


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of docs in which `leaks` finds no item, with all their columns."""
    for index in _indexes(items):
        docs = docs.mapInArrow(_cleaner(docs.sparkSession.sparkContext.broadcast(index)), docs.schema)
    return docs
