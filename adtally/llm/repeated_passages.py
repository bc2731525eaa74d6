"""Passages that repeat across documents: runs of consecutive sentences, found by hash and joined over all documents.

From each sentence on, and up to each sentence, the shortest run of at least two sentences and LEAST_WORDS words
is hashed; a sentence of twice as many words is a run by itself.  The first document with a run, by doc_id,
keeps it.  In all others, and later in the same one, the sentences that the run covers are repeats.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..session import new_run_dir
from .columns import unused
from .words import Words, find_words, run_hashes, slices

LEAST_WORDS = 16
#: A run is joined by broadcast if it makes up more than one COMMON-th of all, so fewer than COMMON are.
COMMON = 1000

_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?"]] = True


def _sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First and last word of every sentence; they end at . ! ? before white space, at line ends and with the text."""
    if not len(words.hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    lines = np.concatenate([[0], np.cumsum(words.data == 10)])
    closes = _ENDS[words.data[words.ends]]
    closes[:-1] |= lines[words.starts[1:]] > lines[words.ends[:-1]]
    closes[words.cuts[1:][np.diff(words.cuts) > 0] - 1] = True
    last = np.flatnonzero(closes)
    return np.concatenate([[0], last[:-1] + 1]), last


def _runs(words: Words, least: int) -> tuple[np.ndarray, ...]:
    """Text, first and last sentence within it, and hash of every run."""
    first, last = _sentences(words)
    text = np.searchsorted(words.cuts, first, "right") - 1
    at = np.arange(len(first))
    long = last - first + 1 >= 2 * least
    ahead = np.where(long, at, np.maximum(np.searchsorted(last, first + least - 1), at + 1))
    back = np.where(long, at, np.minimum(np.searchsorted(first, last - least + 1, "right") - 1, at - 1))
    a, b = np.concatenate([at, back]), np.concatenate([ahead, at])
    good = (a >= 0) & (b < len(first))
    a, b = a[good], b[good]
    a, b = np.unique(np.stack([a, b], axis=1)[text[a] == text[b]], axis=0).T if len(a) else (a, b)
    base = np.searchsorted(text, text[a])
    return text[a], a - base, b - base, run_hashes(words.hashes, first[a], last[b])


def _hasher(least: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                text, first, last, hashes = _runs(find_words(texts), least)
                rows = batch.select(["doc_id", "key"]).slice(start, len(texts)).take(pa.array(text))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array(first, pa.int32()), pa.array(last, pa.int32()), pa.array(hashes.view(np.int64))],
                    names=["doc_id", "key", "first", "last", "run"],
                )

    return find


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("key"))


def repeated_spans(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """doc_id, key (a hash of the text), spans (first and last sentence of each repeated run) and first_doc_ids
    (documents that keep those runs), for every document with repeats.

    Words are split at ASCII white space and A-Z count as a-z.  Null, empty and blank texts have no sentences.  Rows
    equal in doc_id and text count as one document; a null doc_id comes first.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "passages")
    _keyed(docs).mapInArrow(_hasher(least_words), "doc_id long, key long, first int, last int, run long").write.parquet(path)
    runs = spark.read.parquet(path)
    place = F.struct("doc_id", "key", "first")
    groups = runs.groupBy("run").agg(F.min(place).alias("kept"), F.count("*").alias("n")).where("n > 1")

    # common runs meet their rows where those are, so that no task gets all rows of one
    common = F.col("n") > runs.count() / COMMON
    hits = runs.join(F.broadcast(groups.where(common)), "run").union(
        runs.join(F.broadcast(groups.where(common).select("run")), "run", "left_anti").join(groups.where(~common), "run")
    )
    later = hits.where(~place.eqNullSafe(F.col("kept")))
    return later.groupBy("doc_id", "key").agg(
        F.collect_set(F.struct("first", "last")).alias("spans"), F.collect_set("kept.doc_id").alias("first_doc_ids")
    )


def _without(text: str, spans: list[dict]) -> str:
    words = find_words(pa.array([text]))
    first, _ = _sentences(words)
    starts = np.append(words.starts[first], len(words.data))
    gone = np.zeros(len(first), bool)
    for s in spans:
        gone[s["first"] : s["last"] + 1] = True
    raw = text.encode()
    return (raw[: starts[0]] + b"".join(raw[starts[k] : starts[k + 1]] for k in np.flatnonzero(~gone))).decode()


def _remover(column: str):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(column).to_pylist()
            if any(spans):
                out = [_without(t, s) if s else t for t, s in zip(batch.column("text").to_pylist(), spans)]
                batch = batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(out, batch.schema.field("text").type))
            yield batch

    return remove


def _cleaned(docs: DataFrame, least_words: int) -> DataFrame:
    """docs without the sentences of repeated spans, with the spans and first_doc_ids of `repeated_spans` as last columns."""
    doc_id, key, spans, firsts = unused(docs, "doc_id", "key", "spans", "first_doc_ids")
    found = repeated_spans(docs, least_words).toDF(doc_id, key, spans, firsts)
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col(doc_id)) & (F.xxhash64("text") == F.col(key)), "left").drop(doc_id, key)
    return joined.mapInArrow(_remover(spans), joined.schema)


def without_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """docs without the sentences of repeated spans; all rows and other columns stay, whatever their names.

    Null, empty and blank texts stay as they are.  Rows equal in doc_id and text are cleaned alike.
    """
    return _cleaned(docs, least_words).select(*docs.columns)


def cleaned_texts(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """doc_id, text without the sentences of repeated spans, spans and first_doc_ids for each row of docs.

    spans and first_doc_ids are those of `repeated_spans`, and null where nothing was removed.
    """
    cleaned = _cleaned(docs.select("doc_id", "text"), least_words)
    return cleaned.toDF("doc_id", "text", "spans", "first_doc_ids")
