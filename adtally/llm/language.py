"""Language of whole texts by words first, then by ever shorter character n-grams.

A word seen in training scores its log frequency in each language.  Any other word scores by its longest known
n-grams: those of LONGEST letters if at least one is known, else of one letter less, and so on.  A text has
the language with the greatest sum over its words.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from .encoding import SLICE_BYTES
from .words import slices

#: Labelled documents that a model is fitted on, about.
TRAINING_DOCUMENTS = 20_000
#: Occurrences in the sample from which a word counts as known; rarer ones are left to n-grams.
LEAST_TIMES = 5
LONGEST = 4
UNKNOWN = "und"
CACHED_WORDS = 500_000


class Model:
    """Log frequencies of words and n-grams in each language."""

    def __init__(self, counts: list[tuple[str, str, int]]):
        """counts: (language, word in lower-case letters, occurrences)."""
        self.languages = sorted({x[0] for x in counts})
        place = {x: k for k, x in enumerate(self.languages)}
        tables: list[dict[str, np.ndarray]] = [defaultdict(lambda: np.zeros(len(place))) for _ in range(LONGEST + 1)]
        for language, word, n in counts:
            tables[0][word][place[language]] += n
            for size in range(1, LONGEST + 1):
                for gram, k in Counter(self.grams(word, size)).items():
                    tables[size][gram][place[language]] += n * k
        self.tables = []
        for table in tables:
            every = np.array([*table.values()]).reshape(len(table), len(place))
            logs = np.log((every + 0.5) / (every.sum(0) + 0.5 * len(every) + 1))
            self.tables.append(dict(zip(table, logs.astype(np.float32))))

    @staticmethod
    def grams(word: str, size: int) -> list[str]:
        word = f"<{word}>" if size > 1 else word
        return [word[i : i + size] for i in range(len(word) - size + 1)]

    def score(self, word: str) -> np.ndarray:
        """Log frequency of a word, or the mean of its n-grams', in each language; zeros if nothing in it is known."""
        if word in self.tables[0]:
            return self.tables[0][word]
        for size in range(LONGEST, 0, -1):
            known = [x for g in self.grams(word, size) if (x := self.tables[size].get(g)) is not None]
            if known:
                return sum(known) / len(known)
        return np.zeros(len(self.languages), np.float32)


def _words(text: str) -> list[str]:
    """Runs of letters in lower case, as `fit` counts them."""
    return [text.lower()] if text.isalpha() else "".join(c if c.isalpha() else " " for c in text.lower()).split()


class Reader:
    """Scores texts with a model; keeps the scores of words it has met."""

    def __init__(self, model: Model):
        self.model = model
        self._clear()

    def _clear(self) -> None:
        self.slots: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.model.languages) + 1), np.float32)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and its share of the likelihood for each text."""
        if len(self.slots) > CACHED_WORDS:
            self._clear()
        words = pc.utf8_split_whitespace(texts.fill_null("").cast(pa.large_string()))
        cuts = np.concatenate([[0], np.cumsum(pc.list_value_length(words).to_numpy())])
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.slots]
        if new:
            self.slots.update(zip(new, range(len(self.slots), len(self.slots) + len(new))))
            rows = np.zeros((len(new), self.scores.shape[1]), np.float32)
            for row, words_ in zip(rows, map(_words, new)):
                if words_:
                    row[:-1], row[-1] = sum(map(self.model.score, words_)), len(words_)
            self.scores = np.concatenate([self.scores, rows])
        slots = np.fromiter(map(self.slots.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        sums = np.zeros((len(texts), self.scores.shape[1]))
        some = np.flatnonzero(np.diff(cuts))
        if len(some):
            sums[some] = np.add.reduceat(self.scores[slots].astype(np.float64), cuts[:-1][some])
        likelihood, counted = sums[:, :-1], sums[:, -1] > 0
        if not self.model.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = likelihood.argmax(1)
        share = 1 / np.exp(likelihood - likelihood.max(1, keepdims=True)).sum(1)
        return [self.model.languages[k] if c else UNKNOWN for k, c in zip(best, counted)], np.where(counted, share, 0.0)


def fit(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Model:
    """A model of the text and lang of labelled rows, from a sample of about `documents` of them.

    Rows without text or lang are left out.  The sample goes by the rows' hashes, so the same rows give the same model.
    """
    labelled = labelled.where("text is not null and lang is not null").select("lang", "text")
    share = documents / max(labelled.count(), 1)
    sample = labelled.where(F.xxhash64("text", "lang") / 2.0**64 + 0.5 < share)
    words = sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word <> ''")
    counts = words.groupBy("lang", "word").count().where(F.col("count") >= LEAST_TIMES)
    return Model([tuple(r) for r in counts.collect()])


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for each row of docs; only the text is looked at.

    A null text, or one without letters, is `und` with score 0.  Repeated rows each get a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(shared.value)
        for batch in batches:
            for first, texts in slices(batch.column("text"), SLICE_BYTES):
                languages, scores = reader.predict(texts)
                ids = batch.column("doc_id").slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(languages, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the fifth that no model is fitted on; a null doc_id does not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))
