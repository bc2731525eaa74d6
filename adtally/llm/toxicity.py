"""Toxicity of whole texts: a weighted lexicon matched by Aho-Corasick.

Texts are folded first: lower case, homoglyphs to Latin letters, digits and signs that stand for letters to those
letters, and everything between words to one space.  Terms are words and phrases, and match at the start of a word; one
that ends in a space matches whole words only.  Exceptions are words and phrases too: a term inside one does not count.
The sum of the matched weights is divided by the logarithm of the text's length in words.
"""

import math
import os
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..session import cut_lineage
from .words import slices

#: Labelled documents that a lexicon is learned from, about.
TRAINING_DOCUMENTS = 20_000
#: Words in the longest phrase.
PHRASE = 3
#: Evidence that a term needs: documents that hold it, and how much likelier (as a logarithm) toxic ones do.
LEAST_DOCUMENTS = 5
LEAST_WEIGHT = 2.5

#: Letters of other scripts that look like Latin ones, and the digits and signs used for letters.
HOMOGLYPHS = dict(zip("абвгеіјкмнорстухѕԁԛԝαβεικνορτυχ", "abbreijkmhopctyxsdqwabeiknoptux"))
DIGITS = dict(zip("0134578@$", "oieastbas"))
_FOLD = str.maketrans(HOMOGLYPHS | DIGITS)
_BETWEEN_WORDS = re.compile(r"[\W_]+")


def fold(text: str) -> str:
    """Words in lower case with look-alikes as Latin letters, each between two spaces."""
    return f" {_BETWEEN_WORDS.sub(' ', text.lower().translate(_FOLD)).strip()} "


class Lexicon(NamedTuple):
    """Weights of terms (0: an exception), and the length-normalised sum at which a text is as likely toxic as not."""

    weights: dict[str, float]
    middle: float


def _automaton(weights: dict[str, float]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in weights.items():
        found.add_word(f" {term}", (len(term), weight))
    if weights:
        found.make_automaton()
    return found


def weigh(text: str, automaton: ahocorasick.Automaton) -> float:
    """Sum of the weights of matched terms by the logarithm of the text's length."""
    if not len(automaton):
        return 0.0
    folded = fold(text)
    terms, exceptions = [], []
    for end, (size, weight) in automaton.iter(folded):
        (terms if weight else exceptions).append((end - size, end, weight))
    exceptions.sort()
    total, reach, k = 0.0, -1, 0
    for start, end, weight in sorted(terms):
        while k < len(exceptions) and exceptions[k][0] <= start:
            reach = max(reach, exceptions[k][1])
            k += 1
        total += weight if end > reach else 0.0
    return total / math.log2(1 + folded.count(" "))


def _phrases(words: list[str]) -> set[str]:
    """All runs of up to PHRASE words."""
    return {" ".join(run) for n in range(1, PHRASE + 1) for run in zip(*(words[k:] for k in range(n)))}


def _matches(folded: str, automaton: ahocorasick.Automaton) -> set[str]:
    """Terms that a folded text holds."""
    return {folded[end - size + 1 : end + 1] for end, (size, _) in automaton.iter(folded)}


def _surroundings(folded: str, automaton: ahocorasick.Automaton) -> set[str]:
    """Whole words and phrases (ending in a space) that the terms of a folded text stand in."""
    words, found = folded.split(), set()
    spaces = [m.start() for m in re.finditer(" ", folded)]
    for end, (size, _) in automaton.iter(folded):
        first, last = bisect_left(spaces, end - size), bisect_left(spaces, end) - 1
        for n in range(last - first + 1, PHRASE + 1):
            found.update(" ".join(words[k : k + n]) + " " for k in range(max(0, last - n + 1), min(first, len(words) - n) + 1))
    return found


def _count(sample: DataFrame, finder: Callable[[], Callable[[str], set[str]]]) -> DataFrame:
    """Clean and toxic texts that hold each term; each task makes its own finder of a text's terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms_of = finder()
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                counts = {0: Counter(), 1: Counter()}
                for text, toxic in zip(texts.to_pylist(), batch.column("toxic").slice(first, len(texts)).to_pylist()):
                    counts[toxic].update(terms_of(text))
                terms = list(counts[0] | counts[1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(terms, pa.string())] + [pa.array([counts[k][t] for t in terms], pa.int64()) for k in (0, 1)], names=["term", "clean", "toxic"]
                )

    counted = sample.mapInArrow(count, "term string, clean long, toxic long")
    return counted.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def _telling(rows: list) -> set[str]:
    """Words and phrases that tell most, without any that lies in another or holds it; rows: term, toxic, weight."""
    taken, inside = set(), set()
    for row in sorted(rows, key=lambda r: (-r.toxic * r.weight, len(r.term), r.term)):
        parts = _phrases(row.term.split())
        if row.term not in inside and taken.isdisjoint(parts):
            taken.add(row.term)
            inside |= parts
    return taken


def _strongest(rows: list) -> dict[str, float]:
    """Weights of the terms with most evidence, without any that holds another; rows: term, toxic, weight."""
    automaton, taken, inside = _automaton({r.term: r.weight for r in rows}), {}, set()
    for row in sorted(rows, key=lambda r: (-r.toxic * r.weight, len(r.term), r.term)):
        held = _matches(f" {row.term}", automaton) - {row.term}
        if row.term not in inside and taken.keys().isdisjoint(held):
            taken[row.term] = row.weight
            inside |= held
    return taken


def _fold_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in slices(batch.column("text")):
            folded = pa.array([fold(t) for t in texts.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([folded, batch.column("toxic").slice(first, len(texts))], names=["text", "toxic"])


def learn(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> Lexicon:
    """A lexicon of the terms that mark documents (doc_id, text) as toxic, from about `documents` of labels (doc_id, toxic).

    The sample of labels, by hashes of doc_id, is broadcast, and bounds what is collected.  Rows without text or with
    another label than 0 and 1 are left out, and copies of a text count once.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    totals = dict(known.groupBy("toxic").count().collect())
    share = min(1.0, documents / max(sum(totals.values()), 1))
    known = known.where(F.xxhash64("doc_id") / 2.0**64 + 0.5 < share)
    sample = cut_lineage(docs.where("text is not null").select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic").mapInArrow(_fold_all, "text string, toxic int").distinct())
    totals = dict(sample.groupBy("toxic").count().collect())
    clean, toxic = (totals.get(k, 0) + 1 for k in (0, 1))
    weight = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean)
    share_with_tasks = docs.sparkSession.sparkContext.broadcast

    enough = (F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("weight") >= LEAST_WEIGHT)

    # only terms of enough toxic texts are counted in all texts
    frequent = _count(sample.where("toxic = 1"), lambda: lambda text: _phrases(text.split())).where(F.col("toxic") >= LEAST_DOCUMENTS)
    candidates = share_with_tasks(frozenset(r.term for r in frequent.select("term").collect()))
    counted = _count(sample, lambda: lambda text: _phrases(text.split()) & candidates.value)
    telling = sorted(_telling(counted.withColumn("weight", weight).where(enough).collect()))

    # each as a whole, as the beginning of longer words, and by what it has in common with others
    stems = {os.path.commonprefix(pair) for pair in zip(telling, telling[1:])} - {""}
    forms = share_with_tasks(dict.fromkeys([*telling, *stems, *(f"{t} " for t in telling)], 1.0))
    matched = _count(sample, lambda: partial(_matches, automaton=_automaton(forms.value))) if telling else counted
    weights = _strongest(matched.withColumn("weight", weight).where(enough).collect())
    if not weights:
        return Lexicon({}, 1.0)

    # words and phrases around them that clean texts prefer are exceptions
    chosen = share_with_tasks(weights)
    around = _count(sample, lambda: partial(_surroundings, automaton=_automaton(chosen.value))).withColumn("weight", weight)
    weights = weights | {r.term: 0.0 for r in around.where((F.col("clean") >= LEAST_DOCUMENTS) & (F.col("weight") < 0)).select("term").collect()}
    scored = score(sample.withColumn("doc_id", F.col("toxic").cast("long")), Lexicon(weights, 1.0)).select("doc_id", (F.col("score") / (1 - F.col("score"))).alias("sum"))
    return Lexicon(weights, _best_cut(scored.groupBy("doc_id", F.round("sum", 3).alias("sum")).count().collect()))


def _best_cut(rows: list) -> float:
    """The sum from which calling a text toxic is right most often; rows: label, sum, count."""
    last = 0.0
    right = sum(n for label, _, n in rows if label == 1)
    best, cut = -1, 1.0
    for total in sorted({s for _, s, _ in rows}):
        if right > best and total > 0:
            best, cut = right, (last + total) / 2
        right += sum(n if label == 0 else -n for label, s, n in rows if s == total)
        last = total
    return max(cut, 1e-3)


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 if score >= 0.5, else 0) for each row of docs; only the text is looked at.

    Null and empty texts score 0.  Repeated rows each get a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def weigh_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, middle = _automaton(shared.value.weights), shared.value.middle
        for batch in batches:
            sums = np.array([weigh(t.as_py() or "", automaton) for t in batch.column("text")], np.float64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sums / (sums + middle))], names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(weigh_all, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
