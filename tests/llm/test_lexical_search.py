"""Lexical search over small hand-made documents against scores of all documents in plain Python."""

import math
import re

import numpy as np
import pytest

from adtally.llm import lexical_search

from .test_corpus_jobs import ODD, SCHEMA, table

RNG = np.random.default_rng(8)
VOCABULARY = np.array([f"w{i}" for i in range(200)] + ["Éa", "b–c", "don't"])


def text(n):
    """n invented words, common ones far more often than others."""
    return " ".join(VOCABULARY[(len(VOCABULARY) * RNG.random(n) ** 3).astype(int)])


def terms(value):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))


def expected(texts, items, top):
    docs = [(i, terms(t)) for i, t in texts]
    n_docs, n_terms = sum(bool(t) for _, t in docs), sum(len(t) for _, t in docs)
    out = []
    for item, own in items.items():
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in d for _, d in docs) + 1))) for t in {*terms(own)}}
        scored = []
        for i, d in docs:
            long = 50 + 50 * len(d) * n_docs // n_terms
            score = sum(w * (10**9 * d.count(t) // (1000 * d.count(t) + 20 * long)) for t, w in weights.items())
            scored += [(-score, i)] if score else []
        out += [(item, k, i, -s) for k, (s, i) in enumerate(sorted(scored)[:top], 1)]
    return out


@pytest.mark.parametrize("step, share, top", [(2, 2, 5), (32, 64, 50)])
def test_search_matches_scores_of_all_documents(spark, tmp_path, monkeypatch, step, share, top):
    """With repeated documents, whose scores tie, and shards of a few documents."""
    monkeypatch.setattr(lexical_search, "STEP", step)
    monkeypatch.setattr(lexical_search, "FLOOR_SHARE", share)
    texts = [*ODD, *(text(int(n)) for n in RNG.integers(1, 60, 300))]
    texts += texts[20:60] * 3
    items = {i: text(8) for i in range(25)} | {30: "w1 " * 5, 31: "w150 and-unknown", 32: "...", 33: None, 34: "DON'T"}
    lexical_search.write_index(table(spark, texts).repartition(17), f"{tmp_path}/index")
    rows = spark.createDataFrame([*items.items(), (34, "don")], "item_id long, text string")
    found = lexical_search.search(spark, f"{tmp_path}/index", rows, top).collect()
    assert sorted(map(tuple, found)) == expected(enumerate(texts), items, top)


def test_nothing_is_found_without_documents_or_items(spark, tmp_path):
    lexical_search.write_index(spark.createDataFrame([], SCHEMA), f"{tmp_path}/none")
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert not lexical_search.search(spark, f"{tmp_path}/none", items).count()
    lexical_search.write_index(spark.createDataFrame([(None, "one", "", "", "")], SCHEMA), f"{tmp_path}/one")
    assert not lexical_search.search(spark, f"{tmp_path}/one", items.where("item_id > 1")).count()
    assert [r.doc_id for r in lexical_search.search(spark, f"{tmp_path}/one", items).collect()] == [None]
