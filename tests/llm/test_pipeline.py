"""The corpus pipeline from documents to token files, on small hand-made tables."""

import numpy as np

import corpus_pipeline

from .test_corpus_jobs import ODD, prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, _key string, component_id long"


def run(spark, folder, texts, item):
    rows = [(i, t, "en", "s", len(t or ""), "own", 1) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return sorted(corpus_pipeline.run(spark, str(folder)).collect())


def test_clean_documents_reach_the_token_files(spark, tmp_path):
    item, clean = prose(60), [prose(60 + i) for i in range(30)]
    near = clean[1].split()
    near[50] = "other"
    texts = [*clean, clean[0], " ".join(near), f"{prose(40)} {item} {prose(40)}", " ".join([prose(12)] * 9), *ODD]
    found = run(spark, tmp_path, texts, item)
    assert [r.doc_id for r in found] == [*range(30)]
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)]).tolist()[:-1]


def test_no_documents_give_no_tokens(spark, tmp_path):
    assert run(spark, tmp_path, [], "one") == []
