"""Corpus operators on small hand-made documents against plain Python, with odd rows among them."""

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adtally.llm import decontamination, jaccard_join, language, licenses, mixing, quality_rules, queries, repeated_passages, token_counts, token_files, toxicity
from adtally.llm.signature_tree import links

SCHEMA = "doc_id long, text string, lang string, source string, key string"
PROSE = np.random.default_rng(1)


def prose(n: int, rng=PROSE) -> str:
    """Invented sentences of n words."""
    words = ["".join(rng.choice(list("aeionrst"), 5)) for _ in range(n)]
    return " ".join(w + "." * (i % 9 == 8) for i, w in enumerate(words))


def table(spark, texts, source="s"):
    rows = [(i, t, "en", source if i % 3 else None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


ODD = [None, "", "  \n\t ", "one", "One", "one two three", "a" * 50_000, "é ß 😀"]


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected_components(texts, width, percent):
    sets, group = [shingles(t, width) for t in texts], [*range(len(texts))]
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("weight", [jaccard_join.CHUNK_WEIGHT, 4_000])
def test_components_match_all_pairs(spark, monkeypatch, weight):
    """Also with families that are cut into many chunks."""
    monkeypatch.setattr(jaccard_join, "CHUNK_WEIGHT", weight)
    base, shared = prose(120).split(), prose(60)
    near = [" ".join(base[:i] + ["x"] * (1 + i % 5) + base[i + 1 + i % 5 :]) for i in range(0, 100, 2)]
    texts = [*ODD, *near, *(shared + " " + prose(20 + i) for i in range(30)), base[0], " ".join(base), " ".join(base).upper()]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_components(table(spark, texts)).collect()}
    assert found == expected_components(texts, 4, 85)


def test_tree_links_what_brute_force_links():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 2**63, 200, dtype=np.uint64)) for _ in range(40)]
    sets += [np.unique(np.concatenate([s[: 200 - k], rng.integers(0, 2**63, k, dtype=np.uint64)])) for s in sets for k in (5, 20, 60)]
    found = {tuple(sorted(p)) for p in links(sets, 80)}
    every = {(i, j) for j in range(len(sets)) for i in range(j) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))}
    assert found <= every
    group = [*range(len(sets))]
    for i, j in found:
        group = [group[i] if g == group[j] else g for g in group]
    assert all(group[i] == group[j] for i, j in every)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert not jaccard_join.jaccard_components(docs).count()
    assert not quality_rules.judge(docs).count()
    assert not quality_rules.keep_good_documents(docs).count()
    assert not mixing.mix(docs, mixing.words()).count()
    assert not repeated_passages.repeated_spans(docs).count()
    assert not decontamination.leaks(docs, spark.createDataFrame([], "item_id long, text string")).count()
    assert language.identify(table(spark, ODD), language.fit(docs)).where("lang_pred = 'und'").count() == len(ODD)
    lexicon = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(table(spark, ODD), lexicon).where("predicted = 0").count() == len(ODD)


def test_boilerplate_lines_and_their_documents(spark):
    common = "Subscribe to our letter for more of this"
    copied = prose(40) + "\n" + prose(40)
    texts = [*ODD, *(f"{common}\n{prose(30)}" for _ in range(12)), *(f"{common}\n{prose(14)}" for _ in range(3)), *[copied] * 20]
    docs = spark.createDataFrame([(i, t, "en", "h", "x") for i, t in enumerate(texts)], SCHEMA)
    kept = {r.doc_id: r.text for r in quality_rules.keep_good_documents(docs, limit=10).collect()}
    assert [*sorted(kept)] == [*range(8, 20), *range(23, 43)]
    assert not any(common in t for t in kept.values()) and kept[23] == copied


def test_boilerplate_in_copies_and_on_pages_that_are_mostly_notice(spark):
    notice, footer, banner = prose(60), "All about our shop", "Read our offers of the week"
    pages = [f"{prose(30)}\n{footer}" for _ in range(12)]
    copied = f"{prose(40)}\n{footer}"
    texts = [*(f"{notice}\n{prose(16)}" for _ in range(30)), *pages * 3, *[copied] * 60, *(f"{copied}\n{banner} {i}" for i in range(5))]
    docs = spark.createDataFrame([(i, t, "en", "h", "x") for i, t in enumerate(texts)], SCHEMA)
    kept = {r.doc_id: r.text for r in quality_rules.keep_good_documents(docs, limit=10).collect()}
    assert [*sorted(kept)] == [*range(30, len(texts))]
    assert not any(footer in t for t in kept.values()) and kept[70] == copied.split("\n")[0]


def test_mix_reaches_targets(spark):
    texts = [prose(20 + i % 30) for i in range(600)] + ODD
    docs = spark.createDataFrame([(i, t, "en", [None, "a", "b", "c"][i % 4 if i % 2 else 1], "x") for i, t in enumerate(texts)], SCHEMA)
    rows = mixing.mix(docs, mixing.words()).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == len(texts) and all(r.taken <= 3 * r.size and not (r.size and r.taken % r.size) for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size and abs(sum(r.taken for r in own) - own[0].target) <= 100


def test_targets_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 90)], "source string, source_size long")
    # a stops at 30; b, c and null share 270 by weights 2, 1 and 5
    assert {r.source: round(r.target, 6) for r in mixing.targets(sizes).collect()} == {"a": 30, "b": 67.5, "c": 33.75, None: 168.75}


def test_leaks_need_question_and_answer(spark):
    items = [prose(60) + " Well? " + prose(6), prose(150), "short question? yes"]
    question = items[0][: items[0].index("Well")]
    texts = [*ODD, prose(90) + " " + items[0].upper() + "*** " + prose(90), question, prose(300) + "\n" + items[1], items[2], prose(400)]
    table_ = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.leaks(table(spark, texts), table_).collect()}
    assert found == {(8, 0), (10, 1), (11, 2)}
    assert decontamination.without_leaks(table(spark, texts), table_).count() == len(texts) - 3


def test_leaks_of_plain_prose_with_a_changed_end(spark):
    item = prose(54) + " " + prose(6) + "."
    changed = item.split()
    changed[-3] = "other"
    texts = [prose(90) + " " + item.rsplit(". ", 1)[0], " ".join(changed) + " " + prose(90), " ".join(item.split()[:40])]
    found = decontamination.leaks(table(spark, texts), spark.createDataFrame([(0, item)], "item_id long, text string")).collect()
    assert {r.doc_id for r in found} == {0, 1} and all(r.item_overlap >= 0.8 for r in found)


def test_repeated_passages_stay_in_the_first_document(spark):
    passage = prose(60) + "."
    texts = [*ODD, "Start here. " + passage, prose(50) + ". " + passage + " " + prose(50), passage, prose(80)]
    docs = table(spark, texts)
    out = {r.doc_id: r.text for r in repeated_passages.without_repeats(docs).collect()}
    assert out[8] == texts[8] and out[10].strip() == "" and out[11] == texts[11] and all(out[i] == t for i, t in enumerate(ODD))
    assert passage not in out[9] and out[9].startswith(texts[9][:200])
    assert {r.doc_id: r.first_doc_ids for r in repeated_passages.repeated_spans(docs).collect()} == {9: [8], 10: [8]}


def expected_spans(texts, least):
    """Every repeated run, found by trying all ends and all beginnings."""
    places = {}
    for doc_id, text in enumerate(texts):
        ends = re.split(r"(?<=[.!?])[\x20\x09-\x0D]+|\n", text or "")
        sentences = [s.lower().split() for s in ends if s.split()]
        runs = {(i, i) for i, s in enumerate(sentences) if len(s) >= 2 * least}
        for i, s in enumerate(sentences):
            if (i, i) not in runs:
                enough = [(a, b) for a in range(i + 1) for b in range(i, len(sentences)) if a < b and i in (a, b) and sum(map(len, sentences[a : b + 1])) >= least]
                runs |= {*[r for r in enough if r[0] == i][:1], *[r for r in enough if r[1] == i][-1:]}
        for a, b in runs:
            places.setdefault(tuple(sum(sentences[a : b + 1], [])), []).append((doc_id, a, b))
    spans = {}
    for found in places.values():
        for doc_id, a, b in sorted(found)[1:]:
            spans.setdefault(doc_id, set()).add((a, b))
    return spans


@pytest.mark.parametrize("common", [1, 30, 1000])
def test_repeated_spans_match_all_runs(spark, monkeypatch, common):
    """Whether common runs are broadcast or not."""
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    rng = np.random.default_rng(5)
    pool = [prose(int(n), rng).replace(".", "") + "." for n in rng.integers(1, 40, 25)]
    everywhere = prose(30, rng)
    texts = [*ODD, *(" ".join(rng.choice(pool, rng.integers(1, 9))) + "\n" + everywhere * (k % 3 > 0) for k in range(60))]
    found = {r.doc_id: {tuple(s) for s in r.spans} for r in repeated_passages.repeated_spans(table(spark, texts)).collect()}
    assert found == expected_spans(texts, repeated_passages.LEAST_WORDS)


def test_passage_job_returns_all_documents_cleaned(spark, tmp_path):
    passage = prose(60) + "."
    texts = [*ODD, passage, "An own start here. " + passage]
    table(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.text, r.first_doc_ids) for r in queries.passage_repeats(spark, str(tmp_path)).collect()}
    assert found == {**{i: (t, None) for i, t in enumerate(texts)}, 9: ("An own start here. ", [8])}


TEXTS = [*ODD, "a  b", " lead", "tail ", "it's,'s. don't", "The<|endoftext|>. x", "No.1, 23.5! ok?!", "İ. ß; ǅ,", "éx á. b", prose(500)]


def library(name, texts):
    from tokenizers import Tokenizer

    return [e.ids for e in Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_token_counts_are_the_librarys(spark):
    found = token_counts.token_counts(table(spark, TEXTS), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_bytes) for r in found] == [(len(e), len((t or "").encode())) for e, t in zip(library("byte_bpe_50k.json", TEXTS), TEXTS)]


def test_token_files_round_trip(spark, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(table(spark, TEXTS), f"{tmp_path}/t", file, end_id=1)
    ids = [x + [1] for x in library("word_bpe_49k.json", TEXTS)]
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    assert [tuple(r) for r in token_files.read_token_files(spark, f"{tmp_path}/t").orderBy("doc_id").collect()] == [*zip(range(len(ids)), starts, ids)]
    digests = token_files.token_digests(spark, f"{tmp_path}/t").orderBy("doc_id").collect()
    assert [r.ids_crc32 for r in digests] == [zlib.crc32(np.array(x, "<u4").tobytes()) for x in ids]


@pytest.mark.parametrize("ids", [[], [0], [2**32 - 1, 0, 5], [*range(9000)]])
def test_planes_round_trip(ids):
    ids = np.array(ids, np.uint32)
    assert (token_files.from_planes(token_files.to_planes(ids), len(ids)) == ids).all()


def test_language_of_seen_and_unseen_words(spark):
    train = [(i, t, l, "s", "x") for i, (t, l) in enumerate([("the cat and the dog", "en"), ("der hund und die katze", "de")] * 5 + [(None, "en"), ("x", None)])]
    model = language.fit(spark.createDataFrame(train, SCHEMA))
    found = {r.doc_id: r.lang_pred for r in language.identify(table(spark, ["The dogs!", "Katzen, Hunde", "123 ...", None]), model).collect()}
    assert found == {0: "en", 1: "de", 2: "und", 3: "und"}


def test_contracted_words_are_known():
    """Training and prediction split words alike."""
    counts = [("fr", "l", 9), ("fr", "homme", 9), ("en", "lhomme", 9), ("en", "the", 9)]
    assert language.Reader(language.Model(counts)).predict(pa.array(["L'homme", "lhomme"]))[0] == ["fr", "en"]


def test_lexicon_folds_and_spares_exceptions():
    """Insults here are made up for the test."""
    automaton = toxicity._automaton({"zornk": 2.0, "zornkraut": 0.0})
    hits = [toxicity.weigh(t, automaton) > 0 for t in ("You ZORNKS", "z0rnk", "zоrnk", "zornkraut soup", "azornk", "")]
    assert hits == [True, True, True, False, False, False]


def test_held_out_accuracy_of_toxicity(spark):
    """Insults here are made up for the test."""
    docs = table(spark, [prose(60) + (" zornk " + prose(5)) * (i % 4 == 0) for i in range(400)])
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    found = toxicity.score(docs, toxicity.learn(docs, labels.where(~language.held_out()))).join(labels, "doc_id").where(language.held_out())
    assert found.where("predicted <> toxic").count() <= 2


def test_short_insults_phrases_and_harmless_phrases_are_learned(spark):
    """Insults here are made up for the test: "zog", unless of a "zog lamp", and "dim old sock", whose words are harmless."""
    harmless = ["an old lamp", "a dim sock", "dim light", "my old sock", "dim old lamp"]
    inserted = [("zog", "dim old sock")[i // 4 % 2] if i % 4 == 0 else "zog lamp" if i % 40 == 1 else harmless[i % 5] for i in range(800)]
    texts = [f"{prose(30)} {words} {prose(5)}" for words in inserted]
    docs = table(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    lexicon = toxicity.learn(docs, labels.where(~language.held_out()))
    found = toxicity.score(docs, lexicon).join(labels, "doc_id").where(language.held_out())
    assert found.where("predicted <> toxic").count() == 0
    unseen = [(0, "A Z0G!"), (1, "zog lamp"), (2, "Dim, old sock."), (3, "old sock"), (4, "zogs"), (5, "a" * 100_000), (6, None)]
    scores = toxicity.score(spark.createDataFrame(unseen, "doc_id long, text string"), lexicon)
    assert {r.doc_id for r in scores.where("score > 0").collect()} == {0, 2, 4}


def test_licences_are_inherited_from_the_nearest_directory(spark):
    mit, gpl = licenses.TEMPLATES["MIT"][0], licenses.TEMPLATES["GPL-3.0"][0]
    files = [("LICENSE", mit), ("a/b/COPYING.txt", gpl), ("a/x.py", "print"), ("a/b/c/y.py", ""), ("a/b/z.py", f"# {mit}\ncode"), (None, None), ("ab/q", prose(50))]
    frame = spark.createDataFrame([(i, p, t) for i, (p, t) in enumerate(files)], "doc_id long, path string, text string")
    found = {r.doc_id: (r.license, r.inherited_from) for r in licenses.scan_licenses(frame).collect()}
    assert found == {0: ("MIT", None), 1: ("GPL-3.0", None), 2: ("MIT", ""), 3: ("GPL-3.0", "a/b"), 4: ("MIT", None), 5: (None, None), 6: ("MIT", "")}


def test_a_document_that_only_states_a_licence_counts_for_its_source(spark, tmp_path):
    mit, gpl = licenses.TEMPLATES["MIT"][0], licenses.TEMPLATES["GPL-3.0"][0]
    texts = dict(licenses.long_texts()[len(licenses.HEADERS) :])
    docs = [("a", f"Note.\n{gpl}"), ("a", prose(30)), ("a", f"{prose(60)}\n{mit}"), ("b", f"{prose(60)}\n{mit}"), ("b", prose(30)), ("c", texts["MPL-2.0"]), ("c", None)]
    rows = [(i, t, s) for i, (s, t) in enumerate(docs)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.license, r.inherited_from) for r in queries.document_licenses(spark, str(tmp_path)).collect()}
    assert found == {0: ("GPL-3.0", None), 1: ("GPL-3.0", "a"), 2: ("MIT", None), 3: ("MIT", None), 4: (None, None), 5: ("MPL-2.0", None), 6: ("MPL-2.0", "c")}


def test_licences_below_copyright_notices():
    """Holders here are made up for the test."""
    texts = dict(licenses.long_texts()[len(licenses.HEADERS) :])
    known = licenses.Templates(licenses.TEMPLATES, licenses.long_texts())
    notice = "Copyright 2014 The Example Authors. All rights reserved."
    chromium = f"// {notice}\n// Use of this source code is governed by a BSD-style license that can be\n// found in the LICENSE file.\nint x;"
    assert known.match(chromium)[0] == "BSD-3-Clause" and known.match(notice + "\n" + prose(50))[0] == "all-rights-reserved"
    assert {n: known.match(f"{notice}\n\n{t}\n{prose(300)}")[0] for n, t in texts.items()} == {n: n for n in texts}
    headers = {n: "# " + t.replace(" the ", " the\n# ") for n, t in licenses.HEADERS.items()}
    assert {n: known.match(f"# {notice}\n{t}\n{prose(50)}")[0] for n, t in headers.items()} == {n: n for n in headers}
    assert known.match("GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007\n" + texts["GPL-3.0"].split("Preamble")[1])[0] == "AGPL-3.0"
