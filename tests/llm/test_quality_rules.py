"""Quality rules against a plain Python version, on small made-up hosts."""

import itertools
import random
import re
from collections import Counter, defaultdict

from adtally.llm import mixing, quality_rules, repeated_passages

from .test_corpus_jobs import ODD, SCHEMA, prose

WORD = r"[^\x20\x09-\x0D]+"


def expected(rows, limit):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept) of rows (text, source)."""
    normal = lambda line: " ".join(re.findall(WORD, line.lower()))
    lines = [[normal(x) for x in (t or "").split("\n") if re.search(WORD, x)] for t, _ in rows]

    def common(contents):
        held = defaultdict(set)
        for own, content, (_, source) in zip(lines, contents, rows):
            for x in own:
                held[source, x].add(content)
        return {k for k, v in held.items() if len(v) > limit}

    first = common([frozenset(x) for x in lines])
    rest = [frozenset(x for x in own if (s, x) not in first) or frozenset(own) for own, (_, s) in zip(lines, rows)]
    held = [[x for x in own if (s, x) in first] for own, (_, s) in zip(lines, rows)]
    every, lines = lines, held
    second, out = common(rest), []
    for (text, source), own in zip(rows, every):
        words, raw = re.findall(WORD, text or ""), [x for x in (text or "").split("\n") if re.search(WORD, x)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)})
        failed = len(words) < 20 or 100 * repeated > 30 * len(words)
        left = len(words) - sum(len(x.split()) for x in own if (source, x) in second)
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        out.append((len(words), sum(map(len, words)), symbols, len(raw) - len({*raw}), repeated, failed, not failed and left >= 20))
    return out


def test_counts_and_verdicts_match_plain_python(spark):
    rng = random.Random(3)
    shared = [prose(9) for _ in range(12)]
    pages = [("\n".join(rng.sample(shared, 6)), "only notices") for _ in range(60)]
    pages += [(f"{shared[0]}\n{prose(rng.randint(5, 40))} # <b>\n{shared[i % 3]}", rng.choice(["a", None])) for i in range(80)]
    pages += [(" ".join([prose(10)] * 3 + [prose(n)]), "a") for n in range(0, 90, 10)]
    pages += [(t, "a") for t in ODD] + [pages[70]] * 30
    frame = spark.createDataFrame([(i, t, "en", s, "x") for i, (t, s) in enumerate(pages)], SCHEMA)
    found = quality_rules.judge(frame, limit=10).orderBy("doc_id").collect()
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    assert [tuple(r[c] for c in columns) for r in found] == expected(pages, 10)


def test_pages_made_only_of_boilerplate_are_depleted(spark):
    lines = [prose(9) for _ in range(12)]
    texts = ["\n".join(x) for x in itertools.islice(itertools.combinations(lines, 6), 0, 900, 2)]
    docs = spark.createDataFrame([(i, t, "en", "h", "x") for i, t in enumerate(texts)], SCHEMA)
    assert quality_rules.judge(docs).where("not base_failed and not kept").count() == len(texts)


def test_columns_may_have_any_names(spark):
    names = ["_key", "_removed", "_KEY2", "_times", "_time", "_spans", "_doc_id", "__key", "n_shingles"]
    docs = spark.createDataFrame([(i, prose(60), "s", *names) for i in range(4)] * 2, ["doc_id", "text", "source", *names])
    for job in (quality_rules.keep_good_documents, mixing.mixed_documents, repeated_passages.without_repeats):
        out = job(docs)
        assert out.columns == docs.columns and {tuple(r) for r in out.collect()} == {tuple(r) for r in docs.collect()}
