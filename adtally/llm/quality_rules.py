"""Quality rules: text counts of each document, and removal of lines that a host repeats across documents.

DataFrame functions only.  A normalised line (lower case, single spaces, no outer space) is boilerplate where
more than LINE_LIMIT different documents of one host hold it.  Copies of one document must not make its lines
boilerplate, also if the copies carry different notices.  So lines in more than LINE_LIMIT documents with different
lines are candidates, and documents that hold a candidate count once for each set of lines besides all candidates,
or, where there is no other line, for each set of candidates.
Documents that differ in any other line are different, however alike they are.  A document that keeps fewer than
LEAST_WORDS words is depleted.
"""

from pyspark.sql import Column, DataFrame, functions as F

from ..session import cut_lineage
from .columns import unused

SPACES = r"\x20\x09-\x0D"
LEAST_WORDS = 20
MOST_REPEATED = 30
WINDOW = 8
LINE_LIMIT = 100


def _bound(value: Column, use) -> Column:
    """use(value), with value computed once however often `use` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{SPACES}]+"), "")


def _windows(words: Column) -> Column:
    """Hashes of all runs of WINDOW words, in order."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return _bound(
        hashes,
        lambda h: F.when(
            F.size(h) >= WINDOW,
            F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])),
        ).otherwise(F.array().cast("array<bigint>")),
    )


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur at least twice."""

    def covered(at: Column) -> Column:
        return F.aggregate(
            at,
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda s, i: F.struct((s["n"] + F.least(i - s["last"], F.lit(WINDOW))).alias("n"), i.alias("last")),
            lambda s: s["n"],
        )

    def repeats(sorted_: Column) -> Column:
        same = lambda x, i: (F.get(sorted_, i - 1)["h"] == x["h"]) | (F.get(sorted_, i + 1)["h"] == x["h"])
        return F.array_sort(F.transform(F.filter(sorted_, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["i"]))

    placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered(_bound(F.sort_array(placed), repeats)))


def _normal(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), f"[{SPACES}]+", " "))


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _joint(hashes: Column) -> Column:
    """One hash of a set of hashes; that of a part, XORed with it, gives the hash of the rest."""
    return F.aggregate(F.array_distinct(hashes), F.lit(0).cast("long"), lambda a, h: a.bitwiseXOR(h))


def _row_key() -> list[Column]:
    """Two hashes that tell rows apart by doc_id and text; rows equal in both are judged alike."""
    return [F.xxhash64("doc_id", "text").alias("key"), F.hash("text", "doc_id").alias("key2")]


def measure(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, source, the text's counts, its lines' hashes and words, and `content` (a hash of the set of lines)."""
    text = F.coalesce("text", F.lit(""))
    full = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACES}]"))
    docs = docs.select("doc_id", "source", "text", _words(text).alias("words"), full.alias("full"))
    docs = docs.withColumn("windows", _windows(F.col("words")))
    return docs.select(
        "doc_id",
        "source",
        *_row_key(),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("full") - F.size(F.array_distinct("full"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("windows")).cast("long").alias("n_repeat_words"),
        F.transform("full", lambda x: _bound(_normal(x), lambda y: F.struct(F.xxhash64(y).alias("line"), F.size(F.split(y, " ")).alias("words")))).alias("lines"),
    ).withColumn("content", _joint(F.col("lines.line")))


def _widespread(lines: DataFrame, limit: int) -> DataFrame:
    """(host, common) of the lines that a source holds with more than `limit` different contents."""
    return (
        lines.select("source", "line", "content")
        .distinct()
        .groupBy(F.col("source").alias("host"), F.col("line").alias("common"))
        .count()
        .where(F.col("count") > limit)
        .drop("count")
    )


def boilerplate(measured: DataFrame, limit: int = LINE_LIMIT) -> DataFrame:
    """row, line and words of every boilerplate line in the measured rows."""
    is_common = F.col("source").eqNullSafe(F.col("host")) & (F.col("line") == F.col("common"))
    lines = measured.select("row", "source", "content", F.explode("lines").alias("x")).select("row", "source", "content", "x.*")
    held = lines.join(_widespread(lines, limit), is_common).groupBy("row", "source", "content").agg(F.collect_list(F.struct("line", "words")).alias("held"))
    others = F.col("content").bitwiseXOR(_joint(F.col("held.line")))
    rest = F.when(others == 0, F.col("content")).otherwise(others).alias("content")
    candidates = cut_lineage(held.select("row", "source", rest, F.explode("held").alias("x")).select("row", "source", "content", "x.*"))
    return candidates.join(_widespread(candidates, limit), is_common).select("row", "line", "words")


def judge(docs: DataFrame, limit: int = LINE_LIMIT) -> DataFrame:
    """One row per row of docs: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    n_words_left (outside boilerplate lines), kept, removed (hashes of its boilerplate lines), and the row's keys.

    base_failed: fewer than LEAST_WORDS words, or more than MOST_REPEATED percent of them in windows that repeat
    within the text.  A null, empty or blank text has no words and fails.  Documents without a source count as one
    host.  Repeated rows are judged alike; columns other than doc_id, source and text are ignored.
    """
    measured = cut_lineage(measure(docs).withColumn("row", F.monotonically_increasing_id()))
    lost = boilerplate(measured, limit).groupBy("row").agg(F.sum("words").alias("lost"), F.collect_set("line").alias("removed"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (
        measured.drop("lines", "content", "source")
        .join(lost, "row", "left")
        .withColumns({"base_failed": failed, "n_words_left": F.col("n_words") - F.coalesce("lost", F.lit(0))})
        .withColumn("kept", ~F.col("base_failed") & (F.col("n_words_left") >= LEAST_WORDS))
        .drop("row", "lost")
    )


def keep_good_documents(docs: DataFrame, limit: int = LINE_LIMIT) -> DataFrame:
    """The rows of docs that `judge` keeps, without their boilerplate lines; all columns stay, n_chars follows the text.

    Null, empty and blank texts go, repeated rows stay or go together, and columns may have any names.
    """
    key, key2, removed = unused(docs, "key", "key2", "removed")
    verdicts = judge(docs, limit).where("kept").select(F.col("key").alias(key), F.col("key2").alias(key2), F.col("removed").alias(removed))
    keyed = docs.select("*", *[c.alias(n) for c, n in zip(_row_key(), (key, key2))])
    rest = F.filter(F.split("text", "\n"), lambda x: ~F.coalesce(F.array_contains(removed, F.xxhash64(_normal(x))), F.lit(False)))
    cleaned = keyed.join(verdicts.dropDuplicates([key, key2]), [key, key2]).withColumn(
        "text", F.when(F.col(removed).isNull(), F.col("text")).otherwise(F.array_join(rest, "\n"))
    )
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)
