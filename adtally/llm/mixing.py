"""Mix sources to target weights by weighted fair queueing.

Each source's documents are shuffled, and each gets a virtual finish time: the words of its source up to and
with it, divided by the source's target.  Taking documents by finish time until the budget is full serves all
sources in proportion to their targets.  A source whose target exceeds its size goes round again, so a
document can be taken several times.

Running sums over a source, and over all documents, come from sums per slot (a range of the shuffled order or
of finish times), so no source is gathered in one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window as W, functions as F

from ..session import cut_lineage
from .columns import unused

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
ROWS_A_SLOT = 5_000


def targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """source, source_size, target for the one row per source in sizes (source, source_size).

    Sources by code point, null last, weigh weights[0], weights[1], ..., repeating, and share the sum of all sizes
    by weight.  A target stops at `most` times its source's size; the excess is shared by weight among the others.
    """
    order = W.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    # Sources reach their limit in order of limit / weight; the rest share what the full ones leave.
    by_limit = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = F.sum("limit").over(by_limit) - F.col("limit")
    rest = F.sum("weight").over(by_limit.rowsBetween(W.currentRow, W.unboundedFollowing))
    level = (F.sum("source_size").over(W.partitionBy()) - before) / rest
    # the level holds from the first source that it leaves below its limit
    fits = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("place", "level"))
    return (
        sizes.withColumns({"weight": weight, "limit": F.col("source_size") * float(most)})
        .withColumns({"level": level, "place": F.row_number().over(by_limit)})
        .withColumn("level", F.min(fits).over(W.partitionBy())["level"])
        .select("source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target"))
    )


def _running_sum(rows: DataFrame, value: str, by: list[str], slot: Column, order: list[str | Column], name: str) -> DataFrame:
    """Adds the sum of `value` over earlier rows and the row itself; slots are ranges of the order."""
    rows = rows.withColumn("slot", slot)
    within = W.partitionBy(*by, "slot")
    ends = rows.groupBy(*by, "slot").agg(F.sum(value).alias("ahead"))
    ends = ends.withColumn("ahead", F.sum("ahead").over(W.partitionBy(*by).orderBy("slot")) - F.col("ahead"))
    ends = ends.select(*[F.col(c).alias(f"_{c}") for c in [*by, "slot"]], "ahead")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*by, "slot"]]
    joined = rows.withColumn(name, F.sum(value).over(within.orderBy(*order).rowsBetween(W.unboundedPreceding, 0))).join(ends, same)
    return joined.withColumn(name, F.col(name) + F.col("ahead")).drop("slot", "ahead", *[f"_{c}" for c in [*by, "slot"]])


def mix(docs: DataFrame, size: Column, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 0) -> DataFrame:
    """One row per row of docs: doc_id, key (a hash of doc_id and text), size, source_size, target, taken.

    taken: how much of the mix the document makes up, a whole multiple of its size, at most `most` times.  The mix
    takes what finishes within the sum of all sizes.  The same rows give the same mix.  Documents of size 0 take
    nothing; rows without a source are one source; repeated rows are documents of their own.
    """
    sized = docs.select("doc_id", "source", F.xxhash64("doc_id", "text").alias("key"), F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    sized = cut_lineage(sized.withColumn("place", F.xxhash64("key", F.lit(seed))))
    n = sized.count()
    slots = n // ROWS_A_SLOT + 1
    shares = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    shares = shares.select(F.col("source").alias("of"), "source_size", "target")
    # 2**63 / slots places make a slot
    ranked = _running_sum(sized, "size", ["source"], F.floor((F.col("place") / 2.0**63 + 1) / 2 * slots), ["place", "doc_id", "size"], "finish")
    ranked = cut_lineage(ranked.join(shares, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("row", F.monotonically_increasing_id()))
    rounds = ranked.where("size > 0").select(
        "row", "size", "place", F.explode(F.sequence(F.lit(0), F.lit(most - 1))).alias("round"), F.col("finish"), "source_size", "target"
    )
    rounds = rounds.withColumn("time", (F.col("finish") + F.col("round") * F.col("source_size")) / F.col("target")).where("time < 2")
    served = _running_sum(rounds, "size", [], F.floor(F.col("time") * slots), ["time", "place", "row"], "so_far")
    budget = sized.agg(F.sum("size")).first()[0] or 0
    taken = served.where(F.col("so_far") <= budget).groupBy("row").agg(F.sum("size").alias("taken"))
    return ranked.join(taken, "row", "left").select("doc_id", "key", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def words(text: str = "text") -> Column:
    """Number of words between ASCII white space."""
    return F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """The rows of docs that the mix takes, each as often as it is taken, with their columns, whatever their names.

    Null, empty and blank texts are never taken.  Rows equal in doc_id and text are taken equally often.
    """
    key, times, time = unused(docs, "key", "times", "time")
    plan = mix(docs, words(), weights, most).where("taken > 0")
    # equal rows share what the mix takes of them
    shared = F.ceil(F.sum(F.col("taken") / F.col("size")) / F.count("*")).cast("int")
    plan = plan.groupBy(F.col("key").alias(key)).agg(shared.alias(times))
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    return keyed.join(plan, key).withColumn(time, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*docs.columns)
