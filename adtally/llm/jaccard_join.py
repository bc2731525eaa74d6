"""N-gram Jaccard join: which documents are linked, directly or through others, by similar shingle sets.

Documents with equal shingle sets count as one set throughout.  Sets are dealt to trees by min-hashes: each
set has BANDS keys of ROWS min-hashes, and sets that share a key, or are connected through such sets, come
into one family.  Two sets of Jaccard similarity s share no key with probability (1 - s**ROWS)**BANDS, which is
1e-9 at 0.85.  A family is searched by a signature tree (see signature_tree), whose links are exact.

A family of any size is cut into chunks of bounded weight, ordered by set size.  Chunks are searched on their
own, each together with a few shared members of the family, which joins dense families at once.  Sets
outside their family's largest component then visit all other chunks whose sizes fit; pairs inside it are
connected already, so no pair is left out and no group is expanded into all its pairs.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window as W, functions as F

from ..operators.components import components
from ..session import cut_lineage
from .signature_tree import links
from .words import mix, shingle_hashes, slices, word_hashes

WIDTH = 4
PERCENT = 85
ROWS, BANDS = 4, 28
#: Shingles in one chunk, where each set weighs SET_WEIGHT more than it has.
CHUNK_WEIGHT = 1_500_000
SET_WEIGHT = 200
SHARED = 8

_SEEDS = np.random.default_rng(7).integers(1, 2**63, ROWS * BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _distinct(texts: pa.Array, width: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, all shingles, and where each text's begin."""
    hashes, cuts = shingle_hashes(*word_hashes(texts), width)
    return [np.unique(hashes[a:b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())], hashes, cuts


def _set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """One 64-bit hash for each set; equal sets have equal hashes."""
    sums = np.array([np.add.reduce(mix(s + np.uint64(1))) for s in sets], np.uint64)
    return mix(sums + np.array([len(s) for s in sets], np.uint64)).view(np.int64)


def _signer(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                sets, hashes, cuts = _distinct(texts, width)
                some = np.flatnonzero(np.diff(cuts))
                keys = np.zeros((len(some), BANDS), np.uint64)
                for k, seed in enumerate(_SEEDS if len(some) else ()):
                    least = np.minimum.reduceat(hashes * seed, cuts[:-1][some])
                    keys[:, k // ROWS] = mix(keys[:, k // ROWS] + least + np.uint64(k))
                ends = np.zeros(len(sets) + 1, np.int32)
                ends[1:][some] = BANDS
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(texts)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(_set_ids(sets)),
                        pa.ListArray.from_arrays(pa.array(np.cumsum(ends), pa.int32()), pa.array(keys.ravel().view(np.int64))),
                    ],
                    names=["doc_id", "n_shingles", "set_id", "keys"],
                )

    return sign


def _packer(width: int):
    """The shingles of each text that has the set it stands for (a repeated doc_id may bring another text)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                sets, _, _ = _distinct(texts, width)
                rows = batch.slice(first, len(texts)).drop_columns(["text"])
                rows = rows.append_column("n", pa.array([len(s) for s in sets], pa.int64()))
                rows = rows.append_column("least", pa.array([int(s[0] >> np.uint64(1)) if len(s) else 0 for s in sets], pa.int64()))
                rows = rows.append_column("shingles", pa.array([s.tobytes() for s in sets], pa.binary()))
                yield rows.filter(pa.array(_set_ids(sets) == rows.column("set_id").to_numpy()))

    return pack


def _searcher(percent: int):
    """Links among the sets of one chunk; columns family, set_id, label, visits, least, shingles."""

    def search(sets: pd.DataFrame) -> pd.DataFrame:
        sets = sets.sort_values("visits", kind="stable").drop_duplicates(["family", "set_id"]).sort_values(["family", "least", "set_id"], ignore_index=True)
        visits = sets["visits"].to_numpy()
        found = links(
            [np.frombuffer(s, np.uint64) for s in sets["shingles"]],
            percent,
            sets["label"].to_numpy(),
            np.unique(sets["family"], return_inverse=True)[1],
            visits if visits.any() else None,
        )
        ids = sets["set_id"].to_numpy()
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pd.DataFrame({"u": ids[pairs[:, 0]], "v": ids[pairs[:, 1]]})

    return search


def _families(sets: DataFrame) -> DataFrame:
    """(set_id, family) of the sets that share a min-hash key with another set."""
    keys = sets.select("set_id", F.explode("keys").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("set_id").alias("v"), F.max("set_id").alias("most")).where("v < most")
    edges = keys.join(hubs, "key").select(F.col("set_id").alias("u"), "v")
    return components(edges).select(F.col("node").alias("set_id"), F.col("component").alias("family"))


def _chunked(sets: DataFrame, name: str) -> DataFrame:
    """Cut each family, ordered by set size, into chunks of about CHUNK_WEIGHT; adds the chunk's number and `chunks`."""
    by_size = sets.groupBy("family", "n").agg(F.sum(F.col("n") + SET_WEIGHT).alias("weight"))
    family = W.partitionBy("family")
    cuts = by_size.select(
        "family",
        "n",
        F.ceil(F.sum("weight").over(family) / CHUNK_WEIGHT).alias("chunks"),
        F.floor((F.sum("weight").over(family.orderBy("n")) - F.col("weight")) / CHUNK_WEIGHT).alias(name),
        F.ceil(F.col("weight") / CHUNK_WEIGHT).alias("parts"),
    )
    return sets.join(cuts, ["family", "n"]).withColumn(name, F.col(name) + F.pmod(F.xxhash64("set_id"), F.col("parts"))).drop("parts")


def _search(sets: DataFrame, percent: int, *by: str) -> DataFrame:
    columns = [*dict.fromkeys([*by, "family", "set_id", "label", "visits", "least", "shingles"])]
    return sets.select(*columns).groupBy(*by).applyInPandas(_searcher(percent), "u long, v long")


def _links_of_large_families(sets: DataFrame, percent: int) -> DataFrame:
    """Edges within families of several chunks."""
    fits = F.expr(f"100 * high >= {percent} * least_n and 100 * most_n >= {percent} * low")
    chunks = sets.groupBy("family", "chunk").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    picks = sets.groupBy("family").agg(F.array(*[F.min_by("set_id", F.xxhash64("set_id", F.lit(k))) for k in range(SHARED)]).alias("picks"))
    shared = sets.join(picks.select("family", F.explode(F.array_distinct("picks")).alias("set_id")), ["family", "set_id"])
    everywhere = shared.drop("chunk").join(chunks.select("family", "chunk"), "family")
    first = cut_lineage(_search(sets.unionByName(everywhere), percent, "family", "chunk"))

    labels = components(first).select(F.col("node").alias("set_id"), F.col("component").alias("now"))
    sets = cut_lineage(sets.join(labels, "set_id", "left").withColumn("label", F.coalesce("now", "label")).drop("now"))
    largest = sets.groupBy("family", "label").count().groupBy("family").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    visitors = cut_lineage(_chunked(sets.join(largest, "family").where("label <> main").drop("main", "chunks"), "pack").withColumn("visits", F.lit(True)))
    packs = visitors.groupBy("family", "pack").agg(F.min("n").alias("least_n"), F.max("n").alias("most_n"))
    meetings = chunks.join(packs, "family").where(fits).select("family", "chunk", "pack")
    met = sets.join(meetings, ["family", "chunk"]).unionByName(visitors.drop("chunk").join(meetings, ["family", "pack"]), allowMissingColumns=True)
    return first.union(_search(met, percent, "family", "chunk", "pack"))


def _links(docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges between similar sets that connect all sets that similar pairs connect."""
    members = cut_lineage(_chunked(sets.select("set_id", "doc_id", F.col("n_shingles").alias("n")).join(_families(sets), "set_id"), "chunk"))
    total, several = members.agg(F.sum(F.col("n") + SET_WEIGHT), F.max("chunks")).first()
    packed = docs.join(members.drop("n"), "doc_id").select("family", "set_id", "chunk", "chunks", "text").mapInArrow(
        _packer(width), "family long, set_id long, chunk long, chunks long, n long, least long, shingles binary"
    )
    packed = cut_lineage(packed.withColumns({"label": F.col("set_id"), "visits": F.lit(False)}))
    trees = max(1, round(2 * (total or 0) / CHUNK_WEIGHT))
    small = _search(packed.where("chunks = 1").withColumn("tree", F.pmod(F.xxhash64("family"), F.lit(trees))), percent, "tree")
    return small.union(_links_of_large_families(packed.where("chunks > 1"), percent)) if (several or 0) > 1 else small


def jaccard_components(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """One row per row of docs: doc_id, n_shingles, component_id.

    Words are split at ASCII white space and A-Z count as a-z.  A document's set holds its distinct runs of
    `width` words, or its whole sequence if it has fewer.  Documents whose sets have
    100 * intersection >= percent * union are linked; component_id is the least doc_id reachable by links.
    Null, empty and blank texts have no shingles and are components of their own.  Rows that repeat a doc_id
    each get a row; a null doc_id never names a component that has another id.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = cut_lineage(docs.mapInArrow(_signer(width), "doc_id long, n_shingles long, set_id long, keys array<long>"))
    sets = signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")
    )
    edges = cut_lineage(_links(docs, sets, width, percent))
    linked = sets.select("set_id", "doc_id").join(
        components(edges).select(F.col("node").alias("set_id"), "component"), "set_id", "left"
    ).withColumn("component", F.coalesce("component", "set_id"))
    heads = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = linked.join(heads, "component").select("set_id", "component_id")
    return signed.join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_component(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """docs with one row for each component of linked documents, the one with the least doc_id; all columns stay.

    Rows that repeat a doc_id stay or go together.  Rows without a shingle or a doc_id all stay.
    """
    heads = jaccard_components(docs, width, percent).where("doc_id is not null and n_shingles > 0 and doc_id <> component_id")
    rest = docs.join(heads.select("doc_id").distinct(), "doc_id", "left_anti")
    return rest.select(*docs.columns)
