"""Named corpus jobs: (spark, folder of Parquet tables) -> DataFrame."""

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import new_run_dir
from .decontamination import leaks
from .hard_negatives import hard_negatives
from .jaccard_join import jaccard_components
from .language import fit, held_out, identify
from .lexical_search import search, write_index
from .licenses import scan_licenses
from .mixing import mix, words
from .quality_rules import judge
from .repeated_passages import cleaned_texts
from .token_counts import token_counts
from .token_files import token_digests, write_token_files
from .toxicity import learn, score


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's component under links of 85% shared 4-word shingles."""
    return jaccard_components(spark.read.parquet(f"{folder}/documents.parquet"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text counts and whether the quality rules keep it."""
    return judge(spark.read.parquet(f"{folder}/documents.parquet")).drop("key", "key2", "removed")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mix of the sources by weight."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet"), words()).drop("key")


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document in a byte-level vocabulary."""
    return token_counts(spark.read.parquet(f"{folder}/documents.parquet"), _tokenizer("byte_bpe_50k.json"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and return where each lies with a checksum."""
    return encode_and_digest(spark.read.parquet(f"{folder}/documents.parquet"))


def encode_and_digest(docs: DataFrame) -> DataFrame:
    spark = docs.sparkSession
    files = new_run_dir(spark, "tokens")
    write_token_files(docs, files, _tokenizer("word_bpe_49k.json"), end_id=1)
    return token_digests(spark, files)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, by their terms."""
    index = new_run_dir(spark, "index")
    write_index(spark.read.parquet(f"{folder}/documents.parquet"), index)
    return search(spark, index, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.  Each seventh row first gets the next label, as if it were mislabelled."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.select("vec_id", F.col("embedding").alias("vector"), label.alias("label"))
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def passage_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the sentences that an earlier document holds in a run, with those runs and documents."""
    return cleaned_texts(spark.read.parquet(f"{folder}/documents.parquet"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document by a model of the labelled ones, a fifth held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify(docs, fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document by a lexicon learned from the labelled ones, a fifth held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    scored = score(docs, learn(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence of each document.  A source is a directory, so a document that only states a licence does so for its source."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return scan_licenses(docs.withColumn("path", F.concat_ws("/", "source", F.col("doc_id").cast("string"))))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
