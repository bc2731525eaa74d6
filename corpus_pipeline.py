"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes (spark, docs, folder), where folder holds the tables, and returns the documents it keeps; the
last returns where each document's tokens lie.  `run` writes every stage's result before the next one reads it.
"""

from pyspark.sql import DataFrame, SparkSession

from adtally.llm.decontamination import without_leaks
from adtally.llm.jaccard_join import one_of_each_component
from adtally.llm.mixing import mixed_documents
from adtally.llm.quality_rules import keep_good_documents
from adtally.llm.queries import encode_and_digest
from adtally.session import new_run_dir


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without their hosts' boilerplate lines."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by 80% shared five-word shingles."""
    return one_of_each_component(docs, width=5, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark items."""
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as the weighted mix of sources takes them; some come several times."""
    return mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of all documents, and where each lies in them."""
    return encode_and_digest(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixing", mixing),
    ("token files", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs
