"""Token counts of whole texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from .encoding import SLICE_BYTES, encoder
from .words import slices

LIMIT = 1024


def _counter(tokenizer_file: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = encoder(tokenizer_file).count
        for batch in batches:
            for first, texts in slices(batch.column("text"), SLICE_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(texts)),
                        pc.binary_length(texts.fill_null("")).cast(pa.int64()),
                        pa.array(lengths(texts).astype(np.int64)),
                    ],
                    names=["doc_id", "n_bytes", "n_tokens"],
                )

    return count


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = LIMIT) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than `limit` tokens) for each row of docs.

    Only lengths leave the tokenizer.  Batches hold about the same number of bytes; a text of any length is cut at
    places that no token crosses (see encoding).  Null texts count as empty; repeated rows each get a row.
    """
    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _counter(tokenizer_file), "doc_id long, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
