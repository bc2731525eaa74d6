"""Files opened by path inside the task that reads them, so that no file has to fit into a cell or into memory.

Spark lists the files and deals them to tasks by size.  A task then reads its files a block at a time, from any file
system that Arrow knows (local, HDFS, S3, GCS).

Detail shards arrive as gzip CSV.  Columns are bound by each shard's own header, so a reordered, missing or extra
column can never shift values into the wrong field.  Aggregate responses arrive as JSON arrays of records.
"""

from __future__ import annotations

import io
import json
import re
from collections.abc import Iterator
from typing import TextIO

import pyarrow as pa
import pyarrow.csv as pacsv
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Text read at once, to begin with: a longer CSV row or JSON record makes its file's blocks grow.
BLOCK_BYTES = 4 << 20

_PATH = re.compile(r"(?:(\w+):)?(?://([^/]*))?(/.*)", re.DOTALL)
_ARROW_SCHEMES = {None: "file", "s3a": "s3", "s3n": "s3"}

_SPACE = re.compile(r"[ \t\n\r]*")
# What may follow each sign of an array of objects, where "{" stands for a whole object.
_FOLLOWS = {"[": "{]", "{": ",]", ",": "{", "]": ""}
# A number, literal or escape that a block cuts off is reported up to this many characters before the block's end.
_CUT_OFF = 12


def list_files(spark: SparkSession, paths: str | list[str], pattern: str = "*") -> DataFrame:
    """``path`` of every file in ``paths`` (files or folders) with its partition columns; no content is read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(paths)
    return files.drop("content", "length", "modificationTime")


def file_system(path: str) -> tuple[FileSystem, str]:
    """The file system of a path, and the path's name there."""
    scheme, host, name = _PATH.fullmatch(path).groups()
    # only the root is given as a URI: names may hold percent signs that must stay
    system, root = FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host or ''}/")
    return system, root.rstrip("/") + name


def open_file(path: str) -> pa.NativeFile:
    """A stream of a file's bytes, unzipped if it is gzip."""
    system, name = file_system(path)
    raw = system.open_input_file(name)
    zipped = raw.read(2) == b"\x1f\x8b"
    raw.seek(0)
    return pa.CompressedInputStream(raw, "gzip") if zipped else raw


def csv_rows(path: str, columns: list[str], block: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Rows of one CSV file as text, bound by its header; a file without a byte has none."""
    convert = pacsv.ConvertOptions(column_types=dict.fromkeys(columns, pa.string()), include_columns=columns, include_missing_columns=True,
                                   null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False)
    done = 0
    while True:
        seen = 0
        try:
            with open_file(path) as raw:
                for rows in pacsv.open_csv(raw, pacsv.ReadOptions(block_size=block, use_threads=False), pacsv.ParseOptions(newlines_in_values=True), convert):
                    seen += len(rows)
                    if seen > done:
                        yield rows.slice(max(0, len(rows) - (seen - done)))
                        done = seen
            return
        except pa.ArrowInvalid as problem:
            if "Empty CSV file" in str(problem):
                return
            if "straddling" not in str(problem) or block >= 1 << 30:
                raise
            block *= 2  # a row is longer than a block: read on from there with larger ones


def scan_shards(files: DataFrame, columns: list[str]) -> DataFrame:
    """All rows of header-bearing (optionally gzip) CSV shards, every field as text, bound by header name.

    ``files`` has the shards' ``shard_uri`` and ``path``.  ``columns`` are the fields to return; a field missing
    from a shard is null and extra fields are dropped.  An empty field is null, a quoted empty one is empty text.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, path in zip(batch.column(0), batch.column(1).to_pylist()):
                for rows in csv_rows(path, columns):
                    yield pa.RecordBatch.from_arrays([pa.repeat(uri.cast(pa.string()), len(rows)), *rows.columns], ["shard_uri", *columns])

    schema = T.StructType([T.StructField(c, T.StringType()) for c in ["shard_uri", *columns]])
    return files.select("shard_uri", "path").mapInArrow(read, schema)


def json_objects(stream: TextIO, block: int = BLOCK_BYTES) -> Iterator[str]:
    """The text of each object in a JSON array, one after the other; ValueError where the text is not such an array."""
    decoder = json.JSONDecoder()
    text, at, allowed = "", 0, "["
    while True:
        at = _SPACE.match(text, at).end()
        sign, end = text[at : at + 1], at + 1
        if not sign:
            text, at = stream.read(block), 0
            if text:
                continue
            if allowed:
                raise ValueError("the text ends before its array does")
            return
        if sign not in allowed:
            raise ValueError(f"{sign!r} is out of place in an array of objects")
        if sign == "{":
            try:
                end = decoder.raw_decode(text, at)[1]
            except json.JSONDecodeError as problem:
                cut_off = problem.pos >= len(text) - _CUT_OFF or problem.msg.startswith("Unterminated string")
                more = stream.read(max(block, len(text) - at)) if cut_off else ""
                if not more:
                    raise
                text, at = text[at:] + more, 0
                continue
            yield text[at:end]
        at, allowed = end, _FOLLOWS[sign]


def scan_json_arrays(files: DataFrame) -> DataFrame:
    """The objects of JSON array files (``response_id``, ``path``) as text.

    One row per object with ``response_id`` and ``record``, then one per file that has ``complete`` instead: whether
    the whole file is one array of objects.  Objects before a fault are among the rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(response_id: int, records: list[str | None], complete: bool | None = None) -> pa.RecordBatch:
            n = len(records)
            return pa.RecordBatch.from_arrays([pa.array([response_id] * n, pa.int64()), pa.array(records, pa.string()), pa.array([complete] * n, pa.bool_())],
                                              ["response_id", "record", "complete"])

        for batch in batches:
            for response_id, path in zip(*(c.to_pylist() for c in batch.columns)):
                held, size, complete = [], 0, True
                with io.TextIOWrapper(open_file(path), "utf-8", newline="") as stream:
                    try:
                        for record in json_objects(stream):
                            held.append(record)
                            size += len(record)
                            if size >= BLOCK_BYTES:
                                yield rows(response_id, held)
                                held, size = [], 0
                    except ValueError:
                        complete = False
                yield rows(response_id, held)
                yield rows(response_id, [None], complete)

    return files.selectExpr("cast(response_id as bigint) response_id", "path").mapInArrow(read, "response_id long, record string, complete boolean")
