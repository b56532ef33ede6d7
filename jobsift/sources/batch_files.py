"""Labeled batch files as delivered: CSV texts with differing headers.

A file is small (a batch of postings), so each one is split into records by
one call inside a task; everything after that is columns.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from jobsift.sources.tables import MissingTableError

NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
PARSED = "problem STRING, records ARRAY<ARRAY<STRING>>"
END = "end of file"

# Why a file can't be read, and the short reason that registers use.
PROBLEMS = {
    "the file is empty": "empty",
    "a quote never closes": "open quote",
    "a record has more fields than the header": "too many fields",
}
EMPTY, OPEN_QUOTE, TOO_MANY = PROBLEMS


def split_file(content: str | None, columns: Sequence[str]) -> tuple[str | None, list | None]:
    """The file's records with their fields in the order of ``columns``, or
    why it can't be read.  Empty and absent fields are None; lines without
    anything but white space are no records."""
    text = (content or "").removeprefix("\ufeff")
    if not text.strip():
        return EMPTY, None
    csv.field_size_limit(sys.maxsize)
    # The reader would end a record at a carriage return of its own, which is
    # text here; a character that the file lacks stands in for it.
    alone = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text)
    text = re.sub(r"\r(?!\n)", alone, text)
    # A last line of our own: an open quote swallows it.
    rows = [[v.replace(alone, "\r") for v in r] for r in csv.reader(io.StringIO(f"{text}\n{END}", newline="")) if len(r) > 1 or r and r[0].strip()]
    if rows.pop() != [END]:
        return OPEN_QUOTE, None
    if not rows:
        return EMPTY, None
    header, records = rows[0], rows[1:]
    if any(len(r) > len(header) for r in records):
        return TOO_MANY, None
    places = [header.index(c) if c in header else len(header) for c in columns]
    return None, [[r[p] or None if p < len(r) else None for p in places] for r in records]


def _typed(text: Column, kind) -> Column:
    if isinstance(kind, StringType):
        return text
    number = F.when(text.rlike(NUMBER), F.trim(text))
    # Ids may be written '37.0'; a decimal keeps all digits of long ones.
    return number.try_cast("double") if isinstance(kind, DoubleType) else number.try_cast("decimal(38,6)").try_cast(kind)


def parsed_files(files: DataFrame, schema: StructType) -> DataFrame:
    """Each file of ``files`` (file_name, content) with its ``problem`` or its
    ``records``, whose fields are in the order of ``schema``."""
    names = _fields(schema)
    split = F.udf(lambda content: split_file(content, list(names)), PARSED)
    return files.select("file_name", split("content").alias("_file")).select("file_name", "_file.*")


def file_records(parsed: DataFrame, schema: StructType) -> DataFrame:
    """The records of parsed files, typed as ``schema``, with
    ``source_batch_file``, ``row_in_file`` (from 1) and ``problem``.  An
    unreadable file gives one row that holds only its name and the problem; a
    file with nothing but a header gives none."""
    rows = parsed.select(F.col("file_name").alias("source_batch_file"), "problem", F.posexplode_outer("records").alias("_at", "_record"))
    return rows.where("problem IS NOT NULL OR _at IS NOT NULL").select(
        "source_batch_file",
        (F.col("_at") + 1).alias("row_in_file"),
        "problem",
        *[_typed(F.col("_record")[i], kind).alias(name) for i, (name, kind) in enumerate(_fields(schema).items())],
    )


def _fields(schema: StructType) -> dict:
    return {f.name: f.dataType for f in schema.fields if f.name not in ("source_batch_file", "row_in_file")}


def batch_records(files: DataFrame, schema: StructType) -> DataFrame:
    """Records of the files in ``files`` (file_name, content), with columns
    matched by exact header name; see :func:`file_records`."""
    return file_records(parsed_files(files, schema), schema)


def read_batch_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV files at any depth of a folder, whole: (file_name, content)."""
    files = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .text(folder, wholetext=True)
        .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("content"))
    )
    if files.isEmpty():
        raise MissingTableError(f"no labeled batch CSV files under {folder}")
    return files
