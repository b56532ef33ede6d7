"""Readers and writers for raw tables, stage outputs and exports.

Raw tables live under a root folder, one per name, as Parquet
(``<root>/<name>.parquet``, a file or a folder) or as CSV found at any depth
(``<name>.csv``).  Every read uses the declared schema from
:mod:`jobsift.sources.schemas`, and a missing table fails fast with a clear
error instead of an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from jobsift.sources.schemas import RAW_TABLES


class MissingTableError(FileNotFoundError):
    """A required input table does not exist."""


def _join(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read raw table ``name`` under ``root`` with its declared schema.

    ``fmt='parquet'`` reads ``<root>/<name>.parquet``; ``fmt='csv'`` finds
    ``<name>.csv`` at any depth below ``root`` and reads it as a headed,
    multi-line CSV with doubled-quote escaping (descriptions hold raw text).
    A CSV name that matches more than one file is rejected, since the first
    match would be arbitrary.
    """
    schema = schema or RAW_TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        if fmt == "parquet":
            return reader.parquet(_join(root, f"{name}.parquet"))
        if fmt == "csv":
            df = (
                reader.option("header", True)
                .option("multiLine", True)
                .option("escape", '"')
                .option("recursiveFileLookup", True)
                .option("pathGlobFilter", f"{name}.csv")
                .csv(root)
            )
            files = df.inputFiles()
            if not files:
                raise MissingTableError(f"table {name!r} not found under {root}")
            if len(files) > 1:
                raise ValueError(f"table {name!r} matches several files: {sorted(files)}")
            return df
    except AnalysisException as exc:
        raise MissingTableError(f"table {name!r} not found under {root}: {exc}") from exc
    raise ValueError(f"unsupported format {fmt!r}")


def read_tables(spark: SparkSession, root: str, names, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read several raw tables; fails on the first one that is missing."""
    return {n: read_table(spark, root, n, fmt=fmt) for n in names}


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None, mode: str = "errorifexists") -> None:
    """Write a stage output: Parquet between stages, CSV for export.

    By default an existing path is an error; pass ``mode='overwrite'`` to
    replace an earlier output deliberately.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", True).option("escape", '"').option("quoteAll", False).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


# Written for null fields so that null and '' stay distinct in CSV.
CSV_NULL = "\\N"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as headed CSV part files under ``path``.

    Fields with commas, quotes or newlines are quoted and quotes doubled,
    '' is written as ``""`` and null as ``\\N``, so reading it back with
    :func:`read_csv_export` gives the same rows.
    """
    df.write.mode(mode).option("header", True).option("escape", '"').option("nullValue", CSV_NULL).csv(path)


def write_single_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """:func:`write_csv` with one part file, written by one task: for reports
    whose size doesn't grow with the data."""
    write_csv(df.coalesce(1), path, mode)


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a CSV written by :func:`write_csv`."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", CSV_NULL)
        .csv(path)
    )
