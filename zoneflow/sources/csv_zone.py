"""Raw CSV zones: folder trees of CSV files with a header, read as text."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow import schemas


def csv_read_options(multi_line: bool = True) -> dict[str, str]:
    """Options matching the snapshot writer.

    ``multiLine`` is needed for quoted line breaks; such files cannot be split
    across tasks, so turn it off for large single-line inputs to get split reads.
    ``enforceSchema=false`` checks every file's header against the declared
    names, so a file with reordered columns fails instead of being read by
    position. A record with too few fields is kept; the missing ones are empty.
    """
    return {
        "header": "true",
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "multiLine": "true" if multi_line else "false",
        "recursiveFileLookup": "true",
        "enforceSchema": "false",
        "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
    }


def first_file_header(spark: SparkSession, path: str) -> list[str]:
    """The header names of the first CSV file under ``path`` (by path order).

    Only file names are listed (the binary-file source does not read content
    unless asked), then one line of one file is read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.csv").load(path).select("path").orderBy("path").limit(1)
             .collect())
    if not files:
        raise FileNotFoundError(f"no CSV file under {path}")
    line = spark.read.text(files[0]["path"]).limit(1).collect()[0][0]
    return next(csv.reader([line]))


def read_csv_zone(spark: SparkSession, path: str | list[str], columns: list[str] | None = None,
                  index_column: str | None = None, multi_line: bool = True,
                  empty_as_text: bool = True, null_text: str | None = None) -> DataFrame:
    """Read every CSV file under ``path`` (nested folders included) as text.

    ``columns`` are the expected header names, in order; by default they are
    the header of the first file, so every other file must match it. If
    ``index_column`` is given, the first header name is expected to be empty
    and that column is renamed to ``index_column``. Empty fields read as ''
    when ``empty_as_text`` (a text zone has no NULLs). Fields equal to ``null_text`` are then NULL.
    """
    if columns is None:
        found = first_file_header(spark, path if isinstance(path, str) else path[0])
        columns = [index_column if (index_column and i == 0 and not c) else c
                   for i, c in enumerate(found)]
    header = [("" if (index_column and i == 0) else c) for i, c in enumerate(columns)]
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in header])
    reader = spark.read.schema(schema)
    for k, v in csv_read_options(multi_line).items():
        reader = reader.option(k, v)
    df = reader.csv(path).toDF(*columns)
    if empty_as_text:
        df = df.na.fill("")
    if null_text is not None:
        df = df.select(*(F.nullif(F.col(c), F.lit(null_text)).alias(c) for c in df.columns))
    return df


def read_list_snapshots(spark: SparkSession, path: str | list[str], multi_line: bool = True,
                        null_text: str | None = None) -> DataFrame:
    """Raw list snapshots: an unnamed index column, then the nine list columns."""
    return read_csv_zone(spark, path, schemas.RAW_LIST_COLUMNS, index_column="row_index",
                         multi_line=multi_line, null_text=null_text)


def read_raw_catalog(spark: SparkSession, path: str | list[str], multi_line: bool = True,
                     null_text: str | None = None) -> DataFrame:
    """The raw retail catalogue: fourteen text columns."""
    return read_csv_zone(spark, path, schemas.CATALOG_COLUMNS, multi_line=multi_line, null_text=null_text)
