"""Zipped catalogue drops: unpack on the executors, land CSV members, read them.

Each archive is handled by one task (an archive is one binary value, so
parallelism comes from the number of archives). The task first verifies the
whole archive (every member's CRC), so an archive that cannot be opened or
fully read lands nothing and is reported instead. Readable ``.csv`` members
are streamed to ``<zone>/<try>/<archive_id>/m-<hex of member name>.csv`` with
bounded memory. Each try of a task has its own folder, and only the files that
the report names are read, so a try that was stopped leaves no rows behind.
Parsing the landed CSV is then Spark's own reader.
"""

from __future__ import annotations

import io
import os
import shutil
import uuid
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow import schemas
from zoneflow.session import local_path
from zoneflow.sources.csv_zone import read_csv_zone

LANDING_SCHEMA = T.StructType([
    T.StructField("archive_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("landed_path", T.StringType()),
    T.StructField("error", T.StringType()),
])


def _member_file(zone: str, archive_id: int, member: str) -> str:
    return f"{zone}/{archive_id}/m-{member.encode('utf-8').hex()}.csv"


def _open_output(path: str):
    """Open ``path`` for writing through pyarrow's filesystem layer."""
    if path.startswith("file:") or "://" not in path:
        p = local_path(path)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        return open(p, "wb")
    from pyarrow import fs as pafs
    filesystem, inner = pafs.FileSystem.from_uri(path)
    filesystem.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    return filesystem.open_output_stream(inner)


def _land_partition(batches: Iterator[pd.DataFrame], zone: str) -> Iterator[pd.DataFrame]:
    zone = f"{zone}/{uuid.uuid4().hex}"
    for batch in batches:
        out = []
        for archive_id, file_name, content in zip(batch["archive_id"], batch["file_name"],
                                                  batch["content"]):
            archive_id = int(archive_id)
            try:  # reads every member once, so that only write errors can follow
                archive = zipfile.ZipFile(io.BytesIO(content))
                bad = archive.testzip()
                if bad is not None:
                    raise zipfile.BadZipFile(f"corrupt member {bad}")
            except Exception as exc:  # an unreadable archive is reported, not raised
                out.append((archive_id, file_name, None, None, f"{type(exc).__name__}: {exc}"))
                continue
            with archive:
                for info in archive.infolist():
                    if info.is_dir() or not info.filename.lower().endswith(".csv"):
                        continue
                    target = _member_file(zone, archive_id, info.filename)
                    with archive.open(info) as src, _open_output(target) as dst:
                        shutil.copyfileobj(src, dst, 1 << 20)
                    out.append((archive_id, file_name, info.filename, target, None))
        yield pd.DataFrame(out, columns=[f.name for f in LANDING_SCHEMA.fields])


def land_archives(archives: DataFrame, zone: str) -> DataFrame:
    """Unpack every archive into ``zone``; one row per landed member or failed archive.

    ``archives`` has ``archive_id``, ``file_name`` and ``content`` (the zip
    bytes), for example the output of ``spark.read.format("binaryFile")``
    with an id and name added. Run it once (an action) before reading the zone,
    with ``spark.sql.execution.arrow.maxRecordsPerBatch`` set to 1 so that a
    Python worker holds one archive at a time (the ingest job does this).
    """
    zone = zone.rstrip("/")
    # No shuffle: the scan's own splits decide which task unpacks which
    # archive, so the archive bytes never cross the network.
    src = archives.select("archive_id", "file_name", "content")
    return src.mapInPandas(lambda it: _land_partition(it, zone), LANDING_SCHEMA)


def read_landed_catalog(spark: SparkSession, files: list[str]) -> DataFrame:
    """Read landed members (``landed_path`` of the report): archive_id, member, then the 14 catalogue columns."""
    df = read_csv_zone(spark, files, schemas.CATALOG_COLUMNS)
    path = F.col("_metadata.file_path")
    landed = r"/(-?[0-9]+)/m-([0-9a-f]*)\.csv$"  # <archive_id>/m-<hex of member name>.csv
    archive_id = F.regexp_extract(path, landed, 1).try_cast("bigint")
    member = F.decode(F.unhex(F.regexp_extract(path, landed, 2)), "UTF-8")
    return df.select(archive_id.alias("archive_id"), member.alias("member"),
                     *schemas.CATALOG_COLUMNS)


def read_binary_archives(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """Archives landed as files; archive_id is a 64-bit hash of the file path (may be negative)."""
    df = spark.read.format("binaryFile").option("pathGlobFilter", glob) \
        .option("recursiveFileLookup", "true").load(path)
    name = F.regexp_extract(F.col("path"), r"([^/]+)$", 1)
    return df.select(F.xxhash64("path").alias("archive_id"), name.alias("file_name"), "content")
