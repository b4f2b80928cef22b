"""Parquet zones partitioned by date, and the catalog tables declared over them.

Tables are external (``LOCATION``), so dropping or re-declaring one never
touches data files. Replacing partitions inserts through the table with dynamic
partition overwrite set for the session, so partitions that the rows don't name stay.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.session import session_conf

APPEND = "append"
REPLACE_PARTITIONS = "replace_partitions"
REPLACE_ALL = "replace_all"


def write_partitioned_parquet(df: DataFrame, path: str, partition_by: str | list[str] = "published_date",
                              mode: str = APPEND, max_records_per_file: int | None = None) -> None:
    """Write ``df`` as Parquet with one folder per partition value.

    ``mode``: ``append`` adds files; ``replace_partitions`` replaces only the
    partitions present in ``df``; ``replace_all`` replaces the whole folder.
    Rows are rebalanced on the partition columns first: adaptive execution
    then sizes the write tasks from the data, so each partition gets a few
    well-sized files instead of one small file from every task, and a hot
    date is split over several tasks rather than landing in one.
    ``maxRecordsPerFile`` additionally bounds any single file.
    """
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    writer = df.hint("rebalance", *cols).write.partitionBy(*cols).format("parquet")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if mode == APPEND:
        writer.mode("append").save(path)
    elif mode == REPLACE_PARTITIONS:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)
    elif mode == REPLACE_ALL:
        writer.mode("overwrite").option("partitionOverwriteMode", "static").save(path)
    else:
        raise ValueError(f"unknown write mode {mode!r}")


def _ddl_columns(schema: T.StructType, exclude: list[str]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields
                     if f.name not in exclude)


def create_external_table(spark: SparkSession, name: str, schema: T.StructType,
                          partition_by: list[str], path: str,
                          properties: dict[str, str] | None = None) -> None:
    """Declare a Parquet table over an existing folder and make its partitions visible."""
    parts = [f for f in schema.fields if f.name in partition_by]
    cols = _ddl_columns(schema, partition_by)
    part_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts)
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(f"'{k}'='{v}'" for k, v in properties.items()) + ")"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}, {part_ddl}) USING parquet "
              f"PARTITIONED BY ({', '.join('`' + p + '`' for p in partition_by)}) "
              f"LOCATION '{path}'{props}")
    if partition_by:
        spark.catalog.recoverPartitions(name)


def sync_catalog(spark: SparkSession, df: DataFrame, name: str, path: str,
                 partition_by: list[str], mode: str = APPEND) -> None:
    """Write ``df`` into the table ``name`` (at ``path``) and keep the catalog in step.

    The table is created on the first write, with dynamic partition overwrite
    as its own option. Later writes first add any new columns to the
    registered schema (old rows read NULL there). Appends and partition
    replacement insert through the table, so Spark registers exactly the
    partitions it wrote instead of re-listing the whole folder. To replace a whole
    table, use :func:`publish_table`.
    """
    if not spark.catalog.tableExists(name):
        declare_partitioned_table(spark, name, df.schema, partition_by, path)
    known = {f.name.lower() for f in spark.table(name).schema.fields}
    new_cols = [f for f in df.schema.fields if f.name.lower() not in known]
    if new_cols:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ("
                  + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new_cols) + ")")
    table_fields = spark.table(name).schema.fields
    # The table's column order (data columns, then partition columns); absent columns are NULL.
    ordered = df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None))
                          .cast(f.dataType).alias(f.name) for f in table_fields])
    if mode not in (APPEND, REPLACE_PARTITIONS):
        raise ValueError(f"unknown write mode {mode!r}")
    view = f"zoneflow_rows_{uuid.uuid4().hex[:12]}"
    ordered.hint("rebalance", *partition_by).createOrReplaceTempView(view)
    verb = "INSERT OVERWRITE TABLE" if mode == REPLACE_PARTITIONS else "INSERT INTO"
    parts = ", ".join(f"`{p}`" for p in partition_by)
    try:
        # The setting also holds for tables that were declared without the option of their own.
        with session_conf(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
            spark.sql(f"{verb} {name} PARTITION ({parts}) SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def publish_table(spark: SparkSession, df: DataFrame, name: str, path: str, partition_by: list[str]) -> None:
    """Replace everything that readers find under ``name`` by ``df``, in one step.

    Each version is a table of its own, in a new folder under ``path``, and ``name`` is a view of
    the newest complete one. A stop at any point leaves the version before it readable. Versions before the last two
    leave the catalog; their files stay.
    """
    database, _, short = name.rpartition(".")
    known = sorted(t.name for t in spark.catalog.listTables(database or None, f"{short}_v*"))
    version = f"{name}_v{time.time_ns():020d}"
    declare_partitioned_table(spark, version, df.schema, partition_by, f"{path.rstrip('/')}/{version.rpartition('_')[2]}")
    sync_catalog(spark, df, version, path, partition_by)
    if not known and spark.catalog.tableExists(name):  # a plain table from before its first publication
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {version}")
    for old in known[:-1]:
        spark.sql(f"DROP TABLE {database + '.' if database else ''}{old}")


def declare_partitioned_table(spark: SparkSession, name: str, schema: T.StructType,
                              partition_by: list[str], path: str) -> None:
    """Create a Parquet table whose overwrites replace only the partitions written."""
    data = [f for f in schema.fields if f.name not in partition_by]
    parts = [next(f for f in schema.fields if f.name == p) for p in partition_by]
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data + parts)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
              f"OPTIONS (partitionOverwriteMode 'dynamic') "
              f"PARTITIONED BY ({', '.join('`' + p + '`' for p in partition_by)}) LOCATION '{path}'")
    try:
        spark.catalog.recoverPartitions(name)  # partitions already in the folder, if any
    except Exception as exc:  # a new location has no folder yet: nothing to recover
        if "FileNotFoundException" not in str(exc) and "does not exist" not in str(exc):
            raise
