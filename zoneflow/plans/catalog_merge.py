"""Merging landed catalogue records into the current catalogue table by asin.

The current table is partitioned by a hash bucket of asin. A merge touches only
the buckets its records fall into: it reads those buckets (partition pruning),
keeps the latest state per asin among old and new records, stages the result
and then replaces just those buckets. Merging the same records again, or in
another order, gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zoneflow import schemas
from zoneflow.operators.catalog import latest_by_asin
from zoneflow.plans.workspace import Workspace
from zoneflow.sinks.zones import REPLACE_PARTITIONS, create_external_table, \
    write_partitioned_parquet

BUCKETS = 64


def asin_bucket(buckets: int = BUCKETS):
    return F.pmod(F.xxhash64("asin"), F.lit(buckets)).cast("int")


def run_upsert_catalog(ws: Workspace, table: str, records: DataFrame,
                       buckets: int = BUCKETS) -> None:
    """Update ``table`` in place with ``records`` (the 14 catalogue columns).

    ``buckets`` fixes the table's layout when it is first created: choose it
    so that one bucket holds about a gigabyte, since a merge rewrites every
    bucket its records touch.
    """
    spark = ws.spark
    path = ws.path("current-catalog")
    staged = ws.path("staging", f"catalog-merge-{uuid.uuid4().hex[:12]}")
    updates = records.select(*schemas.CATALOG_COLUMNS).where(F.col("asin").isNotNull()) \
        .withColumn("bucket", asin_bucket(buckets))
    if spark.catalog.tableExists(table):
        # At most ``buckets`` rows: a proven bound for the broadcast.
        touched = updates.select("bucket").distinct()
        current = spark.table(table).join(F.broadcast(touched), "bucket", "left_semi")
        candidates = current.select(*schemas.CATALOG_COLUMNS, "bucket").unionByName(updates)
    else:
        candidates = updates
    merged = latest_by_asin(candidates)
    # Stage first: the buckets being replaced are also being read.
    merged.write.mode("overwrite").parquet(staged)
    write_partitioned_parquet(spark.read.parquet(staged), path, "bucket", mode=REPLACE_PARTITIONS)
    if not spark.catalog.tableExists(table):
        schema = spark.read.parquet(staged).schema
        create_external_table(spark, table, schema, ["bucket"], path)
    else:
        spark.catalog.recoverPartitions(table)
        spark.catalog.refreshTable(table)
