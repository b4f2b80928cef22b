"""Where a job writes: a folder tree and a catalog database of its own."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from zoneflow.session import new_run_dir


@dataclass
class Workspace:
    """Zone folders under ``root`` and tables in ``database``.

    Paths: ``raw/list-books``, ``raw/catalog``, ``cleaned``, ``curated``,
    ``quarantine/...``, ``star/<table>``, ``checkpoints/<query>`` and so on.
    """

    spark: SparkSession
    root: str
    database: str

    @classmethod
    def create(cls, spark: SparkSession, name: str, root: str | None = None,
               database: str | None = None) -> "Workspace":
        root = root or new_run_dir(spark, name)
        database = database or f"zoneflow_{name}_{uuid.uuid4().hex[:8]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        return cls(spark, root.rstrip("/"), database)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"
