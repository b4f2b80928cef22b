"""Content-derived surrogate keys.

Parquet tables have no identity columns, and a random or position-based id
changes when a lost task is recomputed. A hash of the row's content is
deterministic under retries and equal for equal rows, which also makes it a
natural de-duplication key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_key(*cols: str) -> Column:
    """SHA-256 over the named columns; NULL and '' hash differently.

    The columns are serialised as a JSON object keyed by column name, so a
    NULL (left out of the object) can never be confused with a value.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)
