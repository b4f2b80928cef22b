"""Browser, operating-system and device families from user-agent text.

Families are decided by ordered pattern tests written as built-in ``CASE``
expressions, so parsing stays on the JVM. The order matters: Edge and Opera
announce Chrome, Chrome announces Safari, every browser announces Mozilla.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.operators.play_stats import unique_events
from zoneflow.operators.star import filter_next_song

# (family, pattern) pairs, tested in order; the first match wins.
BROWSER_RULES = [
    ("App", r"^[A-Za-z]+App/"),
    ("Edge", r"Edg(e|A|iOS)?/"),
    ("Opera", r"OPR/|Opera"),
    ("Internet Explorer", r"Trident/|MSIE "),
    ("Firefox", r"Firefox/|FxiOS/"),
    ("Chrome", r"Chrome/|CriOS/"),
    ("Safari", r"Safari/|AppleWebKit/"),
]
OS_RULES = [
    ("iOS", r"iPhone|iPad|iPod|iOS"),
    ("Android", r"Android"),
    ("Windows", r"Windows"),
    ("Mac OS X", r"Mac OS X|Macintosh"),
    ("Linux", r"Linux|X11|Ubuntu"),
]
DEVICE_RULES = [
    ("Tablet", r"iPad|[Tt]ablet"),
    ("Mobile", r"Mobile|iPhone|iPod|[Pp]hone|Android"),
]


def _classify(text: Column, rules: list[tuple[str, str]], default: str) -> Column:
    expr = None
    for family, pattern in rules:
        expr = (F.when(text.rlike(pattern), F.lit(family)) if expr is None
                else expr.when(text.rlike(pattern), F.lit(family)))
    return expr.otherwise(F.lit(default))


def with_families(df: DataFrame, agent: str = "userAgent") -> DataFrame:
    """Add browser, os and device; a missing agent is 'Unknown' in all three."""
    text = F.regexp_replace(F.col(agent), r'^"+|"+$', "")
    missing = F.col(agent).isNull()
    return df.select(
        "*",
        F.when(missing, "Unknown").otherwise(_classify(text, BROWSER_RULES, "Other")).alias("browser"),
        F.when(missing, "Unknown").otherwise(_classify(text, OS_RULES, "Other")).alias("os"),
        F.when(missing, "Unknown").otherwise(_classify(text, DEVICE_RULES, "Desktop")).alias("device"))


def user_agent_families(events: DataFrame) -> DataFrame:
    """Distinct plays and listeners per browser, OS and device family.

    Plays are first counted per (agent text, user) with a map-side combine,
    so the pattern tests run once per distinct pair rather than once per play.
    """
    per_agent = (unique_events(filter_next_song(events), ["userAgent", "userId"])
                 .groupBy("userAgent", "userId").agg(F.count(F.lit(1)).alias("_plays")))
    return with_families(per_agent).groupBy("browser", "os", "device").agg(
        F.sum("_plays").cast("bigint").alias("plays"),
        F.countDistinct("userId").cast("bigint").alias("users"))
