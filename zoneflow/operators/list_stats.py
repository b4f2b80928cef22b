"""Statistics over the flat list snapshots and their join with the catalogue."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zoneflow.functions.parsing import lenient_date
from zoneflow.operators.books import valid_documents


def _nonempty_isbn(df: DataFrame) -> DataFrame:
    return df.where(F.col("isbn10") != "")


def weeks_on_list(lists: DataFrame) -> DataFrame:
    """Per list and ISBN: editions, first and last date, longest weekly run.

    A weekly run is a chain of dates each exactly 7 days after the previous.
    Dates are grouped by their weekday (days mod 7); inside one weekday a run
    is a stretch of consecutive week numbers, found as week - row_number.
    """
    d = (_nonempty_isbn(lists)
         .select("list_id", "isbn10", lenient_date("published_date").alias("d"))
         .where(F.col("d").isNotNull()).distinct())
    days = F.datediff("d", F.lit("1970-01-01").cast("date"))
    d = d.withColumn("_r", F.pmod(days, F.lit(7))).withColumn("_q", F.floor(days / 7))
    w = Window.partitionBy("list_id", "isbn10", "_r").orderBy("_q")
    runs = (d.withColumn("_island", F.col("_q") - F.row_number().over(w))
            .groupBy("list_id", "isbn10", "_r", "_island")
            .agg(F.count(F.lit(1)).alias("_len"), F.min("d").alias("_first"),
                 F.max("d").alias("_last")))
    return runs.groupBy("list_id", "isbn10").agg(
        F.sum("_len").cast("bigint").alias("editions"), F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"), F.max("_len").cast("bigint").alias("longest_run"))


def list_churn(lists: DataFrame) -> DataFrame:
    """Per list and edition after its first: ISBNs entered, dropped and stayed.

    Each membership is tagged as current (keyed by its own date) or previous
    (keyed by the list's next date), and one aggregation classifies it.
    """
    dates = (lists.select("list_id", lenient_date("published_date").alias("d"))
             .where(F.col("d").isNotNull()).distinct())
    w = Window.partitionBy("list_id").orderBy("d")
    steps = dates.select("list_id", "d", F.lag("d").over(w).alias("prev"),
                         F.lead("d").over(w).alias("next"))
    members = (_nonempty_isbn(lists)
               .select("list_id", lenient_date("published_date").alias("d"), "isbn10")
               .where(F.col("d").isNotNull()).distinct())
    tagged = members.join(steps, ["list_id", "d"])
    cur = tagged.where(F.col("prev").isNotNull()).select(
        "list_id", F.col("d").alias("published_date"), "isbn10", F.lit(1).alias("in_cur"),
        F.lit(0).alias("in_prev"))
    prev = tagged.where(F.col("next").isNotNull()).select(
        "list_id", F.col("next").alias("published_date"), "isbn10", F.lit(0).alias("in_cur"),
        F.lit(1).alias("in_prev"))
    per_isbn = cur.unionByName(prev).groupBy("list_id", "published_date", "isbn10").agg(
        F.max("in_cur").alias("c"), F.max("in_prev").alias("p"))
    counts = per_isbn.groupBy("list_id", "published_date").agg(
        F.sum(F.when((F.col("c") == 1) & (F.col("p") == 0), 1).otherwise(0)).alias("entered"),
        F.sum(F.when((F.col("c") == 0) & (F.col("p") == 1), 1).otherwise(0)).alias("dropped"),
        F.sum(F.when((F.col("c") == 1) & (F.col("p") == 1), 1).otherwise(0)).alias("stayed"))
    base = steps.where(F.col("prev").isNotNull()).select(
        "list_id", F.col("d").alias("published_date"), F.col("prev").alias("previous_date"))
    out = base.join(counts, ["list_id", "published_date"], "left")
    return out.select("list_id", "published_date", "previous_date",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ["entered", "dropped", "stayed"]])


@F.pandas_udf(T.StringType())
def nfc_trim(s: pd.Series) -> pd.Series:
    """Unicode NFC form with outer white space removed (Arrow-batched)."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip())


def author_leaderboard(lists: DataFrame) -> DataFrame:
    """Per author (NFC, trimmed, case kept): distinct books, list weeks, first date.

    Only the distinct author spellings go through Python; the rows are then
    joined to their normalised name and aggregated on the JVM.
    """
    spellings = lists.select("author").distinct().withColumn("name", nfc_trim("author"))
    rows = lists.select("author", "isbn10", "list_id",
                        lenient_date("published_date").alias("d"))
    named = rows.join(spellings, "author").where(F.col("name") != "")
    return named.groupBy(F.col("name").alias("author")).agg(
        F.countDistinct(F.when(F.col("isbn10") != "", F.col("isbn10"))).alias("books"),
        F.countDistinct("d", "list_id").alias("list_weeks"),
        F.min("d").alias("first_date"))


def catalog_isbns(catalog: DataFrame) -> DataFrame:
    """Distinct non-empty catalogue ISBN texts."""
    return catalog.select("isbn10").where(F.col("isbn10") != "").distinct()


def edition_summary(lists: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per edition text: rows, lists, distinct books and books the catalogue knows."""
    per_date = lists.groupBy("published_date").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("list_id").alias("lists"))
    books = _nonempty_isbn(lists).select("published_date", "isbn10").distinct()
    known = catalog_isbns(catalog).withColumn("_known", F.lit(1))
    matched = books.join(known, "isbn10", "left").groupBy("published_date").agg(
        F.count(F.lit(1)).alias("books"), F.count("_known").alias("matched"))
    out = per_date.join(matched, "published_date", "left")
    return out.select("published_date", F.col("rows").cast("bigint"), F.col("lists").cast("bigint"),
                      F.coalesce("books", F.lit(0)).cast("bigint").alias("books"),
                      F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"))


def cross_list_books(lists: DataFrame) -> DataFrame:
    """Books found under two or more lists in one edition, with those lists."""
    return (_nonempty_isbn(lists).groupBy("published_date", "isbn10")
            .agg(F.sort_array(F.collect_set("list_id")).alias("list_ids"))
            .withColumn("lists", F.size("list_ids").cast("bigint"))
            .where(F.col("lists") >= 2)
            .select("published_date", "isbn10", "lists", "list_ids"))


def unmatched_list_books(lists: DataFrame, catalog: DataFrame) -> DataFrame:
    """List ISBN texts ('' included) that no catalogue row carries."""
    stats = lists.groupBy("isbn10").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("published_date").alias("editions"),
        F.min(lenient_date("published_date")).alias("first_date"))
    return stats.join(catalog_isbns(catalog), "isbn10", "left_anti").select(
        "isbn10", F.col("rows").cast("bigint"), F.col("editions").cast("bigint"), "first_date")


def zone_row_counts(lists: DataFrame, catalog: DataFrame, curated: DataFrame) -> DataFrame:
    """Per edition date: rows in the raw, cleaned and curated zones (0 if none).

    A list row has one cleaned row per catalogue row of its ISBN, so the cleaned
    rows are counted without joining the rows themselves.
    """
    offers = _nonempty_isbn(catalog).groupBy("isbn10").agg(F.count(F.lit(1)).alias("offers"))
    entries = lists.groupBy(lenient_date("published_date").alias("published_date"), "isbn10").agg(
        F.count(F.lit(1)).alias("entries"))
    pairs = F.when(F.col("published_date").isNotNull(), F.col("entries") * F.col("offers"))
    raw = entries.join(offers, "isbn10", "left").groupBy("published_date").agg(
        F.sum("entries").alias("raw_rows"), F.sum(pairs).alias("cleaned_rows"))
    cu = curated.groupBy(F.to_date("published_date").alias("published_date")).agg(
        F.count(F.lit(1)).alias("curated_rows"))
    out = raw.join(cu, "published_date", "left")
    return out.select("published_date", F.col("raw_rows").cast("bigint"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ["cleaned_rows", "curated_rows"]])


def rank_moves(docs: DataFrame) -> DataFrame:
    """Per list, edition and ISBN: its rank, the rank at the list's previous edition
    and the move between them (positive = climbed; NULL for a new entry).

    Each edition is read from its latest fetch (then highest fetch_id); an ISBN
    listed twice on one list takes its best rank. Empty and NULL ISBNs are left out.
    """
    valid = valid_documents(docs).withColumn(
        "d", lenient_date(F.col("results.published_date"))).where(F.col("d").isNotNull())
    w = Window.partitionBy("d").orderBy(F.col("fetched_at").desc_nulls_last(), F.col("fetch_id").desc())
    latest = valid.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    entries = (latest.select("d", F.explode("results.lists").alias("l"))
               .select("d", F.col("l.list_id").alias("list_id"), F.explode("l.books").alias("b"))
               .select("d", "list_id", F.col("b.primary_isbn10").alias("isbn10"),
                       F.col("b.rank").alias("rank"))
               .where(F.col("isbn10") != "")
               .groupBy("list_id", "d", "isbn10").agg(F.min("rank").alias("rank")))
    editions = entries.select("list_id", "d").distinct()
    steps = editions.withColumn("previous_date", F.lag("d").over(Window.partitionBy("list_id").orderBy("d")))
    current = entries.join(steps, ["list_id", "d"])
    before = entries.select("list_id", F.col("d").alias("previous_date"), "isbn10",
                            F.col("rank").alias("previous_rank"))
    moved = current.join(before, ["list_id", "previous_date", "isbn10"], "left")
    return moved.select("list_id", F.col("d").alias("published_date"), "isbn10", "rank",
                        "previous_date", "previous_rank",
                        (F.col("previous_rank") - F.col("rank")).alias("move"))
