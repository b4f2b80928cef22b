"""Retail catalogue checks: typed views, problem flags, duplicates, profile, merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zoneflow import schemas
from zoneflow.functions.parsing import (
    DECIMAL_NUMERAL, leading_token, lenient_bigint, lenient_float,
)

# Nine ASCII digits, then a digit or an upper-case X.
ISBN10_SHAPE = r"^[0-9]{9}[0-9X]\z"

PRICE_QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def lenient_cast(catalog: DataFrame) -> DataFrame:
    """Price and review text next to their parsed numbers; every row kept."""
    return catalog.select("asin", F.col("final_price").alias("price_text"),
                          lenient_float("final_price").alias("price"),
                          F.col("reviews_count").alias("reviews_text"),
                          lenient_bigint("reviews_count").alias("reviews"))


def regex_extract_rating(catalog: DataFrame) -> DataFrame:
    """The rating phrase and its leading number text."""
    return catalog.select("asin", "rating", leading_token("rating").alias("rating2"))


def problem_flags(catalog: DataFrame) -> DataFrame:
    """All rows with four flags: unusable ISBN, price, review count or rating."""
    rating2 = leading_token("rating")
    return catalog.select(
        "*",
        F.coalesce(~F.col("isbn10").rlike(ISBN10_SHAPE), F.lit(True)).alias("bad_isbn"),
        lenient_float("final_price").isNull().alias("bad_price"),
        lenient_bigint("reviews_count").isNull().alias("bad_reviews"),
        F.coalesce(~rating2.rlike(DECIMAL_NUMERAL), F.lit(True)).alias("bad_rating"))


FLAG_COLUMNS = ["bad_isbn", "bad_price", "bad_reviews", "bad_rating"]


def any_problem():
    return F.col("bad_isbn") | F.col("bad_price") | F.col("bad_reviews") | F.col("bad_rating")


def quarantine_bad_rows(catalog: DataFrame) -> DataFrame:
    """Rows with at least one problem: asin, isbn10 and the four flags."""
    return problem_flags(catalog).where(any_problem()).select("asin", "isbn10", *FLAG_COLUMNS)


def usable_rows(catalog: DataFrame) -> DataFrame:
    """Rows without any problem, in the raw shape."""
    return problem_flags(catalog).where(~any_problem()).select(*catalog.columns)


def duplicate_isbns(catalog: DataFrame) -> DataFrame:
    """ISBNs carried by two or more rows, with how far their parsed prices disagree."""
    return (catalog.where(F.col("isbn10") != "")
            .select("isbn10", lenient_float("final_price").alias("price"))
            .groupBy("isbn10")
            .agg(F.count(F.lit(1)).alias("offers"), F.countDistinct("price").alias("prices"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price"))
            .where(F.col("offers") >= 2))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, empty strings and distinct non-NULL values.

    The table is unpivoted to (column, value) and aggregated twice; the first
    aggregation combines map-side, so repeated values shrink before the shuffle.
    Values are shuffled as digests, whatever the length of the text.
    """
    cols = df.columns
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "value")
    per_value = long.groupBy("column_name", (F.col("value") == "").alias("empty"),
                             F.unhex(F.sha2("value", 256)).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(F.when(F.col("empty"), F.col("n")).otherwise(0)).cast("bigint").alias("empties"),
        F.count("value").cast("bigint").alias("distinct_values"))


def approx_price_quantiles(catalog: DataFrame, quantiles: list[float] = PRICE_QUANTILES,
                           accuracy: int = 10000) -> DataFrame:
    """Price percentiles in one pass; rank error at most n / accuracy.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so
    memory stays bounded whatever the number of rows.
    """
    price = lenient_float("final_price")
    summary = catalog.select(price.alias("price")).where(F.col("price").isNotNull()).agg(
        F.percentile_approx("price", F.array(*[F.lit(q) for q in quantiles]), accuracy).alias("p"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return summary.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("p").alias("price")))
                          .alias("z")).select(F.col("z.q").cast("double").alias("q"),
                                              F.col("z.price").cast("float").alias("price"))


def latest_by_asin(records: DataFrame) -> DataFrame:
    """One record per non-NULL asin: latest ``scraped_at`` (ISO text), then the
    smallest record comparing its columns in table order; NULLs last.
    """
    order = [F.col("scraped_at").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in schemas.CATALOG_COLUMNS]
    w = Window.partitionBy("asin").orderBy(*order)
    return (records.where(F.col("asin").isNotNull())
            .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn"))


def price_changes(records: DataFrame) -> DataFrame:
    """Price changes of each listing over scrape time.

    ``records`` are landed catalogue records (the 14 columns). For every
    listing (non-NULL asin) the distinct (scraped_at, price) states are ordered
    by scraped_at (ISO text), and each state whose parsed price differs from the
    listing's previous state is reported: asin, isbn10, scraped_at, price,
    previous_price (NULL for the first state). States without a scrape time
    or a parseable price are left out.

    A listing scraped very often is not ordered in one task: states are
    grouped in (asin, scrape day) chunks, compared inside each chunk, and each
    chunk's first state is compared with the previous chunk's last state.
    """
    states = (records.where(F.col("asin").isNotNull() & (F.col("scraped_at") != ""))
              .select("asin", "isbn10", "scraped_at", lenient_float("final_price").alias("price"))
              .where(F.col("price").isNotNull())
              .groupBy("asin", "scraped_at", "price").agg(F.min("isbn10").alias("isbn10"))
              .withColumn("_chunk", F.substring("scraped_at", 1, 10)))
    w = Window.partitionBy("asin", "_chunk").orderBy("scraped_at", "price")
    rows = states.withColumn("_prev", F.lag("price").over(w))
    chunks = rows.groupBy("asin", "_chunk").agg(
        F.max_by("price", F.struct("scraped_at", "price")).alias("_last"))
    wc = Window.partitionBy("asin").orderBy("_chunk")
    chunks = chunks.withColumn("_before", F.lag("_last").over(wc)).select("asin", "_chunk", "_before")
    joined = rows.join(chunks, ["asin", "_chunk"])
    previous = F.when(F.col("_prev").isNull(), F.col("_before")).otherwise(F.col("_prev"))
    out = joined.withColumn("previous_price", previous)
    return (out.where(F.col("previous_price").isNull() | (F.col("previous_price") != F.col("price")))
            .select("asin", "isbn10", "scraped_at", "price", "previous_price"))
