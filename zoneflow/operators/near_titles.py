"""Catalogue offers for listed books without a catalogue ISBN, found by equal or slightly different titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.operators.recovery import comparable_name


def _piece(title: Column, size: Column, number: Column, parts: int, shift: Column | int = 0) -> Column:
    """Where a title of ``size`` characters has its piece ``number`` of ``parts`` nearly equal ones, read ``shift`` further right."""
    short, longer = F.floor(size / parts), size % parts
    begin = number * short + F.greatest(number - (parts - longer), F.lit(0))
    length = short + F.when(number >= parts - longer, 1).otherwise(0)
    return F.when(begin + shift >= 0, F.substring(title, (begin + shift + 1).cast("int"), length.cast("int")))


def near_titles(left: DataFrame, right: DataFrame, max_distance: int) -> DataFrame:
    """All pairs of a ``title`` and an ``offer_title`` that at most ``max_distance`` insertions, deletions or replacements separate.

    A title is cut into one piece more than there may be changes. One piece then stays whole, and lies
    at most ``max_distance`` characters from its place in the other title. So titles are joined on such pieces, and
    only those that share one are compared. Titles so short that a piece is empty are few, and meet by their length.
    """
    parts, near = max_distance + 1, F.sequence(F.lit(-max_distance), F.lit(max_distance))
    numbers = F.sequence(F.lit(0), F.lit(max_distance))
    size = F.length("title")
    cut = left.select("title", F.explode(F.transform(numbers, lambda i: F.struct(
        size.alias("size"), i.alias("number"), _piece(F.col("title"), size, i, parts).alias("piece")))).alias("key"))
    sizes = F.filter(F.transform(near, lambda d: F.length("offer_title") + d), lambda n: n > 0)
    read = F.flatten(F.transform(sizes, lambda n: F.flatten(F.transform(numbers, lambda i: F.transform(near, lambda d: F.struct(
        n.alias("size"), i.alias("number"), _piece(F.col("offer_title"), n, i, parts, d).alias("piece")))))))
    keys = right.select("offer_title", F.explode(F.array_distinct(read)).alias("key")).where("key.piece IS NOT NULL")
    return (cut.join(keys, "key").select("title", "offer_title").distinct()
            .withColumn("distance", F.levenshtein("title", "offer_title", max_distance)).where("distance >= 0"))


def near_title_offers(lists: DataFrame, catalog: DataFrame, max_distance: int = 2) -> DataFrame:
    """Offers whose title equals that of a listed book, or nearly, where the catalogue lacks the book's ISBN.

    Titles are compared without differences in case, white space and Unicode form. Returns a row for each pair of a listed and an
    offered title: ``title``, ``offer_title``, ``distance``, ``offers`` (catalogue rows with that title) and ``same_author``
    (whether any listed and any offered book with these titles have the same author).
    """
    lost = lists.join(catalog.select("isbn10").where("isbn10 != ''").distinct(), "isbn10", "left_anti")
    wanted = (lost.select("title", "author").distinct()
              .select(comparable_name("title").alias("title"), comparable_name("author").alias("author")).where("title != ''").distinct())
    offered = (catalog.groupBy("title", "brand").agg(F.count("*").alias("n"))
               .select(comparable_name("title").alias("offer_title"), comparable_name("brand").alias("author"), "n").where("offer_title != ''"))
    offers = offered.groupBy("offer_title").agg(F.sum("n").alias("offers"))
    pairs = near_titles(wanted.select("title").distinct(), offers.select("offer_title"), max_distance)
    same = (pairs.join(wanted.where("author != ''"), "title").join(offered.select("offer_title", "author").distinct(), ["offer_title", "author"])
            .select("title", "offer_title", F.lit(True).alias("same_author")).distinct())
    return (pairs.join(offers, "offer_title").join(same, ["title", "offer_title"], "left")
            .select("title", "offer_title", "distance", "offers", F.coalesce("same_author", F.lit(False)).alias("same_author")))
