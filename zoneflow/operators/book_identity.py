"""Which list entries and catalogue offers are the same book."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.functions.parsing import lenient_float
from zoneflow.operators.components import connected_components
from zoneflow.operators.recovery import comparable_name
from zoneflow.session import stored


def isbn_key(isbn: str | Column) -> Column:
    """The ISBN-10 that a text means, or NULL.

    White space and hyphens don't count, and x is X. Of a 13-digit ISBN that begins with 978, the nine digits
    after that get their ISBN-10 check digit; the check digit of a 10-digit one is taken as it is.
    """
    text = F.translate(F.regexp_replace(isbn, r"[\p{IsWhite_Space}-]", ""), "x", "X")
    digits = F.substring(text, 4, 9)
    weighted = sum((10 - i) * F.substring(digits, i + 1, 1).try_cast("int") for i in range(9))
    check = F.pmod(-weighted, F.lit(11))
    return (F.when(text.rlike(r"\A[0-9]{9}[0-9X]\z"), text)
            .when(text.rlike(r"\A978[0-9]{10}\z"), F.concat(digits, F.when(check == 10, "X").otherwise(check.cast("string")))))


def _keyed(rows: DataFrame, author: str, kind: str, *prices: Column) -> DataFrame:
    """Rows counted by ISBN key and title key. Text is normalised once for each distinct spelling."""
    found = (rows.groupBy("isbn10", "title", author).agg(F.count("*").alias(kind), *prices)
             .withColumn("_title", comparable_name("title")).withColumn("_author", comparable_name(author)))
    title = F.when((F.col("_title") != "") & (F.col("_author") != ""), F.to_json(F.array("_title", "_author")))
    return found.select(isbn_key("isbn10").alias("isbn"), title.alias("title"), kind, *["price"] * len(prices))


def resolve_books(lists: DataFrame, catalog: DataFrame) -> DataFrame:
    """Group list entries and catalogue offers into books by shared ISBN or shared title and author.

    A misspelt, missing or other ISBN still leads to the book through its title, and the other way round, also over
    several rows. Returns a row for each book: ``isbns`` (ascending), ``entries`` (list rows), ``offers``
    (catalogue rows) and ``min_price`` (NULL if no offer has one). Rows without an ISBN and without a title and
    author are left out.

    Rows with the same two keys are counted together first, so a book with millions of rows is one row from
    there on, and only distinct pairs of keys are linked.
    """
    entries = _keyed(lists, "author", "entries")
    offers = _keyed(catalog, "brand", "offers", F.min(lenient_float("final_price")).alias("price"))
    keyed = stored(entries.unionByName(offers, allowMissingColumns=True).where("isbn IS NOT NULL OR title IS NOT NULL")
                   .groupBy("isbn", "title").agg(F.sum("entries").alias("entries"), F.sum("offers").alias("offers"), F.min("price").alias("price"))
                   .withColumn("a", F.concat(F.lit("isbn "), "isbn")).withColumn("b", F.concat(F.lit("title "), "title")), "book-keys")
    books = connected_components(keyed)
    return (keyed.withColumn("node", F.coalesce("a", "b")).join(books, "node", "left")
            .groupBy(F.coalesce("component", "node").alias("book"))
            .agg(F.array_sort(F.collect_set("isbn")).alias("isbns"), F.coalesce(F.sum("entries"), F.lit(0)).alias("entries"),
                 F.coalesce(F.sum("offers"), F.lit(0)).alias("offers"), F.min("price").alias("min_price")).drop("book"))
