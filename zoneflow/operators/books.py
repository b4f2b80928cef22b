"""The book workload: flatten lists, join the catalogue, clean, deduplicate, curate, pick.

Input shapes:

* documents: ``fetch_id``, ``fetched_at`` and a ``results`` struct as in
  :data:`zoneflow.schemas.RESULTS` (the landed bestseller body);
* raw lists: the text columns of :data:`zoneflow.schemas.RAW_LISTS`;
* raw catalogue: the text columns of :data:`zoneflow.schemas.RAW_CATALOG`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zoneflow import schemas
from zoneflow.functions.parsing import leading_token, lenient_bigint, lenient_date, lenient_float
from zoneflow.operators.ranking import top_k, with_global_position

MAX_PRICE = 10.0
MIN_REVIEWS = 15000

LIST_TEXT_COLUMNS = ["list_id", "list_name", "list_updated", "title", "author", "description",
                     "url", "isbn10", "published_date"]


# ---------------------------------------------------------------- documents

def valid_documents(docs: DataFrame) -> DataFrame:
    """Documents whose results, published date and lists are all present."""
    return docs.where(F.col("results").isNotNull()
                      & F.col("results.published_date").isNotNull()
                      & F.col("results.lists").isNotNull())


def invalid_documents(docs: DataFrame) -> DataFrame:
    """The complement of :func:`valid_documents`, with the reason."""
    reason = (F.when(F.col("results").isNull(), F.lit("missing results"))
              .when(F.col("results.published_date").isNull(), F.lit("missing published_date"))
              .otherwise(F.lit("missing lists")))
    return (docs.where(F.col("results").isNull()
                       | F.col("results.published_date").isNull()
                       | F.col("results.lists").isNull())
            .select("fetch_id", reason.alias("reason")))


def _with_list_offsets(docs: DataFrame) -> DataFrame:
    """Add ``_offsets``: per list, the number of book entries in earlier lists.

    Computed inside each document with higher-order functions, so numbering
    the entries needs neither a shuffle nor a window.
    """
    sizes = F.transform(F.col("results.lists"),
                        lambda l: F.when(l["books"].isNull(), F.lit(0)).otherwise(F.size(l["books"])))
    offsets = F.transform(sizes, lambda s, i: F.aggregate(F.slice(sizes, 1, i), F.lit(0),
                                                          lambda acc, x: acc + x))
    return docs.withColumn("_offsets", offsets)


def flatten_lists(docs: DataFrame) -> DataFrame:
    """One row per book entry of every list of every document with results.

    Columns: fetch_id, published_date (text), list_pos, book_pos (0-based
    array positions), row_index (0-based position in document order), the
    list fields and the renamed book fields. Lists without books emit nothing.
    """
    d = _with_list_offsets(docs.where(F.col("results").isNotNull()))
    lists = d.select("fetch_id", F.col("results.published_date").alias("published_date"),
                     "_offsets", F.posexplode("results.lists").alias("list_pos", "list"))
    books = lists.select(
        "fetch_id", "published_date", "list_pos",
        F.element_at("_offsets", F.col("list_pos") + 1).alias("_offset"),
        F.col("list.list_id").alias("list_id"), F.col("list.list_name").alias("list_name"),
        F.col("list.updated").alias("list_updated"),
        F.posexplode("list.books").alias("book_pos", "book"))
    return books.select(
        "fetch_id", "published_date", F.col("list_pos").cast("int").alias("list_pos"),
        F.col("book_pos").cast("int").alias("book_pos"),
        (F.col("_offset") + F.col("book_pos")).cast("bigint").alias("row_index"),
        "list_id", "list_name", "list_updated",
        F.col("book.title").alias("title"), F.col("book.author").alias("author"),
        F.col("book.description").alias("description"),
        F.col("book.amazon_product_url").alias("url"),
        F.col("book.primary_isbn10").alias("isbn10"))


def snapshot_row_index(docs: DataFrame) -> DataFrame:
    """Entries numbered from 0 per document: fetch_id, row_index, list_id, isbn10."""
    return flatten_lists(docs).select("fetch_id", "row_index", "list_id", "isbn10")


def select_edition(docs: DataFrame, run_date: str | Column) -> DataFrame:
    """Valid documents of the earliest edition on or after ``run_date``.

    Columns: fetch_id, published_date (date), fetched_at. Repeated fetches of
    that edition all appear; no rows if no edition qualifies.
    """
    rd = F.to_date(F.lit(run_date)) if isinstance(run_date, str) else run_date
    cands = (valid_documents(docs)
             .select("fetch_id", lenient_date(F.col("results.published_date")).alias("published_date"),
                     "fetched_at")
             .where(F.col("published_date") >= rd))
    # A global aggregate is one row, so the broadcast below has a proven bound.
    edition = cands.agg(F.min("published_date").alias("_edition"))
    return cands.join(F.broadcast(edition), F.col("published_date") == F.col("_edition")).drop("_edition")


def choose_fetch(docs: DataFrame, run_date: str | Column) -> DataFrame:
    """The one document a run processes: the due edition, latest fetch, highest fetch_id."""
    chosen = select_edition(docs, run_date).agg(
        F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("_fetch"))
    return docs.join(F.broadcast(chosen), F.col("fetch_id") == F.col("_fetch"), "left_semi")


def chosen_fetch_id(docs: DataFrame, run_date: str | Column) -> int | None:
    """The fetch id a run processes, or None when no edition is due (one value)."""
    row = select_edition(docs, run_date).agg(
        F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("_fetch")).first()
    return None if row is None else row["_fetch"]


def list_snapshot(docs: DataFrame) -> DataFrame:
    """The flat list snapshot of valid documents, text only, NULL as ''.

    Columns as :data:`zoneflow.schemas.RAW_LISTS` with a bigint ``row_index``.
    """
    flat = flatten_lists(valid_documents(docs))
    text = {c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in LIST_TEXT_COLUMNS}
    return flat.select(F.col("row_index"), *[text[c] for c in LIST_TEXT_COLUMNS])


def ingest_lists(docs: DataFrame, run_date: str | Column) -> DataFrame:
    """The snapshot of the edition due for ``run_date`` (one fetch), in document order."""
    return list_snapshot(choose_fetch(docs, run_date))


# ---------------------------------------------------------------- raw to cleaned

def project_catalog(catalog: DataFrame) -> DataFrame:
    """Keep the four catalogue columns the join needs; the key becomes isbn10_left."""
    return catalog.select(F.col("isbn10").alias("isbn10_left"), "final_price", "rating",
                          "reviews_count")


def join_isbn(catalog: DataFrame, lists: DataFrame) -> DataFrame:
    """Every catalogue row paired with every list row of the identical ISBN text.

    Empty and NULL ISBNs never match (they would pair every keyless book with
    every keyless product). Both key columns are kept; values stay text.
    """
    c = project_catalog(catalog).where(F.col("isbn10_left") != "")
    lst = lists.select(*LIST_TEXT_COLUMNS).where(F.col("isbn10") != "")
    joined = c.join(lst, c["isbn10_left"] == lst["isbn10"], "inner")
    return joined.select("isbn10_left", "final_price", "rating", "reviews_count",
                         *LIST_TEXT_COLUMNS)


def map_cleaned_schema(joined: DataFrame) -> DataFrame:
    """Type the joined text: price float, reviews bigint, date; add rating2."""
    return joined.select(
        "isbn10_left", lenient_float("final_price").alias("final_price"), "rating",
        lenient_bigint("reviews_count").alias("reviews_count"),
        "list_id", "list_name", "list_updated", "title", "author", "description", "url",
        "isbn10", leading_token("rating").alias("rating2"),
        lenient_date("published_date").alias("published_date"))


def raw_to_cleaned(catalog: DataFrame, lists: DataFrame) -> DataFrame:
    """The cleaned rows: ISBN join, typed values and the extracted rating text."""
    return map_cleaned_schema(join_isbn(catalog, lists))


# ---------------------------------------------------------------- cleaned to curated

def dedup_order() -> list[Column]:
    """Preference order among cleaned rows of one ISBN."""
    return [
        F.col("published_date").desc_nulls_last(),
        F.col("final_price").asc_nulls_last(),
        F.col("reviews_count").desc_nulls_last(),
        F.length("description").desc_nulls_last(),
        F.col("list_id").asc_nulls_last(),
        F.col("rating").asc_nulls_last(),
        F.col("url").asc_nulls_last(),
        F.col("title").asc_nulls_last(),
        F.col("author").asc_nulls_last(),
    ]


def dedup_by_isbn(cleaned: DataFrame) -> DataFrame:
    """One cleaned row per ISBN: newest date, then cheapest, most reviewed,
    longest description, then smallest list_id, rating, url, title, author.

    ``row_number() = 1`` plans a partial top-1 on each side of the shuffle
    (WindowGroupLimit), so a hot ISBN ships one row per map task.
    """
    w = Window.partitionBy("isbn10").orderBy(*dedup_order())
    return (cleaned.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .drop("_rn"))


def _first_per_isbn(rows: DataFrame, order: list[Column]) -> DataFrame:
    w = Window.partitionBy("isbn10").orderBy(*order)
    return (rows.where(F.col("isbn10") != "").withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def best_offers(catalog: DataFrame) -> DataFrame:
    """The catalogue row of each ISBN that :func:`dedup_by_isbn` prefers."""
    return _first_per_isbn(catalog, [lenient_float("final_price").asc_nulls_last(),
                                     lenient_bigint("reviews_count").desc_nulls_last(),
                                     F.col("rating").asc_nulls_last()])


def best_entries(lists: DataFrame) -> DataFrame:
    """The list row of each ISBN that :func:`dedup_by_isbn` prefers."""
    return _first_per_isbn(lists, [lenient_date("published_date").desc_nulls_last(),
                                   F.length("description").desc_nulls_last(),
                                   *(F.col(c).asc_nulls_last() for c in ("list_id", "url", "title", "author"))])


def best_cleaned(catalog: DataFrame, lists: DataFrame) -> DataFrame:
    """``dedup_by_isbn(raw_to_cleaned(catalog, lists))`` without building all pairs.

    All rows of an ISBN pair up, and each column of the preference order comes
    from one side. So the best pair is the best row of each side, and a
    bestseller with many offers and list entries joins one row to one row.
    """
    return raw_to_cleaned(best_offers(catalog), best_entries(lists))


def budget_predicate(max_price: float = MAX_PRICE, min_reviews: int = MIN_REVIEWS,
                     price: str = "final_price", reviews: str = "reviews_count") -> Column:
    """reviews > min_reviews and price < max_price, both strict; NULL fails."""
    return ((F.col(reviews) > F.lit(min_reviews)) & (F.col(price) < F.lit(max_price).cast("float"))
            ).eqNullSafe(True)


def filter_budget(cleaned: DataFrame, max_price: float = MAX_PRICE,
                  min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Cleaned rows within budget and popular enough, duplicates kept."""
    return (cleaned.where(budget_predicate(max_price, min_reviews))
            .select("isbn10", "list_id", "published_date", "final_price", "reviews_count"))


def map_curated_schema(deduped: DataFrame) -> DataFrame:
    """Keep the nine curated columns; rating2 becomes a 32-bit float."""
    return deduped.select("final_price", "reviews_count", "title", "author", "description", "url",
                          "isbn10", lenient_float("rating2").alias("rating2"), "published_date")


def conform_to_table(df: DataFrame, schema) -> DataFrame:
    """Present rows in a table's declared shape: its names, order and types.

    Dates become ISO text and floats widen exactly to double where the table
    says so (4.6f becomes 4.599999904632568).
    """
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if field.dataType == schemas.S and field.name in df.columns and \
                dict(df.dtypes)[field.name] == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def curate(deduped: DataFrame, max_price: float = MAX_PRICE,
           min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Filter deduplicated rows by budget and publish them in the curated shape."""
    mapped = map_curated_schema(deduped).where(budget_predicate(max_price, min_reviews))
    return conform_to_table(mapped, schemas.CURATED)


def cleaned_to_curated(cleaned: DataFrame, max_price: float = MAX_PRICE,
                       min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Deduplicate first, then filter: an ISBN whose chosen row fails is absent."""
    return curate(dedup_by_isbn(cleaned), max_price, min_reviews)


# ---------------------------------------------------------------- ordering and picks

def rating_order() -> list[Column]:
    """Best rating first, NULL last, ties by isbn10."""
    return [F.col("rating2").desc_nulls_last(), F.col("isbn10").asc_nulls_last()]


def order_by_rating(curated: DataFrame) -> DataFrame:
    """All curated books with their 1-based place by rating (ties by isbn10)."""
    ranked = with_global_position(curated, rating_order())
    return ranked.select("position", "isbn10", "rating2", "final_price", "reviews_count", "title")


def pick_best_book(curated: DataFrame, k: int = 1) -> DataFrame:
    """The k best-rated curated books (all if fewer, none if empty)."""
    return top_k(curated, rating_order(), k).select(
        "position", "isbn10", "title", "author", "rating2", "final_price", "reviews_count",
        "published_date")


def best_book(curated: DataFrame) -> DataFrame:
    """The single best-rated curated row, in the curated shape."""
    return curated.orderBy(*rating_order()).limit(1)


def weekly_pick_per_list(cleaned: DataFrame, max_price: float = MAX_PRICE,
                         min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Per edition and list, the best-rated row within budget."""
    passing = cleaned.where(budget_predicate(max_price, min_reviews)).select(
        "published_date", "list_id", "isbn10", lenient_float("rating2").alias("rating2"),
        "final_price", "reviews_count")
    w = Window.partitionBy("published_date", "list_id").orderBy(
        F.col("rating2").desc_nulls_last(), F.col("isbn10").asc_nulls_last(),
        F.col("final_price").asc_nulls_last(), F.col("reviews_count").desc_nulls_last())
    return (passing.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .drop("_rn"))
