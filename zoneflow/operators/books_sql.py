"""Plain SQL (DuckDB dialect) for the book-list queries, used as test oracles.

Each constant states in plain SQL what the DataFrame code in
:mod:`zoneflow.operators.books`, :mod:`zoneflow.operators.catalog` and
:mod:`zoneflow.operators.list_stats` computes, over views named like the
input tables (``list_rows``, ``retail_catalog``, ``list_editions``).
"""

# Lenient numerals: trimmed text of the right shape, else NULL.
_FLOAT = ("CASE WHEN regexp_full_match(trim({c}, ' \t\n\r'), '[+-]?[0-9]+(\\.[0-9]+)?') "
          "THEN TRY_CAST(trim({c}, ' \t\n\r') AS FLOAT) END")
_BIGINT = ("CASE WHEN regexp_full_match(trim({c}, ' \t\n\r'), '[+-]?[0-9]+') "
           "THEN TRY_CAST(trim({c}, ' \t\n\r') AS BIGINT) END")
_DATE = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END"

LENIENT_CAST_SQL = f"""
SELECT asin, final_price AS price_text, {_FLOAT.format(c='final_price')} AS price,
       reviews_count AS reviews_text, {_BIGINT.format(c='reviews_count')} AS reviews
FROM retail_catalog
"""

REGEX_EXTRACT_RATING_SQL = r"SELECT asin, rating, regexp_extract(rating, '^\S*', 0) AS rating2 FROM retail_catalog"

JOIN_ISBN_SQL = """
SELECT c.isbn10 AS isbn10_left, c.final_price, c.rating, c.reviews_count,
       l.list_id, l.list_name, l.list_updated, l.title, l.author, l.description, l.url, l.isbn10,
       l.published_date
FROM retail_catalog c JOIN list_rows l ON c.isbn10 = l.isbn10
WHERE c.isbn10 <> '' AND l.isbn10 <> ''
"""

RAW_TO_CLEANED_SQL = f"""
SELECT isbn10_left, {_FLOAT.format(c='final_price')} AS final_price, rating,
       {_BIGINT.format(c='reviews_count')} AS reviews_count, list_id, list_name, list_updated,
       title, author, description, url, isbn10, regexp_extract(rating, '^\\S*', 0) AS rating2,
       {_DATE.format(c='published_date')} AS published_date
FROM ({JOIN_ISBN_SQL})
"""

DEDUP_BY_ISBN_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY isbn10
    ORDER BY published_date DESC NULLS LAST, final_price ASC NULLS LAST,
             reviews_count DESC NULLS LAST, length(description) DESC NULLS LAST,
             list_id ASC NULLS LAST, rating ASC NULLS LAST, url ASC NULLS LAST,
             title ASC NULLS LAST, author ASC NULLS LAST) AS rn
  FROM ({RAW_TO_CLEANED_SQL}))
WHERE rn = 1
"""

FILTER_BUDGET_SQL = f"""
SELECT isbn10, list_id, published_date, final_price, reviews_count
FROM ({RAW_TO_CLEANED_SQL})
WHERE reviews_count > 15000 AND final_price < CAST(10 AS FLOAT)
"""

CLEANED_TO_CURATED_SQL = f"""
SELECT url, CAST(r2 AS DOUBLE) AS rating2, isbn10, description, reviews_count, title, author,
       CAST(final_price AS DOUBLE) AS final_price, strftime(published_date, '%Y-%m-%d') AS published_date
FROM (SELECT *, {_FLOAT.format(c='rating2')} AS r2 FROM ({DEDUP_BY_ISBN_SQL}))
WHERE reviews_count > 15000 AND final_price < CAST(10 AS FLOAT)
"""

ORDER_BY_RATING_SQL = f"""
SELECT row_number() OVER (ORDER BY rating2 DESC NULLS LAST, isbn10) AS position,
       isbn10, rating2, final_price, reviews_count, title
FROM ({CLEANED_TO_CURATED_SQL})
"""

PICK_BEST_BOOK_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY rating2 DESC NULLS LAST, isbn10) AS position,
         isbn10, title, author, rating2, final_price, reviews_count, published_date
  FROM ({CLEANED_TO_CURATED_SQL}))
WHERE position <= 1
"""

WEEKLY_PICK_PER_LIST_SQL = f"""
SELECT published_date, list_id, isbn10, rating2, final_price, reviews_count FROM (
  SELECT published_date, list_id, isbn10, {_FLOAT.format(c='rating2')} AS rating2, final_price,
         reviews_count,
         row_number() OVER (PARTITION BY published_date, list_id
                            ORDER BY {_FLOAT.format(c='rating2')} DESC NULLS LAST, isbn10,
                                     final_price, reviews_count DESC) AS rn
  FROM ({RAW_TO_CLEANED_SQL})
  WHERE reviews_count > 15000 AND final_price < CAST(10 AS FLOAT))
WHERE rn = 1
"""

EDITION_SUMMARY_SQL = """
WITH books AS (SELECT DISTINCT published_date, isbn10 FROM list_rows WHERE isbn10 <> ''),
     known AS (SELECT DISTINCT isbn10 FROM retail_catalog WHERE isbn10 <> '')
SELECT d.published_date, d.rows, d.lists,
       coalesce(b.books, 0) AS books, coalesce(b.matched, 0) AS matched
FROM (SELECT published_date, count(*) AS rows, count(DISTINCT list_id) AS lists
      FROM list_rows GROUP BY published_date) d
LEFT JOIN (SELECT books.published_date, count(*) AS books, count(known.isbn10) AS matched
           FROM books LEFT JOIN known ON books.isbn10 = known.isbn10
           GROUP BY books.published_date) b
ON d.published_date = b.published_date
"""

CROSS_LIST_BOOKS_SQL = """
SELECT published_date, isbn10, count(DISTINCT list_id) AS lists,
       list_sort(list_distinct(list(list_id))) AS list_ids
FROM list_rows WHERE isbn10 <> ''
GROUP BY published_date, isbn10 HAVING count(DISTINCT list_id) >= 2
"""

UNMATCHED_LIST_BOOKS_SQL = """
SELECT isbn10, count(*) AS rows, count(DISTINCT published_date) AS editions,
       min(CAST(published_date AS DATE)) AS first_date
FROM list_rows
WHERE isbn10 NOT IN (SELECT isbn10 FROM retail_catalog WHERE isbn10 IS NOT NULL AND isbn10 <> '')
GROUP BY isbn10
"""

CATALOG_DUPLICATE_ISBNS_SQL = f"""
SELECT isbn10, count(*) AS offers, count(DISTINCT price) AS prices, min(price) AS min_price,
       max(price) AS max_price
FROM (SELECT isbn10, {_FLOAT.format(c='final_price')} AS price FROM retail_catalog WHERE isbn10 <> '')
GROUP BY isbn10 HAVING count(*) >= 2
"""

WEEKS_ON_LIST_SQL = """
WITH d AS (SELECT DISTINCT list_id, isbn10, CAST(published_date AS DATE) AS d
           FROM list_rows WHERE isbn10 <> ''),
     k AS (SELECT *, date_diff('day', DATE '1970-01-01', d) AS days FROM d),
     isl AS (SELECT *, days // 7 - row_number() OVER (PARTITION BY list_id, isbn10, days % 7
                                                     ORDER BY days) AS island FROM k),
     runs AS (SELECT list_id, isbn10, count(*) AS len FROM isl
              GROUP BY list_id, isbn10, days % 7, island)
SELECT d.list_id, d.isbn10, count(*) AS editions, min(d.d) AS first_date, max(d.d) AS last_date,
       (SELECT max(len) FROM runs r WHERE r.list_id = d.list_id AND r.isbn10 = d.isbn10)
         AS longest_run
FROM d GROUP BY d.list_id, d.isbn10
"""

LIST_CHURN_SQL = """
WITH dates AS (SELECT DISTINCT list_id, CAST(published_date AS DATE) AS d FROM list_rows),
     steps AS (SELECT list_id, d, lag(d) OVER (PARTITION BY list_id ORDER BY d) AS prev FROM dates),
     m AS (SELECT DISTINCT list_id, CAST(published_date AS DATE) AS d, isbn10
           FROM list_rows WHERE isbn10 <> '')
SELECT s.list_id, s.d AS published_date, s.prev AS previous_date,
  (SELECT count(*) FROM m c WHERE c.list_id = s.list_id AND c.d = s.d
     AND NOT EXISTS (SELECT 1 FROM m p WHERE p.list_id = s.list_id AND p.d = s.prev
                     AND p.isbn10 = c.isbn10)) AS entered,
  (SELECT count(*) FROM m p WHERE p.list_id = s.list_id AND p.d = s.prev
     AND NOT EXISTS (SELECT 1 FROM m c WHERE c.list_id = s.list_id AND c.d = s.d
                     AND c.isbn10 = p.isbn10)) AS dropped,
  (SELECT count(*) FROM m c WHERE c.list_id = s.list_id AND c.d = s.d
     AND EXISTS (SELECT 1 FROM m p WHERE p.list_id = s.list_id AND p.d = s.prev
                 AND p.isbn10 = c.isbn10)) AS stayed
FROM steps s WHERE s.prev IS NOT NULL
"""

ZONE_ROW_COUNTS_SQL = f"""
WITH raw AS (SELECT CAST(published_date AS DATE) AS d, count(*) AS n FROM list_rows GROUP BY 1),
     cl AS (SELECT published_date AS d, count(*) AS n FROM ({RAW_TO_CLEANED_SQL}) GROUP BY 1),
     cu AS (SELECT CAST(published_date AS DATE) AS d, count(*) AS n
            FROM ({CLEANED_TO_CURATED_SQL}) GROUP BY 1)
SELECT raw.d AS published_date, raw.n AS raw_rows, coalesce(cl.n, 0) AS cleaned_rows,
       coalesce(cu.n, 0) AS curated_rows
FROM raw LEFT JOIN cl ON raw.d = cl.d LEFT JOIN cu ON raw.d = cu.d
"""

FLATTEN_LISTS_SQL = """
WITH l AS (
  SELECT fetch_id, results.published_date AS published_date,
         unnest(generate_series(0, len(results.lists) - 1)) AS list_pos, results.lists AS lists
  FROM list_editions WHERE results IS NOT NULL AND len(results.lists) > 0),
     b AS (
  SELECT fetch_id, published_date, list_pos, lists[list_pos + 1] AS lst,
         unnest(generate_series(0, len(lists[list_pos + 1].books) - 1)) AS book_pos
  FROM l WHERE len(lists[list_pos + 1].books) > 0)
SELECT fetch_id, published_date, CAST(list_pos AS INT) AS list_pos, CAST(book_pos AS INT) AS book_pos,
       lst.list_id, lst.list_name, lst.updated AS list_updated,
       lst.books[book_pos + 1].title AS title, lst.books[book_pos + 1].author AS author,
       lst.books[book_pos + 1].description AS description,
       lst.books[book_pos + 1].amazon_product_url AS url,
       lst.books[book_pos + 1].primary_isbn10 AS isbn10
FROM b
"""

AUTHOR_LEADERBOARD_SQL = """
WITH named AS (
  SELECT trim(nfc_normalize(author), ' \t\n\r') AS name, isbn10, list_id,
         CAST(published_date AS DATE) AS d
  FROM list_rows)
SELECT name AS author,
       count(DISTINCT CASE WHEN isbn10 <> '' THEN isbn10 END) AS books,
       count(DISTINCT (d, list_id)) AS list_weeks,
       min(d) AS first_date
FROM named WHERE name <> '' GROUP BY name
"""

CATALOG_COLUMN_PROFILE_SQL = """
WITH long AS (
  SELECT * FROM retail_catalog UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    asin, isbn10, title, brand, final_price, initial_price, currency, rating, reviews_count,
    availability, categories, description, url, scraped_at)))
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE value = '') AS empties, count(DISTINCT value) AS distinct_values
FROM long GROUP BY column_name
"""
