"""Declared schemas of every landed input, zone and star table.

Readers always apply these; nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, I, F, DT, B = (T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(),
                        T.FloatType(), T.DateType(), T.BooleanType())
TS_NTZ = T.TimestampNTZType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# One book entry and one list of a bestseller document.
BOOK = struct(("rank", L), ("title", S), ("author", S), ("description", S),
              ("amazon_product_url", S), ("primary_isbn10", S))
LIST = struct(("list_id", L), ("list_name", S), ("updated", S),
              ("books", T.ArrayType(BOOK, True)))
RESULTS = struct(("published_date", S), ("lists", T.ArrayType(LIST, True)))

# A landed bestseller document: {"results": {...}}.
LIST_DOCUMENT = struct(("results", RESULTS))

# The raw list snapshot: an unnamed 0-based index column, then nine text columns.
RAW_LIST_COLUMNS = ["row_index", "list_id", "list_name", "list_updated", "title", "author",
                    "description", "url", "isbn10", "published_date"]
RAW_LISTS = struct(*[(c, S) for c in RAW_LIST_COLUMNS])

# The raw retail catalogue export, all text.
CATALOG_COLUMNS = ["asin", "isbn10", "title", "brand", "final_price", "initial_price",
                   "currency", "rating", "reviews_count", "availability", "categories",
                   "description", "url", "scraped_at"]
RAW_CATALOG = struct(*[(c, S) for c in CATALOG_COLUMNS])

# The cleaned zone, in the table's column order; partitioned by published_date.
CLEANED = struct(("isbn10_left", S), ("final_price", F), ("rating", S), ("reviews_count", L),
                 ("list_id", S), ("list_name", S), ("list_updated", S), ("title", S),
                 ("author", S), ("description", S), ("url", S), ("isbn10", S),
                 ("rating2", S), ("published_date", DT))

# The curated zone as the job maps it (float and date) ...
CURATED_MAPPED = struct(("final_price", F), ("reviews_count", L), ("title", S), ("author", S),
                        ("description", S), ("url", S), ("isbn10", S), ("rating2", F),
                        ("published_date", DT))
# ... and as the table publishes it (double and text), in the table's order.
CURATED = struct(("url", S), ("rating2", D), ("isbn10", S), ("description", S),
                 ("reviews_count", L), ("title", S), ("author", S), ("final_price", D),
                 ("published_date", S))

# Staged song-play inputs.
PLAY_EVENTS = struct(("ts", L), ("userId", L), ("firstName", S), ("lastName", S),
                     ("gender", S), ("level", S), ("sessionId", L), ("itemInSession", I),
                     ("location", S), ("userAgent", S), ("artist", S), ("song", S),
                     ("length", D), ("page", S), ("auth", S), ("method", S), ("status", I),
                     ("registration", L), ("source_file", S))
SONG_CATALOG = struct(("song_id", S), ("num_songs", L), ("title", S), ("artist_id", S),
                      ("artist_name", S), ("artist_location", S), ("artist_latitude", D),
                      ("artist_longitude", D), ("year", I), ("duration", D))

# The star schema.
SONGPLAY_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id",
                    "location", "user_agent"]
SONGPLAYS = struct(("songplay_id", S), ("start_time", TS_NTZ), ("user_id", L), ("level", S),
                   ("song_id", S), ("artist_id", S), ("session_id", L), ("location", S),
                   ("user_agent", S))
USERS = struct(("user_id", L), ("first_name", S), ("last_name", S), ("gender", S), ("level", S))
SONGS = struct(("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", D))
ARTISTS = struct(("artist_id", S), ("name", S), ("location", S), ("latitude", D),
                 ("longitude", D))
TIME = struct(("start_time", TS_NTZ), ("hour", I), ("day", I), ("week", I), ("month", I),
              ("year", I), ("weekday", I))

STAR_SCHEMAS = {"songplays": SONGPLAYS, "users": USERS, "songs": SONGS, "artists": ARTISTS,
                "time": TIME}
