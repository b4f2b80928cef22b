"""Entry points: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds one Parquet dataset per input table (``list_editions``,
``list_rows``, ``retail_catalog``, ``catalog_archives``, ``song_catalog``,
``play_events``). Jobs that write zones or tables do so in a fresh workspace
under the session's shared checkpoint folder and return what they wrote,
read back.
"""
