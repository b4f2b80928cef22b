"""Writers: CSV snapshots, partitioned Parquet zones, catalog tables and inserts."""
