"""CSV snapshots of the flat list, as a pandas-style writer lands them.

Header line, comma separator, fields quoted with a double quote when needed and
quotes doubled inside, line breaks kept inside quoted fields, white space kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

CSV_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
    # Empty text is written bare, as pandas does, header name of the index included.
    "emptyValue": "",
}


def write_csv_snapshot(df: DataFrame, path: str, index_column: str | None = "row_index",
                       single_file: bool = False) -> None:
    """Replace whatever snapshot was at ``path`` with ``df`` as CSV.

    ``index_column`` is written with an empty header name, like an unnamed
    index. ``single_file`` writes one part file; use it only for a bounded
    input such as one edition's snapshot. Large inputs write a folder of parts.
    """
    out = df
    if index_column and index_column in df.columns:
        out = df.withColumnRenamed(index_column, "")
    if single_file:
        out = out.coalesce(1)
    writer = out.write.mode("overwrite").format("csv")
    for k, v in CSV_WRITE_OPTIONS.items():
        writer = writer.option(k, v)
    writer.save(path)
