"""Removal of repeated runs of lines, found by prefix doubling over line-id sequences.

Every suffix of a document's line sequence is named by its shortest prefix
that holds enough words. Suffixes with one name form an interval of the suffix
array whose longest common prefix is at least that long, and so a repeated run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.session import stored

MIN_WORDS = 50


def _n_words(line: Column) -> Column:
    """Words of a line: its runs of characters other than ASCII white space."""
    return F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+"))


def _named(*parts: Column) -> Column:
    """One name for names in a row: 96 bits, from two unrelated hashes, as a corpus has too many runs for 64."""
    return F.struct(F.xxhash64(*(p["name"] for p in parts)).alias("name"), F.hash(*(p["check"] for p in parts)).alias("check"))


def _text_name(text: Column) -> Column:
    return _named(F.struct(text.alias("name"), text.alias("check")))


def _doubled(values: str, half: int, join: Callable[[Column, Column], Column]) -> Column:
    """Each entry joined with the one ``half`` places on (null beyond the end)."""
    return F.transform(values, lambda x, i: join(x, F.get(F.col(values), i + half)))


def _step(k: int, min_words: int) -> Callable[[Column], Column]:
    """Go 2**k lines further if that leaves the words under the limit."""
    def step(s: Column) -> Column:
        words = s["words"] + F.get(F.col(f"_n{k}"), s["to"])
        return F.when(words < min_words, F.struct(
            (s["to"] + (1 << k)).alias("to"), words.alias("words"),
            _named(s["name"], F.get(F.col(f"_id{k}"), s["to"])).alias("name"))).otherwise(s)
    return step


def _prefix_names(df: DataFrame, lines: str, min_words: int, out: str) -> DataFrame:
    """Add ``out``: (first, last, name) of the shortest run of ``min_words`` words from each line on.

    ``lines`` is an array of (at, id, words) without blank lines. Level k names
    the runs of 2**k lines by the names of their halves; then each line walks
    down the levels, taking a run whenever the words stay under the limit, and
    ends with the line that reaches it. Equal runs take equal steps, so they
    get equal names, and no row leaves its document for it.
    """
    levels = max(1, (min_words - 1).bit_length())
    df = df.withColumn("_id0", F.transform(lines, lambda x: x["id"]))
    df = df.withColumn("_n0", F.transform(lines, lambda x: x["words"].cast("bigint")))
    for k in range(1, levels):
        df = df.withColumn(f"_id{k}", _doubled(f"_id{k - 1}", 1 << (k - 1), _named))
        df = df.withColumn(f"_n{k}", _doubled(f"_n{k - 1}", 1 << (k - 1), lambda x, y: x + y))
    df = df.withColumn("_walk", F.transform(lines, lambda x, i: F.struct(
        i.alias("to"), F.lit(0).cast("bigint").alias("words"), _text_name(F.lit("")).alias("name"))))
    for k in reversed(range(levels)):
        df = df.withColumn("_walk", F.transform("_walk", _step(k, min_words)))
    ids, at = F.col("_id0"), F.transform(lines, lambda x: x["at"])
    found = F.transform("_walk", lambda s, i: F.struct(
        F.get(at, i).alias("first"), F.get(at, s["to"]).alias("last"),
        _named(s["name"], F.get(ids, s["to"])).alias("name")))
    return (df.withColumn(out, F.filter(found, lambda s: s["last"].isNotNull()))
            .drop("_walk", *(f"_{x}{k}" for x in ("id", "n") for k in range(levels))))


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines that repeat an earlier run of ``min_words`` words or more.

    Returns ``doc_id``, ``first`` and ``last`` line number (from 0) of the parts of such
    runs; parts may overlap, and together they are the maximal runs. "Earlier" is by ``doc_id``,
    then line. Runs are named both from their first line on and from their last line back,
    so that a run's last lines count even where they are short.
    """
    line = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("at"), F.trim(x).alias("line")))
    df = docs.select("doc_id", F.filter(line, lambda x: x["line"] != "").alias("_line"))
    df = df.select("doc_id", F.transform("_line", lambda x: F.struct(
        x["at"].alias("at"), _text_name(x["line"]).alias("id"), _n_words(x["line"]).alias("words"))).alias("_line"))
    df = df.withColumn("_line", F.filter("_line", lambda x: x["words"] > 0))
    df = _prefix_names(df, "_line", min_words, "_down")
    df = _prefix_names(df.withColumn("_line", F.reverse("_line")), "_line", min_words, "_up")
    ups = F.transform("_up", lambda s: F.struct(s["last"].alias("first"), s["first"].alias("last"),
                                                _named(s["name"], _text_name(F.lit("up"))).alias("name")))
    runs = stored(df.where("doc_id IS NOT NULL").select("doc_id", F.explode(F.concat("_down", ups)).alias("run"))
                  .select("doc_id", "run.first", "run.last", "run.name.*"), "line-runs")
    original = (runs.groupBy("name", "check").agg(F.min(F.struct("doc_id", "first")).alias("_original"), F.count("*").alias("_n"))
                .where("_n > 1").drop("_n"))
    return (runs.join(original, ["name", "check"]).where(F.struct("doc_id", "first") > F.col("_original"))
            .select("doc_id", "first", "last"))


def remove_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete every later copy of a run of lines that holds ``min_words`` words or more.

    ``docs`` needs ``doc_id`` and ``text``. Its columns come back with the new ``text`` and
    ``removed_lines``, the deleted line numbers (an existing column of that name is replaced).
    Lines are compared without outer spaces; the first copy, by ``doc_id`` and line, stays, so
    no content is lost altogether. A text that was a copy from start to end
    has no words left. Blank lines within a deleted run may stay. A null text stays null, and a row without an id is unchanged.
    Rows that repeat an id are not copies of each other.
    """
    runs = repeated_runs(docs, min_words).groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    columns = [c for c in docs.columns if c not in ("text", "removed_lines")]
    gone = F.array_sort(F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["first"], r["last"])))))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    return (docs.select("doc_id", F.struct(*columns, "text").alias("doc")).join(runs, "doc_id", "left")
            .withColumn("gone", F.coalesce(gone, F.array().cast("array<int>")))
            .withColumn("lines", F.split("doc.text", "\n"))
            .withColumn("cleaned", F.when(F.size("gone") == 0, F.col("doc.text")).otherwise(
                F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")))
            .select(*(F.col("doc")[c].alias(c) for c in columns), F.col("cleaned").alias("text"), F.col("gone").alias("removed_lines")))
