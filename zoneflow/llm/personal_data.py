"""Personal data in texts: strict patterns, and further candidates chosen by boosted trees.

Everything that touches documents is a SQL function. Only counts of candidates with the same features
come to the driver, where the trees are fitted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.llm.boosting import Split, as_column, fit_trees, log_odds

#: In the order in which spans at one place are listed.
KINDS = ["email", "ip", "card", "phone"]
#: Possessive quantifiers and a look behind keep the search linear in long runs; the matches are those of the plain patterns.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: High-recall candidates: anything around an @ or a spelled-out one, and any longer number with separators.
CANDIDATES = {
    "email": r"(?<![^\s<>(),;])[^\s@<>(),;]{1,64}(?:@|\x20?[\[(](?:at|AT)[\])]\x20?)[^\s@<>(),;]{3,255}",
    "number": r"(?<![0-9A-Za-z.])[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){7,24}(?![0-9A-Za-z])",
}
FEATURES = 13
PRECISION = 0.95
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_SPAN = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: str) -> Column:
    """All leftmost matches as (start, end, value), in code points from 0, end exclusive."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    parts = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("value"))

    def place(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(
            start.alias("start"), end.alias("end"), part["value"].alias("value")))).alias("spans"))

    empty = F.array().cast(_SPAN)
    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), place, lambda s: s["spans"])
    return F.when(F.size(found) > 0, spans).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the last digit is the right check digit."""
    def add(total: Column, x: Column) -> Column:
        return total + x

    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(values, F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    size = F.length(_digits(value))
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}\z")
    if kind == "card":
        return F.when(size.between(12, 19), luhn(_digits(value))).otherwise(False)
    return size.between(9, 15) if kind == "phone" else F.lit(True)


def with_base_spans(df: DataFrame, text: str = "text") -> DataFrame:
    """Add an array column of valid spans for each of KINDS; a null text has none."""
    for kind in KINDS:
        whole = F.coalesce(text, F.lit(""))
        possible = F.contains(whole, F.lit("@")) if kind == "email" else whole.rlike("[0-9]")
        df = df.withColumn(f"_{kind}", F.when(possible, matches(whole, PATTERNS[kind])).otherwise(F.array().cast(_SPAN)))
        df = df.withColumn(kind, _only_valid(kind))
    return df.drop(*(f"_{k}" for k in KINDS))


def _only_valid(kind: str) -> Column:
    return F.filter(f"_{kind}", lambda s: _valid(kind, s["value"]))


def with_candidates(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``candidates``: spans of the generators with format and context features."""
    whole = F.coalesce(text, F.lit(""))
    email = F.when(whole.rlike(r"@|[\[(](?:at|AT)[\])]"), matches(whole, CANDIDATES["email"])).otherwise(F.array().cast(_SPAN))
    number = F.when(whole.rlike("[0-9]"), matches(whole, CANDIDATES["number"])).otherwise(F.array().cast(_SPAN))

    def features(s: Column) -> Column:
        value, size = s["value"], F.length(_digits(s["value"]))
        before = F.lower(F.substring(whole, F.greatest(s["start"] - 23, F.lit(1)), F.least(s["start"], F.lit(24))))
        yes = [value.contains("@"), value.startswith("+"), value.contains("("), value.rlike(r"\.[A-Za-z]{2,}\W*$"),
               before.rlike(r"mail|contact"), before.rlike(r"phone|tel|call|mobile|fax"), before.rlike(r"card|visa|account|iban"),
               before.rlike(r"token|hash|isbn|order|version|id\W*$")]
        sizes = [size, F.length(value), F.length(F.regexp_replace(value, "[^ -]", "")), F.length(F.regexp_replace(value, "[^.]", "")),
                 F.length(F.regexp_extract(value, "^[^0-9]*([0-9]+)", 1))]
        return F.array(*(F.coalesce(x.cast("double"), F.lit(0.0)) for x in (*sizes, *yes)))

    df = df.withColumn("_found", F.concat(email, number))
    return df.withColumn("candidates", F.transform("_found", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), features(s).alias("features")))).drop("_found")


def _overlaps(span: Column, kinds: list[str] = KINDS) -> Column:
    """Whether a base span shares a character with the span."""
    return F.exists(F.concat(*(F.col(k) for k in kinds)), lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))


@dataclass
class SpanModel:
    """Boosted trees and the log-odds from which a candidate counts."""

    trees: list[Split | float]
    limit: float


def _counted_candidates(docs: DataFrame, per_document: int) -> DataFrame:
    """All candidates by ``half`` and features ``x``: their weight ``n``, and that of those which a base span touches, ``true``.

    Sizes over 32 are rounded up to multiples of 32, which bounds the number of rows.
    """
    found = with_candidates(with_base_spans(docs.where(F.col("text").rlike("[0-9@]")).select("text")))
    weight = F.greatest(F.lit(1), F.least(F.lit(1_000_000), F.floor(F.lit(1_000_000 * per_document) / F.size("candidates")))).cast("bigint")
    return (found.where(F.size("candidates") > 0)
            .select(weight.alias("n"), F.explode(F.transform("candidates", lambda c: F.struct(
                F.transform(c["features"], lambda v: F.when(v > 32, F.ceil(v / 32) * 32.0).otherwise(v)).alias("x"), _overlaps(c).alias("y"),
                F.pmod(F.xxhash64(c["value"]), F.lit(2)).alias("half")))).alias("c"))
            .groupBy("c.half", "c.x").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("c.y"), F.col("n")).otherwise(0)).alias("true")))


def fit_spans(docs: DataFrame, precision: float = PRECISION, per_document: int = 50) -> SpanModel:
    """Learn from all candidates in ``docs``, which the strict patterns confirm or not.

    Those of a document with more than ``per_document`` weigh as much as so many together, so that a log file with
    thousands of addresses doesn't outweigh all other documents.

    The features leave out what the strict patterns test (check digits and ranges), so the trees
    find what looks and stands like personal data. They learn from one half of the different values. The limit is
    the lowest that keeps ``precision`` on the other half.
    """
    rows = sorted(_counted_candidates(docs, per_document).collect(), key=lambda r: (r.half, r.x))
    half, n = np.array([r.half for r in rows], dtype=int), np.array([r.n for r in rows], dtype=float) / 1_000_000
    x, true = np.array([r.x for r in rows], dtype=float).reshape(len(rows), FEATURES), np.array([r.true for r in rows], dtype=float) / 1_000_000
    learn, test = half == 0, half == 1
    trees = fit_trees(x[learn], true[learn] / n[learn], n[learn]) if learn.any() else []
    odds, true, n = log_odds(trees, x[test]), true[test], n[test]
    order = np.argsort(-odds, kind="stable")
    exact = np.cumsum(true[order]) / np.cumsum(n[order])
    last = np.append(np.diff(odds[order]) != 0, True) if len(order) else np.zeros(0, bool)  # equal scores stay together
    good = np.flatnonzero((exact >= precision) & last)
    return SpanModel(trees, float(odds[order][good[-1]]) if len(good) else float("inf"))


def _kind(value: Column) -> Column:
    """What an accepted candidate most likely is."""
    return (F.when(value.rlike("@|[A-Za-z]"), "email").when(value.rlike(r"^[0-9]+(\.[0-9]+){3}$"), "ip")
            .when(F.length(_digits(value)) >= 12, "card").otherwise("phone"))


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Spans of personal data in each whole text.

    Returns ``doc_id``, an array of base spans for each of KINDS, and ``added``: candidates that the model
    accepts and that no base span touches, as (start, end, value, kind). A null or empty text has none.
    """
    df = with_candidates(with_base_spans(docs.select("doc_id", "text")))
    accepted = F.filter("candidates", lambda c: (sum((as_column(t, c["features"]) for t in model.trees), F.lit(0.0)) >= model.limit)
                        & ~_overlaps(c))
    return df.select("doc_id", *KINDS, F.transform(accepted, lambda c: F.struct(
        c["start"].alias("start"), c["end"].alias("end"), c["value"].alias("value"), _kind(c["value"]).alias("kind"))).alias("added"))


def as_text(spans: Column) -> Column:
    """Spans with ``start``, ``end`` and ``kind`` as kind:start:end, ordered by start, then KINDS, joined by commas."""
    order = F.array(*map(F.lit, KINDS))
    ranked = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.array_join(F.transform(ranked, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
