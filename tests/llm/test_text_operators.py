"""Cutting, counting and drawing of texts, through their queries, against plain versions. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from zoneflow.llm import bucket_sampling, middle_filling, queries, token_counts

TEXTS = [
    None, "", " ", "\n", "\n\n\n", "a", "one\ntwo\n", "one\ntwo", "é", "漢字\n漢\n", "has <S> inside\nand more", "a <S\n> b\n<\nP>\n",
    "It is. Is it? No!\nA last 'line' isn't it", "The  the THE thé The", "x" * 3000, " " * 3000, "\t\n " * 900, "we'll 12 'a' 'll' <|endoftext|>" * 150,
    "<|endoftext|>" * 200, "👩‍👧 é  z½ ²\x00\x1c b" * 90, "漢字，漢字。" * 200, "ab1" * 900, "'s" * 700, "word " * 25, "Ünï cödé " * 30]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    signs = ["a", "bc", "Word", " ", "  ", "\n", "\n\n", "\t", ".", "'", "'s", "'ll", "7", "42", "é", "漢字", "👩", " ", "<|endoftext|>", "-", "ing"]
    made = ["".join(rng.choices(signs, k=rng.randint(1, 900))) for _ in range(60)]
    made += [" ".join(rng.choices(["the", "sun", "Moon", "of", "x1", "öl"], k=rng.randint(15, 40))) for _ in range(60)]
    rows = [(3 * i, t, 1, "x") for i, t in enumerate(TEXTS + made)]
    return [*rows, rows[12], (None, "no id\nat all", 1, "x")]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    """The tables as files. Other columns have names that the operators use themselves."""
    path = str(tmp_path_factory.mktemp("texts"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long, key string")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    asked = [(1, "The sun of the moon"), (2, None), (3, "öl")]
    spark.createDataFrame(asked, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    docs.limit(0).write.parquet(f"{path}/none/documents.parquet")
    docs.limit(0).select("text").write.parquet(f"{path}/none/benchmark.parquet")
    return path


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def in_order(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda r: tuple((x is None, x) for x in r))


def test_middles_are_moved_between_line_ends(spark, folder, rows):
    expected = []
    for d, text, *_ in rows:
        text = text or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        draw = sha(f"7:{'' if d is None else d}")
        h = [int(draw[8 * k:8 * k + 8], 16) for k in range(4)]
        first, second = sorted(x % (len(lines) + 1) for x in h[:2])
        p, m, s = ("".join(x) for x in (lines[:first], lines[first:second], lines[second:]))
        if not text or re.search("<[PSM]>", text):
            expected.append((d, len(lines), "plain", None, None, sha(text), sha(text)))
        elif h[3] % 100 < 50:
            expected.append((d, len(lines), "spm", len(p), len(m), sha(f"<S>{s}<P>{p}<M>{m}"), sha(text)))
        else:
            expected.append((d, len(lines), "psm", len(p), len(m), sha(f"<P>{p}<S>{s}<M>{m}"), sha(text)))
    assert in_order(queries.middle_filling_texts(spark, folder).collect()) == in_order(expected)


@pytest.mark.parametrize("unit, pattern", [
    ("char", r"[\s\S]"), ("line", r"[^\n]*\n|[^\n]+"), ("word", r"[ \t-\r]*[^ \t-\r]+(?:[ \t-\r]+$)?|[ \t-\r]+$")])
def test_units_end_where_a_pattern_says(rows, unit, pattern):
    texts = [r[1] for r in rows if unit != "word" or not re.search(r"\S\s+\Z", r[1] or "")]
    ends = middle_filling.Boundaries(pa.array(texts, pa.string()), unit)
    pieces = [re.findall(pattern, t or "") for t in texts]
    assert ends.units(ends.end).tolist() == [len(p) for p in pieces]
    half = np.array([len(p) // 2 for p in pieces])
    assert (ends.after(half) - ends.start).tolist() == [len("".join(p[:k]).encode()) for p, k in zip(pieces, half)]


def test_wavelet_matrix_counts_values():
    values = np.random.default_rng(1).integers(0, 8, 1000).astype(np.uint8)
    matrix, start, end = middle_filling.WaveletMatrix(values), np.array([0, 64, 100, 1000]), np.array([1000, 64, 555, 1000])
    for v in range(8):
        assert matrix.count(v, start, end).tolist() == [(values[a:b] == v).sum() for a, b in zip(start, end)]


def test_tokens_are_those_of_whole_texts(spark, folder, rows):
    tokenizer = Tokenizer.from_str(queries.tokenizer_text())
    expected = [(d, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for d, t, *_ in rows]
    got = queries.document_token_counts(spark, folder).collect()
    assert in_order(got) == in_order((*r, r[2] > 512) for r in expected)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for chunk, overlap in ((200, 64), (64, 40), (700, 100)):
        got = token_counts.count_tokens(docs, queries.tokenizer_text(), chunk, overlap).collect()
        assert in_order(got) == in_order(expected)


def test_stable_places_begin_a_match_in_every_scan():
    pattern = token_counts.regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(rng.choices("ab '\n1-sl ", k=40))
        stable = set(token_counts.stable_places(text.encode()))
        places = [len(text[:i].encode()) for i in range(len(text))]
        for start in range(10):
            found = {places[m.start()] for m in pattern.finditer(text, start)}
            assert {p for p in stable if p > places[start]} <= found


def test_draw_equals_a_plain_one(spark, folder, rows):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    def counts(texts):
        out = np.zeros(10_000, dtype=int)
        for t in texts:
            for w in words(t):
                out[zlib.crc32(w.encode()) % 10_000] += 1
        return out

    s, t = counts(r[1] for r in rows), counts(["The sun of the moon", None, "öl"])
    expected = []
    for d, text, *_ in rows:
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s.sum() + 10_000) / ((s[b] + 1) * (t.sum() + 10_000))))
                 for b in (zlib.crc32(w.encode()) % 10_000 for w in words(text))]
        weight = sum(gains) // max(1, len(gains))
        h = int(sha(f"2024:{'' if d is None else d}")[:8], 16)
        expected.append([d, len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    long = sorted((r for r in expected if r[1] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for place, row in enumerate(long[:len(long) // 10], 1):
        row[4] = place
    assert in_order(queries.benchmark_like_sample(spark, folder).collect()) == in_order(expected)


@pytest.mark.parametrize("dictionary", [[], [b"sun", b"the"], [b"the", b"sun", b"moon", b"of", b"x1", "öl".encode()]])
def test_checksums_of_word_runs_come_from_those_of_the_words(dictionary):
    texts = ["The sun, of the  x1", None, "öl", "moon " * 9]
    plain = [[x.split() for x in ("the sun of the x1", "", "öl", "moon " * 9)][d][i:i + n] for n in (1, 2, 3)
             for d in range(4) for i in range([5, 0, 1, 9][d] - n + 1)]
    got = [c for _, crc in bucket_sampling.features(pa.array(texts), bucket_sampling.automaton(dictionary), 3) for c in crc.tolist()]
    assert got == [zlib.crc32(" ".join(x).encode()) for x in plain]


def test_empty_tables(spark, folder):
    for query in (queries.middle_filling_texts, queries.document_token_counts, queries.benchmark_like_sample):
        assert query(spark, f"{folder}/none").count() == 0
