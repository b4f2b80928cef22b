"""Generated inputs: column functions agree with plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from zoneflow.functions import epoch_ms_to_timestamp, leading_token, lenient_bigint, lenient_float

ASCII_SPACE = " \t\n\r\f\x0b"
DIRTY = st.text(alphabet=st.sampled_from(list("0123456789..+-, \t$xXé\n")), max_size=12)
NUMERAL = st.builds(lambda s, i, f, p, q: f"{p}{s}{i}{f}{q}",
                    st.sampled_from(["", "+", "-"]), st.integers(0, 999999).map(str),
                    st.sampled_from(["", ".5", ".25", ".99", ".0001", ".999"]),
                    st.sampled_from(["", " ", "\t"]), st.sampled_from(["", " ", "\n"]))
TEXTS = st.lists(st.one_of(DIRTY, NUMERAL, st.none()), min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])


def py_float(v):
    if v is None:
        return None
    t = v.strip(ASCII_SPACE)
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    return float(np.float32(t))


def py_bigint(v):
    if v is None:
        return None
    t = v.strip(ASCII_SPACE)
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    n = int(t)
    return n if -(2 ** 63) <= n < 2 ** 63 else None


def py_token(v):
    return None if v is None else re.match(r"[^ \t\n\x0b\f\r]*", v).group(0)


def _apply(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[1] for r in df.select("i", fn("v")).orderBy("i").collect()]


@SETTINGS
@given(values=TEXTS)
def test_lenient_numbers_match_python(spark, values):
    assert _apply(spark, values, lenient_float) == [py_float(v) for v in values]
    assert _apply(spark, values, lenient_bigint) == [py_bigint(v) for v in values]
    assert _apply(spark, values, leading_token) == [py_token(v) for v in values]


# Milliseconds within years 1-9999, the range Python datetimes can hold.
MS_RANGE = st.integers(-62_135_596_800_000 + 1000, 253_402_300_799_000)


@SETTINGS
@given(values=st.lists(st.one_of(MS_RANGE, st.none()), min_size=1, max_size=40))
def test_epoch_truncates_like_python(spark, values):
    epoch = dt.datetime(1970, 1, 1)
    expected = [None if v is None else epoch + dt.timedelta(seconds=(abs(v) // 1000) * (1 if v >= 0 else -1))
                for v in values]
    assert _apply(spark, values, epoch_ms_to_timestamp, "bigint") == expected
