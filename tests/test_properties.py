"""Property tests: CSV field parsing round-trips, run-length codes match a brute-force encoder."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions.text import csv_fields, encode_runs

FIELD = st.text(alphabet=st.sampled_from(list('ab ;"xä')), max_size=6)


def _render(fields: list[str]) -> str:
    out = []
    for f in fields:
        if f == "" or any(ch in f for ch in ';"') or f.strip() != f:
            out.append('"' + f.replace('"', '""') + '"' if f else "")
        else:
            out.append(f)
    return ";".join(out)


def _runs(text: str) -> str:
    out, i = [], 0
    while i < len(text):
        j = i
        while j < len(text) and text[j] == text[i]:
            j += 1
        out.append(f"{j - i}{text[i]}")
        i = j
    return "".join(out)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(FIELD, min_size=1, max_size=5), min_size=30, max_size=30))
def test_fields_round_trip(spark, rows):
    lines = [(i, _render(r)) for i, r in enumerate(rows)]
    df = spark.createDataFrame(lines, "i int, line string")
    got = {r.i: r.f for r in df.select("i", csv_fields(F.col("line")).alias("f")).collect()}
    for i, fields in enumerate(rows):
        assert got[i] == [None if f == "" else f for f in fields], (lines[i], got[i])


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=st.sampled_from(list("aab\r\n ß\U0001F600")), max_size=25),
                min_size=40, max_size=40))
def test_runs_match_brute_force(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.e for r in df.select("i", encode_runs(F.col("t")).alias("e")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _runs(t), repr(t)
