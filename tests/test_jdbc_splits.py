"""Split predicates for parallel database reads cover every row exactly once."""

from __future__ import annotations

import random

import duckdb

from tidewater.sources.jdbc import split_predicates, table_reference


def test_every_row_in_exactly_one_split():
    rnd = random.Random(5)
    con = duckdb.connect()
    for lower, upper, n in [(1, 100, 4), (-5, 5, 3), (7, 7, 5), (0, 3, 10), (-1000, 1000000, 7)]:
        values = [rnd.randint(lower, upper) for _ in range(200)] + [lower, upper, None, None]
        con.execute("CREATE OR REPLACE TABLE src AS SELECT unnest(?) AS k", [values])
        preds = split_predicates("k", lower, upper, n)
        assert len(preds) == min(n, upper - lower + 1)
        hits = [con.execute(f"SELECT count(*) FROM src WHERE {p}").fetchone()[0] for p in preds]
        assert sum(hits) == len(values)
        union = " OR ".join(f"({p})" for p in preds)
        assert con.execute(f"SELECT count(*) FROM src WHERE NOT ({union})").fetchone()[0] == 0


def test_empty_table_reads_once_and_as_of_clause():
    assert split_predicates("k", None, None, 4) == ["k IS NULL OR k IS NOT NULL"]
    assert table_reference("pl_report", "AS OF SCN 12345") == "(SELECT * FROM pl_report AS OF SCN 12345) src"
