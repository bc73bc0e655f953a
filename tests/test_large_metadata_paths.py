"""Results do not depend on whether per-member metadata is broadcast or shuffled.

Without automatic broadcasts the jobs take the path of a delivery set with very many members; one
made-up member holds most of the lines, as a hot archive would.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.operators import conform
from tidewater.session import stored
from tidewater.sources.members import Contract, conformed_rows, contracts_frame, long_cells

CONTRACT = Contract("p.csv", "p", "ALM", ("KEY_DATE", "NAME", "X_AMT"))


def _lines(spark):
    rows = [("hot", "p.csv", 1, "name;KEY_DATE;x_amt;extra")]
    rows += [("hot", "p.csv", i, f"n{i % 7};2024-01-31;{i}.5;e") for i in range(2, 3000)]
    for a in range(20):
        rows.append((f"cold{a}", "p.csv", 1, "KEY_DATE;NAME"))
        rows += [(f"cold{a}", "p.csv", i, f"2024-01-3{a % 2};c{i}") for i in range(2, 6)]
    return spark.createDataFrame(rows, "archive string, member string, line_no bigint, text string") \
        .repartition(4)


@pytest.mark.parametrize("job", [
    lambda lines, contracts: conformed_rows(lines, CONTRACT, archives=lines.select("archive").distinct().withColumn(
        "tag", F.concat(F.lit("t-"), "archive"))),
    long_cells, conform.checked_lines])
def test_same_rows_when_broadcast_and_when_shuffled(spark, job):
    lines, contracts = _lines(spark), contracts_frame(spark, {"p": CONTRACT})
    threshold = "spark.sql.autoBroadcastJoinThreshold"

    def outcome():
        frame = job(lines, contracts)
        plan = frame._jdf.queryExecution().executedPlan().toString()
        return sorted(map(tuple, frame.collect()), key=str), plan

    small, plan = outcome()
    assert "BroadcastHashJoin" in plan
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)
    try:
        large, _ = outcome()
    finally:
        spark.conf.set(threshold, before)
    assert small == large and len(small) >= 2998 + 20 * 4


def test_stored_keeps_rows_and_types(spark):
    frame = spark.sql("SELECT array('x', NULL) AS a, TIMESTAMP_NTZ '2025-02-28 01:02:03' AS t, 1 AS i")
    kept = stored(frame)
    assert [f.dataType for f in kept.schema] == [f.dataType for f in frame.schema] and kept.collect() == frame.collect()
    assert stored(frame.limit(0)).count() == 0
