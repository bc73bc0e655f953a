"""Report tables that keep several runs, told apart by their run time (``exedate``).

The latest run of a table is found with one global ``max`` (partial per task,
one final row) and selected with a scalar subquery, which Spark can push into
a partition filter when the table is partitioned by run. Current views over
all runs are single aggregations whose partial results combine map-side, so
a partner or position with a large share of rows never lands whole in one
task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_dates(frames: Mapping[str, DataFrame], date_col: str = "exedate") -> DataFrame:
    """Per table: greatest non-NULL run time and its day as ``yyyyMMdd`` (NULL if none)."""
    parts = [
        df.agg(F.max(date_col).alias("latest_exedate")).select(
            F.lit(name).alias("table_name"), "latest_exedate",
            F.date_format("latest_exedate", "yyyyMMdd").alias("latest_day"))
        for name, df in frames.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshots_aligned(latest: DataFrame) -> DataFrame:
    """One row: whether every table has a latest day and all days agree.

    Empty tables (NULL latest day) make the check fail; ``day`` is the
    common day when aligned, else NULL.
    """
    agg = latest.agg(
        F.count("*").cast("int").alias("n_tables"),
        F.count("latest_day").alias("n_days"),
        F.count_distinct("latest_day").alias("n_distinct"),
        F.min("latest_day").alias("any_day"),
    )
    aligned = (F.col("n_tables") > 0) & (F.col("n_days") == F.col("n_tables")) & (F.col("n_distinct") == 1)
    return agg.select(aligned.alias("aligned"), F.when(aligned, F.col("any_day")).alias("day"), "n_tables")


def latest_snapshot_rows(df: DataFrame, date_col: str = "exedate") -> DataFrame:
    """All rows whose run time equals the table's greatest run time (ties and copies kept)."""
    latest = df.select(F.max(date_col)).scalar()
    return df.where(F.col(date_col) == latest)


def rows_of_run(df: DataFrame, run_time: str, date_col: str = "exedate") -> DataFrame:
    """Rows of one known run time, given as text (a literal filter that reaches the scan)."""
    return df.where(F.col(date_col) == F.lit(run_time).cast(df.schema[date_col].dataType))


def pl_run_history(pl: DataFrame) -> DataFrame:
    """Per profit-and-loss run: rows, distinct portfolios, total amount, last run of its day."""
    runs = pl.where(F.col("exedate").isNotNull()).groupBy("exedate").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("portfolio_name").alias("n_portfolios"),
        F.sum("pl_item_amt").alias("total_amt"),
    )
    # One row per run remains, so the per-day window is tiny.
    day = Window.partitionBy(F.to_date("exedate"))
    return runs.withColumn("is_latest_of_day", F.col("exedate") == F.max("exedate").over(day))


POSITION_KEY = ["bp_number", "position_id", "value_type"]


def _micros(ts: Column) -> Column:
    return F.unix_micros(F.to_timestamp(ts))


def current_position_values(runs: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Latest known value per (bp_number, position_id, value_type) over all runs.

    The row with the greatest run time wins. When different rows share that
    time, value_amt is the greatest non-NULL of them and status the first
    alphabetically (non-NULL preferred). Everything is one aggregation over
    structs ordered by run time, so merging a current view with new runs
    (``current``) gives the same result as recomputing from all runs.
    """
    rows = runs.where(F.col("exedate").isNotNull() & F.col("position_id").isNotNull()).select(
        *POSITION_KEY, "exedate", "value_amt", "currency_id", "status")
    if current is not None:
        rows = rows.unionByName(current.select(*POSITION_KEY, F.col("as_of").alias("exedate"),
                                               "value_amt", "currency_id", "status"))
    t = F.col("exedate")
    agg = rows.groupBy(*POSITION_KEY).agg(
        F.max("exedate").alias("as_of"),
        F.max(F.struct(t.alias("t"), F.col("value_amt").alias("v"))).alias("amt"),
        F.max(F.struct(t.alias("t"), F.col("currency_id").alias("v"))).alias("cur"),
        F.min(F.struct((-_micros(t)).alias("t"), F.col("status").isNull().alias("n"),
                       F.col("status").alias("v"))).alias("st"),
    )
    return agg.select(*POSITION_KEY, F.col("amt.v").alias("value_amt"), F.col("cur.v").alias("currency_id"),
                      F.col("st.v").alias("status"), "as_of")


def collapse_runs(values: DataFrame) -> DataFrame:
    """Runs of consecutive equal status per (bp_number, position_id, value_type) over run time.

    Rows equal in key and run time count once with the alphabetically first
    status. After that a key holds at most one row per report run, so the
    window that orders a key's rows is bounded by the number of runs, not
    by data volume. A status that returns later starts a new run.
    """
    rows = values.where(F.col("exedate").isNotNull() & F.col("position_id").isNotNull())
    dedup = rows.groupBy(*POSITION_KEY, "exedate").agg(F.min("status").alias("status"))
    w = Window.partitionBy(*POSITION_KEY).orderBy("exedate")
    prev = F.lag(F.struct("status")).over(w)
    flagged = dedup.withColumn(
        "change", F.when(prev.isNull(), 1).when(prev["status"].eqNullSafe(F.col("status")), 0).otherwise(1))
    numbered = flagged.withColumn("run_no", F.sum("change").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    return numbered.groupBy(*POSITION_KEY, "run_no").agg(
        F.first("status", ignorenulls=False).alias("status"),
        F.count("*").alias("run_length"),
        F.min("exedate").alias("first_exedate"),
        F.max("exedate").alias("last_exedate"),
    ).select(*POSITION_KEY, "run_no", "status", "run_length", "first_exedate", "last_exedate")


def status_migration_matrix(runs: DataFrame) -> DataFrame:
    """Positions by their status at the end of each month and of the month before.

    A position keeps its last known status until it gets another. Only changes are kept per position;
    the months between them are filled in after counting, from rows that months and statuses bound in number.
    ``share`` relates to all positions with the same earlier status in that month.
    """
    known = runs.where("exedate IS NOT NULL AND position_id IS NOT NULL AND status IS NOT NULL")
    position = ["bp_number", "position_id"]
    # Least time left: the newest row, and of equal times the first status.
    newest = F.min(F.struct(F.expr("TIMESTAMP_NTZ '9999-12-31 00:00:00' - exedate"), "status"))
    ends = known.groupBy(*position, (F.year("exedate") * 12 + F.month("exedate") - 1).alias("month_no")).agg(
        newest["status"].alias("to_status"))
    order = Window.partitionBy(*position).orderBy("month_no")
    moves = (ends.withColumn("from_status", F.lag("to_status").over(order))
             .withColumn("until", F.lead("month_no").over(order) - 1)
             .groupBy("month_no", "until", "from_status", "to_status").agg(F.count("*").alias("n")))
    last = F.max("month_no").over(Window.partitionBy())
    months = moves.withColumn("last", last).select(
        "*", F.explode(F.sequence("month_no", F.coalesce("until", "last"))).alias("at"))
    before = F.when(F.col("at") == F.col("month_no"), F.col("from_status")).otherwise(F.col("to_status"))
    month = F.format_string("%04d-%02d", F.floor(F.col("at") / 12), F.col("at") % 12 + 1)
    counts = months.groupBy(month.alias("month"), before.alias("from_status"), "to_status").agg(F.sum("n").alias("n_positions"))
    return counts.withColumn("share", F.col("n_positions") / F.sum("n_positions").over(Window.partitionBy("month", "from_status")))


STATUS_MIGRATION_MATRIX_SQL = """
WITH r AS (SELECT * FROM bp_value_report WHERE exedate IS NOT NULL AND position_id IS NOT NULL AND status IS NOT NULL),
months AS (SELECT unnest(generate_series(date_trunc('month', min(exedate)), max(exedate), INTERVAL 1 MONTH)) AS m FROM r),
ends AS (SELECT m, bp_number, position_id, status FROM months JOIN r ON exedate < m + INTERVAL 1 MONTH
         QUALIFY row_number() OVER (PARTITION BY m, bp_number, position_id ORDER BY exedate DESC, status) = 1)
SELECT strftime(t.m, '%Y-%m') AS month, f.status AS from_status, t.status AS to_status, count(*) AS n_positions,
       count(*) / sum(count(*)) OVER (PARTITION BY t.m, f.status) AS share
FROM ends t LEFT JOIN ends f ON f.m = t.m - INTERVAL 1 MONTH AND f.bp_number = t.bp_number AND f.position_id = t.position_id
GROUP BY t.m, f.status, t.status"""


# Reference SQL (DuckDB dialect) stating what the report-table jobs return.

_LATEST_DATES_BODY = """
SELECT 'pl_report' AS table_name, max(exedate) AS latest_exedate,
       strftime(max(exedate), '%Y%m%d') AS latest_day FROM pl_report
UNION ALL
SELECT 'bp_value_report', max(exedate), strftime(max(exedate), '%Y%m%d') FROM bp_value_report"""

LATEST_DATES_SQL = _LATEST_DATES_BODY

SNAPSHOTS_ALIGNED_SQL = f"""WITH l AS ({_LATEST_DATES_BODY})
SELECT count(latest_day) = count(*) AND count(DISTINCT latest_day) = 1 AS aligned,
       CASE WHEN count(latest_day) = count(*) AND count(DISTINCT latest_day) = 1 THEN min(latest_day) END AS day,
       CAST(count(*) AS INT) AS n_tables
FROM l"""

LATEST_SNAPSHOT_ROWS_SQL = """
SELECT * FROM bp_value_report WHERE exedate = (SELECT max(exedate) FROM bp_value_report)"""

PL_RUN_HISTORY_SQL = """
WITH r AS (
  SELECT exedate, count(*) AS n_rows, count(DISTINCT portfolio_name) AS n_portfolios,
         sum(pl_item_amt) AS total_amt
  FROM pl_report WHERE exedate IS NOT NULL GROUP BY exedate)
SELECT r.*, NOT EXISTS (SELECT 1 FROM r r2 WHERE CAST(r2.exedate AS DATE) = CAST(r.exedate AS DATE)
                        AND r2.exedate > r.exedate) AS is_latest_of_day
FROM r"""

CURRENT_POSITION_VALUES_SQL = """
WITH v AS (SELECT * FROM bp_value_report WHERE exedate IS NOT NULL AND position_id IS NOT NULL),
m AS (SELECT bp_number, position_id, value_type, max(exedate) AS as_of FROM v GROUP BY ALL)
SELECT m.bp_number, m.position_id, m.value_type, max(v.value_amt) AS value_amt,
       max(v.currency_id) AS currency_id, min(v.status) AS status, m.as_of
FROM m JOIN v ON v.bp_number = m.bp_number AND v.position_id = m.position_id
             AND v.value_type = m.value_type AND v.exedate = m.as_of
GROUP BY m.bp_number, m.position_id, m.value_type, m.as_of"""

COLLAPSE_RUNS_SQL = """
WITH d AS (
  SELECT bp_number, position_id, value_type, exedate, min(status) AS status
  FROM bp_value_report WHERE exedate IS NOT NULL AND position_id IS NOT NULL GROUP BY ALL),
f AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND (lag(status) OVER w IS NOT DISTINCT FROM status)
                 THEN 0 ELSE 1 END AS chg
  FROM d WINDOW w AS (PARTITION BY bp_number, position_id, value_type ORDER BY exedate)),
n AS (
  SELECT *, CAST(sum(chg) OVER (PARTITION BY bp_number, position_id, value_type ORDER BY exedate
                                ROWS UNBOUNDED PRECEDING) AS INT) AS run_no
  FROM f)
SELECT bp_number, position_id, value_type, run_no, any_value(status) AS status, count(*) AS run_length,
       min(exedate) AS first_exedate, max(exedate) AS last_exedate
FROM n GROUP BY bp_number, position_id, value_type, run_no"""

RENAME_COLUMNS_SQL = """
SELECT exedate AS run_ts, portfolio_name AS portfolio, pl_item_name AS item,
       param_sce_composition_name AS scenario, gain_loss_id AS gain_loss, pl_item_amt AS amount,
       currency_id AS currency
FROM pl_report"""

ROW_COUNT_AUDIT_SQL = """
SELECT count(*) AS row_count, 'pl_report' AS table_name FROM pl_report
UNION ALL SELECT count(*), 'bp_value_report' FROM bp_value_report
UNION ALL SELECT count(*), 'ingest_ledger' FROM ingest_ledger"""
