"""Jobs over the report tables (several runs per table) and warehouse housekeeping.

Each ``run_*`` function reads what it needs from ``tables_dir`` and returns
the job's result. Jobs that write put their output in a fresh folder below
the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import snapshots
from tidewater.operators.deliveries import classify_deliveries, delivery_status_report
from tidewater.operators.records import cast_all_to_string, from_records, has_rows, preview, rename_columns
from tidewater.plans.export import export_snapshot
from tidewater.session import new_work_dir, table
from tidewater.sinks import files, tables
from tidewater.sinks.current import PART, merge_rows

REPORTS = ("pl_report", "bp_value_report")
EXPORT_PREFIX = "report_snapshot"


def _reports(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    return {name: table(spark, d, name) for name in REPORTS}


def run_latest_dates(spark: SparkSession, d: str) -> DataFrame:
    return snapshots.latest_dates(_reports(spark, d))


def run_snapshots_aligned(spark: SparkSession, d: str) -> DataFrame:
    return snapshots.snapshots_aligned(snapshots.latest_dates(_reports(spark, d)))


def run_latest_snapshot_rows(spark: SparkSession, d: str) -> DataFrame:
    return snapshots.latest_snapshot_rows(table(spark, d, "bp_value_report"))


def run_pl_run_history(spark: SparkSession, d: str) -> DataFrame:
    return snapshots.pl_run_history(table(spark, d, "pl_report"))


def run_current_position_values(spark: SparkSession, d: str) -> DataFrame:
    """Maintain the current position view by merging report runs as they arrive.

    Runs before the middle of the reported time form the first version of the view; the
    later runs are merged into it by key, giving the same view as a
    recomputation from all runs. Parts of the view without news keep their files.
    """
    runs = table(spark, d, "bp_value_report").where("exedate IS NOT NULL AND position_id IS NOT NULL")
    first, last = runs.agg(F.min("exedate"), F.max("exedate")).first()
    if first is None:
        return snapshots.current_position_values(runs)
    middle = F.lit(first + (last - first) / 2)
    database, root = f"current_{uuid.uuid4().hex[:8]}", new_work_dir(spark, "current-positions")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for i, arrived in enumerate((F.col("exedate") < middle, F.col("exedate") >= middle)):
        merge_rows(spark, f"{database}.position_values", f"{root}/merge-{i}", runs.where(arrived), ["bp_number"],
                   lambda current, new: snapshots.current_position_values(new, current))
    return spark.table(f"{database}.position_values").drop(PART)


def run_status_migration_matrix(spark: SparkSession, d: str) -> DataFrame:
    return snapshots.status_migration_matrix(table(spark, d, "bp_value_report"))


def run_collapse_runs(spark: SparkSession, d: str) -> DataFrame:
    return snapshots.collapse_runs(table(spark, d, "bp_value_report"))


def run_cast_all_to_string(spark: SparkSession, d: str) -> DataFrame:
    return cast_all_to_string(table(spark, d, "pl_report"))


PL_NAMES = ["run_ts", "portfolio", "item", "scenario", "gain_loss", "amount", "currency"]


def run_rename_columns(spark: SparkSession, d: str) -> DataFrame:
    return rename_columns(table(spark, d, "pl_report"), PL_NAMES)


def run_preview_rows(spark: SparkSession, d: str, n: int = 20) -> DataFrame:
    return preview(table(spark, d, "landing_files"), n, ["modified_at", "path"])


def run_has_rows(spark: SparkSession, d: str) -> DataFrame:
    landing = table(spark, d, "landing_files")
    status = delivery_status_report(classify_deliveries(landing), table(spark, d, "ingest_ledger"))
    return has_rows([
        ("landing_files", landing),
        ("member_lines", table(spark, d, "member_lines")),
        ("request_docs", table(spark, d, "request_docs")),
        ("waiting_deliveries", status.where(F.col("status") == "waiting")),
    ])


def run_from_records(spark: SparkSession, d: str) -> DataFrame:
    triples = [tuple(r) for r in table(spark, d, "member_contracts")
               .select("member", "table_name", "feed").distinct().collect()]
    return from_records(spark, triples, schema="member string, table_name string, feed string")


def run_export_quoted_csv(spark: SparkSession, d: str) -> DataFrame:
    pl = table(spark, d, "pl_report")
    out = new_work_dir(spark, "export-csv")
    path = files.export_quoted_csv(spark, snapshots.latest_snapshot_rows(pl), out, "pl_report.csv")
    return files.read_quoted_csv(spark, path, pl.columns)


def run_export_latest_snapshot(spark: SparkSession, d: str) -> DataFrame:
    out = new_work_dir(spark, "export-bundle")
    summary, _ = export_snapshot(spark, _reports(spark, d), out, f"{out}/archive", EXPORT_PREFIX)
    return summary


def run_export_zip_bundle(spark: SparkSession, d: str) -> DataFrame:
    out = new_work_dir(spark, "export-bundle")
    _, members = export_snapshot(spark, _reports(spark, d), out, f"{out}/archive", EXPORT_PREFIX)
    return members


# A null marker that cannot be confused with empty text.
NULL_MARKER = "\\N"


def run_write_csv(spark: SparkSession, d: str) -> DataFrame:
    pl = table(spark, d, "pl_report")
    out = new_work_dir(spark, "csv")
    files.write_csv(cast_all_to_string(pl), out, mode="overwrite", null_value=NULL_MARKER)
    return files.read_csv_like(spark, out, null_value=NULL_MARKER).select(*pl.columns)


def run_row_count_audit(spark: SparkSession, d: str) -> DataFrame:
    counts = tables.row_count_audit({n: table(spark, d, n) for n in (*REPORTS, "ingest_ledger")})
    summary = new_work_dir(spark, "row-count-audit")
    tables.append_audit(counts, summary)
    return spark.read.parquet(summary)


def run_reload_as_orc(spark: SparkSession, d: str, database: str = "reporting") -> DataFrame:
    return tables.reload_as_orc(spark, _reports(spark, d), database)


def run_stage_tables_from_metadata(spark: SparkSession, d: str, database: str = "staging") -> DataFrame:
    layout = tables.staging_columns(table(spark, d, "source_columns"))
    tables.create_staging_tables(spark, layout, database)
    return layout
