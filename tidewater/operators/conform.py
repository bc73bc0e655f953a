"""Conforming delivered members to their column contracts, and the reports around it.

Everything here works on member lines ``(archive, member, line_no, text)``
and the column contracts. Per-member metadata (headers, layouts) is small
and joined to the lines; the lines themselves are only filtered, split and
aggregated, so each step is a scan plus at most one shuffle on a key that
includes the line text or the member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.names import format_iso_micros
from tidewater.functions.text import csv_fields, is_iso_date, is_plain_decimal, strip_cr
from tidewater.session import stored
from tidewater.sources.members import (
    MEMBER_KEY, Contract, conformed_rows, long_cells, member_layouts,
)

def _lower(arr: Column) -> Column:
    return F.transform(arr, lambda x: F.lower(x))


def route_members(lines: DataFrame, contracts_df: DataFrame) -> DataFrame:
    """Target table of every delivered member, NULL when no contract names it.

    ``unsafe`` flags member paths that are absolute or climb out of the
    archive with a ``..`` segment; such members are never extracted.
    """
    counts = lines.groupBy("archive", "member").agg(F.count("*").alias("n_lines"))
    routed = counts.join(F.broadcast(contracts_df.select("member", "table_name")), "member", "left")
    unsafe = (
        F.col("member").startswith("/") | F.col("member").startswith("\\")
        | F.col("member").rlike(r"^[A-Za-z]:[\\/]")
        | F.col("member").rlike(r"(^|[\\/])\.\.([\\/]|$)")
    )
    return routed.select("archive", "member", "table_name", unsafe.alias("unsafe"), "n_lines")


def schema_drift_report(lines: DataFrame, contracts_df: DataFrame) -> DataFrame:
    """Contract columns missing from each member's header and header columns it lacks.

    Names compare case-insensitively. A header naming one contract column
    twice in different spellings is reported ``ambiguous``.
    """
    lay = member_layouts(lines, contracts_df)
    hl, cl = _lower(F.col("header")), _lower(F.col("columns"))
    missing = F.filter(F.col("columns"), lambda c: ~F.array_contains(hl, F.lower(c)))
    extra = F.filter(F.col("header"), lambda h: ~F.array_contains(cl, F.lower(h)))
    ambiguous = F.filter(
        F.col("columns"),
        lambda c: F.size(F.array_distinct(F.filter(F.col("header"), lambda h: F.lower(h) == F.lower(c)))) >= 2)
    tagged = F.concat(
        F.transform(missing, lambda c: F.struct(c.alias("column_name"), F.lit("missing").alias("status"))),
        F.transform(F.array_distinct(extra), lambda c: F.struct(c.alias("column_name"), F.lit("extra").alias("status"))),
        F.transform(ambiguous, lambda c: F.struct(c.alias("column_name"), F.lit("ambiguous").alias("status"))),
    )
    return lay.select("archive", "member", F.explode(tagged).alias("d")).select(
        "archive", "member", "d.column_name", "d.status")


def drop_extra_columns(lines: DataFrame, contracts_df: DataFrame) -> DataFrame:
    """Per member, the header columns kept by its contract and those dropped, in header order."""
    lay = member_layouts(lines, contracts_df)
    cl = _lower(F.col("columns"))
    kept = F.filter(F.col("header"), lambda h: F.array_contains(cl, F.lower(h)))
    dropped = F.filter(F.col("header"), lambda h: ~F.array_contains(cl, F.lower(h)))
    return lay.select("archive", "member", F.array_join(kept, ";").alias("kept"),
                      F.array_join(dropped, ";").alias("dropped"))


def data_line_counts(lines: DataFrame) -> DataFrame:
    """Data lines (after the header) per member, repeated lines counted."""
    return lines.groupBy("archive", "member").agg(
        F.count_if(F.col("line_no") > 1).alias("n_data"))


def fill_missing_columns(lines: DataFrame, contracts_df: DataFrame) -> DataFrame:
    """Per table and contract column: members lacking it and their data lines.

    Those lines carry the fill value in that column once conformed.
    """
    lay = member_layouts(lines, contracts_df)
    hl = _lower(F.col("header"))
    miss = lay.select(
        "archive", "member", "table_name",
        F.explode(F.filter(F.col("columns"), lambda c: ~F.array_contains(hl, F.lower(c)))).alias("column_name"))
    counts = data_line_counts(lines.join(F.broadcast(contracts_df.select("member")), "member", "left_semi"))
    return miss.join(counts, MEMBER_KEY, "left").groupBy("table_name", "column_name").agg(
        F.count("*").alias("n_members"), F.coalesce(F.sum("n_data"), F.lit(0)).cast("bigint").alias("n_rows"))


def duplicate_line_report(lines: DataFrame) -> DataFrame:
    """Data lines repeated within one member (exact text after removing a trailing CR)."""
    data = lines.where(F.col("line_no") > 1).select(
        "archive", "member", "line_no", strip_cr(F.col("text")).alias("text"))
    return data.groupBy("archive", "member", "text").agg(
        F.count("*").alias("copies"), F.min("line_no").alias("first_line_no")
    ).where(F.col("copies") > 1)


def checked_lines(lines: DataFrame, contracts_df: DataFrame) -> DataFrame:
    """Every non-empty data line of a contract member with its first quality problem, NULL if clean.

    Returns archive, member, line_no, text, table_name, reason. Reasons in order: ``field_count``
    (not as many fields as the header), ``key_date`` (KEY_DATE NULL or not a valid yyyy-MM-dd date),
    ``amount`` (a column whose contract name ends in _AMT holds text that is not a plain decimal
    number). Decimal commas are not repaired.
    """
    lay = member_layouts(lines, contracts_df)
    hl = _lower(F.col("header"))
    amt_cols = F.filter(F.col("columns"), lambda c: c.endswith("_AMT"))
    lay = lay.select(
        "archive", "member", "table_name",
        F.size("header").alias("n_header"),
        F.array_position(hl, F.lit("key_date")).cast("int").alias("key_pos"),
        F.filter(F.transform(amt_cols, lambda c: F.array_position(hl, F.lower(c)).cast("int")),
                 lambda p: p > 0).alias("amt_pos"),
    )
    data = lines.where((F.col("line_no") > 1) & (strip_cr(F.col("text")) != "")).select(
        "archive", "member", "line_no", "text", csv_fields(strip_cr(F.col("text"))).alias("fields"))
    parsed = data.join(stored(lay, "layout"), MEMBER_KEY, "inner")
    key_date = F.when(F.col("key_pos") > 0, F.get(F.col("fields"), F.col("key_pos") - 1))
    bad_amount = F.exists(
        F.col("amt_pos"),
        lambda p: F.get(F.col("fields"), p - 1).isNotNull() & ~is_plain_decimal(F.get(F.col("fields"), p - 1)))
    reason = (
        F.when(F.size("fields") != F.col("n_header"), F.lit("field_count"))
        .when(key_date.isNull() | ~is_iso_date(key_date), F.lit("key_date"))
        .when(bad_amount, F.lit("amount"))
    )
    return parsed.select("archive", "member", "line_no", "text", "table_name", reason.alias("reason"))


def split_quarantine(checked: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write :func:`checked_lines` once, parted into clean and quarantined lines; returns both.

    They lie in the folders ``quarantined=false`` and ``quarantined=true`` below ``path``, so a load
    reads clean lines only and operators find the others with their reasons.
    """
    (checked.withColumn("quarantined", F.col("reason").isNotNull())
     .write.partitionBy("quarantined").parquet(path))
    written = checked.sparkSession.read.schema(checked.schema.add("quarantined", "boolean")).parquet(path)
    return (written.where(~F.col("quarantined")).drop("quarantined"),
            written.where("quarantined").drop("quarantined"))


def read_delimited_members(lines: DataFrame, contracts_df: DataFrame) -> DataFrame:
    """All cells of every contract member in long form, values as text."""
    return long_cells(lines, contracts_df)


def stamp_lineage(lines: DataFrame, contracts_df: DataFrame, chosen: DataFrame, load_ts: str) -> DataFrame:
    """Lineage stamps for every data line of the chosen deliveries' contract members.

    ``chosen`` holds the delivery picked for each feed of each complete
    batch (sender, batch_date, feed, name, filecreationts). ``creationts``
    is the run's single load time; ``filecreationts`` is the file time of
    the batch's delivery of the feed that owns the row's table - not
    necessarily the zip the row came from.
    """
    picks = chosen.select("sender", "batch_date", "feed", "name", "filecreationts")
    archive_batch = picks.select(F.col("name").alias("archive"), "sender", "batch_date")
    owner = picks.select("sender", "batch_date", F.col("feed").alias("owner_feed"), "filecreationts")
    data = (
        lines.where(F.col("line_no") > 1).select("archive", "member", "line_no")
        .join(archive_batch, "archive", "inner")
        .join(F.broadcast(contracts_df.select("member", "table_name", F.col("feed").alias("owner_feed"))),
              "member", "inner")
        .join(owner, ["sender", "batch_date", "owner_feed"], "left")
    )
    creation = format_iso_micros(F.to_timestamp_ntz(F.lit(load_ts)))
    return data.select("archive", "member", "line_no", "table_name",
                       creation.alias("creationts"), "filecreationts")


def conform_member_rows(lines: DataFrame, contract: Contract, fill: str | None = "Null") -> DataFrame:
    """One contract table's delivered rows in its columns: extra dropped, missing filled."""
    return conformed_rows(lines, contract, fill)


# Reference SQL (DuckDB dialect) stating what the member reports return.

DUPLICATE_LINE_REPORT_SQL = """
SELECT archive, member, regexp_replace(text, '\\r$', '') AS text, count(*) AS copies,
       min(line_no) AS first_line_no
FROM member_lines WHERE line_no > 1 GROUP BY 1, 2, 3 HAVING count(*) > 1"""

ROUTE_MEMBERS_SQL = """
WITH m AS (SELECT archive, member, count(*) AS n_lines FROM member_lines GROUP BY 1, 2),
k AS (SELECT DISTINCT member, table_name FROM member_contracts)
SELECT m.archive, m.member, k.table_name,
       starts_with(m.member, '/') OR regexp_matches(m.member, '(^|/)\\.\\.(/|$)') AS unsafe, m.n_lines
FROM m LEFT JOIN k USING (member)"""
