"""Delivered CSV members held as text lines: headers, fields and column contracts.

Input is a frame of member lines ``(archive, member, line_no, text)`` - the
form the zip reader (:mod:`tidewater.sources.landing`) produces and the form
in which deliveries are kept. Line 1 of every member is its own header, so
members of one table may order, case or omit columns differently. Parsing
never applies one header to another member: each data line is split into
fields in the JVM and joined with its member's own header layout.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import csv_fields, header_names, strip_cr
from tidewater.session import stored

MEMBER_KEY = ["archive", "member"]


@dataclass(frozen=True)
class Contract:
    """Column contract of one CSV member: target table, owning feed, ordered columns."""

    member: str
    table_name: str
    feed: str
    columns: tuple[str, ...]


def load_contracts(contract_rows: DataFrame) -> dict[str, Contract]:
    """Contracts by table name from rows ``(member, table_name, feed, position, column_name)``.

    Contracts are fixed configuration (tens of columns for a handful of
    tables), so they are collected to the driver to build projections.
    Repeated rows count once.
    """
    rows = set(contract_rows.select("member", "table_name", "feed", "position", "column_name").collect())
    by_table: dict[str, dict] = {}
    for r in rows:
        entry = by_table.setdefault(r.table_name, {"member": r.member, "feed": r.feed, "cols": {}})
        entry["cols"][r.position] = r.column_name
    return {
        t: Contract(e["member"], t, e["feed"], tuple(e["cols"][p] for p in sorted(e["cols"])))
        for t, e in sorted(by_table.items())
    }


def contracts_frame(spark, contracts: dict[str, Contract]) -> DataFrame:
    """The contracts as a small frame: member, table_name, feed, columns."""
    rows = [(c.member, c.table_name, c.feed, list(c.columns)) for c in contracts.values()]
    return spark.createDataFrame(
        rows, "member string, table_name string, feed string, columns array<string>")


def member_headers(lines: DataFrame) -> DataFrame:
    """One row per member: its header names (BOM, CR and outer spaces removed)."""
    return lines.where(F.col("line_no") == 1).select(
        "archive", "member", header_names(F.col("text")).alias("header"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines (after the header) with their cell values split out."""
    return lines.where(F.col("line_no") > 1).select(
        "archive", "member", "line_no", csv_fields(strip_cr(F.col("text"))).alias("fields"))


def _lower_all(arr: Column) -> Column:
    return F.transform(arr, lambda x: F.lower(x))


def column_positions(header: Column, columns: tuple[str, ...]) -> Column:
    """1-based header position of each contract column (case-insensitive), 0 if absent."""
    wanted = F.array(*[F.lit(c.lower()) for c in columns])
    lowered = _lower_all(header)
    return F.transform(wanted, lambda c: F.array_position(lowered, c).cast("int"))


def conformed_select(contract: Contract, fill: str | None = "Null") -> list[Column]:
    """Contract columns in contract order from ``fields`` and ``positions``.

    A column the member's header lacks holds ``fill`` (the text ``Null`` by
    default, a typed NULL when ``fill`` is None); present columns keep their
    value and empty cells stay NULL.
    """
    out = []
    for i, name in enumerate(contract.columns):
        pos = F.col("positions")[i]
        fill_col = F.lit(fill).cast("string")
        out.append(F.when(pos == 0, fill_col).otherwise(F.get(F.col("fields"), pos - 1)).alias(name))
    return out


def conformed_rows(lines: DataFrame, contract: Contract, fill: str | None = "Null",
                   archives: DataFrame | None = None) -> DataFrame:
    """Rows of every member named like ``contract.member``, in the contract's columns.

    Output: archive, member, line_no, any extra columns of ``archives``,
    then the contract columns. Repeated lines stay. ``archives`` (a frame
    with an ``archive`` column and optional per-delivery columns such as
    sender or batch date) restricts the rows to those deliveries and
    attaches their columns. The per-member layout - header positions plus
    the delivery columns - is the only side that is joined; Spark broadcasts
    it while it is small, so the lines are then never shuffled. Conforming already conformed rows
    again changes nothing, since header and columns then agree.
    """
    mine = lines.where(F.col("member") == contract.member)
    layout = member_headers(mine).select(
        "archive", "member", column_positions(F.col("header"), contract.columns).alias("positions"))
    carry: list[str] = []
    if archives is not None:
        carry = [c for c in archives.columns if c != "archive"]
        layout = layout.join(archives, "archive", "inner")
    return data_lines(mine).join(stored(layout, "layout"), MEMBER_KEY, "inner").select(
        "archive", "member", "line_no", *carry, *conformed_select(contract, fill))


def layouts_for(lines: DataFrame, contracts_df: DataFrame, archives: DataFrame | None = None,
                headers: DataFrame | None = None) -> DataFrame:
    """Per member with a contract: table_name and the header position of each contract column.

    One frame for all contracts, computed once;
    ``archives`` restricts it to some deliveries and adds their columns.
    ``headers`` (archive, member, text of line 1) - for example from the
    archive index - spares the scan of the lines for their first line.
    """
    source = headers if headers is not None else lines.where(F.col("line_no") == 1)
    heads = source.join(F.broadcast(contracts_df.select("member")), "member", "left_semi").select(
        "archive", "member", header_names(F.col("text")).alias("header"))
    lay = heads.join(F.broadcast(contracts_df), "member", "inner").select(
        "archive", "member", "table_name",
        F.transform("columns", lambda c: F.array_position(_lower_all(F.col("header")), F.lower(c)).cast("int"))
        .alias("positions"))
    if archives is not None:
        lay = lay.join(archives, "archive", "inner")
    return stored(lay, "layout")


def conform_with_layout(lines: DataFrame, layout: DataFrame, contract: Contract, fill: str | None = "Null",
                        carry: list[str] | None = None) -> DataFrame:
    """Rows of one contract's members conformed through a precomputed layout."""
    mine = lines.where(F.col("member") == contract.member)
    lay = layout.where(F.col("table_name") == contract.table_name).drop("table_name")
    return data_lines(mine).join(lay, MEMBER_KEY, "inner").select(
        "archive", "member", "line_no", *(carry or []), *conformed_select(contract, fill))


def member_layouts(lines: DataFrame, contracts_df: DataFrame) -> DataFrame:
    """Per delivered member with a contract: table, header, contract columns.

    ``contracts_df`` is :func:`contracts_frame` output (fixed and small, so
    it is broadcast).
    """
    return member_headers(lines).join(F.broadcast(contracts_df), "member", "inner")


def long_cells(lines: DataFrame, contracts_df: DataFrame) -> DataFrame:
    """Every cell of every contract member as (archive, member, line_no, column_name, value).

    Column names are the member's own header names (trimmed). A line with
    fewer fields than the header gives NULL for the rest; surplus fields
    have no column and are left out. Header-only members give no rows.
    """
    known = F.broadcast(contracts_df.select("member"))
    mine = lines.join(known, "member", "left_semi")
    headers = stored(member_headers(mine), "headers")
    cells = data_lines(mine).join(headers, MEMBER_KEY, "inner").select(
        "archive", "member", "line_no",
        F.explode(F.arrays_zip(F.col("header").alias("column_name"), F.col("fields").alias("value")))
        .alias("cell"))
    return cells.where(F.col("cell.column_name").isNotNull()).select(
        "archive", "member", "line_no", "cell.column_name", "cell.value")
