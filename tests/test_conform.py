"""Conforming members to a contract: drift cases, header order, idempotence."""

from __future__ import annotations

import pytest

from tidewater.operators import conform
from tidewater.session import table
from tidewater.sources.members import Contract, conformed_rows, contracts_frame, load_contracts


@pytest.fixture(scope="module")
def contract(spark, sf0001):
    return load_contracts(table(spark, sf0001, "member_contracts"))["profit_loss"]


def _delivered(columns):
    """Headers that senders make of a contract's columns, by what is unusual about them."""
    return {
        "as agreed": columns, "backwards": columns[::-1], "one more": (*columns[:3], "REMARK", *columns[3:]),
        "two fewer": columns[2:], "other instead": ("REMARK", *columns[1:]), "lower case": tuple(c.lower() for c in columns),
    }


def _lines(spark, contract, extra=()):
    """One data line for each header; every cell holds the name of its column."""
    rows = [(a, contract.member, n, ";".join(c if n == 1 else c.upper() for c in header))
            for a, header in _delivered(contract.columns).items() for n in (1, 2)]
    rows += [("mark and cr", contract.member, 1, "\ufeff" + ";".join(contract.columns) + "\r"),
             ("mark and cr", contract.member, 2, ";".join(contract.columns) + "\r"),
             ("gap", contract.member, 1, ";".join(contract.columns)), ("gap", contract.member, 2, ";" * (len(contract.columns) - 1)),
             ("header only", contract.member, 1, ";".join(contract.columns)), *extra]
    return spark.createDataFrame(rows, "archive string, member string, line_no bigint, text string")


def test_every_cell_comes_to_its_column(spark, contract):
    columns = contract.columns
    out = {r.archive: tuple(r[c] for c in columns) for r in conformed_rows(_lines(spark, contract), contract).collect()}
    assert out == dict.fromkeys(("as agreed", "backwards", "one more", "lower case", "mark and cr"), columns) | {
        "two fewer": ("Null", "Null", *columns[2:]), "other instead": ("Null", *columns[1:]), "gap": (None,) * len(columns)}


def test_typed_null_fill(spark, contract):
    out = {r.archive: r[1] for r in conformed_rows(_lines(spark, contract), contract, fill=None).select("archive", contract.columns[0]).collect()}
    assert out["two fewer"] is None and out["as agreed"] == contract.columns[0]


def test_conforming_twice_changes_nothing(spark, contract):
    first = conformed_rows(_lines(spark, contract), contract).select("archive", *contract.columns).collect()
    written = [(r.archive, contract.member, n, ";".join(contract.columns if n == 1 else ["" if v is None else v for v in r[1:]]))
               for r in first for n in (1, 2)]
    again = conformed_rows(spark.createDataFrame(written, "archive string, member string, line_no bigint, text string"), contract)
    assert sorted(map(str, again.select("archive", *contract.columns).collect())) == sorted(map(str, first))


def test_schema_drift_and_drop_report(spark, contract):
    contracts, columns = contracts_frame(spark, {"profit_loss": contract}), contract.columns
    extra = [("twice", contract.member, 1, ";".join((columns[0].lower(), *columns))), ("other", "unknown.csv", 1, "a;b")]
    drift = {(r.archive, r.column_name, r.status) for r in conform.schema_drift_report(_lines(spark, contract, extra), contracts).collect()}
    assert {(a, c.upper(), s) for a, c, s in drift} == {
        ("two fewer", columns[0], "missing"), ("two fewer", columns[1], "missing"), ("other instead", columns[0], "missing"),
        ("other instead", "REMARK", "extra"), ("one more", "REMARK", "extra"), ("twice", columns[0], "ambiguous")}
    dropped = {r.archive: (r.kept, r.dropped) for r in conform.drop_extra_columns(_lines(spark, contract), contracts).collect()}
    assert dropped["other instead"] == (";".join(columns[1:]), "REMARK")
    assert dropped["as agreed"] == (";".join(columns), "")


def test_fill_missing_counts(spark, contract):
    contracts = contracts_frame(spark, {"profit_loss": contract})
    got = {r.column_name: (r.n_members, r.n_rows) for r in conform.fill_missing_columns(_lines(spark, contract), contracts).collect()}
    assert got[contract.columns[0]] == (2, 2) and got[contract.columns[1]] == (1, 1)


def test_quarantine_reasons(spark):
    contract = Contract("pos.csv", "pos", "ALM", ("KEY_DATE", "NAME", "PL_AMT"))
    rows = [("a", "pos.csv", 1, "KEY_DATE;NAME;PL_AMT"), ("a", "pos.csv", 2, "2024-01-31;x;1.5"),
            ("a", "pos.csv", 3, "2024-01-31;x"), ("a", "pos.csv", 4, "31.01.2024;x;1"),
            ("a", "pos.csv", 5, "2024-01-31;x;1,5"), ("a", "pos.csv", 6, "2024-01-31;x;")]
    lines = spark.createDataFrame(rows, "archive string, member string, line_no bigint, text string")
    got = {r.line_no: r.reason for r in conform.checked_lines(lines, contracts_frame(spark, {"pos": contract})).collect()}
    assert got == {2: None, 3: "field_count", 4: "key_date", 5: "amount", 6: None}


def test_route_members_flags_unsafe_paths(spark):
    contracts = contracts_frame(spark, {"stock": Contract("stock.csv", "stock", "ALM", ("ID",))})
    rows = [("z", m, 1, "h") for m in ("stock.csv", "../x.csv", "archive/stock.csv", "/abs.csv", "a/../../b.csv")]
    lines = spark.createDataFrame(rows, "archive string, member string, line_no bigint, text string")
    got = {r.member: (r.table_name, r.unsafe) for r in conform.route_members(lines, contracts).collect()}
    assert got == {"stock.csv": ("stock", False), "../x.csv": (None, True), "archive/stock.csv": (None, False),
                   "/abs.csv": (None, True), "a/../../b.csv": (None, True)}
