"""JSON Schema contracts to Spark schemas, and permissive document parsing."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import types as T

from tidewater.functions.jsonschema import SchemaContractError, leaf_paths, prune, spark_schema
from tidewater.operators.requests import parse_documents

# Small made-up contract set: local definitions, a cross-file reference that
# itself refers to a sibling file, nullable unions in both orders.
FILES = {
    "c/root.json": {
        "type": "object",
        "definitions": {"Money": {"type": ["number", "null"], "format": "decimal"}},
        "properties": {
            "id": {"type": "string", "required": True},
            "count": {"type": ["null", "integer"]},
            "flag": {"type": "boolean", "enum": [True, False]},
            "amount": {"$ref": "#/definitions/Money", "type": "string"},
            "home": {"$ref": "common/address.json#"},
            "items": {"type": "array", "items": {"type": "object", "properties": {
                "code": {"type": "string", "maxLength": 3}, "tags": {"type": "array", "items": {"type": "string"}}}}},
        },
    },
    "c/common/address.json": {"type": "object", "properties": {
        "country": {"$ref": "country.json#"}, "city": {"type": "string"}}},
    "c/common/country.json": {"type": "string", "maxLength": 2},
    "c/broken/union.json": {"type": "object", "properties": {"x": {"type": ["string", "integer"]}}},
    "c/broken/untyped.json": {"type": "object", "properties": {"y": {"description": "none"}}},
    "c/broken/cycle.json": {"type": "object", "definitions": {"N": {"type": "object", "properties": {
        "next": {"$ref": "#/definitions/N"}}}}, "properties": {"root": {"$ref": "#/definitions/N"}}},
}


def test_conversion_rules():
    files = {k: json.dumps(v) for k, v in FILES.items()}
    schema = spark_schema(files, "c/root.json")
    assert leaf_paths(schema) == [
        ("id", "string"), ("count", "int"), ("flag", "boolean"), ("amount", "double"),
        ("home.country", "string"), ("home.city", "string"), ("items[].code", "string"), ("items[].tags[]", "string"),
    ]
    assert all(f.nullable for f in schema.fields)


@pytest.mark.parametrize("path,where", [("c/broken/union.json", "x"), ("c/broken/untyped.json", "y"),
                                        ("c/broken/cycle.json", "root.next")])
def test_broken_contracts_name_the_path(path, where):
    with pytest.raises(SchemaContractError, match=where.replace(".", r"\.")):
        spark_schema(FILES, path)


def test_prune_keeps_requested_paths():
    schema = spark_schema(FILES, "c/root.json")
    pruned = prune(schema, ["id", "items.code", "home"])
    assert leaf_paths(pruned) == [("id", "string"), ("home.country", "string"), ("home.city", "string"),
                                  ("items[].code", "string")]


def test_permissive_parsing(spark):
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("s", T.StringType()),
                           T.StructField("xs", T.ArrayType(T.IntegerType()))])
    # Made-up bodies: valid, over 32 bits, truncated, pretty-printed, not JSON at all.
    docs = spark.createDataFrame([
        ("ok", '{"a": 1, "s": "x", "xs": [1, 2]}'),
        ("big", '{"a": 99999999999, "s": "y"}'),
        ("cut", '{"a": 1, "s": '),
        ("pretty", '{\n  "a": 2,\n  "s": "z"\n}'),
        ("junk", 'hello'),
    ], "path string, body string")
    got = {r.path: (r.is_corrupt, None if r.doc is None else (r.doc.a, r.doc.s))
           for r in parse_documents(docs, schema).collect()}
    assert got == {"ok": (False, (1, "x")), "big": (False, (None, "y")), "cut": (True, None),
                   "pretty": (False, (2, "z")), "junk": (True, None)}


def test_request_contract_tables(spark, sf001):
    from tidewater.plans.requests import run_convert_json_schema, run_request_schema_drift
    leaves = run_convert_json_schema(spark, sf001).collect()
    assert len(leaves) == 138 and [r.ordinal for r in leaves] == list(range(1, 139))
    drift = {r.change for r in run_request_schema_drift(spark, sf001).collect()}
    assert drift <= {"added", "removed", "retyped"}
    counts = run_request_schema_drift(spark, sf001).groupBy("change").count().collect()
    assert {r.change: r["count"] for r in counts} == {"added": 10, "removed": 7}
