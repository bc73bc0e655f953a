"""Jobs over credit-request documents and their JSON Schema contracts.

Each ``run_*`` function reads ``request_docs`` (one JSON body per row) and
``schema_files`` (the JSON Schema contracts) from ``tables_dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.jsonschema import inlined_schema, leaf_paths, spark_schema
from tidewater.operators import requests as R
from tidewater.operators.client_groups import KEEP_GROUPS, connected_client_exposure
from tidewater.operators.contract_checks import contract_violations
from tidewater.operators.upgrade import handling_keys, upgrade_documents
from tidewater.session import new_work_dir, stored, table

V1_CONTRACT = "contracts/request_v1.schema.json"
V2_CONTRACT = "contracts/request_v2.schema.json"


def contract_files(spark: SparkSession, d: str) -> dict[str, str]:
    """All JSON Schema files by path (a handful of small configuration files)."""
    return {r.path: r.body for r in table(spark, d, "schema_files").select("path", "body").collect()}


def request_schema(spark: SparkSession, d: str, contract: str = V2_CONTRACT) -> T.StructType:
    return spark_schema(contract_files(spark, d), contract)


def schema_leaves(spark: SparkSession, dtype: T.DataType) -> DataFrame:
    rows = [(p, i + 1, t) for i, (p, t) in enumerate(leaf_paths(dtype))]
    return spark.createDataFrame(rows, "leaf_path string, ordinal int, spark_type string")


def _parsed(spark: SparkSession, d: str, keep: list[str] | None) -> DataFrame:
    return R.parse_documents(table(spark, d, "request_docs"), request_schema(spark, d), keep=keep)


def run_convert_json_schema(spark: SparkSession, d: str, contract: str = V2_CONTRACT) -> DataFrame:
    return schema_leaves(spark, request_schema(spark, d, contract))


def run_request_schema_drift(spark: SparkSession, d: str) -> DataFrame:
    files = contract_files(spark, d)
    v1 = schema_leaves(spark, spark_schema(files, V1_CONTRACT)).select(
        "leaf_path", F.col("spark_type").alias("v1_type"))
    v2 = schema_leaves(spark, spark_schema(files, V2_CONTRACT)).select(
        "leaf_path", F.col("spark_type").alias("v2_type"))
    both = v1.join(v2, "leaf_path", "full_outer")
    change = (F.when(F.col("v2_type").isNull(), "removed").when(F.col("v1_type").isNull(), "added")
              .otherwise("retyped"))
    return both.where(~F.col("v1_type").eqNullSafe(F.col("v2_type"))).select(
        "leaf_path", change.alias("change"), "v1_type", "v2_type")


def run_load_requests_by_json_schema(spark: SparkSession, d: str, contract: str = V2_CONTRACT) -> DataFrame:
    schema = request_schema(spark, d, contract)
    parsed = R.parse_documents(table(spark, d, "request_docs"), schema)
    doc = F.col("doc")
    addr = F.get(F.get(F.get(F.get(doc["requests"], 0)["borrowerUnits"], 0)["businessPartners"], 0)["addresses"], 0)
    return parsed.select("path", (~F.col("is_corrupt")).alias("parsed"),
                         F.size(doc["identifiers"]).alias("n_identifiers"),
                         addr["countryCode"].alias("first_country"))


def run_upgrade_request_documents(spark: SparkSession, d: str, out_dir: str | None = None) -> DataFrame:
    """Write all documents in the version 2 structure; returns the handling keys in what was written."""
    schema = request_schema(spark, d)
    out_dir = out_dir or new_work_dir(spark, "upgraded-requests")
    upgrade_documents(table(spark, d, "request_docs"), schema, out_dir)
    upgraded = spark.read.schema("path string, body string, part string").parquet(out_dir).where("part = 'documents'")
    return handling_keys(R.parse_documents(upgraded, schema, keep=[f"{R.BP}.handlingKeys"]))


def run_request_contract_violations(spark: SparkSession, d: str) -> DataFrame:
    """Every value that breaks its document's contract: version 1 by its folder, else version 2."""
    files = contract_files(spark, d)
    return contract_violations(table(spark, d, "request_docs"), [
        (F.col("path").contains("/requests/v1/"), inlined_schema(files, V1_CONTRACT)), (F.lit(True), inlined_schema(files, V2_CONTRACT))])


def run_connected_client_exposure(spark: SparkSession, d: str) -> DataFrame:
    return connected_client_exposure(spark, _parsed(spark, d, KEEP_GROUPS))


def run_request_summary(spark: SparkSession, d: str) -> DataFrame:
    return R.request_summary(_parsed(spark, d, R.KEEP_SUMMARY))


def run_explode_requests(spark: SparkSession, d: str) -> DataFrame:
    return R.explode_requests(_parsed(spark, d, R.KEEP_PARTNERS))


def run_extract_first_iban(spark: SparkSession, d: str) -> DataFrame:
    return R.extract_first_iban(_parsed(spark, d, R.KEEP_IBAN))


def run_flatten_contracts(spark: SparkSession, d: str) -> DataFrame:
    return R.flatten_contracts(_parsed(spark, d, R.KEEP_CONTRACTS))


def run_bureau_criteria_flat(spark: SparkSession, d: str) -> DataFrame:
    return R.bureau_criteria_flat(_parsed(spark, d, R.KEEP_BUREAU))


def run_request_exposure_summary(spark: SparkSession, d: str) -> DataFrame:
    return R.request_exposure_summary(_parsed(spark, d, R.KEEP_EXPOSURE))


def run_partner_profiles(spark: SparkSession, d: str) -> DataFrame:
    return R.partner_profiles(_parsed(spark, d, R.KEEP_PROFILES))


def run_related_contract_families(spark: SparkSession, d: str) -> DataFrame:
    from tidewater.operators.graph import families
    return families(spark, R.contract_links(_parsed(spark, d, [f"{R.BP}.proposalAndContracts.contract"])))


def run_credit_decision_model(spark: SparkSession, d: str) -> DataFrame:
    from tidewater.operators.model import credit_decision_model
    docs = table(spark, d, "request_docs")
    parsed = R.parse_documents(docs, request_schema(spark, d), keep=R.KEEP_FEATURES)
    # Stored, as each stage of the fit reads them.
    feats = stored(R.decision_features(parsed, "doc_id"), "features")
    return credit_decision_model(feats, F.col("doc_id") % 2 == 0)


def pseudonym_key() -> bytes:
    """The pseudonym key in ``TIDEWATER_PSEUDONYM_KEY``. Without one key, runs couldn't be matched."""
    value = os.environ.get("TIDEWATER_PSEUDONYM_KEY")
    if not value:
        raise ValueError("set TIDEWATER_PSEUDONYM_KEY, or pass a key")
    return value.encode("utf-8")


def run_pseudonymize_credit_requests(spark: SparkSession, d: str, key: bytes | None = None,
                                     out_dir: str | None = None) -> DataFrame:
    from tidewater.functions.pseudonyms import pseudonym_column, pseudonymize_documents
    key = key or pseudonym_key()
    parsed = R.parse_documents(table(spark, d, "request_docs"), request_schema(spark, d))
    ok = parsed.where(~F.col("is_corrupt")).select("path", "doc")
    out_dir = out_dir or new_work_dir(spark, "pseudonymized-requests")
    pseudonymize_documents(ok, "doc", R.PII_PATHS, key).write.mode("overwrite").parquet(out_dir)
    occ = R.pii_occurrences(_parsed(spark, d, R.PII_PATHS))
    return occ.withColumn("pseudonym", pseudonym_column(F.col("original"), key))
