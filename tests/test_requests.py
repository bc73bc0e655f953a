"""Nested request documents: exploding, flattening, summaries and pseudonyms."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.pseudonyms import pseudonym_fn
from tidewater.operators import requests as R
from tidewater.plans.requests import request_schema, run_pseudonymize_credit_requests


def _doc(**kw):
    return json.dumps(kw)


# Made-up request documents with null and empty arrays at each level.
DOCS = [
    (1, "/d/a.json", "2024-01-01 10:00:00", _doc(applicationId="A1", bulkRequestNumber="B1", requests=[
        {"borrowerUnits": [{"borrowerUnitExposure": {"pipelineEADAmountBU": 5.0}, "businessPartners": [
            {"businessPartnerNumber": "P1", "businessPartnerRole": "M", "firstName": "Ann",
             "bureauDisclosure": {"bureauScore": 300, "bureauCriterias": [{"bureauCriteriaType": "T"}]},
             "proposalAndContracts": [
                 {"contract": {"contractNumber": "C1", "iban": "IB1", "eadAmount": 10.0,
                               "relatedContractNumber": "C2"},
                  "historicalCreditDecision": {"creditDecision": "DECLINED"}},
                 {"contract": None}]},
            None,
            {"businessPartnerNumber": "P2", "proposalAndContracts": []}]}]},
        {"borrowerUnits": None},
        {"borrowerUnits": []}])),
    (2, "/d/b.json", "2024-01-02 10:00:00", _doc(applicationId="A1", requests=[
        {"borrowerUnits": [{"businessPartners": [{"businessPartnerNumber": "P1", "firstName": "Ann",
                                                  "bureauDisclosure": {"bureauScore": 400},
                                                  "proposalAndContracts": [
                                                      {"contract": {"contractNumber": "C2", "iban": "IB2",
                                                                    "eadAmount": 7.0}}]}]}]}])),
    (3, "/d/c.json", "2024-01-03 10:00:00", '{"applicationId": "A2", "requests": ['),
    (4, "/d/d.json", "2024-01-04 10:00:00", _doc(applicationId=None, requests=None)),
]


@pytest.fixture()
def parsed(spark, sf001):
    docs = spark.createDataFrame(DOCS, "doc_id long, path string, received_at string, body string") \
        .withColumn("received_at", F.to_timestamp_ntz("received_at"))
    return R.parse_documents(docs, request_schema(spark, sf001))


def test_summary(parsed):
    got = {r.path: (r.n_requests, r.n_partners, r.is_corrupt) for r in R.request_summary(parsed).collect()}
    assert got == {"/d/a.json": (3, 3, False), "/d/b.json": (1, 1, False), "/d/c.json": (None, None, True),
                   "/d/d.json": (None, 0, False)}


def test_explode_and_flatten(parsed):
    partners = {(r.path, r.request_pos, r.unit_pos, r.partner_pos): (r.business_partner_number, r.n_contracts)
                for r in R.explode_requests(parsed).collect()}
    assert partners[("/d/a.json", 0, 0, 1)] == (None, 0)
    assert partners[("/d/a.json", 0, 0, 2)] == ("P2", 0)
    assert len(partners) == 4
    contracts = R.flatten_contracts(parsed).collect()
    assert sorted((r.path, r.proposal_pos, r.contract_number) for r in contracts) == [
        ("/d/a.json", 0, "C1"), ("/d/a.json", 1, None), ("/d/b.json", 0, "C2")]
    ibans = {(r.path, r.request_pos): r.iban for r in R.extract_first_iban(parsed).collect()}
    assert ibans == {("/d/a.json", 0): "IB1", ("/d/a.json", 1): None, ("/d/a.json", 2): None, ("/d/b.json", 0): "IB2"}
    crit = R.bureau_criteria_flat(parsed).collect()
    assert [(r.path, r.criteria_type, r.bureau_score) for r in crit] == [("/d/a.json", "T", 300)]


def test_exposure_keeps_latest_document(parsed):
    got = {r.application_id: tuple(r)[1:] for r in R.request_exposure_summary(parsed).collect()}
    assert got == {"A1": (1, 7.0, None, 0)}


def test_partner_profiles(parsed):
    got = {r.business_partner_number: (r.n_documents, r.n_occurrences, r.last_bureau_score)
           for r in R.partner_profiles(parsed).collect()}
    assert got == {"P1": (2, 2, 400), "P2": (1, 1, None)}


def test_pseudonym_laws():
    psn = pseudonym_fn(b"dummy key made up for the test")
    assert psn("x") == psn("x") and psn("x") != psn("y") and psn("x") != "x" and psn(None) is None
    assert pseudonym_fn(b"other made-up key")("x") != psn("x")


def test_pseudonymized_documents_change_only_chosen_fields(spark, sf001, workdir):
    key = b"dummy key made up for the test"
    occ = run_pseudonymize_credit_requests(spark, sf001, key=key, out_dir=f"{workdir}/docs")
    psn = pseudonym_fn(key)
    rows = occ.collect()
    assert rows and all(r.pseudonym == psn(r.original) for r in rows)
    written = spark.read.parquet(f"{workdir}/docs")
    original = R.parse_documents(spark.read.parquet(f"{sf001}/request_docs.parquet"), request_schema(spark, sf001)) \
        .where(~F.col("is_corrupt")).select("path", "doc")
    assert written.schema == original.schema

    def scrub(df):
        def blank_partner(p):
            bd = p["bureauDisclosure"]
            return p.withField("firstName", F.lit(None)).withField("lastName", F.lit(None)).withField(
                "bureauDisclosure", F.when(bd.isNotNull(), bd.withField("bureauFirstName", F.lit(None))
                                           .withField("bureauLastName", F.lit(None)))).withField(
                "proposalAndContracts", F.transform(p["proposalAndContracts"], lambda c: c.withField(
                    "contract", F.when(c["contract"].isNotNull(), c["contract"].withField("iban", F.lit(None))))))
        return df.select("path", F.transform("doc.requests", lambda r: r.withField(
            "borrowerUnits", F.transform(r["borrowerUnits"], lambda u: u.withField(
                "businessPartners", F.transform(u["businessPartners"], lambda p: F.when(
                    p.isNotNull(), blank_partner(p))))))).alias("req"),
            F.col("doc").dropFields("requests").alias("rest"))

    a = scrub(written).orderBy("path").collect()
    b = scrub(original).orderBy("path").collect()
    assert a == b


def test_personal_data_is_found_at_every_level(spark):
    # Made-up partner data.
    body = {"requests": [{"borrowerUnits": [{"businessPartners": [
        {"firstName": "Ada", "lastName": None, "bureauDisclosure": {"bureauLastName": "Ohm"},
         "proposalAndContracts": [{"contract": {"iban": None}}, None, {"contract": {"iban": "XX00 1"}}]},
        {"lastName": "Volt", "proposalAndContracts": None}]}]}]}
    schema = StructType.fromDDL(
        "requests array<struct<borrowerUnits: array<struct<businessPartners: array<struct<firstName: string, lastName: string, "
        "bureauDisclosure: struct<bureauFirstName: string, bureauLastName: string>, "
        "proposalAndContracts: array<struct<contract: struct<iban: string>>>>>>>>>")
    docs = spark.createDataFrame([("a", json.dumps(body)), ("b", "{")], "path string, body string")
    found = {(r.field_path.removeprefix(R.BP + "."), r.position, r.original)
             for r in R.pii_occurrences(R.parse_documents(docs, schema, keep=R.PII_PATHS)).collect()}
    assert found == {("firstName", "0.0.0", "Ada"), ("bureauDisclosure.bureauLastName", "0.0.0", "Ohm"), ("lastName", "0.0.1", "Volt"),
                     ("proposalAndContracts.contract.iban", "0.0.0.2", "XX00 1")}
