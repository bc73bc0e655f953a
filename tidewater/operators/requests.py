"""Nested credit-request documents: parsing, exploding, flattening and summarising.

A document nests ``requests[] -> borrowerUnits[] -> businessPartners[] ->
proposalAndContracts[] -> contract``. Documents are parsed in the JVM with
``from_json`` under a declared schema, pruned to the fields a job reads.
Walking the arrays uses ``posexplode`` (a per-row generator, no shuffle) or
higher-order functions that stay inside one row; only the per-key
summaries shuffle, and they are algebraic aggregations.
"""

from __future__ import annotations

import pkgutil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.jsonschema import prune

CORRUPT = "_corrupt_record"
BP = "requests.borrowerUnits.businessPartners"


def is_valid_json(text: Column) -> Column:
    """True when the text parses as one JSON document."""
    probe = F.from_json(text, T.StructType([T.StructField(CORRUPT, T.StringType())]),
                        {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})
    return probe[CORRUPT].isNull()


def parse_documents(docs: DataFrame, schema: T.StructType, body_col: str = "body",
                    keep: list[str] | None = None) -> DataFrame:
    """Add ``doc`` (the parsed document) and ``is_corrupt`` to each row.

    Parsing is permissive: a value that does not fit its declared type (an
    integer beyond 32 bits) becomes NULL without failing the document;
    a body that is not valid JSON is corrupt and gets a NULL ``doc``.
    ``keep`` lists the dotted field paths a job needs, so the parser skips
    the rest of every document.
    """
    dtype = prune(schema, keep) if keep else schema
    with_corrupt = T.StructType(list(dtype.fields) + [T.StructField(CORRUPT, T.StringType())])
    parsed = F.from_json(F.col(body_col), with_corrupt,
                         {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})
    out = docs.withColumn("_parsed", parsed)
    corrupt = F.col(f"_parsed.{CORRUPT}").isNotNull() & ~is_valid_json(F.col(f"_parsed.{CORRUPT}"))
    return out.withColumn("is_corrupt", corrupt).withColumn(
        "doc", F.when(~F.col("is_corrupt"), F.col("_parsed").dropFields(CORRUPT))).drop("_parsed")


def _size0(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def partners_in(doc: Column) -> Column:
    """All business partners of a document across requests and borrower units."""
    units = F.flatten(F.transform(F.coalesce(doc["requests"], F.array()),
                                  lambda r: F.coalesce(r["borrowerUnits"], F.array())))
    return F.flatten(F.transform(units, lambda u: F.coalesce(u["businessPartners"], F.array())))


def request_summary(parsed: DataFrame) -> DataFrame:
    """One row per document: ids, number of requests and partners, corrupt flag."""
    doc = F.col("doc")
    return parsed.select(
        "path",
        doc["applicationId"].alias("application_id"),
        doc["bulkRequestNumber"].alias("bulk_request_number"),
        F.size(doc["requests"]).alias("n_requests"),
        F.when(~F.col("is_corrupt"), F.size(partners_in(doc))).alias("n_partners"),
        "is_corrupt",
    )


def explode_partners(parsed: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per businessPartners element with its 0-based positions along the arrays."""
    ok = parsed.where(~F.col("is_corrupt"))
    r = ok.select("*", F.posexplode(F.col("doc.requests")).alias("request_pos", "request"))
    u = r.select("*", F.posexplode(F.col("request.borrowerUnits")).alias("unit_pos", "unit"))
    p = u.select("*", F.posexplode(F.col("unit.businessPartners")).alias("partner_pos", "partner"))
    return p.select("path", "request_pos", "unit_pos", "partner_pos", "partner", "unit",
                    *[c.alias(n) for n, c in (extra or {}).items()])


def explode_requests(parsed: DataFrame) -> DataFrame:
    """Partners with number, role and number of proposals (0 when none)."""
    p = explode_partners(parsed)
    return p.select("path", "request_pos", "unit_pos", "partner_pos",
                    F.col("partner.businessPartnerNumber").alias("business_partner_number"),
                    F.col("partner.businessPartnerRole").alias("role"),
                    _size0(F.col("partner.proposalAndContracts")).alias("n_contracts"))


def extract_first_iban(parsed: DataFrame) -> DataFrame:
    """Per request: the IBAN of the first contract through the first element of each array."""
    ok = parsed.where(~F.col("is_corrupt"))
    r = ok.select("path", F.posexplode(F.col("doc.requests")).alias("request_pos", "request"))
    first = F.get(F.get(F.get(F.col("request.borrowerUnits"), 0)["businessPartners"], 0)["proposalAndContracts"], 0)
    return r.select("path", "request_pos", first["contract"]["iban"].alias("iban"))


def first_iban(doc: Column) -> Column:
    """IBAN of requests[0].borrowerUnits[0].businessPartners[0].proposalAndContracts[0]."""
    first = F.get(F.get(F.get(F.get(doc["requests"], 0)["borrowerUnits"], 0)["businessPartners"], 0)
                  ["proposalAndContracts"], 0)
    return first["contract"]["iban"]


def explode_contracts(parsed: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per proposalAndContracts element, with its partner."""
    p = explode_partners(parsed, extra)
    return p.select("*", F.posexplode(F.col("partner.proposalAndContracts")).alias("proposal_pos", "pac"))


def flatten_contracts(parsed: DataFrame) -> DataFrame:
    """Contract rows with partner, vehicle and decision fields."""
    c = explode_contracts(parsed)
    return c.select(
        "path", "request_pos", "unit_pos", "partner_pos", "proposal_pos",
        F.col("partner.businessPartnerNumber").alias("business_partner_number"),
        F.col("pac.contract.contractNumber").alias("contract_number"),
        F.col("pac.contract.productCode").alias("product_code"),
        F.col("pac.contract.eadAmount").alias("ead_amount"),
        F.col("pac.contract.iban").alias("iban"),
        F.col("pac.vehicle.purchasePriceNetAmount").alias("purchase_price"),
        F.col("pac.historicalCreditDecision.creditDecision").alias("credit_decision"),
    )


def bureau_criteria_flat(parsed: DataFrame) -> DataFrame:
    """One row per bureau criterion of every partner."""
    p = explode_partners(parsed)
    c = p.select("*", F.posexplode(F.col("partner.bureauDisclosure.bureauCriterias"))
                 .alias("criteria_pos", "crit"))
    return c.select(
        "path", "request_pos", "unit_pos", "partner_pos", "criteria_pos",
        F.col("partner.businessPartnerNumber").alias("business_partner_number"),
        F.col("partner.bureauDisclosure.bureauScore").alias("bureau_score"),
        F.col("crit.bureauCriteriaType").alias("criteria_type"),
        F.col("crit.bureauCriteriaCode").alias("criteria_code"),
        F.col("crit.bureauCriteriaAmount").alias("criteria_amount"),
        F.col("crit.bureauCriteriaEndDate").alias("criteria_end_date"),
    )


def _sum_or_null(values: Column) -> Column:
    present = F.filter(values, lambda x: x.isNotNull())
    total = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(present) > 0, total)


def request_exposure_summary(parsed: DataFrame) -> DataFrame:
    """Requested exposure per application, from its latest document only.

    Per-document figures come from higher-order functions inside the row;
    then one aggregation keeps, per application, the figures of the
    document with the greatest (received_at, path). Sums over the chosen
    document treat NULL as absent and give NULL when nothing is present.
    """
    ok = parsed.where(~F.col("is_corrupt") & F.col("doc.applicationId").isNotNull())
    doc = F.col("doc")
    units = F.flatten(F.transform(F.coalesce(doc["requests"], F.array()),
                                  lambda r: F.coalesce(r["borrowerUnits"], F.array())))
    pacs = F.flatten(F.transform(partners_in(doc), lambda p: F.coalesce(p["proposalAndContracts"], F.array())))
    per_doc = ok.select(
        doc["applicationId"].alias("application_id"), "received_at", "path",
        F.size(F.filter(pacs, lambda c: c["contract"].isNotNull())).cast("bigint").alias("n_contracts"),
        _sum_or_null(F.transform(pacs, lambda c: c["contract"]["eadAmount"])).alias("ead_total"),
        _sum_or_null(F.transform(units, lambda u: u["borrowerUnitExposure"]["pipelineEADAmountBU"]))
        .alias("pipeline_ead_total"),
        F.size(F.filter(pacs, lambda c: c["historicalCreditDecision"]["creditDecision"] == "DECLINED"))
        .cast("bigint").alias("n_declined"),
    )
    figures = F.struct("n_contracts", "ead_total", "pipeline_ead_total", "n_declined")
    latest = per_doc.groupBy("application_id").agg(
        F.max_by(figures, F.struct("received_at", "path")).alias("f"))
    return latest.select("application_id", "f.*")


def partner_profiles(parsed: DataFrame) -> DataFrame:
    """One profile per business partner number over all documents."""
    p = explode_partners(parsed, {"received_at": F.col("received_at")})
    p = p.where(F.col("partner.businessPartnerNumber").isNotNull()).select(
        F.col("partner.businessPartnerNumber").alias("business_partner_number"),
        "path", "received_at", "request_pos", "unit_pos", "partner_pos",
        F.col("partner.bureauDisclosure.bureauScore").alias("bureau_score"))
    order = F.struct("received_at", "path", (-F.col("request_pos")).alias("r"),
                     (-F.col("unit_pos")).alias("u"), (-F.col("partner_pos")).alias("p"))
    return p.groupBy("business_partner_number").agg(
        F.count_distinct("path").alias("n_documents"),
        F.count("*").alias("n_occurrences"),
        F.max("received_at").alias("last_received_at"),
        F.max_by(F.struct("bureau_score"), order)["bureau_score"].alias("last_bureau_score"),
    )


def contract_links(parsed: DataFrame) -> DataFrame:
    """(contract_number, related_number) of every contract element."""
    c = explode_contracts(parsed)
    return c.select(F.col("pac.contract.contractNumber").alias("contract_number"),
                    F.col("pac.contract.relatedContractNumber").alias("related_number"))


def decision_features(parsed: DataFrame, *carry: str) -> DataFrame:
    """Contract rows with the partner, bureau and contract fields a decision model uses.

    ``carry`` names columns of the documents to keep beside them.
    """
    c = explode_contracts(parsed, {name: F.col(name) for name in carry})
    return c.select(
        *carry,
        "path", "request_pos", "unit_pos", "partner_pos", "proposal_pos",
        F.col("partner.bureauDisclosure.bureauScore").cast("double").alias("bureau_score"),
        F.col("partner.monthsWithArrears").alias("months_with_arrears"),
        F.col("partner.arrearsLiabilityRatio").alias("arrears_liability_ratio"),
        F.col("pac.contract.eadAmount").alias("ead_amount"),
        F.col("pac.contract.productCode").alias("product_code"),
        F.col("pac.historicalCreditDecision.creditDecision").alias("credit_decision"),
    )


# Dotted field paths each job reads, so parsing can skip the rest.
KEEP_SUMMARY = ["applicationId", "bulkRequestNumber", f"{BP}.businessPartnerNumber"]
KEEP_PARTNERS = [f"{BP}.businessPartnerNumber", f"{BP}.businessPartnerRole", f"{BP}.proposalAndContracts"]
KEEP_IBAN = [f"{BP}.proposalAndContracts.contract.iban"]
KEEP_CONTRACTS = [f"{BP}.businessPartnerNumber", f"{BP}.proposalAndContracts"]
KEEP_BUREAU = [f"{BP}.businessPartnerNumber", f"{BP}.bureauDisclosure"]
KEEP_EXPOSURE = ["applicationId", "requests.borrowerUnits.borrowerUnitExposure", f"{BP}.proposalAndContracts"]
KEEP_PROFILES = [f"{BP}.businessPartnerNumber", f"{BP}.bureauDisclosure.bureauScore"]
KEEP_FEATURES = [f"{BP}.bureauDisclosure.bureauScore", f"{BP}.monthsWithArrears",
                 f"{BP}.arrearsLiabilityRatio", f"{BP}.proposalAndContracts"]


# Fields that carry personal data: partner names, bureau names and contract IBANs.
PARTNER_PII = ["firstName", "lastName", "bureauDisclosure.bureauFirstName", "bureauDisclosure.bureauLastName"]
CONTRACT_PII = ["proposalAndContracts.contract.iban"]
PII_PATHS = [f"{BP}.{f}" for f in PARTNER_PII + CONTRACT_PII]


def pii_occurrences(parsed: DataFrame) -> DataFrame:
    """Every non-NULL personal-data value: path, field_path, position, original."""
    def found(field: str, position: Column, value: Column) -> Column:
        return F.struct(F.lit(f"{BP}.{field}").alias("field_path"), position.alias("position"), value.alias("original"))

    partner = F.concat_ws(".", "request_pos", "unit_pos", "partner_pos")
    own = F.array(*[found(f, partner, F.col(f"partner.{f}")) for f in PARTNER_PII])
    ibans = F.transform("partner.proposalAndContracts", lambda c, i: found(
        CONTRACT_PII[0], F.concat_ws(".", partner, i), c["contract"]["iban"]))
    values = explode_partners(parsed).select("path", F.explode(F.concat(own, F.coalesce(ibans, F.array()))).alias("value"))
    return values.select("path", "value.*").where(F.col("original").isNotNull())


# Reference SQL (DuckDB dialect, request_docs as a view) for the document walks,
# composed from the .sql files beside this module.

def _request_sql(name: str) -> str:
    def read(n: str) -> str:
        return pkgutil.get_data(__name__, f"sql/{n}").decode("utf-8")

    partners = "\n".join(line for line in read("request_partners.sql").splitlines() if not line.startswith("--"))
    return read(name).replace("{request_partners}", partners)


EXPLODE_REQUESTS_SQL = _request_sql("explode_requests.sql")
FLATTEN_CONTRACTS_SQL = _request_sql("flatten_contracts.sql")
EXTRACT_FIRST_IBAN_SQL = _request_sql("extract_first_iban.sql")
BUREAU_CRITERIA_FLAT_SQL = _request_sql("bureau_criteria_flat.sql")
REQUEST_SUMMARY_SQL = _request_sql("request_summary.sql")
REQUEST_EXPOSURE_SUMMARY_SQL = _request_sql("request_exposure_summary.sql")
PARTNER_PROFILES_SQL = _request_sql("partner_profiles.sql")
