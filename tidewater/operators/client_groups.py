"""Groups of business partners that borrow together, and what each group owes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.graph import connected_components
from tidewater.operators.requests import BP, explode_contracts, explode_partners
from tidewater.session import stored

KEEP_GROUPS = ["applicationId", f"{BP}.businessPartnerNumber", f"{BP}.proposalAndContracts.contract.contractNumber",
               f"{BP}.proposalAndContracts.contract.eadAmount"]


def latest_documents(parsed: DataFrame) -> DataFrame:
    """Valid documents without those that a later one of the same application replaces.

    Documents without an application all stay.
    """
    valid = parsed.where(~F.col("is_corrupt"))
    application = F.col("doc.applicationId")
    latest = valid.groupBy(application.alias("application"), F.when(application.isNull(), F.col("path")).alias("alone")) \
        .agg(F.max(F.struct("received_at", "path"))["path"].alias("path"))
    return valid.join(latest.select("path"), "path", "left_semi")


def contract_exposures(documents: DataFrame) -> DataFrame:
    """business_partner_number and ead of every contract; one with a number counts once, as last received."""
    positions = ["request_pos", "unit_pos", "partner_pos", "proposal_pos"]
    contracts = explode_contracts(documents, {"received_at": F.col("received_at")}).select(
        "path", "received_at", *positions, F.col("partner.businessPartnerNumber").alias("business_partner_number"),
        F.col("pac.contract.contractNumber").alias("contract_number"), F.col("pac.contract.eadAmount").alias("ead")) \
        .where("business_partner_number IS NOT NULL")
    order = F.struct("received_at", "path", *((-F.col(p)).alias(p) for p in positions))
    numbered = contracts.where("contract_number IS NOT NULL").groupBy("contract_number").agg(
        F.max_by(F.struct("business_partner_number", "ead"), order).alias("last")).select("last.*")
    return numbered.unionByName(contracts.where("contract_number IS NULL").select("business_partner_number", "ead"))


def connected_client_exposure(spark: SparkSession, parsed: DataFrame) -> DataFrame:
    """One row per business partner: its group, the group's size and its total exposure.

    Partners of one borrower unit are connected, and so are those connected through others. A unit's
    partners are all linked to its smallest number, so links grow with the partners, not with their pairs.
    """
    documents = stored(latest_documents(parsed), "latest-requests")
    partners = explode_partners(documents).select(
        F.col("partner.businessPartnerNumber").alias("id"),
        F.array_min(F.transform("unit.businessPartners", lambda p: p["businessPartnerNumber"])).alias("first")).where("id IS NOT NULL")
    groups = connected_components(spark, partners.select(F.col("id").alias("src"), F.col("first").alias("dst")), partners.select("id"))
    # One sum for each partner before the join, so that a partner in many contracts is one row there.
    owed = contract_exposures(documents).groupBy(F.col("business_partner_number").alias("id")).agg(F.sum("ead").alias("ead"))
    totals = groups.join(owed, "id", "left").groupBy("component").agg(
        F.count("*").alias("group_size"), F.sum("ead").alias("group_ead"))
    return groups.join(totals, "component").select(
        F.col("id").alias("business_partner_number"), F.col("component").alias("group_id"), "group_size", "group_ead")
