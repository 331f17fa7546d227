"""Streaming plans that update a live table with all files available in the `source` folder.

Reuse the same `folder` to process only new files. If omitted, the run starts with empty state in
a new folder under `spark.checkpoint.dir`.
"""

from pyspark.sql import DataFrame, SparkSession

from loanatlas.scratch import new_scratch_folder
from loanatlas.streaming import fraud, portfolio
from loanatlas.streaming.live_table import LiveTable


def stream_enrich_applications(
    spark: SparkSession, source: str, folder: str = ""
) -> DataFrame:
    """Deduplicate applications and enrich them with location data and stateless signals."""
    return _run_available_now(fraud.EnrichedApplications, spark, source, folder)


def stream_impossible_travel(
    spark: SparkSession, source: str, folder: str = ""
) -> DataFrame:
    """Return impossible-travel alerts, corrected for late-arriving applications."""
    return _run_available_now(fraud.TravelAlerts, spark, source, folder)


def stream_device_rings(
    spark: SparkSession, source: str, folder: str = ""
) -> DataFrame:
    """Return device rings with the time each reached five distinct customers."""
    return _run_available_now(fraud.DeviceRings, spark, source, folder)


def stream_hotspot_alerts(
    spark: SparkSession, source: str, folder: str = ""
) -> DataFrame:
    """Return hex cells with at least three fraud applications in a 24-hour sliding window."""
    return _run_available_now(fraud.HotspotAlerts, spark, source, folder)


def stream_application_bursts(
    spark: SparkSession, source: str, folder: str = ""
) -> DataFrame:
    """Find bursts of applications from the same customer, with gaps of at most 30 minutes."""
    return _run_available_now(fraud.ApplicationBursts, spark, source, folder)


def stream_funding_match(
    spark: SparkSession, source: str, folder: str = ""
) -> DataFrame:
    """Join approved applications to any disbursements made within six days after approval."""
    return _run_available_now(portfolio.FundingMatches, spark, source, folder)


def stream_loan_book(spark: SparkSession, source: str, folder: str = "") -> DataFrame:
    """Return the loan book with each loan's latest status, balance and days past due."""
    return _run_available_now(portfolio.LoanBook, spark, source, folder)


def stream_collections(spark: SparkSession, source: str, folder: str = "") -> DataFrame:
    """Return collection rates by due month and product."""
    return _run_available_now(portfolio.Collections, spark, source, folder)


def _run_available_now(
    job: type[LiveTable], spark: SparkSession, source: str, folder: str
) -> DataFrame:
    return job(spark, source, folder or new_scratch_folder(spark, "stream")).catch_up()
