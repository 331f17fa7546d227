"""Queries on shared devices and the customer networks they form."""

from pyspark.sql import DataFrame, SparkSession

from loanatlas.jobs.rules import load_rules
from loanatlas.operators import communities, devices, networks
from loanatlas.plans.signals import get_applications_with_origin
from loanatlas.sources.tables import Source, open_tables


def shared_devices(spark: SparkSession, source: Source) -> DataFrame:
    """Return devices used by more than five customers."""
    return devices.shared_devices(_read_network_inputs(spark, source))


def approx_heavy_devices(spark: SparkSession, source: Source) -> DataFrame:
    """Return devices used for at least one in 5,000 applications, such as emulators and kiosks."""
    heavy_hitters = devices.heavy_devices(
        open_tables(spark, source).applications("device_id")
    )
    return heavy_hitters.withColumnRenamed("applications", "approx_applications")


def device_ring_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Return counts, fraud rate, centroid and extent per device with five or more known customers."""
    tables = open_tables(spark, source)
    min_customers = load_rules(tables.namespace).ring_customers
    return devices.device_ring_clusters(
        get_applications_with_origin(tables, "requested_amount"), min_customers
    )


def linked_customer_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of customers who share two or more devices."""
    return networks.linked_customer_pairs(_read_network_inputs(spark, source))


def fraud_networks(spark: SparkSession, source: Source) -> DataFrame:
    """Group customers into connected components of the shared-device graph."""
    return networks.fraud_networks(_read_network_inputs(spark, source))


def hops_to_fraud(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of shared-device hops from each customer to the nearest known fraudster."""
    return networks.hops_to_fraud(_read_network_inputs(spark, source))


def propagate_fraud_risk(spark: SparkSession, source: Source) -> DataFrame:
    """Propagate risk scores from known fraudsters through the shared-device graph."""
    return networks.propagate_fraud_risk(_read_network_inputs(spark, source))


def ring_communities(spark: SparkSession, source: Source) -> DataFrame:
    """Split shared-device networks into dense communities of at most 30 customers."""
    return communities.ring_communities(_read_network_inputs(spark, source))


def _read_network_inputs(spark: SparkSession, source: Source) -> DataFrame:
    return open_tables(spark, source).applications(*networks.NETWORK_INPUTS)
