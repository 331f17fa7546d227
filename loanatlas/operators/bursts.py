"""Detect bursts of applications made by one customer in quick succession, as in loan stacking."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanatlas.functions.clock import time_slot
from loanatlas.functions.columns import alias_columns
from loanatlas.functions.rates import APPROVED_COUNT
from loanatlas.operators.skew import lookup

BURST_INPUTS = ("customer_id", "event_ts", "device_id", "decision", "requested_amount")


def find_application_bursts(
    applications: DataFrame, gap_minutes: int = 30
) -> DataFrame:
    """Return each maximal run of two or more applications by a customer at most `gap_minutes` apart.

    Applications in one time slot of that length always share a burst, so sessionization runs over
    slots. The date range bounds the slots per customer, however many applications they have.
    """
    bucketed = applications.filter("customer_id IS NOT NULL").withColumn(
        "slot", time_slot("event_ts", gap_minutes * 60)
    )
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    timeout_ts = F.lag("last_ts").over(customer_window) + F.expr(
        f"INTERVAL {gap_minutes} MINUTES"
    )
    next_continues = F.lead("continues", default=False).over(customer_window)
    burst_slots = (
        bucketed.groupBy("customer_id", "slot")
        .agg(
            *alias_columns(
                first_ts="min(event_ts)",
                last_ts="max(event_ts)",
                crowded="count(*) > 1",
            )
        )
        .withColumn("continues", (F.col("first_ts") <= timeout_ts).eqNullSafe(True))
        .select(
            "customer_id",
            "slot",
            *alias_columns(
                first_event_ts=F.max(F.expr("IF(continues, NULL, first_ts)")).over(
                    customer_window
                ),
                in_burst=F.expr("crowded OR continues") | next_continues,
            ),
        )
        .filter("in_burst")
    )
    return (
        lookup(bucketed, burst_slots, ["customer_id", "slot"])
        .groupBy("customer_id", "first_event_ts")
        .agg(
            *alias_columns(
                last_event_ts="max(event_ts)",
                applications="count(*)",
                devices="count(DISTINCT device_id)",
                approved=APPROVED_COUNT,
                requested_idr="coalesce(sum(requested_amount), 0)",
            )
        )
    )
