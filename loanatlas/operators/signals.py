"""The four fraud rules: impossible travel, distance from home, foreign IP and shared device.

The rules never read `is_fraud`. That column is the ground-truth label assigned by investigators
and is used to evaluate the rules.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanatlas.functions.clock import SECONDS_PER_HOUR, seconds_between
from loanatlas.functions.columns import alias_columns
from loanatlas.functions.geo import (
    APP_POINT,
    HOME_POINT,
    PROVINCE_CENTER,
    Point,
    distance_km,
    is_valid_point,
)
from loanatlas.operators.cells import index_cells
from loanatlas.operators.geocoding import with_origin_province
from loanatlas.operators.sequences import (
    SUBMISSION_ORDER,
    split_histories,
    with_previous,
)
from loanatlas.operators.skew import lookup


@dataclass(frozen=True)
class FraudRules:
    """Fraud rule thresholds. Speed and distance thresholds are exclusive; ring size is inclusive."""

    travel_speed_kmh: float = 400
    travel_distance_km: float = 100
    home_distance_km: float = 150
    home_country: str = "ID"
    ring_customers: int = 5

    def __post_init__(self) -> None:
        distances = (self.travel_distance_km, self.home_distance_km)
        if not (self.travel_speed_kmh > 0 and all(km >= 0 for km in distances)):
            raise ValueError(
                "The speed must be positive, and no distance may be negative."
            )
        if self.ring_customers < 1:
            raise ValueError("A ring must have at least one customer.")


DEFAULT_RULES = FraudRules()

FLAGS = (
    "impossible_travel_flag",
    "location_mismatch_flag",
    "foreign_ip_flag",
    "device_ring_flag",
)
ANY_FLAG = f"({' OR '.join(FLAGS)})"

# Application columns required by the travel rule and by all four rules, respectively.
TRAVEL_INPUTS = ("customer_id", "event_ts", *APP_POINT)
RULE_INPUTS = (*TRAVEL_INPUTS, "device_id", "ip_country")
# Customer columns added by `with_home_distance`.
HOME_COLUMNS = ("province", "city", "credit_score_band", *HOME_POINT)

# Published columns of the signal table, in order.
SIGNAL_COLUMNS = """
    application_id customer_id product_id application_date event_ts requested_amount decision
    channel province city app_province app_lat app_lon home_lat home_lon device_id ip_country
    hex_res7 hex_res9 credit_score_band is_fraud fraud_reason home_distance_km prev_event_ts
    travel_km_from_prev hours_from_prev implied_speed_kmh impossible_travel_flag
    location_mismatch_flag foreign_ip_flag device_app_count device_customer_count device_ring_flag
""".split()

_PREVIOUS_POINT = Point("previous.app_lat", "previous.app_lon")


def fraud_signals(
    applications: DataFrame,
    customers: DataFrame,
    provinces: DataFrame,
    usage: DataFrame | None = None,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the signal table: geocode and flag applications with a known customer and a device.

    See `with_device_ring` for `usage`.
    """
    flagged = with_flags(applications, customers, usage, rules).filter(
        "device_id IS NOT NULL"
    )
    return index_cells(with_origin_province(flagged, provinces)).select(*SIGNAL_COLUMNS)


def eligible_applications(applications: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the applications covered by the signal table, for summaries that need no flags."""
    return applications.filter("device_id IS NOT NULL").join(
        customers, "customer_id", "left_semi"
    )


def with_flags(
    applications: DataFrame,
    customers: DataFrame,
    usage: DataFrame | None = None,
    rules: FraudRules = DEFAULT_RULES,
) -> DataFrame:
    """Apply all four rules to the applications of known customers.

    Travel and device counts depend on other applications, so filter the result, not the input.
    """
    if usage is None:
        usage = device_usage(applications)
    short_histories, other_histories = split_histories(applications, "customer_id")
    # Apply the travel rule first, while the rows may still be partitioned by customer and hour.
    flagged = (
        with_travel(other_histories, rules)
        .transform(with_foreign_ip, rules)
        .transform(with_device_ring, usage, rules)
        .transform(with_home_distance, customers, rules)
    )
    if short_histories is None:
        return flagged
    # Apply the device rule first here, so the travel and home rules share one shuffle by customer.
    return flagged.unionByName(
        with_device_ring(short_histories, usage, rules)
        .transform(with_travel, rules, in_runs=False)
        .transform(with_home_distance, customers, rules)
        .transform(with_foreign_ip, rules)
    )


def with_home_distance(
    applications: DataFrame,
    customers: DataFrame,
    rules: FraudRules = DEFAULT_RULES,
    how: str = "inner",
) -> DataFrame:
    """Add the borrower's home location, the distance from it and `location_mismatch_flag`.

    Applications of unknown customers are dropped, unless `how` is "left".
    """
    homes = customers.select("customer_id", *HOME_COLUMNS)
    distance = distance_km(APP_POINT, HOME_POINT)
    return applications.join(homes, "customer_id", how).withColumns(
        {
            "home_distance_km": F.round(distance, 2),
            "location_mismatch_flag": _flag(distance > rules.home_distance_km),
        }
    )


def with_travel(
    applications: DataFrame, rules: FraudRules = DEFAULT_RULES, in_runs: bool = True
) -> DataFrame:
    """Add travel metrics since the customer's previous application and `impossible_travel_flag`.

    The minimum distance prevents false positives from location noise between applications
    submitted in quick succession. See `with_previous` for `in_runs`.
    """
    km, hours, kmh = _travel_leg_columns()
    is_impossible = (kmh > rules.travel_speed_kmh) & (km > rules.travel_distance_km)
    travel_columns = alias_columns(
        prev_application_id="previous.application_id",
        prev_event_ts="previous.event_ts",
        travel_km_from_prev=F.round(km, 2),
        hours_from_prev=F.round(hours, 2),
        implied_speed_kmh=F.round(kmh, 2),
        impossible_travel_flag=_flag(is_impossible),
    )
    return (
        _with_previous_application(applications, in_runs)
        .select("*", *travel_columns)
        .drop("previous")
    )


def with_foreign_ip(
    applications: DataFrame, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Add `foreign_ip_flag`, which is false when `ip_country` is null."""
    is_foreign = F.col("ip_country") != rules.home_country
    return applications.withColumn("foreign_ip_flag", _flag(is_foreign))


def device_usage(applications: DataFrame) -> DataFrame:
    """Count applications and distinct customers per device over the full history."""
    counts = alias_columns(
        device_app_count="count(*)", device_customer_count="count(DISTINCT customer_id)"
    )
    return (
        applications.filter("device_id IS NOT NULL").groupBy("device_id").agg(*counts)
    )


def with_device_ring(
    applications: DataFrame, usage: DataFrame, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Add device usage counts and `device_ring_flag`.

    `usage` is the output of `device_usage` over the full history; `applications` may be a subset.
    """
    in_ring = _flag(F.col("device_customer_count") >= rules.ring_customers)
    with_usage = lookup(applications, usage, ["device_id"], "left")
    return with_usage.withColumn("device_ring_flag", in_ring)


def travel_legs(applications: DataFrame, max_speed_kmh: float = 900) -> DataFrame:
    """Return unrounded travel legs with a valid start point, flagging those over `max_speed_kmh`.

    The default threshold is roughly the speed of an airliner.
    """
    km, hours, kmh = _travel_leg_columns()
    legs = _with_previous_application(applications).filter(
        is_valid_point(_PREVIOUS_POINT)
    )
    return legs.select(
        "application_id",
        "customer_id",
        *alias_columns(
            prev_application_id="previous.application_id",
            distance_km=km,
            time_gap_hours=hours,
            implied_speed_kmh=kmh,
            impossible_travel_flag=_flag(kmh > max_speed_kmh),
        ),
    )


def home_province_mismatch(
    applications: DataFrame,
    customers: DataFrame,
    provinces: DataFrame,
    max_km: float = 50,
) -> DataFrame:
    """Return applications made over `max_km` from the centre of the borrower's home province."""
    home_provinces = customers.select("customer_id", "province").join(
        provinces, "province"
    )
    mismatches = (
        applications.join(home_provinces, "customer_id")
        .withColumn("distance", distance_km(APP_POINT, PROVINCE_CENTER))
        .filter(f"distance > {max_km}")
    )
    return with_origin_province(mismatches, provinces).selectExpr(
        "application_id",
        "customer_id",
        "province AS home_province",
        "app_province",
        "round(distance, 2) AS center_distance_km",
    )


def _with_previous_application(
    applications: DataFrame, in_runs: bool = True
) -> DataFrame:
    with_customer = applications.filter("customer_id IS NOT NULL")
    return with_previous(
        with_customer, "customer_id", (*SUBMISSION_ORDER, *APP_POINT), in_runs
    )


def _travel_leg_columns() -> tuple[Column, Column, Column]:
    """Return km, hours and km/h since the `previous` application. Speed is null if hours is zero."""
    km = distance_km(_PREVIOUS_POINT, APP_POINT)
    hours = F.round(
        seconds_between("previous.event_ts", "event_ts") / SECONDS_PER_HOUR, 6
    )
    return km, hours, F.try_divide(km, hours)


def _flag(condition: Column) -> Column:
    """Convert a rule condition to a flag, treating null as false."""
    return condition.eqNullSafe(True)
