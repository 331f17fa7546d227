"""Device usage aggregates and detection of shared or high-volume devices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanatlas.functions.columns import alias_columns, sum_columns
from loanatlas.functions.geo import (
    APP_POINT,
    Point,
    distance_km,
    map_chart_columns,
    is_valid_point,
)
from loanatlas.functions.rates import FRAUD_COUNT, ratio


def shared_devices(applications: DataFrame, customer_threshold: int = 5) -> DataFrame:
    """Return devices used by more than `customer_threshold` customers, with their fraud counts."""
    return (
        applications.filter("device_id IS NOT NULL")
        .groupBy("device_id")
        .agg(
            *alias_columns(
                customer_count="count(DISTINCT customer_id)", fraud_count=FRAUD_COUNT
            )
        )
        .filter(f"customer_count > {customer_threshold}")
    )


def heavy_devices(applications: DataFrame, min_share: float = 0.0002) -> DataFrame:
    """Return devices that account for at least `min_share` of all applications with a device id.

    Counts are exact: after the deduplication shuffle, an approximate sketch would save little.
    """
    counts = applications.filter("device_id IS NOT NULL").groupBy("device_id").count()
    total = counts.agg(F.sum("count")).scalar()
    return counts.filter(F.col("count") >= total * min_share).toDF(
        "device_id", "applications"
    )


def device_ring_clusters(signals: DataFrame, min_customers: int = 5) -> DataFrame:
    """Return the size, fraud rate, centroid and span of each device ring, largest first.

    The span is the bounding box diagonal of the ring's valid points. Rows are pre-aggregated per
    customer, with the few provinces collected as a set, to avoid row expansion for distinct counts.
    """
    lat, lon = (
        f"IF({is_valid_point(APP_POINT)}, {degrees}, NULL)" for degrees in APP_POINT
    )
    bbox_aggs = {
        "south": "min(south)",
        "west": "min(west)",
        "north": "max(north)",
        "east": "max(east)",
    }
    partial_aggs = {
        "num_applications": "count(*)",
        "fraud_applications": FRAUD_COUNT,
        "total_requested_idr": "sum(requested_amount)",
        "points": "count(south)",
        "lat_sum": f"sum({_to_microdegrees('south')})",
        "lon_sum": f"sum({_to_microdegrees('west')})",
    }
    distinct_counts = alias_columns(
        num_customers="count(customer_id)",
        provinces_touched="bigint(size(array_distinct(flatten(collect_set(provinces)))))",
    )
    centroid = Point(
        *(f"round(try_divide({axis}_sum, points)) / 1e6" for axis in ("lat", "lon"))
    )
    span = distance_km(Point("south", "west"), Point("north", "east"))
    return (
        signals.select("*", *alias_columns(south=lat, west=lon, north=lat, east=lon))
        .groupBy("device_id", "customer_id")
        .agg(
            *alias_columns(
                **partial_aggs,
                **bbox_aggs,
                provinces="sort_array(collect_set(app_province))",
            )
        )
        .groupBy("device_id")
        .agg(*sum_columns(partial_aggs), *alias_columns(**bbox_aggs), *distinct_counts)
        .filter(f"num_customers >= {min_customers}")
        .select(
            "device_id",
            "num_applications",
            "num_customers",
            "fraud_applications",
            ratio("fraud_applications", "num_applications", 4).alias("fraud_rate"),
            "provinces_touched",
            *map_chart_columns(centroid),
            F.round(span, 2).alias("bbox_span_km"),
            "total_requested_idr",
        )
        .orderBy(F.desc("num_customers"), F.desc("bbox_span_km"), "device_id")
    )


def aggregate_device_usage(applications: DataFrame) -> DataFrame:
    """Return the application count and first and last event times per device and customer."""
    return (
        applications.filter("device_id IS NOT NULL")
        .groupBy("device_id", "customer_id")
        .agg(
            *alias_columns(
                applications="count(*)",
                first_ts="min(event_ts)",
                last_ts="max(event_ts)",
            )
        )
    )


def merge_device_usage(
    totals: DataFrame, new_usage: DataFrame, new_pairs: DataFrame, max_customers: int
) -> DataFrame:
    """Merge new `aggregate_device_usage` output into `totals`, a previous result of this function.

    `new_pairs` holds previously unseen device-customer pairs. `earliest` stores a device's first
    `max_customers` customers. First-use timestamps can only decrease, so no others are retained.
    """
    count_columns = ("device_app_count", "device_customer_count")
    updated_totals = (
        totals.select("device_id", *count_columns, "last_event_ts")
        .union(new_usage.selectExpr("device_id", "applications", "0", "last_ts"))
        .union(new_pairs.selectExpr("device_id", "0", "1", "NULL"))
        .groupBy("device_id")
        .agg(
            *sum_columns(count_columns),
            *alias_columns(last_event_ts="max(last_event_ts)"),
        )
    )
    # Spark applies the rank limit before the shuffle, so a hot device shuffles few rows per task.
    first_use_columns = ("first_ts", "customer_id")
    first_use_rank = F.row_number().over(
        Window.partitionBy("device_id").orderBy(*first_use_columns)
    )
    earliest_customers = (
        totals.select("device_id", F.inline("earliest"))
        .union(new_usage.select("device_id", *first_use_columns).dropna())
        .groupBy("device_id", "customer_id")
        .agg(*alias_columns(first_ts="min(first_ts)"))
        .withColumn("arrival", first_use_rank)
        .filter(f"arrival <= {max_customers}")
        .groupBy("device_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(*first_use_columns))).alias("earliest")
        )
    )
    return updated_totals.join(earliest_customers, "device_id", "left")


def _to_microdegrees(degrees: str) -> str:
    """Return SQL converting to integer microdegrees, so that means do not depend on row order."""
    # Add slightly more than 0.5, because a decimal midpoint can be stored as a slightly smaller double.
    return f"bigint(sign({degrees})) * floor(abs({degrees}) * 1e6 + 0.5000001D)"
