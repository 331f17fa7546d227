"""Point-in-time customer, device and location features for each application."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.functions.clock import SECONDS_PER_HOUR, time_slot
from loanatlas.functions.columns import alias_columns
from loanatlas.functions.geo import APP_POINT, is_valid_point
from loanatlas.functions.hexgrid import NEIGHBORHOOD, cell_id, grid_disk_offsets
from loanatlas.functions.rates import FRAUD_COUNT
from loanatlas.operators.cells import locate
from loanatlas.operators.sequences import running_totals
from loanatlas.operators.signals import DEFAULT_RULES, FraudRules
from loanatlas.operators.skew import LOOKUP_ROWS_PER_SHARD, hot_keys
from loanatlas.scratch import checkpoint

# Event types, in tie-break order for events with the same timestamp and application.
_EXPIRY, _FIRST_USE, _SUBMISSION = range(3)


def signals_at_submission(
    applications: DataFrame,
    rules: FraudRules = DEFAULT_RULES,
    rows_per_task: int = LOOKUP_ROWS_PER_SHARD,
) -> DataFrame:
    """Compute point-in-time counts for each application, unaffected by later applications.

    Counts applications per customer and per device in the preceding 24 hours, plus distinct
    devices per customer and customers per device to date. Hot keys with more than `rows_per_task`
    rows are partitioned by hour.
    """
    history = checkpoint(
        applications.select("application_id", "event_ts", "customer_id", "device_id")
    )
    first_uses = (
        history.dropna(subset=["customer_id", "device_id"])
        .groupBy("customer_id", "device_id")
        .agg(F.min(F.struct("event_ts", "application_id")).alias("first"))
        .select("customer_id", "device_id", "first.*")
    )
    customer_counts = _with_running_counts(
        history, first_uses, "customer_id", rows_per_task
    ).toDF("application_id", "customer_apps_24h", "customer_devices_so_far")
    device_counts = _with_running_counts(
        history, first_uses, "device_id", rows_per_task
    ).toDF("application_id", "device_apps_24h", "device_customers_so_far")
    in_fraud_ring = F.expr(
        f"(device_customers_so_far >= {rules.ring_customers}) IS TRUE"
    )
    return (
        history.select("application_id")
        .join(customer_counts, "application_id", "left")
        .join(device_counts, "application_id", "left")
        .withColumn("ring_at_submission", in_fraud_ring)
    )


def hotspot_signal(applications: DataFrame, steps: int = 1) -> DataFrame:
    """Count prior applications and fraud cases in each application's neighbourhood.

    The neighbourhood is the application's cell and all cells within `steps`. Only strictly earlier
    applications are counted. Applications without valid coordinates are kept with null features.

    Counts per cell and timestamp are exploded to neighbouring cells, then accumulated as running
    totals partitioned by cell and day. This avoids a self-join on applications.
    """
    history = checkpoint(
        applications.select("application_id", "event_ts", "is_fraud", *APP_POINT)
    )
    located = locate(history, NEIGHBORHOOD)
    neighbor_counts = (
        located.groupBy("q", "r", "event_ts")
        .agg(*alias_columns(seen="count(*)", fraud=FRAUD_COUNT))
        .select(
            "*",
            grid_disk_offsets(steps),
            *alias_columns(last_fraud_ts="IF(fraud > 0, event_ts, NULL)"),
        )
        .selectExpr("q + dq AS q", "r + dr AS r", "* EXCEPT (q, r, dq, dr)")
    )
    events = (
        located.select("application_id", "q", "r", "event_ts")
        .unionByName(neighbor_counts, allowMissingColumns=True)
        .withColumn("day", F.to_date("event_ts"))
    )
    # Sort applications before counts with the same timestamp, so their totals exclude those counts.
    order_by = ["event_ts", F.col("application_id").isNull()]
    signal = (
        running_totals(
            events, ["q", "r"], "day", order_by, ["seen", "fraud"], ["last_fraud_ts"]
        )
        .filter("application_id IS NOT NULL")
        .select(
            "application_id",
            *alias_columns(
                hex_res7=cell_id(NEIGHBORHOOD), prior_applications="coalesce(seen, 0)"
            ),
            *alias_columns(
                prior_fraud="coalesce(fraud, 0)",
                prior_fraud_rate="try_divide(fraud, seen)",
            ),
            "last_fraud_ts",
        )
    )
    unlocated = history.filter(f"{is_valid_point(APP_POINT)} IS NOT TRUE").select(
        "application_id"
    )
    return signal.unionByName(unlocated, allowMissingColumns=True)


def _with_running_counts(
    history: DataFrame, first_uses: DataFrame, key: str, rows_per_task: int
) -> DataFrame:
    """Return each application's prior 24-hour count and distinct linked entity count by `key`.

    Both are running sums of event deltas: an application adds 1 on submission and subtracts 1 on
    expiry, and a linked customer or device adds 1 on first use. A sliding window frame would take
    quadratic time.
    """
    keyed_history = history.filter(f"{key} IS NOT NULL")
    application_events = keyed_history.selectExpr(
        key,
        f"""stack(2,
            event_ts, application_id, {_SUBMISSION}, 1,
            event_ts + INTERVAL 24 HOURS 1 MICROSECOND, NULL, {_EXPIRY}, -1
        ) AS (event_ts, application_id, kind, recent)""",
        "0 AS partners",
    )
    first_use_events = first_uses.selectExpr(
        key,
        "event_ts",
        "application_id",
        f"{_FIRST_USE} AS kind",
        "0 AS recent",
        "1 AS partners",
    )
    skewed_keys = hot_keys(keyed_history.groupBy(key).count(), "count", rows_per_task)
    events = (
        application_events.unionByName(first_use_events)
        .join(skewed_keys.select(key, "shards"), key, "left")
        .withColumn(
            "hour",
            F.when(
                F.expr("shards IS NOT NULL"), time_slot("event_ts", SECONDS_PER_HOUR)
            ),
        )
    )
    order_by = ["event_ts", "application_id", "kind"]
    return (
        running_totals(events, [key], "hour", order_by, ["recent", "partners"])
        .filter(f"kind = {_SUBMISSION}")
        .selectExpr("application_id", "recent - 1", "partners")
    )
