"""Detect communities of device-sharing customers, each small enough for one investigator.

Connected components are unsuitable here, because a default fingerprint or a kiosk links thousands
of unrelated customers. Communities are instead built by agglomerative merging with a size limit.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanatlas.functions.columns import alias_columns
from loanatlas.operators.networks import fraud_customers
from loanatlas.operators.skew import lookup
from loanatlas.scratch import checkpoint, delete_materialized, write_through

# Minimum share of a device's customers counted as transient. This ensures that a default
# fingerprint is treated as public even if each of its customers applied only once.
_MIN_TRANSIENT_SHARE = 1 / 6


def ring_communities(
    applications: DataFrame,
    max_size: int = 30,
    min_affinity: float = 0.2,
    shared_device_threshold: int = 8,
    transient_threshold: int = 25,
) -> DataFrame:
    """Assign each customer who uses a device to one community of at most `max_size` customers.

    Public devices are identified by their transient customer count: the number of customers times
    the share of their applications made elsewhere. Every link contributes, but is down-weighted as
    that count exceeds `transient_threshold` and as an account's shared device count exceeds
    `shared_device_threshold`. A single public device is therefore not enough to group customers,
    but several shared by the same customers are. `max_size` does not affect the weights; it only
    splits a larger ring into equal groups.

    Customers are initially grouped by their highest-weight device. Then, until convergence, each
    group merges into the larger group with which it has the highest affinity (weighted device
    overlap), provided that is at least `min_affinity` per member and the result fits `max_size`.

    The community id is its smallest customer id. Fraud labels are used only for reporting.
    """
    links = checkpoint(
        applications.groupBy("customer_id", "device_id").count().dropna()
    )
    weighted_links = write_through(
        _weighted_links(links, shared_device_threshold, transient_threshold)
    )
    members = write_through(
        _initial_communities(weighted_links, max_size, min_affinity)
    )
    while not (
        merges := checkpoint(
            _select_merges(weighted_links, members, max_size, min_affinity)
        )
    ).isEmpty():
        with_targets = members.join(merges, "community", "left")
        updated_members = write_through(
            with_targets.selectExpr("customer_id", "nvl(host, community) AS community")
        )
        delete_materialized(members)
        members = updated_members
    return _summarize_communities(
        links, weighted_links, members, fraud_customers(applications)
    )


def _weighted_links(
    links: DataFrame, shared_device_threshold: int, transient_threshold: int
) -> DataFrame:
    """Return links to shared devices with `device_weight` and `account_weight`, each at most 1."""
    customer_counts = links.groupBy("device_id").agg(
        *alias_columns(device_customers="count(*)")
    )
    links_with_counts = lookup(links, customer_counts, ["device_id"])
    weight = f"{shared_device_threshold} / greatest(count_if(device_customers > 1), {shared_device_threshold})"
    accounts = links_with_counts.groupBy("customer_id").agg(
        *alias_columns(all_uses="sum(count)", account_weight=_to_decimal(weight))
    )
    shared_links = checkpoint(
        lookup(
            links_with_counts.filter("device_customers > 1"), accounts, ["customer_id"]
        )
    )
    # Exclude pooled accounts: their many applications are not informative about any one device.
    usage_share = (
        "try_divide(sum(IF(is_person, count, 0)), sum(IF(is_person, all_uses, 0)))"
    )
    transient_count = (
        f"count(*) * greatest(1 - coalesce({usage_share}, 0), {_MIN_TRANSIENT_SHARE}D)"
    )
    device_weights = (
        shared_links.selectExpr("*", "account_weight = 1 AS is_person")
        .groupBy("device_id")
        .agg(
            *alias_columns(
                device_weight=_to_decimal(
                    f"least({transient_threshold} / ({transient_count}), 1)"
                )
            )
        )
    )
    return lookup(shared_links.drop("count", "all_uses"), device_weights, ["device_id"])


def _initial_communities(
    weighted_links: DataFrame, max_size: int, min_affinity: float
) -> DataFrame:
    """Assign each customer an initial `community` based on their highest-weight device.

    Ties go to the device with the most customers. Pooled accounts and customers whose total device
    weight is below 1 start as singletons. Groups larger than `max_size` are split evenly.
    """
    seeds = weighted_links.groupBy("customer_id").agg(
        *alias_columns(
            home=f"""IF(sum(device_weight) >= 1 AND max(account_weight) >= {min_affinity},
                concat('d', max(struct(device_weight, device_customers, device_id)).device_id),
                concat('c', customer_id))"""
        )
    )
    seed_window = Window.partitionBy("home")
    num_buckets = F.ceil(F.count("*").over(seed_window) / max_size)
    bucket = F.row_number().over(seed_window.orderBy("customer_id")) % num_buckets
    return seeds.select(
        "customer_id", F.concat(bucket.cast("string"), "home").alias("community")
    )


def _select_merges(
    weighted_links: DataFrame, members: DataFrame, max_size: int, min_affinity: float
) -> DataFrame:
    """Return this iteration's merges as pairs of source `community` and target `host`."""
    sizes = members.groupBy("community").agg(F.count("*").alias("size"))
    community_devices = checkpoint(
        weighted_links.join(members, "customer_id")
        .groupBy("community", "device_id", "device_customers", "device_weight")
        .agg(*alias_columns(present="double(sum(account_weight))"))
        .transform(lookup, sizes, ["community"])
    )
    # Break ties by hash so that merges along a chain of equal-sized groups happen in parallel.
    largest_per_device = community_devices.groupBy("device_id").agg(
        *alias_columns(
            largest="max(struct(size, xxhash64(community), community, present))"
        )
    )
    strength = f"IF(device_weight < 1, {min_affinity}D * device_weight, 1)"
    affinity = _to_decimal(
        f"{strength} * present * largest.present / (device_customers - 1)"
    )
    candidates = checkpoint(
        lookup(community_devices, largest_per_device, ["device_id"])
        .filter(f"community != largest.community AND size + largest.size <= {max_size}")
        .groupBy(
            "community",
            "size",
            *alias_columns(host="largest.community", host_size="largest.size"),
        )
        .agg(*alias_columns(pull=f"sum({affinity})"))
        .filter(f"pull >= {min_affinity} * size")
        .groupBy("community", "size")
        .agg(F.max(F.struct("pull", "host_size", "host")).alias("best"))
        .select("community", "size", "best.*")
    )
    priority_window = Window.partitionBy("host").orderBy(F.desc("pull"), "community")
    return (
        # A candidate merge source cannot also be a merge target in the same iteration.
        candidates.join(candidates.selectExpr("community AS host"), "host", "left_anti")
        .withColumn(
            "new_size", F.col("host_size") + F.sum("size").over(priority_window)
        )
        .filter(f"new_size <= {max_size}")
        .select("community", "host")
    )


def _summarize_communities(
    links: DataFrame, weighted_links: DataFrame, members: DataFrame, fraud: DataFrame
) -> DataFrame:
    shared_device_counts = (
        weighted_links.join(members, "customer_id")
        .groupBy("community", "device_id")
        .count()
        .groupBy("community")
        .agg(*alias_columns(devices="count_if(count > 1)"))
    )
    community_window = Window.partitionBy(
        "community", F.expr("IF(community IS NULL, customer_id, NULL)")
    )
    return (
        links.select("customer_id")
        .distinct()
        .join(members.join(shared_device_counts, "community"), "customer_id", "left")
        .join(fraud, "customer_id", "left")
        .select(
            "customer_id",
            *alias_columns(
                community_id=F.min("customer_id").over(community_window),
                community_customers=F.count("customer_id").over(community_window),
                community_shared_devices="coalesce(devices, 0)",
                community_fraud_customers=F.count("has_fraud").over(community_window),
            ),
        )
    )


def _to_decimal(value: str) -> str:
    """Return SQL casting `value` to a decimal, so that sums do not depend on row order."""
    return f"CAST({value} AS DECIMAL(18, 9))"
