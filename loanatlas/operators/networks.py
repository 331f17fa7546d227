"""Graph analysis of customers connected by the devices they applied from.

The graph is kept as a bipartite edge list of customer-device links. Expanding each device into
customer pairs would grow quadratically for high-degree devices such as a default fingerprint.
"""

import itertools
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.functions.columns import alias_columns
from loanatlas.operators.components import EDGES_PER_TASK, with_component
from loanatlas.operators.kernels import local_hops
from loanatlas.operators.skew import (
    PAIRING_ROWS_PER_SHARD,
    hot_keys,
    lookup,
    salted_join,
)
from loanatlas.scratch import (
    checkpoint,
    materialize_and_clean_up,
    delete_materialized,
    write_through,
)

NETWORK_INPUTS = ("customer_id", "device_id", "is_fraud")

_LINK = ["customer_id", "device_id"]
_HOPS = "customer_id string, hops int, nearest string"
_STEPS_PER_CHECKPOINT = 2


def device_links(applications: DataFrame) -> DataFrame:
    """Return distinct customer-device links with each device's customer count and min customer ID."""
    links = applications.select(*_LINK).dropna().distinct()
    device_stats = links.groupBy("device_id").agg(
        *alias_columns(device_customers="count(*)", first_customer="min(customer_id)")
    )
    return lookup(links, device_stats, ["device_id"])


def fraud_customers(applications: DataFrame) -> DataFrame:
    """Return customers with at least one fraud-labelled application, with `has_fraud` set."""
    fraud = applications.filter("is_fraud AND customer_id IS NOT NULL")
    return fraud.select("customer_id").distinct().withColumn("has_fraud", F.lit(True))


def fraud_networks(
    applications: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign each customer with a device to a network, a connected component of the graph.

    A network is identified by its smallest customer ID.
    """
    links = checkpoint(device_links(applications))
    customers = links.groupBy("customer_id").agg(
        *alias_columns(
            device_id="max(struct(device_customers, device_id)).device_id",
            own_devices="count_if(customer_id = first_customer)",
        )
    )
    edges = _device_edges(links.filter("device_customers > 1"))
    members = checkpoint(
        with_component(customers, "device_id", edges, links_per_task)
        .drop("device_id")
        .join(fraud_customers(applications), "customer_id", "left")
    )
    networks = members.groupBy("component").agg(
        *alias_columns(
            network_id="min(customer_id)",
            network_customers="count(*)",
            network_devices="sum(own_devices)",
            network_fraud_customers="count(has_fraud)",
        )
    )
    membership = members.select("component", "customer_id")
    return lookup(membership, networks, ["component"]).drop("component")


def hops_to_fraud(
    applications: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the nearest fraud customer and distance in `hops` for each customer connected to one.

    Runs a distributed breadth-first search, which quickly removes the hubs and leaves small
    components. Components with at most `links_per_task` links are distributed across tasks and
    finished locally, so a long chain does not cost one Spark job per hop.
    """
    reached = fraud_customers(applications).selectExpr(
        "customer_id", "customer_id AS nearest"
    )
    links = write_through(
        device_links(applications).filter("device_customers > 1").select(*_LINK)
    )
    unvisited, results = links, []
    for hops in itertools.count(1):
        results.append(reached.select("customer_id", F.lit(hops - 1), "nearest"))
        next_links = write_through(_expand_frontier(reached, unvisited))
        delete_materialized(links)
        links = unvisited = next_links
        if hops > 1 and hops.bit_count() == 1:
            links = materialize_and_clean_up(
                partial(_with_component_size, next_links, links_per_task)
            )
            delete_materialized(next_links)
            local_links = links.filter(f"size <= {links_per_task}")
            # Target half-full partitions to allow for skew from hash partitioning by component.
            partitioned = local_links.repartition(
                2 * local_links.count() // links_per_task + 2, "component"
            )
            results.append(
                write_through(partitioned.mapInArrow(partial(local_hops, hops), _HOPS))
            )
            unvisited = links.filter(f"size > {links_per_task}")
        frontier = unvisited.filter("nearest IS NOT NULL")
        if frontier.isEmpty():
            break
        reached = write_through(
            frontier.groupBy("customer_id").agg(*alias_columns(nearest="min(nearest)"))
        )
    return reduce(DataFrame.union, results).toDF(
        "customer_id", "hops", "nearest_fraud_customer"
    )


def propagate_fraud_risk(
    applications: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Propagate a `risk_score` in [0, 1] from fraud customers to every customer with a device.

    In each step, a device's score is the mean score of its customers. A customer's new score is
    `damping` times the mean score of their devices, plus `1 - damping` for fraud customers.
    """
    # Unshared devices all have their customer's score, so collapse them into one weighted link.
    # Customers with no shared device keep their initial score and are excluded from the loop.
    carrier_expr = (
        "IF(device_customers > 1, concat('d', device_id), concat('c', customer_id))"
    )
    links = checkpoint(
        device_links(applications)
        .groupBy("customer_id", *alias_columns(carrier=carrier_expr))
        .count()
    )
    customers = checkpoint(
        links.groupBy("customer_id")
        .agg(
            *alias_columns(devices="sum(count)", shares="any(startswith(carrier, 'd'))")
        )
        .join(fraud_customers(applications), "customer_id", "left")
        .selectExpr("customer_id", "has_fraud IS TRUE AS is_seed", "devices", "shares")
    )
    links = checkpoint(
        links.join(customers.filter("shares"), "customer_id").selectExpr(
            "customer_id", "is_seed", "carrier", "count", "devices"
        )
    )
    initial_scores = customers.withColumn("risk_score", F.expr("double(is_seed)"))
    score_expr = (
        f"{damping}D * sum(count * mean) / devices + {1 - damping}D * double(is_seed)"
    )
    scores = initial_scores.filter("shares")
    for step in range(1, steps + 1):
        device_scores = (
            lookup(links, scores.select("customer_id", "risk_score"), ["customer_id"])
            .groupBy("carrier")
            .agg(F.avg("risk_score").alias("mean"))
        )
        scores = (
            lookup(links, device_scores, ["carrier"])
            .groupBy("customer_id", "is_seed", "devices")
            .agg(*alias_columns(risk_score=score_expr))
        )
        if step % _STEPS_PER_CHECKPOINT == 0 and step < steps:
            scores = checkpoint(scores)
    columns = ["customer_id", "is_seed", "risk_score"]
    return scores.select(*columns).union(
        initial_scores.filter("NOT shares").select(*columns)
    )


def linked_customer_pairs(
    applications: DataFrame, rows_per_shard: int = PAIRING_ROWS_PER_SHARD
) -> DataFrame:
    """Return customer pairs sharing at least two devices, with each pair's fraud customer count.

    Such a pair forms a 4-cycle, and each cycle is enumerated from its highest-degree vertex (Chiba
    and Nishizeki, 1985). This avoids generating all customer pairs of a single shared device,
    however many customers use it.
    """
    wedges = checkpoint(_wedges(device_links(applications)))
    customer_wedges = wedges.filter("NOT between_devices").selectExpr(
        "top", "far", "middle"
    )
    device_wedges = wedges.filter("between_devices").select("top", "far", "middle")
    join_keys = ["top", "far"]
    skewed_keys = hot_keys(
        device_wedges.groupBy(*join_keys).count(), "count", rows_per_shard
    )
    pairs_from_devices = (
        salted_join(
            device_wedges,
            device_wedges.withColumnRenamed("middle", "other"),
            join_keys,
            skewed_keys,
            "middle",
        )
        .filter("middle < other")
        .selectExpr("middle", "other", "explode(array(top, far))")
    )
    pairs = (
        customer_wedges.union(pairs_from_devices)
        .toDF("one", "other", "device_id")
        .groupBy(
            *alias_columns(
                customer_a="least(one, other)", customer_b="greatest(one, other)"
            )
        )
        .agg(F.count_distinct("device_id").alias("shared_devices"))
        .filter("shared_devices > 1")
    )
    fraud = fraud_customers(applications)
    labelled = pairs
    for side in "ab":
        fraud_flags = fraud.toDF(f"customer_{side}", f"fraud_{side}")
        labelled = lookup(labelled, fraud_flags, [f"customer_{side}"], "left")
    return labelled.select(
        *pairs.columns,
        *alias_columns(fraud_customers="int(fraud_a IS TRUE) + int(fraud_b IS TRUE)"),
    )


def _device_edges(links: DataFrame) -> DataFrame:
    """Connect each customer's devices in a star, with the smallest device ID as the `anchor`."""
    anchors = links.groupBy("customer_id").agg(
        *alias_columns(anchor="min(device_id)", devices="count(*)")
    )
    anchored = lookup(links, anchors.filter("devices > 1"), ["customer_id"])
    return anchored.select("device_id", "anchor")


def _expand_frontier(reached: DataFrame, links: DataFrame) -> DataFrame:
    """Drop the links of `reached` customers and propagate `nearest` to their devices' other links."""
    joined = lookup(links.select(*_LINK), reached, ["customer_id"], "left")
    reached_devices = (
        joined.filter("nearest IS NOT NULL")
        .groupBy("device_id")
        .agg(F.min("nearest").alias("nearest"))
    )
    remaining = joined.filter("nearest IS NULL").select(*_LINK)
    return lookup(remaining, reached_devices, ["device_id"], "left").select(
        *_LINK, "nearest"
    )


def _with_component_size(links: DataFrame, links_per_task: int) -> DataFrame:
    """Add each link's connected `component` and that component's `size` in links.

    Components with no link on the search frontier are unreachable and are dropped.
    """
    component_links = with_component(
        links, "device_id", _device_edges(links), links_per_task
    )
    sizes = component_links.groupBy("component").agg(
        *alias_columns(size="count(*)", marks="count(nearest)")
    )
    return lookup(component_links, sizes.filter("marks > 0"), ["component"])


def _wedges(links: DataFrame) -> DataFrame:
    """Return the two-edge paths `top` - `middle` - `far` in which `top` ranks highest by degree."""
    shared_links = links.filter("device_customers > 1")
    degrees = shared_links.groupBy("customer_id").count().filter("count > 1")
    customer = "named_struct('links', count, 'is_device', false, 'id', customer_id)"
    device = (
        "named_struct('links', device_customers, 'is_device', true, 'id', device_id)"
    )
    directed_edges = checkpoint(
        lookup(shared_links, degrees, ["customer_id"]).selectExpr(
            f"stack(2, {customer}, {device}, {device}, {customer}) AS (middle, far)"
        )
    )
    return (
        directed_edges.toDF("middle", "top")
        .filter("top > middle")
        .join(directed_edges, "middle")
        .filter("top > far")
        .select(
            *alias_columns(
                top="top.id",
                middle="middle.id",
                far="far.id",
                between_devices="top.is_device",
            )
        )
    )
