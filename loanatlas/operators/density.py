"""Exact density clustering (DBSCAN) without enumerating point pairs inside dense blocks.

Space is partitioned into blocks small enough that any two points in a block are neighbours. Every
point in a dense block is therefore a core point, and clusters can be built by connecting blocks
instead of individual points. See Gan and Tao, "DBSCAN revisited", SIGMOD 2015.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.functions.columns import alias_columns, prefix_columns
from loanatlas.functions.geo import (
    APP_POINT,
    EARTH_RADIUS_KM,
    cartesian,
    is_valid_point,
)
from loanatlas.operators.components import with_component
from loanatlas.operators.proximity import find_neighbors, pad_radius, within_radius
from loanatlas.operators.skew import (
    PAIRING_ROWS_PER_SHARD,
    hot_keys,
    lookup,
    salted_join,
)
from loanatlas.scratch import checkpoint

_DENSE_BLOCK_THRESHOLD = 12
_POSITION = [*APP_POINT, "x", "y", "z"]
_BLOCK_PAIR = ["block", "other_block"]


def density_clusters(
    applications: DataFrame, radius_km: float = 0.25, min_points: int = 5
) -> DataFrame:
    """Cluster applications with a valid point and classify each as "core", "border" or "noise".

    A core point has at least `min_points` within `radius_km`, including itself. The cluster id is
    its smallest core application id. A border point takes the smallest cluster id within the radius.
    """
    points = applications.filter(is_valid_point(APP_POINT)).select(
        "application_id", *APP_POINT
    )
    sites = checkpoint(
        _aggregate_sites(points, radius_km, max(min_points, _DENSE_BLOCK_THRESHOLD))
    )
    pairs = checkpoint(
        find_neighbors(sites.filter("NOT crowded"), sites, radius_km).select(
            "site", "other_site", "other_weight", *_BLOCK_PAIR
        )
    )
    neighbor_counts = pairs.groupBy("site").agg(F.sum("other_weight").alias("reach"))
    is_core = F.expr(f"crowded OR reach >= {min_points}")
    sites = checkpoint(
        sites.join(neighbor_counts, "site", "left").withColumn("core", is_core)
    )
    core_sites = sites.filter("core")
    pairs_to_core = pairs.join(
        core_sites.selectExpr("site AS other_site"), "other_site", "left_semi"
    )
    block_edges = pairs_to_core.join(core_sites, "site", "left_semi").select(
        *_BLOCK_PAIR
    )
    clusters = checkpoint(_cluster_blocks(core_sites, block_edges, radius_km))
    # A core site has one candidate cluster, that of its own block; a border site may have several.
    reachable_blocks = pairs_to_core.select("site", "other_block").union(
        core_sites.select("site", "block")
    )
    site_clusters = (
        reachable_blocks.join(
            clusters.withColumnRenamed("block", "other_block"), "other_block"
        )
        .groupBy("site")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    members = checkpoint(
        sites.select("site", *APP_POINT, "core", "weight").join(site_clusters, "site")
    )
    sizes = members.groupBy("cluster_id").agg(F.sum("weight").alias("cluster_size"))
    role = "CASE core WHEN true THEN 'core' WHEN false THEN 'border' ELSE 'noise' END"
    return points.join(
        lookup(members, sizes, ["cluster_id"]), list(APP_POINT), "left"
    ).select(
        "application_id", *alias_columns(point_role=role), "cluster_id", "cluster_size"
    )


def _aggregate_sites(
    points: DataFrame, radius_km: float, dense_threshold: int
) -> DataFrame:
    """Return one row per position with `site` (smallest id), `weight`, `block` and `crowded`."""
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    side_km = 0.999 * chord_km / math.sqrt(3)
    block_key_parts = ", ':', ".join(f"floor({axis} / {side_km}D)" for axis in "xyz")
    sites = (
        points.groupBy(*APP_POINT)
        .agg(*alias_columns(site="min(application_id)", weight="count(*)"))
        .select("*", *cartesian(APP_POINT))
        .selectExpr("*", f"concat({block_key_parts}) AS block")
    )
    blocks = sites.groupBy("block").agg(
        *alias_columns(crowded=f"count(*) >= {dense_threshold}")
    )
    return lookup(sites, blocks, ["block"])


def _cluster_blocks(
    core_sites: DataFrame, block_edges: DataFrame, radius_km: float
) -> DataFrame:
    """Assign a `cluster_id` to each block with a core site, given the edges from sparse blocks.

    Dense blocks are first connected through their extreme sites along each axis, which resolves
    nearly all of them. Other sites are compared only for blocks that remain in different clusters.
    """
    dense_sites = core_sites.filter("crowded")
    position = f"struct({', '.join(_POSITION)})"
    extreme_aggs = {
        f"{bound}_{axis}": f"{bound}_by({position}, {axis})"
        for bound in ("min", "max")
        for axis in "xyz"
    }
    dense_blocks = checkpoint(
        dense_sites.groupBy("block").agg(*alias_columns(**extreme_aggs))
    )
    extreme_sites = dense_blocks.select("block", F.inline(F.array(*extreme_aggs)))
    block_edges = block_edges.union(
        find_neighbors(extreme_sites, extreme_sites, radius_km).select(*_BLOCK_PAIR)
    ).distinct()
    blocks = core_sites.groupBy("block").agg(F.min("site").alias("site"))
    blocks = with_component(blocks, "block", block_edges)
    candidate_pairs = checkpoint(
        _candidate_block_pairs(dense_blocks.join(blocks, "block"), radius_km)
    )
    if not candidate_pairs.isEmpty():
        connecting_edges = _find_connecting_edges(
            dense_sites, candidate_pairs, radius_km
        )
        blocks = with_component(
            blocks.withColumnRenamed("component", "part"), "part", connecting_edges
        )
    cluster_ids = blocks.groupBy("component").agg(F.min("site").alias("cluster_id"))
    return lookup(blocks, cluster_ids, ["component"]).select("block", "cluster_id")


def _candidate_block_pairs(dense_blocks: DataFrame, radius_km: float) -> DataFrame:
    """Return dense block pairs in different components with bounding boxes within `radius_km`."""
    bounds = [
        f"{bound}_{axis}.{axis} AS {bound}_{axis}"
        for bound in ("min", "max")
        for axis in "xyz"
    ]
    boxes = dense_blocks.selectExpr("block", "component", "min_x.*", *bounds)
    return (
        find_neighbors(boxes, boxes, 3 * radius_km)
        .filter("component < other_component")
        .filter(
            _boxes_within(("min_", "max_"), ("other_min_", "other_max_"), radius_km)
        )
        .drop(*_POSITION, *(f"other_{column}" for column in _POSITION))
    )


def _find_connecting_edges(
    sites: DataFrame, candidate_pairs: DataFrame, radius_km: float
) -> DataFrame:
    """Return component edges for the candidate block pairs that contain neighbouring sites."""
    positions = sites.select("block", *_POSITION)
    left_sites = (
        positions.join(candidate_pairs, "block")
        .filter(_boxes_within(("", ""), ("other_min_", "other_max_"), radius_km))
        .select(*_BLOCK_PAIR, "component", "other_component", *_POSITION)
    )
    right_sites = (
        positions.select(*prefix_columns("other_", positions.columns))
        .join(candidate_pairs, "other_block")
        .filter(_boxes_within(("other_", "other_"), ("min_", "max_"), radius_km))
        .select(*_BLOCK_PAIR, *(f"other_{column}" for column in _POSITION))
    )
    skewed_keys = hot_keys(
        left_sites.groupBy(*_BLOCK_PAIR).count(), "count", PAIRING_ROWS_PER_SHARD
    )
    return (
        salted_join(left_sites, right_sites, _BLOCK_PAIR, skewed_keys, "x")
        .filter(within_radius(radius_km))
        .select("component", "other_component")
        .distinct()
    )


def _boxes_within(a: tuple[str, str], b: tuple[str, str], radius_km: float) -> str:
    """Return SQL testing if two boxes, given as (min, max) column prefixes, are within the radius."""
    squared_gaps = (
        f"pow(greatest({a[0]}{axis} - {b[1]}{axis}, {b[0]}{axis} - {a[1]}{axis}, 0), 2)"
        for axis in "xyz"
    )
    return f"{' + '.join(squared_gaps)} <= {pad_radius(radius_km) ** 2}D"
