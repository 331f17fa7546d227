"""Connected components by randomised contraction.

In each iteration, every task computes the components of its own edge partition. Each node then
merges into the lowest-ranked node that any task connected it to, and the edges are relabelled.
Ranks are regenerated every iteration, so even a long chain shrinks by a constant factor.
Edges are hash-partitioned on both endpoints, which spreads a hub's edges across all tasks.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.operators.kernels import local_components
from loanatlas.scratch import checkpoint, delete_materialized, write_through

EDGES_PER_TASK = 500_000


def with_component(
    df: DataFrame,
    node_column: str,
    edges: DataFrame,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Add `component`, the id of the connected component containing the node in `node_column`.

    Node ids are non-null strings or numbers, and `edges` has two columns of them. A component is
    identified by one of its nodes, so an isolated node keeps its own id.
    """
    df = df.withColumn("component", F.col(node_column))
    mappings = _contract_graph(
        checkpoint(edges.toDF("a", "b").filter("a != b")), edges_per_task
    )
    if not mappings:
        return df
    # Later mappings are smaller, so composing in reverse order keeps the total work linear.
    composed_mapping = mappings.pop()
    for mapping in reversed(mappings):
        composed_mapping = write_through(
            _relabel_nodes(mapping, "component", composed_mapping)
        )
    return _relabel_nodes(df, "component", composed_mapping)


def _contract_graph(edges: DataFrame, edges_per_task: int) -> list[DataFrame]:
    """Contract the graph and return one `node` to `component` mapping per iteration."""
    mappings, node_type = [], edges.dtypes[0][1]
    while edge_count := edges.count():
        num_partitions = math.ceil(edge_count / edges_per_task)
        rank = f"xxhash64({len(mappings)}, {{}})".format
        local_mapping = checkpoint(
            edges.repartition(num_partitions, "a", "b")
            .selectExpr("a", "b", f"{rank('a')} AS rank_a", f"{rank('b')} AS rank_b")
            .mapInArrow(local_components, f"node {node_type}, component {node_type}")
        )
        if num_partitions == 1:
            return [*mappings, local_mapping]
        min_rank_component = F.expr(
            f"min_by(component, {rank('component')}) AS component"
        )
        mapping = write_through(local_mapping.groupBy("node").agg(min_rank_component))
        if mappings:
            delete_materialized(edges)
        star_edges = local_mapping.filter("node != component").toDF("a", "b")
        edges = write_through(
            _relabel_nodes(_relabel_nodes(star_edges, "a", mapping), "b", mapping)
            .filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        mappings.append(mapping)
    return mappings


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the node ids in `column` using `mapping`, leaving unmapped ids unchanged."""
    joined = df.join(mapping.toDF(column, "merged_into"), column, "left")
    return joined.withColumn(column, F.coalesce("merged_into", column)).select(
        *df.columns
    )
