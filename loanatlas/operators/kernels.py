"""Python kernels for connected components and BFS, each run on one partition of bounded size."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def local_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node of edges (a, b, rank_a, rank_b) with its component's lowest-ranked node."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    rank = np.empty(len(endpoints.dictionary), dtype=np.int64)
    rank[codes] = np.concatenate(
        [edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()]
    )
    rank_order = np.argsort(rank)
    root = connected_component_labels(
        len(rank), *np.split(np.argsort(rank_order)[codes], 2)
    )
    nodes = endpoints.dictionary.take(rank_order)
    yield pa.record_batch({"node": nodes, "component": nodes.take(root)})


def connected_component_labels(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's component, given undirected `src`-`dst` edges."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(
            root, np.maximum(src, dst), np.minimum(src, dst).astype(root.dtype)
        )
        while not np.array_equal(root, root[root]):
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root


def local_hops(
    first_hop: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Finish a breadth-first search over edges (customer_id, device_id, nearest).

    Edges with a non-null `nearest` seed the search: their customer is `first_hop` hops from that
    fraud customer.
    """
    batches = list(batches)
    if not batches:
        return
    edges = pa.concat_batches(batches)
    customers, devices = (
        _BipartiteSide(edges[name]) for name in ("customer_id", "device_id")
    )
    sources = pc.unique(edges["nearest"]).drop_null().sort()
    frontier = np.flatnonzero(edges["nearest"].is_valid())
    nearest = pc.index_in(edges["nearest"].take(frontier), sources).to_numpy()
    levels = []
    while len(frontier):
        reached, nearest = customers.visit(frontier, nearest)
        levels.append(
            (reached, np.full(len(reached), first_hop + len(levels), np.int32), nearest)
        )
        frontier, nearest = devices.links_of(
            *devices.visit(*customers.links_of(reached, nearest))
        )
    if levels:
        reached, hops, nearest = map(np.concatenate, zip(*levels))
        output_arrays = [customers.ids.take(reached), hops, sources.take(nearest)]
        yield pa.record_batch(output_arrays, ["customer_id", "hops", "nearest"])


class _BipartiteSide:
    """Adjacency index and visited state for one side of the customer-device bipartite graph."""

    def __init__(self, ends: pa.Array):
        encoded = ends.dictionary_encode()
        self.ids = encoded.dictionary
        self._node_of = encoded.indices.to_numpy()
        self._links, self._degrees = np.argsort(self._node_of), np.bincount(
            self._node_of
        )
        self._ends = np.cumsum(self._degrees)
        self._visited = np.zeros(len(self.ids), bool)

    def visit(
        self, edge_ids: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Visit and return the unvisited nodes of `edge_ids`, each with its minimum label."""
        unvisited = np.flatnonzero(~self._visited[self._node_of[edge_ids]])
        unvisited = unvisited[np.argsort(labels[unvisited])]
        nodes, first_indices = np.unique(
            self._node_of[edge_ids[unvisited]], return_index=True
        )
        self._visited[nodes] = True
        return nodes, labels[unvisited[first_indices]]

    def links_of(
        self, nodes: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all edges incident to `nodes`, each with its node's label."""
        degrees = self._degrees[nodes]
        offsets = np.repeat(self._ends[nodes] - np.cumsum(degrees), degrees)
        return self._links[np.arange(len(offsets)) + offsets], np.repeat(
            labels, degrees
        )
