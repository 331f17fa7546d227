"""Prefix trie over conversations, with subtree totals computed by time-forward processing.

A node's key is its inverted depth followed by a hash of its prefix, so sorting by key gives reverse
level order. The trie is partitioned into connected *shards* of bounded size. It is split wherever
the conversation count drops below a power of a configured limit, and at fixed depth intervals.

1. Spark sorts each shard and a task traverses it bottom-up. Each node sends its totals to its
   parent through a priority queue, which buffers them until the parent is processed.
2. The roots of the few shards that have child shards form a much smaller tree, which is aggregated
   in the same way. All other roots are pre-aggregated into one sum per parent. If that tree is
   larger than a shard, it is sharded recursively, so the work per task does not grow with the
   number of conversations.
3. Those few shards are traversed again, this time including the totals of their child shards.

This avoids skewed tasks even if a third of all conversations share a prefix or one conversation is
extremely long. See Chiang et al., "External-memory graph algorithms", SODA 1995.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import add, itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanatlas.functions.columns import alias_columns, sum_columns
from loanatlas.llm.frames import text_or_empty
from loanatlas.llm.rowwise import Rows, map_rows
from loanatlas.llm.spilling import QUEUE_BYTES, SpillingQueue
from loanatlas.operators.sequences import running_totals
from loanatlas.operators.skew import hot_keys, lookup, salted_join
from loanatlas.scratch import get_app_scratch_folder, write_through

_FACTS = ("conv_id", "depth", "parent_conv_id", "n_convs")
_TOTALS = ("n_children", "n_leaves", "saved_tokens")
# A prefix hash is four running sums of 32-bit values, so blocks of turns can be summed independently.
_HASH_PARTS = ("hash_0", "hash_1", "hash_2", "hash_3")
_WIDEST_BAND = 1 << 62


@dataclass(frozen=True)
class TrieLimits:
    """Partitioning and memory limits. These do not affect the result."""

    shard_conversations: int = 256
    shard_levels: int = 4096
    block_rows: int = 20_000
    queue_bytes: int = QUEUE_BYTES


class PrefixTrie(NamedTuple):
    """The trie's `nodes`, plus `ends`: the `conv_ids` ending at each `node`, ascending by `block`."""

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: str = "octet_length(text)",
    limits: TrieLimits = TrieLimits(),
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix of turns, from `conv_id, turn, role, text` rows.

    Each node has a binary key `node`, a `parent` key, a `depth`, and `n_convs`, the number of
    conversations that start with its prefix. `conv_id` is the minimum id among them, and
    `parent_conv_id` is the same for the parent. `n_children` counts its children, `n_leaves` the
    leaves of its subtree, and `saved_tokens` the tokens saved by deduplicating turns in that
    subtree. `tokens` is a SQL expression for the size of a turn, and must be equal for equal texts.

    The root has depth 0. Its count includes any `conversations` (a table of `conv_id`) without
    turns. Turns are ordered by `turn`, nulls first, then by role and text; duplicate rows count as
    separate turns. A null role or text is treated as empty, and texts of any length are compared by
    SHA-256. Rows with a null id form one conversation, which is counted but never listed. Empty
    input produces no nodes, not even a root. Other columns are ignored.
    """
    paths = write_through(_build_paths(turns, conversations, tokens, limits.block_rows))
    nodes = write_through(_build_nodes(paths, limits))
    conv_ids = F.sort_array(F.collect_list("conv_id")).alias("conv_ids")
    ends = (
        paths.filter("is_end AND conv_id IS NOT NULL")
        .groupBy("node", "block")
        .agg(conv_ids)
    )
    return PrefixTrie(
        _with_subtree_totals(nodes, paths, limits, limits.shard_levels), ends
    )


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Report each node's metrics and `ends_sha256`, a hash of the sorted, comma-joined ids ending there."""
    sorted_ends = trie.ends.repartition("node").sortWithinPartitions("node", "block")
    id_strings = sorted_ends.selectExpr(
        "node", "array_join(CAST(conv_ids AS array<string>), ',')"
    )
    digests = map_rows(id_strings, _hash_id_lists, "node binary, ends_sha256 string")
    report = trie.nodes.join(digests, "node", "left").select(
        *_FACTS, *_TOTALS, "ends_sha256"
    )
    return report.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def _build_paths(
    turns: DataFrame, conversations: DataFrame | None, tokens: str, block_rows: int
) -> DataFrame:
    """Compute each conversation's `node` at each `depth`. This is the only step that shuffles text."""
    turn_rows = turns.select(
        "conv_id",
        "turn",
        *alias_columns(
            role=text_or_empty("role"),
            text=text_or_empty(),
            tokens=tokens,
            is_turn="true",
        ),
    )
    conv_ids = turn_rows.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select("conv_id"))
    sorted_turns = write_through(
        turn_rows.unionByName(conv_ids.distinct(), allowMissingColumns=True)
        .orderBy("conv_id", "is_turn", "turn", "role", "text")
        .selectExpr(
            "conv_id",
            "monotonically_increasing_id() AS serial",
            "unhex(sha2(concat(sha2(role, 256), text), 256)) AS said",
            "bigint(coalesce(tokens, 0)) AS tokens",
        )
    ).withColumn("block", F.expr(f"serial div {block_rows}"))

    conv_window = Window.partitionBy("run.conv_id")
    block_stats = (
        sorted_turns.groupBy(F.struct("conv_id", "block").alias("run"))
        .agg(*alias_columns(last="max(serial)", rows="count(*)"))
        .withColumn(
            "origin",
            F.col("last") + 1 - F.sum("rows").over(conv_window.orderBy("run.block")),
        )
        .withColumn("turns", F.sum("rows").over(conv_window) - 1)
    )
    hash_exprs = {
        name: f"coalesce(bigint(conv(substr(placed, {1 + 8 * i}, 8), 16, 10)), 0)"
        for i, name in enumerate(_HASH_PARTS)
    }
    steps = (
        sorted_turns.join(block_stats, F.struct("conv_id", "block") == F.col("run"))
        .withColumn("depth", F.col("serial") - F.col("origin"))
        .withColumn("placed", F.expr("sha2(concat(said, binary(string(depth))), 256)"))
        .select(
            "conv_id",
            "block",
            "depth",
            "tokens",
            *alias_columns(is_end="depth = turns", **hash_exprs),
        )
    )
    depth_key = "lpad(hex(9223372036854775807 - depth), 16, '0')"
    prefix_hash = f"left(sha2(concat_ws(',', {', '.join(_HASH_PARTS)}), 256), 32)"
    hash_sums = running_totals(steps, ["conv_id"], "block", ["depth"], _HASH_PARTS)
    return hash_sums.withColumn(
        "node", F.expr(f"unhex({depth_key} || {prefix_hash})")
    ).drop(*_HASH_PARTS)


def _build_nodes(paths: DataFrame, limits: TrieLimits) -> DataFrame:
    """Build one row per node from the path of its minimum `conv_id`, with shard and local metrics."""
    shared_nodes = write_through(
        paths.groupBy("node")
        .agg(
            *alias_columns(
                n_convs="count(*)", smallest="min(conv_id)", is_leaf="every(is_end)"
            )
        )
        .filter("n_convs > 1")
    )
    hot_nodes = hot_keys(shared_nodes, "n_convs", limits.block_rows)
    node_metrics = alias_columns(
        n_children="0L",
        n_leaves="bigint(coalesce(is_leaf, is_end))",
        saved_tokens="(n_convs - 1) * tokens",
    )
    steps = (
        salted_join(paths, shared_nodes, ["node"], hot_nodes, "conv_id", "left")
        .fillna({"n_convs": 1})
        .withColumn("smallest", F.coalesce("smallest", "conv_id"))
    )
    return _shard_tree(steps, node_metrics, limits, limits.shard_levels)


def _shard_tree(
    steps: DataFrame, metrics: Sequence[Column | str], limits: TrieLimits, levels: int
) -> DataFrame:
    """Build a tree from path `steps`, sharded by `n_convs` tier and by bands of `levels` levels."""
    # Paths are sorted per band. A boundary node belongs to both bands and forms its own shard.
    primary_band = f"greatest(depth - 1, 0) div {levels}"
    path_window = Window.partitionBy("conv_id", "band").orderBy("depth")
    tier = F.floor(F.log(float(limits.shard_conversations), "n_convs"))
    is_root = (F.col("depth") % levels <= 1) | (tier != F.lag(tier).over(path_window))
    return (
        steps.selectExpr(
            "*", f"explode(sequence({primary_band}, depth div {levels})) AS band"
        )
        .withColumn(
            "shard", F.last(F.when(is_root, F.col("node")), True).over(path_window)
        )
        .withColumns(
            {
                "parent": F.lag("node").over(path_window),
                "parent_shard": F.lag("shard").over(path_window),
                "parent_conv_id": F.lag("smallest").over(path_window),
            }
        )
        .filter(f"band = {primary_band} AND conv_id <=> smallest")
        .select("shard", "node", "parent", "parent_shard", *_FACTS, *metrics)
    )


def _with_subtree_totals(
    nodes: DataFrame, paths: DataFrame, limits: TrieLimits, levels: int
) -> DataFrame:
    """Sum `_TOTALS` over every subtree of `nodes`, which is sharded in bands of `levels` levels."""
    aggregate = partial(_time_forward, queue_bytes=limits.queue_bytes)
    local_totals = write_through(aggregate(nodes))
    roots = local_totals.filter("node = shard").withColumn(
        "n_children", F.lit(1).cast("long")
    )
    parent_shards = write_through(
        roots.selectExpr("parent_shard AS shard").dropna().distinct()
    )
    leaf_roots, parent_roots = (
        roots.join(parent_shards, "shard", how) for how in ("left_anti", "left_semi")
    )

    root_tree = parent_roots.selectExpr(
        "node",
        "parent_shard AS parent",
        "parent AS above",
        "conv_id",
        "n_convs",
        *_TOTALS,
    )
    leaf_totals = (
        leaf_roots.groupBy(*alias_columns(node="parent_shard"))
        .agg(*sum_columns(_TOTALS))
        .dropna()
    )
    if parent_shards.count() <= limits.shard_conversations * limits.shard_levels:
        root_totals = aggregate(
            root_tree.withColumn("shard", F.lit(None).cast("binary")), leaf_totals
        )
    else:
        coarse_levels = min(levels * max(limits.shard_levels, 2), _WIDEST_BAND)
        steps = _steps_between(root_tree, leaf_totals, paths)
        coarse_tree = write_through(_shard_tree(steps, _TOTALS, limits, coarse_levels))
        root_totals = _with_subtree_totals(coarse_tree, paths, limits, coarse_levels)
        root_totals = root_totals.join(root_tree.select("node", "above"), "node")
    cross_shard_totals = root_totals.selectExpr(
        "parent AS parent_shard", "above AS parent", "1L AS n_children", *_TOTALS[1:]
    )
    child_shard_totals = (
        cross_shard_totals.unionByName(leaf_roots.select(*cross_shard_totals.columns))
        .groupBy(*alias_columns(shard="parent_shard", node="parent"))
        .agg(*sum_columns(_TOTALS))
        .dropna()
    )
    updated_totals = aggregate(
        lookup(nodes, parent_shards, ["shard"], "left_semi"), child_shard_totals
    )
    all_totals = lookup(
        local_totals, parent_shards, ["shard"], "left_anti"
    ).unionByName(updated_totals)
    return all_totals.select("node", "parent", *_FACTS, *_TOTALS)


def _steps_between(
    roots: DataFrame, arrivals: DataFrame, paths: DataFrame
) -> DataFrame:
    """Restrict the path of each root's minimum `conv_id` to `roots`, adding the totals in `arrivals`."""
    root_metrics = write_through(
        roots.unionByName(arrivals, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *alias_columns(smallest="min(conv_id)", n_convs="max(n_convs)"),
            *sum_columns(_TOTALS),
        )
    )
    # Wrap the id in a struct to make the join null-safe.
    join_key = F.struct("conv_id").alias("member")
    keyed_paths = paths.select("node", "conv_id", "depth", join_key)
    root_paths = lookup(
        keyed_paths, roots.select(join_key).distinct(), ["member"], "left_semi"
    )
    return root_paths.join(root_metrics, "node")


def _time_forward(
    nodes: DataFrame, arrivals: DataFrame | None = None, *, queue_bytes: int
) -> DataFrame:
    """Sum the `_TOTALS` of `nodes`, plus incoming totals in `arrivals`, up to each shard's root."""
    rows = nodes.withColumn("is_node", F.lit(True))
    if arrivals is not None:
        rows = rows.unionByName(arrivals, allowMissingColumns=True)
    leading_cols = ("shard", "node", "parent", *_TOTALS)
    reordered_nodes = nodes.select(*leading_cols, *nodes.drop(*leading_cols).columns)
    sorted_rows = rows.repartition("shard").sortWithinPartitions(
        "shard", "node", "is_node"
    )
    aggregate = partial(
        _aggregate_bottom_up, get_app_scratch_folder(nodes.sparkSession), queue_bytes
    )
    schema = ", ".join(" ".join(column) for column in reordered_nodes.dtypes)
    return map_rows(
        sorted_rows.select("is_node", *reordered_nodes.columns), aggregate, schema
    )


def _aggregate_bottom_up(folder: str, queue_bytes: int, rows: Rows) -> Rows:
    with SpillingQueue(folder, queue_bytes) as queue:
        for (
            is_node,
            shard,
            node,
            parent,
            n_children,
            n_leaves,
            saved_tokens,
            *passthrough,
        ) in rows:
            if not is_node:
                queue.push((node, n_children, n_leaves, saved_tokens))
                continue
            while queue and queue.peek()[0] == node:
                n_children, n_leaves, saved_tokens = map(
                    add, (n_children, n_leaves, saved_tokens), queue.pop()[1:]
                )
            if parent is not None and node != shard:
                queue.push((parent, 1, n_leaves, saved_tokens))
            yield shard, node, parent, n_children, n_leaves, saved_tokens, *passthrough


def _hash_id_lists(rows: Rows) -> Rows:
    for node, node_rows in groupby(rows, itemgetter(0)):
        digest = hashlib.sha256(next(node_rows)[1].encode())
        for _, ids in node_rows:
            digest.update(f",{ids}".encode())
        yield node, digest.hexdigest()
