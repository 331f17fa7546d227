"""A Jaccard similarity self-join on word shingles, with Bayesian candidate pruning.

1. Exact duplicates are collapsed. Each distinct text gets a MinHash signature, split into bands.
2. Texts that share a band form an LSH bucket, whose leader is the text with the smallest node id.
   Buckets with the same leader form one group, so near-duplicates are compared once instead of once
   per band. Skewed buckets, such as those of templated pages, are first reduced by removing texts
   that can only be linked through one of their rare shingles.
3. Large groups are split into parts and compared one tile (a pair of parts) at a time, which bounds
   the work per task.
4. Each pair's signatures are compared incrementally. The pair is pruned as soon as its posterior
   probability of reaching the threshold falls below the tolerance. The remaining pairs are verified
   by exact Jaccard similarity.
5. Tasks return link counts and a spanning forest instead of the pairs. The forest's connected
   components are the clusters.

Counting links requires verifying each one. When only the clusters are needed, texts that are
already connected to their leader are not compared with each other, so a very large group of
near-duplicates takes linear time.

See Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast similarity search",
VLDB 2012.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanatlas.functions.columns import alias_columns
from loanatlas.llm.frames import (
    prepare_join_side,
    record,
    text_or_empty,
    unique_column_name,
    valid_text,
)
from loanatlas.llm.ragged import (
    texts_to_buffers,
    map_slices,
    run_starts,
    steps,
    buffers_to_texts,
)
from loanatlas.llm.shingles import Words, compute_band_keys, compute_minhashes
from loanatlas.operators.components import with_component
from loanatlas.operators.kernels import connected_component_labels
from loanatlas.scratch import materialize_and_clean_up, write_through

_HASHES_PER_STEP = 32
_PAIRS_PER_STEP = 1 << 13
_MEMBERS_PER_STEP = 1 << 12


@dataclass(frozen=True)
class JaccardJoin:
    """Similarity and recall settings for the Jaccard self-join.

    With the defaults, a pair exactly at the threshold shares no band with probability 3e-7, and is
    pruned with about the same probability. More similar pairs are missed even less often, and there
    are no false positives. The `part_` sizes bound the work per task and never affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 192
    miss_probability: float = 1e-6
    tolerance: float = 1e-7
    part_texts: int = 1000
    part_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "Give a threshold above 0 and up to 1, and at least one word."
            )
        if self.hashes % _HASHES_PER_STEP or not 0 < self.hashes <= 992:
            raise ValueError(
                f"hashes must be a multiple of {_HASHES_PER_STEP}, up to 992."
            )
        if not self.band_rows:
            raise ValueError(
                "This threshold needs more hashes or a larger miss_probability."
            )

    @property
    def band_rows(self) -> int:
        """The largest band size whose miss rate at the threshold is at most `miss_probability`."""
        valid_sizes = (
            rows
            for rows in range(1, self.hashes + 1)
            if (1 - self.threshold**rows) ** (self.hashes // rows)
            <= self.miss_probability
        )
        return max(valid_sizes, default=0)

    def least_agreements(self, num_hashes: int) -> int:
        """Return the minimum matches in `num_hashes` for the posterior to reach the tolerance.

        Only one byte of each hash is stored, so hashes can also match by chance. Under a uniform
        prior, the match rate is at least p after k matches with probability
        P(Binomial(n + 1, p) <= k).
        """
        rate = self.threshold + (1 - self.threshold) / 256
        trials = num_hashes + 1
        posteriors = accumulate(
            math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(num_hashes)
        )
        return sum(posterior < self.tolerance for posterior in posteriors)


def similarity_classes(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `class_id` and `n_links` for each input row.

    Two rows are linked if the Jaccard similarity of their shingle sets reaches the threshold. Text
    is lowercased and split on whitespace; a text shorter than a shingle counts as one shingle.
    `n_links` counts the other rows linked to a row, including duplicate texts and duplicate rows. A
    cluster is a connected component, and its `class_id` is its smallest non-null `doc_id`. A text
    that is null or has no words has no links. Texts are compared without truncation, empty input
    yields no rows, and other columns are ignored.
    """
    clustered = materialize_and_clean_up(
        lambda: _assign_clusters(documents, join, _find_all_links)
    )
    return clustered.select(
        "row.doc_id", F.col("first.doc_id").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the full row with the smallest `doc_id` from each `similarity_classes` cluster.

    Null ids sort last, and ties are broken by the text's digest. Rows with the same id and text are
    deduplicated.
    """
    key_col = unique_column_name(documents, "row")
    clustered = materialize_and_clean_up(
        lambda: _assign_clusters(documents, join, _find_spanning_links)
    )
    representatives = clustered.filter("row = first").select("row")
    # Match the key types exactly so that the deduplication and the join share one shuffle.
    keyed = documents.withColumn(
        key_col, _row_key().cast(representatives.schema["row"].dataType)
    )
    return (
        keyed.dropDuplicates([key_col])
        .join(representatives.toDF(key_col), key_col, "left_semi")
        .drop(key_col)
    )


def _row_key() -> Column:
    """Build a key that distinguishes texts with duplicate ids and sorts by id, nulls last."""
    doc_id = F.col("doc_id")
    digest = F.unhex(F.sha2(text_or_empty(), 256))
    return record(unnamed=doc_id.isNull(), doc_id=doc_id, digest=digest)


def _assign_clusters(
    documents: DataFrame,
    join: JaccardJoin,
    find_links: Callable[[DataFrame, JaccardJoin], DataFrame],
) -> DataFrame:
    """Return each `row` with its cluster representative `first` and `n_links` from `find_links`."""
    rows = documents.select(_row_key().alias("row"), valid_text().alias("text"))
    sketch_udf = F.arrow_udf(
        lambda texts: map_slices(partial(_compute_sketches, join), texts),
        "shingles long, bands array<long>, signature binary",
    )
    sketches = write_through(
        rows.select("row", "row.digest", sketch_udf("text").alias("sketch"))
    )
    texts = write_through(
        sketches.filter("sketch.shingles > 0")
        .groupBy("digest", "sketch")
        .agg(F.min("row").alias("row"), F.count("*").alias("copies"))
        .select(
            F.monotonically_increasing_id().alias("node"), "row", "copies", "sketch.*"
        )
    )
    forest = find_links(_group_members(texts, rows, join), join)
    link_counts = forest.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = texts.join(link_counts, "node", "left").selectExpr(
        "node", "row", "coalesce(links, 0) + copies - 1 AS n_links"
    )
    linked_nodes = write_through(
        with_component(
            nodes.filter("n_links > 0"),
            "node",
            forest.select("node", "root").distinct(),
        )
    )
    representatives = write_through(
        linked_nodes.groupBy("component").agg(F.min("row").alias("first"))
    )
    clusters = linked_nodes.join(representatives, "component").select(
        "row.digest", "first", "n_links"
    )
    return sketches.join(clusters, "digest", "left").selectExpr(
        "row", "coalesce(first, row) AS first", "coalesce(n_links, 0) AS n_links"
    )


def _group_members(texts: DataFrame, rows: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return each text that shares a band, once per `leader`, with its group's `parts` count."""
    bands = texts.select("node", F.explode("bands").alias("band"))
    buckets = _build_lsh_buckets(bands)
    is_skewed = f"size > {join.part_texts}"
    candidates = write_through(
        bands.join(buckets, "band")
        .groupBy("node")
        .agg(
            *alias_columns(
                leaders=f"collect_set(IF({is_skewed}, NULL, leader))",
                crowds=f"collect_list(IF({is_skewed}, band, NULL))",
            )
        )
        .join(texts.drop("bands"), "node")
        .join(rows, "row")
        .dropDuplicates(["node"])
        .drop("row")
    )
    if not buckets.filter(is_skewed).isEmpty():
        split_bands = _split_skewed_buckets(candidates.filter("size(crowds) > 0"), join)
        regrouped = split_bands.join(_build_lsh_buckets(split_bands), "band").groupBy(
            "node"
        )
        extra_leaders = prepare_join_side(
            regrouped.agg(F.collect_set("leader").alias("more"))
        )
        all_leaders = F.expr("array_union(leaders, coalesce(more, array()))")
        candidates = candidates.join(extra_leaders, "node", "left").withColumn(
            "leaders", all_leaders
        )
    members = candidates.drop("crowds", "more").withColumn(
        "leader", F.explode("leaders")
    )
    parts_sql = _num_parts_sql("max(size)", "max(shingles)", join)
    groups = write_through(
        members.withColumn(
            "elder", F.expr("explode(filter(leaders, other -> other <= leader))")
        )
        .groupBy("leader", "elder")
        .agg(F.count("*").alias("size"), F.sum("shingles").alias("shingles"))
        .groupBy("leader")
        .agg(*alias_columns(parts=parts_sql, eldest="min(struct(-size, elder)).elder"))
        # Skip groups contained in an earlier leader's group, as they add no new pairs.
        .filter("eldest = leader")
        .select("leader", "parts")
    )
    return members.join(groups, "leader")


def _build_lsh_buckets(bands: DataFrame) -> DataFrame:
    """Return each shared `band` with its bucket `size` and its smallest node as `leader`."""
    buckets = bands.groupBy("band").agg(
        *alias_columns(leader="min(node)", size="count(*)")
    )
    return write_through(buckets.filter("size > 1"))


def _split_skewed_buckets(texts: DataFrame, join: JaccardJoin) -> DataFrame:
    """Assign new `band` keys to texts in skewed buckets so that every linked pair still shares one.

    A shingle is rare if its document frequency is at most `part_texts`. Two linked texts that share
    rare shingles both have the rarest one in their prefix, so prefix filtering gives small buckets.
    If they share none, all their rare shingles lower their similarity. A text therefore stays in a
    skewed bucket only if it has few enough rare shingles to be linked to the bucket's text with the
    lowest proportion of them.

    See Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008.
    """
    shingles_udf = F.arrow_udf(
        lambda batch: map_slices(partial(_shingles, join), batch), "array<long>"
    )
    postings = texts.select(
        "node", F.explode(F.array_distinct(shingles_udf("text"))).alias("band")
    )
    rare_shingles = write_through(
        postings.groupBy("band")
        .agg(*alias_columns(holders="count(*)", node="min(node)"))
        .filter(f"holders <= {join.part_texts}")
    )
    unique_counts = (
        rare_shingles.filter("holders = 1")
        .groupBy("node")
        .agg(*alias_columns(own="count(*)"))
    )
    shared_shingles = (
        postings.join(
            prepare_join_side(rare_shingles.filter("holders > 1").drop("node")), "band"
        )
        .groupBy("node")
        .agg(
            *alias_columns(
                shared="sort_array(collect_list(struct(holders, band))).band"
            )
        )
    )
    max_distance = f"{1 - join.threshold + 1e-9}D"
    rare_count = "(own + coalesce(array_size(shared), 0))"
    profiles = write_through(
        texts.select("node", "shingles", "crowds")
        .join(unique_counts, "node", "left")
        .join(shared_shingles, "node", "left")
        .fillna({"own": 0})
        .selectExpr(
            "node",
            "crowds",
            f"slice(shared, 1, int(greatest(floor({max_distance} * shingles) + 1 - own, 0))) AS prefix",
            f"try_divide({rare_count}, shingles - {rare_count}) AS rarity",
        )
    )
    skewed_bands = profiles.selectExpr("node", "rarity", "explode(crowds) AS band")
    min_rarity = prepare_join_side(
        skewed_bands.groupBy("band").agg(*alias_columns(least="min(rarity)"))
    )
    retained_bands = skewed_bands.join(min_rarity, "band").filter(
        f"(rarity + least) * {join.threshold} <= {max_distance}"
    )
    prefix_bands = profiles.selectExpr("node", "explode(prefix) AS band")
    return retained_bands.select("node", "band").union(prefix_bands)


def _shingles(join: JaccardJoin, texts: pa.Array) -> pa.Array:
    hashes, offsets = Words.of(texts).shingle_hashes(join.shingle_words, np.int64)
    return pa.ListArray.from_arrays(offsets, hashes)


def _num_parts_sql(texts: str, shingles: str, join: JaccardJoin) -> str:
    return f"ceil(greatest({texts} / {join.part_texts}, {shingles} / {join.part_shingles}))"


def _find_all_links(members: DataFrame, join: JaccardJoin) -> DataFrame:
    """Compare all pairs of parts within each group, finding each link exactly once."""
    partitioned = members.selectExpr("*", "pmod(xxhash64(node), parts) AS part")
    return _compare_parts(partitioned, "parts", _tile_linker(join))


def _find_spanning_links(members: DataFrame, join: JaccardJoin) -> DataFrame:
    """Find enough links to produce the same connected components as `_find_all_links`.

    Texts are first compared within each part, with the leader replicated to every part. Only texts
    still unconnected to the leader are then compared with the other parts.
    """
    part_ids_sql = (
        "IF(node = leader, sequence(0, parts - 1), array(pmod(xxhash64(node), parts)))"
    )
    partitioned = members.selectExpr("*", f"explode({part_ids_sql}) AS part")
    local_links = _compare_parts(partitioned, None, _tile_linker(join, once=False))
    connected = local_links.filter("root = leader AND node != leader").selectExpr(
        "leader", "node", "root"
    )
    flagged = members.filter("parts > 1 AND node != leader").join(
        connected, ["leader", "node"], "left"
    )
    unconnected_parts = write_through(
        flagged.filter("root IS NULL")
        .groupBy("leader")
        .agg(*alias_columns(loose=_num_parts_sql("count(*)", "sum(shingles)", join)))
    )
    part_sql = "IF(root IS NULL, pmod(xxhash64(node), loose), loose + pmod(xxhash64(node), parts))"
    repartitioned = flagged.join(unconnected_parts, "leader").withColumn(
        "part", F.expr(part_sql)
    )
    part_count_sql = "loose + IF(root IS NULL, parts, 0)"
    return local_links.union(
        _compare_parts(repartitioned, part_count_sql, _tile_linker(join))
    )


def _compare_parts(
    partitioned: DataFrame,
    part_count_sql: str | None,
    link_tile: Callable[[pa.Table], pa.Table],
) -> DataFrame:
    """Pair each text's `part` with the first `part_count_sql` parts and apply `link_tile` to each.

    If `part_count_sql` is None, each part is compared only with itself.
    """
    other_part_sql = (
        f"explode(sequence(0, {part_count_sql} - 1))" if part_count_sql else "part"
    )
    return write_through(
        partitioned.withColumn("other", F.expr(other_part_sql))
        .select(
            "*",
            *alias_columns(
                low_part="least(part, other)", high_part="greatest(part, other)"
            ),
        )
        .groupBy("leader", "low_part", "high_part")
        .applyInArrow(link_tile, "leader long, node long, root long, links long")
    )


def _compute_sketches(join: JaccardJoin, texts: pa.Array) -> pa.Array:
    hashes, offsets = Words.of(texts).shingle_hashes(join.shingle_words)
    minhashes = compute_minhashes(hashes, offsets, join.hashes)
    band_keys = compute_band_keys(minhashes, join.band_rows)
    bounds = np.arange(len(texts) + 1)
    bands = pa.ListArray.from_arrays(bounds * band_keys.shape[1], band_keys.ravel())
    signatures = buffers_to_texts(
        minhashes.astype(np.uint8).ravel(), bounds * join.hashes
    ).cast(pa.binary())
    fields = [np.diff(offsets), bands, signatures]
    return pa.StructArray.from_arrays(fields, ["shingles", "bands", "signature"])


def _tile_linker(
    join: JaccardJoin, once: bool = True
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that computes link counts and a spanning forest for one pair of parts.

    If `once` is true, pairs that are compared in an earlier leader's group are skipped.
    """
    min_matches = [
        join.least_agreements(batch.stop)
        for batch in steps(join.hashes, _HASHES_PER_STEP)
    ]

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        nodes, copies, part = (
            tile[name].to_numpy() for name in ("node", "copies", "part")
        )
        order_key = nodes if tile["low_part"][0] == tile["high_part"][0] else part
        pairs = np.array(np.nonzero(order_key[:, None] < order_key), np.int32)
        if once:
            pairs = _drop_pairs_with_earlier_leader(pairs, tile)
        signatures = texts_to_buffers(tile["signature"].combine_chunks())[0].reshape(
            len(tile), -1
        )
        pairs = _verify_candidates(
            prune_candidates(pairs, signatures, min_matches),
            tile["text"].combine_chunks(),
            join,
        )
        links = np.bincount(
            pairs.ravel(), copies[pairs[::-1].ravel()], len(tile)
        ).astype(np.int64)
        roots = nodes[connected_component_labels(len(tile), *pairs)]
        forest = pa.table(
            {"leader": tile["leader"], "node": nodes, "root": roots, "links": links}
        )
        return forest.filter(links > 0)

    return link_tile


def _drop_pairs_with_earlier_leader(pairs: np.ndarray, tile: pa.Table) -> np.ndarray:
    leaders = tile["leaders"].combine_chunks()
    row_ids = pc.list_parent_indices(leaders).to_numpy()
    leader_ids = leaders.flatten().to_numpy()
    is_earlier = leader_ids < tile["leader"][0].as_py()
    if not is_earlier.any():
        return pairs
    _, codes = np.unique(leader_ids[is_earlier], return_inverse=True)
    return pairs[
        :, _count_overlaps(pairs, len(tile), row_ids[is_earlier], codes)[0] == 0
    ]


def prune_candidates(
    pairs: np.ndarray, signatures: np.ndarray, min_matches: list[int]
) -> np.ndarray:
    """Keep the `pairs` whose cumulative matches reach `min_matches` after each signature block."""
    results = [pairs[:, :0]]
    blocks = [
        np.ascontiguousarray(block)
        for block in np.split(signatures, len(min_matches), axis=1)
    ]
    for batch in steps(pairs.shape[1], _PAIRS_PER_STEP):
        candidates, matches = pairs[:, batch], 0
        for block, cutoff in zip(blocks, min_matches):
            matches = matches + (block[candidates[0]] == block[candidates[1]]).sum(
                axis=1
            )
            candidates = candidates[:, matches >= cutoff]
            matches = matches[matches >= cutoff]
        results.append(candidates)
    return np.concatenate(results, axis=1)


def _verify_candidates(
    pairs: np.ndarray, texts: pa.Array, join: JaccardJoin
) -> np.ndarray:
    """Keep the `pairs` whose exact Jaccard similarity reaches the threshold."""
    if not pairs.size:
        return pairs
    text_ids = np.flatnonzero(np.bincount(pairs.ravel()))
    codes, offsets = Words.of(texts.take(text_ids)).shingle_codes(join.shingle_words)
    overlaps, sizes = _count_overlaps(
        pairs, len(texts), np.repeat(text_ids, np.diff(offsets)), codes
    )
    return pairs[:, overlaps / (sizes[pairs].sum(axis=0) - overlaps) >= join.threshold]


def _count_overlaps(
    pairs: np.ndarray, count: int, set_ids: np.ndarray, members: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection size of each pair of sets, and the sizes of all `count` sets."""
    entries = np.sort(members.astype(np.int64) * count + set_ids)
    members, set_ids = np.divmod(entries[run_starts(entries)], count)
    sizes = np.bincount(set_ids, minlength=count)
    is_shared = np.bincount(members)[members] > 1
    set_ids = set_ids[is_shared]
    bit_index = np.cumsum(run_starts(members[is_shared])) - 1
    overlaps = np.zeros(pairs.shape[1], np.int64)
    for bit_range in steps(bit_index.max(initial=-1) + 1, _MEMBERS_PER_STEP):
        entry_range = slice(
            *np.searchsorted(bit_index, [bit_range.start, bit_range.stop])
        )
        bitmap = np.zeros(
            (count, 64 * math.ceil((bit_range.stop - bit_range.start) / 64)), bool
        )
        bitmap[set_ids[entry_range], bit_index[entry_range] - bit_range.start] = True
        packed = np.packbits(bitmap, axis=1).view(np.uint64)
        for batch in steps(pairs.shape[1], _PAIRS_PER_STEP):
            intersection = packed[pairs[0, batch]] & packed[pairs[1, batch]]
            overlaps[batch] += np.bitwise_count(intersection).sum(
                axis=1, dtype=np.int64
            )
    return overlaps, sizes
