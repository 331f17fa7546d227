"""Exact substring deduplication of long word sequences, using one FM-index per shard.

Searching every document in every shard would be quadratic. Text is therefore sharded by content, so
all occurrences of a window are co-located and only that shard needs to be searched.

1. Count the anchors of all windows (see `anchors`). An anchor seen once has no repeated window.
2. Assign each remaining anchor a *route* (partition key) based on its position in the first text
   that contains it. The anchors of a duplicated passage thus share a route, and the passage is
   shuffled as a unit. Routes with more frequent anchors get fewer of them, which bounds route size.
3. Count identical passages. Each shard indexes the passages of its routes, queries the index with
   those same passages, and emits a span wherever the matching statistics reach the threshold.
4. Join the spans back to the documents and remove them from the text.

An anchor that is too frequent for one route is a hot key, flagged as `crowded`. Its distinct
passages go through the same steps again with full windows as anchors, which removes the skew. Hashes
are used only for partitioning and filtering; the index matches on the actual words.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.functions.columns import alias_columns
from loanatlas.llm.anchors import AnchorScheme, SplitTexts
from loanatlas.llm.fm_index import SEPARATOR, FMIndex
from loanatlas.llm.frames import record, text_or_empty
from loanatlas.llm.ragged import (
    SLICE_BYTES,
    lengths_to_offsets,
    run_starts,
    iter_slices,
    steps,
    buffers_to_texts,
)
from loanatlas.operators.skew import lookup
from loanatlas.scratch import write_through

SHARD_BYTES = 3 << 20
SEGMENTS_PER_ROUTE = 4096

_PASSAGES_PER_BATCH = 8192
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_DIGEST = "unhex(sha2(text, 256))"

Batches = Iterator[pa.RecordBatch]


def remove_repeated_substrings(
    documents: DataFrame,
    min_words: int = 35,
    shard_bytes: int = SHARD_BYTES,
    route_stretches: int = SEGMENTS_PER_ROUTE,
) -> DataFrame:
    """Remove every sequence of at least `min_words` words that occurs more than once in the corpus.

    All occurrences are removed, including the first. Words are split on ASCII whitespace and compared
    without normalization. Repeats are detected on the original input and never span documents.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, the maximal `removed` word ranges
    (end-exclusive), and the remaining `text` with its original whitespace. Null text is treated as
    empty. IDs may be null or duplicated, and duplicate rows count as repeats of each other. Texts are
    never truncated, empty input returns no rows, and other columns are ignored.

    `shard_bytes` and `route_stretches` only tune task size and do not affect the result.
    """
    if min_words < 1:
        raise ValueError("A repeat must have at least one word.")
    text = text_or_empty().cast("binary")
    key = record(doc_id=F.col("doc_id"), text_hash=F.xxhash64(text))
    texts = documents.select(*alias_columns(key=key, text=text))
    search = _Search(
        AnchorScheme(min_words, min_words // 3 + 1), shard_bytes, route_stretches
    )
    spans = _find_repeated_spans(search, texts, write_through)
    output_schema = f"""doc_id {dict(documents.dtypes)["doc_id"]}, n_words long, n_removed long,
        removed {_SPANS_TYPE}, text binary"""
    return (
        texts.join(spans, "key", "left")
        .select("key.doc_id", "text", "spans")
        .mapInArrow(partial(_remove_spans, min_words), output_schema)
        .withColumn("text", F.col("text").cast("string"))
    )


def _find_repeated_spans(
    search: "_Search", texts: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return, per `key`, the sorted maximal `spans` of word positions that start a repeated window.

    `texts` must have a `text` column. An optional `copies` column gives each row's multiplicity.
    """
    copies = F.col("copies") if "copies" in texts.columns else F.lit(1).alias("copies")
    base_schema = f"key {dict(texts.dtypes)['key']}, copies int"
    anchor_lists = materialize(
        texts.select("key", copies, "text").mapInArrow(
            lambda batches: search.anchors(batches),
            f"{base_schema}, anchors array<long>",
        )
    )
    anchors = anchor_lists.selectExpr(
        "key", "copies", "posexplode(anchors) AS (place, anchor)"
    )
    routes = materialize(_assign_routes(search, anchors))
    routes_by_key = materialize(
        lookup(anchors, routes, ["anchor"])
        .groupBy("key")
        .agg(*alias_columns(routes="collect_set(struct(anchor, route, crowded))"))
    )
    # Nothing is materialized past this point, so all joins reuse a single shuffle of the texts.
    passages = (
        texts.join(routes_by_key, "key")
        .select("key", copies, "text", "routes")
        .mapInArrow(
            lambda batches: search.passages(batches),
            f"{base_schema}, offset long, route long, crowded boolean, text binary",
        )
    )
    distinct_passages = (
        passages.groupBy("route", "crowded", "text")
        .agg(*alias_columns(copies="int(least(sum(copies), 2))"))
        .withColumn("key", F.expr(_DIGEST))
    )
    matches = (
        distinct_passages.filter("NOT crowded")
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(
            lambda batches: search.by_shard(batches), f"key binary, spans {_SPANS_TYPE}"
        )
    )
    if search.can_crowd and not routes.filter("crowded").isEmpty():
        window = search.anchoring.window
        window_search = replace(search, anchoring=AnchorScheme(window, window))
        matches = matches.union(
            _find_repeated_spans(
                window_search, distinct_passages.filter("crowded"), lambda df: df
            )
        )
    occurrences = passages.selectExpr("key", "offset", f"{_DIGEST} AS passage")
    # Each window belongs to only one passage, so spans never overlap. Adjacent spans are merged.
    starts = "array_except(starts, ends)"
    ends = "array_except(ends, starts)"
    return (
        occurrences.join(matches.withColumnRenamed("key", "passage"), "passage")
        .selectExpr("key", "offset", "inline(spans)")
        .groupBy("key")
        .agg(
            *alias_columns(
                starts="collect_set(offset + start)", ends="collect_set(offset + end)"
            )
        )
        .select(
            "key",
            *alias_columns(start=f"sort_array({starts})", end=f"sort_array({ends})"),
        )
        .selectExpr("key", "arrays_zip(start, end) AS spans")
    )


def _assign_routes(search: "_Search", anchors: DataFrame) -> DataFrame:
    anchor_counts = anchors.groupBy("anchor").agg(
        *alias_columns(
            uses="sum(copies)", home="min(shiftright(xxhash64(key), 1) + place)"
        )
    )
    # Bucket by powers of eight so adjacent anchors with slightly different counts share a route.
    shift_bits = f"3 * int(greatest(log(8, {search.route_stretches} / uses), 0))"
    return anchor_counts.filter("uses > 1").selectExpr(
        "anchor",
        f"xxhash64(shiftright(home, {shift_bits}), {shift_bits}) AS route",
        f"{search.can_crowd} AND uses > {search.route_stretches} AS crowded",
    )


@dataclass(frozen=True)
class _Search:
    """Executor-side logic for one anchor scheme. Serialized with tasks, so it builds no query plans."""

    anchoring: AnchorScheme
    shard_bytes: int
    route_stretches: int

    @property
    def can_crowd(self) -> bool:
        """Whether hot anchors can cause skew. A full-window anchor has only one distinct passage."""
        return self.anchoring.width < self.anchoring.window

    def anchors(self, batches: Batches) -> Batches:
        for batch in _slice_batches(batches):
            segments = self.anchoring.stretches(
                SplitTexts.with_short_words(batch["text"])
            )
            counts = 1 + segments.holds_anchor_twice
            bounds = np.searchsorted(
                np.repeat(segments.text, counts), np.arange(len(batch) + 1)
            )
            anchors = pa.ListArray.from_arrays(
                bounds, np.repeat(segments.anchor, counts)
            )
            yield batch.select(["key", "copies"]).append_column("anchors", anchors)

    def passages(self, batches: Batches) -> Batches:
        """Extract the segments that have a route, merging adjacent segments with the same route."""
        for batch in _slice_batches(batches):
            words = SplitTexts.with_short_words(batch["text"])
            segments = self.anchoring.stretches(words)
            anchor, route, is_hot = map(np.asarray, batch["routes"].flatten().flatten())
            route_idx = (
                pc.index_in(segments.anchor, pa.array(anchor)).fill_null(-1).to_numpy()
            )
            row_idx, first, last = (values[route_idx >= 0] for values in segments[:3])
            route, is_hot = (
                values[route_idx[route_idx >= 0]] for values in (route, is_hot)
            )

            is_start = (
                run_starts(row_idx, route) | (first != np.roll(last, 1) + 1) | is_hot
            )
            row_idx, first, route, is_hot = (
                row_idx[is_start],
                first[is_start],
                route[is_start],
                is_hot[is_start],
            )
            data, offsets = words.spaced()
            begin, end = (
                offsets[first],
                offsets[last[np.roll(is_start, -1)] + self.anchoring.window],
            )
            metadata = {
                "offset": first - words.offsets[row_idx],
                "route": route,
                "crowded": is_hot,
            }
            content = data.tobytes()
            for chunk in steps(len(row_idx), _PASSAGES_PER_BATCH):
                passage_texts = [
                    content[a:b]
                    for a, b in zip(begin[chunk].tolist(), end[chunk].tolist())
                ]
                yield pa.record_batch(
                    {
                        name: batch[name].take(row_idx[chunk])
                        for name in ("key", "copies")
                    }
                    | {name: values[chunk] for name, values in metadata.items()}
                    | {"text": pa.array(passage_texts, pa.binary())}
                )

    def by_shard(self, batches: Batches) -> Batches:
        """Buffer complete routes until a shard is full, and search one shard at a time."""
        shard, size, last_route = [], 0, None
        for batch in _slice_batches(batches, self.shard_bytes // 4 + 1):
            routes = batch["route"].to_numpy()
            if size >= self.shard_bytes and routes[-1] != last_route:
                split_idx = np.searchsorted(routes, last_route, side="right")
                yield self._intervals(pa.concat_batches([*shard, batch[:split_idx]]))
                shard, size, batch = [], 0, batch[split_idx:]
            shard.append(batch)
            size = size + batch["text"].nbytes
            last_route = routes[-1]
        if shard:
            yield self._intervals(pa.concat_batches(shard))

    def _intervals(self, shard: pa.RecordBatch) -> pa.RecordBatch:
        """Find repeated spans in a shard. Passages match themselves, so a repeat needs two matches."""
        window = self.anchoring.window
        words = SplitTexts(shard["text"])
        codes = buffers_to_texts(*words.spaced()).dictionary_encode().indices.to_numpy()
        stream = np.insert(codes + 1, words.offsets[1:], SEPARATOR)
        bounds = words.offsets + np.arange(len(words.offsets))
        is_duplicate = np.repeat(shard["copies"].to_numpy() > 1, np.diff(bounds))
        index = FMIndex(np.concatenate([stream, stream[is_duplicate]]), window)

        is_repeated = index.matching_statistics(stream, occurrences=2) >= window
        edges = np.flatnonzero(np.diff(is_repeated, prepend=False))
        row_idx = np.searchsorted(bounds, edges[::2], side="right") - 1
        endpoints = [edges[::2] - bounds[row_idx], edges[1::2] - bounds[row_idx]]
        span_offsets = np.flatnonzero(run_starts(row_idx))
        spans = pa.ListArray.from_arrays(
            np.append(span_offsets, len(row_idx)),
            pa.StructArray.from_arrays(endpoints, ["start", "end"]),
        )
        return pa.record_batch(
            {"key": shard["key"].take(row_idx[span_offsets]), "spans": spans}
        )


def _slice_batches(batches: Batches, slice_bytes: int = SLICE_BYTES) -> Batches:
    return (
        batch[chunk]
        for batch in batches
        if len(batch)
        for chunk in iter_slices(batch["text"], slice_bytes)
    )


def _remove_spans(window: int, batches: Batches) -> Batches:
    """Remove the windows that start within each text's spans, along with trailing whitespace."""
    for batch in _slice_batches(batches):
        words = SplitTexts(batch["text"])
        row_idx, flat_spans = (
            pc.list_parent_indices(batch["spans"]).to_numpy(),
            batch["spans"].flatten(),
        )
        start, end = (
            endpoint.to_numpy() + words.offsets[row_idx]
            for endpoint in flat_spans.flatten()
        )
        end += window - 1
        is_start = run_starts(row_idx) | (start > np.roll(end, 1))
        row_idx, start, end = (
            row_idx[is_start],
            start[is_start],
            end[np.roll(is_start, -1)],
        )

        end_bytes = np.append(words.starts, len(words.data))[end]
        byte_ranges = np.column_stack(
            [words.starts[start], end_bytes.clip(max=words.bounds[row_idx + 1] - 1)]
        )
        lengths = np.diff(byte_ranges.ravel(), prepend=0, append=len(words.data))
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        keep_mask[words.bounds[1:] - 1] = False
        row_numbers = np.arange(len(batch) + 1)
        span_offsets = np.searchsorted(row_idx, row_numbers)
        output_bounds = (
            words.bounds - row_numbers - lengths_to_offsets(lengths[1::2])[span_offsets]
        )
        row_offset = words.offsets[row_idx]
        spans = pa.StructArray.from_arrays(
            [start - row_offset, end - row_offset], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.offsets),
                "n_removed": np.diff(lengths_to_offsets(end - start)[span_offsets]),
                "removed": pa.ListArray.from_arrays(span_offsets, spans),
                "text": buffers_to_texts(words.data[keep_mask], output_bounds).cast(
                    pa.binary()
                ),
            }
        )
