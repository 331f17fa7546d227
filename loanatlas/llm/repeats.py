"""Exact substring deduplication: use suffix sorting to remove passages found in an earlier document.

Documents are partitioned into blocks, and the suffix array is bucketed by each suffix's first
trigger (see `prefix_free`), so identical passages are always co-located. Four grouped steps follow:

1. Each block is parsed and reports its distinct triggers.
2. Each bucket replies with the triggers that recur. Only their phrases can be part of a duplicate.
3. Blocks deduplicate and send those phrases. Each bucket sorts its dictionary and its parse
   suffixes, combines the two orders and replies with the windows found in an earlier document.
4. Each block removes those windows.

Long texts are split into overlapping chunks to bound block size, and the spans found in the chunks
are removed from the full text. Even a passage in a third of all documents costs a bucket only one
phrase per block. If a trigger is still hot, its phrases are split into single windows, which spread
across all buckets to avoid skew. Hashes are used only for routing and filtering; removal is decided
by comparing bytes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanatlas.llm.frames import (
    repartition_round_robin,
    get_shuffle_partitions,
    text_or_empty,
)
from loanatlas.llm.parcels import (
    FAN_OUT,
    MESSAGE_SCHEMA,
    RoutingPlan,
    MessageRouter,
    group_by_address,
    receive_records,
)
from loanatlas.llm.prefix_free import PrefixFreeParser, expand_phrase_windows
from loanatlas.llm.ragged import (
    texts_to_buffers,
    lengths_to_offsets,
    run_starts,
    steps,
    buffers_to_texts,
)

BLOCK_BYTES = 3 << 20
HOT_TRIGGER_THRESHOLD = 4096

_TRIGGER_COUNT_DTYPE = np.dtype([("fingerprint", "u4"), ("count", "u2")])
_RECURRING_TRIGGER_DTYPE = np.dtype([("place", "u4"), ("crowded", "?")])
_RESULT_SCHEMA = "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"
# The hash of a chunk's full text and the chunk's byte offset in it; null for unchunked texts.
_CHUNK_SCHEMA = "whole binary, origin long"
_MAX_ID = np.iinfo(np.int64).max
_EXPANDED_PHRASES = 1 << 14


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
    crowded_trigger: int = HOT_TRIGGER_THRESHOLD,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that also occurs under a smaller `doc_id`.

    Returns one row per input row: `doc_id`, `n_bytes`, the `kept` bytes and the maximal `removed`
    byte ranges (end-exclusive). A range may split a character, so `kept` is binary. Passages are
    matched against the original input and never span documents. Null text is treated as empty, a
    null id as the maximum long, and rows with the same id are not deduplicated against each other.
    Texts of any length are searched in full. Empty input returns no rows; other columns are ignored.

    With `whole_characters`, partially covered characters are preserved, and `kept` is a string
    that can be used as the document's new text.

    The remaining arguments tune the work per task and never affect the result.
    """
    texts_df = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    length = F.octet_length("text")
    chunk_bytes = block_bytes // 8 + 1
    total_bytes, max_length = (
        texts_df.agg(F.sum(length + 8), F.max(length)).fillna(0).first()
    )
    long_texts_df = texts_df.filter(length > chunk_bytes).withColumn(
        "whole", F.unhex(F.sha2("text", 256))
    )
    texts_df = texts_df.selectExpr(
        "*", "binary(NULL) AS whole", "bigint(NULL) AS origin"
    )
    if max_length > chunk_bytes:
        split_texts = partial(_split_into_chunks, chunk_bytes, min_bytes - 1)
        chunks_df = long_texts_df.mapInArrow(
            split_texts, f"doc_id long, text binary, {_CHUNK_SCHEMA}"
        )
        texts_df = texts_df.filter(length <= chunk_bytes).union(chunks_df)
    num_blocks = max(
        math.ceil(total_bytes / block_bytes), get_shuffle_partitions(texts_df)
    )
    router = MessageRouter(num_blocks, fan_out)
    dedup = _DeduplicationSteps(
        PrefixFreeParser(min_bytes), router, crowded_trigger, whole_characters
    )

    # Assign a text's chunks round-robin; hashing each chunk would give some block twice the average load.
    first_block = f"xxhash64(doc_id, coalesce(whole, text)) % {num_blocks}"
    block_id = F.expr(
        f"int(pmod({first_block} + coalesce(origin, 0) div {chunk_bytes}, {num_blocks}))"
    )
    blocks = repartition_round_robin(
        texts_df.withColumn("block", block_id), "block"
    ).groupBy("block")
    triggers_df = router.deliver(
        blocks.applyInArrow(lambda rows: dedup.report_triggers(rows), MESSAGE_SCHEMA)
    )
    recurring_df = router.deliver(
        group_by_address(triggers_df).applyInArrow(
            lambda messages: dedup.find_recurring(messages), MESSAGE_SCHEMA
        )
    )
    phrases_df = blocks.cogroup(group_by_address(recurring_df)).applyInArrow(
        lambda rows, messages: dedup.send_phrases(rows, messages), MESSAGE_SCHEMA
    )
    seen_df = group_by_address(router.deliver(phrases_df)).applyInArrow(
        lambda messages: dedup.sort_suffixes(messages), MESSAGE_SCHEMA
    )
    final_responses_df = router.deliver(seen_df).withColumn("final", F.lit(True))
    responses = group_by_address(
        final_responses_df.union(recurring_df.withColumn("final", F.lit(False)))
    )
    block_results_df = blocks.cogroup(responses).applyInArrow(
        lambda rows, messages: dedup.cut(rows, messages),
        f"{_RESULT_SCHEMA}, {_CHUNK_SCHEMA}",
    )
    result_df = block_results_df.filter("whole IS NULL").drop("whole", "origin")
    if max_length > chunk_bytes:
        result_df = result_df.union(
            _remove_long_text_spans(long_texts_df, block_results_df, whole_characters)
        )
    return (
        result_df.withColumn("kept", F.col("kept").cast("string"))
        if whole_characters
        else result_df
    )


def _split_into_chunks(
    size: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            text = batch["text"][i].as_py()
            starts = np.arange(0, len(text), size)
            chunks = [text[start : start + size + overlap] for start in starts]
            doc_id, text_hash = (
                batch.select(["doc_id", "whole"]).take([i] * len(chunks)).columns
            )
            yield pa.record_batch(
                [doc_id, chunks, text_hash, starts], [*batch.schema.names, "origin"]
            )


def _remove_long_text_spans(
    texts_df: DataFrame, block_results_df: DataFrame, whole_characters: bool
) -> DataFrame:
    """Remove from each long text the duplicate spans found in any of its chunks."""
    join_key = F.struct("doc_id", "whole").alias("owner")
    spans_df = (
        block_results_df.filter("whole IS NOT NULL")
        .select(join_key, "origin", F.inline("removed"))
        .groupBy("owner")
        .agg(
            F.expr(
                "sort_array(collect_set(struct(origin + start, origin + end))) AS spans"
            )
        )
    )

    def apply_removals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            starts, ends = map(np.asarray, row["spans"].flatten().flatten())
            yield _remove_spans(row, starts, ends, np.array([whole_characters]))

    return (
        texts_df.select("*", join_key)
        .join(spans_df, "owner", "left")
        .mapInArrow(apply_removals, _RESULT_SCHEMA)
    )


class _ParsedBlock:
    """A parsed block of documents. Re-parsing in each step is cheaper than storing the result."""

    def __init__(self, rows: pa.Table, parser: PrefixFreeParser, num_buckets: int):
        sorted_rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        (self.rows,) = sorted_rows.combine_chunks().to_batches()
        self.number = rows["block"][0].as_py()
        self.data, self.offsets = texts_to_buffers(self.rows["text"])
        self.phrases = parser.phrases(self.data, self.offsets)
        keys = pa.array(self.phrases["key"]).dictionary_encode()
        self.triggers = keys.dictionary.to_numpy()
        self.trigger_of = keys.indices.to_numpy()
        self.mailing = RoutingPlan(_assign_buckets(self.triggers, num_buckets))


class _PhraseDictionary:
    """A block's phrases with recurring triggers, their distinct values (`words`) and the entries to send.

    Each word produces one *part*, or one per window if its trigger is hot. Identical parts are
    deduplicated into a single entry.
    """

    def __init__(
        self,
        block: _ParsedBlock,
        responses: pa.Table,
        parser: PrefixFreeParser,
        num_buckets: int,
    ):
        recurring, senders, _ = receive_records(responses, _RECURRING_TRIGGER_DTYPE)
        is_recurring, is_hot_trigger = np.zeros((2, len(block.triggers)), bool)
        trigger_idx = block.mailing.answered(senders, recurring["place"])
        is_recurring[trigger_idx], is_hot_trigger[trigger_idx] = (
            True,
            recurring["crowded"],
        )
        is_candidate = is_recurring[block.trigger_of]
        self.phrases = block.phrases[is_candidate]
        is_hot = is_hot_trigger[block.trigger_of][is_candidate]
        phrases_per_row = np.diff(np.searchsorted(self.phrases["at"], block.offsets))
        doc_ids = np.repeat(
            block.rows["doc_id"].fill_null(_MAX_ID).to_numpy(), phrases_per_row
        )

        # Phrases are in document order, so the first occurrence of each has the smallest id.
        self.word_of, first_idx = parser.distinct(block.data, self.phrases)
        self.words = self.phrases[first_idx]
        word_doc_ids = doc_ids[first_idx]
        self.is_later_phrase = doc_ids > word_doc_ids[self.word_of]

        unsplit_idx = np.flatnonzero(~is_hot[first_idx])
        split_idx = np.flatnonzero(is_hot[first_idx])
        windows = parser.split(block.data, self.words[split_idx])
        self.parts = np.concatenate([self.words[unsplit_idx], windows])
        self.word_of_part = np.concatenate(
            [unsplit_idx, split_idx[expand_phrase_windows(self.words[split_idx])[0]]]
        )
        self.entry_of, first_idx = (
            np.concatenate([np.arange(len(unsplit_idx)), len(unsplit_idx) + window_idx])
            for window_idx in parser.distinct(block.data, windows)
        )
        self.entries, self.first_ids = (
            self.parts[first_idx],
            word_doc_ids[self.word_of_part[first_idx]],
        )
        self.is_later_part = (
            word_doc_ids[self.word_of_part] > self.first_ids[self.entry_of]
        )
        self.mailing = RoutingPlan(_assign_buckets(self.entries["key"], num_buckets))

    def repeated_starts(self, seen: np.ndarray, size: int) -> np.ndarray:
        """Return a mask of the `size` bytes marking where duplicate windows start.

        `seen` flags the windows found in an earlier document, indexed by entry and lead.
        """
        part_idx, lead = expand_phrase_windows(self.parts)
        repeats_by_word = np.zeros((len(self.words), seen.shape[1]), bool)
        is_part_repeat = (
            self.is_later_part[part_idx] | seen[self.entry_of[part_idx], lead]
        )
        repeats_by_word[self.word_of_part[part_idx], lead] = is_part_repeat
        is_start = np.zeros(size, bool)
        for batch_slice in steps(len(self.phrases), _EXPANDED_PHRASES):
            phrase_idx, lead = expand_phrase_windows(self.phrases[batch_slice])
            phrase_idx += batch_slice.start
            is_repeat = (
                self.is_later_phrase[phrase_idx]
                | repeats_by_word[self.word_of[phrase_idx], lead]
            )
            is_start[self.phrases["at"][phrase_idx] - lead] = is_repeat
        return is_start


def _assign_buckets(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Bucket keys by their upper 32 bits. The lower 32 bits are the fingerprint within the bucket."""
    return (keys >> np.uint64(32)).astype(np.int64) % num_buckets


@dataclass(frozen=True)
class _DeduplicationSteps:
    """The per-block and per-bucket functions for each deduplication step."""

    parsing: PrefixFreeParser
    post: MessageRouter
    crowded_trigger: int
    whole_characters: bool

    @property
    def _entry(self) -> np.dtype:
        return np.dtype(
            [("doc_id", "i8"), ("spelling", "u1", (self.parsing.spelling_bytes,))]
        )

    @property
    def _seen(self) -> np.dtype:
        return np.dtype(
            [("place", "u4"), ("leads", "u1", (self.parsing.reach // 8 + 1,))]
        )

    def report_triggers(self, rows: pa.Table) -> pa.Table:
        block = _ParsedBlock(rows, self.parsing, self.post.groups)
        counts = np.minimum(np.bincount(block.trigger_of), np.iinfo(np.uint16).max)
        triggers = _build_records(_TRIGGER_COUNT_DTYPE, block.triggers, counts)
        return self.post.send(block.number, block.mailing, triggers)

    def find_recurring(self, messages: pa.Table) -> pa.Table:
        triggers, senders, positions = receive_records(messages, _TRIGGER_COUNT_DTYPE)
        _, inverse = np.unique(triggers["fingerprint"], return_inverse=True)
        counts = np.bincount(inverse, triggers["count"])[inverse]
        is_recurring = counts > 1
        responses = _build_records(
            _RECURRING_TRIGGER_DTYPE,
            positions[is_recurring],
            counts[is_recurring] > self.crowded_trigger,
        )
        return self.post.send(
            messages["address"][0].as_py(),
            RoutingPlan(senders[is_recurring]),
            responses,
        )

    def send_phrases(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _ParsedBlock(rows, self.parsing, self.post.groups)
        dictionary = _PhraseDictionary(block, responses, self.parsing, self.post.groups)
        encoded_phrases = self.parsing.spell(block.data, dictionary.entries)
        entries = _build_records(self._entry, dictionary.first_ids, encoded_phrases)
        return self.post.send(block.number, dictionary.mailing, entries)

    def sort_suffixes(self, messages: pa.Table) -> pa.Table:
        entries, senders, positions = receive_records(messages, self._entry)
        seen = self.parsing.seen_earlier(entries["spelling"], entries["doc_id"].copy())
        has_match = seen.any(axis=1)
        responses = _build_records(
            self._seen, positions[has_match], np.packbits(seen[has_match], axis=1)
        )
        return self.post.send(
            messages["address"][0].as_py(), RoutingPlan(senders[has_match]), responses
        )

    def cut(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _ParsedBlock(rows, self.parsing, self.post.groups)
        is_final = responses["final"].to_numpy()
        dictionary = _PhraseDictionary(
            block, responses.filter(~is_final), self.parsing, self.post.groups
        )
        matches, senders, _ = receive_records(responses.filter(is_final), self._seen)
        seen = np.zeros((len(dictionary.entries), self.parsing.reach + 1), bool)
        leads = np.unpackbits(matches["leads"], axis=1, count=seen.shape[1])
        seen[dictionary.mailing.answered(senders, matches["place"])] = leads

        is_start = dictionary.repeated_starts(seen, len(block.data))
        boundaries = np.flatnonzero(np.diff(is_start, prepend=False, append=False))
        starts = boundaries[::2]
        ends = boundaries[1::2] - 1 + self.parsing.window
        align_to_chars = (
            np.asarray(block.rows["whole"].is_null()) & self.whole_characters
        )
        result = pa.table(_remove_spans(block.rows, starts, ends, align_to_chars))
        for name in ("whole", "origin"):
            result = result.append_column(name, block.rows[name])
        return result


def _build_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.zeros(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields):
        records[name] = values
    return records


def _remove_spans(
    rows: pa.RecordBatch,
    starts: np.ndarray,
    ends: np.ndarray,
    whole_characters: np.ndarray,
) -> pa.RecordBatch:
    """Remove sorted, possibly overlapping byte spans from `rows` and return the result batch."""
    data, offsets = texts_to_buffers(rows["text"])
    row_idx = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.maximum.accumulate(ends)
    is_new_span = run_starts(row_idx) | (starts > np.roll(ends, 1))
    row_idx = row_idx[is_new_span]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    if whole_characters.any():
        align_to_chars = np.repeat(whole_characters, np.diff(offsets))
        is_continuation_byte = np.append((data >> 6 == 0b10) & align_to_chars, False)
        is_continuation_byte[offsets] = False
        for _ in range(3):
            starts = starts + is_continuation_byte[starts]
            ends = ends - is_continuation_byte[ends]

    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[row_idx], ends - offsets[row_idx]], ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": np.diff(offsets),
            "kept": buffers_to_texts(
                kept_bytes, offsets - lengths_to_offsets(ends - starts)[span_offsets]
            ).cast(pa.binary()),
            "removed": pa.ListArray.from_arrays(span_offsets, spans),
        }
    )
