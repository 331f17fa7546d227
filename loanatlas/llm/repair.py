"""Repair the turn structure of conversations with minimum-cost edits.

A single shuffle partitions the rows by conversation. Spark sorts them and classifies their faults;
each task then streams them through `viterbi`, buffering only rows whose edit is unresolved. The
buffer is a spillable queue, so a conversation never has to fit in memory.
"""

import hashlib
import io
from collections import Counter
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanatlas.functions.columns import alias_columns
from loanatlas.llm.frames import text_or_empty, valid_text
from loanatlas.llm.rowwise import Rows, map_rows
from loanatlas.llm.spilling import QUEUE_BYTES, SpillingQueue
from loanatlas.llm.viterbi import (
    BLANK,
    DELETE,
    DUPLICATE,
    TRANSITIONS,
    INSERT,
    KEEP,
    START,
    TRUNCATED,
    EditCosts,
    ViterbiDecoder,
    expected_role,
)
from loanatlas.scratch import get_app_scratch_folder

_WHITESPACE = " \t\n\x0b\f\r"
_SENTENCE_ENDS = (".", "!", "?")

_EDITS_SCHEMA = """conv_id long, step long, edit string, cost long, fault string, given_turn long,
    given_role string, turn long, role string, text string"""
_REPORT_SCHEMA = """conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long,
    cost long, audit string, repaired_sha256 string"""


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), queue_bytes: int = QUEUE_BYTES
) -> DataFrame:
    """Return one row per edit needed to produce user-assistant pairs after an optional system turn.

    A row's `fault` is the first match among "blank" (whitespace only), "duplicate" (same role and
    text as an earlier row) and "truncated" (no trailing `.`, `!` or `?`). Blank and duplicate rows
    are always deleted. `edit` is K (keep), R (change the role), D (delete) or I (insert an empty
    turn), and `step` is its zero-based index. Ties between minimum-cost repairs are broken by the
    ASCII order of these letters. Roles are compared by their first character. `turn`, `role` and
    `text` describe the repaired conversation. `turn` and `role` are null for deleted rows;
    `given_turn` and `given_role` are null for inserted rows.

    Rows are ordered by `turn` (nulls first), role and text, so a repeated row is a duplicate. A null
    role or text is treated as empty, and rows with a null `conv_id` form one conversation. Texts and
    conversations can be any length. Empty input returns no rows; other columns are ignored.
    """
    role = F.make_valid_utf8(text_or_empty("role"))
    normalized_df = turns.select(
        *alias_columns(
            conv_id="bigint(conv_id)", turn="bigint(turn)", role=role, text=valid_text()
        )
    )
    sorted_df = (
        normalized_df.repartition("conv_id")
        .withColumn("fault", _classify_fault())
        .sortWithinPartitions(
            "conv_id", "turn", "role", "text", F.expr(f"fault <=> '{DUPLICATE}'")
        )
    )
    folder = get_app_scratch_folder(turns.sparkSession)
    return map_rows(
        sorted_df, partial(_repair_partition, costs, folder, queue_bytes), _EDITS_SCHEMA
    )


def repaired_turns(edits: DataFrame) -> DataFrame:
    """Extract the repaired turns from the output of `repair_conversations`, in its input schema."""
    return edits.filter(F.col("edit") != DELETE).select(
        "conv_id", "turn", "role", "text"
    )


def repair_report(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    costs: EditCosts = EditCosts(),
) -> DataFrame:
    """Summarize the faults and edits from `repair_conversations` for each conversation.

    `gaps` counts missing turn numbers, `illegal` counts invalid role transitions between adjacent
    rows, and each fault type has its own count column. `audit` is the edit sequence, and
    `repaired_sha256` is the hash of the repaired `role:text` lines. If `conversations`, a table of
    `conv_id`, is given, conversations with no turns are included with zero counts.
    """
    # Each task emits its edits in order, and there is no shuffle between the two steps.
    report_df = map_rows(
        repair_conversations(turns, costs), _summarize_edits, _REPORT_SCHEMA
    )
    if conversations is None:
        return report_df
    conv_ids_df = conversations.selectExpr("bigint(conv_id) AS listed").distinct()
    defaults = dict.fromkeys(report_df.columns[1:], 0)
    return (
        report_df.join(conv_ids_df, F.expr("conv_id <=> listed"), "full")
        .selectExpr("coalesce(conv_id, listed) AS conv_id", *defaults)
        .fillna(
            defaults | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
        )
    )


def _classify_fault() -> Column:
    trimmed = F.rtrim("text", F.lit(_WHITESPACE))
    occurrence = F.row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    is_complete = F.greatest(*map(trimmed.endswith, _SENTENCE_ENDS))
    return (
        F.when(trimmed == "", BLANK)
        .when(occurrence > 1, DUPLICATE)
        .when(~is_complete, TRUNCATED)
    )


def _repair_partition(
    costs: EditCosts, folder: str, queue_bytes: int, rows: Rows
) -> Rows:
    decoder = ViterbiDecoder(costs)
    with SpillingQueue(folder, queue_bytes) as pending_rows:
        for conv_id, conversation in groupby(rows, itemgetter(0)):
            state, output_turn = START, 0
            for step, (edit, *row) in enumerate(
                _iter_resolved_edits(conversation, decoder, pending_rows)
            ):
                turn, given_role, text, fault = row
                edit_fields = (
                    conv_id,
                    step,
                    edit,
                    costs.of(edit, fault),
                    fault,
                    turn,
                    given_role,
                )
                if edit == DELETE:
                    yield *edit_fields, None, None, text
                    continue
                role = given_role if edit == KEEP else expected_role(state)
                yield *edit_fields, output_turn, role, text
                state, output_turn = role[0], output_turn + 1


def _iter_resolved_edits(
    conversation: Rows, decoder: ViterbiDecoder, pending_rows: SpillingQueue
) -> Rows:
    """Yield `(edit, turn, role, text, fault)` as soon as the decoder resolves each edit."""

    def attach_rows(edits: str) -> Rows:
        for edit in edits:
            yield (
                (edit, None, None, "", None)
                if edit == INSERT
                else (edit, *pending_rows.pop()[1:])
            )

    for index, (_, turn, role, text, fault) in enumerate(conversation):
        pending_rows.push((index, turn, role, text, fault))
        yield from attach_rows(decoder.push(role, fault))
    yield from attach_rows(decoder.finish())


def _summarize_edits(edits: Rows) -> Rows:
    for conv_id, conversation in groupby(edits, itemgetter(0)):
        counts = Counter()
        audit = io.StringIO()
        digest = hashlib.sha256()
        prev_turn = prev_role = None
        for (
            *_,
            edit,
            cost,
            fault,
            given_turn,
            given_role,
            turn,
            role,
            text,
        ) in conversation:
            audit.write(edit)
            counts["cost"] += cost
            counts[fault] += 1
            if given_turn is not None:
                counts["gaps"] += (
                    0 if prev_turn is None else max(given_turn - prev_turn - 1, 0)
                )
                prev_turn = given_turn
            if edit != INSERT:
                counts["illegal"] += not _is_valid_transition(prev_role, given_role)
                prev_role = given_role
            if edit != DELETE:
                digest.update(b"\n" * bool(turn) + f"{role}:{text}".encode())
        metrics = itemgetter("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")(
            counts
        )
        yield conv_id, *metrics, audit.getvalue(), digest.hexdigest()


def _is_valid_transition(prev_role: str | None, role: str) -> bool:
    if prev_role is None:
        return True
    return bool(prev_role) and role[:1] in TRANSITIONS.get(prev_role[0], ())
