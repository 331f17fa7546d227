"""Synthetic conversations and naive reference implementations of the conversation operators."""

import hashlib
import re
from collections import defaultdict
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
CONFLICTING_COLUMNS = "band block cost depth edit fault is_turn listed node parent run serial shard tokens"


def make_edge_case_turns():
    """Return turns with nulls in every column, ties, duplicates, unknown roles and long text."""
    return [
        (None, 0, "user", "Who is there?"),
        (None, 1, "assistant", "Nobody."),
        (-3, None, None, None),
        (-2, None, "user", "No number."),
        (-2, 4, "assistant", "Tied, second."),
        (-2, 4, "assistant", "Tied, first"),
        (-2, 9, "tool", " \t\x0b\f\r\n"),
        (-1, 0, "user", "Twice."),
        (-1, 0, "user", "Twice."),
        (-1, 1, "Assistant", "漢字🙂!\n"),
        (-1, 2, "agent", ""),
        (2**63 - 1, 0, "user", "long " * 400_000),
        (2**63 - 2, 0, "user", "long " * 400_000),
        (2**63 - 2, 1, "us", "er."),
        (2**63 - 3, 0, "userl", ("long " * 400_000)[1:]),
    ]


def make_turns_df(spark, rows):
    """Build a turns DataFrame with extra columns named like the operators' internal columns."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    extra_cols = {name: F.lit(name) for name in CONFLICTING_COLUMNS.split()}
    return spark.createDataFrame(table).repartition(3).withColumns(extra_cols)


def group_sorted_turns(rows, conv_ids=()):
    """Return sorted (turn, role, text) rows per conversation; null roles and texts become empty."""
    conversations = {conv_id: [] for conv_id in conv_ids}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append((turn, role or "", text or ""))
    for turns in conversations.values():
        turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    return conversations


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_trie_report(conversations):
    """Yield the expected `trie_report` rows, computed from a dictionary of all prefixes."""
    ids_by_prefix = defaultdict(list)
    terminal_ids = defaultdict(list)
    for conv_id, turns in conversations.items():
        path = tuple(row[1:] for row in turns)
        terminal_ids[path] += [] if conv_id is None else [conv_id]
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    child_counts = {node: 0 for node in ids_by_prefix}
    for node in filter(None, ids_by_prefix):
        child_counts[node[:-1]] += 1

    def get_min_conv_id(node):
        return min(
            (conv_id for conv_id in ids_by_prefix[node] if conv_id is not None),
            default=None,
        )

    for node in ids_by_prefix:
        subtree = [prefix for prefix in ids_by_prefix if prefix[: len(node)] == node]
        yield (
            get_min_conv_id(node),
            len(node),
            get_min_conv_id(node[:-1]) if node else None,
            len(ids_by_prefix[node]),
            child_counts[node],
            sum(not child_counts[prefix] for prefix in subtree),
            sum(
                (len(ids_by_prefix[n]) - 1) * len(n[-1][1].encode())
                for n in subtree
                if n
            ),
            sha256(",".join(map(str, sorted(terminal_ids[node])))),
        )


def detect_faults(turns):
    messages = [row[1:] for row in turns]
    for i, (role, text) in enumerate(messages):
        if not (trimmed := text.strip(" \t\n\x0b\f\r")):
            yield "blank"
        elif (role, text) in messages[:i]:
            yield "duplicate"
        else:
            yield None if trimmed[-1] in ".!?" else "truncated"


def find_min_cost_repair(
    rows, relabel_cost=2, delete_cost=3, insert_cost=2, truncation_cost=1
):
    """Return the minimum (cost, edits, lines) for (role, text, fault) rows by exhaustive search."""
    repairs = {"": (0, "", ())}

    def extend_repair(candidates, role_seq, repair, edit, edit_cost, role, text):
        role_seq += role[:1] or "?"
        if re.fullmatch("s?(ua)*u?", role_seq):
            extended = (
                repair[0] + edit_cost,
                repair[1] + edit,
                (*repair[2], f"{role}:{text}"),
            )
            candidates[role_seq] = min(extended, candidates.get(role_seq, extended))

    for row in [*rows, None]:
        for role in ("user", "assistant") * 2:
            for role_seq, repair in list(repairs.items()):
                extend_repair(repairs, role_seq, repair, "I", insert_cost, role, "")
        if row is None:
            return min(
                repairs[key] for key in repairs if re.fullmatch("(s?(ua)+)?", key)
            )
        role, text, fault = row
        next_repairs = {
            key: (cost + delete_cost, edits + "D", lines)
            for key, (cost, edits, lines) in repairs.items()
        }
        penalty = truncation_cost * (fault == "truncated")
        for role_seq, repair in repairs.items() if fault in (None, "truncated") else ():
            extend_repair(next_repairs, role_seq, repair, "K", penalty, role, text)
            for new_role in ("user", "assistant"):
                extend_repair(
                    next_repairs,
                    role_seq,
                    repair,
                    "R",
                    relabel_cost + penalty,
                    new_role,
                    text,
                )
        repairs = next_repairs


def reference_repair_report(conversations):
    """Yield the expected `repair_report` rows."""
    for conv_id, turns in conversations.items():
        turn_numbers, faults = {row[0] for row in turns} - {None}, list(
            detect_faults(turns)
        )
        cost, edits, lines = find_min_cost_repair(
            [(*r[1:], fault) for r, fault in zip(turns, faults)]
        )
        yield (
            conv_id,
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(
                a[1][:1] + b[1][:1] not in ("su", "ua", "au")
                for a, b in pairwise(turns)
            ),
            cost,
            edits,
            sha256("\n".join(lines)),
        )
