"""Formatting conversations for supervised training, in built-in functions only.

A `ChatTemplate` declares the markers, the roles that are learned and a finite-state machine of the
allowed turn orders. Control strings inside a turn are escaped, so no text can forge a turn, and
`read_turns` recovers the input exactly.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanatlas.functions.columns import alias_columns
from loanatlas.llm.frames import record, text_or_empty
from loanatlas.operators.sequences import running_totals
from loanatlas.scratch import write_through

START = "start"
BLOCK_TURNS = 4096

_BLOCK_CHARS = 1 << 22
_LAST_BLOCK = 2**63 - 1


def _default_transitions() -> dict[str, dict[str, str]]:
    return {
        START: {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "asked"},
    }


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as `turn_start`, its role, `role_end`, its text and `turn_end`.

    `transitions` gives the next state by state and role, beginning at `START`. The texts of
    `learned_roles` are under the loss, and with `learn_turn_end` so is the marker after them.
    `reserved` lists further control strings that must not appear inside a turn.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    escape_mark: str = "␛"
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=_default_transitions
    )
    final_states: tuple[str, ...] = ("answered",)

    def __post_init__(self) -> None:
        mark, *controls = self._escaped
        if len(mark) != 1 or mark in "0123456789;":
            raise ValueError(
                "The escape mark is one character, and no digit or semicolon."
            )
        if any(mark in control or control[:1] in "0123456789;" for control in controls):
            raise ValueError(
                "A control string is empty or could be taken for an escape."
            )
        tails = [
            control[cut:] for control in controls for cut in range(1, len(control))
        ]
        nested = sum(inner in outer for inner in controls for outer in controls) > len(
            controls
        )
        if nested or any(
            control.startswith(tail) for control in controls for tail in tails
        ):
            raise ValueError("Control strings must not overlap or contain each other.")

    @property
    def _escaped(self) -> tuple[str, ...]:
        return (
            self.escape_mark,
            self.turn_start,
            self.role_end,
            self.turn_end,
            *self.reserved,
        )

    @property
    def _escapes(self) -> list[tuple[Column, Column]]:
        codes = enumerate(self._escaped)
        return [
            (F.lit(plain), F.lit(f"{self.escape_mark}{code};")) for code, plain in codes
        ]

    def escape(self, text: Column) -> Column:
        """Replace the escape mark and each control string by the mark, a number and a semicolon."""
        return reduce(
            lambda so_far, pair: F.replace(so_far, *pair), self._escapes, text
        )

    def unescape(self, text: Column) -> Column:
        """The inverse of `escape`."""
        inverses = [pair[::-1] for pair in reversed(self._escapes)]
        return reduce(lambda so_far, pair: F.replace(so_far, *pair), inverses, text)

    def segments(self, role: Column, text: Column) -> Column:
        """One turn as an array of segments, each a `text` and a `loss` flag."""
        learned = role.isin(list(self.learned_roles))
        header = F.concat(
            F.lit(self.turn_start), self.escape(role), F.lit(self.role_end)
        )
        return F.array(
            record(text=header, loss=F.lit(False)),
            record(text=self.escape(text), loss=learned),
            record(
                text=F.lit(self.turn_end), loss=learned & F.lit(self.learn_turn_end)
            ),
        )

    def next_state(self, state: Column, role: Column) -> Column:
        """The state after a turn of `role`, or null where the machine has no such transition."""
        moves = [
            F.when((state == before) & (role == speaker), after)
            for before, exits in self.transitions.items()
            for speaker, after in exits.items()
        ]
        return F.coalesce(*moves, F.lit(None).cast("string"))


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the `segments` of each row's `role` and `text`, either of which is empty if null.

    Every row stays and nothing is shuffled, so a conversation may be of any length.
    """
    return turns.withColumn(
        "segments", template.segments(text_or_empty("role"), text_or_empty())
    )


def check_turn_order(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    block_turns: int = BLOCK_TURNS,
) -> DataFrame:
    """Run the machine over the `role`s of each `conv_id`, in the order of `turn`.

    `accepted_turns` counts the turns before the first that is out of order, `valid` says that there
    is none, and `complete` that the machine also ends in a final state. A repeated turn number is
    out of order, and so is a null one, which comes last.

    Each block of `block_turns` turn numbers is run from every state, and only these outcomes meet,
    so even a huge conversation is spread over many tasks.
    """

    def take_turn(walk: Column, turn: Column) -> Column:
        state = template.next_state(walk.state, turn.role)
        accepted = walk.accepted + state.isNotNull().cast("long")
        return record(state=F.when(turn.copies == 1, state), accepted=accepted)

    def take_block(walk: Column, block: Column) -> Column:
        outcome = F.try_element_at(
            F.map_from_arrays(states, block.outcomes), walk.state
        )
        return record(
            state=outcome.state, accepted=walk.accepted + F.zeroifnull(outcome.accepted)
        )

    def from_state(state: Column) -> Column:
        return F.struct(state, F.lit(0)).cast("struct<state: string, accepted: long>")

    states = F.lit(list(template.transitions))
    state = F.col("walk.state")
    outcomes = F.transform(
        states, lambda first: F.aggregate("turns", from_state(first), take_turn)
    )
    blocks = F.sort_array(
        F.collect_list(F.struct(F.isnull("block"), "block", "outcomes"))
    )
    return (
        turns.groupBy("conv_id", "turn")
        .agg(
            *alias_columns(
                role="min(IF(turn IS NULL, NULL, coalesce(role, '')))",
                copies="count(*)",
            )
        )
        .groupBy("conv_id", *alias_columns(block=f"turn div {block_turns:d}"))
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "role", "copies"))).alias(
                "turns"
            )
        )
        .withColumn("outcomes", outcomes)
        .groupBy("conv_id")
        .agg(F.aggregate(blocks, from_state(F.lit(START)), take_block).alias("walk"))
        .select(
            "conv_id",
            F.col("walk.accepted").alias("accepted_turns"),
            state.isNotNull().alias("valid"),
            (state.isNotNull() & state.isin(list(template.final_states))).alias(
                "complete"
            ),
        )
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """One training example per `conv_id`, from rows of `conv_id`, `turn`, `role` and `text`.

    Returns the `segments` of `format_turns` in order, their concatenation `text`, and the findings
    of `check_turn_order`. Invalid conversations are formatted all the same, so the caller decides.

    Rows go by `turn`, nulls last, then by role and segments; repeated rows all stay. Rows with a
    null `conv_id` form one conversation. Other columns are ignored. An example is a single value,
    so it must fit in a task; `format_in_parts` and the two functions above have no such limit.
    An empty table gives no rows.
    """
    turn = F.struct(F.isnull("turn"), "turn", text_or_empty("role"), "segments")
    formatted = format_turns(turns, template).select("conv_id", turn.alias("turn"))
    findings = check_turn_order(turns, template).selectExpr(
        "conv_id", "struct(* EXCEPT (conv_id)) AS findings"
    )
    segments = F.flatten(F.sort_array(F.collect_list("turn")).segments)
    return (
        formatted.unionByName(findings, allowMissingColumns=True)
        .groupBy("conv_id")
        .agg(*alias_columns(segments=segments, findings="max(findings)"))
        .select(
            "conv_id",
            "segments",
            F.concat_ws("", "segments.text").alias("text"),
            "findings.*",
        )
    )


def format_conversation_chunks(
    turns: DataFrame, part_chars: int, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """The conversations of `format_conversations`, cut into examples of about `part_chars`.

    Returns `conv_id`, `start` (the conversation's code points before the part), `segments` and
    `text`. Cuts fall after a turn of a learned role, so that an answer stays with its question.
    Only an exchange longer than `part_chars` is cut between other turns, and no turn is ever cut.
    A part therefore holds less than twice `part_chars` before its last turn, however long its
    conversation is. Null, tied and repeated rows are treated as in `format_conversations`.
    """
    if part_chars < 1:
        raise ValueError("A part has at least one character.")
    placed = write_through(_with_offsets(turns, template))
    openings = placed.filter("learned").selectExpr(
        "conv_id", "end AS start", "end AS exchange"
    )
    events = (
        placed.selectExpr("conv_id", "start", "segments", "0L AS exchange")
        .unionByName(openings, allowMissingColumns=True)
        .withColumn("block", F.expr(f"start div {_BLOCK_CHARS}"))
    )
    part = alias_columns(
        part=f"exchange div {part_chars:d}",
        overflow=f"(start - exchange) div {part_chars:d}",
    )
    segments = F.flatten(
        F.sort_array(F.collect_list(F.struct("start", "segments"))).segments
    )
    openings_first = ["start", F.desc("exchange")]
    return (
        running_totals(
            events, ["conv_id"], "block", openings_first, [], maxima=["exchange"]
        )
        .filter("segments IS NOT NULL")
        .groupBy("conv_id", *part)
        .agg(*alias_columns(start="min(start)", segments=segments))
        .select(
            "conv_id",
            "start",
            "segments",
            F.concat_ws("", "segments.text").alias("text"),
        )
    )


def _with_offsets(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Each turn's `segments`, their `start` and `end` in the conversation, and `learned`."""
    size = F.length(F.concat_ws("", "segments.text")).cast("long")
    sized = format_turns(turns, template).select(
        "conv_id",
        "turn",
        "segments",
        *alias_columns(role=text_or_empty("role"), size=size, end=size),
        *alias_columns(block=f"coalesce(turn div {BLOCK_TURNS}, {_LAST_BLOCK})"),
    )
    summed = running_totals(
        sized, ["conv_id"], "block", ["turn", "role", "segments"], ["end"]
    )
    learned = F.col("role").isin(list(template.learned_roles))
    return summed.select(
        "conv_id",
        "segments",
        "end",
        *alias_columns(start="end - size", learned=learned),
    )


def parse_turns(text: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The `role` and `text` of each turn, parsed from a formatted conversation."""

    def read(written: Column) -> Column:
        inner = F.substring_index(written, template.turn_end, 1)
        role, said = (
            F.substring_index(inner, template.role_end, side) for side in (1, -1)
        )
        return record(role=template.unescape(role), text=template.unescape(said))

    literal_start = "".join(
        f"\\x{{{ord(character):x}}}" for character in template.turn_start
    )
    return F.transform(F.array_remove(F.split(text, literal_start), ""), read)


def extract_loss_text(
    segments: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """All text under the loss mask, unescaped."""
    return template.unescape(
        F.concat_ws("", F.filter(segments, lambda each: each.loss).text)
    )
