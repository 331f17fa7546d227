"""Online Viterbi decoding of the minimum-cost edits that make a conversation's role order valid.

The states are those of the pattern `(s?(ua)+)?` over role initials. Each has one *survivor path*: its
lowest-cost edit sequence so far. Survivors are the leaves of a reference-counted backpointer tree.
A prefix of edits shared by all survivors is final and is emitted immediately.

See Šrámek, Brejová and Vinař, "On-line Viterbi algorithm for analysis of long biological
sequences", WABI 2007.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

KEEP, REROLE, DELETE, INSERT = "KRDI"
BLANK = "blank"
DUPLICATE = "duplicate"
TRUNCATED = "truncated"

# A state is the initial of the last emitted role. Valid transitions and accepting states follow.
START = ""
TRANSITIONS = {START: ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}
_ACCEPTING_STATES = (START, "a")


def expected_role(state: str) -> str:
    """Return the only role that an insertion or role change can emit in `state`."""
    return "assistant" if state == "u" else "user"


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit type. Keeping a row is free; `truncated` is added for a retained truncated row."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "No cost may be negative, and an insertion must cost something."
            )

    def of(self, edit: str, defect: str | None) -> int:
        """Return the cost of applying `edit` to a row with the given `defect`."""
        if edit in (DELETE, INSERT):
            return self.delete if edit == DELETE else self.insert
        return self.rerole * (edit == REROLE) + self.truncated * (defect == TRUNCATED)


@dataclass(eq=False, slots=True)
class _Branch:
    """A tree node holding a run of edits. `references` counts its children and any active survivor."""

    parent: "_Branch | None"
    edits: bytearray
    references: int = 1
    children: list["_Branch"] = field(default_factory=list)


class ViterbiDecoder:
    """Decode one conversation at a time: call `push` for each row, then `finish`.

    Cost ties are broken by the ASCII order of the edit sequences. Survivors are kept sorted by their
    full unresolved suffixes, so the suffixes can be compared by rank without traversing them.
    """

    def __init__(self, costs: EditCosts):
        self._costs = costs
        # Any state can rejoin another's path at this cost, so survivors trailing by more are pruned.
        self._slack = 2 * costs.insert + costs.delete
        self._moves = {
            (state, initial, defect): list(self._moves_for(state, initial, defect))
            for state in TRANSITIONS
            for initial in TRANSITIONS
            for defect in (None, BLANK, DUPLICATE, TRUNCATED)
        }
        self._begin()

    def push(self, role: str, defect: str | None) -> str:
        """Consume the next row and return any newly finalized edits."""
        initial = role[:1] if role[:1] in TRANSITIONS else START
        best = {}
        for rank, (state, cost, _) in enumerate(self._alive):
            for edits, edit_cost, target in self._moves[state, initial, defect]:
                candidate = (cost + edit_cost, rank, edits)
                best[target] = min(candidate, best.get(target, candidate))
        max_cost = min(best.values())[0] + self._slack
        ranked = sorted(
            (rank, edits, state, cost) for state, (cost, rank, edits) in best.items()
        )
        prev_branches = [branch for _, _, branch in self._alive]
        self._alive = [
            (state, cost, self._grow(prev_branches[rank], edits))
            for rank, edits, state, cost in ranked
            if cost <= max_cost
        ]
        for branch in prev_branches:
            self._release(branch)
        finalized, self._root.edits = self._root.edits, bytearray()
        return finalized.decode()

    def finish(self) -> str:
        """Return the remaining edits of the best survivor and reset for the next conversation."""
        candidates = (
            (cost + insert_cost, self._unresolved(branch) + inserts)
            for state, cost, branch in self._alive
            for inserts, insert_cost, final_state in self._insertions(state)
            if final_state in _ACCEPTING_STATES
        )
        _, edits = min(candidates)
        self._begin()
        return edits

    def _begin(self) -> None:
        self._root = _Branch(None, bytearray())
        self._alive = [(START, 0, self._root)]

    def _insertions(self, state: str) -> Iterator[tuple[str, int, str]]:
        """Yield (edits, cost, state) for up to two insertions. A third would only revisit a state."""
        for count in range(3):
            yield INSERT * count, self._costs.insert * count, state
            state = expected_role(state)[0]

    def _moves_for(
        self, state: str, initial: str, defect: str | None
    ) -> Iterator[tuple]:
        for inserts, insert_cost, next_state in self._insertions(state):
            targets = {DELETE: next_state}
            if defect not in (BLANK, DUPLICATE):
                targets[REROLE] = expected_role(next_state)[0]
                if initial in TRANSITIONS[next_state]:
                    targets[KEEP] = initial
            for edit, target in targets.items():
                yield (inserts + edit).encode(), insert_cost + self._costs.of(
                    edit, defect
                ), target

    def _grow(self, parent: _Branch, edits: bytes) -> _Branch:
        parent.references += 1
        parent.children.append(_Branch(parent, bytearray(edits)))
        return parent.children[-1]

    def _release(self, branch: _Branch) -> None:
        """Prune unreferenced branches and merge a branch with its only child to keep the tree small."""
        branch.references -= 1
        while not branch.references:
            branch.parent.children.remove(branch)
            branch = branch.parent
            branch.references -= 1
        if branch.references == 1 and branch.children:
            child = branch.children.pop()
            branch.edits += child.edits
            child.parent, child.edits = branch.parent, branch.edits
            if branch is self._root:
                self._root = child
            else:
                branch.parent.children[branch.parent.children.index(branch)] = child

    def _unresolved(self, branch: _Branch | None) -> str:
        return self._unresolved(branch.parent) + branch.edits.decode() if branch else ""
