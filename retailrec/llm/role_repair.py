"""Find the minimum-cost repair that makes a sequence of chat turns valid.

A valid conversation has an optional system turn followed by alternating user and assistant turns,
starting with the user and ending with the assistant. It is modelled as a finite automaton whose
state is the role of the last turn. Each input turn is kept, relabelled or merged into the previous
turn, and empty turns may be inserted. The Viterbi algorithm finds the minimum-cost edits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT = STATES = ("start", "system", "user", "assistant")
ALLOWED_TRANSITIONS = {
    START: (USER, SYSTEM),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}

# Labels that chat datasets use for the three roles.
ROLE_ALIASES = {
    SYSTEM: ("system", "developer"),
    USER: ("user", "human", "prompter"),
    ASSISTANT: ("assistant", "gpt", "bot", "model"),
}


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each repair operation.

    Attributes:
        merge: Appending a turn to the previous one. If their roles differ, it is also relabelled.
        insert: Inserting an empty turn.
        relabel: Changing a turn's role.
        assign: Assigning a role to a turn whose role is null or unknown.
    """

    merge: int = 1
    insert: int = 2
    relabel: int = 3
    assign: int = 1

    def __post_init__(self) -> None:
        if min(self.merge, self.insert, self.relabel, self.assign) < 1:
            raise ValueError("Every repair must cost at least 1")


class Move(NamedTuple):
    """The edit for one input turn: empty turns ``inserted`` before it, and its final ``role``."""

    cost: float
    inserted: tuple[str, ...] = ()
    role: str = START
    merged: bool = False


def normalise_role(label: str | None) -> str | None:
    """Map a label to its canonical role or None, ignoring case and surrounding whitespace."""
    name = (label or "").strip().lower()
    return next(
        (role for role, aliases in ROLE_ALIASES.items() if name in aliases), None
    )


class Automaton:
    """Precomputes the best move for each input role and state pair, and finds min-cost paths."""

    def __init__(self, costs: RepairCosts) -> None:
        self._costs = costs
        self._moves = {
            input_role: [
                [self._cheapest(src, input_role, dst) for dst in STATES]
                for src in STATES
            ]
            for input_role in (None, *ROLE_ALIASES)
        }
        self._steps = {
            input_role: [[move.cost for move in row] for row in moves]
            for input_role, moves in self._moves.items()
        }

    def transfer(self, roles: Sequence[str | None]) -> list[list[float]]:
        """Return the minimum-cost matrix for a chunk of turns, indexed by start and end state."""
        cost_matrices = [self._steps[role] for role in roles]
        return [
            _viterbi_forward(cost_matrices, start)[0] for start in range(len(STATES))
        ]

    def boundaries(self, transfer_matrices: Sequence[list[list[float]]]) -> list[int]:
        """Return the state index at each chunk boundary on a conversation's minimum-cost path."""
        return self._path(transfer_matrices, STATES.index(START), None)

    def repair(
        self, roles: Sequence[str | None], start: int, end: int | None
    ) -> list[Move]:
        """Return one move per turn from state ``start`` to ``end`` (the best end state if None)."""
        path = self._path([self._steps[role] for role in roles], start, end)
        return [
            self._moves[role][src][dst] for role, src, dst in zip(roles, path, path[1:])
        ]

    def ending(self, state: str) -> Move:
        """Return the move that appends the empty turns needed to finish from ``state``."""
        inserted = next(path for path, end in _insertions(state) if end == ASSISTANT)
        return Move(self._costs.insert * len(inserted), inserted)

    def _path(
        self, cost_matrices: Sequence[list[list[float]]], start: int, end: int | None
    ) -> list[int]:
        totals, backpointers = _viterbi_forward(cost_matrices, start)
        if end is None:
            end = min(
                range(len(STATES)),
                key=lambda s: totals[s] + self.ending(STATES[s]).cost,
            )
        path = [end]
        for predecessors in reversed(backpointers):
            path.append(predecessors[path[-1]])
        return path[::-1]

    def _cheapest(self, prev_state: str, input_role: str | None, role: str) -> Move:
        costs, candidates = self._costs, [Move(math.inf)]
        label_cost = (
            0 if input_role == role else costs.relabel if input_role else costs.assign
        )
        for inserted, state in _insertions(prev_state):
            if role in ALLOWED_TRANSITIONS[state]:
                candidates.append(
                    Move(label_cost + costs.insert * len(inserted), inserted, role)
                )
        if role == prev_state != START:
            candidates.append(Move(label_cost + costs.merge, (), role, merged=True))
        return min(candidates)


def _insertions(state: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """Yield insertions of up to two empty turns with their end states; a third would only cycle."""
    inserted: tuple[str, ...] = ()
    for _ in range(3):
        yield inserted, state
        state = ALLOWED_TRANSITIONS[state][0]
        inserted += (state,)


def _viterbi_forward(
    cost_matrices: Sequence[list[list[float]]], start: int
) -> tuple[list[float], list[tuple]]:
    """Return the minimum total cost of each end state and the backpointers for each step."""
    states = range(len(STATES))
    totals, backpointers = [0.0 if state == start else math.inf for state in states], []
    for matrix in cost_matrices:
        totals, predecessors = zip(
            *(
                min((totals[src] + matrix[src][dst], src) for src in states)
                for dst in states
            )
        )
        backpointers.append(predecessors)
    return list(totals), backpointers
