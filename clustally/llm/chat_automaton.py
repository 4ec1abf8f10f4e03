"""Allowed role transitions and minimum-cost repair of invalid turn sequences.

The state is the role of the previous turn. Each turn either keeps its role or is relabeled. It is
then merged into the previous message if the roles match; otherwise it starts a new message, after
any empty messages needed for a valid transition. Dynamic programming finds the role sequence with
the minimum total cost.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from clustally.arguments import require_integers

ROLES = ("system", "user", "assistant", "tool")
SYSTEM, USER, ASSISTANT, TOOL = range(len(ROLES))
# Shared sentinel for the initial state and for a missing or unrecognized role.
START = UNKNOWN = len(ROLES)
STATES = range(len(ROLES) + 1)
ALLOWED_NEXT_ROLES = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, TOOL),
    TOOL: (ASSISTANT,),
}
FINAL_STATE = ASSISTANT

CostVector = list[float]


def filler_roles(state: int, role: int) -> tuple[int, ...] | None:
    """Return the fewest roles to insert between ``state`` and ``role``; ``None`` if unreachable."""
    if role == state:
        return ()
    paths = [(state,)]
    for path in paths:
        if role in ALLOWED_NEXT_ROLES[path[-1]]:
            return path[1:]
        paths += [
            (*path, next_role)
            for next_role in ALLOWED_NEXT_ROLES[path[-1]]
            if next_role not in path
        ]
    return None


def closing_roles(state: int) -> tuple[int, ...]:
    """Return the roles to append to reach the final state from ``state``."""
    return (
        () if state == FINAL_STATE else (*filler_roles(state, FINAL_STATE), FINAL_STATE)
    )


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. ``assign`` applies to turns with a missing or unknown role."""

    merge: int = 2
    insert: int = 3
    relabel: int = 4
    assign: int = 1

    def __post_init__(self) -> None:
        require_integers(0, **vars(self))


class RepairAutomaton:
    """Weighted automaton that repairs role sequences using the given edit costs."""

    def __init__(self, costs: EditCosts) -> None:
        self._closing = [costs.insert * len(closing_roles(state)) for state in STATES]
        self._arcs = [
            [self._choices(costs, input_role, state) for state in STATES]
            for input_role in STATES
        ]

    def ending(self, state: int | None) -> CostVector:
        """Return terminal costs that force a path to end in ``state``.

        If ``state`` is ``None``, return the cost of closing the conversation from each state.
        """
        if state is None:
            return self._closing
        return [0 if candidate == state else math.inf for candidate in STATES]

    def costs_ahead(
        self, input_roles: Sequence[int], terminal_costs: CostVector
    ) -> list[CostVector]:
        """Return the minimum remaining cost per state, before each turn and after the last."""
        suffix_costs = [terminal_costs]
        for role in reversed(input_roles):
            next_costs = suffix_costs[-1]
            suffix_costs.append(
                [
                    min(cost + next_costs[dst] for cost, dst in arcs)
                    for arcs in self._arcs[role]
                ]
            )
        return suffix_costs[::-1]

    def transfer(self, input_roles: Sequence[int]) -> list[CostVector]:
        """Return the minimum-cost matrix for these turns, indexed by end state then start state."""
        return [
            self.costs_ahead(input_roles, self.ending(state))[0] for state in STATES
        ]

    def roles(
        self, input_roles: Sequence[int], state: int, terminal_costs: CostVector
    ) -> tuple[list[int], float]:
        """Return the minimum-cost role sequence from ``state`` and its total cost.

        Ties are broken by deferring edits to later turns.
        """
        start_costs, *suffix_costs = self.costs_ahead(input_roles, terminal_costs)
        repaired_roles = []
        total_cost = start_costs[state]
        for role, next_costs in zip(input_roles, suffix_costs):
            *_, state = min(
                (cost + next_costs[dst], cost, dst)
                for cost, dst in self._arcs[role][state]
            )
            repaired_roles.append(state)
        return repaired_roles, total_cost

    @staticmethod
    def _choices(
        costs: EditCosts, input_role: int, state: int
    ) -> list[tuple[int, int]]:
        arcs = []
        for role in range(len(ROLES)):
            if (fillers := filler_roles(state, role)) is not None:
                label_cost = (
                    0
                    if role == input_role
                    else costs.assign if input_role == UNKNOWN else costs.relabel
                )
                transition_cost = (
                    costs.merge if role == state else costs.insert * len(fillers)
                )
                arcs.append((label_cost + transition_cost, role))
        return arcs
