"""Minimum-cost repair of chat role sequences, using dynamic programming over a finite automaton.

The state is the role of the previous turn. Each input turn is a transition: it either starts a new
turn, preceded by empty turns if its role cannot follow directly, or is merged into the previous turn.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

START_STATE = "<start>"

# Allowed role transitions, and common role aliases in chat datasets.
_ROLE_TRANSITIONS = {
    START_STATE: ("user", "system"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant",),
}
_ROLE_ALIASES = {
    "human": "user",
    "bot": "assistant",
    "model": "assistant",
    "function": "tool",
}

type CostMatrix = Sequence[Sequence[float]]


class RepairAction(NamedTuple):
    """The repair applied to one turn, including the roles of any empty turns inserted before it."""

    cost: float
    inserted: Sequence[str] = ()
    is_merged: bool = False
    is_relabelled: bool = False


@dataclass(frozen=True)
class TurnAutomaton:
    """Defines the valid role sequences and the integer costs of merging, inserting and relabelling turns."""

    followers: Mapping[str, Sequence[str]] = field(
        default_factory=_ROLE_TRANSITIONS.copy
    )
    final_roles: Sequence[str] = ("assistant",)
    aliases: Mapping[str, str] = field(default_factory=_ROLE_ALIASES.copy)
    merge_cost: int = 2
    insert_cost: int = 4
    relabel_cost: int = 5

    @cached_property
    def states(self) -> list[str]:
        """All states, with ``START_STATE`` at index 0."""
        return list(
            dict.fromkeys(
                [
                    START_STATE,
                    *(role for roles in self.followers.values() for role in roles),
                ]
            )
        )

    def role_of(self, name: str | None) -> str | None:
        """Return the canonical role for ``name``, ignoring case and surrounding whitespace, or None if unknown."""
        name = (name or "").strip().lower()
        role = self.aliases.get(name, name)
        return role if role in self.states[1:] else None

    @cached_property
    def moves(self) -> dict[str | None, list[list[RepairAction]]]:
        """The minimum-cost repair action, indexed by input role, source state and target state."""
        return {
            input_role: [
                [
                    self._move(input_role, from_state, to_state)
                    for to_state in self.states
                ]
                for from_state in self.states
            ]
            for input_role in [None, *self.states[1:]]
        }

    @cached_property
    def costs(self) -> dict[str | None, CostMatrix]:
        return {
            input_role: [[action.cost for action in row] for row in rows]
            for input_role, rows in self.moves.items()
        }

    @cached_property
    def endings(self) -> list[RepairAction]:
        """For each state, the action that appends the empty turns needed to reach a final role."""

        def build_ending(state: str) -> RepairAction:
            paths = [
                path
                for role, path in self._ways_from(state).items()
                if role in self.final_roles
            ]
            path = (
                () if state in self.final_roles else min(paths, key=len, default=None)
            )
            return (
                RepairAction(math.inf)
                if path is None
                else RepairAction(self.insert_cost * len(path), path)
            )

        return [build_ending(state) for state in self.states]

    def best_states(
        self,
        step_costs: Sequence[CostMatrix],
        start_state: int = 0,
        end_state: int | None = None,
    ) -> list[int]:
        """Return the minimum-cost (Viterbi) state path, including the start. Ties go to the lowest state index.

        If ``end_state`` is None, the path cost includes the cost of reaching a final role.
        """
        totals = self.totals(step_costs, start_state)
        if end_state is None:
            end_state = _find_min_cost_state(
                totals[-1], [ending.cost for ending in self.endings]
            )
        states = [end_state]
        for prev_totals, costs in zip(
            reversed(totals[:-1]), reversed(step_costs), strict=True
        ):
            states.append(
                _find_min_cost_state(prev_totals, [row[states[-1]] for row in costs])
            )
        return states[::-1]

    def totals(
        self, step_costs: Sequence[CostMatrix], start_state: int
    ) -> list[list[float]]:
        """Return the minimum cumulative cost of reaching each state, initially and after each step."""
        totals = [
            [
                0 if state == start_state else math.inf
                for state in range(len(self.states))
            ]
        ]
        for costs in step_costs:
            candidate_costs = (
                [total + cost for cost in row]
                for total, row in zip(totals[-1], costs, strict=True)
            )
            totals.append(list(map(min, *candidate_costs)))
        return totals

    def _move(
        self, input_role: str | None, from_state: str, to_state: str
    ) -> RepairAction:
        is_relabelled = to_state != input_role
        relabel_cost = self.relabel_cost * is_relabelled
        candidates = [RepairAction(math.inf)]
        if from_state == to_state != START_STATE:
            candidates.append(
                RepairAction(relabel_cost + self.merge_cost, (), True, is_relabelled)
            )
        if path := self._ways_from(from_state).get(to_state):
            candidates.append(
                RepairAction(
                    relabel_cost + self.insert_cost * (len(path) - 1),
                    path[:-1],
                    False,
                    is_relabelled,
                )
            )
        return min(candidates, key=lambda action: action.cost)

    def _ways_from(self, state: str) -> dict[str, tuple[str, ...]]:
        """Return the shortest non-empty path from ``state`` to each reachable role, using breadth-first search."""
        paths, frontier = {}, [(state, ())]
        for role, path in frontier:
            for next_role in self.followers.get(role, ()):
                if next_role not in paths:
                    paths[next_role] = (*path, next_role)
                    frontier.append((next_role, paths[next_role]))
        return paths


def _find_min_cost_state(totals: Sequence[float], costs: Sequence[float]) -> int:
    return min(range(len(totals)), key=lambda state: totals[state] + costs[state])
