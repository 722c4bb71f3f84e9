"""Render conversations as training text after a minimum-cost repair of their role sequence.

Conversations too long for one task are split into parts. Each part is summarized by a small matrix
of costs from every start state to every end state. These matrices determine the states at the part
boundaries, so parts can be repaired in parallel while the overall repair remains optimal.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from flowsentry.llm.frames import prepare_workers
from flowsentry.llm.role_repair import TurnAutomaton
from flowsentry.operators.frames import (
    broadcast_if_small,
    extend,
    materialise,
    aggregate_by,
)
from flowsentry.operators.ranking import with_running_totals

MAX_TURNS_PER_PART = 4096

_TURN_ORDER = ("is_unnumbered", "turn", "role", "text")
_SORTED_TURNS_EXPR = f"sort_array(collect_set(struct({', '.join(_TURN_ORDER)})))"
_RENDERED_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "roles": pa.list_(pa.string()),
        "trained_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        **dict.fromkeys(
            ["n_turns", "n_merged", "n_relabelled", "n_inserted", "cost"], pa.int64()
        ),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Format for rendering turns. ``escapes`` are applied to turn text to prevent special-token injection."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    merge_separator: str = "\n\n"
    escapes: Sequence[tuple[str, str]] = (("<|", "< |"),)
    trained_role: str = "assistant"


def format_chats(
    turns_df: DataFrame,
    automaton: TurnAutomaton = TurnAutomaton(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Repair and render rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns one row per ``conv_id`` and ``part``. A conversation of up to ``part_turns`` turns has only
    part 0; for a longer one, concatenate ``text`` in part order. ``roles`` lists the roles of the turns
    that start in a part, and ``trained_spans`` the code point ranges written by the trained role. ``n_turns``
    counts input turns; ``n_merged``, ``n_relabelled``, ``n_inserted`` and ``cost`` summarize the repairs.

    Turns are ordered by number (nulls last), then by role and text. Duplicate rows count once. Null text is
    treated as empty, null or unknown roles are relabelled, and rows with a null id form one conversation.
    """
    prepare_workers(turns_df.sparkSession)
    turns_df = turns_df.selectExpr(
        "struct(conv_id) AS chat",
        "turn IS NULL AS is_unnumbered",
        "turn",
        "role",
        "text",
    )
    counts_df = aggregate_by(turns_df, ["chat"], n_turns="count(*)")
    long_chats_df = broadcast_if_small(
        materialise(counts_df.where(f"n_turns > {part_turns}").select("chat"))
    )
    short_chats_df = aggregate_by(
        turns_df.join(long_chats_df, "chat", "left_anti"),
        ["chat"],
        turns=_SORTED_TURNS_EXPR,
    )
    parts_df = extend(
        short_chats_df, part="0", first="0", last="CAST(NULL AS INT)"
    ).unionByName(
        _split_conversations(
            turns_df.join(long_chats_df, "chat", "left_semi"), automaton, part_turns
        )
    )
    render_udf = _make_arrow_udf(
        partial(_render_chat, automaton, template), _RENDERED_ARROW_TYPE
    )
    rendered_df = parts_df.withColumn(
        "rendered", render_udf("turns.role", "turns.text", "first", "last")
    )
    return rendered_df.select("chat.conv_id", "part", "rendered.*")


def _split_conversations(
    turns_df: DataFrame, automaton: TurnAutomaton, part_turns: int
) -> DataFrame:
    """Split long conversations into parts with ``first`` and ``last`` states; the final ``last`` is unconstrained."""

    def compute_cost_matrix(names: list[str | None]) -> list[list[float]]:
        step_costs = [automaton.costs[automaton.role_of(name)] for name in names]
        return [
            automaton.totals(step_costs, first)[-1]
            for first in range(len(automaton.states))
        ]

    numbered_df = with_running_totals(
        turns_df.distinct(), ["chat"], _TURN_ORDER, turn_no="1"
    )
    parts_df = aggregate_by(
        extend(numbered_df, part=f"int((turn_no - 1) DIV {part_turns})"),
        ["chat", "part"],
        turns=_SORTED_TURNS_EXPR,
    )
    parts_df = materialise(parts_df)
    costs_col = _make_arrow_udf(compute_cost_matrix, pa.list_(pa.list_(pa.float64())))(
        "turns.role"
    )
    steps_expr = "sort_array(collect_list(struct(part, costs)))"
    chat_costs_df = aggregate_by(
        parts_df.withColumn("costs", costs_col), ["chat"], steps=steps_expr
    )
    states_col = _make_arrow_udf(automaton.best_states, pa.list_(pa.int32()))(
        "steps.costs"
    )
    boundary_expr = "struct(i AS part, state AS first, if(i + 2 < size(states), states[i + 1], NULL) AS last)"
    boundary_states_df = chat_costs_df.select(
        "chat", states_col.alias("states")
    ).selectExpr(
        "chat",
        f"inline(transform(slice(states, 1, size(states) - 1), (state, i) -> {boundary_expr}))",
    )
    return parts_df.join(boundary_states_df, ["chat", "part"])


def _make_arrow_udf(row_func, result_type: pa.DataType):
    """Wrap a row-wise Python function as an Arrow UDF."""

    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(*columns, strict=True)
        return pa.array(
            [row_func(*(value.as_py() for value in row)) for row in rows], result_type
        )

    return F.arrow_udf(apply, from_arrow_type(result_type))


def _render_chat(
    automaton: TurnAutomaton,
    template: ChatTemplate,
    names: list,
    texts: list,
    first: int,
    last: int | None,
) -> dict:
    roles = [automaton.role_of(name) for name in names]
    states = automaton.best_states(
        [automaton.costs[role] for role in roles], first, last
    )
    transitions = [
        automaton.moves[role][src][dst]
        for role, (src, dst) in zip(roles, pairwise(states), strict=True)
    ]
    writer = _ChatWriter(template, automaton.states[first] if first else None)
    for transition, state, text in zip(transitions, states[1:], texts, strict=True):
        if transition.is_merged:
            writer.add(template.merge_separator)
        else:
            writer.open_turns([*transition.inserted, automaton.states[state]])
        writer.say(text or "")
    if last is None:
        transitions.append(automaton.endings[states[-1]])
        writer.open_turns(transitions[-1].inserted)
        writer.add(template.closing)
    return {
        "text": "".join(writer.pieces),
        "roles": writer.roles,
        "trained_spans": writer.trained_spans,
        "n_turns": len(roles),
        "n_merged": sum(transition.is_merged for transition in transitions),
        "n_relabelled": sum(transition.is_relabelled for transition in transitions),
        "n_inserted": sum(len(transition.inserted) for transition in transitions),
        "cost": sum(transition.cost for transition in transitions),
    }


class _ChatWriter:
    """Accumulates the rendered text of one part. ``speaker`` is the role of the currently open turn."""

    def __init__(self, template: ChatTemplate, speaker: str | None):
        self.pieces: list[str] = []
        self.roles: list[str] = []
        self.trained_spans: list[tuple[int, int]] = []
        self._template = template
        self._speaker = speaker
        self._n_chars = 0

    def add(self, fragment: str) -> None:
        self.pieces.append(fragment)
        self._n_chars += len(fragment)

    def open_turns(self, roles: Sequence[str]) -> None:
        for role in roles:
            if self._speaker:
                self.add(self._template.closing)
            self.add(self._template.opening.format(role=role))
            self.roles.append(role)
            self._speaker = role

    def say(self, text: str) -> None:
        for marker, replacement in self._template.escapes:
            text = text.replace(marker, replacement)
        if text and self._speaker == self._template.trained_role:
            self.trained_spans.append((self._n_chars, self._n_chars + len(text)))
        self.add(text)
