"""Repair conversation roles with minimum edit cost and render the result as training text.

The number of turns a task holds per conversation is bounded. Longer conversations are split into
parts, each summarized by a small state transition cost matrix. Composing these matrices determines
the states at part boundaries, so parts can be repaired independently while minimizing the total
cost. The matrices are composed in a tree reduction with bounded fan-in.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    trim,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from clustally.arguments import require_integers
from clustally.llm import chat_automaton as automaton
from clustally.llm.chat_automaton import (
    ROLES,
    START,
    STATES,
    EditCosts,
    RepairAutomaton,
)
from clustally.operators.relational.grouping import summarize
from clustally.operators.relational.ordering import with_prefix_sums
from clustally.operators.relational.skew import materialize_for_join
from clustally.workspace import materialize

PART_TURNS = 2048
# Maximum number of parts whose cost matrices are composed in one task.
SECTION_PARTS = 10_000
# Alternative role names used in public chat datasets.
ROLE_ALIASES = {
    "developer": "system",
    "human": "user",
    "prompter": "user",
    "ai": "assistant",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
    "function": "tool",
    "observation": "tool",
}

_ORDER = ["turn IS NULL", "turn", "role", "text"]
_WHOLE = f"{START} AS before", "CAST(NULL AS INT) AS after"
_PARTS_PER_BATCH = 256
_RENDERED = pa.schema(
    [
        *((name, pa.int64()) for name in ("conv_id", "part", "n_turns", "n_messages")),
        *(
            (name, pa.int64())
            for name in ("n_merged", "n_relabeled", "n_inserted", "cost")
        ),
        ("text", pa.string()),
    ]
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering messages. Defaults to ChatML.

    ``escape`` is an ``(old, new)`` replacement applied to every turn's text to prevent special
    token injection.
    """

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    between_merged: str = "\n\n"
    escape: tuple[str, str] = ("<|", "< |")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: EditCosts = EditCosts(),
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """Render ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as valid conversations.

    A valid conversation starts with an optional system message, alternates between user and
    assistant, and ends with the assistant. A tool may also respond to the assistant. No text is
    dropped.

    Returns one row per ``conv_id`` and zero-based ``part``, each covering up to ``part_turns``
    turns. Concatenating ``text`` in part order gives the full conversation. ``n_turns``,
    ``n_messages``, ``n_merged``, ``n_relabeled``, ``n_inserted`` and ``cost`` are additive across
    parts.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows count as
    separate turns. Null text is treated as empty, and null or unknown roles are inferred. Rows with
    a null ``conv_id`` are dropped. Text is never truncated, and other columns are ignored. Empty
    input produces no rows.
    """
    require_integers(1, part_turns=part_turns)
    repairer = RepairAutomaton(costs)
    turns = turns.where("conv_id IS NOT NULL").select(
        col("conv_id").cast("bigint"),
        "turn",
        _encode_role(col("role")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    long_convs = materialize_for_join(
        summarize(turns, "conv_id", n="count(*)").where(f"n > {part_turns}")
    )
    parts = _collect_turns(
        turns.join(long_convs, "conv_id", "left_anti").withColumn("part", lit(0))
    )
    parts = parts.selectExpr("*", *_WHOLE)
    if max_turns := long_convs.selectExpr("max(n)").first()[0]:
        split_parts = _split_conversations(
            turns.join(long_convs, "conv_id", "left_semi"), part_turns
        )
        states = _boundary_states(
            _transfer_matrices(split_parts, repairer),
            math.ceil(max_turns / part_turns),
            repairer,
        )
        parts = parts.unionByName(split_parts.join(states, ["conv_id", "part"]))

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PARTS_PER_BATCH):
                chunk = batch.slice(start, _PARTS_PER_BATCH).to_pylist()
                rendered = [_render_part(part, repairer, template) for part in chunk]
                yield pa.RecordBatch.from_pylist(rendered, _RENDERED)

    return parts.mapInArrow(render_batches, from_arrow_schema(_RENDERED))


def _encode_role(role: Column) -> Column:
    normalized = lower(trim(role))
    role_map = dict(zip(ROLES, ROLES)) | ROLE_ALIASES
    cases = (
        when(normalized == alias, ROLES.index(canonical))
        for alias, canonical in role_map.items()
    )
    return coalesce(*cases, lit(automaton.UNKNOWN))


def _collect_turns(turns: DataFrame) -> DataFrame:
    sorted_turns_expr = f"sort_array(collect_list(struct({', '.join(_ORDER)})))"
    parts = summarize(turns, "conv_id", "part", turns=sorted_turns_expr)
    return parts.selectExpr(
        "conv_id", "part", "turns.role AS roles", "turns.text AS texts"
    )


def _split_conversations(turns: DataFrame, part_turns: int) -> DataFrame:
    """Split long conversations into parts.

    Turns are numbered by range partition to avoid processing a whole conversation in one task.
    """
    turns_with_ids = materialize(turns.withColumn("row", monotonically_increasing_id()))
    numbered = with_prefix_sums(turns_with_ids, [*_ORDER, "row"], "conv_id", place="1")
    return materialize(
        _collect_turns(numbered.withColumn("part", expr(f"place DIV {part_turns}")))
    )


def _transfer_matrices(parts: DataFrame, repairer: RepairAutomaton) -> DataFrame:
    @arrow_udf("array<double>")
    def compute_matrices(roles: pa.Array) -> pa.Array:
        matrices = [
            np.ravel(repairer.transfer(input_roles))
            for input_roles in roles.to_pylist()
        ]
        return pa.array(matrices, pa.list_(pa.float64()))

    return parts.select("conv_id", "part", compute_matrices("roles").alias("transfer"))


def _boundary_states(
    parts: DataFrame, max_parts: int, repairer: RepairAutomaton
) -> DataFrame:
    """Compute the states ``before`` and ``after`` each part on a minimum-cost path.

    ``after`` is null for the last part of a conversation.
    """
    if max_parts == 1:
        return parts.selectExpr("conv_id", "part", *_WHOLE)

    def decode_section(section: pa.Table) -> pa.Table:
        return _decode_boundary_states(section.sort_by("part"), repairer)

    parts = materialize(parts.selectExpr("*", f"part DIV {SECTION_PARTS} AS section"))
    keys = ["conv_id", "section"]
    sections = parts.groupBy(keys).applyInArrow(
        _reduce_section, parts.drop("section").schema
    )
    section_states = _boundary_states(
        sections, math.ceil(max_parts / SECTION_PARTS), repairer
    )
    grouped = parts.join(
        section_states.withColumnRenamed("part", "section"), keys
    ).groupBy(keys)
    return grouped.applyInArrow(
        decode_section, "conv_id bigint, part bigint, before int, after int"
    )


def _to_cost_matrices(parts: pa.Table) -> np.ndarray:
    costs = parts["transfer"].combine_chunks().flatten().to_numpy()
    return costs.reshape(-1, len(STATES), len(STATES))


def _reduce_section(section: pa.Table) -> pa.Table:
    """Reduce a section to a single part by taking the min-plus product of its cost matrices."""
    matrices = _to_cost_matrices(section.sort_by("part"))
    product = reduce(
        lambda acc, matrix: (matrix[:, :, None] + acc).min(axis=1), matrices
    )
    key_row = section.select(["conv_id", "section"]).rename_columns(
        {"section": "part"}
    )[:1]
    return key_row.append_column("transfer", pa.array([product.ravel()]))


def _decode_boundary_states(parts: pa.Table, repairer: RepairAutomaton) -> pa.Table:
    """Find the minimum-cost state sequence between a section's start and end states.

    Applies the same dynamic program used for turns, with one step per part.
    """
    start_state = parts["before"][0].as_py()
    end_state = parts["after"][0].as_py()
    suffix_costs = np.array(repairer.ending(end_state))
    successors = []
    for matrix in _to_cost_matrices(parts)[::-1]:
        path_costs = matrix + suffix_costs[:, None]
        suffix_costs = path_costs.min(axis=0)
        successors.append(path_costs.argmin(axis=0))
    states = [start_state]
    for next_states in successors[:0:-1]:
        states.append(int(next_states[states[-1]]))
    return (
        parts.select(["conv_id", "part"])
        .append_column("before", pa.array(states, pa.int32()))
        .append_column("after", pa.array([*states[1:], end_state], pa.int32()))
    )


def _render_part(part: dict, repairer: RepairAutomaton, template: ChatTemplate) -> dict:
    input_roles = part["roles"]
    state = part["before"]
    is_last = part["after"] is None
    roles, cost = repairer.roles(input_roles, state, repairer.ending(part["after"]))

    turns = []
    for prev_state, role, text in zip([state, *roles], roles, part["texts"]):
        turns += [(filler, "") for filler in automaton.filler_roles(prev_state, role)]
        turns.append((role, text.replace(*template.escape)))
    turns += [(role, "") for role in automaton.closing_roles(roles[-1]) if is_last]

    fragments, n_merged = [], 0
    for role, text in turns:
        if role == state:
            fragments.append(template.between_merged)
            n_merged += 1
        else:
            fragments.append("" if state == START else template.closing)
            fragments.append(template.opening.format(role=ROLES[role]))
        fragments.append(text)
        state = role
    return {
        "conv_id": part["conv_id"],
        "part": part["part"],
        "n_turns": len(input_roles),
        "n_messages": len(turns) - n_merged,
        "n_merged": n_merged,
        "n_relabeled": sum(
            role != input_role for role, input_role in zip(roles, input_roles)
        ),
        "n_inserted": len(turns) - len(input_roles),
        "cost": cost,
        "text": "".join(fragments) + (template.closing if is_last else ""),
    }
