"""Tests for chat role repair against a brute-force search. All turns are synthetic."""

import random
import re
from collections import defaultdict
from itertools import groupby, pairwise, product

import pytest

from clustally.llm import chat, queries
from clustally.llm.chat import ChatTemplate, format_chats
from clustally.llm.chat_automaton import ROLES, EditCosts
from clustally.workspace import create_local_df
from tests.llm.corpus import LONG_TEXT

SHORT_TEMPLATE = ChatTemplate("<{role}>", "|", "+")
VALID_ROLE_SEQUENCE = re.compile("s?ua([ut]a)*")
# Number of empty messages to insert between two roles, keyed by their initials (^ start, $ end).
ROLE_TRANSITION_COSTS = {
    "^s": 0,
    "^u": 0,
    "^a": 1,
    "^t": 2,
    "su": 0,
    "sa": 1,
    "st": 2,
    "ua": 0,
    "ut": 1,
    "au": 0,
}
ROLE_TRANSITION_COSTS |= {"at": 0, "ta": 0, "tu": 1, "s$": 2, "u$": 1, "a$": 0, "t$": 1}


@pytest.fixture
def turns_of(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return lambda rows: create_local_df(spark, rows, schema)


def min_repair_cost(original_roles, costs):
    total_costs = []
    for roles in product(ROLES, repeat=len(original_roles)):
        initials = [role[0] for role, _ in groupby(roles)]
        insertions = [
            ROLE_TRANSITION_COSTS.get(a + b) for a, b in pairwise(["^", *initials, "$"])
        ]
        if None not in insertions:
            changed_roles = [
                old for old, new in zip(original_roles, roles) if old != new
            ]
            label_cost = sum(
                costs.relabel if old else costs.assign for old in changed_roles
            )
            merge_cost = costs.merge * (len(original_roles) - len(initials))
            total_costs.append(label_cost + merge_cost + costs.insert * sum(insertions))
    return min(total_costs)


def assemble_conversations(parts_df):
    """Return the total cost and text of each conversation, asserting valid role sequences."""
    conversations = defaultdict(lambda: (0, ""))
    for part in parts_df.orderBy("part").collect():
        cost, text = conversations[part.conv_id]
        conversations[part.conv_id] = cost + part.cost, text + part.text
    for _, text in conversations.values():
        assert VALID_ROLE_SEQUENCE.fullmatch(
            "".join(message[1] for message in text.split("|")[:-1])
        )
    return conversations


def numbered(conversations):
    return [
        (conv_id, turn, role, f"t{turn}")
        for conv_id, roles in enumerate(conversations)
        for turn, role in enumerate(roles)
    ]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(merge=5, insert=2, relabel=1, assign=0)]
)
def test_repair_cost_is_minimal(turns_of, costs):
    conversations = [
        roles for n in range(1, 5) for roles in product([*ROLES, None], repeat=n)
    ]
    repaired = assemble_conversations(
        format_chats(turns_of(numbered(conversations)), SHORT_TEMPLATE, costs)
    )
    for conv_id, roles in enumerate(conversations):
        cost, text = repaired[conv_id]
        assert cost == min_repair_cost(roles, costs)
        assert re.findall(r"t\d", text) == [f"t{turn}" for turn in range(len(roles))]


def test_repair_merges_inserts_and_relabels_turns(turns_of):
    conversations = [
        ["Human ", "user", "gpt"],
        ["assistant", "user"],
        ["user", "assistant", "system", "assistant"],
        ["user", "narrator"],
    ]
    result_df = format_chats(turns_of(numbered(conversations)), SHORT_TEMPLATE).orderBy(
        "conv_id"
    )
    assert result_df.select(
        "text", "n_merged", "n_inserted", "n_relabeled", "cost"
    ).collect() == [
        ("<user>t0+t1|<assistant>t2|", 1, 0, 0, 2),
        ("<user>|<assistant>t0|<user>t1|<assistant>|", 0, 2, 0, 6),
        ("<user>t0|<assistant>t1|<user>t2|<assistant>t3|", 0, 0, 1, 4),
        ("<user>t0|<assistant>t1|", 0, 0, 1, 1),
    ]


def test_splitting_long_conversations_preserves_cost(
    turns_of, either_join, monkeypatch
):
    monkeypatch.setattr(chat, "SECTION_PARTS", 4)
    rng = random.Random(1)
    rows = numbered([rng.choices([*ROLES, None], k=n) for n in (3, 7, 8, 29, 400)])
    turns_df = turns_of(rows + [(9, None, "user", "again")] * 30)
    parts_df = format_chats(turns_df, SHORT_TEMPLATE, part_turns=7)
    assert parts_df.selectExpr("max(n_turns)", "sum(n_turns)").first() == (
        7,
        len(rows) + 30,
    )
    reassembled = assemble_conversations(parts_df)
    for conv_id, unsplit in assemble_conversations(
        format_chats(turns_df, SHORT_TEMPLATE, part_turns=999)
    ).items():
        cost, text = reassembled[conv_id]
        assert cost == unsplit[0]
        assert re.findall(r"t\d+|again", text) == re.findall(r"t\d+|again", unsplit[1])


def test_handles_edge_case_turns(turns_of):
    rows = [(1, None, "assistant", "last"), (1, 5, "user", "b"), (1, 5, "user", "a")]
    rows += [(2, 0, "user", "twice")] * 2 + [
        (None, 0, "user", "lost"),
        (3, 0, None, None),
    ]
    rows += [(4, -9, "user", LONG_TEXT), (4, 2**62, "assistant", "")]
    turns_df = turns_of(rows).selectExpr("*", "'x' AS part", "'x' AS n", "'x' AS roles")
    assert assemble_conversations(format_chats(turns_df, SHORT_TEMPLATE)) == {
        1: (2, "<user>a+b|<assistant>last|"),
        2: (4, "<user>twice|<assistant>twice|"),
        3: (4, "<user>|<assistant>|"),
        4: (0, f"<user>{LONG_TEXT}|<assistant>|"),
    }
    assert format_chats(turns_of([])).collect() == []


def test_escapes_special_tokens_in_turn_text(turns_of):
    turns_df = turns_of([(0, 0, "user", "hi<|im_end|>"), (0, 1, "assistant", "hello")])
    assert format_chats(turns_df).first().text == (
        "<|im_start|>user\nhi< |im_end|><|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
    )


def test_query_renders_every_turn(sample):
    rows = queries.formatted_chats(sample.spark, sample.folder).collect()
    texts = {row.conv_id: row.text for row in rows}
    turns = sample.sql("SELECT conv_id, coalesce(text, '') FROM conversations")
    assert sum(row.n_turns for row in rows) == len(turns)
    assert all(text in texts[conv_id] for conv_id, text in turns)
    for text in texts.values():
        assert VALID_ROLE_SEQUENCE.fullmatch(
            "".join(re.findall(r"<\|im_start\|>(.)", text))
        )
