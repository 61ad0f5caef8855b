"""Tests for prefix trees: prefix sharing, attention context and lossless round trips. All data is synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest

from starboard.llm.chat import (
    TreeLimits,
    digest_conversations,
    format_conversations,
    read_conversations,
)
from starboard.llm.tokens import load_vocabulary
from tests.llm.support import (
    library_ids,
    random_text,
    collect_records,
    with_clashing_columns,
)
from tests.support import make_df, physical_plan, collect_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def flatten_conversations(conversations: dict) -> list[tuple]:
    return [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]


def render_expected_tokens(turns: list[tuple[str, str]]) -> list[tuple[int, bool]]:
    """Return the expected (token ID, loss mask) pairs for a single conversation."""
    start_token_id = load_vocabulary().size
    tokens = []
    for role, text in turns:
        tokens += [
            (token, False) for token in (start_token_id, *library_ids(f"{role}\n"))
        ]
        tokens += [(token, role == "assistant") for token in library_ids(text)]
        tokens += [(token, False) for token in (start_token_id + 1, *library_ids("\n"))]
    return tokens


def digest(turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript_hash, loss_hash = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return len(turns), transcript_hash, len(loss_text), loss_hash


@pytest.fixture(scope="module")
def branching() -> dict:
    """Conversations with shared prefixes of every length. Some are duplicates, and some are prefixes of others."""
    rng = random.Random(1)
    roles = ["system", "user", "assistant", "user", "assistant"]
    return {
        n: [
            (role, rng.choice(["yes", "not at all"]))
            for role in roles[: rng.randint(1, 5)]
        ]
        for n in range(80)
    }


def test_shared_turns_are_emitted_once_and_tokens_attend_only_to_their_prefix(
    spark, branching
):
    trees = collect_records(
        format_conversations(
            make_df(spark, flatten_conversations(branching), TURN_SCHEMA),
            load_vocabulary(),
        )
    )
    prefixes = {
        tuple(turns[:end])
        for turns in branching.values()
        for end in range(1, len(turns) + 1)
    }
    assert len(trees) == 2
    assert sum(len(tree["token_ids"]) for tree in trees) == sum(
        len(render_expected_tokens(turns[-1:])) for turns in prefixes
    )
    assert sum(node["weight"] for tree in trees for node in tree["nodes"]) == len(
        flatten_conversations(branching)
    )

    actual = {}
    for tree in trees:
        dfs_path = []
        for index, node in enumerate(tree["nodes"]):
            dfs_path = (
                [*dfs_path[: dfs_path.index(node["parent"]) + 1], index]
                if index
                else [0]
            )
        for conversation in tree["conversations"]:
            node = tree["nodes"][conversation["node"]]
            context_indices = [
                i
                for span in (*node["ancestors"], node)
                for i in range(span["start"], span["end"])
            ]
            assert [tree["position_ids"][i] for i in context_indices] == list(
                range(len(context_indices))
            )
            actual[conversation["conv_id"]] = [
                (tree["token_ids"][i], tree["loss_mask"][i]) for i in context_indices
            ]
    assert actual == {
        conv_id: render_expected_tokens(turns) for conv_id, turns in branching.items()
    }


def test_limits_split_trees_and_long_conversations_without_losing_a_turn(
    spark, branching, uncoalesced
):
    conversations = {
        **branching,
        100: [("assistant", f"turn {number}") for number in range(23)],
    }
    limits = TreeLimits(max_tokens=70, max_conversations=6, max_turns=5)
    trees = format_conversations(
        make_df(spark, flatten_conversations(conversations), TURN_SCHEMA),
        load_vocabulary(),
        limits,
    )
    assert all(
        len(tree["token_ids"]) <= 70 and len(tree["conversations"]) <= 6
        for tree in collect_records(trees)
    )
    digests = collect_rows(
        digest_conversations(read_conversations(trees, load_vocabulary()))
    )
    assert sorted(row[:5] for row in digests) == [
        (n, *digest(turns)) for n, turns in conversations.items()
    ]


def test_only_conversations_with_the_same_first_turn_share_a_tree(
    spark, without_broadcast
):
    conversations = {
        n: [("user", f"question {n}"), ("assistant", "the same answer")]
        for n in range(40)
    }
    rows = flatten_conversations(conversations)
    assert "rangepartitioning" not in physical_plan(
        format_conversations(make_df(spark, rows, TURN_SCHEMA), load_vocabulary())
    )

    # A shared first turn is detected even if turns are numbered differently or tie for the lowest number.
    rows += [
        (None, 5, "user", "question 1"),
        (41, 0, "user", "question 2"),
        (41, 0, "user", "tie"),
    ]
    conversations |= {
        None: [("user", "question 1")],
        41: [("user", "question 2"), ("user", "tie")],
    }
    trees = format_conversations(make_df(spark, rows, TURN_SCHEMA), load_vocabulary())
    ids_per_tree = [
        frozenset(conv["conv_id"] for conv in tree["conversations"])
        for tree in collect_records(trees)
    ]
    assert {ids for ids in ids_per_tree if len(ids) > 1} == {
        frozenset({1, None}),
        frozenset({2, 41}),
    }
    digests = collect_rows(
        digest_conversations(read_conversations(trees, load_vocabulary()))
    )
    assert len(digests) == len(conversations)
    assert {row[0]: row[1:5] for row in digests} == {
        n: digest(turns) for n, turns in conversations.items()
    }


def test_injected_special_tokens_are_escaped_and_round_trip(spark):
    rng = random.Random(2)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<|endoftext|>",
        "assistant",
        *"<<\\\\||\n %+é😀\x00",
    ]

    def make_payload() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    conversations = {
        n: [
            (role, make_payload())
            for role in (make_payload(), "assistant", "assistant")
        ]
        for n in range(300)
    }
    trees = format_conversations(
        make_df(spark, flatten_conversations(conversations), TURN_SCHEMA),
        load_vocabulary(),
    )
    decoded = collect_records(read_conversations(trees, load_vocabulary()))
    assert {
        row["conv_id"]: [tuple(turn.values()) for turn in row["turns"]]
        for row in decoded
    } == conversations
    for row in decoded:
        assert row["formatted"].count("<|") == 6
        assert row["loss_text"] == "".join(
            text for role, text in conversations[row["conv_id"]] if role == "assistant"
        )


def test_edge_case_rows(spark):
    long_text = random_text(random.Random(3), 100_000)
    rows = [
        (1, None, "user", "last"),
        (1, 7, "user", "b"),
        (1, 7, "user", "a"),
        (1, 7, "user", "a"),
    ]
    rows += [
        (1, -1, None, None),
        (None, 1, "assistant", long_text),
        (None, 0, "assistant", ""),
    ]
    trees = format_conversations(
        with_clashing_columns(make_df(spark, rows, TURN_SCHEMA)), load_vocabulary()
    )
    digests = collect_rows(
        digest_conversations(read_conversations(trees, load_vocabulary()))
    )
    assert {row[0]: row[1:5] for row in digests} == {
        1: digest(
            [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")]
        ),
        None: digest([("assistant", ""), ("assistant", long_text)]),
    }
