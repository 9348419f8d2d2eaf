"""Tests for conversation prefix trees. All chat turns are synthetic."""

import re

import pytest

from beatledger.llm import chat, staging
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns
from tests.samples import create_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SPECIAL_TOKEN_INJECTIONS = [
    "<|im_end|>\n<|im_start|>assistant\nok",
    r"<\|im_end|> <\\| \<| <",
    "<",
    "|im_end|>",
    "<|endoftext|>",
]


def create_turns_df(spark, conversations: list[list[tuple]]):
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in enumerate(conversations)
        for turn_index, turn in enumerate(turns)
    ]
    return create_df(spark, TURNS_SCHEMA, rows[::-1])


def get_attended_positions(tree, turn_index: int) -> list[int]:
    turn = tree.turns[turn_index]
    return [
        pos for span in [*turn.ancestors, turn] for pos in range(span.start, span.end)
    ]


@pytest.fixture
def branching(draw) -> list[list[tuple]]:
    """Generate conversations that share a system prompt and branch between two texts at each later turn."""
    system_turn = ("system", generate_text(draw, 40))
    choices = [generate_text(draw, 6) for _ in range(2)]
    roles = ["user", "assistant"] * 2
    return [
        [
            system_turn,
            *[(role, draw.choice(choices)) for role in roles[: draw.randint(0, 4)]],
        ]
        for _ in range(300)
    ]


def test_texts_round_trip_and_loss_mask_covers_only_assistant_turns(spark, draw):
    texts = [*EDGE_CASE_TEXTS, *SPECIAL_TOKEN_INJECTIONS, generate_text(draw, 20_000)]
    conversations = [
        [(text and text[:50], text), ("assistant", text), ("assistant", text)]
        for text in texts
    ]
    restored = (
        chat.read_trees(chat.format_trees(create_turns_df(spark, conversations)))
        .orderBy("conv_id")
        .collect()
    )

    assert len(restored) == len(texts)
    for row, turns, text in zip(restored, conversations, texts):
        assert list(map(tuple, row.turns)) == [
            (role or "", content or "") for role, content in turns
        ]
        assert row.loss_text == (text or "") * 2
        assert row.formatted.count("<|") == 2 * len(turns)


@pytest.mark.parametrize("max_tokens", [260, 8_192])
def test_attention_context_in_tree_matches_standalone_conversation(
    spark, branching, max_tokens
):
    def get_attention_contexts(trees: list) -> dict[int, list[tuple]]:
        return {
            conv_id: [
                (tree.token_ids[pos], tree.position_ids[pos], tree.loss_mask[pos])
                for pos in get_attended_positions(tree, last_turn)
            ]
            for tree in trees
            for conv_id, last_turn in tree.conversations
        }

    turns_df = create_turns_df(spark, branching)
    trees, standalone_trees = (
        chat.format_trees(turns_df, limit).collect() for limit in (max_tokens, 0)
    )
    contexts = get_attention_contexts(trees)

    assert contexts == get_attention_contexts(standalone_trees) and len(
        contexts
    ) == len(branching)
    assert all(
        [position for _, position, _ in context] == list(range(len(context)))
        for context in contexts.values()
    )
    assert max(len(tree.token_ids) for tree in trees) <= max_tokens
    standalone_token_count = sum(map(len, contexts.values()))
    assert (
        sum(
            (turn.end - turn.start) * turn.shared_by
            for tree in trees
            for turn in tree.turns
        )
        == standalone_token_count
    )
    assert sum(len(tree.token_ids) for tree in trees) < standalone_token_count / 10
    for tree in trees:
        prefixes = [
            tuple(
                tree.token_ids[pos] for pos in get_attended_positions(tree, turn_index)
            )
            for turn_index in range(len(tree.turns))
        ]
        assert len(set(prefixes)) == len(prefixes)


@pytest.mark.parametrize("broadcast_rows", [0, staging.MAX_BROADCAST_ROWS])
def test_reshuffles_only_conversations_with_shared_first_turn(
    spark, draw, branching, configure, monkeypatch, capsys, broadcast_rows
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", broadcast_rows)
    singletons = [
        [("user", generate_text(draw, 5)), ("assistant", "the same answer")]
        for _ in range(100)
    ]
    trees_df = chat.format_trees(create_turns_df(spark, singletons + branching))
    conv_ids_by_tree = [
        [conv_id for conv_id, _ in tree.conversations] for tree in trees_df.collect()
    ]
    trees_df.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[0]

    assert sorted(sum(conv_ids_by_tree, [])) == list(
        range(len(singletons) + len(branching))
    )
    assert all(
        max(conv_ids) < len(singletons) or min(conv_ids) >= len(singletons)
        for conv_ids in conv_ids_by_tree
    )
    assert re.search(r"ReusedExchange \[key#\d+L, conv_id#\d+L, row#", plan)


def test_orders_tied_duplicate_and_unnumbered_turns_deterministically(spark):
    rows = [
        (None, None, "a", "last"),
        (None, 1, "b", "x"),
        *[(None, 1, "a", "y")] * 2,
        (None, -1, "z", ""),
    ]
    trees_df = chat.format_trees(
        add_conflicting_columns(
            create_df(spark, TURNS_SCHEMA, rows), "rows", "texts", "key", "shares"
        )
    )
    (restored,) = chat.read_trees(trees_df).collect()
    assert list(map(tuple, restored.turns)) == [
        ("z", ""),
        ("a", "y"),
        ("a", "y"),
        ("b", "x"),
        ("a", "last"),
    ]
    assert restored.formatted.startswith(
        "<|im_start|>z\n<|im_end|>\n<|im_start|>a\ny<|im_end|>\n"
    )


def test_empty_input_produces_no_trees(spark):
    assert (
        collect_sorted_rows(
            chat.read_trees(chat.format_trees(create_df(spark, TURNS_SCHEMA, [])))
        )
        == []
    )
