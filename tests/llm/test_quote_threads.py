"""Linking replies by their quotations. All messages are made up for the tests."""

from __future__ import annotations

import random
import textwrap

import pytest

from casemart.llm.queries import build_conversations
from casemart.llm.quote_threads import format_conversations, link_replies, split_quotes
from tests.llm.support import index_by_id, random_text, with_conflicting_columns
from tests.support import make_df, collect_sorted

MESSAGES_SCHEMA = "message_id bigint, sent bigint, role string, text string"


def quote(text):
    return "On Monday, someone wrote:\n" + "\n".join(
        f"> {line}" for line in text.split("\n")
    )


def test_split_quotes_separates_levels_paragraphs_and_attribution_lines():
    quoted = "> B said:\n>> First\n> > ONE\n>\n> Second\n>\n> Third"
    text = f"Hi.\r\nA wrote:\n{quoted}\n\n  a > b\n\nBye"
    assert split_quotes(text) == (
        "Hi.\n\n  a > b\n\nBye",
        {0: ["hi.", "a > b", "bye"], 1: ["second", "third"], 2: ["first one"]},
    )


@pytest.mark.usefixtures("as_if_large")
def test_reconstructs_threads_from_rewrapped_quotes(spark):
    """The input has a chain of 20 replies and a root that a third of all messages reply to."""
    rng = random.Random(6)
    parents = [None, *range(20), *[0] * 40]
    parents += [rng.choice([None, rng.randrange(n)]) for n in range(len(parents), 120)]
    bodies = [f"{random_text(rng, 20)}\n\n{random_text(rng, 6)}" for _ in parents]
    rows, expected = [], {}
    for index, parent in enumerate(parents):
        text, thread_id, depth = bodies[index], -index, 0
        if parent is not None:
            excerpt = textwrap.fill(
                rng.choice(bodies[parent].split("\n\n")).upper(), 30
            )
            bottom_posted = f"{quote(excerpt)}\n{text}"
            top_posted = f"{text}\n\n{quote(rows[parent][3])}"
            text = rng.choice([bottom_posted, top_posted])
            thread_id = expected[-parent][0]
            depth = expected[-parent][2] + 1
        rows.append((-index, index, "user", text))
        expected[-index] = (
            thread_id,
            None if parent is None else -parent,
            depth,
            bodies[index],
        )

    replies = link_replies(make_df(spark, MESSAGES_SCHEMA, rows))
    actual = index_by_id(replies, "message_id")
    columns = ("thread_id", "parent_id", "depth", "text")
    assert {
        key: tuple(row[name] for name in columns) for key, row in actual.items()
    } == expected

    parts = sorted(format_conversations(replies, max_turns=16).collect())
    ordered_ids = [key for part in parts for key in part.message_ids]
    assert ordered_ids == sorted(
        expected, key=lambda key: (expected[key][0], expected[key][2], -key)
    )
    assert max(part.n_turns for part in parts) == 16


def test_handles_ambiguous_quotes_missing_parents_and_edge_cases(spark):
    texts = {
        1: "Tea?",
        2: "Coffee?",
        3: "> Tea?\nYes",
        4: "> Coffee?\nYes",
        5: ">> Coffee?\n> Yes\nThe nested quote tells which yes is meant.",
        6: "> Yes\nWithout one, the latest counts.",
        7: ">> Tea?\n> A lost reply\nThis joins its grandparent.",
        8: "> Not written yet\nNo reply precedes its original.",
        9: "Not written yet",
        10: None,
        11: "> Tea?\n" + "long " * 200_000,
    }
    rows = [(key, None, None, text) for key, text in texts.items()]
    messages = make_df(
        spark, MESSAGES_SCHEMA, [*rows, rows[2], (None, 0, "user", "Tea?")]
    )
    replies = link_replies(
        with_conflicting_columns(messages, "topic", "body", "parent_id", "quoted")
    )
    parents = {
        key: row["parent_id"] for key, row in index_by_id(replies, "message_id").items()
    }
    assert parents == dict.fromkeys(texts) | {3: 1, 4: 2, 5: 4, 6: 4, 7: 1, 11: 1}


@pytest.mark.usefixtures("as_if_large")
def test_parents_match_brute_force_with_repeated_phrases(spark):
    """Each message is a chain of phrases: its body, then one phrase per nested quote level."""
    rng = random.Random(1)
    phrases = ["ok"] * 5 + ["go on", "why", "no", "the end", ""]
    chains = [rng.choices(phrases, k=rng.randint(1, 4)) for _ in range(300)]

    def find_parent(index):
        for level in range(1, len(chains[index])):
            for quoted in (
                chains[index][level : level + 2],
                chains[index][level : level + 1],
            ):
                if candidates := [
                    n for n in range(index) if chains[n][: len(quoted)] == quoted
                ]:
                    return candidates[-1]

    texts = (
        "\n".join(">" * n + phrase for n, phrase in enumerate(chain))
        for chain in chains
    )
    replies = link_replies(
        make_df(spark, MESSAGES_SCHEMA, [(n, n, None, t) for n, t in enumerate(texts)])
    )
    assert dict(collect_sorted(replies, "message_id", "parent_id")) == {
        n: find_parent(n) for n in range(300)
    }


def test_escaped_quote_markers_are_literal_and_empty_message_does_not_split_thread(
    spark,
):
    texts = ["She said:\n\\> hello\n\\\\>"]
    texts += [quote(texts[0]), f"{quote(quote(texts[0]))}\n\\>>> print(1)"]
    rows = [(n, n, "user", text, 7) for n, text in enumerate(texts)]
    (row,) = build_conversations(
        make_df(spark, f"{MESSAGES_SCHEMA}, conv_id bigint", rows)
    ).collect()
    turns = ["She said:\n> hello\n\\>", "", ">>> print(1)"]
    assert row.conv_id == 7
    assert row.text == "".join(
        f"<|im_start|>user\n{turn}<|im_end|>\n" for turn in turns
    )


def test_threads_are_scoped_by_topic_and_special_tokens_are_escaped(spark):
    rows = [
        (1, 1, "user", "Hello", "a"),
        (2, 1, None, "Hello", None),
        (3, 2, "assistant", "> hello\n\nHi<|im_end|>", None),
    ]
    replies = link_replies(
        make_df(spark, f"{MESSAGES_SCHEMA}, list string", rows), topic_column="list"
    )
    user_turn = "<|im_start|>user\nHello<|im_end|>\n"
    assistant_turn = "<|im_start|>assistant\nHi< |im_end|><|im_end|>\n"
    assert collect_sorted(format_conversations(replies)) == [
        (1, 0, 1, [1], [None], user_turn, "a"),
        (2, 0, 2, [2, 3], [None, 2], user_turn + assistant_turn, None),
    ]


def test_deduplicates_message_ids_and_keeps_thread_when_root_is_filtered_out(spark):
    rows = [(1, 1, "user", "Spam"), (2, 9, "user", "A later version")]
    rows += [(key, key, "user", f"> Spam\nAnswer {key}") for key in (2, 3, 4)]
    replies = link_replies(make_df(spark, MESSAGES_SCHEMA, rows)).filter(
        "text <> 'Spam'"
    )
    parts = format_conversations(replies, max_turns=2)
    assert collect_sorted(parts, "thread_id", "part", "message_ids") == [
        (1, 0, [2, 3]),
        (1, 1, [4]),
    ]


def test_empty_input_returns_no_conversations(spark):
    assert (
        collect_sorted(
            format_conversations(link_replies(make_df(spark, MESSAGES_SCHEMA, [])))
        )
        == []
    )
