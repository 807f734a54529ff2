"""Tests for threading messages by quoted text. All messages are synthetic."""

import random

from airshed.llm.quotations import format_chats, thread_messages
from airshed.session import use_default_settings
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpora import with_conflicting_columns
from tests.rows import make_df

MESSAGES_SCHEMA = "message_id string, forum string, sent int, role string, text string"


def links(spark, messages):
    threaded_df = thread_messages(
        with_conflicting_columns(make_df(spark, messages, MESSAGES_SCHEMA))
    )
    return threaded_df.select(
        "message_id",
        "parent_id",
        "quote_level",
        "conversation.message_id",
        "turn",
        "text",
    )


def test_resolves_parents_from_wrapped_trimmed_and_nested_quotes(spark):
    question = "My pump is leaking at the\nleft valve. What should I do?\n\nThanks!"
    texts = {
        "ask": question,
        "tip": "On Monday, Kim wrote:\r\n> my pump is\r\n> LEAKING at the left valve.\r\n\r\nChange the seal.",
        "why": "> Kim wrote:\n>> My pump is leaking at the left valve.\n> Change the seal.\nWhich seal?\n\nThanks!",
        "aside": "Call a plumber; 2 > 1.\n\n  > What should I do?\n",
        "late": "> > Which seal?\n> A message that was lost.\nThe red one.",
    }
    messages = [
        (message_id, "pumps", sent, "user", text)
        for sent, (message_id, text) in enumerate(texts.items())
    ]
    messages += [
        ("other", "boats", 9, "user", "> Change the seal.\nNo."),
        ("early", "pumps", -1, "user", "> Thanks!"),
    ]
    expected = [
        ("ask", None, None, "ask", 0, question),
        ("tip", "ask", 1, "ask", 1, "Change the seal."),
        ("why", "tip", 1, "ask", 2, "Which seal?\n\nThanks!"),
        ("aside", "ask", 1, "aside", 0, "Call a plumber; 2 > 1."),
        ("late", "why", 2, "ask", 3, "The red one."),
        ("other", None, None, "other", 0, "No."),
        ("early", None, None, "early", 0, ""),
    ]
    assert_same_rows(links(spark, messages), expected)


def test_shared_disclaimer_does_not_link_reply_to_first_occurrence(spark):
    disclaimer = "This message is confidential and meant for its addressee alone."
    texts = {
        "a": f"Hello.\n\n{disclaimer}",
        "b": f"Yes.\n\n{disclaimer}",
        "c": f"> Yes.\n\n> {disclaimer}\nGood.",
    }
    messages = [
        (message_id, "f", sent, "user", text)
        for sent, (message_id, text) in enumerate(texts.items())
    ]
    assert {row[:2] for row in links(spark, messages).collect()} == {
        ("a", None),
        ("b", None),
        ("c", "b"),
    }


def test_parents_match_brute_force_scoring(spark):
    rng = random.Random(1)
    lines = ["x" * length for length in range(1, 13)]
    posts = [
        (rng.sample(lines, rng.randint(1, 4)), rng.sample(lines, 3)) for _ in range(120)
    ]
    messages, expected = [], set()
    for sent, (quoted_lines, body_lines) in enumerate(posts):
        messages.append(
            (
                str(sent),
                "f",
                sent,
                "user",
                "\n\n".join([*(f"> {line}" for line in quoted_lines), *body_lines]),
            )
        )
        scores = [
            (sum(map(len, set(quoted_lines) & set(candidate_lines))), i)
            for i, (_, candidate_lines) in enumerate(posts[:sent])
        ]
        score, parent_id = max(scores, default=(0, None))
        expected.add((str(sent), str(parent_id) if score else None))
    with use_default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert {row[:2] for row in links(spark, messages).collect()} == expected


def test_splits_long_thread_without_dropping_turns(spark):
    messages = [
        (f"m{n}", None, n, ("user", None)[n % 2], f"> Step {n - 1}\nStep {n}")
        for n in range(21)
    ]
    chats_df = format_chats(
        thread_messages(make_df(spark, messages, MESSAGES_SCHEMA)),
        max_turns=8,
        template="%s: %s|",
    )
    turns = [f"{('user', 'unknown')[n % 2]}: Step {n}|" for n in range(21)]
    assert "Python" not in get_physical_plan(chats_df)
    expected = [
        ("m0", part, "".join(turns[8 * part : 8 * part + 8])) for part in range(3)
    ]
    assert_same_rows(chats_df.select("first_message", "part", "text"), expected)


def test_handles_ties_nulls_duplicates_and_long_quotes(spark, nothing_is_small):
    long_text = "\n".join(f"Line {line_number}" for line_number in range(30_000))
    messages = [
        ("a", "f", 1, "user", "> Pong\nPing"),
        ("b", "f", 1, "user", "> Ping\nPong"),
        ("b", "f", 1, "user", "> Ping\nPong"),
        (None, None, None, None, None),
        ("long", "f", None, "user", long_text),
        ("echo", "f", 2, "user", "> " + long_text.replace("\n", "\n> ") + "\nÉcho 🙂"),
    ]
    expected = [
        ("a", None, None, "a", 0, "Ping"),
        ("b", "a", 1, "a", 1, "Pong"),
        (None, None, None, None, 0, ""),
        ("long", None, None, "long", 0, long_text),
        ("echo", "long", 1, "long", 1, "Écho 🙂"),
    ]
    assert_same_rows(links(spark, messages), expected)


def test_handles_empty_input(spark):
    assert (
        format_chats(thread_messages(make_df(spark, [], MESSAGES_SCHEMA))).collect()
        == []
    )
