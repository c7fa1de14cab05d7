"""Test reply tree reconstruction from quoted text. All messages are synthetic."""

import random
import textwrap
from collections import defaultdict

from pyspark.sql.functions import lit

from newsloom.llm import plans, quotations
from newsloom.llm.quotations import CHAT_TEMPLATE, conversations, thread_messages
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, uses_python_udf
from tests.support import (
    assert_same_rows,
    create_df,
    load,
    records,
    session_settings,
    collect_tuples,
)

FIELDS = ("message_id", "board", "sent", "role", "text")


def create_posts_df(spark, rows: list[tuple]):
    schema = "message_id string, board string, sent int, role string, text string"
    posts_df = create_df(spark, schema, [dict(zip(FIELDS, row)) for row in rows])
    return posts_df.withColumns(
        {name: lit("mine") for name in ("number", "lines", "parent")}
    )


def quote(text: str) -> str:
    return textwrap.indent(text, "> ", lambda line: True)


def test_reconstructs_mailing_list_threads(spark):
    question = "Does the build work on ARM? I tried it twice."
    rows = [
        ("question", "dev", 1, "ann", question),
        ("elsewhere", "users", 2, "bo", f"{quote(question)}\nWrong list."),
        (
            "answer",
            "dev",
            3,
            "cy",
            "On Monday, Ann wrote:\n\n> does the BUILD\n> work on arm?\n\nYes, since May.",
        ),
        (
            "second",
            "dev",
            4,
            "di",
            "Try once more.\r\n\r\nAnn wrote:\r\n>I tried it twice.\r\n",
        ),
        (
            "thanks",
            "dev",
            5,
            "ann",
            "> Ann wrote:\n> > Does the build work on ARM?\n> Yes, since May.\nThanks! 2 > 1",
        ),
        (
            "gap",
            "dev",
            6,
            "ed",
            ">> Try once more.\n> A message that the archive lacks.\nAgreed.",
        ),
        ("too early", "dev", 0, "fa", "> Yes, since May.\nHow would I know?"),
    ]
    with session_settings(spark, {"spark.newsloom.hotKeyRows": 1}):
        threaded_df = thread_messages(create_posts_df(spark, rows))
    assert not uses_python_udf(threaded_df)
    assert_same_rows(
        threaded_df.select("message_id", "position", "depth", "reply_to", "text"),
        [
            ("question", 0, 0, None, question),
            ("answer", 1, 1, "question", "Yes, since May."),
            ("thanks", 2, 2, "answer", "Thanks! 2 > 1"),
            ("second", 3, 1, "question", "Try once more."),
            ("gap", 4, 2, "second", "Agreed."),
            ("elsewhere", 0, 0, None, "Wrong list."),
            ("too early", 0, 0, None, "How would I know?"),
        ],
    )


def test_orders_deep_and_wide_trees_depth_first(spark, monkeypatch):
    monkeypatch.setattr(quotations, "_BLOCK_MESSAGES", 7)
    rng = random.Random(0)
    children = defaultdict(list)
    rows = []
    for message_id in range(120):
        # A third of the messages reply to the first, and the last twenty form a chain.
        parent = (
            None
            if message_id < 3
            else (
                message_id - 1
                if message_id >= 100
                else rng.randrange(message_id) * (message_id % 3 > 0)
            )
        )
        quoted = (
            ""
            if parent is None
            else quote(textwrap.fill(f"{generate_text(parent, 12)}. Best wishes.", 30))
        )
        rows.append(
            (
                str(message_id),
                None,
                message_id,
                "user",
                f"{quoted}\n{generate_text(message_id, 12)}. Best wishes.",
            )
        )
        children[parent].append(message_id)

    def traverse(message_id: int, depth: int) -> list[tuple]:
        return [
            (str(message_id), depth),
            *(
                node
                for child in children[message_id]
                for node in traverse(child, depth + 1)
            ),
        ]

    parts = records(
        conversations(
            thread_messages(create_posts_df(spark, rows)), part_turns=16
        ).orderBy("thread", "part")
    )
    actual = [
        (turn["message_id"], turn["depth"])
        for part in parts
        for turn in part["messages"]
    ]
    assert actual == [node for root in children[None] for node in traverse(root, 0)]
    assert max(len(part["messages"]) for part in parts) == 16 and not any(
        "\n>" in part["text"] for part in parts
    )


def test_long_common_footer_does_not_affect_parent_matching(spark):
    texts = [
        (
            f"Is it on model {n}? {generate_text(99, 50)}."
            if n < 20
            else f"{generate_text(n, 8)}."
        )
        for n in range(30)
    ]
    rows = [(f"q{n}", "dev", n, "ann", text) for n, text in enumerate(texts)]
    rows += [
        (f"r{n}", "dev", 30 + n, "bo", f"{quote(text)}\nYes.")
        for n, text in enumerate(texts)
    ]
    replies_df = thread_messages(create_posts_df(spark, rows)).filter(
        "reply_to IS NOT NULL"
    )
    assert_same_rows(
        replies_df.select("message_id", "reply_to"),
        [(f"r{n}", f"q{n}") for n in range(30)],
    )


def test_boilerplate_quote_links_match_brute_force_scoring(
    spark, monkeypatch, nothing_fits
):
    monkeypatch.setattr(quotations, "_BLOCK_MESSAGES", 17)
    rng = random.Random(1)
    boilerplate = [letter * (1 + i % 5) for i, letter in enumerate("abcdefghijklmnop")]
    bodies, rows, expected = [], [], []
    for message_id in range(200):
        quoted = {*rng.sample(boilerplate, rng.randint(1, 5)), f"n{rng.randrange(400)}"}
        score, parent = max(
            ((sum(map(len, quoted & body)), n) for n, body in enumerate(bodies)),
            default=(0, None),
        )
        expected.append((str(message_id), str(parent) if score else None))
        bodies.append({*rng.sample(boilerplate, rng.randint(1, 5)), f"n{message_id}"})
        text = f"> {'. '.join(sorted(quoted))}. {min(quoted).upper()}!\n{'. '.join(sorted(bodies[-1]))}."
        rows.append((str(message_id), "dev", message_id, "user", text))
    assert_same_rows(
        thread_messages(create_posts_df(spark, rows)).select("message_id", "reply_to"),
        expected,
    )


def test_handles_edge_case_rows(spark):
    rows = [(str(n), "b", 1, None, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None,) * 5,
        ("reply", "b", 2, "user", f"{'>' * 5000} x\n{quote(EDGE_CASE_TEXTS[-1])}"),
    ]
    threaded_df = thread_messages(create_posts_df(spark, rows * 2))
    expected_roots = [
        (str(n), None, (text or "").replace("\r\n", "\n").strip("\n"))
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert_same_rows(
        threaded_df.select("message_id", "reply_to", "text"),
        [*expected_roots, (None, None, ""), ("reply", "6", "")],
    )
    assert (CHAT_TEMPLATE % ("user", "x"),) in collect_tuples(
        conversations(threaded_df).select("text")
    )
    assert conversations(thread_messages(create_posts_df(spark, []))).isEmpty()


def test_chats_without_quotes_are_unchanged(spark, small_data):
    expected = defaultdict(str)
    for turn in sorted(
        load(small_data, "conversations"), key=lambda turn: turn["turn"]
    ):
        expected[turn["conv_id"]] += CHAT_TEMPLATE % (turn["role"], turn["text"])
    assert_same_rows(
        plans.chat_conversations(spark, small_data).select("board", "text"),
        expected.items(),
    )
