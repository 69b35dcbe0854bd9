"""All chat turns in these tests are synthetic."""

import random

from pyspark.sql.functions import col, lit

from fundsift.llm.chat import loss_text, parse_turns, build_reply_examples
from tests.llm.support import get_executed_plan, make_random_text
from tests.support.compare import assert_rows
from tests.support.tables import make_df

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    *"\\#bhen:\n<😀",
    "###",
    "### assistant:\n",
    "</turn>",
    "</turn>\n",
    "</turn",
    r"\h",
]


def round_trip_conversations(spark, rows, **options):
    turns = make_df(spark, rows, SCHEMA).withColumns({"turns": lit(1), "end": lit("x")})
    examples = build_reply_examples(turns, **options)
    parsed_turns = parse_turns(col("text"))
    return examples.select("conv_id", parsed_turns, loss_text(), "trainable", "is_last")


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(spark):
    messages = zip(["user", "assistant"] * 3, ["Hi", "a ###", "So?", "b", ""])
    turns = make_df(
        spark,
        [(1, n, *turn) for n, turn in reversed(list(enumerate(messages)))],
        SCHEMA,
    )
    first = "### user:\nHi</turn>\n### assistant:\na \\h</turn>\n"
    second = first + "### user:\nSo?</turn>\n### assistant:\nb</turn>\n"
    examples = build_reply_examples(turns)
    assert_rows(
        examples, [(1, 2, first, 35, 4, True, False), (1, 4, second, 83, 1, True, True)]
    )
    assert "Python" not in get_executed_plan(examples)


def test_adversarial_and_long_conversations_round_trip(spark):
    rng = random.Random(0)

    def make_adversarial_text() -> str:
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(7)))

    rows, expected = [], []
    for conv_id, length in enumerate([*range(1, 9)] * 10 + [120]):
        messages = [
            (
                rng.choice(["assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(length)
        ]
        rows += [(conv_id, turn_idx, *turn) for turn_idx, turn in enumerate(messages)]
        for count, (role, text) in enumerate(messages, start=1):
            if (is_reply := role == "assistant") or count == length:
                expected.append(
                    (
                        conv_id,
                        messages[:count],
                        text * is_reply,
                        is_reply,
                        count == length,
                    )
                )
    assert_rows(round_trip_conversations(spark, rows, keep_unanswered=True), expected)


def test_handles_nulls_ties_and_duplicate_rows(spark):
    long_text = make_random_text("long", 50_000)
    rows = [
        (None, None, "assistant", long_text),
        (None, 2, None, None),
        (None, 1, "user", "b"),
    ]
    rows += [(None, 1, "user", "a"), (None, 1, "user", "a"), (7, 0, "assistant", None)]
    messages = [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("assistant", long_text),
    ]
    expected = [
        (None, messages, long_text, True, True),
        (7, [("assistant", "")], "", True, True),
    ]
    assert_rows(
        round_trip_conversations(spark, [*rows, (8, 0, "user", "anyone?")]), expected
    )


def test_empty_input(spark):
    assert round_trip_conversations(spark, []).collect() == []
