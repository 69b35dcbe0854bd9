"""Turning conversations into training examples, one for each reply of the assistant.

A turn is written as ``### role:``, a line break, its text and ``</turn>`` with a line break. Inside
roles and texts the control strings are replaced by backslash codes, so no message can pose as a
turn and every turn can be read back exactly. Only built-in functions are used.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    inline,
    isnull,
    length,
    lit,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from fundsift.functions.columns import with_computed
from fundsift.llm.lambdas import let, prefix_scan
from fundsift.session import get_shuffle_partitions

TURN_START = "### "
ROLE_END = ":\n"
TURN_END = "</turn>\n"
ASSISTANT = "assistant"

# The backslash is escaped first and restored last. No code has a second one, so none is ambiguous.
_TEXT_ESCAPES = {"\\": r"\b", "###": r"\h", "</turn>": r"\e"}
_ROLE_ESCAPES = _TEXT_ESCAPES | {"\n": r"\n"}

# The examples of a longer conversation, whose size grows with its square, go to several tasks.
_EXAMPLES_PER_TASK = 16


def escape(text: Column, escapes: Mapping[str, str] = _TEXT_ESCAPES) -> Column:
    """The text without any control string of the template."""
    for plain, code in escapes.items():
        text = replace(text, lit(plain), lit(code))
    return text


def unescape(text: Column, escapes: Mapping[str, str] = _TEXT_ESCAPES) -> Column:
    """The inverse of :func:`escape`."""
    for plain, code in reversed(escapes.items()):
        text = replace(text, lit(code), lit(plain))
    return text


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn of an example, as they were before formatting."""

    def turn(written: Column) -> Column:
        parts = split(substr(written, lit(len(TURN_START) + 1)), ROLE_END, 2)
        role = unescape(parts[0], _ROLE_ESCAPES)
        text = unescape(parts[1])
        return struct(role.alias("role"), text.alias("text"))

    return transform(array_remove(split(formatted, TURN_END), ""), turn)


def loss_text() -> Column:
    """What lies under an example's loss mask, unescaped."""
    return unescape(substring("text", col("loss_start") + 1, col("loss_length")))


def _build_targets(turns: Column, keep_unanswered: bool) -> Column:
    """For each example of a conversation: its number of turns, its end and its loss mask."""

    def with_ends(ends: Column) -> Column:
        def target(turn: Column, place: Column) -> Column:
            masked = when(turn["is_reply"], length(turn["body"])).otherwise(0)
            closes = lit(keep_unanswered) & (place == size(turns) - 1)
            fields = struct(
                (place + 1).alias("n_turns"),
                turn["is_reply"].alias("trainable"),
                ends[place].alias("end"),
                (ends[place] - len(TURN_END) - masked).alias("loss_start"),
                masked.alias("loss_length"),
            )
            return when(turn["is_reply"] | closes, fields)

        return array_compact(transform(turns, target))

    sizes = transform(turns, lambda turn: length(_format_turn(turn)))
    return let(prefix_scan(sizes, lambda a, b: a + b), with_ends)


def _format_turn(turn: Column) -> Column:
    return concat(
        lit(TURN_START), turn["role"], lit(ROLE_END), turn["body"], lit(TURN_END)
    )


def build_reply_examples(
    conversations: DataFrame, keep_unanswered: bool = False
) -> DataFrame:
    """One example per assistant turn: all turns up to it, with only that reply under the loss.

    Turns have ``conv_id``, ``turn``, ``role`` and ``text``. An example has its ``conv_id`` and
    ``n_turns``, its formatted ``text``, the ``loss_start`` and ``loss_length`` of its mask in code
    points from 0, ``trainable`` and ``is_last``. Turns after a conversation's last reply train
    nothing; with ``keep_unanswered`` they get a closing example that is not ``trainable``.

    A null role or text is empty. A null ``turn`` comes last, ties go by role and then text, and
    repeated rows are all turns. Rows without a ``conv_id`` form one conversation. Other columns
    are ignored, and no rows give none. A conversation's last example holds all of it, so a
    conversation has to fit in one row.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    place = struct(isnull("turn"), "turn", role.alias("role"), text.alias("text"))

    def escaped(turn: Column) -> Column:
        return struct(
            escape(turn["role"], _ROLE_ESCAPES).alias("role"),
            escape(turn["text"]).alias("body"),
            (turn["role"] == ASSISTANT).alias("is_reply"),
        )

    turns = transform(sort_array(collect_list(place)), escaped)
    gathered = conversations.groupBy("conv_id").agg(turns.alias("turns"))
    whole = with_computed(
        gathered, "targets", _build_targets(col("turns"), keep_unanswered)
    ).select(
        "conv_id",
        array_join(transform("turns", _format_turn), "").alias("formatted"),
        try_element_at("targets", lit(-1))["n_turns"].alias("last"),
        "targets",
    )
    is_long = size("targets") > _EXAMPLES_PER_TASK
    firsts = sequence(lit(1), size("targets"), lit(_EXAMPLES_PER_TASK))
    dealt = (
        whole.filter(is_long)
        .withColumn("first", explode_outer(firsts))
        .withColumn("targets", F.slice("targets", col("first"), _EXAMPLES_PER_TASK))
        .repartition(
            get_shuffle_partitions(conversations.sparkSession), "conv_id", "first"
        )
        .drop("first")
    )
    return (
        whole.filter(~is_long)
        .union(dealt)
        .select("*", inline("targets"))
        .selectExpr(
            "conv_id",
            "n_turns",
            "left(formatted, end) AS text",
            "loss_start",
            "loss_length",
            "trainable",
            "n_turns = last AS is_last",
        )
    )
