"""Helpers for small test corpora. All texts, names, addresses and numbers are synthetic."""

import os
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from fundsift.llm.tokens import DEFAULT_TOKENIZER
from tests.support.tables import make_df

Document = tuple[int | None, str | None]

# Names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "row",
    "row_key",
    "count",
    "start",
    "end",
    "rank",
    "size",
    "high",
    "term",
    "odd.name",
)


def make_random_text(
    seed: object, num_words: int, letters: str = "aeioubdklmnrst"
) -> str:
    """Generate a text of random words, each two to eight letters long."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def make_edge_case_documents(first_id: int = 9_000) -> list[Document]:
    """Return null, empty, blank, long and non-ASCII texts, and null, duplicate and extreme ids."""
    texts = [
        None,
        "",
        " \t\n",
        "x",
        make_random_text("long", 30_000),
        "😀 Ünï\r\ncödé\x00 中文\u2003 \ufeff!",
    ]
    duplicate = (first_id - 1, make_random_text("twice", 60))
    return [
        *enumerate(texts, start=first_id),
        duplicate,
        duplicate,
        (first_id - 1, make_random_text("same id", 50)),
        (None, make_random_text("no id", 55)),
        (None, None),
        (-(2**63), make_random_text("lowest", 9)),
        (2**63 - 1, make_random_text("highest", 9)),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Build a documents DataFrame with each of ``COLLIDING_COLUMNS`` set to its own name."""
    docs = make_df(spark, rows, "doc_id bigint, text string")
    return docs.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS))


@cache
def tokenizer(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def get_token_ids(text: str | None) -> list[int]:
    """Encode the whole text directly with the tokenizer and append the EOS token id."""
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
