"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "?!",
    "1234 5678",
    "x",
    "a\x00b",
    "\U0001f600 é \U00020000",
    "日本語のテキスト",
]
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu".split()


def words(rng: Random, num_words: int, syllables: list[str] = SYLLABLES) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def random_text(rng: Random, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(words(rng, num_words, syllables))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Return the text after ``num_edits`` random word substitutions, insertions or deletions."""
    edited_words = text.split()
    for position in sorted(
        rng.sample(range(len(edited_words)), num_edits), reverse=True
    ):
        new_word = f"w{rng.randrange(10**9)}"
        edited_words[position : position + 1] = rng.choice(
            [[new_word], [new_word, edited_words[position]], []]
        )
    return " ".join(edited_words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(rows: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns, plus one whose name needs quoting."""
    return rows.withColumns(
        {name: lit("extra") for name in [*column_names.split(), "dotted.name"]}
    )
