"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feira.storage.frames import create_local_df

# Column names that the operators use internally. Inputs with the same column names must still work.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "whole",
    "score",
    "spans",
    "words",
    "block",
    "size",
    "found",
    "place",
    "text_hash",
    "n_tokens",
    "at",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "it's 3.14, they'll say \n\n  twice\n",
    "ÉCOLE école école İstanbul ΟΔΟΣ Straße",
    "no break em　wide   next\x85line\x1cfile   end",
    "日本語のテキスト 🙂🙂 \U00020000 ก็",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|> <|ENDOFTEXT|> <s></s>",
    "nul\x00byte " + "a" * 301 + " " + "!" * 77,
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi nu pe ra si tu vo wen"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Return rows with the edge-case texts, a very long text, a very long word, a duplicate and a null ID."""
    long_texts = [generate_text(-1, 30_000), generate_text(-4, 6000).replace(" ", "")]
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *long_texts, generate_text(-2, 90)], first_id)
    )
    return [*rows, rows[-1], (None, generate_text(-3, 20))]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names conflict with internal ones."""
    return (
        create_local_df(spark, rows, schema)
        .repartition(3)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})
    )


def to_sorted_tuples(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as sorted tuples, for order-independent comparisons that preserve duplicates."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
