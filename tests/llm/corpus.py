"""Small synthetic text corpora for tests."""

from __future__ import annotations

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import frame

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = """
    row _row record shard bucket key group node digest sketch a b window shingle count copy draw
    n_words N_TOKENS n_shingles kept kept_text repeats fingerprint score rate held_out part place
""".split()

_LOWER_CASE = str.maketrans(ascii_uppercase, ascii_lowercase)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a `(doc_id, text)` DataFrame with every `CLASHING_NAMES` column set to "mine"."""
    return with_clashing_columns(frame(spark, "doc_id bigint, text string", rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("mine")))


def generate_words(seed, n_words: int) -> list[str]:
    """Generate seeded random words that are unlikely to repeat within or across seeds."""
    rng = Random(seed)
    lengths = (rng.randint(4, 11) for _ in range(n_words))
    return ["".join(rng.choices(ascii_lowercase, k=length)) for length in lengths]


def join_words(*word_lists: list[str]) -> str:
    return " ".join(word for words in word_lists for word in words)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, a very long text, a duplicate row and a duplicate ID."""
    duplicate_text = join_words(generate_words("twice", 70))
    return [
        (-5, None),
        (-4, ""),
        (-3, " \t\r\n\x0b\x0c"),
        (-2, "Ünïcode stays ONE\x00word 🙂 İ"),
        (-1, join_words(generate_words("long", 60_000))),
        (9001, duplicate_text),
        (9001, duplicate_text),
        (9001, join_words(generate_words("same id", 70))),
        (None, duplicate_text),
        (None, join_words(generate_words("no id", 70))),
        (None, None),
    ]


def in_order(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)
