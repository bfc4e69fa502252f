"""Test the vectorized text helpers against plain Python on arbitrary text."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddslens.llm.batches import iter_balanced_batches
from oddslens.llm.words import LOWER_CASE, NO_PUNCTUATION, VERBATIM, TokenizedTexts
from tests.llm.corpus import ascii_lower, words_of

TEXTS = st.lists(st.text("aaaaAZ09_.` \t\n\x0b\x00\x7fé 🙂", max_size=60), max_size=6)
FAST_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@pytest.mark.parametrize(
    ("rule", "split"),
    [
        (VERBATIM, words_of),
        (LOWER_CASE, lambda text: words_of(ascii_lower(text))),
        (
            NO_PUNCTUATION,
            lambda text: re.findall("[0-9a-z\x80-\U0010ffff]+", ascii_lower(text)),
        ),
    ],
)
@FAST_SETTINGS
@given(texts=TEXTS, width=st.integers(1, 7))
def test_tokens_match_reference_and_shingle_hashes_are_one_to_one(
    rule, split, texts, width
):
    words = TokenizedTexts(pa.array(["skipped", *texts])[1:], rule)
    expected = list(map(split, texts))
    assert words.counts.tolist() == list(map(len, expected))
    assert words.spelled(np.arange(len(words))).to_pylist() == sum(expected, [])

    shingles = [
        tuple(w[i : i + width]) for w in expected for i in range(len(w) - width + 1)
    ]
    hashes = words.shingles(width)[1].tolist()
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)] + [
        "a\0",
        "a\0\0",
        "a",
    ]
    assert len(set(TokenizedTexts(pa.array(variants), VERBATIM).hashes)) == len(
        variants
    )


def test_batches_are_balanced_and_preserve_all_texts():
    texts = [None, "x" * 500, *["y" * 9] * 50, ""]
    batches = [
        batch.to_pylist() for batch in iter_balanced_batches(pa.array(texts), 100)
    ]
    assert sum(batches, []) == [text or "" for text in texts]
    assert all(len("".join(batch[:-1])) <= 100 for batch in batches)
