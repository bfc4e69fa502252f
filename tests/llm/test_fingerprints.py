"""Test that fingerprints match a reference Order MinHash and similarity decreases with edit distance."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from oddslens.llm.arrays import GOLDEN_RATIO_64, mix64, odd_multipliers, rolling_hashes
from oddslens.llm.fingerprints import (
    OrderMinHash,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.building import frame
from tests.llm.corpus import documents, edge_case_rows, generate_words, join_words


def reference_fingerprint(text, scheme):
    code_points = [ord(char) + 1 for char in text] + [0] * (
        scheme.kmer_chars - len(text)
    )
    kmers = rolling_hashes(np.array(code_points, np.uint64), scheme.kmer_chars).tolist()
    occurrences, occurrence_hashes = Counter(), []
    for kmer in kmers:
        repeat_hash = occurrences[kmer] and int(
            mix64(np.array([(kmer + occurrences[kmer]) % 2**64], np.uint64))[0]
        )
        occurrence_hashes.append(repeat_hash or kmer)
        occurrences[kmer] += 1
    for multiplier in odd_multipliers(scheme.n_slots).tolist():
        positions_by_hash = sorted(
            range(len(kmers)),
            key=lambda position: multiplier * occurrence_hashes[position] % 2**32,
        )
        slot_hash = 0
        for position in sorted(positions_by_hash[: scheme.tuple_size]):
            slot_hash = (slot_hash + kmers[position]) * GOLDEN_RATIO_64 % 2**64
        yield f"{slot_hash >> 32:08x}"


def compute_similarities(spark, text, other_texts, scheme=OrderMinHash(n_slots=512)):
    pairs_df = frame(
        spark, "a string, b string", [(text, other) for other in other_texts]
    )
    fingerprints_df = pairs_df.select(
        *[scheme.fingerprint(name).alias(name) for name in "ab"]
    )
    return [
        value
        for (value,) in fingerprints_df.select(
            fingerprint_similarity(F.col("a"), F.col("b"))
        ).collect()
    ]


@pytest.mark.parametrize("scheme", [OrderMinHash(n_slots=4), OrderMinHash(3, 4, 2)])
def test_fingerprints_match_reference_including_edge_cases(spark, scheme):
    texts = [
        "a",
        "a\0",
        "exactly8",
        "ab" * 3000,
        join_words(generate_words(1, 1500)),
        "x" * 4104,
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    actual = with_fingerprints(documents(spark, rows), scheme).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.fingerprint == "".join(reference_fingerprint(row.text or "", scheme))


def test_similarity_decreases_with_edit_distance(spark):
    text = join_words(generate_words(1, 600))
    rng = Random(0)

    def corrupt_text(edit_rate):
        return "".join("#" if rng.random() < edit_rate else char for char in text)

    other_texts = [
        *map(corrupt_text, (0, 0.003, 0.02, 0.08)),
        join_words(generate_words(2, 600)),
    ]
    similarities = compute_similarities(spark, text, other_texts)
    assert similarities == sorted(set(similarities), reverse=True)
    assert (similarities[0], similarities[-1]) == (1, 0)


def test_similarity_is_sensitive_to_kmer_order_and_repetition(spark):
    first = generate_words(1, 300)
    second = generate_words(2, 300)
    other_texts = [join_words(second, first), join_words(first, second, first, second)]
    assert compute_similarities(
        spark, join_words(first, second), other_texts
    ) == pytest.approx([0.5, 0.25], abs=0.08)
