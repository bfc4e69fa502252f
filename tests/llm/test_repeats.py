"""Test repeated passage detection against a brute-force lookup of every sliding window."""

import math
from random import Random

import pytest

from oddslens.llm import shards
from oddslens.llm.repeats import remove_repeats, with_repeats
from tests.comparing import to_sorted_rows
from tests.llm.corpus import (
    documents,
    in_order,
    edge_case_rows,
    generate_words,
    join_words,
    words_of,
)


def brute_force_remove_repeats(rows, width):
    docs = [
        (math.inf if doc_id is None else doc_id, words_of(text))
        for doc_id, text in rows
    ]
    first_seen = {}
    for sort_key, words in sorted(docs):
        for i in range(len(words) - width + 1):
            first_seen.setdefault(" ".join(words[i : i + width]), sort_key)
    for (doc_id, _), (sort_key, words) in zip(rows, docs):
        starts = range(len(words) - width + 1)
        repeat_starts = [
            i for i in starts if first_seen[" ".join(words[i : i + width])] < sort_key
        ]
        removed = {i + offset for i in repeat_starts for offset in range(width)}
        yield doc_id, len(words), len(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


@pytest.mark.parametrize(("width", "relayed"), [(1, False), (7, True), (50, False)])
def test_removal_matches_brute_force_at_any_offset_and_on_edge_cases(
    spark, monkeypatch, width, relayed
):
    if relayed:
        monkeypatch.setattr(shards, "_MAX_FAN_OUT", 2)
    rng = Random(width)
    source_words = generate_words("source", 6 * width)

    def sample_passage():
        start = rng.randrange(len(source_words))
        return source_words[start : start + rng.randint(width - 2, 2 * width)]

    texts = [
        join_words(
            generate_words(i, i % 60),
            sample_passage(),
            sample_passage(),
            generate_words(-i, i % 3),
        )
        for i in range(150)
    ]
    for offset in range(width + 1):
        passage = generate_words(f"pair {offset}", width)
        texts += [
            join_words(generate_words(f"lead {offset}", offset), passage),
            join_words(["x"], passage, ["y"]),
        ]
    texts += [
        join_words(["again"] * n) for n in (width - 1, 3 * width, width, width + 1)
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows()]
    result_rows = with_repeats(
        documents(spark, rows), width, shard_bytes=20_000
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words_of(row.kept_text))
        for row in result_rows
    ]
    assert in_order(actual) == in_order(brute_force_remove_repeats(rows, width))
    assert all(
        sum(span.n_words for span in row.repeats) == row.n_removed
        for row in result_rows
    )
    assert {(row.shard, row.bucket) for row in result_rows} == {("mine", "mine")}


def test_repeat_spans_are_maximal_and_reference_source_document(spark):
    first = generate_words(1, 120)
    second = generate_words(2, 50)
    combined_text = join_words(["a"], first[7:], ["b"], second)
    rows = [(1, join_words(first)), (2, join_words(second)), (3, combined_text)]
    (combined_row,) = (
        with_repeats(documents(spark, rows)).filter("doc_id = 3").collect()
    )
    assert list(map(tuple, combined_row.repeats)) == [(1, 113, 1), (115, 50, 2)]


def test_remove_repeats_preserves_whitespace_and_other_columns(spark):
    passage = join_words(generate_words(1, 50))
    rows = [(1, passage), (2, f" Title\n\n{passage}\nThe  end.\n"), (3, passage)]
    docs = documents(spark, [*rows, (4, None), (5, " ")])
    deduplicated_df = remove_repeats(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_rows(deduplicated_df, "doc_id", "text", "n_words") == [
        (1, passage, "mine"),
        (2, " Title\n\nThe  end.\n", "mine"),
        (4, None, "mine"),
        (5, " ", "mine"),
    ]
