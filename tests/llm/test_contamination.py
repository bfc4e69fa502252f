"""Test benchmark overlap detection against a brute-force sliding-window search."""

import re
from random import Random

from oddslens.llm.contamination import (
    OverlapRule,
    compute_benchmark_overlap,
    drop_contaminated,
)
from tests.building import frame
from tests.comparing import to_sorted_rows
from tests.llm.corpus import (
    documents,
    in_order,
    ascii_lower,
    edge_case_rows,
    generate_words,
    join_words,
    with_clashing_columns,
)


def benchmark(spark, items):
    return with_clashing_columns(frame(spark, "item_id bigint, text string", items))


def reference_tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_overlap(rows, items):
    item_ids_by_window = {}
    for item_id, text in items:
        words = reference_tokenize(text)
        for i in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_window.setdefault(tuple(words[i : i + 13]), set()).add(item_id)
    window_sizes = set(map(len, item_ids_by_window))
    for doc_id, text in rows:
        words = reference_tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in window_sizes:
            for i in range(len(words) - size + 1):
                if item_ids := item_ids_by_window.get(tuple(words[i : i + size])):
                    matched_positions.update(range(i, i + size))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(matched_positions), sorted(matched_ids), bool(
            matched_positions
        ) and 20 * len(matched_positions) >= len(words)


def test_overlap_matches_brute_force_with_short_items_shared_windows_and_edge_cases(
    spark,
):
    rng = Random(0)
    common_prefix = "which of the following is not true of all the items below".split()
    questions = [
        common_prefix + ["here"] * (i % 2) + generate_words(f"item {i}", i)
        for i in range(25)
    ]
    items = [(i, join_words(words)) for i, words in enumerate(questions)]
    items += [
        (30, "Lone"),
        (31, "two, WORDS"),
        (32, "a b c d e"),
        (33, "?!"),
        (34, None),
    ]
    items += [
        (30, "Lone"),
        (30, "same id again"),
        (None, "nameless item"),
        (35, "ha " * 20),
    ]

    def sample_excerpt():
        start = rng.randrange(8)
        return rng.choice(questions)[start : start + rng.randint(10, 30)]

    texts = [
        join_words(
            generate_words(i, i % 5),
            sample_excerpt(),
            generate_words(-i, 9 * i),
            sample_excerpt(),
        )
        for i in range(90)
    ]
    texts += [
        ", ".join(questions[20]).upper(),
        "two-words lone_",
        "a b c d",
        "nameless item",
    ]
    texts += [
        "ha " * 12,
        "ha " * 40,
        *[join_words(["lone"], generate_words(1, n)) for n in (19, 20)],
    ]
    rows = [*enumerate(texts), *edge_case_rows(), (None, "lone"), (3, texts[3])]
    overlap_df = compute_benchmark_overlap(
        documents(spark, rows), benchmark(spark, items)
    ).drop("row", "spans")
    assert in_order(overlap_df.collect()) == in_order(brute_force_overlap(rows, items))


def test_lower_containment_threshold_tolerates_one_substituted_word(spark):
    item = generate_words("item", 13)
    rows = [
        (i, join_words(["before"], item[:i], ["other"], item[i + 1 :]))
        for i in range(13)
    ]
    rows += [(13, join_words(item[:4], ["x"], item[5:8], ["y"], item[9:]))]
    rule = OverlapRule(shingle_words=2, containment_percent=80)
    overlap_df = compute_benchmark_overlap(
        documents(spark, rows), benchmark(spark, [(1, join_words(item))]), rule
    )
    spans = {row.doc_id: list(map(tuple, row.spans)) for row in overlap_df.collect()}
    assert spans == dict.fromkeys(range(13), [(1, 13)]) | {13: []}


def test_only_contaminated_documents_are_dropped(spark):
    item = generate_words("item", 13)
    rows = [
        (1, join_words(item)),
        (1, "same id"),
        (2, join_words(item, generate_words(2, 300))),
        (None, None),
    ]
    docs = documents(spark, [*rows, (None, join_words(item))])
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, join_words(item))]))
    assert clean_df.columns == docs.columns
    assert to_sorted_rows(clean_df, "doc_id", "text") == rows[1:]
