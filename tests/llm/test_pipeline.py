"""Test that each pipeline stage handles its injected bad records and leaves the others unchanged."""

import pytest

import corpus_pipeline
from oddslens.llm.tables import SCHEMAS
from tests.building import frame
from tests.llm.corpus import (
    edge_case_rows,
    generate_words,
    join_words,
    with_clashing_columns,
)

N_CLEAN = 120
JUNK, COPY, NEAR_COPY, QUOTING, LEAKED = range(1000, 1005)


def generate_clean_words(doc_id):
    return generate_words(doc_id, 150)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return the input rows, followed by the output rows of each stage."""
    benchmark_words = generate_words("item", 30)
    # Junk documents are deliberately garbled prose.
    junk_texts = {
        doc_id: "### ".join(generate_words(doc_id, 60))
        for doc_id in [JUNK, *range(500, 540)]
    }
    texts = {
        doc_id: join_words(generate_clean_words(doc_id)) for doc_id in range(N_CLEAN)
    } | junk_texts
    texts[COPY] = texts[1]
    texts[NEAR_COPY] = join_words(generate_clean_words(2)[:-3], ["changed"])
    texts[QUOTING] = join_words(
        generate_clean_words(QUOTING), generate_clean_words(3)[20:80], ["goodbye"]
    )
    texts[LEAKED] = join_words(generate_clean_words(LEAKED), benchmark_words)
    rows = [
        (i, text, "de" if i % 4 == 0 else "en", "web", len(text))
        for i, text in texts.items()
    ]
    labels = [(i, int(i not in junk_texts), 0) for i in texts if i < JUNK] + [
        (None, None, None)
    ]
    tables = {
        "documents": rows + edge_case_rows(),
        "labels": labels,
        "benchmark": [(1, join_words(benchmark_words))],
    }

    data_dir = tmp_path_factory.mktemp("pipeline")
    for name, table_rows in tables.items():
        df = with_clashing_columns(frame(spark, SCHEMAS[name], table_rows))
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    corpus_pipeline.run(spark, str(data_dir), str(data_dir))
    names = ["documents.parquet", *dict(corpus_pipeline.STAGES)]
    return [spark.read.parquet(str(data_dir / name)).collect() for name in names]


def test_each_stage_drops_expected_documents(stages):
    ids_by_stage = [{row.doc_id for row in rows if row.source} for rows in stages]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:-1])
    ]
    assert dropped_ids == [{JUNK, *range(500, 540)}, {COPY, NEAR_COPY}, set(), {LEAKED}]


def test_passage_deduplication_keeps_first_occurrence(stages):
    actual = {row.doc_id: (row.text, row.n_chars) for row in stages[-2] if row.source}
    expected = {
        doc_id: join_words(generate_clean_words(doc_id)) for doc_id in range(N_CLEAN)
    }
    expected[QUOTING] = join_words(generate_clean_words(QUOTING), ["goodbye"])
    assert actual == {doc_id: (text, len(text)) for doc_id, text in expected.items()}


def test_preserves_edge_case_rows_and_extra_columns(stages):
    assert len({tuple(rows[0].asDict()) for rows in stages}) == 1
    assert {(row.row, row.n_words, row.rate) for row in stages[-1]} == {("mine",) * 3}
    long_text_ids = [
        row.doc_id for row in stages[-2] if not row.source and len(row.text or "") > 99
    ]
    assert sorted(long_text_ids, key=str) == [-1, 9001, 9001, None]


def test_mixing_upsamples_rare_language(stages):
    def german_share(rows):
        languages = [row.lang for row in rows if row.lang]
        return languages.count("de") / len(languages)

    assert german_share(stages[-1]) > german_share(stages[-2]) + 0.03
    assert max(row.copy for row in stages[-1]) > 0
