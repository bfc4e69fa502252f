"""Test that split and whole-file CSV reads return the same rows. All test data is synthetic."""

import bz2
import csv
import gzip
import io
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oddslens.operators import joins
from oddslens.sources import csv_files, csv_splitting
from oddslens.sources.csv_files import read_csv
from oddslens.sources.csv_splitting import _ends_inside_quotes
from tests.building import setting
from tests.comparing import assert_tables_equal, get_query_plan, to_sorted_rows
from tests.test_csv_files import TEXTS

# Includes a field that looks like CSV records and a long multiline field with no quotes.
RECORD_LIKE_VALUES = [
    '1,"a",b\n2,"c\nd",e\n' * 40,
    "plain line\n" * 900,
    "\n\n\n",
    '""\n""',
]


@pytest.fixture
def small_splits(spark):
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", "4000"),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "37"),
    ):
        yield


def write(path, rows, line_end="\n"):
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_end).writerows(rows)
    return str(path)


def edge_case_rows(n_rows):
    rng = Random(0)
    short_texts = [text for text in TEXTS if len(text or "") < 100]
    pairs = [rng.choices(short_texts, k=2) for _ in range(n_rows)] + [
        [x, x] for x in RECORD_LIKE_VALUES
    ]
    rng.shuffle(pairs)
    return [(f"{i:04}", *pair) for i, pair in enumerate(pairs)]


@settings(deadline=None, max_examples=300)
@given(st.text('a,"\n', max_size=30))
def test_record_boundaries_match_python_csv_reader(text):
    lines = text.split("\n")
    reader = csv.reader(io.StringIO(f"{text}\nend"))
    expected = [reader.line_num for _ in reader if reader.line_num <= len(lines)]
    quote_states = _ends_inside_quotes(pa.array(lines, pa.binary()), 0)
    assert [
        line_num for line_num, in_quotes in enumerate(quote_states, 1) if not in_quotes
    ] == expected


@pytest.mark.usefixtures("small_splits")
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_single_file_is_parsed_in_parallel_without_data_loss(spark, tmp_path, line_end):
    rows = edge_case_rows(1500)
    path = write(tmp_path / "one.csv", [("id", "two\nlines", "last"), *rows], line_end)
    actual_df = read_csv(spark, path, split=True)
    assert len(actual_df.inputFiles()) > 8
    assert to_sorted_rows(actual_df) == rows
    assert_tables_equal(actual_df, read_csv(spark, path))


@pytest.mark.usefixtures("small_splits")
def test_splits_file_with_carriage_return_line_endings(spark, tmp_path):
    rows = [*edge_case_rows(800), ("last", "many\rlines\r" * 900, "x")]
    path = write(tmp_path / "old.csv", [("id", "two\rlines", "last"), *rows], "\r")
    actual_df = read_csv(spark, path, split=True)
    assert len(actual_df.inputFiles()) > 8
    assert to_sorted_rows(actual_df) == rows


def test_splits_bzip2_but_not_gzip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "_MIN_TASK_BYTES", 10)
    monkeypatch.setattr(csv_files, "_FEW_TASKS", 0)
    rng = Random(0)
    rows = [(f"{i:05}", f'{rng.random()}\n"{rng.random()}"') for i in range(20_000)]
    write(tmp_path / "plain.csv", [("id", "text"), *rows])
    uncompressed = (tmp_path / "plain.csv").read_bytes()
    (tmp_path / "packed.csv.bz2").write_bytes(
        bz2.compress(uncompressed, compresslevel=1)
    )
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(uncompressed))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "20000"):
        bzip2_df, gzip_df = (
            read_csv(spark, f"{tmp_path}/packed.csv.{ext}") for ext in ("bz2", "gz")
        )
    assert len(bzip2_df.inputFiles()) > 8 and "Scan csv" in get_query_plan(gzip_df)
    assert to_sorted_rows(bzip2_df) == to_sorted_rows(gzip_df) == rows


@pytest.mark.usefixtures("small_splits")
def test_unclosed_quote_raises_with_file_and_byte_offset(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_splitting, "MAX_RECORD_BYTES", 20_000)
    valid_lines = "1,a\n" * 2100
    (tmp_path / "sound.csv").write_text(f"id,text\n{valid_lines * 4}")
    (tmp_path / "torn one.csv").write_text(
        f'id,text\n{valid_lines}2,"torn\n{valid_lines * 4}'
    )
    with pytest.raises(ValueError, match=r"at byte 8000 of .*torn one\.csv"):
        read_csv(spark, str(tmp_path), split=True)


@pytest.mark.usefixtures("small_splits")
def test_result_is_unchanged_without_broadcast_joins(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rows = edge_case_rows(300)
    for name, file_rows in {
        "a.csv": rows[:150],
        "b.csv": rows[150:],
        "none.csv": [],
    }.items():
        write(tmp_path / name, [("id", "x", "y"), *file_rows])
    assert to_sorted_rows(read_csv(spark, str(tmp_path), split=True)) == rows


def test_stray_quotes_blank_lines_and_ragged_records_match_spark_reader(
    spark, tmp_path
):
    body = (
        '1,5" disk,x\n\n2,"a\n\nb",say "hi\n3\n4,,"",extra\n  \n#5,\uffff,"\ufffe1"\n'
        * 9
    )
    (tmp_path / "odd.csv").write_text(
        f'\ufeffid,a,b\n{body}6,"no\nend",z', encoding="utf-8"
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "23"):
        actual_df = read_csv(spark, str(tmp_path), split=True)
    assert_tables_equal(actual_df, read_csv(spark, str(tmp_path), split=False))


def test_split_read_rejects_mismatched_headers(spark, tmp_path):
    write(tmp_path / "one.csv", ["ab", "12"])
    write(tmp_path / "two.csv", ["ba", "43"])
    with pytest.raises(ValueError, match="header does not conform"):
        read_csv(spark, str(tmp_path), split=True)


@pytest.mark.parametrize(
    ("n_files", "line_end", "is_split"),
    [(1, "\n", True), (1, "\r", True), (64, "\n", False)],
)
def test_splits_only_files_that_would_cause_stragglers(
    spark, tmp_path, monkeypatch, n_files, line_end, is_split
):
    monkeypatch.setattr(csv_files, "_MIN_TASK_BYTES", 10)
    monkeypatch.setattr(
        csv_files, "_FEW_TASKS", spark.sparkContext.defaultParallelism / 2
    )
    for i in range(n_files):
        write(tmp_path / f"file {i}.csv", ["ab"] * 100, line_end)
    actual_df = read_csv(spark, str(tmp_path))
    assert (actual_df.count(), "Scan csv" not in get_query_plan(actual_df)) == (
        99 * n_files,
        is_split,
    )
