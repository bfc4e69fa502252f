"""Test CSV reading and writing with synthetic edge-case strings."""

import csv

import pytest

from oddslens.sources.csv_files import read_csv, write_csv
from tests.building import at, frame
from tests.comparing import assert_tables_equal, to_sorted_rows

TEXTS = [
    "NA",
    "NaN",
    "null",
    "007",
    " padded ",
    " ",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "\\",
    '\\"',
]
TEXTS += [
    "two\nlines",
    "dos\r\nlines",
    "old\rmac",
    "\n",
    "#1",
    "\t",
    "\0",
    "\ufeffx",
    "📈 é",
]
TEXTS += ["x" * 50_000, None]


@pytest.fixture
def rows(spark):
    values = [
        (text, i, 0.1 + i / 3, at(1_700_000_000.000001 + i))
        for i, text in enumerate(TEXTS)
    ]
    return frame(
        spark, "text string, id bigint, price double, time timestamp_ltz", values
    )


def test_round_trip_preserves_values(spark, rows, tmp_path):
    write_csv(rows, str(tmp_path))
    assert_tables_equal(read_csv(spark, str(tmp_path), rows.schema), rows)


def test_output_is_compatible_with_python_csv_reader(rows, tmp_path):
    write_csv(rows.coalesce(1), str(tmp_path))
    with next(tmp_path.glob("*.csv")).open(newline="", encoding="utf-8") as file:
        assert [record["text"] or None for record in csv.DictReader(file)] == TEXTS


def test_write_overwrites_existing_files_and_keeps_header_when_empty(
    spark, rows, tmp_path
):
    write_csv(rows, str(tmp_path))
    write_csv(rows.limit(0), str(tmp_path))
    assert_tables_equal(read_csv(spark, str(tmp_path), rows.schema), rows.limit(0))


def test_large_partition_is_read_back_by_multiple_tasks(spark, tmp_path):
    source_df = spark.range(400_000, numPartitions=1).selectExpr(
        "id", "concat(id, '\\n.') AS text"
    )
    write_csv(source_df, str(tmp_path))
    actual_df = read_csv(spark, str(tmp_path), source_df.schema)
    partition_counts = (
        actual_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(n_rows for _, n_rows in to_sorted_rows(partition_counts)) <= 200_000
    assert actual_df.count() == 400_000 and source_df.exceptAll(actual_df).isEmpty()


def test_columns_are_matched_by_name(spark, tmp_path):
    files = {tmp_path / "one.csv": "a,b\n1,2\n", tmp_path / "two.csv": "b,c,a\n4,5,3\n"}
    for path, text in files.items():
        path.write_text(text)
    assert to_sorted_rows(read_csv(spark, list(map(str, files)))) == [
        ("1", "2", None),
        ("3", "4", "5"),
    ]


def test_rejects_directory_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n4,3\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path)).collect()
