"""Tests that distributed page-break deduplication matches a sequential loop at any history size."""

from itertools import groupby
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from oddslens.ingest import page_breaks
from oddslens.ingest.page_breaks import find_break_candidates
from oddslens.ingest.paging import PagingRules
from oddslens.ingest.trades import deduplicate_with_page_breaks
from tests.comparing import to_sorted_rows

COLUMNS = ["trader", "page_offset", "pos", "transaction_hash"]
NO_CAP = PagingRules(max_offset=None)


def flatten_pages(**pages_by_wallet):
    return [
        (wallet, 500 * page_index, pos, tx_hash)
        for wallet, pages in sorted(pages_by_wallet.items())
        for page_index, page in enumerate(pages)
        for pos, tx_hash in enumerate(page)
    ]


def to_dataframe(spark, records):
    return spark.createDataFrame(pa.table(list(map(list, zip(*records))), COLUMNS))


def reference_truncate_pages(records):
    seen = set()
    for _, page in groupby(records, lambda record: record[:2]):
        for record in page:
            if record[::3] in seen:
                break
            seen.add(record[::3])
            yield record


def test_only_first_record_of_duplicate_run_is_break_candidate(spark):
    records = flatten_pages(
        w=["abcdef", "cdefgh", "xyxyz", [None, "q", None]], other=["abc"]
    )
    candidates_df = find_break_candidates(to_dataframe(spark, records))
    assert to_sorted_rows(candidates_df, "transaction_hash") == list(
        zip([*"ccxx", None, None])
    )


@pytest.mark.usefixtures("tiny_slices")
def test_sliced_deduplication_handles_chains_distant_duplicates_and_hot_hash(spark):
    rng = Random(0)
    records = flatten_pages(
        # Each page's outcome depends on the previous page, forming a chain back to the first.
        chain=[[str(i), str(i + 1)] for i in range(61)],
        far=[[str(rng.randrange(150)) for _ in range(5)] for _ in range(40)],
        everywhere=[
            rng.sample([None, f"a{i}", f"a{i + 1}", f"b{i}"], 4) for i in range(30)
        ],
        small=["ab", "ba"],
    )
    actual_df = deduplicate_with_page_breaks(to_dataframe(spark, records), NO_CAP)
    assert to_sorted_rows(actual_df) == list(reference_truncate_pages(records))


def test_million_records_with_local_duplicates_avoid_partition_skew(spark, monkeypatch):
    row_id = F.col("id")
    records_df = spark.range(1_000_000).select(
        F.lit("hot").alias("trader"),
        (row_id - row_id % 500).alias("page_offset"),
        (row_id % 500).alias("pos"),
        F.floor((row_id + F.pmod(F.hash(row_id), 3000)) / 3)
        .cast("string")
        .alias("transaction_hash"),
    )
    original_read_parts = page_breaks._read_parts
    partition_sizes = []

    def spy_read_parts(*args):
        result_df = original_read_parts(*args)
        partition_sizes.extend(
            n for _, n in result_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return result_df

    monkeypatch.setattr(page_breaks, "_read_parts", spy_read_parts)
    actual = to_sorted_rows(deduplicate_with_page_breaks(records_df, NO_CAP))
    assert actual == list(
        reference_truncate_pages(zip(*records_df.toArrow().to_pydict().values()))
    )
    assert sum(partition_sizes) > 900_000 and max(partition_sizes) < 300_000
