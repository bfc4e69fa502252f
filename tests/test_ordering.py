"""Tests for running aggregates, ranks, timelines and histograms against plain Python and NumPy."""

from collections import defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from oddslens.operators import running
from oddslens.operators.histograms import compute_histograms
from oddslens.operators.ranking import exact_quantiles, with_average_rank, with_rank
from oddslens.operators.running import OrderedRows
from oddslens.operators.timelines import asof_join, merge_spans
from tests.building import at, frame
from tests.comparing import to_sorted_rows

EVENT_SCHEMA = "key string, time bigint, id bigint, value bigint"


@pytest.fixture(params=["whole", "sliced"])
def events(request):
    if request.param == "sliced":
        request.getfixturevalue("tiny_slices")
    rng = Random(2)
    keys = ["hot"] * 6 + ["a", "b", "", " "]
    values = [None, *range(-5, 6)]
    return sorted(
        (rng.choice(keys), rng.randrange(40), i, rng.choice(values)) for i in range(400)
    )


def by_key(events):
    groups = defaultdict(list)
    for event in events:
        groups[event[0]].append(event)
    return groups.values()


@pytest.mark.parametrize("in_order", [OrderedRows.of, OrderedRows.of_scan])
def test_running_aggregates(spark, events, in_order):
    expected = []
    for group in by_key(events):
        for index, event in enumerate(group):
            preceding_values = [e[3] for e in group[:index] if e[3] is not None]
            inclusive_values = [e[3] for e in group[: index + 1] if e[3] is not None]
            previous_time = group[index - 1][1] if index else None
            total = sum(inclusive_values) if inclusive_values else None
            min_total = min(accumulate(inclusive_values), default=None)
            expected.append(
                (
                    *event,
                    previous_time,
                    index + 1,
                    total,
                    max(preceding_values, default=None),
                    min_total,
                )
            )

    value = F.col("value")
    actual = (
        in_order(frame(spark, EVENT_SCHEMA, events), ["key"], ["time", "id"])
        .with_previous("previous")
        .running(
            place=running.row_number(),
            total=running.running_sum(value),
            record=running.max_before(value),
        )
        .running(lowest_total=running.running_min(F.col("total")))
    )
    assert to_sorted_rows(actual.rows) == expected


def test_ranks_with_ties(spark, events):
    ranked_df = with_rank(
        frame(spark, EVENT_SCHEMA, events), ["key"], F.col("time"), "rank"
    )
    ranked_df = with_average_rank(ranked_df, ["key"], time="mean")
    expected = []
    for group in by_key(events):
        times = [event[1] for event in group]
        for _, time, event_id, _ in group:
            rank = times.index(time) + 1
            expected.append((event_id, rank, rank + (times.count(time) - 1) / 2))
    assert to_sorted_rows(ranked_df, "id", "rank", "mean") == sorted(expected)


def test_quantiles_use_linear_interpolation(spark, events):
    probabilities = {"least": 0.0, "low": 0.13, "median": 0.5, "most": 1.0}
    actual = to_sorted_rows(
        exact_quantiles(
            frame(spark, EVENT_SCHEMA, events), ["key"], "value", probabilities
        )
    )
    for row, group in zip(actual, by_key(events), strict=True):
        values = [event[3] for event in group if event[3] is not None]
        expected = [
            len(values),
            np.mean(values),
            *np.quantile(values, list(probabilities.values())),
        ]
        assert row[1:] == pytest.approx(expected)


def test_asof_join_never_looks_ahead(spark, events):
    readings = [
        (key, time, time) for key in ("hot", "a", "other") for time in (5, 6, 30)
    ]
    actual_df = asof_join(
        frame(spark, EVENT_SCHEMA, events),
        frame(spark, "key string, time bigint, read_at bigint", readings),
        ["key"],
        "time",
    )
    assert to_sorted_rows(actual_df) == [
        (
            *e,
            max(
                (time for key, time, _ in readings if key == e[0] and time <= e[1]),
                default=None,
            ),
        )
        for e in events
    ]


def test_merge_spans_treats_max_gap_as_inclusive(spark):
    spans = [(0, 100), (20, 30), (110, 110), (120.000001, 125), (135, 135), (200, 200)]
    rows = [("k", at(start), at(end), 1) for start, end in spans]
    schema = "key string, start timestamp_ltz, end timestamp_ltz, n bigint"
    aggregations = [F.sum("n").alias("n")]
    merged_df = merge_spans(
        frame(spark, schema, rows), "key", "start", "end", aggregations, max_gap_s=10
    )
    seconds_df = merged_df.select(F.unix_seconds("start"), F.unix_seconds("end"), "n")
    assert to_sorted_rows(seconds_df) == [(0, 110, 3), (120, 135, 2), (200, 200, 1)]


@pytest.mark.parametrize("bins", [4, 50])
def test_histograms_match_numpy(spark, bins):
    columns = {
        "on_edges": [i / 10 for i in range(71)],
        "whole": [float(i % 30) for i in range(71)],
        "constant": [3.0] * 69 + [None, float("nan")],
        "absent": [None] * 71,
    }
    schema = ", ".join(f"{name} double" for name in columns)
    df = frame(spark, schema, zip(*columns.values())).withColumn(
        "text", F.lit("no number")
    )
    expected = []
    for name in ("constant", "on_edges", "whole"):
        values = np.array(columns[name], dtype=float)
        counts, edges = np.histogram(values[np.isfinite(values)], bins)
        expected += [(name, i, edges[i], edges[i + 1], counts[i]) for i in range(bins)]
    assert to_sorted_rows(compute_histograms(df, bins)) == expected
