"""Replay recorded responses in place of a live service, so that collection can run offline.

Each request is joined to its recorded responses, so a task needs only its own input rows.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddslens.operators.selection import first_per_key

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORDED_COLUMN = "recorded"


class Response(NamedTuple):
    """A successful response. For paginated feeds, `page_limit` is the requested page size."""

    response_id: int | None
    body: str | None
    page_limit: int | None = None


def with_recorded_responses(
    requests_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Return one row per request and page offset, with its latest response in `recorded`.

    The join keys are the columns common to both inputs. `recorded` is null for unmatched requests.
    """
    join_keys = [name for name in requests_df.columns if name in responses_df.columns]
    if "page_offset" not in responses_df.columns:
        null_int = F.lit(None).cast("int")
        responses_df = responses_df.withColumns(
            {"page_offset": null_int, "page_limit": null_int}
        )
    latest_df = first_per_key(
        responses_df, [*join_keys, "page_offset"], [F.desc("response_id")]
    )
    response_struct = F.struct("page_offset", *Response._fields).alias(RECORDED_COLUMN)
    return requests_df.join(
        latest_df.select(*join_keys, response_struct), join_keys, "left"
    )


def make_replay_fetcher(
    recorded_responses: Iterator[dict | None],
) -> Callable[..., Response]:
    """Return a fetcher that consumes one request's `recorded` values in ascending offset order."""

    def fetch(key: str, offset: object, *args: object) -> Response:
        for response in filter(None, recorded_responses):
            if response.pop("page_offset") in (None, offset):
                return Response(**response)
        raise LookupError("no usable response was recorded")

    return fetch
