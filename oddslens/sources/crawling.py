"""Offset-based pagination of each key's feed with a caller-supplied fetcher; see `fetching`."""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Iterator
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddslens.sources.fetching import (
    FETCHED_SCHEMA,
    Fetcher,
    FetchLimits,
    Service,
    get_latest_attempts,
    run_requests,
)
from oddslens.sources.storage import materialize
from oddslens.sources.updates import ParquetTable

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CRAWLED_SCHEMA = f"""
    {FETCHED_SCHEMA}, page_offset bigint, page_limit int, n_records int, outcome string
"""
_PAGE_KEY_COLUMNS = ["request_key", "page_offset"]


class PaginationLimits(NamedTuple):
    """Stop conditions for pagination, which otherwise ends at the first empty page.

    Pagination stops after a page with a timestamp before `since_epoch`, or once `n_wallets`
    distinct wallets have been seen. Offsets above `max_offset` are never requested.
    """

    since_epoch: float = -math.inf
    n_wallets: float = math.inf
    max_offset: float = math.inf


def fetch_pages(
    keys: DataFrame,
    service: Service,
    path: str,
    limits: PaginationLimits,
    fetch_limits: FetchLimits = FetchLimits(),
) -> DataFrame:
    """Paginate each distinct key from offset 0 and return one row per request.

    `outcome` is `failed`, `empty`, `cutoff` or `cap` for a key's last request and `more` otherwise.
    Rerunning with the same `limits` resumes each failed key from the offset where it failed.
    """
    table = ParquetTable(keys.sparkSession, path, CRAWLED_SCHEMA)
    request_keys = materialize(keys.toDF("request_key").distinct())
    stored_pages = get_latest_attempts(table, _PAGE_KEY_COLUMNS)
    pending = (
        request_keys.join(
            stored_pages.filter(F.col("outcome") != "more"), "request_key", "left"
        )
        .filter(F.isnull("outcome") | (F.col("outcome") == "failed"))
        .select("request_key", F.coalesce("page_offset", F.lit(0)).alias("offset"))
    )
    if math.isfinite(limits.n_wallets):
        # An unfinished key has seen fewer than `n_wallets` wallets, which bounds the collect_list.
        pages_by_key = stored_pages.filter(F.col("outcome") == "more").groupBy(
            "request_key"
        )
        bodies = pages_by_key.agg(F.collect_list("body").alias("bodies"))
        pending = pending.join(bodies, "request_key", "left")

    def paginate(
        fetch: Fetcher, request_key: str, offset: int, bodies: list[str] | None = None
    ) -> Iterator[dict]:
        wallets = {
            wallet
            for body in bodies or []
            for wallet in _extract_wallets(json.loads(body))
        }
        while True:
            page = _fetch_page(fetch, request_key, offset, limits, wallets)
            yield {"request_key": request_key, "page_offset": offset, **page}
            if page["outcome"] != "more":
                return
            offset += page["page_limit"]

    run_requests(pending, paginate, service, table, fetch_limits)
    return get_latest_attempts(table, _PAGE_KEY_COLUMNS).join(
        request_keys, "request_key", "left_semi"
    )


def _fetch_page(
    fetch: Fetcher, key: str, offset: int, limits: PaginationLimits, wallets: set[str]
) -> dict:
    """Fetch one page and classify its outcome. Adds the page's wallets to `wallets` in place."""
    try:
        response = fetch(key, offset)
        elements = json.loads(response.body)
        if not isinstance(elements, list):
            raise ValueError("the body is not a JSON array")
    except Exception as error:
        return {"outcome": "failed", "error": repr(error)}
    records = [element for element in elements if isinstance(element, dict)]
    wallets.update(_extract_wallets(records))
    if not elements:
        outcome = "empty"
    elif len(wallets) >= limits.n_wallets or any(
        _is_before(r, limits.since_epoch) for r in records
    ):
        outcome = "cutoff"
    elif not 1 <= (response.page_limit or 0) <= limits.max_offset - offset:
        outcome = "cap"
    else:
        outcome = "more"
    return {**response._asdict(), "n_records": len(elements), "outcome": outcome}


def _extract_wallets(elements: list) -> list[str]:
    return [
        str(element.get("proxyWallet"))
        for element in elements
        if isinstance(element, dict)
    ]


def _is_before(record: dict, cutoff_epoch: float) -> bool:
    try:
        return -math.inf < float(str(record.get("timestamp"))) < cutoff_epoch
    except ValueError:
        return False
