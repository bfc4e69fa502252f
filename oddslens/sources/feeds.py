"""Response body schemas for the service's six feeds.

Every field is decoded as a string and then converted, because the service quotes numbers
inconsistently and sometimes leaves IDs unquoted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column

from oddslens.functions.json_text import parse_objects
from oddslens.functions.numbers import parse_int, parse_long, parse_number
from oddslens.functions.text import parse_flag
from oddslens.functions.times import from_epoch


class Field(NamedTuple):
    """Mapping from a JSON field to an output column, with an optional type converter."""

    json_name: str
    column: str
    convert: Callable[[Column], Column] | None = None

    def read(self, record: Column) -> Column:
        """Return the field's typed value, or null if it is missing or cannot be parsed."""
        text = record[self.column]
        return self.convert(text) if self.convert else text


@dataclass(frozen=True)
class Feed:
    """Definition of a stored response table and the schema of the records in its bodies.

    A body is an array of records. A `single_record` feed may also return a bare object, and only
    its first record is used. With `keeps_unlisted`, fields that are neither declared nor
    `discarded` are kept as a JSON object in the `extra_fields` column. With `keeps_text`, all
    fields except the `discarded` ones are kept as a JSON object in the `record` column.
    """

    table: str
    fields: tuple[Field, ...]
    paged: bool = False
    single_record: bool = False
    keeps_unlisted: bool = False
    keeps_text: bool = False
    discarded: tuple[str, ...] = ()

    @property
    def request(self) -> list[str]:
        """The key columns that identify a request."""
        return ["request_key", "page_offset"] if self.paged else ["request_key"]

    def field(self, column: str) -> Field:
        """Return the field that maps to the given column."""
        return {field.column: field for field in self.fields}[column]

    def only(self, *columns: str) -> Feed:
        """Return a copy with only the given columns, so the parser skips the other fields."""
        return replace(
            self, fields=tuple(map(self.field, columns)), keeps_unlisted=False
        )

    def with_unlisted(self) -> Feed:
        """Return a copy that keeps undeclared fields."""
        return replace(self, keeps_unlisted=True)

    def with_text(self) -> Feed:
        """Return a copy that keeps each full record as JSON."""
        return replace(self, keeps_text=True)

    def outline(self) -> Feed:
        """Return a copy with the minimal schema needed to check that a body is well formed."""
        return self.only(self.fields[0].column)


def _parse_epoch_timestamp(text: Column) -> Column:
    return from_epoch(parse_number(text))


LEADERBOARD = Feed(
    "leaderboard_pages",
    (
        Field("rank", "board_rank", parse_long),
        Field("proxyWallet", "proxy_wallet"),
        Field("pnl", "pnl", parse_number),
        Field("vol", "vol", parse_number),
    ),
    paged=True,
)

# Fields that describe the trader's public profile rather than the trade.
PROFILE_FIELDS = (
    "icon",
    "name",
    "pseudonym",
    "bio",
    "profileImage",
    "profileImageOptimized",
)

TRADES = Feed(
    "trade_pages",
    (
        Field("transactionHash", "transaction_hash"),
        Field("proxyWallet", "proxy_wallet"),
        Field("conditionId", "condition_id"),
        Field("timestamp", "datetime_utc", _parse_epoch_timestamp),
        Field("size", "trade_size", parse_number),
        Field("side", "side"),
        Field("asset", "asset"),
        Field("outcomeIndex", "outcome_index", parse_int),
        Field("price", "price", parse_number),
        Field("title", "title"),
    ),
    paged=True,
    keeps_unlisted=True,
    discarded=PROFILE_FIELDS,
)

CORE_TRADE_COLUMNS = (
    "transaction_hash",
    "proxy_wallet",
    "condition_id",
    "datetime_utc",
    "trade_size",
)
CORE_TRADES = TRADES.only(*CORE_TRADE_COLUMNS)

POSITIONS = Feed(
    "position_pages",
    (
        Field("conditionId", "condition_id"),
        Field("asset", "asset"),
        Field("outcomeIndex", "outcome_index", parse_int),
        Field("timestamp", "datetime_utc", _parse_epoch_timestamp),
        # Kept as a string to distinguish a malformed amount from a missing one.
        Field("realizedPnl", "realized_pnl"),
    ),
    paged=True,
)

PNL = Feed(
    "pnl_responses",
    (Field("t", "epoch_s", parse_long), Field("pnl_value", "pnl_value", parse_number)),
)

# The 34 market metadata fields, mapped from their API names.
MARKET_FIELDS = (
    Field("conditionId", "reported_condition_id"),
    Field("id", "market_id"),
    Field("startDate", "start_date"),
    Field("startDateIso", "start_date_iso"),
    Field("endDate", "end_date"),
    Field("endDateIso", "end_date_iso"),
    Field("closedTime", "closed_time"),
    Field("active", "active", parse_flag),
    Field("closed", "closed", parse_flag),
    Field("resolved", "resolved", parse_flag),
    Field("category", "category"),
    Field("marketType", "market_type"),
    Field("formatType", "format_type"),
    Field("ammType", "amm_type"),
    Field("enableOrderBook", "enable_order_book", parse_flag),
    Field("fpmmLive", "fpmm_live", parse_flag),
    Field("negRisk", "neg_risk", parse_flag),
    Field("enableNegRisk", "enable_neg_risk", parse_flag),
    Field("volume", "volume"),
    Field("volumeNum", "volume_num", parse_number),
    Field("liquidity", "liquidity"),
    Field("liquidityNum", "liquidity_num", parse_number),
    Field("volume24hr", "volume_24hr", parse_number),
    Field("volume1wk", "volume_1wk", parse_number),
    Field("volume1mo", "volume_1mo", parse_number),
    Field("volume1yr", "volume_1yr", parse_number),
    Field("outcomes", "outcomes"),
    Field("outcomePrices", "outcome_prices"),
    Field("lastTradePrice", "last_trade_price", parse_number),
    Field("bestBid", "best_bid", parse_number),
    Field("bestAsk", "best_ask", parse_number),
    Field("fee", "fee"),
    Field("makerBaseFee", "maker_base_fee"),
    Field("takerBaseFee", "taker_base_fee"),
)

MARKETS = Feed(
    "market_responses",
    (
        *MARKET_FIELDS,
        Field(
            "events",
            "event_refs",
            lambda text: parse_objects(text, "struct<id:string>"),
        ),
    ),
    single_record=True,
)

EVENTS = Feed(
    "event_responses",
    (
        Field("category", "category"),
        Field("subcategory", "subcategory"),
        Field("tags", "tags", lambda text: parse_objects(text, "struct<label:string>")),
    ),
    single_record=True,
)

ALL_FEEDS = (LEADERBOARD, TRADES, POSITIONS, PNL, MARKETS, EVENTS)
