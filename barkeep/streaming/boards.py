"""Materialized views that are updated incrementally from new and corrected daily prices.

Dates are never deleted from the price history, so a date that has left a view's window cannot re-enter it. Each view
therefore stores only the closes it can still expose, with their versions, and never rescans the price table.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    inline,
    lit,
    sort_array,
    struct,
    try_divide,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from barkeep.analytics.leaderboards import with_week_labels
from barkeep.concurrency import run_concurrently
from barkeep.functions.arithmetic import percent_change, rounded_percent_change
from barkeep.functions.dates import week_key
from barkeep.operators.calendar import filter_recent_weeks
from barkeep.operators.dedupe import latest_per_key
from barkeep.operators.ranking import top_k_per_period
from barkeep.schemas import BAR_WRITES, PRICE_KEY, PRICE_TYPE, to_ddl
from barkeep.scratch import materialize
from barkeep.sources.writes import filter_dated
from barkeep.storage.keyed_table import KeyedTable, TableLayout
from barkeep.storage.progress import ProgressTracker
from barkeep.storage.warehouse import (
    UNPARTITIONED,
    VERSION_ORDER,
    VERSION_COLUMNS,
    Warehouse,
)
from barkeep.streaming.landing import read_landed, start

MOVING_AVG_DAYS = 5

_CLOSE_COLUMNS = {"date": "date", "price": PRICE_TYPE, **VERSION_COLUMNS}

# A candidate for a week's first or last close, selected with max(). Structs are ordered by `day` (negated for the
# first close) and then by version.
_WEEK_ENDPOINT_TYPE = f"struct<day int, {to_ddl(VERSION_COLUMNS)}, price {PRICE_TYPE}>"

QUOTE_BOARD = TableLayout(
    {
        "symbol": "string",
        "date": "date",
        "price": PRICE_TYPE,
        "moving_avg_5d": "double",
        "pct_change": "double",
        "closes": f"array<struct<{to_ddl(_CLOSE_COLUMNS)}>>",
    },
    ("symbol",),
    UNPARTITIONED,
)
WEEK_ENDPOINTS = TableLayout(
    {
        "week": "int",
        "symbol": "string",
        "first": _WEEK_ENDPOINT_TYPE,
        "last": _WEEK_ENDPOINT_TYPE,
    },
    ("week", "symbol"),
    "week",
)
LEADERBOARD_SNAPSHOTS = TableLayout(
    {
        "edition": "int",
        "week": "string",
        "symbol": "string",
        "weekly_gain": "double",
        "rank_in_week": "bigint",
    },
    ("edition", "week", "symbol"),
    "edition",
)


@dataclass(frozen=True)
class MaterializedView(ABC):
    """A materialized view of the price table, maintained incrementally from incoming writes alone."""

    warehouse: Warehouse

    name: ClassVar[str]

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view as of the last completed micro-batch."""

    def seed(self, prices: DataFrame) -> None:
        """Backfill from stored prices unless already seeded. Any write takes precedence over an unversioned row."""
        seed_progress = self.warehouse.progress(f"{self.name}_seed")
        if seed_progress.finished():
            return
        null_version_cols = {
            name: lit(None).cast(dtype)
            for name, dtype in VERSION_COLUMNS.items()
            if name not in prices.columns
        }
        self._add(
            self._in_view(prices)
            .withColumns(null_version_cols)
            .select("symbol", *_CLOSE_COLUMNS)
        )
        seed_progress.record(1)

    def follow(self, folder: str, every: str | None = None) -> StreamingQuery:
        """Start a streaming query that updates the view from the flattened rows landing in `folder`."""
        self._table.create()
        writes = filter_dated(read_landed(self.warehouse.spark, folder, BAR_WRITES))
        closes = writes.select(
            *PRICE_KEY, "price", "fetched_at", col("write_id").alias("source_id")
        )
        return start(
            closes, self.warehouse.stream_checkpoint(self.name), self._add, every
        )

    @property
    @abstractmethod
    def _table(self) -> KeyedTable:
        """The view's backing table."""

    def _in_view(self, prices: DataFrame) -> DataFrame:
        """Filter stored prices to the rows that `_add` needs."""
        return prices

    @abstractmethod
    def _add(self, closes: DataFrame) -> None:
        """Merge versioned closes into the view. This operation is idempotent."""


class QuoteBoard(MaterializedView):
    """Each symbol's latest close, five-day moving average and percent change."""

    name = "quote_board"

    def read(self) -> DataFrame:
        return self._table.read().drop("closes")

    @property
    def _table(self) -> KeyedTable:
        return self.warehouse.bucketed_table(self.name, QUOTE_BOARD)

    def _in_view(self, prices: DataFrame) -> DataFrame:
        return latest_per_key(prices, ["symbol"], ["date"], MOVING_AVG_DAYS)

    def _add(self, closes: DataFrame) -> None:
        table = self._table
        table.open_for_writing()
        affected_partitions = (
            table.partitions_of(closes) if self.warehouse.symbol_buckets > 1 else None
        )
        existing_closes = table.read(affected_partitions).select(
            "symbol", inline("closes")
        )
        # Deduplicate by symbol and date first, so a hot symbol sends only one row per day to the per-symbol step.
        daily_closes = latest_per_key(
            existing_closes.unionByName(closes), PRICE_KEY, VERSION_ORDER
        )
        quotes = (
            self._in_view(daily_closes)
            .groupBy("symbol")
            .agg(
                sort_array(collect_list(struct(*_CLOSE_COLUMNS)), asc=False).alias(
                    "closes"
                ),
                try_divide(F.sum("price").cast("double"), count("price")).alias(
                    "moving_avg_5d"
                ),
            )
        )
        latest = get("closes", 0)
        previous = get("closes", 1)
        pct_change = percent_change(latest["price"], previous["price"])
        table.replace_partitions(
            quotes.withColumns(
                {
                    "date": latest["date"],
                    "price": latest["price"],
                    "pct_change": pct_change,
                }
            )
        )


@dataclass(frozen=True)
class WeeklyLeaderboard(MaterializedView):
    """The top k weekly gains for each of the most recent weeks, including ties.

    Each micro-batch writes a new snapshot (`edition`) and commits it once complete, so readers never see partial data.
    """

    weeks: int = 4
    k: int = 10

    name = "weekly_leaderboard"

    def read(self) -> DataFrame:
        return self._table.read([self._latest_edition()]).drop("edition")

    @property
    def _table(self) -> KeyedTable:
        return self.warehouse.table(self.name, LEADERBOARD_SNAPSHOTS)

    @property
    def _published(self) -> ProgressTracker:
        return self.warehouse.progress(self.name)

    def _latest_edition(self) -> int:
        return max(self._published.finished(), default=0)

    def _in_view(self, prices: DataFrame) -> DataFrame:
        return filter_recent_weeks(prices, self.weeks)

    def _add(self, closes: DataFrame) -> None:
        endpoints_table = self.warehouse.table("week_ends", WEEK_ENDPOINTS)
        epoch_day = unix_date("date")
        endpoints_table.open_for_writing()
        candidates = closes.select(
            week_key().alias("week"),
            "symbol",
            struct((-epoch_day).alias("day"), *VERSION_ORDER, "price").alias("first"),
            struct(epoch_day.alias("day"), *VERSION_ORDER, "price").alias("last"),
        )
        recent_weeks = sorted(
            endpoints_table.partitions() | endpoints_table.partitions_of(candidates)
        )[-self.weeks :]
        merged = materialize(
            endpoints_table.read(recent_weeks)
            .unionByName(candidates.where(col("week").isin(recent_weeks)))
            .groupBy("week", "symbol")
            .agg(F.max("first").alias("first"), F.max("last").alias("last"))
            .withColumn(
                "weekly_gain",
                rounded_percent_change(col("last.price"), col("first.price")),
            )
        )
        top_gainers = top_k_per_period(
            merged.drop("first", "last"),
            ["week"],
            "weekly_gain",
            "rank_in_week",
            self.k,
        )
        snapshot_id = self._latest_edition() + 1
        run_concurrently(
            self.warehouse.spark,
            lambda: endpoints_table.replace_partitions(merged),
            lambda: self._table.replace_partitions(
                with_week_labels(top_gainers).withColumn("edition", lit(snapshot_id))
            ),
        )
        self._published.record(snapshot_id)
