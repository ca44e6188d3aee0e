"""The warehouse tables, stored under one root folder. Each is a Parquet folder named `<table>.parquet`."""

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from barkeep.functions.dates import week_key
from barkeep.schemas import (
    BAR_COLUMNS,
    BAR_WRITES,
    FLOW_RUNS,
    PRICE_KEY,
    LEGACY_STOCKS,
    RUN_LISTS,
    RUN_TASKS,
    STOCKS,
    WATCHLISTS,
)
from barkeep.scratch import new_scratch_path
from barkeep.storage import folders
from barkeep.storage.keyed_table import KeyedTable, TableLayout
from barkeep.storage.progress import ProgressTracker

# A row's fetch time and the ID of its source response or write. Both are null for imported rows, so any fetched row
# supersedes them. Storing these columns prevents late-arriving data from overwriting newer data.
VERSION_COLUMNS = {"fetched_at": "timestamp_ntz", "source_id": "bigint"}
VERSION_ORDER = tuple(VERSION_COLUMNS)

# `origin` is 'import', 'legacy', 'response', 'write', 'file' or 'schedule'. Incremental loads set `increment`.
LINEAGE_COLUMNS = {"origin": "string", **VERSION_COLUMNS, "increment": "int"}

# Clamp the year so that mistyped dates cannot create thousands of partitions.
_BY_YEAR = "least(greatest(year(date), 1970), 2070)"
_BY_YEAR_OF_TEXT = (
    "coalesce(try_cast(regexp_extract(date, '^((?:19|20)[0-9]{2})-', 1) AS int), 0)"
)
_BY_FETCH_MONTH = "year(fetched_at) * 100 + month(fetched_at)"
_BY_START_MONTH = "year(started_at) * 100 + month(started_at)"
UNPARTITIONED = "0"

_RESPONSE_COLUMNS = {
    "response_id": "bigint",
    "run_id": "bigint",
    "symbol": "string",
    "fetched_at": "timestamp_ntz",
}
_FAILURE_COLUMNS = {"problem": "string", "reason": "string"}

PRICES = TableLayout(
    {**STOCKS, **LINEAGE_COLUMNS}, PRICE_KEY, _BY_YEAR, VERSION_ORDER, clustered=True
)
LEGACY_PRICES = TableLayout(
    {**LEGACY_STOCKS, **VERSION_COLUMNS},
    PRICE_KEY,
    _BY_YEAR_OF_TEXT,
    VERSION_ORDER,
    clustered=True,
)
INDICATORS = TableLayout(
    {
        **{name: STOCKS[name] for name in (*PRICE_KEY, "price")},
        "week": "string",
        **dict.fromkeys(
            ("moving_avg_5d", "moving_avg_7d", "pct_change", "week_to_date_gain"),
            "double",
        ),
    },
    PRICE_KEY,
    _BY_YEAR,
    clustered=True,
)
RUNS = TableLayout(FLOW_RUNS, ("run_id",), "year(started_at)")
LISTS = TableLayout(WATCHLISTS, ("list_id", "slot"), "pmod(list_id DIV 4096, 256)")
LISTS_OF_RUNS = TableLayout(RUN_LISTS, ("run_id", "slot"), _BY_START_MONTH)
TASKS_OF_RUNS = TableLayout(RUN_TASKS, ("run_id", "slot", "stage"), _BY_START_MONTH)
REJECTED_RESPONSES = TableLayout(
    {**_RESPONSE_COLUMNS, **_FAILURE_COLUMNS}, ("response_id",), _BY_FETCH_MONTH
)
REJECTED_BARS = TableLayout(
    {
        **_RESPONSE_COLUMNS,
        **dict.fromkeys(("date_text", "bar_text", "field", "problem"), "string"),
    },
    ("response_id", "date_text"),
    _BY_FETCH_MONTH,
)
REJECTED_WRITES = TableLayout(BAR_WRITES, ("write_id",), _BY_FETCH_MONTH)
REJECTED_LEGACY_ROWS = TableLayout(
    {**LEGACY_STOCKS, "field": "string", "problem": "string"}, PRICE_KEY, UNPARTITIONED
)


@dataclass(frozen=True)
class Warehouse:
    """The tables under `root`. Loads write only changed rows, and `compact` rewrites the affected years.

    If each load covers only a few of very many symbols, set `symbol_buckets` at creation and keep the same value
    afterwards. Each year is then split into that many partitions by symbol, and only the affected ones are rewritten.
    """

    spark: SparkSession
    root: str
    symbol_buckets: int = 1

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Warehouse":
        """Return a new, empty warehouse in the shared scratch folder."""
        return cls(spark, new_scratch_path(spark, purpose))

    def table(self, name: str, layout: TableLayout) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/{name}.parquet", layout)

    def bucketed_table(self, name: str, layout: TableLayout) -> KeyedTable:
        """Return a table whose partitions are each split into `symbol_buckets` buckets by symbol hash."""
        if (n_buckets := self.symbol_buckets) > 1:
            layout = replace(
                layout,
                partition=f"({layout.partition}) * {n_buckets} + pmod(xxhash64(symbol), {n_buckets})",
            )
        return self.table(name, layout)

    @property
    def prices(self) -> KeyedTable:
        return self.bucketed_table("stocks", PRICES)

    @property
    def legacy_prices(self) -> KeyedTable:
        return self.bucketed_table("legacy_stocks", LEGACY_PRICES)

    @property
    def indicators(self) -> KeyedTable:
        """The latest complete build of the indicator table."""
        return self.indicator_build(
            max(self.progress("indicators").finished(), default=0)
        )

    def indicator_build(self, build_number: int) -> KeyedTable:
        return self.bucketed_table(f"indicators/build-{build_number}", INDICATORS)

    @property
    def runs(self) -> KeyedTable:
        return self.table("flow_runs", RUNS)

    @property
    def watchlists(self) -> KeyedTable:
        """Each watchlist as of its latest run."""
        return self.table("watchlists", LISTS)

    @property
    def run_lists(self) -> KeyedTable:
        return self.table("run_lists", LISTS_OF_RUNS)

    @property
    def run_tasks(self) -> KeyedTable:
        return self.table("run_tasks", TASKS_OF_RUNS)

    @property
    def rejected_responses(self) -> KeyedTable:
        return self.table("rejected_responses", REJECTED_RESPONSES)

    @property
    def skipped_responses(self) -> KeyedTable:
        """Responses skipped by the untyped load, stored separately because its validation rules differ."""
        return self.table("skipped_responses", REJECTED_RESPONSES)

    @property
    def rejected_bars(self) -> KeyedTable:
        return self.table("rejected_bars", REJECTED_BARS)

    @property
    def rejected_writes(self) -> KeyedTable:
        return self.table("rejected_writes", REJECTED_WRITES)

    @property
    def rejected_legacy_rows(self) -> KeyedTable:
        return self.table("rejected_legacy_rows", REJECTED_LEGACY_ROWS)

    @property
    def responses_folder(self) -> str:
        """The landing folder for quote service responses."""
        return f"{self.root}/responses.parquet"

    def bars(self) -> DataFrame:
        """Read the price table without its lineage columns."""
        return self.prices.read().select(*BAR_COLUMNS)

    def recent_bars(self, weeks: int) -> DataFrame:
        """Read `bars` from just enough of the latest years to cover `weeks` weeks. Older partitions are not scanned."""
        prices = self.prices
        partitions = prices.partitions()
        recent_prices = prices.read([])
        for year in sorted(
            {partition // self.symbol_buckets for partition in partitions}, reverse=True
        ):
            recent_prices = prices.read(
                [
                    partition
                    for partition in partitions
                    if partition // self.symbol_buckets >= year
                ]
            )
            if recent_prices.select(week_key()).distinct().count() >= weeks:
                break
        return recent_prices.select(*BAR_COLUMNS)

    def compact(self) -> None:
        """Merge pending revisions into the base partitions of every table."""
        names = folders.list_child_names(self.spark, self.root)
        tables = [KeyedTable.at(self.spark, f"{self.root}/{name}") for name in names]
        for table in filter(
            None, [*tables, KeyedTable.at(self.spark, self.indicators.path)]
        ):
            table.compact()

    def progress(self, job: str) -> ProgressTracker:
        return ProgressTracker(self.spark, f"{self.root}/progress/{job}")

    def stream_checkpoint(self, stream: str) -> str:
        return f"{self.root}/checkpoints/{stream}"

    def record_report(self, name: str, report: DataFrame) -> DataFrame:
        """Append a new edition to the report's history and read it back from storage."""
        edition_path = f"{self.root}/reports/{name}/edition={uuid.uuid4()}"
        report.withColumn("recorded_at", current_timestamp()).write.parquet(
            edition_path
        )
        return self.spark.read.schema(report.schema).parquet(edition_path)

    def report_history(self, name: str) -> DataFrame:
        """Read all editions of a report, identified by `edition` and `recorded_at`."""
        return self.spark.read.parquet(f"{self.root}/reports/{name}")
