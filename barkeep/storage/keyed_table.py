"""A partitioned, merge-on-read Parquet table with at most one row per key.

Parquet has no MERGE, and rewriting partitions would make a small load as expensive as a full one. Instead, an upsert
compares incoming and stored rows and appends only the inserts and updates, as a numbered revision under `_changes`.
`read` merges the revisions with the base partitions. `compact` is a separate step that writes them into the partitions.

Spark commits a write only after every task has succeeded, so a failed job or a lost executor leaves the table
unchanged. A table supports one writer at a time, and a DataFrame from `read` is valid until partitions are replaced.
"""

import json
import logging
import secrets
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    col,
    collect_set,
    count,
    desc_nulls_last,
    every,
    expr,
    isnotnull,
    lag,
    lit,
    rank,
    struct,
    when,
    xxhash64,
)

from barkeep.operators.dedupe import latest_per_key
from barkeep.operators.skew import find_hot_keys, get_task_capacity, estimate_task_count
from barkeep.schemas import to_ddl
from barkeep.storage import folders
from barkeep.storage.progress import ProgressTracker
from barkeep.storage.recovery import recover_interrupted_swaps

log = logging.getLogger(__name__)

PARTITION_COLUMN = "part"
REVISION_COLUMN = "revision"
LAYOUT_FILE = "_layout.json"

# Maximum number of (partition, leading key) pairs, such as (year, symbol), that an upsert broadcasts to prune stored
# rows before the shuffle. Also the maximum number of changed rows that a read merges using a join.
MAX_BROADCAST_KEYS = 500_000


class LayoutMismatchError(Exception):
    """The folder's contents do not match the requested table layout."""


@dataclass(frozen=True)
class TableLayout:
    """The schema, key and partitioning of a table.

    `partition` is a low-cardinality integer SQL expression, such as a year, and must be the same for all rows with
    the same key. On a key conflict, the row with the higher `version` is kept; ties go to the incoming row.

    A `clustered` table is range-partitioned by key on write. This costs an extra pass to find the bounds, but gives
    evenly sized tasks despite partition skew, few files, and file skipping on key filters. Other tables are written
    without repartitioning, which suits rows that are already shuffled and span few partitions.
    """

    columns: dict[str, str]
    key: tuple[str, ...]
    partition: str
    version: tuple[str, ...] = ()
    clustered: bool = False


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table with unique keys. Every write calls `open_for_writing` first."""

    spark: SparkSession
    path: str
    layout: TableLayout

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "KeyedTable | None":
        """Load the table at `path` from its layout file, or return None if there is none."""
        if not folders.exists(spark, f"{path}/{LAYOUT_FILE}"):
            return None
        metadata = json.loads(folders.read_text(spark, f"{path}/{LAYOUT_FILE}"))
        return cls(
            spark,
            path,
            TableLayout(
                **metadata
                | {name: tuple(metadata[name]) for name in ("key", "version")}
            ),
        )

    def create(self) -> None:
        """Create the table if it does not exist, preserving existing rows. Fails if the folder holds anything else."""
        layout_json = json.dumps(asdict(self.layout), indent=2)
        children = folders.list_child_names(self.spark, self.path)
        if not children:
            folders.write_new_text(
                self.spark, f"{self.path}/{LAYOUT_FILE}", layout_json
            )
        elif LAYOUT_FILE not in children:
            raise LayoutMismatchError(
                f"{self.path} is not empty and has no {LAYOUT_FILE}."
            )
        elif (
            stored_json := folders.read_text(self.spark, f"{self.path}/{LAYOUT_FILE}")
        ) != layout_json:
            raise LayoutMismatchError(
                f"{self.path} was created with another layout:\n{stored_json}"
            )

    def open_for_writing(self) -> None:
        """Run `create` and recover interrupted writes. Call this before reading rows that a write will depend on."""
        self.create()
        recover_interrupted_swaps(self.spark, self.path)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current rows. If `partitions` is given, only those partitions are listed and read."""
        changes = self._pending_changes(partitions)
        if not changes:
            return self._read_partitions(partitions)
        unchanged = set(
            self._numbered(self.path, PARTITION_COLUMN)
            if partitions is None
            else partitions
        ) - set(changes)
        return self._read_partitions(unchanged).unionByName(self._read_changed(changes))

    def partitions(self) -> set[int]:
        return self._numbered(self.path, PARTITION_COLUMN) | set(
            self._pending_changes()
        )

    def partitions_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition values of `rows`."""
        return {
            row[0] for row in rows.select(self.partition_column()).distinct().collect()
        }

    def partition_column(self) -> Column:
        return expr(self.layout.partition).cast("int")

    def upsert(self, rows: DataFrame) -> None:
        """Insert new keys and replace whole rows by version. No file is rewritten, and a rerun writes no data files.

        `rows` is evaluated more than once, so materialize it if it is expensive to compute.
        """
        self.open_for_writing()
        if not self.partitions():
            self.append(self._one_per_key(rows, unique=False))
            return
        incoming = self._conformed(rows)
        stats = self._extent(incoming)
        if not stats.partitions:
            return
        stored = self._stored_within(stats)
        n_rows = stats.n_rows + stored.count()
        if stats.n_leading <= MAX_BROADCAST_KEYS:
            stored = self._sharing_leading_key(stored, incoming)
        if stats.n_rows > get_task_capacity(self.spark):
            incoming = self._hot_keys_thinned(incoming)
        changed_rows = self._winners(incoming, stored, n_rows)
        revision = (
            max(
                self._numbered(self._changes_path, REVISION_COLUMN)
                | self._compacted.finished(),
                default=0,
            )
            + 1
        )
        log.info("Writing revision %d of %s", revision, self.path)
        self._write(
            changed_rows.withColumn(REVISION_COLUMN, lit(revision)),
            "append",
            self._changes_path,
            [REVISION_COLUMN, PARTITION_COLUMN],
        )

    def compact(self, min_revisions: int = 1) -> None:
        """Rewrite the changed partitions as plain Parquet once at least `min_revisions` revisions are pending.

        The revisions are then marked as compacted and never read again. If interrupted before that, it is safe to rerun.
        """
        self.open_for_writing()
        revisions = self._pending_revisions()
        if len(revisions) >= min_revisions and (changes := self._pending_changes()):
            log.info("Compacting %d partitions of %s", len(changes), self.path)
            self._write(self._placed(self.read(changes)), "overwrite")
            self._compacted.record(revisions[-1])

    def insert_absent(self, rows: DataFrame, unique: bool = False) -> None:
        """Append the rows whose keys are not in the table. Pass `unique=True` if `rows` has no duplicate keys."""
        self.open_for_writing()
        incoming = self._one_per_key(rows, unique)
        if self.partitions():
            stored_keys = self.read(self.partitions_of(rows)).select(*self.layout.key)
            incoming = incoming.join(stored_keys, list(self.layout.key), "left_anti")
        self.append(incoming)

    def append(self, rows: DataFrame) -> None:
        """Append `rows`. The caller must ensure that their keys are unique and not already in the table."""
        self.open_for_writing()
        self._write(self._placed(self._conformed(rows)), "append")

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in `rows`, which must have unique keys."""
        self.compact()
        self._write(self._placed(self._conformed(rows)), "overwrite")

    @property
    def _changes_path(self) -> str:
        return f"{self.path}/_changes"

    @property
    def _compacted(self) -> ProgressTracker:
        return ProgressTracker(self.spark, f"{self.path}/_compacted")

    def _numbered(self, folder: str, column: str) -> set[int]:
        names = folders.list_child_names(self.spark, folder)
        prefix = f"{column}="
        return {
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        }

    def _pending_revisions(self) -> list[int]:
        last_compacted = max(self._compacted.finished(), default=0)
        return sorted(
            revision
            for revision in self._numbered(self._changes_path, REVISION_COLUMN)
            if revision > last_compacted
        )

    def _pending_changes(
        self, partitions: Collection[int] | None = None
    ) -> dict[int, list[str]]:
        """Map each partition changed since the last compaction to the folders of the revisions that changed it."""
        changes: dict[int, list[str]] = {}
        for revision in self._pending_revisions():
            folder = f"{self._changes_path}/{REVISION_COLUMN}={revision}"
            for partition in self._numbered(folder, PARTITION_COLUMN):
                if partitions is None or partition in partitions:
                    changes.setdefault(partition, []).append(folder)
        return changes

    def _read_partitions(self, partitions: Collection[int] | None) -> DataFrame:
        reader = self.spark.read.schema(
            to_ddl({**self.layout.columns, PARTITION_COLUMN: "int"})
        )
        if partitions is None:
            return reader.parquet(self.path).drop(PARTITION_COLUMN)
        existing_partitions = sorted(
            self._numbered(self.path, PARTITION_COLUMN) & set(partitions)
        )
        paths = [
            f"{self.path}/{PARTITION_COLUMN}={partition}"
            for partition in existing_partitions
        ]
        return (
            reader.option("basePath", self.path).parquet(*paths).drop(PARTITION_COLUMN)
        )

    def _read_changes(self, changes: dict[int, list[str]]) -> DataFrame:
        reader = self.spark.read.schema(
            to_ddl(
                {**self.layout.columns, REVISION_COLUMN: "int", PARTITION_COLUMN: "int"}
            )
        )
        revision_paths = sorted({path for paths in changes.values() for path in paths})
        rows = reader.option("basePath", self._changes_path).parquet(*revision_paths)
        return rows.where(col(PARTITION_COLUMN).isin(list(changes))).drop(
            PARTITION_COLUMN
        )

    def _read_history(self, partitions: Collection[int]) -> DataFrame:
        """Read the current and superseded rows of `partitions` with their revision, which is null for base rows."""
        base_rows = self._read_partitions(partitions).withColumn(
            REVISION_COLUMN, lit(None).cast("int")
        )
        changes = self._pending_changes(partitions)
        return (
            base_rows.unionByName(self._read_changes(changes)) if changes else base_rows
        )

    def _read_changed(self, changes: dict[int, list[str]]) -> DataFrame:
        """Read the current rows of the partitions in `changes`.

        With few changes, a join lets Spark broadcast them and avoid shuffling the base rows. With many, it would shuffle
        the base rows once and the changes twice, so all rows go through a single shuffle into tasks of bounded size.
        """
        key = list(self.layout.key)
        changed_rows = self._read_changes(changes)
        if changed_rows.count() <= MAX_BROADCAST_KEYS:
            unchanged_rows = self._read_partitions(changes).join(
                changed_rows.select(*key), key, "left_anti"
            )
            return unchanged_rows.unionByName(
                latest_per_key(changed_rows, key, [REVISION_COLUMN]).drop(
                    REVISION_COLUMN
                )
            )
        history = self._read_history(changes)
        revision_rank = rank().over(
            Window.partitionBy(PARTITION_COLUMN, *key).orderBy(
                desc_nulls_last(REVISION_COLUMN)
            )
        )
        ranked = self._in_key_ranges(history, history.count()).withColumn(
            "_age", revision_rank
        )
        return ranked.where(col("_age") == 1).select(*self.layout.columns)

    def _extent(self, rows: DataFrame) -> Row:
        """Compute counts, partitions and key ranges. `oldest` is the minimum leading version, or null if any is null."""
        key = self.layout.key
        version = self.layout.version
        min_version = (
            when(every(isnotnull(version[0])), F.min(version[0]))
            if version
            else lit(None)
        )
        return rows.agg(
            count("*").alias("n_rows"),
            collect_set(self.partition_column()).alias("partitions"),
            approx_count_distinct(xxhash64(self.partition_column(), key[0])).alias(
                "n_leading"
            ),
            array(
                *[array(F.min(name), F.max(name)).cast("array<string>") for name in key]
            ).alias("ranges"),
            min_version.cast("string").alias("oldest"),
        ).first()

    def _stored_within(self, stats: Row) -> DataFrame:
        """Read a subset of the history that includes every stored row that could supersede or equal an incoming row.

        The key ranges and minimum version are pushed down to the scan, so a single day, a single symbol or a recent
        fetch opens few files. A key's version never decreases, so if its current row is filtered out as too old,
        the rows it superseded are filtered out too.
        """

        def typed_literal(name: str, value: str) -> Column:
            return lit(value).cast(self.layout.columns[name])

        stored = self._read_history(stats.partitions)
        for name, bounds in zip(self.layout.key, stats.ranges):
            stored = stored.where(
                col(name).between(*[typed_literal(name, bound) for bound in bounds])
            )
        if stats.oldest is None:
            return stored
        return stored.where(
            col(self.layout.version[0])
            >= typed_literal(self.layout.version[0], stats.oldest)
        )

    def _sharing_leading_key(self, stored: DataFrame, incoming: DataFrame) -> DataFrame:
        leading_keys = incoming.select(
            self.partition_column().alias(PARTITION_COLUMN), self.layout.key[0]
        )
        with_partition = stored.withColumn(PARTITION_COLUMN, self.partition_column())
        return with_partition.join(
            broadcast(leading_keys.distinct()), leading_keys.columns, "left_semi"
        ).drop(PARTITION_COLUMN)

    def _winners(
        self, incoming: DataFrame, stored: DataFrame, n_rows: int
    ) -> DataFrame:
        """Return the latest incoming row per key, unless it is identical to or older than the stored row.

        A single shuffle and sort finds and compares both rows, and leaves the result range-partitioned for writing.
        In struct comparisons, nulls are equal to each other and less than any other value.
        """
        group_columns = [PARTITION_COLUMN, *self.layout.key]
        row_struct = struct(*self.layout.columns)

        def version_struct(side: str) -> Column:
            fields = [col(side)[name].alias(name) for name in self.layout.version]
            return struct(isnotnull(side).alias("exists"), *fields)

        combined = incoming.withColumn("_is_new", lit(True)).unionByName(
            stored, allowMissingColumns=True
        )
        stored_row = lag(row_struct).over(
            Window.partitionBy(*group_columns).orderBy("_is_new")
        )
        return (
            latest_per_key(
                self._in_key_ranges(combined, n_rows),
                [*group_columns, "_is_new"],
                [REVISION_COLUMN, *self.layout.version],
            )
            .select(
                PARTITION_COLUMN,
                "_is_new",
                row_struct.alias("new"),
                stored_row.alias("old"),
            )
            .where(
                col("_is_new")
                & (version_struct("new") >= version_struct("old"))
                & ~col("new").eqNullSafe(col("old"))
            )
            .select("new.*", PARTITION_COLUMN)
        )

    def _hot_keys_thinned(self, rows: DataFrame) -> DataFrame:
        """Deduplicate hot keys to their latest row, since range partitioning cannot split a single key."""
        key = list(self.layout.key)
        hot_keys = find_hot_keys(rows, key)
        if hot_keys is None:
            return rows
        latest_hot_rows = self._one_per_key(
            rows.join(hot_keys, key, "left_semi"), unique=False
        )
        return rows.join(hot_keys, key, "left_anti").unionByName(latest_hot_rows)

    def _in_key_ranges(self, rows: DataFrame, n_rows: int) -> DataFrame:
        """Add the partition column and range-partition `rows` so that each task can sort in memory."""
        with_partition = rows.withColumn(PARTITION_COLUMN, self.partition_column())
        return with_partition.repartitionByRange(
            estimate_task_count(self.spark, n_rows), PARTITION_COLUMN, *self.layout.key
        )

    def _one_per_key(self, rows: DataFrame, unique: bool) -> DataFrame:
        key = self.layout.key
        version = self.layout.version
        conformed = self._conformed(rows)
        if unique:
            return conformed
        return (
            latest_per_key(conformed, key, version)
            if version
            else conformed.dropDuplicates(list(key))
        )

    def _conformed(self, rows: DataFrame) -> DataFrame:
        """Select and cast columns to match the table schema. A null in a key column fails the write."""

        def cast_expr(name: str, data_type: str) -> str:
            expression = f"CAST(`{name}` AS {data_type})"
            if name in self.layout.key:
                expression = f"coalesce({expression}, raise_error('The key column {name} must not be null.'))"
            return f"{expression} AS `{name}`"

        return rows.selectExpr(
            *[
                cast_expr(name, data_type)
                for name, data_type in self.layout.columns.items()
            ]
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        with_partition = rows.withColumn(PARTITION_COLUMN, self.partition_column())
        return (
            with_partition.repartitionByRange(PARTITION_COLUMN, *self.layout.key)
            if self.layout.clustered
            else with_partition
        )

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        path: str | None = None,
        partition_by: Sequence[str] = (PARTITION_COLUMN,),
    ) -> None:
        writer = rows.sortWithinPartitions(
            *partition_by, *self.layout.key
        ).write.partitionBy(*partition_by)
        options = {
            # In the default static mode, an overwrite would delete the whole table first.
            "partitionOverwriteMode": "dynamic",
            # Use a unique temporary folder. In the default one, an append would also commit a killed job's leftover files.
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
        }
        writer.options(**options).mode(mode).parquet(path or self.path)
