"""Reports on how the flattened writes affect, or would affect, the price table.

Unlike the table, the writes are unbounded per symbol and per key: a ticker can be reloaded any number of times. They
are therefore aggregated before each shuffle, and joined and scanned with skew-aware operators that split hot keys.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from barkeep.operators.dedupe import distinct_rows
from barkeep.operators.running import running_count, running_max
from barkeep.operators.skew import many_to_many_join, skew_join, estimate_task_count
from barkeep.schemas import BAR_COLUMNS, PRICE_KEY, OHLC_COLUMNS
from barkeep.scratch import materialize
from barkeep.sources.writes import (
    WRITE_ORDER,
    filter_dated,
    filter_undated,
    get_latest_writes,
)

SKETCH_MERGE_BUCKETS = 256


def change_counts(writes: DataFrame, prices: DataFrame) -> DataFrame:
    """Count the rows per symbol that an upsert would insert, update or leave unchanged."""
    incoming = get_latest_writes(writes.select(*BAR_COLUMNS, *WRITE_ORDER)).select(
        *PRICE_KEY, struct(*OHLC_COLUMNS).alias("new")
    )
    stored = prices.select(*PRICE_KEY, struct(*OHLC_COLUMNS).alias("old"))
    # Struct comparison treats null fields as equal.
    new, old = col("new"), col("old")
    return (
        incoming.join(stored, list(PRICE_KEY), "left")
        .groupBy("symbol")
        .agg(
            count_if(old.isNull()).alias("n_inserted"),
            count_if(new != old).alias("n_updated"),
            count_if(new == old).alias("n_unchanged"),
        )
    )


def receipts(writes: DataFrame, stored: DataFrame) -> DataFrame:
    """Count write outcomes per batch and symbol, replaying the writes in landing order.

    A write is skipped if it has no date, added if its key is new, stale if its key already has a later fetch, and
    an overwrite otherwise. `stored` has the table's keys with `fetched_at` and `write_id`, null for imported rows.
    Stored rows have no landing time, so they sort first.
    """
    incoming = writes.select("batch_id", *PRICE_KEY, *WRITE_ORDER, "landed_at")
    timeline = filter_dated(incoming).unionByName(
        stored.select(*PRICE_KEY, *WRITE_ORDER), allowMissingColumns=True
    )
    version = struct(*WRITE_ORDER)
    landing_order = struct("landed_at", "write_id")
    with_previous = running_max(
        timeline,
        PRICE_KEY,
        ["landed_at", "write_id"],
        {"held": version, "last_turn": landing_order},
        inclusive=False,
    )
    outcome = (
        when(isnull("held"), "added")
        .when(col("held") > version, "stale")
        .otherwise("overwritten")
    )
    # A duplicate sorts immediately after its original.
    deduplicated = with_previous.where(
        col("landed_at").isNotNull() & ~landing_order.eqNullSafe(col("last_turn"))
    )
    skipped = (
        filter_undated(incoming)
        .distinct()
        .select("batch_id", "symbol", lit("skipped").alias("kind"))
    )
    counts = {
        name: count_if(col("kind") == name)
        for name in ("added", "overwritten", "stale", "skipped")
    }
    return (
        deduplicated.select("batch_id", "symbol", outcome.alias("kind"))
        .union(skipped)
        .groupBy("batch_id", "symbol")
        .agg(
            (counts["added"] + counts["overwritten"]).alias("rows_written"),
            *[count.alias(f"n_{name}") for name, count in counts.items()],
        )
    )


def key_violations(writes: DataFrame) -> DataFrame:
    """Find writes with a null date or a duplicate key within their batch, and flag those that would be retained."""
    columns = ["write_id", "batch_id", *PRICE_KEY]
    batch_key = ["batch_id", *PRICE_KEY]
    # Copies of a write share its ID, so a key only counts as duplicated if it has more than one distinct ID.
    duplicate_keys = (
        filter_dated(writes)
        .groupBy(*batch_key)
        .agg(
            (F.min("write_id") != F.max("write_id")).alias("is_repeated"),
            F.max(struct(*WRITE_ORDER))["write_id"].alias("winner"),
        )
        .where("is_repeated")
    )
    duplicate_key_writes = skew_join(
        filter_dated(writes).select(*columns),
        duplicate_keys,
        batch_key,
        spread_by=["write_id"],
    ).select(
        *columns,
        lit("repeated_key").alias("violation"),
        (col("write_id") == col("winner")).alias("survives"),
    )
    null_date_writes = filter_undated(writes).select(
        *columns, lit("null_date").alias("violation"), lit(False).alias("survives")
    )
    return duplicate_key_writes.unionByName(null_date_writes).distinct()


def load_counts(writes: DataFrame) -> DataFrame:
    """Count written rows, skipped rows and distinct keys per symbol, plus a total row with an empty symbol.

    IDs and keys are deduplicated in tasks of bounded size, which also spreads a skewed symbol across all tasks.
    """
    num_tasks = estimate_task_count(writes.sparkSession, writes.count())
    write_ids = distinct_rows(
        writes.select("symbol", "write_id", isnotnull("date").alias("is_dated")),
        num_tasks,
    )
    keys = distinct_rows(filter_dated(writes).select(*PRICE_KEY), num_tasks)
    batches = writes.select("symbol", "batch_id").distinct()
    symbol_counts = materialize(
        write_ids.unionByName(keys, allowMissingColumns=True)
        .unionByName(batches, allowMissingColumns=True)
        .groupBy("symbol")
        .agg(
            lit(1).cast("bigint").alias("n_symbols"),
            F.count("batch_id").alias("n_batches"),
            F.count(when(col("is_dated"), col("write_id"))).alias("rows_written"),
            F.count(when(~col("is_dated"), col("write_id"))).alias("rows_skipped"),
            F.count("date").alias("n_keys"),
        )
    )
    # A batch may span symbols, so the batch count is the only non-additive metric.
    total = symbol_counts.unionByName(
        writes.select("batch_id").distinct(), allowMissingColumns=True
    ).agg(
        lit("").alias("symbol"),
        F.count(symbol_counts["symbol"]).alias("n_symbols"),
        F.count("batch_id").alias("n_batches"),
        *[
            zeroifnull(F.sum(name)).alias(name)
            for name in ("rows_written", "rows_skipped", "n_keys")
        ],
    )
    return symbol_counts.select(lit("symbol").alias("level"), "*").unionByName(
        total.withColumn("level", lit("total"))
    )


def price_revisions(writes: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the writes that change their key's close, with a revision number per key.

    The stored row has no fetch time, so it sorts first. A duplicate sorts after its original and is not a revision.
    """
    closes = _union_written_and_stored_closes(writes, prices).drop("landed_at")
    with_previous = running_max(
        closes,
        PRICE_KEY,
        WRITE_ORDER,
        {"before": struct(*WRITE_ORDER, "price")},
        inclusive=False,
    )
    old_price = col("before.price")
    new_price = col("price")
    revisions = with_previous.where(
        col("before").isNotNull() & ~new_price.eqNullSafe(old_price)
    ).select(
        "write_id",
        *PRICE_KEY,
        "fetched_at",
        old_price.alias("old_price"),
        new_price.alias("new_price"),
    )
    return running_count(materialize(revisions), PRICE_KEY, WRITE_ORDER, "revision_no")


def prices_as_of(
    runs: DataFrame, watchlists: DataFrame, writes: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return the latest stored or landed close for each watchlist symbol as of each run's start time.

    This as-of join avoids a pairwise match: writes and run starts are unioned into one timeline per symbol, and
    each run takes the running maximum by date and version. Nulls sort first, so stored prices precede all writes,
    and a write precedes a run that starts at its landing time.
    """
    run_starts = runs.select("run_id", "list_id", col("started_at").alias("at"))
    watchlist_symbols = watchlists.select("list_id", "symbol").distinct()
    run_symbols = many_to_many_join(
        run_starts, watchlist_symbols, ["list_id"], ["run_id"], ["symbol"]
    ).drop("list_id")
    price_events = (
        _union_written_and_stored_closes(writes, prices)
        .groupBy("symbol", col("landed_at").alias("at"))
        .agg(F.max(struct("date", *WRITE_ORDER, "price")).alias("close"))
    )
    timeline = materialize(
        price_events.unionByName(run_symbols, allowMissingColumns=True)
    )
    return (
        running_max(timeline, ["symbol"], ["at", "run_id"], {"seen": "close"})
        .where(col("run_id").isNotNull())
        .select("run_id", "symbol", col("seen.date").alias("last_date"), "seen.price")
    )


def distinct_key_estimates(writes: DataFrame, precision: int = 15) -> DataFrame:
    """Estimate distinct symbols, keys and cumulative keys per fetch day, using HyperLogLog with 2^`precision` buckets."""
    daily_sketches = (
        filter_dated(writes)
        .groupBy(col("fetched_at").cast("date").alias("fetch_day"))
        .agg(
            F.count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64("symbol"), precision).alias("symbols"),
            hll_sketch_agg(xxhash64(*PRICE_KEY), precision).alias("keys"),
        )
    )
    # This unpartitioned window is safe because its input has only one row per day.
    cumulative_keys = hll_union_agg("keys").over(Window.orderBy("fetch_day"))
    return daily_sketches.select(
        "fetch_day",
        "n_rows",
        hll_sketch_estimate("symbols").alias("approx_symbols"),
        hll_sketch_estimate("keys").alias("approx_keys"),
        hll_sketch_estimate(cumulative_keys).alias("approx_keys_so_far"),
    )


def frequent_symbols(writes: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find heavy hitters in one pass: all symbols with at least `min_share` of the rows, and none below half of that.

    Frequent-items sketches are merged per bucket and then globally, so per-symbol counts are never shuffled. They
    are sized for an error below a quarter of `min_share`, and the threshold is three quarters of `min_share`.
    """
    max_items_tracked = round(16 / min_share)
    partial_sketches = writes.groupBy(
        pmod(spark_partition_id(), lit(SKETCH_MERGE_BUCKETS))
    ).agg(
        F.count("*").alias("n_rows"),
        expr(f"approx_top_k_accumulate(symbol, {max_items_tracked})").alias("sketch"),
    )
    # Group by a constant to handle empty input, because Spark can't merge zero sketches.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("n_rows").alias("total_rows"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    return (
        merged.select(
            inline(expr(f"approx_top_k_estimate(sketch, {max_items_tracked})")),
            "total_rows",
        )
        .where(col("count") >= col("total_rows") * min_share * 0.75)
        .select(
            col("item").alias("symbol"), col("count").alias("approx_rows"), "total_rows"
        )
    )


def _union_written_and_stored_closes(writes: DataFrame, prices: DataFrame) -> DataFrame:
    """Union the written closes with the stored closes, which have null IDs and timestamps."""
    written = filter_dated(writes).select(
        *PRICE_KEY, "price", *WRITE_ORDER, "landed_at"
    )
    return written.unionByName(
        prices.select(*PRICE_KEY, "price"), allowMissingColumns=True
    )
