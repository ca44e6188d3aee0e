"""Temperature mixing: draw a token budget from the sources of a corpus, flattening their shares. Built-ins only.

A source's weight is its share of the tokens raised to an exponent, normalised. At 1 that is the corpus as it is, and
at 0 all sources weigh the same. Sources may be many, so they are never collected: each step is an aggregate.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log,
    octet_length,
    regexp_count,
    sequence,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from barkeep.llm.frames import get_broadcast_threshold, stored
from barkeep.llm.tables import text_or_empty
from barkeep.operators.skew import skew_join

MIX_COLUMNS = ("n_tokens", "weight", "epoch", "position")
BLOCK_IDS = 1024

# One aggregate tries every midpoint that this many halvings can reach.
_BISECTIONS_PER_PASS = 7
_PASSES = 3
# The permuted blocks of a source are summed in 2 ** _SLICE_BITS consecutive slices, so no task sees them all.
_SLICE_BITS = 10
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MixTarget:
    """Draw `budget` times the tokens of the corpus, with weights whose entropy is `entropy` times that of equal ones.

    No source is repeated more than `max_epochs` times; where the two conflict, this limit wins. A corpus that is
    already flatter than the target keeps its shares.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: float = 1.0

    def __post_init__(self):
        if not (0 <= self.entropy <= 1 and 0 < self.budget <= self.max_epochs):
            raise ValueError(
                "The entropy lies from 0 to 1, and the budget above 0 and at most at max_epochs."
            )


def word_count() -> Column:
    """The default measure of a document: its words between white space, and one token for its end."""
    return regexp_count(text_or_empty(), lit(r"\S+")) + 1


def compute_source_weights(sources: DataFrame, target: MixTarget) -> DataFrame:
    """`sources`, a stored table with positive `source_tokens`, with their `exponent`, `weight` and token `quota`."""
    n_sources, total = sources.agg(count("*"), F.sum("source_tokens")).first()
    exponent = (
        _bisect_exponent(sources, n_sources, total, target) if n_sources > 1 else 1.0
    )
    raised = F.pow(col("source_tokens") / (total or 1), exponent)
    weight = raised / (sources.agg(F.sum(raised)).first()[0] or 1.0)
    quota = least(
        F.round(weight * target.budget * (total or 0)),
        col("source_tokens") * target.max_epochs,
    )
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota.cast("bigint")}
    )


def mix_sources(
    documents: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    block_ids: int = BLOCK_IDS,
    seed: int = 0,
) -> DataFrame:
    """The whole rows that are drawn, once for each time, with `n_tokens`, `weight`, `epoch` and `position`.

    A block is the documents of a source within a range of `block_ids` doc_ids. Each epoch goes through the source's
    blocks in a new random order, and through each block's documents too, until the source's quota is met to within
    half a document. So no document comes twice before all of its source have come once. `position`, from 0 to 1, is
    how much of the quota is used by the middle of the document: sorting by it interleaves the sources evenly. The
    result depends on the rows and the seed, not on their order or partitions. `tokens` defaults to `word_count()`.

    A null source is a source of its own, and a null text is empty. A null or smaller count of tokens is taken as 1.
    Rows without `doc_id` share a block, and repeated rows are each drawn. Input columns with the name of an added
    one are replaced, and an empty table gives no rows.
    """
    rows = _assign_blocks(documents, tokens, block_ids)
    own_columns = [
        col("row")[name].alias(name) for name in documents.drop(*MIX_COLUMNS).columns
    ]
    schedule = stored(_build_schedule(rows, target, seed), "block-schedule")
    return _select_scheduled_rows(rows, schedule, seed).select(
        *own_columns, *MIX_COLUMNS
    )


def sample_documents(
    documents: DataFrame,
    target: MixTarget,
    tokens: Column | None = None,
    block_ids: int = BLOCK_IDS,
    seed: int = 0,
) -> DataFrame:
    """The rows that `mix_sources` draws, with exactly the columns of `documents`.

    A row can work out its block's turn by itself, so it only needs to know at which block its source stops. Blocks
    before that are drawn whole, where they lie, and just the last one of each source is shuffled to be cut. Only if
    the sources are too many to broadcast are all rows shuffled, those of a hot source to many tasks.
    """
    rows = _assign_blocks(documents, tokens, block_ids)
    last = F.max(struct("epoch", "turn", "block", "block_start", "quota")).alias("last")
    stops = stored(
        _build_schedule(rows, target, seed).groupBy("source").agg(last), "last-blocks"
    )
    # Counted in numbers of eight bytes, like every broadcast table.
    size = (
        stops.agg(F.sum(zeroifnull(octet_length("source.name")) / 8 + 12)).first()[0]
        or 0
    )
    if size <= get_broadcast_threshold(documents.sparkSession):
        placed = rows.join(broadcast(stops), "source")
    else:
        placed = skew_join(rows, stops, ["source"], spread_by=["block"])

    stop = struct("last.epoch", "last.turn", "last.block")
    visits = placed.withColumn("epoch", explode(sequence(lit(0), "last.epoch")))
    whole = visits.where(
        struct("epoch", _block_sort_key(seed).alias("turn"), "block") < stop
    )
    in_last = placed.where(col("block") == col("last.block")).select("row.*")
    cut = _select_scheduled_rows(
        _assign_blocks(in_last, tokens, block_ids),
        stops.select("source", "last.*"),
        seed,
    )
    return whole.select("row").union(cut.select("row")).select("row.*")


def _assign_blocks(
    documents: DataFrame, tokens: Column | None, block_ids: int
) -> DataFrame:
    return documents.select(
        struct("*").alias("row"),
        # In a struct, a null source joins like any other.
        struct(col("source").alias("name")).alias("source"),
        zeroifnull(
            call_function("div", col("doc_id").cast("bigint"), lit(block_ids))
        ).alias("block"),
        greatest(word_count() if tokens is None else tokens, lit(1))
        .cast("bigint")
        .alias("n_tokens"),
    )


def _build_schedule(rows: DataFrame, target: MixTarget, seed: int) -> DataFrame:
    blocks = stored(
        rows.groupBy("source", "block").agg(F.sum("n_tokens").alias("tokens")),
        "source-blocks",
    )
    sources = stored(
        blocks.groupBy("source").agg(F.sum("tokens").alias("source_tokens")),
        "source-tokens",
    )
    return _build_block_schedule(
        blocks, compute_source_weights(sources, target), ceil(target.max_epochs), seed
    )


def _block_sort_key(seed: int) -> Column:
    """What orders the blocks of a source within an epoch."""
    return xxhash64(lit(seed), "epoch", "source", "block")


def _select_scheduled_rows(
    rows: DataFrame, schedule: DataFrame, seed: int
) -> DataFrame:
    """The rows of the scheduled blocks that lie within the quota, with their `position`."""
    # The join leaves each block in one task, so the window within blocks needs no second shuffle.
    drawn = rows.repartition("source", "block").join(schedule, ["source", "block"])
    turn = xxhash64(lit(seed), "epoch", "row.doc_id")
    in_block = Window.partitionBy("source", "block", "epoch").orderBy(
        turn, "row.doc_id", "n_tokens"
    )
    middle = (
        col("block_start")
        + _exclusive_running_sum("n_tokens", in_block)
        + col("n_tokens") / 2
    )
    return drawn.withColumn("position", middle / col("quota")).where(
        col("position") <= 1
    )


def _bisect_exponent(
    sources: DataFrame, n_sources: int, total: int, target: MixTarget
) -> float:
    """The least exponent at which neither entropy nor repetition is above its target, or 1. Both fall as it rises."""
    share = col("source_tokens") / total
    raised = F.pow(share, "exponent")
    entropy = log(F.sum(raised)) - F.sum(raised * log(raised)) / F.sum(raised)
    epochs = target.budget * F.max(raised / share) / F.sum(raised)
    within = (entropy <= target.entropy * log(lit(n_sources)) + _TOLERANCE) & (
        epochs <= target.max_epochs
    )

    high, width = 1.0, 1.0
    for _ in range(_PASSES):
        width /= 2**_BISECTIONS_PER_PASS
        steps = sources.withColumn(
            "step", explode(sequence(lit(1), lit(2**_BISECTIONS_PER_PASS - 1)))
        )
        midpoints = steps.withColumn("exponent", high - width * col("step"))
        tried = midpoints.groupBy("exponent").agg(within.alias("within"))
        high = min(
            (midpoint.exponent for midpoint in tried.where("within").collect()),
            default=high,
        )
    return high


def _build_block_schedule(
    blocks: DataFrame, weights: DataFrame, n_epochs: int, seed: int
) -> DataFrame:
    """A row for each block and epoch that begins within its source's quota, with the tokens before it."""
    turns = (
        blocks.withColumn("epoch", explode(sequence(lit(0), lit(n_epochs - 1))))
        .withColumn("turn", _block_sort_key(seed))
        .withColumn("slice", shiftright("turn", 64 - _SLICE_BITS))
    )
    in_source = Window.partitionBy("source", "epoch").orderBy("slice")
    slices = (
        turns.groupBy("source", "epoch", "slice")
        .agg(F.sum("tokens").alias("slice_tokens"))
        .withColumn("slice_start", _exclusive_running_sum("slice_tokens", in_source))
        .join(weights, "source")
        .withColumn(
            "slice_start", col("epoch") * col("source_tokens") + col("slice_start")
        )
        .where(col("slice_start") < col("quota"))
    )
    in_slice = Window.partitionBy("source", "epoch", "slice").orderBy("turn", "block")
    return (
        turns.join(slices, ["source", "epoch", "slice"])
        .withColumn(
            "block_start",
            col("slice_start") + _exclusive_running_sum("tokens", in_slice),
        )
        .where(col("block_start") < col("quota"))
        .select("source", "block", "epoch", "turn", "block_start", "quota", "weight")
    )


def _exclusive_running_sum(tokens: str, order: WindowSpec) -> Column:
    return F.sum(tokens).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col(tokens)
