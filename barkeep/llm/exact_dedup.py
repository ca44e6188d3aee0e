"""Exact deduplication in two passes, with a Bloom filter of the texts that may be repeated. Built-in functions only.

The first pass adds every text's hash to a counting Bloom filter and keeps the counters that reach two. The second
looks each row up in what was kept. A row that is not found is certainly unique and passes straight through; only
the others are shuffled and compared by SHA-256.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    lit,
    map_from_entries,
    pmod,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    struct,
    transform,
    translate,
    try_element_at,
    try_sum,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from barkeep.llm.frames import join_groups, stored
from barkeep.llm.tables import text_or_empty
from barkeep.operators.dedupe import latest_per_key

# The broadcast filter has at most this many 64-bit words, 140 MB. Beyond some four repeated texts a word it lets
# fewer unique rows pass, which costs shuffle and never changes the result.
MAX_FILTER_WORDS = 1 << 24

# A hash picks a block, and in it one counter from each of _PROBES longs. A long holds 15 counters of four bits.
_NUM_PROBES = 4
_COUNTERS_PER_LONG = 15
_COUNTER_LIMIT = 15
_LOW_BITS = int("1" * _COUNTERS_PER_LONG, 16)
_ROWS_PER_BLOCK = 2
_BLOCKS_PER_WORD = 3
_WORDS_PER_PAGE = 64


@dataclass(frozen=True)
class RepeatFilter:
    """A Bloom filter that holds every hash that occurs twice or more, and about one in a hundred of the others."""

    pages: DataFrame
    n_blocks: int
    n_words: int

    @classmethod
    def of(cls, rows: DataFrame, max_words: int = MAX_FILTER_WORDS) -> "RepeatFilter":
        """The filter for the column `_hash`. Each task sums its own counters, and only blocks of them are shuffled."""
        n_blocks = rows.count() // _ROWS_PER_BLOCK + 1
        blocks = rows.groupBy(_block(n_blocks).alias("block")).agg(
            count("*").alias("n_rows"),
            *[
                try_sum(_counter_mask(probe)).alias(f"sum_{probe}")
                for probe in range(_NUM_PROBES)
            ],
        )
        twice = [
            _duplicate_flags(col(f"sum_{probe}"), col("n_rows"))
            for probe in range(_NUM_PROBES)
        ]
        with_repeats = blocks.where(reduce(and_, [counters != 0 for counters in twice]))
        kept = stored(
            with_repeats.select("block", _interleave_flags(twice).alias("bits")),
            "repeat-filter",
        )
        # Few blocks are left, so they are folded onto a much smaller number of words.
        n_words = min(kept.count() // _BLOCKS_PER_WORD + 1, max_words)
        words = kept.groupBy(*_word_address(col("block") % n_words)).agg(
            bit_or("bits").alias("bits")
        )
        pages = words.groupBy("_page").agg(
            map_from_entries(collect_list(struct("_place", "bits"))).alias("set")
        )
        places = sequence(lit(0), lit(_WORDS_PER_PAGE - 1))
        dense = transform(
            places, lambda place: zeroifnull(try_element_at("set", place))
        )
        return cls(pages.select("_page", dense.alias("_words")), n_blocks, n_words)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The rows whose `_hash` is certainly unique, and those whose `_hash` may be repeated, without a shuffle."""
        probed = rows.select("*", *_word_address(_block(self.n_blocks) % self.n_words))
        probed = probed.join(broadcast(self.pages), "_page", "left")
        wanted = _interleave_flags(
            [_counter_mask(probe) for probe in range(_NUM_PROBES)]
        )
        found = zeroifnull(get("_words", "_place")).bitwiseAND(wanted) == wanted
        return probed.where(~found).select(*rows.columns), probed.where(found).select(
            *rows.columns
        )


def mark_exact_duplicates(
    documents: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """One row per input row: `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Of identical texts, the one with the largest `doc_id` is kept. Texts are read once, in full, and never shuffled.

    A null text equals an empty one. A null `doc_id` is smaller than any other. Repeated rows each count in
    `group_size` and are marked alike. Other columns are ignored, and an empty table gives no rows.
    """
    digests = documents.select(
        "doc_id", unhex(sha2(text_or_empty(), 256)).alias("digest")
    )
    hashed = stored(digests, "text-digests").withColumn("_hash", xxhash64("digest"))
    unique, suspects = RepeatFilter.of(hashed, max_filter_words).split(hashed)
    groups = suspects.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    compared = join_groups(
        suspects, stored(groups, "copy-groups"), ["digest"], "group_size"
    )
    passed = unique.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("bigint")}
    )
    return passed.unionByName(compared).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        translate(F.hex("digest"), "ABCDEF", "abcdef").alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """One whole row, with all its columns, for each different text: the one with the largest `doc_id`.

    Nulls count as in `mark_copies`. Of rows that tie, exactly one stays. An empty table stays empty.
    """
    hashed = documents.select(
        struct("*").alias("_row"), xxhash64(text_or_empty()).alias("_hash")
    )
    unique, suspects = RepeatFilter.of(hashed, max_filter_words).split(hashed)
    digest = sha2(coalesce("_row.text", lit("")), 256)
    winners = latest_per_key(
        suspects.select("_row", "_row.doc_id", digest.alias("digest")),
        ["digest"],
        ["doc_id"],
    )
    return unique.select("_row").union(winners.select("_row")).select("_row.*")


def _block(n_blocks: int) -> Column:
    return pmod("_hash", lit(n_blocks))


def _word_address(word: Column) -> list[Column]:
    """Words are kept in pages, since a broadcast row for each would take five times the memory."""
    return [
        floor(word / _WORDS_PER_PAGE).alias("_page"),
        (word % _WORDS_PER_PAGE).cast("int").alias("_place"),
    ]


def _counter_mask(probe: int) -> Column:
    """A long with 1 in the counter that this probe of the row's hash picks."""
    place = pmod(F.hash("_hash", lit(probe)), lit(_COUNTERS_PER_LONG))
    return call_function("shiftleft", lit(1).cast("bigint"), 4 * place)


def _duplicate_flags(counters: Column, n_rows: Column) -> Column:
    """1 in each counter that has reached two; in all of them if the block has so many rows that one may overflow."""
    upper_bits = (
        shiftright(counters, 1)
        .bitwiseOR(shiftright(counters, 2))
        .bitwiseOR(shiftright(counters, 3))
    )
    return when(n_rows <= _COUNTER_LIMIT, upper_bits.bitwiseAND(_LOW_BITS)).otherwise(
        _LOW_BITS
    )


def _interleave_flags(flags: list[Column]) -> Column:
    """One word from the probes' longs, whose counters are all 0 or 1."""
    return sum(shiftleft(of_probe, probe) for probe, of_probe in enumerate(flags))
