"""Export the price table to sorted CSV files and read it back."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from barkeep.operators.skew import get_shuffle_partitions
from barkeep.schemas import BAR_COLUMNS, PRICE_KEY, STOCKS, to_ddl
from barkeep.scratch import materialize

# Part file numbers are padded to five digits, so at most this many files sort correctly by name.
MAX_FILES = 100_000

# Spark's defaults trim whitespace, escape quotes with a backslash and split values at line breaks.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_sorted(prices: DataFrame, folder: str) -> None:
    """Write CSV files that, in file name order, are globally sorted by symbol and date. Fails if `folder` exists."""
    exceeds_max_files = get_shuffle_partitions(prices.sparkSession) > MAX_FILES
    partitioned = (
        prices.repartitionByRange(MAX_FILES, *PRICE_KEY)
        if exceeds_max_files
        else prices.repartitionByRange(*PRICE_KEY)
    )
    partitioned.select(*BAR_COLUMNS).sortWithinPartitions(*PRICE_KEY).write.options(
        **_CSV_OPTIONS
    ).csv(folder)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export and add `row_no`, the global row number across all files.

    Each file is read by a single task that numbers its rows in order, so the rows are not shuffled. Offsets are
    computed from the per-file row counts, an aggregate of at most MAX_FILES rows.
    """
    reader = spark.read.schema(to_ddl(STOCKS)).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    numbered = reader.csv(folder).select(
        # The CSV reader parses empty strings as null, but a symbol is never null.
        coalesce("symbol", lit("")).alias("symbol"),
        *BAR_COLUMNS[1:],
        col("_metadata.file_name").alias("file"),
        monotonically_increasing_id().alias("line"),
    )
    rows = materialize(numbered)
    preceding_files_window = Window.orderBy("file").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        rows.groupBy("file")
        .agg(count("*").alias("n_rows"), F.min("line").alias("first_line"))
        .select(
            "file",
            (
                zeroifnull(F.sum("n_rows").over(preceding_files_window))
                + 1
                - col("first_line")
            ).alias("offset"),
        )
    )
    return rows.join(broadcast(offsets), "file").select(
        *BAR_COLUMNS, (col("offset") + col("line")).alias("row_no")
    )
