"""Rolling highs and lows over a trailing window of calendar days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    unix_date,
    when,
)


def with_prior_extremes(prices: DataFrame, days: int) -> DataFrame:
    """Add `prior_high` and `prior_low`: the symbol's maximum and minimum price over the preceding `days` - 1 days.

    A sliding frame would read each price once per day in the window. Instead, dates are bucketed into blocks of
    `days`, so each window is a prefix of the current block plus a suffix of the previous one, both computed as a
    running min/max. Each row is replicated into the next block, after the shuffle, to supply the suffix.
    """
    epoch_day = unix_date("date")
    replicated = (
        prices.repartition("symbol")
        .withColumn("_echo", explode(array(lit(False), lit(True))))
        .withColumns(
            {
                "_block": floor(epoch_day / days) + col("_echo").cast("int"),
                "_offset": pmod(epoch_day, lit(days)),
            }
        )
    )
    block_window = Window.partitionBy("symbol", "_block")
    suffix_window = block_window.orderBy(desc("_offset"), "_echo").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_window = block_window.orderBy("_offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev_block_price = when(col("_echo"), col("price"))
    return (
        replicated.withColumns(
            {
                "_high": F.max(prev_block_price).over(suffix_window),
                "_low": F.min(prev_block_price).over(suffix_window),
            }
        )
        .where(~col("_echo"))
        .select(
            *prices.columns,
            greatest("_high", F.max("price").over(prefix_window)).alias("prior_high"),
            least("_low", F.min("price").over(prefix_window)).alias("prior_low"),
        )
    )
