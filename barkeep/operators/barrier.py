"""Optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct


def with_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Pass rows unchanged through a generator to block predicate pushdown, without shuffling or persisting.

    Catalyst pushes a filter on a computed column below its projection by inlining the whole expression into the
    filter, once per reference. A generator prevents this. It also blocks column pruning, so select columns first.
    """
    return df.select(inline(array(struct(*df.columns))))
