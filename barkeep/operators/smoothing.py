"""Exponential smoothing, the only recurrence in this library that window functions cannot express."""

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType


def with_smoothed(
    df: DataFrame, ema_specs: Mapping[str, tuple[str, float]]
) -> DataFrame:
    """Add an exponential moving average (EMA) for each output name -> (double column, alpha) in `ema_specs`.

    The EMA is computed per symbol in date order. It starts at the first non-null value; each later value moves it
    by `alpha` times the difference, and nulls leave it unchanged. `df` must already be partitioned by symbol, e.g.
    by `repartition("symbol")` or a window partitioned by symbol. Each Arrow batch covers many symbols, and only the
    last average is carried over to the next batch.
    """
    schema = StructType(
        [*df.schema.fields, *[StructField(name, DoubleType()) for name in ema_specs]]
    )

    def smooth_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_symbol = None
        last_averages = dict.fromkeys(ema_specs, np.nan)
        for batch in filter(len, batches):
            symbols = batch["symbol"]
            # Prepend the previous batch's last average; it seeds the first series only if the symbol is the same.
            symbol_changed = pc.not_equal(symbols[1:], symbols[:-1]).to_numpy(
                zero_copy_only=False
            )
            series_ids = np.cumsum(
                np.concatenate(
                    [[False, symbols[0].as_py() != last_symbol], symbol_changed]
                )
            )
            for name, (input_col, alpha) in ema_specs.items():
                values = pd.Series(
                    np.concatenate(
                        [
                            [last_averages[name]],
                            batch[input_col].to_numpy(zero_copy_only=False),
                        ]
                    )
                )
                averages = (
                    values.groupby(series_ids)
                    .ewm(alpha=alpha, adjust=False, ignore_na=True)
                    .mean()
                    .to_numpy()
                )
                last_averages[name] = averages[-1]
                batch = batch.append_column(
                    name, pa.array(averages[1:], from_pandas=True)
                )
            last_symbol = symbols[-1].as_py()
            yield batch

    return df.sortWithinPartitions("symbol", "date").mapInArrow(smooth_batches, schema)
