"""Schemas and helpers for the tables in a corpus directory, each stored as `<name>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from barkeep.operators.skew import use_all_cores
from barkeep.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using the schema stored in its files. SCHEMAS lists the usual columns but is not enforced."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings, the convention for all operators."""
    return coalesce(col("text"), lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 replaced by U+FFFD, since Python libraries reject such bytes."""
    return make_valid_utf8(text_or_empty())


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with an operator's own columns."""
    return documents.select(
        col("doc_id").cast("bigint").alias("doc_id"), valid_utf8_text().alias("text")
    )


def ensure_min_parallelism(documents: DataFrame) -> DataFrame:
    """Repartition and materialize a small table with fewer files than cores. Return any other table unchanged."""
    if (
        len(documents.inputFiles())
        >= documents.sparkSession.sparkContext.defaultParallelism
    ):
        return documents
    repartitioned = use_all_cores(documents)
    return documents if repartitioned is documents else materialize(repartitioned)
