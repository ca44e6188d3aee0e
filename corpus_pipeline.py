"""Pipeline that transforms raw documents into packed training sequences.

Each stage is a function of (spark, documents, data_dir). Its output is written as Parquet to shared storage and
read back as the next stage's input, so losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from barkeep.llm import queries
from barkeep.llm.exact_dedup import drop_exact_duplicates
from barkeep.llm.frames import stored, use_small_arrow_batches
from barkeep.llm.jaccard_join import drop_near_duplicates
from barkeep.llm.mixing import MixTarget, sample_documents
from barkeep.llm.packing import unpack_sequences
from barkeep.llm.tables import ensure_min_parallelism, read_table

# Cap at one epoch so that mixing does not reintroduce the duplication removed by earlier stages.
MIX = MixTarget(entropy=0.95, max_epochs=1, budget=0.8)


def remove_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Train a classifier on `documents` and the labels in `data_dir`, then drop the documents it flags as toxic."""
    use_small_arrow_batches(spark)
    documents = ensure_min_parallelism(documents)
    return queries.train_toxicity_model(documents, data_dir).keep_clean(documents)


def remove_exact_copies(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(documents)


def remove_near_copies(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster."""
    use_small_arrow_batches(spark)
    return drop_near_duplicates(documents, width=5, percent=80)


def balance_sources(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Sample documents to retain 80% of the tokens, downsampling large sources the most."""
    return sample_documents(documents, MIX)


def pack(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return one row per chunk, with its token ids and position."""
    use_small_arrow_batches(spark)
    return unpack_sequences(queries.build_training_sequences(documents))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", balance_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir` and return the final stage's materialized output."""
    df = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        df = stored(stage(spark, df, data_dir), name)
    return df
