import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from barkeep.llm.mixing import (
    MIX_COLUMNS,
    MixTarget,
    sample_documents,
    mix_sources,
    compute_source_weights,
)
from tests.llm.corpus import documents, make_edge_case_documents, uses_python_udf
from tests.support import collect_sorted_tuples, collect_tuples

TOKENS = {"web": 900_000, "books": 90_000, "code": 9_000, None: 1_000}


def weights(spark, target: MixTarget) -> list:
    sources_df = spark.createDataFrame(
        TOKENS.items(), "source string, source_tokens bigint"
    )
    return compute_source_weights(sources_df, target).collect()


def entropy(sources: list) -> float:
    return -sum(
        source.weight * math.log(source.weight, len(sources)) for source in sources
    )


def test_exponent_meets_entropy_target(spark):
    sources = weights(spark, MixTarget(entropy=0.7, max_epochs=100))
    raw_weights = [source.source_tokens**source.exponent for source in sources]
    assert [source.weight for source in sources] == pytest.approx(
        [weight / sum(raw_weights) for weight in raw_weights]
    )
    assert entropy(sources) == pytest.approx(0.7, abs=1e-5)


def test_max_epochs_takes_precedence_over_entropy_target(spark):
    sources = weights(spark, MixTarget(entropy=1, max_epochs=3, budget=0.5))
    assert (
        2.999
        < max(source.weight * 500_000 / source.source_tokens for source in sources)
        <= 3
    )


def test_source_proportions_are_unchanged_when_entropy_target_is_already_met(spark):
    assert {
        (source.source, source.quota)
        for source in weights(spark, MixTarget(entropy=0.1))
    } == set(TOKENS.items())


def test_sampling_fills_source_quotas_by_epoch_and_block(large_spark):
    rng = random.Random(0)
    sources = rng.choices(list(TOKENS), [70, 20, 8, 2], k=3_000)
    rows = [
        (doc_id, source, rng.randint(1, 40)) for doc_id, source in enumerate(sources)
    ]
    corpus_df = large_spark.createDataFrame(
        rows, "doc_id bigint, source string, size int"
    )
    target = MixTarget(0.9, 6, 0.8)
    mixed_df = mix_sources(corpus_df, target, col("size"), block_ids=50)
    samples = mixed_df.orderBy("position").collect()

    for source in compute_source_weights(
        corpus_df.groupBy("source").agg(F.sum("size").alias("source_tokens")), target
    ).collect():
        source_samples, sampled_tokens = [
            sample for sample in samples if sample.source == source.source
        ], 0
        for sample in source_samples:
            assert sample.epoch == sampled_tokens // source.source_tokens
            assert sample.position == pytest.approx(
                (sampled_tokens + sample.n_tokens / 2) / source.quota
            )
            sampled_tokens += sample.n_tokens
        assert abs(sampled_tokens - source.quota) <= 20 and len(
            {(sample.doc_id, sample.epoch) for sample in source_samples}
        ) == len(source_samples)
        blocks = [(sample.epoch, sample.doc_id // 50) for sample in source_samples]
        assert sum(a != b for a, b in zip(blocks, blocks[1:])) == len(
            set(blocks)
        ) - 1 and blocks != sorted(blocks)

    assert max(sample.epoch for sample in samples) >= 2 and not uses_python_udf(
        mixed_df
    )
    assert collect_sorted_tuples(
        mix_sources(corpus_df.repartition(3), target, col("size"), block_ids=50)
    ) == collect_sorted_tuples(mixed_df)


def test_block_sampling_selects_same_rows_as_mix_sources(either_spark):
    rng = random.Random(0)
    sources = rng.choices(list(TOKENS), [70, 20, 8, 2], k=3_000)
    rows = [
        (doc_id, source, rng.randint(1, 40))
        for doc_id, source in enumerate(sources, start=-100)
    ]
    rows += [*rows[::50], (None, "web", 7), (None, None, None)]
    corpus_df = either_spark.createDataFrame(
        rows, "doc_id bigint, source string, size int"
    )
    corpus_df = corpus_df.withColumns(
        {name: lit(name) for name in ("row", "block", "epoch", "last", "n_tokens")}
    )
    mix_args = (MixTarget(0.9, 6, 0.8), col("size"), 50)
    sampled_df = sample_documents(corpus_df, *mix_args)
    columns = ("doc_id", "source", "size", "row", "block", "last")
    assert Counter(collect_tuples(sampled_df, *columns)) == Counter(
        collect_tuples(mix_sources(corpus_df, *mix_args), *columns)
    )
    assert sampled_df.dtypes == corpus_df.dtypes and not uses_python_udf(sampled_df)


def test_full_epoch_samples_each_edge_case_row_once(spark):
    rows = [*make_edge_case_documents(), (5, "word " * 200_000)]
    corpus_df = documents(spark, rows).withColumn(
        "source", when(col("doc_id") % 2 == 0, "even")
    )
    mixed_df = mix_sources(corpus_df, MixTarget(max_epochs=1))
    expected = [
        (doc_id, len((text or "").encode().split()) + 1, 0, "quota")
        for doc_id, text in rows
    ]
    assert Counter(
        collect_tuples(mixed_df, "doc_id", "n_tokens", "epoch", "quota")
    ) == Counter(expected)
    assert sorted(mixed_df.columns) == sorted(corpus_df.columns) and mixed_df.columns[
        -4:
    ] == list(MIX_COLUMNS)


def test_empty_input_returns_no_rows_and_infeasible_budget_raises(spark):
    corpus_df = documents(spark, []).withColumn("source", lit("web"))
    sampled_df = sample_documents(corpus_df, MixTarget())
    assert sampled_df.isEmpty() and sampled_df.dtypes == corpus_df.dtypes
    with pytest.raises(ValueError):
        MixTarget(max_epochs=1, budget=2)
