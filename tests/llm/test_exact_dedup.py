from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, xxhash64

from barkeep.llm.exact_dedup import (
    MAX_FILTER_WORDS,
    RepeatFilter,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_documents,
    uses_python_udf,
)
from tests.support import collect_tuples

LONG_TEXT = "long " * 300_000
ROWS = [
    *generate_documents(300),
    *generate_documents(30, first_id=300),
    *[
        (2_000 + 100 * size + i, f"one of {size} copies")
        for size in (2, 3, 15, 16, 17, 32)
        for i in range(size)
    ],
    *[(9_000 + i, "the hot text") for i in range(256)],
    *enumerate(
        [LONG_TEXT, LONG_TEXT, LONG_TEXT + ".", "The hot text", "the hot text "], 20_000
    ),
    *make_edge_case_documents(),
    (None, "the hot text"),
]


def groups() -> dict[str, tuple[int | None, int]]:
    """Return the maximum doc_id and the row count for each distinct text."""
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[text or ""].append(doc_id)
    return {
        text: (max(set(doc_ids) - {None}, default=None), len(doc_ids))
        for text, doc_ids in ids_by_text.items()
    }


@pytest.mark.parametrize("filter_words", [MAX_FILTER_WORDS, 1])
def test_mark_exact_duplicates_matches_reference_regardless_of_filter_saturation(
    large_spark, filter_words
):
    stats_by_text = groups()
    normalized_rows = [(doc_id, text or "") for doc_id, text in ROWS]
    expected = [
        (
            doc_id,
            *stats_by_text[text],
            doc_id == stats_by_text[text][0],
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in normalized_rows
    ]
    marked_df = mark_exact_duplicates(documents(large_spark, ROWS), filter_words)
    assert Counter(collect_tuples(marked_df)) == Counter(
        expected
    ) and not uses_python_udf(marked_df)


def test_drop_exact_duplicates_keeps_one_full_row_per_text(large_spark):
    df = documents(large_spark, ROWS)
    deduped_df = drop_exact_duplicates(df)
    assert deduped_df.dtypes == df.dtypes and not uses_python_udf(deduped_df)
    actual = [
        (text or "", doc_id, digest)
        for text, doc_id, digest in collect_tuples(
            deduped_df, "text", "doc_id", "digest"
        )
    ]
    assert Counter(actual) == Counter(
        (text, keep_id, "digest") for text, (keep_id, _) in groups().items()
    )


def test_repeat_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = (
        spark.range(52_000)
        .select((col("id") % 50_000).alias("n"))
        .withColumn("_hash", xxhash64("n"))
    )
    unique_df, candidates_df = RepeatFilter.of(hashes_df).split(hashes_df)
    assert candidates_df.where("n < 2000").count() == 4_000
    assert unique_df.count() == 52_000 - candidates_df.count() > 0.98 * 48_000


def test_empty_input_returns_no_rows(spark):
    assert (
        mark_exact_duplicates(documents(spark, [])).isEmpty()
        and drop_exact_duplicates(documents(spark, [])).isEmpty()
    )
