"""Deduplicate passages across a corpus by detecting repeated spans of consecutive sentences."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    octet_length,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from barkeep.llm.arrays import Ragged, ranges, splitmix64, slice_text_batches
from barkeep.llm.frames import join_edits, join_groups, stored
from barkeep.llm.tables import select_id_and_text
from barkeep.llm.words import TokenizedTexts, split_words

# Sentence terminators, and the closing punctuation allowed between a terminator and the following whitespace.
SENTENCE_MARKS = b".!?"
CLOSING_MARKS = b"\"')]"

_ROW_KEY = ("doc_id", "text_hash")
_SPANS_SCHEMA = (
    "doc_id bigint, text_hash int, span_hash bigint, start int, end int, again boolean"
)
_PASSAGE_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_REMOVAL_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("removed", pa.list_(_PASSAGE_TYPE))]
)

# Runs of consecutive words as parallel arrays: start word index, exclusive end word index, and hash.
_Runs = tuple[np.ndarray, np.ndarray, np.ndarray]


def remove_repeated_spans(
    documents: DataFrame,
    span_sentences: int = 3,
    min_words: int = 20,
    sure_words: int = 51,
) -> DataFrame:
    """Remove duplicate passages. Return `doc_id`, the cleaned `text`, `removed` and `n_removed_bytes` per input row.

    A sentence ends at a line break, or at whitespace after one of SENTENCE_MARKS. A span is any run of
    `span_sentences` sentences, or a minimal shorter run with at least `min_words` words. Spans are compared by a
    64-bit hash of their words, ignoring whitespace and ASCII case. A span's first occurrence is the earliest one in
    the document with the smallest `doc_id`. Sentences covered by its other occurrences are removed, except for
    passages shorter than `min_words` words, which repeat by chance. `removed` holds the (`start`, `end`) byte offsets
    of the removed passages in the original text. Detection shuffles only hashes and offsets.

    If a window of `sure_words` words has fewer than `min_words` words in complete sentences, as in an unpunctuated
    transcript, a content-defined run of words is used as a fallback. This guarantees that a verbatim duplicate of
    `sure_words` words is detected regardless of alignment. Up to half the difference between the two thresholds may
    remain at either end of a duplicate that has no sentence boundary.

    Null text is treated as empty, and long text is not truncated. Rows with the same `doc_id` are not deduplicated
    against each other. Rows with a null `doc_id` rank last. Other columns are ignored. Empty input returns no rows.
    """
    if span_sentences < 1 or not 1 <= min_words <= sure_words:
        raise ValueError(
            "A span has at least one sentence, and min_words lies from 1 to sure_words."
        )

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _extract_spans(batch, span_sentences, min_words, sure_words)
            for batch in slice_text_batches(batches)
        )

    texts = select_id_and_text(documents).withColumn("text_hash", F.hash("text"))
    spans = stored(texts.mapInArrow(hash_spans, _SPANS_SCHEMA), "sentence-spans")
    # A repeat within the same document cannot be a first occurrence, so it is flagged without a shuffle.
    first_in_doc = spans.where(~col("again"))
    intra_doc_duplicates = spans.where("again")
    span_stats = first_in_doc.groupBy("span_hash").agg(
        F.min("doc_id").alias("first_doc_id"), count("*").alias("n")
    )
    matched = join_groups(
        first_in_doc,
        stored(span_stats.where(col("n") > 1), "shared-spans"),
        ["span_hash"],
        "n",
    )
    cross_doc_duplicates = matched.where(
        ~col("doc_id").eqNullSafe(col("first_doc_id"))
    ).select(*spans.columns)
    passages = stored(
        _merge_spans(cross_doc_duplicates.union(intra_doc_duplicates)),
        "repeated-passages",
    )
    return _remove_passages(join_edits(texts, passages, _ROW_KEY), min_words)


def _sentence_bounds(words: TokenizedTexts) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    text_bytes = words.texts.values
    last_byte = text_bytes[words.ends - 1]
    prev_byte = text_bytes[np.maximum(words.ends - 2, words.starts)]
    terminal_byte = np.where(
        np.isin(last_byte, list(CLOSING_MARKS)), prev_byte, last_byte
    )
    is_boundary = np.append(True, np.isin(terminal_byte, list(SENTENCE_MARKS)))
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(text_bytes == ord("\n")))
    ] = True
    is_boundary[words.hashes.offsets] = True
    return np.flatnonzero(is_boundary)


def _sentence_runs(
    words: Ragged, bounds: np.ndarray, span_sentences: int, min_words: int
) -> Iterator[_Runs]:
    """Yield the spans of each length from 1 to `span_sentences` sentences."""
    positional_hashes = splitmix64(
        words.values + ranges(0, np.diff(bounds)).view(np.uint64)
    )
    sentences = Ragged(
        np.add.reduceat(positional_hashes, bounds[:-1]),
        np.searchsorted(bounds, words.offsets),
    )
    row_idx = sentences.owners
    hashes = np.zeros(len(row_idx), np.uint64)
    for length in range(1, span_sentences + 1):
        starts = np.arange(len(row_idx) - length + 1)
        ends = starts + length
        hashes = splitmix64(hashes[starts] + sentences.values[ends - 1])
        is_span = row_idx[starts] == row_idx[ends - 1]
        if length < span_sentences:
            max_subspan_words = np.maximum(
                bounds[ends - 1] - bounds[starts], bounds[ends] - bounds[starts + 1]
            )
            is_span &= (max_subspan_words < min_words) & (
                bounds[ends] - bounds[starts] >= min_words
            )
        yield bounds[starts[is_span]], bounds[ends[is_span]], hashes[is_span]


def _fallback_runs(
    words: Ragged, bounds: np.ndarray, min_words: int, sure_words: int
) -> _Runs:
    """Select a run from each window of `sure_words` words that has too few words in complete sentences.

    The run length is midway between the two thresholds, and it starts at the minimum-hash word from which it fits.
    Identical windows, and most adjacent ones, select the same run (winnowing: Schleimer, Wilkerson and Aiken, 2003).
    Overlapping identical runs, such as those of a single repeated word, are merged into one occurrence.
    """
    sentence_idx = Ragged(words.values, bounds).owners
    window_starts = ranges(
        words.offsets[:-1], np.maximum(words.lengths - sure_words + 1, 0)
    )
    n_sentence_words = (
        bounds[sentence_idx[window_starts + sure_words - 1]]
        - bounds[sentence_idx[window_starts] + 1]
    )
    window_starts = window_starts[n_sentence_words < min_words]

    length = (min_words + sure_words + 1) // 2
    starts = window_starts
    for shift in range(1, sure_words - length + 1):
        starts = np.where(
            words.values[window_starts + shift] < words.values[starts],
            window_starts + shift,
            starts,
        )
    starts = np.unique(starts)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = splitmix64(hashes + words.values[starts + offset])

    order = np.argsort(hashes, kind="stable")
    starts, hashes = starts[order], hashes[order]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (hashes[1:] != hashes[:-1]) | (np.diff(starts) >= length)
    return (
        starts[is_boundary[:-1]],
        starts[is_boundary[1:]] + length,
        hashes[is_boundary[:-1]],
    )


def _extract_spans(
    batch: pa.RecordBatch, span_sentences: int, min_words: int, sure_words: int
) -> pa.RecordBatch:
    words = split_words(batch["text"])
    bounds = _sentence_bounds(words)
    sentence_runs = _sentence_runs(words.hashes, bounds, span_sentences, min_words)
    fallback_runs = _fallback_runs(words.hashes, bounds, min_words, sure_words)
    starts, ends, hashes = map(np.concatenate, zip(*sentence_runs, fallback_runs))

    row_idx = np.searchsorted(words.hashes.offsets, starts, "right") - 1
    is_duplicate = np.ones(len(row_idx), bool)
    is_duplicate[np.unique(hashes + splitmix64(row_idx), return_index=True)[1]] = False
    # Each span includes its trailing whitespace.
    word_starts = np.append(words.starts, len(words.texts.values))
    text_starts = words.texts.offsets
    return pa.record_batch(
        {
            **{name: batch[name].take(row_idx) for name in _ROW_KEY},
            "span_hash": hashes.view(np.int64),
            "start": (word_starts[starts] - text_starts[row_idx]).astype(np.int32),
            "end": (
                np.minimum(word_starts[ends], text_starts[row_idx + 1])
                - text_starts[row_idx]
            ).astype(np.int32),
            "again": is_duplicate,
        }
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans into `starts` and `ends` arrays, bounded by the text length."""
    distinct_spans = spans.select(*_ROW_KEY, "start", "end").distinct()
    endpoints = distinct_spans.groupBy(*_ROW_KEY).agg(
        *[sort_array(collect_list(name)).alias(name) for name in ("start", "end")]
    )

    def has_gap_before(index: Column) -> Column:
        return coalesce(get("end", index - 1) < get("start", index), lit(True))

    return endpoints.select(
        *_ROW_KEY,
        F.filter("start", lambda _, index: has_gap_before(index)).alias("starts"),
        F.filter("end", lambda _, index: has_gap_before(index + 1)).alias("ends"),
    )


def _remove_passages(texts: DataFrame, min_words: int) -> DataFrame:
    def remove_from_batch(
        batch_texts: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        rows = zip(
            batch_texts.cast(pa.large_binary()), starts.to_pylist(), ends.to_pylist()
        )
        results = [
            (
                _remove_passages_from_text(text.as_py(), *endpoints, min_words)
                if text.is_valid
                else None
            )
            for text, *endpoints in rows
        ]
        return pa.array(results, _REMOVAL_RESULT_TYPE)

    # Only send texts with a duplicate passage to the Python worker.
    affected_text = when(col("starts").isNotNull(), col("text"))
    edited = texts.withColumn(
        "cut",
        arrow_udf(remove_from_batch, from_arrow_type(_REMOVAL_RESULT_TYPE))(
            affected_text, "starts", "ends"
        ),
    )
    cleaned_text = coalesce("cut.text", "text")
    return edited.select(
        "doc_id",
        cleaned_text.alias("text"),
        coalesce("cut.removed", array()).alias("removed"),
        (octet_length(edited["text"]) - octet_length(cleaned_text))
        .cast("bigint")
        .alias("n_removed_bytes"),
    )


def _remove_passages_from_text(
    text: bytes, starts: list[int], ends: list[int], min_words: int
) -> dict:
    removed = [
        (start, end)
        for start, end in zip(starts, ends)
        if len(text[start:end].split()) >= min_words
    ]
    bounds = [0, *chain.from_iterable(removed), len(text)]
    return {
        "text": b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        ),
        "removed": removed,
    }
