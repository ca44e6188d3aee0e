"""Exact token counting that skips the BPE merge loop for pre-tokens known to encode as a single token."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barkeep.llm.arrays import Ragged, slice_text_batches, utf8_bytes
from barkeep.llm.tables import select_id_and_text
from barkeep.llm.vocabularies import Vocabulary, read_vocabulary, broadcast_encoder


def find_single_token_strings(vocabulary: Vocabulary) -> list[str]:
    """Return the vocabulary strings that encode to exactly one token, verified by encoding each in isolation.

    Vocabulary membership is not enough: merges may produce different tokens, and `<s>` only names a special token.
    """
    strings = vocabulary.strings()
    return [
        text
        for text, n_ids in zip(strings, vocabulary.encode(pa.array(strings)).lengths)
        if n_ids == 1
    ]


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `n_whole` (tokens counted without merging) for each input row.

    `n_tokens` matches the tokenizer library for the `.json` or `.model` file on the full text, excluding BOS and EOS
    tokens. Single-token strings are computed once on the driver and broadcast; the vocabulary size bounds their
    number. Matching pre-tokens count as 1, and only the rest go through the merge loop. No shuffle is required.

    Null or empty text has 0 bytes and 0 tokens, and long text is not truncated. A null `doc_id` is passed through,
    duplicate rows are counted separately, and other columns are ignored. Empty input returns no rows.
    """
    spark = documents.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path)
    single_tokens_bc = spark.sparkContext.broadcast(
        pa.array(
            find_single_token_strings(read_vocabulary(tokenizer_path)),
            pa.large_string(),
        )
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        for batch in slice_text_batches(batches):
            pre_tokens, offsets = encoder.vocabulary.pre_tokens(batch["text"])
            is_single_token = pc.is_in(pre_tokens, single_tokens_bc.value).to_numpy(
                zero_copy_only=False
            )
            counts = np.ones(len(pre_tokens), np.int64)
            counts[~is_single_token] = encoder.count(
                pre_tokens.filter(~is_single_token)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": utf8_bytes(batch["text"]).lengths,
                    "n_tokens": Ragged(counts, offsets).sums(),
                    "n_whole": Ragged(is_single_token, offsets).sums(),
                }
            )

    return select_id_and_text(documents).mapInArrow(
        count_partition_tokens,
        "doc_id bigint, n_bytes bigint, n_tokens bigint, n_whole bigint",
    )
