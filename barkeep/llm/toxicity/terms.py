"""Term extraction for texts. A term is a lowercased word or a prefix stem of one, written `stem*`."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log, octet_length, when

from barkeep.llm.arrays import Ragged, slice_text_batches, utf8_bytes, utf8_strings

STEM_LENGTHS = (4, 5, 6, 7)
STEM_MARK = "*"

# Non-ASCII punctuation to trim from word edges. Every non-alphanumeric ASCII character is a word separator.
_UNICODE_PUNCTUATION = "«»“”„‘’…¡¿–—"
_WORD_BYTES = np.array(
    [byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)],
    np.uint8,
)
_COUNTING_SLICE_BYTES = 4 << 20


class Terms:
    """The terms in a batch of texts. Dictionary encoding lets string operations run once per distinct word."""

    def __init__(self, texts: pa.Array):
        lowered = utf8_bytes(pc.utf8_lower(texts))
        word_lists = pc.ascii_split_whitespace(
            utf8_strings(Ragged(_WORD_BYTES[lowered.values], lowered.offsets))
        )
        encoded = word_lists.flatten().dictionary_encode()
        self._words = pc.utf8_trim(encoded.dictionary, _UNICODE_PUNCTUATION)
        self._word_of = encoded.indices.to_numpy()
        self._text_of = pc.list_parent_indices(word_lists).to_numpy()
        self.n_words = pc.list_value_length(word_lists).to_numpy()

    def find(self, terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return (text index, term index) arrays, one pair for each of the distinct `terms` found in a text."""
        words = pa.array(terms, pa.large_string())
        stems = pa.array(
            [term[:-1] if term.endswith(STEM_MARK) else None for term in terms],
            pa.large_string(),
        )
        lookups = [pc.index_in(self._words, words)]
        for length in pc.utf8_length(stems).drop_null().unique().to_pylist():
            lookups.append(pc.index_in(self._stems(length), stems, skip_nulls=True))
        return self._occurrences(lookups, len(terms))

    def count(self, labels: np.ndarray) -> pa.RecordBatch:
        """Return each term with its document frequency (`n`) and the label sum of texts containing it (`toxic`)."""
        suffix = pa.scalar(STEM_MARK, pa.large_string())
        separator = pa.scalar("", pa.large_string())
        stems = [
            pc.binary_join_element_wise(self._stems(length), suffix, separator)
            for length in STEM_LENGTHS
        ]
        encoded = pa.concat_arrays([self._words, *stems]).dictionary_encode()
        lookups = [
            encoded.indices.slice(i * len(self._words), len(self._words))
            for i in range(len(stems) + 1)
        ]
        n_terms = len(encoded.dictionary)
        text_idx, term_idx = self._occurrences(lookups, n_terms)
        counts = {
            "n": np.bincount(term_idx, minlength=n_terms),
            "toxic": np.bincount(term_idx, labels[text_idx], n_terms).astype(float),
        }
        return pa.record_batch({"term": encoded.dictionary.cast(pa.string()), **counts})

    def _stems(self, length: int) -> pa.Array:
        long_enough = pc.greater_equal(pc.utf8_length(self._words), length)
        return pc.if_else(
            long_enough, pc.utf8_slice_codeunits(self._words, 0, length), None
        )

    def _occurrences(
        self, lookups: list[pa.Array], n_terms: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (text index, term index) pairs. Each lookup maps distinct words to a term index or null."""
        pairs = []
        for word_to_term in lookups:
            term_idx = word_to_term.fill_null(-1).to_numpy()[self._word_of]
            matched = np.flatnonzero(term_idx >= 0)
            sorted_keys = np.sort(self._text_of[matched] * n_terms + term_idx[matched])
            pairs.append(sorted_keys[np.diff(sorted_keys, prepend=-1) > 0])
        return np.divmod(np.concatenate(pairs), max(n_terms, 1))


def select_discriminative_terms(
    examples: DataFrame, min_precision: float, max_terms: int
) -> list[str]:
    """Select up to `max_terms` terms that predict toxicity in the materialized `examples` (`text`, `label` in [0, 1]).

    Texts containing a term must have a mean label of at least `min_precision`, and must exceed the base rate by
    enough that a term is unlikely to qualify by chance. Longer texts contain more terms, so the base rate is
    weighted by text length. Terms are returned in descending order of significance.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _COUNTING_SLICE_BYTES):
            yield Terms(batch["text"]).count(batch["label"].to_numpy())

    length = octet_length("text") + 1
    n_examples, base_rate = examples.agg(
        F.count("*"), F.sum(length * col("label")) / F.sum(length)
    ).first()
    if not n_examples or not 0 < base_rate < 1:
        return []
    counts = examples.mapInArrow(
        count_terms, "term string, n bigint, toxic double"
    ).where(col("term") != "")
    n, toxic = col("n"), col("toxic")
    significant_terms = (
        counts.groupBy("term")
        .agg(F.sum("n").alias("n"), F.round(F.sum("toxic"), 6).alias("toxic"))
        .where((toxic >= min_precision * n) & (toxic > base_rate * n))
        .withColumn(
            "evidence",
            _log_likelihood_ratio_term(toxic, n * base_rate)
            + _log_likelihood_ratio_term(n - toxic, n * (1 - base_rate)),
        )
        .where(col("evidence") >= np.log(n_examples))
    )
    return [
        row.term
        for row in significant_terms.orderBy(desc("evidence"), "term")
        .limit(max_terms)
        .collect()
    ]


def _log_likelihood_ratio_term(observed: Column, expected: Column) -> Column:
    """Return one outcome's contribution to the log-likelihood ratio of the observed rate to the base rate."""
    return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)
