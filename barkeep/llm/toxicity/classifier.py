"""Train a linear classifier on the label model's posteriors and use it to score texts."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count, desc, isnull

from barkeep.llm.arrays import Ragged, lengths_to_offsets, slice_text_batches
from barkeep.llm.frames import bounded_sample, stored
from barkeep.llm.tables import select_id_and_text, valid_utf8_text
from barkeep.llm.toxicity.label_model import LabelModel, logistic
from barkeep.llm.toxicity.terms import Terms, select_discriminative_terms
from barkeep.llm.toxicity.voters import Voters

THRESHOLD = 0.3

# Minimum precision (toxic fraction of matching texts) for a term to be used in a voter, or as a classifier feature.
_VOTER_PRECISION = 0.9
_FEATURE_PRECISION = 0.6
_LASSO, _RIDGE = 0.5, 0.01
_GRADIENT_STEPS = 600


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on the presence of `terms`, with the voters and label model used to train it."""

    terms: list[str]
    weights: np.ndarray
    intercept: float
    voters: Voters
    label_model: LabelModel

    def score(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add the columns `score`, from 0 to 1, and `predicted`: 1 if the score is at least `threshold`, else 0.

        The score depends only on the full text, so duplicate rows score the same. Null or empty text scores like text
        with no matching terms. Existing `score` and `predicted` columns are overwritten. No shuffle is required.
        """
        scored = documents.withColumn("score", self._score())
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def keep_clean(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below `threshold`, with all columns preserved."""
        return documents.where(self._score() < threshold)

    def _score(self) -> Column:
        terms = self.terms
        weights = self.weights
        intercept = self.intercept

        def predict_proba(texts: pa.Array) -> np.ndarray:
            text_idx, term_idx = Terms(texts).find(terms)
            return logistic(
                intercept + np.bincount(text_idx, weights[term_idx], len(texts))
            )

        return _apply_text_udf(predict_proba, "double")


def train(
    documents: DataFrame,
    labels: DataFrame,
    voters: Voters | None = None,
    max_examples: int = 20_000,
    max_terms: int = 1024,
) -> ToxicityModel:
    """Train a model on `documents` (`doc_id`, `text`) and `labels` (`doc_id`, `toxic`), which may be partial or empty.

    1. Mine discriminative words and stems from up to `max_examples` labelled documents to extend the seed `voters`.
    2. Apply all voters to all documents, and fit the label model to the vote counts and all labels.
    3. Fit the classifier to the labelled sample, using its true labels, and to up to `max_examples` unlabelled
       documents, using their posteriors. Each sample contributes up to `max_terms` discriminative terms as features.

    `max_examples` and `max_terms` also limit the data collected to the driver to fit the classifier.

    Null text is treated as empty. Labels that are null, not 0 or 1, or match no document are ignored; a document with
    multiple labels is toxic if any is 1. Rows with a null `doc_id` are excluded, and duplicate rows count separately.
    Other columns are ignored. With no documents or no evidence of toxicity, every text gets the same low score.
    """
    texts = select_id_and_text(documents).dropna(subset=["doc_id"])
    valid_labels = labels.where(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    known_labels = stored(
        valid_labels.groupBy("doc_id").agg(
            F.max("toxic").cast("double").alias("label")
        ),
        "known-labels",
    )
    labelled = texts.join(
        broadcast(bounded_sample(known_labels, max_examples, known_labels.count())),
        "doc_id",
    )
    labelled = stored(labelled, "labelled-texts")
    mined_terms = select_discriminative_terms(labelled, _VOTER_PRECISION, max_terms)
    voters = (voters or Voters.seeds()).with_mined(mined_terms)

    doc_votes = texts.select(
        "doc_id", _apply_text_udf(voters.vote, "bigint").alias("votes")
    )
    doc_votes = stored(doc_votes.join(known_labels, "doc_id", "left"), "votes")
    # Collects at most 3 * 2 ** MAX_VOTERS rows to the driver.
    vote_counts = (
        doc_votes.groupBy("votes", "label")
        .count()
        .toArrow()
        .sort_by("label")
        .sort_by("votes")
    )
    votes, counts, observed_labels = (
        vote_counts[name].to_numpy() for name in ("votes", "count", "label")
    )
    label_model = LabelModel.fit(votes, counts, observed_labels, len(voters.names))

    unlabelled_sample = bounded_sample(
        doc_votes.where(isnull("label")),
        max_examples,
        int(counts[np.isnan(observed_labels)].sum()),
    )
    posterior_udf = arrow_udf(
        lambda batch_votes: pa.array(label_model.posterior(batch_votes.to_numpy())),
        "double",
    )
    weakly_labelled = texts.join(
        broadcast(unlabelled_sample.select("doc_id", "votes")), "doc_id"
    )
    weakly_labelled = stored(
        weakly_labelled.select("doc_id", "text", posterior_udf("votes").alias("label")),
        "weakly-labelled-texts",
    )
    terms = list(
        dict.fromkeys(
            [
                *mined_terms,
                *select_discriminative_terms(
                    weakly_labelled, _FEATURE_PRECISION, max_terms
                ),
            ]
        )
    )
    training_data = _build_design_matrix(
        labelled.unionByName(weakly_labelled), terms, 2 * max_examples
    )
    return ToxicityModel(
        terms,
        *fit_logistic(*training_data, len(terms), label_model.toxic_share),
        voters,
        label_model,
    )


def fit_logistic(
    features: Ragged,
    counts: np.ndarray,
    toxic_counts: np.ndarray,
    n_features: int,
    prior: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and an intercept to sets of `features`, given their text `counts` and `toxic_counts`.

    Runs accelerated gradient descent on the log loss with an elastic net penalty, scaling each step by a bound on the
    curvature. One pseudo-observation with no features and the soft label `prior` keeps the intercept finite.
    """
    row_idx = features.owners
    col_idx = features.values
    curvature_bounds = counts * (features.lengths + 1) / 4
    step_sizes = 1 / np.append(
        np.bincount(col_idx, curvature_bounds[row_idx], n_features) + _RIDGE,
        curvature_bounds.sum() + 0.25,
    )
    params = lookahead = np.append(np.zeros(n_features), np.log(prior / (1 - prior)))
    for step in range(_GRADIENT_STEPS):
        weights, intercept = lookahead[:-1], lookahead[-1]
        residuals = (
            counts
            * logistic(intercept + np.bincount(row_idx, weights[col_idx], len(counts)))
            - toxic_counts
        )
        gradient = (
            np.bincount(col_idx, residuals[row_idx], n_features)
            + _LASSO
            + _RIDGE * weights
        )
        new_params = lookahead - step_sizes * np.append(
            gradient, residuals.sum() + logistic(intercept) - prior
        )
        new_params[:-1] = new_params[:-1].clip(min=0)
        params, lookahead = new_params, new_params + step / (step + 3) * (
            new_params - params
        )
    return params[:-1], float(params[-1])


def _build_design_matrix(
    examples: DataFrame, terms: list[str], max_rows: int
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return the distinct term sets in `examples`, with the text count and label sum for each set."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            text_idx, term_idx = Terms(batch["text"]).find(terms)
            offsets = lengths_to_offsets(
                np.bincount(text_idx, minlength=batch.num_rows)
            ).astype(np.int32)
            feature_lists = pa.ListArray.from_arrays(
                offsets, term_idx[np.lexsort((term_idx, text_idx))].astype(np.int32)
            )
            yield pa.record_batch({"features": feature_lists, "label": batch["label"]})

    grouped = examples.mapInArrow(
        extract_features, "features array<int>, label double"
    ).groupBy("features")
    totals = grouped.agg(
        count("*").alias("n"), F.round(F.sum("label"), 6).alias("toxic")
    )
    table = totals.orderBy(desc("n"), "features").limit(max_rows).toArrow()
    feature_lists = table["features"].combine_chunks()
    features = Ragged(
        feature_lists.flatten().to_numpy(),
        lengths_to_offsets(feature_lists.value_lengths().to_numpy()),
    )
    return features, table["n"].to_numpy(), table["toxic"].to_numpy()


def _apply_text_udf(func: Callable[[pa.Array], np.ndarray], return_type: str) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, in slices of bounded size."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        slices = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.array(np.concatenate([func(batch["text"]) for batch in slices]))

    return arrow_udf(apply_in_slices, return_type)(valid_utf8_text())
