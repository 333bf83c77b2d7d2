"""Toxicity scoring based on the clauses matched by a weighted finite-state grammar."""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from tillhouse.llm.abuse_grammar import AbuseGrammar
from tillhouse.llm.blocks import WorkerCache, map_blocks
from tillhouse.llm.corpus import packed, text_as_valid_utf8, with_struct_fields
from tillhouse.llm.insult_stems import learn_stems
from tillhouse.session import materialize, ensure_parallelism, short_lived_steps

MAX_EXAMPLES = 10_000
# Coefficients for the intercept, clause weight and text length. With these, a short text is toxic if it has one
# targeted insult or two untargeted ones. Training starts from them and is regularized toward them by PRIOR_STRENGTH.
PRIOR_COEFFICIENTS = (-3.0, 3.5, -1.0)
PRIOR_STRENGTH = 0.5
SCORE_SCHEMA = (
    "score double, clause_weight double, n_tokens long, "
    "clauses array<struct<wording: string, kind: string, weight: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insult stems for the grammar, plus a logistic regression on clause weights. Usable without training."""

    stems: Mapping[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "ToxicityModel":
        """Train on at most ``max_examples`` labeled documents, sampled by the hash of their id.

        ``labels`` has columns ``doc_id`` and ``toxic``. Null ids and labels are ignored. Rows are deduplicated by id,
        taking the max text and marking the id toxic if any of its labels is. With no examples, the model is untrained.
        """
        valid_labels = labels.select(
            "doc_id", (col("toxic").cast("int") != 0).alias("toxic")
        ).dropna()
        deduped_labels = valid_labels.groupBy("doc_id").agg(
            F.max("toxic").alias("toxic")
        )
        sampled_labels = deduped_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
            max_examples
        )
        labeled = docs.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        with short_lived_steps(docs.sparkSession):
            examples = ensure_parallelism(
                materialize(
                    labeled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
                )
            )
            stems = learn_stems(examples)
            scored = (
                cls(stems)
                .score(examples)
                .select("doc_id", "clause_weight", "n_tokens", "toxic")
                .toArrow()
            )
        _, clause_weights, n_tokens, is_toxic = (
            column.to_numpy() for column in scored.sort_by("doc_id").columns
        )
        return cls(
            stems,
            _fit_logistic_regression(_features(clause_weights, n_tokens), is_toxic),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that ``text`` is toxic, and the columns that explain it.

        These are the matched ``clauses``, their total ``clause_weight`` and the text's ``n_tokens``. Null texts are
        treated as empty. Each row is scored independently and in full, so duplicate rows and nulls in other columns
        are preserved, and empty input gives empty output. Existing columns with the same names as the output columns
        are overwritten.
        """
        grammar = WorkerCache(docs.sparkSession, AbuseGrammar, dict(self.stems))
        coefficients = self.coefficients

        def score_block(texts: pa.Array) -> dict:
            n_tokens, clauses = grammar.get().parse(texts)
            weights = np.array(
                [
                    sum(weight for _, _, weight in doc_clauses)
                    for doc_clauses in clauses
                ],
                np.float64,
            )
            scores = _logistic(_features(weights, n_tokens) @ coefficients)
            return {
                "score": scores,
                "clause_weight": weights,
                "n_tokens": n_tokens,
                "clauses": clauses,
            }

        return with_struct_fields(
            docs, map_blocks(text_as_valid_utf8(), score_block, SCORE_SCHEMA)
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, with their original columns unchanged."""
        scored = self.score(docs.select("text", packed(docs).alias("original")))
        return scored.filter(col("score") < threshold).select("original.*")


def _features(clause_weights: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Build the feature matrix. Length only counts when a clause matched: longer texts have more spurious matches."""
    length_penalty = np.minimum(clause_weights, 1) * np.log1p(n_tokens / 100)
    return np.column_stack(
        [np.ones(len(n_tokens)), np.log1p(clause_weights), length_penalty]
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic_regression(
    features: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with a Gaussian prior, using Newton's method with a capped step size."""
    prior = coefficients = np.array(PRIOR_COEFFICIENTS)
    for _ in range(200):
        probabilities = _logistic(features @ coefficients)
        gradient = features.T @ (probabilities - is_toxic) + PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-9:
            break
    return tuple(coefficients.round(6).tolist())
