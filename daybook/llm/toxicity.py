"""Toxicity scoring with maximal-scoring passages and extreme-value statistics (Karlin and Altschul, PNAS 1990).

Words are scored by log-odds, and a linear scan finds every maximal passage. In n non-toxic words, the expected
number of passages scoring at least s is ``rate * n * exp(-decay * s)``, so the top score is Gumbel-distributed.
This gives each passage a p-value adjusted for text length. A document's evidence is derived from the sum of
its negative log p-values, and logistic calibration maps it to a probability. The probability has a floor,
since some documents are labelled toxic for reasons that their words do not show.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    exp,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    size,
    struct,
    transform,
    xxhash64,
)

from daybook.llm.batches import Columns, map_slices
from daybook.llm.corpus import read_corpus_table
from daybook.llm.expressions import total
from daybook.llm.log_odds import fit_lexicon
from daybook.llm.segments import maximal_segments
from daybook.llm.words import TokenizedTexts, unicode_char_map
from daybook.runtime import materialize

TOXICITY_THRESHOLD = 0.3
SIGNIFICANCE_LEVEL = 0.05
SIGNIFICANT_EVIDENCE = math.log1p(-math.log(SIGNIFICANCE_LEVEL))
MIN_LOG_EXPECTED = -700.0
MAX_NEWTON_STEPS = 200
# The prior for the floor is one toxic example in this many.
FLOOR_PRIOR_EXAMPLES = 100


@dataclass(frozen=True)
class NullDistribution:
    """Null model for non-toxic text: passages per word (``rate``) and the exponential ``decay`` of their scores."""

    rate: float
    decay: float

    def p_value(self, score: Column) -> Column:
        """Return the probability of a passage scoring at least ``score`` in ``n_words`` non-toxic words."""
        log_expected = log(self.rate * col("n_words")) - self.decay * score
        return -expm1(-exp(greatest(log_expected, lit(MIN_LOG_EXPECTED))))

    def evidence(self) -> Column:
        """Return log1p of the total surprisal of a row's ``passages``, or 0 if there are none."""
        return log1p(
            total(
                transform("passages", lambda p: -log(self.p_value(p["score"]))),
                "double",
            )
        )


@dataclass(frozen=True)
class Calibration:
    """Logistic calibration with a ``floor``, the toxic fraction of documents without significant evidence."""

    floor: float
    intercept: float
    slope: float

    @classmethod
    def fit(
        cls, evidence: np.ndarray, n_toxic: np.ndarray, n_examples: np.ndarray
    ) -> "Calibration":
        """Fit to the toxic and total example counts at each level of ``evidence``.

        Toxic examples without significant evidence only raise the floor. Including them in the logistic fit
        would flatten the curve and push non-toxic documents with one spurious match over the threshold.
        """
        is_insignificant = evidence < SIGNIFICANT_EVIDENCE
        n_unexplained = n_toxic * is_insignificant
        floor = (n_unexplained.sum() + 1) / (
            n_examples[is_insignificant].sum() + FLOOR_PRIOR_EXAMPLES
        )
        return cls(
            float(floor),
            *_fit_logistic(
                evidence, n_toxic - n_unexplained, n_examples - n_unexplained
            ),
        )

    def probability(self, evidence: Column) -> Column:
        """Return the probability that a document is toxic, given its ``evidence``."""
        return self.floor + (1 - self.floor) / (
            1 + exp(-self.intercept - self.slope * evidence)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A broadcast lexicon, the null distribution of passage scores, and the probability calibration."""

    lexicon: Broadcast
    chance: NullDistribution
    calibration: Calibration


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_features: int = 1_000_000,
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    At most ``max_examples`` labelled ids are sampled by hash, and ``max_features`` is the lexicon size.
    Together they bound the size of the broadcasts. Null labels and ids are ignored, and an id with both labels
    counts as toxic. Texts are deduplicated across ids; otherwise every word of a heavily duplicated text would
    look predictive. Calibration uses leave-one-out counts. Without toxic examples, every document gets the
    same low score.
    """
    examples = _training_examples(docs, labels, max_examples)
    lexicon = docs.sparkSession.sparkContext.broadcast(
        fit_lexicon(examples, max_features)
    )

    scanned = materialize(
        _with_passages(examples, lexicon, "label"), "toxicity_examples"
    )
    null_dist = _fit_null_distribution(scanned.filter("label = 0"))
    # Evidence is on a log scale, so rounding leaves at most a few thousand values to collect.
    histogram = (
        scanned.groupBy(F.round(null_dist.evidence(), 2))
        .agg(F.sum("label"), count("*"))
        .collect()
    )
    return ToxicityModel(
        lexicon,
        null_dist,
        Calibration.fit(*np.array(sorted(histogram), float).reshape(-1, 3).T),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and significant ``passages``.

    A passage has a ``start`` and exclusive ``end`` in code points, a ``score`` and a ``p_value``. Scoring uses
    only the text, without truncation. A null or empty text has no passages and gets the zero-evidence score.
    Duplicate rows and rows with null ids are preserved.
    """
    return _score_texts(_select_text(docs, "doc_id"), model, "doc_id")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged and without a shuffle."""
    # Move the text out of the row struct during scoring, so that no Arrow batch holds it twice.
    scored = _score_texts(
        _select_text(docs, struct("*").withField("text", lit("")).alias("row")),
        model,
        "row",
        "text",
    )
    non_toxic = scored.filter(col("score") < threshold)
    return non_toxic.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set used for evaluation. Null ids are never held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels in ``data_dir``, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and number of toxic passages."""
    docs = read_corpus_table(spark, data_dir)
    return score_toxicity(
        docs, fit_toxicity(docs, training_labels(spark, data_dir))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("passages").cast("long").alias("n_passages"),
    )


def _select_text(docs: DataFrame, keep_col: Column | str) -> DataFrame:
    return docs.select(keep_col, col("text").cast("string"))


def _training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return each example's ``text`` and ``label``, deduplicating by hash to avoid shuffling the text."""
    texts = _select_text(docs, "doc_id")
    max_label = F.max("label").alias("label")
    sampled_labels = (
        labels.filter(col("toxic").cast("int").isin(0, 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    deduped_labels = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy(xxhash64("text"))
        .agg(F.min("doc_id").alias("doc_id"), max_label)
        .groupBy("doc_id")
        .agg(max_label)
    )
    return texts.join(
        broadcast(materialize(deduped_labels, "example_ids")), "doc_id"
    ).select("text", "label")


def _score_texts(texts: DataFrame, model: ToxicityModel, *keep_cols: str) -> DataFrame:
    with_p_values = transform(
        "passages", lambda p: p.withField("p_value", model.chance.p_value(p["score"]))
    )
    return _with_passages(texts, model.lexicon, *keep_cols).select(
        *keep_cols,
        model.calibration.probability(model.chance.evidence()).alias("score"),
        F.filter(with_p_values, lambda p: p["p_value"] <= SIGNIFICANCE_LEVEL).alias(
            "passages"
        ),
    )


def _with_passages(texts: DataFrame, lexicon: Broadcast, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols``, ``n_words`` and maximal ``passages``. Keeping ``label`` enables leave-one-out scoring."""

    def find_passages(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"], unicode_char_map())
        scores = lexicon.value.word_scores(
            words, batch["label"].to_numpy() if "label" in keep_cols else None
        )
        starts = words.starts(np.arange(len(words)))
        ends = starts + words.lengths
        passages = [
            [
                (starts[lo + first], ends[lo + last], score)
                for first, last, score in maximal_segments(scores[lo:hi])
            ]
            for lo, hi in zip(words.offsets, words.offsets[1:])
        ]
        return {name: batch[name] for name in keep_cols} | {
            "n_words": np.diff(words.offsets),
            "passages": passages,
        }

    passage_type = "struct<start: long, end: long, score: double>"
    keep_cols_ddl = texts.select(*keep_cols).schema.toNullable().toDDL()
    return map_slices(
        texts,
        find_passages,
        f"{keep_cols_ddl}, n_words long, passages array<{passage_type}>",
    )


def _fit_null_distribution(non_toxic: DataFrame) -> NullDistribution:
    """Fit the Poisson rate and exponential tail by maximum likelihood, with one pseudo-observation of score 1."""
    sums = non_toxic.agg(
        F.sum("n_words"),
        F.sum(size("passages")),
        F.sum(total(col("passages.score"), "double")),
    )
    n_words, n_passages, score_sum = (1 + (value or 0) for value in sums.first())
    # Round off floating-point differences caused by nondeterministic summation order across tasks.
    return NullDistribution(
        rate=n_passages / n_words, decay=round(n_passages / score_sum, 6)
    )


def _fit_logistic(
    evidence: np.ndarray, n_toxic: np.ndarray, n_examples: np.ndarray
) -> tuple[float, float]:
    """Fit intercept and slope by damped Newton steps. A weak prior keeps them finite for separable classes."""
    design = np.column_stack([np.ones_like(evidence), evidence])
    prior = np.array([-3.0, 2.0])
    precision = 0.2
    weights = prior
    for _ in range(MAX_NEWTON_STEPS):
        probs = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        gradient = design.T @ (n_toxic - n_examples * probs) - precision * (
            weights - prior
        )
        hessian = (
            design.T * n_examples * probs * (1 - probs)
        ) @ design + precision * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights = weights + step / max(np.abs(step).max(), 1.0)
        if np.abs(step).max() < 1e-8:
            return float(weights[0]), float(weights[1])
    raise ArithmeticError("the calibration of toxicity scores did not converge")
