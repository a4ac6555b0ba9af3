"""Word log-odds between toxic and clean text, with a Dirichlet prior (Monroe, Colaresi and Quinn, 2008).

A word's features are the full word and its prefixes, so stems generalise to unseen word endings. Each
distinct word is counted once per document, which prevents repetitive texts from dominating the counts.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from daybook.llm.batches import Columns, map_slices
from daybook.llm.words import GOLDEN_RATIO, TokenizedTexts, unicode_char_map
from daybook.runtime import materialize

STEM_LENGTHS = (4, 5, 6, 7)
PRIOR_COUNT = 2.0
MIN_COUNT = 3
MIN_LOG_ODDS = 2.0
# A feature's score is its log-odds minus this many standard errors.
STANDARD_ERRORS = 1.5
MIN_DRIFT = 0.01
ALL_WORDS_FEATURE = 0


class Lexicon:
    """The ``features`` that indicate toxicity, with their ``toxic`` and ``clean`` counts and per-class totals."""

    def __init__(
        self,
        features: np.ndarray,
        toxic: np.ndarray,
        clean: np.ndarray,
        totals: tuple[int, int],
    ):
        self._features = pd.Index(features.view(np.uint64))
        self._toxic = toxic
        self._clean = clean
        self._toxic_share = _toxic_share(*totals)

    def word_scores(
        self, words: TokenizedTexts, train_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each word's highest feature score, defaulting to a small negative drift so that passages end.

        When scoring training texts, pass ``train_labels`` for leave-one-out scoring: each text's own counts
        are subtracted, so it is scored as if unseen.
        """
        scores = np.full(len(words), -MIN_DRIFT)
        is_first = None if train_labels is None else _first_occurrence_mask(words)
        for features, has_feature in _features(words):
            indices = self._features.get_indexer(features)
            matched = np.flatnonzero((indices >= 0) & has_feature)
            indices = indices[matched]
            text_ids = words.text_numbers[matched]
            toxic = self._toxic[indices]
            clean = self._clean[indices]
            if train_labels is not None:
                pair_ids = np.unique(
                    text_ids * len(self._features) + indices, return_inverse=True
                )[1]
                counts = np.bincount(pair_ids, is_first[matched])[pair_ids]
                toxic = toxic - counts * train_labels[text_ids]
                clean = clean - counts * (1 - train_labels[text_ids])
            scores[matched] = np.maximum(
                scores[matched], self._feature_scores(toxic, clean)
            )
        return scores

    def _feature_scores(self, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        smoothed_toxic, smoothed_clean, odds = _posterior(
            toxic, clean, self._toxic_share
        )
        log_odds = np.log(odds)
        lower_bound = log_odds - STANDARD_ERRORS * np.sqrt(
            1 / smoothed_toxic + 1 / smoothed_clean
        )
        return np.where(
            (toxic >= MIN_COUNT) & (log_odds >= MIN_LOG_ODDS), lower_bound, -np.inf
        )


def fit_lexicon(examples: DataFrame, max_features: int) -> Lexicon:
    """Count the features of each ``text`` by ``label``, and keep up to ``max_features`` with the highest odds."""
    partial_counts = map_slices(
        examples,
        _count_features,
        "feature long, toxic long, clean long",
        slice_bytes=4 << 20,
    )
    counts = partial_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    is_total = col("feature") == ALL_WORDS_FEATURE
    counts = materialize(
        counts.where(is_total | (col("toxic") >= MIN_COUNT)), "feature_counts"
    )
    totals = tuple(counts.where(is_total).select("toxic", "clean").first() or (0, 0))

    # Subtract one from the clean count to include features that qualify when a clean example is left out.
    odds = _posterior(
        col("toxic"), greatest(col("clean") - 1, lit(0)), _toxic_share(*totals)
    )[2]
    toxic_features = counts.where(~is_total & (odds >= math.exp(MIN_LOG_ODDS)))
    table = toxic_features.orderBy(odds.desc(), "feature").limit(max_features).toArrow()
    return Lexicon(
        *(table[name].to_numpy() for name in ("feature", "toxic", "clean")), totals
    )


def _posterior(toxic, clean, toxic_share: float):
    """Return both counts smoothed by the prior, and the ratio of their rates. Accepts arrays or columns.

    The prior follows the class proportions over all words, so a feature with no observations has even odds.
    """
    smoothed_toxic = toxic + PRIOR_COUNT * toxic_share
    smoothed_clean = clean + PRIOR_COUNT * (1 - toxic_share)
    return (
        smoothed_toxic,
        smoothed_clean,
        smoothed_toxic / smoothed_clean * ((1 - toxic_share) / toxic_share),
    )


def _toxic_share(toxic_words: int, clean_words: int) -> float:
    return (toxic_words + 1) / (toxic_words + clean_words + 2)


def _features(words: TokenizedTexts):
    """For each feature type, yield the per-word hashes and a mask of the words long enough to have it."""
    yield words.hashes(), words.lengths > 0
    for stem_length in STEM_LENGTHS:
        yield words.hashes(stem_length) + np.uint64(
            stem_length
        ), words.lengths >= stem_length


def _first_occurrence_mask(words: TokenizedTexts) -> np.ndarray:
    """Return a mask marking the first occurrence of each word within its text."""
    return ~pd.Index(
        words.hashes() + words.text_numbers.view(np.uint64) * GOLDEN_RATIO
    ).duplicated()


def _count_features(rows: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(rows["text"], unicode_char_map())
    is_first = _first_occurrence_mask(words)
    labels = rows["label"].to_numpy()[words.text_numbers]
    feature_groups = [(np.full(len(words), ALL_WORDS_FEATURE, np.uint64), is_first)]
    feature_groups += [
        (features, has_feature & is_first) for features, has_feature in _features(words)
    ]
    codes, unique_features = pd.factorize(
        np.concatenate([features[mask] for features, mask in feature_groups])
    )
    toxic = np.bincount(
        codes, np.concatenate([labels[mask] for _, mask in feature_groups])
    ).astype(np.int64)
    return {
        "feature": unique_features.view(np.int64),
        "toxic": toxic,
        "clean": np.bincount(codes) - toxic,
    }
