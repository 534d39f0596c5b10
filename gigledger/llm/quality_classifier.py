"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link.

All grades share one weight per hashed text feature, and ordered thresholds split the resulting
score into grades: P(grade >= g) is the logistic function of the score minus the threshold for g
(McCullagh, "Regression models for ordinal data", JRSS B 1980). The model is fitted on a bounded
sample of rated documents and then scores the corpus without a shuffle. Feature selection runs in
Spark, so only features that correlate with the grades are collected for the optimizer.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gigledger.llm.batches import (
    LazyBroadcast,
    change_mask,
    flatten_bytes,
    to_list_array,
    map_chunks,
    text_udf,
)
from gigledger.llm.boosted_trees import logistic
from gigledger.llm.corpus import doc_id, sample_labelled_docs, text_or_empty
from gigledger.llm.units import Words, mix64
from gigledger.sources.scratch import materialize, scratch_scope

POOR, TOXIC, GOOD = range(3)

MAX_TRAINING_ROWS = 8_000
FEATURE_BITS = 20

# Each punctuation mark has its own byte class.
_BYTE_CLASSES = np.arange(256)
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0x80:] = ord("a")

# Prefix features let the model generalise to a word's inflections and compounds.
_STEM_BYTES = range(4, 9)
_NUM_TOP_FEATURES = 100
# Feature values are quantized to this step, so sums are order-independent and fits reproducible.
_VALUE_STEP = 2.0**-10
# Z-scores up to this threshold are treated as noise. A small sample has fewer spurious features
# and would be left with no features at all, so the threshold is capped at log(sample size) / 2.
_NOISE_THRESHOLD = 4
# Prior standard deviation for the weight of a feature that perfectly separates two grades.
_MAX_PRIOR_SCALE = 20
_SCORE_SCHEMA = "struct<expected_grade: double, tail_probability: double>"


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted ordinal model. ``thresholds[i]`` separates ``grades[i]`` and ``grades[i + 1]``."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @cached_property
    def _weighed(self) -> np.ndarray:
        return self.weights != 0

    def tail_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return P(grade >= g) for each text and each grade g."""
        rows, features, values = extract_hashed_features(texts, self._weighed)
        scores = np.bincount(rows, self.weights[features] * values, len(texts))
        return logistic(scores[:, None] - np.append(-np.inf, self.thresholds))


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Map the ``quality`` and ``toxic`` flags to a grade: ``POOR``, ``TOXIC`` or ``GOOD``.

    ``TOXIC`` applies only when ``quality`` is positive. A null ``quality`` gives a null grade, and
    a null ``toxic`` is treated as non-toxic.
    """
    toxicity_grade = F.when(F.col("toxic") > 0, TOXIC).otherwise(GOOD)
    grade = F.when(F.col("quality") == 0, POOR).when(
        F.col("quality") > 0, toxicity_grade
    )
    return labels.select("doc_id", grade.alias("grade"))


def fit_classifier(
    docs: DataFrame, ratings: DataFrame, *, max_rows: int = MAX_TRAINING_ROWS
) -> OrdinalModel:
    """Fit the model on at most ``max_rows`` documents with an integer ``grade`` in ``ratings``."""
    with scratch_scope():
        training_df = materialize(
            sample_labelled_docs(docs, ratings, "grade", max_rows)
        )
        scales = _compute_prior_scales(training_df)
        sample = (
            _extract_feature_lists(training_df, scales > 0).toArrow().sort_by("doc_id")
        )
    return fit_ordinal(
        sample["grade"].to_numpy(),
        pc.list_value_length(sample["features"]).to_numpy(),
        pc.list_flatten(sample["features"]).to_numpy(),
        pc.list_flatten(sample["values"]).to_numpy(),
        scales,
    )


def _compute_prior_scales(training_df: DataFrame) -> np.ndarray:
    """Compute each weight's prior standard deviation from how well its feature separates adjacent
    grades, beyond the noise threshold. Without this, the many rare words would overfit the sample.
    """
    scales = np.zeros(1 << FEATURE_BITS)
    counts = dict(training_df.groupBy("label").count().collect())
    if len(counts) < 2:
        return scales

    def explode_features(batch: pa.RecordBatch) -> list:
        rows, features, values = extract_hashed_features(batch["text"])
        return [batch["label"].take(rows), features, values.astype(np.float64)]

    def sum_for_grades(value: Column, *grades: int) -> Column:
        return F.sum(F.when(F.col("grade").isin(*grades), value).otherwise(0))

    def compute_scale(lower: int, upper: int) -> Column:
        value = F.col("value")
        n = counts[lower] + counts[upper]
        lower_sum = sum_for_grades(value, lower)
        upper_sum = sum_for_grades(value, upper)
        sum_of_squares = (
            sum_for_grades(value * value, lower, upper)
            - (lower_sum + upper_sum) ** 2 / n
        )
        contrast = (upper_sum * counts[lower] - lower_sum * counts[upper]) / (
            counts[lower] * counts[upper]
        ) ** 0.5
        z_threshold = min(_NOISE_THRESHOLD, math.log(n) / 2)
        return (
            _MAX_PRIOR_SCALE
            * (F.abs(contrast) / F.sqrt(sum_of_squares + 1) - z_threshold)
            / n**0.5
        )

    pair_scales = [compute_scale(*pair) for pair in pairwise(sorted(counts))]
    selected_features = (
        map_chunks(
            training_df, explode_features, "grade bigint, feature int, value double"
        )
        .groupBy("feature")
        .agg(F.greatest(F.lit(0.0), *pair_scales).alias("scale"))
        .filter("scale > 0")
        .toArrow()
    )
    scales[selected_features["feature"].to_numpy()] = selected_features[
        "scale"
    ].to_numpy()
    return scales


def _extract_feature_lists(
    training_df: DataFrame, feature_mask: np.ndarray
) -> DataFrame:
    broadcast_mask = LazyBroadcast(training_df.sparkSession, feature_mask)

    def featurize(batch: pa.RecordBatch) -> list:
        rows, features, values = extract_hashed_features(
            batch["text"], broadcast_mask.value
        )
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        list_arrays = [
            to_list_array(entries, offsets) for entries in (features, values)
        ]
        return [batch["doc_id"], batch["label"], *list_arrays]

    schema = "doc_id bigint, grade bigint, features array<int>, values array<float>"
    return map_chunks(training_df, featurize, schema)


def score_quality(
    docs: DataFrame,
    model: OrdinalModel,
    *,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for each row.

    ``tail_probability`` is P(grade >= ``min_grade``), and a row is kept if it is at least
    ``min_probability``. Each row is scored independently on its full text, even if its id is null
    or duplicated. Null text is treated as empty. A model fitted without any ratings returns null
    scores and keeps every row. Other columns are ignored, and empty input gives empty output.
    """
    scores = docs.select(
        doc_id(),
        _build_score_column(docs.sparkSession, model, min_grade).alias("scores"),
    )
    is_kept = F.coalesce(F.col("tail_probability") >= min_probability, F.lit(True))
    return scores.select("doc_id", "scores.*").withColumn("kept", is_kept)


def filter_by_quality(
    docs: DataFrame,
    model: OrdinalModel,
    *,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, preserving all input columns."""
    tail_probability = _build_score_column(docs.sparkSession, model, min_grade)[
        "tail_probability"
    ]
    return docs.filter(F.coalesce(tail_probability >= min_probability, F.lit(True)))


def _build_score_column(
    spark: SparkSession, model: OrdinalModel, min_grade: int
) -> Column:
    if not len(model.grades):
        return F.lit(None).cast(_SCORE_SCHEMA)
    # Safe to broadcast: the model has a fixed size of one weight per hash bucket.
    broadcast_model = LazyBroadcast(spark, model)

    def score_texts(texts: pa.Array) -> list:
        grades = broadcast_model.value.grades
        tail_probs = broadcast_model.value.tail_probabilities(texts)
        min_grade_probs = tail_probs[:, grades >= min_grade].max(axis=1, initial=0)
        return [tail_probs @ np.diff(grades, prepend=0), min_grade_probs]

    return text_udf(spark, score_texts, _SCORE_SCHEMA)(text_or_empty())


def extract_hashed_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return sparse (row, feature, value) arrays sorted by row, limited to any ``feature_mask``.

    Each word contributes its lowercased form, its stems and its shape: the classes of its first and
    last byte and whether it repeats the previous word. A shape's value is the square root of its
    relative frequency; a word's or stem's value saturates at 1 at a relative frequency of
    ``1 / _NUM_TOP_FEATURES``. One extra feature encodes the word count, bucketed by powers of two.
    """
    words, (data, _) = Words(texts, fold_case=True), flatten_bytes(texts)
    n_words = np.diff(words.bounds)
    word_hashes = words.gram_hashes(1)
    rows = np.repeat(np.arange(len(texts)), n_words)
    is_repeat = ~change_mask(word_hashes, rows)
    word_shapes = (
        _BYTE_CLASSES[data[words.starts]] << 9
        | _BYTE_CLASSES[data[words.stops - 1]] << 1
        | is_repeat
    )
    length_buckets = -1 - np.frexp(n_words)[1].astype(np.int64)

    feature_groups = [
        (rows, word_hashes, n_words / _NUM_TOP_FEATURES),
        *(
            (rows[with_stem], stems, n_words / _NUM_TOP_FEATURES)
            for with_stem, stems in words.stems(_STEM_BYTES)
        ),
        (rows, word_shapes, n_words),
        (np.arange(len(texts)), length_buckets, np.ones(len(texts))),
    ]
    rows, features, values = map(
        np.concatenate,
        zip(
            *(
                _compute_term_frequencies(*group, feature_mask)
                for group in feature_groups
            )
        ),
    )
    order = np.argsort(rows, kind="stable")
    values = np.rint(values[order] / _VALUE_STEP) * _VALUE_STEP
    return rows[order], features[order].astype(np.int32), values.astype(np.float32)


def _compute_term_frequencies(
    rows: np.ndarray,
    keys: np.ndarray,
    saturation_counts: np.ndarray,
    feature_mask: np.ndarray | None,
) -> tuple[np.ndarray, ...]:
    """Return (row, feature, value) per row and distinct key, saturating at ``saturation_counts``."""
    buckets = (mix64(keys) >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
    entries = rows << FEATURE_BITS | buckets
    entries = np.sort(
        entries if feature_mask is None else entries[feature_mask[buckets]]
    )
    run_starts = np.flatnonzero(change_mask(entries))
    rows, features = np.divmod(entries[run_starts], 1 << FEATURE_BITS)
    return (
        rows,
        features,
        np.sqrt(
            np.diff(run_starts, append=len(entries)) / saturation_counts[rows]
        ).clip(max=1),
    )


def fit_ordinal(
    ratings: np.ndarray,
    lengths: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    scales: np.ndarray | float = _MAX_PRIOR_SCALE,
) -> OrdinalModel:
    """Fit an ordinal model by maximising the penalised likelihood.

    ``features`` and ``values`` are flattened by row, with ``lengths[i]`` entries for row ``i``.
    ``scales`` is the prior standard deviation of each feature's weight.
    """
    grades, ranks = np.unique(ratings, return_inverse=True)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    if len(grades) < 2:
        return OrdinalModel(grades, np.empty(0), weights)

    rows = np.repeat(np.arange(len(ranks)), lengths)
    scales = np.broadcast_to(scales, weights.shape)
    active_features = np.flatnonzero(np.bincount(features))
    columns, values = (
        np.searchsorted(active_features, features),
        values * scales[features],
    )

    def decode_thresholds(threshold_params: np.ndarray) -> np.ndarray:
        """Build the thresholds from the first one and the log gaps, which keeps them ordered."""
        return np.cumsum(np.append(threshold_params[0], np.exp(threshold_params[1:])))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefs, threshold_params = np.split(params, [len(active_features)])
        scores = np.bincount(rows, coefs[columns] * values, len(ranks))
        cutpoints = np.concatenate(
            [[-np.inf], decode_thresholds(threshold_params), [np.inf]]
        )
        p_at_least = logistic(scores - cutpoints[ranks])
        p_above = logistic(scores - cutpoints[ranks + 1])
        likelihood = np.maximum(p_at_least - p_above, 1e-300)
        lower = p_at_least * (1 - p_at_least) / likelihood
        upper = p_above * (1 - p_above) / likelihood
        coef_grad = np.bincount(
            columns, (upper - lower)[rows] * values, len(active_features)
        )
        cutpoint_grad = np.bincount(ranks, lower)[1:] - np.bincount(ranks, upper)[:-1]
        threshold_param_grad = np.cumsum(cutpoint_grad[::-1])[::-1] * np.append(
            1, np.exp(threshold_params[1:])
        )
        loss = coefs @ coefs / 2 - np.log(likelihood).sum()
        return loss, np.append(coef_grad + coefs, threshold_param_grad)

    solution = _minimize_lbfgs(
        loss_and_gradient, np.zeros(len(active_features) + len(grades) - 1)
    )
    weights[active_features] = (
        solution[: len(active_features)] * scales[active_features]
    )
    return OrdinalModel(
        grades, decode_thresholds(solution[len(active_features) :]), weights
    )


def _minimize_lbfgs(loss_and_gradient: Callable, params: np.ndarray) -> np.ndarray:
    """Run L-BFGS with a backtracking line search until the loss converges."""
    loss, gradient = loss_and_gradient(params)
    history: deque = deque(maxlen=12)
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )

        step = direction / max(1, np.abs(direction).max())
        while (trial := loss_and_gradient(params + step))[0] > loss + 1e-4 * (
            gradient @ step
        ):
            step = step / 2
        if loss - trial[0] <= 1e-7 * max(loss, 1):
            return params + step
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
