"""Tests for the ordinal quality classifier and the quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from gigledger.llm import queries
from gigledger.llm.boosted_trees import fit_trees
from gigledger.llm.corpus import sample_labelled_docs, read_documents, read_labels
from gigledger.llm.quality_classifier import (
    GOOD,
    POOR,
    TOXIC,
    fit_classifier,
    fit_ordinal,
    grades_from_labels,
    score_quality,
    filter_by_quality,
)
from gigledger.llm.quality_rules import apply_rules, fit_rules
from tests.llm.brute_force import compute_text_stats
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    assert_rows_equal,
    get_executed_plan,
    generate_text,
    sample_texts,
    table,
)
from tests.support import data_dir


@pytest.fixture(scope="module")
def split(spark):
    """Return the documents, training labels and held-out test labels."""
    docs, labels = (
        read(spark, data_dir("sf0.1")) for read in (read_documents, read_labels)
    )
    return docs, labels.where("doc_id % 3 > 0"), labels.where("doc_id % 3 = 0")


def test_classifier_ranks_and_selects_held_out_documents(split):
    docs, train_labels, test_labels = split
    scores = score_quality(
        docs, fit_classifier(docs, grades_from_labels(train_labels)), min_grade=GOOD
    )
    means = (
        scores.join(grades_from_labels(test_labels), "doc_id")
        .toPandas()
        .groupby("grade")
        .mean()
    )
    assert means.expected_grade.is_monotonic_increasing
    assert (
        means.kept[GOOD] > 0.98 and means.kept[TOXIC] < 0.15 and means.kept[POOR] < 0.02
    )


def test_classifier_generalizes_to_unseen_suffixes_and_fits_deterministically(spark):
    # "Grumbel" is a synthetic toxic word with a different suffix in every text that contains it.
    texts = [(i, generate_text(i, 60) + f" Grumbel{i}" * (i % 2)) for i in range(120)]
    ratings = spark.range(100).selectExpr("id AS doc_id", "1 - id % 2 AS grade")
    model = fit_classifier(table(spark, texts), ratings)
    scores = score_quality(table(spark, texts[100:]), model, min_grade=1)
    assert_rows_equal(
        scores.select("doc_id", "kept"), [(i, i % 2 == 0) for i in range(100, 120)]
    )
    refit_model = fit_classifier(table(spark, texts[::-1]).coalesce(1), ratings)
    assert np.array_equal(refit_model.weights, model.weights)


def test_classifier_learns_from_small_training_sample(split):
    docs, train_labels, test_labels = split
    model = fit_classifier(docs, grades_from_labels(train_labels), max_rows=100)
    scores = score_quality(docs, model, min_grade=GOOD).join(
        grades_from_labels(test_labels), "doc_id"
    )
    keep_rate = scores.toPandas().groupby("grade").kept.mean()
    assert keep_rate[GOOD] > 0.95 and keep_rate[POOR] < 0.5


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [3.0, -2.0]
    thresholds = [-1.0, 0.5, 2.0]
    values = rng.random((20_000, 2), np.float32)
    ranks = np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=len(values))
    )
    lengths = np.full(len(values), 2)
    features = np.tile([5, 9], len(values))
    model = fit_ordinal(10 * ranks, lengths, features, values.ravel())
    assert model.grades.tolist() == [0, 10, 20, 30]
    assert model.weights[[5, 9]] == pytest.approx(weights, abs=0.15)
    assert model.thresholds == pytest.approx(thresholds, abs=0.15)
    assert (np.diff(model.tail_probabilities(pa.array(["any text"]))) < 0).all()


def test_scoring_and_filtering_agree_on_edge_case_rows(spark):
    train_rows = [(i, generate_text(i, 40) + " dull" * (i % 2) * 9) for i in range(60)]
    ratings = spark.range(60).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 5, 1) AS grade"
    )
    model = fit_classifier(table(spark, train_rows), ratings)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(7, 200_000)),
        *[(20, "dull words")] * 2,
    ]
    scores = score_quality(table(spark, rows), model, min_grade=3).collect()
    assert len(scores) == len(rows)
    assert all(
        row.expected_grade == pytest.approx(1 + 4 * row.tail_probability)
        for row in scores
    )
    kept_ids = {row.doc_id for row in scores if row.kept}
    assert None in kept_ids and 20 not in kept_ids
    expected = [
        (*row, None, *CONFLICTING_COLUMNS) for row in rows if row[0] in kept_ids
    ]
    assert_rows_equal(
        filter_by_quality(table(spark, rows), model, min_grade=3), expected
    )


@pytest.mark.parametrize(
    ("grade", "expected"), [("NULL", (None, None, True)), ("1", (1.0, 0.0, False))]
)
def test_classifier_handles_null_or_single_grade(spark, grade, expected):
    docs = table(spark, [(1, "some text")])
    model = fit_classifier(docs, spark.sql(f"SELECT 1 AS doc_id, {grade} AS grade"))
    assert_rows_equal(score_quality(docs, model, min_grade=2), [(1, *expected)])


def test_training_sample_is_bounded_and_skips_null_or_unmatched_labels(spark):
    docs = table(spark, [(1, "b"), (1, "a"), (2, None), (3, "c"), (None, "d")])
    label_rows = [(1, 1), (1, 0), (2, 1), (3, None), (4, 1), (None, 1)]
    labels = spark.createDataFrame(label_rows, "doc_id int, quality int")
    assert_rows_equal(
        sample_labelled_docs(docs, labels, "quality", 9), [(1, 0, b"a"), (2, 1, b"")]
    )
    assert sample_labelled_docs(docs, labels, "quality", 1).count() == 1


def test_classifier_query_scores_every_document(spark):
    scores = queries.quality_grades(spark, data_dir("sf0.01")).toPandas()
    assert sorted(scores.doc_id) == sorted(doc_id for doc_id, _ in sample_texts())
    assert (
        scores.expected_grade.between(POOR, GOOD).all()
        and 0.6 < scores.kept.mean() < 0.9
    )


def test_rules_classify_held_out_documents(split):
    docs, train_labels, test_labels = split
    results = (
        apply_rules(docs, fit_rules(docs, train_labels))
        .join(test_labels, "doc_id")
        .toPandas()
    )
    assert not results.kept[results.base_failed].any()
    keep_rate = results[~results.base_failed].groupby("quality").kept.mean()
    assert keep_rate[1] > 0.99 and keep_rate[0] < 0.05


def test_rules_compute_edge_case_stats_without_labels_or_shuffle(spark, tmp_path):
    nine_gram = "a b c d e f g h i"
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(1, n) for n in (19, 20, 200_000)),
        # Repetition threshold boundary: 18 repeated words pass out of 60 but fail out of 59.
        *(f"{nine_gram} {generate_text(2, n)} {nine_gram}" for n in (42, 41)),
        *[
            nine_gram,
            nine_gram,
            "la " * 8,
            "la " * 9,
            "<a> #1\n \n \n<a> #1\n<a> #1 \n<a> #1",
        ],
    ]
    rows = [*enumerate(texts), (4, "one"), (None, "no id")]
    table(spark, rows).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    result = apply_rules(
        docs, fit_rules(docs, spark.sql("SELECT 1 AS doc_id, NULL AS quality"))
    )
    expected_stats = [compute_text_stats(*row) for row in rows]
    assert_rows_equal(result, [(*row, not row[-1], 0.5) for row in expected_stats])
    assert "Exchange" not in get_executed_plan(result)


def test_rules_query_matches_brute_force(spark):
    expected = [compute_text_stats(*row) for row in sample_texts()]
    assert_rows_equal(queries.quality_checks(spark, data_dir("sf0.01")), expected)


@pytest.mark.parametrize("direction", [1, -1, 0])
def test_monotonic_constraints_hold_on_non_monotonic_data(direction):
    rng = np.random.default_rng(1)
    features = rng.random((3000, 2))
    labels = np.sin(12 * features[:, 0]) + 2 * features[:, 1] > 1
    model = fit_trees(
        features, labels, [direction, 0], trees=40, depth=4, learning_rate=0.3
    )
    grid = np.stack(np.meshgrid(*[np.linspace(0, 1, 60)] * 2), axis=-1)
    deltas = np.diff(model.probabilities(grid.reshape(-1, 2)).reshape(60, 60), axis=1)
    if direction:
        assert (direction * deltas >= -1e-12).all()
    else:
        assert deltas.min() < 0 < deltas.max()
        assert ((model.probabilities(features) > 0.5) == labels).mean() > 0.95
