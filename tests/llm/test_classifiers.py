"""Tests for the toxicity and quality classifiers. The toxic terms and low-quality lines are synthetic."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat

from churnledger.llm.learning import SampleLimits, collect_labelled_sample
from churnledger.llm.line_features import FEATURES, extract_line_features
from churnledger.llm.quality import LinearChainBatch, fit_quality
from churnledger.llm.queries import quality_scores, read_table, toxicity_scores
from churnledger.llm.toxicity import ToxicityTrainingConfig, fit_toxicity
from churnledger.runtime import create_small_dataframe
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text, words
from tests.support import assert_rows_equal, pairwise_auc


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, label int")


def sentence(seed):
    return generate_text(12, seed).capitalize() + "."


def menu(seed):
    return " | ".join(words(9, seed))


def test_learning_term_interactions_requires_latent_factors(spark):
    pairs = {
        ("vile", "martians"): 1,
        ("kind", "martians"): 0,
        ("vile", "cruelty"): 0,
        ("kind", "cruelty"): 1,
    }
    cases = random.Random(0).choices(list(pairs), k=1200)
    docs_df = documents(
        spark,
        [
            f"{first} {generate_text(10, i)} {second}"
            for i, (first, second) in enumerate(cases)
        ],
    )
    labels_df = labels(
        spark, [(doc_id, pairs[case]) for doc_id, case in enumerate(cases[:1000])]
    )

    def compute_accuracy(factors):
        model = fit_toxicity(
            docs_df, labels_df, "label", ToxicityTrainingConfig(factors=factors)
        )
        held_out_rows = model.score(docs_df).where("doc_id >= 1000").collect()
        return np.mean(
            [row.predicted == pairs[cases[row.doc_id]] for row in held_out_rows]
        )

    assert compute_accuracy(factors=8) > 0.97 and compute_accuracy(factors=0) < 0.8


def test_learns_thousands_of_distinct_toxic_terms(spark):
    cases = [(f"you insult{i}", 1) for i in range(3000)] * 8
    cases += [
        (f"you {generate_text(8, i % 50)}" if i % 3 else "you", 0)
        for i in range(24_000)
    ]
    docs_df = documents(spark, [text for text, _ in cases])
    labels_df = labels(
        spark, [(doc_id, label) for doc_id, (_, label) in enumerate(cases)]
    )
    model = fit_toxicity(
        docs_df,
        labels_df,
        "label",
        ToxicityTrainingConfig(sample=SampleLimits(len(cases), 1_000_000)),
    )
    test_df = documents(
        spark, ["you stranger", *(f"what an insult{i} you are" for i in range(3000))]
    )
    assert_rows_equal(model.drop_toxic(test_df), [(0, "you stranger")])


def test_learns_interactions_between_rare_terms(spark):
    pairs = {
        "vile martians": 1,
        "kind martians": 0,
        "vile cruelty": 0,
        "kind cruelty": 1,
    }
    # Each of these 2,400 distractor terms is more frequent and more predictive than the paired terms.
    distractors = {
        " ".join(f"word{topic}x{position}" for position in range(100)): topic % 2
        for topic in range(24)
    }
    cases = [*pairs.items()] * 100 + [*distractors.items()] * 210
    labels_df = labels(
        spark, [(doc_id, label) for doc_id, (_, label) in enumerate(cases)]
    )
    model = fit_toxicity(
        documents(spark, [text for text, _ in cases]), labels_df, "label"
    )
    assert_rows_equal(
        model.score(documents(spark, pairs)).select("doc_id", "predicted"),
        [*enumerate(pairs.values())],
    )


def test_detects_toxic_term_at_end_of_long_text(spark, odd_documents):
    docs_df = documents(
        spark, [generate_text(30, i) + " Numbskull!" * (i % 5 == 0) for i in range(500)]
    )
    model = fit_toxicity(
        docs_df, labels(spark, [(i, int(i % 5 == 0)) for i in range(500)]), "label"
    )
    mixed_df = odd_documents.unionByName(
        documents(spark, [(99, f"{LONG_TEXT} numbskull")]), allowMissingColumns=True
    )
    assert_rows_equal(model.drop_toxic(mixed_df), odd_documents)


@pytest.mark.parametrize("transition", [-1.0, 0.0, 2.5])
def test_marginals_match_brute_force_enumeration(transition):
    sizes = np.array([3, 0, 6, 1, 6, 2])
    potentials = np.random.default_rng(0).normal(0, 2, sizes.sum())
    expected = []
    for chain in np.split(potentials, np.cumsum(sizes)[:-1]):
        labellings = np.array(list(itertools.product([0, 1], repeat=len(chain))))
        weights = np.exp(
            labellings @ chain + transition * (np.diff(labellings) == 0).sum(axis=1)
        )
        expected.extend(weights @ labellings / weights.sum())
    assert LinearChainBatch(sizes).marginals(potentials, transition) == pytest.approx(
        expected
    )


def test_line_features_are_correct_and_independent_of_batch():
    text = "\n go go go go!\r\n\nA 1.\nA 1."
    single = extract_line_features(pa.array([text]))
    batched = extract_line_features(pa.array(["go go go", None, text, "A 1."]))
    assert batched.sizes.tolist() == [1, 0, 3, 1] and np.array_equal(
        single[0], batched[2]
    )
    features = dict(zip(FEATURES, single[0].T.tolist(), strict=True))
    assert np.exp(features["log_bytes"]) == pytest.approx([12, 4, 4])
    assert (features["stutters"], features["digits"]) == ([0.5, 0, 0], [0, 0.5, 0.5])
    assert (features["is_repeated_line"], features["starts_in_lower_case"]) == (
        [0, 1, 1],
        [1, 0, 0],
    )


def test_line_labels_are_learned_from_document_labels(spark):
    rng = random.Random(0)
    line_labels = [
        [rng.random() < (0.85 if i % 2 else 0.15) for _ in range(7)] for i in range(400)
    ]
    texts = [
        "\n".join((sentence if is_good else menu)(rng.random()) for is_good in flags)
        for flags in line_labels
    ]
    labels_df = labels(
        spark,
        [(doc_id, int(rng.choice(flags))) for doc_id, flags in enumerate(line_labels)],
    )
    model = fit_quality(documents(spark, texts), labels_df, "label")

    mixed_df = documents(
        spark, ["\n\n".join([*map(sentence, range(6)), *map(menu, range(3))])]
    )
    lines = model.label_lines(mixed_df).orderBy("line_number").collect()
    assert [line.is_good for line in lines] == [True] * 6 + [False] * 3
    weighted_mean = np.average(
        [line.probability for line in lines], weights=[len(line.line) for line in lines]
    )
    assert model.score(mixed_df).first().score == pytest.approx(weighted_mean)


def test_sample_is_bounded_balanced_and_deterministic(spark):
    docs_df = documents(spark, [generate_text(10, i) for i in range(2000)])
    labels_df = labels(spark, [(i, int(i < 100)) for i in range(2000)])

    def collect_sample(df, limits):
        return collect_labelled_sample(
            df, labels_df, "label", lambda text: array_repeat(F.hash(text), 10), limits
        )

    baseline, repartitioned = (
        collect_sample(df, SampleLimits(200, 10_000))
        for df in (docs_df, docs_df.repartition(5))
    )
    assert np.array_equal(baseline.features.values, repartitioned.features.values)
    assert 150 < len(baseline.labels) <= 200 and baseline.labels.sum() > 80
    assert np.average(baseline.labels, weights=baseline.weights) == pytest.approx(0.05)
    assert len(collect_sample(docs_df, SampleLimits(200, 505)).features.values) == 500


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_handles_edge_case_rows_and_labels(spark, fit, odd_documents):
    labels_df = labels(
        spark,
        [
            (1, 0),
            (2, None),
            (3, 7),
            (5, 0),
            (6, 0),
            (7, 1),
            (7, 0),
            (None, 1),
            (404, 1),
        ],
    )
    rows = fit(odd_documents, labels_df, "label").score(odd_documents).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) and all(0 <= row.score <= 1 for row in rows)
    assert (
        scores[1] == scores[2] == scores[3]
        and scores[7] == pytest.approx(scores[-8])
        and scores[7] > scores[5]
    )


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_handles_empty_tables_and_single_class(spark, fit, no_documents):
    docs_df = documents(spark, map(sentence, range(5)))
    untrained_model = fit(no_documents, labels(spark, []), "label")
    assert untrained_model.score(no_documents).collect() == []
    assert {row.score for row in untrained_model.score(docs_df).collect()} == {0.5}
    assert {
        row.predicted
        for row in fit(docs_df, labels(spark, [(0, 0), (1, 0)]), "label")
        .score(docs_df)
        .collect()
    } == {0}


@pytest.mark.parametrize(
    ("query", "label", "n_folds", "fold"),
    [(toxicity_scores, "toxic", 5, 0), (quality_scores, "quality", 3, 1)],
)
def test_held_out_scores_are_accurate_without_label_leakage(
    spark, large_sample_dir, tmp_path, query, label, n_folds, fold
):
    scores_df = query(spark, large_sample_dir)
    labels_df = read_table(spark, large_sample_dir, "labels")
    pdf = scores_df.join(labels_df, "doc_id").toPandas()
    assert pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in pdf.doc_id
    ]
    test_pdf = pdf[pdf.held_out]
    assert (
        pairwise_auc(test_pdf.score, test_pdf[label]) > 0.96
        and (test_pdf.predicted == test_pdf[label]).mean() > 0.96
    )

    (tmp_path / "documents.parquet").symlink_to(f"{large_sample_dir}/documents.parquet")
    pdf.assign(**{label: pdf[label] ^ pdf.held_out})[["doc_id", label]].to_parquet(
        tmp_path / "labels.parquet"
    )
    assert_rows_equal(query(spark, str(tmp_path)), scores_df)
