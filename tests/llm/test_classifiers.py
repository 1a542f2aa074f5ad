"""Tests for the toxicity lexicon and quality model, using synthetic toxic and corrupted text."""

import random

import numpy as np
import pytest

from fleetspark.llm.folding import normalize_words
from fleetspark.llm.labels import sample_labelled_documents
from fleetspark.llm.quality import (
    FourierFeatures,
    fit_quality,
    fit_isotonic_regression,
    score_quality,
)
from fleetspark.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text


def label_table(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, mark int")


def collect_scores(scored_df):
    return dict(scored_df.select("doc_id", "score").collect())


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("You ІDІОТ!", "you idiot"),
        ("m0r0n, $tup1d l0s3r and tr@sh", "moron stup1d loser and trash"),
        ("ｆｏｏｌ id​iot s̶c̶u̶m id!ot", "fool idiot scum id1ot"),
        ("Año 2024: 15$ «größer» wow!! a | b", "año 2024 15 größer wow a b"),
    ],
)
def test_normalizes_words(text, folded):
    assert normalize_words(text) == folded.split()


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("trash trash, 1oser", ["trash", "trash", "loser"]),
        ("ioser trashy closer", []),
        ("the trash can is trash", ["trash"]),
        ("trash collectors", []),
        ("1mbec11es, shut... UP", ["imbecile*", "shut up"]),
    ],
)
def test_lexicon_matches_terms_and_skips_exceptions(text, terms):
    assert Lexicon().find(normalize_words(text)) == terms


def test_toxicity_is_length_normalized_and_handles_edge_cases(spark):
    long_text = generate_text(1, 100_000)
    texts = {
        20: "you idiot",
        21: f"{long_text} idiot",
        22: long_text + " idiot" * 50,
        None: "fine",
    }
    docs = make_documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), *texts.items(), (20, "you idiot")]
    )
    scored_df = score_toxicity(docs, Lexicon())
    scores = collect_scores(scored_df)
    assert (scored_df.columns, scored_df.count()) == (docs.columns, docs.count())
    assert 0 < scores.pop(21) < 0.5 <= min(scores.pop(20), scores.pop(22)) < 1
    assert set(scores.values()) == {0}


def test_lexicon_learning_is_robust_to_duplicated_toxic_text(spark):
    rng = random.Random(0)

    def generate_toxic_text(seed):
        insults = [
            rng.choice(["grx" + rng.choice("abcdefgh"), "zzq"]) for _ in range(4)
        ]
        return " ".join([generate_text(seed, 150), *insults])

    texts = [
        generate_toxic_text(n) if n % 5 == 0 else f"{generate_text(n, 150)} garbage"
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (n, 1) for n in range(400, 600)
    ]
    docs = make_documents(
        spark, enumerate([*texts, *[generate_toxic_text(999)] * 200, "grxnew GRX0 zzq"])
    )
    lexicon = learn_lexicon(docs, label_table(spark, labels), "mark")
    assert {
        "grx*",
        "zzq",
    } <= lexicon.weights.keys() and "garbage" not in lexicon.weights
    scores = collect_scores(score_toxicity(docs, lexicon))
    assert [n for n in (*range(300, 400), 600) if scores[n] >= 0.5] == [
        *range(300, 400, 5),
        600,
    ]


def corrupt_text(text, variant):
    words = text.split()
    return [
        "!! ".join(words).upper(),
        " | ".join(words),
        "### ".join(words),
        " ".join(word for word in words[:10] for _ in range(len(words) // 10)),
    ][variant % 4]


def test_quality_model_generalizes_and_handles_edge_cases(spark):
    texts = [generate_text(n, 40 + n * 7 % 500) for n in range(500)]
    texts = [text if n % 3 else corrupt_text(text, n) for n, text in enumerate(texts)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(1, 100_000)]),
        (None, texts[1]),
        (1, texts[1]),
    ]
    docs = make_documents(spark, rows)
    labels = [(n, int(n % 3 > 0)) for n in (*range(350), 500, 501)]
    scored_df = score_quality(
        docs, fit_quality(docs, label_table(spark, labels), "mark")
    )
    scores = collect_scores(scored_df)
    assert (scored_df.columns, scored_df.count()) == (docs.columns, len(rows))
    assert all((scores[n] >= 0.7) == (n % 3 > 0) for n in range(350, 500))
    assert all(0 <= score <= 1 for score in scores.values())
    assert (scores[500], scores[501], scores[502], scores[None]) == (0, 0, 0, scores[1])


def test_fourier_features_approximate_the_gaussian_kernel():
    scales = np.array([1.0, 5.0, 0.1])
    points = np.random.default_rng(0).normal(size=(20, 3))
    features = FourierFeatures.draw(scales, 20_000, seed=1)(points * scales)
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 6), abs=0.03
    )


def test_isotonic_regression_pools_violators():
    points = np.array([[1, 0.1, 0], [1, 0.2, 1], [3, 1.2, 1], [2, 1.8, 2]])
    assert np.allclose(fit_isotonic_regression(points), [[0.1, 0.35, 0.9], [0, 0.5, 1]])


def test_sampling_handles_edge_case_labels_and_respects_size_limit(spark):
    docs = make_documents(spark, [(n, str(n)) for n in range(50)])
    edge_case_labels = label_table(
        spark, [(1, 0), (1, 1), (2, None), (3, 7), (None, 1), (4, 0), (4, 0), (99, 1)]
    )
    assert_same_rows(
        sample_labelled_documents(docs, edge_case_labels, "mark", 10),
        [("1", 1), ("4", 0)],
    )
    assert (
        sample_labelled_documents(
            docs, label_table(spark, [(n, 1) for n in range(50)]), "mark", 10
        ).count()
        == 10
    )


def test_classifiers_handle_empty_labels_and_documents(spark):
    docs = make_documents(spark, [(1, "Some text.")])
    empty_docs = make_documents(spark, [])
    empty_labels = label_table(spark, [])
    assert learn_lexicon(empty_docs, empty_labels, "mark") == Lexicon()
    model = fit_quality(empty_docs, empty_labels, "mark")
    assert collect_scores(score_quality(docs, model)) == {1: 1}
    negative_only_model = fit_quality(docs, label_table(spark, [(1, 0)]), "mark")
    assert collect_scores(score_quality(docs, negative_only_model)) == {1: 0}
    assert (
        score_quality(empty_docs, model).collect()
        == score_toxicity(empty_docs, Lexicon()).collect()
        == []
    )
