"""Tests for the toxicity classifier chain on held-out data. The marker words are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, xxhash64

from tabwright.llm.chain_training import ChainSettings, fit_chain
from tabwright.llm.corpus import read_documents, read_labels
from tabwright.llm.toxicity import drop_toxic, score_toxicity
from tabwright.runtime import create_small_dataframe
from tests.llm.corpora import make_documents, count_retained_rows, random_words

CATEGORIES = ["insult", "threat", "toxic"]
LABEL_SCHEMA = "doc_id long, insult int, threat int, toxic int"
SETTINGS = ChainSettings(folds=3)


def make_text_with_markers(seed, *markers):
    return " ".join([*random_words(seed, 40, vocabulary=300), *markers])


@pytest.fixture(scope="module")
def chain(spark):
    """Fit a classifier chain where toxic means insult or threat. Some labels are null or duplicated."""
    flags = [(i, int(i % 5 == 0), int(i % 7 == 0)) for i in range(700)]
    rows = [
        (i, make_text_with_markers(i, *["Grubnik"] * insult, *["zorchful"] * threat))
        for i, insult, threat in flags
    ]
    labels = [
        (i, insult, threat, insult | threat if i % 11 else None)
        for i, insult, threat in flags
    ]
    docs_df = make_documents(spark, [*rows, *rows[:9], (None, "no id"), (1, None)])
    return fit_chain(
        docs_df,
        create_small_dataframe(
            spark, [*labels, *labels[:9], (None, 1, 1, 1)], LABEL_SCHEMA
        ),
        CATEGORIES,
        SETTINGS,
    )


def test_downstream_models_use_upstream_probabilities(chain):
    assert (chain.links[2, :2] > 0.5).all()
    assert not np.triu(chain.links).any()


def test_classifies_unseen_and_edge_case_rows(spark, chain):
    cases = [
        (1, make_text_with_markers("a"), (False, False, False)),
        (2, make_text_with_markers("b", "GRUBNIKS!"), (True, False, True)),
        (2, make_text_with_markers("c", "zorchful"), (False, True, True)),
        (
            3,
            make_text_with_markers("d", "grubnik", "zorchful", "") * 10_000,
            (True, True, True),
        ),
        (4, None, (False, False, False)),
        (4, None, (False, False, False)),
        (None, "?!", (False, False, False)),
    ]
    docs_df = make_documents(spark, [case[:2] for case in cases])
    predictions = score_toxicity(docs_df, chain).select("doc_id", *CATEGORIES).collect()
    assert predictions == [(doc_id, *flags) for doc_id, _, flags in cases]
    assert list(count_retained_rows(drop_toxic(docs_df, chain)).elements()) == [
        case[:2] for case in cases if not case[2][-1]
    ]


def test_overfit_upstream_model_gets_low_weight(spark):
    # A model can memorise random labels from rare words, but cannot predict them out of fold.
    rng = random.Random(0)
    docs_df = make_documents(
        spark,
        [(i, " ".join(random_words(i, 300, vocabulary=20_000))) for i in range(600)],
    )
    labels = [(i, *[int(rng.random() < 0.15)] * 3) for i in range(600)]
    assert (
        fit_chain(
            docs_df,
            create_small_dataframe(spark, labels, LABEL_SCHEMA),
            CATEGORIES[:2],
            SETTINGS,
        ).links[1, 0]
        < 1
    )


def test_single_class_labels_yield_no_positive_predictions(spark):
    docs_df = make_documents(spark, [(i, make_text_with_markers(i)) for i in range(9)])
    model = fit_chain(
        docs_df,
        create_small_dataframe(
            spark, [(i, 1, 0, None) for i in range(9)], LABEL_SCHEMA
        ),
        CATEGORIES,
        SETTINGS,
    )
    assert score_toxicity(docs_df, model).filter(" OR ".join(CATEGORIES)).isEmpty()


def test_held_out_accuracy_on_sample_tables(spark, medium_dir):
    large_dir = medium_dir.replace("sf0.01", "sf0.1")
    docs_df = read_documents(spark, large_dir)
    labels_df = read_labels(spark, large_dir)
    is_held_out = xxhash64("text") % 3 == 0
    model = fit_chain(
        docs_df.filter(~is_held_out),
        labels_df,
        ["spam", "toxic"],
        ChainSettings(3000, folds=3),
    )
    ground_truth_df = labels_df.toDF("doc_id", "is_spam", "is_toxic")
    scored_df = score_toxicity(docs_df.filter(is_held_out), model).join(
        ground_truth_df, "doc_id"
    )
    positive_rate_by_label = dict(
        scored_df.groupBy("is_toxic").agg(avg(col("toxic").cast("int"))).collect()
    )
    assert positive_rate_by_label[1] > 0.9
    assert positive_rate_by_label[0] < 0.01
