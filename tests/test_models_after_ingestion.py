"""Tests for random forests in a Spark session that has observed metrics from log ingestion."""

import pytest

from lapsewatch.models.blending import fit_blend
from lapsewatch.models.candidates import Candidate, score_held_out
from lapsewatch.models.families import RANDOM_FOREST
from lapsewatch.models.training_set import WEIGHTED, training_set
from lapsewatch.models.tuning import Tuner
from lapsewatch.operators.preparation import prepare_training_data
from lapsewatch.plans.events import ingest_event_log
from lapsewatch.schema import LINE_SCHEMA
from lapsewatch.session import create_small_df
from tests.support import pairwise_auc, make_labelled_users


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    # The event is synthetic test data.
    lines_df = create_small_df(
        spark, [("log", '{"userId": "1", "ts": 1, "page": "Home"}')], LINE_SCHEMA
    )
    ingest_event_log(lines_df, str(tmp_path_factory.mktemp("ingested")))
    return prepare_training_data(make_labelled_users(spark))


def test_random_forest_scores_held_out_users(data):
    scores_pdf = score_held_out(data, RANDOM_FOREST, [WEIGHTED]).toPandas()
    assert (
        len(scores_pdf) == data.counts["validation"].users + data.counts["test"].users
    )
    assert pairwise_auc(scores_pdf.churn, scores_pdf.probability) > 0.8


def test_random_forest_can_be_tuned(data):
    tuner = Tuner(data, Candidate(RANDOM_FOREST, WEIGHTED))
    search = tuner.search_grid({"trees": (3, 6), "max_depth": (3,)})
    assert [trial.failure for trial in search.trials] == [None, None]
    assert search.best.metrics["roc_auc"] > 0.8


def test_random_forest_can_be_blended(data):
    forest = RANDOM_FOREST.fit(training_set(data, WEIGHTED), trees=3, max_depth=3)
    (member,) = fit_blend({"forest": forest}, data.split("validation")).members
    assert member.weight == pytest.approx(1)
