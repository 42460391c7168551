"""Tests that model fitting and hyperparameter search avoid unnecessary work."""

from dataclasses import replace

from lapsewatch.models import tuning
from lapsewatch.models.candidates import Candidate
from lapsewatch.models.families import RANDOM_FOREST, ParamRange
from lapsewatch.models.training_set import WEIGHTED, training_set
from lapsewatch.operators.preparation import prepare_training_data
from tests.support import make_labelled_users


def test_tree_training_uses_all_rows_in_few_partitions(spark):
    users_df = spark.range(80_000).selectExpr(
        "string(id) user_id", "sin(id) x", "int(id % 2) churn"
    )
    vectors_df = training_set(prepare_training_data(users_df), WEIGHTED).vectors
    assert vectors_df.count() == 51_200
    assert vectors_df.rdd.getNumPartitions() == min(
        2, spark.sparkContext.defaultParallelism
    )


def test_search_schedules_longest_fits_first(spark, monkeypatch):
    monkeypatch.setattr(tuning, "CONCURRENT_JOBS", 1)
    fitted_tree_counts = []

    def spy_fit(train, trees=1, max_depth=1):
        fitted_tree_counts.append(trees)
        return RANDOM_FOREST.fit(train, trees, max_depth)

    family = replace(RANDOM_FOREST, fit=spy_fit, sizes_per_fit=1)
    data = prepare_training_data(make_labelled_users(spark))
    tuner = tuning.Tuner(data, Candidate(family, WEIGHTED), 2)
    search = tuner.search_ranges(
        {"trees": ParamRange(2, 3), "max_depth": ParamRange(1, 2)}
    )
    assert fitted_tree_counts == [3, 2]
    assert [trial.setting["trees"] for trial in search.trials] == [2, 3]
