"""Jobs that deploy model packages and score users with them."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, current_timestamp, when

from lapsewatch.concurrency import run_concurrently
from lapsewatch.functions.numeric import zero_if_negligible
from lapsewatch.models.package import ModelPackage, load_package, save_package
from lapsewatch.operators.cleaning import clean_events
from lapsewatch.operators.features import compute_user_activity
from lapsewatch.operators.payloads import (
    deduplicate_requests,
    get_rejected_requests,
    validate_payloads,
)
from lapsewatch.operators.sanitizing import deduplicate_users
from lapsewatch.operators.scoring import score_users
from lapsewatch.plans.reporting import publish_report
from lapsewatch.schema import FEATURES, USER_COL
from lapsewatch.session import materialize, create_small_df
from lapsewatch.sources.tables import ManifestTable, write_tables

_DEPLOYED_SCHEMA = (
    "model_name string, package_name string, model_type string, feature_list string, "
    "feature_count int, baseline_f1 double, baseline_roc_auc double"
)


def deploy_packages(
    packages: Sequence[ModelPackage],
    users: DataFrame,
    output: str,
    baseline: DataFrame | None = None,
) -> DataFrame:
    """Save each model as a production package, reload it and smoke-test it on ``users``.

    Packages are saved in ``<output>/packages``; redeploying a name overwrites it. Returns the
    ``deployment`` table: one row per package, with all values taken from the reloaded copy. If
    provided, ``baseline`` is stored in every package.
    """
    spark = users.sparkSession
    if baseline is not None:
        packages = [replace(package, baseline=baseline) for package in packages]

    def deploy(package: ModelPackage) -> ModelPackage:
        return load_package(spark, save_package(spark, package, f"{output}/packages"))

    deployed = run_concurrently(
        spark, [partial(deploy, package) for package in packages]
    )
    metadata_rows = [
        (
            package.name,
            package.package_name(),
            package.model.model_type,
            ",".join(package.features),
            len(package.features),
            package.performance.get("f1"),
            package.performance.get("roc_auc"),
        )
        for package in deployed
    ]
    score_stats = (
        score_users(deduplicate_users(users), deployed)
        .groupBy("model_name")
        .agg(
            count("probability").alias("scored_users"),
            avg("probability").alias("mean_probability"),
        )
    )
    deployment = create_small_df(spark, metadata_rows, _DEPLOYED_SCHEMA).join(
        score_stats, "model_name", "left"
    )
    return ManifestTable(spark, f"{output}/deployment").replace(
        deployment.fillna({"scored_users": 0})
    )


def score_user_batch(
    users: DataFrame, packages: Sequence[ModelPackage], output: str
) -> DataFrame:
    """Score a batch of users with every package.

    Overwrites the ``predictions`` table and publishes a report of each model's missing features
    and unscored user count. Returns the stored table.
    """
    spark = users.sparkSession
    scored = score_users(deduplicate_users(users), packages)
    predictions = ManifestTable(spark, f"{output}/predictions").replace(
        scored.withColumn("scored_at", current_timestamp())
    )
    unscored_df = predictions.filter(col("probability").isNull())
    unscored_counts = dict(unscored_df.groupBy("model_name").count().collect())
    issues_by_model = {
        package.name: {
            "absent_features": [
                name for name in package.features if name not in users.columns
            ],
            "unscored_users": unscored_counts.get(package.name, 0),
        }
        for package in packages
    }
    publish_report(spark, f"{output}/scoring_report", {"models": issues_by_model})
    return predictions


def score_event_log(events: DataFrame, package: ModelPackage, output: str) -> DataFrame:
    """Compute each user's current churn risk from a raw event log and write the ``risk`` table."""
    users = compute_user_activity(clean_events(events)).select(
        USER_COL, "last_ts", *FEATURES
    )
    risk = score_users(users, [package], keep=[USER_COL, "last_ts"]).select(
        USER_COL,
        "last_ts",
        "prediction",
        zero_if_negligible(col("probability")).alias("probability"),
        "risk_level",
    )
    return ManifestTable(events.sparkSession, f"{output}/risk").replace(risk)


def validate_requests(requests: DataFrame, output: str) -> DataFrame:
    """Validate scoring requests and route them to the ``valid_requests`` or ``quarantine`` table.

    Returns the validation result for each deduplicated request.
    """
    validated = validate_payloads(deduplicate_requests(requests))
    rejected_payload = when(~col("is_valid"), col("payload"))
    validated = materialize(validated.withColumn("payload", rejected_payload))
    valid_df = validated.filter("is_valid").select(
        "request_id", USER_COL, "requested_at", *FEATURES
    )
    tables = {
        "valid_requests": valid_df,
        "quarantine": get_rejected_requests(validated),
    }
    write_tables(requests.sparkSession, output, tables)
    return validated.select("request_id", "is_valid", "reason", "bad_fields")
