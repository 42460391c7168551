"""Jobs that get feature tables ready for model fitting."""

import logging
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame

from lapsewatch.concurrency import run_concurrently
from lapsewatch.functions.numeric import column
from lapsewatch.operators.leakage import feature_leakage_audit
from lapsewatch.operators.preparation import TrainingData, prepare_training_data
from lapsewatch.operators.sanitizing import (
    deduplicate_users,
    sanitize_features,
    sanitizing_report,
)
from lapsewatch.operators.scaling import ScalerStats
from lapsewatch.operators.splitting import Splitter, split_by_id, split_overlap
from lapsewatch.plans.reporting import publish_report, collect_report_rows
from lapsewatch.schema import TRAIN, USER_COL
from lapsewatch.sources.files import VersionedDocument
from lapsewatch.sources.tables import ManifestTable

logger = logging.getLogger(__name__)


def prepare_training_sets(
    users: DataFrame, output: str, splitter: Splitter = split_by_id
) -> TrainingData:
    """Write cleaned train, validation and test sets with class weights and a balanced subset.

    Writes the ``training_sets`` table and a report with the ordered feature list, class counts
    and any leakage findings. Raises ``ValueError`` if a user appears in more than one split.
    """
    spark = users.sparkSession
    data = prepare_training_data(users, splitter).with_balanced_subset()
    train_df = data.assigned.filter(data.assigned["split"] == TRAIN)
    stored, overlaps, leakage_findings = run_concurrently(
        spark,
        [
            partial(ManifestTable(spark, f"{output}/training_sets").replace, data.rows),
            lambda: collect_report_rows(split_overlap(data.assigned)),
            lambda: collect_report_rows(feature_leakage_audit(train_df, data.features)),
        ],
    )
    if any(pair["shared_users"] for pair in overlaps):
        raise ValueError(f"Some users are in two splits: {overlaps}")
    balancing_skipped = not data.counts[TRAIN].can_balance
    if balancing_skipped:
        logger.warning(
            "Too few train rows or classes to balance: %s", data.counts[TRAIN]
        )
    report = {
        "features": data.features,
        "classes": {split: asdict(counts) for split, counts in data.counts.items()},
        "balancing_refused": balancing_skipped,
        "split_overlap": overlaps,
        "leakage_findings": leakage_findings,
    }
    publish_report(spark, f"{output}/training_sets_report", report)
    return replace(data, rows=stored)


def standardize_features(users: DataFrame, output: str) -> DataFrame:
    """Standardize the features of all splits using statistics from the train split.

    Writes the ``standardized`` table and saves the means and standard deviations in the
    ``scaling`` document. Use ``ScalerStats(**document)`` to apply the same scaling to new users.
    """
    spark = users.sparkSession
    data = prepare_training_data(users)
    scaler = ScalerStats.fit(data.split(TRAIN), data.features)
    VersionedDocument(spark, f"{output}/scaling").publish(asdict(scaler))
    unscaled = data.rows if data.counts[TRAIN].users else data.rows.filter("false")
    scaled = scaler.apply(unscaled).select(
        USER_COL, "split", *map(column, data.features)
    )
    return ManifestTable(spark, f"{output}/standardized").replace(scaled)


def sanitize_export(users: DataFrame, output: str) -> DataFrame:
    """Store an exported feature table as finite numbers, and report what had to be replaced."""
    spark = users.sparkSession
    users = deduplicate_users(users)
    write_task = partial(
        ManifestTable(spark, f"{output}/sanitized").replace, sanitize_features(users)
    )
    stored, report = run_concurrently(
        spark, [write_task, partial(sanitizing_report, users)]
    )
    publish_report(spark, f"{output}/sanitizing_report", report)
    return stored
