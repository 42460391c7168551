"""Helpers for publishing timestamped JSON reports."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.session import utc_now
from lapsewatch.sources.files import VersionedDocument

logger = logging.getLogger(__name__)


def publish_report(spark: SparkSession, path: str, content: dict) -> None:
    """Write a new report version under ``path``, keeping the reports from earlier runs."""
    VersionedDocument(spark, path).publish(
        {"created_at": utc_now().isoformat(), **content}
    )
    logger.info("Published a report in %s", path)


def collect_report_rows(summary_df: DataFrame) -> list[dict]:
    """Collect a summary DataFrame to the driver as a list of dicts.

    Use only when the row count is bounded by the number of models, features or classes.
    """
    return [row.asDict() for row in summary_df.collect()]
