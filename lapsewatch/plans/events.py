"""Jobs that ingest raw event logs and build feature and label tables."""

from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from lapsewatch.operators.cleaning import clean_events, cleaning_audit, cleaning_counts
from lapsewatch.operators.features import FeatureView, labelled_features
from lapsewatch.operators.history import build_weekly_snapshots
from lapsewatch.operators.labels import DEFAULT_LABEL_RULE, LabelRule, class_balance
from lapsewatch.plans.reporting import publish_report
from lapsewatch.session import repartition_if_needed
from lapsewatch.sources.event_log import (
    ACCEPTED,
    LINE_STATUSES,
    accepted_events,
    parse_event_lines,
)
from lapsewatch.sources.inputs import is_table, read_lines, read_table
from lapsewatch.sources.tables import ManifestTable


def ingest_event_log(
    lines: DataFrame, output: str, extra_fields: str | None = None
) -> DataFrame:
    """Load JSON Lines event files into a typed table and quarantine malformed lines.

    Writes the ``lines`` table in a single pass, with events in the 'accepted' partition and
    quarantined lines in 'rejected'. Both partitions are committed atomically, and a rerun
    overwrites them. Returns the events, including any declared ``extra_fields``.
    """
    return _ingest(lines, output, extra_fields)[0]


def load_event_log(
    spark: SparkSession, path: str, output: str, extra_fields: str | None = None
) -> DataFrame:
    """Load raw events from an event table, a table of ingested lines, or JSON Lines files.

    JSON Lines input is first ingested into ``output`` so that it is parsed only once.
    """
    return load_event_log_with_audit(spark, path, output, extra_fields)[0]


def load_event_log_with_audit(
    spark: SparkSession, path: str, output: str, extra_fields: str | None = None
) -> tuple[DataFrame, dict | None]:
    """Like :func:`load_event_log`, but also return the cleaning counts if ingestion ran."""
    df = read_table(spark, path) if is_table(spark, path) else read_lines(spark, path)
    if "raw_line" not in df.columns:
        return (
            df.withColumnsRenamed({"userId": "user_id", "sessionId": "session_id"}),
            None,
        )
    if "status" in df.columns:
        return accepted_events(df), None
    return _ingest(df, output, extra_fields)


def process_event_log(
    events: DataFrame,
    output: str,
    rule: LabelRule = DEFAULT_LABEL_RULE,
    view: FeatureView = labelled_features,
    audit: dict | None = None,
) -> DataFrame:
    """Compute and write the 19 features and the churn label for each user in a raw log.

    ``view`` selects the events used for the features and defaults to all of them. Writes the
    ``features`` table and a report of rows dropped by cleaning and of class counts. Returns the
    stored table. Passing an ``audit`` from :func:`load_event_log_with_audit` saves one scan of
    the events.
    """
    spark = events.sparkSession
    audit = audit or cleaning_audit(events).drop("users").first().asDict()
    rule = replace(rule, cutoff_ts=rule.cutoff_for(audit["last_ts"]))
    users = ManifestTable(spark, f"{output}/features").replace(
        view(clean_events(events), rule)
    )
    report = {
        "cleaning": audit,
        "label_rule": asdict(rule),
        "classes": class_balance(users).first().asDict(),
    }
    publish_report(spark, f"{output}/features_report", report)
    return users


def backfill_snapshots(
    events: DataFrame,
    output: str,
    rule: LabelRule = DEFAULT_LABEL_RULE,
    cutoffs: Sequence[int] = (),
) -> DataFrame:
    """Store point-in-time features and labels for every past weekly cutoff.

    The table ``snapshots`` is partitioned by cutoff. Naming ``cutoffs`` rebuilds only those and
    leaves the others as they are. Returns the stored table.
    """
    snapshots = build_weekly_snapshots(clean_events(events), rule)
    if cutoffs:
        snapshots = snapshots.filter(col("cutoff_ts").isin(*cutoffs))
    table = ManifestTable(
        events.sparkSession, f"{output}/snapshots", partition_by="cutoff_ts"
    )
    return table.replace_partitions(snapshots)


def _ingest(
    lines: DataFrame, output: str, extra_fields: str | None
) -> tuple[DataFrame, dict]:
    """Ingest lines and return the stored events with cleaning counts observed during the write."""
    spark = lines.sparkSession
    status = col("status")
    observation = Observation()
    parsed = parse_event_lines(repartition_if_needed(lines), extra_fields)
    status_counts = [count_if(status == name).alias(name) for name in LINE_STATUSES]
    observed = parsed.observe(
        observation, *status_counts, *cleaning_counts(parsed, status == ACCEPTED)
    )
    stored = ManifestTable(spark, f"{output}/lines", partition_by="status").replace(
        observed
    )
    counts = observation.get
    publish_report(
        spark, f"{output}/ingest_report", {s: counts.pop(s) for s in LINE_STATUSES}
    )
    return accepted_events(stored), counts
