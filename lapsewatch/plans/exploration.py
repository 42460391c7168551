"""Exploratory data analysis jobs for raw event logs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from lapsewatch.concurrency import run_concurrently
from lapsewatch.operators import correlation, profiling, survival
from lapsewatch.operators.cleaning import clean_events
from lapsewatch.operators.json_fields import parse_schemaless_json, profile_fields
from lapsewatch.operators.labels import DEFAULT_LABEL_RULE, LabelRule, class_balance
from lapsewatch.operators.reshape import (
    columns_to_report_section,
    rows_to_report_section,
    union_all,
)
from lapsewatch.plans.events import process_event_log
from lapsewatch.schema import FEATURES, LABEL_COL, USER_COL
from lapsewatch.session import materialize, repartition_if_needed
from lapsewatch.sources.event_log import accepted_events
from lapsewatch.sources.tables import ManifestTable, write_tables

_CORRELATION_COLUMNS = (*FEATURES, LABEL_COL)
_PREVIEW_ROWS = 5


def explore_event_log(
    events: DataFrame, output: str, rule: LabelRule = DEFAULT_LABEL_RULE
) -> DataFrame:
    """Profile a raw log, including its churn rate and feature correlations.

    Writes one table per analysis; ``class_balance`` indicates whether the churn rate is suitable.
    Returns the ``summary`` table of key metrics as ``(section, item, figure)``. Page and level
    analyses are skipped if the log lacks the corresponding column.
    """
    spark = events.sparkSession
    has_page_col = "page" in events.columns
    events_with_page = (
        events if has_page_col else events.withColumn("page", lit(None).cast("string"))
    )
    users, event_counts, numeric_stats = run_concurrently(
        spark,
        [
            partial(process_event_log, events_with_page, output, rule),
            partial(
                materialize,
                profiling.count_events_by(events, [USER_COL, "page", "level"]),
            ),
            partial(profiling.describe_numeric, events),
        ],
    )
    tables = {
        "missing_values": profiling.missing_values(events),
        "correlations": correlation.correlation_matrix(users, _CORRELATION_COLUMNS),
        "numeric_statistics": numeric_stats,
        "overview": profiling.dataset_overview(event_counts, len(events.columns)),
        "preview": events.limit(_PREVIEW_ROWS),
        "class_balance": class_balance(users),
    }
    if has_page_col:
        tables["page_counts"] = profiling.value_counts(event_counts, "page")
    if "level" in events.columns:
        tables["level_counts"] = profiling.level_distribution(event_counts)
        tables["level_changers"] = profiling.level_changers(event_counts)
    stored = write_tables(spark, output, tables)

    top_correlations = correlation.select_top_label_correlations(stored["correlations"])
    collinear_pairs = correlation.select_collinear_pairs(
        stored["correlations"], _CORRELATION_COLUMNS
    )
    churn_stats = stored["class_balance"].select(
        "users", "churned", "active", "churn_rate"
    )
    sections = [
        columns_to_report_section("overview", stored["overview"]),
        columns_to_report_section("churn", churn_stats),
        rows_to_report_section(
            "churn_correlation", top_correlations, col("feature"), "abs_r"
        ),
        rows_to_report_section(
            "collinear", collinear_pairs, concat_ws("|", "column_a", "column_b"), "r"
        ),
    ]
    if "level_changers" in stored:
        sections.append(columns_to_report_section("overview", stored["level_changers"]))
    return ManifestTable(spark, f"{output}/summary").replace(union_all(sections))


def profile_json_log(lines: DataFrame, output: str) -> DataFrame:
    """Load JSON Lines without a predefined schema and profile each field.

    Writes the ``lines`` table, with events in the 'accepted' partition and quarantined lines in
    'rejected', plus the ``preview`` and ``field_profile`` tables. Returns ``field_profile``.
    """
    spark = lines.sparkSession
    lines_table = ManifestTable(spark, f"{output}/lines", partition_by="status")
    events = accepted_events(
        lines_table.replace(parse_schemaless_json(repartition_if_needed(lines)))
    )
    tables = {
        "preview": events.limit(_PREVIEW_ROWS),
        "field_profile": profile_fields(events),
    }
    return write_tables(spark, output, tables)["field_profile"]


def estimate_survival(
    events: DataFrame, output: str, rule: LabelRule = DEFAULT_LABEL_RULE
) -> DataFrame:
    """Write each user's time to churn to ``lifetimes``, then write and return ``survival_curves``."""
    spark = events.sparkSession
    lifetimes = survival.compute_user_lifetimes(clean_events(events), rule)
    stored = ManifestTable(spark, f"{output}/lifetimes").replace(lifetimes)
    return ManifestTable(spark, f"{output}/survival_curves").replace(
        survival.survival_curves(stored)
    )
