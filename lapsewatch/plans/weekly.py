"""Weekly retraining cycle: ingest the week's events, evaluate the live model, retrain and deploy.

Each cycle merges its events into the feature and label stores, so it reads only new data.
A retrained model is deployed only if its validation F1 is at least the live model's on the same
users; its metrics and train split then become the baseline. Each cycle ends by appending a row to
the ``cycles`` table, which acts as a checkpoint. A later run starts from the first week without a
row, so it resumes after an interruption and picks up new weeks.
"""

from collections.abc import Iterator
from contextlib import closing
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, greatest, lit, next_day, to_date

from lapsewatch.concurrency import prefetch, run_concurrently
from lapsewatch.models.package import ModelPackage, load_package, save_package
from lapsewatch.models.tuning import TRIAL_BUDGET
from lapsewatch.operators.cleaning import clean_events
from lapsewatch.operators.drift import DRIFT_RATIO_THRESHOLD
from lapsewatch.operators.features import get_feature_source_columns
from lapsewatch.operators.labels import DEFAULT_LABEL_RULE, LabelRule, attach_labels
from lapsewatch.operators.preparation import TrainingData, prepare_training_data
from lapsewatch.operators.reshape import require_columns
from lapsewatch.plans.retraining import DECISION_SCHEMA, review_packages
from lapsewatch.session import (
    broadcast_if_small,
    create_small_df,
    repartition_if_needed,
)
from lapsewatch.sources.deliveries import (
    DELIVERY_COL,
    date_in_name,
    deliveries,
    delivery_date,
)
from lapsewatch.sources.event_log import accepted_events, parse_event_lines
from lapsewatch.sources.tables import ManifestTable
from lapsewatch.stores.features import FeatureStore
from lapsewatch.stores.labels import LabelStore

_CYCLE_SCHEMA = (
    "week date, users bigint, events bigint, churned bigint, live_since date, "
    f"{DECISION_SCHEMA}, deployed boolean"
)
# Sentinel for the last processed week when no week has been processed yet.
_NEVER = date(1600, 1, 1)

type _Weeks = Iterator[tuple[date, DataFrame]]


class WeeklyRetrainingPipeline:
    """Weekly retraining for one model. Uses ``package`` and ``baseline`` until the first deployment."""

    def __init__(
        self,
        package: ModelPackage,
        output: str,
        baseline: DataFrame | None = None,
        drift_threshold: float = DRIFT_RATIO_THRESHOLD,
        trials: int = TRIAL_BUDGET,
        rule: LabelRule = DEFAULT_LABEL_RULE,
    ):
        self._first_package = (
            package if baseline is None else replace(package, baseline=baseline)
        )
        self._output, self._rule = output, rule
        self._review = partial(
            review_packages,
            output=output,
            drift_threshold=drift_threshold,
            trials=trials,
        )

    def follow_log(self, events: DataFrame) -> DataFrame:
        """Run a cycle for each complete week of ``received_at``, and return the full cycle history.

        ``week`` is the week's Monday. No user can be labelled as churned until the log spans the
        horizon plus the threshold, so all events in that warm-up period are assigned to the week
        in which it ends.
        """
        require_columns(events, ["received_at"], "event log")
        cycles = self._open_cycles(events)
        week = delivery_date("received_at", "week")
        first_day, open_week = events.agg(
            to_date(F.min("received_at")), F.max(week)
        ).first()
        warm_up_days = self._rule.horizon_days + self._rule.threshold_days
        warm_up_end = date_add(lit(first_day).cast("date"), warm_up_days)
        arrival_date = greatest(to_date("received_at"), warm_up_end).alias(
            "received_at"
        )
        pending_events = (
            clean_events(events)
            .select(*get_feature_source_columns(events), arrival_date)
            .filter(
                (week > _get_last_processed_week(cycles))
                & (week < lit(open_week).cast("date"))
            )
        )
        return self._run(cycles, deliveries(pending_events, "received_at", "week"))

    def follow_files(self, lines: DataFrame, today: date = date.max) -> DataFrame:
        """Run a cycle for each Sunday up to ``today`` with new files, and return the cycle history.

        A file's arrival date is the first date in its name, and ``week`` is the following Sunday.
        Each file is parsed once into the ``lines`` table, which also holds quarantined lines.
        Files with no date in their name are listed in the ``undated_files`` table.
        """
        spark = lines.sparkSession
        cycles = self._open_cycles(lines)
        next_sunday = next_day(date_in_name("file_name"), "Sunday")
        files = broadcast_if_small(
            lines.select("file_name").distinct().withColumn("week", next_sunday)
        )
        undated_files = files.filter("week IS NULL").drop("week")
        ManifestTable(spark, f"{self._output}/undated_files").replace(undated_files)

        lines_table = ManifestTable(spark, f"{self._output}/lines", "week")
        last_processed_week = _get_last_processed_week(cycles)
        last_loaded_week = max(
            map(date.fromisoformat, lines_table.parts()), default=_NEVER
        )
        pending_files = files.filter(
            (col("week") > last_loaded_week) & (col("week") <= today)
        )
        parsed_df = parse_event_lines(
            repartition_if_needed(lines.join(pending_files, "file_name", "left_semi"))
        )
        lines_table.replace_partitions(
            parsed_df.join(pending_files, "file_name").select(
                *parsed_df.columns, "week"
            )
        )
        weekly_batches = (
            (week, clean_events(accepted_events(lines_table.read_part(str(week)))))
            for week in sorted(map(date.fromisoformat, lines_table.parts()))
            if week > last_processed_week
        )
        return self._run(cycles, weekly_batches)

    def _open_cycles(self, source_df: DataFrame) -> ManifestTable:
        cycles = ManifestTable(source_df.sparkSession, f"{self._output}/cycles")
        if not cycles.exists():
            cycles.replace(create_small_df(source_df.sparkSession, [], _CYCLE_SCHEMA))
        return cycles

    def _run(self, cycles: ManifestTable, weekly_batches: _Weeks) -> DataFrame:
        spark = cycles.read().sparkSession
        live_package = self._first_package
        packages_dir = f"{self._output}/packages"
        if live_since := cycles.read().filter("deployed").agg(F.max("week")).first()[0]:
            live_package = load_package(
                spark,
                f"{packages_dir}/{live_package.folder_name(_get_stage_name(live_since))}",
            )
        with closing(prefetch(spark, self._prepare(weekly_batches))) as prepared_weeks:
            for week, data, event_count in prepared_weeks:
                [result] = self._review(data, [live_package])
                cycle_row = {
                    "week": week,
                    "users": sum(counts.users for counts in data.counts.values()),
                    "events": event_count,
                    "churned": sum(counts.churned for counts in data.counts.values()),
                    "live_since": live_since,
                    **result.decision(
                        _get_stage_name(week) if result.no_worse else None
                    ),
                    "deployed": result.no_worse,
                }
                if result.no_worse:
                    live_package, live_since = result.successor, week
                    save_package(
                        spark, live_package, packages_dir, _get_stage_name(week)
                    )
                    save_package(spark, live_package, f"{self._output}/production")
                cycles.append(create_small_df(spark, [cycle_row], _CYCLE_SCHEMA), week)
        return cycles.read()

    def _prepare(
        self, weekly_batches: _Weeks
    ) -> Iterator[tuple[date, TrainingData, int]]:
        """Yield each week with its training data and cumulative event count.

        Users are snapshotted per week because the feature and label stores may already be ahead
        of an interrupted cycle.
        """
        for week, batch_df in weekly_batches:
            snapshot = ManifestTable(
                batch_df.sparkSession, f"{self._output}/users/{_get_stage_name(week)}"
            )
            if not snapshot.exists():
                snapshot.replace(self._merged_users(batch_df, week))
            event_count = snapshot.read().agg(F.sum("total_events")).first()[0]
            yield week, prepare_training_data(snapshot.read()), event_count or 0

    def _merged_users(self, batch_df: DataFrame, week: date) -> DataFrame:
        spark = batch_df.sparkSession
        feature_store = FeatureStore(spark, f"{self._output}/features")
        label_store = LabelStore(spark, f"{self._output}/labels", self._rule)
        merge_tasks = [
            partial(feature_store.merge, batch_df.withColumn(DELIVERY_COL, lit(week))),
            partial(label_store.merge, batch_df, week),
        ]
        run_concurrently(spark, merge_tasks)
        return attach_labels(
            feature_store.read().drop("last_delivery"), label_store.read()
        )


def _get_last_processed_week(cycles: ManifestTable) -> date:
    return cycles.read().agg(F.max("week")).first()[0] or _NEVER


def _get_stage_name(week: date) -> str:
    return f"week_{week:%Y%m%d}"
