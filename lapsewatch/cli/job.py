"""CLI option definitions, command registration and loading of job inputs."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapsewatch import schema
from lapsewatch.models.candidates import CANDIDATES
from lapsewatch.models.package import ModelPackage, find_package, load_packages
from lapsewatch.models.tuning import TRIAL_BUDGET
from lapsewatch.operators.cleaning import clean_events
from lapsewatch.operators.drift import DRIFT_RATIO_THRESHOLD
from lapsewatch.operators.features import FEATURE_VIEWS, FeatureView
from lapsewatch.operators.labels import DEFAULT_LABEL_RULE, LabelRule
from lapsewatch.operators.preparation import TrainingData, prepare_training_data
from lapsewatch.plans import events, monitoring
from lapsewatch.plans.weekly import WeeklyRetrainingPipeline
from lapsewatch.sources.inputs import (
    MAX_FILES_PER_TRIGGER,
    read_lines,
    read_table,
    stream_table,
)
from lapsewatch.sources.tables import ManifestTable

_REQUIRED_PATHS = {
    "output": "folder for the job's tables, packages and reports",
    "lines": "JSON-lines event files, or a table of (file_name, raw_line)",
    "events": "event log as Parquet or, for batch jobs, as JSON lines",
    "users": "feature table with one row per user",
    "outcomes": "table of (user_id, churn)",
    "requests": "table of scoring requests",
    "served": "table of served scores",
    "scores": "table of labelled scores per model and split",
    "records": "table of tracking records",
    "packages": "a package, a folder of packages, or a table of linear models",
    "profile": "table written by profile-baseline",
    "accounts": "table of (user_id, campaign, arm)",
    "table": "a table that another command wrote",
}
OPTIONS = {
    **{
        name: {"required": True, "help": help_text}
        for name, help_text in _REQUIRED_PATHS.items()
    },
    "baseline": {
        "help": "feature table of the training period, in place of that in the package"
    },
    "extra-fields": {
        "help": "further JSON keys to keep, e.g. 'seconds double, city string'"
    },
    "today": {
        "type": date.fromisoformat,
        "help": "run the Sundays up to this date, not up to now",
    },
    "model": {"help": "the model to use if there are several"},
    "horizon-days": {
        "type": int,
        "default": DEFAULT_LABEL_RULE.horizon_days,
        "help": "how long before the last event the cutoff lies",
    },
    "threshold-days": {
        "type": int,
        "default": DEFAULT_LABEL_RULE.threshold_days,
        "help": "a longer silence before the cutoff counts as churn",
    },
    "cutoff-ts": {
        "type": int,
        "help": "cutoff in epoch milliseconds, instead of the horizon",
    },
    "view": {
        "choices": list(FEATURE_VIEWS),
        "default": "lifetime",
        "help": "features over all events, up to the cutoff, or before the inactivity window",
    },
    "by-cohort": {
        "action": "store_true",
        "help": "split by first activity instead of by user id",
    },
    "format": {
        "choices": ["parquet", "json", "csv"],
        "default": "parquet",
        "help": "file type",
    },
    "cutoffs": {
        "type": int,
        "nargs": "+",
        "default": (),
        "help": "rebuild only these cutoffs",
    },
    "days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "default": (),
        "help": "check only these",
    },
    "open-week": {
        "type": date.fromisoformat,
        "help": "Monday of the week still arriving",
    },
    "candidate": {
        "required": True,
        "choices": [candidate.name for candidate in CANDIDATES],
    },
    "trials": {
        "type": int,
        "default": TRIAL_BUDGET,
        "help": "the most settings to try",
    },
    "no-ranges": {
        "action": "store_true",
        "help": "search the grid instead of the ranges",
    },
    "drift-threshold": {
        "type": float,
        "default": DRIFT_RATIO_THRESHOLD,
        "help": "advise retraining if a greater share of the features has drifted",
    },
    "drift-test": {
        "choices": list(monitoring.DRIFT_TESTS),
        "default": "ks",
        "help": "how each feature is compared with the baseline",
    },
    "interval": {"help": "keep running, with a batch every such time, e.g. '1 minute'"},
    "files-per-batch": {
        "type": int,
        "default": MAX_FILES_PER_TRIGGER,
        "help": "the most input files that one batch takes",
    },
}
LABEL_RULE_OPTIONS = ("horizon-days", "threshold-days", "cutoff-ts")
TRIGGER_OPTIONS = ("interval", "files-per-batch")


class Job:
    """Execution context for a command: its parsed options and helpers for loading its inputs."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.output = options.output

    def table(self, option: str) -> DataFrame | None:
        path = getattr(self.options, option)
        return read_table(self.spark, path) if path else None

    def stream(self, option: str, schema_ddl: str) -> DataFrame:
        path = getattr(self.options, option)
        return stream_table(self.spark, path, schema_ddl, self.options.files_per_batch)

    def events(self) -> DataFrame:
        return self.audited_events()[0]

    def audited_events(self) -> tuple[DataFrame, dict | None]:
        extra_fields = getattr(self.options, "extra_fields", None)
        return events.load_event_log_with_audit(
            self.spark, self.options.events, self.output, extra_fields
        )

    def lines(self) -> DataFrame:
        return read_lines(self.spark, self.options.lines)

    def cleaned_events(self) -> DataFrame:
        return clean_events(self.events())

    def event_stream(self) -> DataFrame:
        return self.stream("events", schema.EVENT_SCHEMA)

    def training_data(self) -> TrainingData:
        return prepare_training_data(self.table("users"))

    def packages(self) -> list[ModelPackage]:
        return load_packages(self.spark, self.options.packages)

    def package(self) -> ModelPackage:
        return find_package(self.spark, self.options.packages, self.options.model)

    def rule(self) -> LabelRule:
        options = self.options
        return LabelRule(
            options.horizon_days, options.threshold_days, options.cutoff_ts
        )

    def view(self) -> FeatureView:
        return FEATURE_VIEWS[self.options.view]

    def weekly_cycles(self) -> WeeklyRetrainingPipeline:
        retraining_args = self.options.drift_threshold, self.options.trials, self.rule()
        return WeeklyRetrainingPipeline(
            self.package(), self.output, self.table("baseline"), *retraining_args
        )

    def store(self, name: str, df: DataFrame) -> None:
        ManifestTable(self.spark, f"{self.output}/{name}").replace(df)


type Action = Callable[[Job], StreamingQuery | None]


@dataclass(frozen=True)
class Command:
    """A CLI action and its options. The action supplies the command's name and help text."""

    action: Action
    options: Sequence[str]


def command(*options: str) -> Callable[[Action], Command]:
    """Return a decorator that wraps a function as a command with ``options`` and ``--output``."""
    return lambda action: Command(action, (*options, "output"))
