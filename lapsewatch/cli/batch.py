"""CLI commands for batch jobs."""

from lapsewatch.cli.job import LABEL_RULE_OPTIONS, Job, command
from lapsewatch.models.candidates import get_candidate
from lapsewatch.operators import (
    drift,
    experiments,
    history,
    labels,
    performance,
    sketches,
)
from lapsewatch.plans import (
    ensemble,
    evaluation,
    events,
    exploration,
    monitoring,
    preparation,
    retraining,
    serving,
    training,
    upserts,
)
from lapsewatch.session import utc_now

_CYCLE = (
    "packages",
    "model",
    "baseline",
    "drift-threshold",
    "trials",
    *LABEL_RULE_OPTIONS,
)


@command("lines", "extra-fields")
def ingest(job: Job) -> None:
    """Load JSON-lines event files into a typed table and quarantine invalid records."""
    events.ingest_event_log(job.lines(), job.output, job.options.extra_fields)


@command("lines")
def profile_json(job: Job) -> None:
    """Load JSON lines with an unknown schema and profile every field."""
    exploration.profile_json_log(job.lines(), job.output)


@command("events", *LABEL_RULE_OPTIONS, "view")
def process(job: Job) -> None:
    """Write the 19 features and the churn label for each user."""
    events_df, audit = job.audited_events()
    events.process_event_log(events_df, job.output, job.rule(), job.view(), audit)


@command("events", *LABEL_RULE_OPTIONS)
def survival(job: Job) -> None:
    """Estimate the time to churn, overall and by initial subscription."""
    exploration.estimate_survival(job.events(), job.output, job.rule())


@command("events", "extra-fields", *LABEL_RULE_OPTIONS)
def explore(job: Job) -> None:
    """Write an exploratory analysis report for a raw event log."""
    exploration.explore_event_log(job.events(), job.output, job.rule())


@command("events", *LABEL_RULE_OPTIONS, "cutoffs")
def backfill(job: Job) -> None:
    """Store point-in-time features and labels for past weekly cutoffs."""
    events.backfill_snapshots(job.events(), job.output, job.rule(), job.options.cutoffs)


@command("events", *LABEL_RULE_OPTIONS)
def compare_thresholds(job: Job) -> None:
    """Compare class balance and returning users across inactivity thresholds."""
    cleaned_df = job.cleaned_events()
    rule = job.rule()
    thresholds = sorted({*labels.COMPARISON_THRESHOLDS_DAYS, rule.threshold_days})
    job.store(
        "class_distribution", labels.class_distribution(cleaned_df, thresholds, rule)
    )
    job.store("label_reversals", labels.label_reversals(cleaned_df, thresholds, rule))


@command("events")
def trends(job: Job) -> None:
    """Write weekly activity and engagement trends for each user."""
    job.store("activity_trends", history.activity_trends(job.cleaned_events()))


@command("events")
def active_users(job: Job) -> None:
    """Estimate daily active users, daily sessions and rolling 30-day active users."""
    job.store("active_users", sketches.active_users(job.cleaned_events()))


@command("accounts", "events", *LABEL_RULE_OPTIONS)
def offer_effects(job: Job) -> None:
    """Estimate the effect of each retention offer on churn."""
    outcomes = labels.churn_labels(job.cleaned_events(), job.rule())
    job.store(
        "offer_effects", experiments.offer_effects(job.table("accounts"), outcomes)
    )


@command("users")
def prepare(job: Job) -> None:
    """Write train, validation and test sets with weights and a balanced subset."""
    preparation.prepare_training_sets(job.table("users"), job.output)


@command("users")
def standardize(job: Job) -> None:
    """Standardize features to z-scores using training set statistics."""
    preparation.standardize_features(job.table("users"), job.output)


@command("users")
def sanitize(job: Job) -> None:
    """Store an exported feature table as finite numbers."""
    preparation.sanitize_export(job.table("users"), job.output)


@command("users")
def compare(job: Job) -> None:
    """Fit the twelve candidate models and select the best."""
    training.compare_models(job.training_data(), job.output)


@command("events", "candidate", *LABEL_RULE_OPTIONS)
def compare_views(job: Job) -> None:
    """Evaluate a candidate model on every feature view to measure the effect of leakage."""
    candidate = get_candidate(job.options.candidate)
    training.compare_feature_views(job.events(), candidate, job.output, job.rule())


@command("users", "candidate", "trials", "no-ranges")
def tune(job: Job) -> None:
    """Tune a candidate model's hyperparameters to maximize validation F1."""
    candidate = get_candidate(job.options.candidate)
    use_ranges = not job.options.no_ranges
    training.tune_model(
        job.training_data(), candidate, job.output, job.options.trials, use_ranges
    )


@command("events", "trials", *LABEL_RULE_OPTIONS, "view", "by-cohort")
def train(job: Job) -> None:
    """Train, tune, evaluate and package a model from a raw event log."""
    training.train_churn_model(
        job.events(),
        job.output,
        job.options.trials,
        job.rule(),
        view=job.view(),
        by_cohort=job.options.by_cohort,
    )


@command("users")
def train_ensemble(job: Job) -> None:
    """Package an ensemble of the six model families and compare it with its base models."""
    ensemble.train_ensemble(job.training_data(), job.output)


@command("users", "packages")
def evaluate(job: Job) -> None:
    """Evaluate model packages on held-out users and write their reports."""
    evaluation.evaluate_packages(job.training_data(), job.packages(), job.output)


@command("users", "packages", "model")
def analyse_errors(job: Job) -> None:
    """Write curves, calibration, error slices and feature importances for a model package."""
    evaluation.analyse_errors(job.training_data(), job.package(), job.output)


@command("scores")
def audit_scores(job: Job) -> None:
    """Write metrics, curves, thresholds and leakage warnings for any model's labelled scores."""
    evaluation.audit_scores(job.table("scores"), job.output)


@command("scores")
def retune_thresholds(job: Job) -> None:
    """Recompute predictions for scored rows using each model's best validation threshold."""
    evaluation.retune_thresholds(job.table("scores"), job.output)


@command("packages", "users", "baseline")
def deploy(job: Job) -> None:
    """Write production packages, reload them and smoke-test them on sample users."""
    serving.deploy_packages(
        job.packages(), job.table("users"), job.output, job.table("baseline")
    )


@command("users", "packages")
def score_users(job: Job) -> None:
    """Score a batch of users with every model package."""
    serving.score_user_batch(job.table("users"), job.packages(), job.output)


@command("events", "packages", "model")
def score_log(job: Job) -> None:
    """Score each user's churn risk directly from a raw event log."""
    serving.score_event_log(job.events(), job.package(), job.output)


@command("requests")
def validate_requests(job: Job) -> None:
    """Validate scoring requests and quarantine the invalid ones."""
    serving.validate_requests(job.table("requests"), job.output)


@command("packages", "users", "outcomes", "baseline", "drift-threshold", "drift-test")
def monitor(job: Job) -> None:
    """Report performance drift and data drift, with a recommendation per package."""
    monitoring.monitor_models(
        job.packages(),
        job.table("users"),
        job.table("outcomes"),
        job.output,
        job.table("baseline"),
        job.options.drift_threshold,
        job.options.drift_test,
    )


@command("events", "packages", "drift-threshold", *LABEL_RULE_OPTIONS)
def monitor_log(job: Job) -> None:
    """Check model packages against their stored baselines using only a raw event log."""
    monitor_args = job.options.drift_threshold, job.rule()
    monitoring.monitor_event_log(
        job.events(), job.packages(), job.output, *monitor_args
    )


@command("served", "outcomes", "packages", "days")
def daily_check(job: Job) -> None:
    """Flag the days on which a production model's AUC fell below its baseline."""
    monitoring.check_daily_performance(
        job.table("served"),
        job.table("outcomes"),
        job.packages(),
        job.output,
        job.options.days,
    )


@command("events", "packages", "model", *LABEL_RULE_OPTIONS)
def backtest(job: Job) -> None:
    """Backtest a model package at every past weekly cutoff."""
    snapshots = history.build_weekly_snapshots(job.cleaned_events(), job.rule())
    job.store("backtest", performance.backtest(snapshots, job.package().model))


@command("events")
def weekly_drift(job: Job) -> None:
    """Test user features for week-over-week drift."""
    job.store("weekly_drift", drift.weekly_drift_summary(job.cleaned_events()))


@command("users")
def profile_baseline(job: Job) -> None:
    """Write a compact profile of the training features."""
    monitoring.profile_baseline(job.table("users"), job.output)


@command("profile", "users")
def profile_drift(job: Job) -> None:
    """Estimate feature drift between new users and a stored profile."""
    monitoring.compare_with_profile(
        job.table("profile"), job.table("users"), job.output
    )


@command(
    "events",
    "packages",
    "baseline",
    "drift-threshold",
    "trials",
    *LABEL_RULE_OPTIONS,
    "view"
)
def retrain(job: Job) -> None:
    """Check model packages for drift on the latest events and retrain them as needed."""
    retraining.retrain_on_drift(
        job.events(),
        job.packages(),
        job.output,
        job.table("baseline"),
        job.options.drift_threshold,
        job.options.trials,
        job.rule(),
        job.view(),
    )


@command("events", "extra-fields", *_CYCLE)
def weekly(job: Job) -> None:
    """Run the monitor-retrain-deploy cycle for each complete, unprocessed week."""
    job.weekly_cycles().follow_log(job.events())


@command("lines", "today", *_CYCLE)
def weekly_files(job: Job) -> None:
    """Run the monitor-retrain-deploy cycle for each Sunday with new dated JSON-lines files."""
    job.weekly_cycles().follow_files(job.lines(), job.options.today or utc_now().date())


@command("events", "extra-fields", "open-week")
def upsert_features(job: Job) -> None:
    """Merge weekly deliveries of events into a stored feature table."""
    upserts.upsert_user_features(job.events(), job.output, job.options.open_week)


@command("served")
def upsert_risk(job: Job) -> None:
    """Upsert served scores into the table of latest risk per user and model."""
    upserts.upsert_latest_risk(job.table("served"), job.output)


@command("records")
def upsert_runs(job: Job) -> None:
    """Upsert tracking records into the run log."""
    upserts.upsert_run_log(job.table("records"), job.output)


@command("table", "format")
def export(job: Job) -> None:
    """Export the current snapshot of a result table to a new directory of plain files."""
    writer = job.table("table").write.format(job.options.format).option("header", True)
    writer.save(job.output)
