"""CLI commands for Structured Streaming jobs."""

from pyspark.sql.streaming import StreamingQuery

from lapsewatch import schema
from lapsewatch.cli.job import TRIGGER_OPTIONS, LABEL_RULE_OPTIONS, Job, command
from lapsewatch.sources.inputs import stream_lines
from lapsewatch.streaming import events as event_streams
from lapsewatch.streaming import monitoring as monitoring_streams
from lapsewatch.streaming import scoring as scoring_streams


@command("lines", *TRIGGER_OPTIONS)
def stream_clean(job: Job) -> StreamingQuery:
    """Parse and clean event files as they arrive."""
    lines = stream_lines(job.spark, job.options.lines, job.options.files_per_batch)
    return event_streams.start_cleaning(lines, job.output, job.options.interval)


@command("events", *TRIGGER_OPTIONS)
def stream_features(job: Job) -> StreamingQuery:
    """Incrementally update each user's lifetime features."""
    return event_streams.start_user_features(
        job.event_stream(), job.output, job.options.interval
    )


@command("events", *TRIGGER_OPTIONS)
def stream_recent(job: Job) -> StreamingQuery:
    """Incrementally update features over the last 24 hours."""
    return event_streams.start_recent_features(
        job.event_stream(), job.output, job.options.interval
    )


@command("events", *LABEL_RULE_OPTIONS, *TRIGGER_OPTIONS)
def stream_labels(job: Job) -> StreamingQuery:
    """Update churn labels as the cutoff advances."""
    events = job.event_stream()
    interval = job.options.interval
    return event_streams.start_churn_labels(events, job.output, job.rule(), interval)


@command("requests", "packages", "model", *TRIGGER_OPTIONS)
def stream_scores(job: Job) -> StreamingQuery:
    """Validate incoming requests and score each one exactly once."""
    requests = job.stream("requests", schema.REQUEST_SCHEMA)
    return scoring_streams.start_scoring(
        requests, job.package(), job.output, job.options.interval
    )


@command("served", "outcomes", *TRIGGER_OPTIONS)
def stream_performance(job: Job) -> StreamingQuery:
    """Update daily model metrics from served predictions and late-arriving outcomes."""
    return monitoring_streams.start_model_performance(
        job.stream("served", schema.SERVED_SCORE_SCHEMA),
        job.stream("outcomes", schema.OUTCOME_SCHEMA),
        job.output,
        job.options.interval,
    )


@command("requests", "users", *TRIGGER_OPTIONS)
def stream_payload_drift(job: Job) -> StreamingQuery:
    """Compare the daily feature means of requests with the training baseline."""
    requests = job.stream("requests", schema.REQUEST_SCHEMA)
    interval = job.options.interval
    baseline = job.table("users")
    return monitoring_streams.start_payload_drift(
        requests, baseline, job.output, interval
    )
