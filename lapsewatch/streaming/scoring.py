"""Score requests as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, when
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.models.package import ModelPackage
from lapsewatch.operators.payloads import deduplicate_requests, validate_payloads
from lapsewatch.operators.scoring import score_users
from lapsewatch.schema import USER_COL
from lapsewatch.streaming.runner import build_stream_writer

ANSWERED, QUARANTINED = "answered", "quarantined"
RESPONSE_SCHEMA = (
    "request_id bigint, user_id string, prediction int, probability double, risk_level string, "
    "model_name string"
)


def start_scoring(
    requests: DataFrame, package: ModelPackage, output: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate, validate and score requests.

    Writes Parquet to the ``requests`` folder, partitioned by verdict: 'answered' for predictions
    and 'quarantined' for invalid requests with their payloads. Duplicates can arrive arbitrarily
    late, so the state store retains every request ID.
    """
    is_valid = col("is_valid")
    passthrough_cols = [
        "request_id",
        USER_COL,
        "requested_at",
        "payload",
        "is_valid",
        "reason",
        "bad_fields",
    ]
    prediction_cols = ("prediction", "probability", "risk_level")
    responses_df = (
        score_users(
            validate_payloads(deduplicate_requests(requests)),
            [package],
            passthrough_cols,
        )
        .withColumns({name: when(is_valid, col(name)) for name in prediction_cols})
        .withColumn("payload", when(~is_valid, col("payload")))
        .withColumn("scored_at", current_timestamp())
        .withColumn("verdict", when(is_valid, ANSWERED).otherwise(QUARANTINED))
        .drop("is_valid")
    )
    writer = build_stream_writer(responses_df, output, interval)
    return writer.format("parquet").partitionBy("verdict").start(f"{output}/requests")
