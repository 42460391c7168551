"""Parse JSON Lines event files into typed events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trim, when
from pyspark.sql.types import StructType

from lapsewatch.functions.event_time import utc_date
from lapsewatch.functions.json_text import (
    json_integer,
    json_kind,
    json_text,
    with_json_object,
)

ACCEPTED, REJECTED, SKIPPED = LINE_STATUSES = ("accepted", "rejected", "skipped")
NOT_JSON_OBJECT_REASON = "not one JSON object"

_EVENT_KEYS = ("ts", "userId", "page", "sessionId", "level", "gender")


def parse_event_lines(
    lines_df: DataFrame, extra_fields: str | None = None
) -> DataFrame:
    """Parse each ``(file_name, raw_line)`` row and assign it a ``status``, without a shuffle.

    Blank lines are skipped. A line is accepted if it is a single JSON object whose ``ts`` and
    ``sessionId`` are missing, null or integers. All other lines are rejected and get a null
    ``user_id``. Only rejected lines retain ``raw_line`` and have a ``reason``.

    ``extra_fields`` is a DDL schema of additional keys to extract, such as
    'seconds double, received_at timestamp_ntz'. Values that fail to cast become null.
    """
    event = col("event")
    extra_schema = StructType.fromDDL(extra_fields or "struct<>")

    def is_invalid_integer(key: str) -> Column:
        return json_integer(event[key]).isNull() & json_kind(event[key]).isNotNull()

    rejection_reason = (
        when(event.isNull(), NOT_JSON_OBJECT_REASON)
        .when(is_invalid_integer("ts"), "ts is not an integer")
        .when(is_invalid_integer("sessionId"), "sessionId is not an integer")
    )
    is_blank = trim("raw_line") == ""
    is_rejected = col("reason").isNotNull()
    return (
        with_json_object(
            lines_df, "raw_line", [*_EVENT_KEYS, *extra_schema.names], "event"
        )
        .withColumn("reason", when(~is_blank, rejection_reason))
        .select(
            when(~is_rejected, json_text(event["userId"])).alias("user_id"),
            json_integer(event["ts"]).alias("ts"),
            json_text(event["page"]).alias("page"),
            json_integer(event["sessionId"]).alias("session_id"),
            json_text(event["level"]).alias("level"),
            json_text(event["gender"]).alias("gender"),
            *[
                json_text(event[f.name]).try_cast(f.dataType).alias(f.name)
                for f in extra_schema
            ],
            "file_name",
            when(is_rejected, col("raw_line")).alias("raw_line"),
            "reason",
            when(is_blank, SKIPPED)
            .when(is_rejected, REJECTED)
            .otherwise(ACCEPTED)
            .alias("status"),
        )
        .withColumn("event_date", utc_date(col("ts")))
    )


def accepted_events(parsed: DataFrame) -> DataFrame:
    """Return the accepted lines as typed events, without the parsing metadata columns."""
    return parsed.filter(col("status") == ACCEPTED).drop(
        "status", "file_name", "raw_line", "reason"
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines to quarantine, with their file name and rejection reason."""
    return parsed.filter(col("status") == REJECTED).select(
        "file_name", "raw_line", "reason"
    )
