"""Remove events that have no user id or that leak the churn label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, when
from pyspark.sql.types import FractionalType, IntegralType

from lapsewatch.functions.event_time import to_utc_timestamp_or_null
from lapsewatch.functions.numeric import null_as_false, is_missing
from lapsewatch.operators.reshape import require_columns
from lapsewatch.schema import USER_COL

REQUIRED_COLUMNS = ("ts", USER_COL, "page")

# Cancellation and downgrade pages. Training on them would cause label leakage.
LEAKY_PAGES = (
    "Cancellation Confirmation",
    "Downgrade",
    "Submit Downgrade",
    "Cancel",
    "Unsubscribe",
    "Submit Cancel",
)


def validate_event_log(events: DataFrame) -> None:
    """Raise ``ValueError`` if a required column is missing or ``ts`` is not an integer type."""
    require_columns(events, REQUIRED_COLUMNS, "event log")
    if not isinstance(ts_type := events.schema["ts"].dataType, IntegralType):
        raise ValueError(
            f"ts must hold epoch milliseconds, not {ts_type.simpleString()} values"
        )


def is_leaky_page() -> Column:
    """Return true if ``page`` exactly matches one of ``LEAKY_PAGES``; false for a null page."""
    return null_as_false(col("page").isin(*LEAKY_PAGES))


def passes_cleaning_rules(events: DataFrame) -> Column:
    """Return a predicate for the rows that :func:`clean_events` keeps."""
    return ~is_missing(events, USER_COL) & ~is_leaky_page()


def parse_event_time(events: DataFrame) -> DataFrame:
    """Add a ``datetime`` timestamp column parsed from the epoch milliseconds in ``ts``."""
    return events.withColumn("datetime", to_utc_timestamp_or_null(col("ts")))


def drop_missing_users(events: DataFrame) -> DataFrame:
    """Drop rows with a missing user id. The empty id, used for signed-out activity, is kept."""
    return events.filter(~is_missing(events, USER_COL))


def drop_leaky_pages(events: DataFrame) -> DataFrame:
    """Drop events on leaky pages, keeping the same users' other events."""
    return events.filter(~is_leaky_page())


def normalize_user_id(events: DataFrame) -> DataFrame:
    """Cast the user id to string. Whole numbers lose their decimal part, so 17.0 becomes '17'."""
    user_id = col(USER_COL)
    id_string = user_id.cast("string")
    if isinstance(events.schema[USER_COL].dataType, FractionalType):
        id_bigint = user_id.try_cast("bigint")
        id_string = when(id_bigint == user_id, id_bigint.cast("string")).otherwise(
            id_string
        )
    return events.withColumn(USER_COL, id_string)


def clean_events(events: DataFrame, keep_signed_out: bool = True) -> DataFrame:
    """Apply all cleaning steps to a batch or streaming DataFrame. Duplicates are not removed.

    All signed-out activity shares the empty user id, which counts as a single user if kept.
    """
    validate_event_log(events)
    cleaned_df = (
        events.transform(drop_missing_users)
        .transform(drop_leaky_pages)
        .transform(normalize_user_id)
        .transform(parse_event_time)
    )
    return cleaned_df if keep_signed_out else cleaned_df.filter(col(USER_COL) != "")


def filter_timestamped_events(events: DataFrame) -> DataFrame:
    """Keep only events with a non-null ``ts``."""
    return events.filter(col("ts").isNotNull())


def cleaning_audit(events: DataFrame) -> DataFrame:
    """Return a one-row summary of what each cleaning rule drops from a raw log and what remains."""
    validate_event_log(events)
    *counts, first_ts, last_ts = cleaning_counts(events, lit(True))
    user_count = count_distinct(
        when(passes_cleaning_rules(events), col(USER_COL))
    ).alias("users")
    return events.agg(*counts, user_count, first_ts, last_ts)


def cleaning_counts(df: DataFrame, is_event: Column) -> list[Column]:
    """Return the shuffle-free :func:`cleaning_audit` aggregates over rows matching ``is_event``."""
    is_missing_user = is_missing(df, USER_COL)
    is_valid = is_event & passes_cleaning_rules(df)
    valid_ts = when(is_valid, col("ts"))
    return [
        count_if(is_event).alias("raw_events"),
        count_if(is_event & is_missing_user).alias("missing_user"),
        count_if(is_event & ~is_missing_user & is_leaky_page()).alias("leaky_page"),
        count_if(is_valid).alias("kept_events"),
        F.min(valid_ts).alias("first_ts"),
        F.max(valid_ts).alias("last_ts"),
    ]
