"""Parse feature values from the JSON payloads of scoring requests, strictly or leniently."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    get,
    lit,
    posexplode,
    transform,
    when,
    zip_with,
)

from lapsewatch.functions.json_text import (
    json_member_object,
    json_number,
    with_json_object,
)
from lapsewatch.operators.copies import deduplicate
from lapsewatch.schema import FEATURES, USER_COL

# Some clients wrap the features in an object under this key.
WRAPPER_KEY = "user_features"


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id`` in a batch or streaming DataFrame."""
    return deduplicate(requests, ["request_id"])


def validate_payloads(
    requests: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add a double column per feature, plus ``is_valid``, ``reason`` and ``bad_fields``.

    A payload is valid if it is a single JSON object containing every feature as a number, boolean
    or numeric string. ``reason`` is 'ok', 'bad_fields', or 'malformed' if it is not a JSON object.
    """
    body = col("_body")
    numeric_values = col("_numbers")
    invalid_names = zip_with(
        lit(list(features)), numeric_values, lambda name, x: when(x.isNull(), name)
    )
    bad_fields = col("bad_fields")
    reason = (
        when(bad_fields.isNull(), "malformed")
        .when(bad_fields == "", "ok")
        .otherwise("bad_fields")
    )
    return (
        with_json_object(requests, "payload", features, "_body")
        .withColumn("_numbers", transform(_values(body, features), json_number))
        .withColumn(
            "bad_fields", when(body.isNotNull(), array_join(invalid_names, ","))
        )
        .withColumns({"is_valid": reason == "ok", "reason": reason})
        .withColumns(
            {name: numeric_values[index] for index, name in enumerate(features)}
        )
        .drop("_body", "_numbers")
    )


def get_rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return the invalid requests to quarantine, with their payloads and validation errors."""
    return validated_df.filter(~col("is_valid")).select(
        "request_id", USER_COL, "requested_at", "payload", "reason", "bad_fields"
    )


def align_features(requests: DataFrame, features: Sequence[str]) -> DataFrame:
    """Parse payloads leniently into one row per request and feature, in the model's feature order.

    Missing features default to 0, extra keys are ignored, and non-numeric values become null.
    Requests whose payload is not a JSON object are dropped.
    """
    keys = [*features, WRAPPER_KEY]
    body = col("_body")
    nested_body = col("_inner")
    values = col("_values")
    index = col("_index")
    raw_values = when(nested_body.isNull(), _values(body, features)).otherwise(
        _values(nested_body, features)
    )
    is_missing = get(values, index).isNull()
    return (
        with_json_object(requests, "payload", keys, "_body")
        .filter(body.isNotNull())
        .withColumn("_inner", json_member_object(body[WRAPPER_KEY], keys))
        .select("request_id", raw_values.alias("_values"))
        .select(
            "*", posexplode(transform(values, json_number)).alias("_index", "_number")
        )
        .select(
            "request_id",
            (index + 1).alias("place"),
            get(lit(list(features)).cast("array<string>"), index).alias("feature"),
            when(is_missing, 0.0).otherwise(col("_number")).alias("feature_value"),
            is_missing.alias("was_absent"),
        )
    )


def _values(body: Column, features: Sequence[str]) -> Column:
    return array(*[body[name] for name in features]).cast("array<string>")
