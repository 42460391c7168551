"""Parse and profile JSON lines with an unknown schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count,
    count_if,
    element_at,
    explode,
    isnull,
    map_from_arrays,
    map_keys,
    map_values,
    reverse,
    struct,
    transform,
    trim,
    when,
)

from lapsewatch.functions import json_text as json
from lapsewatch.operators.profiling import describe_values
from lapsewatch.sources.event_log import ACCEPTED, NOT_JSON_OBJECT_REASON, REJECTED

_COUNTED_JSON_TYPES = {
    "numbers": json.NUMBER,
    "strings": json.STRING,
    "booleans": json.BOOLEAN,
    "nested": json.NESTED,
}


def parse_schemaless_json(lines_df: DataFrame) -> DataFrame:
    """Parse each non-blank ``(file_name, raw_line)`` and assign a ``status``, without a shuffle.

    A line containing a single JSON object is accepted. Its ``fields`` map holds the ``kind`` and
    ``text`` of every top-level value, both null for a JSON null. Duplicate keys keep their last
    value. Any other line is rejected with a ``reason`` and retains its raw text.
    """

    def get_last_value(name: Column) -> Column:
        value = element_at("values", array_position("names", name).cast("int"))
        return struct(
            json.json_kind(value).alias("kind"), json.json_text(value).alias("text")
        )

    field_names = array_distinct("names")
    is_rejected = isnull("members")
    return (
        json.with_json_object(
            lines_df.filter(trim("raw_line") != ""), "raw_line", None, "members"
        )
        .withColumn("names", reverse(map_keys("members")))
        .withColumn("values", reverse(map_values("members")))
        .select(
            "file_name",
            map_from_arrays(field_names, transform(field_names, get_last_value)).alias(
                "fields"
            ),
            when(is_rejected, col("raw_line")).alias("raw_line"),
            when(is_rejected, NOT_JSON_OBJECT_REASON).alias("reason"),
            when(is_rejected, REJECTED).otherwise(ACCEPTED).alias("status"),
        )
    )


def profile_fields(events: DataFrame) -> DataFrame:
    """Compute type counts, missing counts and numeric statistics per field of accepted lines.

    The data stays in long format, so there is no limit on the number of fields.
    """
    kind = col("value.kind")
    values_df = events.select(explode("fields").alias("field_name", "value"))
    counts_df = values_df.groupBy("field_name").agg(
        *[
            count_if(kind == json_type).alias(name)
            for name, json_type in _COUNTED_JSON_TYPES.items()
        ],
        (events.count() - count(kind)).alias("missing"),
    )
    numeric_value = col("value.text").try_cast("double")
    stats_df = describe_values(
        values_df.filter(kind == json.NUMBER), "field_name", numeric_value
    )
    return counts_df.join(stats_df, "field_name", "left")
