"""Strict parsing of JSON objects from string columns.

``from_json`` does not distinguish 5 from "5" or null from missing, and normalizes 17.50 to 17.5.
To preserve this information, each member's scalar value is first *tagged*: rewritten as a string
with an apostrophe after an unquoted literal or before a string's content. So 17.50 is parsed as
``17.50'``, null as ``null'`` and "5" as ``'5``. Objects and arrays are returned as tagged JSON.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    isnull,
    left,
    lit,
    regexp_replace,
    substr,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from lapsewatch.functions.numeric import finite_or_null, parse_number

NUMBER = "number"
STRING = "string"
BOOLEAN = "boolean"
NESTED = "nested"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_LITERAL_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|true|false|null"
)
# Matches through the next member's scalar value. Tagging never changes whether the JSON is valid.
_NEXT_SCALAR_PATTERN = rf'\G((?:[^":]++|"{_STRING_CONTENT_PATTERN}"|:(?=\s*+[\[{{]))*+:\s*+)(?:({_LITERAL_PATTERN})|"({_STRING_CONTENT_PATTERN})")'


def with_json_object(
    df: DataFrame, input_col: str, keys: Iterable[str] | None, output_col: str
) -> DataFrame:
    """Parse ``input_col`` into ``output_col``; null unless the input is exactly one JSON object.

    The result is a struct of the tagged values of ``keys``. Keys are case-sensitive, and a
    duplicate key takes its last value. If ``keys`` is None, the result is a map of all members in
    order, including duplicates.

    ``from_json`` stops after the first value and ignores trailing content. To detect this, the
    input is parsed as the middle element of a three-element array, between two sentinels holding
    its hash. Finding both sentinels in place confirms that the input was exactly one value.
    """
    sentinel = xxhash64(input_col).cast("string")
    element_type = (
        MapType(StringType(), StringType())
        if keys is None
        else _string_struct_schema([*keys, "_seal"])
    )
    envelope_schema = (
        StructType().add("items", ArrayType(element_type)).add("error", StringType())
    )
    tagged_json = regexp_replace(input_col, _NEXT_SCALAR_PATTERN, '$1"$2\'$3"')
    prefix = lit('{"items":[{"_seal":"')
    suffix = lit('"}]}')
    wrapped_json = concat(
        prefix, sentinel, lit('"},'), tagged_json, lit(',{"_seal":"'), sentinel, suffix
    )
    # Filters are not pushed down through a generator, so each string is parsed only once.
    parsed = explode(
        array(from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS))
    )
    before, value, after = (get("_parsed.items", index) for index in range(3))
    is_valid = (
        isnull("_parsed.error")
        & (before["_seal"] == sentinel)
        & (after["_seal"] == sentinel)
    )
    return (
        df.withColumn("_parsed", parsed)
        .withColumn(output_col, when(is_valid, value))
        .drop("_parsed")
    )


def json_member_object(value: Column, keys: Iterable[str]) -> Column:
    """Parse a nested object into a struct of the tagged values of ``keys``; null for other types."""
    return when(value.startswith("{"), from_json(value, _string_struct_schema(keys)))


def json_kind(value: Column) -> Column:
    """Return the JSON type of a tagged value, or null if it is missing or JSON null."""
    first_char = left(value, lit(1))
    return (
        when(first_char == "'", STRING)
        .when(first_char.isin("t", "f"), BOOLEAN)
        .when(first_char.isin("{", "["), NESTED)
        .when(first_char != "n", NUMBER)
    )


def json_text(value: Column) -> Column:
    """Return the content of a tagged string, or the JSON text of any other non-null value."""
    untagged_json = regexp_replace(value, r""":(?:"([-+.\w]+)'"|(")')""", ":$1$2")
    return (
        when(value.startswith("'"), substr(value, lit(2)))
        .when(~value.endswith("'"), untagged_json)
        .when(value != "null'", _extract_token(value))
    )


def json_integer(value: Column) -> Column:
    """Cast a tagged value to bigint; null unless it is a JSON integer that fits in 64 bits."""
    return _extract_token(value).try_cast("bigint")


def json_number(value: Column) -> Column:
    """Cast a tagged number, boolean or numeric string to a finite double; null otherwise."""
    return finite_or_null(
        when(value.startswith("'"), parse_number(substr(value, lit(2))))
        .when(value == "true'", 1.0)
        .when(value == "false'", 0.0)
        .otherwise(_extract_token(value).try_cast("double"))
    )


def _extract_token(value: Column) -> Column:
    return substring_index(value, "'", 1)


def _string_struct_schema(keys: Iterable[str]) -> StructType:
    return StructType([StructField(key, StringType()) for key in dict.fromkeys(keys)])
