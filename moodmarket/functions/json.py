"""Strict JSON parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_strict_json(text: Column | str, schema: DataType) -> Column:
    """Parse text containing exactly one JSON value of the given schema into a single-element array.

    Any other input returns null, so exploding the result both filters and parses in one evaluation.
    An object field with a type mismatch becomes null without affecting the other fields.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array padded
    with sentinel nulls, and is valid only if the sentinels directly follow the first value. There is one more sentinel
    than there are occurrences of "null" in the text, so input that closes the array itself cannot spoof them.
    """
    sentinel_count = (
        (F.octet_length(text) - F.octet_length(F.replace(text, F.lit("null"))))
        / len("null")
    ).cast("int") + 1

    def extract_single_value(values: Column) -> Column:
        has_single_value = F.get(values, 0).isNotNull() & (
            F.size(F.array_compact(values)) == 1
        )
        return F.when(
            has_single_value & (F.size(values) == sentinel_count + 1),
            F.slice(values, 1, 1),
        )

    json_array = F.concat(
        F.lit("["), text, F.repeat(F.lit(",null"), sentinel_count), F.lit("]")
    )
    return F.flatten(
        F.transform(
            F.array(F.from_json(json_array, ArrayType(schema), _STRICT_JSON_OPTIONS)),
            extract_single_value,
        )
    )
