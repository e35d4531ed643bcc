"""Strict JSON parsing and single-line JSON serialization."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from lanecast.functions.columns import ColumnOrName, as_column, let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SURROGATE_PAIR_OR_TEXT_PATTERN = (
    r"(?s)\\uD[89AB]\p{XDigit}{2}\\uD[C-F]\p{XDigit}{2}|\\.?|[^\\]+"
)
_DOUBLE_STRING_PATTERN = r"^-?\d+\.\d+(E-?\d+)?\z"
# Randomized so that producers cannot spoof the sentinel field.
_SENTINEL_FIELD = f"sealed_{uuid.uuid4().hex}"


def parse_json_fields(text: ColumnOrName, schema: StructType) -> Column:
    """Parse JSON that is known to be well formed. A type mismatch nulls only the affected field."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_json_object(text: ColumnOrName, schema: StructType) -> Column:
    """Parse like `parse_json_fields`, but return null unless the text is exactly one complete JSON object.

    `from_json` alone cannot distinguish `{}` from malformed input and ignores trailing content. Wrapping the text
    in an array followed by a sentinel element handles both in one pass: the parser reaches the sentinel only if
    the object is complete and has no trailing content.
    """
    envelope = StructType().add(
        _SENTINEL_FIELD,
        ArrayType(StructType([*schema]).add(_SENTINEL_FIELD, BooleanType())),
    )
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['),
        as_column(text),
        F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )

    def unwrap_object(elements: Column) -> Column:
        return F.when(
            F.get(elements, 1)[_SENTINEL_FIELD],
            F.get(elements, 0).dropFields(_SENTINEL_FIELD),
        )

    return let(parse_json_fields(wrapped, envelope)[_SENTINEL_FIELD], unwrap_object)


def parse_json_lossless(text: ColumnOrName, schema: StructType) -> Column:
    """Parse like `parse_json_object`, but preserve the original text of numbers read into string fields.

    Spark's parser round-trips fractional numbers through a double. The raw JSON is rescanned only for values
    that look like a formatted double.
    """

    def restore_numbers(value: Column, field: StructField) -> Column:
        if isinstance(field.dataType, StructType):
            children = (
                restore_numbers(value[child.name], child).alias(child.name)
                for child in field.dataType
            )
            return F.when(value.isNotNull(), F.struct(*children))
        if field.dataType != StringType():
            return value
        tokens = F.regexp_extract_all(
            text, F.lit(rf'"{re.escape(field.name)}"\s*:\s*(-?\d[\d.eE+-]*)')
        )
        raw_number = F.get(
            F.filter(
                tokens,
                lambda token: token.try_cast("double") == value.try_cast("double"),
            ),
            0,
        )
        return F.coalesce(
            F.when(
                value.contains(".") & value.rlike(_DOUBLE_STRING_PATTERN), raw_number
            ),
            value,
        )

    return let(
        parse_json_object(text, schema),
        lambda parsed: restore_numbers(parsed, StructField("", schema)),
    )


def get_array_element_json(
    document: ColumnOrName, field: str, index: Column, parsed: Column
) -> Column:
    """Return an element of array `field` as JSON, restoring the quotes on its `parsed` text if it is a string."""
    element = F.get(F.from_json(document, f"{field} array<variant>")[field], index)
    quoted = F.regexp_extract(F.to_json(F.array(parsed)), r"(?s)^.(.*).\z", 1)
    is_object = parsed.startswith('{"') & as_column(document).contains(parsed)
    return F.when(
        ~is_object & (F.schema_of_variant(element) == "STRING"), quoted
    ).otherwise(parsed)


def unescape_surrogate_pairs(document: ColumnOrName) -> Column:
    """Decode the UTF-16 surrogate pairs (rare ideographs and emoji) that Spark's parser leaves escaped in JSON."""

    def decode_token(token: Column) -> Column:
        character = F.decode(F.unhex(F.replace(token, F.lit("\\u"))), "UTF-16BE")
        return F.when(token.startswith("\\uD"), character).otherwise(token)

    def unescape_text(text: Column) -> Column:
        tokens = F.regexp_extract_all(text, F.lit(_SURROGATE_PAIR_OR_TEXT_PATTERN), 0)
        return F.when(
            text.contains("\\uD"), F.array_join(F.transform(tokens, decode_token), "")
        ).otherwise(text)

    return let(document, unescape_text)


def compact(document: ColumnOrName) -> Column:
    """Minify a JSON document to a single line, with non-ASCII characters unescaped."""
    return unescape_surrogate_pairs(F.get_json_object(document, "$"))


def build_json_message(fields: Sequence[str], json_fields: Sequence[str]) -> Column:
    """Serialize columns to a JSON object, including nulls. Columns in `json_fields` are embedded as raw JSON."""
    flat_json = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    embedded = (
        F.concat(F.lit(f',"{name}":'), F.coalesce(name, F.lit("null")))
        for name in json_fields
    )
    return F.concat(F.regexp_replace(flat_json, r"\}\z", ""), *embedded, F.lit("}"))
