"""Strict parsing and casting for CSV records stored in a string column.

Spark's CSV reader repairs malformed quoting and rounds numbers that do not fit the target type.
These expressions detect such records instead, so that they can be quarantined.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
)

from tillbook.functions.text import full_match

# Possessive quantifiers prevent backtracking, so matching takes linear time and does not grow the stack.
QUOTED_CONTENT = r'(?:[^"]++|"")*+'
# An RFC 4180 field: either quoted with inner quotes doubled, or free of quotes, commas and line breaks.
STRICT_FIELD = rf'(?:"{QUOTED_CONTENT}"|[^",\r\n]*+)'
# A spreadsheet-style field: a quote that does not start the field, as in 7" FRAME, is a literal character.
LENIENT_FIELD = rf'(?:"{QUOTED_CONTENT}"|(?!")[^,\r\n]*+)'

INTEGER = "-?[0-9]+"
PLAIN_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"


def count_occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def ends_inside_quotes(line: Column) -> Column:
    """Return whether the line ends with an unterminated quoted field."""
    return line.contains('"') & full_match(
        line, rf'(?:(?:"{QUOTED_CONTENT}"|(?!"))[^,]*+,)*+"{QUOTED_CONTENT}'
    )


def continues_quoted_field(line: Column) -> Column:
    """Return whether the line can continue a quoted field, leaving it open or closing it at a field boundary."""
    return full_match(line, rf'{QUOTED_CONTENT}(?:"(?:\r|,(?s:.*))?)?')


def extract_fields(record: Column, field: str = STRICT_FIELD) -> Column:
    """Extract the fields of a well-formed record, preserving quotes."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(f"({field}),"), 1)


def split_record(record: Column, width: int, field: str = STRICT_FIELD) -> Column:
    """Split a record, preserving quotes. Return null unless it is well formed and has `width` fields."""
    is_plain = ~(record.contains('"') | record.contains("\n") | record.contains("\r"))
    plain_fields = F.when(
        count_occurrences(record, ",") == width - 1, F.split(record, ",")
    )
    return F.when(is_plain, plain_fields).when(
        full_match(record, ",".join([field] * width)), extract_fields(record, field)
    )


def unquote(field: Column) -> Column:
    """Strip any enclosing quotes from a well-formed field and unescape the quotes inside them."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def null_if_token(value: Column, null_tokens: Sequence[str]) -> Column:
    """Replace values that exactly match one of `null_tokens` with null."""
    return F.when(~value.isin(*null_tokens), value)


def try_cast_lossless(value: Column, data_type: DataType) -> Column:
    """Cast a string to `data_type`. Numeric casts return null unless it is a plain number that fits without loss."""
    if isinstance(data_type, StringType):
        return value
    if isinstance(data_type, IntegralType):
        is_integer = full_match(value, rf"{INTEGER}(?:\.0+)?")
        return F.when(is_integer, F.substring_index(value, ".", 1).try_cast(data_type))
    if isinstance(data_type, DecimalType):
        fits_scale = full_match(
            value, rf"{INTEGER}(?:\.(?=[0-9])[0-9]{{0,{data_type.scale}}}0*)?"
        )
        return F.when(fits_scale, value.try_cast(data_type))
    raise TypeError(f"no exact conversion from text to {data_type.simpleString()}")


def cast_lossless_or_fail(
    value: Column, source_type: DataType, target_field: StructField
) -> Column:
    """Cast a value to the target field's type, failing the job if the cast is invalid or lossy.

    NaN is treated as null, since DataFrames with floating-point columns use it to mark missing values.
    """
    if source_type == target_field.dataType:
        return value.alias(target_field.name)
    if isinstance(source_type, FloatType | DoubleType):
        value = F.when(~F.isnan(value), value)
    converted = value.try_cast(target_field.dataType)
    if isinstance(target_field.dataType, IntegralType | DecimalType):
        lossless_value = F.when(converted.try_cast(source_type) == value, converted)
        converted = (
            try_cast_lossless(value, target_field.dataType)
            if isinstance(source_type, StringType)
            else lossless_value
        )
    cast_error = F.raise_error(
        F.concat(
            F.lit(f"{target_field.name} cannot hold the value "), value.cast("string")
        )
    )
    return F.coalesce(converted, F.when(value.isNotNull(), cast_error)).alias(
        target_field.name
    )
