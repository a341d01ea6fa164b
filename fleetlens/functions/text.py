"""Parsing helpers for labels, CSV lines and JSON documents in string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CSV_FIELD_PATTERN = r'((?:"[^"]*+"|[^",]++)*+),'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def is_blank(text: Column) -> Column:
    return text.isNull() | (text == "")


def strip_prefix(text: Column | str, length: int) -> Column:
    """Drop the first `length` characters unconditionally, e.g. `Product 12` becomes `12`."""
    return F.substr(text, F.lit(length + 1))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if a quote is unclosed.

    `from_csv` is unsuitable: it needs one schema for all rows and accepts unclosed quotes.
    """
    quote_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN)
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        quote_count % 2 == 0, quoted_fields
    )


def csv_unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted CSV field and unescape doubled quotes."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def is_json(text: Column | str) -> Column:
    """Check whether `text` is exactly one JSON value, assuming balanced brackets. Never null."""
    return F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))).eqNullSafe(1)


def parse_json_as(text: Column | str, schema: str) -> Column:
    """Parse JSON as `schema`, returning null if it is malformed or has the wrong top-level type.

    A field with a type mismatch becomes null without affecting its siblings. Only the slower
    variant parser supports this, so it is the fallback for documents that do not match the schema.
    Both parsers stop after the first value, so the text is validated inside both an object and an
    array. Trailing text can close or extend one of these wrappers, but not both.
    """
    wrapped = F.concat(F.lit('{"value":'), text, F.lit("}"))
    variant_fallback = F.try_variant_get(F.try_parse_json(wrapped), "$.value", schema)

    def get_value_or_fallback(record: Column) -> Column:
        return F.when(record["misfit"].isNull(), record["value"]).otherwise(
            variant_fallback
        )

    # Wrap the result in an array to parse once, even though `get_value_or_fallback` reads it twice.
    parsed = F.from_json(
        wrapped, f"value {schema}, misfit string", _STRICT_JSON_OPTIONS
    )
    return F.when(is_json(text), F.transform(F.array(parsed), get_value_or_fallback)[0])
