"""Strict parsing of a single CSV line.

Spark's ``from_csv`` needs the field count in advance and silently repairs malformed quoting.
Accounting for every input line requires the actual field count and validation of the quoting.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid a stack overflow on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into raw fields, keeping quotes. Return null if the quoting is malformed.

    Double quotes are valid only around a whole field, or escaped by doubling inside a quoted field.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), raw_fields
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from :func:`split_fields`."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def column_name(field: Column) -> Column:
    """Convert a header field to an unquoted, lowercase column name.

    Spark takes seconds to load its Unicode case tables, so ASCII names bypass them.
    """
    name = unquote(field)
    ascii_lowered = F.translate(name, ascii_uppercase, ascii_lowercase)
    return F.when(F.octet_length(field) == F.length(field), ascii_lowered).otherwise(
        F.lower(name)
    )
