"""Split CSV lines into a variable number of fields.

Spark's CSV reader pads or truncates every line to match the schema, which hides the malformed lines
that validation needs to catch.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

# Matches a comma and the following field. An unterminated quote extends to the end of the line.
_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes into an array of untrimmed, unquoted fields.

    A line that is empty or contains only spaces returns an empty array.
    """
    quoted_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN))
    return (
        when(trim(line) == "", array().cast("array<string>"))
        .when(line.contains('"'), transform(quoted_fields, _unquote))
        .otherwise(split(line, ",", -1))
    )
