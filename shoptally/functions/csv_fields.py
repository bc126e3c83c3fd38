r"""Column expressions for splitting a CSV line into fields.

Fields are comma-delimited. A field that starts with a double quote extends to its closing quote
and may contain commas and escaped quotes (``\"``). Unlike ``from_csv``, this preserves the field
count, so missing or extra fields can be detected and column order can vary between files.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    trim,
    when,
)

_INSIDE_QUOTES = r'(?:\\"|[^"])*+'
_FIELD_AFTER_COMMA = rf',((?:"{_INSIDE_QUOTES})?[^,]*+)'
_QUOTED_FIELD = rf'^"({_INSIDE_QUOTES})"?\z'


def is_blank(line: Column) -> Column:
    """Return true if a line is empty or contains only spaces."""
    return trim(line) == ""


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Lines without quotes use a plain comma split."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_AFTER_COMMA), 1)
    return when(line.contains('"'), raw_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape embedded quotes.

    An unterminated quote extends to the end of the line. A field with text after its closing
    quote is returned unchanged.
    """
    unquoted = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('\\"'), lit('"'))
    return when(field.startswith('"') & field.rlike(_QUOTED_FIELD), unquoted).otherwise(
        field
    )
