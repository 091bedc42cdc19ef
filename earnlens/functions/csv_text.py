"""Expressions for parsing CSV stored in a string column.

`from_csv` maps fields by position to a fixed schema, whereas every seed file has its own header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\ufeff"

# Matches one quoted or unquoted field and its trailing comma.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_lines(content: Column) -> Column:
    """Split file content into lines on LF or CRLF."""
    return F.split(content, r"\r?\n")


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Commas inside quotes are not delimiters."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unescaped = F.replace(
        F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).otherwise(field)


def parse_header(content: Column) -> Column:
    """Return the column names from the first line of a file."""
    first_line = F.substring_index(content, "\n", 1)
    header = F.regexp_replace(first_line, rf"^{_BYTE_ORDER_MARK}|\r\z", "")
    return F.transform(split_fields(header), unquote)
