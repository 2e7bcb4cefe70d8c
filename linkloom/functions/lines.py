"""Column expressions for feed file lines: three tab-separated fields, with quotes treated as literal characters."""

from pyspark.sql import Column

from linkloom.functions.columns import count_occurrences
from linkloom.schema import ID_FIELDS, OPTED_OUT

SEPARATOR = "\t"
HEADER = SEPARATOR.join(ID_FIELDS)


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces and tabs."""
    return ~line.rlike(r"[^ \t]")


def field_count(line: Column) -> Column:
    """Return the number of fields in the line."""
    return count_occurrences(line, SEPARATOR) + 1


def is_malformed(line: Column) -> Column:
    """Whether the line has content, but not exactly three fields."""
    return (field_count(line) != len(ID_FIELDS)) & ~is_blank(line)


def is_optout(line: Column) -> Column:
    """Check whether a three-field line has the opt-out marker as its individual id."""
    return line.contains(SEPARATOR + OPTED_OUT + SEPARATOR)


def is_header(line: Column) -> Column:
    """Check whether the line is the expected header, ignoring ASCII case and one byte order mark."""
    return line.rlike(rf"(?i)\A\x{{FEFF}}?{HEADER}\z")
