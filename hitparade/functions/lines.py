"""Line parsing for count files and blocklists.

Each space is a field delimiter; tabs are not, and nothing is trimmed. A field fully enclosed in
double quotes is unquoted and may contain spaces. An unclosed opening quote is dropped and its field
extends to the end of the line. Any other quote is a literal character.

The rules are column expressions, so files, streams, tables of lines and validation can share them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match a space followed by a field: either quoted text whose quote closes at the end of the field
# or is never closed, or else all text up to the next space.
_FIELD_PATTERN = r' "?((?<=")[^"]*+(?=" |"\z|\z)|(?<= )[^ ]*)'


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces and tabs."""
    starts_blank = line < "!"
    return starts_blank & ~line.rlike("[^ \t]")


def split_fields(line: Column, literal_quotes: bool = False) -> Column:
    """Split a line into fields, including empty ones. ``literal_quotes`` disables quote handling."""
    raw_fields = F.split(line, " ")
    if literal_quotes:
        return raw_fields
    unquoted_fields = F.regexp_extract_all(
        F.concat(F.lit(" "), line), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), unquoted_fields).otherwise(raw_fields)


def parse_long(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer. Return null for anything else.

    The cast alone would also accept a number padded with whitespace or control characters. Checking
    the first and last characters rejects those at a fraction of the cost of a regex.
    """
    is_unpadded = text.between("+", ":") & F.substring(text, -1, 1).between("0", "9")
    return F.when(is_unpadded, text.try_cast("bigint"))


def page_columns(fields_col: str) -> list[Column]:
    """Extract the page key from the first two fields. Empty or missing fields become null."""
    return [
        F.nullif(F.get(fields_col, 0), F.lit("")).alias("domain_code"),
        F.nullif(F.get(fields_col, 1), F.lit("")).alias("page_title"),
    ]


def count_columns(fields_col: str) -> list[Column]:
    """Parse the first four fields as a count row. An invalid number nulls only its own column."""
    return [
        *page_columns(fields_col),
        parse_long(F.get(fields_col, 2)).alias("count_views"),
        parse_long(F.get(fields_col, 3)).alias("total_response_size"),
    ]
