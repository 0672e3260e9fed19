"""Parse and validate log lines: two signed 64-bit integers delimited by ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex whitespace and digit classes match only ASCII by default.
_BLANK = r"\A\s*+\z"
_TWO_TOKENS = r"\A\s*+(\S++)\s++(\S++)\s*+\z"
_TWO_INTEGERS = r"\A\s*+[+-]?\d++\s++[+-]?\d++\s*+\z"
# Fast path: up to 18 digits always fit in a long, so nearly every line needs only one match.
_TWO_SHORT_INTEGERS = r"\A\s*+[+-]?\d{1,18}+\s++[+-]?\d{1,18}+\s*+\z"


def parse_ids(line_col: str) -> tuple[Column, Column]:
    """Extract the user id and movie id from a valid line."""
    user_id, movie_id = (
        F.regexp_extract(line_col, _TWO_TOKENS, group).try_cast("long")
        for group in (1, 2)
    )
    return user_id, movie_id


def validation_error(line_col: str) -> Column:
    """Return the first validation error for a line, or null if it is valid."""
    text, (user_id, movie_id) = F.col(line_col), parse_ids(line_col)
    return (
        F.when(text.rlike(_TWO_SHORT_INTEGERS), None)
        .when(text.rlike(_BLANK), "blank")
        .when(~text.rlike(_TWO_TOKENS), "token_count")
        .when(~text.rlike(_TWO_INTEGERS), "not_integer")
        .when(user_id.isNull() | movie_id.isNull(), "out_of_range")
    )
