"""Line splitting, tokenizers and tag extraction.

Character classes are Unicode-aware so Persian and other scripts tokenize
like Latin text: a word character is a letter or digit of any script or an
underscore. A zero-width non-joiner is not a word character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks: CRLF, LF or CR.
LINE_BREAK = r"\r\n|\n|\r"
# A word: a run of letters, digits (any script), underscores or apostrophes.
WORD = r"[\p{L}\p{N}_']+"
# A hashtag: the run of letters, digits and underscores right after '#'.
HASHTAG = r"#([\p{L}\p{N}_]+)"
# A run of characters that are not Unicode White_Space.
NON_SPACE_RUN = r"(?U)\S+"


def text_lines(text: Column) -> Column:
    """Array of lines; a trailing break starts no new line; empty text has none."""
    body = without_final_break(text)
    return F.when(
        text.isNotNull() & (F.length(text) > 0),
        F.split(body, LINE_BREAK, -1),
    ).otherwise(F.array().cast("array<string>"))


def words(text: Column) -> Column:
    """Words as an array, lower-cased after matching."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), 0), lambda w: F.lower(w))


def final_break_length(text: Column) -> Column:
    """Characters in the line break at the very end of ``text`` (0, 1 or 2)."""
    return (
        F.when(text.endswith("\r\n"), 2)
        .when(text.endswith("\n") | text.endswith("\r"), 1)
        .otherwise(0)
    )


def without_final_break(text: Column) -> Column:
    """Text without one line break at its very end (no regex scan)."""
    return F.substring(text, F.lit(1), F.length(text) - final_break_length(text))


def count_of(text: Column, piece: str) -> Column:
    """Occurrences of a literal ``piece`` (no regex), by length difference."""
    return F.floor((F.length(text) - F.length(F.replace(text, F.lit(piece), F.lit("")))) / len(piece))


def line_count(text: Column) -> Column:
    """Number of lines: breaks (CRLF counted once) plus one, minus a final break."""
    breaks = count_of(text, "\n") + count_of(text, "\r") - count_of(text, "\r\n")
    final = F.when(final_break_length(text) > 0, 1).otherwise(0)
    return F.when(text.isNotNull() & (F.length(text) > 0), breaks - final + 1).otherwise(0)


def line_chars(text: Column) -> Column:
    """Characters of all lines together, line breaks excluded."""
    return F.length(text) - count_of(text, "\n") - count_of(text, "\r")


def space_tokens(line: Column) -> Column:
    """Tokens between single spaces; empty tokens kept."""
    return F.split(line, " ", -1)


def hashtags(text: Column) -> Column:
    """Tags in order, case and repeats kept, without the '#'."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(HASHTAG), 1)


def strip(text: Column) -> Column:
    """Remove surrounding Unicode whitespace."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


INTEGER_TEXT = r"^[+-]?[0-9]+$"


def integer_or_null(text: Column) -> Column:
    """Optionally signed decimal integer text (spaces trimmed) as BIGINT, else null."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))
