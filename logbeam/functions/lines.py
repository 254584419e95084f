"""The access-log line grammar as Spark column expressions.

A line holds space-separated tokens.  A token starts the line or follows
exactly one space, and is the first of these that matches:

1. a bracketed time ending in a signed four-digit UTC offset,
   e.g. ``[06/Feb/2019:00:00:38 +0000]``;
2. the shortest double-quoted run whose closing quote precedes a space or
   the end of the line, so ``"a "b"c d"`` stays one token;
3. a possibly empty run of non-spaces, so two spaces in a row give an
   empty field and later fields keep their positions.

One ``regexp_extract_all`` call yields every token of a line; fields are
then picked by position with ``get``, which returns NULL past the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One token and the single space before it (none at the start of the line).
# The quoted form reads: a quote, then runs of non-quotes separated by quotes
# that are not followed by a space or the line end, then the closing quote.
# Possessive quantifiers make every alternative scan its text once.
TOKEN_PATTERN = (
    r'(?:^| )(\[[^\] ]*+ [+-][0-9]{4}\]|"[^"]*+(?:"(?! |\z)[^"]*+)*+"(?= |\z)|[^ ]*+)'
)

# Number of leading tokens that make up one record.
FIELD_COUNT = 24

# 1-based token positions that must not be empty in a valid line.
REQUIRED_TOKENS = (1, 2, 4, 5, 6, 7, 8, 24)


def strip_carriage_return(line: Column) -> Column:
    """Drop one trailing carriage return left by CRLF line endings."""
    return F.when(F.endswith(line, F.lit("\r")), F.left(line, F.char_length(line) - 1)).otherwise(line)


def tokenize(line: Column) -> Column:
    """All tokens of a line as ``array<string>``, in line order."""
    return F.regexp_extract_all(strip_carriage_return(line), F.lit(TOKEN_PATTERN), 1)


def token(tokens: Column, position: int) -> Column:
    """Token at a 1-based position, NULL if the line is shorter."""
    return F.get(tokens, position - 1)


def is_valid_line(tokens: Column) -> Column:
    """True when the tokens form a complete record.

    A record has at least 24 tokens; tokens 1, 2, 4 to 8 and 24 are not
    empty; token 3 is bracketed; tokens 9 and 17 are quoted or ``-``; and
    token 10 is digits or ``-``.  NULL input counts as invalid.
    """
    ok = F.size(tokens) >= FIELD_COUNT
    for pos in REQUIRED_TOKENS:
        ok = ok & (token(tokens, pos) != F.lit(""))
    ok = ok & token(tokens, 3).rlike(r"^\[.*\]$")
    ok = ok & token(tokens, 9).rlike(r'^(".*"|-)$')
    ok = ok & token(tokens, 17).rlike(r'^(".*"|-)$')
    ok = ok & token(tokens, 10).rlike(r"^([0-9]*|-)$")
    return F.coalesce(ok, F.lit(False))


def unbracket(text: Column) -> Column:
    """Text inside ``[...]``: the first and last characters removed."""
    return text.substr(F.lit(2), F.length(text) - F.lit(2))
