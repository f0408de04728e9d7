"""Tokenisers.

Two token rules are in use.  Word counts split on every single space, so
case and punctuation stay, and doubled, leading or trailing spaces give
empty tokens that are counted.  Shingling splits on runs of white space and
drops empty tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(c) -> Column:
    """Pieces of the text split on each single space; NULL text gives NULL."""
    return F.split(_col(c), " ")


def whitespace_tokens(c) -> Column:
    """Tokens split on runs of white space, empty tokens dropped."""
    return F.filter(F.split(_col(c), r"\s+"), lambda t: t != F.lit(""))


def word_shingles(tokens, k: int = 1) -> Column:
    """The distinct word k-grams of a token array, each joined by one space.

    Fewer than k tokens give one shingle of all tokens; no tokens give an
    empty array.
    """
    toks = _col(tokens)
    n = F.size(toks)
    if k == 1:
        return F.array_distinct(toks)
    starts = F.sequence(F.lit(1), F.greatest(n - k + 1, F.lit(1)))
    grams = F.transform(starts, lambda i: F.array_join(F.slice(toks, i, k), " "))
    return F.when(n == 0, F.array().cast("array<string>")).otherwise(F.array_distinct(grams))
