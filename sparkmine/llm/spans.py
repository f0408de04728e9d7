"""Column expressions for regular-expression matches and where they lie in a text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start:bigint,end:bigint,value:string>>"


def located(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: (start, end, value), in code points, end exclusive.

    Positions follow from the lengths of the matches and of the text between them.
    """
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    nothing = F.array().cast(SPAN)
    start = F.struct(F.lit(0).cast("bigint").alias("at"), nothing.alias("found"))

    def add(state: Column, piece: Column) -> Column:
        first = state["at"] + F.length(piece["gap"])
        last = first + F.length(piece["match"])
        found = F.array_append(state["found"], F.struct(first.alias("start"), last.alias("end"), piece["match"].alias("value")))
        return F.when(piece["match"].isNull(), state).otherwise(F.struct(last.alias("at"), found.cast(SPAN).alias("found")))

    return F.when(text.rlike(pattern), F.aggregate(pieces, start, add, lambda state: state["found"])).otherwise(nothing)
