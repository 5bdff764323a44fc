"""Regular-expression matches with their positions, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def gaps(text: Column, pattern: str) -> Column:
    """The stretches of text before, between and after the matches (one more than matches)."""
    return F.split(text, pattern, -1)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All leftmost non-overlapping matches (or a group of each)."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_totals(values: Column, block: int = 128) -> Column:
    """The sum of each element of an integer array and all before it.

    Totals are formed within blocks and then moved by the sum of the blocks
    before, so no array grows with every element.
    """
    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda s, v: s + v)

    def within(part: Column, before: Column) -> Column:
        return F.transform(part, lambda _, i: before + total(F.slice(part, F.lit(1), i + 1)))

    def joined(parts: Column) -> Column:
        return bound(F.transform(parts, total), lambda sums: F.flatten(F.transform(
            parts, lambda part, i: within(part, total(F.slice(sums, F.lit(1), i))))))

    def cut(all_values: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(all_values) - 1) / block).cast("int")),
                           lambda b: F.slice(all_values, b * block + 1, F.lit(block)))

    return bound(values, lambda v: F.when(F.size(v) > 0, bound(cut(v), joined)).otherwise(v))


def match_spans(text: Column, pattern: str, body: int = 0) -> Column:
    """Array of (start, end, value): character positions of each match and its group ``body``.

    The end is the length of all gaps and matches up to it, so a text is
    searched a fixed number of times however many matches it has.
    """
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    widths = F.transform(matches(text, pattern), F.length)
    steps = F.zip_with(widths, F.slice(gaps(text, pattern), F.lit(1), F.size(widths)), lambda w, g: w + F.length(g))
    ends = F.zip_with(running_totals(steps), widths, lambda end, w: F.struct((end - w).alias("start"), end.alias("end")))
    found = F.zip_with(ends, matches(text, pattern, body), lambda s, v: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), v.alias("value")))
    return F.when(text.rlike(pattern), found).otherwise(none)
