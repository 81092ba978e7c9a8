"""Positions of regular-expression matches, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARS = 48
LIST_GAP_CHARS = 240
# Matches are added up in blocks of this size, so a fold never copies more.
BLOCK_MATCHES = 256


def contains_any(text: Column, *literals: str) -> Column:
    """Whether one of the literals occurs: far cheaper than an expression,
    so it spares most texts the expressions that need the literal."""
    return reduce(or_, (text.contains(x) for x in literals))


def match_spans(text: Column, pattern: str, where: Column | None = None,
                weigh: Callable[[Column], Column] | None = None) -> Column:
    """All leftmost, non-overlapping matches of ``pattern`` (a Java regular
    expression that never matches an empty string), in order.

    Gives an array of ``(start, end, value, weight)``: positions count code
    points from 0 with an exclusive end.  Spark returns matches without
    positions, so these are summed from the lengths of the pieces between
    the matches.  Texts for which ``where`` is false have none.

    ``weigh`` gives the weight (an int) of the words before a match, from the
    last ``CONTEXT_CHARS`` characters since the previous match, or NULL if they
    say nothing.  Then a positive weight of the previous match goes on to this
    one, if at most ``LIST_GAP_CHARS`` lie between them: one heading speaks for
    a whole list or table, however long.  Else the weight is 0."""
    if where is not None:
        text = F.when(where, text).otherwise("")
    weight = lambda gap: weigh(F.right(gap, F.lit(CONTEXT_CHARS))) if weigh else F.lit(0)
    pieces = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value"),
                                    F.when(value.isNotNull(), weight(gap)).alias("weight")),
    )
    return _bound(F.filter(pieces, lambda p: p["value"].isNotNull()), lambda found: F.when(F.size(found) > 0, _placed(found)).otherwise(
        F.array().cast("array<struct<start:int,end:int,value:string,weight:int>>")))


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _placed(found: Column) -> Column:
    """Spans from the gaps before the matches and their lengths.

    A fold that collects an array copies it at every step.  So each block of
    matches is placed from 0 on, then the blocks one after the other; the time
    stays in proportion to the matches, up to many millions in one text.  A
    weight that a block takes over from the one before is NULL until then."""
    carried = lambda before: F.when(before.isNotNull(), F.greatest(before, F.lit(0)))

    def place(done: Column, p: Column) -> Column:
        start = done["at"] + p["gap"]
        end = start + F.length(p["value"])
        weight = F.coalesce(p["weight"], F.when(p["gap"] > LIST_GAP_CHARS, 0), carried(done["weight"]))
        span = F.struct(start.alias("start"), end.alias("end"), p["value"].alias("value"), weight.alias("weight"))
        return _state(end, weight, F.concat(done["items"], F.array(span)))

    def follow(done: Column, block: Column) -> Column:
        here = F.struct(done["at"].alias("at"), done["weight"].alias("weight"))
        return _state(done["at"] + block["at"], F.coalesce(block["weight"], carried(done["weight"])), F.concat(done["items"], F.array(here)))

    def move(block: Column, before: Column) -> Column:
        return F.transform(block["items"], lambda s: F.struct(
            (before["at"] + s["start"]).alias("start"), (before["at"] + s["end"]).alias("end"), s["value"].alias("value"),
            F.coalesce(s["weight"], carried(before["weight"])).alias("weight")))

    no_spans = F.array().cast("array<struct<start:int,end:int,value:string,weight:int>>")
    no_starts = F.array().cast("array<struct<at:int,weight:int>>")
    unknown = F.lit(None).cast("int")
    firsts = F.sequence(F.lit(1), F.size(found), F.lit(BLOCK_MATCHES))
    blocks = F.transform(firsts, lambda i: F.aggregate(F.slice(found, i, BLOCK_MATCHES), _state(F.lit(0), unknown, no_spans), place))
    return _bound(blocks, lambda placed: F.flatten(F.zip_with(
        placed, F.aggregate(placed, _state(F.lit(0), F.lit(0), no_starts), follow, lambda done: done["items"]), move)))


def _state(at: Column, weight: Column, items: Column) -> Column:
    return F.struct(at.alias("at"), weight.alias("weight"), items.alias("items"))


def digits(value: Column) -> Column:
    """The decimal digits of a string."""
    return F.regexp_replace(value, "[^0-9]", "")
