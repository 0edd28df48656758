"""Positions of pattern matches as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPANS = "array<struct<kind:string,start:int,end:int>>"


def match_spans(text: Column, pattern: str, kind: str, group: int = 0, least: int = 0) -> Column:
    """Leftmost non-overlapping matches of a Java pattern as structs of ``kind``, start and end in code
    points (end exclusive); those whose ``group`` has fewer than ``least`` characters are left out.

    The texts between matches and the matches themselves alternate, so their lengths add up to the
    positions. A null text has no matches. The pattern must not match the empty string."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sizes = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda x: F.length(x))
    pieces = F.arrays_zip(F.transform(F.split(text, pattern, -1), lambda x: F.length(x)).alias("gap"),
                          F.transform(found, lambda x: F.length(x)).alias("long"), sizes.alias("size"))

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        end = start + F.coalesce(piece["long"], F.lit(0))
        span = F.array(F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end")))
        spans = F.when(piece["size"] >= least, F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    empty = F.lit(None).cast(_SPANS)
    none = F.filter(F.coalesce(empty, F.array(F.struct(F.lit("").alias("kind"), F.lit(0).alias("start"), F.lit(0).alias("end")))), lambda x: F.lit(False))
    walked = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.cast(_SPANS).alias("spans")), step, lambda x: x["spans"])
    return F.when(text.rlike(pattern), walked).otherwise(none.cast(_SPANS))


def spelled(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str) -> Column:
    """The text with each span, or run of overlapping spans, replaced. Spans are ordered by start."""
    def step(done: Column, span: Column) -> Column:
        apart = span["start"] >= done["at"]
        piece = F.array(F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mask))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(apart, F.concat(done["parts"], piece)).otherwise(done["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda x: F.concat(F.array_join(x["parts"], ""), F.substring(text, x["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)
