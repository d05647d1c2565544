"""Spark SQL helpers for text spans, stored as arrays of structs with ``start`` and ``stop``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpanel.llm.documents import let

SPANS_TYPE = "array<struct<start: int, stop: int>>"


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    Starts and stops are sorted independently. A new span begins once all earlier spans have ended.
    """

    def merge(starts: Column, stops: Column) -> Column:
        def starts_new_span(i: Column) -> Column:
            return F.coalesce(F.get(starts, i) > F.get(stops, i - 1), F.lit(True))

        return F.zip_with(
            F.filter(starts, lambda _, i: starts_new_span(i)),
            F.filter(stops, lambda _, i: starts_new_span(i + 1)),
            lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
        )

    return let(merge, F.sort_array(spans["start"]), F.sort_array(spans["stop"]))


def get_outermost_spans(spans: Column) -> Column:
    """Return the outermost spans in sorted order. Input spans must be nested or disjoint."""

    def drop_nested(sorted_spans: Column, stops: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: (i == 0) | (span["start"] >= F.get(stops, i - 1)),
        )

    def add_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"], (-span["stop"]).alias("longer_first"), span.alias("span")
        )

    return let(
        drop_nested,
        F.sort_array(F.transform(spans, add_sort_key))["span"],
        F.sort_array(spans["stop"]),
    )


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove spans from binary data. The spans must be sorted and non-overlapping."""

    def concat_remaining(content: Column) -> Column:
        segments = F.zip_with(
            F.array_prepend(spans["stop"], 0),
            F.array_append(spans["start"], F.length(content)),
            lambda start, stop: F.substring(content, start + 1, stop - start).cast(
                "string"
            ),
        )
        return F.array_join(segments, "").cast("binary")

    return let(concat_remaining, data)
