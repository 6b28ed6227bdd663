"""Column functions for spans: arrays of structs with `start` and exclusive `end` as zero-based code point offsets."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted by start."""

    # With starts and ends sorted independently, a merged span ends wherever the next start exceeds the current end.
    def merge_sorted(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    bounds = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return _evaluate_once(bounds, merge_sorted)


def covered_length(merged_spans: Column) -> Column:
    """Return the number of characters covered by non-overlapping spans, or 0 for null."""
    total = F.aggregate(
        merged_spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return F.coalesce(total, F.lit(0))


def replace_spans(text: Column, merged_spans: Column, replacement: str) -> Column:
    """Replace each merged span in the text with `replacement`. Text without spans is returned unchanged."""

    # Slicing a character array costs only the slice length, whereas each substring would scan the text from the start.
    def join_segments(chars: Column) -> Column:
        starts = F.array_prepend(merged_spans["end"], 0)
        ends = F.array_append(merged_spans["start"], F.size(chars))
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.array_join(F.slice(chars, start + 1, end - start), ""),
        )
        return F.array_join(segments, replacement)

    return F.when(
        F.size(merged_spans) > 0, _evaluate_once(F.split(text, ""), join_segments)
    ).otherwise(text)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value` bound as a lambda argument, so Spark does not re-evaluate it per element in lambdas."""
    return F.transform(F.array(value), lambda x: func(x))[0]
