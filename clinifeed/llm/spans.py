"""Text spans as arrays of ``kind, start, end`` structs, with end-exclusive code point offsets."""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinifeed.llm.columns import find_all, let, prefix_scan, slice_range

_PAGE_SIZE = 512


def find_spans(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each leftmost non-overlapping regex match."""

    def build_match(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        offset_deltas = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        matches = F.zip_with(values, prefix_scan(offset_deltas), build_match)
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(find_all(text, pattern), add_offsets)


def span(kind: str, match: Column, *extra_fields: Column) -> Column:
    """Build a span struct of the given kind from a match."""
    bounds = (match[name].alias(name) for name in ("start", "end"))
    return F.struct(F.lit(kind).alias("kind"), *bounds, *extra_fields)


def split_pages(text: Column) -> Column:
    """Split text into short pages for ``extract_excerpt``, since ``substring`` scans from the start."""
    return find_all(text, f"(?s).{{1,{_PAGE_SIZE}}}")


def extract_excerpt(pages: Column, start: Column, end: Column) -> Column:
    """Return the substring of a paged text between two offsets, which may be out of bounds."""
    start = F.greatest(start, F.lit(0))
    first_page, last_page = (
        (offset / _PAGE_SIZE).cast("int") for offset in (start, end)
    )
    page_text = F.array_join(slice_range(pages, first_page, last_page + 1), "")
    return F.substring(page_text, start % _PAGE_SIZE + 1, end - start)


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Overlapping spans share the first span's placeholder."""

    def build_redacted_text(
        sorted_spans: Column, max_ends: Column, pages: Column
    ) -> Column:
        def render_segment(current_span: Column, i: Column) -> Column:
            prefix = extract_excerpt(pages, max_ends[i], current_span["start"])
            placeholder = F.concat(F.lit("["), current_span["kind"], F.lit("]"))
            return F.when(
                current_span["start"] >= max_ends[i], F.concat(prefix, placeholder)
            )

        suffix = extract_excerpt(pages, F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_segment), ""), suffix
        )

    def redact(sorted_spans: Column) -> Column:
        max_ends = F.array_prepend(prefix_scan(sorted_spans["end"], F.greatest), 0)
        redacted = let(
            max_ends,
            lambda ends: let(
                split_pages(text), partial(build_redacted_text, sorted_spans, ends)
            ),
        )
        return F.when(F.size(sorted_spans) > 0, redacted).otherwise(text)

    def to_sortable_span(current_span: Column) -> Column:
        bounds = (current_span[name].alias(name) for name in ("start", "end"))
        return F.struct(*bounds, F.upper(current_span["kind"]).alias("kind"))

    return let(F.sort_array(F.transform(spans, to_sortable_span)), redact)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(entries, ",")
