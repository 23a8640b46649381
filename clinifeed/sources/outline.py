"""Attach per-file header metadata and line numbers to input lines without a shuffle.

Spark reads files in chunks (input splits). A first scan collects a few statistics per chunk, which
is no more than the driver already holds to schedule the scan. The resulting metadata is joined back
to the lines by chunk, so one huge delivery parallelizes as well as many small ones.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinifeed.functions.lookups import create_local_df
from clinifeed.operators import layout
from clinifeed.schema import FEED_HEADER
from clinifeed.session import overridden
from clinifeed.sources.files import strip_scheme_and_host, scanned_path
from clinifeed.sources.landing import Delivery, read_lines, get_scan_settings

# About 50 MB of paths and counts. Above this limit, fall back to a shuffle join.
MAX_BROADCAST_CHUNKS = 150_000

_LAYOUT_SCHEMA = (
    "part string, chunk bigint, file string, header_position bigint, header_fields int, "
    "blanks int, type_index int, line_shift bigint, arrival_shift bigint, bad_header_at bigint"
)


class ParsedDeliveries(NamedTuple):
    """Parsed records and per-file statistics.

    ``records`` has one row per data line under a valid header, and one per invalid header, whose
    text is in ``bad_header``. ``line_number`` is the line number within ``file``, and ``arrival``
    numbers the lines across all files in name order. ``files`` maps each file to its
    ``valid_header``, ``data_lines`` and ``first_undecodable_line``.
    """

    records: DataFrame
    files: dict[str, dict[str, int | None]]


class _Chunk(NamedTuple):
    """Chunk statistics. Positions are per task; ``opening`` locates the first non-empty line."""

    part: str
    part_size: int
    chunk: int
    lines: int
    text_lines: int
    first: int
    opening: int | None
    undecodable: int | None
    envelope: dict[str, int | None] | None


@contextmanager
def open_deliveries(
    lines: DataFrame, deliveries: Sequence[Delivery], streamed: bool = False
) -> Iterator[ParsedDeliveries]:
    """Parse the lines of each delivery using that delivery's header.

    Both scans must use the same file splits, so materialize the result inside the ``with`` block,
    where splits are unaffected by cluster resizing. Positions are stable across task retries.

    If ``streamed`` is true, ``lines`` is used only when the first scan exactly matches the listed
    paths and sizes. Otherwise the deliveries are read again.
    """
    spark = lines.sparkSession
    fixed_split_settings = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism
    }
    with overridden(spark, get_scan_settings(spark) | fixed_split_settings):
        positioned_df = _add_line_position(lines)
        chunks_by_part = _collect_chunks(positioned_df)
        if streamed and not _chunks_match_deliveries(chunks_by_part, deliveries):
            positioned_df = _add_line_position(read_lines(spark, deliveries))
            chunks_by_part = _collect_chunks(positioned_df)
        layouts, file_stats, arrival_offset = [], {}, 0
        for delivery in deliveries:
            paths = (
                strip_scheme_and_host(part.path) for part in delivery.readable_parts
            )
            chunks = [chunk for path in paths for chunk in chunks_by_part[path]]
            file_layouts = list(
                _build_chunk_layouts(delivery.name, chunks, arrival_offset)
            )
            decode_errors = zip((chunk.undecodable for chunk in chunks), file_layouts)
            undecodable_lines = (
                pos + entry["line_shift"]
                for pos, entry in decode_errors
                if pos is not None
            )
            file_stats[delivery.name] = {
                "valid_header": any("header_fields" in entry for entry in file_layouts),
                "data_lines": max(sum(chunk.text_lines for chunk in chunks) - 1, 0),
                "first_undecodable_line": next(undecodable_lines, None),
            }
            layouts += file_layouts
            arrival_offset += sum(chunk.lines for chunk in chunks)
        yield ParsedDeliveries(_parse_records(positioned_df, layouts), file_stats)


def _add_line_position(lines: DataFrame) -> DataFrame:
    return lines.withColumn("position", F.monotonically_increasing_id())


def _chunks_match_deliveries(
    chunks_by_part: dict[str, list[_Chunk]], deliveries: Sequence[Delivery]
) -> bool:
    scanned_parts = {
        (path, chunk.part_size)
        for path, chunks in chunks_by_part.items()
        for chunk in chunks
    }
    return scanned_parts == {
        (strip_scheme_and_host(p.path), p.size)
        for delivery in deliveries
        for p in delivery.readable_parts
    }


def _collect_chunks(positioned_df: DataFrame) -> dict[str, list[_Chunk]]:
    """Collect each part's chunks in order, setting ``envelope`` if one starts with a valid header.

    Valid headers are grouped separately, so the aggregation buffers no strings and needs no sort.
    """
    text = F.col("line_text")
    position = F.col("position")
    candidate_header = F.when(text.contains(FEED_HEADER[0]), text)
    checked_df = layout.check_headers(
        positioned_df.withColumn("header", candidate_header)
    )
    envelope = F.expr(
        "if(header_status = 'valid', (header_fields, blanks, type_index), NULL)"
    )
    stats_df = checked_df.groupBy(
        "part", "part_size", "chunk", envelope.alias("envelope")
    ).agg(
        F.count("*").alias("lines"),
        layout.text_lines().alias("text_lines"),
        F.min(position).alias("first"),
        layout.opening().alias("opening"),
        F.min(F.when(~F.col("is_utf8"), position)).alias("undecodable"),
    )
    columns = stats_df.select(*_Chunk._fields).toArrow().to_pydict().values()
    groups_by_chunk = defaultdict(list)
    chunks_by_part = defaultdict(list)
    for group in map(_Chunk, *columns):
        groups_by_chunk[group.part, group.part_size, group.chunk].append(group)
    for (part, _, _), groups in sorted(groups_by_chunk.items()):
        chunks_by_part[scanned_path(part)].append(_merged(groups))
    return chunks_by_part


def _merged(groups: Sequence[_Chunk]) -> _Chunk:
    """Merge a chunk's per-group statistics, keeping the first non-empty line's ``envelope``."""
    first_group = min(groups, key=lambda group: (group.opening is None, group.opening))
    undecodable_positions = [
        group.undecodable for group in groups if group.undecodable is not None
    ]
    return first_group._replace(
        lines=sum(group.lines for group in groups),
        text_lines=sum(group.text_lines for group in groups),
        first=min(group.first for group in groups),
        undecodable=min(undecodable_positions, default=None),
    )


def _build_chunk_layouts(
    file: str, chunks: Sequence[_Chunk], arrival_offset: int
) -> Iterator[dict]:
    header_chunk = next((chunk for chunk in chunks if chunk.text_lines), None)
    envelope = header_chunk.envelope if header_chunk and header_chunk.envelope else {}
    preceding_lines = 0
    for chunk in chunks:
        line_shift = preceding_lines + 1 - chunk.first
        header_position = chunk.opening if chunk is header_chunk else None
        yield {
            "part": chunk.part,
            "chunk": chunk.chunk,
            "file": file,
            "header_position" if envelope else "bad_header_at": header_position,
            "line_shift": line_shift,
            "arrival_shift": line_shift + arrival_offset,
            **envelope,
        }
        preceding_lines += chunk.lines


def _parse_records(positioned_df: DataFrame, layouts: Sequence[dict]) -> DataFrame:
    layouts_df = create_local_df(positioned_df.sparkSession, layouts, _LAYOUT_SCHEMA)
    if len(layouts) <= MAX_BROADCAST_CHUNKS:
        layouts_df = F.broadcast(layouts_df)
    lines = positioned_df.join(layouts_df, ["part", "chunk"]).selectExpr(
        "*",
        "position + line_shift AS line_number",
        "position + arrival_shift AS arrival",
        "if(position = bad_header_at, line_text, NULL) AS bad_header",
    )
    return layout.parse_text_records(
        lines.filter("header_fields IS NOT NULL OR position = bad_header_at")
    )
