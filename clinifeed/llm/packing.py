"""Pack documents into training sequences using bounded-space best-fit bin packing.

Each task tokenizes its documents and packs them in input order, with a fixed number of open
windows. Only windows still open at the end of a task are shuffled and merged with those of a few
neighbouring tasks.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinifeed.llm.batches import iter_chunks
from clinifeed.llm.columns import text_or_empty
from clinifeed.llm.subwords import (
    ID_TYPE,
    id_bytes,
    build_library_encoder,
    read_tokenizer_definition,
)
from clinifeed.sources.workspace import materialize, new_folder

MERGED_TASKS = 16

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_SCHEMA = f"{', '.join(f'{name} bigint' for name in _NUMERIC_COLUMNS)}, ids binary, leftover boolean"
_ARROW_TYPES = [*[pa.int64()] * len(_NUMERIC_COLUMNS), pa.binary(), pa.bool_()]
_WINDOWS_PER_BATCH = 256

# A sequence id encodes the partition id, one bit for the merge stage and a per-task counter.
_COUNT_BITS = 32


class PackingConfig(NamedTuple):
    """Sequence packing settings. A window with more than ``max_gap`` free slots is filled further."""

    capacity: int = 2048
    open_windows: int = 64
    max_gap: int = 8
    end_id: int = 1
    pad_id: int = 0


class Piece(NamedTuple):
    """A slice of token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: memoryview

    @property
    def length(self) -> int:
        return len(self.ids) // ID_TYPE.itemsize

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` token ids and the remainder."""
        byte_offset = length * ID_TYPE.itemsize
        remainder = self._replace(start=self.start + length, ids=self.ids[byte_offset:])
        return self._replace(ids=self.ids[:byte_offset]), remainder


class PackingWindow(NamedTuple):
    """A sequence being packed, with its remaining capacity."""

    free: int
    pieces: list[Piece]


def pack_documents(
    docs: DataFrame, tokenizer_file: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per packed piece, with its document, position, binary ``ids`` and sequence.

    A document is encoded as its token ids followed by ``end_id``, so a null or empty text yields
    only that id. Every row is packed, even with a null or duplicate ``doc_id``; other columns are
    ignored. At most one sequence per ``MERGED_TASKS`` tasks has more than ``max_gap`` free slots.
    Which documents share a sequence depends on the partitioning, and sequence ids are unique but
    not consecutive.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_tokenizer_definition(tokenizer_file))

    def tokenize_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = build_library_encoder(definition.value)
        end_token = id_bytes([config.end_id])
        for chunk in iter_chunks(batches):
            encoded = encoder.encode(chunk["text"]).to_pylist()
            for doc_id, ids in zip(chunk["doc_id"].to_pylist(), encoded):
                yield Piece(
                    doc_id,
                    0,
                    len(ids) // ID_TYPE.itemsize + 1,
                    memoryview(ids + end_token),
                )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            pack_best_fit(tokenize_documents(batches), config), config, merging=False
        )

    def merge_leftovers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in batches for row in batch.select(Piece._fields).to_pylist()
        )
        pieces = (Piece(**row | {"ids": memoryview(row["ids"])}) for row in rows)
        return _to_record_batches(_merged(pieces, config), config, merging=True)

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    packed = materialize(
        texts.mapInArrow(pack_partition, _SCHEMA), new_folder(spark, "packing")
    )
    merge_group = F.floor(F.shiftright("sequence_id", _COUNT_BITS + 1) / MERGED_TASKS)
    leftovers = packed.filter("leftover").repartition(merge_group)
    sorted_leftovers = leftovers.sortWithinPartitions(
        F.desc("length"), "sequence_id", "offset"
    )
    merged = sorted_leftovers.mapInArrow(merge_leftovers, _SCHEMA)
    return packed.filter("NOT leftover").union(merged).drop("leftover")


def assemble_sequences(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return ``sequence_id``, ``n_tokens`` and the concatenated ``ids`` of each sequence.

    A sequence is padded to capacity unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"].alias("parts"),
    )
    n_tokens = F.col("n_tokens")
    pad_length = (
        F.when(F.bit_count(n_tokens) == 1, 0)
        .otherwise(config.capacity - n_tokens)
        .cast("int")
    )
    padding = F.unhex(F.repeat(F.lit(id_bytes([config.pad_id]).hex()), pad_length))
    token_ids = F.aggregate("parts", F.lit(b""), lambda acc, part: F.concat(acc, part))
    return sequences.select(
        "sequence_id", n_tokens, F.concat(token_ids, padding).alias("ids")
    )


def pack_best_fit(
    pieces: Iterable[Piece], config: PackingConfig
) -> Iterator[PackingWindow]:
    """Assign each piece to the best-fitting open window, and yield windows as they close.

    If a piece fits no window and the open-window limit is reached, the fullest window is closed.
    If its gap exceeds ``max_gap``, it is first filled with the piece's leading ids. Windows still
    open at the end are yielded last.
    """
    get_free_slots = attrgetter("free")
    windows: list[PackingWindow] = []
    for piece in pieces:
        while piece.length > config.capacity:
            head, piece = piece.cut(config.capacity)
            yield PackingWindow(0, [head])
        if len(windows) == config.open_windows and windows[-1].free < piece.length:
            fullest = windows.pop(0)
            if fullest.free > config.max_gap:
                head, piece = piece.cut(fullest.free)
                fullest = PackingWindow(0, [*fullest.pieces, head])
            yield fullest
        best_index = bisect_left(windows, piece.length, key=get_free_slots)
        free_slots, window_pieces = (
            windows.pop(best_index)
            if best_index < len(windows)
            else (config.capacity, [])
        )
        window_pieces.append(piece)
        if free_slots == piece.length:
            yield PackingWindow(0, window_pieces)
        else:
            insort(
                windows,
                PackingWindow(free_slots - piece.length, window_pieces),
                key=get_free_slots,
            )
    yield from windows


def _merged(pieces: Iterable[Piece], config: PackingConfig) -> Iterator[PackingWindow]:
    """Repack the pieces, then compact any underfilled windows using a single open window."""
    leftovers: list[Piece] = []
    for window in pack_best_fit(pieces, config):
        if window.free > config.max_gap:
            leftovers += window.pieces
        else:
            yield window
    yield from pack_best_fit(leftovers, config._replace(open_windows=1))


def _to_record_batches(
    windows: Iterable[PackingWindow], config: PackingConfig, merging: bool
) -> Iterator[pa.RecordBatch]:
    first_id = (2 * TaskContext.get().partitionId() + merging) << _COUNT_BITS
    numbered_windows = enumerate(windows, first_id)
    while window_batch := list(islice(numbered_windows, _WINDOWS_PER_BATCH)):
        rows = []
        for sequence_id, window in window_batch:
            offset = 0
            is_leftover = window.free > config.max_gap
            for piece in window.pieces:
                source_fields = (
                    piece.doc_id,
                    piece.start,
                    piece.length,
                    piece.doc_tokens,
                )
                rows.append(
                    (*source_fields, sequence_id, offset, bytes(piece.ids), is_leftover)
                )
                offset += piece.length
        columns = [
            pa.array(values, arrow_type)
            for values, arrow_type in zip(zip(*rows), _ARROW_TYPES)
        ]
        yield pa.record_batch(columns, [*_NUMERIC_COLUMNS, "ids", "leftover"])
