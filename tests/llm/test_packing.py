import zlib
from collections import defaultdict
from random import Random

import pytest
from tokenizers import Tokenizer

from clinifeed.llm.packing import (
    PackingConfig,
    Piece,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from clinifeed.llm.queries import PACKING_TOKENIZER, list_packed_pieces
from clinifeed.llm.subwords import id_bytes, tokenizer_path
from tests.llm.corpus import make_docs_df, generate_text, read_rows
from tests.support import parametrize_data_dirs


def make_pieces(*lengths):
    return [
        Piece(n, 0, size, memoryview(bytes(4 * size))) for n, size in enumerate(lengths)
    ]


def get_sequence_lengths(pieces):
    """Return sorted sequence lengths, asserting that each sequence's pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda p: p.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return sorted(lengths.values())


@parametrize_data_dirs("typical", "awkward", "empty")
def test_packs_each_token_exactly_once_into_nearly_full_sequences(spark, data_dir):
    pieces = list_packed_pieces(spark, data_dir).collect()
    lengths = get_sequence_lengths(pieces)
    assert all(2040 <= length <= 2048 for length in lengths[1:])
    unmatched_pieces = defaultdict(list)
    for piece in pieces:
        unmatched_pieces[piece.doc_id, piece.doc_tokens, piece.start].append(piece)
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    for doc_id, text in read_rows(data_dir):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        start = 0
        while start < len(ids):
            piece = unmatched_pieces[doc_id, len(ids), start].pop()
            assert piece.ids_crc32 == zlib.crc32(
                id_bytes(ids[start : start + piece.length])
            )
            start += piece.length
    assert not any(unmatched_pieces.values())


def test_selects_best_fit_window_and_closes_fullest_first():
    closed_windows = pack_best_fit(
        make_pieces(5, 7, 2, 6, 5),
        PackingConfig(capacity=10, open_windows=2, max_gap=1),
    )
    assert [[piece.length for piece in window.pieces] for window in closed_windows] == [
        [7, 2],
        [5, 5],
        [6],
    ]


def test_bounds_open_windows_and_splits_few_documents():
    rng, config, buffered_tokens = Random(1), PackingConfig(), 0

    def stream_pieces():
        nonlocal buffered_tokens
        for piece in make_pieces(*(rng.randint(1, 1_200) for _ in range(5_000))):
            assert buffered_tokens <= config.open_windows * config.capacity
            buffered_tokens += piece.length
            yield piece

    num_splits = num_sequences = 0
    for window in pack_best_fit(stream_pieces(), config):
        buffered_tokens -= config.capacity - window.free
        num_splits += sum(piece.start > 0 for piece in window.pieces)
        num_sequences += 1
    # Naive concatenation would split a document at nearly every sequence boundary.
    assert buffered_tokens == 0 and num_splits < num_sequences / 2


def test_merges_partial_sequences_across_tasks(spark):
    docs = make_docs_df(
        spark, [(n, generate_text(n, 30)) for n in range(80)], partitions=8
    )
    lengths = get_sequence_lengths(
        pack_documents(docs, tokenizer_path(PACKING_TOKENIZER)).collect()
    )
    assert len(lengths) == -(-sum(lengths) // 2048)


@pytest.mark.parametrize(("count", "padding"), [(3, 0), (4, 11)])
def test_pads_sequences_unless_length_is_power_of_two(spark, count, padding):
    config = PackingConfig(capacity=16, pad_id=7)
    path = tokenizer_path(PACKING_TOKENIZER)
    sequence = assemble_sequences(
        pack_documents(make_docs_df(spark, [(1, " a" * count)]), path, config), config
    ).first()
    ids = Tokenizer.from_file(path).encode(" a" * count).ids
    assert sequence.ids == id_bytes([*ids, 1, *[7] * padding])
