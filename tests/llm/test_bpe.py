import json
from functools import cache
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clinifeed.llm import bpe, subwords
from clinifeed.llm.queries import (
    PACKING_TOKENIZER,
    ROUND_TRIP_TOKENIZER,
    run_bpe_round_trip,
)
from clinifeed.llm.subwords import (
    PieceEncoder,
    id_bytes,
    build_library_encoder,
    read_tokenizer_definition,
    tokenizer_path,
)
from tests.llm.corpus import make_docs_df, make_edge_case_rows, read_rows
from tests.support import to_multiset, parametrize_data_dirs

SPACES = "  \n\t\x0b\x85\xa0\u1680\u2003\u205f\u3000"
FRAGMENTS = [*SPACES, *",.'sSaé1<|Σ\u0301", "<|endoftext|>", "\uffff", "ing"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=20).map(
    "".join
)


@cache
def tokenizers_of(name):
    definition = read_tokenizer_definition(tokenizer_path(name))
    return (
        bpe.BpeCodec(definition),
        build_library_encoder(definition),
        Tokenizer.from_str(definition),
    )


@parametrize_data_dirs("typical", "awkward", "empty")
def test_token_ids_and_decoded_text_match_reference(spark, data_dir):
    *_, reference = tokenizers_of(ROUND_TRIP_TOKENIZER)
    expected = []
    for doc_id, text in read_rows(data_dir):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False).encode()
        digests = (sha256(data).hexdigest() for data in (id_bytes(ids), decoded))
        expected.append((doc_id, len(ids), *digests))
    assert to_multiset(run_bpe_round_trip(spark, data_dir).collect()) == to_multiset(
        expected
    )


@pytest.mark.parametrize("name", [ROUND_TRIP_TOKENIZER, PACKING_TOKENIZER])
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_piecewise_encoding_matches_whole_text_reference(name, texts):
    codec, library_encoder, reference = tokenizers_of(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = PieceEncoder(lambda pieces: map(codec.encode, pieces)).encode(
        pa.array(texts)
    )
    assert library_encoder.encode(pa.array(texts)) == encoded
    assert encoded.to_pylist() == list(map(id_bytes, expected))
    assert codec.decode(encoded).to_pylist() == [
        reference.decode(ids, False) for ids in expected
    ]


def test_byte_level_round_trip_is_lossless(spark):
    path = tokenizer_path(PACKING_TOKENIZER)
    decoded = bpe.decode(
        bpe.encode(make_docs_df(spark, make_edge_case_rows()), path), path
    )
    assert to_multiset(decoded.collect()) == to_multiset(
        (doc_id, text or "") for doc_id, text in make_edge_case_rows()
    )


def test_merges_leftmost_lowest_rank_first_and_skips_stale_entries():
    merges = {(1, 1): (1, 3), (1, 2): (0, 4), (3, 4): (2, 5)}
    assert bpe.merge_symbols([1, 1, 1], merges) == [3, 1]
    assert bpe.merge_symbols([1, 1, 2], merges) == [1, 4]
    assert bpe.merge_symbols([1, 1, 1, 2], merges) == [5]


def test_rejects_tokenizer_with_add_prefix_space(tmp_path):
    definition = json.loads(
        Path(tokenizer_path(PACKING_TOKENIZER)).read_text(encoding="utf-8")
    )
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="does not split"):
        read_tokenizer_definition(tmp_path / "prefixed.json")


def assert_encoders_match_reference(definition, texts):
    codec = bpe.BpeCodec(definition)
    reference = Tokenizer.from_str(definition)
    expected = [
        id_bytes(reference.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    codec_encoder = PieceEncoder(lambda pieces: map(codec.encode, pieces))
    for encoder in (codec_encoder, build_library_encoder(definition)):
        assert [
            encoder.encode(pa.array([text]))[0].as_py() for text in texts
        ] == expected


@pytest.mark.parametrize("name", [ROUND_TRIP_TOKENIZER, PACKING_TOKENIZER])
@pytest.mark.parametrize("cache_bytes", [0, 2_000])
def test_encodes_latin_characters_correctly_on_cache_overflow(
    name, cache_bytes, monkeypatch
):
    monkeypatch.setattr(subwords, "MAX_CACHE_BYTES", cache_bytes)
    texts = [f"{c} the {c}{c} t{c}e\n{c}S A{c}" for c in map(chr, range(0x260))]
    assert_encoders_match_reference(
        read_tokenizer_definition(tokenizer_path(name)), texts
    )


def test_matches_alphabetic_special_token_inside_word():
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    tokenizer.add_special_tokens(["MASKED"])
    assert_encoders_match_reference(tokenizer.to_str(), ["an unMASKEDly plain word"])
