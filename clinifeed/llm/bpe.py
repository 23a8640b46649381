"""Byte-pair encoding and decoding of documents, matching the ``tokenizers`` library's output.

The library is used only for normalization and pre-tokenization, as configured in the tokenizer
file. Both operators map rows one-to-one without a shuffle, so null ids and duplicate rows pass
through. Extra input columns are ignored.
"""

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clinifeed.llm.batches import iter_chunks, flatten_bytes
from clinifeed.llm.columns import text_or_empty
from clinifeed.llm.subwords import (
    ID_TYPE,
    PieceEncoder,
    WordSplitter,
    id_bytes,
    read_tokenizer_definition,
)

WORD_CACHE_SIZE = 2**16

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_TOMBSTONE = -1


def encode(docs: DataFrame, tokenizer_file: str, decoded: bool = False) -> DataFrame:
    """Tokenize each text and return ``doc_id``, ``n_tokens`` and binary-packed ``ids``.

    Null text is treated as empty. If ``decoded`` is true, the same task also decodes the ids into
    a ``decoded`` column.
    """
    definition_bc = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_definition(tokenizer_file)
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BpeCodec(definition_bc.value)
        encoder = PieceEncoder(lambda pieces: map(codec.encode, pieces))
        for chunk in iter_chunks(batches):
            ids = encoder.encode(chunk["text"])
            token_counts = pc.divide(
                pc.binary_length(ids).cast(pa.int64()), ID_TYPE.itemsize
            )
            columns = {"doc_id": chunk["doc_id"], "n_tokens": token_counts, "ids": ids}
            yield pa.record_batch(
                columns | ({"decoded": codec.decode(ids)} if decoded else {})
            )

    schema = "doc_id bigint, n_tokens bigint, ids binary" + (
        ", decoded string" if decoded else ""
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode binary-packed ``ids`` and return ``doc_id`` and ``text``.

    Special tokens are kept. Null ``ids`` decode to an empty string.
    """
    definition_bc = encoded.sparkSession.sparkContext.broadcast(
        read_tokenizer_definition(tokenizer_file)
    )

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BpeCodec(definition_bc.value)
        for chunk in iter_chunks(batches, "ids"):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "text": codec.decode(chunk["ids"])}
            )

    ids = encoded.select(
        F.col("doc_id").cast("bigint"), F.coalesce("ids", F.lit(b"")).alias("ids")
    )
    return ids.mapInArrow(decode_batches, "doc_id bigint, text string")


def merge_symbols(
    word: list[int], merges: dict[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Apply BPE merges to a word, lowest rank first, breaking ties from left to right.

    ``merges`` maps each symbol pair to its rank and merged id. Symbols are stored in a doubly
    linked list and candidate merges in a min-heap. Stale heap entries are skipped, so a word of
    n symbols takes O(n log n) time.
    """
    symbols = [_TOMBSTONE, *word, _TOMBSTONE]
    prev_idx = list(range(-1, len(word) + 1))
    next_idx = list(range(1, len(word) + 3))
    candidates = enumerate(map(merges.get, zip(word, word[1:])), 1)
    heap = [(merge[0], left) for left, merge in candidates if merge]
    heapify(heap)
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        merge = merges.get((symbols[left], symbols[right]))
        if merge is None or merge[0] != rank:
            continue
        before, after = prev_idx[left], next_idx[right]
        symbols[left], symbols[right] = merge[1], _TOMBSTONE
        next_idx[left], prev_idx[after] = after, left
        if candidate := merges.get((symbols[before], merge[1])):
            heappush(heap, (candidate[0], before))
        if candidate := merges.get((merge[1], symbols[after])):
            heappush(heap, (candidate[0], left))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class BpeCodec:
    """Byte-level BPE encoder and decoder built from a tokenizer file's vocabulary and merges."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        if model["type"] != "BPE" or any(map(model.get, _UNSUPPORTED_OPTIONS)):
            raise ValueError("only plain byte-level BPE models are supported")
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"the decoder {decoder} is not supported")
        self._ids = vocab = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = WordSplitter(Tokenizer.from_str(definition))
        self._encode_word = lru_cache(WORD_CACHE_SIZE)(self._merged)
        self._separator = pa.scalar(b"" if decoder else b" ", pa.large_binary())
        self._spellings = _spellings(vocab | self._special, byte_level=bool(decoder))

    def encode(self, text: str) -> bytes:
        """Encode one text as packed token ids, mapping special token strings to their ids."""
        if word := self._splitter.plain_word(text):
            return self._encode_word(word)
        encoded = []
        for part in self._special_pattern.split(text):
            if part in self._special:
                encoded.append(id_bytes([self._special[part]]))
            else:
                encoded += map(self._encode_word, self._splitter.words(part))
        return b"".join(encoded)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode packed ids to strings, joining tokens with spaces if no decoder is configured."""
        data, offsets = flatten_bytes(ids)
        tokens = self._spellings.take(data.view(ID_TYPE))
        token_lists = pa.LargeListArray.from_arrays(offsets // ID_TYPE.itemsize, tokens)
        joined = pc.binary_join(token_lists, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _merged(self, word: str) -> bytes:
        symbols = map(self._ids.__getitem__, [*word[:-1], word[-1] + self._word_end])
        return id_bytes(merge_symbols(list(symbols), self._merges))


def _spellings(vocab: dict[str, int], byte_level: bool) -> pa.Array:
    """Build the lookup table from token id to bytes.

    Byte-level tokenizer files represent unprintable bytes as characters starting at U+0100.
    """
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    unicode_to_byte = dict(enumerate(unprintable, 256))
    token_bytes = [b""] * (max(vocab.values()) + 1)
    for token, token_id in vocab.items():
        unescaped = token.translate(unicode_to_byte) if byte_level else None
        is_latin1 = unescaped and max(unescaped) <= "\xff"
        token_bytes[token_id] = (
            unescaped.encode("latin-1") if is_latin1 else token.encode()
        )
    return pa.array(token_bytes, pa.large_binary())
