"""Encode texts as subword token ids, caching the result for each distinct piece of text.

Ids are packed into binary values as little-endian unsigned 32-bit integers.
"""

import os
import re
import struct
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clinifeed.llm.batches import to_binary_array, flatten_bytes

ID_TYPE = np.dtype("<u4")
MAX_CACHE_BYTES = 32 * 2**20

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
_IS_LETTER_BYTE = np.isin(np.arange(256), list(ascii_letters.encode()))
# Possible second-to-last bytes in the UTF-8 encoding of a non-ASCII whitespace character.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])
_PROBE_TEXT = "One, it's  two.\n\n three\tfour 5.6 ..."


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def read_tokenizer_definition(path: str) -> str:
    """Read the JSON definition from a ``tokenizers`` file.

    Raises ``ValueError`` if piecewise and full-text encoding differ on a probe text.
    """
    definition = Path(path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(definition)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
    piecewise_ids = build_library_encoder(definition).encode(pa.array([probe]))
    if piecewise_ids.to_pylist() != [_encode_full_text(tokenizer, probe)]:
        raise ValueError(f"{path} does not split texts at white space and after words")
    return definition


def id_bytes(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class PieceEncoder:
    """Encodes texts piece by piece with the given function, using a size-bounded result cache."""

    def __init__(self, encode_pieces: Callable[[Sequence[str]], Iterable[bytes]]):
        self._encode_pieces = encode_pieces
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        self._trim()
        pieces, piece_offsets = split_pieces(texts)
        # Dictionary indices are assigned in order of appearance, so cached pieces keep theirs.
        dict_array = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        num_cached = len(self._ids)
        new_pieces = (
            dict_array.dictionary[num_cached:]
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
        )
        new_ids = pa.array(self._encode_pieces(new_pieces), pa.large_binary())
        self._pieces, self._ids = dict_array.dictionary, pa.concat_arrays(
            [self._ids, new_ids]
        )
        ids, id_offsets = flatten_bytes(self._ids.take(dict_array.indices[num_cached:]))
        return to_binary_array(ids, id_offsets[piece_offsets])

    def _trim(self) -> None:
        """Evict the newest entries until the cache fits, since common pieces tend to appear early."""
        while (
            len(self._ids) and self._pieces.nbytes + self._ids.nbytes > MAX_CACHE_BYTES
        ):
            half = len(self._ids) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]


class WordSplitter:
    """Normalizes and pre-tokenizes text into the words passed to a tokenizer's model.

    This costs more than applying merges to a short word, and most pieces are a space followed by
    letters. As a fast path, each Latin letter is probed once, and pieces made of letters that the
    pre-tokenizer does not split are just mapped through a translation table.
    """

    def __init__(self, tokenizer: Tokenizer):
        normalizer = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer
        self._normalize = str if normalizer is None else normalizer.normalize_str
        self._splitter = pre_tokenizer
        self._spellings = self._probed_spellings()
        letters = "".join(map(chr, self._spellings.keys() - {ord(" ")}))
        word_pattern = re.compile(f" ?[{letters}]+" if letters else "(?!)")
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        matches_added_token = any(
            word_pattern.fullmatch(token.content + "a") for token in added_tokens
        )
        self._is_plain = (
            re.compile("(?!)") if matches_added_token else word_pattern
        ).fullmatch

    def words(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text that contains no special tokens."""
        text = self._normalize(text)
        if self._splitter is None:
            return [text]
        return [word for word, _ in self._splitter.pre_tokenize_str(text)]

    def plain_word(self, piece: str) -> str | None:
        """Return the piece as one pre-tokenized word if the letters-only fast path applies, else None."""
        return piece.translate(self._spellings) if self._is_plain(piece) else None

    def _probed_spellings(self) -> dict[int, str]:
        space_marker = "".join(self.words(" a"))[:-1]
        translations = {}
        for letter in _LATIN_LETTERS:
            mapped = "".join(self.words(letter))
            if self.words(f" {letter}a{letter}{letter}") == [
                f"{space_marker}{mapped}a{mapped}{mapped}"
            ]:
                translations[ord(letter)] = mapped
        all_letters = "".join(map(chr, translations))
        is_single_word = self.words(all_letters) == [
            all_letters.translate(translations)
        ]
        return translations | {ord(" "): space_marker} if is_single_word else {}


def build_library_encoder(definition: str) -> PieceEncoder:
    """Build an encoder that matches the ``tokenizers`` library's ids without adding special tokens."""
    tokenizer = Tokenizer.from_str(definition)
    plain_word = WordSplitter(tokenizer).plain_word
    tokenize = tokenizer.model.tokenize

    def encode_piece(piece: str) -> bytes:
        if word := plain_word(piece):
            return id_bytes([token.id for token in tokenize(word)])
        return _encode_full_text(tokenizer, piece)

    return PieceEncoder(lambda pieces: map(encode_piece, pieces))


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at token boundaries: before whitespace, and between a letter and ``,`` or ``.``.

    Returns the pieces and each text's offsets into them. Skipping a split is always safe, so none
    is made after a character that might itself be whitespace.
    """
    data, text_offsets = flatten_bytes(texts)
    candidates = np.flatnonzero(
        (data == 32) | (data - 9 < 5) | (data == ord(",")) | (data == ord("."))
    )
    prev_byte, second_prev_byte = (
        data.take(candidates - lag, mode="clip") for lag in (1, 2)
    )
    follows_non_space = (prev_byte > 32) & (
        (prev_byte < 128) | ~_IS_UNICODE_SPACE_BYTE[second_prev_byte]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = _IS_LETTER_BYTE[prev_byte] | (
        follows_non_space & (data[candidates] <= 32)
    )
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, text_offsets)


def _encode_full_text(tokenizer: Tokenizer, text: str) -> bytes:
    return id_bytes(tokenizer.encode(text, add_special_tokens=False).ids)
