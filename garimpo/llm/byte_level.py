"""Helpers for byte-level BPE tokenizers and for splitting their input at safe word boundaries.

These tokenizers pre-tokenize with a regex and never merge across its splits. The regex always
splits at the start of whitespace, and between a letter and trailing punctuation. If words end only
at those boundaries, concatenating their token ids gives the same result as encoding the full text.
"""

import json
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all
from tokenizers import Tokenizer

from garimpo.llm.arrays import (
    as_binary,
    lengths_to_offsets,
    raw_bytes,
    iter_array_slices,
)
from garimpo.llm.words import WHITESPACE_BYTES, WordCache, isin_bytes

TRAILING_PUNCTUATION = ".,;:!?"
PACKED_ID_DTYPE = np.dtype("<u4")

_WORD = rf"(?U)\s*+(?:\p{{L}}++(?![^\s{TRAILING_PUNCTUATION}])|\S*+)"
_WORDS_PER_TEXT = 128
_BYTES_PER_CALL = 4096


def load_tokenizer(path: str) -> Tokenizer:
    """Load a `tokenizer.json` with truncation and padding disabled.

    Raises ValueError unless it is a byte-level BPE tokenizer that can encode words independently.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and config["normalizer"] is None
        and config["model"]["type"] == "BPE"
        and not any(config["model"][key] for key in ("dropout", "end_of_word_suffix"))
    )
    spans_words = any(
        token["lstrip"]
        or token["rstrip"]
        or re.search(rf"[\s{TRAILING_PUNCTUATION}]", token["content"])
        for token in config["added_tokens"]
    )
    if spans_words or not is_byte_level:
        raise ValueError(
            f"{path} is not a byte-level BPE tokenizer that works word by word"
        )
    return tokenizer


def split_words(text: Column) -> Column:
    """Split text losslessly into words, each including its leading whitespace."""
    return regexp_extract_all(text, lit(_WORD), 0)


def piece_bytes(tokenizer: Tokenizer) -> list[bytes]:
    """Return the raw bytes of each token, indexed by token id.

    The vocabulary stores visible Latin-1 bytes as is and remaps the rest to U+0100 onwards.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    char_to_byte = {
        chr(byte): byte for byte in range(256) if byte not in remapped_bytes
    }
    char_to_byte |= {
        chr(256 + index): byte for index, byte in enumerate(remapped_bytes)
    }
    vocabulary = tokenizer.get_vocab()
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for piece, token_id in vocabulary.items():
        is_byte_encoded = char_to_byte.keys() >= set(piece)
        pieces[token_id] = (
            bytes(map(char_to_byte.get, piece)) if is_byte_encoded else piece.encode()
        )
    return pieces


def piece_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return the number of input bytes that each token covers, indexed by token id."""
    lengths = np.array([len(piece) for piece in piece_bytes(tokenizer)])
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return lengths


def encode_words(
    tokenizer: Tokenizer, lengths: np.ndarray, words: pa.Array
) -> pa.Array:
    """Return the packed token ids of each word.

    The tokenizer has a high per-input overhead, so words that it would split anyway are
    concatenated into one input. The token `lengths` are then used to recover word boundaries.
    """
    data, word_offsets = raw_bytes(words)
    is_input_boundary = ~_safe_word_boundaries(data)[word_offsets]
    is_input_boundary[::_WORDS_PER_TEXT] = True
    texts = as_binary(data, word_offsets[is_input_boundary]).cast(pa.string())
    encodings = (
        tokenizer.encode_batch_fast(
            [texts[chunk].to_pylist()], True, add_special_tokens=False
        )[0]
        for chunk in iter_array_slices(texts, _BYTES_PER_CALL)
    )
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), PACKED_ID_DTYPE
    )
    return split_ids_by_word(ids, lengths, word_offsets)


def split_ids_by_word(
    ids: np.ndarray, lengths: np.ndarray, word_offsets: np.ndarray
) -> pa.Array:
    """Split a flat array of token ids into packed ids per word, given the words' byte offsets."""
    return as_binary(
        ids, np.searchsorted(lengths_to_offsets(lengths.take(ids)), word_offsets)
    )


def concat_word_ids(
    packed_ids: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-word packed ids and return the token ids with their per-text offsets.

    `offsets` delimits the words that belong to each text.
    """
    data, byte_offsets = raw_bytes(packed_ids)
    return data.view(PACKED_ID_DTYPE), byte_offsets[offsets] // PACKED_ID_DTYPE.itemsize


def encode_texts(
    texts: pa.Array, word_encoder: WordCache
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a batch into flat token ids and per-text offsets, for jobs that must not shuffle words."""
    data, text_offsets = raw_bytes(texts)
    is_boundary = _safe_word_boundaries(data)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    packed_ids = word_encoder(as_binary(data, word_offsets))
    return concat_word_ids(packed_ids, np.searchsorted(word_offsets, text_offsets))


def _safe_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets identifiable as word ends without Unicode tables.

    Characters with a lead byte from C3 to DF are never whitespace. Those with lead byte C3 are
    letters, except for the multiplication and division signs.
    """
    previous = np.roll(data, 1)
    ends_visible = (data - np.uint8(0x21) < 0x5E) | (previous - np.uint8(0xC3) < 0x1D)
    ends_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    ends_letter |= (previous == 0xC3) & (data | 0x20 != 0xB7)
    is_punct = isin_bytes(data, TRAILING_PUNCTUATION.encode())
    is_space = isin_bytes(data, WHITESPACE_BYTES)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        ends_letter[:-1] & is_punct[1:] | ends_visible[:-1] & is_space[1:]
    )
    return is_boundary
