"""Vectorized tokenization of text batches into 64-bit word and shingle hashes."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from churnledger.functions.keyed_random import GOLDEN_GAMMA, mix64
from churnledger.llm.ragged import Ragged, concat_ranges

_SPACE = ord(" ")
# Matches non-ASCII punctuation and whitespace, or one character from a script written without spaces.
_NON_ASCII_BREAK = r"[^\pL\pN\pM\x00-\x7f]|([\p{Han}\p{Hiragana}\p{Katakana}])"


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    source = string.ascii_uppercase + separators
    target = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(source.encode(), target.encode())


_WHITESPACE_TABLE = _build_translation_table(string.whitespace)
_PUNCTUATION_TABLE = _build_translation_table(string.whitespace + string.punctuation)


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text with a trailing newline. Nulls are treated as empty strings."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    sizes = pc.binary_length(terminated).to_numpy()
    return Ragged.of_sizes(
        np.frombuffer(terminated.buffers()[2], np.uint8, sizes.sum()), sizes
    )


def tokenize_whitespace(texts: pa.Array) -> Ragged:
    """Split each text on ASCII whitespace, lowercase A-Z and return the token hashes."""
    return _hash_words(utf8_bytes(texts), _WHITESPACE_TABLE)


def tokenize_alphanumeric(texts: pa.Array) -> Ragged:
    """Hash each text's lowercased alphanumeric tokens. Each Chinese or Japanese character is its own token."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_BREAK, r" \1 "
    )
    return _hash_words(utf8_bytes(normalized), _PUNCTUATION_TABLE)


def locate_words(
    content: np.ndarray, table: bytes = _WHITESPACE_TABLE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, length and hash of every word in a byte array."""
    normalized = content.tobytes().translate(table) + b" " * 8
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(normalized, np.uint8) != _SPACE, prepend=False)
    )
    starts = boundaries[0::2].copy()
    lengths = boundaries[1::2] - boundaries[0::2]
    uint64_view = np.ndarray(len(content) + 1, "<u8", normalized, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        return mix64(
            (uint64_view[positions] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_tail_chunks)
    offsets = 8 * concat_ranges(1, n_tail_chunks)
    tails = Ragged.of_sizes(
        hash_chunks(starts[word_indices] + offsets, lengths[word_indices] - offsets),
        n_tail_chunks,
    )
    hashes[long_words] = mix64(hashes[long_words] + tails.sums())
    return starts, lengths, hashes


def rolling_shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` words starting at each position, zero-padding past the end."""
    hashes = words.copy()
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes[:-offset] += words[offset:]
    return mix64(hashes).view(np.int64)


def shingle_sets(words: Ragged, width: int) -> Ragged:
    """Return each text's distinct shingle hashes in ascending order.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    sizes = words.sizes
    starts = words.starts + width * np.arange(len(words))
    padded = np.zeros(len(words.values) + width * len(words), np.uint64)
    padded[concat_ranges(starts, sizes)] = words.values
    counts = np.maximum(sizes - width + 1, sizes > 0)
    return Ragged.of_sizes(
        rolling_shingle_hashes(padded, width)[concat_ranges(starts, counts)], counts
    ).distinct()


def _hash_words(content: Ragged, table: bytes) -> Ragged:
    starts, _, hashes = locate_words(content.values, table)
    return Ragged(hashes, np.searchsorted(starts, content.offsets))
