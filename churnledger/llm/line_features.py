"""Language-independent structural features for each line of a text."""

import string

import numpy as np
import pyarrow as pa

from churnledger.functions.keyed_random import mix64
from churnledger.llm.ragged import Ragged, look_up, is_run_start
from churnledger.llm.words import locate_words, rolling_shingle_hashes, utf8_bytes

# Character classes whose proportion of a line is used as a feature.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}
_SENTENCE_ENDS = np.frombuffer(b".!?\"')", np.uint8)
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 20

FEATURES = (
    "log_bytes",
    "log_word_bytes",
    *_CHARACTER_CLASSES,
    "short_words",
    "long_words",
    "stutters",
    "repeated_phrases",
    "is_repeated_line",
    "starts_in_lower_case",
    "ends_a_sentence",
)


def extract_line_features(texts: pa.Array) -> Ragged:
    """Return a matrix for each text, with one row of ``FEATURES`` per non-blank line."""
    text_bytes = utf8_bytes(texts)
    word_starts, word_lengths, word_hashes = locate_words(text_bytes.values)
    words_before_newline = np.searchsorted(
        word_starts, np.flatnonzero(text_bytes.values == ord("\n"))
    )
    lines = Ragged(word_hashes, np.union1d(0, words_before_newline))
    line_starts = word_starts[lines.starts]
    line_ends = (word_starts + word_lengths - 1)[lines.offsets[1:] - 1]
    lines_by_text = Ragged(
        line_starts, np.searchsorted(line_starts, text_bytes.offsets)
    )
    n_bytes = line_ends - line_starts + 1
    text_salts = mix64(lines_by_text.row_numbers().view(np.uint64))

    def average_per_line(word_values: np.ndarray) -> np.ndarray:
        return lines.holding(word_values).sums(np.float64) / lines.sizes

    trigram_hashes = rolling_shingle_hashes(word_hashes, 3).view(np.uint64) + np.repeat(
        text_salts, lines.sizes
    )
    words_to_line_end = np.repeat(lines.offsets[1:], lines.sizes) - np.arange(
        len(word_hashes)
    )
    repeats_previous_word = ~is_run_start(word_hashes)
    repeats_previous_word[lines.starts] = False
    columns = [
        np.log(n_bytes),
        np.log(average_per_line(word_lengths)),
        *np.sqrt(_count_character_classes(text_bytes.values, line_starts) / n_bytes),
        average_per_line(word_lengths <= _SHORT_WORD_BYTES),
        average_per_line(word_lengths >= _LONG_WORD_BYTES),
        average_per_line(repeats_previous_word),
        average_per_line(_is_duplicated(trigram_hashes, words_to_line_end >= 3)),
        _is_duplicated(lines.sums() + text_salts, np.ones(len(lines), bool)),
        (text_bytes.values[line_starts] >= ord("a"))
        & (text_bytes.values[line_starts] <= ord("z")),
        np.isin(text_bytes.values[line_ends], _SENTENCE_ENDS),
    ]
    return lines_by_text.holding(np.stack(columns, axis=1, dtype=np.float32))


def _count_character_classes(
    text_bytes: np.ndarray, line_starts: np.ndarray
) -> np.ndarray:
    """Return a count matrix with one row per character class and one column per line."""
    class_lookup = bytearray(256)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), 1):
        for byte in characters.encode():
            class_lookup[byte] = class_id
    class_ids = np.frombuffer(text_bytes.tobytes().translate(class_lookup), np.uint8)
    positions = np.flatnonzero(class_ids != 0)
    flat_indices = (
        (class_ids[positions].astype(np.int64) - 1) * len(line_starts)
        + np.searchsorted(line_starts, positions, "right")
        - 1
    )
    shape = (len(_CHARACTER_CLASSES), len(line_starts))
    return np.bincount(flat_indices, minlength=shape[0] * shape[1]).reshape(shape)


def _is_duplicated(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Flag the values selected by ``mask`` that occur more than once within that selection."""
    sorted_values = np.sort(values[mask])
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[
        look_up(np.unique(sorted_values[~is_run_start(sorted_values)]), values)[0]
    ] = True
    return is_duplicate & mask
