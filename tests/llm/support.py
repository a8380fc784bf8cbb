"""Synthetic documents and helpers for the corpus tests."""

import random
import re
import string

from hypothesis import HealthCheck, settings

from churnledger.runtime import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row document score predicted held_out text_key text_hash names replacements set_id component_id n_shingles "
    "item_id curve_key ballast sequence_id n_tokens sketch fingerprint host path rule verdict _salt odd.name"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def hypothesis_settings(max_examples):
    """Return Hypothesis settings with timing checks disabled to avoid flaky failures on a busy machine."""
    return settings(
        max_examples=max_examples,
        deadline=None,
        database=None,
        suppress_health_check=[HealthCheck.too_slow],
    )


def words(n_words, seed):
    """Generate pronounceable pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def generate_text(n_words, seed):
    return " ".join(words(n_words, seed))


def documents(spark, rows):
    """Create a documents DataFrame from (id, text) pairs, or from texts assigned sequential ids from 0."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_small_dataframe(spark, pairs, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'kept' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def shingles(text, width=5):
    """Return the set of word shingles in ``text`` (reference implementation)."""
    tokens = re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(_LOWER))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


LONG_TEXT = generate_text(250_000, "long")

# Null, empty, blank, single-character, non-Latin and very long texts, a duplicate row, a duplicate text, and a null id.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "x"),
    (5, "Ünïcödé \x00 日本語のテキスト 🙂 Привет"),
    (6, LONG_TEXT),
    (7, generate_text(40, "repeated")),
    (7, generate_text(40, "repeated")),
    (-8, generate_text(40, "repeated")),
    (None, generate_text(30, "nameless")),
]
