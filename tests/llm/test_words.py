"""Tests for word and shingle hashing, validated against a pure Python reference."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from churnledger.llm.batches import chunk_slices
from churnledger.llm.words import (
    tokenize_alphanumeric,
    shingle_sets,
    tokenize_whitespace,
)
from tests.llm.support import hypothesis_settings, shingles

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "é", "É", "\x00", "abcdefgh", " ", " ", "\n", "\x0b", "\xa0", "\x1c"]
)


@hypothesis_settings(300)
@given(
    st.lists(
        st.none() | st.lists(TEXT_FRAGMENTS, max_size=40).map("".join),
        min_size=1,
        max_size=6,
    ),
    st.integers(1, 5),
)
def test_hashing_preserves_shingle_set_sizes_and_overlaps(texts, width):
    hashed = shingle_sets(
        tokenize_whitespace(pa.array(["skipped", *texts], pa.string())[1:]), width
    )
    expected = [shingles(text, width) for text in texts]
    assert hashed.sizes.tolist() == [len(shingle_set) for shingle_set in expected]
    assert [len({*hashed[0]} & {*hashed[row]}) for row in range(len(expected))] == [
        len(expected[0] & shingle_set) for shingle_set in expected
    ]


def test_long_word_hashes_depend_on_every_byte_and_block_order():
    block_a, block_b = "a" * 8, "b" * 8
    texts = [
        block_a * 3,
        block_a + block_b + block_a,
        block_a + block_a + block_b,
        block_a * 3 + "\x00",
    ]
    assert len(set(tokenize_whitespace(pa.array(texts)).values)) == 4


def test_tokenize_alphanumeric_ignores_case_and_punctuation():
    tokens = tokenize_alphanumeric(
        pa.array(["“Élan”—isn't\xa0HERE, 日本!", "élan isn t here 日 本"])
    )
    assert tokens[0].tolist() == tokens[1].tolist()


def test_chunks_cover_every_text_once():
    texts = pa.array(["x" * 3000, None, "", "y" * 100, "z" * 5000])
    assert [
        text for chunk in chunk_slices(texts, 2048) for text in texts[chunk].to_pylist()
    ] == texts.to_pylist()
    assert chunk_slices(texts[:0]) == []
