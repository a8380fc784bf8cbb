"""Tests that each tokenizer file format produces the same token IDs as its reference library."""

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from churnledger.llm.vocabulary import Vocabulary
from tests.llm.support import hypothesis_settings

TEXT_FRAGMENTS = st.text(max_size=4) | st.sampled_from(
    [" ", "  ", "\n", "\t\n ", "'s", "'LL", "12", "the", "<|endoftext|>"]
)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return vocabulary.encoder()


@hypothesis_settings(500)
@given(text=st.lists(TEXT_FRAGMENTS, max_size=20).map("".join))
@example(text="a" * 100_000)
def test_byte_level_ids_match_tokenizers_library(encoder, ids_of, text):
    assert encoder.encode(text).tolist() == ids_of(text)


def test_encodes_very_long_whitespace_run(encoder, ids_of):
    text = "it's<|endoftext|>" + "\n" * 1_100_001 + " end"
    assert encoder.encode(text).tolist() == ids_of(text)


def test_loads_other_tokenizer_formats_and_rejects_unknown_extension(ids_of):
    text = "Ein  kleiner Test, déjà vu."
    word_vocabulary = Vocabulary.load("word_bpe_49k.json")
    expected = (
        Tokenizer.from_buffer(word_vocabulary.content)
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert word_vocabulary.encoder().encode(text).tolist() == expected
    assert Vocabulary.load("byte_bpe_50k.tiktoken").encoder().encode(
        text
    ).tolist() == ids_of(text)
    with pytest.raises(ValueError, match="ends in"):
        Vocabulary.load("README.md")


def test_version_changes_with_content():
    assert Vocabulary("a.json", b"one").version != Vocabulary("a.json", b"two").version
