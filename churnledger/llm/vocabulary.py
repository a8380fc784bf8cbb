"""Pretrained tokenizers, loaded once on the driver and shipped to tasks so executors need no file access."""

import base64
import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
import tokenizers

from churnledger.llm.ragged import Ragged

# Pre-tokenization pattern for byte-level BPE. The group avoids the lookahead in the common cases.
_BYTE_LEVEL_SPLIT = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
_BPE_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "byte_fallback",
    "ignore_merges",
)


@dataclass(frozen=True)
class Encoder:
    """A task-local tokenizer instance. All token ids are less than ``n_ids``."""

    encode: Callable[[str], np.ndarray]
    n_ids: int

    def documents(self, texts: pa.Array, end_id: int) -> Ragged:
        """Encode each text as uint32 token ids followed by ``end_id``. Null text is treated as empty."""
        rows = [self.encode(text or "") for text in texts.to_pylist()]
        end_token = np.array([end_id], "<u4")
        token_ids = np.concatenate(
            [part for row in rows for part in (row, end_token)], dtype="<u4"
        )
        return Ragged.of_sizes(token_ids, np.array([len(row) + 1 for row in rows]))


@dataclass(frozen=True)
class Vocabulary:
    """The content of a ``tokenizers`` (.json), ``tiktoken`` (.tiktoken) or ``sentencepiece`` (.model) file."""

    file_name: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> "Vocabulary":
        """Load a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ValueError("give the tokenizer's folder, or set TOKENIZER_DIR")
        if Path(file_name).suffix not in _ENCODER_LOADERS:
            raise ValueError(
                f"a tokenizer file ends in one of {sorted(_ENCODER_LOADERS)}, unlike {file_name}"
            )
        return cls(file_name, Path(folder, file_name).read_bytes())

    @property
    def version(self) -> str:
        """A version identifier built from the file name and content hash."""
        return f"{self.file_name}@{hashlib.sha256(self.content).hexdigest()[:12]}"

    def encoder(self) -> Encoder:
        """Build an encoder that neither truncates text nor adds special tokens."""
        return _ENCODER_LOADERS[Path(self.file_name).suffix](self.content)


def _load_json_encoder(content: bytes) -> Encoder:
    """Load a JSON tokenizer. Plain byte-level BPE uses ``tiktoken``, which gives the same ids about 10x faster."""
    config = json.loads(content)
    if not _is_plain_byte_level(config):
        return _load_huggingface_encoder(content)
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    byte_decoder = _byte_level_alphabet()
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in config["model"]["vocab"].items()
        if token not in special_tokens
    }
    return _build_tiktoken_encoder(ranks, special_tokens)


def _load_huggingface_encoder(content: bytes) -> Encoder:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    return Encoder(encode, tokenizer.get_vocab_size())


def _load_tiktoken_encoder(content: bytes) -> Encoder:
    lines = map(bytes.split, content.splitlines())
    return _build_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in lines}, {}
    )


def _load_sentencepiece_encoder(content: bytes) -> Encoder:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return Encoder(
        lambda text: np.array(processor.encode(text), np.uint32), processor.vocab_size()
    )


def _build_tiktoken_encoder(
    ranks: dict[bytes, int], special_tokens: dict[str, int]
) -> Encoder:
    encoding = tiktoken.Encoding(
        "ranked",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )

    def encode(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # A million consecutive whitespace characters overflow the built-in pre-tokenizer's stack.
            return _encode_piece_by_piece(text, ranks, special_tokens)

    return Encoder(encode, encoding.n_vocab)


def _encode_piece_by_piece(
    text: str, ranks: dict[bytes, int], special_tokens: dict[str, int]
) -> np.ndarray:
    encoding = tiktoken.Encoding(
        "unsplit",
        pat_str="(?s).+",
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    parts = (
        regex.split(f"({'|'.join(map(regex.escape, special_tokens))})", text)
        if special_tokens
        else [text]
    )
    pieces = chain(
        *(
            [part] if part in special_tokens else regex.findall(_BYTE_LEVEL_SPLIT, part)
            for part in parts
        )
    )
    return np.concatenate(
        [encoding.encode_to_numpy(piece, allowed_special="all") for piece in pieces]
    )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether token ids alone define the tokenizer: no text normalization, and merges in id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or any(model.get(option) for option in _BPE_OPTIONS)
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    regular_tokens = model["vocab"].keys() - {
        token["content"] for token in config["added_tokens"]
    }
    return merge_ids == sorted(merge_ids) and len(regular_tokens) == 256 + len(
        merge_ids
    )


def _byte_level_alphabet() -> dict[int, int]:
    """Map code points from 256 up back to the space and non-printable bytes they encode in byte-level files."""
    remapped_bytes = (
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    )
    return dict(enumerate(remapped_bytes, 256))


_ENCODER_LOADERS = {
    ".json": _load_json_encoder,
    ".tiktoken": _load_tiktoken_encoder,
    ".model": _load_sentencepiece_encoder,
}
