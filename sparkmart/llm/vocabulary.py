"""The byte-level BPE vocabulary as one encoder per Python worker.

Files: `byte_bpe_50k.tiktoken` holds the tokens by rank and
`byte_bpe_50k.json` the same vocabulary for the tokenizers library.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import cache

import numpy as np

# Word pattern and end-of-text token of the byte_bpe_50k vocabulary.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
END_OF_TEXT_ID = 50256
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

_LONG_BLANK = re.compile(r"\s{4096}")


@cache
def _ranks(folder: str) -> dict[bytes, int]:
    with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def _pattern_encoder(folder: str):
    import tiktoken

    return tiktoken.Encoding("byte_bpe_50k", pat_str=WORD_PATTERN, mergeable_ranks=_ranks(folder), special_tokens={})


@cache
def _blank_encoder(folder: str):
    """For very long runs of white space, which overflow the other's stack."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(folder, TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def token_bytes(folder: str) -> list[bytes]:
    """The bytes of every token, by id."""
    out = [b""] * (END_OF_TEXT_ID + 1)
    for token, rank in _ranks(folder).items():
        out[rank] = token
    out[END_OF_TEXT_ID] = END_OF_TEXT.encode()
    return out


def decode(tokens: list[int], folder: str) -> str:
    """The text of token ids, the end-of-text string included."""
    return b"".join(map(token_bytes(folder).__getitem__, tokens)).decode("utf-8", "replace")


def encode(text: str, folder: str) -> np.ndarray:
    """Token ids of a text whose reserved strings count as plain text."""
    if len(text) > 4096 and _LONG_BLANK.search(text):
        return np.array(_blank_encoder(folder).encode(text, add_special_tokens=False).ids, dtype=np.int32)
    return np.frombuffer(array("i", _pattern_encoder(folder).encode_ordinary(text)), dtype=np.int32)


def encode_whole(text: str | None, folder: str) -> np.ndarray:
    """Token ids of a whole text (null: none); the end-of-text string becomes
    its reserved id."""
    text = text or ""
    if END_OF_TEXT not in text:
        return encode(text, folder)
    parts = []
    for segment in text.split(END_OF_TEXT):
        parts += [encode(segment, folder), np.array([END_OF_TEXT_ID], dtype=np.int32)]
    return np.concatenate(parts[:-1])
