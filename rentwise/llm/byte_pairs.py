"""The byte-level BPE tokenizer of a folder of public tokenizer files."""

from __future__ import annotations

import base64
import functools
import os

import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@functools.cache
def byte_pair_encoding(folder: str, name: str = "byte_bpe_50k") -> tiktoken.Encoding:
    """The vocabulary ``name`` as an encoder, loaded once per process; its end-of-text marker is one token."""
    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def tokenizer_folder(folder: str | None = None) -> str:
    """``folder``, or what the environment variable ``TOKENIZER_DIR`` names."""
    return folder or os.environ["TOKENIZER_DIR"]
