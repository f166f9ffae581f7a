"""Byte-level BPE vocabularies, read from a ``tokenizers`` JSON file.

In these files a token's id is also its merge priority: the 256 single bytes
come first, then one token per merge, in merge order.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache

# How byte-level vocabularies cut a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same cut for texts whose characters all lie below U+0100, with the letters, numbers and
# white space of that range written out.
_LETTER, _NUMBER, _SPACE = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼½¾", r"\t-\r \x85\xa0"
LATIN_SPLIT_PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_SPACE}{_LETTER}{_NUMBER}]+"
    rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)


def default_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def printable_bytes() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file.

    Bytes that print in Latin-1 stand for themselves; the others take the
    characters from U+0100 on, in byte order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def word_splitter() -> Callable[[str], list[str]]:
    """A function cutting a text into the words that a byte-level vocabulary encodes one by one."""
    import regex

    latin, full = re.compile(LATIN_SPLIT_PATTERN).findall, regex.compile(SPLIT_PATTERN).findall
    wide = re.compile("[^\x00-\xff]").search
    return lambda text: full(text) if wide(text) else latin(text)


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """(token bytes -> id, special string -> id) of a byte-level vocabulary file."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    codes = printable_bytes()
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(codes[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return ranks, special


@lru_cache(maxsize=2)
def load_encoder(path: str):
    """An encoder giving the ids of ``path``'s own library, several times faster."""
    import tiktoken

    ranks, special = load_vocabulary(path)
    return tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
