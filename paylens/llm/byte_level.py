"""Byte-level BPE tokenizer files (.json) read for the much faster rank encoder."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np

from .bpe import PATTERN


@lru_cache(1)
def bytes_of_characters() -> dict[str, int]:
    """Which byte each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


@lru_cache(4)
def byte_level_encoding(path: str):
    """The tokenizer file at ``path`` as a tiktoken encoding with the same ids, special tokens included.

    None if the file does more than split by the usual pattern and merge bytes
    in the order of their ids; such files need their own library.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, split, special = spec["model"], spec.get("pre_tokenizer") or {}, spec.get("added_tokens") or []
    plain = model.get("type") == "BPE" and not any(
        model.get(name) for name in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges")
    )
    plain &= split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    plain &= not spec.get("normalizer") and not any(token.get(name) for token in special for name in ("lstrip", "rstrip", "single_word"))
    plain &= len(special) < 2
    if not plain:
        return None
    characters, specials = bytes_of_characters(), {token["content"]: token["id"] for token in special}
    pairs = [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in model["merges"]]
    merged = [model["vocab"].get(a + b, -1) for a, b in pairs]
    ranks = {bytes(characters[c] for c in token): number for token, number in model["vocab"].items() if token not in specials}
    if merged != sorted(set(merged)) or merged[:1] == [-1] or len(ranks) != len(merged) + 256:
        return None
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=specials)


# The rank encoder's regex engine gives up on white space of about a million characters.
LONG_WHITE_SPACE = re.compile(r"\s{100000}")


@lru_cache(4)
def whole_text_ids(path: str) -> Callable[[str], np.ndarray]:
    """A function giving a text's ids by the tokenizer file at ``path`` as its own library does by default."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    fast = byte_level_encoding(path)

    def ids(text: str) -> np.ndarray:
        if fast and not (len(text) >= 100_000 and LONG_WHITE_SPACE.search(text)):
            return fast.encode_to_numpy(text, allowed_special="all")
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    return ids
