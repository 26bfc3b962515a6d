"""Cached byte-level BPE encoding of whole texts.

A byte-level BPE vocabulary that splits words at single spaces encodes " word" alike wherever it
stands, so texts are cut at single spaces and each different piece is encoded once.  Texts in which
white space runs reach over such a cut, or that may hold a special token, are encoded whole.
"""

from __future__ import annotations

import copy
import json
import re
from collections.abc import Callable
from typing import Any

import tiktoken
from tokenizers import Tokenizer

#: White space, a space, and more white space or the end: a run that must not be cut at the space.
_UNCUTTABLE = re.compile(r"\s (?:\s|\Z)")
#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def word_encoder(path: str) -> Callable[[str], list[int]] | None:
    """A faster encoder of plain text with the same ids, if the file's ids follow its merges."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    vocab, letters = model["vocab"], _byte_letters()
    if any(vocab[m] != 256 + i for i, m in enumerate(merged)):
        return None
    ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if i < 256 + len(merged)}
    return tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class PieceCache:
    """``value(ids)`` of pieces of text, at most ``limit`` of them remembered between texts."""

    def __init__(self, path: str, value: Callable[[list[int]], Any], limit: int = 800_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.word_ids = word_encoder(path) or self.ids
        self.value, self.limit = value, limit
        self.known: dict[str, Any] = {}

    def fresh(self) -> PieceCache:
        """The same encoder with a memory of its own, empty at first, which goes when it does."""
        other = copy.copy(self)
        other.known = {}
        return other

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def values(self, text: str) -> list[Any]:
        """The values of the pieces of ``text``, in order; together they cover it."""
        if _UNCUTTABLE.search(text) or any(s in text for s in self.specials):
            return [self.value(self.ids(text))]
        first, *words = text.split(" ")
        known, value, word_ids = self.known, self.value, self.word_ids
        if len(known) > self.limit:
            known.clear()
        found = [value(word_ids(first))]
        for word in words:
            try:
                found.append(known[word])
            except KeyError:
                known[word] = one = value(word_ids(" " + word))
                found.append(one)
        return found
