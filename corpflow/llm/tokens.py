"""Token ids of single words, by the tokenizer library."""

from __future__ import annotations

import json
import os
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

_LETTERS = "[A-Za-zªµºÀ-ÖØ-öø-ÿ]+"
# Byte-level vocabularies write these bytes as the characters from U+0100 on, and all others as themselves.
SHIFTED = {byte: 256 + k for k, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])}


class WordIds:
    """Ids of words, each encoded once and remembered, up to about ``most`` words; then only those in use stay.

    Most words are runs of Latin letters with stops or commas behind. Where the
    tokenizer's split rule is one of the two usual ones, these parts are known
    to be encoded on their own, so they go straight to the vocabulary's merges;
    all other words take the library's full course.
    """

    def __init__(self, settings: str, most: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(settings)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.most, self.known = most, {}
        parts = json.loads(settings)
        changes = [step["type"] for step in (parts["normalizer"] or {}).get("normalizers", [])]
        splits = [step.get("pattern", {}).get("Regex", "") for step in parts["pre_tokenizer"].get("pretokenizers", [])]
        self.lower = changes == ["NFC", "Replace", "Lowercase"]
        if self.lower and splits[:1] == [r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"]:
            self.plain = re.compile(f"({_LETTERS})([.,]*)")
        elif not changes and parts["pre_tokenizer"].get("use_regex") and not parts["pre_tokenizer"]["add_prefix_space"]:
            self.plain = re.compile(f"( ?{_LETTERS})([.,]*)")
        else:
            self.plain = None

    def __call__(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as bytes of 32-bit integers."""
        new = [word for word in words if word not in self.known]
        if len(self.known) + len(new) > self.most:
            self.known = {word: self.known[word] for word in words if word in self.known}
        others = []
        for word in new:
            parts = self.plain and self.plain.fullmatch(word.decode())
            if parts:
                self.known[word] = self._merge(parts[1], parts[2])
            else:
                others.append(word)
        encoded = self.tokenizer.encode_batch_fast([word.decode() for word in others], add_special_tokens=False)
        self.known.update((word, np.array(e.ids, np.uint32).tobytes()) for word, e in zip(others, encoded, strict=True))
        return [self.known[word] for word in words]

    def _merge(self, letters: str, stops: str) -> bytes:
        if self.lower:
            letters = letters.lower()
        letters = letters.replace(" ", "Ġ") if letters.isascii() else letters.encode().decode("latin-1").translate(SHIFTED)
        tokenize = self.tokenizer.model.tokenize
        return array("I", [t.id for t in (tokenize(letters) + tokenize(stops) if stops else tokenize(letters))]).tobytes()
