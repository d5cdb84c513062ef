"""Texts made up for the tests: invented words in several scripts, odd spaces, signs and control characters."""

from __future__ import annotations

import random

PARTS = ["the", "Re", "ing", "é", "ß", "ñ", "漢字", "ا", "'s", "'LL", "12", "½", "²", "_", "!!", "$", "é", "́",
         "😀", "\x1c", "\x00", " ", " ", "\u0085", "İ", "Σ", "<|endoftext|>", "<|startoftext|>", "-"]
SPACES = [" ", " ", " ", "  ", "\n", "\n\n", "\t", " \n ", "\r\n", "\x0b", "   "]


def odd_texts(count: int, seed: int = 3) -> list[str | None]:
    rng = random.Random(seed)
    texts = [None, "", " ", "\n\n  ", "a", " a", "a ", "It's we'll 'sabc !'s x'"]
    while len(texts) < count:
        words = ["".join(rng.choices(PARTS, k=rng.randint(1, 4))) for _ in range(rng.randint(1, 40))]
        texts.append("".join(w + rng.choice(SPACES) for w in words))
    return texts
