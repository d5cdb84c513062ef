"""A word list with token ids as a minimal acyclic transducer.

States with the same endings are shared, so the words' suffixes are stored
once. Each arc carries the number of words that sort before those behind it;
summed along a word they give the word's place in the list, and with it its
token ids. All parts lie in one file that is mapped into memory, so the Python
workers of a machine share one copy.
"""

from __future__ import annotations

import numpy as np

_PARTS = (("arcs", np.int64), ("targets", np.int32), ("skips", np.int32), ("final", np.uint8), ("begins", np.int64),
          ("ids", np.uint32))


def compile_lexicon(entries: dict[bytes, list[int]]) -> bytes:
    """The file of a transducer that gives each word its ids."""
    words = sorted(word for word in entries if word)
    known: dict[tuple, int] = {}
    below: list[int] = []
    path: list[list] = [[0, []]]

    def close(depth: int) -> None:
        """Numbers the open states below ``depth``, reusing equal ones."""
        while len(path) > depth + 1:
            end, arcs = path.pop()
            state = known.setdefault((end, tuple(arcs)), len(below))
            if state == len(below):
                below.append(end + sum(below[target] for _, target in arcs))
            path[-1][1][-1] = (path[-1][1][-1][0], state)

    last = b""
    for word in words:
        shared = next((k for k, (a, b) in enumerate(zip(word, last, strict=False)) if a != b), min(len(word), len(last)))
        close(shared)
        for letter in word[shared:]:
            path[-1][1].append((letter, -1))
            path.append([0, []])
        path[-1][0] = 1
        last = word
    close(0)
    start, states = len(below), [*known, (0, tuple(path[0][1]))]
    arcs, targets, skips = [], [], []
    for number, (end, leaving) in enumerate(states):
        before = end
        for letter, target in leaving:
            arcs.append(((start - number) << 8) + letter)
            targets.append(start - target)
            skips.append(before)
            before += below[target]
    order = np.argsort(arcs)
    parts = {"arcs": np.array(arcs)[order], "targets": np.array(targets)[order], "skips": np.array(skips)[order],
             "final": np.array([end for end, _ in reversed(states)]),
             "begins": np.cumsum([0, *(len(entries[word]) for word in words)]),
             "ids": np.array([i for word in words for i in entries[word]])}
    sizes = np.array([len(parts[name]) for name, _ in _PARTS], np.int64)
    return b"".join([sizes.tobytes(), *(_padded(parts[name].astype(kind).tobytes()) for name, kind in _PARTS)])


def _padded(data: bytes) -> bytes:
    return data + bytes(-len(data) % 8)


class Lexicon:
    """Looks up many words at once in a compiled file."""

    def __init__(self, path: str):
        raw = np.memmap(path, np.uint8, mode="r")
        at = 8 * len(_PARTS)
        for (name, kind), size in zip(_PARTS, raw[:at].view(np.int64).tolist(), strict=True):
            width = size * np.dtype(kind).itemsize
            setattr(self, name, raw[at:at + width].view(kind))
            at += width + -width % 8

    def places(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The place in the list of each word ``data[start:end]``, or -1."""
        found = np.full(len(starts), -1, np.int64)
        if not len(self.arcs):
            return found
        alive, at = np.arange(len(starts)), starts
        state, place = np.zeros((2, len(starts)), np.int64)
        while len(alive):
            done = at == ends[alive]
            ended = done & (self.final[state] == 1)
            found[alive[ended]] = place[ended]
            alive, state, place, at = alive[~done], state[~done], place[~done], at[~done]
            wanted = (state << 8) + data[at]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            right = self.arcs[arc] == wanted
            alive, at, arc = alive[right], at[right] + 1, arc[right]
            state, place = self.targets[arc].astype(np.int64), place[right] + self.skips[arc]
        return found

    def outputs(self, places: np.ndarray) -> list[bytes]:
        """The ids of the words at these places, as bytes of 32-bit integers."""
        raw = memoryview(self.ids).cast("B")
        return [bytes(raw[4 * a:4 * b]) for a, b in zip(self.begins[places].tolist(), self.begins[places + 1].tolist(), strict=True)]
