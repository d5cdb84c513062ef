"""Token counts by greedy longest match, in one pass over each word.

The vocabulary becomes a trie with failure links. When no arc fits, a link
leads to the state of the letters still unaccounted for, and a number computed
beforehand tells how many pieces the match has just given up. So the length of
a text in word pieces comes from adding up numbers, without building pieces
and without reading a letter twice.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpflow.llm.tokens import SHIFTED
from corpflow.llm.words import per_text, small_batches, split_words

FEW_WORDS = 64


@dataclass
class PieceCounter:
    """The automaton. ``arcs`` are sorted keys (state times 256 plus byte) that lead to ``targets``.

    State 0 is the start of a word and state 1 the place after a finished
    piece. ``links`` and ``popped`` hold what to do when no arc fits; a link of
    -1 means that the word can't be split.
    """

    arcs: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    popped: np.ndarray

    def counts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of each word ``data[start:end]``, however long; a word that can't be split is one unknown piece.

        All words advance together. The last few, which are the longest, are finished one by one.
        """
        out, alive = np.ones(len(starts), np.int64), np.arange(len(starts))
        state, pieces, at = np.zeros(len(alive), np.int64), np.zeros(len(alive), np.int64), starts
        while len(alive) > FEW_WORDS:
            over = at == ends[alive]
            done = over & (state == 1)
            out[alive[done]] = pieces[done]
            wanted = (state << 8) + data[np.minimum(at, len(data) - 1)]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            fits = ~over & (self.arcs[arc] == wanted)
            pieces = np.where(fits, pieces, pieces + self.popped[state])
            state = np.where(fits, self.targets[arc], self.links[state])
            at = at + fits
            on = ~done & (state >= 0)
            alive, state, pieces, at = alive[on], state[on], pieces[on], at[on]
        for k, *reached in zip(alive.tolist(), state.tolist(), pieces.tolist(), at.tolist(), strict=True):
            out[k] = self._finish(data[reached[2]:ends[k]].tobytes(), *reached[:2])
        return out

    @cached_property
    def _steps(self) -> tuple[dict[int, int], list[int], list[int]]:
        return dict(zip(self.arcs.tolist(), self.targets.tolist(), strict=True)), self.links.tolist(), self.popped.tolist()

    def _finish(self, rest: bytes, state: int, pieces: int) -> int:
        """Pieces of a word of which ``rest`` is still to be read."""
        arcs, links, popped = self._steps
        for byte in rest:
            while (target := arcs.get((state << 8) + byte)) is None:
                pieces, state = pieces + popped[state], links[state]
                if state < 0:
                    return 1
            state = target
        while state != 1:
            pieces, state = pieces + popped[state], links[state]
            if state < 0:
                return 1
        return pieces


def compile_pieces(first: list[bytes], later: list[bytes]) -> PieceCounter:
    """The automaton for pieces that begin a word and pieces that continue one."""
    arcs: list[dict[int, int]] = [{}, {}]
    whole, parent = {}, {}
    for root, pieces in ((0, first), (1, later)):
        for piece in pieces:
            state = root
            for byte in piece:
                if byte not in arcs[state]:
                    arcs[state][byte] = len(arcs)
                    parent[len(arcs)] = (state, byte)
                    arcs.append({})
                state = arcs[state][byte]
            if piece:
                whole[state] = True
    links, popped = np.full(len(arcs), -1), np.zeros(len(arcs), np.int64)
    level = [*arcs[0].values(), *arcs[1].values()]
    while level:
        for state in level:
            above, byte = parent[state]
            if state in whole:
                links[state], popped[state] = 1, 1
                continue
            link, pops = links[above], popped[above]
            while link >= 0 and byte not in arcs[link]:
                link, pops = links[link], pops + popped[link]
            if link >= 0:
                links[state], popped[state] = arcs[link][byte], pops
        level = [target for state in level for target in arcs[state].values()]
    keys = np.array([(state << 8) + byte for state, own in enumerate(arcs) for byte in own], np.int64)
    targets = np.array([target for own in arcs for target in own.values()], np.int64)
    order = np.argsort(keys)
    return PieceCounter(keys[order], targets[order], links, popped)


def pieces_of(tokenizer_file: str) -> tuple[list[bytes], list[bytes]]:
    """The word pieces of a byte-level vocabulary: tokens with a space before them begin a word, others continue one."""
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    byte_of = {chr(SHIFTED.get(byte, byte)): byte for byte in range(256)}
    spelled = [bytes(byte_of[c] for c in token) for token in vocabulary if all(c in byte_of for c in token)]
    return [s[1:] for s in spelled if s[:1] == b" " and len(s) > 1], [s for s in spelled if s[:1] != b" "]


def count_tokens(docs: DataFrame, counter: PieceCounter, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every whole text; a null or empty text has none.

    Words are runs of other characters than ASCII white space.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = split_words(batch.column("text"))
            total = np.zeros(batch.num_rows, np.int64)
            if len(words.starts):
                codes, first = words.distinct()
                total = per_text(shared.value.counts(words.data, words.starts[first], words.ends[first])[codes], words.bounds)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_words": pa.array(words.counts, pa.int64()),
                                              "n_tokens": pa.array(total)})

    slim = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return slim.mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-piece counts of all ``documents``, with the pieces of the byte-level vocabulary."""
    pieces = pieces_of(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), compile_pieces(*pieces))
