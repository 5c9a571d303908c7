"""A word-to-token-ids lexicon, stored as a minimal acyclic transducer in a memory-mapped file.

Each arc consumes one byte and emits the common id prefix of all words reachable through it.
Emitting as early as possible lets different words have identical suffixes, which then share states
(Mihov and Maurel, 2001). The file consists of four flat arrays, so the Python workers on a machine
share one copy with no deserialization.
"""

import mmap
from collections.abc import Mapping, Sequence
from itertools import chain, groupby
from os.path import commonprefix

import numpy as np

from topcut.llm.arrays import lengths_to_offsets, ranges

# Word terminator. This byte never occurs in UTF-8 text.
END_OF_WORD = 0xFF


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize the minimal transducer that maps the given words to their token ids."""
    states: dict[tuple, int] = {(): 0}
    outputs: dict[tuple, int] = {}

    def build_state(
        words: list[tuple[bytes, tuple]], depth: int, n_emitted: int
    ) -> int:
        arcs = []
        for label, group in groupby(words, lambda entry: entry[0][depth]):
            subtree = list(group)
            prefix = (
                commonprefix([ids for _, ids in subtree])
                if len(subtree) > 1
                else subtree[0][1]
            )
            target = (
                0
                if label == END_OF_WORD
                else build_state(subtree, depth + 1, len(prefix))
            )
            arcs += label, target, outputs.setdefault(prefix[n_emitted:], len(outputs))
        return states.setdefault(tuple(arcs), len(states))

    terminated = sorted(
        (word + bytes([END_OF_WORD]), tuple(ids)) for word, ids in entries.items()
    )
    root = build_state(terminated, 0, 0)
    labels, targets, output_idx = (
        np.fromiter(chain.from_iterable(states), np.int64).reshape(-1, 3).T
    )
    sources = np.repeat(np.arange(len(states)), [len(arcs) // 3 for arcs in states])
    offsets = lengths_to_offsets([len(ids) for ids in outputs])
    arrays = [
        [root, len(labels)],
        sources << 8 | labels,
        targets,
        offsets[output_idx] << 32 | np.diff(offsets)[output_idx],
        list(chain.from_iterable(outputs)),
    ]
    return b"".join(np.asarray(array, "<i8").tobytes() for array in arrays)


class Lexicon:
    """A compiled lexicon, memory-mapped from the local file ``path``."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            buffer = np.frombuffer(
                mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), "<i8"
            )
        self._root, self.arcs = map(int, buffer[:2])
        self._keys, self._targets, self._emits, self._ids = np.split(
            buffer[2:], [self.arcs, 2 * self.arcs, 3 * self.arcs]
        )

    def look_up(
        self, data: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of concatenated words and the count per word (0 if unknown).

        Traversal is vectorized across all words, one byte at a time.
        """
        labels = np.insert(data, lengths_to_offsets(lengths)[1:], END_OF_WORD)
        offsets = lengths_to_offsets(lengths + 1)
        outputs = np.zeros(len(labels), np.int64)
        matched = np.zeros(len(labels), bool)
        positions = offsets[:-1]
        state = np.full(len(positions), self._root)
        while len(positions) and self.arcs:
            key = state << 8 | labels[positions]
            arc = np.searchsorted(self._keys, key).clip(max=self.arcs - 1)
            matched[positions] = self._keys[arc] == key
            outputs[positions] = self._emits[arc]
            active = matched[positions] & (labels[positions] != END_OF_WORD)
            positions = positions[active] + 1
            state = self._targets[arc[active]]
        counts = (outputs & 0xFFFFFFFF) * np.repeat(
            matched[offsets[1:] - 1], lengths + 1
        )
        return self._ids[ranges(outputs >> 32, counts)], np.diff(
            lengths_to_offsets(counts)[offsets]
        )
