"""Vectorized tokenization of text batches into single-script words."""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from topcut.llm.arrays import flatten_bytes, lengths_to_offsets

# Unicode scripts that get their own class. Letters from all other scripts share one class.
SCRIPTS = (
    "Arabic Armenian Bengali Cyrillic Devanagari Ethiopic Georgian Greek Gujarati Gurmukhi Han "
    "Hangul Hebrew Hiragana Kannada Katakana Khmer Lao Latin Malayalam Myanmar Oriya Sinhala Tamil "
    "Telugu Thai Tibetan"
).split()
NO_LETTER, MARK, OTHER_SCRIPT, FIRST_SCRIPT = range(4)
SCRIPT_CLASSES = FIRST_SCRIPT + len(SCRIPTS)


@dataclass(frozen=True)
class ScriptRanges:
    """A run-length encoded mapping from code points to script classes."""

    lengths: np.ndarray
    classes: np.ndarray

    @classmethod
    def of_unicode(cls) -> "ScriptRanges":
        """Build the ranges from the ``regex`` module's Unicode tables."""
        all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
        patterns = [
            r"\p{M}+",
            r"\p{L}+",
            *(rf"[^\P{{L}}\P{{{name}}}]+" for name in SCRIPTS),
        ]
        table = np.zeros(len(all_chars), np.uint8)
        for class_id, pattern in enumerate(patterns, MARK):
            for run in regex.finditer(pattern, all_chars):
                table[run.start() : run.end()] = class_id
        starts = np.flatnonzero(np.diff(table, prepend=-1))
        return cls(np.diff(starts, append=len(table)), table[starts])

    def table(self) -> np.ndarray:
        """Return a lookup table of script classes, indexed by code point."""
        return np.repeat(self.classes, self.lengths)


class Words:
    """A tokenized batch of texts. A word is a run of same-script letters and their combining marks.

    For each word, ``text`` is its text's index in the batch, ``start`` and ``end`` are code point
    offsets in that text, and ``kind`` is its index in the batch vocabulary. Each vocabulary entry
    has a ``script`` and a ``length``; ``letters`` holds the entries' concatenated code points.
    """

    def __init__(self, texts: pa.Array, script_table: np.ndarray) -> None:
        joined = "\n".join(["", *pc.utf8_lower(texts).to_pylist(), ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        classes = script_table[code_points]
        mark_idx = np.flatnonzero(classes == MARK)
        base_idx = np.maximum.accumulate(
            np.where(classes[mark_idx - 1] == MARK, 0, mark_idx - 1)
        )
        classes[mark_idx] = classes[base_idx]

        boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
        starts = boundaries[classes[boundaries] != NO_LETTER]
        ends = boundaries[classes[boundaries - 1] != NO_LETTER]
        text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1) + 1
        self.per_text = np.diff(np.searchsorted(starts, text_starts))
        self.text = np.repeat(np.arange(len(texts)), self.per_text)
        self.start, self.end = (
            starts - text_starts[self.text],
            ends - text_starts[self.text],
        )

        buffers = map(
            pa.py_buffer,
            (4 * lengths_to_offsets(ends - starts), code_points[classes != NO_LETTER]),
        )
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, *buffers])
        encoded_words = words.dictionary_encode()
        self.kind = encoded_words.indices.to_numpy()
        data, byte_lengths = flatten_bytes(encoded_words.dictionary)
        self.letters = data.view(np.uint32)
        self.length = byte_lengths // 4
        self.script = script_table[self.letters[lengths_to_offsets(self.length)[:-1]]]
