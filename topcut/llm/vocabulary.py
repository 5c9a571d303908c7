"""Byte-level BPE vocabulary with end-of-word suffixes, loaded from a ``tokenizers`` JSON file."""

import heapq
import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from topcut.llm.arrays import flatten_bytes, lengths_to_offsets

# Normalizers a supported file must declare: NFC, whitespace collapsing and lowercasing.
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Required pre-tokenization pattern: English contractions, letters, single digits, other symbols.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NON_LETTER_PATTERN = WORD_PATTERN.replace(r"[\p{L}]+|", "")

# Matches anything but Latin, Cyrillic, dashes and quotes, kana, basic Han and Hangul syllables.
# Those never compose, and have the same category and lowercase form in every Unicode version.
UNSAFE_CHAR_PATTERN = (
    r"[^\x00-\x{12f}\x{131}-\x{24f}\x{400}-\x{45f}\x{2010}-\x{2027}\x{3001}\x{3002}"
    r"\x{3041}-\x{3096}\x{30a1}-\x{30fc}\x{4e00}-\x{9fa5}\x{ac00}-\x{d7a3}]"
)

# Maximum word length in bytes for vectorized merging. Longer words are merged individually.
SHORT_WORD_LENGTH = 48


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _is_supported(spec: dict) -> bool:
    model = spec["model"]
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    unsupported_options = "dropout", "continuing_subword_prefix", "ignore_merges"
    unsupported_flags = "single_word", "lstrip", "rstrip", "normalized"
    return (
        model["type"] == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and (spec.get("normalizer") or {}).get("normalizers") == NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0]["pattern"] == {"Regex": WORD_PATTERN}
        and (steps[0]["behavior"], steps[0]["invert"]) == ("Removed", True)
        and not (
            steps[1]["add_prefix_space"] or steps[1]["use_regex"] or spec.get("decoder")
        )
        and not any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
    )


class Vocabulary:
    """Splits texts into words and applies BPE merges to encode each word as token ids."""

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_bytes())
        if not _is_supported(spec):
            raise ValueError(
                f"{path} is not a lower-casing byte-level BPE with word ends"
            )
        model = spec["model"]
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        ids = model["vocab"]
        self.word_end = model["end_of_word_suffix"] or ""
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.tokens = {
            token_id: token for token, token_id in (ids | self.special).items()
        }

        self._inner = [ids[char] for char in byte_alphabet()]
        self._final = [ids[char + self.word_end] for char in byte_alphabet()]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)
        }
        self._pairs, self._outcomes = np.array(
            sorted(
                (a << 32 | b, rank << 32 | new_id)
                for (a, b), (rank, new_id) in self._merges.items()
            )
        ).T.copy()
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._splitter = Tokenizer.from_str(
            json.dumps(spec | empty_model | {"pre_tokenizer": split})
        )

    def words(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into normalized, possibly empty words. A special token is one word."""
        spaced = pc.replace_substring_regex(pc.utf8_lower(texts), r"[\v\x85\xa0]", " ")
        spaced = pc.replace_substring_regex(spaced, NON_LETTER_PATTERN, r" \0 ")
        fallback_pattern = "|".join(
            [UNSAFE_CHAR_PATTERN, *map(re.escape, self.special)]
        )
        needs_fallback = pc.match_substring_regex(texts, fallback_pattern)
        if fallback := list(
            map(self._spaced, texts.filter(needs_fallback).to_pylist())
        ):
            spaced = pc.replace_with_mask(
                spaced, needs_fallback, pa.array(fallback, spaced.type)
            )
        return pc.ascii_split_whitespace(spaced)

    def _spaced(self, text: str) -> str:
        """Return space-separated words using ``tokenizers``, to match its Unicode tables."""
        special_pattern = "|".join(
            map(re.escape, sorted(self.special, key=len, reverse=True))
        )
        words = []
        for piece in re.split(f"({special_pattern})", text) if self.special else [text]:
            if piece in self.special:
                words.append(piece)
            else:
                normalized = self._splitter.normalizer.normalize_str(piece)
                words_with_offsets = self._splitter.pre_tokenizer.pre_tokenize_str(
                    normalized
                )
                words += (word for word, _ in words_with_offsets)
        return " ".join(words)

    def merge_all(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as ``merge`` does, returning flattened ids and per-word token counts.

        Short words are vectorized: each iteration applies one merge per word and removes the
        words that are finished.
        """
        needs_fallback = flatten_bytes(words)[1] > SHORT_WORD_LENGTH
        needs_fallback |= np.asarray(
            pc.is_in(words, pa.array(["", *self.special], words.type))
        )
        results = [np.zeros((2, 0), np.int64)]
        for i in np.flatnonzero(needs_fallback):
            ids = self.merge(words[i].as_py())
            results.append(np.array([[i] * len(ids), ids], np.int64))

        data, lengths = flatten_bytes(words.filter(~needs_fallback))
        word_idx = np.repeat(np.flatnonzero(~needs_fallback), lengths)
        last_pos = lengths_to_offsets(lengths)[1:] - 1
        ids = np.take(self._inner, data)
        ids[last_pos] = np.take(self._final, data[last_pos])
        no_merge = np.iinfo(np.int64).max
        while len(ids):
            pairs = ids << 32 | np.roll(ids, -1)
            pair_idx = np.searchsorted(self._pairs, pairs).clip(
                max=len(self._pairs) - 1
            )
            merges = np.where(
                self._pairs[pair_idx] == pairs, self._outcomes[pair_idx], no_merge
            )
            starts = np.flatnonzero(np.diff(word_idx, prepend=-1))
            merges[starts - 1] = no_merge
            best = np.repeat(
                np.minimum.reduceat(merges, starts), np.diff(starts, append=len(ids))
            )
            is_active = best != no_merge
            results.append(np.array([word_idx[~is_active], ids[~is_active]]))

            merge_pos = np.flatnonzero(is_active & (merges == best))
            merge_pos = merge_pos[np.diff(word_idx[merge_pos], prepend=-1) > 0]
            ids[merge_pos], is_active[merge_pos + 1] = (
                merges[merge_pos] & 0xFFFFFFFF,
                False,
            )
            word_idx = word_idx[is_active]
            ids = ids[is_active]
        word_idx, ids = np.concatenate(results, axis=1)
        return ids[np.argsort(word_idx, kind="stable")], np.bincount(
            word_idx, minlength=len(words)
        )

    def merge(self, word: str) -> list[int]:
        """Encode a word in O(n log n), merging the lowest-rank pair first, leftmost on ties."""
        if not word or word in self.special:
            return [self.special[word]] if word else []
        data, merges = word.encode(), self._merges
        # Doubly linked list in which None marks the end of the word and nodes removed by a merge.
        ids = [*map(self._inner.__getitem__, data[:-1]), self._final[data[-1]], None]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))
        heap = [
            (merges[pair], pos)
            for pos, pair in enumerate(zip(ids, ids[1:]))
            if pair in merges
        ]
        heapq.heapify(heap)
        while heap:
            merge, pos = heapq.heappop(heap)
            right = next_pos[pos]
            if merges.get((ids[pos], ids[right])) != merge:
                continue
            ids[pos], ids[right] = merge[1], None
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and (
                    merge := merges.get((ids[left], ids[next_pos[left]]))
                ):
                    heapq.heappush(heap, (merge, left))
        return [token_id for token_id in ids if token_id is not None]

    def spellings(self, readable: bool) -> list[bytes | None]:
        """Return the UTF-8 vocabulary entry for each token id, or None for unused ids.

        If ``readable``, return the decoded bytes instead, with a space for the end-of-word suffix.
        """
        char_to_byte = {char: byte for byte, char in enumerate(byte_alphabet())} | {
            " ": 32
        }

        def token_to_bytes(token: str) -> bytes:
            if not readable:
                return token.encode()
            if token in self.special:
                return f"{token} ".encode()
            stem = token.removesuffix(self.word_end)
            return bytes(char_to_byte[char] for char in stem + " " * (stem != token))

        token_ids = range(max(self.tokens) + 1)
        return [
            token_to_bytes(self.tokens[i]) if i in self.tokens else None
            for i in token_ids
        ]
