"""Token ids of many texts, with each distinct word encoded once.

Byte-level BPE splits text before a single space that stands between two
other characters, so the ids of a text are those of its words put together.
Words repeat far more often than they are new, and looking up a block's words
by hash is many times faster than encoding its texts.
"""

from __future__ import annotations

import json
from itertools import compress

import numpy as np
import tiktoken

from geopanel.llm import blocks

MAX_WORDS = 1 << 20

#: How byte-level BPE of this family splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def read_vocabulary(text: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids by token bytes, and the special tokens, of a byte-level BPE vocabulary in JSON.

    Its ids must follow the order of its merges, so that they serve as ranks.
    """
    content = json.loads(text)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    vocabulary = content["model"]["vocab"]
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in content["model"]["merges"]]
    if merged != sorted(merged) or (content["pre_tokenizer"] or {}).get("type") != "ByteLevel":
        raise ValueError("the vocabulary is not a byte-level BPE with ids in the order of its merges")
    symbols = byte_symbols()
    return {bytes(symbols[c] for c in token): i for token, i in vocabulary.items() if token not in special}, special


def word_starts(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin: at the start of each text and at single spaces between two visible characters.

    Where a neighbour could be white space beyond ASCII, no word begins; that
    only makes the word before longer.
    """
    visible = np.zeros(256, bool)
    visible[0x21:0x7F] = visible[0xC3:0xE1] = visible[0xE4:] = True
    at = np.flatnonzero(values[1:-1] == 32) + 1
    before = values[at - 1]
    lead2, lead3 = values[np.maximum(at - 2, 0)], values[np.maximum(at - 3, 0)]
    seen = (before > 0x20) & (before < 0x7F) | (before >= 0x80) & ((lead2 >= 0xC3) | (lead2 >= 0x80) & (lead3 >= 0xE4))
    at = at[seen & visible[values[at + 1]]]
    begins = offsets[:-1][np.diff(offsets) > 0]
    at = at[~np.isin(at, begins - 1)]  # the last character of a text isn't followed by the next text
    return np.sort(np.concatenate([at, begins]))


class WordEncoder:
    """Encodes blocks of texts with a byte-level BPE vocabulary given as JSON text."""

    def __init__(self, vocabulary: str):
        self.ranks, self.special = read_vocabulary(vocabulary)
        self.tokens = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens=self.special)
        self.spaced = np.zeros(self.tokens.n_vocab, bool)
        self.spaced[[i for token, i in self.ranks.items() if token[:1] == b" "]] = True
        self.clear()

    def clear(self) -> None:
        self.index = blocks.HashIndex()
        self.ids, self.ends = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]

    def _learn(self, words: list[str]) -> None:
        """Encode new words and keep their ids.

        Words that begin with their only space are encoded together: each
        starts at a token that begins with a space.
        """
        joined = [w.rfind(" ") == 0 for w in words]
        together = np.array(self.tokens.encode("".join(compress(words, joined)), allowed_special="all"), np.int32)
        edges = np.append(np.flatnonzero(self.spaced[together]), len(together))
        alone = [self.tokens.encode(w, allowed_special="all") for w, j in zip(words, joined) if not j]
        sizes = np.empty(len(words), np.int64)
        mask = np.array(joined, bool)
        sizes[mask] = np.diff(edges)
        sizes[~mask] = [len(ids) for ids in alone]
        flat = np.empty(int(sizes.sum()), np.int32)
        from_joined = np.repeat(mask, sizes)
        flat[from_joined] = together
        flat[~from_joined] = [i for ids in alone for i in ids]
        self.ids.append(flat)
        self.ends.append(self.ends[-1][-1] + np.cumsum(sizes))

    def encode(self, values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block in a row, and the offset of each text in them.

        Words are looked up in runs that the index can hold even if all are new,
        so a single text may have any number of distinct words.
        """
        if len(values) == 0:
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        starts = word_starts(values, offsets)
        ends = np.append(starts[1:], len(values))
        hashes = blocks.span_hashes(values, starts, ends)
        runs = [slice(k, k + MAX_WORDS) for k in range(0, len(starts), MAX_WORDS)]
        ids, sizes = zip(*(self._look_up(values, starts[r], ends[r], hashes[r]) for r in runs))
        out = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        return np.concatenate(ids), out[np.searchsorted(starts, offsets)]

    def _look_up(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                 hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of at most ``MAX_WORDS`` words in a row, and how many each word has."""
        numbers = self.index.find(hashes)
        if (numbers < 0).any():
            new, first = np.unique(hashes[numbers < 0], return_index=True)
            first = np.flatnonzero(numbers < 0)[first]
            if self.index.n + len(new) > MAX_WORDS:
                self.clear()
                new, first = np.unique(hashes, return_index=True)
            data = values[:ends[-1]].tobytes()
            self.index.add(new)
            self._learn([data[a:b].decode("utf-8", "replace") for a, b in zip(starts[first].tolist(), ends[first].tolist())])
            numbers = self.index.find(hashes)
        known, stops = np.concatenate(self.ids), np.concatenate(self.ends)
        self.ids, self.ends = [known], [stops]
        sizes = stops[numbers + 1] - stops[numbers]
        out = np.concatenate([[0], np.cumsum(sizes)])
        return known[np.repeat(stops[numbers] - out[:-1], sizes) + np.arange(out[-1])], sizes


_encoders: dict[int, WordEncoder] = {}


def encoder(vocabulary: str) -> WordEncoder:
    """The encoder of this Python process for a vocabulary; later tasks find its words known."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(vocabulary)
    return _encoders[key]
