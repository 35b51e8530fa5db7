"""Token ids of whole text columns with a public tokenizer file.

The tokenizers never join characters over the white space before a word, so a text's ids
are those of its chunks in order: each word with the white space before it, and the comma or
full stop behind it. Most chunks of a corpus are frequent, so every distinct chunk is
encoded once and then copied. A chunk of Latin letters needs no splitting and goes
straight to the tokenizer's model. Texts with white space beyond ASCII are encoded as a
whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from tributary.llm.arrow_text import SPACES, Hasher, Texts

#: White space outside ASCII, in UTF-8.
WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
#: Latin letters without those that change their length in lower case.
LETTERS = "".join(c for c in map(chr, range(0x41, 0x180)) if c.isalpha() and len(c.lower()) == 1)
LETTER_CHUNK = re.compile(f" ?[{LETTERS}]+")
MOST_CHUNKS = 1_500_000
#: Text encoded at a time: the more, the fewer chunks are looked up twice.
ENCODE_BYTES = 1 << 20


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of several ranges, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class Encoder:
    """Encodes texts with the tokenizer in ``path`` and remembers the ids of their chunks."""

    def __init__(self, path: str):
        # One thread a task: Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.spelling = str.maketrans({c: self._spelled(c) for c in LETTERS})
        self.space = self._spelled(" a").removesuffix(self._spelled("a"))
        self.hasher = Hasher(kinds=np.ones(256, np.uint8))
        self.inside = np.ones(256, bool)
        self.inside[list(SPACES)] = False
        self.plain = np.zeros(256, bool)
        self.plain[[c for c in range(128) if chr(c).isalnum()]] = True
        self.stop = np.zeros(256, bool)
        self.stop[[ord(","), ord(".")]] = True
        self.lead = np.zeros(256, bool)
        self.lead[[0xC2, 0xE1, 0xE2, 0xE3]] = True
        self._forget()

    def _spelled(self, word: str) -> str:
        """What the model gets to see of a word."""
        normalizer = self.tokenizer.normalizer
        (form, _), = self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(word) if normalizer else word)
        return form

    def _forget(self) -> None:
        """Start with no chunk known: ``keys`` has their hashes in order, ``begin`` and
        ``length`` where their ids lie in ``pool``."""
        self.keys = np.zeros(0, np.uint64)
        self.begin, self.length = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.pool, self.used = np.zeros(1 << 16, np.uint32), 0

    def _ids(self, chunks: list[str]) -> list[list[int]]:
        out = []
        others = []
        for chunk in chunks:
            if LETTER_CHUNK.fullmatch(chunk):
                spelled = chunk.lstrip(" ").translate(self.spelling)
                out.append([token.id for token in self.model.tokenize(self.space + spelled if chunk[0] == " " else spelled)])
            else:
                others.append(len(out))
                out.append([])
        # In groups, as each encoding holds far more than its ids.
        for i in range(0, len(others), 4096):
            group = others[i:i + 4096]
            for k, encoding in zip(group, self.tokenizer.encode_batch_fast([chunks[k] for k in group], add_special_tokens=False)):
                out[k] = encoding.ids
        return out

    def _learn(self, keys: np.ndarray, chunks: list[str]) -> None:
        """Add chunks with their hashes, which are in order."""
        lists = self._ids(chunks)
        lengths = np.array([len(x) for x in lists], np.int32)
        ids = np.fromiter(chain.from_iterable(lists), np.uint32, int(lengths.sum()))
        while self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.used:self.used + len(ids)] = ids
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.begin = np.insert(self.begin, at, self.used + np.cumsum(lengths, dtype=np.int64) - lengths)
        self.length = np.insert(self.length, at, lengths)
        self.used += len(ids)

    def encode(self, t: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and the offsets of each text's ids."""
        data, offsets = t
        if len(data) == 0:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        inside = self.inside[data]
        new = np.zeros(len(data) + 1, bool)
        new[1:-1] = (inside[:-1] & ~inside[1:]) | (self.plain[data[:-1]] & self.stop[data[1:]])
        new[offsets] = True
        for found in WIDE_SPACE.finditer(data) if self.lead[data].any() else ():
            text = int(np.searchsorted(offsets, found.start(), side="right")) - 1
            new[offsets[text] + 1:offsets[text + 1]] = False
        starts = np.flatnonzero(new[:-1])
        hashes = self.hasher.runs(data, starts)
        distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) > MOST_CHUNKS:
            self._forget()
        at = np.searchsorted(self.keys, distinct)
        unknown = np.ones(len(distinct), bool)
        inner = at < len(self.keys)
        unknown[inner] = self.keys[at[inner]] != distinct[inner]
        if unknown.any():
            ends = np.append(starts[1:], len(data))
            new = first[unknown]
            self._learn(distinct[unknown], [data[a:b].tobytes().decode() for a, b in zip(starts[new].tolist(), ends[new].tolist())])
            at = np.searchsorted(self.keys, distinct)
        slots = at[back]
        lengths = self.length[slots]
        ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        return self.pool[spread(self.begin[slots], lengths)], ends[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of a worker process, which its tasks use one after the other."""
    return Encoder(path)
