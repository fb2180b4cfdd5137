"""Encoding of natural text with public tokenizer files, quicker than text by text.

Most of a text's words have been seen before. Tokenizers that never merge
across the start of a run of spaces encode each word on its own, so words are
encoded once, by the tokenizers library, and looked up from then on.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
from tokenizers import Tokenizer

# Words that a Python worker keeps, at about 200 bytes each. The words met after
# that are encoded anew each time; they are rare ones, as frequent words come early.
MAX_WORDS = 150_000

# White space around a space: its parts are not encoded one by one.
_SPACE_RUN = re.compile(r"\s (?:\s|\Z)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, in the folder that TOKENIZER_DIR names unless another is given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Content of a tokenizer file. It travels to the executors with the job, so they need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=1)
def word_encoder(definition: str, max_words: int = MAX_WORDS) -> WordEncoder:
    """The encoder of this Python worker for a tokenizer, kept from task to task."""
    return WordEncoder(definition, max_words)


class WordEncoder:
    """Encodes texts word by word with a tokenizer, for words that spaces separate.

    ``spaced`` tells that the tokenizer keeps a space as part of the word after
    it, as byte-level vocabularies do. Otherwise white space is dropped.
    """

    def __init__(self, definition: str, max_words: int = MAX_WORDS):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.spaced = bool(self._ids_of([" "])[0])
        # Encoded between two words, so that many go to the library as one text.
        self._border = "\n\n" if self.spaced else " \x01 "
        self._border_ids = self._ids_of([self._border])[0]
        self._max_words = max_words
        self._number: dict[str, int] = {}
        self._ids, self._used = np.zeros(1 << 16, np.uint32), 0
        self._start, self._size = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64)

    def _ids_of(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def plain(self, text: str) -> np.ndarray:
        """Ids of a text, straight from the library."""
        return np.array(self._ids_of([text])[0], np.uint32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        words: list[str] = []
        ends = []
        for text in texts:
            if self.spaced and _SPACE_RUN.search(text):
                words.append(" " + text)  # spaces in a row belong together, so this text stays whole
            else:
                own = text.split(" ")
                if self.spaced:
                    own[0] = " " + own[0]  # no word holds a space, so this marks words without one before them
                words += own
            ends.append(len(words))
        ids, size = self._words(words)
        at = np.append(0, np.cumsum(size))[[0, *ends]].tolist()
        return [ids[a:b] for a, b in zip(at, at[1:])]

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        number = np.fromiter(map(self._number.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(number < 0).tolist()
        if unknown:
            missing = [words[k] for k in unknown]
            new = self._learn(list(dict.fromkeys(missing)))
            number[unknown] = np.fromiter(map(new.__getitem__, missing), np.int64, len(missing))
        size = self._size[number]
        end = np.cumsum(size)
        return self._ids[np.repeat(self._start[number] - end + size, size) + np.arange(size.sum())], size

    def _learn(self, new: list[str]) -> dict[str, int]:
        """Encodes unknown words and numbers them; without room for more, the numbers hold until the next call."""
        known = len(self._number)
        new, ids, size = self._encoded(new)
        self._ids = _room(self._ids, self._used + len(ids))
        self._ids[self._used : self._used + len(ids)] = ids
        self._start, self._size = _room(self._start, known + len(new)), _room(self._size, known + len(new))
        self._start[known : known + len(new)] = self._used + np.cumsum(size) - size
        self._size[known : known + len(new)] = size
        numbers = dict(zip(new, range(known, known + len(new))))
        if known + len(new) <= self._max_words:
            self._number.update(numbers)
            self._used += len(ids)
        return numbers

    def _encoded(self, new: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The words in a new order, their ids in a row, and how many each has.

        Simple words go to the library in groups, with a border between words.
        """
        simple = [w for w in new if w.isprintable() and w[:1] != " " and len(w) < 100]
        others = list(set(new).difference(simple))
        space = " " if self.spaced else ""
        groups = [simple[k : k + 200] for k in range(0, len(simple), 200)]
        joined = self._ids_of([self._border.join([space + w for w in group]) for group in groups])
        ids = np.fromiter(chain.from_iterable(x + self._border_ids for x in joined), np.uint32)
        border = ids == self._border_ids[0]
        size = np.diff(np.flatnonzero(border), prepend=-1) - 1
        if len(self._border_ids) > 1 or len(size) != len(simple):
            others, ids, size, simple, border = new, ids[:0], size[:0], [], border[:0]
        alone = self._ids_of([w[1:] if w[:1] == " " else space + w for w in others])
        ids = np.concatenate([ids[~border], np.fromiter(chain.from_iterable(alone), np.uint32)])
        return simple + others, ids, np.concatenate([size, np.fromiter(map(len, alone), np.int64, len(alone))])


def _room(values: np.ndarray, needed: int) -> np.ndarray:
    if needed <= len(values):
        return values
    return np.concatenate([values, np.zeros(max(needed - len(values), len(values)), values.dtype)])
