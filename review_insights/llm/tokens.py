"""Token ids of many texts with a ``tokenizers`` vocabulary file.

Encoding a word costs far more than looking it up, and corpora repeat their words. If the
vocabulary drops white space, so that words can't influence each other, each distinct word is
encoded once per worker and texts are put together from the stored ids; otherwise texts are encoded
whole. If it also ignores case and cuts words at punctuation, forms that differ in these share one
entry. Either way the ids are those of the library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

#: Words a worker remembers before it starts afresh.
REMEMBERED_WORDS = 600_000
_SEPARATOR = "\x01"

#: All ids in one array, and the count of each text or word.
Ids = tuple[np.ndarray, np.ndarray]


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up; ``new`` lists those without ids yet."""

    def __init__(self):
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


class WordCache:
    """Puts the ids of texts together from those of their words, each distinct word encoded once.

    ``split`` cuts a text into words and ``encode_words`` returns all ids of a list of distinct words in
    one array and the count of each word. Once more than ``remembered`` words are held, a quarter of that
    number, those met most often since the last time, stay; the others are learned anew when they return.
    """

    def __init__(self, split: Callable[[bytes], list[bytes]], encode_words: Callable[[list[bytes]], Ids], remembered: int = REMEMBERED_WORDS):
        self._split, self._encode_words, self._remembered = split, encode_words, remembered
        self._forget()

    def _forget(self) -> None:
        self._numbers = _Numbers()
        self._counts, self._met, self._ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _keep_frequent(self) -> None:
        kept = np.sort(np.argsort(-self._met, kind="stable")[: self._remembered // 4])
        words = list(self._numbers)
        self._numbers = _Numbers()
        self._numbers.update(zip(map(words.__getitem__, kept.tolist()), range(len(kept))))
        self._ids, self._counts = self._ids_of(kept)
        self._met = np.zeros(len(kept), np.int64)

    def _ids_of(self, numbers: np.ndarray) -> Ids:
        """The ids of words given by number, and the count of each."""
        counts = self._counts[numbers]
        ends = np.cumsum(counts)
        first = (np.cumsum(self._counts) - self._counts)[numbers]
        return self._ids[np.repeat(first - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)], counts

    def encode(self, texts: list[bytes]) -> Ids:
        split = [self._split(t) for t in texts]
        if self._numbers.new:  # their encoding failed
            self._forget()
        elif len(self._numbers) > self._remembered:
            self._keep_frequent()
        numbers = np.fromiter(map(self._numbers.__getitem__, chain.from_iterable(split)), np.int64, sum(map(len, split)))
        if self._numbers.new:
            ids, counts = self._encode_words(self._numbers.new)
            self._counts, self._ids = np.concatenate([self._counts, counts]), np.concatenate([self._ids, ids])
            self._met = np.concatenate([self._met, np.zeros(len(counts), np.int64)])
            self._numbers.new = []
        self._met += np.bincount(numbers, minlength=len(self._met))
        ids, counts = self._ids_of(numbers)
        total = np.concatenate([[0], np.cumsum(counts)])
        return ids, np.diff(total[np.cumsum([0, *map(len, split)])])


#: ASCII punctuation that closes a word, after a letter or digit.
CLOSING = re.compile(rb"[!-/:-@\[-`{-~](?<=[A-Za-z0-9].)[!-/:-@\[-`{-~]*(?![^ \t-\r])")


def _plain_words(text: bytes, exceptions: list[bytes]) -> list[bytes]:
    """The words in lower case, closing punctuation apart; as they are if the text holds an exception."""
    lower = text.lower()
    if any(e in lower for e in exceptions):
        return text.split()
    return CLOSING.sub(rb" \g<0>", lower).split()


class Encoder:
    """Encodes batches of texts; ``encode`` returns all ids in one array and the count of each text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        one = lambda text: self._tokenizer.encode(text, add_special_tokens=False).ids
        by_word = one(" a\n b  c.") == one("a") + one("b") + one("c.") and len(one(_SEPARATOR)) == 1
        self._separator_id = one(_SEPARATOR)[0] if by_word else None
        plain = one("Word's.)") == one("word's") + one(".)") and one("B2!") == one("b2") + one("!")
        # Combining marks (U+0300 to U+036F) may join with a letter of one case alone, or with punctuation.
        exceptions = [b"\xcc", b"\xcd", *(t.content.encode().lower() for t in self._tokenizer.get_added_tokens_decoder().values())]
        self._words = WordCache(partial(_plain_words, exceptions=exceptions) if plain else bytes.split, self._encode_words)

    def _encode_each(self, texts: list[bytes]) -> Ids:
        ids = [x.ids for x in self._tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(map(len, ids), np.int64, len(ids))

    def _encode_words(self, words: list[bytes]) -> Ids:
        """One call for all words, with a separator that no word holds between them."""
        joined = f" {_SEPARATOR} ".join(w.decode() for w in words)
        ids = np.array(self._tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
        cuts = np.flatnonzero(ids == self._separator_id)
        if len(cuts) != len(words) - 1:
            return self._encode_each(words)
        return np.delete(ids, cuts), np.diff(cuts, prepend=-1, append=len(ids)) - 1

    def encode(self, texts: list[bytes]) -> Ids:
        return self._words.encode(texts) if self._separator_id is not None else self._encode_each(texts)


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file, kept from task to task."""
    return Encoder(path)


def encode_documents(texts: list[bytes], path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, each followed by ``end_id``, and the offset of each text in them, ends included."""
    ids, counts = encoder(path).encode(texts)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
