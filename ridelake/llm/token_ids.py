"""Token ids of whole texts from a public tokenizer file, fast enough for large corpora.

The tokenizer drops white space and treats what lies between as independent, so
the ids of a text are the ids of its words in a row. Corpora repeat words: every
worker keeps the ids of the words it has met, tells the words of a block apart
by their hashes, and sends only new ones to the tokenizer.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from ridelake.llm.wordscan import WordBlock, hash_words, word_blocks

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_TEXT = 1                 # id after every document
CACHED_WORDS = 1 << 22          # words a worker remembers before it starts afresh


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies use for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(moved)}


_LETTERS = _byte_letters()


def _split_marks(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """Spans of the block's words, with a full stop or comma behind a letter as its own span.

    The tokenizer separates them too, and the words before them repeat far more often.
    """
    last, before, first = (block.data[np.maximum(block.end - k, 0)] for k in (1, 2, 3))
    letter = ((before | 32) >= 97) & ((before | 32) <= 122)
    # Two-byte Latin letters start with 0xC3; the multiplication and division signs are none.
    letter |= (first == 0xC3) & (before >= 0x80) & (before < 0xC0) & (before != 0x97) & (before != 0xB7) & (
        block.end - block.start > 2)
    cut = np.flatnonzero(((last == 46) | (last == 44)) & letter & (block.end - block.start > 1))
    start = np.insert(block.start, cut + 1, block.end[cut] - 1)
    end = np.insert(block.end, cut, block.end[cut] - 1)
    return start, end


class WordTokenizer:
    """Ids of words, remembered between the batches of one worker process."""
    _by_path: dict[str, WordTokenizer] = {}

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)      # of known words, ascending
        self.places = np.zeros(0, dtype=np.int64)       # of their ids: starts[place] to starts[place + 1]
        self.starts, self.ids = array("q", [0]), array("I")

    @classmethod
    def of(cls, path: str) -> WordTokenizer:
        if path not in cls._by_path:
            cls._by_path[path] = cls(path)
        return cls._by_path[path]

    def _encode(self, word: str) -> list[int]:
        """Latin letters are one piece for the tokenizer, whose model can be asked directly."""
        if not word.isalpha() or max(word) >= "İ":
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        word = word.lower()
        spelled = word if word.isascii() else word.encode().decode("latin-1").translate(_LETTERS)
        return [t.id for t in self.tokenizer.model.tokenize(spelled)]

    def _places(self, hashes: np.ndarray, words) -> np.ndarray:
        """Where the ids of each word are kept; ``words(k)`` gives the text of a new one."""
        at = np.searchsorted(self.hashes, hashes)
        known = at < len(self.hashes)
        known[known] = self.hashes[at[known]] == hashes[known]
        places = np.empty(len(hashes), dtype=np.int64)
        places[known] = self.places[at[known]]
        new = np.flatnonzero(~known)
        places[new] = np.arange(len(new)) + len(self.starts) - 1
        for k in new.tolist():
            self.ids.extend(self._encode(words(k)))
            self.starts.append(len(self.ids))
        new = new[np.argsort(hashes[new])]
        at = np.searchsorted(self.hashes, hashes[new])
        self.hashes = np.insert(self.hashes, at, hashes[new])
        self.places = np.insert(self.places, at, places[new])
        return places

    def encode_rows(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """(row, ids) of every row of a text column, in order; NULL counts as an empty text."""
        for block in word_blocks(texts):
            if len(self.hashes) > CACHED_WORDS:
                self._forget()
            data = block.data
            start, end = _split_marks(block)
            # Case matters only in the names of special tokens, which hold "<|".
            exact = len(start) and bool(np.any((data[start[0]:end[-1]][:-1] == 60) & (data[start[0]:end[-1]][1:] == 124)))
            codes, hashes = pd.factorize(hash_words(data, start, end, fold_case=not exact))
            first = np.empty(len(hashes), dtype=np.int64)
            first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
            places = self._places(hashes, lambda k: data[start[first[k]]:end[first[k]]].tobytes().decode("utf-8", "replace"))
            starts, ids = np.frombuffer(self.starts, np.int64), np.frombuffer(self.ids, np.uint32) if self.ids else np.zeros(0, np.uint32)
            of_word = places[codes]
            sizes = starts[of_word + 1] - starts[of_word]
            ends = np.zeros(len(sizes) + 1, dtype=np.int64)
            np.cumsum(sizes, out=ends[1:])
            found = ids[np.repeat(starts[of_word] - ends[:-1], sizes) + np.arange(ends[-1])]
            del starts, ids      # they hold the growing arrays' memory
            edges = ends[np.searchsorted(start, block.edge)]
            for row in range(block.first_row, block.end_row):
                k = row - block.first_row
                yield row, found[edges[k]:edges[k + 1]]
