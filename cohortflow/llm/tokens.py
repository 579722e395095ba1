"""Fast encoding of whole texts with a word-level BPE tokenizer.

The tokenizer drops white space and never merges across it, so a text's ids are its words' ids
in a row. Natural text repeats its words, so each Python worker remembers the ids of the words
it has met and only hands new ones to the tokenizer, many at a time. The ids are the same as
those of ``Tokenizer.encode`` on the whole text.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# ASCII marks that, at the end of a word, are encoded apart from the letter or digit before them.
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
WORD_END = "</w>"
# Words remembered by a worker, some 200 bytes each; the memory is emptied when it is full.
REMEMBERED = 1_000_000


class WordEncoder:
    """Encodes texts with the tokenizer given as its JSON text; ids are little-endian uint32 bytes."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._ids: dict[bytes, bytes] = {}
        vocabulary = self._tokenizer.get_vocab()
        self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; none for a null text."""
        data = (text or "").encode()
        if b"<|" not in data:  # else it may hold a special token, which is matched as written
            data = data.lower()
        words = data.split()
        ids = self._ids
        try:
            return b"".join([ids[w] for w in words])
        except KeyError:
            if len(ids) > REMEMBERED:
                ids.clear()
            self._learn([w for w in set(words) if w not in ids])
            return b"".join([ids[w] for w in words])

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words; a word and the marks after it are learnt apart."""
        split = {}
        for word in words:
            core = word.rstrip(MARKS)
            plain = core and core[-1] < 128 and b"<|" not in word
            split[word] = (core, word[len(core) :]) if plain else (word, b"")
        parts = [p.decode() for p in {p for pair in split.values() for p in pair if p and p not in self._ids}]
        letters = [p for p in parts if p.isalpha()]
        found = self._encode_letters(letters)
        if found is None:
            letters = []
            found = []
        rest = sorted(set(parts).difference(letters))
        if rest:
            encoded = self._tokenizer.encode_batch_fast(rest, add_special_tokens=False)
            found += [np.array(e.ids, "<u4").tobytes() for e in encoded]
        self._ids.update(zip([p.encode() for p in letters + rest], found, strict=True))
        for word, (core, marks) in split.items():
            if marks:
                self._ids[word] = self._ids[core] + self._ids[marks]

    def _encode_letters(self, words: list[str]) -> list[bytes] | None:
        """Ids of words made of letters only, encoded as one text and cut at the word ends."""
        joined = self._tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0]
        ids = np.array(joined.ids, "<u4")
        ends = np.flatnonzero(self._ends[ids]) + 1
        if len(ends) != len(words):
            return None
        data = ids.tobytes()
        starts = [0, *(4 * ends).tolist()]
        return [data[a:b] for a, b in zip(starts, starts[1:])]


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per worker and tokenizer, kept from task to task."""
    return WordEncoder(tokenizer_json)
