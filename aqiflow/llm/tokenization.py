"""Encodes texts with a public tokenizer, remembering the ids of words seen before.

Most words of a corpus repeat, so a worker looks up each run of characters
between white space and only hands unseen ones to the tokenizer.  This gives
the same ids as encoding the whole text for tokenizers that never join
characters across white space, drop the white space itself and read letters
in lower case.
"""

from __future__ import annotations

import os
import re
import struct

import numpy as np

# Characters str.split() takes for white space although tokenizers do not.
_UNSPLIT = re.compile("[\x1c-\x1f]")
_CLOSING = ".,;:!?"
_END_OF_WORD = "</w>"


class WordEncoder:
    """Ids as little-endian 32-bit integers in bytes; ``max_words`` bounds the memory, not the texts."""

    def __init__(self, tokenizer_file: str, max_words: int = 250_000):
        # Spark runs a worker on every core, so more threads would only take memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith(_END_OF_WORD)]] = True
        if not self._ends_word.any():
            raise ValueError("the tokenizer must drop white space and mark word ends")
        self._max_words = max_words
        self._words: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each whole text; a null text has none."""
        split = [None if _UNSPLIT.search(t or "") else _lower(t or "").split() for t in texts]
        present = set().union(*filter(None, split))
        unseen = present - self._words.keys()
        if len(self._words) + len(unseen) > self._max_words:
            # Words of the latest texts are the likeliest to come again.
            self._words = {w: self._words[w] for w in present - unseen}
        self._learn(unseen)
        known = self._words.__getitem__
        return [self._direct([text])[0] if words is None else b"".join(map(known, words))
                for text, words in zip(texts, split)]

    def _direct(self, texts: list[str]) -> list[bytes]:
        return [struct.pack(f"<{len(e.ids)}I", *e.ids)
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of unseen words; closing punctuation is encoded apart from the letters before it."""
        known = self._words
        letters = {w for w in words if w.isalpha()}
        closed = {w: bare for w in words - letters if (bare := w.rstrip(_CLOSING)) != w and bare.lower().isalpha()}
        letters.update(bare for bare in closed.values() if bare not in known)
        self._encode_letters(list(letters))
        rest = [w for w in words if w not in closed and w not in letters]
        rest += {w[len(bare):] for w, bare in closed.items()} - known.keys() - words
        known.update(zip(rest, self._direct(rest)))
        for word, bare in closed.items():
            known[word] = known[bare] + known[word[len(bare):]]

    def _encode_letters(self, words: list[str]) -> None:
        """Encode words of letters as one text, then cut its ids where words end."""
        for i in range(0, len(words), 1000):
            block = words[i:i + 1000]
            ids = np.array(self._tokenizer.encode_batch_fast([" ".join(block)], add_special_tokens=False)[0].ids, dtype="<u4")
            cuts = np.flatnonzero(self._ends_word[ids]) + 1
            if len(cuts) == len(block):
                data, at = ids.tobytes(), [0, *(cuts * 4).tolist()]
                self._words.update(zip(block, [data[a:b] for a, b in zip(at, at[1:])]))
            else:  # a letter that turns into several characters in lower case
                self._words.update(zip(block, self._direct(block)))


def _lower(text: str) -> str:
    """Lower case where that can't change how characters combine, which holds for Latin-1."""
    if "<|" in text:  # special tokens are told by their case
        return text
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    return text.lower()
