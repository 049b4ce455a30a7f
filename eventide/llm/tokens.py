"""Fast tokenizing of Arrow text columns with the ``tokenizers`` library.

``WordTokenizer`` is for byte-level BPE vocabularies that drop white space and case and keep
letters apart from marks. Equal words then always have equal ids, so each distinct word is
encoded once and looked up afterwards, several times faster than encoding whole texts.
"""

from __future__ import annotations

import functools
import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END_ID = 1
# Words kept per Python worker; beyond this the cache starts afresh (about 100 MB).
CACHE_WORDS = 400_000
# ASCII marks that end a word's letters and stay together as one piece.
MARKS = '!"#$%&()*+,-./:;=?@[]^_`{}~'
LATIN_END = "\u0250"
# Byte-level vocabularies write a byte as the character of its number where that is
# printable, and the others, in order, as the characters from 256 on.
_PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {
    byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in _PRINTED)
}


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """Token ids of whole texts, each followed by ``end_id``."""

    def __init__(self, path: str, end_id: int = END_ID):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id, self.known = Tokenizer.from_file(path), end_id, {}

    def _learn(self, distinct: list[str]) -> None:
        """Make sure that ``known`` has the ids of all ``distinct`` words, as bytes."""
        words = [w for w in distinct if w not in self.known]
        if len(self.known) + len(words) > CACHE_WORDS:
            self.known.clear()
            words = distinct
        slow = []
        for word in words:
            # Lower-case Latin letters with marks behind them need no normalising, and the
            # split between the two is known: only the merges are left to do.
            letters = word.rstrip(MARKS)
            if not letters or letters.isalpha() and letters.islower() and max(letters) < LATIN_END:
                if letters:
                    ids = self.known.get(letters) or self._merged(letters)
                    self.known[letters] = ids
                    if letters != word:
                        marks = word[len(letters):]
                        self.known[word] = ids + (self.known.get(marks) or self._merged(marks))
                else:
                    self.known[word] = self._merged(word)
            else:
                slow.append(word)
        for word, found in zip(slow, self.tokenizer.encode_batch_fast(slow, add_special_tokens=False)):
            self.known[word] = array("I", found.ids).tobytes()

    def _merged(self, piece: str) -> bytes:
        if not piece.isascii():
            piece = piece.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(piece)]).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and where each text begins (one entry more than
        texts). A null text is empty."""
        words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(distinct)
        pieces = [self.known[w] for w in distinct]
        size = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
        flat = np.frombuffer(b"".join(pieces), np.uint32)
        first = np.concatenate(([0], np.cumsum(size)))[:-1]
        # One more "word" holds the end id; it follows the last word of every text.
        flat, first, size = np.append(flat, np.uint32(self.end_id)), np.append(first, len(flat)), np.append(size, 1)
        per_text = np.asarray(pc.list_value_length(words)).astype(np.int64)
        order = np.insert(np.asarray(coded.indices).astype(np.int64), np.cumsum(per_text), len(pieces))
        lengths = size[order]
        ends = np.cumsum(lengths)
        ids = flat[np.repeat(first[order] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate(([0], ends[np.cumsum(per_text + 1) - 1])) if len(texts) else np.zeros(1, np.int64)
        return ids, bounds


@functools.lru_cache(maxsize=2)
def word_tokenizer(path: str, end_id: int = END_ID) -> WordTokenizer:
    """The tokenizer of this Python worker, kept with its cache between tasks."""
    return WordTokenizer(path, end_id)
