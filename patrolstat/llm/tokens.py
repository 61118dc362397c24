"""Token ids of whole texts, encoded with the ``tokenizers`` library.

Running text repeats its words, so each word is encoded once per worker and
texts are put together from the words' ids. ``TextEncoder`` does so only
where the result provably equals encoding the whole text, and encodes the
whole text otherwise.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from tokenizers import Tokenizer

END_ID = 0
# Words kept per worker before the cache starts afresh.
CACHED_WORDS = 400_000
_ROWS_PER_CALL = 1_000
# Letters with one lower-case form and no combining accents, then punctuation:
# byte-level tokenizers encode the two apart.
_PLAIN_WORD = re.compile(r"(\n?)([A-Za-zÀ-ÖØ-öø-į]+)([.,;:!?]*)")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` in ``folder`` (by default the one that
    TOKENIZER_DIR names), read on the driver and sent along with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> dict[int, int]:
    """How byte-level tokenizers write bytes: printable Latin-1 characters
    stand for themselves, the other bytes for characters from 256 on."""
    others = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    return {b: 256 + k for k, b in enumerate(others)}


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, as bytes."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._letters = _byte_letters()
        self._cache: dict[str, bytes] = {}
        self._marks: dict[str, bytes] = {}
        self._newline = self.whole("a\nb")[len(self.whole("a")):-len(self.whole("b"))]
        self._space = "" if self.whole(" b") == self.whole("b") else chr(self._letters[32])
        self._lower = self.whole("A") == self.whole("a")
        self._by_unit = all(self._units(w) == self.whole(self._in_text(w)) for w in (
            "a", "Word,", "\nWord", "École", "\nüber.", "Straße?!", "æon", "įį", "the"))

    def whole(self, text: str) -> bytes:
        """The ids of ``text``, encoded in one piece."""
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    @staticmethod
    def _in_text(word: str) -> str:
        return word if word[0] == "\n" else f" {word}"

    def _unit(self, text: str, space: str = "") -> bytes:
        if not text.isascii():
            text = text.encode().decode("latin-1").translate(self._letters)
        return array("I", [t.id for t in self._tokenizer.model.tokenize(space + text)]).tobytes()

    def _units(self, word: str) -> bytes | None:
        """The ids of a plain word from the tokenizer's model alone, which
        takes a fraction of the time of a whole call; None for others."""
        if not (parts := _PLAIN_WORD.fullmatch(word)):
            return None
        line, letters, marks = parts.groups()
        if self._lower:
            letters = letters.lower()
        if marks not in self._marks:
            self._marks[marks] = self._unit(marks) if marks else b""
        if line:
            return self._newline + self._unit(letters) + self._marks[marks]
        return self._unit(letters, self._space) + self._marks[marks]

    def _learn(self, word: str) -> bytes | None:
        # White space beside white space may belong to either side's token,
        # and at the ends of a text it has no word to go with.
        if word.strip() == "" or word[-1].isspace():
            return None
        ids = self._units(word) if self._by_unit else None
        return self.whole(self._in_text(word)) if ids is None else ids

    def _joined(self, text: str, words: list[str]) -> bytes:
        try:
            return b"".join(map(self._cache.__getitem__, words))[len(self._newline):]
        except TypeError:
            return self.whole(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, without special tokens."""
        # Words after a space stand alone, words after a line break keep it.
        split = [f"\n{text}".replace("\n", " \n").split(" ")[1:] for text in texts]
        if len(self._cache) > CACHED_WORDS:
            self._cache.clear()
        for word in set().union(*split).difference(self._cache):
            self._cache[word] = self._learn(word)
        return [self._joined(text, words) for text, words in zip(texts, split)]


def encoded_rows(batches: Iterator[pa.RecordBatch], definition: str,
                 ) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Batches of (key, text), in parts that take little memory, with the
    ids of their texts; null texts are empty."""
    encoder = text_encoder(definition)
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS_PER_CALL):
            part = batch.slice(at, _ROWS_PER_CALL)
            yield part, encoder.encode([text or "" for text in part.column(1).to_pylist()])


@functools.lru_cache(maxsize=2)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder per worker process and tokenizer, so that later tasks
    find its words cached."""
    return TextEncoder(definition)
