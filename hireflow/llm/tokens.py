"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import os
import struct
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np

#: Words whose ids a worker remembers, about 100 MB; others are encoded again when they recur.
REMEMBERED_WORDS = 400_000
#: Appended to the ids of every document.
END_ID = 1
END = np.array([END_ID], "<u4").tobytes()


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, reversed."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


#: Characters that stand for the bytes 0 to 255 in a byte-level vocabulary.
_BYTE_NAMES = {byte: name for name, byte in byte_characters().items()}


class WordEncoder:
    """Encodes with a ``tokenizers`` model that drops white space, word by word.

    Such a model never joins characters across white space, so the ids of a
    text are those of its words in order.  A model that keeps white space is
    refused.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self._model = Tokenizer.from_str(definition)
        self._known: dict[bytes, bytes] = {}
        self._special = [str(t).encode() for t in self._model.get_added_tokens_decoder().values()]
        ids = self._ids
        if ids(["a \n b"]) != [ids(["a"])[0] + ids(["b"])[0]]:
            raise ValueError("the tokenizer keeps white space; texts can't be encoded word by word")
        self._folds = ids(["A"]) == ids(["a"])
        # a mark that ends a word is encoded apart, unless the model joins the two
        self._marks = {m.encode(): ids([m])[0] for m in ".," if all(ids([c + m])[0] == ids([c])[0] + ids([m])[0] for c in ("word", "z", "7"))}
        self._merges = self._model.model
        self._takes_letters = self._folds and all(self._merge(w.encode()) == ids([w])[0] for w in ("a", "letters", "qzxvéß漢"))

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [self._pack(e.ids) for e in self._model.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, text: str | None) -> bytes:
        """Ids as unsigned little-endian 32-bit integers, the end id last; NULL counts as empty."""
        raw = (text or "").encode()
        if self._folds and not any(name in raw.lower() for name in self._special):
            raw = raw.lower()
        words = raw.split()
        found = list(map(self._known.get, words))
        if None in found:
            learned = self._learn({w for w, ids in zip(words, found, strict=True) if ids is None})
            found = [learned[w] if ids is None else ids for w, ids in zip(words, found, strict=True)]
        found.append(END)
        return b"".join(found)

    def _merge(self, word: bytes) -> bytes | None:
        """Ids of a word of small letters, which needs merging but no other preparation; None for other words."""
        if not word.isalpha() or not word.islower():
            text = word.decode()
            if not text.isalpha() or text != text.lower() or not is_normalized("NFC", text):
                return None
            return self._pack([t.id for t in self._merges.tokenize(word.decode("latin-1").translate(_BYTE_NAMES))])
        return self._pack([t.id for t in self._merges.tokenize(word.decode())])

    def _learn(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Ids of words that aren't remembered; once half the memory is used, only those without a final mark get into it."""
        marks = {w: self._marks[w[-1:]] for w in words if w[-1:] in self._marks and w[-2:-1].isalnum()}
        bare = {w[:-1] if w in marks else w for w in words}
        old = {w: self._known[w] for w in bare if w in self._known}
        new = {w: self._merge(w) if self._takes_letters else None for w in bare if w not in old}
        others = [w for w, ids in new.items() if ids is None]
        new.update(zip(others, self._ids([w.decode() for w in others]), strict=True))
        bare = old | new
        found = {w: bare[w[:-1]] + marks[w] if w in marks else bare[w] for w in words}
        if len(self._known) < REMEMBERED_WORDS:
            self._known.update(new)
        if len(self._known) < REMEMBERED_WORDS // 2:
            self._known.update(found)
        return found


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer definition (the text of its JSON file)."""
    return WordEncoder(definition)
