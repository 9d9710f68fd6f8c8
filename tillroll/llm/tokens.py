"""Token ids of whole texts by a saved tokenizer, fast enough for large tables.

Tokenizers of the kind used here split texts at white space and drop it, so a
text's ids are those of its words in a row. Words recur, so each task encodes
a word once and keeps its ids in a table of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import cache
from string import ascii_lowercase, ascii_uppercase
from struct import pack

import numpy as np

#: Words whose ids a task keeps at once, and the longest that it keeps.
KEPT_WORDS, KEPT_BYTES = 800_000, 48
_MARK = "\x1f"
#: Words that most tokenizers part into the letters and the signs after them.
_SIGNS = "!#$%&*,.:;?"
_PLAIN = re.compile(rf"([a-z]+)([{_SIGNS}]*)".encode())


class WordEncoder:
    """Ids as little-endian 32-bit integers, without special tokens added.

    ``path`` names a file of the ``tokenizers`` library whose tokenizer treats
    the words between white space one by one. One that keeps white space in its
    tokens is refused.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self._encode = tokenizer.encode_batch_fast
        if self._ids([" two  words\n"])[0] != b"".join(self._ids(["two", "words"])):
            raise ValueError(f"the tokenizer in {path} keeps white space, so words can't be encoded one by one")
        self._mark = self._ids([_MARK])[0]
        self._known: dict[bytes, bytes] = {}
        self._special = [str(t).lower().encode() for t in tokenizer.get_added_tokens_decoder().values()]
        # Where capitals change no id, words that differ in A-Z only are kept once.
        self._folds = self._ids(list(ascii_uppercase)) == self._ids(list(ascii_lowercase))
        self._model = tokenizer.model
        self._parts = all(
            self._pieces(tokenizer, ascii_lowercase + x) == [ascii_lowercase, x] for x in [*_SIGNS, _SIGNS, _SIGNS[::-1]]
        )

    @staticmethod
    def _pieces(tokenizer, text: str) -> list[str]:
        """What the tokenizer's model gets of a text, one piece after the other."""
        if tokenizer.normalizer:
            text = tokenizer.normalizer.normalize_str(text)
        return [x for x, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)] if tokenizer.pre_tokenizer else [text]

    def _piece_ids(self, piece: bytes) -> bytes:
        """The ids of letters or signs that the model gets as they are: known ones, or the model's own."""
        known = self._known.get(piece)
        if known is None:
            ids = [x.id for x in self._model.tokenize(piece.decode())]
            known = pack(f"<{len(ids)}I", *ids)
        return known

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self._encode(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _learn(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        """Ids of new words: plain ones from the model, the others encoded in one text with a mark between them."""
        apart, alone, out = [], [], {}
        for word in words:
            if self._parts and (plain := _PLAIN.fullmatch(word)):
                letters, signs = plain.groups()
                out[word] = self._piece_ids(letters) + (self._piece_ids(signs) if signs else b"")
            else:
                (alone if _MARK.encode() in word else apart).append(word)
        out.update(zip(alone, self._ids([w.decode() for w in alone])))
        for at in range(0, len(apart), 10_000):
            part = apart[at : at + 10_000]
            ids = self._ids([f" {_MARK} ".join(w.decode() for w in part)])[0]
            ends = np.flatnonzero(np.frombuffer(ids, "<u4") == np.frombuffer(self._mark, "<u4")) * 4
            starts = [0, *(ends + 4).tolist()]
            out.update((w, ids[a:b]) for w, a, b in zip(part, starts, [*ends.tolist(), len(ids)]))
        return out

    def _words(self, text: bytes | None) -> list[bytes]:
        text = text or b""
        if self._folds:
            folded = text.lower()
            if not any(map(folded.__contains__, self._special)):
                text = folded
        return text.split()

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each UTF-8 text; none for a null or empty one."""
        split = list(map(self._words, texts))
        found = [list(map(self._known.get, words)) for words in split]
        gaps = [[i for i, ids in enumerate(row) if ids is None] if None in row else [] for row in found]
        new = self._learn({words[i] for words, at in zip(split, gaps) for i in at})
        for words, row, at in zip(split, found, gaps):
            for i in at:
                row[i] = new[words[i]]
        if len(self._known) + len(new) > KEPT_WORDS:
            self._known.clear()
        self._known.update((w, ids) for w, ids in new.items() if len(w) <= KEPT_BYTES)
        return list(map(b"".join, found))


@cache
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a file, kept from task to task."""
    return WordEncoder(path)
