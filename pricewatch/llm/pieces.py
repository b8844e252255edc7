"""Texts cut into pieces that tokenizers treat alone, so that each distinct piece is encoded once.

A byte-level tokenizer starts a new token at a single space between other
characters. So does a tokenizer whose vocabulary has spaces at the start of its
pieces only. A text may be cut there, and its ids are those of its pieces.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID = np.dtype("<u4")
#: Pieces that one Python worker remembers (about 200 bytes each); then it starts anew.
REMEMBERED = 1_150_000
#: Pieces that the tokenizer gets at a time.
AT_ONCE = 20_000

_CUT = re.compile(r"(?<=\S)(?= \S)")
# A Latin or Cyrillic letter before punctuation: the tokenizer's words end there, too.
_WORD_END = re.compile(r"(?<=[A-Za-zÀ-ÖØ-öø-ʯЀ-ҁҊ-ԯ])(?=[!-&(-/:-@\[-`{-~\n])")


def _marked(text: str, mark: str) -> str:
    """``text`` with ``mark`` at every cut."""
    if "  " in text or "\n " in text or " \n" in text or text[-1:] == " " or not text.replace("\n", "").isprintable():
        return _CUT.sub(mark, text)
    return text.replace(" ", mark + " ")


def cut_pieces(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(distinct pieces, codes, offsets): text i joins the pieces numbered codes[offsets[i]:offsets[i + 1]]."""
    mark = next(c for c in map(chr, range(0x110000)) if not any(c in t for t in texts))
    cut = pc.split_pattern(pa.array([_marked(t, mark) for t in texts], pa.large_string()), mark)
    pieces = cut.flatten().dictionary_encode()
    return pieces.dictionary.to_pylist(), pieces.indices.to_numpy(), cut.offsets.to_numpy().astype(np.int64)


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions starts[i], starts[i] + 1, ... of all runs, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class Growing:
    """An array that takes further items at its end."""

    def __init__(self, dtype):
        self._items, self.size = np.empty(1024, dtype), 0

    def append(self, items: np.ndarray) -> None:
        if self.size + len(items) > len(self._items):
            self._items = np.concatenate((self._items[:self.size], np.empty(self.size + 2 * len(items), self._items.dtype)))
        self._items[self.size:self.size + len(items)] = items
        self.size += len(items)

    def all(self) -> np.ndarray:
        return self._items[:self.size]


@lru_cache(maxsize=1)
def piece_encoder(tokenizer_json: str) -> PieceEncoder:
    """The encoder of this process, which keeps what it learned from one task to the next."""
    return PieceEncoder(tokenizer_json)


class PieceEncoder:
    """Whole texts to ids, asking the tokenizer only for pieces not seen before.

    The string of a special token in a text gives that token, as it does in the
    tokenizer itself, or with ``special_as_text`` the ids of its characters.
    """

    def __init__(self, tokenizer_json: str, special_as_text: bool = False, remembered: int = REMEMBERED):
        self._remembered = remembered
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = special_as_text
        special = [] if special_as_text else [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        # Without special tokens this matches nothing.
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.vocabulary = self._tokenizer.get_vocab()
        # Tokens that begin with a space or a line break, as a byte-level vocabulary writes them.
        self._begins = np.zeros(max(self.vocabulary.values()) + 1, bool)
        self._begins[[i for token, i in self.vocabulary.items() if token[0] in "ĠĊ"]] = True
        self.forget()

    def forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids, self._starts = Growing(ID), Growing(np.int64)
        self._starts.append(np.zeros(1, np.int64))

    def _add(self, pieces: list[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self._known.update(zip(pieces, range(len(self._known), len(self._known) + len(pieces))))
        self._starts.append(self._ids.size + np.cumsum(lengths))
        self._ids.append(ids)

    def _stored(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, lengths) of remembered pieces."""
        starts = self._starts.all()
        lengths = starts[codes + 1] - starts[codes]
        return self._ids.all()[runs(starts[codes], lengths)], lengths

    def _encode_new(self, pieces: list[str]) -> None:
        """Remember pieces, each encoded alone or, if it begins a word, joined with others."""
        words, others = [], []
        for piece in pieces:
            (words if piece[:1] in (" ", "\n") and len(piece.split()) == 1 and len(piece.strip()) == len(piece) - 1
             and not self._special.search(piece) else others).append(piece)
        for at in range(0, len(others), AT_ONCE):
            found = [np.array(e.ids, ID) for e in self._tokenizer.encode_batch_fast(
                others[at:at + AT_ONCE], add_special_tokens=False)]
            self._add(others[at:at + AT_ONCE], np.concatenate(found), np.array([len(f) for f in found]))
        for at in range(0, len(words), AT_ONCE):
            some = words[at:at + AT_ONCE]
            ids = np.array(self._tokenizer.encode_batch_fast(["".join(some)], add_special_tokens=False)[0].ids, ID)
            lengths = np.diff(np.flatnonzero(self._begins[ids]), append=len(ids))
            if len(lengths) != len(some):
                raise ValueError("this tokenizer does not start a token at every word")
            self._add(some, ids, lengths)

    def _learn(self, pieces: list[str]) -> None:
        known = self._known
        cut = [[p] if self._special.search(p) else _WORD_END.split(p) for p in pieces]
        self._encode_new(list(dict.fromkeys(w for words in cut for w in words if w not in known)))
        # Pieces of several words join the ids of these.
        longer = [(p, words) for p, words in zip(pieces, cut) if len(words) > 1]
        if longer:
            ids, lengths = self._stored(np.array([known[w] for _, words in longer for w in words]))
            firsts = np.cumsum([0, *(len(words) for _, words in longer[:-1])])
            self._add([p for p, _ in longer], ids, np.add.reduceat(lengths, firsts))

    def encode_joined(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets): text i has ids[offsets[i]:offsets[i + 1]]."""
        if len(self._known) > self._remembered:
            self.forget()
        if not texts:
            return np.empty(0, ID), np.zeros(1, np.int64)
        pieces, codes, cuts = cut_pieces(texts)
        known = self._known
        self._learn([p for p in pieces if p not in known])
        ids, lengths = self._stored(np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))[codes])
        return ids, np.concatenate(([0], np.cumsum(lengths)))[cuts]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes."""
        ids, offsets = self.encode_joined(texts)
        data, places = ids.tobytes(), (offsets * ID.itemsize).tolist()
        return [data[a:b] for a, b in zip(places, places[1:])]
