"""Token ids of whole texts, computed once per distinct word.

A tokenizer cuts a text into words before it merges characters, so the ids of a text are the ids
of its space-separated pieces in order. Most pieces repeat, which makes looking them up several
times cheaper than tokenizing every text. Texts with runs of spaces, where a piece does depend
on its neighbours, are tokenized whole, and so are texts that quote one of the tokenizer's added
tokens, such as <|endoftext|>, which gets its own id.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain, repeat
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEMO_WORDS = 1_000_000  # pieces remembered by one Python worker; the memo then starts afresh
_LEARNED_AT_ONCE = 20_000  # bounds the token objects alive at a time
_CUT = "\x1f"  # put between pieces; texts that hold it are tokenized whole
_SPACE = r"[\s\x0b\x1c-\x1f\x85\pZ]"
_WHOLE = rf"{_CUT}|{_SPACE} {_SPACE}|{_SPACE} $"
_MARKED_CAPITAL = r"[A-Z]\pM"  # the two may compose differently once the capital is lowered
# Letters that normalizing turns into a letter and a mark, which goes with the punctuation after it.
_SPLIT_LETTERS = r"\x{130}\x{958}-\x{95F}\x{9DC}-\x{9DF}\x{A33}\x{A36}\x{A59}-\x{A5E}\x{B5C}\x{B5D}\x{F43}-\x{F69}\x{FB1D}-\x{FB4E}"
_AFTER_LETTER = rf"([^\PL{_SPLIT_LETTERS}])([^\s\x0b\x1c-\x1f\x85\pZ\pL\pN\pM])"
_encoders: dict[tuple[str, bool], "Encoder"] = {}


def tokenizer_text(file_name: str, folder: str | None = None) -> str:
    """The tokenizer's definition, read where the job starts and sent to the tasks with it."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), encoding="utf-8") as f:
        return f.read()


def _byte_alphabet() -> np.ndarray:
    """Byte-level vocabularies write printable bytes as themselves and the rest from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    alphabet = np.arange(256, dtype="<u2")
    alphabet[others] = 256 + np.arange(len(others))
    return alphabet


class Encoder:
    """Encodes string columns. ``keeps_spaces`` says that a word's ids include the space before it."""

    def __init__(self, definition: str, keeps_spaces: bool):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        self.keeps_spaces = keeps_spaces
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([_WHOLE if keeps_spaces else rf"{_CUT}|{_MARKED_CAPITAL}", *(f"(?i:{t})" for t in added)])
        self.alphabet = _byte_alphabet()
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {"": 0}
        self.ids, self.ends = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int64)

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: list[str]) -> tuple[list[int], Iterator[int]]:
        """Number of ids of each normalized piece made of letters, which needs no further cutting, and all their ids."""
        spelled = self.alphabet[np.frombuffer("\n".join(words).encode(), np.uint8)].tobytes().decode("utf-16-le")
        found = list(map(self.model.tokenize, spelled.split(chr(self.alphabet[10])))) if words else []
        return list(map(len, found)), map(attrgetter("id"), chain.from_iterable(found))

    def _normalized_word(self, piece: str) -> str | None:
        """The piece as the model sees it, if that is a single word. Normalizing can put a mark into
        a word of letters (the capital I with dot, some Hindi letters), at which the word is cut."""
        if self.normalizer and not piece.isascii():
            piece = self.normalizer.normalize_str(piece)
        return piece if (piece[1:] if self.keeps_spaces and piece[:1] == " " else piece).isalpha() else None

    def _learn(self, pieces: list[str]) -> None:
        normalized = {p: word for p in pieces if (word := self._normalized_word(p))}
        words, others = list(normalized), [p for p in pieces if p not in normalized]
        lengths, ids = self._words(list(normalized.values()))
        found = self._whole(others)
        lengths = np.array(lengths + list(map(len, found)), np.int64)
        n, at = len(self.known), int(self.ends[len(self.known)])
        total = int(lengths.sum())
        while at + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while n + len(pieces) + 1 > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ids[at : at + total] = np.fromiter(chain(ids, chain.from_iterable(found)), np.uint32, total)
        self.ends[n + 1 : n + 1 + len(pieces)] = at + np.cumsum(lengths)
        self.known.update(zip(words + others, range(n, n + len(pieces))))

    def _entries(self, pieces: list[str]) -> np.ndarray:
        """The memo's entry of each of these distinct pieces, after learning the new ones."""
        entries = np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))
        new = np.flatnonzero(entries < 0)
        if len(self.known) + len(new) > MEMO_WORDS and len(self.known) > 1:
            self._forget()
            return self._entries(pieces)
        for first in range(0, len(new), _LEARNED_AT_ONCE):
            places = new[first : first + _LEARNED_AT_ONCE]
            learned = [pieces[i] for i in places.tolist()]
            self._learn(learned)
            entries[places] = np.fromiter(map(self.known.__getitem__, learned), np.int64, len(learned))
        return entries

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column in one array, and the number of ids of each text (null: none)."""
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, self.whole)
        cut = pc.if_else(whole, "", texts)
        if not self.keeps_spaces:
            cut = pc.replace_substring(pc.ascii_lower(cut), "\n", " ")
        cut = pc.replace_substring_regex(cut, _AFTER_LETTER, rf"\1{_CUT}\2")
        cut = pc.replace_substring(cut, " ", f"{_CUT} " if self.keeps_spaces else _CUT)
        split = pc.split_pattern(cut, _CUT)
        ends = np.asarray(split.offsets)
        pieces = split.flatten().dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        entry = self._entries(distinct)[np.asarray(pieces.indices)]
        begins = self.ends[entry]
        lengths = self.ends[entry + 1] - begins
        done = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.repeat(begins - done[:-1], lengths) + np.arange(done[-1])]
        totals = np.diff(done[ends - ends[0]])
        rows = np.flatnonzero(np.asarray(whole))
        if len(rows):
            parts = np.split(ids, np.cumsum(totals)[:-1])
            for row, found in zip(rows.tolist(), self._whole(texts.take(pa.array(rows)).to_pylist())):
                parts[row] = np.array(found, np.uint32)
            ids, totals = np.concatenate(parts), np.array([len(p) for p in parts], np.int64)
        return ids, totals


def encoder(definition: str, keeps_spaces: bool) -> Encoder:
    """The Python worker's encoder for this tokenizer; later tasks of the worker reuse its memo."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    key = (definition, keeps_spaces)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(definition, keeps_spaces)
    return _encoders[key]


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to the ids of every text."""
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1
