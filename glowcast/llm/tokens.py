"""Token ids of many texts at once, each distinct piece of text encoded once.

Texts are cut where a word-splitting tokenizer cuts anyway: before the last
space of white space, around a single line break, and between a letter and the
punctuation after it. Encoding the pieces one by one then gives the same ids as
encoding the text, and the few distinct pieces of a block are encoded only once.
This holds for byte-pair tokenizers that split letters, digits, other signs and
white space from each other and see at most one leading space as part of a word.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from glowcast.llm.grams import text_bytes

#: Pieces kept from one block to the next. Beyond it a new memory begins, which takes over what is met again from the last one.
REMEMBERED = 400_000
#: Bytes of text that one block holds.
ENCODED = 8 << 20
#: New words encoded together as one text; each is a word of its own to the tokenizer.
JOINED = 256

_CODES = np.arange(256)
_LETTER = ((_CODES >= 65) & (_CODES <= 90)) | ((_CODES >= 97) & (_CODES <= 122))
_VISIBLE = (_CODES > 32) & (_CODES < 127)
_SIGN = _VISIBLE & ~_LETTER & ~((_CODES >= 48) & (_CODES <= 57))
#: First bytes of two-byte characters that are never white space.
_WIDE = (_CODES >= 0xC3) & (_CODES <= 0xDF)


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    if len(data) > 2:
        cut[:-2] |= (data[:-1] == 32) & (_VISIBLE | _WIDE)[data[1:]]
        latin = np.zeros(len(data), dtype=bool)  # ends a letter of U+00C0 to U+00FF
        latin[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        cut[1:-1] |= (_LETTER[data] | latin)[:-1] & _SIGN[data[1:]]
        line = _VISIBLE[data[:-2]] & (data[1:-1] == 10) & _LETTER[data[2:]]
        cut[1:-2] |= line
        cut[2:-1] |= line
    return np.flatnonzero(cut)


class Encoder:
    """A tokenizer file opened for blocks of texts; markers inside texts are ordinary text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[bytes, bytes] = {}
        self.before: dict[bytes, bytes] = {}

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode new pieces and remember their ids."""
        others, plain = [], []
        for piece in pieces:
            text = piece.decode("utf-8", "replace")
            (plain if text[0] == " " and text[1:].isalpha() else others).append((piece, text))
        for start in range(0, len(plain), JOINED):
            group = plain[start : start + JOINED]
            found = self.tokenizer.encode("".join(text for _, text in group), add_special_tokens=False)
            begins = np.unique(np.array(found.word_ids, dtype=np.int64), return_index=True)[1]
            if len(begins) != len(group):  # some word came apart, for example where lower case adds a mark
                others += group
                continue
            ids = np.array(found.ids, dtype=np.uint32).tobytes()
            ends = [*(begins[1:] * 4).tolist(), len(ids)]
            self.known.update((piece, ids[a:b]) for (piece, _), a, b in zip(group, (begins * 4).tolist(), ends, strict=True))
        for (piece, _), found in zip(others, self.tokenizer.encode_batch_fast([text for _, text in others], add_special_tokens=False), strict=True):
            self.known[piece] = np.array(found.ids, dtype=np.uint32).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin (one entry more than texts); null counts as empty."""
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        cuts = _cuts(data, offsets)
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.before, self.known = self.known, {}
        self.known.update((p, self.before[p]) for p in distinct if p in self.before and p not in self.known)
        self._learn([p for p in distinct if p not in self.known])
        parts = [self.known[p] for p in distinct]
        table = np.frombuffer(b"".join(parts), dtype=np.uint32)
        lengths = np.array([len(p) // 4 for p in parts], dtype=np.int64)
        begins = np.cumsum(lengths) - lengths
        which = coded.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths[which])])
        ids = table[np.arange(ends[-1]) + np.repeat(begins[which] - ends[:-1], lengths[which])]
        return ids, ends[np.searchsorted(cuts, offsets)]


_OPEN: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of this path, opened once in each worker process."""
    if path not in _OPEN:
        _OPEN[path] = Encoder(path)
    return _OPEN[path]


def with_end(ids: np.ndarray, first: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` with the id ``end`` after each text, and the new begins."""
    out = np.insert(ids, first[1:], end)
    return out, first + np.arange(len(first))
