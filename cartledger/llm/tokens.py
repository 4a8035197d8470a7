"""Exact byte-level BPE encoding with a memo of word pieces.

The tokenizer splits a text before every space that a letter, digit or mark
follows, and merges never cross such a split. Encoding the parts between spaces
one by one therefore gives the ids of the whole text, and repeated words are
encoded only once per worker. Arrow lists the distinct words of many texts at once,
so that only these are looked up one by one.
"""

from __future__ import annotations

import codecs
import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ID_BYTES = "<u4"  # ids travel as little-endian unsigned 32-bit integers
END_ID = 0  # closes every document

# White space that takes more than one byte, by the first three bytes after a space.
_WIDE_BLANKS = np.array([int.from_bytes(c.encode()) for c in map(chr, range(0x800, 0x10000))
                         if not "\ud800" <= c <= "\udfff" and c.isspace()])
# Bytes that start a word if a space comes before them. Behind 0xC2 are also blanks of two bytes.
_STARTS = np.array([b not in b" \t\n\v\f\r\x1c\x1d\x1e\x1f\xc2" for b in range(256)])
_PRINTED = np.array([33 <= b <= 126 for b in range(256)])
_WIDE = np.isin(np.arange(256), _WIDE_BLANKS >> 16)

# The tokenizer also splits between a letter and the punctuation after it, so "word"
# and "word," share their encoding. Apostrophes can belong to a contraction.
_LETTERS = "".join(c for c in map(chr, range(0x530)) if c.isalpha())  # Latin, Greek, Cyrillic
_PLAIN_WORD = re.compile(f"( ?[{_LETTERS}]+)([{re.escape(string.punctuation.replace("'", ""))}]*)")
# How the vocabulary spells each byte. Line feeds part the words here.
_OTHERS = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_SPELLING = "".join(chr(256 + _OTHERS.index(b) if b in _OTHERS and b != ord("\n") else b) for b in range(256))
_TEXT_BYTES = 8 << 20  # texts whose words are looked up together


def _split(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """The words of all texts, each with the space before it, and the first word of each text.

    The list of first words ends with the number of words. A space before other white space
    or the end can belong to a longer run that the tokenizer keeps together, so it stays
    with the word before it. A single line feed between words stands alone.
    """
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    after = np.append(data[1:], np.frombuffer(b"   ", dtype=np.uint8))
    space = np.append(data == ord(" "), False)
    starts = space & _STARTS[after[:len(space)]]
    wide = np.flatnonzero(starts & _WIDE[after[:len(space)]])
    letter = after[wide].astype(np.int64) << 16 | after[wide + 1].astype(np.int64) << 8 | after[wide + 2]
    starts[wide[np.isin(letter, _WIDE_BLANKS)]] = False
    feeds = np.flatnonzero(data == ord("\n"))
    feeds = feeds[_PRINTED[data[feeds - 1]]]
    starts[feeds] = True
    starts[feeds[_PRINTED[after[feeds]]] + 1] = True
    starts[ends[1:] - 1] = False
    starts[ends[:-1]] = True
    places = np.flatnonzero(starts[:-1]).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(places), pa.py_buffer(np.append(places, np.int32(len(data)))), pa.py_buffer(data))
    return words, np.searchsorted(places, ends)


class MemoEncoder:
    """Encodes texts to id bytes; equal to ``encode(text, add_special_tokens=False)``.

    ``memo_entries`` bounds the memo; a full memo keeps the words of the texts at hand.
    Strings of special tokens inside a text are ordinary text.
    """

    def __init__(self, tokenizer_json: str, memo_entries: int = 1_000_000):
        # Spark already runs one worker per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._id_bytes = [i.to_bytes(4, "little") for i in range(self._tokenizer.get_vocab_size())]
        self._memo: dict[str, bytes] = {}
        self._endings: dict[str, bytes] = {"": b""}
        self._memo_entries = memo_entries

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype=ID_BYTES).tobytes()
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_letters(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words of letters, with or without a space before them, which are never split."""
        tokenize, id_bytes = self._tokenizer.model.tokenize, self._id_bytes
        spelled, _ = codecs.charmap_decode("\n".join(words).encode(), "strict", _SPELLING)
        if not words:
            return iter(())
        return (b"".join([id_bytes[token.id] for token in tokenize(word)]) for word in spelled.split("\n"))

    def _learn(self, words: list[str]) -> None:
        """Add new words to the memo."""
        memo, endings = self._memo, self._endings
        if len(endings) > self._memo_entries:
            endings.clear()
            endings[""] = b""
        stems = [match[1] if (match := _PLAIN_WORD.fullmatch(word)) else "" for word in words]
        other = [word for word, stem in zip(words, stems) if not stem]
        memo.update(zip(other, self._encode_plain(other)))
        new = [stem for stem in dict.fromkeys(stems) if stem and stem not in memo]
        memo.update(zip(new, self._encode_letters(new)))
        rest = [word[len(stem):] if stem else "" for word, stem in zip(words, stems)]
        new = [ending for ending in set(rest) if ending not in endings]
        endings.update(zip(new, self._encode_plain(new)))
        memo.update((word, memo[stem] + endings[ending]) for word, stem, ending in zip(words, stems, rest) if ending)

    def _encode_some(self, texts: pa.StringArray) -> Iterator[bytes]:
        words, firsts = _split(texts)
        words = words.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._memo.get, distinct))
        new = [word for word, word_ids in zip(distinct, ids) if word_ids is None]
        if new:
            self._learn(new)
            ids = list(map(self._memo.get, distinct))
        if len(self._memo) > self._memo_entries:
            self._memo = dict(zip(distinct, ids))
        _, places, data = pa.array(ids, pa.large_binary()).take(words.indices).buffers()
        places = np.frombuffer(places, dtype=np.int64)[firsts].tolist()
        data = memoryview(data or b"")
        return (bytes(data[a:b]) for a, b in zip(places, places[1:]))

    def encode_column(self, texts: pa.StringArray) -> Iterator[bytes]:
        """Ids of each text as bytes. A NULL or empty text has none."""
        texts = texts.fill_null("")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
        start = 0
        while start < len(texts):
            done = ends[start - 1] if start else 0
            end = max(int(np.searchsorted(ends, done + _TEXT_BYTES, "right")), start + 1)
            yield from self._encode_some(texts[start:end])
            start = end

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as bytes. An empty text has none."""
        return list(self.encode_column(pa.array(texts, pa.string())))


@lru_cache(maxsize=1)
def worker_encoder(tokenizer_json: str) -> MemoEncoder:
    """The encoder of this worker process, whose memo serves all tasks that run in it."""
    return MemoEncoder(tokenizer_json)


def tokenizer_source(path: str) -> str:
    """The tokenizer file's text, to be broadcast to the workers (a few megabytes)."""
    with open(path, encoding="utf-8") as file:
        return file.read()
