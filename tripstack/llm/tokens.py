"""Exact tokenizer output for whole texts, encoding each distinct part of a text once per worker.

Byte-level and word-end BPE tokenizers split a text before they merge symbols. They never join a
non-space with white space after it, nor a letter with punctuation or a digit after it, so a text may
be cut at those places and its parts encoded one by one. Parts are told apart by 64-bit hashes and
kept in a cache of bounded size until the task ends. A text that holds an added token of the vocabulary, such as ``<|endoftext|>``, is
encoded whole.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tripstack.llm.words import bounded_slices, span_hashes, text_bytes

#: Size at which a cache of encoded parts starts anew.
CACHE_BYTES = 48 << 20

#: White space on which text libraries disagree or that is not ASCII; texts that hold any are not cut.
_UNUSUAL_SPACE = re.compile(
    "[\\x1c-\\x1f\\x85\\xa0\\u1680\\u180e\\u2000-\\u200f\\u2028-\\u202f\\u205f-\\u2064\\u3000\\ufeff]"
)
_MAYBE_UNUSUAL = np.zeros(256, dtype=bool)  # first bytes of those characters in UTF-8
_MAYBE_UNUSUAL[[0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3, 0xEF]] = True

_SPACE, _LETTER, _OTHER, _WIDE = range(4)
_KIND = np.full(256, _OTHER, dtype=np.uint8)
_KIND[[32, *range(9, 14)]] = _SPACE
_KIND[[*range(65, 91), *range(97, 123)]] = _LETTER
_KIND[128:] = _WIDE


class PartCache:
    """Ids of text parts, found by the parts' 64-bit hashes, in sorted arrays of bounded size."""

    def __init__(self) -> None:
        self.forget()

    def forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)  # ascending
        self._from = np.zeros(0, np.int64)  # part i is _ids[_from[i]:_from[i] + _counts[i]]
        self._counts = np.zeros(0, np.int32)
        self._ids = np.zeros(0, np.uint32)

    def missing(self, keys: np.ndarray) -> np.ndarray:
        """Places in ``keys`` (ascending) of parts to add before :meth:`ids` is called for all of them."""
        if self._keys.nbytes + self._from.nbytes + self._counts.nbytes + self._ids.nbytes > CACHE_BYTES:
            self.forget()
        return np.flatnonzero(~np.isin(keys, self._keys, assume_unique=True))

    def add(self, keys: np.ndarray, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> None:
        """Add parts with new, ascending ``keys``; part i has the ids ``ids[starts[i]:starts[i] + counts[i]]``."""
        at = np.searchsorted(self._keys, keys)
        self._keys, self._from = np.insert(self._keys, at, keys), np.insert(self._from, at, starts + len(self._ids))
        self._counts, self._ids = np.insert(self._counts, at, counts), np.concatenate([self._ids, ids])

    def ids(self, keys: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the parts ``keys[parts]`` one after another, and the bounds of each part."""
        slots = np.searchsorted(self._keys, keys)[parts]
        source, counts = self._from[slots], self._counts[slots]
        bounds = np.concatenate([[0], np.cumsum(counts)])
        return self._ids[np.arange(bounds[-1]) + np.repeat(source - bounds[:-1], counts)], bounds


class CachedEncoder:
    """Encodes text columns as the vocabulary file says, adding no special tokens around a text."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._added = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._marks_end = bool(suffix)
        self._marks = np.zeros(self._tokenizer.get_vocab_size(), dtype=bool)
        for token, i in self._tokenizer.get_vocab().items():
            self._marks[i] = token.endswith(suffix) if suffix else token.startswith("\u0120")
        self.cache = PartCache()

    def _holders(self, raw: bytes, bounds: np.ndarray) -> set[int]:
        """Numbers of the texts that hold an added token."""
        found = set()
        for token in self._added:
            at = raw.find(token)
            while at >= 0:
                text = int(np.searchsorted(bounds, at, side="right")) - 1
                if at + len(token) <= bounds[text + 1]:
                    found.add(text)
                    at = raw.find(token, int(bounds[text + 1]))
                else:
                    at = raw.find(token, at + 1)
        return found

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some parts one after another, and the number of ids of each."""
        e = self._tokenizer.encode_batch([parts], is_pretokenized=True, add_special_tokens=False)[0]
        return np.array(e.ids, np.uint32), np.bincount(np.array(e.word_ids, np.int64), minlength=len(parts))

    def _encode_words(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for parts that are a space and letters, as one text, which is faster.

        Each such part has exactly one id that marks where a word starts or ends.
        """
        ids = np.array(self._tokenizer.encode_batch_fast(["".join(parts)], add_special_tokens=False)[0].ids, np.uint32)
        marks = np.flatnonzero(self._marks[ids])
        if len(marks) != len(parts):
            return self._encode_parts(parts)
        bounds = np.append(0, marks + 1) if self._marks_end else np.append(marks, len(ids))
        return ids, np.diff(bounds)

    def _remember(self, hashes: np.ndarray, parts: list[str]) -> None:
        """Encode parts that are not cached, given with their ascending hashes, and cache them."""
        words = [i for i, p in enumerate(parts) if p[0] == " " and p[1:].isalpha()]
        other = [i for i, p in enumerate(parts) if not (p[0] == " " and p[1:].isalpha())]
        counts, order, ids = np.zeros(len(parts), np.int32), [*words, *other], []
        for encode, which in ((self._encode_words, words), (self._encode_parts, other)):
            for at in range(0, len(which), 1000):
                some = which[at : at + 1000]
                new, counts[some] = encode([parts[i] for i in some])
                ids.append(new)
        starts = np.zeros(len(parts), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        self.cache.add(hashes, np.concatenate(ids), starts, counts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the bounds of each text's ids. A null text is empty."""
        data, bounds = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        kind = _KIND[data]
        first = np.ones(len(data), dtype=bool)
        first[1:] = ((kind[1:] == _SPACE) & (kind[:-1] != _SPACE)) | ((kind[1:] == _OTHER) & (kind[:-1] == _LETTER))
        first[bounds[:-1][np.diff(bounds) > 0]] = True
        for i in np.unique(np.searchsorted(bounds, np.flatnonzero(_MAYBE_UNUSUAL[data]), side="right") - 1):
            if _UNUSUAL_SPACE.search(data[bounds[i] : bounds[i + 1]].tobytes().decode()):
                first[bounds[i] + 1 : bounds[i + 1]] = False
        raw = data.tobytes()
        for i in self._holders(raw, bounds):
            first[bounds[i] + 1 : bounds[i + 1]] = False
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(data))
        distinct, at, part = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        new = self.cache.missing(distinct)
        if len(new):
            spans = zip(starts[at[new]].tolist(), ends[at[new]].tolist(), strict=True)
            self._remember(distinct[new], [raw[s:e].decode() for s, e in spans])
        ids, total = self.cache.ids(distinct, part)
        return ids, total[np.searchsorted(starts, bounds)]


@lru_cache(maxsize=2)
def encoder(path: str) -> CachedEncoder:
    """The encoder of a vocabulary file; a Python worker keeps its vocabulary for later tasks."""
    return CachedEncoder(path)


def encoded_documents(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[tuple[object, np.ndarray]]:
    """(doc_id, ids with ``end_id`` last) of every row, some megabytes of text at a time."""
    tokens = encoder(path)
    try:
        for batch in batches:
            for rows in bounded_slices(batch, 4 << 20):
                ids, bounds = tokens.encode(rows.column("text"))
                for i, doc_id in enumerate(rows.column("doc_id").to_pylist()):
                    yield doc_id, np.append(ids[bounds[i] : bounds[i + 1]], np.uint32(end_id))
    finally:
        tokens.cache.forget()


def crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, dtype="<u4"))
