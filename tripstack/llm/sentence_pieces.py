"""Exact encoding with merge-type SentencePiece models, by longest matches and backtracking.

A merge-type model joins neighbouring symbols of a text, the best-scored pair first. A sequence of pieces is
the model's encoding exactly when no two neighbours in it would have been joined differently, that is, when
merging their joined text anew gives the same two pieces. So the encoder takes the longest piece that
fits, checks it against the piece before, goes on to shorter ones where they don't go together, and steps
back where none does. A text up to a given place has one encoding only, so a place that failed once is
marked in a bit field and never tried again.

Two characters that stand next to each other in no piece are never joined. Texts are therefore cut
between such characters, and every distinct part is encoded once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripstack.llm.tokens import PartCache
from tripstack.llm.words import bounded_slices, span_hashes, text_bytes
from tripstack.sources.tables import read_table

#: What the model writes for a space.
SPACE = "\u2581"
#: Neighbouring pieces whose check is remembered; then the memory starts anew.
CHECKED_PAIRS = 400_000


class PieceEncoder:
    """Encodes text columns as the SentencePiece library does, without begin and end ids."""

    def __init__(self, path: str):
        self.model = model = SentencePieceProcessor(model_file=path)
        if model.normalize(" a  b ") != f"{SPACE}{SPACE}a{SPACE}{SPACE}b{SPACE}":
            raise ValueError(f"the model changes texts before it encodes them: {path}")
        skip = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        ids = [i for i in range(model.get_piece_size()) if not any(f(i) for f in skip)]
        self._ids = {model.id_to_piece(i): i for i in ids}
        self._scores = {p: model.get_score(i) for p, i in self._ids.items()}
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._pieces: list[str] = []
        self._joined = np.zeros((256, 256), dtype=bool)  # last byte of a character, first byte of the next
        self._automaton = ahocorasick.Automaton()
        for piece in self._ids:
            if len(piece) == 1 or self.merge(piece) == [piece]:
                self._automaton.add_word(piece, len(self._pieces))
                self._pieces.append(piece)
            for x, y in pairwise(c.encode() for c in piece.replace(SPACE, " ")):
                self._joined[x[-1], y[0]] = True
        self._automaton.make_automaton()
        self._lengths = np.array([len(p) for p in self._pieces])
        self._piece_ids = np.array([self._ids[p] for p in self._pieces], np.uint32)
        self._shorter = {p: self._next_shorter(p) for p in self._pieces if len(p) > 1}
        self._pairs: dict[tuple[str, str], bool] = {}
        self.cache = PartCache()

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by the model's own rule: join the best-scored neighbours, the first of equals."""
        symbols = list(text)
        while True:
            best, at = None, -1
            for i, (a, b) in enumerate(pairwise(symbols)):
                score = self._scores.get(a + b)
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return symbols
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]

    def _fit(self, a: str, b: str) -> bool:
        """Whether the pieces ``a`` and ``b`` can be neighbours."""
        known = self._pairs.get((a, b))
        if known is None:
            if len(self._pairs) >= CHECKED_PAIRS:
                self._pairs.clear()
            known = self._pairs[a, b] = self.merge(a + b) == [a, b]
        return known

    def _next_shorter(self, piece: str) -> str:
        """The longest other piece that ``piece`` starts with; a single character always counts as one."""
        return next((piece[:n] for n in range(len(piece) - 1, 1, -1) if piece[:n] in self._automaton), piece[0])

    def pieces(self, part: str) -> list[str]:
        """The pieces of one part, of which every space is written as ``SPACE``."""
        longest = list(part)
        for end, number in self._automaton.iter(part):  # for each start, the longest piece comes last
            piece = self._pieces[number]
            longest[end + 1 - len(piece)] = piece
        failed = bytearray(len(part) // 8 + 1)
        path: list[str] = []
        at, piece = 0, longest[0]
        while at < len(part):
            end = at + len(piece)
            if not failed[end >> 3] >> (end & 7) & 1 and (not path or self._fit(path[-1], piece)):
                path.append(piece)
                at = end
                piece = longest[at] if at < len(part) else ""
                continue
            shorter = self._shorter.get(piece)
            while shorter is None:
                failed[at >> 3] |= 1 << (at & 7)
                piece = path.pop()
                at -= len(piece)
                shorter = self._shorter.get(piece)
            piece = shorter
        return path

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of parts, and where those of each part start and how many they are.

        Most parts are encoded by their longest pieces from left to right. One pass finds these for all parts,
        and only parts with neighbours that don't fit are searched further.
        """
        sizes = np.array([len(p) for p in parts])
        begins = np.cumsum(sizes + 1) - sizes - 1
        found = np.array(list(self._automaton.iter_long("\0".join(parts))), np.int64).reshape(-1, 2)
        number = found[:, 1]
        of = np.searchsorted(begins, found[:, 0], side="right") - 1
        good = np.bincount(of, self._lengths[number], minlength=len(parts)) == sizes
        inside = np.flatnonzero(of[1:] == of[:-1])
        n = len(self._pieces)
        codes, which = np.unique(number[inside] * n + number[inside + 1], return_inverse=True)
        fit = np.array([self._fit(self._pieces[c // n], self._pieces[c % n]) for c in codes.tolist()], dtype=bool)
        good[of[inside[~fit[which]]]] = False
        counts = np.bincount(of, minlength=len(parts)).astype(np.int32)
        starts = np.cumsum(counts) - counts
        more: list[int] = []
        for i in np.flatnonzero(~good).tolist():
            starts[i] = len(number) + len(more)
            for piece in self.pieces(parts[i]):
                known = self._ids.get(piece)
                more.extend([self._bytes[b] for b in piece.encode()] if known is None else [known])
            counts[i] = len(number) + len(more) - starts[i]
        return np.concatenate([self._piece_ids[number], np.array(more, np.uint32)]), starts, counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the bounds of each text's ids. A null text is empty."""
        texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), SPACE, " ")
        space, none = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
        texts = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(space, texts, none))
        data, bounds = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        first = np.ones(len(data), dtype=bool)
        first[1:] = ~self._joined[data[:-1], data[1:]] & (data[1:] & 0xC0 != 0x80)
        first[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(data))
        distinct, at, part = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        new = self.cache.missing(distinct)
        if len(new):
            raw = data.tobytes()
            spans = zip(starts[at[new]].tolist(), ends[at[new]].tolist(), strict=True)
            self.cache.add(distinct[new], *self._encode_parts([raw[s:e].decode().replace(" ", SPACE) for s, e in spans]))
        ids, total = self.cache.ids(distinct, part)
        return ids, total[np.searchsorted(starts, bounds)]


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a model file; a Python worker keeps it for later tasks."""
    return PieceEncoder(path)


def encode_and_decode(documents: DataFrame, model_file: str) -> DataFrame:
    """doc_id, n_tokens, ids (packed little-endian unsigned 32-bit) and the text that those ids decode to.

    Every text gets the model's begin and end ids; a null or empty text has no others. Repeated rows and
    null doc_ids are kept, other columns are not read, and an empty table gives no rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model_file)
        begin, end = (np.array([i], "<u4") for i in (encoder.model.bos_id(), encoder.model.eos_id()))
        try:
            for batch in batches:
                for rows in bounded_slices(batch, 4 << 20):
                    ids, bounds = encoder.encode(rows.column("text"))
                    parts = [np.concatenate([begin, ids[a:b], end]) for a, b in pairwise(bounds.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [
                            rows.column("doc_id"),
                            pa.array([len(p) for p in parts], pa.int64()),
                            pa.array([p.tobytes() for p in parts], pa.binary()),
                            pa.array([encoder.model.decode(p.tolist()) for p in parts], pa.string()),
                        ],
                        ["doc_id", "n_tokens", "ids", "decoded"],
                    )
        finally:
            encoder.cache.forget()

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids binary, decoded string")


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = encode_and_decode(read_table(spark, tables_dir, "documents"), model)
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
