"""Mining frequent phrases and scoring how strongly their parts belong together.

Frequent words get ids in order of frequency. A phrase of two words is a pair of such ids, and a phrase of
k words is a pair of frequent phrases of k - 1 words that overlap in all but one, so the same step finds
pairs, ranks the frequent ones anew, and goes on with their ids. Texts travel in slices of some megabytes.
A slice counts its pairs in square tiles of ids: a tile with many occurrences with one counter for each of
its pairs, all others by sorting. It then sends each distinct pair once, packed, to one of several groups,
where the slices' counts are added up; back come the ids of the frequent pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstack.llm.exchange import deal, slice_id
from tripstack.llm.stored import stored
from tripstack.llm.words import bounded_slices, mix, split_words
from tripstack.session import new_workspace
from tripstack.sources.tables import read_table

MOST_WORDS = 5
MIN_COUNT = 100
BEST = 2000
#: Bytes of text in a slice.
SLICE_BYTES = 4 << 20
#: Bytes of packed values that a group of the exchange should take.
GROUP_BYTES = 24 << 20

#: Sides of a tile of ids, and of the square of tiles that may have a counter for each pair.
TILE = 1024
TILES = 64
#: Marks a place without a frequent phrase.
NONE = np.uint32(0xFFFFFFFF)

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?", *range(10, 14)]] = True
_SEPARATOR = _BREAK.copy()
_SEPARATOR[[32, 9]] = True


def pack(values: np.ndarray) -> bytes:
    """Numbers as bytes: the first byte of each, then the second of each, and so on, which compresses well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes() if len(values) else b""


def unpack(packed: bytes, kind: type) -> np.ndarray:
    rows = np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(rows.T).view(kind).ravel()


def unpack_all(table: pa.Table, column: str, kind: type) -> tuple[np.ndarray, list[int]]:
    """The numbers of all rows one after another, and where each row's end."""
    parts = [unpack(p, kind) for p in table[column].to_pylist()]
    return np.concatenate([np.zeros(0, kind), *parts]), np.cumsum([len(p) for p in parts]).tolist()


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of ids, as ``left << 32 | right``, and how often each occurs."""
    codes = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
    near = np.flatnonzero((left < TILE * TILES) & (right < TILE * TILES))
    tile = (left[near] // TILE).astype(np.int64) * TILES + right[near] // TILE
    full = np.bincount(tile, minlength=TILES * TILES) >= TILE * TILE // 16
    dense = full[tile]
    values, counts = [], []
    for t in np.flatnonzero(full).tolist():
        at = near[dense][tile[dense] == t]
        cells = np.bincount(left[at] % TILE * np.int64(TILE) + right[at] % TILE, minlength=TILE * TILE)
        used = np.flatnonzero(cells)
        a, b = t // TILES * TILE + used // TILE, t % TILES * TILE + used % TILE
        values.append(a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64))
        counts.append(cells[used])
    rest = np.ones(len(codes), dtype=bool)
    rest[near[dense]] = False
    v, c = np.unique(codes[rest], return_counts=True)
    return np.concatenate([*values, v]), np.concatenate([*counts, c]).astype(np.uint32)


def without_gaps(places: np.ndarray) -> np.ndarray:
    """The same places with every run of ``NONE`` cut to one."""
    empty = places == NONE
    return places[~(empty & np.concatenate([[True], empty[:-1]]))] if len(places) else places


def slices_of_words(documents: DataFrame) -> DataFrame:
    """The words of some megabytes of text a row, with A to Z lower-cased.

    ``values`` are 64-bit hashes of the distinct words, each with its language, ``counts`` their occurrences, ``texts`` and
    ``sizes`` the words themselves; ``places`` gives the number of the word at each place, with ``NONE`` where a
    piece of text ends. ``langs`` counts all words.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            for rows in bounded_slices(batch, SLICE_BYTES):
                w = split_words(rows.column("text"), lower=True, separators=_SEPARATOR)
                if not len(w.hashes):
                    continue
                names, lang = np.unique(np.array(rows.column("lang").to_pylist(), object), return_inverse=True)
                marks = split_words(pa.array(names.tolist()), separators=np.zeros(256, bool))
                mark = np.zeros(len(names), np.uint64)  # an empty name has no hash
                mark[np.diff(marks.bounds) > 0] = marks.hashes
                lang_of = np.repeat(lang, np.diff(w.bounds))
                values, at, places = np.unique(mix(w.hashes ^ mix(mark + np.uint64(1))[lang_of]), return_index=True, return_inverse=True)
                breaks = np.flatnonzero(_BREAK[w.data])
                cut = np.searchsorted(breaks, w.starts[1:]) > np.searchsorted(breaks, w.ends[:-1])
                cut[w.bounds[(w.bounds > 0) & (w.bounds < len(w.hashes))] - 1] = True
                lower = np.where((w.data >= 65) & (w.data <= 90), w.data + 32, w.data).astype(np.uint8).tobytes()
                heads = [n.encode() + b"\t" for n in names]
                texts = [heads[k] + lower[a:b] for k, a, b in zip(lang_of[at].tolist(), w.starts[at].tolist(), w.ends[at].tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "slice": [slice_id(number)],
                        "langs": [[{"lang": n, "n": int(c)} for n, c in zip(names, np.bincount(lang_of, minlength=len(names)), strict=True)]],
                        "values": [pack(values)],
                        "counts": [pack(np.bincount(places).astype(np.uint32))],
                        "texts": [b"".join(texts)],
                        "sizes": [pack(np.array([len(t) for t in texts], np.uint32))],
                        "places": [pack(np.insert(places.astype(np.uint32), np.flatnonzero(cut) + 1, NONE))],
                    },
                    schema=schema,
                )
                number += 1

    schema = pa.schema(
        [("slice", pa.int64()), ("langs", pa.list_(pa.struct([("lang", pa.string()), ("n", pa.int64())])))]
        + [(c, pa.binary()) for c in ("values", "counts", "texts", "sizes", "places")]
    )
    lang = F.coalesce(F.col("lang"), F.lit("und")).alias("lang")
    return documents.select("text", lang).mapInArrow(
        split, "slice long, langs array<struct<lang:string,n:long>>, values binary, counts binary, texts binary, sizes binary, places binary"
    )


def _dealt(groups: int, name: int, values: np.ndarray, counts: np.ndarray, texts: tuple[np.ndarray, bytes] | None = None) -> pa.RecordBatch:
    """One row for every group that some of a slice's values go to."""
    order = np.arange(len(values))
    which, (rows,) = deal(values, groups, order)
    rows = [np.frombuffer(r, order.dtype) for r in rows]
    words, sizes = [b""] * len(which), [b""] * len(which)
    if texts is not None:
        size, raw = texts
        ends = np.cumsum(size, dtype=np.int64)
        spans = list(zip((ends - size).tolist(), ends.tolist(), strict=True))
        for k, mine in enumerate(rows):
            words[k] = b"".join([raw[a:b] for a, b in (spans[i] for i in mine.tolist())])
            sizes[k] = pack(size[mine])
    packed = [pack(values[r]) for r in rows], [pack(counts[r]) for r in rows], words, sizes
    columns = [pa.array(which), pa.array([name] * len(which), pa.int64()), *(pa.array(x, pa.binary()) for x in packed)]
    return pa.RecordBatch.from_arrays(columns, ["bucket", "slice", "v", "c", "texts", "sizes"])


_SENT = "bucket long, slice long, v binary, c binary, texts binary, sizes binary"


def send_words(slices: DataFrame, groups: int) -> DataFrame:
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                v, c, s = (unpack(row[k], t) for k, t in (("values", np.uint64), ("counts", np.uint32), ("sizes", np.uint32)))
                yield _dealt(groups, row["slice"], v, c, (s, row["texts"]))

    return slices.select("slice", "values", "counts", "texts", "sizes").mapInArrow(send, _SENT)


def send_pairs(slices: DataFrame, groups: int) -> DataFrame:
    """Every distinct pair of neighbouring ids of each slice, with its count."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, packed in zip(batch["slice"].to_pylist(), batch["places"].to_pylist(), strict=True):
                ids = unpack(packed, np.uint32)
                both = np.flatnonzero((ids[:-1] != NONE) & (ids[1:] != NONE))
                if len(both):
                    yield _dealt(groups, name, *count_pairs(ids[both], ids[both + 1]))

    return slices.select("slice", "places").mapInArrow(send, _SENT)


def frequent_values(sent: DataFrame, groups: int, min_count: int) -> DataFrame:
    """Add up the slices' counts and number the values with ``min_count`` or more, the most frequent first.

    Each slice gets a row with its frequent values and their ids. A row without a slice holds those of the whole
    group, with counts and texts. Ranks are taken within the groups and interleaved.
    """

    def count(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        (v, ends), (c, _), (size, _) = (unpack_all(table, x, t) for x, t in (("v", np.uint64), ("c", np.uint32), ("sizes", np.uint32)))
        values, at, which = np.unique(v, return_index=True, return_inverse=True)
        total = np.bincount(which, c).astype(np.int64)
        found = np.flatnonzero(total >= min_count)
        rank = np.argsort(np.lexsort((values[found], -total[found])))
        ids = np.full(len(values), NONE)
        ids[found] = rank * groups + key[0].as_py()
        mine, rows = ids[which], []
        for name, a, b in zip(table["slice"].to_pylist(), [0, *ends[:-1]], ends, strict=True):
            keep = mine[a:b] != NONE
            if keep.any():
                rows.append({"slice": name, "v": pack(v[a:b][keep]), "ids": pack(mine[a:b][keep])})
        texts = []
        if len(size):
            raw, stops = b"".join(table["texts"].to_pylist()), np.cumsum(size, dtype=np.int64)
            texts = [raw[stops[i] - size[i] : stops[i]].decode() for i in at[found].tolist()]
        if len(found):
            rows.append({"v": pack(values[found]), "ids": pack(ids[found]), "f": total[found].tolist(), "texts": texts})
        return pa.Table.from_pylist(rows, schema=schema)

    schema = pa.schema(
        [("slice", pa.int64()), ("v", pa.binary()), ("ids", pa.binary()), ("f", pa.list_(pa.int64())), ("texts", pa.list_(pa.string()))]
    )
    return sent.groupBy("bucket").applyInArrow(count, "slice long, v binary, ids binary, f array<long>, texts array<string>")


def replace_places(slices: DataFrame, found: DataFrame, words: bool) -> DataFrame:
    """The slices with the id of the frequent word, or pair of neighbours, at each place."""

    def replace(own: pa.Table, back: pa.Table) -> pa.Table:
        if not len(own) or not len(back):
            return pa.table({"slice": pa.array([], pa.int64()), "places": pa.array([], pa.binary())})
        (values, _), (ids, _) = unpack_all(back, "v", np.uint64), unpack_all(back, "ids", np.uint32)
        order = np.argsort(values)
        values, ids = values[order], ids[order]
        old, _ = unpack_all(own, "places", np.uint32)
        if words:
            keys, real = unpack_all(own, "values", np.uint64)[0], old != NONE
        else:
            real = (old[:-1] != NONE) & (old[1:] != NONE)
            keys = old[:-1][real].astype(np.uint64) << np.uint64(32) | old[1:][real]
        at = np.minimum(np.searchsorted(values, keys), len(values) - 1)
        new = np.where(values[at] == keys, ids[at], NONE)
        places = np.full(len(real), NONE)
        places[real] = new[old[real]] if words else new
        return pa.table({"slice": own["slice"], "places": pa.array([pack(without_gaps(places))], pa.binary())})

    own = slices.select("slice", "places", *(["values"] if words else []))
    back = found.where("slice IS NOT NULL").select("slice", "v", "ids")
    return own.groupBy("slice").cogroup(back.groupBy("slice")).applyInArrow(replace, "slice long, places binary")


def _unpacked(found: DataFrame) -> DataFrame:
    """One row for every frequent value: id, left, right, f, text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                v, ids = unpack(row["v"], np.uint64), unpack(row["ids"], np.uint32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids.astype(np.int64)), pa.array((v >> np.uint64(32)).astype(np.int64)),
                        pa.array((v & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(row["f"], pa.int64()),
                        pa.array(row["texts"] or [None] * len(v), pa.string()),
                    ],
                    ["id", "left", "right", "f", "text"],
                )

    packed = found.where("slice IS NULL").select("v", "ids", "f", "texts")
    return packed.mapInArrow(rows, "id long, left long, right long, f long, text string")


def _longer(found: DataFrame, shorter: DataFrame) -> DataFrame:
    """Phrases with the counts of all their beginnings (``heads``) and ends (``tails``), by length, from those one word shorter."""
    a = shorter.select(F.col("id").alias("left"), "lang", F.col("phrase").alias("begin"), F.col("heads").alias("h"))
    b = shorter.select(F.col("id").alias("right"), F.col("last").alias("last"), F.col("tails").alias("t"))
    f = F.array("f")
    return _unpacked(found).join(a, "left").join(b, "right").select(
        "id", "left", "right", "f", "lang", F.concat_ws(" ", "begin", "last").alias("phrase"), "last",
        F.concat("h", f).alias("heads"), F.concat("t", f).alias("tails"),
    )


def _weakest_cut(n: Column) -> Column:
    """The cut with the lowest score, the first of equals, in exact whole numbers."""
    size = F.size("heads")

    def cut(k: Column) -> Column:
        head, tail = F.element_at("heads", k), F.element_at("tails", size - k)
        whole = [x.cast("decimal(38,0)") for x in (F.col("f") * 1000, n, head, tail)]
        top, bottom = whole[0] * whole[1], whole[2] * whole[3]
        return F.struct(((top - top % bottom) / bottom).cast("long").alias("score"), k.alias("k"), head.alias("l"), tail.alias("r"))

    return F.array_min(F.transform(F.sequence(F.lit(1), size - 1), cut))


def phrase_scores(documents: DataFrame, folder: str, min_count: int = MIN_COUNT, best: int = BEST, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """The ``best`` phrases of two to ``MOST_WORDS`` words of every language: lang, rank, phrase, a, l, r, n, score.

    A phrase that occurs ``a`` times, at least ``min_count``, is cut in two where that gives the lowest score
    1000 * a * n / (l * r), rounded down; l and r count the two parts and n all words of the language. A phrase
    that occurs only inside a longer one is left out. A null language counts as ``und``. Null and empty texts have no
    words, repeated rows count each, other columns are not read, and an empty table gives no rows.
    """

    def groups(column: str, times: int) -> int:
        size = slices.agg(F.sum(F.octet_length(column))).first()[0] or 0
        return max(1, -(-size * times // group_bytes))

    slices = stored(slices_of_words(documents), f"{folder}/words")
    totals = slices.select(F.inline("langs")).groupBy("lang").agg(F.sum("n").alias("n"))
    n_groups = groups("values", 3)
    found = stored(frequent_values(send_words(slices, n_groups), n_groups, min_count), f"{folder}/found-1")
    name = F.substring_index("text", "\t", -1)
    phrases = _unpacked(found).select(
        "id", "f", F.expr("left(text, char_length(text) - char_length(substring_index(text, '\t', -1)) - 1)").alias("lang"),
        name.alias("phrase"), name.alias("last"), F.array("f").alias("heads"), F.array("f").alias("tails"),
    )
    candidates = []
    for words in range(2, MOST_WORDS + 1):
        slices = stored(replace_places(slices, found, words == 2), f"{folder}/places-{words}")
        n_groups = groups("places", 3)
        found = stored(frequent_values(send_pairs(slices, n_groups), n_groups, min_count), f"{folder}/found-{words}")
        shorter, phrases = phrases, stored(_longer(found, phrases), f"{folder}/phrases-{words}")
        if words > 2:
            part = phrases.select(F.explode(F.array("left", "right")).alias("id"), "f")
            candidates.append(shorter.join(part, ["id", "f"], "left_anti"))
    candidates.append(phrases)
    columns = ["lang", "phrase", "f", "heads", "tails"]
    every = candidates[0].select(*columns)
    for c in candidates[1:]:
        every = every.union(c.select(*columns))
    scored = every.join(totals, "lang").select("lang", "phrase", F.col("f").alias("a"), "n", _weakest_cut(F.col("n")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of every language of the documents."""
    return phrase_scores(read_table(spark, tables_dir, "documents"), new_workspace(spark, "phrases"))
