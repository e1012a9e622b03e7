"""Cut passages that an earlier document already holds, with a family of suffix arrays.

The unit is the window of 50 bytes: a window that also starts in a document
with a smaller key is removed. Suffixes are sampled: of the 16-byte strings in
a window, the one with the least hash marks it, so equal windows are marked at
the same offset and it suffices to keep the suffixes that start at marks.

The index is a family of sorted arrays whose sizes are powers of two times a
batch. A new batch is sorted, scanned against all arrays for marks that both
have, and merged with the arrays of its own size, like a carry in binary
counting; so each suffix is rewritten only a logarithmic number of times.

Marks that several documents have are then looked up in the texts, and the
windows around them are compared. The windows of a mark that very many places
have, such as a common phrase, are dealt out by their own hash instead.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.llm.common import materialise, table
from plantpulse.llm.textscan import mix, raw
from plantpulse.session import ship_package

WINDOW = 50
MARK = 16  # bytes that are hashed to choose the marks
SPAN = WINDOW - MARK  # furthest start of a mark's window before the mark
BATCHES = 2
PART_BYTES = 12 << 20  # text per part of the documents and of the arrays
CROWD = 1 << 16  # places with the same mark that are compared in one group at most
SHARED = np.iinfo(np.int64).min  # owner of a mark that several documents have

_SEGMENT = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_UP = np.cumprod(np.append(np.uint64(1), np.full(_SEGMENT + WINDOW, _BASE, np.uint64)))
_DOWN = np.cumprod(np.append(np.uint64(1), np.full(_SEGMENT + WINDOW, pow(_BASE, -1, 1 << 64), np.uint64)))


def _extreme(best: Callable, x: np.ndarray, width: int) -> np.ndarray:
    """Least or greatest of every ``width`` neighbours."""
    out, done = x, 1
    while 2 * done <= width:
        out, done = best(out[:-done], out[done:]), 2 * done
    n = len(x) - width + 1
    return best(out[:n], out[width - done:width - done + n])


def marks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Marks of all texts: (hash, text, position in ``data``). Texts shorter than a window have none."""
    found, hashes = [], []
    for low in range(0, len(data) - WINDOW + 1, _SEGMENT - WINDOW):
        part = data[low:low + _SEGMENT]
        if len(part) < WINDOW:
            break
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[part] * _UP[:len(part)])))
        value = mix((total[MARK:] - total[:-MARK]) * _DOWN[:len(part) - MARK + 1])
        least = _extreme(np.minimum, value, SPAN + 1)  # of each window
        edge = np.zeros(SPAN, np.uint64)
        chosen = _extreme(np.maximum, np.concatenate((edge, least, edge)), SPAN + 1) == value
        at = np.flatnonzero(chosen)
        found.append(at + low)
        hashes.append(value[at])
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    at, first = np.unique(np.concatenate(found), return_index=True)
    text = np.searchsorted(offsets, at, "right") - 1
    inside = (at + MARK <= offsets[text + 1]) & (offsets[text + 1] - offsets[text] >= WINDOW)
    return np.concatenate(hashes)[first][inside], text[inside], at[inside]


_ZSTD = pa.Codec("zstd", 3)


def _pack(x: np.ndarray) -> bytes:
    """Compressed bytes of an array; Spark's own compression gains little on such columns."""
    return x.nbytes.to_bytes(8, "little") + _ZSTD.compress(np.ascontiguousarray(x), asbytes=True)


def _open(packed: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(_ZSTD.decompress(packed[8:], int.from_bytes(packed[:8], "little")), kind)


def _dealt(kind: int, by: np.ndarray, parts: int, *columns: np.ndarray) -> Iterator[tuple]:
    """Cut columns into one row of packed arrays for each part."""
    part = by % by.dtype.type(parts)
    order = np.argsort(part, kind="stable")
    ends = np.searchsorted(part[order], np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(ends)):
        yield kind, int(p), *(_pack(c[order[ends[p]:ends[p + 1]]]) for c in columns)


_ARRAYS = "kind int, part long, keys binary, owners binary"


def _rows(rows: list[tuple], schema: str = _ARRAYS) -> pa.Table:
    names = [f.split()[0] for f in schema.split(", ")]
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.table([pa.array(c, types[f.split()[1]]) for c, f in zip(columns, schema.split(", "), strict=True)], names)


def _unpack(column: pa.ChunkedArray, kind: type = np.int64) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(_open(x, kind) for x in column.to_pylist())])


def _sorted_run(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by mark: (marks once each, owner or SHARED, whether each given row's mark is shared)."""
    order = np.argsort(keys, kind="stable")
    keys, owners = keys[order], owners[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    if not len(first):
        return keys, owners, np.zeros(0, bool)
    several = np.minimum.reduceat(owners, first) != np.maximum.reduceat(owners, first)
    several |= owners[first] == SHARED
    shared = np.zeros(len(keys), bool)
    shared[order] = np.repeat(several, np.diff(np.append(first, len(keys))))
    return keys[first], np.where(several, SHARED, owners[first]), shared


# Kinds of rows that pass between the steps.
_NEW, _MATCH, _ARRAY = 0, 1, 2


def _batch_suffixes(docs: DataFrame, parts: int) -> DataFrame:
    """Sorted suffixes of a batch, a run per piece of text; marks that repeat in it are matches already."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = raw(batch.column(1))
            keys, text, _ = marks(data, offsets)
            owners = batch.column(0).to_numpy()[text]
            run, owner, shared = _sorted_run(keys, owners)
            rows = [*_dealt(_NEW, run, parts, run, owner), *_dealt(_MATCH, owners[shared], parts, keys[shared], owners[shared])]
            yield from _rows(rows).to_batches()

    return docs.mapInArrow(sort, _ARRAYS)


class SuffixFamily:
    """Suffix arrays of all documents so far, in sizes that double; ``matches`` has the marks found twice.

    A match is a mark and a document that has it, for marks of several
    documents. The order in which documents arrive doesn't matter.
    """

    def __init__(self, parts: int) -> None:
        self.parts = parts
        self.arrays: list[tuple[int, DataFrame]] = []  # (batches in it, rows), largest first
        self.matches: list[DataFrame] = []

    def add(self, docs: DataFrame, last: bool = False) -> None:
        """Scan a batch (key, text) against all arrays and merge it in; after the last one, only scan."""
        size, carried = 1, 0
        while carried < len(self.arrays) and self.arrays[-1 - carried][0] == size:
            size, carried = 2 * size, carried + 1
        stays = len(self.arrays) - carried
        rows = _batch_suffixes(docs, self.parts)
        for i, (_, array) in enumerate(self.arrays):
            rows = rows.unionByName(array.withColumn("kind", F.lit(_ARRAY + (i >= stays))))
        parts = self.parts

        def scan(part: pa.Table) -> pa.Table:
            kind = part["kind"].to_numpy()
            of = lambda k: (_unpack(part.filter(pa.array(kind == k))["keys"], np.uint64), _unpack(part.filter(pa.array(kind == k))["owners"]))
            out = [(_MATCH, part["part"][0].as_py(), k, o) for k, o in zip(*(part.filter(pa.array(kind == _MATCH))[c].to_pylist()
                                                                          for c in ("keys", "owners")), strict=True)]
            keys, owners = of(_NEW)
            new, owner, shared = _sorted_run(keys, owners)
            found_keys, found_owners = [keys[shared]], [owners[shared]]
            merged = [(new, owner)]
            for row in np.flatnonzero(kind >= _ARRAY):
                old, had = (_open(part[c][row].as_py(), t) for c, t in (("keys", np.uint64), ("owners", np.int64)))
                at = np.minimum(np.searchsorted(old, new), max(len(old) - 1, 0))
                both = old[at] == new if len(old) else np.zeros(len(new), bool)
                found_keys += [new[both], new[both]]
                found_owners += [owner[both], had[at[both]]]
                if kind[row] > _ARRAY:
                    merged.append((old, had))
            match, whose = np.concatenate(found_keys), np.concatenate(found_owners)
            some = whose != SHARED  # their documents were told before
            out += _dealt(_MATCH, whose[some], parts, match[some], whose[some])
            if not last:
                array, owner, _ = _sorted_run(*(np.concatenate(x) for x in zip(*merged, strict=True)))
                out.append((_ARRAY, part["part"][0].as_py(), _pack(array), _pack(owner)))
            return _rows(out)

        found = materialise(rows.groupBy("part").applyInArrow(scan, _ARRAYS), "suffix-arrays")
        self.matches.append(found.filter(F.col("kind") == _MATCH).drop("kind"))
        self.arrays = self.arrays[:stays] if last else [*self.arrays[:stays], (size, found.filter(F.col("kind") == _ARRAY))]


def _ordered(texts: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts by key, their keys, and where each key's first text starts; texts that repeat a key lie together."""
    texts = texts.sort_by([("key", "ascending"), ("text", "ascending")])
    column = texts["text"].cast(pa.large_string()).combine_chunks()
    return column, texts["key"].to_numpy(), np.searchsorted(texts["key"].to_numpy(), texts["key"].to_numpy())


_AROUND = "part long, keys binary, owners binary, at binary, low binary, high binary, texts binary"
_SPANS = "part long, owners binary, start binary, end binary"
_WIDTH = 2 * SPAN + MARK


def _crowded(matches: DataFrame, crowd: int) -> np.ndarray:
    """Marks with more than ``crowd`` matches, sorted. Of each million matches, marks with fewer than 4 don't count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for packed in itertools.chain((x for batch in batches for x in batch.column(0)), [None]):
            if packed is not None:
                held.append(_open(packed.as_py(), np.uint64))
                size += len(held[-1])
            if held and (packed is None or size > 1 << 20):
                mark, n = np.unique(np.concatenate(held), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(mark[n > 3].view(np.int64)), pa.array(n[n > 3])], ["mark", "n"])
                held, size = [], 0

    found = matches.select("keys").mapInArrow(count, "mark long, n long").groupBy("mark").agg(F.sum("n").alias("n"))
    return np.sort(found.filter(F.col("n") > crowd).select("mark").toArrow()["mark"].to_numpy().view(np.uint64))


def _window_hashes(texts: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows in surroundings of marks, in order: (row, start in the surroundings, hash)."""
    total = np.cumsum(_BYTES[texts] * _UP[:_WIDTH], axis=1)
    total = np.concatenate((np.zeros((len(texts), 1), np.uint64), total), axis=1)
    value = mix((total[:, WINDOW:] - total[:, :-WINDOW]) * _DOWN[:SPAN + 1])
    start = np.arange(SPAN + 1)
    row, place = np.nonzero((start >= SPAN - low[:, None]) & (start + WINDOW <= SPAN + high[:, None]))
    return row, place, value[row, place]


def _least_owners(value: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each row the smallest owner among the rows of the same value."""
    by = np.argsort(value, kind="stable")
    first = np.flatnonzero(np.append(True, value[by][1:] != value[by][:-1])[:len(by)])
    out = owners.copy()
    if len(by):
        out[by] = np.repeat(np.minimum.reduceat(owners[by], first), np.diff(np.append(first, len(by))))
    return out


def _runs(row: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of neighbouring places in the same row; both are sorted."""
    new = np.append(True, (row[1:] != row[:-1]) | (place[1:] > place[:-1] + 1))[:len(row)]
    return np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True)[:len(row)])


def _crowded_windows(parts: int, view: np.ndarray, owner: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[tuple]:
    """Windows around crowded marks, dealt by their hash: of each only the places in the first document here.

    In the others it is a repeat already.
    """
    row, place, value = _window_hashes(view, low, high)
    later = owner[row] > _least_owners(value, owner[row])
    start = at[row] - SPAN + place
    first, last = _runs(row[later], place[later])
    begin, whose = start[later][first], owner[row][later][first]
    columns = (value[later][first], whose, begin, np.zeros(len(first), np.int64), start[later][last] + WINDOW - begin)
    none = _pack(np.zeros(0, np.uint8))
    out = [(-1 - p, *rest, none) for _, p, *rest in _dealt(0, whose, parts, *columns)]
    value, whose, start = value[~later], owner[row][~later], start[~later]
    zero = np.zeros(len(value), np.int64)
    return out + [(parts + p, *rest, none) for _, p, *rest in _dealt(0, value, parts, value, whose, start, zero, zero + WINDOW)]


def _surroundings(parts: int, crowded: np.ndarray) -> Callable:
    """Cut out the bytes around matched marks, up to the ends of all windows with the mark.

    If documents of one part have the same surroundings, only the first must be
    compared with other parts; in the others every window is a repeat. Those are
    passed on as rows without texts.
    """

    def cut(texts: pa.Table, matches: pa.Table) -> pa.Table:
        if not len(texts) or not len(matches):
            return _rows([], _AROUND)
        column, keys, first = _ordered(texts)
        data, offsets = raw(column)
        mark, text, at = marks(data, offsets)
        wanted = np.unique(mix(_unpack(matches["owners"]).view(np.uint64)) ^ _unpack(matches["keys"], np.uint64))
        own = mix(keys[text].astype(np.int64).view(np.uint64)) ^ mark
        some = wanted[np.minimum(np.searchsorted(wanted, own), len(wanted) - 1)] == own
        mark, text, at = mark[some], text[some], at[some]
        low, high = np.minimum(SPAN, at - offsets[text]), np.minimum(SPAN + MARK, offsets[text + 1] - at)
        padded = np.concatenate((np.zeros(SPAN, np.uint8), data, np.zeros(SPAN + MARK, np.uint8)))
        out = []
        owner, place = keys[text].astype(np.int64), at - offsets[first[text]]
        crowd = np.isin(mark, crowded)
        for some in np.array_split(np.flatnonzero(crowd), np.count_nonzero(crowd) // (1 << 14) + 1):
            view = np.lib.stride_tricks.sliding_window_view(padded, _WIDTH)[at[some]]
            out += _crowded_windows(parts, view, owner[some], place[some], low[some], high[some])
        mark, at, low, high, owner, place = (x[~crowd] for x in (mark, at, low, high, owner, place))
        for begin in range(0, len(at), 1 << 17):
            part = slice(begin, begin + (1 << 17))
            view = np.lib.stride_tricks.sliding_window_view(padded, _WIDTH)[at[part]]
            column_at = np.arange(_WIDTH)
            view = np.where((column_at >= SPAN - low[part, None]) & (column_at < SPAN + high[part, None]), view, 0).astype(np.uint8)
            same = mix(mark[part] + mix((low[part] << 8 | high[part]).astype(np.uint64)))
            for i in range(0, _WIDTH, 8):
                word = np.zeros((len(view), 8), np.uint8)
                word[:, :min(8, _WIDTH - i)] = view[:, i:i + 8]
                same = mix(same + word.view(np.uint64)[:, 0])
            order = np.lexsort((owner[part], same))
            group = np.append(True, same[order][1:] != same[order][:-1])
            least = owner[part][order][np.flatnonzero(group)][np.cumsum(group) - 1]
            later = np.zeros(len(view), bool)
            later[order] = owner[part][order] > least
            full = later & (low[part] + high[part] >= WINDOW)
            columns = (mark[part], owner[part], place[part], low[part].astype(np.int64), high[part].astype(np.int64))
            out += [(-1 - p, *rest, _pack(np.zeros(0, np.uint8))) for _, p, *rest in _dealt(0, columns[1][full], parts, *(c[full] for c in columns))]
            rows = np.flatnonzero(~later)
            part_of = mark[part][rows] % np.uint64(parts)
            for p in np.unique(part_of):
                chosen = rows[part_of == p]
                out.append((int(p), *(_pack(c[chosen]) for c in columns), _pack(view[chosen])))
        return _rows(out, _AROUND)

    return cut


def _repeated_windows(parts: int) -> Callable:
    """Windows around the same mark that a document with a smaller key has too: spans by document."""

    def compare(around: pa.Table) -> pa.Table:
        part = around["part"][0].as_py()
        mark = _unpack(around["keys"], np.uint64)
        owner, at, low, high = (_unpack(around[c]) for c in ("owners", "at", "low", "high"))
        if part < 0:
            return _rows([(-1 - part, _pack(owner), _pack(at - low), _pack(at + high))], _SPANS)
        if part >= parts:  # windows by their own hash
            repeat = owner > _least_owners(mark, owner)
            owner, at = owner[repeat], at[repeat]
            order = np.lexsort((at, owner))
            owner, at = owner[order], at[order]
            first, last = _runs(owner, at)
            return _rows([x[1:] for x in _dealt(0, owner[first], parts, owner[first], at[first], at[last] + WINDOW)], _SPANS)
        texts = _unpack(around["texts"], np.uint8).reshape(-1, _WIDTH)
        out = []
        order = np.argsort(mark, kind="stable")
        groups = np.flatnonzero(np.append(True, mark[order][1:] != mark[order][:-1]))
        cuts = np.unique(np.searchsorted(groups, np.arange(1 << 16, len(order), 1 << 16)))
        ends = groups[cuts[cuts < len(groups)]]  # some 65,536 rows at a time, whole marks
        for begin, end in zip([0, *ends], [*ends, len(order)], strict=True):
            some = order[begin:end]
            if not len(some):
                continue
            row, place, value = _window_hashes(texts[some], low[some], high[some])
            repeat = owner[some][row] > _least_owners(value, owner[some][row])
            row, place = row[repeat], place[repeat]
            new, stop = _runs(row, place)
            origin = at[some] - SPAN
            out += [x[1:] for x in _dealt(0, owner[some][row[new]], parts, owner[some][row[new]], origin[row[new]] + place[new],
                                          origin[row[stop]] + place[stop] + WINDOW)]
        return _rows(out, _SPANS)

    return compare


def _cut_texts(texts: pa.Table, spans: pa.Table) -> pa.Table:
    """Remove the spans from the texts of a part."""
    column, keys, first = _ordered(texts)
    data, offsets = raw(column)
    owner, start, end = (_unpack(spans[c]) for c in ("owners", "start", "end"))
    order = np.argsort(owner, kind="stable")
    owner, start, end = owner[order], start[order], end[order]
    since, until = np.searchsorted(owner, keys), np.searchsorted(owner, keys, "right")
    rows = []
    for i, key in enumerate(keys):
        text = data[offsets[i]:offsets[i + 1]]
        base = offsets[i] - offsets[first[i]]
        step = np.zeros(len(text) + 1, np.int32)
        np.add.at(step, np.clip(start[since[i]:until[i]] - base, 0, len(text)), 1)
        np.add.at(step, np.clip(end[since[i]:until[i]] - base, 0, len(text)), -1)
        gone = np.cumsum(step[:-1]) > 0
        runs = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
        rows.append((key, len(text), np.count_nonzero(gone), runs, text[~gone].tobytes()))
    return _rows(rows, _RESULT)


_RESULT = "key long, n_bytes long, n_removed long, n_spans long, kept binary"


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", batches: int = BATCHES,
                   crowd: int = CROWD) -> DataFrame:
    """Texts without the bytes of 50-byte strings that also start in a document with a smaller key.

    Returns (key, n_bytes, n_removed, n_spans, kept) for every row. Texts are
    taken as UTF-8 bytes and a cut may fall inside a character, so ``kept`` is
    binary. Strings are judged on the input, not on what is left of it. ``key``
    is an integer; ``batches`` is the number of steps in which the index is
    built, ``crowd`` the number of places with one mark that are compared in one
    group. A null text is empty. Rows with a null key stay whole and count for
    no other; rows that repeat a key are parts of one document.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // PART_BYTES) | 1  # odd, so that keys with a common factor spread too
    known = texts.filter("key is not null").withColumn("part", F.pmod("key", F.lit(parts)))
    family = SuffixFamily(parts)
    for i in range(batches):
        batch = known.filter(F.pmod(F.xxhash64("key"), F.lit(batches)) == i)
        family.add(batch.select("key", "text"), last=i == batches - 1)
    matches = functools.reduce(DataFrame.unionByName, family.matches)
    around = known.groupBy("part").cogroup(matches.groupBy("part")).applyInArrow(_surroundings(parts, _crowded(matches, crowd)), _AROUND)
    spans = materialise(around.groupBy("part").applyInArrow(_repeated_windows(parts), _SPANS), "repeated-spans")
    cut = known.groupBy("part").cogroup(spans.groupBy("part")).applyInArrow(_cut_texts, _RESULT)
    none = F.lit(0).cast("long")
    unnamed = texts.filter("key is null").select("key", F.octet_length("text").cast("long").alias("n_bytes"), none.alias("n_removed"),
                                                 none.alias("n_spans"), F.encode("text", "UTF-8").alias("kept"))
    return cut.unionByName(unnamed).withColumnRenamed("key", key)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, and the digest of what remains."""
    return remove_repeats(table(spark, folder, "documents")) \
        .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
