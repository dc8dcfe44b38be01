"""Remove passages that an earlier document already has, byte for byte.

A byte goes when a string of 50 bytes around it also starts in a document with a smaller id.

Sorting every suffix of a corpus would move each byte fifty times, so the sort is limited to
suffixes that can matter:

1. Every string of 50 bytes has an anchor: the string of 24 bytes in it with the smallest
   hash. Equal strings have equal anchors. Anchors are one position in fourteen; those that no
   other document has rule out all strings around them.
2. The text around the remaining anchors is sorted by the suffix that starts at the anchor.
   Tasks exchange front-coded sorted runs and merge them with loser trees that never compare a
   known prefix again. Contexts of one anchor end up side by side, where the smallest document
   with each 50-byte string is found.

A task settles what it can see by itself, and sends on one document per distinct string, so a
passage that very many documents share does not gather in one task.

Defined results: NULL and empty texts have no bytes; texts under 50 bytes lose nothing. Rows
that repeat an id count as one document and lose the same places.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.batches import RangeHasher, mixed, powers, text_bytes, text_slices
from kiln.llm.suffix_merge import front_coded, merged
from kiln.runtime import new_run_dir
from kiln.sources.tables import read_table

LENGTH = 50
ANCHOR = 24
REACH = LENGTH - ANCHOR
WIDTH = REACH + LENGTH
# Text whose anchors, and whose contexts, one task takes on.
BUCKET_BYTES = 12_000_000
# Text of the documents whose findings one task puts together.
PART_BYTES = 48_000_000
# Contexts, of whole anchors, that are compared at once.
SETTLED_TOGETHER = 20_000
# Spans up to this size in all are sent to every task; more are joined by a shuffle.
SENT_BYTES = 64_000_000
_OUTSIDE = 255  # never occurs in UTF-8

_BASE = np.uint64(0xD6E8FEB86659FD93)
_UP = powers(_BASE, WIDTH)
_DOWN = powers(np.uint64(pow(int(_BASE), -1, 1 << 64)), WIDTH)
_VALUES = np.random.default_rng(13).integers(1, 1 << 63, 256, dtype=np.uint64)


def anchors(data: np.ndarray, offsets: np.ndarray, hasher: RangeHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position, hash and text number of every anchor."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none.astype(np.uint64), none
    hasher.load(data)
    count = len(data) - ANCHOR + 1
    value = mixed((hasher.sums[ANCHOR:] - hasher.sums[:-ANCHOR]) * hasher.down[:count])
    # Leading bits of the hash with the position below them: the minimum over a window is its
    # first smallest hash. Doubling takes it over the next REACH + 1 positions.
    bits = np.uint64(count.bit_length())
    least, span = (value >> bits << bits) | np.arange(count, dtype=np.uint64), 1
    while span < REACH + 1:
        step = min(span, REACH + 1 - span)
        least = np.minimum(least[step:], least[:-step])
        span += step
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(least)]
    place = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    place = place[np.arange(len(least)) + LENGTH <= ends]
    found = place[np.diff(place, prepend=-1) != 0]
    return found, value[found], np.searchsorted(offsets, found, side="right") - 1


def _coded(values: np.ndarray) -> bytes:
    """Integers as bytes: the first byte of each, then the second, and so on. High bytes are
    mostly zero, so shuffles compress them well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _numbers(coded: bytes, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(coded, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _packed(keys: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """Each key with its rows of the other columns as bytes."""
    order = np.argsort(keys, kind="stable")
    keys, columns = keys[order], [c[order] for c in columns]
    cuts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else []
    for start, end in zip(cuts, [*cuts[1:], len(keys)]):
        yield int(keys[start]), *(c[start:end].tobytes() for c in columns)


def _by_part(doc: np.ndarray, parts: int, *columns: np.ndarray) -> pa.Table:
    """One row for each part of the documents, with what was found in them: ids as steps from one
    to the next, which are small, and the other columns."""
    order = np.lexsort((doc, doc % parts))
    doc, columns = doc[order], [c[order] for c in columns]
    cuts = [0, *(np.flatnonzero(np.diff(doc % parts)) + 1), len(doc)] if len(doc) else [0]
    rows = [
        (int(doc[a] % parts), _coded(np.diff(doc[a:b], prepend=0)), b"".join(_coded(c[a:b]) for c in columns))
        for a, b in pairwise(cuts)
    ]
    return pa.Table.from_batches([_batch(rows, ["part", "docs", "found"])])


def _batch(rows: Iterable[tuple], names: list[str]) -> pa.RecordBatch:
    columns = [*zip(*rows)] or [[] for _ in names]
    kinds = [pa.int64() if n in ("bucket", "part", "doc_id") else pa.binary() for n in names]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _shared_anchors(documents: DataFrame, buckets: int, parts: int) -> DataFrame:
    """``doc_id`` and ``marks``: hashes of the document's anchors that another document has."""

    def sets(bucket: np.ndarray, mark: np.ndarray, doc: np.ndarray) -> Iterator[tuple]:
        for b, marks, docs in _packed(bucket, mark, doc):
            yield b, marks, _coded(np.diff(np.frombuffer(docs, np.int64), prepend=0))

    def sent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, salt = RangeHasher(), 0
        for piece in text_slices(batches):
            _, value, text = anchors(*text_bytes(piece.column("text")), hasher)
            doc = piece.column("doc_id").to_numpy(zero_copy_only=False)[text]
            order = np.lexsort((doc, value))
            value, doc = value[order], doc[order]
            first = np.ones(len(value), bool)
            first[1:] = value[1:] != value[:-1]
            group = np.cumsum(first) - 1
            several = (np.maximum.reduceat(doc, np.flatnonzero(first)) > doc[first])[group] if len(doc) else first
            mark = (value & np.uint64(0xFFFFFFFF)).astype(np.uint32)
            bucket = ((value >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
            # In order of documents, ids take small steps, which shuffles compress well.
            once = np.flatnonzero(first)
            once = once[np.argsort(doc[once], kind="stable")]
            yield _batch(sets(bucket[once], mark[once], doc[once]), ["bucket", "marks", "docs"])
            # Known to be shared: these need no look by anyone else.
            salt += 1
            known = np.full(several.sum(), -1 - (int(doc[0]) + salt) % buckets if len(doc) else -1)
            yield _batch(sets(known, mark[several], doc[several]), ["bucket", "marks", "docs"])

    def met(table: pa.Table) -> pa.Table:
        mark = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint32)
        doc = np.concatenate([np.cumsum(_numbers(d)) for d in table["docs"].to_pylist()])
        if table["bucket"][0].as_py() >= 0:
            order = np.argsort(mark, kind="stable")
            mark, doc = mark[order], doc[order]
            equal = mark[1:] == mark[:-1]
            shared = np.concatenate((equal, [False])) | np.concatenate(([False], equal))
            mark, doc = mark[shared], doc[shared]
        return _by_part(doc, parts, mark)

    def whole(table: pa.Table) -> pa.Table:
        doc = np.concatenate([np.cumsum(_numbers(d)) for d in table["docs"].to_pylist()])
        mark = np.concatenate([_numbers(m, np.uint32) for m in table["found"].to_pylist()])
        return pa.Table.from_batches([_batch(_packed(doc, mark), ["doc_id", "marks"])])

    runs = documents.mapInArrow(sent, "bucket long, marks binary, docs binary")
    found = runs.groupBy("bucket").applyInArrow(met, "part long, docs binary, found binary")
    return found.groupBy("part").applyInArrow(whole, "doc_id long, marks binary")


def _union(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents and (start, end) rows of the union of spans; touching spans become one."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    if not len(doc):
        return doc, np.zeros((0, 2), np.int64)
    # Keep documents apart by shifting each beyond the one before.
    number = np.cumsum(np.concatenate(([0], doc[1:] != doc[:-1])))
    shift = number * (int(end.max()) + 2)
    reached = np.maximum.accumulate(end + shift)
    first = np.concatenate(([True], (start + shift)[1:] > reached[:-1]))
    last = np.concatenate((first[1:], [True]))
    return doc[first], np.stack([start[first], (reached - shift)[last]], 1)


def _repeated_spans(documents: DataFrame, marks: DataFrame, buckets: int, parts: int) -> DataFrame:
    """``doc_id`` and ``spans``: places whose 50-byte strings an earlier document has."""
    names = ["bucket", "shared", "rest", "docs", "places"]

    def contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, around = RangeHasher(), np.arange(WIDTH)
        # The suffix from the anchor on comes first, then the text before the anchor.
        around = np.where(around < LENGTH, around, around - WIDTH)
        for piece in text_slices(batches):
            data, offsets = text_bytes(piece.column("text"))
            place, value, text = anchors(data, offsets, hasher)
            known = [np.frombuffer(m, np.uint32) for m in piece.column("marks").to_pylist()]
            wanted = np.concatenate([m.astype(np.uint64) | np.uint64(k << 32) for k, m in enumerate(known)])
            used = np.isin((value & np.uint64(0xFFFFFFFF)) | (text.astype(np.uint64) << np.uint64(32)), wanted)
            place, value, text = place[used], value[used], text[used]
            if not len(place):
                continue
            spots = place[:, None] + around
            inside = (spots >= offsets[text][:, None]) & (spots < offsets[text + 1][:, None])
            rows = np.where(inside, data[np.clip(spots, 0, len(data) - 1)], _OUTSIDE).astype(np.uint8)
            doc, spot = piece.column("doc_id").to_numpy(zero_copy_only=False)[text], place - offsets[text]
            _, same = np.unique(np.ascontiguousarray(rows).view(f"V{WIDTH}").ravel(), return_inverse=True)
            order = np.lexsort((doc, same))
            rows, doc, spot, value, same = rows[order], doc[order], spot[order], value[order], same[order]
            size = (offsets[text + 1] - offsets[text])[order]
            owner = doc[np.searchsorted(same, same)]
            # Another document here has the same context and a smaller id.
            late = doc > owner
            start, end = np.maximum(spot - REACH, 0), np.minimum(spot + LENGTH, size)
            found, spans = _union(doc[late], start[late], end[late])
            yield _batch(
                ((-1 - d % buckets, b"", b"", np.int64(d).tobytes(), s) for d, s in _packed(found, spans)), names
            )
            bucket = ((value >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
            out = []
            for b in np.unique(bucket[~late]):
                own = ~late & (bucket == b)
                shared, rest = front_coded(rows[own])
                # Text, which this packs tighter than the shuffle's own fast compression.
                rest = pa.compress(rest, "zstd", asbytes=True)
                out.append((int(b), shared, rest, _coded(doc[own]), _coded(spot[own])))
            yield _batch(out, names)

    def settled(table: pa.Table) -> pa.Table:
        docs, places = table["docs"].to_pylist(), table["places"].to_pylist()
        if table["bucket"][0].as_py() < 0:
            doc = np.repeat(np.frombuffer(b"".join(docs), np.int64), [len(p) // 16 for p in places])
            spans = np.frombuffer(b"".join(places), np.int64).reshape(-1, 2)
            found, spans = _union(doc, spans[:, 0], spans[:, 1])
            return _by_part(found, parts, spans[:, 0], spans[:, 1])
        runs = [
            (shared, pa.decompress(rest, WIDTH * len(shared) - sum(shared), "zstd", asbytes=True))
            for shared, rest in zip(table["shared"].to_pylist(), table["rest"].to_pylist())
        ]
        docs, places = [*map(_numbers, docs)], [*map(_numbers, places)]
        # Number of each run's next string among the strings of all runs.
        number = np.cumsum([0, *map(len, docs)]).tolist()
        docs, places = np.concatenate(docs), np.concatenate(places)
        strings, origin, late = [], [], []

        def settle() -> None:
            if len(origin) > 1:
                late.append(_late_strings(strings, docs[origin], places[origin]))
            strings.clear()
            origin.clear()

        for run, shared, string in merged(runs, WIDTH):
            # Where another anchor begins, no string before it can equal one after it.
            if shared < ANCHOR and len(strings) >= SETTLED_TOGETHER:
                settle()
            strings.append(string)
            origin.append(number[run])
            number[run] += 1
        settle()
        doc, start = (np.concatenate([x[k] for x in late] or [np.zeros(0, np.int64)]) for k in (0, 1))
        found, spans = _union(doc, start, start + LENGTH)
        return _by_part(found, parts, spans[:, 0], spans[:, 1])

    marked = documents.join(marks, "doc_id").select("doc_id", "text", "marks")
    runs = marked.mapInArrow(contexts, "bucket long, shared binary, rest binary, docs binary, places binary")
    found = runs.groupBy("bucket").applyInArrow(settled, "part long, docs binary, found binary")
    return found.groupBy("part").applyInArrow(_whole_spans, "doc_id long, spans binary")


def _whole_spans(table: pa.Table) -> pa.Table:
    """One union of spans for each document, from what several tasks found."""
    doc = np.concatenate([np.cumsum(_numbers(d)) for d in table["docs"].to_pylist()])
    spans = table["found"].to_pylist()
    start = np.concatenate([_numbers(s[: len(s) // 2]) for s in spans])
    end = np.concatenate([_numbers(s[len(s) // 2 :]) for s in spans])
    return pa.Table.from_batches([_batch(_packed(*_union(doc, start, end)), ["doc_id", "spans"])])


def _late_strings(strings: list[bytes], doc: np.ndarray, spot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents and starts of the 50-byte strings in sorted contexts that a smaller document
    among them also has."""
    rows = np.frombuffer(b"".join(strings), np.uint8).reshape(-1, WIDTH)
    if (doc == doc[0]).all():
        return doc[:0], spot[:0]
    rows = np.concatenate((rows[:, LENGTH:], rows[:, :LENGTH]), 1)
    sums = np.zeros((len(rows), WIDTH + 1), np.uint64)
    np.cumsum(_VALUES[rows] * _UP, axis=1, out=sums[:, 1:])
    value = mixed((sums[:, LENGTH:] - sums[:, : REACH + 1]) * _DOWN[: REACH + 1]).ravel()
    outside = np.concatenate((np.zeros((len(rows), 1), int), np.cumsum(rows == _OUTSIDE, axis=1)), 1)
    whole = (outside[:, LENGTH:] == outside[:, : REACH + 1]).ravel()
    doc = np.repeat(doc, REACH + 1)[whole]
    start = (spot[:, None] - REACH + np.arange(REACH + 1)).ravel()[whole]
    order = np.lexsort((doc, value[whole]))
    value, doc, start = value[whole][order], doc[order], start[order]
    first = np.searchsorted(value, value)
    late = np.flatnonzero(doc > doc[first])
    # Equal hashes only name candidates; the strings themselves decide, eight bytes at a time.
    words = np.lib.stride_tricks.sliding_window_view(rows, 8, axis=1)
    place = (np.arange(len(rows))[:, None] * words.shape[1] + np.arange(REACH + 1)).ravel()[whole][order]
    at, other = place[late], place[first[late]]
    words = np.ascontiguousarray(words).view(np.uint64).ravel()
    for k in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        same = words[at + k] == words[other + k]
        if not same.all():
            late, at, other = late[same], at[same], other[same]
    return doc[late], start[late]


def without_repeats(documents: DataFrame) -> DataFrame:
    """Add ``kept`` (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans`` to ``doc_id`` and
    ``text`` of ``documents``. What is left may end inside a character, so it is binary."""
    texts = documents.select("doc_id", "text")
    known = texts.where("doc_id IS NOT NULL AND text IS NOT NULL")
    size = known.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets, parts = 1 + size // BUCKET_BYTES, 1 + size // PART_BYTES
    path = new_run_dir(documents.sparkSession, "repeated-spans")
    _repeated_spans(known, _shared_anchors(known, buckets, parts), buckets, parts).write.parquet(path)
    spans = documents.sparkSession.read.parquet(path)
    # Sixty bytes is about what a row takes beside its spans.
    if (spans.agg(F.sum(F.octet_length("spans") + 60)).first()[0] or 0) <= SENT_BYTES:
        spans = F.broadcast(spans)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in text_slices(batches):
            out = []
            for text, parts in zip(piece.column("text"), piece.column("spans").to_pylist()):
                text = (text.as_py() or "").encode()
                found = np.frombuffer(parts or b"", np.int64).reshape(-1, 2).clip(0, len(text))
                edges = [0, *found.ravel().tolist(), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((kept, len(text), len(text) - len(kept), len(found)))
            kinds = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*out), kinds)]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("text"), *columns],
                ["doc_id", "text", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    return texts.join(spans, "doc_id", "left").mapInArrow(
        cut, "doc_id long, text string, kept binary, n_bytes long, n_removed long, n_spans long"
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what is left."""
    left = without_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
