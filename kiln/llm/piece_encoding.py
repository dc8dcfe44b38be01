"""Token ids of SentencePiece vocabularies by a streaming Viterbi search, and back to text.

The best segmentation maximises the sum of piece scores. The search keeps scores and back
pointers for a window of a few times the longest piece only. It commits ids up to the latest
boundary that every path that can still win goes through, and goes on from there, so its
memory does not grow with the text.

In most vocabularies no piece runs on from a letter into a space, so every path goes through
the boundary before a space. Such stretches are independent of each other: a batch of texts is
cut into them at once, and each different one is segmented once. Short ones go through the
search side by side, long ones through the window one by one.

Scores: log-probabilities are used as they are. Vocabularies built by merges store a piece's
rank instead; ranks are read as frequencies by Zipf's law, log P = -log(rank + 10).

Encoding loses nothing: characters without a piece become byte pieces, and so does the
character that stands for a space (U+2581) when a text holds it. NULL and empty texts have no
ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType

from kiln.llm.batches import mixed, powers, text_bytes, text_slices
from kiln.runtime import bound_batches
from kiln.sources.tables import read_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Larger slices repeat more of their words, but the arrays of a slice take many times its size.
SLICE_BYTES = 2 << 20
# Stretches up to this size are segmented many at a time, longer ones by themselves.
SHORT_BYTES = 64
TOGETHER = 4096
REMEMBERED_HEADS = 20_000

_NEVER = float("-inf")
_HEAD = 5
# Score of a character that no piece covers and that becomes byte pieces.
_BYTES_SCORE = -30.0

_BASE = np.uint64(0xD6E8FEB86659FD93)
_UP = powers(_BASE, SHORT_BYTES + 1)
_VALUES = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64)
_SLOT_BITS = 18
_SLOT_SHIFT = np.uint64(64 - _SLOT_BITS)


def _hashed(rows: np.ndarray) -> np.ndarray:
    """Hashes of every prefix of the byte strings that the columns of ``rows`` hold."""
    hashes = np.zeros((len(rows) + 1, rows.shape[1]), np.uint64)
    for k, row in enumerate(rows):
        hashes[k + 1] = hashes[k] * _BASE + _VALUES[row]
    return hashes


class PieceVocabulary:
    """Pieces and scores of one model file."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        given = [model.get_score(i) for i in range(size)]
        # Merge ranks are whole numbers, log-probabilities are not.
        ranked = all(score == int(score) for score in given)
        self.pieces: dict[str, tuple[int, float]] = {}
        self.bytes = np.zeros(256, np.int32)
        decoded: list[bytes] = []
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                decoded.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                decoded.append(b"")
            else:
                self.pieces[piece] = (i, -float(np.log(10 + abs(given[i]))) if ranked else given[i])
                decoded.append(piece.replace(SPACE, " ").encode())
        self.letters = np.frombuffer(b"".join(decoded), np.uint8)
        self.sizes = np.array([*map(len, decoded)])
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.longest = max(map(len, self.pieces))
        self.cut_at_spaces = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.pieces)
        self.cut_at_lines = self.cut_at_spaces and not any("\n" in p and len(p) > 1 for p in self.pieces)
        # First characters of the pieces that are longer, and the short pieces by head.
        self.going_on = {p[:_HEAD] for p in self.pieces if len(p) > _HEAD}
        self.heads: dict[str, list[tuple[int, int, float]]] = {}
        # Hashes of the pieces' bytes in order, with their ids and scores; the last entry is no piece.
        written = {p.replace(SPACE, " ").encode(): known for p, known in self.pieces.items()}
        self.widest = max(map(len, written))
        hashes = mixed(np.array([_hashed(np.frombuffer(p, np.uint8)[:, None])[-1, 0] for p in written]))
        order = np.argsort(hashes)
        self.keys = np.append(hashes[order], np.uint64((1 << 64) - 1))
        self.ids = np.append(np.array([i for i, _ in written.values()], np.int32)[order], np.int32(-1))
        self.gains = np.append(np.array([gain for _, gain in written.values()])[order], _NEVER)
        # Place of the first key with each value of the leading bits, and how many share one.
        slots, first, counts = np.unique(self.keys[:-1] >> _SLOT_SHIFT, return_index=True, return_counts=True)
        self.places = np.full(1 << _SLOT_BITS, -1, np.int32)
        self.places[slots] = first
        self.crowded = int(counts.max())

    def _starting(self, head: str) -> list[tuple[int, int, float]]:
        """Length, id and score of each piece that ``head`` starts with."""
        found = [(k, *self.pieces[head[:k]]) for k in range(1, len(head) + 1) if head[:k] in self.pieces]
        if len(self.heads) < REMEMBERED_HEADS:
            self.heads[head] = found
        return found

    def segment(self, text: str) -> Iterator[int]:
        """Ids of the best segmentation of ``text``, whose spaces are written as U+2581."""
        longest, done, width, heads = self.longest, 0, 4 * self.longest, self.heads
        while done < len(text):
            window = text[done : done + width]
            size = len(window)
            scores, starts, ids = [0.0] + [_NEVER] * size, [0] * (size + 1), [-1] * (size + 1)
            for start in range(size):
                score = scores[start]
                head = window[start : start + _HEAD]
                for length, piece, gain in heads.get(head) or self._starting(head):
                    end = start + length
                    if score + gain > scores[end]:
                        scores[end], starts[end], ids[end] = score + gain, start, piece
                if head in self.going_on:
                    for end in range(start + _HEAD + 1, min(start + longest, size) + 1):
                        known = self.pieces.get(window[start:end])
                        if known and score + known[1] > scores[end]:
                            scores[end], starts[end], ids[end] = score + known[1], start, known[0]
                if scores[start + 1] == _NEVER:
                    scores[start + 1], starts[start + 1] = score + _BYTES_SCORE, start
            shared = size
            if done + size < len(text):
                # Every longer path goes on from one of the last boundaries. Follow them back
                # to the latest boundary that all of them go through.
                open_paths = set(range(size - longest + 1, size + 1))
                while len(open_paths) > 1:
                    latest = max(open_paths)
                    open_paths.remove(latest)
                    open_paths.add(starts[latest])
                shared = open_paths.pop()
            if not shared:
                width *= 2
                continue
            committed, end = [], shared
            while end:
                if ids[end] < 0:
                    committed += [self.bytes[b] for b in reversed(window[starts[end] : end].encode())]
                else:
                    committed.append(ids[end])
                end = starts[end]
            yield from reversed(committed)
            done, width = done + shared, 4 * longest

    def _segment_all(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the best segmentations of equally long stretches, and how many each has.

        ``rows`` holds one stretch's bytes in each column. All of them move on by one byte at a
        time, and a step looks back by the longest piece at most."""
        size, count = rows.shape
        width, each, hashes = min(size, self.widest), np.arange(count), _hashed(rows)
        # By end and start, the piece in between; longer pieces come first and win ties.
        pieces = np.full((size + 1, width, count), len(self.keys) - 1, np.int32)
        for length in range(1, width + 1):
            values = mixed(hashes[length:] - hashes[:-length] * _UP[length])
            found = self.places[values >> _SLOT_SHIFT]
            end, column = np.nonzero(found >= 0)
            found, values = found[end, column], values[end, column]
            for _ in range(1, self.crowded):
                found += self.keys[found] < values
            right = self.keys[found] == values
            pieces[end[right] + length, width - length, column[right]] = found[right]
        scores = np.zeros((size + 1, count))
        starts, ids = np.zeros((2, size + 1, count), np.int32)
        ids[0] = -1
        for end in range(1, size + 1):
            reach = min(end, width)
            options = scores[end - reach : end] + self.gains[pieces[end, width - reach :]]
            best = options.argmax(0)
            scores[end], starts[end] = options[best, each], end - reach + best
            ids[end] = self.ids[pieces[end, width - reach + best, each]]
            bare = np.flatnonzero(ids[end] < 0)
            if len(bare):
                byte = rows[end - 1, bare]
                scores[end, bare] = scores[end - 1, bare] + np.where(byte & 0xC0 == 0x80, 0, _BYTES_SCORE)
                starts[end, bare], ids[end, bare] = end - 1, self.bytes[byte]
        path, at = np.empty((count, size), np.int32), np.full(count, size)
        for step in range(size - 1, -1, -1):
            path[:, step], at = ids[at, each], starts[at, each]
        used = path >= 0
        return path[used], used.sum(1)

    def _segmented(self, stretches: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of different stretches, and where each one's ids start and how many they are."""
        data, offsets = text_bytes(stretches)
        lengths = np.diff(offsets)
        order = np.argsort(lengths, kind="stable")
        found, sizes = [], np.zeros(len(order), np.int64)
        for length in np.unique(lengths[lengths <= SHORT_BYTES]):
            first, last = np.searchsorted(lengths[order], [length, length + 1])
            for start in range(first, last, TOGETHER):
                same = order[start : min(last, start + TOGETHER)]
                ids, sizes[same] = self._segment_all(data[offsets[same] + np.arange(length)[:, None]])
                found.append(ids)
        for k in order[np.searchsorted(lengths[order], SHORT_BYTES + 1) :]:
            text = stretches[k].as_py().decode().replace(" ", SPACE)
            found.append(np.fromiter(self.segment(text), np.int32))
            sizes[k] = len(found[-1])
        starts = np.zeros(len(order), np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        return np.concatenate(found), starts, sizes

    def _edges(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Boundaries that every path goes through, those between texts among them."""
        cuts = np.zeros(len(data) + 1, bool)
        cuts[offsets] = True
        if self.cut_at_spaces:
            space = data == ord(" ")
            cuts[1:-1] |= space[1:] & ~space[:-1]
        if self.cut_at_lines:
            line = data == ord("\n")
            cuts[:-1] |= line
            cuts[1:] |= line
        first, second, third = SPACE.encode()
        own = np.flatnonzero((data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third))
        cuts[own] = cuts[own + 3] = True
        return np.flatnonzero(cuts)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many texts, given as their bytes and offsets, and each text's offset in the ids.

        Each different stretch is segmented once, however often the texts hold it."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        edges = self._edges(data, offsets)
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(data)]
        stretches = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers).dictionary_encode()
        ids, starts, sizes = self._segmented(stretches.dictionary)
        which = stretches.indices.to_numpy()
        ends = np.concatenate(([0], np.cumsum(sizes[which])))
        return _gathered(ids, starts[which], sizes[which]), ends[np.searchsorted(edges, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of the texts whose ids lie between ``offsets``, and each text's offset in them."""
        sizes = self.sizes[ids]
        return _gathered(self.letters, self.firsts[ids], sizes), np.concatenate(([0], np.cumsum(sizes)))[offsets]


def _gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges of ``values`` with these starts and sizes, one after the other."""
    moved = starts - (np.cumsum(sizes) - sizes)
    return values[np.repeat(moved, sizes) + np.arange(sizes.sum())]


def _id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(ids))


def _vocabulary(name: str) -> PieceVocabulary:
    return PieceVocabulary(SparkFiles.get(name))


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Add ``token_ids`` (array of int) to ``documents``, which has ``text`` and any other
    columns. The model file is on the Spark driver; Spark hands it to the executors."""
    documents.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(name)
        for piece in text_slices(batches, limit=SLICE_BYTES):
            lists = _id_lists(*vocabulary.encode(*text_bytes(piece.column("text"))))
            yield pa.RecordBatch.from_arrays([*piece.columns, lists], [*piece.schema.names, "token_ids"])

    schema = documents.drop("token_ids").schema
    return documents.drop("token_ids").mapInArrow(encoded, schema.add("token_ids", ArrayType(IntegerType())))


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``, to ``encoded``; NULL ids decode to NULL."""
    encoded.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(name)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                piece = batch.slice(start, 1000)
                lists = piece.column("token_ids")
                ids, offsets = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
                data, ends = vocabulary.decode(ids[offsets[0] : offsets[-1]], offsets - offsets[0])
                buffers = [None, pa.py_buffer(ends), pa.py_buffer(data)]
                texts = pa.Array.from_buffers(pa.large_binary(), len(lists), buffers).cast(pa.string())
                texts = pc.if_else(lists.is_null(), None, texts)
                yield pa.RecordBatch.from_arrays([*piece.columns, texts], [*piece.schema.names, "decoded"])

    schema = encoded.drop("decoded").schema
    return encoded.drop("decoded").mapInArrow(decoded, schema.add("decoded", "string"))


def with_pieces(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` and ``round_trip``, whether the ids decode to the same
    text, to ``documents``.

    ``model_path`` defaults to the 32,000-piece model in the folder ``TOKENIZER_DIR`` names.
    """
    bound_batches(documents.sparkSession)
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    documents.sparkSession.sparkContext.addFile(path)
    name = os.path.basename(path)

    def checked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Encoding and decoding in one task's process needs one vocabulary in memory.
        vocabulary = _vocabulary(name)
        for piece in text_slices(batches, limit=SLICE_BYTES):
            data, offsets = text_bytes(piece.column("text"))
            ids, id_offsets = vocabulary.encode(data, offsets)
            decoded, ends = vocabulary.decode(ids, id_offsets)
            given, back = pairwise(offsets.tolist()), pairwise(ends.tolist())
            same = pa.array([np.array_equal(data[a:b], decoded[c:d]) for (a, b), (c, d) in zip(given, back)])
            counts = pa.array(np.diff(id_offsets), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*piece.columns, counts, _id_lists(ids, id_offsets), same],
                [*piece.schema.names, "n_tokens", "token_ids", "round_trip"],
            )

    rows = documents.drop("n_tokens", "token_ids", "round_trip")
    schema = documents.drop("n_tokens", "token_ids", "round_trip").schema.add("n_tokens", "integer")
    schema = schema.add("token_ids", ArrayType(IntegerType())).add("round_trip", "boolean")
    return rows.mapInArrow(checked, schema)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, their number, and whether they decode to the same text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_pieces(documents).select("doc_id", "n_tokens", "token_ids", "round_trip")
