"""Draw the documents that look most like a target collection.

Every run of one to three words is a feature, hashed into a fixed number of buckets. A bucket
gains when the target holds it more often than the documents do. A document's weight is the sum
of its buckets' gains, looked up in one array. Noise from the hash of the document's id is added
(Gumbel noise, so that taking the highest scores draws without replacement in proportion to the
weights), and a share of the documents is drawn.

Exact ranks come from parallel sorting by regular sampling. Each task writes its rows as a sorted
run. Rows at regular places of all runs give the splitters of equal segments. Counts per segment
say which segments the draw reaches, and only those are exchanged and merged. The rows before a
segment plus the place inside it are the rank.

Defined results: letters A-Z count as lower case; a word is a run of digits, letters and
characters beyond ASCII. NULL texts have no words. Equal scores go by the smaller ``doc_id``, and
rows without one come last. A repeated row is drawn and ranked as a row of its own. If either
table is empty, all its counts are zero. Other columns of the tables are not read.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.batches import text_bytes, text_slices
from kiln.runtime import new_run_dir
from kiln.sources.tables import read_table

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
# Rows that the runs send to the driver to place the splitters.
SAMPLE_ROWS = 20_000

_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_CRC = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint32)


class JoinedChecksums:
    """CRC-32 of joined texts from the checksums of their parts.

    Appending n bytes to a text maps its checksum by a linear function that depends on n alone.
    Each such function is kept as a table of what every value of each of the four bytes adds.
    """

    def __init__(self) -> None:
        self.tables: dict[int, np.ndarray] = {}

    def table(self, n: int) -> np.ndarray:
        if n not in self.tables:
            if n == 1:
                values = (np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None])
                self.tables[n] = _BYTE_CRC[values & 255] ^ (values >> 8)
            else:
                half = self.table(n // 2)
                twice = _looked_up(half, half)
                self.tables[n] = _looked_up(self.table(1), twice) if n % 2 else twice
        return self.tables[n]

    def join(self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Checksums of ``left`` texts followed by ``right`` texts of these ``lengths``."""
        distinct, which = np.unique(lengths, return_inverse=True)
        if not len(distinct):
            return left
        tables = np.stack([self.table(int(n)) for n in distinct])
        moved = tables[which, 0, left & 255]
        for k in range(1, 4):
            moved ^= tables[which, k, left >> (8 * k) & 255]
        return moved ^ right


def _looked_up(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    return table[0, values & 255] ^ table[1, values >> 8 & 255] ^ table[2, values >> 16 & 255] ^ table[3, values >> 24]


def hashed_features(column: pa.Array, checksums: JoinedChecksums) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all features of the texts, the text each belongs to, and words per text."""
    data, offsets = text_bytes(column)
    data = _LOWER[data]
    inside = _IS_WORD[data]
    firsts = np.zeros(len(data) + 1, bool)
    firsts[offsets] = True
    starts = np.flatnonzero(inside & (firsts[:-1] | ~np.concatenate(([False], inside[:-1]))))
    counts = np.diff(np.searchsorted(starts, offsets))
    text = np.repeat(np.arange(len(counts)), counts)
    # The letters of all words in a row, cut where words start.
    letters = data[inside]
    cuts = np.append(np.searchsorted(np.flatnonzero(inside), starts), len(letters)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(letters)])
    encoded = words.dictionary_encode()
    distinct, which = encoded.dictionary.to_pylist(), encoded.indices.to_numpy(zero_copy_only=False)
    alone = np.array([zlib.crc32(w) for w in distinct], np.uint32)[which]
    spaced = np.array([zlib.crc32(b" " + w) for w in distinct], np.uint32)[which]
    lengths = np.diff(cuts) + 1
    found, owners = [alone], [text]
    joined = alone
    for n in (1, 2):
        joined = checksums.join(joined[: len(alone) - n], spaced[n:], lengths[n:])
        whole = text[n:] == text[: max(0, len(text) - n)]
        found.append(joined[whole])
        owners.append(text[n:][whole])
    return np.concatenate(found) % np.uint32(BUCKETS), np.concatenate(owners), counts


def _bucket_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    checksums, total = JoinedChecksums(), np.zeros(BUCKETS, np.int64)
    for piece in text_slices(batches):
        total += np.bincount(hashed_features(piece.column("text"), checksums)[0], minlength=BUCKETS)
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the column ``text``."""
    rows = texts.select("text").mapInArrow(_bucket_counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows.collect():
        counts[bucket] = n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier the target holds each bucket."""
    all_documents, all_target = float(documents.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    ratios = ((target + 1.0) * all_documents) / ((documents + 1.0) * all_target)
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def _weights(gains: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        checksums = JoinedChecksums()
        for piece in text_slices(batches):
            buckets, owners, words = hashed_features(piece.column("text"), checksums)
            weight = np.bincount(owners, gains[buckets], len(words)).astype(np.int64)
            features = np.bincount(owners, minlength=len(words))
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), *(pa.array(c.astype(np.int64)) for c in (words, features, weight))],
                ["doc_id", "n_words", "n_features", "weight"],
            )

    return weigh


def _noise(seed: int) -> Column:
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    place = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(place)))


def importance_scores(documents: DataFrame, target: DataFrame, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document."""
    gains = bucket_gains(feature_counts(documents), feature_counts(target))
    weighed = documents.select("doc_id", "text").mapInArrow(
        _weights(gains), "doc_id long, n_words long, n_features long, weight long"
    )
    return weighed.withColumn("score", F.col("weight") + _noise(seed))


def _sort_keys(score: pa.Array, doc_id: pa.Array, row: pa.Array) -> np.ndarray:
    """Byte strings in the order of the draw: high scores first, then small ids."""
    last = np.iinfo(np.int64).max
    columns = [-score.to_numpy(), doc_id.fill_null(last).to_numpy(), row.to_numpy()]
    signless = np.stack([c.view(np.uint64) ^ np.uint64(1 << 63) for c in columns], 1).astype(">u8")
    return np.ascontiguousarray(signless).view("S24").ravel()


def _in_segments(splitters: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _sort_keys(*(batch.column(c) for c in ("score", "doc_id", "row")))
            segment = np.searchsorted(splitters, keys, side="right").astype(np.int32)
            yield batch.append_column("segment", pa.array(segment))

    return place


def ranked_draw(scored: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS) -> DataFrame:
    """``scored`` with ``rank``: 1, 2, 3 and so on for the drawn documents, else NULL.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred are drawn.
    """
    spark = scored.sparkSession
    path = new_run_dir(spark, "sorted-runs")
    # The id that is added here counts up from the start of each run.
    runs = scored.withColumn("eligible", F.col("n_words") >= least_words).sortWithinPartitions(
        F.desc("eligible"), F.desc("score"), F.asc_nulls_last("doc_id")
    )
    runs.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    eligible = rows.where("eligible")
    size = eligible.count()
    drawn = percent * size // 100

    step = max(1, size // SAMPLE_ROWS)
    place, run = F.col("row").bitwiseAND((1 << 33) - 1), F.shiftright("row", 33)
    regular = eligible.where((place + F.pmod(F.xxhash64(run), F.lit(step))) % step == 0).select("score", "doc_id", "row")
    sample = regular.toArrow().combine_chunks()
    keys = np.sort(_sort_keys(*(pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], pa.int64()) for c in sample.columns)))
    # So many segments that the drawn ones keep every task of a shuffle busy.
    segments = int(spark.conf.get("spark.sql.shuffle.partitions")) * math.ceil(100 / max(1, percent))
    splitters = np.unique(keys[np.arange(1, segments) * len(keys) // segments]) if len(keys) else keys

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    placed = eligible.mapInArrow(_in_segments(splitters), f"{fields}, segment int")
    counts = dict(placed.groupBy("segment").count().collect())
    before, reached = 0, []
    for segment in sorted(counts):
        if before < drawn:
            reached.append((segment, before))
        before += counts[segment]
    last = reached[-1][0] if reached else -1
    starts = F.broadcast(spark.createDataFrame(reached, "segment int, before long"))
    order = Window.partitionBy("segment").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"), "row")
    rank = F.col("before") + F.row_number().over(order)
    merged = placed.where(F.col("segment") <= last).join(starts, "segment").withColumn("rank", rank)
    merged = merged.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = placed.where(F.col("segment") > last).unionByName(rows.where("NOT eligible"), allowMissingColumns=True)
    return merged.unionByName(others, allowMissingColumns=True).select(*scored.columns, "rank")


def document_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance score of every document towards the benchmark texts, and the ranks of the 5 %
    that are drawn."""
    documents, target = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return ranked_draw(importance_scores(documents, target)).select("doc_id", "n_features", "weight", "score", "rank")
