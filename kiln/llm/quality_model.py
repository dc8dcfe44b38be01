"""Text quality from random-indexing word vectors and a small neural network.

Every vocabulary entry has a sparse random index vector. Its word vector is that plus the
direction of the sum of its neighbours' index vectors over the whole corpus, so entries used
alike get alike vectors. A document is the mean of its word vectors, which a two-layer
network turns into a probability; a temperature fitted on rows kept out of the training
calibrates it.

Words, runs of one punctuation mark, numbers and words in capitals are vocabulary entries;
all numbers share one and all words in capitals share one. Entries are hashed into a table of
fixed size, so the model does not grow with the corpus.

Defined results: a NULL or empty text, and one of white space, pools to a zero vector and is
scored like any other. Repeated ids are scored row by row. Without labels of both classes
every score is the share of label 1 (0.5 without any label).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.batches import RangeHasher, runs, text_bytes, text_slices
from kiln.llm.tables import hashed_sample, id_remainder, labelled_text
from kiln.runtime import bound_batches
from kiln.sources.tables import read_table

WIDTH = 64
ENTRIES = 1 << 14
NONZERO = 4
TRAINING_ROWS = 20_000
HIDDEN = 32

_CAPITALS, _NUMBER = 0, 1
_KIND = np.arange(256) + 8
_KIND[[*range(9, 14), 32]] = 0
_KIND[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = 1
_KIND[ord("A") : ord("Z") + 1] = 2
_KIND[ord("0") : ord("9") + 1] = 3
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_random = np.random.default_rng(11)
_PLACES = np.stack([_random.permutation(WIDTH)[:NONZERO] for _ in range(ENTRIES)])
_SIGNS = _random.choice([-1.0, 1.0], (ENTRIES, NONZERO))


def index_vectors() -> np.ndarray:
    vectors = np.zeros((ENTRIES, WIDTH), np.float32)
    np.put_along_axis(vectors, _PLACES, _SIGNS.astype(np.float32), 1)
    return vectors


def entries(data: np.ndarray, offsets: np.ndarray, hasher: RangeHasher) -> tuple[np.ndarray, np.ndarray]:
    """Vocabulary entries of all texts in order, and how many each text has."""
    kind = _KIND[data]
    kind[:-1][(kind[:-1] == 2) & (kind[1:] == 1)] = 1
    cuts = np.zeros(len(data) + 1, bool)
    cuts[offsets] = True
    cuts[1:-1] |= kind[1:] != kind[:-1]
    edges = np.flatnonzero(cuts)
    starts, ends = edges[:-1], edges[1:]
    used = kind[starts] != 0
    starts, ends = starts[used], ends[used]
    hasher.load(_LOWER[data])
    entry = 2 + (hasher.hashes(starts, ends) % np.uint64(ENTRIES - 2)).astype(np.int64)
    # A run of one mark is the same entry whatever its length.
    marks = kind[starts] >= 8
    entry[marks] = 2 + kind[starts][marks] * 61 % (ENTRIES - 2)
    entry[kind[starts] == 2] = _CAPITALS
    entry[kind[starts] == 3] = _NUMBER
    return entry, np.diff(np.searchsorted(starts, offsets))


def _neighbour_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per entry, the sum of its neighbours' index vectors in one task's texts."""
    total, hasher = np.zeros(ENTRIES * WIDTH), RangeHasher()
    for piece in text_slices(batches):
        data, offsets = text_bytes(piece.column("text"))
        if not len(data):
            continue
        entry, counts = entries(data, offsets, hasher)
        text = np.repeat(np.arange(len(counts)), counts)
        left = np.flatnonzero(text[1:] == text[:-1])
        for word, other in ((entry[left], entry[left + 1]), (entry[left + 1], entry[left])):
            for k in range(NONZERO):
                total += np.bincount(word * WIDTH + _PLACES[other, k], _SIGNS[other, k], len(total))
    sums = total.reshape(ENTRIES, WIDTH)
    seen = np.flatnonzero(sums.any(1))
    columns = [pa.array(seen), *(pa.array(sums[seen, k]) for k in range(WIDTH))]
    yield pa.RecordBatch.from_arrays(columns, ["entry", *(f"v{k}" for k in range(WIDTH))])


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Word vectors from all texts of ``documents``; the result has ``ENTRIES`` rows at most."""
    names = [f"v{k}" for k in range(WIDTH)]
    sums = (
        documents.select("text")
        .mapInArrow(_neighbour_sums, "entry long, " + ", ".join(f"{n} double" for n in names))
        .groupBy("entry")
        .agg(*(F.sum(n).alias(n) for n in names))
        .toArrow()
    )
    context = np.zeros((ENTRIES, WIDTH), np.float32)
    context[sums["entry"].to_numpy()] = np.stack([sums[n].to_numpy() for n in names], 1)
    length = np.linalg.norm(context, axis=1, keepdims=True)
    return index_vectors() / np.sqrt(NONZERO) + context / np.maximum(length, 1e-9)


def pooled(data: np.ndarray, offsets: np.ndarray, vectors: np.ndarray, hasher: RangeHasher) -> np.ndarray:
    """Mean word vector of each text, its length, and the logarithm of its number of entries."""
    out = np.zeros((len(offsets) - 1, WIDTH + 2), np.float32)
    if not len(data):
        return out
    entry, counts = entries(data, offsets, hasher)
    full = np.flatnonzero(counts)
    if len(full):
        first = np.concatenate(([0], np.cumsum(counts)))[full]
        out[full, :WIDTH] = np.add.reduceat(vectors[entry], first, axis=0) / counts[full, None]
        out[:, WIDTH] = np.linalg.norm(out[:, :WIDTH], axis=1)
        out[:, WIDTH + 1] = np.log1p(counts)
    return out


class Network:
    """Two dense layers; ``predict`` returns calibrated probabilities of label 1."""

    def __init__(self, x: np.ndarray, y: np.ndarray, steps: int = 600, seed: int = 5) -> None:
        self.constant = None
        if not len(y) or y.min() == y.max():
            self.constant = float(y.mean()) if len(y) else 0.5
            return
        random = np.random.default_rng(seed)
        order = random.permutation(len(y))
        held, used = order[: max(1, len(y) // 5)], order[max(1, len(y) // 5) :]
        self.mean, self.scale = x[used].mean(0), x[used].std(0) + 1e-3
        self.weights = [
            random.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
            random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1),
        ]
        self.temperature = 1.0
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):
            rows = random.choice(used, min(len(used), 1024), replace=False)
            for k, slope in enumerate(self._slopes(x[rows], y[rows])):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope**2
                move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                self.weights[k] -= 0.01 * (1 - step / (steps + 1)) * move
        logits = self._forward(x[held])[1]

        def loss(temperature: float) -> float:
            return float(np.mean(np.logaddexp(0, np.where(y[held] == 1, -1, 1) * logits / temperature)))

        self.temperature = min(np.geomspace(0.25, 8, 61), key=loss)

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh((x - self.mean) / self.scale @ self.weights[0] + self.weights[1])
        return hidden, hidden @ self.weights[2] + self.weights[3]

    def _slopes(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        hidden, logits = self._forward(x)
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y) / len(y)
        back = np.outer(error, self.weights[2]) * (1 - hidden**2)
        decay = 1e-3
        return [
            ((x - self.mean) / self.scale).T @ back + decay * self.weights[0], back.sum(0),
            hidden.T @ error + decay * self.weights[2], np.array([error.sum()]),
        ]

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(x), self.constant)
        return 1 / (1 + np.exp(-np.clip(self._forward(x)[1] / self.temperature, -30, 30)))


def quality_scores(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 1) to ``documents``, which has ``text`` and any other columns.

    ``labelled`` has ``doc_id``, ``text`` and ``label`` (1 is good). Word vectors come from all
    of ``documents``; the network is fitted on about ``TRAINING_ROWS`` labelled rows.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    vectors = spark.sparkContext.broadcast(word_vectors(documents))

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for piece in text_slices(batches):
            x = pooled(*text_bytes(piece.column("text")), vectors.value, hasher)
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([piece.column("label"), lists], ["label", "x"])

    sample = hashed_sample(labelled, "doc_id", TRAINING_ROWS).select("text", "label")
    known = sample.mapInArrow(features, "label int, x array<float>").toArrow()
    x = np.array(known["x"].to_pylist(), np.float32).reshape(-1, WIDTH + 2)
    network = Network(x, known["label"].to_numpy())

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for piece in text_slices(batches):
            score = network.predict(pooled(*text_bytes(piece.column("text")), vectors.value, hasher))
            yield pa.RecordBatch.from_arrays(
                [*piece.columns, pa.array(score.astype(np.float64))], [*piece.schema.names, "score"]
            )

    schema = documents.drop("score").schema.add("score", "double")
    return documents.drop("score").mapInArrow(scored, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from three quarters of the labelled ones; the rest
    are held out for measuring."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    remainder = id_remainder("doc_id", 4)
    labelled = labelled_text(documents.where(remainder != 2), read_table(spark, data_dir, "labels"), "quality")
    scores = quality_scores(documents, labelled)
    return scores.select(
        "doc_id",
        (remainder == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )
