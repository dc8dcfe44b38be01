"""Toxicity scores from class-conditional Kneser-Ney models.

An expression is a word or the beginning of one, so forms of an insult that no labelled text holds
are still known by how they begin. Two models, one of toxic and one of ordinary text, discount
what they counted and give the rest to a distribution they share, in which an expression counts by
how many texts hold it, not by how often. That smooths rare expressions and those that one text
repeats. The log-likelihood ratio of the two models says how much a word speaks for toxic text.

A text's evidence is the sum of the ratios of its strongly toxic words, over the square root of its
number of words. Chance hits grow with the length of a text, so long texts need more of them. A
logistic curve turns evidence into a probability.

The table of expressions grows with the labelled texts. Tasks hold a copy of a small one; a large
one is joined to the distinct words of all texts.

Defined results: NULL and empty texts, and those without letters, have evidence 0. Repeated ids
are scored row by row. Without labels of both classes every score is the share of toxic
labels (0 without any label). Input columns named ``score`` are replaced.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.batches import RangeHasher, text_bytes, text_slices
from kiln.llm.tables import hashed_sample, id_remainder, labelled_text
from kiln.runtime import new_run_dir
from kiln.sources.tables import read_table

DISCOUNT = 0.75
# An expression is toxic if at least this many toxic texts hold it and its log-likelihood ratio is
# above this.
TOXIC_TEXTS = 3
TOXIC_RATIO = 3.0
# Tables of at most this many expressions (16 bytes each) are sent to every task.
BROADCAST_EXPRESSIONS = 2_000_000
CALIBRATION_ROWS = 20_000
# A task hands on its counts when it holds this many.
_HELD_COUNTS = 2_000_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _ended_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the texts and their offsets, with a space after each text so that its last word ends."""
    space = pa.scalar(" ", column.type)
    return text_bytes(pc.binary_join_element_wise(column, space, pa.scalar("", column.type)))


def _expressions(
    data: np.ndarray, offsets: np.ndarray, hasher: RangeHasher
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all beginnings of all words in order, the word of each, whether it is a whole word
    with the character that ends it, and the text of each word."""
    letter = _LETTER[data]
    goes_on = np.concatenate(([False], letter[:-1]))
    goes_on[offsets[:-1][np.diff(offsets) > 0]] = False
    ends = ~letter & goes_on
    starts = np.flatnonzero(letter & ~goes_on)
    places = np.flatnonzero(letter | ends)
    word = np.searchsorted(starts, places, side="right") - 1
    hasher.load(np.where(letter, _LOWER[data], ord(" ")).astype(np.uint8))
    hashes = (hasher.hashes(starts[word], places + 1) >> np.uint64(1)).astype(np.int64)
    return hashes, word, ends[places], np.searchsorted(offsets, starts, side="right") - 1


def _count_expressions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each expression occurs in toxic and ordinary texts, and in how many texts.

    Expressions of the texts that are set ``aside`` are counted apart from the others."""
    hasher = RangeHasher()
    names = ["gram", "aside", "whole", "toxic", "ordinary", "texts", "toxic_texts"]

    def summed(held: list[np.ndarray]) -> np.ndarray:
        every = np.concatenate(held, axis=1)
        keys, first, places = np.unique(every[0], return_index=True, return_inverse=True)
        sums = [np.bincount(places, row, len(keys)).astype(np.int64) for row in every[2:]]
        return np.stack([keys, every[1, first], *sums])

    def handed_on(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, counts.shape[1], 100_000):
            gram, whole, *sums = counts[:, start : start + 100_000]
            columns = [gram >> 1, (gram & 1).astype(bool), whole.astype(bool), *sums]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    held: list[np.ndarray] = []
    for piece in text_slices(batches):
        data, offsets = _ended_texts(piece.column("text"))
        if not len(data):
            continue
        label, aside = (piece.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("label", "aside"))
        hashes, word, whole, text = _expressions(data, offsets, hasher)
        # The lowest bit of a key says whether its text is set aside.
        keys, first, places = np.unique(hashes << 1 | aside[text[word]], return_index=True, return_inverse=True)
        pairs, times = np.unique(places * piece.num_rows + text[word], return_counts=True)
        key, toxic = pairs // piece.num_rows, label[pairs % piece.num_rows]
        sums = (np.bincount(key, w, len(keys)) for w in (times * toxic, times * (1 - toxic), np.ones(len(key)), toxic))
        held.append(np.stack([keys, whole[first], *(s.astype(np.int64) for s in sums)]))
        if len(held) > 8:
            held = [summed(held)]
            if held[0].shape[1] > _HELD_COUNTS:
                yield from handed_on(held.pop())
    if held:
        yield from handed_on(summed(held))


def _ratio(totals: dict[str, int]) -> Column:
    """log P(toxic model) - log P(ordinary model) of an expression, from its counts and the
    ``totals`` of whole words."""
    shared = F.col("texts") / max(1, totals["texts"])

    def probability(name: str) -> Column:
        seen, kinds = max(1, totals[name]), max(1, totals[f"{name}_kinds"])
        return (F.greatest(F.col(name) - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds * shared) / seen

    return F.ln(probability("toxic") / probability("ordinary"))


def toxic_expressions(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Toxic expressions (``gram``, a hash, and ``ratio``) by all ``labelled`` texts, and by those
    that are not set ``aside``. The texts are read and their expressions shuffled once."""
    spark = labelled.sparkSession
    counted = ["toxic", "ordinary", "texts", "toxic_texts"]
    path = new_run_dir(spark, "toxic-expressions")
    (
        labelled.select("text", "label", "aside")
        .mapInArrow(
            _count_expressions,
            "gram long, aside boolean, whole boolean, toxic long, ordinary long, texts long, toxic_texts long",
        )
        .groupBy("gram")
        .agg(
            F.first("whole").alias("whole"),
            *(F.sum(c).alias(c) for c in counted),
            *(F.sum(F.when(F.col("aside"), F.lit(0)).otherwise(F.col(c))).alias(f"fitted_{c}") for c in counted),
        )
        .write.parquet(path)
    )
    counts = spark.read.parquet(path)

    def toxic(prefix: str) -> DataFrame:
        rows = counts.select("gram", "whole", *(F.col(prefix + c).alias(c) for c in counted))
        sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counted]
        kinds = [F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in ("toxic", "ordinary")]
        totals = rows.where("whole").agg(*sums, *kinds).first().asDict()
        known = rows.where(F.col("toxic_texts") >= TOXIC_TEXTS).select("gram", _ratio(totals).alias("ratio"))
        return known.where(F.col("ratio") > TOXIC_RATIO)

    return toxic(""), toxic("fitted_")


def _word_ratios(hashes: np.ndarray, word: np.ndarray, n: int, known: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """The ratio of the longest toxic beginning of each of ``n`` words, or 0. ``ratios`` belong to
    the sorted expressions ``known``."""
    out = np.zeros(n)
    if len(known) and len(hashes):
        places = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        found = np.flatnonzero(known[places] == hashes)
        # Longer beginnings come later, and the last value written stays.
        out[word[found]] = ratios[places[found]]
    return out


def _length_norm(words: np.ndarray) -> np.ndarray:
    return np.sqrt(words + 5)


def _text_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each text, as the hash of their longest beginning, with their share in
    the text's evidence."""
    hasher = RangeHasher()
    for piece in text_slices(batches):
        data, offsets = _ended_texts(piece.column("text"))
        if not len(data):
            continue
        hashes, word, _, text = _expressions(data, offsets, hasher)
        last = hashes[np.flatnonzero(np.diff(word, append=-1))]
        keys, places = np.unique(last, return_inverse=True)
        pairs, times = np.unique(places * piece.num_rows + text, return_counts=True)
        row = pairs % piece.num_rows
        share = times / _length_norm(np.bincount(text, minlength=piece.num_rows))[row]
        columns = [piece.column("_key").take(pa.array(row)), pa.array(keys[pairs // piece.num_rows]), pa.array(share)]
        yield pa.RecordBatch.from_arrays(columns, ["_key", "word", "share"])


def _word_beginnings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All beginnings of the distinct words of each slice of texts, with their place in the word."""
    hasher = RangeHasher()
    for piece in text_slices(batches):
        data, offsets = _ended_texts(piece.column("text"))
        if not len(data):
            continue
        hashes, word, _, _ = _expressions(data, offsets, hasher)
        ends = np.flatnonzero(np.diff(word, append=-1))
        last, first = np.unique(hashes[ends], return_index=True)
        used = np.isin(word, first)
        place = np.arange(len(hashes)) - np.concatenate(([0], ends + 1))[word]
        columns = [pa.array(c[used]) for c in (hashes[ends][word], hashes, place)]
        yield pa.RecordBatch.from_arrays(columns, ["word", "gram", "place"])


def _with_evidence(rows: DataFrame, expressions: DataFrame) -> DataFrame:
    """Add ``_evidence`` to ``rows``."""
    spark = rows.sparkSession
    path = new_run_dir(spark, "toxicity-ratios")
    expressions.write.parquet(path)
    table = spark.read.parquet(path)
    if table.count() <= BROADCAST_EXPRESSIONS:
        small = table.toArrow().sort_by("gram")
        sent = spark.sparkContext.broadcast((small["gram"].to_numpy(), small["ratio"].to_numpy()))

        def looked_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = RangeHasher()
            for piece in text_slices(batches):
                found = np.zeros(piece.num_rows)
                data, offsets = _ended_texts(piece.column("text"))
                if len(data):
                    hashes, word, _, text = _expressions(data, offsets, hasher)
                    ratios = _word_ratios(hashes, word, len(text), *sent.value)
                    norm = _length_norm(np.bincount(text, minlength=piece.num_rows))
                    found = np.bincount(text, ratios, piece.num_rows) / norm
                yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(found)], [*piece.schema.names, "_evidence"])

        return rows.mapInArrow(looked_up, rows.limit(0).withColumn("_evidence", F.lit(None).cast("double")).schema)

    # Each distinct word of the whole corpus is looked up once. Equal texts have equal evidence, so a
    # text's digest stands for it.
    texts = rows.where("text IS NOT NULL").select(F.unhex(F.sha2("text", 256)).alias("_key"), "text")
    toxic = (
        texts.mapInArrow(_word_beginnings, "word long, gram long, place long")
        .distinct()
        .join(table, "gram")
        .groupBy("word")
        .agg(F.max_by("ratio", "place").alias("ratio"))
    )
    words = texts.mapInArrow(_text_words, "_key binary, word long, share double").distinct()
    evidence = words.join(toxic, "word").groupBy("_key").agg(F.sum(F.col("share") * F.col("ratio")).alias("_evidence"))
    keyed = rows.withColumn("_key", F.unhex(F.sha2("text", 256))).join(evidence, "_key", "left")
    return keyed.drop("_key").withColumn("_evidence", F.coalesce("_evidence", F.lit(0.0)))


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic regression of ``y`` on ``x``, slightly regularised."""
    if not len(y) or y.min() == y.max():
        share = float(np.clip(y.mean() if len(y) else 0, 1e-9, 1 - 1e-9))
        return 0.0, float(np.log(share / (1 - share)))
    design, weights = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (p - y) + [0.01 * weights[0], 0]
        curve = (design * (p * (1 - p))[:, None]).T @ design + np.diag([0.01, 1e-6])
        step = np.linalg.solve(curve, slope)
        weights -= np.clip(step, -5, 5)
        if abs(step).max() < 1e-6:
            break
    return float(weights[0]), float(weights[1])


def toxicity_scores(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 1) to ``documents`` (``doc_id``, ``text`` and any other columns).

    ``labelled`` has ``doc_id``, ``text`` and ``label`` (1 is toxic). All of its rows are
    counted. The logistic curve is fitted on about ``CALIBRATION_ROWS`` rows of one fifth,
    scored by models of the other four, so that it has only seen evidence from unseen texts.
    """
    labelled = labelled.withColumn("aside", id_remainder("doc_id", 5) == 0)
    expressions, fitted = toxic_expressions(labelled)
    sample = hashed_sample(labelled.where("aside"), "doc_id", CALIBRATION_ROWS).select("text", "label")
    known = _with_evidence(sample, fitted).select("label", "_evidence").toArrow()
    slope, intercept = fit_curve(known["_evidence"].to_numpy(), known["label"].to_numpy())
    logit = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), slope * F.col("_evidence") + intercept))
    scored = _with_evidence(documents.drop("score"), expressions)
    return scored.withColumn("score", 1 / (1 + F.exp(-logit))).drop("_evidence")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones; the rest are
    held out for measuring."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    remainder = id_remainder("doc_id", 3)
    labelled = labelled_text(documents.where(remainder != 1), read_table(spark, data_dir, "labels"), "toxic")
    scores = toxicity_scores(documents, labelled)
    return scores.select(
        "doc_id",
        (remainder == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )
