"""Language identification by cross-parsing entropy.

One suffix automaton per language recognises every substring of a sample of that language's
text. A word is parsed greedily into the longest pieces that an automaton knows; text in the
automaton's own language needs few, long pieces. Piece counts are normalised by the logarithm
of the sample's length, summed over the text, and the language with the smallest sum wins.

Pieces do not cross word boundaries. That makes a word's piece counts independent of its
neighbours, so each task remembers them for the words it met and parses only new ones.

Defined results: NULL, or a text without any letter, is ``und`` with score 0. Ties go to the
language first in alphabetical order. Without any labelled text every language is ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.batches import text_slices
from kiln.llm.tables import id_remainder
from kiln.sources.tables import read_table

# At most this many documents and characters of each language are learnt from.
SAMPLE_DOCUMENTS = 300
SAMPLE_CHARACTERS = 60_000
REMEMBERED_WORDS = 200_000

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """Lower-cased words of a text, none if it has no letter: the pattern also takes fractions,
    superscripts and the like, which alone make no language."""
    words = _WORD.findall((text or "").lower())
    return words if any(letter.isalpha() for word in words for letter in word) else []


def suffix_automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the automaton that accepts exactly the substrings of ``text``; state 0
    is the start."""
    moves: list[dict[str, int]] = [{}]
    link, length, last = [-1], [0], 0
    for letter in text:
        state, new = last, len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        while state >= 0 and letter not in moves[state]:
            moves[state][letter] = new
            state = link[state]
        if state >= 0:
            target = moves[state][letter]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while state >= 0 and moves[state].get(letter) == target:
                    moves[state][letter] = copy
                    state = link[state]
        last = new
    return moves


def pieces(word: str, moves: list[dict[str, int]]) -> int:
    """How many longest known pieces ``word`` splits into; an unknown letter is one piece."""
    count, state = 1, 0
    for letter in word:
        following = moves[state].get(letter)
        if following is None:
            if state:
                count += 1
                following = moves[0].get(letter)
            if following is None:
                # The unknown letter fills this piece, so the next letter starts another.
                count += 1
                following = 0
        state = following
    return count - (state == 0)


def language_samples(labelled: DataFrame) -> dict[str, str]:
    """Words of each language's sample, from ``doc_id``, ``text`` and ``lang`` of labelled rows."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = (
        labelled.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
        .select("doc_id", "lang")
        .withColumn("place", place)
        .where(F.col("place") <= SAMPLE_DOCUMENTS)
        .select("doc_id", "place")
    )
    text = F.substring("text", 1, SAMPLE_CHARACTERS).alias("text")
    rows = labelled.join(F.broadcast(chosen), "doc_id").select("lang", "place", text).toArrow().to_pylist()
    samples: dict[str, str] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["place"])):
        known = samples.setdefault(row["lang"], " ")
        if len(known) < SAMPLE_CHARACTERS and (words := words_of(row["text"])):
            samples[row["lang"]] = known + " ".join(words) + " "
    return {lang: text for lang, text in sorted(samples.items()) if len(text) > 1}


class PieceCounts(dict):
    """Places in ``rows`` of the words met; ``rows`` holds their piece counts per language."""

    def __init__(self, automata: list[list[dict[str, int]]]) -> None:
        self.automata, self.rows = automata, []

    def __missing__(self, word: str) -> int:
        padded = f" {word} "
        self.rows.append([pieces(padded, moves) for moves in self.automata])
        self[word] = len(self.rows) - 1
        return len(self.rows) - 1


def predict_languages(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``documents`` (``text`` and any other columns), with
    languages learnt from ``labelled`` (``doc_id``, ``text``, ``lang``).

    The score is the winner's margin: 0 when the runner-up needs as few pieces, towards 1 when
    it needs many more.
    """
    spark = documents.sparkSession
    samples = spark.sparkContext.broadcast(language_samples(labelled))

    def predicted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*samples.value] or ["und"]
        automata = [suffix_automaton(text) for text in samples.value.values()] or [[{}]]
        weights = np.array([np.log2(len(t)) for t in samples.value.values()] or [1.0])
        known = PieceCounts(automata)
        for piece in text_slices(batches):
            if len(known) > REMEMBERED_WORDS:
                known = PieceCounts(automata)
            words = [words_of(text.as_py()) for text in piece.column("text")]
            counts = np.array([len(w) for w in words])
            places = [known[w] for text in words for w in text]
            sums = np.zeros((len(words), len(names)))
            if places:
                full = np.flatnonzero(counts)
                first = np.concatenate(([0], np.cumsum(counts)))[full]
                sums[full] = np.add.reduceat(np.array(known.rows)[places], first, axis=0) * weights
            best = sums.argmin(1)
            ranked = np.sort(sums, 1)
            margin = 1 - ranked[:, 0] / np.maximum(ranked[:, min(1, len(names) - 1)], 1e-9)
            languages = [names[k] if n else "und" for k, n in zip(best, counts)]
            scores = np.where(counts > 0, margin if len(names) > 1 else 1.0, 0.0)
            yield pa.RecordBatch.from_arrays(
                [*piece.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                [*piece.schema.names, "lang_pred", "score"],
            )

    schema = documents.drop("lang_pred", "score").schema.add("lang_pred", "string").add("score", "double")
    return documents.drop("lang_pred", "score").mapInArrow(predicted, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from four fifths of those with a known language;
    the rest are held out for measuring."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    remainder = id_remainder("doc_id", 5)
    found = predict_languages(documents.select("doc_id", "text"), documents.where(remainder != 0))
    return found.select("doc_id", (remainder == 0).alias("held_out"), "lang_pred", "score")
