"""Find benchmark passages in documents with Wu-Manber multi-pattern search.

Benchmark items become windows of ten consecutive words. All texts are normalised the same
way: ASCII letters in lower case, words joined by single spaces. The search looks at the last
few bytes of a frame as long as the shortest pattern: a shift table says how far the frame can
move before any pattern could end there, a table of those last bytes selects the patterns to
try, and a direct comparison confirms an occurrence. Patterns are searched in groups of
similar length, since the shortest one bounds the shifts.

Benchmark windows are searched in blocks of bounded size, so a benchmark of any size fits in
memory; each block reads the documents once.

Defined results: NULL and texts without words have no words and no hits, and items without
words match nothing. An item shorter than ten words is one window. Repeated document ids are
searched row by row; an item id that occurs twice counts once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from kiln.runtime import bound_batches, new_run_dir
from kiln.sources.tables import read_table

WINDOW_WORDS = 10
# Patterns searched at once; further ones are searched in another pass over the documents.
BLOCK_PATTERNS = 200_000

_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def normalised(text: str | None) -> bytes:
    """Lower-case words between single spaces, with a space at both ends; no words give b''."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()
    return b" " + b" ".join(words) + b" " if words else b""


def windows(text: str | None, size: int = WINDOW_WORDS) -> list[bytes]:
    """Each run of ``size`` consecutive words, or all words if there are fewer."""
    words = normalised(text).split()
    return [b" " + b" ".join(words[i : i + size]) + b" " for i in range(max(1, len(words) - size + 1))] if words else []


class PatternSearch:
    """Shift and candidate tables of patterns of similar length."""

    def __init__(self, patterns: list[bytes]) -> None:
        self.frame = min(map(len, patterns))
        # Long blocks rarely occur in a text by chance, so most frames move by nearly their length.
        self.block = max(1, min(8, self.frame // 2))
        self.farthest = self.frame - self.block + 1
        self.shifts: dict[bytes, int] = {}
        self.candidates: dict[bytes, list[bytes]] = defaultdict(list)
        for pattern in patterns:
            for end in range(self.block, self.frame + 1):
                piece = pattern[end - self.block : end]
                self.shifts[piece] = min(self.frame - end, self.shifts.get(piece, self.farthest))
            self.candidates[pattern[self.frame - self.block : self.frame]].append(pattern)

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Start and pattern of every occurrence."""
        shift, farthest, block, frame = self.shifts.get, self.farthest, self.block, self.frame
        end, last = frame, len(text)
        while end <= last:
            piece = text[end - block : end]
            move = shift(piece, farthest)
            if not move:
                start = end - frame
                for pattern in self.candidates[piece]:
                    if text.startswith(pattern, start):
                        yield start, pattern
                move = 1
            end += move


def searches(patterns: Iterable[bytes]) -> list[PatternSearch]:
    """One search per length class; lengths in a class differ by less than a factor of two."""
    classes: dict[int, list[bytes]] = defaultdict(list)
    for pattern in patterns:
        classes[len(pattern).bit_length()].append(pattern)
    return [PatternSearch(group) for _, group in sorted(classes.items())]


def covered_words(text: bytes, spans: list[tuple[int, int]]) -> int:
    """Words inside any of the spans, which start and end at spaces."""
    count, reached = 0, 0
    for start, end in sorted(spans):
        if end > reached:
            start = max(start, reached - 1)
            count += text.count(b" ", start, end) - 1
            reached = end
    return count


def _pattern_blocks(benchmark: DataFrame) -> Iterator[dict[bytes, list[str]]]:
    """Benchmark windows with the items that have them, in blocks of bounded size."""
    block: dict[bytes, list[str]] = {}
    rows = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("item_id IS NOT NULL")
    for row in rows.toLocalIterator():
        for pattern in windows(row.text):
            block.setdefault(pattern, []).append(row.item)
        if len(block) >= BLOCK_PATTERNS:
            yield block
            block = {}
    if block:
        yield block


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``spans`` and ``items`` to ``documents`` (``text`` and any other columns): where
    benchmark windows occur in the normalised text, as alternating start and end offsets, and
    the ids of their items."""
    spark = documents.sparkSession
    bound_batches(spark)
    rows = documents.drop("spans", "items").withColumns(
        {"spans": F.array().cast("array<long>"), "items": F.array().cast("array<string>")}
    )
    columns = documents.drop("spans", "items").columns
    schema = documents.drop("spans", "items").schema.add("spans", ArrayType(LongType()))
    schema = schema.add("items", ArrayType(StringType()))
    for number, block in enumerate(_pattern_blocks(benchmark)):
        if number:
            path = new_run_dir(spark, "passages")
            rows.write.parquet(path)
            rows = spark.read.parquet(path)
        known = spark.sparkContext.broadcast(block)

        def searched(batches: Iterable[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            tables = searches(known.value)
            for batch in batches:
                spans, items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
                for k, text in enumerate(batch.column("text")):
                    text = normalised(text.as_py())
                    found = [hit for table in tables for hit in table.find(text)]
                    if found:
                        spans[k] += [x for start, p in found for x in (start, start + len(p))]
                        items[k] = sorted({*items[k], *(i for p in {p for _, p in found} for i in known.value[p])})
                out = [*(batch.column(c) for c in columns), pa.array(spans, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(
                    [*out, pa.array(items, pa.list_(pa.string()))], [*columns, "spans", "items"]
                )

        rows = rows.mapInArrow(searched, schema)
    return rows


def without_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark window occurs."""
    return find_passages(documents, benchmark).where(F.size("items") == 0).select(*documents.columns)


def _with_counts(found: DataFrame) -> DataFrame:
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, hits = [], []
            for text, spans, items in zip(*(batch.column(c) for c in ("text", "spans", "items"))):
                text, spans = normalised(text.as_py()), spans.as_py()
                words.append(max(0, text.count(b" ") - 1))
                hits.append(covered_words(text, [*zip(spans[::2], spans[1::2])]) if spans else 0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(words, pa.int64()), pa.array(hits, pa.int64())],
                [*batch.schema.names, "n_words", "n_hit"],
            )

    rows = found.drop("n_words", "n_hit")
    return rows.mapInArrow(counted, found.drop("n_words", "n_hit").schema.add("n_words", "long").add("n_hit", "long"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document consists of benchmark passages, and of which items."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = _with_counts(find_passages(documents, read_table(spark, data_dir, "benchmark")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
