"""Near-duplicate documents by an LSH forest over MinHash signatures.

Documents link when their sets of five-word shingles have a Jaccard similarity of 0.75 or
more; a group is everything that links connect.

1. Texts with equal shingle sets are one node from the start.
2. The forest sorts the signatures in several orders, each by its own run of hash functions.
   Documents with a long common prefix end up side by side. Each looks at its nearest
   neighbours: in a region of few documents one equal hash is enough to be among them, in a
   region crowded by a common passage only those with longer common prefixes are.
3. The remaining hash functions estimate the similarity of such neighbours. Pairs that could
   reach the threshold are candidates.
4. Candidates are confirmed on the full shingle sets, best ones first. A pair whose
   documents are already connected needs no further look, so a group of n copies costs about
   n comparisons, not n squared.
5. Neighbours are not enough where many documents are alike, so a last search leaves no crowd
   out: all documents that agree in three hashes and are not connected yet are compared,
   however many they are. Each tile of them returns only links that join two groups. Of 42 such threes a pair right at the threshold shares none once in
   ten billion times.

Orders are sorted by range, so a crowded region is spread over many tasks. A pair that a
range boundary parts in one order meets in the others. The last search cuts a crowd into
tiles of bounded size, each compared by one task.

Defined results: words are separated by ASCII white space and compared with ASCII letters in
lower case. A text with fewer than five words is one shingle. Texts without words, and NULL,
link to nothing. Rows with a repeated id count as one document with the rows' union of links.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.batches import RangeHasher, mixed, text_bytes, text_slices
from kiln.llm.components import connected_components
from kiln.llm.similar_sets import joining_links
from kiln.llm.tables import join_counted, join_groups
from kiln.runtime import bound_batches, new_run_dir
from kiln.sources.tables import read_table

SHINGLE_WORDS = 5
ORDERS = 10
DEPTH = 5
HASHES = 128
NEIGHBOURS = 8
PERCENT = 75
# Similarities estimated from 128 hashes err by under 0.04 at the threshold; pairs estimated
# more than four times that below it are no candidates.
LEAST_ESTIMATE = 0.6
# The last search drops only what is almost surely unlike: a pair at the threshold is
# estimated this low once in a hundred million times.
LEAST_IN_CROWD = 0.5
BANDS = 42
BAND_HASHES = 3
# Documents of one crowd that are compared in one tile, or with those of another such part.
TILE = 512

_random = np.random.default_rng(3)
_FACTORS = _random.integers(1, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_FACTORS = _random.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IS_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])


def shingle_sets(column: pa.Array, hasher: RangeHasher) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts, one after the other, and each set's size."""
    data, offsets = text_bytes(column)
    inside = ~_IS_SPACE[data]
    # Words end where their text does.
    firsts = np.zeros(len(data) + 1, bool)
    firsts[offsets] = True
    starts = np.flatnonzero(inside & (firsts[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (firsts[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    hasher.load(_LOWER[data])
    words = hasher.hashes(starts, ends)
    counts = np.diff(np.searchsorted(starts, offsets))
    padded = np.concatenate((words, np.zeros(SHINGLE_WORDS, np.uint64)))
    text = np.concatenate((np.repeat(np.arange(len(counts)), counts), np.full(SHINGLE_WORDS, -1)))
    own = text[: len(words)]
    hashes = np.zeros(len(words), np.uint64)
    for k, factor in enumerate(_WORD_FACTORS):
        hashes += np.where(text[k : k + len(words)] == own, padded[k : k + len(words)] * factor, 0).astype(np.uint64)
    # A text's last four words start no shingle of their own, unless it has no other.
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    used = (place == 0) | (place <= np.repeat(counts, counts) - SHINGLE_WORDS)
    hashes, own = mixed(hashes[used]), own[used]
    order = np.lexsort((hashes, own))
    hashes, own = hashes[order], own[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (own[1:] != own[:-1])
    return hashes[new], np.bincount(own[new], minlength=len(counts))


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = RangeHasher()
    for piece in text_slices(batches):
        hashes, sizes = shingle_sets(piece.column("text"), hasher)
        full = np.flatnonzero(sizes)
        first = (np.cumsum(sizes) - sizes)[full]
        same = np.zeros(len(sizes), np.uint64)
        rows = np.zeros((len(sizes), HASHES), np.uint32)
        if len(full):
            same[full] = np.add.reduceat(mixed(hashes), first)
            for k, factor in enumerate(_FACTORS):
                rows[full, k] = np.minimum.reduceat(hashes * factor >> np.uint64(32), first)
        yield pa.RecordBatch.from_arrays(
            [
                piece.column("doc_id"),
                pa.array(sizes.astype(np.int64)),
                pa.array(same.view(np.int64)),
                pa.array([r.tobytes() for r in rows], pa.binary()),
            ],
            ["doc_id", "n_shingles", "same", "signature"],
        )


def _in_orders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per sort order: its hashes as a byte string that sorts like them, and a byte of
    every hash for estimates."""
    for batch in batches:
        rows = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, HASHES)
        sketch = pa.array([r.tobytes() for r in rows.astype(np.uint8)], pa.binary())
        for order in range(ORDERS):
            keys = rows[:, order * DEPTH : (order + 1) * DEPTH].astype(">u4")
            prefix = [bytes([order]) + r.tobytes() for r in keys]
            yield pa.RecordBatch.from_arrays(
                [pa.array(prefix, pa.binary()), batch.column("doc_id"), sketch], ["prefix", "doc_id", "sketch"]
            )


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of nearby rows of a sorted order that share at least their first hash."""
    kept: pa.RecordBatch | None = None
    for batch in batches:
        overlap = kept.num_rows if kept is not None else 0
        if kept is not None:
            batch = pa.concat_batches([kept, batch])
        heads = np.array([p[:5] for p in batch.column("prefix").to_pylist()], "S5")
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        rows = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8).reshape(-1, HASHES)
        for step in range(1, min(NEIGHBOURS, len(ids) - 1) + 1):
            left = np.flatnonzero(heads[step:] == heads[:-step])
            left = left[left + step >= overlap]
            share = (rows[left] == rows[left + step]).mean(1)
            near = (share - 1 / 256) / (1 - 1 / 256) >= LEAST_ESTIMATE
            a, b = ids[left[near]], ids[left[near] + step]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(share[near].astype(np.float32))],
                ["a", "b", "estimate"],
            )
        kept = batch.slice(max(0, batch.num_rows - NEIGHBOURS))


def _packed_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = RangeHasher()
    for piece in text_slices(batches):
        hashes, sizes = shingle_sets(piece.column("text"), hasher)
        ends = np.cumsum(sizes)
        sets = [hashes[e - n : e].tobytes() for e, n in zip(ends, sizes)]
        yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])


def _whole_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows sorted by ``tile`` in batches that part no tile, and where each tile starts."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        tiles = batch.column("tile").to_numpy()
        cut = int(np.searchsorted(tiles, tiles[-1]))
        if cut or (held and held[-1].column("tile")[0].as_py() != tiles[0]):
            whole = pa.concat_batches([*held, batch.slice(0, cut)])
            held = []
            if whole.num_rows:
                yield whole, _run_starts(whole.column("tile").to_numpy())
        held.append(batch.slice(cut))
    if held:
        whole = pa.concat_batches(held)
        yield whole, _run_starts(whole.column("tile").to_numpy())


def _run_starts(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))


def _in_bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and band, with a hash of the band's values."""
    for batch in batches:
        rows = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, HASHES)
        for band in range(BANDS):
            key = np.full(len(rows), band + 1, np.uint64)
            for values in rows[:, band * BAND_HASHES : (band + 1) * BAND_HASHES].T:
                key = mixed(key * _FACTORS[0] + values)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(key.view(np.int64)),
                    pa.array(np.full(len(rows), band, np.int32)),
                    batch.column("doc_id"),
                    batch.column("part"),
                ],
                ["key", "band", "doc_id", "part"],
            )


def _open_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each tile that may be similar to one there which they aren't connected to yet.
    Each such pair counts in the first band that it shares."""
    for batch, starts in _whole_tiles(batches):
        wanted = np.zeros(batch.num_rows, bool)
        ends = np.repeat(np.append(starts[1:], batch.num_rows), np.diff(np.append(starts, batch.num_rows)))
        part, band, chunk = (batch.column(c).to_numpy() for c in ("part", "band", "chunk"))
        across = batch.column("across").to_numpy(zero_copy_only=False)
        rows = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, HASHES)
        rows = rows.astype(np.uint16)
        left = np.arange(batch.num_rows)
        step = 1
        while len(left := left[left + step < ends[left]]):
            a = left[(part[left] != part[left + step]) & (~across[left] | (chunk[left] != chunk[left + step]))]
            equal = rows[a] == rows[a + step]
            near = equal.mean(1) >= LEAST_IN_CROWD
            a, equal = a[near], equal[near]
            shared = equal[:, : BANDS * BAND_HASHES].reshape(-1, BANDS, BAND_HASHES).all(2)
            a = a[shared.argmax(1) == band[a]]
            wanted[a] = wanted[a + step] = True
            step += 1
        yield batch.select(["tile", "doc_id"]).filter(pa.array(wanted))


def _joining_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the similar documents of each tile, fewer than it has documents."""
    for batch, starts in _whole_tiles(batches):
        for start, end in zip(starts, np.append(starts[1:], batch.num_rows)):
            ids = batch.column("doc_id").slice(start, end - start).to_numpy()
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in batch.column("shingles").slice(start, end - start)]
            links = np.array(joining_links(sets, PERCENT) if len(sets) > 1 else [], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ids[links[:, 0]]), pa.array(ids[links[:, 1]])], ["a", "b"])


def _confirmed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document of a tile with its ``others`` there."""
    for batch, starts in _whole_tiles(batches):
        for start, end in zip(starts, np.append(starts[1:], batch.num_rows)):
            tile = batch.slice(start, end - start)
            ids = tile.column("doc_id").to_numpy()
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in tile.column("shingles")]
            sizes = np.array([len(s) for s in sets])
            firsts = np.cumsum(sizes) - sizes
            distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
            found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for k, others in enumerate(tile.column("others")):
                if not len(others):
                    continue
                own = np.zeros(len(distinct), bool)
                own[codes[firsts[k] : firsts[k] + sizes[k]]] = True
                common = np.add.reduceat(own[codes], firsts, dtype=np.int64)
                b = np.flatnonzero(np.isin(ids, others.values.to_numpy()))
                linked = 100 * common[b] >= PERCENT * (sizes[k] + sizes[b] - common[b])
                found.append((np.full(len(b), ids[k]), ids[b], linked))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["a", "b", "linked"])


def _written(rows: DataFrame, label: str) -> DataFrame:
    path = new_run_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of its group, of every
    row of ``documents`` (``doc_id``, ``text``)."""
    bound_batches(documents.sparkSession)
    texts = documents.select("doc_id", "text")
    signed = _written(
        texts.mapInArrow(_signatures, "doc_id long, n_shingles long, same long, signature binary"), "signatures"
    )
    has_set = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    nodes = _written(
        signed.where(has_set)
        .groupBy("same", "n_shingles")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")),
        "distinct-sets",
    )
    distinct = signed.join(nodes.select(F.col("node").alias("doc_id"), "same"), ["doc_id", "same"], "left_semi")
    ordered = (
        distinct.select("doc_id", "signature")
        .mapInArrow(_in_orders, "prefix binary, doc_id long, sketch binary")
        .repartitionByRange("prefix", "doc_id")
        .sortWithinPartitions("prefix", "doc_id")
    )
    pairs = _written(
        ordered.mapInArrow(_neighbours, "a long, b long, estimate float")
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.max("estimate").alias("estimate")),
        "pairs",
    )
    links = _links(pairs, _sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))))
    crowded = _written(_unconnected(distinct, connected_components(links)), "crowd-tiles")
    tiled = crowded.join(_sets(texts, crowded.select("doc_id")), "doc_id").repartition("tile").sortWithinPartitions("tile")
    joining = _written(tiled.mapInArrow(_joining_links, "a long, b long"), "crowd-links")
    components = connected_components(links.select("a", "b").unionByName(joining))
    groups = nodes.join(components, "node", "left").withColumn("component_id", F.coalesce("component", "node"))
    groups = _written(groups.select("same", "n_shingles", "copies", "component_id"), "groups")
    rows = signed.select("doc_id", "same", "n_shingles")
    joined = join_groups(rows.where(has_set), groups, ["same", "n_shingles"], "copies", rows.count())
    alone = rows.where(~has_set).withColumn("component_id", F.col("doc_id"))
    names = ["doc_id", "n_shingles", "component_id"]
    return joined.select(names).unionByName(alone.select(names))


def _sets(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Shingle sets of the ``wanted`` documents."""
    sets = join_counted(texts, wanted.distinct(), "doc_id", "left_semi").mapInArrow(_packed_sets, "doc_id long, shingles binary")
    return _written(sets.where("length(shingles) > 0"), "shingle-sets")


def _unconnected(distinct: DataFrame, groups: DataFrame) -> DataFrame:
    """Tiles of documents in different ``groups`` that share a band and may be similar."""
    signatures = distinct.select("doc_id", "signature")
    parts = join_counted(signatures, groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    bands = _written(
        parts.select("doc_id", "signature", F.coalesce("component", "doc_id").alias("part")).mapInArrow(
            _in_bands, "key long, band int, doc_id long, part long"
        ),
        "bands",
    )
    crowds = bands.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    crowded = _written(bands.join(crowds.select("key"), "key", "left_semi"), "crowds")
    # A crowd's largest group is cut into chunks of its own, which need no look at each other.
    largest = (
        crowded.groupBy("key", "part")
        .agg(F.count("*").alias("n"))
        .groupBy("key")
        .agg(F.max(F.struct("n", "part")).alias("main"), F.sum("n").alias("n"))
        .select(
            "key",
            F.col("main.part").alias("main"),
            F.ceil(F.col("main.n") / TILE).alias("inner"),
            F.ceil((F.col("n") - F.col("main.n")) / TILE).alias("outer"),
        )
    )
    inside, place = F.col("part") == F.col("main"), F.xxhash64("doc_id")
    members = (
        crowded.join(largest, "key")
        .join(signatures, "doc_id")
        .withColumn("chunk", F.when(inside, F.pmod(place, "inner")).otherwise(F.col("inner") + F.pmod(place, "outer")))
        .withColumn("first", F.when(inside, F.col("inner")).otherwise(F.lit(0).cast("long")))
        .withColumn("other", F.explode(F.sequence("first", F.col("inner") + F.col("outer") - 1)))
        .select(
            F.xxhash64("key", F.least("chunk", "other"), F.greatest("chunk", "other")).alias("tile"),
            (F.col("chunk") != F.col("other")).alias("across"),
            "chunk",
            "band",
            "doc_id",
            "part",
            "signature",
        )
    )
    tiles = members.repartition("tile").sortWithinPartitions("tile")
    return tiles.mapInArrow(_open_members, "tile long, doc_id long").distinct()


def _confirm(chosen: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a`` and ``b`` of ``chosen`` with ``linked``: whether their full sets are similar.

    Documents with the same smallest partner are compared in common tiles, so a set is sent once
    per tile and not once per pair.
    """
    sides = chosen.select("a", "b").unionByName(chosen.select(F.col("b").alias("a"), F.col("a").alias("b")))
    label = sides.groupBy("a").agg(F.least("a", F.min("b")).alias("label"))
    sizes = label.groupBy("label").agg(F.ceil(F.count("*") / TILE).alias("chunks"))
    blocks = _written(
        label.join(sizes, "label").select(
            F.col("a").alias("doc_id"), F.xxhash64("label", F.pmod(F.xxhash64("a"), "chunks")).alias("block")
        ),
        "blocks",
    )
    tiled = (
        chosen.select("a", "b")
        .join(blocks.toDF("a", "a_block"), "a")
        .join(blocks.toDF("b", "b_block"), "b")
        .withColumn("tile", F.xxhash64(F.least("a_block", "b_block"), F.greatest("a_block", "b_block")))
    )
    members = (
        tiled.select("tile", F.col("a").alias("doc_id"), F.col("b").alias("other"))
        .unionByName(tiled.select("tile", F.col("b").alias("doc_id"), F.lit(None).cast("long").alias("other")))
        .groupBy("tile", "doc_id")
        .agg(F.collect_list("other").alias("others"))
    )
    rows = members.join(sets, "doc_id").repartition("tile").sortWithinPartitions("tile")
    return _written(rows.mapInArrow(_confirmed, "a long, b long, linked boolean"), "judged-pairs")


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Confirmed candidates (``a``, ``b``, ``linked``) that connect all which ``pairs`` can connect."""
    # Each document's best candidate first. That connects most of every group.
    sides = pairs.select("a", "b", "estimate", F.explode(F.array("a", "b")).alias("doc_id"))
    best = sides.groupBy("doc_id").agg(F.max(F.struct("estimate", "a", "b")).alias("best"))
    judged = _confirm(_written(best.select("best.a", "best.b").distinct(), "best-pairs"), sets)
    groups = connected_components(judged.where("linked"))
    # Then whatever could still join two groups.
    rest = pairs.join(judged, ["a", "b"], "left_anti")
    for side in ("a", "b"):
        rest = rest.join(groups.toDF(side, f"{side}_group"), side, "left")
    rest = rest.where("coalesce(a_group, a) <> coalesce(b_group, b)").select("a", "b")
    return judged.unionByName(_confirm(_written(rest, "open-pairs"), sets)).where("linked")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document, the one with the smallest id, of each group."""
    groups = near_duplicate_groups(documents)
    copies = _written(groups.where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    return join_counted(documents, copies, "doc_id", "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group and shingle count of every document; the smallest id of each group is kept."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
