"""Join documents whose sets of word n-grams are nearly equal, by adaptive prefixes.

Two documents link when their sets have a Jaccard similarity of 0.9 or more. The result is
everything that links connect.

1. Documents with equal sets are one node.
2. Each set is put in a common order, rare n-grams first; those too rare to be counted go by how
   common their words are, so that few texts meet by chance. Two similar sets must share at least
   one n-gram among their first few, and at least k if these prefixes are k - 1 longer. Prefixes
   of rare n-grams need two shared ones. The more candidates the common n-grams in a prefix are
   expected to bring, the longer it gets and the more must be shared.
3. Rare n-grams give pairs of documents, and pairs with enough of them are candidates. A common
   n-gram, or one that many prefixes hold, makes its holders a crowd.
4. Candidates and crowds are compared on their full sets in tiles of bounded size. A tile skips
   documents that it has connected already and returns only links that join two groups, so never
   more rows than it has documents. Crowds too large for a tile are first connected through a
   common member; then whatever is still apart is compared with all others of the crowd.

Which n-grams count as common affects the work only, never the result.

Defined results: words are separated by ASCII white space and compared with ASCII letters in
lower case. A text with fewer words than an n-gram has is one n-gram. Texts without words, and
NULL, link to nothing. Rows with a repeated id count as one document with the rows' union of
links. N-grams are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.batches import RangeHasher, mixed, text_bytes, text_slices
from kiln.llm.components import connected_components
from kiln.llm.tables import join_counted, join_groups
from kiln.runtime import new_run_dir
from kiln.sources.tables import read_table

PERCENT = 90
WORDS = 3
# Different sets with fewer n-grams than this can't be similar enough.
LEAST_SIZE = PERCENT // (100 - PERCENT)
MOST_SHARED = 8
# N-grams that get a place in the order by how common they are; all others count as rare.
COMMON = 1_000_000
COUNTED_TOGETHER = 1 << 22
# Words are counted by this many leading bits of their hashes; those rarer than one in so many
# words count as never seen.
WORD_BITS = 20
# An n-gram in more prefixes than this makes a crowd.
CROWD = 32
TILE = 1 << 20

_FACTORS = np.random.default_rng(13).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IS_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])


def hashed_words(column: pa.Array, hasher: RangeHasher) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, one after the other, and how many each text has."""
    data, offsets = text_bytes(column)
    inside = ~_IS_SPACE[data]
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    starts = np.flatnonzero(inside & (edges[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edges[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    hasher.load(_LOWER[data])
    return hasher.hashes(starts, ends), np.diff(np.searchsorted(starts, offsets))


def ngram_sets(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of all texts, one after the other, each set's size, and at
    which word each n-gram starts."""
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    left = np.repeat(counts, counts) - place
    hashes = words * _FACTORS[0]
    for k in range(1, WORDS):
        hashes[: len(words) - k] += np.where(left > k, np.roll(words, -k), 0)[: len(words) - k].astype(np.uint64) * _FACTORS[k]
    used = (place == 0) | (left >= WORDS)
    hashes, own = mixed(hashes[used]), np.repeat(np.arange(len(counts)), counts)[used]
    order = np.lexsort((hashes, own))
    hashes, own, starts = hashes[order], own[order], np.flatnonzero(used)[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (own[1:] != own[:-1])
    return hashes[new], np.bincount(own[new], minlength=len(counts)), starts[new]


def _word_places(words: np.ndarray) -> np.ndarray:
    return (mixed(words) >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def _often_seen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams that several documents of a task hold, counted over many documents at once, and
    how often words with equal leading bits occur."""
    hasher, held, size = RangeHasher(), [], 0
    occurring = np.zeros(1 << WORD_BITS, np.int64)

    def rows(codes: np.ndarray, counts: np.ndarray, are_words: bool) -> pa.RecordBatch:
        columns = [pa.array(np.full(len(codes), are_words)), pa.array(codes), pa.array(counts)]
        return pa.RecordBatch.from_arrays(columns, ["is_word", "code", "n"])

    def counted() -> pa.RecordBatch:
        values = np.concatenate(held)
        held.clear()
        values.sort()
        again, counts = np.unique(values[1:][values[1:] == values[:-1]], return_counts=True)
        return rows(again.view(np.int64), counts + 1, False)

    for piece in text_slices(batches):
        words, counts = hashed_words(piece.column("text"), hasher)
        places, times = np.unique(_word_places(words), return_counts=True)
        occurring[places] += times
        hashes, _, _ = ngram_sets(words, counts)
        held.append(hashes)
        size += len(hashes)
        if size >= COUNTED_TOGETHER:
            yield counted()
            size = 0
    if held:
        yield counted()
    places = np.flatnonzero(occurring > occurring.sum() >> WORD_BITS)
    yield rows(places, occurring[places], True)


def common_ngrams(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most common n-grams, at most ``COMMON`` of them, about how many texts hold each, and
    the weights of words, which grow with the logarithm of their counts."""
    seen = texts.select("text").mapInArrow(_often_seen, "is_word boolean, code long, n long")
    totals = seen.groupBy("is_word", "code").agg(F.sum("n").alias("n")).where(F.col("is_word") | (F.col("n") > CROWD // 2))
    stored = _written(totals, "common-ngrams")
    words = stored.where("is_word").toArrow()
    weights = np.zeros(1 << WORD_BITS, np.int16)
    weights[words.column("code").to_numpy()] = 4 * np.log2(words.column("n").to_numpy())
    counts = stored.where("NOT is_word").select(F.col("code").alias("ngram"), "n")
    level = F.floor(F.log2("n") * 4)
    least, total = 1 << 62, 0
    for row in sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("k"), F.min("n").alias("n")).collect(), reverse=True):
        total += row.k
        if total > COMMON:
            break
        least = row.n
    table = counts.where(F.col("n") >= least).toArrow()
    ngrams = table.column("ngram").to_numpy().view(np.uint64)
    order = np.argsort(ngrams)
    return ngrams[order], table.column("n").to_numpy()[order], weights


def _prefixes(
    common: np.ndarray, frequency: np.ndarray, weights: np.ndarray
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    common, frequency = np.append(common, np.uint64(0)), np.append(frequency, 0)

    def prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RangeHasher()
        for piece in text_slices(batches):
            words, counts = hashed_words(piece.column("text"), hasher)
            hashes, sizes, starts = ngram_sets(words, counts)
            firsts = np.cumsum(sizes) - sizes
            full = np.flatnonzero(sizes)
            same = np.zeros(len(sizes), np.uint64)
            if len(full):
                same[full] = np.add.reduceat(mixed(hashes), firsts[full])
            at = np.searchsorted(common[:-1], hashes)
            often = np.where(common[at] == hashes, frequency[at], 0)
            own = np.repeat(np.arange(len(sizes)), sizes)
            # Only texts with too few words for a prefix have n-grams that end after the text.
            weight = np.append(weights[_word_places(words)], np.zeros(WORDS - 1, np.int16))
            weight = sum(weight[starts + k] for k in range(WORDS))
            order = np.lexsort((hashes, weight, often, own))
            hashes, often = hashes[order], often[order]
            place = np.arange(len(hashes)) - np.repeat(firsts, sizes)
            # With one shared n-gram to find, prefixes have this length.
            length = sizes - -(-PERCENT * sizes // 100) + 1
            expected = np.bincount(own, np.where(place < np.repeat(length, sizes), often, 0), len(sizes))
            shared = np.minimum(MOST_SHARED, 2 + np.log2(1 + expected / CROWD).astype(np.int64))
            length = np.where(sizes >= LEAST_SIZE, length + shared - 1, 0)
            used = place < np.repeat(length, sizes)
            chosen = hashes[used].view(np.int64)
            rare = np.bincount(own[used & (often == 0)], minlength=len(sizes))
            offsets = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(same.view(np.int64)),
                    pa.array(shared.astype(np.int32)),
                    pa.array(rare.astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(chosen)),
                ],
                ["doc_id", "n_shingles", "same", "shared", "rare", "prefix"],
            )

    return prefixes


def _sets_for_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-gram set of each text, once for every tile that needs it."""
    hasher = RangeHasher()
    for piece in text_slices(batches):
        hashes, sizes, _ = ngram_sets(*hashed_words(piece.column("text"), hasher))
        ends = np.cumsum(sizes)
        sets = pa.array([hashes[e - n : e].tobytes() for e, n in zip(ends, sizes)], pa.binary())
        for row, tiles in enumerate(piece.column("tiles")):
            if sizes[row]:
                copies = pa.array(np.full(len(tiles), row))
                yield pa.RecordBatch.from_arrays(
                    [tiles.values, piece.column("doc_id").take(copies), sets.take(copies)], ["tile", "node", "ngrams"]
                )


def joining_links(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Pairs of similar ``sets`` that connect all which any similar pairs connect, at most one
    fewer than there are sets."""
    sizes = np.array([len(s) for s in sets])
    links: list[tuple[int, int]] = []
    if len(sets) == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return [(0, 1)] if 100 * both >= percent * (sizes.sum() - both) else []
    firsts = np.cumsum(sizes) - sizes
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    group, own = np.arange(len(sets)), np.zeros(len(distinct), bool)
    for k in range(len(sets) - 1):
        close = 100 * np.minimum(sizes[k], sizes) >= percent * np.maximum(sizes[k], sizes)
        others = np.flatnonzero(close & (group != group[k]))
        others = others[others > k]
        if not len(others):
            continue
        mine = codes[firsts[k] : firsts[k] + sizes[k]]
        own[mine] = True
        if 8 * len(others) < len(sets):
            both = np.array([np.count_nonzero(own[codes[firsts[j] : firsts[j] + sizes[j]]]) for j in others])
        else:
            both = np.add.reduceat(own[codes], firsts, dtype=np.int64)[others]
        own[mine] = False
        for j in others[100 * both >= percent * (sizes[k] + sizes[others] - both)]:
            if group[j] != group[k]:
                group[group == group[j]] = group[k]
                links.append((k, int(j)))
    return links


def _tile_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the documents of each tile; rows come sorted by tile."""
    tile, nodes, sets = None, [], []

    def linked() -> pa.RecordBatch:
        found = joining_links(sets) if len(sets) > 1 else []
        a, b = ([nodes[pair[side]] for pair in found] for side in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    for batch in batches:
        for key, node, packed in zip(*(batch.column(c) for c in ("tile", "node", "ngrams"))):
            if key.as_py() != tile:
                yield linked()
                tile, nodes, sets = key.as_py(), [], []
            nodes.append(node.as_py())
            sets.append(np.frombuffer(packed.as_buffer(), np.uint64).copy())
    yield linked()


def _written(rows: DataFrame, label: str) -> DataFrame:
    path = new_run_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _compared(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` among the documents of each tile of stored ``members`` (``tile``, ``node``)."""
    tiles = members.groupBy(F.col("node").alias("doc_id")).agg(F.collect_set("tile").alias("tiles"))
    sets = join_counted(texts, tiles, "doc_id").mapInArrow(_sets_for_tiles, "tile long, node long, ngrams binary")
    ordered = sets.repartition("tile").sortWithinPartitions("tile")
    return _written(ordered.mapInArrow(_tile_links, "a long, b long"), "links")


def _meetings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of documents that share an n-gram; if it has many holders, the crowd's members.

    Rows come sorted by n-gram and node. A crowd is named after its first member, and its rows
    are passed on as they come, however many they are.
    """
    names = ["a", "b", "least", "crowd", "node", "n_shingles"]
    kept: np.ndarray | None = None
    crowd: tuple[int, int] | None = None

    def rows(pairs: list[np.ndarray], members: list[np.ndarray]) -> pa.RecordBatch:
        none = [pa.nulls(len(members[0]), pa.int64())] * 3, [pa.nulls(len(pairs[0]), pa.int64())] * 3
        columns = [[pa.array(p), m] for p, m in zip(pairs, none[0])] + [[p, pa.array(m)] for p, m in zip(none[1], members)]
        return pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in columns], names)

    def met(table: np.ndarray, last: bool) -> pa.RecordBatch:
        nonlocal kept, crowd
        ngram, node, size, shared = table
        starts = np.flatnonzero(np.concatenate(([True], ngram[1:] != ngram[:-1])))
        counts = np.diff(np.append(starts, len(ngram)))
        large = counts > CROWD
        names_of = node[starts]
        if crowd is not None and ngram[0] == crowd[0]:
            large[0], names_of[0] = True, crowd[1]
        crowd = (ngram[-1], names_of[-1]) if large[-1] else None
        kept = None if large[-1] or last else table[:, starts[-1] :]
        small = ~large
        if kept is not None:
            small[-1] = False
        end = np.repeat(starts + counts, counts)
        left = np.flatnonzero(np.repeat(small, counts))
        found = [np.zeros((3, 0), np.int64)]
        step = 1
        while len(left := left[left + step < end[left]]):
            right = left + step
            low, high = np.minimum(size[left], size[right]), np.maximum(size[left], size[right])
            close = (100 * low >= PERCENT * high) & (node[left] != node[right])
            a, b = left[close], right[close]
            found.append(np.stack([node[a], node[b], np.minimum(shared[a], shared[b])]))
            step += 1
        many = np.repeat(large, counts)
        return rows(list(np.concatenate(found, 1)), [np.repeat(names_of, counts)[many], node[many], size[many]])

    for batch in batches:
        if batch.num_rows:
            table = np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])
            yield met(table if kept is None else np.concatenate((kept, table), 1), False)
    if kept is not None:
        yield met(kept, True)


def _rare_holders(nodes: DataFrame) -> DataFrame:
    """What ``_meetings`` finds for the rare n-grams of all prefixes."""
    ngrams = nodes.select(F.explode(F.slice("prefix", F.lit(1), F.col("rare"))).alias("ngram"), "node", "n_shingles", "shared")
    ordered = ngrams.repartition("ngram").sortWithinPartitions("ngram", "node")
    return ordered.mapInArrow(_meetings, "a long, b long, least long, crowd long, node long, n_shingles long")


def _common_holders(nodes: DataFrame) -> DataFrame:
    """The crowd of each common n-gram that several prefixes hold. Smallest members are found in
    each task first, so an n-gram that very many hold costs no more than others."""
    rest = F.slice("prefix", F.col("rare") + 1, F.size("prefix"))
    ngrams = _written(nodes.select("node", "n_shingles", F.explode(rest).alias("ngram")), "common-holders")
    crowds = ngrams.groupBy("ngram").agg(F.min("node").alias("crowd"), F.max("node").alias("last")).where("crowd < last")
    return ngrams.join(_written(crowds.select("ngram", "crowd"), "common-crowds"), "ngram").drop("ngram")


def _candidate_tiles(held: DataFrame) -> DataFrame:
    """Tiles of the pairs that share enough n-grams held by few prefixes."""
    counted = held.where("a IS NOT NULL").groupBy("a", "b").agg(F.count("*").alias("found"), F.max("least").alias("least"))
    chosen = _written(counted.where(F.col("found") >= F.col("least")).select("a", "b"), "candidates")
    # Documents with the same smallest partner meet in one tile, or in a few if they are many.
    sides = chosen.unionByName(chosen.select(F.col("b").alias("a"), F.col("a").alias("b")))
    label = sides.groupBy("a").agg(F.least("a", F.min("b")).alias("label"))
    parts = label.groupBy("label").agg(F.ceil(F.count("*") / 512).alias("parts"))
    block = F.xxhash64("label", F.pmod(F.xxhash64("a"), "parts"))
    blocks = _written(label.join(parts, "label").select("a", block.alias("block")), "blocks")
    tiled = chosen.join(blocks.toDF("a", "a_block"), "a").join(blocks.toDF("b", "b_block"), "b")
    tile = F.xxhash64(F.least("a_block", "b_block"), F.greatest("a_block", "b_block"))
    return tiled.select(tile.alias("tile"), F.explode(F.array("a", "b")).alias("node"))


def _crowds(held: DataFrame, tile_size: int) -> DataFrame:
    """Members of each crowd, and into how many tiles it must be cut."""
    members = held.select("crowd", "node", "n_shingles").distinct()
    parts = members.groupBy("crowd").agg(F.ceil(F.sum("n_shingles") / tile_size).alias("parts"))
    return _written(members.join(parts, "crowd"), "crowds")


def _crowd_tiles(crowds: DataFrame) -> DataFrame:
    """Tiles of whole crowds, or of parts of a crowd with one common member."""
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    part = F.when(F.col("node") == F.col("crowd"), everywhere).otherwise(F.array(F.pmod(F.xxhash64("node"), "parts")))
    return crowds.select("crowd", "node", F.explode(part).alias("part")).select(
        F.xxhash64("crowd", "part").alias("tile"), "node"
    )


def _open_tiles(crowds: DataFrame, links: DataFrame, tile_size: int) -> DataFrame:
    """Tiles that compare what is still apart in cut crowds with all of the crowd.

    A crowd's largest group is cut into parts of its own, which need no look at each other.
    """
    groups = connected_components(links)
    cut = crowds.where("parts > 1").join(groups, "node", "left")
    cut = _written(cut.select("crowd", "node", "n_shingles", F.coalesce("component", "node").alias("group")), "cut-crowds")
    sizes = cut.groupBy("crowd", "group").agg(F.sum("n_shingles").alias("n"))
    largest = sizes.groupBy("crowd").agg(F.max(F.struct("n", "group")).alias("main"), F.sum("n").alias("n"))
    parts = largest.where("n > main.n").select(
        "crowd",
        F.col("main.group").alias("main"),
        F.ceil(F.col("main.n") / tile_size).alias("inner"),
        F.ceil((F.col("n") - F.col("main.n")) / tile_size).alias("outer"),
    )
    inside, place = F.col("group") == F.col("main"), F.xxhash64("node")
    return (
        cut.join(parts, "crowd")
        .withColumn("part", F.when(inside, F.pmod(place, "inner")).otherwise(F.col("inner") + F.pmod(place, "outer")))
        .withColumn("first", F.when(inside, F.col("inner")).otherwise(F.lit(0).cast("long")))
        .withColumn("other", F.explode(F.sequence("first", F.col("inner") + F.col("outer") - 1)))
        .select(F.xxhash64("crowd", F.least("part", "other"), F.greatest("part", "other")).alias("tile"), "node")
    )


def similar_set_groups(documents: DataFrame, tile_size: int = TILE) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id of its group, of every
    row of ``documents`` (``doc_id``, ``text``)."""
    texts = documents.select("doc_id", "text")
    signed = _written(
        texts.mapInArrow(
            _prefixes(*common_ngrams(texts)),
            "doc_id long, n_shingles long, same long, shared int, rare int, prefix array<long>",
        ),
        "prefixes",
    )
    has_set = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    nodes = _written(
        signed.where(has_set)
        .groupBy("same", "n_shingles")
        .agg(F.min(F.struct("doc_id", "shared", "rare", "prefix")).alias("first"), F.count("*").alias("copies"))
        .select("same", "n_shingles", "copies", F.col("first.doc_id").alias("node"), "first.shared", "first.rare", "first.prefix"),
        "distinct-sets",
    )
    held = _written(_rare_holders(nodes), "rare-holders")
    crowds = _crowds(held.where("crowd IS NOT NULL").unionByName(_common_holders(nodes), allowMissingColumns=True), tile_size)
    members = _written(_candidate_tiles(held).unionByName(_crowd_tiles(crowds)), "tiles")
    links = _compared(members, texts)
    if crowds.where("parts > 1").head(1):
        links = links.unionByName(_compared(_written(_open_tiles(crowds, links, tile_size), "open-tiles"), texts))
    groups = nodes.select("same", "n_shingles", "copies", "node").join(connected_components(links), "node", "left")
    groups = _written(groups.withColumn("component_id", F.coalesce("component", "node")), "groups")
    rows = signed.select("doc_id", "same", "n_shingles")
    joined = join_groups(
        rows.where(has_set), groups.select("same", "n_shingles", "copies", "component_id"), ["same", "n_shingles"],
        "copies", rows.count(),
    )
    alone = rows.where(~has_set).withColumn("component_id", F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", "component_id").unionByName(
        alone.select("doc_id", "n_shingles", "component_id")
    )


def document_set_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-word shingle count and group of nearly equal sets of every document."""
    return similar_set_groups(read_table(spark, data_dir, "documents"))
