"""Resampling, clustering and the similarity join against brute force, on small invented rows.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from kiln.llm import centroids, components, resampling, similar_sets

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def invented(seed: int) -> list[tuple]:
    """Prose with exact and near copies, a common passage, NULLs, empty and long texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéßÄ9", k=rng.randint(2, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    rows = [(i, prose(rng.randint(3, 60)) + "\n" + prose(20)) for i in range(60)]
    for first in (60, 130):
        base = prose(200).split()
        for i in range(first, first + 70):
            words = list(base)
            for place in rng.sample(range(200), rng.randint(0, 6)):
                words[place] = rng.choice(vocabulary)
            rows.append((i, " ".join(words)))
    passage = prose(80)
    rows += [(i, prose(20) + " " + passage) for i in range(200, 250)]
    rows += [(250, None), (251, ""), (252, " \n\t "), (253, "One"), (254, "one"), (255, prose(5000)), (256, "a a " * 40)]
    rows += [(257, "w " * 9 + "x" * 70_000), (258, "-- ?? !"), (0, rows[0][1]), (None, "no id here"), (None, None)]
    rng.shuffle(rows)
    return rows


def connected(sets: dict, percent: int) -> dict:
    ids, group = sorted(sets), {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: root(i) for i in ids}


def joined(links: list[tuple]) -> dict:
    """The smallest connected node of each other node, link by link."""
    group = {}

    def root(node):
        while group.setdefault(node, node) != node:
            node = group[node]
        return node

    for a, b in links:
        if a is not None and b is not None:
            low, high = sorted((root(a), root(b)))
            group[high] = low
    return {node: root(node) for node in group if root(node) != node}


@pytest.mark.parametrize("most_sent", [components.BROADCAST_ROWS, 0])
def test_components_equal_union_of_links(spark, monkeypatch, most_sent):
    monkeypatch.setattr(components, "BROADCAST_ROWS", most_sent)
    rng = random.Random(8)
    path = rng.sample(range(1000, 1200), 200)
    links = [*zip(path, path[1:]), *((i + 1, i) for i in range(2000, 2100)), *((9000, i) for i in range(3000, 3100))]
    links += [(rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(150)] + [(5, 5), (None, 7), (7, None)]
    table = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert table.columns == ["node", "component"]
    found = table.collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == joined(links)


def test_groups_of_copies_need_few_stages(spark):
    """Ten groups in which everything links to its two neighbours and to the first one."""
    links = [(g * 1000 + i, g * 1000 + j) for g in range(10) for i in range(1, 50) for j in {0, i - 1}]
    rows = spark.createDataFrame(links, "a long, b long")
    spark.sparkContext.setJobGroup("components", "components")
    try:
        assert components.connected_components(rows).count() == 490
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup("components")]
    assert sum(len(job.stageIds) for job in jobs) <= 30


@pytest.mark.parametrize("tile_size", [similar_sets.TILE, 3000])
def test_similar_sets_equal_all_pairs(spark, tile_size):
    rows = invented(5)
    sets = {}
    for i, text in rows:
        words = WORDS.findall((text or "").translate(UPPER))
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "doc_id AS node", "text AS ngram")
    found = similar_sets.similar_set_groups(documents.repartition(5), tile_size).collect()
    assert sorted(r.doc_id for r in found if r.doc_id is not None) == sorted(i for i, _ in rows if i is not None)
    assert {r.n_shingles for r in found if r.doc_id is None} == {0, 1}
    sets.pop(None)
    expected = connected(sets, 90)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {
        i: (len(sets[i]), expected[i]) for i in sets
    }
    assert 5 < len(set(expected.values()) - {i for i in sets if i < 60}) < 190


def test_common_words_bring_no_texts_together(spark, monkeypatch):
    """Unrelated texts share n-grams of common words, too few times for these to be counted."""
    rng = random.Random(8)
    text = lambda i: " ".join(f"own{i}x{k}" if k % 5 == 0 else rng.choice(["the", "of", "and", "to", "in"]) for k in range(300))
    documents = spark.createDataFrame([(i, text(i)) for i in range(similar_sets.CROWD // 2)], "doc_id long, text string")
    compared, rows = similar_sets._compared, []
    monkeypatch.setattr(similar_sets, "_compared", lambda members, texts: rows.append(members.count()) or compared(members, texts))
    found = similar_sets.similar_set_groups(documents.coalesce(1)).collect()
    assert all(r.component_id == r.doc_id for r in found)
    assert rows == [0]


def test_crowd_over_several_batches():
    """Rows of one n-gram arrive in pieces; ids may be negative."""
    import pyarrow as pa

    column = [(5, n, 20, 2) for n in (-3, 4)] + [(7, n, 20, 2) for n in range(-40, 40)] + [(9, 1, 20, 2), (9, 2, 30, 2)]
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*column[k : k + 10])], list("abcd")) for k in range(0, 84, 10)]
    found = [r for b in similar_sets._meetings(batches) for r in b.to_pylist()]
    assert [(r["a"], r["b"]) for r in found if r["a"] is not None] == [(-3, 4)]
    assert [(r["crowd"], r["node"]) for r in found if r["a"] is None] == [(-40, n) for n in range(-40, 40)]


def scores(rows: list, target: list) -> dict:
    """Features, weight and score per id, word by word."""

    def features(text):
        words = LETTERS.findall((text or "").translate(UPPER))
        return [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]

    count = lambda texts: Counter(zlib.crc32(f.encode()) % 10000 for t in texts for f in features(t))
    s, t = count(x for _, x in rows), count(target)
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000))))
    found = {}
    for i, text in rows:
        own = features(text)
        weight = sum(gain(zlib.crc32(f.encode()) % 10000) for f in own)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        words = LETTERS.findall((text or "").translate(UPPER))
        found.setdefault(i, []).append((len(own), weight, weight + noise, len(words)))
    return found


@pytest.mark.parametrize("percent", [5, 60])
def test_draw_equals_word_by_word_scores(spark, percent):
    rows = invented(6)
    target = [(1, rows[0][1]), (2, "One two THREE"), (3, None)]
    expected = scores(rows, [t for _, t in target])
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    benchmark = spark.createDataFrame(target, "item_id long, text string")
    found = resampling.ranked_draw(resampling.importance_scores(documents, benchmark), percent).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_features, r.weight, r.score, r.n_words) in expected[r.doc_id]
    order = sorted((-s[2], math.inf if i is None else i) for i, own in expected.items() for s in own if s[3] >= 20)
    drawn = sorted((r.rank, -r.score, math.inf if r.doc_id is None else r.doc_id) for r in found if r.rank)
    count = percent * len(order) // 100
    assert drawn == [(k + 1, *order[k]) for k in range(count)]


def test_draw_from_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    assert resampling.ranked_draw(resampling.importance_scores(empty, one)).collect() == []
    assert [r.rank for r in resampling.ranked_draw(resampling.importance_scores(one, empty), 100).collect()] == [1]


def plain_clusters(vectors: list, clusters: int, rounds: int) -> tuple[list, list]:
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    order = sorted(vectors, key=lambda v: (hashlib.sha256(f"1:{v[0]}".encode()).hexdigest(), v[1]))
    middle = [list(v) for _, v in order[:clusters]]
    nearest = lambda v: min(range(len(middle)), key=lambda j: (square(v, middle[j]), j))
    for _ in range(rounds):
        own = [nearest(v) for _, v in vectors]
        for j in set(own):
            mine = [v for (_, v), k in zip(vectors, own) if k == j]
            middle[j] = [sum(c) // len(mine) for c in zip(*mine)]
    return sorted((i, nearest(v), square(v, middle[nearest(v)])) for i, v in vectors), middle


def test_clusters_equal_full_scans(spark):
    rng = random.Random(7)
    spots = [[rng.gauss(0, 2) for _ in range(64)] for _ in range(5)]
    rows = [(i, [rng.gauss(m, 0.7) for m in rng.choice(spots)]) for i in range(300)]
    rows += [(i, [0.5] * 64) for i in range(300, 400)] + [rows[3], rows[3]]
    odd = [(900, None), (901, [1.0] * 63), (902, [None] + [1.0] * 63), (903, [math.nan] * 64), (904, [math.inf] * 64)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    vectors = [(i, [math.floor(64 * x) for x in v]) for i, v in rows]
    for rounds in (3, 8):
        expected, middle = plain_clusters(vectors, 16, rounds)
        found = centroids.cluster_vectors(centroids.whole_vectors(table.repartition(4)), rounds=rounds).collect()
        assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == expected
        assert {r.inertia for r in found} == {sum(d for *_, d in expected)}
        for r in found:
            assert r.cluster_inertia == sum(d for _, j, d in expected if j == r.cluster)
            assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, middle[r.cluster])).encode()).hexdigest()


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.1] * 64), (2, [3e6] * 64), (3, [2.0] * 64)], "vec_id long, embedding array<double>")
    assert [r.distance for r in centroids.cluster_vectors(centroids.whole_vectors(table)).collect()] == [0, 0]
    assert centroids.cluster_vectors(centroids.whole_vectors(table.where("vec_id = 2"))).collect() == []
