"""Operators on documents against brute force, on small invented rows with odd ones among them.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from kiln.llm import (
    decontamination,
    language_id,
    line_dedup,
    near_duplicates,
    piece_encoding,
    quality_model,
    quality_rules,
    repeated_text,
    sharding,
    toxicity,
)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string"


def invented(seed: int = 1) -> list[tuple]:
    """Random prose with exact and near copies, shared lines, NULLs, empty and long texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    rows = [(i, "\n".join(prose(rng.randint(3, 40)) for _ in range(3)), f"site{i % 12}") for i in range(60)]
    base = prose(120)
    for i in range(60, 80):
        words = base.split()
        words[rng.randrange(120)] = "changed"
        rows.append((i, " ".join(words), f"site{i % 12}"))
    rows += [(i, "shared footer line\n" + prose(30), f"site{i % 12}") for i in range(80, 100)]
    rows += [(100, None, None), (101, "", "x"), (102, " \n\t ", "x"), (103, "one", "x"), (104, "one", None)]
    rows += [(105, prose(5000), "x"), (106, "|" * 70 + "\n" + "a a " * 40, "x"), (None, "no id here", "x")]
    return rows


@pytest.fixture(scope="module")
def rows():
    return invented()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def test_near_duplicates_equal_all_pairs(documents, rows):
    sets = {}
    for i, text, _ in rows:
        words = WORDS.findall((text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    ids = sorted(i for i in sets if i is not None)
    group = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in ids):
            break
    found = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(documents).collect()}
    assert {i: found[i].component_id for i in ids} == group
    assert {i: found[i].n_shingles for i in ids} == {i: len(sets[i]) for i in ids}


def test_every_revision_of_one_original_joins_it(spark):
    """Revisions are near the original but not near each other, so each needs its own link."""
    rng = random.Random(8)
    original = [f"w{k}" for k in range(400)]
    rows = [(0, " ".join(original))]
    for i in range(1, 1001):
        words = list(original)
        for place in rng.sample(range(0, 400, 5), 9):
            words[place + 2] = f"r{i}"
        rows.append((i, " ".join(words)))
    shingles = [{tuple(t.split()[k : k + 5]) for k in range(396)} for _, t in rows]
    assert all(4 * len(shingles[0] & s) >= 3 * len(shingles[0] | s) for s in shingles)
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert {r.component_id for r in near_duplicates.near_duplicate_groups(documents).collect()} == {0}


def test_repeated_passages_equal_every_window(documents, rows):
    seen, expected = set(), {}
    for i, text, _ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        data = (text or "").encode()
        gone, own = set(), set()
        for k in range(len(data) - 49):
            window = data[k : k + 50]
            if window in seen:
                gone.update(range(k, k + 50))
            own.add(window)
        seen |= own
        expected[i] = bytes(b for k, b in enumerate(data) if k not in gone)
    found = {r.doc_id: bytes(r.kept) for r in repeated_text.without_repeats(documents).collect()}
    assert {i: found[i] for i in expected} == expected


def test_benchmark_windows_equal_word_search(spark, documents, rows):
    long_text = next(t for i, t, _ in rows if i == 105)
    items = [(1, " ".join(long_text.split()[50:75])), (2, "One"), (3, None), (4, "!?"), (2, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r.items for r in decontamination.find_passages(documents, benchmark).collect()}
    assert found[105] == ["1"] and found[103] == found[104] == ["2"] and found[100] == found[102] == []
    clean = decontamination.without_passages(documents, benchmark)
    assert clean.count() == len(rows) - 3 and clean.columns == documents.columns


def test_several_blocks_find_the_same(spark, documents, monkeypatch):
    items = [(i, " ".join(r.text.split()[:15])) for i, r in enumerate(documents.where("doc_id < 20").collect())]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    once = {r.doc_id: r["items"] for r in decontamination.find_passages(documents, benchmark).collect()}
    monkeypatch.setattr(decontamination, "BLOCK_PATTERNS", 40)
    assert {r.doc_id: r["items"] for r in decontamination.find_passages(documents, benchmark).collect()} == once


def test_rule_counts_equal_plain_python(documents, rows):
    found = {r.doc_id: r for r in quality_rules.judged(documents).collect()}
    for i, text, _ in rows:
        words = WORDS.findall(text or "")
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        again = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
        row = found[i]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_repeat_words, row.n_dup_lines) == (len(again), len(lines) - len(set(lines)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))


def test_lines_on_many_sites_go(documents, rows):
    found = {r.doc_id: r for r in line_dedup.remove_shared_lines(documents).collect()}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        expected = text.replace("shared footer line\n", "") if text else text
        assert found[i].text == expected
    assert found[80].n_removed == 1 and found[100].n_removed == 0


def test_shared_lines_go_from_short_pages_but_copied_pages_stay(spark):
    footer = "a footer that is much longer than the page itself"
    rows = [(i, f"{footer}\npage {i}", f"site{i}") for i in range(12)]
    rows += [(12, footer, "site12")] + [(i, "a page\ncopied whole", f"site{i}") for i in range(20, 32)]
    found = line_dedup.remove_shared_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    left = {r.doc_id: (r.text, r.n_removed) for r in found}
    assert left == {
        **{i: (f"page {i}", 1) for i in range(12)},
        12: ("", 1),
        **{i: ("a page\ncopied whole", 0) for i in range(20, 32)},
    }


def test_shards_are_even_and_gapless_and_move_little(spark, documents, rows, tmp_path):
    slotted = sharding.with_slots(documents, 512)
    path = str(tmp_path / "map")
    assert sharding.write_map(slotted, path, shards=3, slots=512) == 1
    placed = sharding.sharded(slotted, path, 1).collect()
    by_shard = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(3)}
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    assert sum(map(len, by_shard.values())) == len(rows)
    crc = {r.doc_id: r.text_crc32 for r in placed}
    assert all(crc[i] == zlib.crc32((text or "").encode()) for i, text, _ in rows)
    assert sharding.write_map(slotted, path, shards=4, slots=512) == 2
    after = sharding.latest_map(spark, path)[1]
    before = {r.virtual_slot: r.shard for r in spark.read.parquet(path).where("version = 1").collect()}
    sizes = {r.virtual_slot for r in placed}
    assert sum(before[s] != after[s] for s in sizes) < 0.6 * len(sizes)


def test_piece_ids_decode_to_the_same_text(spark, documents):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    odd = [(1, " a ▁ b  c\n\n\td", "x"), (2, "日本語 \U0001f600 é\x00", "x"), (3, " " * 900 + "x" * 900, "x")]
    both = documents.unionByName(spark.createDataFrame(odd, SCHEMA))
    assert piece_encoding.with_pieces(both).where("NOT round_trip").isEmpty()
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE)
    decoded = piece_encoding.decode_pieces(piece_encoding.encode_pieces(both, path), path)
    assert decoded.where("decoded <> coalesce(text, '')").isEmpty()


def test_streaming_search_finds_the_best_score():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    pieces = piece_encoding.PieceVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE))
    gains = dict(pieces.pieces.values())
    for text in ("hello▁world", "antidisestablishmentarianism" * 9, "▁" * 150, "internationalisation" * 12):
        best = [0.0] + [float("-inf")] * len(text)
        for end in range(1, len(text) + 1):
            known = (best[s] + pieces.pieces[text[s:end]][1] for s in range(max(0, end - 16), end) if text[s:end] in pieces.pieces)
            best[end] = max(known)
        assert sum(gains[i] for i in pieces.segment(text)) == pytest.approx(best[-1])


def test_stretches_searched_together_equal_the_windowed_search():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    pieces = piece_encoding.PieceVocabulary(os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL_FILE))
    rng = random.Random(8)
    texts = [" " + "".join(rng.choices("etaoinshrdé½日\U0001f600", k=rng.randint(1, 12))) for _ in range(500)]
    texts = ["", *texts, "", " " * 20, "x" * 300]
    data = "".join(texts).encode()
    offsets = np.cumsum([0, *(len(t.encode()) for t in texts)])
    ids, ends = pieces.encode(np.frombuffer(data, np.uint8), offsets)
    for k, text in enumerate(texts):
        assert ids[ends[k] : ends[k + 1]].tolist() == [*pieces.segment(text.replace(" ", "▁"))]


def test_longest_pieces_equal_substring_search():
    rng = random.Random(4)
    for _ in range(300):
        known, word = "".join(rng.choices("abc", k=rng.randint(0, 12))), "".join(rng.choices("abcd", k=rng.randint(1, 9)))
        start = count = 0
        while start < len(word):
            end = start + 1
            while end < len(word) and word[start : end + 1] in known:
                end += 1
            start, count = end, count + 1
        assert language_id.pieces(word, language_id.suffix_automaton(known)) == count


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    letters = {"aa": "abcde", "bb": "cdefg"}
    text = lambda lang: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    known = spark.createDataFrame(rows[:40], "doc_id long, text string, lang string")
    asked = spark.createDataFrame(rows[40:] + [(97, "½ ² ①", "-"), (98, None, "-"), (99, "12 !", "-")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.predict_languages(asked, known).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[40:])
    assert {found[i].lang_pred for i in (97, 98, 99)} == {"und"} and found[98].score == found[97].score == 0
    none = language_id.predict_languages(asked, known.limit(0)).collect()
    assert {r.lang_pred for r in none} == {"und"}


@pytest.mark.parametrize(("score", "marked"), [(toxicity.toxicity_scores, "nastyword"), (quality_model.quality_scores, "||")])
def test_classifiers_on_held_out_texts(spark, score, marked):
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)]
    rows = []
    for i in range(600):
        words = rng.choices(vocabulary, k=30)
        for k in range(0, 30, 4) if i % 3 == 0 else ():
            words[k] = marked
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    known = spark.createDataFrame(rows[:450], "doc_id long, text string, label int")
    odd = [(900, None, 0), (901, "", 0), (902, "abc", 0)]
    asked = spark.createDataFrame(rows[450:] + odd, "doc_id long, text string, extra int")
    found = score(asked, known).collect()
    assert len(found) == 153 and all(0 <= r.score <= 1 for r in found)
    right = [(r.score >= 0.5) == (r.extra == 1) for r in found if r.doc_id < 900]
    assert sum(right) / len(right) > 0.95
    assert score(asked, known.where("label = 1")).where("score < 0.5").isEmpty()
    assert score(asked.limit(0), known.limit(0)).count() == 0


@pytest.mark.parametrize("most_sent", [toxicity.BROADCAST_EXPRESSIONS, 0])
def test_every_ngram_keeps_its_own_ratio(spark, monkeypatch, most_sent):
    """The two texts are n-grams that a hash table of 2,097,143 places would not tell apart."""
    monkeypatch.setattr(toxicity, "BROADCAST_EXPRESSIONS", most_sent)
    rng, seen = random.Random(9), {}
    while True:
        mild = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5))
        rude = seen.setdefault(int.from_bytes(mild.encode(), "big") % 2_097_143, mild)
        if rude != mild:
            break
    rows = [(i, rude if i % 3 == 0 else mild, int(i % 3 == 0)) for i in range(600)]
    known = spark.createDataFrame(rows, "doc_id long, text string, label int")
    asked = spark.createDataFrame([(1, rude), (2, mild), (2, mild), (3, None), (4, "")], "doc_id long, text string")
    found = toxicity.toxicity_scores(asked, known).collect()
    score = {r.doc_id: r.score for r in found}
    assert len(found) == 5 and score[1] > 0.5 > score[2] and score[3] == score[4]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert repeated_text.without_repeats(empty).count() == 0
    assert line_dedup.remove_shared_lines(empty).count() == 0
    assert quality_rules.judged(empty).count() == 0
    assert decontamination.find_passages(empty, benchmark).count() == 0


@pytest.mark.parametrize("most_sent", [toxicity.BROADCAST_EXPRESSIONS, 0])
def test_unseen_forms_of_an_insult_are_known_by_their_beginning(spark, monkeypatch, most_sent):
    """The insult and all words are made up; long mild texts hold one chance hit and stay clean."""
    monkeypatch.setattr(toxicity, "BROADCAST_EXPRESSIONS", most_sent)
    rng = random.Random(12)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)]
    endings = ["".join(rng.choices("klmn", k=3)) for _ in range(40)]
    rude = lambda ends: " ".join(rng.choices(vocabulary, k=20) + ["Zoqué" + rng.choice(ends) for _ in range(3)])
    mild = lambda n: " ".join(rng.choices(vocabulary, k=n))
    known = [(i, rude(endings[:20]) if i % 4 == 0 else mild(23), int(i % 4 == 0)) for i in range(400)]
    asked = [(i, rude(endings[20:])) for i in range(50)] + [(i, mild(23)) for i in range(50, 100)]
    asked += [(100, mild(4000) + " zoquéx"), (101, None), (102, "12 !"), (103, asked[0][1]), (0, asked[0][1])]
    known = spark.createDataFrame(known, "doc_id long, text string, label int")
    found = toxicity.toxicity_scores(spark.createDataFrame(asked, "doc_id long, text string"), known).collect()
    assert len(found) == len(asked)
    assert {r.doc_id for r in found if r.score >= 0.5} == {*range(50), 103}
