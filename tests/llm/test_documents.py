"""Operators on documents against brute-force versions, with odd rows and empty tables."""

from __future__ import annotations

import hashlib
import re
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, prose, texts
from tributary.llm import decontamination, mixing, neardup, passages, quality, sharding, substrings, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def key(x):
    return tuple((v is not None, v if v is not None else 0) for v in x)


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark):
    rows = [(i, prose(i % 350, 20 + i % 50), "a") for i in range(700)] + texts()
    got = sharding.shard_records(documents(spark, rows), shards=4).collect()
    assert len(got) == len(rows)
    size, slots, shards = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
        shards[(r.text_crc32, r.size)].add(r.shard)
    assert max(size.values()) < 1.02 * min(size.values())
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert all(len(v) == 1 for v in shards.values())


def test_a_text_heavier_than_a_shard_is_split(spark):
    got = sharding.shard_records(documents(spark, [(i, "the same text", "a") for i in range(2000)]), shards=4)
    sizes = [r.n for r in got.groupBy("shard").agg(F.sum("size").alias("n")).collect()]
    assert len(sizes) == 4 and max(sizes) < 1.1 * min(sizes)


def test_other_texts_beside_a_heavy_one_stay_together(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SLOTS", 1)               # every text in the slot of the heavy one
    rows = [(i, "the same text", "a") for i in range(2000)] + [(3000 + i, f"text {i % 3}", "a") for i in range(30)]
    shards = defaultdict(set)
    for r in sharding.shard_records(documents(spark, rows), shards=4).collect():
        shards[r.text_crc32].add(r.shard)
    assert sorted(map(len, shards.values())) == [1, 1, 1, 4]


def test_stages_keep_columns_of_any_name(spark):
    names = ["_copy", "_copies", "_id", "_row", "_marked", "_own", "row", "own", "part", "size", "record", "kept", "text_hash", "marked"]
    given = documents(spark, [(i, prose(i, 60), "a") for i in range(20)]).drop("shard").withColumns({n: F.lit(n) for n in names})
    for stage in (mixing.mixed, neardup.without_near_duplicates, sharding.with_shard):
        got = stage(given)
        assert got.columns[: len(given.columns)] == given.columns and got.where(" and ".join(f"{n} = '{n}'" for n in names)).count() == 20


def test_rebalancing_moves_few_slots_and_versions_stay_readable(spark, tmp_path):
    sizes = {(s, -1): 100 for s in range(400)}
    old = sharding.SlotMap(1, 4, {k: k[0] % 4 for k in sizes}).rebalanced(sizes)
    grown = sizes | {(s, -1): 150 for s in range(0, 40, 4)}
    new = old.rebalanced(grown)
    moved = [k for k in sizes if old.entries[k] != new.entries[k]]
    assert new.version == old.version + 1 and 0 < len(moved) < 20
    for m in (old, new):
        m.save(spark, str(tmp_path / "maps"))
    assert sharding.SlotMap.load(spark, str(tmp_path / "maps"), old.version) == old


def expected_targets(sizes: dict, weights=(5, 2, 1), passes=3) -> dict:
    """Share by weight; cut what exceeds its limit and share that again until nothing does."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed: dict = {}
    while True:
        free = [s for s in names if s not in fixed]
        left = sum(sizes.values()) - sum(fixed.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s: passes * sizes[s] for s in free if share[s] > passes * sizes[s] + 1e-9}
        if not over:
            return fixed | share
        fixed |= over


def test_the_mix_meets_its_targets_and_no_document_comes_too_often(spark):
    rows = [(i, prose(i, 40 + i % 300), f"s{(i % 10) ** 2 // 20}") for i in range(500)] + texts()
    got = mixing.mix_documents(documents(spark, rows), block_words=16).collect()
    sizes, taken = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(WORD.findall(text or ""))
    for r in got:
        taken[r.source] += r.taken
        assert r.taken <= 3 * r.size and r.source_size == sizes[r.source]
    wanted = expected_targets(sizes)
    assert len(got) == len(rows)
    assert {r.source: pytest.approx(r.target) for r in got} == wanted
    assert all(abs(taken[s] - wanted[s]) <= 32 for s in wanted)


def test_permutations_meet_every_number_once(spark):
    for n in (1, 2, 7, 1000):
        got = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit("seed")).alias("p")).collect()
        assert sorted(r.p for r in got) == list(range(n))


def test_text_measures_equal_a_plain_count(spark):
    def plain(text):
        text = text or ""
        words, lines, seen, repeated = WORD.findall(text), text.split("\n"), set(), 0
        for line in lines:
            if WORD.search(line):
                repeated += line in seen
                seen.add(line)
        windows = list(zip(words, words[1:], words[2:]))
        twice = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(twice)

    rows = [(i, t, s) for i, t, s in texts() if len(t or "") < 5000] + [(20, "a b c a b c a b\na b\na b\n\n# $", "a"), (21, "a a a a a", "a")]
    got = quality.text_measures(documents(spark, rows)).collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got] == [plain(t) for _, t, _ in rows]


def test_binomial_tails_are_exact(spark):
    from math import comb

    for n, k, risk in ((20, 0, 0.1), (100, 2, 0.05), (1000, 31, 0.05), (1000, 60, 0.05)):
        exact = sum(comb(n, i) * risk**i * (1 - risk) ** (n - i) for i in range(k + 1)) if k < n * risk else 1.0
        got = spark.range(1).select(quality.binomial_tail(F.lit(k), F.lit(n), risk)).first()[0]
        assert got == pytest.approx(exact, rel=1e-9)


def test_quality_rules_reject_junk_and_keep_good_documents(spark):
    junk = lambda i: " ".join(w + "###" for w in prose(i, 80).split())
    rows = [(i, junk(i) if i % 4 == 0 else prose(i, 80), "a") for i in range(800)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(600)] + [(None, 1), (3, None)], "doc_id long, quality int")
    got = quality.judge_quality(documents(spark, rows), labels).collect()
    assert all(r.kept == (r.doc_id % 4 != 0) for r in got)
    assert all(r.kept for r in quality.judge_quality(documents(spark, rows), labels.limit(0)).collect())


def test_toxicity_is_learnt_and_held_out_rows_are_right(spark):
    # "bxdword" and "vxleword" stand for insults; all rows are made up for this test.
    rows = [(i, prose(i, 60) + (" bxdword vxleword " if i % 5 == 0 else " ") + prose(i + 5000, 60), "a") for i in range(1000)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(1000)], "doc_id long, toxic int")
    got = toxicity.judge_toxicity(documents(spark, rows + [(2001, None, None), (2002, "", None), (2003, " ", None)]), labels).collect()
    assert len(got) == 1003 and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out]
    assert len(held) > 250 and all(r.predicted == (r.doc_id % 5 == 0 and r.doc_id < 1000) for r in held)
    left = toxicity.without_toxic(documents(spark, rows), labels)
    assert left.columns == documents(spark, rows).columns and abs(left.count() - 800) < 5
    assert toxicity.judge_toxicity(documents(spark), labels.limit(0)).first().score == 0.5


def test_toxicity_model_takes_little_memory_for_many_texts():
    text = prose(1, 400)
    batches = (pa.RecordBatch.from_pydict({"text": [text] * 1500, "toxic": [0] * 1500}) for _ in range(2))
    tracemalloc.start()
    try:
        toxicity.fit(batches, toxicity.Ftrl(passes=0))
        assert tracemalloc.get_traced_memory()[1] < 110e6
    finally:
        tracemalloc.stop()


def components_of(rows, words, percent):
    sets = []
    for i, text in rows:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k: k + words]) for k in range(max(len(w) - words + 1, 1))} if w else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root = [root[j] if r == root[i] else r for r in root]
    ids = [[rows[k][0] for k in range(len(rows)) if root[k] == r and rows[k][0] is not None] for r in root]
    return [(i, len(s), min(x) if x else None) for (i, _), s, x in zip(rows, sets, ids)]


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, words):
    base = prose(99, 120).split()
    chain = [(100 + k, " ".join(base[:100 - 4 * k] + [f"w{i}" for i in range(4 * k)]), "a") for k in range(12)]
    rows = texts() + chain
    got = neardup.near_duplicates(documents(spark, rows), words=words).collect()
    wanted = components_of([(i, t) for i, t, _ in rows], words, 80)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=key) == sorted(wanted, key=key)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    given = texts()
    rows = given + [(13, prose(14, 60), "b"), (13, given[0][1], "b"), (None, prose(15, 60), "a"), (None, prose(15, 60), "a"), (4, None, "b")]
    left = neardup.without_near_duplicates(documents(spark, rows))
    gone = [(2, given[1][1]), (3, given[2][1]), (8, "Word"), (13, prose(5, 60)), (None, given[0][1]), (13, given[0][1]), (None, prose(15, 60))]
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter((i, t) for i, t, _ in rows) - Counter(gone)
    assert left.columns == documents(spark).columns


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", 500)
    base = prose(7, 100).split()
    rows = [(i, " ".join(base[:i] + [f"new{i}"] + base[i + 1:]), "a") for i in range(60)]
    assert {r.component_id for r in neardup.near_duplicates(documents(spark, rows), words=2).collect()} == {0}


def test_repeated_passages_are_found_with_their_first_place(spark):
    passage = prose(50, 70)
    near = passage + " more"
    rows = [(1, prose(51, 60) + "\n" + passage, "a"), (2, passage + "\n" + prose(52, 60), "a"), (3, near, "a"), (4, prose(53, 80), "a"),
            (5, "short line\nshort line", "a"), (6, None, "a"), (None, passage, "a")]
    got = passages.repeated_passages(documents(spark, rows)).collect()
    assert sorted(((r.doc_id, r.paragraph, r.removed) for r in got), key=key) == sorted(
        [(1, 1, False), (2, 0, True), (3, 0, True), (None, 0, True)], key=key)
    assert {(r.kept_doc_id, r.kept_paragraph) for r in got} == {(1, 1)}


def test_groups_in_one_stream_keep_all_links_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_SHINGLES", 150)     # the larger groups take several blocks
    rows, sets = [], {}
    for group in range(40):
        words = prose(group // 2, 60).split()               # every other group has the texts of the one before
        for k in range(2 + group % 5):
            text = " ".join(words[k:] + prose(100 + k, k).split()) if k % 3 else " ".join(words + [f"end{group}", str(k)])
            (_, (found,)), = neardup.shingle_sets(pa.array([text]), 2)
            rows.append((neardup.set_id(found), group, len(found), text))
            sets[group, rows[-1][0]] = set(found.tolist())
    members = neardup.in_blocks(spark.createDataFrame(rows, "node long, root long, n_shingles long, text string"))
    got = {tuple(sorted(r)) for r in neardup.links_between(members, 2, 80).collect()}
    alike = lambda x, y: 100 * len(x & y) >= 80 * len(x | y)
    expected = {(a, b) for (g, a), x in sets.items() for (h, b), y in sets.items() if g == h and a < b and alike(x, y)}

    def classes(links):
        root = {n: n for _, n in sets}
        for _ in root:
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
        return root

    assert got <= expected and got and classes(got) == classes(expected)


def test_passages_over_several_lines_and_inside_longer_ones_are_found(spark):
    passage = prose(60, 50).split()
    joined, broken = " ".join(passage), "\n".join(" ".join(passage[k: k + 17]) for k in range(0, 50, 17))
    long = prose(61, 400).split()
    edited = " ".join(w if k % 45 else "changed" for k, w in enumerate(long))
    rows = [(1, f"{prose(62, 90)} {joined} {prose(63, 90)}", "a"), (2, f"{prose(64, 30)}\n{broken}\n\n{prose(65, 30)}\n", "a"), (3, broken, "a"),
            (4, f"{prose(66, 300)} {' '.join(long)} {prose(67, 300)}", "a"), (5, f"{prose(68, 300)} {edited} {prose(69, 300)}", "a"),
            (6, " ".join(passage[:49]), "a")]
    got = passages.repeated_passages(documents(spark, rows)).collect()
    assert sorted(tuple(r) for r in got if r.doc_id < 4) == [
        (1, 0, 50, 1, 0, False, 90), *((d, p + (d == 2), n, 1, 0, True, 0) for d in (2, 3) for p, n in enumerate((17, 17, 16)))]
    # No 50 words in a row are the same in the edited copy.
    assert {(r.doc_id, r.kept_doc_id, r.removed) for r in got if r.doc_id >= 4} == {(4, 4, False), (5, 4, True)}
    assert sum(r.n_words for r in got if r.doc_id == 5) > 200


def test_benchmark_items_are_found_and_clean_documents_left_alone(spark):
    items = [(i, prose(200 + i, 15 + i)) for i in range(20)] + [(90, ""), (91, None), (92, "one two")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    edited = items[5][1].rsplit(" ", 1)[0] + " other"
    rows = [(300 + i, f"{prose(i, 100)} {items[i][1].upper()} {prose(i + 50, 90)}", "a") for i in range(20)] + [
        (400, f"{prose(1, 40)} {edited} {prose(2, 40)}", "a"), (401, items[3][1], "a")] + texts()
    got = decontamination.find_benchmark(documents(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(300 + i, i) for i in range(20)} | {(400, 5), (401, 3)}
    assert all(r.first_word == 100 for r in got if r.doc_id < 400)
    left = decontamination.without_benchmark(documents(spark, rows), benchmark)
    assert left.count() == len(texts()) and left.columns == documents(spark).columns


def test_byte_tables_find_every_fingerprint_within_the_radius():
    import numpy as np

    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 2**64, 300, np.uint64), rng.integers(0, 2**64, 200, np.uint64)
    near = set(zip(*(x.tolist() for x in decontamination.Benchmark([(1, "a b c d e f")], 5).near(a, b))))
    assert near == {(i, j) for i in range(300) for j in range(200) if int(a[i] ^ b[j]).bit_count() <= decontamination.RADIUS}


@pytest.mark.parametrize("part_runs", [substrings.PART_RUNS, 2])
def test_repeated_strings_equal_a_plain_search(spark, part_runs):
    rows = texts() + [(30, "ab" * 120, "a"), (31, "ab" * 60 + "c", "a"), (32, "y" * 99, "a"), (33, "y" * 100, "a"), (34, "0123456789" * 15, "a"),
                      (35, "zz" + "0123456789" * 15 + "é", "a"),
                      *((40 + i, f"{prose(40 + i, 25)} {prose(99, 30)} {prose(70 + i, 25)}", "a") for i in range(12))]
    order = sorted(range(len(rows)), key=lambda k: (rows[k][0] is None, rows[k][0] or 0, rows[k][1] or ""))
    seen, wanted = set(), []
    for k in order:
        data = (rows[k][1] or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p: p + 100] in seen:
                gone[p: p + 100] = b"\1" * 100
            seen.add(data[p: p + 100])
        left = bytes(b for b, g in zip(data, gone) if not g)
        wanted.append((rows[k][0], len(data), sum(gone), len(re.findall(rb"\x01+", bytes(gone))), hashlib.sha256(left).hexdigest()))
    got = substrings.remove_repeats(documents(spark, rows), part_runs).collect()
    assert sorted((tuple(r)[:5] for r in got), key=key) == sorted(wanted, key=key)


def test_a_very_long_text_is_cut_into_pieces(monkeypatch, spark):
    import numpy as np

    monkeypatch.setattr(substrings, "PIECE_BYTES", 1000)
    data = np.frombuffer(prose(8, 3000).encode(), np.uint8)
    starts = []
    for at, piece, borders in substrings.text_pieces(data, np.array([0, len(data)])):
        _, first, last = substrings.string_runs(piece, borders)
        starts += [at + s for a, b in zip(first, last) for s in range(a, b + 1)]
    assert sorted(starts) == list(range(len(data) - 99))


def test_empty_tables_give_empty_results(spark):
    none = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for got in (sharding.shard_records(none), sharding.with_shard(none), mixing.mix_documents(none), mixing.mixed(none),
                quality.judge_quality(none, labels), toxicity.judge_toxicity(none, labels), neardup.near_duplicates(none),
                neardup.without_near_duplicates(none), passages.repeated_passages(none), decontamination.find_benchmark(none, benchmark),
                decontamination.without_benchmark(none, benchmark), substrings.remove_repeats(none)):
        assert got.count() == 0
