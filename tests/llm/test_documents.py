"""Document operators against plain Python on small tables."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import LOWER, words
from tidewater.llm import language, lines, mixing, near, phrases, quality


def keyed(df, *columns):
    return {r.doc_id: tuple(r[c] for c in columns) for r in df.collect()}


def test_repeated_lines_stay_in_the_first_document(docs, corpus):
    strip = " \t\n\v\f\r"
    key = lambda line: line.strip(strip).translate(LOWER)
    first = {}
    for i, text, _ in sorted(corpus, key=lambda r: r[0]):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    want = {}
    for i, text, _ in corpus:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if len(key(x)) < 10 or first[key(x)] == i]
        want[i] = ("\n".join(kept), len(all_lines), len(all_lines) - len(kept))
    for batches in (1, 5):
        assert keyed(lines.drop_repeated_lines(docs, batches=batches), "text", "n_lines", "n_dropped") == want


def test_text_ids_and_clashing_names_leave_no_tables(spark):
    line = "a line of some length"
    rows = [("doc-10", f"{line}\nx", 1), ("doc-2", line, 2), ("b", f"{line}\ny", 3), (None, line, 4)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, _keys long").withColumn("_ID", F.col("_keys"))
    before = {t.name for t in spark.catalog.listTables()}
    got = lines.drop_repeated_lines(docs)
    assert {r.doc_id: (r.text, r._keys, r._ID) for r in got.collect()} == {
        "b": (f"{line}\ny", 3, 3), "doc-10": ("x", 1, 1), "doc-2": ("", 2, 2), None: ("", 4, 4)}
    assert {t.name for t in spark.catalog.listTables()} == before


def test_near_duplicates_lose_no_link(docs, corpus):
    sets = {}
    for i, text, _ in corpus:
        w = words(text)
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()}
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                one, two = root[a], root[b]
                root = {i: min(one, two) if r in (one, two) else r for i, r in root.items()}
    want = {i: (len(s), root[i]) for i, s in sets.items()}
    assert len({r for _, r in want.values()}) < len(want) - 25
    for block in (1000, 3):  # small blocks split each region over many tasks
        assert keyed(near.near_duplicates(docs, block=block, part_shingles=1000 if block == 3 else 10**7), "n_shingles", "component_id") == want


def test_regions_split_by_pivots_find_all_links():
    import numpy as np

    rng = np.random.default_rng(3)
    sets = []
    for _ in range(30):
        base = rng.integers(0, 2**60, 60, dtype=np.uint64)
        for _ in range(6):
            changed = base.copy()
            changed[rng.integers(0, 60, 7)] = rng.integers(0, 2**60, 7, dtype=np.uint64)
            sets.append(np.unique(changed))
    region = near.Region(sets, 80)
    region.link(np.arange(len(sets)))
    alone = near.Region(sets, 80)
    for a in range(len(sets)):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                alone.group[alone.group == alone.group[a]] = alone.group[b]
    same = lambda g: {tuple(np.flatnonzero(g == k)) for k in set(g.tolist())}
    assert same(region.group) == same(alone.group) and len(same(region.group)) > 30


def passages(corpus, items, size=10):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    runs = defaultdict(set)
    for name, text in items:
        w = words(text, pattern)
        for k in range(max(1, len(w) - size + 1) if w else 0):
            runs[tuple(w[k:k + size])].add(str(name))
    out = {}
    for i, text, _ in corpus:
        w, hit, names = words(text, pattern), set(), set()
        for n in {len(r) for r in runs}:
            for k in range(len(w) - n + 1):
                if found := runs.get(tuple(w[k:k + n])):
                    hit.update(range(k, k + n))
                    names |= found
        out[i] = (len(w), len(hit), sorted(names))
    return out


def test_benchmark_passages(spark, docs, corpus):
    texts = {i: t for i, t, _ in corpus}
    items = [(1, "Before, " + " ".join((texts[0] or "").split()[2:20])), (2, "One two"), (30, None), (4, ""),
             (5, " ".join(texts[70].split()[:11]) + " after"), (11, "not anywhere in these")]
    table = spark.createDataFrame(items, "item_id long, text string")
    index = phrases.build_index(docs)
    want = passages(corpus, items)
    assert sum(bool(n) for _, _, n in want.values()) > 3
    assert keyed(phrases.find_passages(index, table), "n_words", "n_hit", "items") == want
    assert keyed(phrases.find_passages(index, table, block_windows=4), "n_words", "n_hit", "items") == want


def test_proximity_match(spark):
    docs = spark.createDataFrame([(1, "red green blue"), (2, "red so green blue"), (3, "red a b c green blue")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red green blue")], "item_id long, text string")
    found = lambda near: sorted(r.doc_id for r in phrases.find_passages(phrases.build_index(docs), items, near=near).where("n_hit > 0").collect())
    assert found(0) == [1] and found(1) == [1, 2]


def test_quality_measures(docs, corpus):
    want = {}
    for i, text, _ in corpus:
        w = words(text, lower=False)
        times = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        again = {p for k in range(len(w) - 2) if times[tuple(w[k:k + 3])] > 1 for p in range(k, k + 3)}
        rows = [x for x in (text or "").split("\n") if words(x)]
        want[i] = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(rows) - len(set(rows)), len(again),
                   len(w) < 50 or 100 * len(again) > 50 * len(w))
    got = quality.rate_documents(docs)
    assert keyed(got, *quality.MEASURES, "base_failed") == want
    assert got.where("base_failed and kept").count() == 0


def test_boilerplate_documents_are_rejected_and_copies_kept(spark):
    text = lambda k, n: " ".join(f"w{k}x{j}" for j in range(n))
    frame = text("frame", 50)
    rows = [(k, f"{frame}\n{text(k, 10)}", "shop") for k in range(10)]  # hardly more than the frame
    rows += [(100 + k, f"{text(k + 100, 150)}\n{frame}", "shop") for k in range(60)]
    rows += [(200 + k, text("copy", 90), "shop") for k in range(60)]
    kept = keyed(quality.rate_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")), "kept")
    assert {i for i, (keep,) in kept.items() if not keep} == set(range(10))


def test_documents_of_mostly_the_same_boilerplate_are_rejected(spark):
    text = lambda k, n: " ".join(f"w{k}x{j}" for j in range(n))
    frame = text("frame", 170)
    rows = [(k, f"{frame}\n{text(k, 30)}", "shop") for k in range(40)]
    rows += [(100 + k, text("Copy", 90).upper() if k % 2 else text("Copy", 90), "shop") for k in range(40)]
    kept = keyed(quality.rate_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")), "kept")
    assert {i for i, (keep,) in kept.items() if not keep} == set(range(40))


def test_mix_meets_targets(docs, corpus):
    sizes = {i: len(words(t)) for i, t, _ in corpus}
    by = defaultdict(int)
    for i, _, source in corpus:
        by[source] += sizes[i]
    order = sorted(by, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    target, rest, free = {}, 1.5 * sum(by.values()), set(order)
    while full := {s for s in free if 2 * by[s] < rest * weight[s] / sum(weight[x] for x in free)}:
        for s in full:
            target[s] = 2.0 * by[s]
        rest -= sum(2 * by[s] for s in full)
        free -= full
    target |= {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
    for block_rows in (50_000, 5):
        got = mixing.mix_sources(docs, block_rows=block_rows).cache()
        taken, largest = defaultdict(int), defaultdict(int)
        for r in got.collect():
            assert (r["size"], r.source_size) == (sizes[r.doc_id], by[r.source]) and r.copies in (0, 1, 2)
            assert r.target == pytest.approx(target[r.source])
            taken[r.source] += r["size"] * r.copies
            largest[r.source] = max(largest[r.source], r["size"])
        assert got.count() == len(corpus)
        assert all(abs(taken[s] - target[s]) <= largest[s] for s in order)
        assert keyed(got, "copies") == keyed(mixing.mix_sources(docs.repartition(5), block_rows=block_rows), "copies")


def test_language_scores(docs, corpus):
    tokens = {i: [*words(t), None] for i, t, _ in corpus}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in tokens}
    uses = Counter(w for i, ws in tokens.items() if not held[i] for w in ws)
    total = sum(uses.values())
    norm = math.log10(total + 0.5 * (len(uses) + 1))
    got = language.score_documents(docs).collect()
    assert len(got) == len(corpus)
    for r in got:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(uses[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10(uses[w] + 0.5) - norm for w in own))


def test_model_beats_word_counts_on_held_out_texts(spark):
    rows = [(k, " ".join(f"{'abcd'[k % 4]}{(k * j * 7919) % 97}{'mnop'[k % 4]}" for j in range(1, 120))) for k in range(800)]
    got = language.score_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    sums = got.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > sums[1]


def test_words_of_one_class_depend_on_the_words_before(spark):
    # All words end alike, so they are of one class; each names its follower.
    rows = [(k, " ".join(f"{'pqrstuvw'[(k + j) % 8]}xyz" for j in range(40))) for k in range(400)]
    mixed = [(1000 + k, " ".join(text.split()[::-1])) for k, text in rows]
    mixed = [r for r in mixed if zlib.crc32(str(r[0]).encode()) % 5 == 1]  # held out, so nothing is learned from them
    got = language.score_documents(spark.createDataFrame(rows + mixed, "doc_id long, text string")).where("held_out").collect()
    means = {swapped: [r.score - r.base_score for r in got if (r.doc_id >= 1000) == swapped] for swapped in (False, True)}
    means = {k: sum(v) / len(v) for k, v in means.items()}
    assert means[False] > 10 and means[True] < means[False] - 10


def test_chances_within_a_class_add_up_to_one():
    rng, splits = np.random.default_rng(1), 5
    words = language.WordModel(language.count_odds(rng.integers(0, 50, 3 << splits), splits), rng.normal(size=1 << 10).astype(np.float32), splits)
    seen = np.repeat(rng.integers(0, 1 << 63, (4, 1), np.uint64), 1 << splits, axis=1)
    for kind in range(3):
        leaf = np.arange(1 << splits) + (kind << splits)
        assert np.exp(words.log_chances(leaf, seen)).sum() == pytest.approx(1, abs=1e-5)


def test_each_kind_of_context_has_its_own_part_of_the_word_weights():
    rng, size = np.random.default_rng(2), 1 << 12
    words = language.WordModel(np.zeros(2 << 5, np.float32), np.zeros(size, np.float32), 5)
    leaf, seen = rng.integers(0, 2 << 5, 500), rng.integers(0, 1 << 63, (4, 500), np.uint64)
    assert all(rows.max() < size // 4 for rows in words.paths(leaf, seen)[2])
    whole, slopes = np.zeros((1, size), np.float32), []
    words.add_slopes(leaf, seen, whole)
    for kind in range(4):  # only this kind differs between the tokens
        part = np.zeros((1, size), np.float32)
        words.add_slopes(leaf, np.where(np.arange(4)[:, None] == kind, seen, np.uint64(0)), part)
        slopes.append(part.reshape(4, -1)[kind])
    assert np.concatenate(slopes) == pytest.approx(whole[0], abs=1e-4)


@pytest.mark.parametrize("classes", [5, 6])
def test_a_learning_step_moves_each_row_by_its_damped_mean_error(classes):
    rng = np.random.default_rng(3)
    weights = rng.normal(size=(9, classes)).astype(np.float32)
    tokens = language.Tokens(np.zeros(300, np.uint64), rng.integers(0, classes, 300).astype(np.uint8), np.array([0, 300]))
    seen = rng.integers(0, 1 << 63, (4, 300), np.uint64)
    want, rows = weights.astype(float), language.features(seen, len(weights))
    chances = np.exp(want[rows].sum(axis=0))
    error = chances / chances.sum(axis=1, keepdims=True) - np.eye(classes)[tokens.classes]
    for own in rows:
        for row in set(own.tolist()):
            want[row] -= 0.5 * error[own == row].sum(axis=0) / ((own == row).sum() + 10)
    language.learn(weights, tokens, seen, 0.5)
    assert weights == pytest.approx(want, abs=1e-4)


def test_first_pieces_of_partitions_are_in_different_groups():
    keys = {language.details_key(partition << 33) for partition in range(1000)}
    assert len(keys) > 990 and all(-2**31 <= k < 0 for k in keys)


JOBS = {
    "lines": lines.drop_repeated_lines, "near": near.near_duplicates, "quality": quality.rate_documents,
    "mix": mixing.mix_sources, "language": language.score_documents,
    "passages": lambda d: phrases.find_passages(phrases.build_index(d), d.sparkSession.createDataFrame([(1, "some words here")], "item_id long, text string")),
}


@pytest.mark.parametrize("name", JOBS)
def test_odd_and_empty_tables(name, odd_docs, no_docs):
    assert len(JOBS[name](odd_docs).collect()) == 5
    assert JOBS[name](no_docs).collect() == []


def test_hash_of_line_key_ignores_case_and_outer_space():
    assert lines.line_key(b" \tSome LINE here\r", 10) == hashlib.blake2b(b"some line here", digest_size=16).digest()
    assert lines.line_key("ééééé".encode(), 6) is None
