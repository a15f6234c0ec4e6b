"""Near vectors, spelling variants and token alignment against brute force.
All vectors and texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from urllib.parse import unquote

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.conftest import LOWER
from tidewater.llm import alignment, lattice, variants
from tidewater.llm.staging import stage
from tidewater.session import local_path


def by_id(df):
    rows = [tuple(r) for r in df.collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r[1:] for r in rows}


# ---------------------------------------------------------------- vectors

def unit(a):
    return a / np.linalg.norm(a)


@pytest.fixture(scope="module")
def vectors():
    """Groups of vectors around a common one, copies, and odd rows."""
    rng = np.random.default_rng(5)
    rows = []
    for _ in range(40):
        base = unit(rng.normal(size=64))
        rows.append(base.tolist())
        for _ in range(int(rng.integers(0, 12))):
            away = rng.normal(size=64)
            away, cosine = unit(away - (away @ base) * base), rng.uniform(0.945, 1)
            rows.append(((cosine * base + np.sqrt(1 - cosine**2) * away) * rng.uniform(0.1, 9)).tolist())
    rows += [rows[0], rows[0], rows[5], None, [0.0] * 64, [float("nan")] * 64, [1.0] * 63 + [None], [float("inf")] * 64,
             [], [1.0, 2.0], [2.0, 4.0], [-1.0, -2.0], [1e300, 2e300]]
    return [(k * 3 % 1009, x) for k, x in enumerate(rows)]


def linked_vectors(rows):
    usable = [(i, np.array(x, float)) for i, x in rows if x and None not in x]
    usable = [(i, unit(x / abs(x).max())) for i, x in usable if np.isfinite(x).all() and x.any()]
    links, root = dict.fromkeys((i for i, _ in rows), 0), {i: i for i, _ in rows}
    for k, (i, x) in enumerate(usable):
        for j, y in usable[:k]:
            if len(x) == len(y) and x @ y >= 0.95:
                links[i] += 1
                links[j] += 1
                low, high = sorted((root[i], root[j]))
                root = {v: low if r == high else r for v, r in root.items()}
    return {i: (links[i], root[i], root[i] == i) for i in links}


def test_near_vectors_find_nearly_all_links_and_no_other(spark, vectors):
    want = linked_vectors(vectors)
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(3)
    total = sum(v[0] for v in want.values())
    got = by_id(lattice.near_vectors(df))
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(v[0] for v in got.values()) >= 0.95 * total > 500
    for block in (8192, 7):  # small blocks split each cell over many tasks
        assert by_id(lattice.near_vectors(df, tables=16, block=block)) == want


def test_near_vectors_with_odd_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, node string")
    assert lattice.near_vectors(empty).count() == 0
    rows = [(None, [1.0, 2.0]), (None, [1.0, 2.0]), (4, [1.0, 2.0]), (4, [-3.0, 1.0]), (None, None)]
    got = lattice.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(None, 2, 4, False), (None, 2, 4, False), (4, 2, 4, True), (4, 0, 4, True), (None, 0, None, False)], key=str)


def test_lattice_points_are_the_nearest():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 8)) * 2
    point = lattice.nearest_point(x)
    others = ((x[:, None] - point[:, None] - lattice.STEPS) ** 2).sum(axis=2)
    assert (((x - point) ** 2).sum(axis=1) <= others.min(axis=1) + 1e-9).all()
    assert len(np.unique(lattice.STEPS, axis=0)) == 240 and np.allclose((lattice.STEPS**2).sum(axis=1), 2)


# ---------------------------------------------------------------- words

def spelled(rows, slip):
    """Occurrences of each word after the slips."""
    counts = Counter()
    for i, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(LOWER)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            if slip and h % slip == 0:
                run = run[:h % len(run)] + run[h % len(run) + 1:]
            counts[run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


@pytest.fixture(scope="module")
def misspelt():
    rng = random.Random(3)
    words = ["".join(rng.choice("abcé") for _ in range(rng.randint(7, 12))) for _ in range(40)]
    rows = []
    for k in range(150):
        text = []
        for _ in range(60):
            word = words[min(int(rng.expovariate(0.3)), 39)]
            at = rng.randrange(len(word))
            if rng.random() < 0.15:
                word = word[:at] + rng.choice(["", "b", word[at] * 2]) + word[at + 1:]
            text.append(rng.choice([word, word.upper(), word.capitalize()]))
        rows.append((k, rng.choice([" ", "-", "\n", "ł"]).join(text)))
    return rows + [(None, "aaaaaaaa aaaaaaa aaaaaaaaa aaaaaaa aaaaaaaa aaaaaaaaa ×÷×÷×÷× ×÷×÷×÷×"), (901, None), (902, ""), (903, "b" * 5000), (904, "b" * 5000)]


def test_words_are_counted_with_their_slips(spark, misspelt):
    df = spark.createDataFrame(misspelt, "doc_id long, text string").repartition(3)
    for slip in (None, 31, 2):
        want = spelled(misspelt, slip)
        assert len(want) > 100 and {r.word: r.n for r in variants.count_words(df, slip=slip).collect()} == want


def test_variants_lead_to_their_usual_form(spark, misspelt):
    df = spark.createDataFrame(misspelt, "doc_id long, text string")
    count = spelled(misspelt, 31)
    near = {w: [x for x in count if one_edit(w, x)] for w in count}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-count[x], x), default=None)
        form[w] = best if best and count[best] >= 10 * count[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    want = {w: (form[w], root(w), count[w], len(near[w]), count.get(form[w])) for w in count}
    assert sum(f is not None for f in form.values()) > 20
    assert by_id(variants.group_variants(variants.count_words(df, slip=31))) == want


def test_forms_are_followed_to_the_last(spark):
    rows = [("abcdefg", 1), ("abcdefh", 10), ("abcdeih", 100), ("abcdjih", 1000), ("abckjih", 10000), ("zzzzzzz", 5)]
    got = by_id(variants.group_variants(spark.createDataFrame(rows, "word string, n long")))
    assert {w: r[1] for w, r in got.items()} == {w: "zzzzzzz" if w[0] == "z" else "abckjih" for w, _ in rows}
    assert variants.group_variants(variants.count_words(spark.createDataFrame([], "doc_id long, text string"))).count() == 0


def test_words_never_pass_through_the_driver(spark, capsys):
    words = spark.createDataFrame([("abcdefg", 1), ("abcdefh", 10)], "word string, n long")
    for df in (variants.near_words(words), variants.group_variants(words)):
        df.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


# ---------------------------------------------------------------- tokens

@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder")
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def scripts():
    """Texts with odd white space, several scripts and the names of special tokens."""
    rng = random.Random(1)
    parts = ["a", "b", " ", " ", "  ", "\n", "é", "'s", "1", "　", "\xa0", ".", "日", "\t", "the", "ing", "thing ", "tokenizers "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    texts += [None, "", " ", "  ", "\n", " \n x", "a▁b c d", "à la  maison   du\t\tx \n\n y", "<|endoftext|> <s> </s> <unk> <0x41>",
              "日本語 テキスト です", "\U0001F600 \U0001F600x", "a" * 5000, "\x00 a\x01 b\x1c c\x85 d", "don't  we'll 12345 67 ,,, ...   ",
              "trail ", "trail\n", "ab" * 300 + " " * 77 + "é" * 50, "﻿ a", "a\r\n b"]
    return list(enumerate(texts))


def aligned(rows, aligner):
    found = {}
    for i, text in rows:
        if not text:
            continue
        text = " " + text
        one, two = aligner.one.encode(text, add_special_tokens=False).ids, aligner.two.encode(text[1:])
        if any(b"".join(side[k] for k in ids) != text.encode() for side, ids in zip(aligner.bytes, (one, two), strict=True)):
            continue
        ends = [np.cumsum([len(side[k]) for k in ids]).tolist() for side, ids in zip(aligner.bytes, (one, two), strict=True)]
        groups, a, b = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            c, d = ends[0].index(end, a) + 1, ends[1].index(end, b) + 1
            groups.append((one[a:c], two[b:d]))
            a, b = c, d
        found[i] = (one, two, groups, Counter((x, y) for left, right in groups for x in left for y in right))
    count, highest = Counter(pair for *_, links in found.values() for pair in links), Counter()
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    want = dict.fromkeys((i for i, _ in rows), (0, 0, 0, 0, 0, 0, ""))
    for i, (one, two, groups, links) in found.items():
        shown = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        want[i] = (len(one), len(two), len(groups), sum(links.values()), sum(n for p, n in links.items() if count[p] == highest[p[0]]),
                   sum(n * count[p] for p, n in links.items()), hashlib.sha256(shown.encode()).hexdigest())
    return want


def test_token_links_equal_those_of_whole_texts(spark, scripts, tokenizers):
    want = aligned(scripts, alignment.load_aligner(*tokenizers))
    assert sum(v[0] == 0 for v in want.values()) == 3
    df = spark.createDataFrame(scripts, "doc_id long, text string").repartition(5)
    for fan_in in (256, 2):  # few runs at a time are merged in several rounds
        assert by_id(alignment.align_tokens(df, *tokenizers, fan_in)) == want


def test_token_links_with_odd_rows(spark, odd_docs, no_docs, tokenizers):
    assert alignment.align_tokens(no_docs, *tokenizers).count() == 0
    got = alignment.align_tokens(odd_docs, *tokenizers).collect()
    assert sorted((str(r.doc_id), r.n_a > 0) for r in got) == [("5", False), ("5", True), ("5", True), ("None", False), ("None", True)]


def test_staged_rows_of_whole_pieces_are_written_a_few_at_a_time(spark, docs, tokenizers, monkeypatch):
    staged = {}

    def keep(df, name, **options):
        staged[name] = options
        return stage(df, name, **options)

    monkeypatch.setattr(alignment, "stage", keep)
    alignment.align_tokens(docs, *tokenizers)
    rows = spark.createDataFrame([(k, bytearray(random.Random(k).randbytes(1 << 20))) for k in range(50)], "id long, run binary").coalesce(1)
    again = stage(rows, "large_rows", **staged["token_runs"])
    sizes = [pq.ParquetFile(local_path(unquote(f))).metadata for f in again.inputFiles()]
    assert max(m.row_group(k).num_rows for m in sizes for k in range(m.num_row_groups)) < 20
    assert again.count() == 50
