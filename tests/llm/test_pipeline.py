"""Each stage on a few made-up documents with the rows that it must keep."""

import random

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, source string, text string, _id string, _keys string"


def text(seed, n=80):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))


@pytest.fixture
def stage_rows(spark, tmp_path):
    passage = text("passage", 12)
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def run(step, rows):
        docs = spark.createDataFrame([(i, "s", t, "x", "y") for i, t in rows], COLUMNS)
        out = step(spark, docs, str(tmp_path))
        assert out.columns[:5] == docs.columns
        return sorted(((r.doc_id, r.text) for r in out.collect()), key=str)

    return run, passage


def test_a_rejected_document_takes_no_other_with_it(stage_rows):
    run, passage = stage_rows
    good, other = text(1), text(2)
    rows = [(None, "too short"), (None, good), (None, None), (7, "short"), (7, other)]
    assert run(pipeline.keep_good, rows) == sorted([(None, good), (7, other)], key=str)
    leaked = f"{text(3)} {passage} {text(4)}"
    rows = [(None, leaked), (None, good), (7, leaked), (7, other), (8, None)]
    assert run(pipeline.drop_leaks, rows) == sorted([(None, good), (7, other), (8, None)], key=str)


def test_one_near_copy_stays(stage_rows):
    run, _ = stage_rows
    one, other = text(1), text(2)
    rows = [(3, one), (2, one + " end"), (None, one + " stop"), (None, other), (5, other), (5, other), (6, text(6)), (None, text(7))]
    assert run(pipeline.keep_one_of_each, rows) == sorted([(2, one + " end"), (5, other), (6, text(6)), (None, text(7))], key=str)


def test_repeated_lines_go_with_documents_that_hold_nothing_else(stage_rows):
    run, _ = stage_rows
    line = "this line is in several documents"
    rows = [(1, f"{line}\nfirst"), (2, f"second\n{line}"), (3, line), (4, None)]
    assert run(pipeline.drop_lines, rows) == [(1, f"{line}\nfirst"), (2, "second")]


def test_the_mix_repeats_whole_documents(stage_rows):
    run, _ = stage_rows
    rows = [(k, text(k)) for k in range(20)]
    mixed = run(pipeline.mix, rows)
    assert set(mixed) <= set(rows) and 25 <= len(mixed) <= 35
