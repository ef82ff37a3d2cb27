"""Removal of passages that occur earlier, against brute force."""

import numpy as np
import pytest

from costclock.llm import repeated_passages
from costclock.llm.repeated_passages import drop_repeated_passages, longest_previous_factors


def test_factors_match_brute_force():
    random = np.random.default_rng(2)
    for _ in range(40):
        text = "".join(random.choice(list("ab"), random.integers(1, 30)))
        order = sorted(range(len(text)), key=lambda i: text[i:])
        shared = lambda a, b: next((n for n in range(len(text)) if text[a + n : a + n + 1] != text[b + n : b + n + 1] or a + n >= len(text) or b + n >= len(text)), len(text))
        common = np.array([0] + [shared(a, b) for a, b in zip(order, order[1:])])
        got = longest_previous_factors(np.array(order), common)
        assert got.tolist() == [max((shared(i, j) for j in range(i)), default=0) for i in order]


def left_of(rows, length):
    """What brute force removes from (key, text) rows: {(key, text): (removed, spans, kept)}."""
    texts = sorted({(k is not None, k or 0, (t or "").encode()) for k, t in rows})
    seen, result = set(), {}
    for known, key, raw in texts:
        gone = np.zeros(len(raw) + 2, dtype=int)
        for i in range(len(raw) - length + 1):
            if raw[i : i + length] in seen:
                gone[i + 1 : i + length + 1] = 1
            seen.add(raw[i : i + length])
        kept = bytes(b for b, g in zip(raw, gone[1:]) if not g)
        result[key if known else None, raw] = int(gone.sum()), int((np.diff(gone) == 1).sum()), kept
    return result


@pytest.mark.parametrize("shared_runs", [1, 4096])
def test_removal_matches_brute_force(spark, odd_docs, monkeypatch, shared_runs):
    # with one run for each task, every repeated anchor is split over tasks
    monkeypatch.setattr(repeated_passages, "SHARED_RUNS", shared_runs)
    random, pool = np.random.default_rng(7), ["the old ship ", "née à Évian ", "x" * 40, "\n\n", "ab" * 30, "0\0\0\0"]
    rows = [(int(i), "".join(random.choice(pool, random.integers(0, 12)))) for i in random.permutation(60)]
    rows += [(r.doc_id, r.text) for r in odd_docs.where("length(text) < 1000 or text is null").collect()] + [(100, rows[0][1]), (100, rows[0][1])]
    # a column of the table has the name of a new one, others those of steps in between
    docs = spark.createDataFrame([(*r, "mine", 1, 2) for r in rows], "doc_id long, text string, kept string, doc int, spans int")
    got = drop_repeated_passages(docs, length=24).collect()
    expected = left_of(rows, 24)
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_removed, r.n_spans, bytes(r.kept)) == expected[r.doc_id, (r.text or "").encode()]
        assert sum(s.stop - s.start for s in r.removed) == r.n_removed and r.n_bytes == len((r.text or "").encode()) and (r.doc, r.spans) == (1, 2)


def test_short_texts_that_repeat_themselves(spark):
    # each has passages no other text shares, and too few for more than one run of them
    rows = [(i, unit * n + tail) for i, (unit, n, tail) in enumerate([("y", 150, ""), ("ab", 60, "end"), ("0123456789", 13, "x"), ("a longer unit of some 40 letters or so. ", 4, ""), ("é", 52, "")])]
    expected = left_of(rows, 100)
    got = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all((r.n_removed, r.n_spans, bytes(r.kept)) == expected[r.doc_id, r.text.encode()] for r in got)
    assert all(r.n_removed for r in got)


def test_keys_of_text_and_long_repeats(spark):
    rows = [("b", "y" * 50_000), ("a", "y" * 300), (None, "y" * 99), ("c", "word " * 20_000)]
    got = {r.doc_id: r for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert [len(got[k].kept) for k in (None, "a", "b", "c")] == [99, 1, 0, 5]
    assert got["b"].n_spans == 1
    empty = drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string"))
    assert empty.count() == 0 and empty.columns[:3] == ["doc_id", "text", "n_bytes"]
