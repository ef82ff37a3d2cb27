"""Spelling variants against a comparison of all pairs of words."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from costclock.llm.frames import Scratch
from costclock.llm.spelling import _neighbours, _trie_path, spelling_variants


def variants_of(texts, least_letters=5, least_count=3):
    """What comparing every two words gives."""
    small = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(w.translate(small) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    others = {w: [v for v in words if near(w, v)] for w in words}
    form = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in others.items() if vs}
    form = {w: v for w, v in form.items() if words[v] >= 2 * words[w]}
    root = lambda w: root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n, len(others[w]), words.get(form.get(w))) for w, n in words.items()}


def test_variants_match_all_pairs(spark, odd_docs):
    random, texts = np.random.default_rng(5), []
    for n in (3, 6, 13, 27, 60):
        for _ in range(20):
            word = "".join(random.choice(list("abÉ"), random.integers(5, 7)))
            texts.append(f"{word}1{word.upper()}_ " * n)
    texts += [r.text for r in odd_docs.collect()]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    got = spelling_variants(docs).collect()
    expected = variants_of(texts)
    assert set(map(tuple, got)) == expected and len(got) == len(expected)
    assert max(r.n_near for r in got) > 5 and any(r.form and r.root != r.form for r in got)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("",), ("1 2",)], "text string")).count() == 0


def test_no_table_is_collected(spark):
    # files as small as these would be sent to every task, whatever their rows take in memory
    words, scratch = spark.createDataFrame([(0, "harbour"), (1, "harbor")], "id long, word string"), Scratch(spark, "test")
    results = [
        _trie_path(words, F.col("word"), scratch, "heads"), _neighbours(words, Scratch(spark, "test")),
        spelling_variants(spark.createDataFrame([("harbour " * 9 + "harbor " * 3,)], "text string")),
    ]
    for plan in (r._jdf.queryExecution().toString() for r in results):
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
