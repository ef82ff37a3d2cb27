"""Groups of spellings: words of a corpus that differ in one letter, and the most common form of each.

The dictionary's words are laid into two tries, one forwards and one backwards, whose
nodes are numbered. A word without its letter i is then a pair of numbers, the node of
what lies before and that of what lies behind. Two words that replace one letter share
such a pair. Where one word has a letter more, its pair equals a pair of neighbouring
nodes of the other. So joins of integers find exactly the words at distance one.

All joined tables grow with the vocabulary. Their files are up to a hundred times smaller
than their rows in memory, so the joins ask for a merge: by the size of the files alone,
whole tables would be collected and sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import Scratch
from .words import ASCII_LOWER, Words, chunks, find_words, hash_spans, text_bytes

#: ASCII letters and the lead byte of the characters from À to ÿ.
_LETTER = np.array([b < 128 and chr(b).isalpha() or b == 0xC3 for b in range(256)])


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Spans of the longest runs of A-Z, a-z and À-ÿ in many texts' UTF-8."""
    marked = data.copy()
    marked[1:][data[:-1] == 0xC3] = 0xC3
    return find_words(marked, offsets, _LETTER)


def _counted_words(docs: DataFrame, text: str) -> DataFrame:
    """(word, n) of every few megabytes of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            data, offsets = text_bytes(part.column("text"))
            runs, data = letter_runs(data, offsets), ASCII_LOWER[data]
            codes, distinct = pd.factorize(hash_spans(data, runs.starts, runs.ends))
            example = np.zeros(len(distinct), dtype=np.int64)
            example[codes] = np.arange(len(codes))
            raw = data.tobytes()
            words = [raw[a:b].decode() for a, b in zip(runs.starts[example].tolist(), runs.ends[example].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(np.bincount(codes, minlength=len(distinct)))], names=["word", "n"])

    return docs.select(F.col(text).alias("text")).mapInArrow(run, "word string, n long")


def _trie_path(words: DataFrame, letters: Column, scratch: Scratch, name: str) -> DataFrame:
    """(id, name): the numbers of the nodes from the root to the end of each word, spelled by `letters`."""
    steps = words.select("id", F.explode(F.transform(F.sequence(F.lit(0), F.char_length("word")), lambda i: F.substring(letters, F.lit(1), i))).alias("prefix"))
    nodes = scratch.write(steps.select("prefix").distinct().withColumn("node", F.monotonically_increasing_id()), f"{name}-nodes")
    path = F.array_sort(F.collect_list(F.struct(F.char_length("prefix").alias("depth"), "node")))
    return steps.join(nodes.hint("merge"), "prefix").groupBy("id").agg(F.transform(path, lambda step: step["node"]).alias(name))


def _neighbours(words: DataFrame, scratch: Scratch) -> DataFrame:
    """(id, other): every two words (id, word) that differ by one letter put in, left out or replaced, both ways."""
    paths = _trie_path(words, F.col("word"), scratch, "heads").join(_trie_path(words, F.reverse("word"), scratch, "tails").hint("merge"), "id")
    paths = scratch.write(paths, "paths")
    length = F.size("heads") - 1

    def pairs(skipped: int, id_: str) -> DataFrame:
        """What lies before and behind each place, leaving out `skipped` letters there."""
        places = F.sequence(F.lit(0), length - skipped)
        at = F.transform(places, lambda i: F.struct(F.get("heads", i).alias("head"), F.get("tails", length - skipped - i).alias("tail")))
        return paths.select(F.col("id").alias(id_), F.inline(at))

    replaced = pairs(1, "id").join(pairs(1, "other").hint("merge"), ["head", "tail"]).where("id <> other").select("id", "other")
    shorter = pairs(1, "id").join(pairs(0, "other").hint("merge"), ["head", "tail"]).select("id", "other")
    return replaced.union(shorter).union(shorter.select(F.col("other").alias("id"), F.col("id").alias("other"))).distinct()


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """(word, root) of each row (word, form), following forms to the last.

    Each turn doubles the steps, and the counts double along a chain, so turns are few.
    """
    roots, turn = scratch.write(forms.select("word", F.col("form").alias("root")), "roots-0"), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        turn += 1
        moved = scratch.write(roots.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots-{turn}")
        scratch.drop(f"roots-{turn - 1}")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text: str = "text", least_letters: int = 5, least_count: int = 3, dominance: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of the texts.

    Words are runs of the letters A-Z, a-z and À-ÿ in which A-Z become small, with at least
    `least_letters` letters and `least_count` occurrences, n, in all rows. n_near words
    differ from it by exactly one letter put in, left out or replaced. The most frequent of
    these (of several, the first in code-point order) is the word's `form` if it occurs at
    least `dominance` times (2 or more) as often, else form and form_n are null. `root` is
    the last of the forms' forms, or the word itself. Null and empty texts have no words;
    repeated rows count each time.
    """
    scratch = Scratch(docs.sparkSession, "spelling")
    counted = _counted_words(docs, text).where(F.char_length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n"))
    words = scratch.write(counted.where(F.col("n") >= least_count).withColumn("id", F.monotonically_increasing_id()), "words")
    other = words.select(F.col("id").alias("other"), F.col("n").alias("near_n"), F.col("word").alias("near"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = _neighbours(words, scratch).join(other.hint("merge"), "other").groupBy("id").agg(F.count("*").alias("n_near"), best)
    taken = -F.col("best.order") >= dominance * F.col("n")
    variants = scratch.write(
        words.join(near.hint("merge"), "id", "left").select(
            "word", F.when(taken, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(taken, -F.col("best.order")).alias("form_n")
        ),
        "variants",
    )
    roots = _roots(variants.where("form is not null"), scratch)
    return variants.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
