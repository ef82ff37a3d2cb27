"""Quality rules and an n-gram likelihood ratio, in built-in functions only.

Two multinomials over hashed word n-grams are estimated: one from trusted documents,
one from the whole corpus. A document's log-likelihood ratio for each n-gram tells how
much it reads like the trusted ones. The verdict is a fixed threshold on that mean, so
every document gets the same verdict in every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import Scratch

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
WINDOW = 8
#: Occurrences added to both counts of an n-gram, which draw the ratio of a rare one towards 0.
PRIOR = 5


def _with_repeated_words(measured: DataFrame) -> DataFrame:
    """Adds n_repeat_words: how many words lie in windows of eight words that the text holds twice or more.

    Each step is a column of its own, since an expression that a lambda refers to would be
    worked out again for every element.
    """
    hashes, nothing = F.col("_hashes"), F.array().cast("array<long>")
    windows = lambda words, key: F.when(F.size(hashes) >= words, F.transform(F.sequence(F.lit(0), F.size(hashes) - words), key)).otherwise(nothing)
    # where no half of a window repeats, no window does, which holds for most texts
    half = lambda i: F.xxhash64(*(F.get(hashes, i + F.lit(k)) for k in range(WINDOW // 2)))
    halves_repeat = F.size(F.array_distinct("_halves")) < F.size("_halves")
    keys = F.when(halves_repeat, windows(WINDOW, lambda i: F.xxhash64(F.get("_halves", i), F.get("_halves", i + WINDOW // 2)))).otherwise(nothing)
    place = lambda key, i: F.struct(key.alias("key"), i.alias("i"))
    ranked = F.when(F.size(F.array_distinct("_keys")) < F.size("_keys"), F.array_sort(F.transform("_keys", place)))
    same = lambda i, j: F.coalesce(F.get("_ranked", i)["key"] == F.get("_ranked", j)["key"], F.lit(False))
    marked = F.transform("_ranked", lambda row, i: F.when(same(i, i - 1) | same(i, i + 1), row["i"]))
    start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    count = lambda state, i: F.struct((state["n"] + F.least(F.lit(WINDOW), i - state["last"])).alias("n"), i.alias("last"))
    covered = F.aggregate(F.array_sort(F.array_compact("_marked")), start, count, lambda state: state["n"])
    steps = measured.withColumn("_halves", windows(WINDOW // 2, half)).withColumn("_keys", keys).withColumn("_ranked", ranked).withColumn("_marked", marked)
    return steps.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_halves", "_keys", "_ranked", "_marked")


def _measured(docs: DataFrame, text: str) -> DataFrame:
    """`docs` with the text's words as hashes and the counts that the rules use."""
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(_WORD))
    return docs.withColumns({
        "_words": F.regexp_extract_all(content, F.lit(_WORD), F.lit(0)),
        "_lines": lines,
        "n_symbols": F.regexp_count(content, F.lit(_SYMBOL)).cast("long"),
    }).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform("_words", lambda word: F.xxhash64(word)),
    }).drop("_words", "_lines")


def _ngrams(hashes: Column, buckets: int) -> Column:
    """Buckets of the single words and of the pairs of neighbours."""
    bucket = lambda x: F.pmod(x, F.lit(buckets)).cast("int")
    pairs = F.transform(hashes, lambda word, i: bucket(word.bitwiseXOR(F.shiftright(F.get(hashes, i + 1), 1))))
    return F.concat(F.transform(hashes, bucket), F.slice(pairs, 1, F.greatest(F.size(hashes) - 1, F.lit(0))))


def quality_verdicts(
    docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", buckets: int = 1 << 16, threshold: float = -0.17,
    least_words: int = 20, most_repeated_percent: int = 30,
) -> DataFrame:
    """(key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, llr, kept) of each row.

    `trusted` holds the keys of documents known to be good. base_failed marks texts that
    are too short or repeat themselves. llr is the mean log-likelihood ratio of the text's
    n-grams, 0 without any; a document that passes the base rules is kept if it reaches
    `threshold`. A null text has no words. Without trusted documents every llr is 0.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    measured = _measured(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")), "_text")
    good = trusted.select(F.col(key).alias("_key")).where("_key is not null").distinct().withColumn("_good", F.lit(1))
    marked = _measured(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).join(good.hint("merge"), "_key", "left"), "_text")
    seen = marked.select("_good", F.explode(_ngrams(F.col("_hashes"), buckets)).alias("bucket"))
    counts = scratch.write(seen.groupBy("bucket").agg(F.count("*").alias("n"), F.count("_good").alias("good")), "counts")
    # one number for each bucket, whatever the size of the corpus
    total, total_good = counts.agg(F.sum("n"), F.sum("good")).first()
    weights = [0.0] * buckets
    if total_good:
        # few occurrences say little: a clean document's own n-grams must not count against it
        ratio = F.log((F.col("good") + PRIOR) / (F.col("n") * (total_good / total) + PRIOR))
        for row in counts.select("bucket", ratio.alias("weight")).toLocalIterator():
            weights[row.bucket] = row.weight
    table = F.split(F.lit(",".join(f"{w:.5g}" for w in weights)), ",").cast("array<double>")
    score = F.aggregate(_ngrams(F.col("_hashes"), buckets), F.lit(0.0), lambda sum_, bucket: sum_ + F.get(table, bucket))
    size = F.greatest(2 * F.col("n_words") - 1, F.lit(1))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    return (
        _with_repeated_words(measured).withColumn("llr", score / size)
        .withColumn("base_failed", failed)
        .select(F.col("_key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "llr", (~F.col("base_failed") & (F.col("llr") >= threshold)).alias("kept"))
    )
