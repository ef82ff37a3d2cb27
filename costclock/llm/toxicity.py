"""Toxicity of documents and their sentences, by multiple-instance learning.

Labels exist for whole documents only. A document counts as toxic if at least one
of its sentences is: its probability is the noisy-or of its sentences'
probabilities, and the sentence model is fitted through that formula. The fitted
model then also says which sentences give offence.

A sentence's features are its words and their beginnings, which also covers
inflected and compound forms. Only features that occur mostly in toxic documents can
raise a sentence's probability, so long clean texts do not add up many faint hints.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import with_text_columns
from .words import ALPHANUMERIC, ASCII_LOWER, KEEP, chunks, eight_bytes, find_words, mix, text_bytes

#: Bytes of a word's beginning that make a feature; 8 covers most words whole.
PREFIXES = (4, 5, 6, 8)
_ENDS_SENTENCE = np.array([b in b".!?\n" for b in range(256)])


@dataclass
class _Found:
    """Features of many texts: text and sentence (numbered over all texts) of each."""

    features: np.ndarray
    texts: np.ndarray
    sentences: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def _features(texts: pa.Array, keep: np.ndarray | None = None) -> _Found:
    """Every feature, or those in the sorted array `keep`."""
    raw, offsets = text_bytes(texts)
    data = ASCII_LOWER[raw]
    words = find_words(data, offsets, ALPHANUMERIC)
    loads, sizes = eight_bytes(data)[words.starts], words.ends - words.starts
    sieve = np.zeros(1 << 20, dtype=bool)
    if keep is not None:
        sieve[(keep & np.uint64(len(sieve) - 1)).astype(np.int64)] = True
    found, where = [], []
    for n in PREFIXES:
        keys = mix((loads & KEEP[np.minimum(sizes, n)]) * np.uint64(2 * n + 1) + np.uint64(n))
        at = np.arange(len(keys))
        if keep is not None:
            at = np.flatnonzero(sieve[(keys & np.uint64(len(sieve) - 1)).astype(np.int64)])
            at = at[np.isin(keys[at], keep)]
        found.append(keys[at])
        where.append(at)
    spots = np.concatenate(where)
    # a sentence ends at its mark or with its text
    ends = np.union1d(np.flatnonzero(_ENDS_SENTENCE[data]) + 1, offsets[1:])
    starts = words.starts[spots]
    return _Found(np.concatenate(found), np.searchsorted(words.first, spots, side="right") - 1, np.searchsorted(ends, starts, side="right"), ends, raw)


@dataclass
class ToxicityModel:
    """Sorted features with weights, the sentence bias, and the share of toxic labels that no sentence explains."""

    features: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.uint64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    bias: float = 0.0
    leak: float = 0.0

    def score(self, texts: pa.Array, offending: float = 0.5) -> list:
        """Each text's toxicity and its sentences of at least `offending`."""
        clean, sentences = np.ones(len(texts)), [[] for _ in range(len(texts))]
        found = _features(texts, self.features)
        if len(found.features):
            rows = pd.DataFrame({"sentence": found.sentences, "text": found.texts, "feature": np.searchsorted(self.features, found.features)}).drop_duplicates()
            sums = rows.assign(w=self.weights[rows["feature"]]).groupby(["text", "sentence"], sort=True)["w"].sum()
            chance = 1 / (1 + np.exp(-self.bias - sums.to_numpy()))
            text, sentence = (sums.index.get_level_values(i).to_numpy() for i in (0, 1))
            np.multiply.at(clean, text, 1 - chance)
            for i in np.flatnonzero(chance >= offending):
                begin = found.ends[sentence[i] - 1] if sentence[i] else 0
                sentences[text[i]].append(found.data[begin : found.ends[sentence[i]]].tobytes().decode().strip())
        return [1 - (1 - self.leak) * clean, sentences]


def _select_features(rows: DataFrame, least_gain: float, least_share: float, most: int) -> tuple[np.ndarray, float]:
    """The features tied most strongly to the label, by likelihood ratio, and the share of toxic rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text", 1 << 20):  # every word makes several rows here
            found, toxic = _features(part.column("text")), part.column("toxic").to_numpy()
            one = pd.DataFrame({"feature": found.features.view(np.int64), "text": found.texts}).drop_duplicates()
            sums = one.assign(toxic=toxic[one["text"]], n=1).groupby("feature")[["toxic", "n"]].sum().reset_index()
            yield pa.RecordBatch.from_pandas(sums.astype("int64"), preserve_index=False)

    n, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < n:
        return np.zeros(0, dtype=np.uint64), toxic / max(n, 1)
    share = toxic / n
    seen = rows.mapInArrow(count, "feature long, toxic long, n long").groupBy("feature").agg(F.sum("toxic").alias("t"), F.sum("n").alias("n"))
    part = lambda k, expected: F.when(k > 0, k * F.log(k / expected)).otherwise(0.0)
    gain = 2 * (part(F.col("t"), F.col("n") * share) + part(F.col("n") - F.col("t"), F.col("n") * (1 - share)))
    best = seen.where(F.col("t") >= F.col("n") * max(share, least_share)).withColumn("gain", gain).where(F.col("gain") >= least_gain).orderBy(F.desc("gain"), "feature").limit(most)
    return np.sort(np.array([r.feature for r in best.select("feature").collect()], dtype=np.int64).view(np.uint64)), share


def _fit_noisy_or(bags: np.ndarray, sentences: np.ndarray, features: np.ndarray, toxic: np.ndarray, count: int, steps: int = 400, ridge: float = 1e-3) -> tuple[np.ndarray, float, float]:
    """Weights, bias and leak that maximise the likelihood of the document labels (Adam on the full gradient).

    Row i says that sentence sentences[i] has feature features[i]; sentence s lies in document bags[s].
    """
    parameters = np.concatenate([np.zeros(count), [-4.0, -4.0]])
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        weights, bias, leak = parameters[:count], parameters[-2], sigmoid(parameters[-1])
        chance = sigmoid(bias + np.bincount(sentences, weights[features], minlength=len(bags)))
        clean = (1 - leak) * np.exp(np.bincount(bags, np.log1p(-np.minimum(chance, 1 - 1e-12)), minlength=len(toxic)))
        slope = np.where(toxic, clean / np.maximum(1 - clean, 1e-9), -1.0)  # of the log-likelihood by -log(clean)
        each = slope[bags] * chance
        gradient = np.concatenate([np.bincount(features, each[sentences], minlength=count), [each.sum(), (slope * leak).sum()]])
        gradient /= max(len(toxic), 1)
        gradient[:count] -= ridge * weights
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        parameters += 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return parameters[:count], float(parameters[-2]), float(sigmoid(parameters[-1]))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", most_documents: int = 20_000, most_features: int = 8_192, least_gain: float = 20.0,
    least_share: float = 0.5,
) -> ToxicityModel:
    """Learns from `labels` (key, toxic 0 or 1) and the texts they belong to.

    At most `most_documents` labelled documents are used, chosen by a hash of the key,
    so the driver holds a bounded number of sparse rows. Rows with a null key, label or
    text are skipped, a key labelled twice is toxic if any label says so, and repeated
    texts count once. Without labels of both kinds every text gets the share of toxic labels.
    """
    chosen = (
        labels.select(F.col(key).alias("key"), F.col("toxic").cast("int").alias("toxic"))
        .where("key is not null and toxic in (0, 1)")
        .groupBy("key").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("key"), "key").limit(most_documents)
    )
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key").where("text is not null")
    rows = rows.groupBy(F.xxhash64("text").alias("same"), F.length("text").alias("size")).agg(F.min_by("text", "key").alias("text"), F.max("toxic").alias("toxic")).select("text", "toxic")
    features, share = _select_features(rows, least_gain, least_share, most_features)
    if not len(features):
        return ToxicityModel(leak=share)

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            found = _features(part.column("text"), features)
            own = pd.DataFrame({"text": found.texts, "sentence": found.sentences, "feature": np.searchsorted(features, found.features)}).drop_duplicates()
            by = own.groupby("text")
            lists = by[["sentence", "feature"]].agg(list).reindex(range(part.num_rows))
            full = lambda c: pa.array([x if isinstance(x, list) else [] for x in lists[c]], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column("toxic"), full("sentence"), full("feature")], names=["toxic", "sentences", "features"])

    got = rows.mapInArrow(bags, "toxic int, sentences array<long>, features array<long>").toPandas()
    flat = pd.DataFrame({"document": np.repeat(np.arange(len(got)), got["sentences"].map(len)), "sentence": np.concatenate([*got["sentences"], []]).astype(int), "feature": np.concatenate([*got["features"], []]).astype(int)})
    numbers = flat.groupby(["document", "sentence"]).ngroup().to_numpy()
    owners = np.zeros(numbers.max(initial=-1) + 1, dtype=np.int64)
    owners[numbers] = flat["document"]
    weights, bias, leak = _fit_noisy_or(owners, numbers, flat["feature"].to_numpy(), got["toxic"].to_numpy() == 1, len(features))
    return ToxicityModel(features, weights, bias, leak)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """`docs` with score (0 to 1) and offending_sentences.

    A null or empty text has no sentence and gets the model's lowest score. Columns of
    `docs` with these names are replaced.
    """
    return with_text_columns(docs, "score double, offending_sentences array<string>", model.score, text)


def reject_toxic(docs: DataFrame, model: ToxicityModel, threshold: float, text: str = "text") -> DataFrame:
    """The rows of `docs` whose toxicity is below `threshold`, with the columns they had.

    A model without features gives every text the same score, so it rejects none.
    """
    if not len(model.features):
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, text):
            yield part.filter(pa.array(model.score(part.column(text))[0] < threshold))

    return docs.mapInArrow(run, docs.schema)
