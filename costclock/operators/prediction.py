"""Predicting an unmapped calendar event's cost unit from its subject.

Training examples are calendar lines whose categories map to exactly one
unit (uncategorised lines count for the default unit). The model is a
multinomial naive Bayes over hashed subject tokens, trained with Spark ML:
tokenising and hashing run inside the executors, and fitting is one
distributed aggregation of token counts per unit.
"""

from __future__ import annotations

from pyspark.ml import Pipeline as MLPipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costclock.functions import parsing as P
from costclock.operators.mapping import DEFAULT_UNIT
from costclock.sources.raw import CALENDAR_TEXT

HOLDOUT_MODULUS = 5
NUM_FEATURES = 1 << 18


def labelled_lines(distinct_lines: DataFrame, outlook_units: dict[str, str]) -> DataFrame:
    """Lines with exactly one mapped category occurrence, labelled with its unit.

    ``outlook_units`` maps each calendar category to its unit (configuration
    data, inlined as a literal map).
    """
    unit_of = F.create_map(*[F.lit(x) for kv in outlook_units.items() for x in kv])
    cats = P.calendar_categories(F.col("categories"))
    occ = F.filter(cats, lambda c: F.coalesce(F.map_contains_key(unit_of, c), F.lit(False)))
    lines = distinct_lines.where(~P.is_blank(*CALENDAR_TEXT)).select(
        "upload_id", "subject", "start_date", "start_time", occ.alias("occ")
    )
    return lines.where(F.size("occ") == 1).select(
        "upload_id",
        "subject",
        "start_date",
        "start_time",
        F.element_at(unit_of, F.col("occ")[0]).alias("label"),
    )


def predict_units(examples: DataFrame, seed: int = 7) -> DataFrame:
    """Train on uploads with ``upload_id % 5 != 0``; predict the held-out rest."""
    holdout = (F.col("upload_id") % HOLDOUT_MODULUS) == 0
    data = examples.withColumn("text", F.coalesce(F.col("subject"), F.lit("")))
    train = data.where(~holdout)
    test = data.where(holdout)
    out_cols = ["upload_id", "subject", "start_date", "start_time", "label", "predicted"]
    if train.isEmpty():
        # nothing to learn from: every event goes where unexplained time goes
        return test.withColumn("predicted", F.lit(DEFAULT_UNIT)).select(*out_cols)
    indexer = StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="alphabetAsc")
    tokenizer = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES)
    nb = NaiveBayes(featuresCol="features", labelCol="label_idx", smoothing=1.0, modelType="multinomial")
    model = MLPipeline(stages=[indexer, tokenizer, tf, nb]).fit(train)
    labels = model.stages[0].labels
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    scored = back.transform(model.transform(test))
    return scored.select(*out_cols)
