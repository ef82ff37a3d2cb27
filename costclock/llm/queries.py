"""The operators with their production settings, each over a whole table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import decontamination, html_text, language_id, line_dedup, near_duplicates, packing, quality, repeated_passages, resharding, token_alignment, token_files, toxicity
from .frames import Scratch, is_held_out
from .tokens import tokenizer_file

SHARDS = 16
#: The least score of a document that counts as toxic.
TOXIC = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = _table(spark, data_dir, "documents")
    model = language_id.fit_languages(docs.where(~is_held_out()))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves documents that are sharded by source, so with very unequal shards, to shards of equal size."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", F.pmod(F.crc32(F.coalesce("source", F.lit(""))), F.lit(SHARDS)).alias("source_shard"))
    files = resharding.rewrite_shards(resharding.reshard(docs, "source_shard", SHARDS), f"{Scratch(spark, 'shards').path}/files")
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return files.select("doc_id", "size", crc.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "moved")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity and offending sentences, learned from labels that are not held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), toxicity.fit_toxicity(docs, labels.where(~is_held_out())))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "offending_sentences")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training sequences of at most 2048 tokens."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, by pairs of words."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=2)


def visible_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(_table(spark, data_dir, "pages")).select("page_id", "url", "text")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once lines that many documents repeat are gone."""
    kept = line_dedup.dedup_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents' tokens to Arrow files and reads every document back from them."""
    scratch, docs = Scratch(spark, "tokens"), _table(spark, data_dir, "documents")
    written = token_files.write_token_files(docs, f"{scratch.path}/files", tokenizer_file("byte_bpe_50k.json"))
    found = token_files.read_documents(scratch.write(written, "written"))
    return found.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds most of a benchmark item, with the passages."""
    return decontamination.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def quality_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are good enough to train on, by rules and by likeness to those labelled good."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    return quality.quality_verdicts(docs, labels.where("quality = 1"))


def first_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of 100 bytes that occur earlier are gone."""
    left = repeated_passages.drop_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document."""
    found = token_alignment.align_tokenizers(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", groups.alias("groups_sha256"))
