"""The operators applied to the landed tables, one job each: (spark, tables_dir) -> DataFrame.

The jobs add nothing but what a report needs: fingerprints as text, checksums of
spans and tokens, and the fold that keeps a part of the documents from learning.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm import embedding_dedup, exact_dedup, language_id, line_dedup, mixing, ngram_model, packing, personal_data, secret_scan, simhash, toxicity
from churnkit.llm.text import fold
from churnkit.sources.tables import read_table

SOURCE_WEIGHTS = [3, 1, 2]
SEQUENCE_LENGTH = 1024


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repeated_line_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with later copies of repeated line runs (50 words or more) cut from its text."""
    return line_dedup.remove_repeated_runs(read_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document under a model of four fifths of them, beside a single-word baseline."""
    docs = read_table(spark, tables_dir, "documents")
    model = ngram_model.train(docs.where(fold() != 1))
    scores = ngram_model.score(docs, model)
    return scores.select(
        "doc_id", (fold() == 1).alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("bigint").alias("train_tokens"), "base_score", "score"
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of documents whose fingerprints are linked at 3 differing bits or fewer."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the copy that stays among texts that are equal but for white space."""
    digest = {"text_sha256": F.sha2(F.col("norm").cast("binary"), 256)}
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"), keep=digest)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label that are linked at a cosine of 0.93 or more."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of all words takes, with sources weighing 3, 1, 2 in turn.

    Longer documents are more likely to be taken once more.
    """
    mix = mixing.mix(read_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS, preference=mixing.longer_first())
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the fixed patterns, a checksum of their spans, and all spans."""
    found = secret_scan.find_secrets(read_table(spark, tables_dir, "documents"))
    last = len(secret_scan.KINDS) - 1
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("bigint")
    fixed = F.filter("spans", lambda s: s["kind"] != last)
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{name}") for k, name in enumerate(secret_scan.KINDS[:last])],
        F.sha2(secret_scan.listed(fixed).cast("binary"), 256).alias("base_sha256"),
        secret_scan.listed(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every piece of every document in its training sequence, with a checksum of its token ids."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_path or default_tokenizer(), SEQUENCE_LENGTH)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.train(docs.where(fold() != 0))
    found = language_id.identify(docs, model)
    return found.select("doc_id", (fold() == 0).alias("held_out"), "lang_pred", "score")


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that have a toxicity label, without those of fold 0."""
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    return docs.select("doc_id", "text").join(known, "doc_id").where(fold() != 0)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity.train(labelled_documents(docs, read_table(spark, tables_dir, "labels")))
    scored = toxicity.score(docs.select("doc_id", "text"), model, score_column="score")
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the fixed patterns, a checksum of their spans, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    count = lambda k: F.size(F.filter("found", lambda s: s["kind"] == k)).cast("bigint")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)],
        F.sha2(personal_data.listed("found").cast("binary"), 256).alias("base_sha256"),
        personal_data.listed("spans").alias("spans"),
    )
