"""The corpus operators with production parameters over the tables of a folder.

Every function takes ``(spark, folder)``, reads whole tables and returns one result row per input
row (or per piece of it), with digests in place of bulky columns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (
    compression_quality,
    decontamination,
    packing,
    personal_data,
    quality_rules,
    ranked_search,
    repeated_text,
    repeated_words,
    secret_scan,
    similar_sets,
    token_alignment,
    toxicity,
    url_rules,
)
from cohortlens.llm.tables import stored

BASE_KINDS = ("email", "ip", "card", "phone")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of e-mail and IP addresses, card and phone numbers per document, and all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    of_kinds = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *[F.size(of_kinds(k)).cast("bigint").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(listed(of_kinds(*BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    packed = packing.pack_documents(
        _table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document inside benchmark passages of ten words, and the items they are from."""
    marked = decontamination.mark_contamination(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"), keep=["doc_id"]
    )
    leak = F.col("leak")
    return marked.select(
        "row.doc_id",
        leak["n_words"].alias("n_words"),
        leak["n_hit"].alias("n_hit"),
        F.size(leak["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(leak["items"], ","), 256).alias("items_sha256"),
        (leak["n_hit"] > 0).alias("contaminated"),
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts behind the quality rules for each document, and whether the document is kept."""
    measured = stored(quality_rules.measure_documents(_table(spark, folder, "documents"), ["doc_id"]), "measures")
    judged = quality_rules.judge(measured, quality_rules.group_limits(measured))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("row.doc_id", *[f"m.{c}" for c in counts], quality_rules.base_failed(F.col("m")).alias("base_failed"), "kept")


def _learning_labels(spark: SparkSession, folder: str, parts: int, held_out: int) -> DataFrame:
    """Labels of the documents that a model may learn from."""
    labels = _table(spark, folder, "labels")
    return labels.where(_part_of("doc_id", parts) != held_out)


def _part_of(doc_id: str, parts: int) -> Column:
    """The part from 0 that a document belongs to when documents are split for learning."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % parts


def _scored(scores: DataFrame, parts: int, held_out: int) -> DataFrame:
    return scores.select(
        "doc_id", (_part_of("doc_id", parts) == held_out).alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good text; a third of the labels is held out from learning."""
    documents = _table(spark, folder, "documents")
    sample = compression_quality.labelled_sample(documents, _learning_labels(spark, folder, 3, 1), "quality", compression_quality.SAMPLE_TEXTS)
    return _scored(compression_quality.score_quality(documents, compression_quality.fit(*sample)), 3, 1)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the labels is held out from learning."""
    documents = _table(spark, folder, "documents")
    sample = compression_quality.labelled_sample(documents, _learning_labels(spark, folder, 5, 0), "toxic", toxicity.SAMPLE_TEXTS)
    return _scored(toxicity.score_toxicity(documents, toxicity.fit(*sample)), 5, 0)


# The site rules of the pages table.
PAGE_RULES = (
    ("org/", url_rules.ALLOW),
    ("example.org/es/", url_rules.BLOCK),
    ("example.org/en/1", url_rules.BLOCK),
    ("com/fr/", url_rules.ALLOW),
    ("com/de/", url_rules.BLOCK),
)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The rule that decides each page by its url, and whether the page is allowed."""
    rules = spark.createDataFrame(PAGE_RULES, "rule string, verdict string")
    judged = url_rules.judge_urls(_table(spark, folder, "pages"), rules, keep=["page_id"])
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in each document, as hashes that do not reveal them."""
    found = secret_scan.scan_secrets(_table(spark, folder, "documents"), keep=["doc_id"])
    return found.select(
        "row.doc_id",
        F.size("secrets").cast("bigint").alias("n_secrets"),
        F.transform("secrets", lambda s: F.sha2(s["secret"], 256)).alias("secret_sha256"),
        F.transform("secrets", lambda s: F.round(s["score"], 3)).alias("scores"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles, directly or in steps."""
    return similar_sets.near_duplicates(_table(spark, folder, "documents"), words=3, percent=90)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of each document that lie in strings of 400 bytes found elsewhere too, and what is left."""
    found = repeated_text.find_repeats(_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in each document, and how usual their pairs are."""
    tokenizers = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = stored(token_alignment.align_tokens(_table(spark, folder, "documents"), *tokenizers), "aligned")
    pairs = stored(token_alignment.count_pairs(aligned), "pairs")
    counts = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    return aligned.join(token_alignment.rate_links(aligned, pairs), "row").select(*counts, "n_best", "count_sum", "groups_sha256")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share the most telling words with each benchmark item."""
    return ranked_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_word_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document in passages of 20 words that occurred earlier, and what is left."""
    found = repeated_words.find_repeated_words(_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), "kept_sha256")
