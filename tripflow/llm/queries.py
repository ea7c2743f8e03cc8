"""The corpus operators applied to a folder of tables, with production settings.

Every job takes a session and the folder holding ``<table>.parquet``, and
returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.store import materialize
from ..sources.tables import read_table
from . import bpe, collocations, contamination, near_duplicates, pii, quality_rules, secrets, sharding, shingle_join, suffix_tree, url_reputation, warc

VOCABULARY = "byte_bpe_50k.json"
SHARDS = 8
URL_ALLOW = ["com/", "www.example.com/en/"]
URL_BLOCK = ["example.com/en/", "net/es/", "net/fr/"]


def vocabulary_definition(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return bpe.read_definition(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document shows passwords, keys and other credentials."""
    found = secrets.find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    strong = F.filter("spans", lambda s: s["rank"] < 3)
    return found.select(
        "doc_id",
        _count(F.col("spans"), "assign").alias("n_assign"),
        _count(F.col("spans"), "access").alias("n_access"),
        _count(F.col("spans"), "hex").alias("n_hex"),
        F.sha2(secrets.span_text(strong).cast("binary"), 256).alias("base_sha256"),
        secrets.span_text(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is allowed, by fixed rules and by what its host has served so far.

    A page counts as bad when it shows a document labelled toxic or of no quality.
    """
    pages = read_table(spark, root, "pages")
    labels = read_table(spark, root, "labels").select("doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("is_bad"))
    openings = read_table(spark, root, "documents").select("doc_id", url_reputation.opening_of(F.col("text")).alias("opening"))
    labelled = url_reputation.labelled_pages(pages, openings.join(labels, "doc_id"))
    judged = url_reputation.judge_urls(pages.select("page_id", "url"), labelled, URL_ALLOW, URL_BLOCK)
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_share")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items each document contains, and how many of its words they cover."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = contamination.find_contamination(documents, read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document shows e-mail addresses, IP addresses, card and phone numbers."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = pii.with_personal_spans(documents, pii.fit_model(documents), spans_column="found")
    kinds = F.array(*[F.lit(k) for k in pii.KINDS])

    def named(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("rank"), F.get(kinds, s["kind"]).alias("kind"), s["end"].alias("end")))

    strict, added = named(F.col("found.strict")), named(F.col("found.added"))
    return found.select(
        "doc_id",
        *[_count(strict, k).alias(f"n_{k}") for k in pii.KINDS],
        F.sha2(secrets.span_text(strict).cast("binary"), 256).alias("base_sha256"),
        secrets.span_text(F.sort_array(F.concat(strict, added))).alias("spans"),
        *[_count(added, k).alias(f"n_loose_{k}") for k in pii.KINDS],
    )


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Each document's token count, and digests of its token ids and of the text they decode to."""
    definition = vocabulary_definition()
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    encoded = bpe.encode(documents, definition, decoded_column="decoded")
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of each document, and which document of each group is kept."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and place of every document, and where it goes when a shard is appended."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).cast("long").alias("text_crc32"), F.lit("key").alias("law")
    )
    sharded = sharding.with_shards(rows, ["doc_id"], SHARDS, grown_column="grown_shard")
    return sharding.with_slots(sharded, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages to web archives and lists the records read back from them."""
    folder = warc.write_archives(read_table(spark, root, "pages"))
    records = warc.read_archives(spark, folder, with_payload=False).filter("gap_start is null")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of each document and whether it passes the quality rules."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    measured = materialize(quality_rules.with_statistics(documents).drop("text"), "text-statistics")
    judged = quality_rules.judge(measured, text_column=None, measured=quality_rules.STATISTICS)
    few, repeated = (rule.fails(F.col) for rule in quality_rules.RULES[:2])
    return judged.select(*measured.columns, (few | repeated).alias("base_failed"), F.col("failed_rule").isNull().alias("kept"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's log10 probability under a model of six sevenths of the corpus."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    scored = suffix_tree.score_texts(read_table(spark, root, "documents"), ~held_out)
    return scored.select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("word_score").alias("base_score"),
        "score",
    )


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Each language's first 2,000 phrases whose words belong together."""
    return collocations.mine_collocations(read_table(spark, root, "documents"))


def shingle_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of documents that share at least four fifths of their word shingles, found exactly."""
    return shingle_join.similarity_classes(read_table(spark, root, "documents"))
