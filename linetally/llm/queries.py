"""The corpus operators applied to the tables of a data folder, each with a compact result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.decontamination import benchmark_matches
from linetally.llm.divergence import source_divergence
from linetally.llm.language import label_languages, learn_languages
from linetally.llm.licenses import scan_licenses
from linetally.llm.packing import pack_documents
from linetally.llm.quality import judge_quality
from linetally.llm.scoring import score_documents
from linetally.llm.secrets import KINDS, scan_secrets
from linetally.llm.sharding import SHARDS, shard_documents
from linetally.llm.simhash import near_duplicates
from linetally.llm.tables import read_corpus
from linetally.llm.warc import read_archives, write_archives
from linetally.session import new_work_dir

TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer that sequences are packed with, in ``folder`` or the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096."""
    return pack_documents(read_corpus(spark, data_dir, "documents"), tokenizer_file(tokenizer_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, shards being nearly equal in bytes."""
    dealt = shard_documents(read_corpus(spark, data_dir, "documents"), SHARDS)
    return dealt.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, chosen by a checksum of the id, from which no language is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_corpus(spark, data_dir, "documents")
    model = learn_languages(docs.where(~is_held_out(F.col("doc_id"))))
    found = label_languages(docs, model)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each document resembles the well-rated, harmless ones than the corpus as a whole."""
    good = read_corpus(spark, data_dir, "labels").where("quality = 1 and toxic = 0")
    return score_documents(read_corpus(spark, data_dir, "documents"), good)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies that it belongs to."""
    return near_duplicates(read_corpus(spark, data_dir, "documents"), shingle_words=3, radius=2)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the passage."""
    return benchmark_matches(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts of every document and whether the quality rules keep it."""
    return judge_quality(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "labels"))


def _labels(places: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or quotes; score is the share of its words in such places."""
    found = scan_licenses(read_corpus(spark, data_dir, "documents"))
    named = F.filter("places", lambda p: p["by_name"])
    starts = F.transform(named, lambda p: p["first_word"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _labels(named).alias("base_labels"),
        _labels(F.col("places")).alias("labels"),
        F.coalesce(F.try_divide("covered", "n_words"), F.lit(0.0)).alias("score"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each known form every document holds, and where all secrets are."""
    found = scan_secrets(read_corpus(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != KINDS[3])
    return found.select(
        "doc_id", *[count(kind) for kind in KINDS[:3]],
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it stands in the archives written for it, repeated content stored once."""
    folder = new_work_dir(spark, "page-archives")
    write_archives(read_corpus(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the wording of every source is from its language and from the other sources."""
    return source_divergence(read_corpus(spark, data_dir, "documents"))
