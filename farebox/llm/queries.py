"""Ready-made jobs over a folder of corpus tables.

Each function takes (spark, data_dir) and reads parquet tables from that folder:
``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.clusters import cluster_vectors
from farebox.llm.decontamination import find_benchmark_items
from farebox.llm.forest import near_duplicate_vectors
from farebox.llm.html_text import extract_text
from farebox.llm.langid import fit_languages, identify_languages
from farebox.llm.lm_scores import score_documents
from farebox.llm.mixing import mix_sources, with_quality, word_count
from farebox.llm.repeats import remove_repeats
from farebox.llm.scratch import Scratch
from farebox.llm.search import rank_documents
from farebox.llm.simhash import near_duplicate_groups
from farebox.llm.toxicity import fit_toxicity, score_toxicity
from farebox.llm.vectors import nearest_vectors
from farebox.llm.warc import read_archive, write_archive


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out(key: str = "doc_id") -> Column:
    """Whether a row is kept from training: a fifth of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(True))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a training mix takes, with sources
    weighted 5, 2, 1 in turn and nothing repeated more than three times."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    docs = with_quality(docs, _table(spark, data_dir, "labels"))
    return mix_sources(docs, weight="quality").select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of each item."""
    return find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and the near-duplicate group of every document."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document before and after removing passages of 13 words or
    more that an earlier document has too, with a digest of what is left."""
    docs = remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(words), 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a web archive in the checkpoint folder and report what
    the records hold that its index finds by their URLs."""
    folder = f"{Scratch(spark).root}/archive"
    pages = _table(spark, data_dir, "pages")
    write_archive(pages, folder)
    return read_archive(spark, folder, pages.select("url")).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, searched among all."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from labels of four fifths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs.where(~held_out()), _table(spark, data_dir, "labels").where(~held_out()))
    scored = score_toxicity(docs.select("doc_id", held_out().alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = extract_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def corpus_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a language model of all documents."""
    return score_documents(_table(spark, data_dir, "documents"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings of 64 components in 40 clusters."""
    return cluster_vectors(_table(spark, data_dir, "embeddings"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label that point the same way."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))
