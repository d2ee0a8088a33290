"""Prepare a training corpus: five stages from raw documents to a mix.

Each stage takes (spark, docs, data_dir) and returns the documents it kept, in
the columns of the ``documents`` table (doc_id, text, lang, source, n_chars). The
last stage adds how many words of each document the mix takes. ``run`` writes
every stage's result to the shared checkpoint folder before the next one reads
it. ``data_dir`` holds the ``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.decontamination import remove_contaminated
from farebox.llm.langid import fit_languages, identify_languages
from farebox.llm.mixing import mix_sources, with_quality, word_count
from farebox.llm.queries import held_out
from farebox.llm.repeats import remove_repeats
from farebox.llm.scratch import Scratch
from farebox.llm.simhash import keep_one_of_each_group


def identify(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are in none of the languages the corpus is labelled with."""
    model = fit_languages(docs.where(~held_out()))
    return identify_languages(docs, model).where("not rejected").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def drop_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 13 words or more that an earlier document has too."""
    shorter = remove_repeats(docs)
    length = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return shorter.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Weigh the sources; documents the mix takes nothing from go."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    sized = with_quality(docs.withColumn("size", word_count(F.col("text"))), labels)
    return mix_sources(sized, weight="quality").where("taken > 0").drop("quality")


STAGES = [
    ("language identification", identify),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", drop_repeats),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for at, (_, stage) in enumerate(STAGES):
        kept = scratch.write(stage(spark, docs, data_dir))
        if at:
            scratch.drop(docs)
        docs = kept
    return docs
