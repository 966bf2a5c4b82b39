"""From raw documents to packed training sequences, in five stages.

Every stage reads all that the one before it kept and writes Parquet, so a run
can be inspected, or taken up again, between any two stages.  What a stage
writes for itself is deleted when it ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.language_id import UNKNOWN, fit_languages, predict_languages
from rentwise.llm.line_spread import drop_widespread_lines
from rentwise.llm.near_duplicates import keep_one_per_group
from rentwise.llm.packing import pack_documents
from rentwise.llm.quality_rules import keep_good_documents
from rentwise.sources.storage import intermediate_data, materialize

# Below this mean share of its words' evidence, a text is in no single language.
LEAST_LANGUAGE_SCORE = 0.4


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short and repetitive texts, and outliers among their language and source."""
    return keep_good_documents(docs)


def language_identification(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a recognisable language; fill in missing languages.

    Where no text is labelled there is nothing to recognise a language by: all
    texts that have letters stay, and their language stays null.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    judged = predict_languages(docs, model)
    kept = judged.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def line_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that stand on many sources out of all documents but one."""
    return drop_widespread_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group that shares four fifths of its five-word runs."""
    return keep_one_per_group(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1,024 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("language identification", language_identification),
    ("line deduplication", line_deduplication),
    ("near duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of packed sequences made from the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        with intermediate_data():
            docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"), lasting=True)
    return docs
