"""Removing lines that stand on many different sites: notices, licence texts, menus.

How often a line occurs says little, since one site may repeat it a million
times.  What marks boilerplate is the number of distinct sites.  That number
is estimated for every line with a HyperLogLog sketch, whose merging is an
ordinary aggregation; only lines whose estimate is close to the threshold are
then counted exactly.  Short lines may also be ordinary sentences that several
authors wrote on their own, so they must stand on more sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.sources.storage import materialize

LEAST_SITES = 10
# Lines of fewer characters than this must stand on so many times as many sites.
SHORT, SHORT_TIMES = 20, 3
# 2 ** PRECISION registers: the estimate's standard error is about 1.6 %.
PRECISION = 12
# Estimates this close to the threshold, as a share of it, are settled by an exact count.
UNSURE = 0.1


def _lines(text: str) -> Column:
    return F.split(text, "\n")


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\u00a0\u3000"))


def _mark(line: Column) -> Column:
    """The hash by which a line is known; null for blank lines."""
    line = _trimmed(line)
    return F.when(line != "", F.xxhash64(line))


def widespread_lines(docs: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """``mark`` of every line found on enough sites, with ``keeper``, the smallest id that has it.

    Enough are ``least_sites``, and ``SHORT_TIMES`` as many for short lines.
    """
    lines = docs.filter("source is not null").select("doc_id", F.xxhash64("source").alias("site"), F.explode(_lines("text")).alias("line"))
    least = F.when(F.length(_trimmed(F.col("line"))) < SHORT, least_sites * SHORT_TIMES).otherwise(least_sites)
    lines = lines.select("doc_id", "site", _mark(F.col("line")).alias("mark"), least.alias("least"))
    lines = materialize(lines.filter("mark is not null"), "line-sites")
    spread = lines.groupBy("mark", "least").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(PRECISION))).alias("sites"), F.min("doc_id").alias("keeper"))
    spread = materialize(spread.filter(F.col("sites") >= F.col("least") * (1 - UNSURE)), "line-spread")
    unsure = spread.filter(F.col("sites") <= F.col("least") * (1 + UNSURE))
    exact = lines.drop("least").join(unsure, "mark").select("mark", "keeper", "least", "site").distinct().groupBy("mark", "keeper", "least").agg(
        F.count("*").alias("sites")).filter("sites >= least")
    return spread.filter(F.col("sites") > F.col("least") * (1 + UNSURE)).select("mark", "keeper").union(exact.select("mark", "keeper"))


def drop_widespread_lines(docs: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """``docs`` with the same rows and columns, its ``text`` without lines that stand on many sites.

    A site is a value of ``source``.  The document with the smallest id that
    has such a line keeps it, so no wording is lost altogether.  Blank lines
    stay, as do the other lines in their order; a text that had nothing else
    becomes empty.  Null texts stay null; rows without source add
    no site, and rows without id keep their text.
    """
    found = widespread_lines(docs, least_sites)
    lines = docs.select("doc_id", F.explode(F.array_distinct(F.transform(_lines("text"), _mark))).alias("mark"))
    drops = lines.join(found, "mark").filter("doc_id <> keeper").groupBy(F.col("doc_id").alias("_in_doc")).agg(
        F.collect_set("mark").alias("_marks"))
    rest = F.filter(_lines("text"), lambda line: ~F.coalesce(F.array_contains("_marks", _mark(line)), F.lit(False)))
    text = F.when(F.col("_marks").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n"))
    return docs.join(drops, docs["doc_id"] == drops["_in_doc"], "left").withColumn("text", text).select(docs.columns)


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """A folder's documents without the lines that many sources share."""
    return drop_widespread_lines(spark.read.parquet(f"{root}/documents.parquet"))
