"""Landed JSON statistics payloads: top-level fields, monthly breakdown, totals.

Payloads arrive as one row per payload with the UTF-8 body as text or bytes.
Parsing happens on the executors with Spark's JSON functions: the fields of an
object of unknown shape are listed from ``parse_json`` as a variant, and the
known ``monthlyBreakdown`` array is read with an explicit schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BREAKDOWN_SCHEMA = "struct<monthlyBreakdown:array<struct<month:string,registered:bigint>>>"



def body_text(body: str | Column) -> Column:
    """The payload body as text; bytes are decoded as UTF-8."""
    c = F.col(body) if isinstance(body, str) else body
    return c.cast("string")


def _kind(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return (F.when(t.startswith("OBJECT"), "object").when(t.startswith("ARRAY"), "array")
            .when(t == "STRING", "string").when(t == "BOOLEAN", "boolean").when(t == "VOID", "null")
            .otherwise("number"))


def top_level_fields(payloads: DataFrame, id_col: str = "payload_id", body: str = "body") -> DataFrame:
    """One row per payload and top-level key with the JSON kind of its value.

    The object is decoded as a map from key to variant, so payloads of any
    shape are listed without a schema.
    """
    fields = payloads.select(id_col, F.explode(F.from_json(body_text(body), "map<string,variant>")))
    return fields.select(id_col, "key", _kind(F.col("value")).alias("kind"))


def flatten_breakdown(payloads: DataFrame, id_col: str = "payload_id", body: str = "body") -> DataFrame:
    """One row per ``monthlyBreakdown`` element: position (from 0), month, registered."""
    parsed = payloads.select(id_col, F.from_json(body_text(body), BREAKDOWN_SCHEMA).alias("p"))
    return parsed.select(id_col, F.posexplode("p.monthlyBreakdown").alias("position", "m")).select(
        id_col, F.col("position").cast("int").alias("position"), F.col("m.month").alias("month"),
        F.col("m.registered").alias("registered"))


def breakdown_total(payloads: DataFrame, id_col: str = "payload_id", body: str = "body") -> DataFrame:
    """Sum of ``registered`` over each payload's breakdown, folded inside the row."""
    parsed = payloads.select(id_col, F.from_json(body_text(body), BREAKDOWN_SCHEMA).alias("p"))
    total = F.aggregate(F.coalesce(F.col("p.monthlyBreakdown"),
                                   F.array().cast("array<struct<month:string,registered:bigint>>")),
                        F.lit(0).cast("long"), lambda acc, m: acc + F.coalesce(m["registered"], F.lit(0)))
    return parsed.select(id_col, total.alias("total"))
