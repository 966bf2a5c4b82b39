"""Golden records: one validated, nested document per active renter.

A candidate joins the profile (one row per active renter) to the metrics
(1:1) and to the renter's recent rentals, nested first into a bounded array
(at most ten elements), so both joins are 1:1 on ``customer_id``.  Validation
is a column expression: each rule contributes its field name to an
``errors`` array, and the candidates split on whether it is empty.  Rejected
records are never merged into the collection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.functions.email import email_is_valid
from rentwise.functions.labels import full_name
from rentwise.functions.time import AsOf, as_of_literal

PROFILE_FIELDS = [
    "first_name", "last_name", "is_active", "full_address", "address", "district", "city", "country",
    "latitude", "longitude", "phone", "email", "postal_code", "assistant_name", "assistant_email",
]
METRIC_FIELDS = [
    "overdue_score", "most_recent_store", "last_rental_film", "last_rental_date", "lifetime_value",
    "total_rental_count", "average_rental_duration", "average_rental_payment", "average_film_duration",
    "last_year_rental_count", "last_year_payments_sum", "last_payment", "most_recent_film_category",
    "second_most_recent_film_category", "third_most_recent_film_category", "most_recent_film_title",
    "most_recent_film_actor", "most_recent_film_year",
]
RECORD_FIELDS = ["id", *PROFILE_FIELDS, *METRIC_FIELDS, "last_ten_rentals", "last_consolidation_date",
                 "sources"]
DOUBLE_FIELDS = {"lifetime_value", "average_rental_duration", "average_rental_payment", "average_film_duration",
                 "last_year_payments_sum", "last_payment"}
RENAMED = {
    "most_recent_category": "most_recent_film_category",
    "second_most_recent_category": "second_most_recent_film_category",
    "third_most_recent_category": "third_most_recent_film_category",
}
# Field lists recorded in each record's provenance entries.
PROFILE_SOURCE_FIELDS = ["_id", *PROFILE_FIELDS]
RENTALS_SOURCE_FIELDS = ["last_ten_rentals"]

RENTAL_ITEM_TYPE = (
    "struct<_id:bigint,title:string,category:string,amount:double,rental_date:timestamp_ntz,"
    "return_date:timestamp_ntz,rental_duration:bigint,is_completed:boolean,is_overdue:boolean,store:string>"
)
SOURCE_TYPE = "struct<sub_id:array<bigint>,path:string,fields:array<string>,last_refreshed:timestamp_ntz>"


def nest_rentals(recent: DataFrame) -> DataFrame:
    """Per customer: its recent rentals as an array, newest first, and their latest stamp.

    The input is the recent-rentals view (at most ten rows per customer), so
    each collected array is bounded.
    """
    item = F.struct(
        F.col("rental_id").alias("_id"), "title", "category", F.col("amount").cast("double").alias("amount"),
        "rental_date", "return_date", "rental_duration", "is_completed", "is_overdue", "store")
    ordered = F.sort_array(F.collect_list(F.struct("rental_date", "rental_id", item.alias("item"))), asc=False)
    return recent.groupBy("customer_id").agg(
        F.transform(ordered, lambda r: r["item"]).alias("last_ten_rentals"),
        F.max("last_refresh_date").alias("rentals_refreshed"),
    )


def provenance(profile_stamp: Column, metrics_stamp: Column, rentals: Column, rentals_stamp: Column) -> Column:
    """Three source entries: which view supplied which fields, and when it was refreshed."""
    no_ids = F.lit(None).cast("array<bigint>")
    return F.array(
        F.struct(no_ids.alias("sub_id"), F.lit("customer_profile").alias("path"),
                 F.array(*[F.lit(f) for f in PROFILE_SOURCE_FIELDS]).alias("fields"),
                 profile_stamp.alias("last_refreshed")),
        F.struct(no_ids.alias("sub_id"), F.lit("customer_metrics").alias("path"),
                 F.array(*[F.lit(f) for f in METRIC_FIELDS]).alias("fields"),
                 metrics_stamp.alias("last_refreshed")),
        F.struct(F.transform(rentals, lambda r: r["_id"]).alias("sub_id"), F.lit("last_rentals").alias("path"),
                 F.array(*[F.lit(f) for f in RENTALS_SOURCE_FIELDS]).alias("fields"),
                 rentals_stamp.alias("last_refreshed")),
    ).cast(f"array<{SOURCE_TYPE}>")


def candidates(profile: DataFrame, metrics: DataFrame, recent: DataFrame, as_of: AsOf) -> DataFrame:
    """One unvalidated record per profile row (``RECORD_FIELDS``)."""
    m = metrics.select(
        "customer_id",
        *[(F.col(c).cast("double") if RENAMED.get(c, c) in DOUBLE_FIELDS else F.col(c)).alias(RENAMED.get(c, c))
          for c in metrics.columns if c not in ("customer_id", "last_refresh_date")],
        F.col("last_refresh_date").alias("metrics_refreshed"),
    )
    nested = nest_rentals(recent)
    p = profile.select(
        "customer_id", *[c for c in PROFILE_FIELDS if c not in ("assistant_name",)],
        full_name("assistant_name", "assistant_last_name").alias("assistant_name"),
        F.col("last_refresh_date").alias("profile_refreshed"))
    joined = p.join(m, "customer_id", "left").join(nested, "customer_id", "left")
    rentals = F.coalesce(F.col("last_ten_rentals"), F.array().cast(f"array<{RENTAL_ITEM_TYPE}>"))
    cols = {
        "id": F.col("customer_id"),
        **{c: F.col(c) for c in PROFILE_FIELDS + METRIC_FIELDS},
        "last_ten_rentals": rentals,
        "last_consolidation_date": as_of_literal(as_of),
        "sources": provenance(F.col("profile_refreshed"), F.col("metrics_refreshed"), rentals,
                              F.col("rentals_refreshed")),
    }
    return joined.select(*[cols[c].alias(c) for c in RECORD_FIELDS])


REQUIRED_FIELDS = [
    "first_name", "last_name", "is_active", "full_address", "address", "city", "country", "latitude",
    "longitude", "assistant_name", "assistant_email", "overdue_score", "lifetime_value", "total_rental_count",
    "average_rental_duration", "average_rental_payment", "average_film_duration", "last_year_rental_count",
    "last_year_payments_sum", "last_payment", "sources",
]
# Inclusive bounds (low, high); None means unbounded.
RANGES = {
    "latitude": (-90.0, 90.0),
    "longitude": (-180.0, 180.0),
    "overdue_score": (0, 100),
    "average_rental_duration": (0, 500),
    "lifetime_value": (0, None),
    "total_rental_count": (0, None),
    "average_rental_payment": (0, None),
    "average_film_duration": (0, None),
    "last_year_rental_count": (0, None),
    "last_year_payments_sum": (0, None),
    "last_payment": (0, None),
}


def _out_of_range(c: str, low, high) -> Column:
    x = F.col(c)
    bad = F.isnan(x) if c in DOUBLE_FIELDS | {"latitude", "longitude"} else F.lit(False)
    if low is not None:
        bad = bad | (x < low)
    if high is not None:
        bad = bad | (x > high)
    return x.isNotNull() & bad


def _bad_rental(r: Column) -> Column:
    checks = [r[f].isNull() for f in ("title", "category", "store", "rental_date", "amount")]
    checks += [r["amount"] < 0, r["rental_duration"] < 0]
    return F.coalesce(reduce(lambda a, b: a | b, checks), F.lit(False))


def validation_errors(records: DataFrame) -> Column:
    """Sorted, distinct names of the fields a record fails on (empty when valid)."""
    rules: list[Column] = [F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_FIELDS]
    rules += [F.when(_out_of_range(c, lo, hi), F.lit(c)) for c, (lo, hi) in RANGES.items()]
    rules.append(F.when(~email_is_valid("email"), F.lit("email")))
    rules.append(F.when(F.exists(F.coalesce("last_ten_rentals", F.array()), _bad_rental),
                        F.lit("last_ten_rentals")))
    rules.append(F.when(F.exists(F.coalesce("sources", F.array()),
                                 lambda s: s["last_refreshed"].isNull()), F.lit("sources")))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*rules))))


def split_valid(candidates_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid records, rejects with ``id, errors``); together they cover every candidate once."""
    checked = candidates_df.withColumn("_errors", validation_errors(candidates_df))
    valid = checked.where(F.size("_errors") == 0).drop("_errors")
    rejects = checked.where(F.size("_errors") > 0).select("id", F.col("_errors").alias("errors"))
    return valid, rejects


def record_provenance(candidates_df: DataFrame) -> DataFrame:
    return candidates_df.select("id", "sources")


def export_json(records: DataFrame) -> DataFrame:
    """Each record as one JSON object, null fields written as ``null``."""
    return records.select("id", F.to_json(F.struct(*[F.col(c) for c in RECORD_FIELDS]),
                                          {"ignoreNullFields": "false"}).alias("json"))


def stale_records(stored: DataFrame, build: DataFrame, rejects: DataFrame, renters: DataFrame) -> DataFrame:
    """Stored records today's run did not refresh, with the reason.

    'rejected' when the id failed validation today, else 'inactive' when it
    names a renter whose ``active`` is not 1, else 'unknown'.
    """
    missing = stored.select("id", "last_consolidation_date").join(build.select("id"), "id", "left_anti")
    rej = rejects.select("id", F.lit(True).alias("_rejected"))
    renter = renters.select(F.col("customer_id").alias("id"), F.col("active"), F.lit(True).alias("_renter"))
    out = missing.join(rej, "id", "left").join(renter, "id", "left")
    reason = (F.when(F.col("_rejected"), F.lit("rejected"))
              .when(F.col("_renter") & ~F.coalesce(F.col("active") == 1, F.lit(False)), F.lit("inactive"))
              .otherwise(F.lit("unknown")))
    return out.select("id", "last_consolidation_date", reason.alias("reason"))
