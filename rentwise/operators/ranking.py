"""Per-customer rankings over rental facts.

The corporate account holds about a tenth of all rentals, so nothing here
sorts a whole customer's rentals in one task:

* favourites aggregate first, ``(customer, value) -> count, latest date``, with
  map-side partial aggregation, and only then rank the few groups per customer;
* the newest-ten cut uses ``row_number() <= n``, which Spark plans as a
  partial ``WindowGroupLimit`` before the shuffle, so at most ``n`` rows per
  customer and task cross the network;
* ``recency_rank`` numbers every rental, so it sorts by ranges that may cut a
  customer, or a single day, and carries the numbers on from range to range.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.functions.labels import annotated_label, full_name
from rentwise.functions.time import AsOf, as_of_literal
from rentwise.operators.dimensions import in_bounded_parts, is_bounded
from rentwise.sources.storage import materialize


def newest_first() -> list[Column]:
    """Order of a customer's rentals: rental_date, then rental_id, descending."""
    return [F.desc("rental_date"), F.desc("rental_id")]


def value_frequency(facts: DataFrame, value: str | Column, name: str | None = None) -> DataFrame:
    """Rows and latest rental date per (customer, value); a null value is a group."""
    v = F.col(value) if isinstance(value, str) else value
    name = name or (value if isinstance(value, str) else "value")
    return facts.groupBy("customer_id", v.alias(name)).agg(
        F.count(F.lit(1)).alias("rental_count"), F.max("rental_date").alias("last_rental_date"))


def rank_by_frequency(groups: DataFrame, value: str, top: int) -> DataFrame:
    """Keep each customer's ``top`` groups: most rows, then latest, then value (nulls last)."""
    w = Window.partitionBy("customer_id").orderBy(
        F.desc("rental_count"), F.desc("last_rental_date"), F.asc_nulls_last(value))
    return groups.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)


def favourite(facts: DataFrame, value: str, label: str) -> DataFrame:
    """The customer's most frequent ``value`` as ``value``, ``rental_count`` and a ``label``."""
    best = rank_by_frequency(value_frequency(facts, value), value, 1)
    return best.select("customer_id", value, "rental_count",
                       annotated_label(value, "rental_count").alias(label))


def favourite_store(facts: DataFrame) -> DataFrame:
    """Most used store, grouped by its label text (equal labels merge)."""
    return favourite(facts, "store", "most_recent_store")


def favourite_title(facts: DataFrame) -> DataFrame:
    """Most rented title, grouped by title text (films sharing a title merge)."""
    return favourite(facts, "title", "most_recent_film_title")


def favourite_year(facts: DataFrame) -> DataFrame:
    """Most rented release year."""
    return favourite(facts, "release_year", "most_recent_film_year")


CATEGORY_LABELS = ["most_recent_category", "second_most_recent_category", "third_most_recent_category"]


def favourite_categories(facts: DataFrame) -> DataFrame:
    """The three most rented categories as ``category (count)`` in rank order."""
    top = rank_by_frequency(value_frequency(facts, "category"), "category", 3)
    return top.groupBy("customer_id").agg(*[
        F.max(F.when(F.col("rank") == i + 1, annotated_label("category", "rental_count"))).alias(name)
        for i, name in enumerate(CATEGORY_LABELS)
    ])


def favourite_actor(facts: DataFrame, film_cast: DataFrame) -> DataFrame:
    """The actor seen most often across a customer's rented films.

    Facts are reduced to (customer, film) counts before the cast is joined,
    so the expansion multiplies distinct films, not rentals.  Actors are
    grouped by trimmed full name, so namesakes merge; a film without cast
    contributes one group with a null name.  Nearly all groups are small, so
    both groupings take more tasks the larger the input is.
    """
    rentals = in_bounded_parts(facts.select("customer_id", "film_id", "rental_date"), "customer_id", "film_id")
    per_film = rentals.groupBy("customer_id", "film_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("rental_date").alias("last_date"))
    names = film_cast.select("film_id", full_name("first_name", "last_name", trim=True).alias("actor_name"))
    expanded = per_film.join(names, "film_id", "left").select("customer_id", "actor_name", "n", "last_date")
    groups = in_bounded_parts(expanded, "customer_id", "actor_name").groupBy("customer_id", "actor_name").agg(
        F.sum("n").alias("rental_count"), F.max("last_date").alias("last_rental_date"))
    best = rank_by_frequency(groups, "actor_name", 1)
    return best.select("customer_id", "actor_name", "rental_count",
                       annotated_label("actor_name", "rental_count").alias("most_recent_film_actor"))


def category_frequency(facts: DataFrame) -> DataFrame:
    return value_frequency(facts, "category")


LAST_RENTAL_COLUMNS = [
    "rental_id", "customer_id", "title", "category", "amount", "rental_date", "return_date",
    "rental_duration", "is_completed", "is_overdue", "store",
]


def latest_rentals(facts: DataFrame, n: int = 10) -> DataFrame:
    """Each customer's ``n`` newest rentals (rental_date, then rental_id, descending)."""
    w = Window.partitionBy("customer_id").orderBy(*newest_first())
    return facts.withColumn("recency", F.row_number().over(w)).where(F.col("recency") <= n)


def last_rentals(facts: DataFrame, as_of: AsOf, n: int = 10) -> DataFrame:
    """The recent-rentals view: the ten newest rentals per active renter."""
    return recent_rentals_view(latest_rentals(facts, n), as_of)


def recent_rentals_view(recent: DataFrame, as_of: AsOf) -> DataFrame:
    return recent.select(*LAST_RENTAL_COLUMNS, as_of_literal(as_of).alias("last_refresh_date"))


def rental_id_list(recent: DataFrame) -> DataFrame:
    """Per customer, its recent rental ids joined with ``', '``, newest first.

    The input holds at most ten rows per customer, so the collected list is
    bounded.
    """
    ids = F.sort_array(F.collect_list(F.struct("rental_date", "rental_id")), asc=False)
    return recent.groupBy("customer_id").agg(
        F.array_join(F.transform(ids, lambda r: r["rental_id"].cast("string")), ", ").alias("rental_ids"))


# Rentals that one task sorts and numbers.
DEFAULT_SPLIT_ROWS = 1_000_000


def _numbering():
    """The function that numbers sorted rentals, made here so that Spark ships its code to the workers."""

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number the rows of each customer 1, 2, ... in sorted batches whose second column is the customer."""
        last, count = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            customer = batch.column(1)
            known = np.asarray(customer.is_valid())
            value = customer.fill_null(0).to_numpy()
            starts = np.concatenate([[0], np.flatnonzero((value[1:] != value[:-1]) | (known[1:] != known[:-1])) + 1])
            sizes = np.diff(np.append(starts, len(value)))
            number = np.arange(1, len(value) + 1) - np.repeat(starts, sizes)
            if (value[0], known[0]) == last:
                number[:sizes[0]] += count
            last, count = (value[-1], known[-1]), int(number[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(number)], [*batch.schema.names, "local"])

    return numbered


def recency_rank(current: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Number every customer's rentals 1, 2, ... from newest to oldest.

    A plain ``row_number`` over ``partitionBy(customer_id)`` would sort the
    corporate account (a tenth of the table) in a single task.  Instead:

    1. rentals are sorted in ranges of about ``split_rows`` by customer, date
       and id, so a range may end within a customer and within a day;
    2. each range numbers its own part of a customer as it passes by;
    3. a part that continues an earlier range adds what the customer had
       there.  Only the first customer of a range can be one that continues,
       so there are fewer such parts than ranges, and they are broadcast.
    """
    base = materialize(current.select("rental_id", "customer_id", "rental_date"), "recency")
    ranges = max(1, math.ceil(base.count() / split_rows))
    order = [F.asc("customer_id"), *newest_first()]
    placed = base.repartitionByRange(ranges, *order).sortWithinPartitions(*order).withColumn("range", F.spark_partition_id())
    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in placed.schema)
    numbered = materialize(placed.mapInArrow(_numbering(), f"{schema}, local long"), "numbered-rentals")

    parts = numbered.groupBy("customer_id", "range").agg(F.max("local").alias("n"))
    earlier = Window.partitionBy("customer_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("customer_id", "range", F.sum("n").over(earlier).alias("carried")).where("carried is not null")
    carried = carried.select(F.col("customer_id").alias("of"), F.col("range").alias("into"), "carried")
    here = F.col("customer_id").eqNullSafe(F.col("of")) & (F.col("range") == F.col("into"))
    return numbered.join(F.broadcast(carried), here, "left").select(
        "rental_id", "customer_id", "rental_date", (F.col("local") + F.coalesce("carried", F.lit(0))).alias("recency"))


# Favourites computed together: (kind, label column, how many ranks).
FAVOURITE_KINDS = [
    ("store", ["most_recent_store"]),
    ("category", CATEGORY_LABELS),
    ("title", ["most_recent_film_title"]),
    ("actor", ["most_recent_film_actor"]),
    ("year", ["most_recent_film_year"]),
]


# Rentals of one customer that a single task counts; those of busier customers are counted by many.
DEFAULT_BUSY_ROWS = 100_000
# Bytes of input files whose rentals one task expands into values, in memory.
EXPANDED_PART_BYTES = 4 * 1024 * 1024


COPY_VALUES = ["film_id", "store", "category", "title", "release_year"]


def favourite_labels(facts: DataFrame, film_cast: DataFrame, busy_rows: int = DEFAULT_BUSY_ROWS, copies: DataFrame | None = None) -> DataFrame:
    """All favourite labels of every customer.

    A rental counts for about ten values: its store, category, title, year
    and each actor.  So the rentals are brought together by customer first,
    and their values are counted and ranked where they lie.  They arrive small
    and grow tenfold there, so the number of tasks follows the input: chosen by
    the size of what arrives, tasks would run out of memory.  Customers with
    more than ``busy_rows`` rentals would keep one task busy; their values are
    counted wherever their rentals are, and only the counts are brought together.

    ``copies``, if given, lists every copy's values and is small enough for
    every task.  Rentals then travel with a hash of their values, which are
    looked up on arrival.  A cast too large for every task joins the rentals
    before they are brought together, so that no expanded value is moved.
    """
    names = film_cast.groupBy("film_id").agg(
        F.collect_list(full_name("first_name", "last_name", trim=True)).alias("actor_names"))
    rows = facts.select("customer_id", *COPY_VALUES, "rental_date")
    if is_bounded(film_cast):
        names = F.broadcast(names)
    else:
        rows, names, copies = rows.join(names, "film_id", "left"), None, None
    busy = F.broadcast(facts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > busy_rows).select("customer_id"))
    others = rows.join(busy, "customer_id", "left_anti")
    if copies is None:
        together = in_bounded_parts(others, "customer_id", part_bytes=EXPANDED_PART_BYTES)
    else:
        # A hash passes over nulls, so it also covers where they are.
        values = F.xxhash64(*COPY_VALUES, *map(F.isnull, COPY_VALUES)).alias("values")
        known = F.broadcast(copies.select(*COPY_VALUES).distinct().select("*", values))
        hashed = others.select("customer_id", values, "rental_date")
        together = in_bounded_parts(hashed, "customer_id", part_bytes=EXPANDED_PART_BYTES).join(known, "values", "left")
    return _ranked_labels(together, names).unionByName(_ranked_labels(rows.join(busy, "customer_id", "left_semi"), names))


def _ranked_labels(facts: DataFrame, names: DataFrame | None) -> DataFrame:
    """The favourite labels of the customers in ``facts``, with the cast ``names(film_id, actor_names)``, or their own ``actor_names``.

    Rentals are first counted per customer, film and store.  Each such count is expanded into (kind, value) pairs -- its store, category,
    title and release year, and one pair per cast member of its film (one
    null pair when the film has no cast) -- so a single aggregation and a
    single ranking window serve all five favourites.
    """
    no_num = F.lit(None).cast("long")
    pairs = F.array(
        F.struct(F.lit("store").alias("kind"), F.col("store").alias("value"), no_num.alias("num")),
        F.struct(F.lit("category").alias("kind"), F.col("category").alias("value"), no_num.alias("num")),
        F.struct(F.lit("title").alias("kind"), F.col("title").alias("value"), no_num.alias("num")),
        F.struct(F.lit("year").alias("kind"), F.col("release_year").cast("string").alias("value"),
                 F.col("release_year").cast("long").alias("num")),
    )
    cast_names = F.coalesce(F.col("actor_names"), F.array(F.lit(None).cast("string")))
    actors = F.transform(cast_names, lambda n: F.struct(
        F.lit("actor").alias("kind"), n.alias("value"), F.lit(None).cast("long").alias("num")))
    own_names = ["actor_names"] if names is None else []
    counted = facts.groupBy("customer_id", "film_id", "store", "category", "title", "release_year", *own_names).agg(
        F.count(F.lit(1)).alias("n"), F.max("rental_date").alias("last_date"))
    if names is not None:
        counted = counted.join(names, "film_id", "left")
    exploded = counted.select("customer_id", "n", "last_date", F.inline(F.concat(pairs, actors)))
    groups = exploded.groupBy("customer_id", "kind", "value", "num").agg(
        F.sum("n").alias("rental_count"), F.max("last_date").alias("last_rental_date"))
    w = Window.partitionBy("customer_id", "kind").orderBy(
        F.desc("rental_count"), F.desc("last_rental_date"), F.asc_nulls_last("num"), F.asc_nulls_last("value"))
    ranked = groups.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 3)
    label = annotated_label("value", "rental_count")
    cols = []
    for kind, labels in FAVOURITE_KINDS:
        for i, name in enumerate(labels):
            cols.append(F.max(F.when((F.col("kind") == kind) & (F.col("rank") == i + 1), label)).alias(name))
    return ranked.groupBy("customer_id").agg(*cols)
