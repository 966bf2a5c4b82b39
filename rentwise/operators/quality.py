"""Constraint checks over the source tables.

Parquet tables enforce no keys, lengths or domains, so each check returns a
DataFrame of violations and the caller decides whether to fail or quarantine.
Each check scans a table once: several columns are tested per row with array
and struct expressions, not one job per column.  Uniqueness and foreign keys
are aggregations and anti-joins keyed by the constrained columns, so Spark
partitions them like any other aggregate or join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentwise.functions.email import email_is_valid
from rentwise.operators.dimensions import in_bounded_parts
from rentwise.sources.storage import materialize
from rentwise.sources.tables import FILM_RATINGS, FOREIGN_KEYS, TABLES, ForeignKey


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _id2(name: str) -> Column:
    spec = TABLES[name]
    return (F.col(spec.id2) if spec.id2 else F.lit(None)).cast("long").alias("id2")


def _id(name: str) -> Column:
    return F.col(TABLES[name].id_column).cast("long").alias("id")


def length_violations(name: str, df: DataFrame) -> DataFrame:
    """Text values longer than the declared limit: ``table, id, id2, column, length``."""
    limits = TABLES[name].max_length
    checks = F.array(*[
        F.struct(F.lit(c).alias("column"), F.length(c).alias("length"), F.lit(n).alias("limit"))
        for c, n in limits.items()
    ])
    bad = F.filter(checks, lambda s: s["length"] > s["limit"])
    return (df.select(_id(name), _id2(name), F.explode(bad).alias("v"))
            .select(F.lit(name).alias("table"), "id", "id2", F.col("v.column").alias("column"),
                    F.col("v.length").alias("length")))


def conform_types(tables: dict[str, DataFrame]) -> DataFrame:
    """Over-long text values across all tables, one row per (table, id, id2, column)."""
    frames = [length_violations(n, tables[n]) for n in TABLES if TABLES[n].max_length]
    return (_union(frames).groupBy("table", "id", "id2", "column")
            .agg(F.max("length").cast("int").alias("length")))


def null_counts(name: str, df: DataFrame) -> DataFrame:
    """Nulls per required column of one table (zero counts included)."""
    required = TABLES[name].required
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("null_count")) for c in required])
    return counts.select(F.lit(name).alias("table"), F.inline(pairs)).select(
        "table", "column", F.col("null_count").cast("long").alias("null_count"))


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([null_counts(n, tables[n]) for n in TABLES])


def _out_of_range(c: str, bound: float) -> Column:
    x = F.col(c)
    return x.isNotNull() & (F.isnan(x) | (x < -bound) | (x > bound))


def rating_violations(films: DataFrame) -> DataFrame:
    bad = F.col("rating").isNotNull() & ~F.col("rating").isin(*FILM_RATINGS)
    return films.where(bad).select(F.lit("films").alias("table"), F.col("film_id").alias("id"),
                                   F.lit("rating").alias("column"))


def coordinate_violations(cities: DataFrame) -> DataFrame:
    """Latitude outside -90..90 or longitude outside -180..180 (NaN and infinities fail)."""
    bad = F.filter(F.array(
        F.when(_out_of_range("latitude", 90.0), F.lit("latitude")),
        F.when(_out_of_range("longitude", 180.0), F.lit("longitude"))), lambda c: c.isNotNull())
    return cities.select(F.lit("cities").alias("table"), F.col("city_id").alias("id"),
                         F.explode(bad).alias("column"))


def check_domain(films: DataFrame, cities: DataFrame) -> DataFrame:
    return rating_violations(films).unionByName(coordinate_violations(cities)).dropDuplicates()


def duplicate_keys(name: str, df: DataFrame) -> DataFrame:
    """Primary-key values held by two or more rows (exact repeats counted)."""
    spec = TABLES[name]
    key = list(spec.key)
    return (in_bounded_parts(df.select(*key), *key).groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(name).alias("table"), F.lit("primary").alias("constraint"),
                    F.col(key[0]).cast("long").alias("id"), _id2(name), "occurrences"))


def duplicate_rentals(rentals: DataFrame) -> DataFrame:
    """Rental natural key (rental_date, inventory_id, customer_id) held by several rows."""
    return (in_bounded_parts(rentals.select("rental_id", *NATURAL_RENTAL_KEY), *NATURAL_RENTAL_KEY).groupBy(*NATURAL_RENTAL_KEY)
            .agg(F.count(F.lit(1)).alias("occurrences"), F.min("rental_id").alias("id"))
            .where(F.col("occurrences") > 1)
            .select(F.lit("rentals").alias("table"), F.lit("natural").alias("constraint"),
                    F.col("id").cast("long").alias("id"), F.lit(None).cast("long").alias("id2"),
                    "occurrences"))


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    frames = [duplicate_keys(n, tables[n]) for n in TABLES]
    return _union(frames + [duplicate_rentals(tables["rentals"])])


def orphans(fk: ForeignKey, child: DataFrame, parent: DataFrame) -> DataFrame:
    """Child rows whose non-null reference names no parent row."""
    keys = parent.select(F.col(fk.parent_column).alias("missing")).where(F.col("missing").isNotNull())
    refs = child.where(F.col(fk.column).isNotNull()).select(
        F.lit(fk.child).alias("table"), F.lit(fk.column).alias("column"), _id(fk.child), _id2(fk.child),
        F.col(fk.column).cast("long").alias("missing"))
    return refs.join(keys, "missing", "left_anti").select("table", "column", "id", "id2", "missing")


def check_foreign_key(tables: dict[str, DataFrame]) -> DataFrame:
    frames = [orphans(fk, tables[fk.child], tables[fk.parent]) for fk in FOREIGN_KEYS]
    return _union(frames).dropDuplicates()


def validate_email(renters: DataFrame) -> DataFrame:
    """Each renter's e-mail with a flag: null or well formed."""
    return renters.select("customer_id", "email", email_is_valid("email").alias("valid"))


def cascade_delete(tables: dict[str, DataFrame], root_table: str, root_ids: DataFrame
                   ) -> dict[str, DataFrame]:
    """Ids removed from every table when ``root_ids`` of ``root_table`` are deleted.

    Follows every foreign key from parent to child (each one cascades),
    parents first, collecting the removed children with left-semi joins.
    Returns ``{table: DataFrame[id]}`` for each table that loses rows.
    """
    order = dependency_order(list(TABLES))
    removed: dict[str, DataFrame] = {
        root_table: tables[root_table].select(F.col(TABLES[root_table].id_column).alias("id"))
        .join(root_ids.select(F.col(root_ids.columns[0]).alias("id")), "id", "left_semi").distinct()
    }
    for name in order:
        hits = []
        for fk in FOREIGN_KEYS:
            if fk.child != name or fk.parent not in removed:
                continue
            parent_ids = removed[fk.parent]
            if fk.parent_column != TABLES[fk.parent].id_column:
                parent_ids = (tables[fk.parent].join(parent_ids.withColumnRenamed("id", TABLES[fk.parent].id_column),
                                                     TABLES[fk.parent].id_column, "left_semi")
                              .select(F.col(fk.parent_column).alias("id")))
            child = tables[name]
            hits.append(child.join(parent_ids.withColumnRenamed("id", fk.column), fk.column, "left_semi")
                        .select(F.col(TABLES[name].id_column).alias("id")))
        if hits:
            found = _union(hits)
            removed[name] = found.unionByName(removed[name]) if name in removed else found
            removed[name] = removed[name].distinct()
    return removed


def removed_rows(removed: dict[str, DataFrame]) -> DataFrame:
    """The removal listing: one row per (table, id)."""
    return _union([ids.select(F.lit(t).alias("table"), F.col("id").cast("long").alias("id"))
                   for t, ids in removed.items()])


def remaining_tables(tables: dict[str, DataFrame], removed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Tables after the delete: every row whose id was removed is gone."""
    out = dict(tables)
    for t, ids in removed.items():
        col = TABLES[t].id_column
        out[t] = tables[t].join(ids.withColumnRenamed("id", col), col, "left_anti")
    return out


class DependencyError(ValueError):
    """The table graph has a cycle or names an unknown parent."""


def dependency_order(names: list[str], fks: tuple[ForeignKey, ...] = FOREIGN_KEYS) -> list[str]:
    """Parents first; among tables that are ready, the alphabetically first.

    Fails at once on a cycle or on a parent outside ``names``.
    """
    parents = {n: set() for n in names}
    for fk in fks:
        if fk.child not in parents:
            continue
        if fk.parent not in parents:
            raise DependencyError(f"{fk.child} depends on unknown table {fk.parent}")
        if fk.parent != fk.child:
            parents[fk.child].add(fk.parent)
    order: list[str] = []
    done: set[str] = set()
    while len(order) < len(names):
        ready = sorted(n for n in names if n not in done and parents[n] <= done)
        if not ready:
            raise DependencyError("dependency cycle among " + ", ".join(sorted(set(names) - done)))
        order.append(ready[0])
        done.add(ready[0])
    return order


def _row_rules(name: str) -> list[Column]:
    """What a row breaks by itself: ``struct(constraint, column)`` per rule, null where it is kept."""
    spec = TABLES[name]

    def broken(test: Column, constraint: str, column: str) -> Column:
        return F.when(test, F.struct(F.lit(constraint).alias("constraint"), F.lit(column).alias("column")))

    rules = [broken(F.col(c).isNull(), "not_null", c) for c in spec.required]
    rules += [broken(F.length(c) > n, "length", c) for c, n in spec.max_length.items()]
    if name == "films":
        rules.append(broken(~F.col("rating").isin(*FILM_RATINGS), "domain", "rating"))
    if name == "cities":
        rules += [broken(_out_of_range("latitude", 90.0), "domain", "latitude"), broken(_out_of_range("longitude", 180.0), "domain", "longitude")]
    return rules


NATURAL_RENTAL_KEY = ("rental_date", "inventory_id", "customer_id")
_BROKEN = "array<struct<constraint:string,column:string>>"


def _missing_references(fks: list[ForeignKey], rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """``_fk, _missing``: each value that a foreign key (by its place in ``fks``) holds and its parent table lacks.

    Stored, because joins then know how few there are and need not shuffle the rows that hold them.
    """
    def values(i: int, column: str) -> Column:
        return F.struct(F.lit(i).alias("_fk"), F.col(column).cast("long").alias("_missing"))

    held = rows.select(F.inline(F.array(*(values(i, fk.column) for i, fk in enumerate(fks))))).where("_missing is not null").distinct()
    there = _union([parents[fk.parent].select(values(i, fk.parent_column).alias("v")).select("v.*") for i, fk in enumerate(fks)])
    return materialize(held.join(there, ["_fk", "_missing"], "left_anti"), "missing-references")


def _with_orphan_rules(name: str, rows: DataFrame, parents: dict[str, DataFrame], stored: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``rows`` joined to the missing parents that they refer to, and a rule per foreign key."""
    fks = [fk for fk in FOREIGN_KEYS if fk.child == name and fk.parent in parents]
    missing, rules = _missing_references(fks, stored, parents) if fks else None, []
    for i, fk in enumerate(fks):
        absent = missing.where(F.col("_fk") == i).select(F.col("_missing").alias(f"_missing{i}"))
        rows = rows.join(absent, F.col(fk.column).cast("long") == F.col(f"_missing{i}"), "left")
        rules.append(F.when(F.col(f"_missing{i}").isNotNull(),
                            F.struct(F.lit("foreign_key").alias("constraint"), F.lit(fk.column).alias("column"))))
    return rows, rules


def broken_rules(name: str, rows: DataFrame, parents: dict[str, DataFrame], stored: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``_broken``: every length, required column, domain and foreign key into ``parents`` that a row breaks.

    ``stored`` is the table that ``rows`` were derived from, if that is cheaper to read again.
    """
    joined, orphan_rules = _with_orphan_rules(name, rows, parents, rows if stored is None else stored)
    return joined.select(*rows.columns, F.array_compact(F.array(*_row_rules(name), *orphan_rules)).cast(_BROKEN).alias("_broken"))


def repeated_natural_keys(rentals: DataFrame) -> DataFrame:
    """Natural keys that several rows of a stored table hold, with the least ``rental_id`` of each; stored, as they are few."""
    keys = in_bounded_parts(rentals.select("rental_id", *NATURAL_RENTAL_KEY), *NATURAL_RENTAL_KEY).groupBy(*NATURAL_RENTAL_KEY).agg(
        F.count(F.lit(1)).alias("_held"), F.min("rental_id").alias("_first"))
    return materialize(keys.where("_held > 1").drop("_held"), "repeated-keys")


def row_violations(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct stored row of a table and constraint it breaks, keys included.

    Rows are brought together by primary key once, in parts of bounded size;
    copies and repeated keys are counted there.
    """
    table, key = tables[name], list(TABLES[name].key)
    rows = in_bounded_parts(table, *key).groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_copies"))
    found = broken_rules(name, rows, tables, table)

    def also(test: Column, constraint: str) -> Column:
        repeated = F.array(F.struct(F.lit(constraint), F.lit(None).cast("string"))).cast(_BROKEN)
        return F.concat("_broken", F.when(test, repeated).otherwise(F.array().cast(_BROKEN)))

    whole_key = reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in key))
    held = F.sum("_copies").over(Window.partitionBy(*key))
    found = found.withColumn("_held", held).withColumn("_broken", also(whole_key & (F.col("_held") > 1), "primary"))
    if name == "rentals":
        found = found.join(repeated_natural_keys(table), list(NATURAL_RENTAL_KEY), "left").withColumn(
            "_broken", also(F.col("_first").isNotNull(), "natural"))
    version = F.col("last_update") if name == "rentals" else F.lit(None)
    return found.select(F.lit(name).alias("table"), _id(name), _id2(name), version.cast("timestamp_ntz").alias("version"),
                        F.col("_copies").alias("copies"), F.inline("_broken")).select(
        "table", "id", "id2", "version", "constraint", "column", "copies")


def violating_rows(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """One table's rows (as stored, repeats included) with a flag: breaks any constraint."""
    spec = TABLES[name]
    df = tables[name]
    flags = [F.col(c).isNull() for c in spec.required]
    flags += [F.length(c) > n for c, n in spec.max_length.items()]
    if name == "films":
        flags.append(F.col("rating").isNotNull() & ~F.col("rating").isin(*FILM_RATINGS))
    if name == "cities":
        flags += [_out_of_range("latitude", 90.0), _out_of_range("longitude", 180.0)]
    row_bad = reduce(lambda a, b: a | b, [F.coalesce(f, F.lit(False)) for f in flags])
    out = df.withColumn("_bad", row_bad)
    key = list(spec.key)
    dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(
        *key, F.lit(True).alias("_dup"))
    out = out.join(dup, key, "left")
    extra = [F.coalesce(F.col("_dup"), F.lit(False))]
    if name == "rentals":
        nk = ["rental_date", "inventory_id", "customer_id"]
        ndup = df.groupBy(*nk).agg(F.count(F.lit(1)).alias("_m")).where("_m > 1").select(
            *nk, F.lit(True).alias("_ndup"))
        out = out.join(ndup, nk, "left")
        extra.append(F.coalesce(F.col("_ndup"), F.lit(False)))
    for i, fk in enumerate(fk for fk in FOREIGN_KEYS if fk.child == name):
        keys = tables[fk.parent].select(F.col(fk.parent_column).alias(fk.column)).distinct().withColumn(
            f"_fk{i}", F.lit(True))
        out = out.join(keys, fk.column, "left")
        extra.append(F.col(fk.column).isNotNull() & F.col(f"_fk{i}").isNull())
    return out.withColumn("_violates", reduce(lambda a, b: a | b, [F.col("_bad")] + extra))
