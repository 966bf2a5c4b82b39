"""First load of a chain's extracts: a configured migration that sets bad rows aside, then the golden records.

Unlike ``plans.migration``, which stops at the first table with a violation,
this migration writes every row that keeps all constraints and quarantines the
others with what they break, so the written tables are always consistent.
Later extracts update the same target.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.functions.time import AsOf
from rentwise.operators import quality
from rentwise.operators.rentals import current_rentals
from rentwise.plans.enrichment import enrich_cities
from rentwise.plans.golden import GoldenRun
from rentwise.plans.views import DEFAULT_AS_OF, RentalViews
from rentwise.sources.snapshots import SnapshotStore
from rentwise.sources.storage import intermediate_data, materialize, run_folder
from rentwise.sources.tables import FOREIGN_KEYS, TABLES, Catalog, ForeignKey

#: Every table with the parents that its foreign keys name.
ALL_TABLES = tuple((name, tuple(sorted({fk.parent for fk in FOREIGN_KEYS if fk.child == name}))) for name in TABLES)


def _entering(name: str, table: DataFrame) -> DataFrame:
    """The rows that a migration starts from: current rentals, each payment once, other tables as stored."""
    return current_rentals(table) if name == "rentals" else table.distinct() if name == "payments" else table


def _first_of_each_key(rentals: DataFrame) -> DataFrame:
    """Rentals that keep all other rules but share the natural key with one of a smaller id break ``natural``."""
    key = list(quality.NATURAL_RENTAL_KEY)
    first = quality.repeated_natural_keys(rentals.where(F.size("_broken") == 0))
    later = (F.size("_broken") == 0) & (F.col("rental_id") > F.col("_first"))
    natural = F.array(F.struct(F.lit("natural").alias("constraint"), F.lit(None).cast("string").alias("column")))
    return rentals.join(first, key, "left").withColumn("_broken", F.when(later, natural).otherwise(F.col("_broken"))).select(rentals.columns)


def _with_parents(tables: Iterable[tuple[str, Iterable[str]]]) -> dict[str, list[str]]:
    """The listed tables, parents first, each with its parents: those listed and those that its foreign keys name.

    Fails on a cycle or an unlisted parent.
    """
    parents = {name: sorted({*depends_on, *(fk.parent for fk in FOREIGN_KEYS if fk.child == name)} - {name}) for name, depends_on in tables}
    order = quality.dependency_order(list(parents), tuple(ForeignKey(n, "", p, "") for n, above in parents.items() for p in above))
    return {name: parents[name] for name in order}


def _checked(name: str, source: Catalog, parents: dict[str, DataFrame]) -> DataFrame:
    """A table's entering rows with ``_broken``, the constraints that each one breaks; computed once."""
    table = source.table(name)
    rows = materialize(quality.broken_rules(name, _entering(name, table), parents, table), f"checked-{name}", "zstd")
    return _first_of_each_key(rows) if name == "rentals" else rows


@intermediate_data()
def migrate_configured(source: Catalog, target: str, tables: Iterable[tuple[str, Iterable[str]]] = ALL_TABLES) -> DataFrame:
    """Copy the listed ``(table, depends_on)`` into ``target``, parents first; returns the rows written and set aside.

    Rows set aside lie under ``target/quarantine`` with the constraints they
    break.  Every table also depends on the parents that its foreign keys
    name, whatever the list says.  A cycle or an unlisted parent fails before
    anything is written.
    """
    spark, written, report = source.spark, {}, []
    for name, parents in _with_parents(tables).items():
        rows = _checked(name, source, {p: written[p] for p in parents})
        good = F.size("_broken") == 0
        rows.where(good).drop("_broken").write.parquet(f"{target}/{name}.parquet")
        rows.where(~good).withColumnRenamed("_broken", "broken").write.parquet(f"{target}/quarantine/{name}.parquet")
        written[name] = spark.read.schema(TABLES[name].schema).parquet(f"{target}/{name}.parquet")
        n, kept = rows.agg(F.count(F.lit(1)), F.count_if(good)).first()
        report.append((name, n, kept, n - kept))
    return spark.createDataFrame(report, "table string, rows_in long, rows_written long, rows_quarantined long")


def _updates(spark: SparkSession, target: str, part: str) -> SnapshotStore:
    return SnapshotStore(spark, f"{target}/updates/{part}")


def migrated_rows(spark: SparkSession, target: str, part: str) -> DataFrame:
    """What a migrated target now holds of a table, or of ``quarantine/<table>``: its latest update, else the first load."""
    updated = _updates(spark, target, part).read()
    return spark.read.parquet(f"{target}/{part}.parquet") if updated is None else updated


def changed_rows(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """``table``, ``id``, ``id2`` and ``change`` of every key whose rows differ: inserted, deleted or updated.

    Both states are dealt by key once, with a hash in place of the other
    columns.  Nulls are equal, and where a key is repeated its rows are
    compared together, whatever their order.
    """
    spec = TABLES[name]
    rest = [c for c in spec.columns if c not in spec.key]
    # A hash passes over nulls, so it also covers where they are.
    content = F.xxhash64(*rest, *map(F.isnull, rest)).alias("_content")
    sides = [df.select(*spec.key, content, F.lit(side).alias("_side")) for df, side in ((before, -1), (after, 1))]
    rows = sides[0].union(sides[1]).repartition(*spec.key).groupBy(*spec.key, "_content").agg(
        F.sum("_side").alias("_more"), F.min("_side").alias("_least"), F.max("_side").alias("_most"))
    keys = rows.groupBy(*spec.key).agg(F.max(F.abs("_more")).alias("_more"), F.min("_least").alias("_least"), F.max("_most").alias("_most"))
    id2 = F.col(spec.id2) if spec.id2 else F.lit(None)
    change = F.when(F.col("_least") > 0, "inserted").when(F.col("_most") < 0, "deleted").otherwise("updated")
    return keys.where("_more > 0").select(
        F.lit(name).alias("table"), F.col(spec.id_column).cast("long").alias("id"), id2.cast("long").alias("id2"), change.alias("change"))


@intermediate_data()
def update_migrated(source: Catalog, target: str, tables: Iterable[tuple[str, Iterable[str]]] = ALL_TABLES) -> DataFrame:
    """Bring a target that ``migrate_configured`` filled up to date with a newer extract; returns the changed rows.

    Afterwards the target holds what a first migration of the newer extract
    would write: rows set aside for want of a parent enter once it is there,
    and rows that lost theirs leave.  Only tables with changes are written, as
    a new version that counts once it is complete, so a table whose update
    fails keeps its earlier rows, and the next run takes up there.
    """
    spark, current, changes = source.spark, {}, []
    for name, parents in _with_parents(tables).items():
        rows = _checked(name, source, {p: current[p] for p in parents})
        good = F.size("_broken") == 0
        accepted = rows.where(good).drop("_broken")
        changed = materialize(changed_rows(name, migrated_rows(spark, target, name), accepted), f"changed-{name}", lasting=True)
        if not changed.isEmpty():
            _updates(spark, target, name).write(accepted)
        _updates(spark, target, f"quarantine/{name}").write(rows.where(~good).withColumnRenamed("_broken", "broken"))
        current[name] = migrated_rows(spark, target, name)
        changes.append(changed)
    return reduce(DataFrame.union, changes)


def configured_migration(spark: SparkSession, root: str) -> DataFrame:
    """Migrate all tables into a fresh run folder."""
    return migrate_configured(Catalog(spark, root), run_folder(spark, "configured-migration"))


def quarantined_rows(spark: SparkSession, target: str, tables: Iterable[str]) -> DataFrame:
    """``table``, ``id``, ``id2`` and the ``broken`` constraints of every row that ``target`` keeps aside."""
    rows = []
    for name in tables:
        columns = TABLES[name].schema.names
        id2 = F.col(columns[1]) if name == "film_cast" else F.lit(None)
        rows.append(migrated_rows(spark, target, f"quarantine/{name}").select(
            F.lit(name).alias("table"), F.col(columns[0]).cast("long").alias("id"), id2.cast("long").alias("id2"),
            F.array_sort(F.array_distinct("broken")).alias("broken")))
    return reduce(DataFrame.union, rows)


def migration_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The rows that a migration of all tables sets aside, with what each one breaks."""
    target = run_folder(spark, "configured-migration")
    migrate_configured(Catalog(spark, root), target)
    return quarantined_rows(spark, target, TABLES)


@intermediate_data()
def initial_customer_load(spark: SparkSession, root: str, as_of: AsOf = DEFAULT_AS_OF, base: str | None = None) -> DataFrame:
    """Migrate the extracts, resolve city coordinates and publish the golden records of what was written.

    Tables, cities, misses, rejects and records are kept under ``base`` (a fresh run folder by default).
    """
    base = base or run_folder(spark, "initial-load")
    migrate_configured(Catalog(spark, root), f"{base}/tables")
    written = Catalog(spark, f"{base}/tables").replaced(gazetteer=Catalog(spark, root).gazetteer)
    cities = enrich_cities(written, SnapshotStore(spark, f"{base}/cities"), SnapshotStore(spark, f"{base}/misses"), as_of)
    run = GoldenRun(RentalViews(written.replaced(cities=cities), as_of).share_facts()).validate_once()
    SnapshotStore(spark, f"{base}/rejects").write(run.rejects)
    records = SnapshotStore(spark, f"{base}/records")
    records.write(run.valid, sort_within=["id"])
    return records.read()
