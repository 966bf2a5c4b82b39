"""Declared schemas and constraints of the rental chain's source tables.

Every table is read with its declared schema (no inference), so a scan only
touches the columns a plan needs and a drifted file fails loudly instead of
silently changing types.  The constraint specs here drive the checks in
``rentwise.operators.quality`` and the migration in ``rentwise.plans.migration``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampNTZType()
LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DBL = T.DoubleType()
BOOL = T.BooleanType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class ForeignKey:
    """``child.column`` must name an existing ``parent.parent_column``."""

    child: str
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    # Primary key columns; the first column unless stated otherwise.
    key: tuple[str, ...]
    # Columns that may not hold null.
    required: tuple[str, ...]
    # Maximum lengths of text columns, in characters.
    max_length: dict[str, int] = field(default_factory=dict)
    # Second id column reported by checks (film_cast has a composite key).
    id2: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def id_column(self) -> str:
        return self.schema.fields[0].name


def _all_but(schema: T.StructType, *optional: str) -> tuple[str, ...]:
    return tuple(f.name for f in schema.fields if f.name not in optional)


_COUNTRIES = _schema(("country_id", LONG), ("country", STR), ("last_update", TS))
_CITIES = _schema(
    ("city_id", LONG), ("city", STR), ("country_id", LONG), ("latitude", DBL),
    ("longitude", DBL), ("is_set", BOOL), ("last_update", TS),
)
_GAZETTEER = _schema(
    ("place_id", LONG), ("place_name", STR), ("country_name", STR), ("latitude", DBL),
    ("longitude", DBL), ("importance", DBL),
)
_ADDRESSES = _schema(
    ("address_id", LONG), ("address", STR), ("address2", STR), ("district", STR),
    ("city_id", LONG), ("postal_code", STR), ("phone", STR), ("last_update", TS),
)
_STAFF = _schema(
    ("staff_id", LONG), ("first_name", STR), ("last_name", STR), ("address_id", LONG),
    ("email", STR), ("store_id", LONG), ("active", BOOL), ("username", STR),
    ("password", STR), ("picture", T.BinaryType()), ("last_update", TS),
)
_STORES = _schema(
    ("store_id", LONG), ("manager_staff_id", LONG), ("address_id", LONG), ("last_update", TS),
)
_RENTERS = _schema(
    ("customer_id", LONG), ("store_id", LONG), ("first_name", STR), ("last_name", STR),
    ("address_id", LONG), ("email", STR), ("activebool", BOOL), ("create_date", T.DateType()),
    ("active", INT), ("last_update", TS),
)
_FILMS = _schema(
    ("film_id", LONG), ("title", STR), ("description", STR), ("release_year", INT),
    ("language_id", LONG), ("rental_duration", INT), ("rental_rate", T.DecimalType(4, 2)),
    ("length", INT), ("replacement_cost", T.DecimalType(5, 2)), ("rating", STR),
    ("special_features", STR), ("fulltext", STR), ("category_id", LONG), ("category", STR),
    ("last_update", TS),
)
_FILM_CAST = _schema(
    ("film_id", LONG), ("actor_id", LONG), ("first_name", STR), ("last_name", STR),
    ("last_update", TS),
)
_INVENTORY = _schema(
    ("inventory_id", LONG), ("film_id", LONG), ("store_id", LONG), ("last_update", TS),
)
_RENTALS = _schema(
    ("rental_id", LONG), ("rental_date", TS), ("inventory_id", LONG), ("customer_id", LONG),
    ("return_date", TS), ("staff_id", LONG), ("last_update", TS),
)
_PAYMENTS = _schema(
    ("payment_id", LONG), ("customer_id", LONG), ("staff_id", LONG), ("rental_id", LONG),
    ("amount", T.DecimalType(5, 2)), ("payment_date", TS),
)

# Text length limits of the source schema, in characters.
_NAME = 45
TABLES: dict[str, TableSpec] = {
    "countries": TableSpec("countries", _COUNTRIES, ("country_id",), _all_but(_COUNTRIES),
                           {"country": 50}),
    "cities": TableSpec("cities", _CITIES, ("city_id",), _all_but(_CITIES), {"city": 50}),
    "addresses": TableSpec(
        "addresses", _ADDRESSES, ("address_id",), _all_but(_ADDRESSES, "address2", "postal_code"),
        {"address": 50, "address2": 50, "district": 20, "phone": 20, "postal_code": 10},
    ),
    "staff": TableSpec(
        "staff", _STAFF, ("staff_id",), _all_but(_STAFF, "email", "password", "picture"),
        {"first_name": _NAME, "last_name": _NAME, "email": 50, "username": 16, "password": 40},
    ),
    "stores": TableSpec("stores", _STORES, ("store_id",), _all_but(_STORES)),
    "renters": TableSpec(
        "renters", _RENTERS, ("customer_id",), _all_but(_RENTERS, "email", "active", "last_update"),
        {"first_name": _NAME, "last_name": _NAME, "email": 50},
    ),
    "films": TableSpec(
        "films", _FILMS, ("film_id",),
        ("film_id", "title", "language_id", "rental_duration", "rental_rate",
         "replacement_cost", "fulltext", "last_update"),
        {"title": 255, "category": 25},
    ),
    "film_cast": TableSpec(
        "film_cast", _FILM_CAST, ("film_id", "actor_id"), _all_but(_FILM_CAST),
        {"first_name": _NAME, "last_name": _NAME}, id2="actor_id",
    ),
    "inventory": TableSpec("inventory", _INVENTORY, ("inventory_id",), _all_but(_INVENTORY)),
    "rentals": TableSpec("rentals", _RENTALS, ("rental_id",), _all_but(_RENTALS, "return_date")),
    "payments": TableSpec("payments", _PAYMENTS, ("payment_id",), _all_but(_PAYMENTS)),
}

# The place-name lookup used by coordinate enrichment; not part of the migrated schema.
GAZETTEER = TableSpec("gazetteer", _GAZETTEER, ("place_id",), _all_but(_GAZETTEER, "importance"))

# Every foreign key of the source schema; each one cascades on delete.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("cities", "country_id", "countries", "country_id"),
    ForeignKey("addresses", "city_id", "cities", "city_id"),
    ForeignKey("staff", "address_id", "addresses", "address_id"),
    ForeignKey("stores", "address_id", "addresses", "address_id"),
    ForeignKey("renters", "address_id", "addresses", "address_id"),
    ForeignKey("stores", "manager_staff_id", "staff", "staff_id"),
    ForeignKey("rentals", "staff_id", "staff", "staff_id"),
    ForeignKey("payments", "staff_id", "staff", "staff_id"),
    ForeignKey("film_cast", "film_id", "films", "film_id"),
    ForeignKey("inventory", "film_id", "films", "film_id"),
    ForeignKey("inventory", "store_id", "stores", "store_id"),
    ForeignKey("rentals", "inventory_id", "inventory", "inventory_id"),
    ForeignKey("rentals", "customer_id", "renters", "customer_id"),
    ForeignKey("payments", "customer_id", "renters", "customer_id"),
    ForeignKey("payments", "rental_id", "rentals", "rental_id"),
)

# Allowed film ratings.
FILM_RATINGS = ("G", "PG", "PG-13", "R", "NC-17")


class SchemaDriftError(ValueError):
    """A stored table lacks columns that its declaration has."""


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from ``root/<name>.parquet`` with its declared schema.

    A file that lacks a declared column is an error: Spark would read such a
    column as all nulls.
    """
    spec = GAZETTEER if name == "gazetteer" else TABLES[name]
    path = f"{root.rstrip('/')}/{name}.parquet"
    missing = set(spec.schema.fieldNames()) - set(spark.read.parquet(path).columns)
    if missing:
        raise SchemaDriftError(f"{path} lacks the columns {', '.join(sorted(missing))}")
    return spark.read.schema(spec.schema).parquet(path)


class Catalog:
    """Lazily opened source tables under one folder.

    ``Catalog(spark, root).rentals`` is a DataFrame over ``root/rentals.parquet``;
    nothing is read until an action runs, and Catalyst prunes the columns and
    pushes the filters of whichever plan uses it down to the scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def replaced(self, **tables: DataFrame) -> "Catalog":
        """The same tables, but for those given."""
        other = Catalog(self.spark, self.root)
        other._cache = self._cache | tables
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES or name == "gazetteer":
            return self.table(name)
        raise AttributeError(name)
