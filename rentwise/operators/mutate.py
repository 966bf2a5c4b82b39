"""Row changes on Parquet tables: defaults, surrogate keys, new columns, keyed
updates and keyed merges.

Plain Parquet has no ``UPDATE`` or ``MERGE``, so every change is a join that
produces the new version of the table; the caller writes it as a new snapshot
(``rentwise.sources.snapshots``) and switches readers only when the write
succeeded.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.functions.time import AsOf, as_of_literal

# Schema defaults of the films table for omitted columns (typed as declared).
FILM_DEFAULTS = {
    "rental_duration": (3, "int"),
    "rental_rate": (Decimal("4.99"), "decimal(4,2)"),
    "replacement_cost": (Decimal("19.99"), "decimal(5,2)"),
}


def apply_defaults(rows: DataFrame, defaults: dict[str, tuple[object, str]], as_of: AsOf | None = None,
                   stamp: str | None = "last_update") -> DataFrame:
    """Fill columns that the new rows omit; a column that is present keeps its
    values, explicit nulls included.  ``stamp`` (if omitted too) gets ``as_of``."""
    fills = {c: F.lit(v).cast(t) for c, (v, t) in defaults.items() if c not in rows.columns}
    if stamp and stamp not in rows.columns and as_of is not None:
        fills[stamp] = as_of_literal(as_of)
    return rows.withColumns(fills)


def assign_identity(rows: DataFrame, existing_ids: DataFrame, id_column: str) -> DataFrame:
    """Give each row a new surrogate id above every existing id.

    Ids are unique and ascend within a partition, with gaps between
    partitions: each row is numbered where it is, in one pass, so no row can
    get lost between a count and a numbering of differently cut partitions.
    """
    top = existing_ids.agg(F.max(F.col(existing_ids.columns[0]))).first()[0]
    return rows.withColumn(id_column, F.lit((top or 0) + 1) + F.monotonically_increasing_id())


def add_columns(df: DataFrame, columns: dict[str, tuple[object, str]]) -> DataFrame:
    """Add non-null columns, backfilling every existing row with the default."""
    return df.withColumns({c: F.lit(v).cast(t) for c, (v, t) in columns.items()})


class DuplicateKeyError(ValueError):
    """A change set names the same key more than once."""


def require_unique(changes: DataFrame, key: str) -> None:
    dup = changes.groupBy(key).count().where("count > 1").limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"change set holds {key}={dup[0][0]} more than once")


def update_from(target: DataFrame, changes: DataFrame, key: str, set_columns: list[str],
                flags: dict[str, object] | None = None, stamp: str | None = None,
                as_of: AsOf | None = None) -> DataFrame:
    """Keyed update: rows of ``target`` matched by ``changes`` take the changed
    values (plus constant ``flags`` and the ``stamp``); unknown keys insert
    nothing.  ``changes`` must hold each key at most once (see ``require_unique``).
    """
    flags = flags or {}
    ch = changes.select(key, *[F.col(c).alias(f"_new_{c}") for c in set_columns]).withColumn("_hit", F.lit(True))
    joined = target.join(ch, key, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    out = {}
    for c in target.columns:
        if c in set_columns:
            out[c] = F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c))
        elif c in flags:
            out[c] = F.when(hit, F.lit(flags[c])).otherwise(F.col(c))
        elif stamp and c == stamp:
            out[c] = F.when(hit, as_of_literal(as_of)).otherwise(F.col(c))
        else:
            out[c] = F.col(c)
    return joined.select(*[out[c].alias(c) for c in target.columns])


def upsert_by_key(stored: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Insert-or-replace by key.

    For a key present in ``updates`` every column the updates supply takes
    the update's value, nulls included (never ``coalesce``); columns only the
    stored side has keep their stored value.  Keys absent from ``updates``
    keep their stored row unchanged; nothing is deleted.  The result has the
    stored columns in order, then any new update columns.
    """
    supplied = [c for c in updates.columns if c != key]
    u = updates.select(key, *[F.col(c).alias(f"_u_{c}") for c in supplied]).withColumn("_in_update", F.lit(True))
    joined = stored.join(u, key, "full_outer")
    hit = F.coalesce(F.col("_in_update"), F.lit(False))
    cols = [F.col(key)]
    for c in stored.columns:
        if c == key:
            continue
        if c in supplied:
            cols.append(F.when(hit, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    cols += [F.col(f"_u_{c}").alias(c) for c in supplied if c not in stored.columns]
    return joined.select(*cols)


def nested_upsert(stored: DataFrame, changes: DataFrame, key: str, field: str) -> DataFrame:
    """Replace only ``field`` of stored records by key; an unknown key gets a
    stub record holding just the key and ``field``."""
    return upsert_by_key(stored, changes.select(key, field), key)
