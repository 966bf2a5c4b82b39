"""Customer profile: renters with their address, geography and home-store manager.

Renters and addresses grow with the data; cities, countries, stores and staff
are fixed-size lookups (the store-manager lookup is broadcast after a size
check).  The address join is the only one that can need a shuffle at scale,
and it is keyed by ``address_id`` (one address per renter), so it is not
skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.functions.labels import format_address
from rentwise.functions.time import AsOf, as_of_literal
from rentwise.operators.dimensions import bounded_broadcast

PROFILE_COLUMNS = [
    "customer_id", "first_name", "last_name", "is_active", "address", "district", "city",
    "longitude", "latitude", "country", "full_address", "phone", "email", "postal_code",
    "assistant_name", "assistant_last_name", "assistant_email", "last_refresh_date",
]


def customer_dimensions(renters: DataFrame, addresses: DataFrame, cities: DataFrame,
                        countries: DataFrame, stores: DataFrame, staff: DataFrame,
                        as_of: AsOf) -> DataFrame:
    """Every renter, active or not, with address, city, country and home-store manager.

    A missing address, city, country, store or manager yields nulls; the renter
    is never dropped.  ``is_active`` is ``active = 1`` (null counts as inactive).
    """
    geo = (addresses.select("address_id", "address", "district", "city_id", "phone", "postal_code")
           .join(cities.select("city_id", "city", "country_id", "latitude", "longitude"), "city_id", "left")
           .join(countries.select("country_id", "country"), "country_id", "left"))
    assistants = (stores.select("store_id", "manager_staff_id")
                  .join(staff.select(F.col("staff_id").alias("manager_staff_id"),
                                     F.col("first_name").alias("assistant_name"),
                                     F.col("last_name").alias("assistant_last_name"),
                                     F.col("email").alias("assistant_email")),
                        "manager_staff_id", "left"))
    out = (renters.select("customer_id", "store_id", "first_name", "last_name", "address_id", "email",
                          "active")
           .join(geo, "address_id", "left")
           .join(bounded_broadcast(assistants, stores), "store_id", "left"))
    return out.select(
        "customer_id", "first_name", "last_name",
        F.coalesce(F.col("active") == 1, F.lit(False)).alias("is_active"),
        "address", "district", "city", "longitude", "latitude", "country",
        format_address("address", "city", "country", "district").alias("full_address"),
        "phone", "email", "postal_code", "assistant_name", "assistant_last_name", "assistant_email",
        as_of_literal(as_of).alias("last_refresh_date"),
    )


def customer_profile(renters: DataFrame, addresses: DataFrame, cities: DataFrame,
                     countries: DataFrame, stores: DataFrame, staff: DataFrame,
                     as_of: AsOf) -> DataFrame:
    """The profile view: ``customer_dimensions`` of active renters only.

    The filter sits on the renters scan, so it is pushed to Parquet.
    """
    return customer_dimensions(renters.where(F.col("active") == 1), addresses, cities, countries,
                               stores, staff, as_of)
