"""Track how incremental yearly loads change the venue names in the clean table.

The data is aggregated to one row per address and year, regardless of the number of listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gigledger.operators.cleaning import name_sort_key, shortest_name


def aggregate_venue_names_by_year(typed_listings: DataFrame) -> DataFrame:
    """Return the shortest venue name and the number of ``listings`` per address and scraped year."""
    return typed_listings.groupBy("file_year", "address").agg(
        shortest_name("location").alias("venue_name"), F.count("*").alias("listings")
    )


def merge_yearly_venue_names(yearly_names: DataFrame) -> DataFrame:
    """Roll up the output of ``aggregate_venue_names_by_year`` to one row per address."""
    return yearly_names.groupBy("address").agg(
        shortest_name("venue_name").alias("venue_name"),
        F.sum("listings").alias("listings"),
    )


def compute_load_effects(yearly_names: DataFrame) -> DataFrame:
    """Compute how loading each year after all earlier years changes the clean table.

    ``yearly_names`` is the output of ``aggregate_venue_names_by_year``. ``names_digest`` is a
    checksum of the venue names that the year's rows have once all years are loaded.
    """
    address_window = Window.partitionBy("address")
    prior_years_window = address_window.orderBy("file_year").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sort_key = name_sort_key("venue_name")
    return (
        yearly_names.withColumns(
            {
                "older_listings": F.sum("listings").over(prior_years_window),
                "renames": F.isnotnull("address")
                & (sort_key < F.min(sort_key).over(prior_years_window)),
                "final_name": F.when(
                    F.isnotnull("address"), F.min(sort_key).over(address_window)
                ),
            }
        )
        .groupBy("file_year")
        .agg(
            F.expr("sum(listings) AS rows_loaded"),
            F.expr("count(IF(older_listings IS NULL, address, NULL)) AS new_addresses"),
            F.expr("sum(IF(renames, older_listings, 0)) AS rows_renamed"),
            F.expr("bit_xor(xxhash64(address, final_name)) AS names_digest"),
        )
    )
