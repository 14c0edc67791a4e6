"""County records with missing places and coordinates filled in from the same
area's other records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiframe.operators.counties import revision_order

CLEANED_COLUMNS = ["record_id", "uid", "admin2", "province_state", "country_region", "lat", "lon", "report_date",
                   "confirmed", "deaths"]


def donors(df: DataFrame) -> DataFrame:
    """Per area: the last known county name, state name and coordinates, each from
    the record with the greatest updated_at, then record_id, that has them."""
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon")
    order = revision_order()
    return df.groupBy("uid").agg(
        F.max_by("admin2", F.when(F.col("admin2").isNotNull(), order)).alias("_admin2"),
        F.max_by("province_state", F.when(F.col("province_state").isNotNull(), order)).alias("_province_state"),
        F.max_by("lat", F.when(located, order)).alias("_lat"), F.max_by("lon", F.when(located, order)).alias("_lon"))


def restored_counties(df: DataFrame) -> DataFrame:
    """Records with counts (confirmed >= 0), each once, that have a county, a state
    and coordinates of their own or from another record of their area.

    Coordinates are replaced as a pair. ``restored`` tells whether anything was
    filled in. Only records that lack something are joined to the donors, so an
    area with very many records weighs no more than its gaps.
    """
    records = (df.where(F.col("confirmed").isNotNull() & F.col("deaths").isNotNull() & (F.col("confirmed") >= 0))
               .select(*CLEANED_COLUMNS).distinct())
    unlocated = F.col("lat").isNull() | F.col("lon").isNull() | F.isnan("lat") | F.isnan("lon")
    gap = F.col("admin2").isNull() | F.col("province_state").isNull() | unlocated
    filled = (records.where(gap).join(donors(df), "uid").withColumns({
        "admin2": F.coalesce("admin2", "_admin2"),
        "province_state": F.coalesce("province_state", "_province_state"),
        "lat": F.when(unlocated, F.col("_lat")).otherwise(F.col("lat")),
        "lon": F.when(unlocated, F.col("_lon")).otherwise(F.col("lon"))})
        .dropna(subset=["admin2", "province_state", "lat", "lon"]))
    return (records.where(~gap).select(*CLEANED_COLUMNS, F.lit(False).alias("restored"))
            .unionByName(filled.select(*CLEANED_COLUMNS, F.lit(True).alias("restored"))))
