"""Metro areas: density clusters of business locations on a coarse grid.

Businesses are snapped to grid cells (0.1 degree by default, about 11 km);
occupied cells that touch, diagonals included, form one metro.  This is
grid-based single-linkage clustering: the number of metros comes from the
data, and the work is one aggregation per cell plus connected components
over the small graph of occupied cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venue_analytics.functions.geo import valid_point
from venue_analytics.functions.lists import city_key
from venue_analytics.operators.graph import connected_components


def _cell_id(row: F.Column, col: F.Column) -> F.Column:
    return F.concat_ws(":", row.cast("string"), col.cast("string"))


def location_clusters(business: DataFrame, cell_deg: float = 0.1) -> DataFrame:
    """Per business row with valid coordinates: (business_id, metro)."""
    b = business.where(valid_point(F.col("latitude"), F.col("longitude"))).select(
        "business_id", "city", "latitude", "longitude",
        F.floor(F.col("latitude") / cell_deg).cast("long").alias("r"),
        F.floor(F.col("longitude") / cell_deg).cast("long").alias("c"),
    )
    cells = b.select("r", "c").distinct().withColumn("id", _cell_id(F.col("r"), F.col("c")))
    offsets = F.array(*[F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc"))
                        for dr in (-1, 0, 1) for dc in (-1, 0, 1) if (dr, dc) != (0, 0)])
    neighbours = cells.select(
        F.col("id").alias("src"), F.explode(offsets).alias("o"), "r", "c"
    ).select("src", _cell_id(F.col("r") + F.col("o.dr"), F.col("c") + F.col("o.dc")).alias("dst"))
    edges = neighbours.join(cells.select(F.col("id").alias("dst")), "dst", "left_semi")
    labels = connected_components(cells.select("id"), edges)
    return b.withColumn("id", _cell_id(F.col("r"), F.col("c"))).join(labels, "id").select(
        "business_id", "city", "latitude", "longitude", F.col("label").alias("metro")
    )


def metro_summary(business: DataFrame, cell_deg: float = 0.1) -> DataFrame:
    """Per metro: size, centre, spread and how many city spellings it absorbs."""
    m = location_clusters(business, cell_deg).withColumn("city_key", city_key(F.col("city")))
    per_city = m.where(F.col("city_key") != "").groupBy("metro", "city_key").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("metro").orderBy(F.col("n").desc(), F.col("city_key"))
    main_city = per_city.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        "metro", F.col("city_key").alias("main_city")
    )
    stats = m.groupBy("metro").agg(
        F.count(F.lit(1)).alias("business_rows"),
        F.countDistinct("business_id").alias("businesses"),
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        (F.max("latitude") - F.min("latitude")).alias("lat_span"),
        (F.max("longitude") - F.min("longitude")).alias("lon_span"),
        F.countDistinct("city_key").alias("city_spellings"),
    )
    return stats.join(main_city, "metro", "left")
