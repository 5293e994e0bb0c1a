"""Case-weighted centres on the sphere and in the plane.

Each point (latitude, longitude) becomes a unit vector; the weighted mean
vector per group gives the centre (its direction) and the dispersion
``d = 1 - |mean|`` (0 when all weight sits at one place).  ``axes``
chooses the embedding: ``"standard"`` is the usual one, ``"swapped"``
reproduces the published analysis, which exchanges the roles of latitude
and longitude and patches the result with 180-degree offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopanel.functions.columns import clean_zero


def unit_vector(lat: str, long: str, axes: str = "standard") -> tuple[Column, Column, Column]:
    phi, lam = F.radians(F.col(lat)), F.radians(F.col(long))
    if axes == "standard":
        return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)
    if axes == "swapped":
        return F.cos(phi) * F.cos(lam), F.sin(phi) * F.cos(lam), F.sin(lam)
    raise ValueError(f"unknown axes {axes!r}")


def _position(x: Column, y: Column, z: Column, axes: str) -> tuple[Column, Column]:
    flat = F.sqrt(x * x + y * y)
    if axes == "standard":
        return F.degrees(F.atan2(clean_zero(z), flat)), F.degrees(F.atan2(clean_zero(y), clean_zero(x)))
    lat = F.degrees(F.atan2(clean_zero(y), clean_zero(x))) + F.lit(180.0)
    lat = F.when(lat >= 180.0, lat - 360.0).otherwise(lat)
    return lat, F.lit(180.0) - F.degrees(F.atan2(clean_zero(z), flat))


def spherical_centroid(df: DataFrame, keys: list[str], weight: str = "n_cases",
                       lat: str = "lat", long: str = "long", axes: str = "standard",
                       weight_type: str = "bigint") -> DataFrame:
    """Weighted mean unit vector per group, its position and dispersion.

    Returns ``<keys>, com_x, com_y, com_z, <weight>, com_lat, com_long, r,
    d``.  A row without coordinates still counts in the total weight.  When
    the total weight is 0 every derived column is NULL.
    """
    x, y, z = unit_vector(lat, long, axes)
    w = F.col(weight).cast("double")
    total = F.sum(F.col(weight))
    agg = df.groupBy(*keys).agg(
        F.sum(w * x).alias("_sx"), F.sum(w * y).alias("_sy"), F.sum(w * z).alias("_sz"),
        F.coalesce(total, F.lit(0)).cast(weight_type).alias(weight))
    W = F.col(weight).cast("double")
    mean = {n: F.when(W != 0, F.coalesce(F.col(f"_s{n}"), F.lit(0.0)) / W)
            for n in ("x", "y", "z")}
    out = agg.select(*keys, mean["x"].alias("com_x"), mean["y"].alias("com_y"),
                     mean["z"].alias("com_z"), weight)
    cx, cy, cz = F.col("com_x"), F.col("com_y"), F.col("com_z")
    com_lat, com_long = _position(cx, cy, cz, axes)
    r = F.sqrt(cx * cx + cy * cy + cz * cz)
    return out.select(*keys, "com_x", "com_y", "com_z", weight,
                      com_lat.alias("com_lat"), com_long.alias("com_long"),
                      r.alias("r"), (F.lit(1.0) - r).alias("d"))


def planar_centroid(df: DataFrame, keys: list[str], weight: str = "n_cases",
                    lat: str = "lat", long: str = "long") -> DataFrame:
    """Weighted mean of raw degrees per group (ignores the antimeridian)."""
    w = F.col(weight).cast("double")
    agg = df.groupBy(*keys).agg(
        F.sum(w * F.col(lat)).alias("_slat"), F.sum(w * F.col(long)).alias("_slong"),
        F.coalesce(F.sum(w), F.lit(0.0)).alias(weight))
    W = F.col(weight)
    return agg.select(
        *keys, W.alias(weight),
        F.when(W != 0, F.coalesce(F.col("_slat"), F.lit(0.0)) / W).alias("com_lat"),
        F.when(W != 0, F.coalesce(F.col("_slong"), F.lit(0.0)) / W).alias("com_long"))
