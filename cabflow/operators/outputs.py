"""Map features: ranked results as GeoJSON geometry text (longitude first)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def point_geojson(lat: str, lng: str) -> Column:
    """GeoJSON Point text with coordinates [lng, lat]."""
    return F.to_json(F.struct(F.lit("Point").alias("type"),
                              F.array(F.col(lng), F.col(lat)).alias("coordinates")))


def line_string_geojson(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """GeoJSON LineString text from (lat1, lng1) to (lat2, lng2)."""
    return F.to_json(F.struct(F.lit("LineString").alias("type"),
                              F.array(F.array(F.col(lng1), F.col(lat1)),
                                      F.array(F.col(lng2), F.col(lat2))).alias("coordinates")))
