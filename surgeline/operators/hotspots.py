"""Regional hotspots: groups of nearby places whose new cases rise, followed day by day across borders."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surgeline.operators.trends import AVERAGE_DAYS, PLACE

#: How far apart two places of a hotspot may be without others between them, and the size of the Earth, in km.
RADIUS_KM, EARTH_KM = 1000.0, 6371.0
#: Distances that are held in memory at once.
_BLOCK = 1 << 22

HOTSPOTS = "day date, country_region string, province_state string, admin2 string, new_week long, hotspot long, places long, hotspot_new long"


def rising_places(base: DataFrame) -> DataFrame:
    """Places with a row on a day, and more new cases in the week up to it than in the week before: with both sums and a position.

    ``base`` also has latitude and longitude. Equal rows count once. A place without a valid position that day is left out.
    """
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    spot = F.max(F.when(valid, F.struct("latitude", "longitude"))).alias("spot")
    rows = base.where(F.col("country_region").isNotNull()).groupBy(*PLACE, "day", "confirmed").agg(spot)
    days = rows.groupBy(*PLACE, "day").agg(F.sum("confirmed").alias("confirmed"), F.max("spot").alias("spot"))
    past = Window.partitionBy(*PLACE).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("new", F.col("confirmed") - F.last("confirmed", ignorenulls=True).over(past))
    dates = Window.partitionBy(*PLACE).orderBy(F.unix_date("day"))
    weeks = {"new_week": (1 - AVERAGE_DAYS, 0), "new_week_prev": (1 - 2 * AVERAGE_DAYS, -AVERAGE_DAYS)}
    sums = {name: F.coalesce(F.sum("new").over(dates.rangeBetween(*span)), F.lit(0)) for name, span in weeks.items()}
    rising = days.withColumns(sums).where("new_week > new_week_prev and spot is not null")
    return rising.select(*PLACE, "day", "new_week", "new_week_prev", "spot.latitude", "spot.longitude")


def linked_places(latitude: np.ndarray, longitude: np.ndarray, radius: float) -> np.ndarray:
    """A number for each place, the same for places at most ``radius`` km apart and for those linked through others.

    Places are put into cubes so small that all of one cube are linked. So only cubes near each other are left to
    compare, and of these only the ones that nothing has linked yet.
    """
    phi, lam = np.radians(latitude), np.radians(longitude)
    points = np.stack([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)], 1)
    chord = 2 * np.sin(min(radius / EARTH_KM, np.pi) / 2) + 1e-12
    cubes, own = np.unique(np.floor(points / (chord / np.sqrt(3))).astype(np.int64), axis=0, return_inverse=True)
    members = np.split(np.argsort(own, kind="stable"), np.cumsum(np.bincount(own))[:-1])
    group = np.arange(len(cubes))
    for a in range(len(cubes)):
        near = (np.abs(cubes - cubes[a]).max(1) <= 2) & (group != group[a])
        others = np.flatnonzero(near[own])
        step = max(1, _BLOCK // max(1, len(others)))
        for at in range(0, len(members[a]) if len(others) else 0, step):
            part = points[members[a][at : at + step], None]
            close = (((part - points[others]) ** 2).sum(2) <= chord * chord).any(0)
            group[np.isin(group, group[own[others[close]]])] = group[a]
    return group[own]


def regional_hotspots(base: DataFrame, radius: float = RADIUS_KM) -> DataFrame:
    """Each day's rising places with the hotspot they belong to, its number of places and its new cases.

    Hotspots are numbered from 1 within a day. A task groups the places of one day, of which there are only as
    many as the map has, however many rows the reports hold.
    """

    def group(places: pd.DataFrame) -> pd.DataFrame:
        places = places.sort_values(list(PLACE), na_position="first", ignore_index=True)
        linked = linked_places(places["latitude"].to_numpy(), places["longitude"].to_numpy(), radius)
        places["hotspot"] = pd.factorize(linked)[0] + 1
        sums = places.groupby("hotspot")["new_week"]
        places["places"], places["hotspot_new"] = sums.transform("size"), sums.transform("sum")
        return places[["day", *PLACE, "new_week", "hotspot", "places", "hotspot_new"]]

    # A fixed number of tasks, since the work grows faster than the few bytes of a day by which Spark would merge them.
    places = rising_places(base).repartition(base.sparkSession.sparkContext.defaultParallelism, "day")
    return places.groupBy("day").applyInPandas(group, HOTSPOTS)
