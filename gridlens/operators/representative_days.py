"""A few real days that together stand for the whole generation history."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.tables import Tables
from .typical_day import FEATURE, cells, valid_rows

#: Days compared with each other in one group.
TILE = 128
#: A swap of days must lower the sum of distances by more than this share of it.
LEAST_GAIN = 0.0005


def day_curves(t: Tables) -> DataFrame:
    """(date, feature, z) of the whole history: energy over the feature's deviation, absent where it is 0.

    Two days' standardised values differ by just this, since the mean cancels
    out.  A feature that is the same on all days has no deviation and is left
    as it is.
    """
    c = cells(valid_rows(t)).select("date", *FEATURE, "x")
    days = c.agg(F.count_distinct("date")).scalar()
    own = Window.partitionBy(*FEATURE)
    x = F.col("x").cast("double")
    c = c.withColumns({"days": days, "n": F.count("*").over(own), "lo": F.min("x").over(own), "hi": F.max("x").over(own)})
    c = c.withColumn("mean", F.sum("x").over(own).cast("double") / F.col("days"))
    squares = F.sum((x - F.col("mean")) ** 2).over(own) + (F.col("days") - F.col("n")) * F.col("mean") ** 2
    constant = (F.col("lo") == F.col("hi")) & ((F.col("n") == F.col("days")) | (F.col("lo") == 0))
    deviation = F.when(constant, F.lit(1.0)).otherwise(F.sqrt(squares / F.col("days")))
    return c.select("date", F.struct(*FEATURE).alias("feature"), (x / deviation).alias("z"))


def _numbered(values: DataFrame, name: str) -> DataFrame:
    """The distinct values with their position from 0; there is one per day or feature, whatever the number of rows."""
    place = F.row_number().over(Window.orderBy(name)) - 1
    return values.select(name).distinct().withColumn(f"{name}_no", place)


def _tile(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """Squared distances of the days on the left to all on the right, in their order."""
    right = right.sort_values("date_no")
    width = 1 + max(max(map(max, side["features"])) for side in (left, right))

    def dense(side: pd.DataFrame) -> np.ndarray:
        out = np.zeros((len(side), width))
        for row, features, z in zip(out, side["features"], side["z"]):
            row[features] = z
        return out

    others = dense(right)
    found = [((others - day) ** 2).sum(axis=1) for day in dense(left)]
    return pd.DataFrame({"date_no": left["date_no"], "part": right["part"].iloc[0], "distances": found})


def day_distances(curves: DataFrame, dates: DataFrame, features: DataFrame) -> DataFrame:
    """(date_no, distances): each day's distance to every day, in order of their numbers.

    Days meet in tiles, so that a task holds the curves of two small groups of
    days.  Rows and their length grow with the calendar, not with the plants.
    """
    vectors = curves.join(dates, "date").join(features, "feature").groupBy("date_no").agg(
        F.collect_list(F.struct("feature_no", "z")).alias("all")
    ).select("date_no", F.col("all.feature_no").alias("features"), F.col("all.z").alias("z"))
    vectors = vectors.withColumn("own", F.floor(F.col("date_no") / TILE)).checkpoint()
    parts = vectors.agg(F.sort_array(F.collect_set("own"))).scalar()
    left = vectors.withColumn("part", F.explode(parts)).groupBy("own", "part")
    right = vectors.withColumnRenamed("own", "part").withColumn("own", F.explode(parts)).groupBy("own", "part")
    tiles = left.cogroup(right).applyInPandas(_tile, "date_no long, part long, distances array<double>")
    whole = F.array_sort(F.collect_list(F.struct("part", "distances")))["distances"]
    n = features.count()
    return tiles.groupBy("date_no").agg(F.flatten(whole).alias("distances")).select(
        "date_no", F.transform("distances", lambda d: d / n).alias("distances")
    ).checkpoint()


def _best_change(distances: DataFrame, chosen: list[int], grow: bool) -> tuple[float, float, int, int]:
    """(sum of distances now, its change, day to add, place of the day to give up) of the best single step.

    Every day not chosen is tried where its distances are stored; only the
    distances of the chosen days travel, one number per day and choice.
    """
    rows = {r["date_no"]: r["distances"] for r in distances.where(F.col("date_no").isin(chosen)).collect()}
    own = np.array([rows[c] for c in chosen])
    owner, near = own.argmin(axis=0), own.min(axis=0)
    second = np.partition(own, 1, axis=0)[1] if len(chosen) > 1 else np.full(len(near), np.inf)

    def tries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for d in batch["distances"]:
                gain = np.minimum(d - near, 0)
                if grow:
                    found.append((gain.sum(), -1))
                    continue
                # Days of the one given up go to the new day or to their second nearest.
                change = gain.sum() + np.bincount(owner, np.minimum(d, second) - near - gain, len(chosen))
                found.append((change.min(), change.argmin()))
            change, place = zip(*found) if found else ((), ())
            yield pd.DataFrame({"date_no": batch["date_no"], "change": change, "place": place})

    tried = distances.where(~F.col("date_no").isin(chosen)).mapInPandas(tries, "date_no long, change double, place long")
    best = tried.orderBy("change", "date_no").first()
    return float(near.sum()), best["change"], best["date_no"], best["place"]


def choose_days(distances: DataFrame, k: int) -> list[int]:
    """Numbers of `k` days to which all days are near: the best is added until there are `k`, then swapped while it helps."""
    first = distances.select("date_no", F.aggregate("distances", F.lit(0.0), lambda a, d: a + d).alias("total"))
    chosen = [first.orderBy("total", "date_no").first()["date_no"]]
    while len(chosen) < k:
        chosen.append(_best_change(distances, chosen, True)[2])
    while True:
        total, change, day, place = _best_change(distances, chosen, False)
        if change >= -LEAST_GAIN * total:
            return chosen
        chosen[place] = day


def representative_days(t: Tables, k: int = 12) -> DataFrame:
    """(date, representative, distance, days) of every day with generation: the nearest of `k` chosen days.

    `days` is the number of days that share the representative.  The distance
    of two days is the mean squared difference of their standardised energy
    per technology, subtype and time of day.  No single swap of a chosen day
    for another lowers the sum of all distances by 0.1%.  With `k` days or
    fewer, each stands for itself.
    """
    ensure_checkpoint_dir(t.spark)
    curves = day_curves(t).checkpoint()
    dates, features = _numbered(curves, "date").checkpoint(), _numbered(curves, "feature")
    n = dates.count()
    if n <= k:
        return dates.select("date", F.col("date").alias("representative"), F.lit(0.0).alias("distance"), F.lit(1).cast("long").alias("days"))
    distances = day_distances(curves, dates, features)
    chosen = distances.where(F.col("date_no").isin(choose_days(distances, k)))
    near = chosen.select(F.col("date_no").alias("chosen"), F.posexplode("distances").alias("date_no", "distance"))
    # A chosen day stands for itself, also beside another just like it.
    best = F.min(F.struct("distance", F.col("chosen") != F.col("date_no"), "chosen")).alias("best")
    near = near.groupBy("date_no").agg(best).select("date_no", "best.distance", "best.chosen")
    names = dates.toDF("representative", "chosen")
    return near.join(dates, "date_no").join(names, "chosen").select(
        "date", "representative", "distance", F.count("*").over(Window.partitionBy("representative")).alias("days")
    )
