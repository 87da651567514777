"""Championship standings, and how strong drivers are across seasons, from race results."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.values import int_text
from paddock.operators.keys import RACE_KEY, SEASON_KEY


def season_standings(results: DataFrame) -> DataFrame:
    """Every driver's points, wins and standing after each round of a season.

    Drivers stay listed from their first race on. ``rounds`` counts the races
    that have results so far, so fewer than ``round`` means that some are missing.
    """
    points = F.regexp_extract("points", r"^\s*([0-9]{1,6}(?:\.[0-9]{1,2})?)\s*$", 1)
    scored = results.withColumn("round", int_text(F.col("round"), "int")).where("round is not null and driver_id is not null").groupBy(
        *SEASON_KEY, "round", "driver_id").agg(
        F.max(F.when(points == "", F.lit(0)).otherwise(points.try_cast("decimal(8,2)"))).alias("points"),
        F.coalesce(F.bool_or(int_text(F.col("position")) == 1), F.lit(False)).alias("won"))
    season = Window.partitionBy(*SEASON_KEY).orderBy("round")
    races = scored.select(*SEASON_KEY, "round").distinct().withColumn("rounds", F.row_number().over(season))
    entered = scored.groupBy(*SEASON_KEY, "driver_id").agg(F.min("round").alias("first_round"))
    listed = races.join(entered, SEASON_KEY).where("round >= first_round").join(
        scored, [*SEASON_KEY, "round", "driver_id"], "left")
    so_far = Window.partitionBy(*SEASON_KEY, "driver_id").orderBy("round")
    totals = listed.select(*SEASON_KEY, "round", "driver_id", F.sum(F.coalesce("points", F.lit(0))).over(so_far).cast("decimal(18,2)").alias("points"),
                           F.sum(F.coalesce(F.col("won").cast("int"), F.lit(0))).over(so_far).cast("int").alias("wins"), "rounds")
    order = Window.partitionBy(*SEASON_KEY, "round").orderBy(F.desc("points"))
    return totals.select(*SEASON_KEY, "round", "driver_id", "points", "wins", F.rank().over(order).alias("standing"), "rounds")


def strengths(duels):
    """Strengths of one series' drivers from how often each beat each other one.

    Solved for the logarithms by Newton's method. The equations are the slope of a
    strictly concave function, so there is one solution and halved steps reach it.
    """
    import numpy as np
    import pandas as pd
    names = np.unique(np.concatenate([duels["winner"], duels["loser"]]))
    won = np.zeros((len(names), len(names)))
    won[np.searchsorted(names, duels["winner"]), np.searchsorted(names, duels["loser"])] = duels["times"]
    met, wins = won + won.T, won.sum(axis=1)

    def slope(x):
        beats = 1 / (1 + np.exp(np.clip(x[None, :] - x[:, None], -700, 700)))
        return wins - (met * beats).sum(axis=1) - x, beats

    x = np.zeros(len(names))
    for _ in range(200):
        rest, beats = slope(x)
        if np.abs(rest).max() < 1e-11 * (1 + met.sum(axis=1).max()):
            break
        bend = met * beats * (1 - beats)
        step = np.linalg.solve(np.diag(1 + bend.sum(axis=1)) - bend, rest)
        while np.linalg.norm(slope(x + step)[0]) > np.linalg.norm(rest) and np.abs(step).max() > 1e-14:
            step = step / 2
        x = x + step
    return pd.DataFrame({"series_id": duels["series_id"].iloc[0], "driver_id": names, "strength": np.exp(x - x.mean())})


def driver_strength(results: DataFrame) -> DataFrame:
    """Each driver's races, duels won and lost, and strength among all drivers of the series.

    A race has a few dozen drivers, so its duels are few. They are summed per
    pair of drivers before a series goes to one task.
    """
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    position = int_text(F.col("position"))
    placed = results.where(F.col("driver_id").isNotNull() & position.isNotNull()).groupBy(*RACE_KEY, "driver_id").agg(
        F.min(position).alias("position"))
    fields = placed.groupBy(*RACE_KEY).agg(F.collect_list(F.struct("position", "driver_id")).alias("field"))
    beaten = F.explode(F.filter("field", lambda other: other["position"] > F.col("one.position")))
    duels = fields.select("series_id", "field", F.explode("field").alias("one")).select(
        "series_id", F.col("one.driver_id").alias("winner"), beaten.alias("other")).groupBy(
        "series_id", "winner", F.col("other.driver_id").alias("loser")).agg(F.count(F.lit(1)).alias("times"))
    solved = duels.groupBy("series_id").applyInPandas(strengths, "series_id string, driver_id string, strength double")

    sides = duels.select("series_id", F.explode(F.array(
        F.struct(F.col("winner").alias("driver_id"), F.col("times").alias("wins"), F.lit(0).cast("bigint").alias("losses")),
        F.struct(F.col("loser").alias("driver_id"), F.lit(0).cast("bigint").alias("wins"), F.col("times").alias("losses")))).alias("s"))
    tally = sides.groupBy("series_id", "s.driver_id").agg(F.sum("s.wins").alias("wins"), F.sum("s.losses").alias("losses"))
    key, none = ["series_id", "driver_id"], F.lit(0).cast("bigint")
    return placed.groupBy(*key).agg(F.count(F.lit(1)).cast("int").alias("races")).join(tally, key, "left").join(solved, key, "left").select(
        *key, "races", F.coalesce("wins", none).alias("wins"), F.coalesce("losses", none).alias("losses"),
        F.coalesce("strength", F.lit(1.0)).alias("strength"))
