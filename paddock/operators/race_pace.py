"""How a race went lap by lap, and what a pit stop costs, from merged lap timings.

Windows go over one race, or one driver in it, so no task gets more than a race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.values import int_text
from paddock.operators.drivers import clock_millis
from paddock.operators.keys import RACE_KEY, join_null_safe

DRIVER_KEY = [*RACE_KEY, "driver_id"]


def lap_times(merged: DataFrame) -> DataFrame:
    """Each driver's readable laps in milliseconds; laps with several timings of the driver are left out."""
    timings = merged.select(*RACE_KEY, F.col("lap_number").alias("lap"), F.explode("Timings").alias("t"))
    return timings.where("t.driverId is not null").groupBy(*RACE_KEY, "lap", F.col("t.driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("n"), F.min(clock_millis(F.col("t.time"))).alias("ms")
    ).where("n = 1 and ms is not null").drop("n")


def race_gaps(merged: DataFrame) -> DataFrame:
    """Every driver's place and gaps on each lap, up to the first lap without one readable time."""
    laps = Window.partitionBy(*DRIVER_KEY).orderBy("lap")
    followed = lap_times(merged).withColumns({"nth": F.row_number().over(laps), "elapsed_ms": F.sum("ms").over(laps)})
    order = Window.partitionBy(*RACE_KEY, "lap").orderBy("elapsed_ms")
    ahead = F.max("elapsed_ms").over(order.rangeBetween(Window.unboundedPreceding, -1))
    return followed.where("lap = nth").select(
        *RACE_KEY, "lap", "driver_id", "elapsed_ms", F.rank().over(order).alias("place"),
        (F.col("elapsed_ms") - F.first("elapsed_ms").over(order)).alias("gap_ms"),
        (F.col("elapsed_ms") - ahead).alias("interval_ms"))


def pit_loss(merged: DataFrame, stops: DataFrame) -> DataFrame:
    """Per circuit, the stops and the median time that the lap in and the lap out lose.

    A lap counts against the driver's median lap in that race, so faster cars,
    fuel loads and tracks do not matter.
    """
    lap = int_text(F.col("lap"), "int")
    stopped = stops.where(F.col("driver_id").isNotNull() & lap.isNotNull()).select(*DRIVER_KEY, lap.alias("lap"))
    marks = stopped.select(*DRIVER_KEY, F.explode(F.array(
        F.struct("lap", F.lit(True).alias("pits")), F.struct((F.col("lap") + 1).alias("lap"), F.lit(False).alias("pits")))).alias("m"))
    marks = marks.groupBy(*DRIVER_KEY, "m.lap").agg(F.bool_or("m.pits").alias("pits"))
    # merge: the files' compressed size makes the marks look small enough to send whole through the driver
    laps = join_null_safe(lap_times(merged).where("lap <> 1"), marks.hint("merge"), [*DRIVER_KEY, "lap"], "left")

    driver = Window.partitionBy(*DRIVER_KEY)
    pits, after = F.coalesce("pits", F.lit(False)), driver.orderBy("lap")
    losses = laps.withColumns({
        "normal": F.median(F.when(F.col("pits").isNull(), F.col("ms"))).over(driver),  # neither a pit lap nor the one after
        "out": F.when((F.lead("lap").over(after) == F.col("lap") + 1) & ~F.lead(pits).over(after), F.lead("ms").over(after))})
    loss = F.col("ms") + F.col("out") - 2 * F.col("normal")
    return losses.where(pits & loss.isNotNull()).groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("stops"), F.median(loss).alias("loss_ms"))
