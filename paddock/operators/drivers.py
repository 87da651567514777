"""Drivers and laps that the API and the session export both know.

The API names a driver by ``driverId``, the export by car number and letter
code. Results hold all three, so they link the two. A session's laps all go to
one task (at most a few thousand rows), which lets removing copies, counting
and sorting share a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock import schemas
from paddock.functions.values import int_text, interval_seconds, nan_to_null
from paddock.operators.documents import current_docs, first_race_of
from paddock.operators.keys import RACE_KEY
from paddock.operators.laps import joined_parts, lap_parts

EXPORT_DRIVER = ["session_id", "driver_number", "driver_code"]


def export_columns(laps: DataFrame) -> DataFrame:
    """Exported laps with NaN as null, and columns that the export lacks as null."""
    cols = []
    for field in schemas.SESSION_LAPS.fields:
        c = F.col(field.name) if field.name in laps.columns else F.lit(None).cast(field.dataType)
        cols.append((nan_to_null(c) if field.dataType.typeName() == "double" else c).alias(field.name))
    return laps.select(*cols).withColumnsRenamed({"DriverNumber": "driver_number", "Driver": "driver_code"})


def export_laps(laps: DataFrame, *present: str) -> DataFrame:
    """Each exported lap once, if it has a value in the ``present`` columns."""
    return export_columns(laps).dropna(subset=["session_id", *present]).repartition("session_id").dropDuplicates(
        ["session_id", "seq"])


def _entries(current: DataFrame) -> DataFrame:
    docs = current_docs(current, "results")
    rows = docs.select(*RACE_KEY, F.explode(first_race_of(docs)["Results"]).alias("x"))
    return rows.select(*RACE_KEY, F.col("x.Driver.driverId").alias("driver_id"),
                       F.col("x.number").alias("driver_number"), F.col("x.Driver.code").alias("driver_code"),
                       *[int_text(F.col(f"x.{c}"), "int").alias(c) for c in ("grid", "position", "laps")])


def matched_entries(current: DataFrame, meta: DataFrame, laps: DataFrame) -> DataFrame:
    """Results entries whose driver also drove in the race's exported session.

    An entry that shares its driver, or its number and code, with another entry
    of the race cannot be told apart from it and matches nothing.
    """
    def occurrences(*cols: str) -> Column:
        return F.count(F.lit(1)).over(Window.partitionBy(*RACE_KEY, *cols))

    distinct = (_entries(current).repartition(*RACE_KEY)
                .withColumn("__same_driver", occurrences("driver_id"))
                .withColumn("__same_car", occurrences("driver_number", "driver_code"))
                .where((F.col("__same_driver") == 1) & (F.col("__same_car") == 1) & F.col("driver_id").isNotNull())
                .drop("__same_driver", "__same_car"))
    sessions = (meta.where(F.col("session") == "R").withColumn("round", F.col("round").cast("string"))
                .groupBy(*RACE_KEY).agg(F.min("session_id").alias("session_id")))
    drove = export_columns(laps).select(*EXPORT_DRIVER).distinct()
    return distinct.join(sessions, RACE_KEY).join(drove, EXPORT_DRIVER, "left_semi")


def driver_match(matched: DataFrame) -> DataFrame:
    return matched.select(*RACE_KEY, "driver_id", *EXPORT_DRIVER)


def lap_source_check(matched: DataFrame, fragments: DataFrame, laps: DataFrame) -> DataFrame:
    """Per matched driver, the lap numbers that only the API or only the export has.

    ``fragments`` are the lap fragments of readable requests.
    """
    numbered = fragments.where(F.col("number").isNotNull())
    timed = numbered.select(*RACE_KEY, int_text(F.col("number"), "int").cast("double").alias("lap"),
                            F.explode("Timings.driverId").alias("driver_id"))
    served = timed.groupBy(*RACE_KEY, "driver_id").agg(F.collect_set("lap").alias("api"))
    exported = export_laps(laps, "LapNumber").groupBy(*EXPORT_DRIVER).agg(F.collect_set("LapNumber").alias("export"))
    rows = driver_match(matched).join(numbered.select(*RACE_KEY).distinct(), RACE_KEY, "left_semi")
    rows = rows.join(served, [*RACE_KEY, "driver_id"], "left").join(exported, EXPORT_DRIVER, "left")
    api, export = (F.coalesce(c, F.array().cast("array<double>")) for c in ("api", "export"))
    return rows.select(
        *RACE_KEY, "driver_id", F.size(api).alias("api_laps"), F.size(export).alias("export_laps"),
        F.sort_array(F.array_except(api, export)).cast("array<int>").alias("only_api"),
        F.sort_array(F.array_except(export, api)).alias("only_export"))


def _stints(laps: DataFrame) -> DataFrame:
    """Per exported driver, its tyre stints in order."""
    stints = export_laps(laps, "Stint", "LapNumber").groupBy(*EXPORT_DRIVER, "Stint").agg(
        F.mode("Compound", deterministic=True).alias("compound"), F.min("LapNumber").alias("first_lap"),
        F.max("LapNumber").alias("last_lap"), F.size(F.collect_set("LapNumber")).alias("laps"))
    stint = F.struct(F.col("Stint").alias("stint"), "compound", "first_lap", "last_lap", "laps")
    return stints.groupBy(*EXPORT_DRIVER).agg(F.sort_array(F.collect_list(stint)).alias("stints"))


def race_strategy(matched: DataFrame, stops: DataFrame, laps: DataFrame) -> DataFrame:
    """Each matched driver's race from grid to finish, with pit stops and tyre stints."""
    pits = stops.groupBy(*RACE_KEY, "driver_id").agg(
        F.count(F.lit(1)).cast("int").alias("pit_stops"), F.sum(clock_seconds(F.col("duration"))).alias("pit_time_s"))
    stints = _stints(laps)
    rows = matched.join(pits, [*RACE_KEY, "driver_id"], "left").join(stints, EXPORT_DRIVER, "left")
    none = F.array().cast(stints.schema["stints"].dataType)
    return rows.select(*RACE_KEY, "driver_id", "grid", F.col("position").alias("finish"), "laps",
                       F.coalesce("pit_stops", F.lit(0)).alias("pit_stops"),
                       F.coalesce("pit_time_s", F.lit(0.0)).alias("pit_time_s"),
                       F.coalesce("stints", none).alias("stints"))


def _clock_total(text: Column) -> Column:
    """``h:m:s``, ``m:s`` or ``s`` text with an optional fraction as decimal seconds, else null."""
    pattern = r"^(?:(?:([0-9]+):)?([0-9]+):)?([0-9]+(?:\.[0-9]+)?)$"

    def part(group: int, type_name: str) -> Column:
        digits = F.regexp_extract(text, pattern, group)
        return F.when(digits == "", F.lit(0)).otherwise(digits.try_cast(type_name))

    total = part(1, "decimal(9,0)") * 3600 + part(2, "decimal(9,0)") * 60 + part(3, "decimal(18,9)")
    return F.when(text.rlike(pattern), total)


def clock_seconds(text: Column) -> Column:
    """Seconds of clock text. Summed as decimals, so ``1:31.042`` gives the double nearest 91.042."""
    return _clock_total(text).cast("double")


def clock_millis(text: Column) -> Column:
    """Whole milliseconds of clock text; further digits are dropped."""
    return (_clock_total(F.regexp_replace(text, r"(\.[0-9]{3})[0-9]+$", "$1")) * 1000).cast("bigint")


# --- weather and tyres -----------------------------------------------------------

SAMPLE = ["air_temp", "track_temp", "humidity", "pressure", "rainfall", "wind_direction", "wind_speed"]


def with_weather(laps: DataFrame, samples: DataFrame, *details: str) -> DataFrame:
    """Each exported lap, with its ``details``, and the last sample of its session at or before its start.

    Laps and samples are sorted together by time, samples first at equal times;
    each lap takes the sample before it. So there is no join on a time range.
    """
    readings = samples.where(F.col("sampled_at").isNotNull()).select(
        "session_id", F.col("sampled_at").alias("__at"), F.lit(0).alias("__kind"), F.col("seq").alias("__order"),
        F.struct(F.col("seq").alias("sample_seq"), "sampled_at",
                 *[nan_to_null(F.col(c)).alias(c) if samples.schema[c].dataType.typeName() == "double" else F.col(c)
                   for c in SAMPLE]).alias("__sample"))
    starts = export_columns(laps).select(
        "session_id", F.col("LapStartDate").alias("__at"), F.lit(1).alias("__kind"), F.col("seq").alias("__order"), *details)
    before = Window.partitionBy("session_id").orderBy("__at", "__kind", "__order").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    both = starts.unionByName(readings, allowMissingColumns=True)
    rows = both.withColumn("s", F.last("__sample", ignorenulls=True).over(before)).where(F.col("__kind") == 1)
    # sorted, not hashed: copies stand together then, and a task holds its laps once
    rows = rows.withColumn("__nth", F.row_number().over(Window.partitionBy("session_id", "__order").orderBy("__at"))).where("__nth = 1")
    age = interval_seconds(F.col("__at") - F.col("s.sampled_at"))
    return rows.select("session_id", F.col("__order").alias("seq"), *details, "s.sample_seq", age.alias("sample_age_s"),
                       *[f"s.{c}" for c in SAMPLE])


def lap_weather(laps: DataFrame, samples: DataFrame) -> DataFrame:
    return with_weather(laps, samples)


LAP_DETAILS = {"Stint": "stint", "Compound": "compound", "TyreLife": "tyre_life", "air_temp": "air_temp",
               "track_temp": "track_temp", "rainfall": "rainfall"}


def _details_by_lap(matched: DataFrame, laps: DataFrame, samples: DataFrame) -> DataFrame:
    """Per race and lap, what the session export tells of each matched driver, with the weather.

    A session's drivers are joined as one row, so its laps stay in the task that looked up their weather.
    """
    drivers = driver_match(matched).groupBy("session_id").agg(
        F.collect_list(F.struct(*RACE_KEY, "driver_id", "driver_number", "driver_code")).alias("drivers"))
    rows = with_weather(laps, samples, "driver_number", "driver_code", "LapNumber", "Stint", "Compound", "TyreLife")
    lap = F.col("LapNumber").try_cast("int")
    same = F.filter("drivers", lambda d: (d["driver_number"] == F.col("driver_number")) & (d["driver_code"] == F.col("driver_code")))
    rows = rows.where(F.col("LapNumber") == lap).join(drivers, "session_id").select(
        "session_id", lap.alias("lap"), "seq", *LAP_DETAILS, F.explode(same).alias("driver"))
    details = F.struct("seq", "driver.driver_id", *[F.col(c).alias(n) for c, n in LAP_DETAILS.items()])
    return rows.groupBy("session_id", *[F.col(f"driver.{c}").alias(c) for c in RACE_KEY], "lap").agg(
        F.collect_list(details).alias("exported")).drop("session_id")


def race_lap_table(fragments: DataFrame, whole: DataFrame, stops: DataFrame, matched: DataFrame, laps: DataFrame,
                   samples: DataFrame) -> DataFrame:
    """One row per timing of the ``whole`` races' laps, with pit stops, tyre and weather.

    All that is known of a race moves to one task once and is put together there
    lap by lap. Timings are only looked up against the rest, so none is dropped or repeated.
    """
    parts = lap_parts(fragments).withColumnRenamed("lap_number", "lap")
    pits = stops.select(*RACE_KEY, int_text(F.col("lap"), "int").alias("lap"), F.col("driver_id").alias("stopped"))
    rows = parts
    for more in (pits, _details_by_lap(matched, laps, samples), whole.select(*RACE_KEY, F.lit(True).alias("whole"))):
        rows = rows.unionByName(more, allowMissingColumns=True)
    rows = rows.repartition(*RACE_KEY).withColumn("whole", F.max("whole").over(Window.partitionBy(*RACE_KEY))).where("whole")
    by_lap = rows.groupBy(*RACE_KEY, "lap").agg(
        F.collect_list("part").alias("parts"), F.collect_list("stopped").alias("stopped"),
        F.flatten(F.collect_list("exported")).alias("exported"))

    def with_details(t: Column) -> Column:
        first = F.array_min(F.filter("exported", lambda d: d["driver_id"] == t["driverId"]))  # the lowest seq
        return F.struct(t.alias("t"), F.size(F.filter("stopped", lambda s: s == t["driverId"])).alias("pit_stops"), first.alias("d"))

    timings = by_lap.select(*RACE_KEY, "lap", F.posexplode(F.transform(joined_parts(F.col("parts")), with_details)).alias("pos", "x"))
    return timings.select(*RACE_KEY, "lap", "pos", F.col("x.t.driverId").alias("driver_id"),
                          int_text(F.col("x.t.position"), "int").alias("position"), clock_seconds(F.col("x.t.time")).alias("lap_time_s"),
                          "x.pit_stops", *[F.col(f"x.d.{n}").alias(n) for n in LAP_DETAILS.values()])


def tyre_degradation(laps: DataFrame) -> DataFrame:
    """Per circuit and compound, the seconds a lap gets slower per lap of tyre age.

    The slope is common to all stints and the intercept is each stint's own, so
    faster cars, fuel loads and tracks do not count as tyre wear.
    """
    compound = F.upper(F.regexp_replace("Compound", r"^\s+|\s+$", ""))
    clear = export_laps(laps, "TrackStatus", "Stint", "TyreLife", "LapTime_us", "Compound").where(
        F.col("TrackStatus") == "1").withColumn("compound_name", compound)
    age, time = F.col("TyreLife"), F.col("LapTime_us") / F.lit(1_000_000.0)
    stints = clear.groupBy("circuit_id", *EXPORT_DRIVER, "Stint", "compound_name").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop(age, time).alias("together"), F.var_pop(age).alias("spread"))
    slope = F.try_divide(F.sum(F.col("together") * F.col("n")), F.sum(F.col("spread") * F.col("n")))
    return stints.groupBy("circuit_id", F.col("compound_name").alias("compound")).agg(
        F.sum("n").alias("laps"), F.count(F.lit(1)).alias("stints"), slope.alias("loss_s"))
