"""Mixing of sources to target weights along a curriculum.

Each source has a weight schedule over the training run. Its integral is the
source's weight in the whole mix, from which its target in words follows. A
source is read in a fixed pseudo-random order, again from the start if its target
exceeds its size, and the cumulative words read are its demand. Inverting
the integrated schedule at a document's demand gives its training position
in [0, 1); the mix is sorted by it.

Odd input: a null source is a source of its own, sorted last; a null or empty
text has size 0 and is never taken; documents that repeat a doc_id are each
mixed; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Weights at evenly spaced times, for sources by code point, repeating. Their means are 3, 1 and 2.
SCHEDULES = ((4.0, 3.0, 2.0), (1.0, 1.0), (1.0, 2.0, 3.0))
#: Words in the mix, against the words in all sources.
SHARE = 1.5
#: No source gives more than this many times its own words.
MOST_PASSES = 2
#: Least number of slices of a source that are summed apart, and documents in one slice beyond it.
SLICES, SLICE_DOCUMENTS = 1024, 50_000


def text_words(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _segments(schedule: tuple[float, ...]) -> list[dict]:
    """The linear pieces of a schedule: start time, length, weights at both ends and area before."""
    step, before, out = 1 / (len(schedule) - 1), 0.0, []
    for i, (a, b) in enumerate(zip(schedule[:-1], schedule[1:], strict=True)):
        out.append({"at": i * step, "step": step, "a": a, "b": b, "before": before})
        before += step * (a + b) / 2
    return out


def source_targets(sizes: DataFrame, schedules: tuple = SCHEDULES, share: float = SHARE) -> DataFrame:
    """Per source: source_size, weight, target, and its schedule's ``segments``.

    Targets go by weight, but stop at ``MOST_PASSES`` times the source's size;
    the excess goes to the others by weight until none is above. The rows
    here are sources, not documents.
    """
    fields = ("at", "step", "a", "b", "before")
    cycle = F.array(*(F.array(*(F.struct(*(F.lit(s[f]).alias(f) for f in fields)) for s in _segments(x)))
                      for x in schedules))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_documents")) \
        .withColumn("segments", F.get(cycle, (F.row_number().over(order) - 1) % len(schedules))) \
        .withColumn("weight", F.aggregate("segments", F.lit(0.0), lambda t, s: t + s["step"] * (s["a"] + s["b"]) / 2)) \
        .withColumn("most", F.col("source_size") * F.lit(float(MOST_PASSES)))
    # raise all shares together: a source stops where its level, most / weight, is reached
    level = F.when(F.col("weight") > 0, F.col("most") / F.col("weight")).otherwise(F.lit(float("inf")))
    everything = Window.partitionBy()
    reached = Window.orderBy("level").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    levelled = weighed.withColumn("level", level) \
        .withColumn("budget", F.sum("source_size").over(everything) * share) \
        .withColumn("open_weight", F.sum("weight").over(everything) - F.sum("weight").over(reached)) \
        .withColumn("full", (F.col("weight") > 0) & (F.sum("most").over(reached) + F.when(
            F.col("weight") > 0, F.col("level") * F.col("open_weight")).otherwise(0) <= F.col("budget")))
    left = F.col("budget") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(everything)
    open_all = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).when(F.col("weight") > 0, F.least(
        F.col("most"), left * F.col("weight") / open_all)).otherwise(0.0)
    return levelled.select("source", "source_size", "n_documents", "weight", "segments", target.alias("target"))


def _time_at(part: Column, weight: Column, segments: Column) -> Column:
    """When the integrated schedule has reached ``part`` of its whole area."""
    area = part * weight
    piece = F.element_at(F.filter(segments, lambda s: (s["before"] <= area) & (s["a"] + s["b"] > 0)), -1)
    rest = F.greatest(area - piece["before"], F.lit(0.0)) / piece["step"]
    root = piece["a"] + F.sqrt(F.greatest(piece["a"] * piece["a"] + 2 * (piece["b"] - piece["a"]) * rest, F.lit(0.0)))
    return piece["at"] + piece["step"] * F.when(root > 0, F.least(2 * rest / root, F.lit(1.0))).otherwise(0.0)


def mix(documents: DataFrame, carry: tuple[str, ...] = (), schedules: tuple = SCHEDULES,
        share: float = SHARE) -> DataFrame:
    """Per document: what the mix takes of it and when.

    Returns doc_id, source, ``carry``, size, source_size, target (its source's),
    taken (words, repeats counted) and ``uses``: position and words of each
    time the document is read. The last document of a source's target may
    give only its first words, so that taken words add up to the target.
    """
    sized = documents.select("doc_id", "source", *carry, text_words(F.col("text")).alias("size"))
    targets = source_targets(sized.select("source", "size"), schedules, share).checkpoint()
    slices = targets.agg(F.max("n_documents")).first()[0] or 0
    slices = max(SLICES, slices // SLICE_DOCUMENTS)
    dealt = sized.withColumn("order", F.xxhash64("doc_id")) \
        .withColumn("slice", F.shiftrightunsigned("order", 1) % slices)
    # words before a document: those in earlier slices of its source, and in its own slice
    totals = dealt.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(F.col("source").alias("of"), F.col("slice").alias("nth"),
                           F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "slice").orderBy("order", "doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0))) \
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("nth"))).drop("of", "nth")
    wanted = targets.withColumnRenamed("source", "of")
    known = placed.join(wanted, F.col("source").eqNullSafe(F.col("of")))

    def use(nth: Column) -> Column:
        demand = nth * F.col("source_size") + F.col("start") + F.col("ahead")
        words = F.least(F.greatest(F.round("target").cast("long") - demand, F.lit(0)), F.col("size"))
        return F.struct(_time_at(demand / F.greatest("target", F.lit(1.0)), F.col("weight"), F.col("segments"))
                        .alias("position"), words.alias("words"))

    uses = F.filter(F.transform(F.sequence(F.lit(0), F.lit(MOST_PASSES - 1)), use), lambda u: u["words"] > 0)
    return known.withColumn("uses", uses).select(
        "doc_id", "source", *carry, "size", "source_size", "target",
        F.aggregate("uses", F.lit(0).cast("long"), lambda t, u: t + u["words"]).alias("taken"), "uses")


def digest(mixed: DataFrame) -> DataFrame:
    """One row per document, sorted by first use; documents without a use come last."""
    return mixed.select("doc_id", "size", "source_size", "target", "taken",
                        F.get("uses", F.lit(0))["position"].alias("position")) \
        .orderBy(F.col("position").asc_nulls_last(), "doc_id")


def training_order(documents: DataFrame, schedules: tuple = SCHEDULES, share: float = SHARE) -> DataFrame:
    """The mix itself: one row per use of a document, sorted by ``position``.

    All columns of the documents, then position and taken, the words this use
    counts. A document column with one of these two names gives way.
    """
    own = [c for c in documents.columns if c not in ("position", "taken")]
    held = documents.select("doc_id", "source", "text", F.struct(*(F.col(f"`{c}`") for c in own)).alias("_document"))
    return mix(held, ("_document",), schedules, share).select("_document", F.explode("uses").alias("_use")) \
        .select("_document.*", F.col("_use.position").alias("position"), F.col("_use.words").alias("taken")) \
        .orderBy("position", "doc_id")
