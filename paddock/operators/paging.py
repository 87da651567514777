"""Page plans and page chains.

A sequential walk requests a page, reads the echoed offset,
limit and total, and requests the next. Given the first page, the same offsets
follow from one expression per request, so all pages of all requests are
planned in one projection. A chain walk that follows each page's own echo is
also provided, to find requests where that shortcut does not hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.keys import REQUEST_KEY, join_null_safe

# Offsets are generated in blocks so that no single row builds an array
# longer than this, whatever total a server announces.
_BLOCK = 4096


def planned_offsets(first: DataFrame) -> DataFrame:
    """Explode ``o + k*l`` for k >= 0 while below ``t`` (``o`` alone when
    ``t <= o``) from columns echo_offset, echo_limit and total."""
    o, l, t = F.col("echo_offset"), F.col("echo_limit"), F.col("total")
    n = F.when(t <= o, F.lit(1).cast("bigint")).otherwise(
        F.expr("cast(ceil((total - echo_offset) / echo_limit) as bigint)"))
    blocks = first.withColumn("__n", n).withColumn(
        "__b", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("__n") - 1) / _BLOCK).cast("bigint"))))
    ks = blocks.withColumn("__k", F.explode(F.sequence(
        F.col("__b") * _BLOCK, F.least(F.col("__n") - 1, F.col("__b") * _BLOCK + _BLOCK - 1))))
    return ks.withColumn("page_offset", o + F.col("__k") * l).drop("__n", "__b", "__k")


def page_plan(current_meta: DataFrame) -> DataFrame:
    """Every offset each request needs, from its offset-0 copy's echo; only
    requests whose offset-0 copy has usable paging fields."""
    first = current_meta.where((F.col("page_offset") == 0) & F.col("valid")).select(
        *REQUEST_KEY, "echo_offset", "echo_limit", "total")
    return planned_offsets(first).select(*REQUEST_KEY, "page_offset")


_WALK = """
aggregate(
  sequence(1, n + 1),
  named_struct('cur', cast(0 as bigint), 'offsets', array(cast(0 as bigint)),
               'end', cast(null as string), 'next', cast(null as bigint)),
  (s, i) -> CASE
    WHEN s.end IS NOT NULL THEN s
    WHEN NOT m[s.cur].v OR try_add(m[s.cur].e, m[s.cur].l) IS NULL THEN
      named_struct('cur', s.cur, 'offsets', s.offsets, 'end', 'bad_limit', 'next', cast(null as bigint))
    WHEN m[s.cur].e + m[s.cur].l >= m[s.cur].t THEN
      named_struct('cur', s.cur, 'offsets', s.offsets, 'end', 'complete', 'next', cast(null as bigint))
    WHEN array_contains(s.offsets, m[s.cur].e + m[s.cur].l) THEN
      named_struct('cur', s.cur, 'offsets', s.offsets, 'end', 'loop', 'next', cast(null as bigint))
    WHEN NOT map_contains_key(m, m[s.cur].e + m[s.cur].l) THEN
      named_struct('cur', s.cur, 'offsets', s.offsets, 'end', 'broken',
                   'next', m[s.cur].e + m[s.cur].l)
    ELSE named_struct('cur', m[s.cur].e + m[s.cur].l,
                      'offsets', array_append(s.offsets, m[s.cur].e + m[s.cur].l),
                      'end', cast(null as string), 'next', cast(null as bigint))
  END)
"""


def page_chain(current_meta: DataFrame) -> DataFrame:
    """Follow each request's pages by echoed offset plus limit from offset 0.

    The pages of one request are gathered into a map of their paging fields
    only (no bodies), and walked with a higher-order function: each step
    either ends the walk or visits a new page, so ``n + 1`` steps suffice.
    """
    entries = F.struct(
        F.col("page_offset"),
        F.struct(F.col("echo_offset").alias("e"), F.col("echo_limit").alias("l"),
                 F.col("total").alias("t"), F.col("valid").alias("v")))
    grouped = current_meta.groupBy(*REQUEST_KEY).agg(
        F.map_from_entries(F.collect_list(entries)).alias("m"),
        F.count(F.lit(1)).alias("n"))
    walked = grouped.where(F.map_contains_key("m", F.lit(0).cast("bigint"))).withColumn(
        "w", F.expr(_WALK))
    return walked.select(*REQUEST_KEY, F.col("w.offsets").alias("offsets"),
                         F.col("w.end").alias("end"), F.col("w.next").alias("next_offset"))


def page_echo_drift(current_meta: DataFrame) -> DataFrame:
    """Pages at offset > 0 whose echoed total or limit differs from the
    request's offset-0 copy, null compared as a value."""
    first = current_meta.where(F.col("page_offset") == 0).select(
        *REQUEST_KEY, F.col("total").alias("first_total"),
        F.col("echo_limit").alias("first_limit"))
    later = current_meta.where(F.col("page_offset") > 0).select(
        *REQUEST_KEY, "page_offset", "total", "echo_limit")
    j = join_null_safe(later, first, REQUEST_KEY)
    drift = ~F.col("total").eqNullSafe(F.col("first_total")) | \
        ~F.col("echo_limit").eqNullSafe(F.col("first_limit"))
    return j.where(drift).select(*REQUEST_KEY, "page_offset", "first_total", "first_limit",
                                 "total", "echo_limit")
