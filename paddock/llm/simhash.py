"""SimHash fingerprints and their near-duplicate groups by ball hashing.

Two fingerprints within ``2 * h`` bits of each other meet in the middle: some
value lies within ``h`` bits of both. So every distinct fingerprint emits all
values within ``h`` bits, and Spark shuffles on them. All fingerprints that
emit one value are within ``2 * h`` bits of each other and form one group.

An odd distance of ``2 * h + 1`` has no exact middle. But then one half of
the 64 bits differs in at most ``h``: each half emits all its values within
``h`` bits, meets the halves that are equal to one of them, and the whole
fingerprints are compared. Only groups not linked before are paired, so a
large group of near copies never pairs with itself.

Odd input: a null or empty text has fingerprint zero and is linked like any
other; repeated rows share a fingerprint; a null doc_id is grouped but never
names a group unless all of its group are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles: a bit is set if over half set it."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        words, shingle = [b" ".join(words)], 1
    ones, total = np.zeros(64, np.int64), len(words) - shingle + 1
    for low in range(0, total, 1 << 16):
        piece = words[low:low + (1 << 16) + shingle - 1]
        shingles = map(b" ".join, zip(*(piece[k:] for k in range(shingle)), strict=False))
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(text.as_py(), shingle) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("same"), pa.array(prints, pa.int64())],
                                         ["doc_id", "same", "fingerprint"])


def fingerprints(documents: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, ``same`` (a hash of the text) and fingerprint (the 64 bits as a signed long) of every document."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("same"), "text") \
        .mapInArrow(partial(_fingerprints, shingle=shingle), "doc_id long, same long, fingerprint long")


def _masks(bits: int, within: int) -> list[int]:
    """Every mask of ``bits`` bits with at most ``within`` set, as signed longs."""
    masks = [sum(1 << b for b in chosen) for n in range(within + 1) for chosen in combinations(range(bits), n)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def _ball(value: Column, bits: int, within: int) -> Column:
    """All variants of ``value`` that differ in at most ``within`` of its lowest bits."""
    masks = F.array(*(F.lit(m).cast("long") for m in _masks(bits, within)))
    return F.transform(masks, lambda mask: value.bitwiseXOR(mask))


def _halves(value: Column) -> tuple[Column, Column]:
    """The low and the high 32 bits, told apart by bit 32."""
    return value.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(value, 32).bitwiseOR(F.lit(1 << 32))


def near_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """The ``group`` (its smallest member) of each distinct value of ``fingerprint``
    that has another within ``max_bits``, links chained."""
    # each value becomes many, so few rows are worth many tasks
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = prints.select("fingerprint").distinct().repartition(tasks)
    half = max_bits // 2
    balls = distinct.select("fingerprint", F.explode(_ball(F.col("fingerprint"), 64, half)).alias("variant"))
    # a ball holds few values, so this list is short whatever the data
    met = balls.groupBy("variant").agg(F.collect_list("fingerprint").alias("near")).where(F.size("near") > 1)
    links = met.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a < b")
    groups = connected_components(links)
    if max_bits % 2 == 0:
        return groups.select(F.col("node").alias("fingerprint"), F.col("root").alias("group"))
    labelled = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left") \
        .select("fingerprint", F.coalesce("root", "fingerprint").alias("group"))
    low, high = _halves(F.col("fingerprint"))
    exact = labelled.select(F.explode(F.array(low, high)).alias("half"), F.col("fingerprint").alias("other"),
                            F.col("group").alias("a"))
    varied = labelled.select(F.explode(F.concat(_ball(low, 32, half), _ball(high, 32, half))).alias("half"),
                             "fingerprint", F.col("group").alias("b"))
    close = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= max_bits
    between = varied.join(exact, (varied["half"] == exact["half"]) & (F.col("a") != F.col("b")) & close) \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    merged = connected_components(between)
    return labelled.join(merged, labelled["group"] == merged["node"], "left") \
        .select("fingerprint", F.coalesce("root", "group").alias("group"))


def _grouped(documents: DataFrame, shingle: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Every document's fingerprint, and the group and smallest doc_id of each distinct fingerprint."""
    checkpoint_root(documents.sparkSession)
    prints = fingerprints(documents, shingle).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    groups = near_groups(classes, max_bits).checkpoint()
    return prints, classes.join(groups, "fingerprint", "left") \
        .select("fingerprint", "first", F.coalesce("group", "fingerprint").alias("group"))


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id reachable, per document."""
    prints, named = _grouped(documents, shingle, max_bits)
    firsts = named.groupBy("group").agg(F.min("first").alias("component_id"))
    return prints.join(named.join(firsts, "group").select("fingerprint", "component_id"), "fingerprint", "left") \
        .select("doc_id", "fingerprint", "component_id")


def digest(result: DataFrame) -> DataFrame:
    """One comparable row per document, the fingerprint as 16 hexadecimal digits."""
    return result.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def keep_one_per_group(documents: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group, all columns unchanged: the one with the smallest doc_id.

    A row is told by its doc_id and text together, so a text of its own stays
    whatever happens to others with its doc_id. A null doc_id comes last. Of
    rows equal in both, one stays.
    """
    prints, named = _grouped(documents, shingle, max_bits)
    rows = prints.join(named.select("fingerprint", "group"), "fingerprint").groupBy("group", "doc_id", "same") \
        .agg(F.count("*").alias("copies")).checkpoint()
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "same")
    first = rows.groupBy("group").agg(F.min(rank).alias("first"))
    judged = rows.join(first, "group").select(F.col("doc_id").alias("_doc"), F.col("same").alias("_same"),
                                              (rank == F.col("first")).alias("_stays"), F.col("copies").alias("_copies"))

    def among(keys: DataFrame, how: str) -> DataFrame:
        return documents.join(keys, documents["doc_id"].cast("long").eqNullSafe(keys["_doc"])
                              & (F.xxhash64(documents["text"]) == keys["_same"]), how)

    repeated = among(judged.where("_stays and _copies > 1"), "left_semi").dropDuplicates(["doc_id", "text"])
    return among(judged.where("not _stays or _copies > 1"), "left_anti").unionByName(repeated)
