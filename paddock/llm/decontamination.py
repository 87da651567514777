"""Benchmark decontamination by Wu-Manber search over words.

The patterns are all runs of ``window`` consecutive words of a benchmark item;
an item with fewer words is one pattern. A shift table over blocks of two
words says how far a search may move on without missing a pattern. Where it
says zero, the block selects the patterns that end in it, and these are
compared word by word.

Odd input: a null or empty text has no words and is never contaminated; null,
empty or repeated items add nothing; repeated documents are judged each; an
empty benchmark leaves every document clean.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.session import stored

WINDOW = 13
#: Benchmark bytes that one pass over the documents carries to the executors.
PASS_BYTES = 16 << 20

#: A-Z to lower case; everything but a-z, 0-9 and non-ASCII bytes to a space.
_CLEAN = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_CLEAN).split()


class WordMatcher:
    """Finds patterns of one common length in a list of words."""

    def __init__(self, length: int, patterns: dict[tuple, set]):
        self.length, self.block = length, min(2, length)
        self.far = length - self.block + 1
        self.shift: dict[tuple, int] = {}
        self.ending: dict[tuple, dict[tuple, set]] = defaultdict(dict)
        for pattern, items in patterns.items():
            for end in range(self.block, length + 1):
                block = pattern[end - self.block:end]
                self.shift[block] = min(self.shift.get(block, self.far), length - end)
            self.ending[pattern[-self.block:]][pattern] = items

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """The first word and the items of each occurrence, from left to right."""
        end, block, length = self.length, self.block, self.length
        shift, far = self.shift.get, self.far
        while end <= len(words):
            last = tuple(words[end - block:end])
            step = shift(last, far)
            if not step:
                items = self.ending[last].get(tuple(words[end - length:end]))
                if items:
                    yield end - length, items
                step = 1
            end += step


def build_matchers(items: list[tuple], window: int = WINDOW) -> list[WordMatcher]:
    """One matcher per pattern length: ``window``, and those of shorter items."""
    by_length: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = words_of(text)
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            by_length[size][tuple(words[i:i + size])].add(item_id)
    return [WordMatcher(n, patterns) for n, patterns in sorted(by_length.items())]


def _spans(words: list[bytes], matchers: list[WordMatcher]) -> tuple[list[list[int]], set]:
    """Disjoint hit ranges of word positions, and the items found."""
    found = sorted((start, start + m.length, items) for m in matchers
                   for start, items in ((s, tuple(i)) for s, i in m.search(words)))
    spans: list[list[int]] = []
    seen: set = set()
    for start, end, items in found:
        seen.update(items)
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    return spans, seen


_FOUND = pa.schema([("n_words", pa.int64()), ("spans", pa.list_(pa.list_(pa.int64()))),
                    ("items", pa.list_(pa.string()))])


def _scan(batches: Iterator[pa.RecordBatch], items: list[tuple], window: int,
          keep: list[str]) -> Iterator[pa.RecordBatch]:
    matchers = build_matchers(items, window)
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            words = words_of(text.as_py())
            spans, seen = _spans(words, matchers)
            rows.append({"n_words": len(words), "spans": spans, "items": sorted(seen)})
        made = pa.RecordBatch.from_pylist(rows, _FOUND)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *made.columns], [*keep, *_FOUND.names])


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       carry: tuple[str, ...] = ("doc_id",), pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Per document: n_words, the hit word ranges ``spans`` and the ``items`` found.

    ``carry`` names the document columns to keep. The benchmark travels to
    the executors in parts of about ``pass_bytes``; each part is one more
    pass over the texts, so what a task holds does not grow with the benchmark.
    """
    patterns = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text") \
        .where("item_id is not null and text is not null")
    total = patterns.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // pass_bytes + 1
    found = documents.select(*dict.fromkeys([*carry, "text"]))
    for part in range(parts):
        items = [tuple(r) for r in patterns.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()]
        keep = [c for c in found.columns if c != "text" or c in carry or part < parts - 1]
        kinds = ", ".join(f"`{c}` {found.schema[c].dataType.simpleString()}" for c in keep)
        found = found.mapInArrow(partial(_scan, items=items, window=window, keep=keep),
                                 f"{kinds}, n_words long, spans array<array<long>>, items array<string>")
        if parts > 1:  # put this part's finds aside, under a name of their own
            found = found.withColumnsRenamed({"spans": f"_spans{part}", "items": f"_items{part}"})
            # written, so that tasks hold the patterns of one pass at a time
            found = stored(found.drop("n_words") if part < parts - 1 else found)
    if parts > 1:
        found = found.withColumns({"spans": _merged(F.concat(*(f"_spans{i}" for i in range(parts)))),
                                   "items": F.array_distinct(F.concat(*(f"_items{i}" for i in range(parts))))})
    return found.select(*carry, "n_words", "spans", "items")


def _merged(spans: Column) -> Column:
    """Unite the overlapping ranges that different passes found."""
    none = F.array().cast("array<array<long>>")

    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        joined = F.array(last[0], F.greatest(last[1], span[1]))
        return F.when(last.isNotNull() & (span[0] <= last[1]),
                      F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(joined))) \
            .otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), none, add)


def n_hit() -> Column:
    return F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])


def is_contaminated() -> Column:
    """At least one hit word, and at least a twentieth of all words hit."""
    return (n_hit() > 0) & (n_hit() * 20 >= F.col("n_words"))


def digest(found: DataFrame) -> DataFrame:
    """One comparable row per document."""
    return found.select("doc_id", "n_words", n_hit().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents, all columns unchanged, without the contaminated ones."""
    names = documents.columns
    own = documents.select(*(F.col(f"`{c}`").alias("text" if c == "text" else f"_doc_{i}") for i, c in enumerate(names)))
    carry = tuple(own.columns)
    return find_contamination(own, benchmark, window, carry).where(~is_contaminated()) \
        .select(*(F.col(c).alias(n) for c, n in zip(carry, names, strict=True)))
