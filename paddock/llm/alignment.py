"""How the tokens of two tokenizers lie over each other in every text.

Each text is encoded once by both tokenizers and its ids are stored. Where
tokens of both end at the same byte, the text is cut into groups; tokens that
share a byte are linked. How many documents link a pair of ids is counted over
the whole corpus: the distinct pairs get a minimal perfect hash, so their counts
are plain vectors, which tasks sum in a tree. A second pass aligns the documents
again and looks the counts up; the stored key of each place tells whether it is
the pair's own.

The looked-up table travels to every task. It holds at most about ``PAIRS`` pairs;
with more, the first tokenizer's ids are dealt into parts, each with a pass.

Odd input: null and empty texts, and those that a tokenizer does not give back
byte for byte, have no tokens, and so no groups and links; rows that repeat a
doc_id are documents of their own.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.perfect_hash import PerfectHash
from paddock.llm.token_counts import PATTERN
from paddock.llm.words import chunks
from paddock.session import fresh_folder

#: Pairs in one looked-up table: about 17 bytes each.
PAIRS = 8_000_000
#: Counts in one piece of a vector.
BLOCK = 1 << 16
#: Tokens aligned at once, and distinct pairs a task holds before it hands them on.
GROUP_TOKENS, HELD = 100_000, 2_000_000
#: Text bytes encoded at once.
CHUNK = 1 << 18


def byte_level_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE file in JSON, without special tokens."""
    model = json.loads(content)["model"]
    # printable bytes stand for themselves, the others for the characters from 256 on
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in shown]
    of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    ids = [model["vocab"][m] for m in merged]
    if ids != sorted(ids):
        raise ValueError("the ids do not follow the order of the merges")
    return {bytes(of[c] for c in token): model["vocab"][token] for token in [*of, *merged]}


class Tokenizers:
    """Both tokenizers, from the contents of their files, and the bytes of their tokens."""

    def __init__(self, first: bytes, second: bytes):
        import sentencepiece
        import tiktoken
        ranks = byte_level_ranks(first)
        self.first = tiktoken.Encoding("first", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        self.first_size = np.zeros(max(ranks.values()) + 1, np.int64)
        self.first_size[list(ranks.values())] = [len(t) for t in ranks]
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in ((i, self.second.id_to_piece(i)) for i in range(self.second.vocab_size()))]

    def encode(self, texts: list[str | None]) -> Iterator[tuple[list[int], list[int]]]:
        for text, b in zip(texts, self.second.encode([t or "" for t in texts], num_threads=1), strict=True):
            # bytes are all that the first one knows, so it gives back every text
            same = text and b"".join(map(self.second_bytes.__getitem__, b)) == b" " + text.encode()
            yield (self.first(" " + text), b) if same else ([], [])


@dataclass
class Aligned:
    """Tokens of consecutive texts, and for each of the first the range of the second that it meets."""

    a: np.ndarray
    b: np.ndarray
    low: np.ndarray
    high: np.ndarray
    closes: np.ndarray  # whether a token of the second also ends at this one's end

    @staticmethod
    def of(a: np.ndarray, b: np.ndarray, a_size: np.ndarray, b_size: np.ndarray) -> Aligned:
        a_end, b_end = np.cumsum(a_size[a]), np.cumsum(b_size[b])
        high = np.searchsorted(b_end, a_end)
        return Aligned(a, b, np.searchsorted(b_end, a_end - a_size[a], "right"), high, b_end[high] == a_end)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``a`` and ``b`` of every linked pair."""
        n = self.high - self.low + 1
        left = np.repeat(np.arange(len(self.a)), n)
        return left, np.arange(len(left)) - np.repeat(np.cumsum(n) - n - self.low, n)

    def in_groups(self, kinds: int) -> np.ndarray:
        """All ids in the order a group is written: its first tokens, then its second ones.

        Added to an id: ``kinds`` if it is a group's last of the first
        tokenizer, twice that if it is a group's last of the second.
        """
        a_after = np.concatenate(([0], np.flatnonzero(self.closes) + 1))
        b_after = np.concatenate(([0], self.high[self.closes] + 1))
        closes = np.zeros(len(self.b), bool)
        closes[b_after[1:] - 1] = True
        group = lambda ends: np.cumsum(ends) - ends
        out = np.empty(len(self.a) + len(self.b), np.int64)
        out[np.arange(len(self.a)) + b_after[group(self.closes)]] = self.a + kinds * self.closes
        out[np.arange(len(self.b)) + a_after[group(closes) + 1]] = self.b + 2 * kinds * closes
        return out


@dataclass
class Sizes:
    """Byte length of every token of both tokenizers."""

    a: np.ndarray
    b: np.ndarray

    def keys(self, aligned: Aligned) -> tuple[np.ndarray, np.ndarray]:
        """The linked pairs as one number each, and their positions in the first tokens."""
        left, right = aligned.links()
        return aligned.a[left] * len(self.b) + aligned.b[right], left


def _tokenize(batches: Iterator[pa.RecordBatch], first: bytes, second: bytes) -> Iterator[pa.RecordBatch]:
    tokenizers = Tokenizers(first, second)
    for batch in batches:
        for part in chunks(batch, most=CHUNK):
            both = list(tokenizers.encode(part.column("text").to_pylist()))
            packed = [pa.array([np.array(ids[k], "<u4").tobytes() for ids in both], pa.binary()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *packed], ["doc_id", "a", "b"])


def _aligned(batches: Iterator[pa.RecordBatch], sizes: Sizes) -> Iterator[tuple[pa.RecordBatch, Aligned, np.ndarray, np.ndarray]]:
    """Runs of rows of about ``GROUP_TOKENS`` tokens, with each row's number of tokens."""
    for batch in batches:
        counts = [np.array([len(ids.as_buffer()) // 4 for ids in batch.column(c)], np.int64) for c in ("a", "b")]
        at = np.concatenate(([0], np.cumsum(counts[0])))
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(at, at[low] + GROUP_TOKENS, "right")) - 1)
            part = batch.slice(low, high - low)
            a, b = (np.frombuffer(b"".join(part.column(c).to_pylist()), "<u4").astype(np.int64) for c in ("a", "b"))
            if len(a):
                aligned = Aligned.of(a, b, sizes.a, sizes.b)
            else:
                none = np.empty(0, np.int64)
                aligned = Aligned(a, b, none, none, none.astype(bool))
            yield part, aligned, counts[0][low:high], counts[1][low:high]
            low = high


def _summed(keys: np.ndarray, uses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, weights=uses, minlength=len(distinct)).astype(np.int64)


def _pairs(batches: Iterator[pa.RecordBatch], sizes: Sizes) -> Iterator[pa.RecordBatch]:
    """Each pair that a task finds and the number of its documents that link it."""
    keys, uses = np.empty(0, np.int64), np.empty(0, np.int64)
    row = lambda: pa.RecordBatch.from_arrays([pa.array(keys), pa.array(uses)], ["pair", "documents"])
    span = len(sizes.a) * len(sizes.b)
    for _, aligned, n, _ in _aligned(batches, sizes):
        found, left = sizes.keys(aligned)
        owner = np.repeat(np.arange(len(n)), n)[left]
        once = np.unique(owner * span + found) % span
        keys, uses = _summed(np.concatenate([keys, once]), np.concatenate([uses, np.ones(len(once), np.int64)]))
        if len(keys) > HELD:
            yield row()
            keys, uses = keys[:0], uses[:0]
    yield row()


def _vectors(batches: Iterator[pa.RecordBatch], places: PerfectHash) -> Iterator[pa.RecordBatch]:
    """The counts of a task as one vector over all places, in blocks."""
    total = np.zeros(places.size, np.int64)
    for batch in batches:
        np.add.at(total, places.places(batch.column("pair").to_numpy()), batch.column("documents").to_numpy())
    blocks = [(i // BLOCK, total[i:i + BLOCK]) for i in range(0, len(total), BLOCK)]
    blocks = [(i, v.tobytes()) for i, v in blocks if v.any()]
    yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in blocks], pa.int64()),
                                      pa.array([v for _, v in blocks], pa.binary())], ["block", "counts"])


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts"), strict=True):
            counts = np.frombuffer(counts.as_buffer(), np.int64)
            total[block] = total[block] + counts if block in total else counts.copy()
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array([v.tobytes() for v in total.values()], pa.binary())],
                                     ["block", "counts"])


@dataclass
class PairCounts:
    """How many documents link each pair, and whether no pair of the same first id has more."""

    places: PerfectHash
    keys: np.ndarray
    documents: np.ndarray
    best: np.ndarray

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and best mark of each pair, zero for a pair that is not held."""
        if not len(self.keys):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        at = self.places.places(pairs)
        own = self.keys[at] == pairs
        return self.documents[at] * own, self.best[at] & own


def count_pairs(found: DataFrame, b_ids: int) -> PairCounts:
    """Sum the counts that all tasks found, a row per task and pair."""
    keys = found.select("pair").distinct().toArrow().column("pair").to_numpy()
    places = PerfectHash(keys)
    branches = max(1, int(found.rdd.getNumPartitions() ** 0.5))
    blocks = found.coalesce(branches).mapInArrow(partial(_vectors, places=places), "block long, counts binary") \
        .repartition("block").mapInArrow(_add_blocks, "block long, counts binary").toArrow()
    documents, own = np.zeros(len(keys), np.int64), np.empty(len(keys), np.int64)
    for block, counts in zip(blocks.column("block").to_pylist(), blocks.column("counts").to_pylist(), strict=True):
        documents[block * BLOCK:(block + 1) * BLOCK] = np.frombuffer(counts, np.int64)
    own[places.places(keys)] = keys
    most = np.zeros(int(own.max(initial=-1)) // b_ids + 1, np.int64)
    np.maximum.at(most, own // b_ids, documents)
    return PairCounts(places, own, documents, documents == most[own // b_ids])


_ROW = "doc_id long, a binary, b binary, n_best long, count_sum long, n_a long, n_b long, n_groups long, n_links long, groups string"


def _describe(batches: Iterator[pa.RecordBatch], sizes: Sizes, counts: PairCounts, last: bool) -> Iterator[pa.RecordBatch]:
    """Add what this part's pairs give to each document; write the groups in the last pass."""
    kinds = max(len(sizes.a), len(sizes.b))
    names = [f"{i}{mark}" for mark in ",|;" for i in range(kinds)] if last else []
    for part, aligned, n_a, n_b in _aligned(batches, sizes):
        pairs, left = sizes.keys(aligned)
        documents, best = counts.look_up(pairs)
        owner = np.repeat(np.arange(len(n_a)), n_a)

        def total(values: np.ndarray, of: np.ndarray) -> np.ndarray:
            sums = np.concatenate(([0], np.cumsum(values.astype(np.int64))))
            ends = np.searchsorted(of, np.arange(len(n_a) + 1))
            return sums[ends[1:]] - sums[ends[:-1]]

        linked = owner[left]
        made = {"n_best": total(best, linked) + part.column("n_best").to_numpy(),
                "count_sum": total(documents, linked) + part.column("count_sum").to_numpy(), "n_a": n_a, "n_b": n_b,
                "n_groups": total(aligned.closes, owner), "n_links": np.bincount(linked, minlength=len(n_a))}
        if last:
            written = list(map(names.__getitem__, aligned.in_groups(kinds).tolist())) if len(owner) else []
            ends = np.cumsum(n_a + n_b).tolist()
            groups = pa.array(["".join(written[i:j])[:-1] for i, j in zip([0, *ends], ends)], pa.string())
            a = b = pa.nulls(part.num_rows, pa.binary())
        else:
            groups, a, b = pa.nulls(part.num_rows, pa.string()), part.column("a"), part.column("b")
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), a, b, *(pa.array(v, pa.int64()) for v in made.values()), groups],
                                         ["doc_id", "a", "b", *made, "groups"])


def align(documents: DataFrame, first: bytes, second: bytes, most_pairs: int = PAIRS) -> DataFrame:
    """Align every document's tokens of a byte-level BPE and a sentence-piece model.

    ``first`` and ``second`` are the contents of their files. Returns per
    document doc_id, n_a, n_b, n_groups, n_links, n_best (links whose pair is in
    as many documents as any of its first id), count_sum (documents of the pair,
    over all links) and ``groups``, as in ``a1,a2|b1;a3|b2,b3``.
    """
    spark = documents.sparkSession
    folder = fresh_folder(spark, "aligned-tokens")
    tokenizers = Tokenizers(first, second)
    sizes = Sizes(tokenizers.first_size, np.array([len(t) for t in tokenizers.second_bytes], np.int64))

    documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(partial(_tokenize, first=first, second=second), "doc_id long, a binary, b binary") \
        .write.parquet(f"{folder}/tokens")
    tokens = spark.read.parquet(f"{folder}/tokens")
    tokens.select("a", "b").mapInArrow(partial(_pairs, sizes=sizes), "pair long, documents long") \
        .write.parquet(f"{folder}/pairs")
    found = spark.read.parquet(f"{folder}/pairs")

    parts = found.select("pair").distinct().count() // most_pairs + 1
    first_id = F.floor(F.col("pair") / len(sizes.b))
    rows = tokens.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for part in range(parts):
        last = part == parts - 1
        counts = count_pairs(found.where(F.pmod(F.xxhash64(first_id), F.lit(parts)) == part), len(sizes.b))
        rows = rows.select("doc_id", "a", "b", "n_best", "count_sum") \
            .mapInArrow(partial(_describe, sizes=sizes, counts=counts, last=last), _ROW)
        if not last:
            rows.write.parquet(f"{folder}/part-{part}")
            rows = spark.read.parquet(f"{folder}/part-{part}")
    return rows.drop("a", "b")


def digest(aligned: DataFrame) -> DataFrame:
    """One comparable row per document."""
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))
