"""A hidden Markov language model of the whole corpus, and its text scores.

Words are counted over all training documents. Those that make up at least one
in ``OWN`` tokens are symbols of their own, so there are never more than that,
however large the corpus. Every other word is a symbol of its ending, and the
model multiplies in the word's share among the words of that class, from the
table of all counts. Baum-Welch counts are gathered from all training documents, added up by
Spark per symbol, and train the latent states. A text's score is the exact
probability of its words and its end, by the scaled forward recursion.

Only the starting parameters come from a bounded sample. All counts and the
trained parameters come from all training documents.

Odd input: a null or empty text is one end token. Rows that repeat a doc_id
are scored each; those equal in text get equal scores. A null doc_id is in no
fold and so not learnt from, and its row is scored. Without training documents
every word is unknown.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.markov import Counts, HiddenMarkov
from paddock.llm.sampling import fold, some_documents
from paddock.session import checkpoint_root

STATES = 8
#: Passes of Baum-Welch over all training documents, after the seeded start.
PASSES = 2
#: A word with a symbol of its own is at least one in so many training tokens.
OWN = 500_000
#: Documents that the starting parameters are made from.
SAMPLE = 4_000
SEED_SEQUENCES, SEED_ROUNDS = 3_000, 12
CLASSES = 64
#: Training sequences are cut to this many tokens; scored ones are not.
TRAIN_LENGTH = 512
#: Tokens handled at once.
GROUP_TOKENS = 500_000
#: Distinct words that a counting task holds.
HELD = 300_000
FOLDS = 10
SMOOTHING = 0.1
END = 0


def tokens_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


class Symbols(dict):
    """Symbol of each frequent word, and of any other word's class."""

    def __init__(self, frequent: list[bytes]):
        super().__init__({w: i + 1 for i, w in enumerate(frequent)})
        self.first_class = len(frequent) + 1
        self.size = self.first_class + CLASSES

    def __reduce__(self):
        return Symbols, (list(self),)

    def __missing__(self, word: bytes) -> int:
        return self.first_class + word_class(word)

    def encode(self, words: list[bytes]) -> np.ndarray:
        out = np.full(len(words) + 1, END, np.int64)
        out[:-1] = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return out


def word_class(word: bytes) -> int:
    """Words with the same last bytes tend to be of one language and kind."""
    return crc32(word[-3:]) % CLASSES


def _encode(batches: Iterator[pa.RecordBatch], symbols: Symbols) -> Iterator[pa.RecordBatch]:
    """Each text as symbols of four bytes, so that later passes split no words."""
    for batch in batches:
        coded = [symbols.encode(tokens_of(text.as_py())).astype(np.uint32).tobytes() for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "same", "learn")),
                                          pa.array(coded, pa.binary())], ["doc_id", "same", "learn", "coded"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Parts of batches with their encoded texts, about ``GROUP_TOKENS`` tokens each."""
    for batch in batches:
        low, size, coded = 0, 0, []
        for i, text in enumerate(batch.column("coded")):
            coded.append(np.frombuffer(text.as_buffer(), np.uint32).astype(np.int64))
            size += len(coded[-1])
            if size >= GROUP_TOKENS or i == batch.num_rows - 1:
                yield batch.slice(low, i + 1 - low), coded
                low, size, coded = i + 1, 0, []


def _cut(coded: list[np.ndarray]) -> list[np.ndarray]:
    return [s[i:i + TRAIN_LENGTH] for s in coded for i in range(0, len(s), TRAIN_LENGTH)]


def _expect(batches: Iterator[pa.RecordBatch], model: HiddenMarkov) -> Iterator[pa.RecordBatch]:
    """Counts of a whole partition: a row per symbol, then one for the start and one per state's moves."""
    (size, states), model = model.emits.shape, model.single()
    total, uses = None, np.zeros(size, np.int64)
    for _, coded in _groups(batches):
        counts, _ = model.expected(_cut(coded))
        uses += np.bincount(np.concatenate(coded), minlength=size)
        rows = np.vstack([counts.emits, counts.start[None], counts.moves])
        total = rows if total is None else total + rows
    if total is not None:
        uses = np.concatenate([uses, np.ones(states + 1, np.int64)])
        some = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays(
            [pa.array(some), pa.array(uses[some]), *(pa.array(total[some, k].astype(np.float32)) for k in range(states))],
            ["symbol", "uses", *(f"s{k}" for k in range(states))])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's words and their uses, handed on whenever ``HELD`` are known."""
    counts: Counter = Counter()
    row = lambda: pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
    for batch in batches:
        for text in batch.column("text"):
            counts.update(tokens_of(text.as_py()))
            if len(counts) >= HELD:
                yield row()
                counts.clear()
    yield row()


def _sequences(batches: Iterator[pa.RecordBatch], symbols: Symbols) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        coded = _cut([symbols.encode(tokens_of(text.as_py())) for text in batch.column("text")])
        yield pa.RecordBatch.from_arrays([pa.array([s.astype(np.uint32).tobytes() for s in coded], pa.binary())], ["coded"])


def _rare_words(batches: Iterator[pa.RecordBatch], symbols: Symbols) -> Iterator[pa.RecordBatch]:
    """Per text, its words without a symbol of their own, and how often."""
    for batch in batches:
        row, rare, uses = [], [], []
        for i, text in enumerate(batch.column("text")):
            own = {w: n for w, n in Counter(tokens_of(text.as_py())).items() if w not in symbols}
            row.extend([i] * len(own))
            rare.extend(own)
            uses.extend(own.values())
        at = pa.array(row, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c).take(at) for c in ("doc_id", "same")), pa.array(rare, pa.binary()),
             pa.array(uses, pa.int64())], ["doc_id", "same", "word", "n"])


@dataclass
class LanguageModel:
    symbols: Symbols
    model: HiddenMarkov
    uses: np.ndarray  # of each symbol in the training tokens
    class_log10: np.ndarray  # of what divides a rare word's smoothed count, by class
    train_tokens: int
    distinct: int


def _score(batches: Iterator[pa.RecordBatch], fitted: LanguageModel) -> Iterator[pa.RecordBatch]:
    """What a text's frequent words and its sequence of symbols give."""
    symbols, first = fitted.symbols, fitted.symbols.first_class
    alone = np.where(np.arange(symbols.size) < first, np.log10(fitted.uses + SMOOTHING), 0.0)
    rare = np.concatenate([np.zeros(first), fitted.class_log10])
    is_rare = (np.arange(symbols.size) >= first).astype(float)
    every = np.log10(fitted.train_tokens + SMOOTHING * (fitted.distinct + 1))
    for part, coded in _groups(batches):
        size = np.array([len(s) for s in coded])
        flat, owner = np.concatenate(coded), np.repeat(np.arange(len(coded)), size)
        total = lambda values: np.bincount(owner, weights=values[flat], minlength=len(coded))
        known = total(((np.arange(symbols.size) < first) & (fitted.uses > 0)).astype(float))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("same"), pa.array(size.astype(np.int64)),
             pa.array(known.astype(np.int64)), pa.array(total(alone) - size * every),
             pa.array(fitted.model.log10(coded) - total(rare)), pa.array(total(is_rare).astype(np.int64))],
            ["doc_id", "same", "n_tokens", "known", "base", "sequence", "rare"])


def fit_and_score(documents: DataFrame, learn: Column) -> DataFrame:
    """Train on the documents that ``learn`` selects and score all of them.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (every token by
    its smoothed share alone) and score, both log10.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .withColumn("learn", F.coalesce(learn, F.lit(False))).withColumn("same", F.xxhash64("text"))
    checkpoint_root(documents.sparkSession)
    counts = texts.where("learn").select("text").mapInArrow(_word_counts, "word binary, n long") \
        .groupBy("word").agg(F.sum("n").alias("c")).checkpoint()
    documents_learnt = texts.where("learn").count()
    words, distinct_words = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("c") * OWN >= words).toArrow()
    symbols = Symbols(frequent.column("word").to_pylist())
    seeds = some_documents(texts.where("learn"), SAMPLE).select("text").mapInArrow(partial(_sequences, symbols=symbols), "coded binary") \
        .orderBy(F.xxhash64("coded")).limit(SEED_SEQUENCES).toArrow().column("coded")
    seeds = [np.frombuffer(s.as_py(), np.uint32).astype(np.int64) for s in seeds]
    model = HiddenMarkov.seeded(seeds, symbols.size, STATES, SEED_ROUNDS)

    encoded = texts.mapInArrow(partial(_encode, symbols=symbols),
                               "doc_id long, same long, learn boolean, coded binary").checkpoint()
    states = [f"s{k}" for k in range(STATES)]
    uses = np.zeros(symbols.size)
    for _ in range(PASSES):
        counted = encoded.where("learn").select("coded").mapInArrow(
            partial(_expect, model=model), "symbol long, uses long, " + ", ".join(f"{s} float" for s in states)) \
            .groupBy("symbol").agg(*(F.sum(c).alias(c) for c in ("uses", *states))).toArrow()
        at = counted.column("symbol").to_numpy()
        rows, uses = np.zeros((symbols.size + STATES + 1, STATES)), np.zeros(symbols.size + STATES + 1, np.int64)
        rows[at] = np.stack([counted.column(s).to_numpy() for s in states], axis=1)
        uses[at] = counted.column("uses").to_numpy()
        uses = uses[:symbols.size]
        model = HiddenMarkov.from_counts(Counts(rows[symbols.size], rows[symbols.size + 1:], rows[:symbols.size]), uses)

    tokens, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    ending = F.crc32(F.substring("word", -3, 3)) % CLASSES  # as word_class
    for row in counts.where(F.col("c") * OWN < words).groupBy(ending.alias("class")) \
            .agg(F.sum("c").alias("c"), F.count("*").alias("v")).collect():
        tokens[row["class"]], distinct[row["class"]] = row["c"], row["v"]
    fitted = LanguageModel(symbols, model, uses, np.log10(tokens + SMOOTHING * (distinct + 1)), words + documents_learnt,
                           distinct_words + bool(documents_learnt))

    # what the rare words of a text add; texts that repeat in one id are summed together here
    rare = texts.select("doc_id", "same", "text").mapInArrow(partial(_rare_words, symbols=symbols),
                                                             "doc_id long, same long, word binary, n long")
    added = rare.join(counts, "word", "left").withColumn("c", F.coalesce("c", F.lit(0))).groupBy("doc_id", "same").agg(
        F.sum(F.col("n") * F.log10(F.col("c") + SMOOTHING)).alias("log10"), F.sum("n").alias("n"),
        F.sum(F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("seen")) \
        .withColumnsRenamed({"doc_id": "_id", "same": "_same"})
    scored = encoded.select("doc_id", "same", "coded").mapInArrow(
        partial(_score, fitted=fitted),
        "doc_id long, same long, n_tokens long, known long, base double, sequence double, rare long")
    part = F.coalesce(F.col("rare") / F.col("n"), F.lit(0.0))
    own = lambda column: F.coalesce(F.col(column) * part, F.lit(0.0))
    return scored.join(added, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("same") == F.col("_same")), "left") \
        .select("doc_id", "n_tokens", (F.col("known") + F.round(own("seen")).cast("long")).alias("n_known"),
                F.lit(fitted.train_tokens).cast("long").alias("train_tokens"),
                (F.col("base") + own("log10")).alias("base_score"), (F.col("sequence") + own("log10")).alias("score"))


def held_out() -> Column:
    return fold("doc_id", FOLDS) == 0


def digest(scored: DataFrame) -> DataFrame:
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
