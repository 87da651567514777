"""Toxicity of texts by gradient-boosted trees over dense features.

A bounded sample of labelled documents is dealt into three parts. The first,
half of it, gives the lexicon: words and word stems that toxic texts use far more often,
in whatever language. The second trains the trees on densities of lexicon
words, their closeness to words of address, capitals, punctuation and
obfuscated spelling. The third calibrates the trees' output to a probability
by isotonic regression.

Odd input: a null or empty text has all features zero and gets the score of
such a text; with fewer than two labels in some part, every score is the
share of toxic labels, or 0 without labels. Repeated rows get equal scores.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log, log1p

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.sampling import fold, labelled_sample

MOST_LABELLED = 18_000
MOST_STEMS = 5_000
#: Log-odds from which a stem is in the lexicon, and least toxic texts that use it.
LEAST_ODDS, LEAST_TEXTS = 4.0, 4
STEM_LETTERS = (4, 5, 6, 7, 8)
FOLDS, HELD_OUT = 3, 1
TOXIC_FROM = 0.7
#: Words of address in English, French, German and Spanish.
ADDRESS = frozenset(w.encode() for w in (
    "you your yours yourself tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch euer "
    "tú ti tuyo usted ustedes vosotros").split())
NEAR = 5
FEATURES = ("hits", "density", "distinct", "near_address", "capitals", "punctuation", "obfuscated", "length")

_LOWER = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
_CAPITALS = bytes(range(65, 91))
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
#: Signs that stand for letters in obfuscated words: digits, @, $, !, *.
_DISGUISE = bytes(b"0134578@$!*")
_LETTERS = bytes(b for b in range(256) if b > 127 or chr(b).isalpha())


def _stems(word: bytes) -> list[str]:
    """A word as a whole, and its beginnings."""
    text = word.decode()
    return [f"{text}$", *(text[:n] for n in STEM_LETTERS if len(text) >= n)]


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        uses: dict[int, Counter] = {0: Counter(), 1: Counter()}
        texts: Counter = Counter()
        for label, text in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist(), strict=True):
            seen: set[str] = set()
            words = (text or "").encode().translate(_LOWER).split()
            uses[label][""] += len(words)
            for word, n in Counter(words).items():
                for stem in _stems(word):
                    uses[label][stem] += n
                    seen.add(stem)
            if label:
                texts.update(seen)
        stems = list(uses[0] | uses[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(stems, pa.string()), *(pa.array([c[s] for s in stems], pa.int64())
                                             for c in (uses[0], uses[1], texts))], ["stem", "clean", "toxic", "texts"])


def learn_lexicon(sample: DataFrame) -> frozenset[str]:
    """At most ``MOST_STEMS`` stems that are typical of toxic texts."""
    counts = sample.select("label", "text").mapInArrow(
        _stem_counts, "stem string, clean long, toxic long, texts long") \
        .groupBy("stem").agg(*(F.sum(c).alias(c) for c in ("clean", "toxic", "texts"))).checkpoint()
    whole = counts.where("stem = ''").first()
    if not whole or not whole["clean"] or not whole["toxic"]:
        return frozenset()
    odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5)) + log(whole["clean"] / whole["toxic"])
    best = counts.where((F.col("texts") >= LEAST_TEXTS) & (odds >= LEAST_ODDS) & (F.col("stem") != "")) \
        .orderBy(odds.desc(), "stem").limit(MOST_STEMS)
    return frozenset(r["stem"] for r in best.select("stem").collect())


class _Known(dict):
    """Whether a word is in the lexicon, remembered per word of a batch."""

    def __init__(self, lexicon: frozenset[str]):
        self.lexicon = lexicon

    def __missing__(self, word: bytes) -> bool:
        known = self[word] = any(s in self.lexicon for s in _stems(word))
        return known


def features(text: str | None, known: _Known) -> tuple[float, ...]:
    data = (text or "").encode()
    if not data:
        return (0.0,) * len(FEATURES)
    words = data.translate(_LOWER).split()
    hits = [i for i, hit in enumerate(map(known.__getitem__, words)) if hit]
    near = sum(any(w in ADDRESS for w in words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    n, size = max(len(words), 1), len(data)
    spaced = data.translate(None, _LETTERS)  # signs and digits, then only texts with some are looked at by word
    obfuscated = 0
    if len(spaced) > len(spaced.translate(None, _DISGUISE)):
        obfuscated = sum(w[:1].isalpha() and w[-1:].isalpha() and len(w) > len(w.translate(None, _DISGUISE))
                         for w in data.split())
    return (log1p(len(hits)), 100 * len(hits) / n, float(len({words[i] for i in hits})), 100 * near / n,
            (size - len(data.translate(None, _CAPITALS))) / size, (size - len(data.translate(None, _MARKS))) / size,
            obfuscated / n, log1p(n))


def _describe(batches: Iterator[pa.RecordBatch], lexicon: frozenset[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known = _Known(lexicon)
        rows = [features(text.as_py(), known) for text in batch.column("text")]
        columns = [pa.array([r[i] for r in rows], pa.float64()) for i in range(len(FEATURES))]
        kept = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], [*kept, *FEATURES])


def describe(texts: DataFrame, lexicon: frozenset[str]) -> DataFrame:
    """``texts`` with the dense features in place of the text."""
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema if f.name != "text")
    return texts.mapInArrow(partial(_describe, lexicon=lexicon), kept + "".join(f", {c} double" for c in FEATURES))


@dataclass
class ToxicityModel:
    lexicon: frozenset[str]
    trees: PipelineModel | None
    calibration: object
    prior: float


def _raw(model: PipelineModel, described: DataFrame) -> DataFrame:
    return model.transform(described).withColumn("margin", vector_to_array("probability")[1])


def fit(documents: DataFrame, labels: DataFrame, learn: Column | None = None,
        most: int = MOST_LABELLED) -> ToxicityModel:
    """Learn from at most ``most`` labelled documents, those that ``learn`` allows."""
    sample = labelled_sample(documents, labels, "toxic", F.lit(True) if learn is None else learn, most) \
        .withColumn("part", F.greatest(F.pmod(F.xxhash64(F.col("doc_id"), F.lit(1)), F.lit(4)) - 1, F.lit(0))).checkpoint()
    counts = {r["part"]: r for r in sample.groupBy("part").agg(
        F.count("*").alias("n"), F.sum("label").alias("toxic")).collect()}
    n, toxic = (sum(r[c] for r in counts.values()) for c in ("n", "toxic"))
    prior = toxic / n if n else 0.0
    if len(counts) < 3 or any(r["toxic"] in (0, r["n"]) for r in counts.values()):
        return ToxicityModel(frozenset(), None, None, prior)
    lexicon = learn_lexicon(sample.where("part = 0"))
    described = describe(sample.where("part > 0").select("label", "part", "text"), lexicon).coalesce(2).checkpoint()
    vector = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(labelCol="label", maxDepth=3, maxIter=12, stepSize=0.3, seed=7)
    fitted = trees.fit(vector.transform(described.where("part = 1")).select("label", "features"))
    model = PipelineModel([vector, fitted])
    calibration = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="score").fit(
        _raw(model, described.where("part = 2")).select("margin", F.col("label").cast("double").alias("label")))
    return ToxicityModel(lexicon, model, calibration, prior)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score, the probability of being toxic, of every document."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if model.trees is None:
        return texts.select("doc_id", F.lit(model.prior).alias("score"))
    scored = model.calibration.transform(_raw(model.trees, describe(texts, model.lexicon)))
    return scored.select("doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def held_out() -> Column:
    return fold("doc_id", FOLDS) == HELD_OUT


def digest(scored: DataFrame) -> DataFrame:
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
