"""Toxicity scores from compression: which dictionary makes a text shorter?

Two Zstandard dictionaries are trained, one on ordinary text and one on the words
that toxic documents hold far more often. A text is cut into short windows at
word ends. Each window is compressed with the ordinary dictionary, and again
with the toxic one beside it; what the second saves is the window's gain. Most
ordinary windows gain nothing. The gain from which a window counts, and how much
of it makes a text toxic, are calibrated on documents held back from training.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspend.llm.ranks import hash_unit

# Labelled documents of each label that the model is fitted on, and characters used of each, at most.
SAMPLE_DOCUMENTS = {1: 2000, 0: 4000}
SAMPLE_CHARACTERS = 20_000
CALIBRATION_SHARE = 0.3
ORDINARY_BYTES = 32 << 10
TOXIC_BYTES = 6 << 10
# Times that the ordinary dictionary is extended by what it lacks, and by how much.
CORRECTIONS = 4
CORRECTION_BYTES = 8 << 10
# A word belongs to toxic text if this many toxic documents hold it, this many times as often as ordinary ones.
MIN_DOCUMENTS = 3
MIN_LIFT = 8
# Windows added to every text, so that one odd window does not decide about a short one.
PRIOR_WINDOWS = 3
FLOORS = range(7)

WINDOW = re.compile(rb".{1,64}[^ \t-\r]{0,64}", re.DOTALL)
WORD = re.compile(rb"[a-z\x80-\xff]+")


def folded(text: str | None) -> bytes:
    return b" " + (text or "").lower().encode("utf-8", "surrogatepass")


def dictionary(size: int, samples: list[bytes], piece: int) -> bytes:
    """A dictionary trained on samples, or their last bytes where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples, k=piece, d=6).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-size:]


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    # A thorough search of the small dictionary: a quick one misses words that stand far from its end.
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=15, chain_log=16, search_log=6, min_match=5, target_length=16,
        strategy=zstandard.STRATEGY_BTLAZY2, write_content_size=False, write_dict_id=False)
    content = zstandard.ZstdCompressionDict(content or b"\0" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


class Gains:
    """Measures how many bytes the toxic dictionary saves in the windows of a text."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.ordinary, self.both = compressor(ordinary), compressor(toxic + ordinary)

    def of(self, window: bytes) -> int:
        return len(self.ordinary.compress(window)) - len(self.both.compress(window))

    def __call__(self, text: str | None) -> np.ndarray:
        """For every floor of FLOORS, the gain above it, per window."""
        found, windows = Counter(), PRIOR_WINDOWS
        for window in WINDOW.finditer(folded(text)):
            found[self.of(window.group())] += 1
            windows += 1
        return np.array([sum(n * max(gain - floor, 0) for gain, n in found.items()) / windows for floor in FLOORS])


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries, the floor of counted gains, and a logistic curve over the logarithm of the rest."""

    ordinary: bytes
    toxic: bytes
    floor: int
    slope: float
    offset: float

    def scorer(self):
        gains = Gains(self.ordinary, self.toxic)
        return lambda text: float(chance(strength(gains(text)[self.floor]), self.slope, self.offset))


def strength(gain):
    return np.log(gain + 0.02)


def chance(at, slope: float, offset: float):
    return 1 / (1 + np.exp(-np.clip(slope * at + offset, -30, 30)))


def logistic(at: np.ndarray, truth: np.ndarray, weight: np.ndarray) -> tuple[float, float, float]:
    """Slope, offset and loss of the curve that fits 0/1 ``truth`` best, by Newton steps with a weak prior."""
    inputs, found = np.stack([at, np.ones_like(at)], 1), np.zeros(2)
    weight = weight / weight.sum() * len(at)
    prior = np.diag([0.05, 0.001])
    for _ in range(50):
        p = chance(at, *found)
        slope = inputs.T @ (weight * (p - truth)) + prior @ found
        bend = (inputs * (weight * p * (1 - p) + 1e-9)[:, None]).T @ inputs + prior
        step = np.linalg.solve(bend, slope)
        found = found - np.clip(step, -2, 2)
    p = np.clip(chance(at, *found), 1e-9, 1 - 1e-9)
    loss = -(weight * (truth * np.log(p) + (1 - truth) * np.log(1 - p))).mean()
    return float(found[0]), float(found[1]), float(loss)


def train(rows: list[tuple[int, str, float]]) -> ToxicityModel:
    """Fit on (label, text, weight) rows in a repeatable random order.

    ``weight`` says how many documents a row stands for. Without rows of both
    labels every text gets the score 0 or 1 that the only label implies, or 0.
    """
    labels = [label for label, _, _ in rows]
    if len(set(labels)) < 2:
        return ToxicityModel(b"", b"", 0, 0.0, 30.0 if set(labels) == {1} else -30.0)
    held = {label: int(labels.count(label) * CALIBRATION_SHARE) for label in (0, 1)}
    fitted, kept_back, seen = {0: [], 1: []}, [], Counter()
    for label, text, weight in rows:
        seen[label] += 1
        if seen[label] <= held[label]:
            kept_back.append((label, text, weight))
        else:
            fitted[label].append(folded(text))
    holders = {label: Counter(word for text in texts for word in set(WORD.findall(text)))
               for label, texts in fitted.items()}
    usual = (holders[0], len(fitted[0]))
    marks = {word for word, n in holders[1].items() if n >= min(MIN_DOCUMENTS, len(fitted[1]))
             and n / len(fitted[1]) > MIN_LIFT * (usual[0][word] + 0.5) / usual[1]}
    marked = [b" " + b" ".join(word for word in WORD.findall(text) if word in marks) for text in fitted[1]]
    ordinary = dictionary(ORDINARY_BYTES, [part for text in fitted[0] for part in WINDOW.findall(text)], 256)
    toxic = dictionary(TOXIC_BYTES, [text for text in marked if len(text) > 8], 32)
    for _ in range(CORRECTIONS):
        # Ordinary windows that the toxic dictionary shortens show what the ordinary one still lacks.
        gain = Gains(ordinary, toxic)
        missed = [part for text in fitted[0] for part in WINDOW.findall(text) if gain.of(part) > 1]
        ordinary = dictionary(CORRECTION_BYTES, missed, 64) + ordinary
    gains, checked = Gains(ordinary, toxic), kept_back or rows
    measured = np.array([gains(text) for _, text, _ in checked])
    truth = np.array([label for label, _, _ in checked], float)
    weight = np.array([weight for _, _, weight in checked], float)
    curves = [logistic(strength(measured[:, floor]), truth, weight) for floor in FLOORS]
    best = min(FLOORS, key=lambda floor: curves[floor][2])
    return ToxicityModel(ordinary, toxic, best, curves[best][0], curves[best][1])


def fit(docs: DataFrame, labels: DataFrame, usable: Column) -> ToxicityModel:
    """Train on the documents that ``labels`` (doc_id, toxic) marks and for which ``usable`` holds.

    The sample is chosen by a hash of doc_id and is bounded by SAMPLE_DOCUMENTS
    and SAMPLE_CHARACTERS on any input. A document with both labels counts as toxic.
    """
    marks = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.max("toxic").cast("int").alias("toxic")))
    counts = {row["toxic"]: row["n"] for row in marks.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return train([])
    share = F.create_map(*[F.lit(x) for label, n in counts.items()
                           for x in (label, min(1.0, 1.3 * SAMPLE_DOCUMENTS[label] / n))])
    drawn = marks.where(hash_unit("doc_id", F.lit("toxicity sample")) < share[F.col("toxic")])
    texts = docs.where(usable & F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").substr(1, SAMPLE_CHARACTERS).alias("text"))
    sample = (texts.join(F.broadcast(drawn), "doc_id")
              .withColumn("unit", hash_unit("doc_id", F.lit("toxicity order"))))
    rows = [row for label in counts for row in
            sample.where(F.col("toxic") == label).orderBy("unit", "doc_id", "text").limit(SAMPLE_DOCUMENTS[label]).collect()]
    size = Counter(row["toxic"] for row in rows)
    return train([(row["toxic"], row["text"], counts[row["toxic"]] / size[row["toxic"]]) for row in rows])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text by its own windows alone.

    Returns doc_id and score, 0 to 1, row by row. A null text scores like an empty one.
    """
    def run(batches):
        rate = model.scorer()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([rate(text) for text in batch.column(1).to_pylist()], pa.float64())],
                names=["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, score double"))
