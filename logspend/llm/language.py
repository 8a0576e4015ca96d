"""Language identification from hashed subwords, with calibrated rejection.

A text is the average of the embeddings of its subwords (byte n-grams inside
words, word ends included), classified by a linear softmax. The model is trained
by stochastic gradient descent on a bounded sample of labelled documents.
Averaging is linear, so prediction sums one small row of scores per subword.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logspend.llm.ranks import hash_unit
from logspend.llm.rolling import SLAB, mixed, substring_hashes

UNKNOWN = "und"
GRAMS = (3, 4)
BUCKETS = 1 << 15
DIMENSIONS = 16
EPOCHS = 8
# Labelled documents of each language that the model is fitted on, at most.
SAMPLE_PER_LANGUAGE = 600
# Share of the sample held back to calibrate scores and the rejection threshold.
CALIBRATION_SHARE = 0.25
# Texts scoring lower than this share of correctly recognised ones are rejected.
REJECTED_SHARE = 0.001

# Letters keep their byte in lower case, other ASCII bytes become a word end.
_FOLD = np.array([b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32
                  for b in range(256)], np.uint8)


def subwords(text: str):
    """Bucket numbers of the subwords of a text, in slabs of bounded size."""
    data = np.frombuffer(b" " + text.encode("utf-8", "surrogatepass") + b" ", np.uint8)
    for start in range(0, len(data), SLAB):
        part = _FOLD[data[start:start + SLAB + max(GRAMS) - 1]]
        end = part == 32
        for gram in GRAMS:
            hashes = substring_hashes(part, gram)[:SLAB]
            inner = np.zeros(len(hashes), bool)
            for i in range(1, gram - 1):
                inner |= end[i:i + len(hashes)]
            yield (hashes[~inner] % np.uint64(BUCKETS)).astype(np.int64)


def profile(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that a text has subwords in, and the share of its subwords in each."""
    counts = np.zeros(BUCKETS, np.int64)
    for part in subwords(text):
        counts += np.bincount(part, minlength=BUCKETS)
    at = np.flatnonzero(counts)
    return at, counts[at] / max(counts.sum(), 1)


@dataclass(frozen=True)
class LanguageModel:
    """Score of each subword bucket for each language, with the calibration."""

    languages: tuple[str, ...]
    scores: np.ndarray
    temperature: float
    threshold: float

    def logits(self, text: str) -> np.ndarray:
        total, count = np.zeros(len(self.languages)), 0
        for part in subwords(text):
            total += np.bincount(part, minlength=BUCKETS) @ self.scores if len(part) > BUCKETS else \
                self.scores[part].sum(axis=0, dtype=np.float64)
            count += len(part)
        return total / max(count, 1)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, calibrated probability, and whether the text is rejected."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        chances = softmax(self.logits(text) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] < self.threshold)


def softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def train(rows: list[tuple[str, np.ndarray, np.ndarray]], seed: int = 7) -> LanguageModel:
    """Fit embeddings and softmax on (language, buckets, shares) rows, one at a time.

    The last part of the rows is held back: on it the temperature is chosen
    that makes scores match the share of right answers best, and the score that
    a text must reach.
    """
    languages = tuple(sorted({language for language, _, _ in rows}))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), 1.0, 0.0)
    random = np.random.default_rng(seed)
    held = rows[:int(len(rows) * CALIBRATION_SHARE)]
    fitted = rows[len(held):]
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights = random.normal(0, 0.1, (DIMENSIONS, len(languages)))
    number = {language: i for i, language in enumerate(languages)}
    steps, step = EPOCHS * len(fitted), 0
    for _ in range(EPOCHS):
        for row in random.permutation(len(fitted)):
            language, at, shares = fitted[row]
            rate = 0.5 * (1 - step / steps)
            step += 1
            mean = shares @ embeddings[at]
            error = softmax(mean @ weights)
            error[number[language]] -= 1
            toward = weights @ error
            weights -= rate * np.outer(mean, error)
            embeddings[at] -= (rate * len(at) ** 0.5) * shares[:, None] * toward
    scores = (embeddings @ weights).astype(np.float32)
    temperature, threshold = 1.0, 0.0
    if held:
        logits = np.array([shares @ scores[at] for _, at, shares in held])
        truth = np.array([number[language] for language, _, _ in held])
        options = np.geomspace(0.1, 10, 41)
        loss = [-np.log(np.maximum(softmax(logits / t)[np.arange(len(held)), truth], 1e-12)).mean() for t in options]
        temperature = float(options[int(np.argmin(loss))])
        chances = softmax(logits / temperature)
        right = chances.argmax(axis=1) == truth
        if right.any():
            floor = np.quantile(chances.max(axis=1)[right], REJECTED_SHARE)
            # Never stricter than an even guess between two languages.
            threshold = float(min(floor, 0.5))
    return LanguageModel(languages, scores, temperature, threshold)


def fit(docs: DataFrame, usable: Column, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on labelled documents for which ``usable`` holds.

    Each language gives about ``per_language`` documents, chosen by a hash of
    doc_id, so the sample stays as small on any input. The executors reduce each
    text to its subword shares before it goes to the driver.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & usable)
    counts = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return train([])
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    sample = labelled.where(hash_unit("doc_id", F.lit("language sample")) < share[F.col("lang")])

    def reduce(batches):
        for batch in batches:
            kept = [profile(text) for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.array([at.astype("<i4").tobytes() for at, _ in kept], pa.binary()),
                 pa.array([shares.astype("<f4").tobytes() for _, shares in kept], pa.binary())],
                names=["doc_id", "lang", "at", "shares"])

    rows = (sample.select(F.col("doc_id").cast("long"), "lang", "text")
            .mapInArrow(reduce, "doc_id long, lang string, at binary, shares binary").collect())
    rows.sort(key=lambda row: (int(mixed(np.array([row["doc_id"] or 0], np.int64).astype(np.uint64))[0]),
                               row["lang"], bytes(row["at"])))
    return train([(row["lang"], np.frombuffer(row["at"], "<i4"), np.frombuffer(row["shares"], "<f4")) for row in rows])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text, from the text alone.

    Returns doc_id, lang_pred, score (calibrated probability) and rejected, row
    by row. A text that is null or holds no letter gets ``und``, score 0, and is
    rejected. Longer texts are read in slabs.
    """
    def run(batches):
        for batch in batches:
            found = [model.predict(text) for text in batch.column(1).to_pylist()]
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.string()), pa.array(columns[1], pa.float64()),
                 pa.array(columns[2], pa.bool_())], names=["doc_id", "lang_pred", "score", "rejected"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, lang_pred string, score double, rejected boolean"))


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose language the model does not reject, with their columns unchanged."""
    @F.pandas_udf("boolean")
    def kept(texts):
        return texts.map(lambda text: not model.predict(text)[2]).astype(bool)

    return docs.where(kept(F.col("text").cast("string")))
