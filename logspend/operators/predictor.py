"""Which structured events will anyone query? A model learned from the ``ever_queried`` label.

Events with a label are split by a hash of their id into a training part
and a held-out part; a logistic regression over hashed event fields is
fitted with Spark ML (distributed tree aggregation), then every event gets a
score. Hashing needs no list of the values, however many paths there are. Events scored below the threshold are candidates for the cold lane.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ("level", "kind", "service", "site", "compliance", "target_root", "has_key", "duration_band")
HELD_OUT_BUCKETS = 5  # one in five labelled events is held out
COLD_BELOW = 0.5
HASHED_FEATURES = 1 << 14


def split_of(event_id: Column) -> Column:
    """train or test, by a hash of the id: the same on every run and partitioning."""
    bucket = F.pmod(F.xxhash64(event_id.cast("string")), F.lit(HELD_OUT_BUCKETS))
    return F.when(bucket == 0, "test").otherwise("train")


def features(events: DataFrame) -> DataFrame:
    """Categorical event fields as strings; a missing or empty value is its own category."""
    dur = F.col("duration_ms")
    band = (F.when(dur.isNull(), "none").when(dur <= 100, "fast").when(dur <= 2000, "normal")
            .otherwise("slow"))
    root = F.regexp_extract(F.coalesce(F.col("http_target"), F.lit("")), r"^(/[^/?]*)", 1)
    cols = {
        "level": F.col("level"), "kind": F.col("kind"), "service": F.col("service"), "site": F.col("site"),
        "compliance": F.col("compliance"), "target_root": root,
        "has_key": F.col("dup_key").isNotNull().cast("string"), "duration_band": band,
    }
    return events.select(
        "event_id", F.col("ever_queried").alias("label_bool"),
        *[F.coalesce(F.nullif(c.cast("string"), F.lit("")), F.lit("(none)")).alias(n) for n, c in cols.items()],
        split_of(F.col("event_id")).alias("split"))


def fit_and_score(events: DataFrame, threshold: float = COLD_BELOW) -> DataFrame:
    """Score every event: event_id, split, label, score, predicted, lane (hot or cold)."""
    df = features(events)
    df = df.withColumn("split", F.when(F.col("label_bool").isNull(), "unlabelled").otherwise(F.col("split"))) \
        .withColumn("label", F.col("label_bool").cast("double"))
    df = FeatureHasher(inputCols=CATEGORICAL, outputCol="features", numFeatures=HASHED_FEATURES).transform(df)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    scored = model.fit(df.filter(F.col("split") == "train")).transform(df)
    score = vector_to_array(F.col("probability"))[1]
    return scored.select("event_id", "split", F.col("label_bool").alias("label"), score.alias("score"),
                         (score >= threshold).alias("predicted"),
                         F.when(score >= threshold, "hot").otherwise("cold").alias("lane"))


def held_out_quality(scored: DataFrame) -> DataFrame:
    """Accuracy on the held-out part, and the accuracy of always guessing the commoner label."""
    test = scored.filter(F.col("split") == "test")
    return test.agg(
        F.count(F.lit(1)).alias("events"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
        F.greatest(F.avg(F.col("label").cast("double")), 1 - F.avg(F.col("label").cast("double")))
        .alias("baseline_accuracy"))
