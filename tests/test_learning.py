"""Template mining against a brute-force version; the predictor against held-out data."""

from collections import defaultdict

from pyspark.sql import functions as F

from logspend.operators import predictor as PR
from logspend.operators import templates as T
from logspend.operators.classify import classify
from logspend.plans import learning as LE
from logspend.plans.classification import verdicts_of
from tests.conftest import data_dir


def _brute(rows, rounds, split_values):
    """The same refinement in plain Python over (seq, src, words) rows."""
    def variability(groups):
        var = defaultdict(lambda: defaultdict(set))
        for seq, g in groups.items():
            for i, w in enumerate(words[seq]):
                var[g][i].add(w)
        return {g: {i: len(v) for i, v in pos.items()} for g, pos in var.items()}

    def template(seq, v):
        return " ".join(w if v.get(i, 0) <= 1 else T.WILDCARD for i, w in enumerate(words[seq]))

    words = {seq: w for seq, _, w in rows}
    src = {seq: s for seq, s, _ in rows}
    groups = {seq: (s, len(w), w[0]) for seq, s, w in rows}
    var = variability(groups)
    tmpl = {seq: template(seq, var[groups[seq]]) for seq in words}
    for _ in range(rounds):
        # Positions are part of the split key, so keep them apart from the words themselves.
        split = {seq: tuple((i, w) for i, w in enumerate(words[seq])
                            if 1 < var[groups[seq]].get(i, 0) <= split_values) for seq in words}
        groups = {seq: (src[seq], tmpl[seq], split[seq]) for seq in words}
        var = variability(groups)
        tmpl = {seq: template(seq, var[groups[seq]]) for seq in words}
    return tmpl


def test_templates_match_brute_force(spark):
    v = verdicts_of(spark, data_dir("sf0.001"), keep_work=True)
    mined = T.mine_templates(v).select("seq", "template").collect()
    free = v.filter(F.col("dup_key").isNull())
    words = free.select("seq", "src", F.split(F.trim(T.mask(T.message_of(free))), r"\s+").alias("w")).collect()
    want = _brute([(r["seq"], r["src"], list(r["w"])) for r in words], T.REFINE_ROUNDS, T.SPLIT_VALUES)
    got = {r["seq"]: r["template"] for r in mined}
    assert got == want


def test_missing_word_counts_as_a_value(spark):
    # Made-up lines: the last word takes five values, one of them empty behind a tab.
    rows = [(n, f"job done\t{word}") for n, word in enumerate(["", "red", "blue", "green", "black"])]
    mined = T.mine_templates(classify(spark.createDataFrame(rows, "seq long, raw string"), keep_work=True))
    assert {row["template"] for row in mined.collect()} == {"job done <*>"}


def test_template_costs_add_up(spark):
    folder = data_dir("sf0.01")
    costs = LE.template_mining(spark, folder)
    free = verdicts_of(spark, folder).filter(F.col("dup_key").isNull())
    total = free.agg(F.count("*"), F.sum("raw_bytes")).first()
    agg = costs.agg(F.sum("lines"), F.sum("bytes")).first()
    assert (agg[0], agg[1]) == (total[0], total[1])
    assert costs.filter(F.col("template").contains(T.WILDCARD)).count() > 0


def test_predictor_beats_guessing(spark):
    # Made-up events: errors are mostly queried, the rest mostly not; every path is another one.
    rows = [(n, "ERROR" if n % 3 == 0 else "INFO", "app", "pay", "site-a", "none", f"/p{n}/x", None, 10,
             None if n % 50 == 7 else (n % 3 == 0) != (n % 11 == 0)) for n in range(3000)]
    events = spark.createDataFrame(rows, "event_id long, level string, kind string, service string, site string, "
                                         "compliance string, http_target string, dup_key string, duration_ms long, "
                                         "ever_queried boolean")
    q = PR.held_out_quality(PR.fit_and_score(events)).first()
    assert q["accuracy"] > 0.85 > q["baseline_accuracy"] + 0.1


def test_predictor_scores_every_event(spark):
    scored = LE.queried_predictor(spark, data_dir("sf0.1"))
    q = PR.held_out_quality(scored).first()
    assert q["events"] > 100
    assert q["accuracy"] >= q["baseline_accuracy"]
    n = spark.read.parquet(f"{data_dir('sf0.1')}/tagged_events.parquet").count()
    assert scored.count() == n
