"""Jobs that learn from the data: message templates and the queried-event predictor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logspend.operators import predictor as PR
from logspend.operators import templates as T
from logspend.plans.classification import verdicts_of
from logspend.plans.tables import read_table


def template_mining(spark: SparkSession, folder: str) -> DataFrame:
    """Costliest families of free-form lines (no repeat signature), by mined template."""
    return T.template_costs(T.mine_templates(verdicts_of(spark, folder, keep_work=True)))


def queried_predictor(spark: SparkSession, folder: str) -> DataFrame:
    """Every structured event scored for being queried, with its suggested lane."""
    return PR.fit_and_score(read_table(spark, folder, "tagged_events"))
