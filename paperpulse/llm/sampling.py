"""Draw training samples whose size does not grow with the corpus."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperpulse.llm.rows import deterministic_uniform
from paperpulse.sources.workspace import materialize

MAX_LABELS = 1_000
_TIERS_PER_DOUBLING = 16


def bounded_sample(
    examples: DataFrame, label_col: str, cost: Column, budget: int
) -> DataFrame:
    """Draw a deterministic stratified sample of rows, splitting a cost ``budget`` evenly by label.

    Rows are hashed into tiers of geometrically increasing size. For each label, tiers are selected
    smallest first while they fit its budget. The first tier, which holds about one distinct row,
    is always selected so that every label is represented. Rows with a null label are excluded.
    """
    uniform = deterministic_uniform(*map(F.col, examples.columns))
    tiered = examples.filter(F.col(label_col).isNotNull()).withColumn(
        "tier", F.floor(F.log2(uniform) * _TIERS_PER_DOUBLING)
    )
    tier_costs = materialize(
        tiered.groupBy(label_col, "tier").agg(F.sum(cost).alias("cost"))
    )
    num_labels = tier_costs.select(label_col).distinct().count()
    if num_labels > MAX_LABELS:
        raise ValueError(
            f"{label_col} has {num_labels} values; a model takes at most {MAX_LABELS}"
        )
    tier_window = Window.partitionBy(label_col).orderBy("tier")
    within_budget = F.sum("cost").over(tier_window) * num_labels <= budget
    cutoffs = (
        tier_costs.withColumn(
            "is_taken", within_budget | (F.row_number().over(tier_window) == 1)
        )
        .filter("is_taken")
        .groupBy(label_col)
        .agg(F.max("tier").alias("last_tier"))
    )
    return (
        tiered.join(F.broadcast(cutoffs), label_col)
        .filter("tier <= last_tier")
        .select(examples.columns)
    )
