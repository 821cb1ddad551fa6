"""Mix sources to target weights by Poisson resampling, using only DataFrame operations."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperpulse.functions.arrays import evaluate_once
from paperpulse.llm.rows import (
    select_with_passthrough,
    join_salted,
    restore_passthrough,
    row_key,
    text_or_empty,
    deterministic_uniform,
)
from paperpulse.operators.sizing import repartition_for_fan_out, get_shuffle_partitions
from paperpulse.sources.workspace import materialize

MAX_BROADCAST_SOURCES = 100_000
_COPIES_PER_RUN = 64


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample each source to its target proportion, then shuffle the result.

    Proportions are measured by ``size``, which defaults to the text length in bytes. ``weights``
    are normalised to sum to 1 over the sources present, and unlisted sources are excluded. By
    default, a source's weight is its size to the power ``1 / temperature``. The expected output
    size is ``epochs`` times the input size: each document's copy count is Poisson-distributed,
    with its source's sampling rate as the mean.

    Returns one row per copy, sorted by ``shuffle_key``. Adds or overwrites ``shuffle_key``,
    ``copy`` (zero-based), ``target_weight`` and ``rate``. Random draws and ordering depend only on
    ``seed``, ids and texts, so duplicate rows get identical draws and null ids are treated like
    any other id. A null source forms its own group, null text is treated as empty, and sources of
    size 0 are excluded. Empty input produces empty output.
    """
    if temperature <= 0 or not all(
        0 <= x < math.inf for x in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "The temperature must be positive, and weights and epochs at least 0"
        )
    size = F.octet_length(text_or_empty()) if size is None else size
    rates = _source_rates(docs, weights, temperature, epochs, size)
    n_sources, max_rate = rates.select(F.count("*"), F.max("rate")).first()

    df = select_with_passthrough(
        docs, source=F.xxhash64("source"), seed=F.xxhash64(F.lit(seed), row_key())
    )
    if n_sources <= MAX_BROADCAST_SOURCES:
        df = df.join(F.broadcast(rates), "source")
    else:
        df = join_salted(df, rates, "source", "seed")
    n_copies = poisson_quantile(deterministic_uniform(F.col("seed")), F.col("rate"))
    df = df.withColumn("copies", evaluate_once(n_copies)).filter("copies > 0")

    last_idx = F.col("copies") - 1
    runs = df.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last_idx, F.lit(_COPIES_PER_RUN)))
    )
    if n_sources and max_rate > _COPIES_PER_RUN:
        # Repartition to avoid skew: a small, heavily upsampled source may span only a few tasks.
        is_high_rate = F.col("rate") > _COPIES_PER_RUN
        runs = runs.filter(~is_high_rate).unionByName(
            repartition_for_fan_out(runs.filter(is_high_rate), "seed", "first")
        )
    copy_indices = F.sequence(
        "first", F.least(F.col("first") + (_COPIES_PER_RUN - 1), last_idx)
    )
    copies = runs.withColumn("copy", F.explode(copy_indices))
    return _sort_by_key(
        restore_passthrough(
            copies,
            copy=F.col("copy"),
            target_weight=F.col("target_weight"),
            rate=F.col("rate"),
            shuffle_key=deterministic_uniform(F.col("seed"), F.col("copy")),
        )
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF is at least ``probability``.

    Probability masses are summed relative to the count ten standard deviations below the mean.
    This avoids ``exp(-mean)``, which underflows for large means. The truncated tail mass is below
    1e-20.
    """
    half_width = 10 * F.sqrt(mean) + 20
    min_count = F.greatest(F.floor(mean - half_width), F.lit(0))
    counts = F.sequence(min_count + 1, F.ceil(mean + half_width))

    def accumulate_mass(target: Column) -> Column:
        def merge(acc: Column, count: Column) -> Column:
            mass = acc["mass"] * mean / count
            return F.struct(
                mass.alias("mass"),
                (acc["total"] + mass).alias("total"),
                acc["target"].alias("target"),
                F.when(acc["total"] < acc["target"], count)
                .otherwise(acc["at"])
                .alias("at"),
            )

        one = F.lit(1.0)
        initial = F.struct(
            one.alias("mass"),
            one.alias("total"),
            target.alias("target"),
            min_count.alias("at"),
        )
        return F.aggregate(counts, initial, merge)

    return accumulate_mass(probability * accumulate_mass(F.lit(0.0))["total"])["at"]


def _source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
    size: Column,
) -> DataFrame:
    """Return ``target_weight`` and ``rate`` for each included source, keyed by ``source`` hash."""
    sizes = (
        docs.groupBy("source")
        .agg(F.sum(size).cast("double").alias("size"))
        .filter("size > 0")
    )
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _configured_weight(weights)
    )
    sizes = materialize(
        sizes.select(
            F.xxhash64("source").alias("source"), "size", weight.alias("weight")
        )
    )
    total_size, total_weight = sizes.select(F.sum("size"), F.sum("weight")).first()
    target_weight = F.col("weight") / (total_weight or 1.0)
    rate = target_weight * (epochs * (total_size or 0.0)) / F.col("size")
    return sizes.filter("weight > 0").select(
        "source", target_weight.alias("target_weight"), rate.alias("rate")
    )


def _configured_weight(weights: Mapping[str | None, float]) -> Column:
    names = [name for name in weights if name is not None]
    weight_map = F.map_from_arrays(
        F.lit(names).cast("array<string>"),
        F.lit([float(weights[name]) for name in names]).cast("array<double>"),
    )
    source = F.col("source")
    null_weight = float(weights.get(None, 0))
    return F.when(source.isNull(), null_weight).otherwise(
        F.try_element_at(weight_map, source)
    )


def _sort_by_key(copies: DataFrame) -> DataFrame:
    """Sort globally by ``shuffle_key``. Keys are uniform, so range bounds need no sampling pass."""
    n_partitions = get_shuffle_partitions(copies.sparkSession)
    partition_id = F.floor(F.col("shuffle_key") * n_partitions).cast("int")
    return copies.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )
