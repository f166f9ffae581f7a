"""Bootstrap intervals of AUC that draw whole groups of rows.

Photos of one lesion record resemble each other, so resamples draw records, not
photos. How often a record counts in a resample is a Poisson draw of mean one,
keyed by record and resample: every task draws the same number for it without
seeing the others. Since AUC does not depend on the total count, this equals
drawing as many records as there are, up to terms that vanish with their number.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lesionkit.operators.ranking import range_runs

# Chance of at most 0, 1, 2... under a Poisson law of mean one.
POISSON_UP_TO = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


def times_drawn(groups: np.ndarray, resample: int) -> np.ndarray:
    """How often each group, given by a 64-bit hash, counts in a resample; resample 0 is the sample itself."""
    if resample == 0:
        return np.ones(len(groups))
    # Multipliers of a common 64-bit mixing function (splitmix64).
    h = groups.view(np.uint64) + np.uint64(resample) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    chance = ((h ^ (h >> np.uint64(31))) >> np.uint64(11)) / float(2**53)
    return np.searchsorted(POISSON_UP_TO, chance, side="right").astype(float)


def _run_sums(resamples: int):
    """Positives, negatives and pairs won inside one stretch of a run's scores, for every resample."""

    def sums(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("score", ascending=False)
        score, label = rows["score"].to_numpy(), rows["label"].to_numpy(dtype=float)
        starts = np.flatnonzero(np.r_[True, score[1:] != score[:-1]])
        groups, out = rows["group"].to_numpy(dtype=np.int64), []
        for i in range(resamples + 1):
            times = times_drawn(groups, i)
            pos = np.add.reduceat(times * label, starts)
            neg = np.add.reduceat(times * (1 - label), starts)
            out.append((i, pos.sum(), neg.sum(), (neg * (np.cumsum(pos) - pos / 2)).sum()))
        sums = pd.DataFrame(out, columns=["resample", "pos", "neg", "won"])
        return sums.assign(run_id=rows["run_id"].iloc[0], stretch=rows["stretch"].iloc[0])

    return sums


def resampled_auc(scores: DataFrame, resamples: int = 1000) -> DataFrame:
    """AUC of every run in every resample (0: the sample itself); null where a class is missing.

    ``scores`` holds run_id, group (a 64-bit hash), label and score. Each run's scores are cut into
    stretches that tasks sum up alone; positives of higher stretches are added after.
    """
    rows = range_runs(scores.select("run_id", "group", "label", "score"), ["run_id", "score"], "stretch")
    parts = rows.groupBy("run_id", "stretch").applyInPandas(
        _run_sums(resamples), "resample int, pos double, neg double, won double, run_id string, stretch int"
    )
    ordered = F.array_sort(F.collect_list(F.struct("stretch", "pos", "neg", "won")))
    # Stretches ascend with the score, so those before hold negatives that every positive beats.
    start = F.struct(F.lit(0.0).alias("neg"), F.lit(0.0).alias("won"))

    def add(s: Column, part: Column) -> Column:
        return F.struct((s.neg + part.neg).alias("neg"), (s.won + part.won + part.pos * s.neg).alias("won"))

    totals = parts.groupBy("run_id", "resample").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.aggregate(ordered, start, add, lambda s: s.won).alias("won")
    )
    pairs = F.col("pos") * F.col("neg")
    return totals.select("run_id", "resample", F.when(pairs > 0, F.col("won") / pairs).alias("auc"))


def auc_intervals(scores: DataFrame, baseline: str, resamples: int = 1000) -> DataFrame:
    """Each run's AUC and its lead over the baseline run, with 95% intervals over resamples."""
    auc = resampled_auc(scores, resamples)
    base = auc.filter(F.col("run_id") == baseline).select("resample", F.col("auc").alias("_base"))
    both = auc.join(base, "resample", "left").withColumn("delta", F.col("auc") - F.col("_base"))

    def summary(value: str) -> list[Column]:
        drawn = F.when(F.col("resample") > 0, F.col(value))
        return [
            F.max(F.when(F.col("resample") == 0, F.col(value))).alias(value),
            F.percentile(drawn, F.lit(0.025)).alias(f"{value}_low"),
            F.percentile(drawn, F.lit(0.975)).alias(f"{value}_high"),
        ]

    return both.groupBy("run_id").agg(*summary("auc"), *summary("delta"))
