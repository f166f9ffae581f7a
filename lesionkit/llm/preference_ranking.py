"""Quality scores learned from preference pairs.

A Bradley-Terry model says that one document is preferred to another with a
chance that depends on the difference of their scores. Scores are linear in
text statistics, so the weights follow from a logistic loss on differences
of statistics between good and poor documents. A quantile of the scores then
sets the threshold: as many documents fall below it as were labelled poor.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lesionkit.llm.quality_rules import FEATURES, text_statistics, where_computed
from lesionkit.operators.models import descend, feature_scaling
from lesionkit.operators.ranking import range_runs
from lesionkit.operators.sampling import deal_to_pools, number_by_label
from lesionkit.session import checkpoint_root, ship_package

# Documents of the other label that each labelled document is compared with.
PARTNERS = 5


@dataclass(frozen=True)
class QualityModel:
    """score = weights . (roots of the statistics, statistics) - threshold; good ones lie above 0."""

    weights: tuple[float, ...]
    threshold: float

    def score(self) -> Column:
        """The score as a number from 0 to 1; 0.5 lies on the threshold."""
        inputs = [*map(F.sqrt, FEATURES), *map(F.col, FEATURES)]
        terms = [value * weight for value, weight in zip(inputs, self.weights)]
        return 1 / (1 + F.exp(F.lit(self.threshold) - reduce(lambda a, b: a + b, terms)))


def pair_up(pool: pa.Table) -> pa.Table:
    """Differences ``x`` of statistics between good and poor documents of a pool, ``PARTNERS`` at random for each document."""
    good = pool.column("_label").to_numpy() == 1
    values = pool.column("x").combine_chunks().flatten().to_numpy().reshape(len(good), -1)
    draw = np.random.default_rng(5)
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    better, worse = (
        np.r_[np.repeat(better, PARTNERS), draw.choice(better, PARTNERS * len(worse))],
        np.r_[draw.choice(worse, PARTNERS * len(better)), np.repeat(worse, PARTNERS)],
    )
    difference = values[better] - values[worse]
    ends = np.arange(len(difference) + 1, dtype=np.int32) * values.shape[1]
    return pa.table({"x": pa.ListArray.from_arrays(pa.array(ends), pa.array(difference.ravel()))})


def fit_pairs(pairs: DataFrame, scale: np.ndarray, penalty: float = 1e-5, steps: int = 30) -> np.ndarray:
    """Weights that minimise the logistic loss of the differences ``x`` in units of ``scale``, by Newton steps."""
    rows = pairs.select("x", F.lit(1.0).alias("_y"), F.lit(1.0).alias("weight"))
    weights = np.zeros(len(scale))
    for _ in range(steps):
        before = weights
        weights, _ = descend(rows, lambda x: (x / scale @ before, x / scale), before, np.full(len(scale), penalty))
        if np.abs(weights - before).max() < 1e-6:
            break
    return weights / scale


def quantile(rows: DataFrame, column: str, share: float) -> float:
    """The value below which ``share`` of the rows lie, between the two nearest ones, from exact ranks."""
    runs = range_runs(rows.select(column), [column])
    sizes = runs.groupBy("_run").count().orderBy("_run").collect()
    last = sum(r["count"] for r in sizes) - 1

    def ranked(rank: int) -> float:
        for r in sizes:
            if rank < r["count"]:
                return runs.where(F.col("_run") == r["_run"]).orderBy(column).offset(rank).first()[column]
            rank -= r["count"]

    low, part = divmod(share * last, 1.0)
    return (1.0 - part) * ranked(int(low)) + part * ranked(min(int(low) + 1, last))


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text") -> QualityModel:
    """Learn from all labelled documents, each paired at random with some of the other label.

    Statistics are joined to the labels, so that no text is moved. Without documents
    of both labels, every document gets the score 0.5.
    """
    ship_package(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    marked = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL")
    marked = marked.select("doc_id", (F.col("quality") == 1).cast("int").alias("_label")).distinct()
    known = where_computed(text_statistics(docs.select("doc_id", text), text), "n_words > 0").select("doc_id", *FEATURES)
    inputs = F.array(*map(F.sqrt, FEATURES), *map(F.col, FEATURES))
    table = known.join(marked, "doc_id").select("doc_id", "_label", inputs.alias("x")).checkpoint()
    placed, sizes = number_by_label(table, "doc_id", "_label")
    if len(sizes) < 2:
        return QualityModel((0.0,) * 2 * len(FEATURES), 0.0)
    scale = feature_scaling(table.withColumn("weight", F.lit(1.0)), "x", "weight")[1]
    pools = deal_to_pools(placed, sizes, "_label").select("pool", "place", "_label", "x")
    pairs = pools.groupBy("pool").applyInArrow(lambda pool: pair_up(pool.sort_by([("_label", "ascending"), ("place", "ascending")])), "x array<double>").checkpoint()
    weights = fit_pairs(pairs, scale)
    score = sum((F.col("x")[k] * float(w) for k, w in enumerate(weights)), F.lit(0.0))
    threshold = quantile(table.select(score.alias("score")), "score", sizes[0] / sum(sizes.values()))
    return QualityModel(tuple(map(float, weights)), threshold)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with score (0 to 1, higher is better) and predicted (1 from 0.5 on).

    Null and empty texts are scored like any other, with all statistics 0.
    Every row stays; columns of these names are replaced.
    """
    df = text_statistics(docs, text).withColumn("score", model.score())
    df = df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    return df.select(*[c for c in docs.columns if c not in ("score", "predicted")], "score", "predicted")
