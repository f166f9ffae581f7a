"""Classifiers over pooled image embeddings plus metadata features.

Image networks stay outside: their pooled embeddings are an input column.
On top of them a class-weighted logistic head is fitted by Newton steps: each
step is one distributed pass in which every partition sums its gradient and
Hessian (numpy inside ``mapInArrow``) and a JVM vector aggregate adds the
partials, so only one small vector per step reaches the driver. Other
classifiers whose logits have derivatives take the same steps, such as the
affine fusion of ``lesionkit.operators.affine``. Late fusion of image and
metadata vectors is an array expression that joins them end to end.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lesionkit.session import checkpoint_root, ship_package

NEUTRAL_SCORE = 0.5
# Rows whose derivatives a task holds at once, and groups in which partitions' sums are added.
DERIVED_ROWS, SUM_GROUPS = 2048, 32


def photo_embeddings(embeddings: DataFrame, backbone: str) -> DataFrame:
    """One row per photo that has an embedding of a backbone, null where a NaN makes it useless.

    Rows are already dealt out by photo, so that a join with photos needn't move them again.
    """
    emb = embeddings.filter(F.col("backbone") == backbone).dropDuplicates(["photo_id"])
    has_nan = F.exists("embedding", lambda x: F.isnan(x))
    return emb.select("photo_id", F.when(~has_nan, F.col("embedding")).alias("embedding"))


def usable_embeddings(embeddings: DataFrame, backbone: str) -> DataFrame:
    """One embedding per photo of a backbone, dropping null or NaN-holding vectors."""
    return photo_embeddings(embeddings, backbone).filter(F.col("embedding").isNotNull())


def assemble_examples(labelled: DataFrame, embeddings: DataFrame, backbone: str = "effnet_b") -> DataFrame:
    """Labelled photos lined up with their usable embedding, one row per example."""
    emb = usable_embeddings(embeddings, backbone)
    return labelled.select("photo_id", "record_id", "label").join(emb, "photo_id")


def as_doubles(col: str | Column) -> Column:
    """An array column widened to double elements."""
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(c, lambda x: x.cast("double"))


def fuse_concat(parts: list[str | Column]) -> Column:
    """Late fusion: arrays joined end to end as doubles."""
    return F.concat(*[as_doubles(p) for p in parts])


def class_weight(sizes: dict[int, int], label: Column, total: float = 2.0) -> Column:
    """The weight 1/n_c of a row's class, scaled to sum to ``total`` over the classes in ``sizes``."""
    weight, inverse = F.lit(None).cast("double"), sum(1.0 / n for n in sizes.values())
    for c, n in sizes.items():
        weight = F.when(label == c, total / n / inverse).otherwise(weight)
    return weight


def class_weight_column(train: DataFrame, label: str = "label", total: float = 2.0) -> DataFrame:
    """Per-class weights 1/n_c scaled to sum to ``total`` over present classes, as (label, class_weight)."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    inv = counts.withColumn("_inv", F.lit(1.0) / F.col("_n"))
    s = F.sum("_inv").over(Window.partitionBy())
    return inv.select(label, (F.col("_inv") / s * F.lit(total)).alias("class_weight"))


def soft_rows(df: DataFrame, label: str = "label", weight: str = "weight", smoothing: float = 0.0) -> DataFrame:
    """Turn a (possibly smoothed or mixed) label into weighted hard rows.

    A target t' = t (1 - s) + s / 2 becomes a label-1 row weighted t' and a
    label-0 row weighted 1 - t', which gives the same log-loss.
    """
    t = F.col(label).cast("double") * F.lit(1.0 - smoothing) + F.lit(smoothing / 2.0)
    parts = F.array(*[F.struct(F.lit(y).alias("y"), (F.col(weight) * w).alias("w")) for y, w in ((1.0, t), (0.0, F.lit(1.0) - t))])
    rows = df.withColumn("_part", F.explode(parts)).withColumns({"_y": F.col("_part.y"), weight: F.col("_part.w")})
    return rows.drop("_part").filter(F.col(weight) > 0)


def soft_targets(
    df: DataFrame, sizes: dict[int, int], label: str = "label", weight: str = "weight", smoothing: float = 0.0
) -> DataFrame:
    """The rows of ``soft_rows`` at their classes' weights, with the two of an example as one.

    ``_y`` is the part of an example's weight that label 1 has. Derivatives and loss are
    the same as those of the two rows, for half the work.
    """
    t = F.col(label).cast("double") * F.lit(1.0 - smoothing) + F.lit(smoothing / 2.0)
    one, zero = (F.coalesce(part * class_weight(sizes, F.lit(y)), F.lit(0.0)) for y, part in ((1, t), (0, F.lit(1.0) - t)))
    rows = df.withColumns({"_y": F.try_divide(one, one + zero), weight: F.col(weight) * (one + zero)})
    return rows.filter(F.col(weight) > 0)


def soft_weights(label: np.ndarray, sizes: dict[int, int], smoothing: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """``_y`` and weight of ``soft_targets`` for an array of labels."""
    t = label * (1.0 - smoothing) + smoothing / 2.0
    inverse = sum(1.0 / n for n in sizes.values())
    zero, one = (part * (2.0 / sizes[c] / inverse if c in sizes else 0.0) for c, part in ((0, 1.0 - t), (1, t)))
    weight = one + zero
    return np.divide(one, weight, out=np.zeros_like(weight), where=weight > 0), weight


def solver_rows(
    train: DataFrame,
    features: str = "features",
    label: str = "label",
    weight: str = "weight",
    smoothing: float = 0.0,
    by: list[str] | None = None,
) -> DataFrame:
    """Weighted hard rows with a vector column, checkpointed for the solver.

    The solver makes one distributed pass per iteration, so its input is
    checkpointed: iterations then read the materialised rows instead of
    recomputing the plan that produced them.
    """
    checkpoint_root(train.sparkSession)
    keep = list(by or [])
    return (
        soft_rows(train, label, weight, smoothing)
        .select(*keep, array_to_vector(features).alias("_x"), "_y", weight)
        .checkpoint()
    )


def fit_solver_rows(rows: DataFrame, weight: str = "weight", max_iter: int = 100, reg: float = 0.0) -> LogisticRegressionModel:
    """Fit the logistic head on rows prepared by ``solver_rows``."""
    lr = LogisticRegression(
        featuresCol="_x", labelCol="_y", weightCol=weight, maxIter=max_iter, regParam=reg, tol=1e-9, standardization=True
    )
    return lr.fit(rows)


def fit_head(
    train: DataFrame,
    features: str = "features",
    label: str = "label",
    weight: str = "weight",
    smoothing: float = 0.0,
    max_iter: int = 100,
    reg: float = 0.0,
) -> LogisticRegressionModel:
    """Fit a weighted logistic head on an array feature column with MLlib's solver."""
    rows = solver_rows(train, features, label, weight, smoothing)
    return fit_solver_rows(rows, weight, max_iter, reg)


def head_of(model: LogisticRegressionModel) -> "LinearHead":
    """The coefficients of a fitted MLlib logistic model as a head."""
    return LinearHead(model.coefficients.toArray().tolist(), float(model.intercept))


@dataclass
class LinearHead:
    """A fitted logistic head: coefficients on the raw features and an intercept."""

    coef: list[float]
    intercept: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Each row's logit."""
        return rows @ np.array(self.coef) + self.intercept

    @property
    def width(self) -> int:
        return len(self.coef)

    def to_json(self) -> str:
        return json.dumps({"coef": list(map(float, self.coef)), "intercept": float(self.intercept)})

    @classmethod
    def from_json(cls, text: str) -> "LinearHead":
        d = json.loads(text)
        return cls(d["coef"], d["intercept"])


def read_examples(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, label and weight of (x, _y, weight) rows."""
    column = lambda name: batch.column(name).to_numpy(zero_copy_only=False).astype(np.float64)
    x = batch.column("x").flatten().to_numpy(zero_copy_only=False)
    return x.reshape(batch.num_rows, -1).astype(np.float64), column("_y"), column("weight")


def _newton_partials(logits: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], size: int, read: Callable, step: int):
    """Per-partition loss, weight, gradient and Hessian sums of the weighted log-loss.

    ``logits`` gives each row's logit and its derivatives by the ``size``
    parameters. For logits that aren't linear in them the Hessian leaves out
    second derivatives, which keeps it positive. Runs inside ``mapInArrow``: ``read``
    gives the examples of ``step`` rows at a time, and each partition emits one row
    holding its sums flattened into one vector.
    """

    def run(batches):
        g = np.zeros(size)
        h = np.zeros((size, size))
        loss = 0.0
        wsum = 0.0
        for batch in batches:
            for low in range(0, batch.num_rows, step):
                x, y, w = read(batch.slice(low, step))
                z, by = logits(x)
                p = np.clip(0.5 * (1.0 + np.tanh(0.5 * z)), 1e-12, 1 - 1e-12)
                g += by.T @ (w * (p - y))
                # A product of a matrix with itself takes half the work of one with another.
                by *= np.sqrt(w * p * (1 - p))[:, None]
                h += by.T @ by
                loss -= float(np.sum(w * (y * np.log(p) + (1 - y) * np.log(1 - p))))
                wsum += float(w.sum())
        sums = pa.array(np.concatenate([[loss, wsum], g, h.ravel()]))
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(sums)], sums)], names=["sums"])

    return run


def _sum_partials(df: DataFrame, fn) -> np.ndarray:
    """The sum of all partitions' vectors, added up in groups of partitions first."""
    from pyspark.ml.stat import Summarizer

    added = lambda v: Summarizer.metrics("sum").summary(v)
    partial = df.mapInArrow(fn, "sums array<double>").select(array_to_vector("sums").alias("v"), (F.spark_partition_id() % SUM_GROUPS).alias("g"))
    grouped = partial.groupBy("g").agg(added(F.col("v")).alias("s")).select(F.col("s.sum").alias("v"))
    return grouped.select(added(grouped.v).alias("s")).first()["s"]["sum"].toArray()


def feature_scaling(rows: DataFrame, features: str, weight: str) -> tuple[np.ndarray, np.ndarray]:
    """Weighted mean and deviation of each feature (deviation 1 where it is 0), one aggregate."""
    from pyspark.ml.stat import Summarizer

    vec = rows.select(array_to_vector(features).alias("v"), F.col(weight).alias("w"))
    stats = vec.select(Summarizer.metrics("mean", "variance").summary(vec.v, vec.w).alias("s")).first()["s"]
    mean = stats["mean"].toArray()
    sd = np.sqrt(stats["variance"].toArray())
    return mean, np.where(sd > 0, sd, 1.0)


@dataclass
class Examples:
    """Rows that hold up to ``each`` training examples, and what reads features, labels and weights from them in a task."""

    rows: DataFrame
    read: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]] = read_examples
    each: int = 1


def descend(
    examples: DataFrame | Examples, logits: Callable, values: np.ndarray, penalty: np.ndarray, rate: float = 1.0, mixture: np.ndarray | None = None
) -> tuple[np.ndarray, float]:
    """Parameters after ``rate`` of a Newton step on ``Examples`` or (x, _y, weight) rows, and the mean loss before it.

    The step lowers the mean loss plus ``penalty`` times half the squares of the parameters.
    With a ``mixture``, ``logits`` gives fewer terms than there are parameters, and the
    derivatives are ``terms @ mixture``. Only the terms are multiplied row by row.
    """
    if isinstance(examples, DataFrame):
        examples = Examples(examples)
    ship_package(examples.rows.sparkSession)
    d = len(values) if mixture is None else len(mixture)
    step = max(1, DERIVED_ROWS // examples.each)
    sums = _sum_partials(examples.rows, _newton_partials(logits, d, examples.read, step))
    loss, wsum = sums[0], max(sums[1], 1.0)
    g, h = sums[2 : 2 + d], sums[2 + d :].reshape(d, d)
    if mixture is not None:
        g, h = g @ mixture, mixture.T @ h @ mixture
    g, h = g + wsum * penalty * values, h + wsum * np.diag(penalty)
    return values - rate * np.linalg.lstsq(h, g, rcond=None)[0], loss / max(sums[1], 1e-12)


@dataclass
class NewtonHead:
    """A logistic head in training: an intercept and coefficients on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    beta: np.ndarray

    @classmethod
    def start(cls, mean: np.ndarray, scale: np.ndarray) -> "NewtonHead":
        return cls(mean, scale, np.zeros(len(mean) + 1))

    def logits(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        by = np.hstack([np.ones((len(x), 1)), (x - self.mean) / self.scale])
        return by @ self.beta, by

    def step(self, rows: DataFrame | Examples, rate: float = 1.0, ridge: float = 0.005) -> tuple["NewtonHead", float]:
        """The head after ``rate`` of a Newton step on (x, _y, weight) rows, and the loss before it."""
        penalty = ridge * np.r_[0.0, np.ones(len(self.mean))]
        beta, loss = descend(rows, self.logits, self.beta, penalty, rate)
        return NewtonHead(self.mean, self.scale, beta), loss

    def plain(self) -> LinearHead:
        """The same head on the raw features."""
        coef = self.beta[1:] / self.scale
        return LinearHead(coef.tolist(), float(self.beta[0] - np.sum(coef * self.mean)))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return self.plain().scores(rows)

    @property
    def width(self) -> int:
        return len(self.mean)

    def to_json(self) -> str:
        return self.plain().to_json()


def probabilities(heads: list, features: str) -> Column:
    """What each of the ``heads`` gives as a row's melanoma probability, as an array.

    Rows without features, or with a NaN among them, get 0.5.
    """

    @F.pandas_udf("array<double>")
    def score(rows: pd.Series) -> pd.Series:
        usable = rows.notna()
        out = np.full((len(rows), len(heads)), NEUTRAL_SCORE)
        if usable.any():
            x = np.stack(rows[usable]).astype(np.float64)
            out[usable] = np.stack([0.5 * (1.0 + np.tanh(0.5 * h.scores(x))) for h in heads], axis=1)
        return pd.Series(list(np.where(np.isnan(out), NEUTRAL_SCORE, out)))

    return score(features)


def score_head(head, df: DataFrame, features: str = "features", out: str = "score") -> DataFrame:
    """Probability of every row; rows without usable features score 0.5."""
    ship_package(df.sparkSession)
    return df.withColumn(out, probabilities([head], features)[0])
