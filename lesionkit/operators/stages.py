"""Fitted features and classifiers as Spark ML stages, so that one ``PipelineModel`` holds both.

A saved pipeline reloads with ``PipelineModel.load`` alone and can stand among
Spark's own stages. Small settings are parameters of a stage; vocabularies, which
grow with the data, are a table in the stage's folder.
"""

from __future__ import annotations

import json

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lesionkit.operators.affine import AffineHead
from lesionkit.operators.features import FittedFeatures, ordinal_vector
from lesionkit.operators.models import LinearHead, as_doubles, score_head

HEADS = {"linear": LinearHead, "affine": AffineHead}


class MetadataFeatures(Transformer, MLReadable, MLWritable):
    """Adds ``features``: category codes, then imputed numbers, all standardised as fitted."""

    numeric = Param(Params._dummy(), "numeric", "numeric columns", TypeConverters.toListString)
    categories = Param(Params._dummy(), "categories", "categorical columns", TypeConverters.toListString)

    def __init__(self, fitted: FittedFeatures | None = None, numeric: list[str] = (), categories: list[str] = ()):
        super().__init__()
        self.fitted = fitted
        self._set(numeric=list(numeric), categories=list(categories))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return ordinal_vector(dataset, self.fitted, self.getOrDefault("numeric"), self.getOrDefault("categories"))

    def write(self) -> MLWriter:
        return _FeaturesWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _FeaturesReader(cls)


class _FeaturesWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.fitted.state_table().write.parquet(f"{path}/state")


class _FeaturesReader(DefaultParamsReader):
    def load(self, path: str) -> MetadataFeatures:
        stage = super().load(path)
        stage.fitted = FittedFeatures.from_state_table(self.sparkSession.read.parquet(f"{path}/state"))
        return stage


class MelanomaClassifier(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds score, threshold and pred from the columns ``embedding`` and ``features``.

    Rows whose embedding is null or holds a NaN score 0.5. The class list, the
    names of the features and their number are kept with the classifier.
    """

    kind = Param(Params._dummy(), "kind", "linear or affine", TypeConverters.toString)
    weights = Param(Params._dummy(), "weights", "the fitted head as JSON", TypeConverters.toString)
    threshold = Param(Params._dummy(), "threshold", "smallest score that predicts melanoma", TypeConverters.toFloat)
    classes = Param(Params._dummy(), "classes", "labels that the classifier knows", TypeConverters.toListInt)
    inputs = Param(Params._dummy(), "inputs", "names of the features", TypeConverters.toListString)
    width = Param(Params._dummy(), "width", "numbers in an example", TypeConverters.toInt)
    epoch = Param(Params._dummy(), "epoch", "epoch that the head comes from", TypeConverters.toInt)

    @classmethod
    def of(cls, head, threshold: float, inputs: list[str], epoch: int) -> "MelanomaClassifier":
        """A stage around a trained head."""
        plain = head if isinstance(head, AffineHead) else LinearHead(**json.loads(head.to_json()))
        kind = next(k for k, c in HEADS.items() if isinstance(plain, c))
        values = {"kind": kind, "weights": plain.to_json(), "width": head.width, "classes": [0, 1]}
        return cls()._set(**values, threshold=threshold, inputs=inputs, epoch=epoch)

    @property
    def head(self) -> LinearHead | AffineHead:
        return HEADS[self.getOrDefault("kind")].from_json(self.getOrDefault("weights"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        example = F.when(F.col("embedding").isNotNull(), F.concat(as_doubles("embedding"), F.col("features")))
        scored = score_head(self.head, dataset.withColumn("_example", example), "_example").drop("_example")
        threshold = F.lit(self.getOrDefault("threshold"))
        return scored.withColumns({"threshold": threshold, "pred": (F.col("score") >= threshold).cast("int")})
