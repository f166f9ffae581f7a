"""Affine fusion: image embeddings rescaled by what the metadata says, trained with the classifier.

A small network with one hidden ReLU layer turns a photo's metadata vector t
into a factor and an offset for every dimension of its embedding x. The
classifier reads factor * x + offset together with t. All parameters take
Newton steps together: each step is one distributed pass that sums the
derivatives of every example's logit, carried back through the hidden layer.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lesionkit.operators.models import Examples, descend
from lesionkit.session import ship_package

# Parts of the flat parameter vector, in order: hidden layer, outputs for factors and offsets, classifier.
PARTS = ("hidden", "hidden_bias", "gain", "gain_bias", "shift", "shift_bias", "image", "metadata", "intercept")


@dataclass
class AffineHead:
    """A fitted network and classifier over [embedding, metadata] arrays.

    ``spread`` is the usual size of each embedding dimension, in which offsets are measured.
    """

    dims: int
    inputs: int
    units: int
    spread: np.ndarray
    values: np.ndarray

    @classmethod
    def start(cls, dims: int, inputs: int, spread: np.ndarray, units: int = 6, seed: int = 42) -> "AffineHead":
        """A head that leaves embeddings as they are: only the hidden layer has weights."""
        head = cls(dims, inputs, units, spread, np.zeros(0))
        sizes = [int(np.prod(shape)) for shape in head.shapes().values()]
        head.values = np.zeros(sum(sizes))
        head.values[: sizes[0]] = np.random.default_rng(seed).normal(size=sizes[0]) / np.sqrt(inputs)
        return head

    @property
    def width(self) -> int:
        return self.dims + self.inputs

    def shapes(self) -> dict[str, tuple[int, ...]]:
        outputs = (self.dims, self.units)
        shapes = [(self.units, self.inputs), (self.units,), outputs, outputs[:1], outputs, outputs[:1], outputs[:1], (self.inputs,), (1,)]
        return dict(zip(PARTS, shapes))

    def parts(self) -> dict[str, np.ndarray]:
        """The parameters by name."""
        found, at = {}, 0
        for name, shape in self.shapes().items():
            size = int(np.prod(shape))
            found[name] = self.values[at : at + size].reshape(shape)
            at += size
        return found

    def rescaling(self, t: np.ndarray) -> tuple[np.ndarray, ...]:
        """For rows of metadata: hidden layer before and after its bend, tanh of the gains, and offsets."""
        p = self.parts()
        before = t @ p["hidden"].T + p["hidden_bias"]
        h = np.maximum(before, 0.0)
        return before, h, np.tanh(h @ p["gain"].T + p["gain_bias"]), self.spread * (h @ p["shift"].T + p["shift_bias"])

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Each row's logit."""
        p, x, t = self.parts(), rows[:, : self.dims], rows[:, self.dims :]
        _, _, bend, offset = self.rescaling(t)
        return ((1.0 + 0.5 * bend) * x + offset) @ p["image"] + t @ p["metadata"] + p["intercept"]

    def logits(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's logit, and its derivatives by all parameters."""
        z, terms = self.terms(rows)
        return z, terms @ self.mixture()

    def mixture(self) -> np.ndarray:
        """How the derivatives by all parameters, one per column, are made of ``terms``, one per row.

        Those by the weights and biases of an offset are the hidden layer and 1, times a
        number that is the same for all examples, so they need no terms of their own.
        """
        sizes = {name: int(np.prod(shape)) for name, shape in self.shapes().items()}
        by_shift = self.spread * self.parts()["image"]
        before = sum(sizes[k] for k in PARTS[:4])
        after = sizes["image"] + sizes["metadata"]
        found = np.zeros((before + self.units + after + 1, len(self.values)))
        found[:before, :before] = np.eye(before)
        shift, bias = before + sizes["shift"], before + sizes["shift"] + sizes["shift_bias"]
        found[before : before + self.units, before:shift] = np.kron(by_shift[None, :], np.eye(self.units))
        found[-1, shift:bias] = by_shift
        found[before + self.units :, bias:] = np.eye(after + 1)
        return found

    def terms(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's logit, and what its derivatives are made of."""
        p, x, t = self.parts(), rows[:, : self.dims], rows[:, self.dims :]
        before, h, bend, offset = self.rescaling(t)
        fused = (1.0 + 0.5 * bend) * x + offset
        z = fused @ p["image"] + t @ p["metadata"] + p["intercept"]
        by_gain = 0.5 * (1.0 - bend**2) * x * p["image"]
        by_hidden = (by_gain @ p["gain"] + (self.spread * p["image"]) @ p["shift"]) * (before > 0)
        outer = lambda a, b: (a[:, :, None] * b[:, None, :]).reshape(len(a), -1)
        return z, np.hstack([outer(by_hidden, t), by_hidden, outer(by_gain, h), by_gain, h, fused, t, np.ones((len(x), 1))])

    def step(self, rows: DataFrame | Examples, rate: float = 1.0, ridge: float = 0.005, damping: float = 0.01) -> tuple["AffineHead", float]:
        """The head after ``rate`` of a Newton step on (x, _y, weight) rows, and the loss before it.

        ``ridge`` holds back the classifier and ``damping`` the network, by the squares of their weights.
        """
        held = {"image": ridge * self.spread**2, "metadata": ridge, "intercept": 0.0}
        penalty = np.concatenate([np.broadcast_to(held.get(k, damping), s).ravel() for k, s in self.shapes().items()])
        values, loss = descend(rows, self.terms, self.values, penalty, rate, self.mixture())
        return AffineHead(self.dims, self.inputs, self.units, self.spread, values), loss

    def rescale(self, df: DataFrame, features: str = "x") -> DataFrame:
        """``df`` with the ``factor`` and ``offset`` that each row's metadata gives to its embedding, and both ``fused``.

        ``features`` is an array column of embedding and metadata.
        """
        ship_package(df.sparkSession)

        @F.pandas_udf("factor array<double>, offset array<double>")
        def network(t: pd.Series) -> pd.DataFrame:
            _, _, bend, offset = self.rescaling(np.stack(t))
            return pd.DataFrame({"factor": list(1.0 + 0.5 * bend), "offset": list(offset)})

        found = df.withColumn("_network", network(F.slice(features, self.dims + 1, self.inputs)))
        found = found.withColumns({"factor": F.col("_network.factor"), "offset": F.col("_network.offset")}).drop("_network")
        scaled = F.zip_with(F.slice(features, 1, self.dims), "factor", lambda a, b: a * b)
        return found.withColumn("fused", F.zip_with(scaled, "offset", lambda a, b: a + b))

    def to_json(self) -> str:
        return json.dumps(vars(self) | {"spread": self.spread.tolist(), "values": self.values.tolist()})

    @classmethod
    def from_json(cls, text: str) -> "AffineHead":
        saved = json.loads(text)
        return cls(**saved | {k: np.array(saved[k]) for k in ("spread", "values")})
