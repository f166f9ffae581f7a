"""Toxicity scores by weak supervision.

Many simple voters look at a text: lexicons of words and word stems, and
patterns such as shouting. A label model estimates from their agreement alone
how often each voter fires on toxic and on other texts, and discounts voters
that repeat each other. Its posterior labels train a linear classifier on the
voters' hit counts, which scores all documents.

The lexicons come from labelled documents: words and stems that occur in
several toxic ones and hardly in others. These documents hold more entries than
unseen ones do. Where a score begins to mean toxic is therefore set on labelled
documents through lexicons that were learned without them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lesionkit.llm.quality_rules import labelled_sample
from lesionkit.session import checkpoint_root, ship_package

STEMS = (4, 5)
# Parts of the labelled documents that take turns in being left out.
FOLDS = 4
# Lexicons per kind of entry.
PARTS = 3
PATTERNS = {
    "masked_word": re.compile(r"\b[^\W\d_]+[*@$]+[^\W\d_]+\b").findall,
    "shouting": re.compile(r"\b[A-ZÀ-Þ]{4,}\b[.,]?!+").findall,
    "marks": re.compile(r"[!?]{3,}").findall,
}
VOTERS = PARTS * (1 + len(STEMS)) + len(PATTERNS)

_WORD = re.compile(r"[^\W\d_]+").findall


def entries(text: str) -> set[str]:
    """The words of a text in lower case, and their stems marked with ``*``."""
    words = set(_WORD(text.lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in STEMS))


def voter_of(entry: str) -> int:
    """The lexicon that an entry belongs to."""
    kind = 1 + STEMS.index(len(entry) - 1) if entry.endswith("*") else 0
    return kind * PARTS + crc32(entry.encode()) % PARTS


def hits(text: str, lexicon: dict[str, int]) -> np.ndarray:
    """How many entries or places each voter finds in a text."""
    out = np.zeros(VOTERS)
    for entry in entries(text) & lexicon.keys():
        out[lexicon[entry]] += 1
    out[-len(PATTERNS) :] = [len(find(text)) for find in PATTERNS.values()]
    return out


def label_model(votes: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The chance that each row is toxic, from 0/1 votes without labels.

    Rows are assigned to the likelier class, and each voter's rates on both classes are estimated, in turn. A voter's
    evidence is divided by its total correlation with the others within the
    classes, so that copies of one voter count once.
    """
    posterior = np.where(votes[:, : -len(PATTERNS)].sum(axis=1) >= 2, 0.95, 0.05)
    for _ in range(rounds):
        toxic = posterior >= 0.5
        weight = np.stack([toxic, ~toxic]).astype(float)
        rate = (weight @ votes + 0.5) / (weight.sum(axis=1, keepdims=True) + 1)
        rest = votes - np.where(toxic[:, None], rate[0], rate[1])
        spread = rest.std(axis=0) + 1e-6
        tied = np.abs((rest / spread).T @ (rest / spread)) / len(votes)
        np.fill_diagonal(tied, 0)
        share = 1 / (1 + tied.sum(axis=1))
        log_odds = votes * np.log(rate[0] / rate[1]) + (1 - votes) * np.log((1 - rate[0]) / (1 - rate[1]))
        prior = np.log((toxic.sum() + 0.5) / ((~toxic).sum() + 0.5))
        after = 1 / (1 + np.exp(-np.clip(prior + log_odds @ share, -30, 30)))
        if np.abs(after - posterior).max() < 1e-6:
            break
        posterior = after
    return posterior


def fit_linear(table: np.ndarray, target: np.ndarray, penalty: float = 1e-4, steps: int = 30) -> np.ndarray:
    """Logistic weights for soft labels, by Newton steps; the last is the constant."""
    table = np.c_[table, np.ones(len(table))]
    weights, ridge = np.zeros(table.shape[1]), penalty * np.eye(table.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(table @ weights, -30, 30)))
        slope = table.T @ (target - chance) / len(table) - ridge @ weights
        bend = (table.T * (chance * (1 - chance))) @ table / len(table)
        weights += np.linalg.solve(bend + ridge, slope)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon (entry -> voter) and weights of the voters' hits."""

    lexicon: dict[str, int]
    weights: np.ndarray

    def score(self, text: str) -> float:
        value = np.log1p(hits(text, self.lexicon)) @ self.weights[:-1] + self.weights[-1]
        return float(1 / (1 + np.exp(-np.clip(value, -30, 30))))


def learn_lexicons(sample: DataFrame, text: str, least: int, purity: float, size: int) -> list[dict[str, int]]:
    """Entries in ``least`` or more toxic documents that make up ``purity`` of their documents, with their voters.

    The first lexicon comes from all of the ``sample``; each of the others leaves out one ``_fold``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value, label, fold in zip(batch.column(text), batch.column("_label"), batch.column("_fold")):
                found = pa.array(sorted(entries(value.as_py() or "")), pa.string())
                same = [pa.array(np.full(len(found), v.as_py(), np.int32)) for v in (label, fold)]
                yield pa.RecordBatch.from_arrays([found, *same], names=["entry", "toxic", "fold"])

    counts = sample.select(text, "_label", "_fold").mapInArrow(run, "entry string, toxic int, fold int").groupBy("entry")
    lexicons = []
    for left_out in (None, *range(FOLDS)):
        part = F.lit(True) if left_out is None else F.col("fold") != left_out
        lexicons.append((F.sum(F.when(part, F.col("toxic")).otherwise(0)), F.count_if(part)))
    counts = counts.agg(*[c.alias(f"{name}{k}") for k, pair in enumerate(lexicons) for name, c in zip(("toxic", "n"), pair)])
    fits = [(F.col(f"toxic{k}") >= least) & (F.col(f"toxic{k}") >= purity * F.col(f"n{k}")) for k in range(FOLDS + 1)]
    rows = counts.select("entry", "toxic0", F.array(*fits).alias("fits")).where(F.exists("fits", lambda x: x))
    rows = rows.orderBy(F.desc("toxic0"), "entry").limit(size).collect()
    return [{r["entry"]: voter_of(r["entry"]) for r in rows if r["fits"][k]} for k in range(FOLDS + 1)]


def best_cut(values: np.ndarray, toxic: np.ndarray) -> float:
    """The value from which on rows are best called toxic, by the harmonic mean of precision and recall."""
    order = np.argsort(-values, kind="stable")
    values, found = values[order], np.cumsum(toxic[order])
    ends = np.r_[values[1:] < values[:-1], False]
    if not ends.any() or not toxic.any():
        return 0.0
    quality = 2 * found / (np.arange(1, len(found) + 1) + toxic.sum())
    at = int(np.where(ends, quality, -1.0).argmax())
    return float(values[at] + values[at + 1]) / 2


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    least: int = 4,
    purity: float = 0.95,
    size: int = 5_000,
    text: str = "text",
) -> ToxicityModel:
    """Learn from at most ``sample_rows`` labelled documents; those with equal text and label count once.

    Without toxic examples the lexicon is empty and all scores are low.
    """
    ship_package(docs.sparkSession)
    checkpoint_root(docs.sparkSession)
    sample = labelled_sample(docs.select("doc_id", text), labels, "toxic", sample_rows)
    sample = sample.where(F.col(text).isNotNull()).select(text, "_label").distinct()
    sample = sample.withColumn("_fold", (F.crc32(text) % FOLDS).cast("int")).checkpoint()
    lexicon, *without = learn_lexicons(sample, text, least, purity, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, folds = (batch.column(c).to_pylist() for c in (text, "_fold"))
            found = [np.r_[hits(t, lexicon), hits(t, without[f])] for t, f in zip(texts, folds)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column("_label")], names=["hits", "toxic"])

    rows = sample.mapInArrow(run, "hits array<double>, toxic int").collect()
    table = np.array([[*r["hits"], r["toxic"]] for r in rows]).reshape(-1, 2 * VOTERS + 1)
    if not lexicon or not len(table):
        return ToxicityModel({}, np.r_[np.zeros(VOTERS), -3.0])
    table = table[np.lexsort(table.T)]
    seen, unseen, toxic = table[:, :VOTERS], table[:, VOTERS:-1], table[:, -1] == 1
    weights = fit_linear(np.log1p(seen), label_model((seen > 0).astype(float)))
    weights[-1] -= best_cut(np.log1p(unseen) @ weights[:-1] + weights[-1], toxic)
    return ToxicityModel(lexicon, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with score (0 to 1, higher is more toxic) and predicted (1 from 0.5 on).

    Whole texts are scored; null counts as empty. Every row stays; columns of
    these names are replaced.
    """
    ship_package(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("score", "predicted")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([model.score(t.as_py() or "") for t in batch.column(text)], dtype=float)
            columns = [*(batch.column(c) for c in kept), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "score", "predicted"])

    return docs.select(*dict.fromkeys([*kept, text])).mapInArrow(
        run, docs.select(*kept).schema.add("score", "double").add("predicted", "integer")
    )
