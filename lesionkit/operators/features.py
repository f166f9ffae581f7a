"""Tabular features fitted on training rows and applied to every row.

Fitted state is a small table, one row per (column, kind, value): medians,
means and population deviations of numeric columns, and the code of every
vocabulary value of categorical columns. The same table is what gets saved
with a model and reloaded for scoring, so scoring never refits on other data.
"""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lesionkit.functions.text import fill_token
from lesionkit.operators.ranking import range_runs, rank_in_buckets

NUMERIC = ["age", "length_mm", "width_mm"]
# A value is common when at least one in so many rows has it.
COMMON_SHARE = 200


def exact_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact medians (mean of the two middle values for an even count).

    Equal values are counted before they are ordered, so a value that many rows
    share weighs as much as any other. Runs of neighbouring values are totalled
    to find those that hold the middle ranks; only these are searched.
    """
    pairs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols]
    long = df.select(F.inline(F.array(*pairs))).filter(F.col("value").isNotNull() & ~F.isnan("value"))
    counts = range_runs(long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")), ["column", "value"])
    totals = counts.groupBy("column", "_run").agg(F.sum("n").alias("n")).orderBy("column", "_run").collect()
    sizes = Counter()
    for r in totals:
        sizes[r["column"]] += r["n"]
    before, wanted = Counter(), []  # (column, run, 0-based rank inside the run)
    for r in totals:
        c, low = r["column"], before[r["column"]]
        middle = {(sizes[c] - 1) // 2, sizes[c] // 2}
        wanted += [(c, r["_run"], k - low) for k in middle if low <= k < low + r["n"]]
        before[c] += r["n"]
    out: dict[str, float | None] = dict.fromkeys(cols)
    if wanted:
        targets = df.sparkSession.createDataFrame(wanted, "column string, _run int, _k long")
        w = Window.partitionBy("column", "_run", "_k").orderBy("value")
        reached = counts.join(targets, ["column", "_run"]).withColumn("_to", F.sum("n").over(w))
        middle = reached.filter((F.col("_k") < F.col("_to")) & (F.col("_k") >= F.col("_to") - F.col("n")))
        out |= {r["column"]: r["median"] for r in middle.groupBy("column").agg(F.avg("value").alias("median")).collect()}
    return out


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate medians (rank error about n/accuracy) and exact counts, one pass."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols])).alias("_kv")
    ).select("_kv.column", "_kv.value").filter(F.col("value").isNotNull())
    return long.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", 0.5, accuracy).alias("median")
    )


def impute(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Fill nulls with fitted medians; other values stay."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(m).cast("double")) for c, m in medians.items() if c in df.columns})


def moments(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation per column, in one aggregate."""
    row = df.agg(*[F.struct(F.avg(c).alias("m"), F.stddev_pop(c).alias("s")).alias(c) for c in cols]).first()
    return {c: (row[c]["m"], row[c]["s"]) for c in cols}


def scaled(col: str, mean: float | None, std: float | None) -> Column:
    """(x - mean) / std, with std 0 (or unknown) replaced by 1."""
    s = std if std else 1.0
    return (F.col(col) - F.lit(mean if mean is not None else 0.0)) / F.lit(s)


@dataclass
class Vocabulary:
    """Codes of the values of categorical columns, numbered from 0 in code-point order.

    ``table`` has (column, value, code), and after a fit the number ``n`` of rows with
    the value. ``frequent`` has the codes of a column's common values, of which there
    are few whatever the data.
    """

    table: DataFrame
    sizes: dict[str, int]
    frequent: dict[str, dict[str, int]]


def vocabularies(fit: DataFrame, cols: list[str], token: str = "missing") -> Vocabulary:
    """The vocabulary of the values that ``fit`` has in ``cols``.

    Values are counted with a map-side aggregate, then range-partitioned by
    (column, value) with Spark's sampled range partitioner, so every partition
    holds a contiguous run of values whatever their distribution. The partition
    id is recorded and the rows checkpointed, which fixes the runs; codes are then
    exact global ranks: partition totals give offsets and rows are numbered
    inside their partition only.
    """
    long = fit.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), fill_token(c, token).alias("value")) for c in cols])))
    runs = range_runs(long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")), ["column", "value"], "_b")
    ranked = rank_in_buckets(runs, "_b", ["value"], by=["column"], out="code").withColumn("code", F.col("code").cast("int"))
    totals = {r["column"]: r for r in runs.groupBy("column").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("size")).collect()}
    common = F.array(*[F.struct(F.lit(c).alias("column"), F.lit(r["n"] / COMMON_SHARE).alias("least")) for c, r in totals.items()])
    frequent: dict[str, dict[str, int]] = {c: {} for c in cols}
    if totals:
        least = F.filter(common, lambda t: t["column"] == F.col("column"))[0]["least"]
        for r in ranked.filter(F.col("n") >= least).select("column", "value", "code").collect():
            frequent[r["column"]][r["value"]] = r["code"]
    return Vocabulary(ranked.select("column", "value", "code", "n"), {c: r["size"] for c, r in totals.items()}, frequent)


def code_moments(vocab: Vocabulary, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of the codes of the fitted rows, from how many rows have each value."""
    total = lambda value: F.sum(F.col("n") * value) / F.sum("n")
    means = {r["column"]: r["m"] for r in vocab.table.groupBy("column").agg(total(F.col("code")).alias("m")).collect()}
    mean = F.lit(None).cast("double")
    for c, m in means.items():
        mean = F.when(F.col("column") == c, F.lit(m)).otherwise(mean)
    spread = F.sqrt(total((F.col("code") - mean) ** 2)).alias("s")
    spreads = {r["column"]: r["s"] for r in vocab.table.groupBy("column").agg(spread).collect()}
    return {c: (means.get(c), spreads.get(c)) for c in cols}


def ordinal_codes(df: DataFrame, vocab: Vocabulary, cols: list[str], token: str = "missing") -> DataFrame:
    """Replace each categorical column by its code; unseen values get the vocabulary size.

    Common values are looked up in a map within the expression. Only a column
    that has other values too is joined to its vocabulary. Rows with a common
    value there ask for one that no vocabulary holds, which spreads them over
    all tasks, however many share the value.
    """
    everything = F.xxhash64(*df.columns).cast("string")
    out = df.withColumn("_nowhere", F.concat(F.lit("\n/"), everything))
    for c in cols:
        common, size = vocab.frequent.get(c, {}), vocab.sizes.get(c, 0)
        known = F.from_json(F.lit(json.dumps(common)), "map<string,int>")
        out = out.withColumns({"_value": fill_token(c, token), c: F.element_at(known, fill_token(c, token))})
        if size > len(common):
            rare = vocab.table.filter(F.col("column") == c).select(F.col("value").alias("_rare"), F.col("code").alias("_code"))
            out = out.withColumn("_rare", F.when(F.col(c).isNull(), F.col("_value")).otherwise(F.col("_nowhere")))
            out = out.join(rare, "_rare", "left").withColumn(c, F.coalesce(c, "_code")).drop("_rare", "_code")
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(size)).cast("int"))
    return out.drop("_nowhere", "_value")


def one_hot_places(codes: DataFrame, vocab: Vocabulary, cols: list[str]) -> Column:
    """Where the indicators of a row of ``ordinal_codes`` are 1, ascending from 0; values unseen in the fit have no place.

    The vocabularies stand one after another in the order of ``cols``, so a row's
    places are as many as it has columns, however large the vocabularies are.
    """
    places, before = [], 0
    for c in cols:
        size = vocab.sizes.get(c, 0)
        places.append(F.when(F.col(c) < size, F.col(c) + before))
        before += size
    return F.array_compact(F.array(*places))


def one_hot_block(code: Column, size: int) -> Column:
    """Indicator array of ``size`` slots with 1.0 at ``code``; all zeros when code >= size.

    The zeros before and after the 1.0 are each written in one go, as vocabularies can be large.
    """
    before = F.least(code, F.lit(size))
    ones = F.when(code < size, F.lit(1)).otherwise(F.lit(0))
    times = lambda value, count: F.array_repeat(F.lit(value), count)
    return F.concat(times(0.0, before), times(1.0, ones), times(0.0, F.lit(size) - before - ones))


@dataclass
class FittedFeatures:
    """Fitted preprocessing state: medians, moments and vocabularies."""

    medians: dict[str, float | None]
    means: dict[str, tuple[float, float]]
    vocab: Vocabulary
    code_moments: dict[str, tuple[float, float]]

    def state_table(self, include_code_moments: bool = True) -> DataFrame:
        """The state as rows (column, kind, value, number).

        Numeric columns give median, mean and std rows; categorical columns
        one category row per vocabulary value with its code, one more for the
        frequent values, and, unless left out, the code_mean and code_std used by the ordinal layout.
        """
        spark = self.vocab.table.sparkSession
        rows = []
        for c, m in self.medians.items():
            mean, std = self.means[c]
            rows += [(c, "median", None, m), (c, "mean", None, mean), (c, "std", None, std)]
        if include_code_moments:
            for c, (mean, std) in self.code_moments.items():
                rows += [(c, "code_mean", None, mean), (c, "code_std", None, std)]
        rows += [(c, "frequent", v, float(code)) for c, codes in self.vocab.frequent.items() for v, code in codes.items()]
        numeric = spark.createDataFrame(rows, "column string, kind string, value string, number double")
        cats = self.vocab.table.select(
            "column", F.lit("category").alias("kind"), "value", F.col("code").cast("double").alias("number")
        )
        return numeric.unionByName(cats)

    @classmethod
    def from_state_table(cls, state: DataFrame) -> "FittedFeatures":
        """Rebuild fitted state from its table form (as saved with a model)."""
        scalars = state.filter(F.col("kind") != "category").collect()
        by_kind: dict[str, dict[str, float]] = {}
        for r in scalars:
            by_kind.setdefault(r["kind"], {})[r["column"]] = r["number"]
        medians = dict(by_kind.get("median", {}))
        means = {c: (by_kind["mean"][c], by_kind["std"][c]) for c in medians}
        code_moments = {c: (by_kind["code_mean"][c], by_kind["code_std"][c]) for c in by_kind.get("code_mean", {})}
        frequent: dict[str, dict[str, int]] = {}
        for r in scalars:
            if r["kind"] == "frequent":
                frequent.setdefault(r["column"], {})[r["value"]] = int(r["number"])
        table = state.filter(F.col("kind") == "category").select("column", "value", F.col("number").cast("int").alias("code"))
        sizes = {r["column"]: r["n"] for r in table.groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
        return cls(medians, means, Vocabulary(table, sizes, frequent), code_moments)


def fit_features(fit: DataFrame, numeric=tuple(NUMERIC), categories=None, token: str = "missing") -> FittedFeatures:
    """Fit medians, moments of imputed values and vocabularies on training rows.

    ``fit`` is read several times, a few columns at a time, so it should come from files or a checkpoint.
    """
    from lesionkit.sources.schemas import CATEGORY_COLUMNS

    numeric = list(numeric)
    categories = list(categories or CATEGORY_COLUMNS)
    medians = exact_medians(fit, numeric)
    imputed = impute(fit, medians)
    means = moments(imputed, numeric)
    vocab = vocabularies(fit, categories, token)
    return FittedFeatures(medians, means, vocab, code_moments(vocab, categories))


def ordinal_vector(df: DataFrame, state: FittedFeatures, numeric=tuple(NUMERIC), categories=None, token: str = "missing") -> DataFrame:
    """Ordinal layout: category codes then imputed numerics, all standardised."""
    from lesionkit.sources.schemas import CATEGORY_COLUMNS

    categories = list(categories or CATEGORY_COLUMNS)
    numeric = list(numeric)
    coded = ordinal_codes(impute(df, state.medians), state.vocab, categories, token)
    parts = [scaled(c, *state.code_moments[c]) for c in categories] + [scaled(c, *state.means[c]) for c in numeric]
    return coded.withColumn("features", F.array(*[p.cast("double") for p in parts]))


def one_hot_vector(df: DataFrame, state: FittedFeatures, vocab_cols: list[str], numeric=tuple(NUMERIC), token: str = "missing") -> DataFrame:
    """One-hot layout: standardised imputed numerics, then unscaled indicators."""
    numeric = list(numeric)
    coded = ordinal_codes(impute(df, state.medians), state.vocab, vocab_cols, token)
    blocks = [one_hot_block(F.col(c), state.vocab.sizes.get(c, 0)) for c in vocab_cols]
    nums = F.array(*[scaled(c, *state.means[c]).cast("double") for c in numeric])
    return coded.withColumn("features", F.concat(nums, *blocks))
