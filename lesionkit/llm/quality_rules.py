"""Quality rules: text statistics, and an ordered rule list learned from labelled documents.

Statistics are built-in column expressions over whole texts. Rules are found
by sequential covering: grow a conjunction of thresholds that covers many
low-quality and few good documents, prune it on held-back rows, drop what it
covers, and go on. The list becomes one Spark conditional expression, which
names the rule that rejects a document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
# Words in one repeated passage.
WINDOW = 8
# What rules may test, each a share or mean so that thresholds fit texts of any length.
FEATURES = (
    "symbol_share",
    "capital_share",
    "mark_share",
    "word_length",
    "distinct_share",
    "repeat_share",
    "dup_line_share",
    "echo_share",
)


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are in the regular expression's class ``chars``."""
    return F.length(F.regexp_replace(text, f"[^{chars}]+", "")).cast("long")


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts and shares that describe each whole text; null counts as empty.

    n_words, word_chars, n_symbols; n_dup_lines: lines with a word that equal
    an earlier line; n_repeat_words: words inside 8-word windows found twice
    or more in the text; and the shares in ``FEATURES``, 0 for texts without
    words. Columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    df = docs.withColumn("_words", words(whole))
    df = df.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": count_chars(whole, SYMBOLS),
            "_capitals": count_chars(whole, "A-Z"),
            "_marks": count_chars(whole, "!?"),
            "_lines": F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
        }
    )
    df = df.withColumn(
        "_windows",
        F.when(
            F.col("n_words") >= WINDOW,
            F.transform(
                F.sequence(F.lit(0), F.greatest(F.size("_hashes") - WINDOW, F.lit(0))),
                lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW)]),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    # Most texts repeat no window; only the others sort theirs to find the repeated ones.
    df = df.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    same = lambda x, k: F.coalesce(F.get("_sorted", k)["h"] == x["h"], F.lit(False))
    repeated = F.filter("_sorted", lambda x, k: same(x, k - 1) | same(x, k + 1))
    df = df.withColumn("_starts", F.sort_array(F.transform(repeated, lambda x: x["i"])))
    # Each repeated window adds the words that the one before it doesn't hold.
    covered = F.transform(
        "_starts",
        lambda at, k: F.when(k > 0, F.least(F.lit(WINDOW), at - F.get("_starts", k - 1))).otherwise(WINDOW),
    )
    df = df.withColumns(
        {
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_distinct": F.size(F.array_distinct("_hashes")),
            "_echoes": F.size(F.filter("_hashes", lambda h, i: (i > 0) & (h == F.get("_hashes", i - 1)))),
            "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long"),
        }
    )
    share = lambda part, total: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(total)), F.lit(0.0))
    df = df.withColumn("_n_lines", F.size("_lines")).withColumns(
        {
            "symbol_share": share("n_symbols", "word_chars"),
            "capital_share": share("_capitals", "word_chars"),
            "mark_share": share("_marks", "word_chars"),
            "word_length": share("word_chars", "n_words"),
            "distinct_share": share("_distinct", "n_words"),
            "repeat_share": share("n_repeat_words", "n_words"),
            "dup_line_share": share("n_dup_lines", "_n_lines"),
            "echo_share": share("_echoes", "n_words"),
        }
    )
    return df.drop(*[c for c in df.columns if c.startswith("_") and c not in docs.columns])


def where_computed(df: DataFrame, condition: str) -> DataFrame:
    """Rows of ``df`` that meet a condition on columns that are costly to compute.

    Spark moves a plain filter below the projections and there writes out each
    column's expression wherever another one mentions it. It leaves a filter
    that also tests a row number in place.
    """
    numbered = df.withColumn("_row", F.monotonically_increasing_id())
    return numbered.where(f"({condition}) AND _row >= 0").drop("_row")


@dataclass(frozen=True)
class Condition:
    """One threshold on one statistic."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        value = table[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    """Rows that meet all of the rule's conditions."""
    return np.logical_and.reduce([c.holds(table) for c in rule])


def grow(table: dict[str, np.ndarray], bad: np.ndarray, features: tuple[str, ...], max_conditions: int) -> Rule:
    """Add the condition of highest information gain until only bad rows are covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), dtype=bool)
    while len(rule) < max_conditions and (inside & ~bad).any():
        before = np.log2((inside & bad).sum() / inside.sum())
        best, chosen = 0.0, None
        for feature in features:
            levels = np.unique(np.quantile(table[feature][inside], np.linspace(0, 1, 65)))
            for low, high in zip(levels, levels[1:]):
                for above in (True, False):
                    condition = Condition(feature, above, float((low + high) / 2))
                    hit = inside & condition.holds(table)
                    p = (hit & bad).sum()
                    gain = p * (np.log2(p / hit.sum()) - before) if p else 0.0
                    if gain > best:
                        best, chosen = gain, condition
        if chosen is None:
            break
        rule, inside = (*rule, chosen), inside & chosen.holds(table)
    return rule


def learn_rules(
    table: dict[str, np.ndarray],
    bad: np.ndarray,
    features: tuple[str, ...] = FEATURES,
    max_rules: int = 12,
    max_conditions: int = 4,
    precision: float = 0.97,
    seed: int = 7,
) -> list[Rule]:
    """An ordered list of rules covering the ``bad`` rows of ``table``.

    A third of the rows is held back from growing; rules are pruned on it, and
    the list ends when a rule's precision there is below ``precision``.
    """
    held = np.random.default_rng(seed).random(len(bad)) < 1 / 3
    left, rules = np.ones(len(bad), dtype=bool), []
    while len(rules) < max_rules and (left & ~held & bad).any():
        part = left & ~held
        rule = grow({f: table[f][part] for f in features}, bad[part], features, max_conditions)
        test, scores = left & held, []
        for k in range(1, len(rule) + 1):
            hit = test & covers(rule[:k], table)
            p, n = (hit & bad).sum(), (hit & ~bad).sum()
            scores.append(((p - n) / (p + n) if p + n else -1.0, p, -k))
        if not scores or max(scores)[0] < 2 * precision - 1:
            break
        rule = rule[: -max(scores)[2]]
        rules.append(rule)
        left &= ~covers(rule, table)
    return rules


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, key: str = "doc_id") -> DataFrame:
    """Documents of ``rows`` labels at most, the same ones on every run, with column ``_label``.

    Which labels are taken depends on a hash of the key only. Keys and labels of
    so few rows are small enough to send to every executor.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
    chosen = chosen.select(key, F.col(label).cast("int").alias("_label")).distinct()
    return docs.join(F.broadcast(chosen.orderBy(F.xxhash64(key), key).limit(rows)), key)


def fit_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, text: str = "text") -> list[Rule]:
    """Learn rules for documents of quality 0 from at most ``sample_rows`` labels."""
    sample = labelled_sample(docs.select("doc_id", text), labels, "quality", sample_rows)
    rows = where_computed(text_statistics(sample, text), "n_words > 0").select("_label", *FEATURES).collect()
    if not rows:
        return []
    values = np.array(rows, dtype=float)
    values = values[np.lexsort(values.T)]
    return learn_rules({f: values[:, k + 1] for k, f in enumerate(FEATURES)}, values[:, 0] == 0)


def rule_column(rules: list[Rule]) -> Column:
    """The text of the first rule that holds, or null."""
    chosen = F.lit(None).cast("string")
    for rule in reversed(rules):
        condition = rule[0].column()
        for more in rule[1:]:
            condition = condition & more.column()
        chosen = F.when(condition, F.lit(" and ".join(map(str, rule)))).otherwise(chosen)
    return chosen


def judge_quality(docs: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """``docs`` with their statistics, base_failed, rejected_by and kept.

    The base rule fails texts of under 20 words, null and empty ones too, and
    texts in which over 30 % of the words lie in repeated windows. Others are
    kept unless a learned rule rejects them; rejected_by names that rule.
    """
    df = text_statistics(docs, text)
    df = df.withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    df = df.withColumn("rejected_by", rule_column(rules))
    return df.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
