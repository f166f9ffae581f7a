"""URL filtering by host and path rules.

A rule such as ``example.net/en/`` fits its host with all subdomains, for
paths that start with its path. Each URL is expanded into the combinations of
its host suffixes and path prefixes that a rule could name. These meet the
rules in an equi-join on the first 32 bits of their digests; the full digest
then confirms a match. The longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (host, path, verdict)
DEFAULT_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...] = DEFAULT_RULES) -> DataFrame:
    """Rules as an inline table (host, path, verdict), whose size Spark's planner knows."""
    rows = ", ".join(f"(:host{i}, :path{i}, :verdict{i})" for i in range(len(rules)))
    values = {f"{name}{i}": value for i, rule in enumerate(rules) for name, value in zip(("host", "path", "verdict"), rule)}
    return spark.sql(f"SELECT * FROM VALUES {rows} AS rules(host, path, verdict)", args=values)


def split_url(url: Column) -> tuple[Column, Column]:
    """(host, path) of a URL; both empty for null or without ``://``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with
    A-Z in lower case; the path from there to ``?`` or ``#``.
    """
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, CAPITALS, SMALL), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with host, path, the deciding rule (host and path, or null) and its verdict.

    URLs that no rule fits get ``default``. Among fitting rules the longest
    wins, then the one with the longer host, then ``block``. Every row stays,
    repeated ones too. Columns already named like an added one are replaced.
    """
    added = ("host", "path", "rule", "verdict")
    kept = [c for c in pages.columns if c not in added]
    host, path = split_url(F.col(url))
    df = pages.select(F.struct(*kept).alias("_page"), host.alias("host"), path.alias("path"))

    known = rules.dropna().select(
        F.sha2(F.concat("host", "path"), 256).alias("_rule_digest"),
        F.struct(
            F.length(F.concat("host", "path")).alias("length"),
            F.length("host").alias("host_length"),
            (F.col("verdict") == "block").alias("blocks"),
            F.concat("host", "path").alias("rule"),
            F.col("verdict"),
        ).alias("_match"),
    )
    known = known.withColumn("_short", F.substring("_rule_digest", 1, 8))
    # As many values as the longest rule has characters, at most.
    lengths = sorted(r[0] for r in rules.dropna().select(F.length("path")).distinct().collect())

    labels = F.split("host", r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    paths = [F.substring("path", 1, n) for n in lengths]
    expressions = F.array_distinct(F.flatten(F.transform(hosts, lambda h: F.array(*[F.concat(h, p) for p in paths]))))
    expanded = (
        df.withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_expression", F.explode_outer(expressions.cast("array<string>")))
        .withColumn("_digest", F.sha2("_expression", 256))
        .withColumn("_short", F.substring("_digest", 1, 8))
    )
    confirmed = F.when(F.col("_digest") == F.col("_rule_digest"), F.col("_match"))
    best = (
        expanded.join(known, "_short", "left")
        .groupBy("_row")
        .agg(*[F.first(c).alias(c) for c in ("_page", "host", "path")], F.max(confirmed).alias("_match"))
    )
    return best.select(
        "_page.*", "host", "path", "_match.rule", F.coalesce("_match.verdict", F.lit(default)).alias("verdict")
    )
