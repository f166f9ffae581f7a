"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with
their columns; the last returns the packed pieces with their token ids. Null texts
count as empty. ``run``
writes each result as Parquet under the session's checkpoint folder and reads it
again, so that no stage repeats the work before it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionkit.llm import jaccard_join, jobs, mixing, packing, preference_ranking, secret_scan
from lesionkit.llm.quality_rules import where_computed
from lesionkit.llm.vocabulary import default_path
from lesionkit.session import work_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(*used: str) -> Callable[[Stage], Stage]:
    """A stage that sees the columns it ``used`` by name, and returns all columns of its documents.

    Meanwhile the others have names that clash with none that the stage adds.
    """

    def decorate(stage: Stage) -> Stage:
        @wraps(stage)
        def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
            aside = {c: f"_own_{k}" for k, c in enumerate(docs.columns) if c not in used}
            found = stage(spark, docs.withColumnsRenamed(aside), folder)
            return found.select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])

        return run_stage

    return decorate


@keeps_columns("doc_id", "text")
def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the learned quality score accepts."""
    model = preference_ranking.fit_quality(docs, jobs.read(spark, folder, "labels"))
    return where_computed(preference_ranking.score_quality(docs, model), "predicted = 1")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.keep_one_of_each(docs)


@keeps_columns("doc_id", "text", "n_chars")
def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark."""
    found = secret_scan.find_secrets(docs)
    clean = found.withColumn("text", secret_scan.redact(F.col("text"), F.col("secrets")))
    changed = F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", changed)


@keeps_columns("doc_id", "text", "lang", "source")
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the target mix; one that serves in several epochs repeats."""
    return mixing.mix_documents(docs, **jobs.mix_settings())


def pack_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, and their place in training sequences."""
    pieces = packing.token_pieces(docs, default_path(), jobs.SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("drop_poor_texts", drop_poor_texts),
    ("drop_near_duplicates", drop_near_duplicates),
    ("redact_secrets", redact_secrets),
    ("mix_sources", mix_sources),
    ("pack_texts", pack_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, root = jobs.read(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{root}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
