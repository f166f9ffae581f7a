"""Text corpus jobs over a data folder's tables, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lesionkit.llm import (
    filter_audit,
    inner_product,
    jaccard_join,
    mixing,
    packing,
    periodic_runs,
    preference_ranking,
    quality_rules,
    secret_scan,
    token_counts,
    toxicity,
    url_rules,
    vector_index,
)
from lesionkit.llm.vocabulary import default_path
from lesionkit.sources.tables import table_path

SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 512

# The corpus mix: texts by form, languages and sources. English leads, the rest follows its size.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
FORM_WEIGHTS = {"note": 0.1, "article": 0.7, "long_read": 0.2}


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, with the schema in its files."""
    return spark.read.parquet(table_path(folder, name))


def held_out(parts: int, part: int) -> Column:
    """Whether a document is held back from learning: one in ``parts``, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def text_form() -> Column:
    """Note, article or long read, by the length of the text."""
    length = F.coalesce(F.length("text"), F.lit(0))
    return F.when(length < 500, "note").when(length < 12_000, "article").otherwise("long_read")


def mix_settings() -> dict:
    """Levels and weights of the corpus mix."""
    weights = {(form,): w for form, w in FORM_WEIGHTS.items()}
    weights |= {(form, lang): w for form in FORM_WEIGHTS for lang, w in LANGUAGE_WEIGHTS.items()}
    return {"levels": {"form": text_form(), "lang": F.col("lang"), "source": F.col("source")}, "weights": weights}


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, and whether base and learned quality rules keep it."""
    docs = read(spark, folder, "documents")
    rules = quality_rules.fit_rules(docs, read(spark, folder, "labels"))
    return quality_rules.judge_quality(docs.select("doc_id", "text"), rules).drop("text")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    pieces = packing.token_pieces(docs, default_path(), SEQUENCE_TOKENS)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def rank_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from preference pairs outside the held-out third."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = preference_ranking.fit_quality(docs, read(spark, folder, "labels").where(~held_out(3, 1)))
    scored = preference_ranking.score_quality(docs, model)
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", "predicted")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = token_counts.count_tokens(docs, default_path()).drop("text")
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    docs = secret_scan.find_secrets(read(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["number"] < len(secret_scan.BASE_RULES))
    docs = docs.withColumn("base", base)
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [
        (F.size("base") - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}")
        for r in secret_scan.BASE_RULES
    ]
    return docs.select(
        "doc_id",
        *counts,
        F.sha2(secret_scan.spans_text(F.col("base")), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("secrets")).alias("spans"),
    )


def score_toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned outside the held-out fifth."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read(spark, folder, "labels").where(~held_out(5, 0)))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL rules allow or block every page."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, url_rules.rule_table(spark)).drop("url")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, with its number of links and exact copies."""
    found = jaccard_join.near_duplicate_classes(read(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "class_id", "n_links", "n_copies")


def search_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of each fiftieth vector."""
    vectors = read(spark, folder, "embeddings").select("vec_id", "embedding")
    index = vector_index.build_index(vectors, copies=6)
    return vector_index.search_index(index, vectors.where("vec_id % 50 = 0"), count=5)


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a corpus mixed to target weights, once per epoch they appear in."""
    docs = read(spark, folder, "documents")
    mixed = mixing.mix_documents(docs, **mix_settings())
    return mixed.select("doc_id", "epoch", "lang", "source", text_form().alias("form"))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order of application.

    A: under 200 words; B: less than half of the words distinct; C: over 2 % capitals;
    D: symbols; E: a copy of a document with a smaller id. Documents labelled good or
    toxic are counted apart.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read(spark, folder, "documents").select("doc_id", "source", text.alias("text"))
    docs = docs.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    failures = [
        F.size("words") < 200,
        100 * F.size(F.array_distinct("words")) < 50 * F.size("words"),
        100 * quality_rules.count_chars(F.col("text"), "A-Z") > 2 * F.length("text"),
        F.col("text").rlike("[#$%&*|]"),
    ]
    labels = read(spark, folder, "labels").groupBy("doc_id").agg(F.max("quality").alias("q"), F.max("toxic").alias("t"))
    facts = filter_audit.failed_filters(docs, failures, F.col("text")).select("doc_id", "source", "mask", "content")
    cells = filter_audit.failure_cells(
        facts.join(labels, "doc_id", "left"), len(failures), F.col("source"), {"good": F.col("q") == 1, "toxic": F.col("t") == 1}
    )
    return filter_audit.audit_orders(cells, "ABCDE", ["good", "toxic"])


def search_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of each hundredth vector, over components in steps of 1/1024."""
    vectors = read(spark, folder, "embeddings").select("vec_id", inner_product.to_integers("embedding", 1024).alias("vector"))
    return inner_product.top_products(vectors, vectors.where("vec_id % 100 = 0"), count=10)


def report_runs(docs: DataFrame) -> DataFrame:
    """Number, longest and checksum of each document's periodic runs, and of its text without their repeats."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    order = lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))
    longest = F.array_max(F.transform("runs", order))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda r: F.concat(r, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"),
    )
