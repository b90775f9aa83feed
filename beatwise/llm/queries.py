"""The corpus jobs over a folder of tables: functions of (spark, folder) that return a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from beatwise.llm import alignment, contamination, jaccard, katz, neighbours, packing, repeats, secrets, simhash, toxicity, urls, whitening


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(key: Column, count: int) -> Column:
    """The fold, from 0, that a row belongs to by the checksum of its key as text."""
    return F.coalesce(F.crc32(key.cast("string")) % count, F.lit(1))


def scanned_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of those with a known form, and all spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = secrets.train(secrets.samples(docs))
    found = secrets.scan(docs, model, name="spans")
    base = F.filter("spans", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secrets.PATTERNS), F.sha2(secrets.listed(base), 256).alias("base_sha256"), secrets.listed(F.col("spans")).alias("spans"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark's items, and whether that is too much."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = contamination.match(docs, table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        contamination.n_hit(F.col("hits")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contamination.contaminated(F.col("hits"), F.col("n_words")).alias("contaminated"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in training sequences of 1,024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(table(spark, folder, "documents").select("doc_id", "text"), tokenizer)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the documents held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, table(spark, folder, "labels"), fold(F.col("doc_id"), 5) != 0)
    scored = toxicity.score(docs, model, name="score")
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


URL_RULES = [
    urls.Rule("allow", "org", "/"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by its URL."""
    return urls.judge(table(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.search(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, by a model that never saw the documents held out."""
    held_out = fold(F.col("doc_id"), 7) == 2
    docs = table(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"), (~held_out).alias("learn"))
    return katz.score(docs, "learn")


def removed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 200 bytes that occur again."""
    found = repeats.remove(table(spark, folder, "documents").select("doc_id", "text"))
    runs = F.aggregate(F.transform("removed", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0).cast("long"), lambda a, x: a + x)
    return found.select(
        "doc_id",
        (F.octet_length("kept") + runs).alias("n_bytes"),
        runs.alias("n_removed"),
        (F.size("removed") / 2).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of every document among those that have nine tenths of their word triples in common."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return jaccard.classes(docs, size=3, percent=90, keep_text=False).select("doc_id", "n_shingles", "component_id")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the 32 directions in which all vectors vary most, with equal variance on each."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    share = F.array(*map(F.lit, model.explained.tolist()))
    rows = whitening.apply(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        share[F.col("at")].alias("explained"),
        F.lit(model.error).alias("identity_error"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies correspond in every document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = alignment.align(table(spark, folder, "documents").select("doc_id", "text"), *files)
    return found.withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")


def close_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document's word triples, and its class among those that differ in two bits at most."""
    found = simhash.classes(table(spark, folder, "documents").select("doc_id", "text"), size=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
