"""The operators applied to the tables of a folder, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import bpe, language, mixing, packed_ids, quality_model, quality_rules, secret_scan, simhash, top_k, url_filter, warc
from stockroom.session import materialize, shared_folder, small_batches


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def remainder(key: str, of: int) -> Column:
    """A fixed part of the rows, by the key's text: for holding rows out of training."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % of


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which the sources weigh 5, 2 and 1 in turn and no document stands more than twice."""
    found = mixing.copies(table(spark, folder, "documents"))
    return found.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and its group of near-duplicates."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages' addresses to allow and which to block."""
    return url_filter.judge(table(spark, folder, "pages"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: how many of each plain kind, a digest of where these stand, and all spans."""
    found = table(spark, folder, "documents").select("doc_id", secret_scan.spans(F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: s["kind"].isin(*secret_scan.BASE))

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, secret_scan.BASE), F.sha2(secret_scan.listed(plain), 256).alias("base_sha256"), secret_scan.listed(F.col("found")).alias("spans")
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one, by inner product of components in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table(spark, folder, "embeddings").where(whole).select(F.col("vec_id").cast("long").alias("id"), steps.alias("vector"))
    return top_k.search(vectors.where("id % 50 = 0"), vectors)


def token_ids(docs: DataFrame) -> DataFrame:
    """``doc_id, source, ids, n_tokens, decoded_sha256`` of every row; the digest is of the bytes that the ids decode to."""
    found = docs.select("doc_id", "source", bpe.encode_and_decode(F.col("text"), bpe.Vocabulary()).alias("found"))
    return found.select("doc_id", "source", "found.ids", F.size("found.ids").cast("long").alias("n_tokens"), F.sha2("found.decoded", 256).alias("decoded_sha256"))


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids, and of the bytes that they decode to."""
    found = token_ids(table(spark, folder, "documents"))
    return found.select("doc_id", "n_tokens", F.sha2(bpe.little_endian(F.col("ids")), 256).alias("ids_sha256"), "decoded_sha256")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    model = language.learn(docs.where(remainder("doc_id", 4) != 2))
    found = docs.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def quality_scores(spark: SparkSession, folder: str, least: float = 0.3) -> DataFrame:
    """Every document's quality, learned from four fifths of the labelled ones."""
    docs, held_out = table(spark, folder, "documents"), remainder("doc_id", 5) == 0
    model = quality_model.learn(docs, table(spark, folder, "labels").where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), quality_model.score(F.col("text"), F.col("n_chars"), model).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= least).cast("int"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep: fixed limits on length and repetition first, then the learned rules."""
    stats = materialize(quality_rules.statistics(table(spark, folder, "documents")))
    rules = quality_rules.learn(stats, table(spark, folder, "labels"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return stats.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & quality_rules.decide(rules)).alias("kept")
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to packed files, and check what is read back by a digest."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        model = file.read()
    path = shared_folder(spark)
    packed_ids.write_token_files(table(spark, folder, "documents"), path, model, end_id=2)
    return packed_ids.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, repeated payloads once, and list what is read back, each payload checked by its digest."""
    path = shared_folder(spark)
    warc.write(warc.with_revisits(table(spark, folder, "pages")), path)
    found = warc.read(spark, path, payload=False, verify=True).where(F.col("record_type").isin("response", "revisit"))

    def page(column: str) -> Column:
        return F.regexp_extract(column, r"urn:page:(-?\d+)$", 1).try_cast("long")

    return found.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
