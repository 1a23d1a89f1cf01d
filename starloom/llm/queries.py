"""The operators applied to whole tables of a folder, with production parameters.

Each function takes (spark, source_dir) and reads ``<source_dir>/<table>.parquet``. Texts come back
as counts and checksums, so that results stay small and can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import alignment, archives, cleaning, language_model, neighbours, packing, personal_data, segmentation, sharding, similar_sets, substrings, toxicity
from starloom.session import scratch_path

BLANKS = "[\\x20\\x09-\\x0D]+"


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without the 13-word windows that an earlier document has."""
    cut = substrings.remove_repeats(documents(spark, source_dir), window=13)
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), BLANKS, " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 of their 4-word shingles."""
    return similar_sets.similar_documents(documents(spark, source_dir), size=4, percent=85)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in sequences of up to 2048 tokens, with a checksum of each piece's ids.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(documents(spark, source_dir), tokenizer, capacity=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in each document: counts and digest of the base kinds, and all spans as text."""
    found = personal_data.find_personal_data(documents(spark, source_dir))
    spans = F.col("personal_data")

    def listed(some):
        return F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(name):
        return F.size(F.filter(spans, lambda s: s["kind"] == name)).cast("bigint").alias(f"n_{name}")

    base = [kind.name for kind in personal_data.KINDS if kind.always]
    return found.select("doc_id", *map(count, base), F.sha2(listed(F.filter(spans, lambda s: s["order"] < len(base))), 256).alias("base_sha256"),
                        listed(spans).alias("spans"))


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    placed = sharding.shard_records(documents(spark, source_dir), shards=40, overhead=16)
    return placed.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def cleaned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line statistics of each document and whether it is kept."""
    return cleaning.clean_documents(documents(spark, source_dir)).drop("text")


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of each document, learned from labelled documents outside the held-out fifth."""
    docs = documents(spark, source_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.fit(docs.where(~held_out), labels.where(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector id, among all vectors."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of each document; a seventh of the documents is held out from training."""
    return language_model.score_texts(documents(spark, source_dir), "crc32(cast(cast(doc_id as string) as binary)) % 7 = 2")


def segmented_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The two best segmentations of each document by ``piece_bpe_32k.model`` in TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return segmentation.encode_documents(documents(spark, source_dir), model, n=2)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages written to WARC files, then read back through the index."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url", "html")
    index = archives.write_archives(pages, scratch_path(spark, "page-archives"))
    return archives.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` line up in each document."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.align_documents(documents(spark, source_dir), os.path.join(folder, "byte_bpe_50k.json"),
                                     os.path.join(folder, "piece_bpe_32k.model"))
