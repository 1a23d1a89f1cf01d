"""Prepare a corpus for training: filter, deduplicate, mask and pack the documents of a folder.

``run(spark, source_dir)`` applies ``STAGES`` to ``documents``. Each stage takes (spark, docs,
source_dir) and returns a DataFrame that is written to the shared folder and read again as the next
stage's documents. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import packing, personal_data, similar_sets, substrings, toxicity
from starloom.llm.exchange import saved


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars`` counted anew where there is one."""
    return docs.select([F.length("text").cast(docs.schema["n_chars"].dataType).alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose toxicity stays below 0.5, by a model of the labelled documents."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.fit(docs, labels)
    score = "toxicity of the text"
    return toxicity.score_toxicity(docs, model, score_column=score).where(F.col(score) < 0.5).drop(score)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group linked by a similarity of 0.8."""
    groups = similar_sets.similar_documents(docs.select("doc_id", "text"), size=5, percent=80)
    return docs.join(groups.where("component_id < doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Texts without passages of 50 words or more that an earlier document has."""
    return _with_length(substrings.remove_repeats(docs, window=50), docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Texts with personal data and secrets replaced by their kind."""
    return _with_length(personal_data.mask_personal_data(docs), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of all texts in sequences of 2048."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The packed sequences of all documents in ``<source_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
