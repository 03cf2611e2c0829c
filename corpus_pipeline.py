"""From raw documents to packed training sequences.

Low-quality documents go first; then lines and documents that repeat earlier
ones; personal data is replaced; what is left is packed.  Each stage takes
``(spark, docs, corpus_dir)`` and works on all rows the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm import quality
from fundlake.llm.corpus_jobs import GOOD_SCORE, quality_model, read_table, surrogate_key
from fundlake.llm.line_dedup import drop_repeated_lines
from fundlake.llm.packing import pack_documents
from fundlake.llm.pii import replace_personal_data
from fundlake.llm.scratch import save
from fundlake.llm.simhash import keep_first
from fundlake.llm.tokens import read_vocabulary
from fundlake.plans.store import TableStore


def _like(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs``; ``n_chars`` counts the new texts."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_model(docs, read_table(spark, corpus_dir, "labels"))
    return quality.with_score(docs, model, "_quality").where(F.col("_quality") >= GOOD_SCORE).select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Documents without the lines that earlier ones hold."""
    return _like(drop_repeated_lines(docs), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_first(docs)


def replace_private(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Documents with surrogates for personal data."""
    return _like(replace_personal_data(docs, surrogate_key(spark)), docs)


def pack(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Places of all documents' pieces in training sequences."""
    return pack_documents(docs, read_vocabulary())


STAGES = [
    ("quality", keep_good),
    ("lines", drop_lines),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_private),
    ("packing", pack),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder, each written as a table before the next reads it."""
    store = TableStore.fresh(spark, "corpus")
    docs = read_table(spark, corpus_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, corpus_dir), store, name)
    return docs
