"""Jobs over a corpus folder: each applies one operation to a whole table of it.

Every job takes ``(spark, corpus_dir)``; the folder holds ``documents``,
``labels``, ``pages`` and ``embeddings`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm import quality, toxicity
from fundlake.llm.embedding_dedup import near_duplicate_vectors
from fundlake.llm.hidden_markov import text_likelihoods
from fundlake.llm.html_text import extract_main_text
from fundlake.llm.line_dedup import drop_repeated_lines
from fundlake.llm.multi_index import nearest_neighbours
from fundlake.llm.packing import pack_documents
from fundlake.llm.pii import replace_personal_data
from fundlake.llm.prefix_trie import conversation_trie, end_digests
from fundlake.llm.simhash import near_duplicates
from fundlake.llm.tokens import read_vocabulary, round_trip


# The session setting with the secret that surrogates are derived from, and the value used where it is unset.
KEY_SETTING, OPEN_KEY = "spark.fundlake.surrogateSecret", "not secret"
# A text is called toxic, or good, from these scores on.
TOXIC_SCORE, GOOD_SCORE = 0.5, 0.7


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product of every twentieth vector."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, corpus_dir, "documents"), read_vocabulary())


def vector_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Links, group and survivor flag of every embedding at a cosine of 0.95."""
    return near_duplicate_vectors(read_table(spark, corpus_dir, "embeddings"))


def document_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, corpus_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return round_trip(read_table(spark, corpus_dir, "documents"), read_vocabulary())


def surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get(KEY_SETTING, OPEN_KEY)


def pseudonymised_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """All documents with keyed surrogates in place of personal data."""
    return replace_personal_data(read_table(spark, corpus_dir, "documents"), surrogate_key(spark))


def repeated_line_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How many lines each document loses to earlier documents, and a digest of what stays."""
    kept = drop_repeated_lines(read_table(spark, corpus_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_main_text(read_table(spark, corpus_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def fold(parts: int) -> Column:
    """A document's part of ``parts``, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of training."""
    docs, labels = read_table(spark, corpus_dir, "documents"), read_table(spark, corpus_dir, "labels")
    model = toxicity.train(docs, labels.where(fold(5) != 0))
    return _scores(toxicity.with_score(docs, model), fold(5) == 0, TOXIC_SCORE)


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The quality classifier, with a quarter of the labels held out of training."""
    return quality.train(docs, labels.where(fold(4) != 2))


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out of training."""
    docs = read_table(spark, corpus_dir, "documents")
    model = quality_model(docs, read_table(spark, corpus_dir, "labels"))
    return _scores(quality.with_score(docs, model), fold(4) == 2, GOOD_SCORE)


def _scores(scored: DataFrame, held_out: Column, limit: float) -> DataFrame:
    scored = scored.select("doc_id", held_out.alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= limit).cast("int"))


def text_probabilities(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How likely every document is under a language model; a seventh of the documents is held out of training."""
    scored = text_likelihoods(read_table(spark, corpus_dir, "documents"), fold(7) != 2)
    held_out = F.coalesce(fold(7) == 2, F.lit(False)).alias("held_out")
    return scored.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def shared_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of conversations, what sharing it saves, and a digest of the conversations that end with it."""
    nodes, ends = conversation_trie(turns, conversations)
    nodes = nodes.join(end_digests(ends), "node", "left").withColumn("ends_sha256", F.coalesce("digest", F.sha2(F.lit(""), 256)))
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
