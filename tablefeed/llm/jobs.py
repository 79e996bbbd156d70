"""Ready-to-run jobs over a folder of corpus tables: ``documents``, ``labels`` and ``embeddings`` as Parquet.

Each job takes the session and the folder and returns one row per document, piece
or match, with digests in place of long texts and token lists so that results stay small.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm import alignment, byte_bpe, packing, quality, toxicity, whitening
from tablefeed.llm.exact_search import highest_products
from tablefeed.llm.katz import with_scores
from tablefeed.llm.labels import in_fold, labelled_sample
from tablefeed.llm.multi_index import nearest
from tablefeed.llm.sharding import interleaved_shards
from tablefeed.llm.simhash import near_duplicates
from tablefeed.llm.substring_dedup import remove_repeats
from tablefeed.llm.token_counts import with_token_counts
from tablefeed.session import new_work_dir

# Lowest score that counts as label 1.
THRESHOLD = 0.3
# Most labelled documents that a classifier is trained on.
TOXICITY_SAMPLE = 6000
QUALITY_SAMPLE = 4000
WHITENED_SCHEMA = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to passages of 35 words or more that occur elsewhere too, and a digest of the rest."""
    cut = remove_repeats(_table(spark, folder, "documents"))
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with a multilingual byte-level vocabulary and decode it again: token counts and digests of both."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    back = byte_bpe.decode(byte_bpe.encode(_table(spark, folder, "documents"), ranks), ranks)
    return back.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mixed_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 16 shards of equal row counts that each hold the corpus' mixture of sources."""
    shards = interleaved_shards(_table(spark, folder, "documents"))
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document and the smallest id among its near duplicates."""
    groups = near_duplicates(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Neighbours:
    """Labelled neighbours from all folds but the held-out one."""
    return quality.train(labelled_sample(docs, labels.where(~in_fold("doc_id", 5, 0)), "quality", QUALITY_SAMPLE))


def toxicity_model(docs: DataFrame, labels: DataFrame):
    """Word weights learnt from all folds but the held-out one."""
    return toxicity.train(labelled_sample(docs, labels.where(~in_fold("doc_id", 4, 2)), "toxic", TOXICITY_SAMPLE))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality by the votes of its labelled neighbours; a fifth of the documents is held out of training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.with_quality(docs, quality_model(docs, _table(spark, folder, "labels")), into="score")
    return _predicted(scored, in_fold("doc_id", 5, 0))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity by its words; a quarter of the documents is held out of training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.with_toxicity(docs, toxicity_model(docs, _table(spark, folder, "labels")), into="score")
    return _predicted(scored, in_fold("doc_id", 4, 2))


def _predicted(scored: DataFrame, held_out) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score").withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of greedy longest-match tokens in each document, to size training runs before any text is tokenized."""
    counted = with_token_counts(_table(spark, folder, "documents").select("doc_id", "text"), _tokenizer("byte_bpe_50k.tiktoken"))
    return counted.select("doc_id", "n_tokens")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by cosine found for every fiftieth embedding."""
    return nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def highest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty highest integer inner products for every twentieth embedding."""
    return highest_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 leading whitened components of every embedding in steps of 1/64, one row each, with the fit's measured error."""
    rows = whitening.complete(_table(spark, folder, "embeddings")).select("vec_id", whitening.steps("embedding").alias("steps"))
    model = whitening.fit(rows, "steps", components=32)
    if model is None:
        return spark.createDataFrame([], WHITENED_SCHEMA)
    white = whitening.with_whitened(rows, "steps", model)
    parts = white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return parts.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.array(*map(F.lit, model.explained.tolist())), F.col("place")).alias("explained"),
        F.lit(whitening.identity_error(rows, "steps", model)).alias("identity_error"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of every document under a language model that learnt from nine tenths of them, beside that of its words alone."""
    held_out = in_fold("doc_id", 10, 0)
    scored = with_scores(_table(spark, folder, "documents"), learn=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how many links are the usual ones for their token."""
    docs = _table(spark, folder, "documents")
    found = alignment.linked(docs, _tokenizer("byte_bpe_50k.tiktoken"), _tokenizer("piece_bpe_32k.model"), groups=_digest)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest() if text else ""


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """The pieces of all documents with a checksum of their tokens and their places in sequences of 1024 tokens."""
    pieces = packing.token_pieces(docs, _tokenizer("byte_bpe_50k.tiktoken"))
    path = new_work_dir(docs.sparkSession, "token-pieces")
    pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).write.parquet(path)
    return packing.packed(docs.sparkSession.read.parquet(path))
