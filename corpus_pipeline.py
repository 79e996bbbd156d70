"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before it left and the
folder of input tables. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm import jobs
from tablefeed.llm.quality import with_quality
from tablefeed.llm.simhash import near_duplicates
from tablefeed.llm.substring_dedup import remove_repeats
from tablefeed.llm.toxicity import with_toxicity
from tablefeed.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the toxicity classifier doesn't reject."""
    model = jobs.toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    score = _unused(docs, "toxicity")
    return with_toxicity(docs, model, into=score).where(F.col(score) < jobs.THRESHOLD).select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality classifier doesn't reject."""
    model = jobs.quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    score = _unused(docs, "quality")
    return with_quality(docs, model, into=score).where(F.col(score) >= jobs.THRESHOLD).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, that of the smallest id.

    Rows are told apart by id and text, so different texts with one id, or without any, are documents
    of their own. One without an id stays only if its whole group has none.
    """
    key, id = _unused(docs, "key"), F.col("doc_id")
    keyed = docs.withColumn(key, F.struct(id.isNull().alias("unnamed"), F.coalesce(id, F.lit(0)).alias("id"), F.xxhash64("text").alias("text")))
    kept = near_duplicates(keyed, id=key).select(F.col("component_id").alias(key)).distinct()
    return keyed.join(kept, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents without the passages that occur more than once; ``n_chars`` follows the text."""
    cut = remove_repeats(docs, keep=tuple(c for c in docs.columns if c != "text"))
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return cut.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token pieces packed into training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("SimHash near-dedup", drop_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``, writing what each one returns before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = new_work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name
