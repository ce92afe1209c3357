"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, folder)`` and returns a table that is written
as Parquet and read again as the next stage's documents. All but the last
return the columns of the documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm.jaccard_join import near_duplicates
from sylvan.llm.jobs import END_OF_TEXT, tokenizer_file
from sylvan.llm.language_id import UNKNOWN, identify_language, learn_languages
from sylvan.llm.packing import pack_documents
from sylvan.llm.quality import quality_rules
from sylvan.llm.substring_dedup import without_repeats
from sylvan.plans.storage import materialize


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Documents handed to Python at a time. Executors keep the memory of the largest batches for all later stages.
BATCH_ROWS = 500


def in_small_batches(stage: Stage) -> Stage:
    """Have the session hand over few documents at a time, from this stage on."""

    @wraps(stage)
    def prepared(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
        return stage(spark, docs, folder)

    return prepared


@in_small_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in no known language and those that fit two about equally well."""
    judged = identify_language(docs, learn_languages(docs))
    return judged.where((F.col("language.lang_pred") != UNKNOWN) & (F.col("language.score") > 0.5)).select(*docs.columns)


@in_small_batches
def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are very short or mostly repetition."""
    return quality_rules(docs).where("quality.kept").select(*docs.columns)


@in_small_batches
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group that shares 80 % of its 5-word shingles."""
    groups = near_duplicates(docs, percent=80, shingle=5)
    others = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


@in_small_batches
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document has; drop documents of which nothing is left."""
    cut = without_repeats(docs).where("repeats.n_words > repeats.n_removed")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of what is left into sequences of 1024."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json").read_text(), END_OF_TEXT)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
