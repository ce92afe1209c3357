"""Jobs over a folder of tables; each takes ``(spark, folder)`` and returns one row per document or match.

Tokenizer files are read from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylvan.llm.alignment import align_tokenizers
from sylvan.llm.byte_bpe import encode_decode
from sylvan.llm.divergence import source_divergence
from sylvan.llm.jaccard_join import near_duplicates
from sylvan.llm.language_id import identify_language, learn_languages
from sylvan.llm.licenses import find_licenses
from sylvan.llm.neighbours import nearest
from sylvan.llm.packing import pack_documents
from sylvan.llm.quality import quality_rules
from sylvan.llm.substring_dedup import without_repeats
from sylvan.llm.token_counts import count_tokens, learn_unigram, sentencepiece_vocabulary
from sylvan.llm.token_files import read_token_files, write_token_files
from sylvan.llm.top_k import top_k
from sylvan.plans.storage import work_dir

#: Closes every document in packed sequences and token files.
END_OF_TEXT = 2


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 4-word shingles."""
    return near_duplicates(_documents(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Size, symbols and repetition of every document, and whether it is kept."""
    return quality_rules(_documents(spark, folder)).select("doc_id", "quality.*")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's byte-level BPE ids and the text decoded from them, as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken").read_bytes()
    return encode_decode(_documents(spark, folder), ranks).select("doc_id", "bpe.*")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1024."""
    tokenizer = tokenizer_file("byte_bpe_50k.json").read_text()
    return pack_documents(_documents(spark, folder), tokenizer, END_OF_TEXT)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states."""
    return find_licenses(_documents(spark, folder)).select("doc_id", "licenses")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a unigram model whose scores are learnt from the documents.

    ``model`` names the folder that holds the model as text, an ordinary tokenizer file.
    """
    docs = _documents(spark, folder)
    model = learn_unigram(docs, sentencepiece_vocabulary(str(tokenizer_file("piece_bpe_32k.model"))))
    saved = work_dir(spark, "unigram-model")
    spark.createDataFrame([(model,)], "value string").coalesce(1).write.mode("append").text(saved)
    return count_tokens(docs, model).select("doc_id", "n_tokens", F.lit(saved).alias("model"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids to token files and describe what the files hold."""
    files = work_dir(spark, "token-files")
    tokenizer = tokenizer_file("word_bpe_49k.json").read_text()
    index = write_token_files(_documents(spark, folder), files, tokenizer, END_OF_TEXT)
    return read_token_files(index, files).select("doc_id", "start", "n_tokens", "ids_crc32", "file", "at")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    return without_repeats(_documents(spark, folder)).select("doc_id", "repeats.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from labelled ones outside the held-out fifth."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_languages(docs.where(~held_out))
    return identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "language.*")


def source_terms(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words depart from the other sources and from its language."""
    return source_divergence(_documents(spark, folder))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the twenty nearest vectors of every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level BPE and a sentencepiece model lie over each other in every document."""
    # executors keep the memory of the largest batches of documents handed to Python
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    byte_level, pieces = tokenizer_file("byte_bpe_50k.json").read_text(), tokenizer_file("piece_bpe_32k.model").read_bytes()
    aligned = align_tokenizers(_documents(spark, folder), byte_level, pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
