"""The corpus operators applied to the tables of a folder, ``job(spark, root)``.

Tokenizer files are read from the folder ``tokenizer_dir``, by default the one
that the environment variable ``TOKENIZER_DIR`` names on the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetshift.llm import (bpe_codec, collocations, decontamination, language, near_duplicates, neighbours, personal_data,
                            pseudo_likelihood, token_counts, toxicity, training_order)
from fleetshift.llm.batches import id_and_text, read_documents


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> bytes:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def bpe_tokenizer(tokenizer_dir: str | None = None) -> str:
    return tokenizer_file("byte_bpe_50k.json", tokenizer_dir).decode()


def fold(folds: int) -> F.Column:
    """Fold of a document: CRC-32 of its key written as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; one fold in five is held out from learning."""
    docs = read_documents(spark, root)
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    learn = labels.select("doc_id", F.col("toxic").alias("label")).where(fold(5) != 0)
    model = toxicity.train_toxicity_model(learn, id_and_text(docs))
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted", "offending"))


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    return token_counts.count_tokens(read_documents(spark, root), bpe_tokenizer(tokenizer_dir))


def language_model(docs: DataFrame, tokenizer_dir: str | None = None) -> language.LanguageModel:
    """A language model learned from two of three folds of ``docs``."""
    learn = docs.select("doc_id", F.col("lang").alias("label")).where(fold(3) != 1)
    pieces = language.letter_pieces(tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    return language.train_language_model(learn, id_and_text(docs), pieces)


def document_languages(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Predict the language of every document; one fold in three is held out from learning."""
    docs = read_documents(spark, root)
    return (language.identify_language(docs, language_model(docs, tokenizer_dir))
            .select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document."""
    return personal_data.personal_data(read_documents(spark, root))


def document_encodings(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; token counts and digests of both directions."""
    return bpe_codec.encoding_digests(read_documents(spark, root), bpe_tokenizer(tokenizer_dir))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 % or more."""
    return near_duplicates.near_duplicates(read_documents(spark, root), words=3, percent=85)


def document_benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, in whatever order."""
    benchmark = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    return decontamination.benchmark_overlap(read_documents(spark, root), benchmark)


def document_pseudo_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by a network trained on all of them."""
    return pseudo_likelihood.score_documents(read_documents(spark, root))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_documents(spark, root))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return neighbours.nearest_neighbours(spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet"))


def training_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token sequences in a shuffled training order, shard by shard."""
    return training_order.training_shards(read_documents(spark, root), bpe_tokenizer(tokenizer_dir))
