"""The training-data jobs over a folder of tables, each a function of the session and the folder.

Tokenizer files are read from the folder that TOKENIZER_DIR names, unless it is given."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm import bpe, html_text, language, minhash, mixing, nearest, personal_data, quality, token_files, toxicity, vector_copies
from dimflow.llm.common import held_out
from dimflow.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document through the byte-level BPE and back: its number of tokens and the digests
    of the comma-joined ids and of the decoded text."""
    coder = bpe.ByteBpe.from_file(tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return token_digests(bpe.encode_and_decode(read_table(spark, tables_dir, "documents"), coder))


def token_digests(encoded: DataFrame, *more: str) -> DataFrame:
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), *more)


def taught_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels that may teach a classifier: those of documents that are not held out."""
    return read_table(spark, tables_dir, "labels").select("doc_id", "quality", "toxic").where(~held_out())


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """What the folder's labelled documents teach about toxic texts."""
    return toxicity.fit(read_table(spark, tables_dir, "documents"), taught_labels(spark, tables_dir))


def decided(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is toxic, learnt from labelled documents."""
    docs = read_table(spark, tables_dir, "documents")
    return decided(toxicity.scored(docs, toxicity_model(spark, tables_dir)), 0.5)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of each document by the vote of its most similar labelled documents."""
    docs = read_table(spark, tables_dir, "documents")
    return decided(quality.scored(docs, quality.fit(docs, taught_labels(spark, tables_dir))), 0.3)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learnt from three quarters of them."""
    docs, unseen = read_table(spark, tables_dir, "documents"), held_out(divisor=4, remainder=2)
    found = language.predicted(docs, language.fit(docs.where(~unseen)))
    return found.select("doc_id", unseen.alias("held_out"), "lang_pred", "score")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, compared on four-word shingles."""
    return minhash.near_duplicates(read_table(spark, tables_dir, "documents"), width=4, percent=80)


def embedding_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.98."""
    return vector_copies.near_duplicates(read_table(spark, tables_dir, "embeddings"), least=0.98)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the largest inner product."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest.top_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of all sources, weighing 1, 2, 3 in turn, takes from each document."""
    return mixing.mixed(read_table(spark, tables_dir, "documents"), weights=(1, 2, 3), most=3)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return html_text.extracted(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens written to compressed files and read back: where they start, how
    many there are, the end token included, and their checksum."""
    read = token_files.written_and_read(read_table(spark, tables_dir, "documents"),
                                        tokenizer_file("word_bpe_49k.json", tokenizer_dir), end=2)
    return read.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data: counts per kind and a digest of what the strict
    patterns find, and all spans."""
    found = personal_data.located(read_table(spark, tables_dir, "documents"))
    counts = [personal_data.n_spans("base", kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select(F.col("doc_id").cast("long").alias("doc_id"), *counts,
                        F.sha2(personal_data.span_text("base"), 256).alias("base_sha256"),
                        personal_data.span_text("spans").alias("spans"))
