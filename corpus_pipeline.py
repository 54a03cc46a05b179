"""From raw documents to training tokens, stage by stage.

Each stage takes the session, the documents its predecessor kept, and the folder of tables, and
returns a DataFrame. Documents keep their columns up to the last stage, which returns tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimflow.llm import bpe, minhash, mixing, personal_data, queries, toxicity
from dimflow.llm.common import stored
from dimflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a classifier, learnt from the folder's labels, calls toxic."""
    return toxicity.without_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return minhash.without_copies(docs, width=5, percent=80)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks personal data within the texts."""
    return personal_data.without_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents so that sources reach their target weights; some come more than once."""
    return mixing.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes every document; the digest of the decoded text shows that nothing was lost."""
    coder = bpe.ByteBpe.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    return queries.token_digests(bpe.encode_and_decode(docs, coder), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each stored for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
