"""Build a tokenized training mix from raw documents: quality filtering, exact and near dedup, mixing and tokenization.

Every stage is a function of ``(spark, docs, sf_dir)``. Its output is written as Parquet to the cluster's shared
directory and read back as the next stage's input, so losing an executor recomputes at most part of one stage.

Every stage treats null text as empty, processes text without truncation, and returns no rows for empty input. All
but the last pass their input columns through unchanged, including any extra columns, regardless of name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size, struct

from emberlake.llm import (
    exact_dedup,
    jaccard_join,
    mixing,
    pieces,
    quality_rules,
    recipe,
)
from emberlake.llm.queries import read_corpus_table
from emberlake.runtime.scratch import release_materialized, materialize, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, repetitive or incompressible.

    Empty text counts as too short. Duplicate rows are evaluated independently, and nulls in other columns are ignored.
    """
    return quality_rules.drop_low_quality(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the longest and breaking ties by smallest id.

    Null ids sort last, and identical rows are kept only once.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Null ids sort last, identical rows are kept only once, and all documents without words form one cluster.
    """
    return jaccard_join.drop_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target token shares by source, language and topic.

    A null source is its own category, and a null language keeps its share. Duplicate rows are kept or dropped together.
    """
    wrapped_docs = docs.select(
        struct("*").alias("document"), "doc_id", "text", "source", "lang"
    )
    annotated_docs = mixing.with_tokens_and_topic(wrapped_docs)
    mixture = mixing.fit_mixture(
        annotated_docs, recipe.MIX_TARGETS, recipe.MIX_BUDGET_SHARE
    )
    return (
        mixture.weigh(annotated_docs, key=["doc_id", "text"])
        .where("sampled")
        .select("document.*")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece, returning its id, language, source, token ids and token count.

    Every sequence ends with the EOS id, which is the only token for empty text. Duplicate rows are each encoded.
    """
    encoded = pieces.encode(
        docs, recipe.load_tokenizer(spark), carry=["doc_id", "lang", "source"]
    )
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_to_targets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus ``documents`` table. Only the final output is retained in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    materialized = []
    for name, stage in STAGES:
        with scratch_scope() as scope:
            docs = scope.keep(materialize(stage(spark, docs, sf_dir), name))
        release_materialized(*materialized)
        materialized = [docs]
    return docs
