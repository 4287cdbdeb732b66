"""Pipeline that turns raw documents into a weighted, deduplicated and encoded training corpus.

Each stage takes the Spark session, the previous stage's output and the input directory. All stages except the last
return input rows unmodified. See the operator docstrings for how null, empty and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.encoding import encode_documents
from shelfcast.llm.exact_dedup import drop_exact_duplicates
from shelfcast.llm.jobs import VOCABULARY_FILE, tiered_weights
from shelfcast.llm.mixing import SourceMix
from shelfcast.llm.near_dedup import drop_near_duplicates
from shelfcast.llm.quality import filter_by_quality
from shelfcast.llm.vocabulary import Vocabulary
from shelfcast.sources.scratch import materialize_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or do not resemble prose in any known language."""
    return filter_by_quality(docs)


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight, repeating a document up to three times."""
    return SourceMix(docs, tiered_weights).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens`` and packed ``tokens``."""
    return encode_documents(docs, Vocabulary.load(VOCABULARY_FILE))


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", dedup_exact),
    ("near_dedup", dedup_near),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
