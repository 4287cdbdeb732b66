"""Predefined jobs that each apply one text operator to a full table in a directory of ``<table>.parquet`` datasets."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.names import alias_expressions
from shelfcast.llm.chat import render_perspectives
from shelfcast.llm.encoding import decode_tokens, encode_documents
from shelfcast.llm.exact_dedup import mark_exact_duplicates
from shelfcast.llm.frames import LookupTable, extend
from shelfcast.llm.mixing import SourceMix
from shelfcast.llm.near_dedup import jaccard_join
from shelfcast.llm.pseudonyms import pseudonymise
from shelfcast.llm.quality import RESULT_COLUMNS, assess_quality
from shelfcast.llm.sharding import shard_documents
from shelfcast.llm.toxicity import fit_toxicity
from shelfcast.llm.vocabulary import Vocabulary
from shelfcast.llm.warc import resolve_archived_pages, read_archives, write_archives
from shelfcast.sources.scratch import resolve_output_dir, new_scratch_path

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
HOLDOUT_CONDITION = "crc32(cast(doc_id AS string)) % 5 = 0"
SECRET_CONFIG_KEY = "spark.shelfcast.pseudonyms.secret"
# This default is public and provides no security. It only lets the job run on sample data.
SAMPLE_SECRET = "sample-data-only"


def tiered_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per sorted source, cycling through 5, 2 and 1."""
    return list(islice(cycle((5, 2, 1)), len(sources)))


def quality_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition counts, divergences from the nearest language, and keep flag."""
    return assess_quality(_read_table(spark, data_dir, "documents")).select(
        "doc_id", *RESULT_COLUMNS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix with tiered weights and up to three epochs."""
    return SourceMix(_read_table(spark, data_dir, "documents"), tiered_weights).usage()


def slot_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_shards: int = 40
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, with ``slot`` as the position within the shard.

    The slot map is persisted in the output directory and rebalanced by later runs on that directory.
    """
    docs = _read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "crc32(coalesce(text, '')) AS text_crc32"
    )
    return shard_documents(
        docs, n_shards, f"{resolve_output_dir(spark, out_dir)}/slot_maps"
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "cast(NULL AS int) AS grown_shard",
        "virtual_slot",
        "map_version",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the document to keep in each group."""
    return mark_exact_duplicates(_read_table(spark, data_dir, "documents"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC and report each page as read back. Archives are retained only if ``out_dir`` is set."""
    archive_dir = f"{out_dir}/archives" if out_dir else new_scratch_path(spark)
    write_archives(_read_table(spark, data_dir, "pages"), archive_dir)
    return resolve_archived_pages(read_archives(spark, archive_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the tokens and decoded text."""
    vocabulary = Vocabulary.load(VOCABULARY_FILE, tokenizer_dir)
    decoded = decode_tokens(
        encode_documents(_read_table(spark, data_dir, "documents"), vocabulary),
        vocabulary,
    )
    digests = alias_expressions(
        ids_sha256="sha2(tokens, 256)", decoded_sha256="sha2(decoded, 256)"
    )
    return decoded.select("doc_id", "n_tokens", *digests)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using Jaccard similarity >= 0.8 on five-word shingles."""
    return jaccard_join(_read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the texts or labels of the 20% holdout set.

    Documents labelled toxic are the positive examples. Negative labels are only used to estimate the class prior.
    """
    docs = extend(
        _read_table(spark, data_dir, "documents").select("doc_id", "text"),
        held_out=f"coalesce({HOLDOUT_CONDITION}, false)",
    )
    train_labels = _read_table(spark, data_dir, "labels").filter(
        f"NOT {HOLDOUT_CONDITION}"
    )
    (prior,) = train_labels.selectExpr(
        "(count_if(toxic = 1) + 1) / (count(toxic) + 2)"
    ).first()
    toxic_lookup = LookupTable.of(
        train_labels.filter("toxic = 1").select("doc_id", "toxic").distinct()
    )
    positives = toxic_lookup.attach_sieved(docs, "doc_id", spread_by="doc_id").filter(
        "toxic = 1"
    )
    model = fit_toxicity(positives, docs.filter("NOT held_out"), prior)
    return model.score(docs).drop("text")


def chat_perspectives(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Render each conversation as one training example per participant, with tokens and loss masks."""
    return render_perspectives(
        _read_table(spark, data_dir, "conversations"),
        Vocabulary.load(VOCABULARY_FILE, tokenizer_dir),
    )


def pii_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with pseudonyms in the place of personal values. Set ``KEY_SETTING`` for real data."""
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, spark.conf.get(SECRET_CONFIG_KEY, SAMPLE_SECRET))


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
