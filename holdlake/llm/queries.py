"""Predefined queries that run the corpus operators on the full tables in a data directory."""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdlake.llm.arrays import flatten_list_array
from holdlake.llm.decontamination import Decontaminator
from holdlake.llm.labelled import in_fold, training_labels
from holdlake.llm.minhash import MinHash
from holdlake.llm.mixing import MixPlan, cyclic_weights
from holdlake.llm.near_duplicates import NearDuplicates
from holdlake.llm.neighbours import VectorIndex
from holdlake.llm.quality import fit_quality
from holdlake.llm.sharding import document_size, shard_documents
from holdlake.llm.tables import Corpus
from holdlake.llm.token_files import (
    read_token_files,
    vocabulary_path,
    write_token_files,
)
from holdlake.llm.toxicity import ToxicityFilter
from holdlake.llm.url_filter import ALLOW, BLOCK, classify_urls, rule_table
from holdlake.llm.workers import Batches, map_batches
from holdlake.scratch import new_scratch_path

URL_RULES = (
    (BLOCK, "net/"),
    (ALLOW, "example.net/en/"),
    (BLOCK, "example.com/de/"),
    (ALLOW, "org/fr/"),
)
NEIGHBOURS = 20
QUERY_SPACING = 20
SOURCE_WEIGHTS = (5, 2, 1)
WORD_PAIRS = MinHash(shingle_words=2)
VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
SHARDS = 8

_CHECKSUMS = pa.schema(
    dict.fromkeys(("doc_id", "start", "n_tokens", "ids_crc32"), pa.int64())
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, most specific matching rule and verdict."""
    classified = classify_urls(
        Corpus(spark, data_dir).pages, rule_table(spark, URL_RULES)
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th id, excluding self-matches."""
    vectors = Corpus(spark, data_dir).embeddings
    queries = vectors.filter(F.col("vec_id") % QUERY_SPACING == 0)
    return VectorIndex(vectors).search(queries, NEIGHBOURS)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    corpus = Corpus(spark, data_dir)
    return (
        Decontaminator(corpus.benchmark)
        .find(corpus.documents)
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("item_ids").cast("long").alias("n_items"),
            F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a weighted mix the same size as the corpus."""
    return MixPlan(
        Corpus(spark, data_dir).documents, cyclic_weights(SOURCE_WEIGHTS)
    ).documents()


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by word bigrams and flag the one to keep per cluster."""
    return NearDuplicates(Corpus(spark, data_dir).documents, WORD_PAIRS).components()


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    docs = Corpus(spark, data_dir).documents
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(docs, output_dir, vocabulary_path(VOCABULARY), END_ID)
    stored = read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", "token_ids"
    )
    return map_batches(stored, _compute_checksums, _CHECKSUMS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on four fifths of the labels."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents
    held_out = in_fold(0, of=5)
    scored = ToxicityFilter(
        docs, training_labels(corpus.labels, "toxic", held_out)
    ).assess(docs)
    return scored.select(*_prediction_columns(held_out), "threshold", "rejected")


def shard_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across eight shards of nearly equal byte size."""
    return shard_documents(Corpus(spark, data_dir).documents, SHARDS).select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the labels."""
    corpus = Corpus(spark, data_dir)
    docs = corpus.documents
    held_out = in_fold(1, of=3)
    model = fit_quality(docs, training_labels(corpus.labels, "quality", held_out))
    return model.score(docs).select(*_prediction_columns(held_out))


def _prediction_columns(held_out: Column) -> list[Column | str]:
    predicted = (F.col("score") >= 0.5).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]


def _compute_checksums(batches: Batches) -> Batches:
    for batch in batches:
        ids, offsets = flatten_list_array(batch["token_ids"])
        packed = ids.astype("<u4")
        checksums = [
            zlib.crc32(packed[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        yield pa.record_batch([*batch.columns[:-1], checksums], schema=_CHECKSUMS)
