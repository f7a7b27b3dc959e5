"""Training corpus pipeline: toxicity filtering, deduplication, decontamination, mixing, sharding.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve the input columns, including any extra ones. Null and empty texts pass
through the three filters, and every stage accepts an empty DataFrame. See the operator modules in
``holdlake.llm`` for how other nulls, ties and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from holdlake.llm.decontamination import Decontaminator
from holdlake.llm.labelled import in_fold, training_labels
from holdlake.llm.mixing import MixPlan, cyclic_weights
from holdlake.llm.near_duplicates import NearDuplicates
from holdlake.llm.queries import SHARDS, SOURCE_WEIGHTS
from holdlake.llm.sharding import shard_documents
from holdlake.llm.tables import Corpus
from holdlake.llm.toxicity import ToxicityFilter
from holdlake.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold, holding out 20% of labels."""
    labels = training_labels(Corpus(spark, sf_dir).labels, "toxic", in_fold(0, of=5))
    return ToxicityFilter(docs, labels).keep_clean(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (5-word shingles, similarity >= 0.8)."""
    return NearDuplicates(docs).deduplicated()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    return Decontaminator(Corpus(spark, sf_dir).benchmark).drop_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (at most 3x) to match the target source weights."""
    return MixPlan(docs, cyclic_weights(SOURCE_WEIGHTS)).rows()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot``, balancing the shards by size in bytes."""
    return shard_documents(docs, SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = Corpus(spark, sf_dir).documents
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
