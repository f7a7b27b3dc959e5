"""Mix sources to target weights by capped water-filling, using only DataFrame operations.

Each source is allocated a share of the mix proportional to its weight, up to a maximum number of
*epochs*. A capped source's shortfall is redistributed to the others, again by weight. A source
allocated 2.4 epochs contributes every document twice, and a seeded sample of them a third time.

Texts are read but never shuffled. Edge cases:

* A null or empty text has size 0, and is repeated like any other document of its source.
* Null is treated as its own source. Sources with no words or no positive weight contribute nothing.
* Duplicate rows all count. Rows with the same id and text are sampled consecutively, so a
  fractional epoch may include only some of them. How many is deterministic, but not which ones.
* If the caps make the total unreachable, every weighted source stops at its cap.
* An empty table produces an empty mix.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdlake.errors import InvalidArgumentError
from holdlake.llm.columns import unique_column_name, with_lookup
from holdlake.llm.repeats import with_occurrence_index
from holdlake.operators.ordering import order_report, block_row_offset
from holdlake.operators.sizing import prepare_lookup, broadcast_if_small
from holdlake.scratch import checkpoint, materialize

MAX_EPOCHS = 3.0

# Adds ``weight`` to a table of ``source``, ``source_rows`` and ``source_size``.
Weights = Callable[[DataFrame], DataFrame]

_DRAW_BITS = 62


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name, defaulting to 0 for unlisted sources."""
    cases = [
        F.when(F.col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked_df = order_report(
            sources.withColumn("last", F.isnull("source")), ["last", "source"]
        )
        weight = F.lit([float(w) for w in cycle])[
            ((F.col("row_no") - 1) % len(cycle)).cast("int")
        ]
        return ranked_df.select(*sources.columns, weight.alias("weight"))

    return assign_weights


class MixPlan:
    """Determines how many copies of each document in ``docs`` go into a mix.

    Args:
        share: the size of the mix as a multiple of the size of ``docs``, in words.
        max_epochs: the maximum number of passes over a source.
        seed: the seed for sampling the documents of fractional epochs.

    Attributes:
        sources: ``source_size``, ``weight``, ``target`` and ``epochs`` for each ``source``.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        *,
        share: float = 1.0,
        max_epochs: float = MAX_EPOCHS,
        seed: int = 0,
    ):
        if share < 0 or max_epochs <= 0:
            raise InvalidArgumentError(
                "share must not be negative, and max_epochs be positive"
            )
        row_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
        self._docs = docs
        self._draw = F.shiftrightunsigned(row_hash, 64 - _DRAW_BITS)
        word_count = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast(
            "long"
        )
        self._measured = materialize(
            docs.select(
                "doc_id", "source", word_count.alias("size"), self._draw.alias("draw")
            )
        )
        source_stats = self._measured.groupBy("source").agg(
            F.count("*").alias("source_rows"), F.sum("size").alias("source_size")
        )
        self.sources = water_fill(checkpoint(weights(source_stats)), share, max_epochs)
        self._quotas = _quotas(self._measured, self.sources)

    def documents(self) -> DataFrame:
        """Return each document's ``size``, source statistics, ``copies`` and words ``taken``."""
        return self._with_copies(
            self._measured, F.col("draw"), "quota", "copies"
        ).select(
            "doc_id",
            "size",
            "quota.source_size",
            "quota.target",
            (F.col("copies") * F.col("size")).alias("taken"),
            "copies",
            "source",
        )

    def rows(self) -> DataFrame:
        """Return the mixed dataset with all input columns and one row per document copy."""
        quota_col = unique_column_name(self._docs, "quota")
        copies_col = unique_column_name(self._docs, "copy")
        return (
            self._with_copies(self._docs, self._draw, quota_col, copies_col)
            .withColumn(
                copies_col,
                F.explode(F.array_repeat(F.lit(0), F.col(copies_col).cast("int"))),
            )
            .drop(quota_col, copies_col)
        )

    def _with_copies(
        self, df: DataFrame, sample_key: Column, quota_col: str, copies_col: str
    ) -> DataFrame:
        """Add each row's source quota as ``quota_col`` and its copy count as ``copies_col``."""
        full_epochs = F.col(quota_col)["whole"]
        cutoff = F.col(quota_col)["last"]

        def with_copy_count(input_df: DataFrame, is_sampled: Column) -> DataFrame:
            return input_df.withColumn(
                copies_col, full_epochs + F.when(is_sampled, 1).otherwise(0)
            )

        docs_with_quota = with_lookup(
            df, F.col("source"), broadcast_if_small(self._quotas), quota_col
        )
        docs_with_copies = with_copy_count(
            docs_with_quota, sample_key <= cutoff["draw"]
        )
        if self._quotas.filter(F.isnotnull("quota.last.repeats")).isEmpty():
            return docs_with_copies
        needs_tiebreak = cutoff["repeats"].isNotNull() & (sample_key == cutoff["draw"])
        ranked_ties = with_occurrence_index(
            docs_with_quota.filter(needs_tiebreak), F.col("source"), copies_col
        )
        return docs_with_copies.filter(~needs_tiebreak).union(
            with_copy_count(ranked_ties, F.col(copies_col) < cutoff["repeats"])
        )


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``epochs`` and ``target`` to a table of ``source_size`` and ``weight``.

    The *level* is the target per unit of weight. Each iteration caps the sources saturated at the
    current level and redistributes the remainder among the others, until the level stops rising.
    """
    size = F.col("source_size")
    weight = F.greatest("weight", F.lit(0.0))
    level = 0.0
    while True:
        is_capped = size * max_epochs <= weight * level
        remaining_words = (
            F.sum(size) * share
            - F.sum(F.when(is_capped, size).otherwise(0)) * max_epochs
        )
        (next_level,) = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            break
        level = next_level
    target = F.least(size * float(max_epochs), weight * level)
    epochs = F.coalesce(F.try_divide(target, size), F.lit(0.0))
    return sources.withColumns({"target": target, "epochs": epochs})


def _quotas(doc_stats: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each source's full epochs (``whole``) and fractional-epoch cutoff (``last``).

    Documents are selected in sample key (``draw``) order while that brings the source closer to
    its target, so the error is at most half a document. To find the cutoff without sorting a
    source in a single task, its n documents are bucketed by key into about sqrt(n) strata. Only
    the stratum totals and the documents in the stratum containing the cutoff are sorted.
    If only some of the rows tied at the cutoff are selected, ``last.repeats`` holds their count.
    """
    full_epochs = F.floor("epochs")
    fractional_epoch = F.struct(
        (F.col("target") - full_epochs * F.col("source_size")).alias("words"),
        (F.ceil(F.sqrt("source_rows")) / float(1 << _DRAW_BITS)).alias(
            "strata_per_draw"
        ),
    )
    stratified_df = (
        with_lookup(
            doc_stats,
            F.col("source"),
            prepare_lookup(sources.select("source", fractional_epoch)),
            "due",
        )
        .filter(F.col("due.words") > 0)
        .withColumn("stratum", F.floor(F.col("draw") * F.col("due.strata_per_draw")))
    )
    stratum_key = F.struct("source", "stratum")
    cutoff_strata = prepare_lookup(
        stratified_df.groupBy("source", "stratum", "due.words")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "left", F.col("words") - block_row_offset(["source"], ["stratum"], "size")
        )
        .filter((F.col("left") > 0) & (F.col("left") <= F.col("size")))
        .select(stratum_key, "left")
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("source").orderBy("draw"))
    remaining_words = F.col("left") - (cumulative_size - F.col("size"))
    row_size = F.col("size") / F.col("rows")
    rows_needed = F.floor(F.try_divide(remaining_words, row_size) + 0.5)
    cutoff = F.struct(
        F.coalesce(F.max("taken"), F.min("draw") - 1).alias("draw"),
        F.max("repeats").alias("repeats"),
    )
    cutoffs = (
        with_lookup(stratified_df, stratum_key, cutoff_strata, "left")
        .filter(F.col("left").isNotNull())
        .groupBy("source", "left", "draw")
        .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        .withColumn("taken", F.when(row_size / 2 <= remaining_words, F.col("draw")))
        .withColumn(
            "repeats", F.when(rows_needed.between(1, F.col("rows") - 1), rows_needed)
        )
        .groupBy("source")
        .agg(cutoff)
    )
    quota = F.struct("source_size", "target", full_epochs.alias("whole"), "last").alias(
        "quota"
    )
    sources_with_cutoff = with_lookup(sources, F.col("source"), cutoffs, "last")
    return checkpoint(sources_with_cutoff.select("source", quota))
