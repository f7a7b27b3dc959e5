"""Read the corpus tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from holdlake.sources.filesystem import literal_path


class Corpus:
    """A directory with one ``<name>.parquet`` file or dataset per table. Extra columns are kept."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @property
    def documents(self) -> DataFrame:
        """Documents, with ``doc_id``, ``text``, ``lang`` and ``source``."""
        return self._scan("documents")

    @property
    def labels(self) -> DataFrame:
        """``quality`` and ``toxic`` labels (0 or 1) by ``doc_id``, for a subset of documents."""
        return self._scan("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items to exclude from training data, with ``item_id`` and ``text``."""
        return self._scan("benchmark")

    @property
    def pages(self) -> DataFrame:
        """Raw web pages, with ``page_id``, ``url`` and ``html``."""
        return self._scan("pages")

    @property
    def embeddings(self) -> DataFrame:
        """Embedding vectors, with ``vec_id`` and ``embedding``."""
        return self._scan("embeddings")

    def _scan(self, name: str) -> DataFrame:
        return self.spark.read.parquet(literal_path(f"{self.folder}/{name}.parquet"))
