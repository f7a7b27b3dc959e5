"""The raw archive: every line of every file version, as it was delivered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdlake.schema import ARCHIVE_LINES, VERSION_COLUMNS
from holdlake.sources.editions import CommitLog
from holdlake.sources.frames import conform_to_schema, read_parquet_paths

_VERSIONS_SCHEMA = StructType([ARCHIVE_LINES[name] for name in VERSION_COLUMNS])


class RawArchive:
    """An append-only Parquet table.

    Each append is one atomic commit, so a file version is never partially archived. Each commit
    also stores a list of its file versions, so detecting new ones does not scan archived lines.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._editions = CommitLog(spark, path)

    def exists(self) -> bool:
        return bool(self._editions.finished())

    def read(self) -> DataFrame:
        return self._scan("lines", ARCHIVE_LINES)

    def versions(self) -> DataFrame:
        """Return the name and modification time of each file version with archived lines."""
        return self._scan("versions", _VERSIONS_SCHEMA)

    def append(self, lines: DataFrame) -> int:
        """Append ``lines``, whose file versions must not be archived yet, and return the row count."""
        with self._editions.new("added") as commit_dir:
            conform_to_schema(lines, ARCHIVE_LINES).write.parquet(f"{commit_dir}/lines")
            written_df = read_parquet_paths(
                self.spark, [f"{commit_dir}/lines"], ARCHIVE_LINES
            )
            written_df.select(*VERSION_COLUMNS).distinct().write.parquet(
                f"{commit_dir}/versions"
            )
        return written_df.count()

    def _scan(self, subdir: str, schema: StructType) -> DataFrame:
        paths = [f"{commit.path}/{subdir}" for commit in self._editions.finished()]
        return read_parquet_paths(self.spark, paths, schema)
