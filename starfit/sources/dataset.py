"""Input dataset for the built-in queries: a directory of Parquet tables with standard names."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starfit.sources import schemas
from starfit.sources.scratch import new_scratch_path, spread

_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class Dataset:
    """Reader for the input tables, each stored as a file or directory named `<name>.parquet`."""

    spark: SparkSession
    folder: str

    @property
    def ratings(self) -> DataFrame:
        """Historical ratings, used for profiling and training."""
        return self._read("ratings", schemas.RATINGS_SCHEMA)

    @property
    def probe_ratings(self) -> DataFrame:
        """Test ratings from the same period as `ratings`."""
        return self._read("probe_ratings", schemas.RATINGS_SCHEMA)

    @property
    def new_ratings(self) -> DataFrame:
        """The next incremental batch of ratings."""
        return self._read("new_ratings", schemas.RATINGS_SCHEMA)

    @property
    def movies(self) -> DataFrame:
        """The movie dimension table, with one row per movie."""
        return self._read("movies", schemas.MOVIES_SCHEMA)

    @property
    def title_patterns(self) -> DataFrame:
        """Search patterns to match against movie titles."""
        return self._read("title_patterns", schemas.PATTERNS_SCHEMA)

    def arrivals(self, table_name: str) -> str:
        """Return a path for streaming the table in place. The file source accepts a single file only as a glob."""
        return f"{self.folder}/{{{table_name}.parquet}}"

    def unpack(self, table_name: str) -> str:
        """Export a table of raw lines to text files and return the output directory."""
        output_dir = new_scratch_path(self.spark, table_name)
        # Readers strip a file's leading byte order mark (BOM), so double it when it is part of the first line.
        is_first_line_with_bom = f"monotonically_increasing_id() % {2**33} = 0 AND startswith(raw_line, '{_BYTE_ORDER_MARK}')"
        lines_df = spread(self._read(table_name, schemas.LINES_SCHEMA))
        lines_df.selectExpr(
            f"IF({is_first_line_with_bom}, '{_BYTE_ORDER_MARK}' || raw_line, raw_line)"
        ).write.text(output_dir)
        return output_dir

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
