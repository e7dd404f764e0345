"""Readers for the input tables, each stored as one Parquet file or folder in a common data folder."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from metercast.operators.columns import require_columns, with_standard_names
from metercast.schemas import OPTIONAL_COLUMNS, TABLE_SCHEMAS
from metercast.sources import filesystem


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader for files of any age. By default Spark skips files a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


@dataclass(frozen=True)
class Tables:
    """Reads `<folder>/<name>.parquet` and casts it to its declared schema: `Tables(spark, folder)["meters"]`.

    Missing columns are never filled in. Reading fails unless they are in `OPTIONAL_COLUMNS`, in which case
    they are omitted and each job decides whether it needs them. Streams read at most `files_per_batch` files
    per trigger, so that a backlog is split into micro-batches of bounded size.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = 1000
    _stored_schemas: dict[str, StructType] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return _cast_to_schema(self.as_stored(name), name)

    def as_stored(self, name: str) -> DataFrame:
        """Read the table with the column names and types stored in its files."""
        return self.spark.read.schema(self._stored_schema(name)).parquet(
            self.path(name)
        )

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream of existing and newly arriving files."""
        path = self.path(name)
        has_files = (
            filesystem.exists(self.spark, path)
            and filesystem.size_in_bytes(self.spark, path) > 0
        )
        schema = self._stored_schema(name) if has_files else TABLE_SCHEMAS[name]
        reader = file_stream_reader(self.spark, self.files_per_batch).schema(schema)
        # The file stream source rejects a single-file path, but accepts a glob that matches a file or a folder.
        return _cast_to_schema(
            reader.parquet(f"{self.folder}/{{{name}.parquet}}"), name
        )

    def _stored_schema(self, name: str) -> StructType:
        if name not in self._stored_schemas:
            self._stored_schemas[name] = self.spark.read.parquet(self.path(name)).schema
        return self._stored_schemas[name]


def _cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    declared_types = {
        col.name: col.dataType.simpleString()
        for col in StructType.fromDDL(TABLE_SCHEMAS[table])
    }
    if df.dtypes == list(declared_types.items()):
        return df
    df = with_standard_names(df, among=declared_types)
    require_columns(
        df.columns,
        [
            name
            for name in declared_types
            if name not in OPTIONAL_COLUMNS.get(table, ())
        ],
    )
    present_columns = (name for name in declared_types if name in df.columns)
    return df.selectExpr(
        *(
            f"CAST({name} AS {declared_types[name]}) AS {name}"
            for name in present_columns
        )
    )
