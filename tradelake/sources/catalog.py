"""Catalog tables backed by Parquet folders under a common root."""

import hashlib
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelake.session import repartition_for_write
from tradelake.sources import folders

SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


class Namespace:
    """A catalog namespace and the root folder of its tables. Both are created if missing.

    ``name`` may be catalog-qualified. By default it is derived from the root path, so two roots never share
    a table. The files are the source of truth: a session with an empty catalog re-registers them.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.root = folders.qualify_path(spark, root)
        self.name = (
            name or f"tradelake_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        folders.make_folder(spark, self.root)
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.name} LOCATION :root",
            {"root": self.root},
        )
        location = folders.qualify_path(
            spark, unquote(spark.catalog.getDatabase(self.name).locationUri)
        )
        if location != self.root:
            raise ValueError(
                f"the namespace {self.name} belongs to {location}, not to {self.root}"
            )

    def path(self, name: str) -> str:
        """Return the path of a table or other output under the root."""
        return f"{self.root}/{name}"

    def attach(
        self, name: str, path: str, schema: StructType, layout_clause: str = ""
    ) -> str:
        """Register the Parquet files at ``path`` in place as an external table and return its qualified name."""
        table_name = f"{self.name}.{name}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}) USING parquet {layout_clause} LOCATION :path",
            {"path": folders.qualify_path(self.spark, path)},
        )
        return table_name

    def detach(self, name: str) -> None:
        """Drop an external table from the catalog without deleting its files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}.{name}")


@dataclass(frozen=True)
class Table:
    """A Parquet table that supports full overwrites and appends."""

    namespace: Namespace
    name: str
    schema: StructType

    @property
    def spark(self) -> SparkSession:
        return self.namespace.spark

    @property
    def path(self) -> str:
        return self.namespace.path(self.name)

    def exists(self) -> bool:
        """Return whether the table's folder exists."""
        return folders.exists(self.spark, self.path)

    def attach(self) -> str:
        """Register and refresh the table in the catalog, and return its qualified name."""
        table_name = self.namespace.attach(self.name, self.path, self.schema)
        self.spark.catalog.refreshTable(table_name)
        return table_name

    def read(self) -> DataFrame:
        """Read the table through the catalog, or return an empty DataFrame if it was never written."""
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        return self.spark.table(self.attach()).select(self.schema.names)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).save(self.path)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._writer(df).mode("append").save(self.path)

    def clear(self) -> None:
        """Truncate the table."""
        self.replace(create_empty_df(self.spark, self.schema))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return conform_to_schema(df, self.schema).write.format("parquet")


@dataclass(frozen=True)
class PartitionedTable(Table):
    """A Parquet table partitioned by the ``partition_by`` column.

    Writes are range-partitioned on that column and then on ``cluster_by``. A small partition becomes one
    file and a skewed one is split across tasks. In both cases the files are sorted for row-group skipping.
    """

    partition_by: str
    cluster_by: Sequence[str] = ()

    def attach(self) -> str:
        table_name = self.namespace.attach(
            self.name, self.path, self.schema, f"PARTITIONED BY ({self.partition_by})"
        )
        self.spark.sql(f"REPAIR TABLE {table_name} SYNC PARTITIONS")
        for folder in self.vacated_folders():
            value = folder.rpartition("=")[2]
            self.spark.sql(
                f"ALTER TABLE {table_name} DROP IF EXISTS PARTITION ({self.partition_by} = '{value}')"
            )
        return table_name

    def vacated_folders(self) -> list[str]:
        """Return the folders of emptied partitions, which a retention job can delete."""
        marked_folders = (
            marker.rpartition("/")[0]
            for marker in folders.find_in_subfolders(self.spark, self.path, "_SUCCESS")
        )
        return [
            folder
            for folder in marked_folders
            if folders.list_children(self.spark, folder) == ["_SUCCESS"]
        ]

    def read(self) -> DataFrame:
        """Read the table by path. Only SQL users need the catalog's partition metadata, which ``attach`` syncs."""
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(self.schema.names)
        )

    def replace_partitions(
        self, df: DataFrame, partition_values: Iterable[date | int | str]
    ) -> None:
        """Overwrite the partitions in ``partition_values`` with ``df``, leaving all other files unchanged.

        Dynamic partition overwrite skips partitions with no incoming rows, so those are emptied explicitly
        and dropped from the catalog. ``df`` is evaluated more than once and should be cheap to read.
        """
        prefix = f"{self.partition_by}="
        target_folders = (f"{prefix}{value}" for value in partition_values)
        folders_to_clear = {
            folder
            for folder in target_folders
            if folders.exists(self.spark, f"{self.path}/{folder}")
        }
        if folders_to_clear:
            folders_to_clear -= set(
                df.agg(
                    F.collect_set(F.concat(F.lit(prefix), self.partition_by))
                ).first()[0]
            )
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.path)
        for folder in folders_to_clear:
            # An empty partitioned write produces a success marker and no data files.
            empty_writer = (
                create_empty_df(self.spark, self.schema)
                .write.partitionBy(self.partition_by)
                .mode("overwrite")
            )
            empty_writer.options(
                **{SUCCESS_MARKER_SETTING: True}, partitionOverwriteMode="static"
            ).parquet(f"{self.path}/{folder}")
        if self.spark.catalog.tableExists(f"{self.namespace.name}.{self.name}"):
            self.attach()

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        sort_columns = [self.partition_by, *self.cluster_by]
        # Hashing mixes small partitions with large ones, so no single task opens most of the files. The input
        # partition ID acts as a salt for rows that are equal in every clustering column.
        repartitioned_df = repartition_for_write(
            conform_to_schema(df, self.schema),
            F.hash(self.partition_by),
            *sort_columns,
            F.spark_partition_id(),
        )
        return (
            repartitioned_df.sortWithinPartitions(*sort_columns)
            .write.format("parquet")
            .partitionBy(self.partition_by)
        )
