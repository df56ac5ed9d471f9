"""Read and write relational database tables over JDBC."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from itertools import combinations, pairwise
from uuid import uuid4

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tradelake.operators.constraints import Definition
from tradelake.session import is_single_machine
from tradelake.sources.catalog import create_empty_df

SETTINGS_PREFIX = "spark.tradelake.jdbc."
# Uses the JDBC timestamp escape syntax, which is portable across databases.
_UPPER_BOUND_PREDICATE = """("{column}" <= {{ts '{time}'}})"""


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC table described by ``definition``. Timestamps are stored as UTC values without a time zone.

    ``connections`` limits the number of tasks that access the database concurrently.
    """

    spark: SparkSession
    url: str
    name: str
    definition: Definition
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 10_000

    @classmethod
    def configured(
        cls,
        spark: SparkSession,
        name: str,
        definition: Definition,
        url: str | None = None,
    ):
        """Build an instance from the ``spark.tradelake.jdbc.*`` settings.

        The supported keys are ``url``, ``user``, ``password`` and ``driver``. Spark redacts the password in its logs.
        """
        settings = {
            key: spark.conf.get(SETTINGS_PREFIX + key, None)
            for key in ("user", "password", "driver")
        }
        properties = {
            key: value for key, value in settings.items() if value is not None
        }
        return cls(
            spark,
            url or spark.conf.get(SETTINGS_PREFIX + "url"),
            name,
            definition,
            properties,
        )

    def create_if_absent(self) -> None:
        """Create the table, if missing, with the definition's types, lengths and NOT NULL constraints."""
        # Derby measures length in UTF-16 code units, and a code point can take two.
        units_per_char = 2 if self._is_derby else 1
        varchar_types = (
            f"{name} VARCHAR({length * units_per_char})"
            for name, length in self.definition.max_lengths.items()
        )
        write_schema = self._with_wall_clock(
            self.spark.createDataFrame([], self.definition.schema)
        ).schema
        table_schema = StructType(
            [
                StructField(f.name, f.dataType, f.name in self.definition.nullable)
                for f in write_schema
            ]
        )
        writer = (
            self.spark.createDataFrame([], table_schema)
            .limit(0)
            .write.format("jdbc")
            .options(**self._options)
        )
        writer.option("createTableColumnTypes", ", ".join(varchar_types)).mode(
            "ignore"
        ).save()

    def replace(self, df: DataFrame) -> None:
        """Truncate the table, preserving its definition, and load the defined columns from ``df``."""
        mode = "overwrite"
        for subset_df in self._sendable(
            self._with_wall_clock(df.select(self.definition.schema.names))
        ):
            subset_df.write.format("jdbc").options(**self._options, truncate=True).mode(
                mode
            ).save()
            mode = "append"

    def clear(self) -> None:
        """Truncate the table."""
        self.replace(create_empty_df(self.spark, self.definition.schema))

    def count(self) -> int:
        """Return the row count, computed in the database."""
        return int(
            self._answer(f"SELECT COUNT(*) AS row_count FROM {self.name}").first()[0]
        )

    def read(self, partition_column: str) -> DataFrame:
        """Read the whole table in parallel, with one connection per timestamp range of ``partition_column``."""
        upper_bounds = [
            _UPPER_BOUND_PREDICATE.format(column=partition_column, time=boundary)
            for boundary in self._even_cuts(partition_column)
        ]
        predicates = [
            f"NOT ({lower}) AND {upper}"
            for lower, upper in pairwise(["1 = 0", *upper_bounds, "1 = 1"])
        ]
        predicates[0] += f' OR "{partition_column}" IS NULL'
        properties = {**self.properties, "fetchsize": str(self.batch_rows)}
        df = self.spark.read.jdbc(
            self.url, self.name, predicates=predicates, properties=properties
        )
        return df.withColumns({name: self._as_instant(name) for name in self._times})

    def _even_cuts(self, column: str) -> list[str]:
        """Estimate balanced partition boundaries from daily row counts and min/max timestamps.

        With Spark's equal-width ranges, a single outlier timestamp would put nearly all rows on one connection.
        """
        aggregates = f'MIN("{column}") AS earliest, MAX("{column}") AS latest, COUNT(*) AS row_count'
        stats_df = self._answer(
            f'SELECT {aggregates} FROM {self.name} GROUP BY CAST("{column}" AS DATE)'
        ).dropna()
        *min_max_columns, count_column = stats_df.columns
        daily_stats = np.array(
            sorted(
                stats_df.select(
                    *map(F.unix_millis, map(self._as_instant, min_max_columns)),
                    count_column,
                ).collect()
            )
        )
        if not daily_stats.size:
            return []
        timestamps = daily_stats[:, :2].astype(np.int64).ravel()
        counts = daily_stats[:, 2].astype(np.int64)
        cdf = (
            np.column_stack([counts.cumsum() - counts, counts.cumsum()]).ravel()
            / counts.sum()
        )
        boundaries = np.interp(
            np.arange(1, self.connections) / self.connections, cdf, timestamps
        )
        return [
            str(boundary).replace("T", " ")
            for boundary in np.unique(boundaries.astype("datetime64[ms]"))
        ]

    def _answer(self, query: str) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**{**self._options, "dbtable": f"({query}) answer"})
            .load()
        )

    def _as_instant(self, column: str) -> Column:
        """Restore a UTC timestamp that JDBC interpreted in the JVM's default time zone."""
        return F.from_utc_timestamp(
            column, getattr(self.spark._jvm, "java.time.ZoneId").systemDefault().getId()
        )

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @property
    def _times(self) -> list[str]:
        return [
            column.name
            for column in self.definition.schema
            if column.dataType == TimestampType()
        ]

    @property
    def _options(self) -> dict:
        tuning_options = {
            "numPartitions": self.connections,
            "batchsize": self.batch_rows,
        }
        return {
            **self.properties,
            **tuning_options,
            "url": self.url,
            "dbtable": self.name,
        }

    def _with_wall_clock(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: _to_utc_timestamp_ntz(name) for name in self._times}
        )

    def _sendable(self, df: DataFrame) -> list[DataFrame]:
        """For Derby, split ``df`` into subsets that omit null string columns, as it rejects Spark's null binding."""
        if not self._is_derby:
            return [df]
        nullable_strings = [
            name
            for name in self.definition.nullable
            if df.schema[name].dataType == StringType()
        ]
        subsets = []
        for null_columns in (
            names
            for n in range(len(nullable_strings) + 1)
            for names in combinations(nullable_strings, n)
        ):
            subset_df = df
            for name in nullable_strings:
                subset_df = subset_df.filter(
                    F.col(name).isNull() == (name in null_columns)
                )
            subsets.append(subset_df.drop(*null_columns))
        return subsets


def _to_utc_timestamp_ntz(column: str) -> Column:
    return F.expr(
        f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )


@contextmanager
def staging_database(spark: SparkSession, url: str | None = None) -> Iterator[str]:
    """Yield the given or configured JDBC URL, falling back to an in-memory Derby database that is dropped on exit.

    The in-memory database runs in the driver JVM, so it is only available in local mode.
    """
    if url := url or spark.conf.get(SETTINGS_PREFIX + "url", None):
        yield url
        return
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )
    java_system = getattr(spark._jvm, "java.lang.System")
    java_system.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    derby_url = f"jdbc:derby:memory:tradelake_{uuid4().hex}"
    try:
        yield f"{derby_url};create=true"
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            getattr(spark._jvm, "java.sql.DriverManager").getConnection(
                f"{derby_url};drop=true"
            )
