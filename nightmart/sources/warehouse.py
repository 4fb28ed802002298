"""Tables stored as plain Parquet under `<root>/<namespace>/<table>`, readable by any engine.

All clients share each table, so the directory count does not grow with the number of clients.
Writes use Spark's dynamic partition overwrite: new files go to a staging directory and replace
the table's partitions only once all of them are complete. A failed write therefore leaves the
existing rows intact, and a single job can read from and overwrite the same table.
Concurrent writers to a table are not supported.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, struct, to_json, xxhash64

from nightmart.operators.joins import anti_join
from nightmart.session import written_unsorted
from nightmart.sources.schemas import conform_to_schema, struct_type
from nightmart.sources.scratch import cached, new_scratch_path

# Unpartitioned tables get one constant partition, so they also use dynamic partition overwrite.
_DEFAULT_PARTITION_COLUMN = "part"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Glob for Spark's staging directories, and the marker it writes once all files are complete.
_STAGING = ".spark-staging-*"
_SUCCESS = "_SUCCESS"
_SWAPPED = "_SWAPPED"


@dataclass(frozen=True)
class Warehouse:
    """A root directory on any Hadoop file system. Namespaces are created with their first table."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, name: str, schema: str, **partition: Column) -> "Table":
        """Declare a table. One optional keyword gives the partition column and its expression."""
        ((partition_col, partition_expr),) = (
            partition or {_DEFAULT_PARTITION_COLUMN: lit("all")}
        ).items()
        return Table(self, name, schema, partition_col, partition_expr)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table using the DataFrame's own schema, and read it back."""
        return self.table(name, df.schema.toNullable().toDDL()).replace(df)

    def export(self, name: str, df: DataFrame) -> DataFrame:
        """Write to a new Parquet directory, preserving row order, and read it back."""
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def swap_in(self, name: str, df: DataFrame, partition_col: str) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.partitionBy(partition_col).parquet(self.path(name))

    def path(self, name: str) -> str:
        """Resolve a name to its full path, rejecting the root itself and anything outside it."""
        if not name or {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} is not a name inside the warehouse")
        return f"{self.root}/{name}"

    def find(self, pattern: str, depth: int = 1, most: int | None = None) -> list[str]:
        """Return the last `depth` path components of up to `most` glob matches, in order."""
        path, file_system = self._locate(pattern)
        statuses = islice(file_system.globStatus(path) or [], most)
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        path, file_system = self._locate(name)
        file_system.createNewFile(path)

    def hand_over(self, name: str, new_name: str) -> None:
        """Publish a completed directory with an atomic rename. The destination must not exist."""
        path, file_system = self._locate(name)
        if self.find(new_name) or not file_system.rename(
            path, self._locate(new_name)[0]
        ):
            raise OSError(f"cannot hand {name} over to {new_name}")

    def _locate(self, name: str) -> tuple:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path(name))
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())


@dataclass(frozen=True, eq=False)
class Table:
    """A table with a declared schema. All writes are safe to retry after an interruption.

    Partitions are time periods or a fixed number of buckets, so the partition count stays low.
    They are identified by directory name, such as 'week=2021-01-04'.
    """

    warehouse: Warehouse
    name: str
    schema: str
    column: str
    derivation: Column
    gathers: bool = True
    """Whether writes rebalance rows by the partition column and sort them by client."""

    @property
    def path(self) -> str:
        return self.warehouse.path(self.name)

    def unshuffled(self) -> "Table":
        """Return the same table, configured to write without shuffling or sorting.

        Each task writes one file per table partition in its input, so use this only for data
        that is already mostly clustered by the partition column.
        """
        return replace(self, gathers=False)

    def exists(self) -> bool:
        """Return whether at least one write has completed."""
        return bool(self.warehouse.find(f"{self.name}/{_SUCCESS}"))

    def is_complete(self) -> bool:
        """Return whether the table exists and has no partially committed write."""
        return self.exists() and not self._half_swapped()

    def stored_partitions(self) -> set[str]:
        return set(self.warehouse.find(f"{self.name}/*=*"))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the names of the partitions that the rows of `df` belong to."""
        if self.column == _DEFAULT_PARTITION_COLUMN:
            return self.stored_partitions()
        return {
            name for (name,) in df.select(self._partition_name()).distinct().collect()
        }

    def read(self, partitions: set[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all) without listing the files of any others."""
        existing = self.stored_partitions()
        selected = existing if partitions is None else existing & partitions
        if not selected:
            return self._no_rows()
        paths = (
            [self.path]
            if selected == existing
            else [f"{self.path}/{name}" for name in selected]
        )
        reader = self.warehouse.spark.read.schema(self.schema).option(
            "basePath", self.path
        )
        return reader.parquet(*sorted(paths)).drop(_DEFAULT_PARTITION_COLUMN)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and read it back."""
        self.recover()
        self._rewrite(df, None)
        return self.read()

    def revise(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: set[str] | None = None,
    ) -> None:
        """Overwrite the table, or the given partitions, with `transform` applied to their rows.

        No output row may belong to an existing partition outside `partitions`. `transform` must
        be idempotent, because an interrupted job cannot tell whether its write was committed.
        """
        self.recover()
        self._rewrite(transform(self.read(partitions)), partitions)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing those with the same keys. Keys must determine the partition."""
        if not self.exists():
            self.replace(df)
            return
        self.recover()
        with cached(self._shape(df)) as updates:
            self.revise(
                lambda existing: anti_join(existing, updates, keys).unionByName(
                    updates
                ),
                self.partitions_of(updates),
            )

    def mirror(self, df: DataFrame) -> None:
        """Like `replace`, but write only changed partitions. Suited to mostly unchanged data."""
        if not self.exists():
            self.replace(df)
            return
        self.recover()
        df = self._shape(df)
        checksum = F.sum(xxhash64(to_json(struct(*df.columns))).cast("DECIMAL(28, 0)"))
        new_checksums, old_checksums = (
            set(side.groupBy(self._partition_name()).agg(checksum).collect())
            for side in (df, self.read())
        )
        if changed := {name for name, _ in new_checksums ^ old_checksums}:
            self._rewrite(df.filter(self._partition_name().isin(*changed)), changed)

    def recover(self) -> None:
        """Finish committing any write that was interrupted after all its files were staged."""
        for staging_dir in self._half_swapped():
            staged_table = Table(
                self.warehouse, staging_dir, self.schema, self.column, self.derivation
            )
            self._swap_in(staged_table.read())
            self.warehouse.mark(f"{staging_dir}/{_SWAPPED}")

    def _half_swapped(self) -> list[str]:
        markers = self.warehouse.find(f"{self.name}/{_STAGING}/_S*", depth=2)
        staged_dirs = (
            name.removesuffix(f"/{_SUCCESS}") for name in markers if _SUCCESS in name
        )
        return [
            f"{self.name}/{name}"
            for name in staged_dirs
            if f"{name}/{_SWAPPED}" not in markers
        ]

    def _rewrite(self, df: DataFrame, partitions: set[str] | None) -> None:
        def find_first_file(partition: str) -> list[str]:
            return self.warehouse.find(f"{self.name}/{partition}/*", most=1)

        existing = self.stored_partitions()
        targets = existing if partitions is None else existing & partitions
        files_before = {partition: find_first_file(partition) for partition in targets}
        self._swap_in(df)
        # A partition with unchanged files received no rows, so truncate it unless already empty.
        for partition, old_file in files_before.items():
            if old_file != [_SUCCESS] and old_file == find_first_file(partition):
                empty_df = self._no_rows().drop(self.column)
                empty_df.write.parquet(f"{self.path}/{partition}", mode="overwrite")
        self.warehouse.mark(f"{self.name}/{_SUCCESS}")

    def _swap_in(self, df: DataFrame) -> None:
        df = self._shape(df)
        if self.column == _DEFAULT_PARTITION_COLUMN:
            df = df.withColumn(_DEFAULT_PARTITION_COLUMN, self.derivation)
        elif self.gathers:
            # Rebalancing avoids small files while still splitting skewed partitions across tasks.
            # Sorting lets queries that filter on one client skip other clients' Parquet pages.
            sort_cols = [
                name for name in (self.column, "client_id") if name in df.columns
            ]
            df = df.hint("rebalance", self.column).sortWithinPartitions(sort_cols)
        with nullcontext(df) if self.gathers else written_unsorted(df) as output_df:
            self.warehouse.swap_in(self.name, output_df, self.column)

    def _partition_name(self) -> Column:
        value = coalesce(self.derivation.cast("string"), lit(_NULL_PARTITION))
        return concat(lit(f"{self.column}="), value)

    def _no_rows(self) -> DataFrame:
        empty_array = f"CAST(array() AS ARRAY<STRUCT<{self.schema}>>)"
        return self.warehouse.spark.sql(f"SELECT inline({empty_array}) LIMIT 0")

    def _shape(self, df: DataFrame) -> DataFrame:
        if self.column in struct_type(self.schema).names:
            df = df.withColumn(self.column, self.derivation)
        return conform_to_schema(df, self.schema)
