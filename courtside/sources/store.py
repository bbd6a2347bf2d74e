"""A folder of stored tables: bronze, the three flat tables, season stats,
failure logs and run summaries.

Tables are Parquet directories partitioned by season (bronze by endpoint and
season), read back with their declared schema.  Writes come in three kinds:

* ``append_distinct`` adds only rows the table does not hold yet (equal in
  every column, nulls included).  Appending the same batch twice, or re-running
  a write that was cut off mid-commit, changes nothing more.
* ``replace_partitions`` rewrites the seasons present in a DataFrame and
  leaves the others alone (dynamic partition overwrite).
* ``clear_partitions`` empties named seasons through a static partition
  overwrite, for seasons a rebuild leaves without rows.

Every stored row carries a fingerprint of all its columns, in two columns that
readers don't see.  So whether a row is stored already is answered from 16 bytes
a row; response bodies are neither read nor shuffled for it.

Partition replacement is not atomic across partitions; a single writer per
table is assumed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.rows import FINGERPRINT, row_fingerprint
from courtside.schemas import BRONZE, FAILURE_LOG, PLAYER_SEASON_STATS, RESPONSES, STORED_TABLES
from courtside.sources.tables import read_table

RUN_SUMMARY_PARTITIONS = ["competition", "season_code", "run_stamp"]

# Declared schema and partition columns of every stored table.
LAYOUT: dict[str, tuple[T.StructType, list[str]]] = {
    "bronze": (BRONZE, ["api", "season_code"]),
    "game_headers": (STORED_TABLES["game_headers"], ["season_code"]),
    "team_comparisons": (STORED_TABLES["team_comparisons"], ["season_code"]),
    "box_score_lines": (STORED_TABLES["box_score_lines"], ["season_code"]),
    "player_season_stats": (PLAYER_SEASON_STATS, ["season_code"]),
    "failure_log": (FAILURE_LOG, ["season_code"]),
    "response_log": (RESPONSES, ["season_code"]),
    "landed_lines": (STORED_TABLES["box_score_lines"], ["season_code"]),
}


def register_table(name: str, schema: T.StructType, partitions: list[str]) -> None:
    """Declare another stored table (schema and partition columns)."""
    LAYOUT[name] = (schema, partitions)


class TableStore:
    """Stored tables below ``root`` (any Hadoop file system path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    # ------------------------------------------------------------ paths
    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _fs_path(self, path: str):
        jpath = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, jpath

    def exists(self, name: str) -> bool:
        fs, jpath = self._fs_path(self.path(name))
        return bool(fs.exists(jpath))

    # ------------------------------------------------------------ reads
    def read(self, name: str) -> DataFrame:
        """The table with its declared schema and column order; an absent
        table reads as empty."""
        schema, _ = LAYOUT[name]
        if not self.exists(name):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        schema, _ = LAYOUT[name]
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    def _marked(self, name: str, df: DataFrame) -> DataFrame:
        """Rows as they are stored: the declared columns and the fingerprint."""
        return self._conform(name, df).select("*", *row_fingerprint(LAYOUT[name][0].names))

    def read_marked(self, name: str) -> DataFrame:
        """The table's rows as they are stored, fingerprint included."""
        schema, _ = LAYOUT[name]
        whole = T.StructType(schema.fields + [T.StructField(c, T.LongType()) for c in FINGERPRINT])
        return self.spark.read.schema(whole).parquet(self.path(name)).select(*whole.names)

    def stored_marks(self, name: str) -> DataFrame:
        """Partition columns and fingerprint of every stored row."""
        return self.read_marked(name).select(*LAYOUT[name][1], *FINGERPRINT)

    # ----------------------------------------------------------- writes
    def append_distinct(self, name: str, batch: DataFrame) -> None:
        """Add the distinct rows of ``batch`` that the table lacks.

        ``batch`` is read twice, so it must give the same rows again: write
        fetched responses somewhere first."""
        _, parts = LAYOUT[name]
        key = list(FINGERPRINT)
        fresh = self._marked(name, batch)
        if self.exists(name):
            marks = fresh.groupBy(*parts, *key).agg(F.count(F.lit(1)).alias("rows"))
            held = self.stored_marks(name).join(F.broadcast(marks.select(*parts).distinct()), parts, "left_semi")
            marks = (marks.select(*key, "rows").join(held.select(*key, F.lit(True).alias("held")).distinct(), key, "left")
                     .select(*key, "rows", F.col("held").isNotNull().alias("held")).persist())
            try:
                known, new, repeated = marks.agg(F.count_if("held"), F.count_if(~F.col("held")),
                                                 F.count_if(~F.col("held") & (F.col("rows") > 1))).first()
                if not new:
                    return
                # The shorter list tells the new rows; if it is short enough, the rows stay where they are.
                fresh = (fresh.join(marks.where("held"), key, "left_anti") if known < new
                         else fresh.join(marks.where(~F.col("held")), key, "left_semi"))
                self._append(name, fresh.dropDuplicates(key) if repeated else fresh)
            finally:
                marks.unpersist()
        else:
            self._append(name, fresh.distinct())

    def _append(self, name: str, marked: DataFrame) -> None:
        # Written straight from the tasks at hand: a season holding most rows
        # is still written by many tasks, one file per task.
        marked.write.mode("append").partitionBy(*LAYOUT[name][1]).parquet(self.path(name))

    def write_table(self, name: str, df: DataFrame | None, mode: str | None = None) -> None:
        """Write ``df`` to table ``name``.  No DataFrame: nothing happens.  No
        mode: create the table or add the rows it lacks.  ``append`` adds
        every row, ``overwrite`` replaces the whole table."""
        if df is None:
            return
        if mode is None:
            self.append_distinct(name, df)
            return
        _, parts = LAYOUT[name]
        (self._marked(name, df).write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(*parts)
         .parquet(self.path(name)))

    def ensure_table(self, name: str) -> None:
        """Create table ``name`` empty, with its declared schema, if absent."""
        if self.exists(name):
            return
        schema, parts = LAYOUT[name]
        (self.spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*parts)
         .parquet(self.path(name)))

    def replace_partitions(self, name: str, rows: DataFrame) -> None:
        """Rewrite exactly the partitions present in ``rows``."""
        _, parts = LAYOUT[name]
        (self._marked(name, rows).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*parts)
         .parquet(self.path(name)))

    def clear_partitions(self, name: str, values: list) -> None:
        """Empty the named partitions with a static partition overwrite.

        ``values`` holds one partition value (tables partitioned by one
        column) or one tuple of values (several columns) per partition.
        """
        if not values or not self.exists(name):
            return
        schema, parts = LAYOUT[name]
        view = f"courtside_{name}_{uuid.uuid4().hex[:8]}"
        data = [f for f in schema.fields if f.name not in parts]
        part_fields = [next(f for f in schema.fields if f.name == p) for p in parts]
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data + part_fields)
        self.spark.sql(f"CREATE TABLE {view} ({cols}) USING parquet "
                       f"PARTITIONED BY ({', '.join(parts)}) LOCATION '{self.path(name)}'")
        try:
            data_cols = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                                  for f in data)
            for value in values:
                value = value if isinstance(value, (tuple, list)) else (value,)
                spec = ", ".join(f"{p} = '{v}'" for p, v in zip(parts, value))
                self.spark.sql(f"INSERT OVERWRITE TABLE {view} PARTITION ({spec}) "
                               f"SELECT {data_cols} WHERE false")
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {view}")

    def replace_slices(self, name: str, rows: DataFrame, slices: list) -> None:
        """Make the table's partitions among ``slices`` hold exactly ``rows``:
        partitions with rows are rewritten, the others emptied."""
        _, parts = LAYOUT[name]
        rows = rows.persist()
        try:
            present = {tuple(r) if len(parts) > 1 else r[0]
                       for r in rows.select(*parts).distinct().collect()}
            self.replace_partitions(name, rows)
            self.clear_partitions(name, [v for v in slices if v not in present])
        finally:
            rows.unpersist()

    def remove_rows(self, name: str, rows: DataFrame) -> None:
        """Take every stored row that equals one of ``rows`` (nulls equal) out of
        the table, rewriting only the partitions that lose some."""
        if not self.exists(name):
            return
        _, parts = LAYOUT[name]
        key = list(FINGERPRINT)
        gone = self._marked(name, rows).select(*key).distinct().persist()
        try:
            touched = self.stored_marks(name).join(gone, key, "left_semi").select(*parts).distinct()
            slices = [tuple(r) if len(parts) > 1 else r[0] for r in touched.collect()]
            if slices:
                kept = self._marked(name, self.read(name).join(touched, parts, "left_semi")).join(gone, key, "left_anti")
                self.replace_slices(name, kept, slices)
        finally:
            gone.unpersist()

    # ------------------------------------------------------- side files
    def _writers(self) -> int:
        """Tasks that write one small file per run.  Creating the files takes the time, not their
        bytes, by which Spark would leave all of them to one task."""
        return 2 * self.spark.sparkContext.defaultParallelism

    def write_failure_lines(self, failures: DataFrame, runs: DataFrame) -> None:
        """Failure list of every run and season of ``runs`` as text lines
        ``failed_url: <url>  ---  status_code: <status>``, in game order.

        A list replaces the run's earlier one.  A run without failures gets an
        empty line, so that no failure outlives its cause."""
        status = F.coalesce(F.col("status_code").cast("string"), F.lit("None"))
        line = F.concat(F.lit("failed_url: "), F.col("url"), F.lit("  ---  status_code: "), status)
        run = ["season_code", "run_stamp"]
        none = runs.select(*run).distinct().join(failures.select(*run).distinct(), run, "left_anti")
        lines = (failures.select(*run, "game_code", "api", line.alias("value"))
                 .unionByName(none.withColumn("value", F.lit("")), allowMissingColumns=True))
        (lines.repartition(self._writers(), *run)
         .sortWithinPartitions(*run, "game_code", F.expr("array_position(array('Header', 'Boxscore', 'Comparison'), api)"))
         .select(*run, "value")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*run).text(self.path("failure_lines")))

    def read_failure_lines(self) -> DataFrame:
        """(value, season_code, run_stamp) of all failure lists."""
        return (self.spark.read.schema("value string, season_code string, run_stamp string")
                .text(self.path("failure_lines")).where("value != ''"))

    def write_run_summaries(self, summaries: DataFrame) -> None:
        """One JSON record per competition, season and run; rewriting a run
        replaces its record."""
        (summaries.repartition(self._writers(), *RUN_SUMMARY_PARTITIONS).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*RUN_SUMMARY_PARTITIONS).json(self.path("run_summaries")))

    def read_run_summaries(self, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).json(self.path("run_summaries")).select(*schema.names)

    # ----------------------------------------------------------- import
    def import_tables(self, folder: str, names: list[str]) -> None:
        """Bring tables of a Parquet folder into the store as sets.

        A table that the store holds already stays as it is: jobs may have
        changed it since it was imported."""
        for name in names:
            if self.exists(name):
                continue
            self.append_distinct(name, read_table(self.spark, folder, name))
