"""Keyed tables that support compaction concurrently with reads and writes.

Compaction merges small commits into a *run*: a few large files, partitioned by day, with a key index. The run and
a manifest of what it replaces are published by one atomic rename, so readers always see each row exactly once.
An older run is also merged in unless it is at least twice as large, which keeps both the number of runs and the
write amplification logarithmic.

Replaced files are left in place because readers may still be using them. `superseded` lists them for expiry.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.types import DateType, StructField, StructType

from cartwarden import files
from cartwarden.operators.joins import prefilter_by_keys
from cartwarden.session import run_concurrently
from cartwarden.sources.key_index import KeyIndex
from cartwarden.sources.tables import AppendTable, create_empty_df
from cartwarden.workspace import Scratch

_PARTITION_COLUMN = "created_day"


class Compaction(NamedTuple):
    """Compaction metrics: the number of active data files before and after, and the number of rows rewritten."""

    files_before: int
    files_after: int
    rewritten_rows: int


class _Run(NamedTuple):
    name: str
    rows: int
    index: KeyIndex


class _Snapshot(NamedTuple):
    """Point-in-time table state: the runs (largest first), the commits they replace, and the uncompacted commits."""

    runs: list[_Run]
    replaced: list[str]
    loose: list[str]


class CompactingTable(AppendTable):
    """A table with a unique `key`. Runs are partitioned by the date of the `dated_by` timestamp column, if given.

    Compaction may run concurrently with the table's single writer. If `compact_after` is set, the writer compacts
    whenever that many commits have accumulated, and no other process may compact the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        key: str,
        dated_by: str | None = None,
        compact_after: int | None = None,
    ):
        super().__init__(spark, path, ddl)
        self.key = key
        self.dated_by = dated_by
        self.compact_after = compact_after
        self._runs_path = f"{path}/_compacted"

    def read(self, commit: str | None = None) -> DataFrame:
        return super().read(commit) if commit else self._read(self._snapshot())

    def read_days(self, first_day: date | None, last_day: date | None) -> DataFrame:
        """Read at least the rows in the date range or with a null date. Only compacted data is partition-pruned."""
        day = col(_PARTITION_COLUMN)
        in_range = (day >= first_day if first_day else lit(True)) & (
            day <= last_day if last_day else lit(True)
        )
        return self._read(self._snapshot(), day.isNull() | in_range)

    @contextmanager
    def unseen(self, incoming_df: DataFrame, key: str) -> Iterator[DataFrame]:
        """Yield incoming rows with new keys, scanning uncompacted commits and using index lookups for the runs."""
        snapshot = self._snapshot()
        if self.compact_after and len(snapshot.loose) >= self.compact_after:
            self.compact()
            snapshot = self._snapshot()
        if key != self.key or not snapshot.runs:
            with super().unseen(incoming_df, key) as new_df:
                yield new_df
            return
        with Scratch(self.spark) as scratch:
            incoming_df = scratch.keep(incoming_df)
            lookups = [
                partial(
                    run.index.keys_near, incoming_df, key, self._folder(run, "index")
                )
                for run in snapshot.runs
            ]
            row_count, *index_dfs = run_concurrently(
                self.spark, [incoming_df.count, *lookups]
            )
            existing_df = reduce(
                DataFrame.unionByName,
                index_dfs,
                self._read(snapshot._replace(runs=[])).select(key),
            )
            yield incoming_df.join(
                prefilter_by_keys(existing_df, key, incoming_df, row_count),
                key,
                "left_anti",
            )

    def compact(self) -> Compaction:
        """Merge the uncompacted commits into a run. Nothing is written if they are empty."""
        runs, replaced, uncompacted = before = self._snapshot()
        files_before = self._file_count(before)
        retained_runs = list(runs)
        row_count = self._read(before._replace(runs=[])).count()
        if row_count == 0:
            return Compaction(files_before, files_before, 0)
        while retained_runs and retained_runs[-1].rows < 2 * row_count:
            row_count += retained_runs.pop().rows

        df = self._read(before._replace(runs=runs[len(retained_runs) :]))
        run_name = f"{int(runs[-1].name) + 1 if runs else 0:010d}"
        with files.committing(self.spark, self._runs_path, run_name) as temp_path:
            build_index = partial(
                KeyIndex.build, df, self.key, row_count, f"{temp_path}/index"
            )
            index, _ = run_concurrently(
                self.spark,
                [build_index, partial(self._write_run, df, f"{temp_path}/rows")],
            )
            after = _Snapshot(
                [*retained_runs, _Run(run_name, row_count, index)],
                replaced + uncompacted,
                [],
            )
            manifest = {"runs": after.runs, "replaced": after.replaced}
            files.write_text(
                self.spark, f"{temp_path}/manifest.json", json.dumps(manifest)
            )
        return Compaction(files_before, self._file_count(after), row_count)

    def superseded(self) -> list[str]:
        """List directories replaced by compaction. They can be deleted once no reader or restarted job needs them."""
        runs, replaced, _ = self._snapshot()
        older = [
            name
            for name in files.list_visible_entries(self.spark, self._runs_path)
            if runs and name < runs[-1].name
        ]
        merged = sorted(set(older) - {run.name for run in runs})
        return [
            *self._commit_folders(replaced),
            *(f"{self._runs_path}/{name}" for name in merged),
        ]

    def exists(self) -> bool:
        return bool(
            self.commits() or files.list_visible_entries(self.spark, self._runs_path)
        )

    def _snapshot(self) -> _Snapshot:
        commits = self.commits()
        run_names = files.list_visible_entries(self.spark, self._runs_path)
        if not run_names:
            return _Snapshot([], [], commits)
        manifest = json.loads(
            files.read_text(
                self.spark, f"{self._runs_path}/{run_names[-1]}/manifest.json"
            )
        )
        replaced = set(manifest["replaced"])
        active_runs = [
            _Run(name, row_count, KeyIndex(*index))
            for name, row_count, index in manifest["runs"]
        ]
        return _Snapshot(
            active_runs,
            sorted(replaced.intersection(commits)),
            sorted(set(commits) - replaced),
        )

    def _read(
        self, snapshot: _Snapshot, partition_filter: Column | None = None
    ) -> DataFrame:
        dfs = []
        if snapshot.loose:
            dfs.append(
                self.spark.read.schema(self.schema).parquet(
                    *self._commit_folders(snapshot.loose)
                )
            )
        partitioned_schema = StructType(
            [*self.schema, StructField(_PARTITION_COLUMN, DateType())]
        )
        for run in snapshot.runs:
            run_df = self.spark.read.schema(partitioned_schema).parquet(
                self._folder(run, "rows")
            )
            dfs.append(
                (
                    run_df
                    if partition_filter is None
                    else run_df.filter(partition_filter)
                ).drop(_PARTITION_COLUMN)
            )
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else create_empty_df(self.spark, self.schema)
        )

    def _write_run(self, df: DataFrame, path: str) -> None:
        if self.dated_by:
            # Rebalance to write one file for a small daily partition and split a skewed one.
            dated_df = df.withColumn(_PARTITION_COLUMN, to_date(self.dated_by)).hint(
                "rebalance", _PARTITION_COLUMN
            )
            dated_df.write.partitionBy(_PARTITION_COLUMN).parquet(path)
        else:
            df.hint("rebalance").write.parquet(path)

    def _file_count(self, snapshot: _Snapshot) -> int:
        return len(self._read(snapshot).inputFiles())

    def _commit_folders(self, commits: Sequence[str]) -> list[str]:
        return [f"{self.path}/commit={commit}" for commit in commits]

    def _folder(self, run: _Run, subdir: str) -> str:
        return f"{self._runs_path}/{run.name}/{subdir}"
