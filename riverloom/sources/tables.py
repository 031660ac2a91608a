"""Read a directory of Parquet tables and commit new versions atomically.

Input data is never modified. A job writes new Parquet directories under its output directory, then
a small JSON manifest, ``_commits/<number>.json``, that lists the paths of every table. If the job
fails before that, the previous manifest and its tables remain intact.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from functools import cached_property, partial
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession

from riverloom.runtime import (
    run_concurrently,
    get_file_system,
    aliased_columns,
    qualify_path,
    read_json,
    get_shared_dir,
    write_json,
)
from riverloom.sources.schemas import SCHEMAS, check_schema

# Compaction threshold for the parts of an upserted table, and for same-tier parts of a job's own log.
MAX_PARTS = 16


class Tables:
    """The tables in ``data_dir``, overlaid with any changes committed to ``out_dir``.

    ``data_dir`` contains one ``<name>.parquet`` file or directory per table, or is the output directory
    of an earlier job. ``out_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    An output directory supports only one writer at a time.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self._given_out_dir = out_dir
        _, input_manifest = self._last_commit(data_dir)
        self._version, output_manifest = (
            self._last_commit(out_dir) if out_dir else (0, {})
        )
        self._source = input_manifest.get("source") or qualify_path(spark, data_dir)
        output_entries = output_manifest.get("tables", {}).items()
        owned_entries = {
            name: entry
            for name, entry in output_entries
            if entry["paths"][-1].startswith(f"{self.out_dir}/")
        }
        self._entries = (
            output_manifest.get("tables", {})
            | input_manifest.get("tables", {})
            | owned_entries
        )
        self._streamed: dict[str, list[str]] = output_manifest.get("streamed", {})
        self.progress: dict[str, int] = output_manifest.get("progress", {})
        self._given: dict[str, DataFrame] = {}

    def asking(self, kind: str, requests: DataFrame | str | None) -> Tables:
        """Override the stored requests table with caller-supplied ``requests`` of one kind, if given.

        ``requests`` is a DataFrame or Parquet path with a ``request_id`` column. Missing argument columns are null.
        """
        if requests is not None:
            df = (
                self.spark.read.parquet(requests)
                if isinstance(requests, str)
                else requests
            )
            expressions = {name: name for name in ("request_id", *df.columns)} | {
                "kind": f"'{kind}'"
            }
            fields = (column.split() for column in SCHEMAS["requests"].split(","))
            typed_columns = (
                f"CAST({expressions.get(name, 'NULL')} AS {data_type}) AS {name}"
                for name, data_type in fields
            )
            self._given["requests"] = df.selectExpr(*typed_columns)
        return self

    @cached_property
    def out_dir(self) -> str:
        return qualify_path(
            self.spark,
            self._given_out_dir
            or f"{get_shared_dir(self.spark)}/riverloom-{uuid.uuid4().hex}",
        )

    def paths(self, name: str) -> list[str]:
        """Return the files or directories that make up a table or an export."""
        return (
            self._entries[name]["paths"]
            if name in self._entries
            else [f"{self._source}/{name}.parquet"]
        )

    def __contains__(self, name: str) -> bool:
        if name in self._entries or name not in SCHEMAS:
            return name in self._entries
        fs, path = get_file_system(self.spark, self.paths(name)[0])
        return fs.exists(path)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        return self.read(name, SCHEMAS.get(name) or self._entries[name]["schema"])

    def read(self, name: str, schema: str) -> DataFrame:
        """Read a table with the given schema, applying any upserts. Columns missing from its files are null."""
        entry = self._entries.get(name, {})
        base_df = self.spark.read.schema(schema).parquet(
            *self.paths(name)[: entry.get("first_change")]
        )
        if "key" not in entry:
            return base_df
        changes_df = self._changes(name, schema)
        unchanged_df = base_df.join(changes_df, entry["key"], "left_anti").select(
            base_df.columns
        )
        return unchanged_df.unionByName(
            changes_df.filter("NOT removed").drop("removed")
        )

    def state(self, *names: str) -> list:
        """Return a fingerprint (paths, modification times and sizes) for detecting changes to these tables."""
        resolved_paths = (
            get_file_system(self.spark, location)
            for name in names
            for location in self.paths(name)
        )
        return [
            [
                str(path),
                fs.getFileStatus(path).getModificationTime(),
                fs.getContentSummary(path).getLength(),
            ]
            for fs, path in resolved_paths
        ]

    def is_current(self, name: str, *sources: str) -> bool:
        """Return whether ``name`` was committed with the current fingerprint of the ``sources`` tables."""
        return name in self._entries and self._entries[name].get(
            "made_from"
        ) == self.state(*sources)

    def checked(self, name: str) -> DataFrame:
        """Read a table after validating its file schema against the declared schema."""
        check_schema(self.spark.read.parquet(*self.paths(name)), name)
        return self[name]

    def stream(self, name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a table, including all parts committed so far, as a streaming file source.

        A stream cannot retract rows, so this raises ``ValueError`` if the table has had non-append changes.
        """
        paths = self.paths(name)
        streamed_paths = self._streamed.get(name, [])
        if paths[: len(streamed_paths)] != streamed_paths or "key" in self._entries.get(
            name, {}
        ):
            raise ValueError(
                f"{name} has been rewritten; stream its compacted form into a new output folder"
            )
        self._streamed[name] = paths
        root = commonprefix(paths).rpartition("/")[0]
        # The braces make the path a glob, which can match individual files as well as directories.
        parts = ",".join(_escape_glob(path.removeprefix(f"{root}/")) for path in paths)
        options = {
            "maxFilesPerTrigger": files_per_batch,
            "recursiveFileLookup": True,
            "maxFileAge": "36500d",
        }
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**options)
            .parquet(f"{_escape_glob(root)}/{{{parts}}}")
        )

    def requests(self, kind: str, *columns: str) -> DataFrame:
        """Return the deduplicated requests of one kind, with ``request_id`` and the given columns."""
        return (
            self["requests"]
            .filter(f"kind = '{kind}'")
            .selectExpr("request_id", *columns)
            .distinct()
        )

    def outlets(self, kind: str) -> DataFrame:
        """Return the distinct outlet IDs referenced by requests of one kind."""
        requests_df = self["requests"].filter(
            f"kind = '{kind}' AND outlet_id IS NOT NULL"
        )
        return requests_df.selectExpr("outlet_id").distinct()

    def new_folder(self, name: str) -> str:
        """Return a unique, unused output path for ``name``."""
        return f"{self.out_dir}/{name}/{self._version + 1:06d}-{uuid.uuid4().hex[:12]}"

    def commit(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        upsert: Mapping[str, tuple[DataFrame, Sequence[str]]] | None = None,
        exports: Mapping[str, str] | None = None,
        progress: Mapping[str, int] | None = None,
        made_from: list | None = None,
        compression: str | None = None,
    ) -> None:
        """Atomically commit table overwrites, appends, upserts, already written exports and stream progress.

        ``upsert`` takes rows and their key columns. The rows are written as a new part and merged on read,
        keeping the latest row per key, so a small change needs only a small write. A row with ``removed``
        set to true deletes its key. ``made_from`` is the source fingerprint (see :meth:`state`) for the
        overwritten tables and exports. ``compression`` overrides the session's Parquet codec.
        """
        export_entries = {
            name: {"paths": [path], "made_from": made_from}
            for name, path in (exports or {}).items()
        }
        entries = self._entries | export_entries
        pending_writes = []

        def stage_write(
            name: str, df: DataFrame, existing_parts: Sequence[str] = (), **metadata
        ) -> None:
            path = self.new_folder(name)
            entries[name] = {
                "paths": [*existing_parts, path],
                "schema": df.schema.toDDL(),
                **metadata,
            }
            pending_writes.append(
                partial(df.write.parquet, path, compression=compression)
            )

        def stage_upsert(name: str, df: DataFrame, key: Sequence[str]) -> None:
            changes_df = (
                df
                if "removed" in df.columns
                else df.selectExpr("*", "false AS removed")
            )
            schema = df.drop("removed").schema.toDDL()
            parts = self._parts(name)
            if not parts:
                return stage_write(
                    name, changes_df.filter("NOT removed").drop("removed")
                )
            first_change = entries.get(name, {}).get("first_change", len(parts))
            if len(parts) >= MAX_PARTS and len(parts) > first_change:
                changes_df = (
                    self._changes(name, schema)
                    .join(changes_df, list(key), "left_anti")
                    .unionByName(changes_df)
                )
                parts = parts[:first_change]
            versioned_df = changes_df.selectExpr("*", f"{len(parts)} AS part")
            stage_write(
                name,
                versioned_df,
                parts,
                schema=schema,
                key=list(key),
                first_change=first_change,
            )

        def stage_log_append(name: str, df: DataFrame) -> None:
            # Tiered compaction keeps the part count low: merge every MAX_PARTS parts with the same append count.
            parts = self._parts(name)
            append_counts = entries.get(name, {}).get("appends", [])
            n_appends = 1
            while append_counts[1 - MAX_PARTS :] == [n_appends] * (MAX_PARTS - 1):
                df = (
                    self.spark.read.schema(df.schema)
                    .parquet(*parts[1 - MAX_PARTS :])
                    .union(df)
                )
                parts = parts[: 1 - MAX_PARTS]
                append_counts = append_counts[: 1 - MAX_PARTS]
                n_appends = n_appends * MAX_PARTS
            stage_write(name, df, parts, appends=[*append_counts, n_appends])

        for name, df in (replace or {}).items():
            stage_write(name, df, made_from=made_from)
        for name, df in (append or {}).items():
            if key := entries.get(name, {}).get("key"):
                stage_upsert(name, df, key)
            elif name in SCHEMAS:
                stage_write(name, df, self._parts(name))
            else:
                stage_log_append(name, df)
        for name, (df, key) in (upsert or {}).items():
            stage_upsert(name, df, key)
        run_concurrently(self.spark, *pending_writes)

        progress = {**self.progress, **(progress or {})}
        manifest = {
            "source": self._source,
            "tables": entries,
            "streamed": self._streamed,
            "progress": progress,
        }
        self._write_commit(self._version + 1, manifest)
        self._version, self._entries, self.progress = (
            self._version + 1,
            entries,
            progress,
        )

    def publish(self, name: str, df: DataFrame, **other_tables: DataFrame) -> DataFrame:
        """Commit ``df`` as the table ``name``, together with any other tables, and read it back."""
        self.commit(replace={name: df, **other_tables})
        return self.read(name, self._entries[name]["schema"])

    def _parts(self, name: str) -> list[str]:
        return self.paths(name) if name in self else []

    def _changes(self, name: str, schema: str) -> DataFrame:
        """Return the latest upserted row for each key, including the ``removed`` tombstone flag."""
        entry = self._entries[name]
        reader = self.spark.read.schema(f"{schema}, removed boolean, part int")
        df = reader.parquet(*entry["paths"][entry["first_change"] :])
        value_columns = (
            column for column in df.columns if column not in (*entry["key"], "part")
        )
        return df.groupBy(*entry["key"]).agg(
            *aliased_columns(
                **{column: f"max_by({column}, part)" for column in value_columns}
            )
        )

    def _last_commit(self, base_dir: str) -> tuple[int, dict]:
        fs, pattern = get_file_system(self.spark, f"{base_dir}/_commits/*.json")
        commits = fs.globStatus(pattern)
        if not commits:
            return 0, {}
        latest_path = commits[len(commits) - 1].getPath()
        return int(latest_path.getName().removesuffix(".json")), read_json(
            self.spark, latest_path.toString()
        )

    def _write_commit(self, version: int, manifest: dict) -> None:
        fs, commit_path = get_file_system(
            self.spark, f"{self.out_dir}/_commits/{version:010d}.json"
        )
        temp_path = commit_path.suffix(f".{uuid.uuid4().hex}.draft")
        write_json(self.spark, temp_path.toString(), manifest)
        if fs.exists(commit_path) or not fs.rename(temp_path, commit_path):
            raise RuntimeError(
                f"another job has committed to {self.out_dir} meanwhile; run this one again"
            )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet`` in ``data_dir``, inferring its schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``."""
    return re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", path)
