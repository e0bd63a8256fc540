"""Publishing table states safely.

Plain Parquet tables accept neither ``MERGE`` nor ``UPDATE``/``DELETE``, and
overwriting a path that the same plan reads destroys it.  So every change is
computed as the table's *next state* and published like this:

1. write the next state (or, for an append, only the new rows) to a new
   folder that no reader looks at yet;
2. write a small manifest naming the folders that make up the table, its
   schema and the runs applied so far, by writing a temporary file and
   renaming it into place.

A partitioned table can also have only some of its partitions replaced: the
manifest then names the folder that holds each partition, and the others keep
their files.

A table kept by key takes only the rows of the keys that a run touched: they are
added as a folder of their own, and of each key the rows of its last run are read.

A reader always starts from the newest manifest, so a job stopped at any
point leaves the table exactly as the last completed run published it; the
folder of an interrupted write is simply never referenced.  The manifest also
serves as the run log that makes reruns harmless.

A query planned on one state still finishes after the next was published:
folders that this process wrote are removed one state later.  Folders written by
anyone else are never touched.
"""

from __future__ import annotations

import json
import time
import uuid
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import and_, or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tablewright.operators.constraints import ConstraintError, Constraints
from tablewright.operators.key_filter import with_keys_of
from tablewright.session import FileSystem, setting

# In tables kept by key: the number of the state that a row was written for,
# negative where a key only lost its rows.
RUN = "__tw_run"

# A task that writes its own file per partition keeps this many open.  Only the rows of
# further partitions are sorted first, which spills once a task reads a large file.
OPEN_FILES = 100


@dataclass
class Manifest:
    """One committed state of a table.

    ``partitions`` is set once some partitions were replaced alone: it maps the
    folder name of each value of the first partition column to the segment that
    holds it.  ``marked`` tells whether a partition column has texts that
    :func:`to_partition` changes.  ``keys`` is set for a table kept by key.
    """

    seq: int
    segments: list[str]
    schema: StructType
    runs: list[str] = field(default_factory=list)
    rows_written: int | None = None
    partition_by: list[str] = field(default_factory=list)
    bucket_by: list[str] = field(default_factory=list)
    num_buckets: int | None = None
    catalog_table: str | None = None
    info: dict = field(default_factory=dict)
    committed_at: float = 0.0
    partitions: dict[str, str] | None = None
    marked: bool = False
    keys: list[str] = field(default_factory=list)

    def to_json(self) -> str:
        return json.dumps({
            "seq": self.seq, "segments": self.segments, "schema": self.schema.jsonValue(),
            "runs": self.runs, "rows_written": self.rows_written,
            "partition_by": self.partition_by, "bucket_by": self.bucket_by,
            "num_buckets": self.num_buckets, "catalog_table": self.catalog_table,
            "info": self.info, "committed_at": self.committed_at, "partitions": self.partitions, "marked": self.marked,
            "keys": self.keys,
        })

    @staticmethod
    def from_json(text: str) -> "Manifest":
        d = json.loads(text)
        return Manifest(
            seq=d["seq"], segments=d["segments"], schema=StructType.fromJson(d["schema"]),
            runs=d.get("runs", []), rows_written=d.get("rows_written"),
            partition_by=d.get("partition_by", []), bucket_by=d.get("bucket_by", []),
            num_buckets=d.get("num_buckets"), catalog_table=d.get("catalog_table"),
            info=d.get("info", {}), committed_at=d.get("committed_at", 0.0), partitions=d.get("partitions"), marked=d.get("marked", False),
            keys=d.get("keys", []))


class Warehouse:
    """Tables kept as Parquet folders under ``root``, published by manifest."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None, earlier_states: int = 1):
        """``earlier_states`` of each table stay readable for queries that were
        planned before the last publish."""
        self.spark = spark
        self._earlier_states = earlier_states
        self._retired: dict[str, list[list[tuple[str, str | None]]]] = {}
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark, self.root)
        self.database = database
        self._own_segments: set[str] = set()
        self._registered: dict[str, dict] = {}
        self._cache: dict[str, Manifest | None] = {}
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_catalog'")

    # ------------------------------------------------------------------ state
    def _manifest_dir(self, name: str) -> str:
        return f"{self.root}/{name}/_manifests"

    def manifest(self, name: str) -> Manifest | None:
        """Newest committed manifest of ``name``, or None if never published."""
        if name in self._cache:
            return self._cache[name]
        names = [n for n in self.fs.list_names(self._manifest_dir(name))
                 if n.endswith(".json") and not n.startswith(".")]
        found = None
        if names:
            found = Manifest.from_json(self.fs.read_text(f"{self._manifest_dir(name)}/{names[-1]}"))
        self._cache[name] = found
        return found

    def exists(self, name: str) -> bool:
        return self.manifest(name) is not None

    def applied_runs(self, name: str) -> list[str]:
        m = self.manifest(name)
        return list(m.runs) if m else []

    def read(self, name: str, partitions: list[str | None] | None = None) -> DataFrame:
        """The published state of ``name`` as a DataFrame, or only those
        ``partitions`` of its first partition column (values as text), of which
        alone the files are then listed."""
        m = self.manifest(name)
        if m is None:
            raise LookupError(f"table {name} has not been published")
        if partitions is not None:
            m = replace(m, partitions={n: s for n, s in self._partition_folders(m).items() if partition_value(n) in partitions})
            if not m.partitions:
                return self.spark.createDataFrame([], m.schema)
        return self.read_manifest(m)

    def read_manifest(self, m: Manifest) -> DataFrame:
        if m.catalog_table:
            self._ensure_bucketed_registered(m)
            return self.spark.table(m.catalog_table)
        if not m.segments:
            return self.spark.createDataFrame([], m.schema)
        reader = self.spark.read.schema(m.schema)
        if m.partition_by:
            # Partition values are read back from the folder names, typed by
            # the stored schema.  Segments are themselves named like a
            # partition, so that folders of several can be read together.
            if m.partitions is None:
                base, folders = m.segments[0], m.segments
            else:
                base, folders = m.segments[0].rsplit("/", 1)[0], [f"{s}/{n}" for n, s in m.partitions.items()]
            return reader.option("basePath", base).parquet(*folders).select(*[
                from_partition(F.col(f"`{f.name}`")).alias(f.name) if m.marked and f.name in m.partition_by and f.dataType.typeName() == "string"
                else F.col(f"`{f.name}`") for f in m.schema.fields])
        if m.keys:
            return self._newest(m).select(*[f"`{f.name}`" for f in m.schema.fields])
        return reader.parquet(*m.segments)

    def _newest(self, m: Manifest, touched: DataFrame | None = None, few: bool = False, by: list[str] | None = None) -> DataFrame:
        """Per key the rows of its last run, of all keys or of those ``touched``
        (found by the columns ``by`` if these are not the key), in one pass if each
        of these has ``few`` rows.  A NULL in a key matches nothing, so such rows
        all stay."""
        reader = self.spark.read.schema(StructType([*m.schema.fields, StructField(RUN, IntegerType())]))

        def stored(segments: list[str]) -> DataFrame:
            rows = reader.parquet(*segments)
            return rows if touched is None else with_keys_of(rows, touched, by or m.keys)

        rows = stored(m.segments)
        if len(m.segments) == 1:
            return rows.where(F.col(RUN) > 0)
        if few:
            last_run = F.max(F.abs(RUN)).over(Window.partitionBy(*[f"`{k}`" for k in m.keys]))
            return rows.withColumn("__last_run", last_run).where(F.col(RUN) == F.col("__last_run"))
        later = stored(m.segments[1:])
        last = later.groupBy(*[F.col(f"`{k}`").alias(f"__last_{k}") for k in m.keys]).agg(F.max(F.abs(RUN)).alias("__last_run"))
        replaced = reduce(and_, [rows[f"`{k}`"] == last[f"`__last_{k}`"] for k in m.keys], F.abs(rows[RUN]) < last["__last_run"])
        return rows.join(last, replaced, "left_anti").where(F.col(RUN) > 0)

    def read_keys(self, name: str, touched: DataFrame, few: bool = False, by: list[str] | None = None) -> DataFrame:
        """The published rows of a table kept by key that share a key with ``touched``,
        or the columns ``by`` if given; ``few`` tells that no key has many."""
        m = self.manifest(name)
        if not m.segments:
            return self.spark.createDataFrame([], m.schema)
        return self._newest(m, touched, few, by).select(*[f"`{f.name}`" for f in m.schema.fields])

    def read_greatest(self, name: str, column: str) -> DataFrame:
        """Published rows of ``name`` among which is the greatest ``column``, without
        working out which rows of a table kept by key are still valid.

        All rows of the last run are, so only rows that reach their greatest value can
        hold a greater one."""
        m = self.manifest(name)
        if not m.keys or len(m.segments) == 1:
            return self.read(name)
        stored = self.spark.read.schema(StructType([*m.schema.fields, StructField(RUN, IntegerType())]))
        least = stored.parquet(m.segments[-1]).where(F.col(RUN) > 0).agg(F.max(column)).scalar()
        return self.read_keys(name, stored.parquet(*m.segments).where(least.isNull() | (F.col(column) >= least))).select(column)

    def read_stream(self, name: str, files_per_trigger: int = 1_000) -> DataFrame:
        """Rows appended to ``name`` as a stream.  A stopped append that is sent
        again may deliver its rows twice."""
        m = self.manifest(name)
        if m is None:
            raise LookupError(f"table {name} has not been published")
        return (self.spark.readStream.schema(m.schema).option("maxFilesPerTrigger", files_per_trigger)
                .parquet(f"{self.root}/{name}/v*"))

    # ---------------------------------------------------------------- publish
    def _new_segment(self, name: str, seq: int, partitioned: bool = False) -> str:
        return f"{self.root}/{name}/{'segment=' if partitioned else ''}v{seq:06d}-{uuid.uuid4().hex[:8]}"

    def _partition_folders(self, m: Manifest) -> dict[str, str]:
        """The segment that holds each folder of the first partition column."""
        if m.partitions is not None:
            return dict(m.partitions)
        return {n: s for s in m.segments for n in self.fs.list_names(s) if "=" in n}

    def publish(self, name: str, df: DataFrame, *, mode: str = "replace",
                run_key: str | None = None, new_run_log: bool = False,
                partition_by: list[str] | None = None,
                bucket_by: list[str] | None = None, num_buckets: int | None = None,
                info: dict | None = None, constraints: Constraints | None = None,
                replace_partitions: list[str | None] | None = None,
                keys: list[str] | None = None, emptied: DataFrame | None = None, gather: bool = True) -> Manifest:
        """Write ``df`` as the next state of ``name`` (``mode='replace'``) or
        as rows added to it (``mode='append'``), then commit a manifest.

        With ``replace_partitions`` (values of the first column of
        ``partition_by``, as text), ``df`` holds the next rows of those
        partitions alone.  One without rows is gone afterwards; all others keep
        their files.

        Rows of one partition are gathered into few files.  Without ``gather`` each
        task writes its own, which saves a shuffle of a table with few partitions.

        With ``keys`` the table is kept by key.  ``mode='keys'`` then writes the
        next rows of all keys in ``df`` alone, which replace the stored ones;
        keys in ``emptied`` lose their stored rows even if ``df`` has none.

        ``run_key`` names the run; it is recorded so that callers can skip a
        run that was already applied.  ``new_run_log`` forgets the runs before,
        for a table that starts again.  Rows that break
        ``constraints`` raise :class:`ConstraintError`, and the table stays as it
        was.  Returns the committed manifest, whose ``rows_written`` counts the
        rows written by this call.
        """
        if mode not in ("replace", "append", "keys"):
            raise ValueError(f"unknown publish mode {mode}")
        prev = self.manifest(name)
        seq = (prev.seq + 1) if prev else 1
        if mode == "keys" and (prev is None or not keys or prev.keys != keys):
            raise ValueError("only a table kept by the same keys can have keys replaced")
        segment = self._new_segment(name, seq, partitioned=bool(partition_by))
        partition_by = list(partition_by or [])
        scoped = replace_partitions is not None and prev is not None
        if scoped and (not partition_by or prev.partition_by != partition_by):
            raise ValueError("only a table with the same partition columns can have partitions replaced")
        bucket_by = list(bucket_by or [])
        obs = Observation(f"publish_{uuid.uuid4().hex[:8]}")
        texts = [f.name for f in df.schema.fields if f.name in partition_by and f.dataType.typeName() == "string"]
        marked = reduce(or_, [to_partition(F.col(f"`{c}`")) != F.col(f"`{c}`") for c in texts], F.lit(False))
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"), F.count_if(marked).alias("marked"))
        catalog_table = None
        if bucket_by:
            if mode != "replace":
                raise ValueError("bucketed tables are replaced, not appended to")
            if not self.database:
                raise ValueError("bucketed tables need a catalog database")
            n = int(num_buckets or 8)
            catalog_table = f"`{self.database}`.`{name}__v{seq:06d}`"
            (observed.write.format("parquet").bucketBy(n, *bucket_by).sortBy(*bucket_by)
             .option("path", segment).mode("errorifexists").saveAsTable(catalog_table))
            num_buckets = n
        else:
            if partition_by:
                # Cluster rows by partition value so each folder gets a few
                # files; the rebalance lets AQE split a hot value over several
                # tasks and merge small ones.
                if gather:
                    observed = observed.hint("rebalance", *partition_by)
                for c in texts:
                    observed = observed.withColumn(c, to_partition(F.col(f"`{c}`")))
            if keys:
                observed = observed.withColumn(RUN, F.lit(seq))
                if emptied is not None:
                    observed = observed.unionByName(emptied.select(*keys).distinct().withColumn(RUN, F.lit(-seq)), allowMissingColumns=True)
            writer = observed.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            with nullcontext() if gather else setting(self.spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES)):
                writer.parquet(segment)
        rows = int(obs.get.get("rows", 0))
        self._own_segments.add(segment)

        if mode == "append" and prev is not None:
            if prev.partition_by or prev.catalog_table:
                raise ValueError("append is for unpartitioned, unbucketed tables")
            if prev.keys:
                raise ValueError("a table kept by key has keys replaced, not rows appended")
            segments = prev.segments + [segment]
            schema = merge_schemas(prev.schema, df.schema)
        elif mode == "keys":
            segments, schema = prev.segments + [segment], prev.schema
        else:
            segments = [segment]
            schema = df.schema
        before, partitions = {}, None
        if scoped:
            before = self._partition_folders(prev)
            kept = {n: s for n, s in before.items() if partition_value(n) not in replace_partitions}
            written = {n: segment for n in self.fs.list_names(segment) if "=" in n}
            if kept.keys() & written.keys():
                raise ValueError(f"rows outside the partitions to replace: {sorted(kept.keys() & written.keys())[:5]}")
            partitions = kept | written
            segments = sorted(set(partitions.values())) or [segment]
            if not partitions:
                partitions = None
        runs = (list(prev.runs) if prev and not new_run_log else []) + ([run_key] if run_key else [])
        manifest = Manifest(seq=seq, segments=segments, schema=schema, runs=runs,
                            rows_written=rows, partition_by=partition_by,
                            bucket_by=bucket_by, num_buckets=num_buckets,
                            catalog_table=catalog_table, info=dict(info or {}),
                            committed_at=time.time(), partitions=partitions,
                            marked=bool(obs.get.get("marked")) or (scoped and prev.marked), keys=list(keys or []))
        if constraints is not None:
            table = self.read_manifest(manifest)
            added = self.read_manifest(replace(manifest, segments=[segment], partitions=None))
            violations = constraints.violations(added, table)
            if violations:
                self._remove([(segment, manifest.catalog_table)])
                raise ConstraintError(name, violations)
        self._commit(name, manifest)
        if prev is not None and mode == "replace":
            self._retire(name, prev, set(segments), [f"{s}/{folder}" for folder, s in before.items()
                                                     if s in self._own_segments and (partitions or {}).get(folder) != s])
        return manifest

    def publish_roles(self, name: str, df: DataFrame, *, role_column: str, roles: list[str],
                      data_roles: set[str], keep: list[str], schema: StructType,
                      run_key: str | None = None, info: dict | None = None, keys: list[str] | None = None
                      ) -> tuple[Manifest, dict[str, str], dict[str, int]]:
        """Write ``df`` once, split into one folder per value of ``role_column``,
        and commit one manifest.

        Folders of a role in ``data_roles`` become part of the table after the
        already committed folders in ``keep`` (for instance an append-only
        part and a rewritten part); the others are side outputs of the run
        (such as a change set), recorded in ``info`` as ``<role>_segment``.
        With ``keys`` the table is kept by key: the rows written replace those in
        ``keep`` that have the same key.
        One job computes every part, so work shared by the parts is done once.
        Returns the manifest, the folder and the row count per role.
        """
        prev = self.manifest(name)
        seq = (prev.seq + 1) if prev else 1
        segment = self._new_segment(name, seq)
        obs = Observation(f"roles_{uuid.uuid4().hex[:8]}")
        counted = df.observe(obs, *[F.count_if(F.col(role_column) == F.lit(r)).alias(r)
                                    for r in roles])
        if keys:
            counted = counted.withColumn(RUN, F.lit(seq))
        counted.write.mode("errorifexists").partitionBy(role_column).parquet(segment)
        stats = obs.get
        counts = {r: int(stats.get(r, 0)) for r in roles}
        paths = {r: f"{segment}/{role_column}={r}" for r in roles if counts[r] > 0}
        for r in data_roles:
            if r in paths:
                self._own_segments.add(paths[r])
        runs = (list(prev.runs) if prev else []) + ([run_key] if run_key else [])
        data = [paths[r] for r in roles if r in data_roles and r in paths]
        m = Manifest(seq=seq, segments=list(keep) + data, schema=schema, runs=runs,
                     rows_written=sum(counts.values()),
                     info={**dict(info or {}),
                           **{f"{r}_segment": paths.get(r) for r in roles}},
                     committed_at=time.time(), keys=list(keys or []))
        self._commit(name, m)
        if prev is not None:
            self._retire(name, prev, set(m.segments))
        return m, paths, counts

    def _commit(self, name: str, manifest: Manifest) -> None:
        self.fs.mkdirs(self._manifest_dir(name))
        self.fs.write_text_atomic(f"{self._manifest_dir(name)}/{manifest.seq:08d}.json",
                                  manifest.to_json())
        self._cache[name] = manifest
        if name in self._registered:
            self.register_table(name, **self._registered[name])

    def _retire(self, name: str, old: Manifest, keep: set[str], folders: list[str] = []) -> None:
        """Note what only ``old`` used, and remove what states before it used."""
        unused = [(seg, old.catalog_table) for seg in old.segments if seg in self._own_segments and seg not in keep]
        states = self._retired.setdefault(name, [])
        states.append(unused + [(f, None) for f in folders])
        while len(states) > self._earlier_states:
            self._remove(states.pop(0))

    def _remove(self, unused: list[tuple[str, str | None]]) -> None:
        for folder, catalog_table in unused:
            if catalog_table:
                self.spark.sql(f"DROP TABLE IF EXISTS {catalog_table}")
            self.fs.delete(folder)
            self._own_segments.discard(folder)

    def forget_earlier_states(self, name: str) -> None:
        """Remove at once what only earlier states of ``name`` used."""
        for unused in self._retired.pop(name, []):
            self._remove(unused)

    def _ensure_bucketed_registered(self, m: Manifest) -> None:
        if self.spark.catalog.tableExists(m.catalog_table.replace("`", "")):
            return
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in m.schema.fields)
        keys = ", ".join(f"`{c}`" for c in m.bucket_by)
        self.spark.sql(
            f"CREATE TABLE {m.catalog_table} ({cols}) USING parquet "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {m.num_buckets} BUCKETS "
            f"LOCATION '{m.segments[0]}'")

    # ---------------------------------------------------------------- catalog
    def publish_view(self, name: str, sql: str, *, comment: str | None = None,
                     column_comments: dict[str, str] | None = None) -> str:
        """Create or replace the catalog view ``database.name`` over the
        SELECT ``sql`` (see :meth:`source_sql` to read a published table)."""
        if not self.database:
            raise ValueError("views need a catalog database")
        body = sql
        view = f"`{self.database}`.`{name}`"
        cols = ""
        if column_comments:
            parts = []
            for c in column_comments:
                parts.append(f"`{c}` COMMENT {sql_string(column_comments[c])}")
            cols = " (" + ", ".join(parts) + ")"
        com = f" COMMENT {sql_string(comment)}" if comment else ""
        self.spark.sql(f"CREATE OR REPLACE VIEW {view}{cols}{com} AS {body}")
        return view

    def source_sql(self, name: str) -> str:
        """SQL that reads the published state of ``name`` by its folders."""
        m = self.manifest(name)
        if m is None:
            raise LookupError(name)
        if m.catalog_table:
            return f"SELECT * FROM {m.catalog_table}"
        if m.keys and len(m.segments) > 1:
            return self._newest_sql(name, m)
        if len(m.segments) != 1 or m.partitions is not None:
            raise ValueError("a view over a multi-folder table needs a stored copy")
        return f"SELECT * FROM parquet.`{m.segments[0]}`"

    def _newest_sql(self, name: str, m: Manifest) -> str:
        """:meth:`_newest` as the text of a view."""
        def stored(segments):
            return f"parquet.`{self.root}/{name}/{{{','.join(s.removeprefix(f'{self.root}/{name}/') for s in segments)}}}`"

        columns = ", ".join(f"r.`{f.name}`" for f in m.schema.fields)
        keys = ", ".join(f"`{k}`" for k in m.keys)
        same = " AND ".join(f"r.`{k}` = l.`{k}`" for k in m.keys)
        return (f"SELECT {columns} FROM {stored(m.segments)} AS r LEFT ANTI JOIN "
                f"(SELECT {keys}, max(abs({RUN})) AS last_run FROM {stored(m.segments[1:])} GROUP BY {keys}) AS l "
                f"ON {same} AND abs(r.{RUN}) < l.last_run WHERE r.{RUN} > 0")

    def _is_table(self, name: str) -> bool:
        full = f"{self.database}.{name}"
        return self.spark.catalog.tableExists(full) and self.spark.catalog.getTable(full).tableType != "VIEW"

    def register_table(self, name: str, *, comment: str | None = None,
                       column_comments: dict[str, str] | None = None, as_view: bool = False) -> str:
        """Register the published state of ``name`` as ``database.name`` with
        table and column comments.  The name follows every later state that this
        warehouse publishes.  A table kept in several folders is registered as
        a view over them; with ``as_view`` every table is.  A view is replaced in
        one step, so that its name can be read at any time.  A partitioned table
        shows an empty text in its partition columns with the mark of
        :func:`to_partition`."""
        if not self.database:
            raise ValueError("tables need a catalog database")
        m = self.manifest(name)
        self._registered[name] = {"comment": comment, "column_comments": column_comments, "as_view": as_view}
        if as_view and m.partition_by:
            raise ValueError("a partitioned table is registered as a table")
        if (as_view or len(m.segments) > 1) and not m.partition_by:
            if self._is_table(name):
                self.spark.sql(f"DROP TABLE `{self.database}`.`{name}`")
            comments = {f.name: (column_comments or {}).get(f.name, "") for f in m.schema.fields}
            if m.keys and len(m.segments) > 1:
                return self.publish_view(name, self._newest_sql(name, m), comment=comment, column_comments=comments)
            columns = ", ".join(f"`{f.name}`" for f in m.schema.fields)
            # Folders of an older schema lack its later columns.
            parts = [self.spark.read.parquet(s).schema.fieldNames() for s in m.segments]
            selects = [f"SELECT {', '.join(f'`{f.name}`' if f.name in have else f'CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`' for f in m.schema.fields)} FROM parquet.`{s}`"
                       for s, have in zip(m.segments, parts)]
            return self.publish_view(name, f"SELECT {columns} FROM ({' UNION ALL '.join(selects)})", comment=comment,
                                     column_comments=comments)
        table = f"`{self.database}`.`{name}`"
        cols = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}"
            + (f" COMMENT {sql_string(column_comments[f.name])}"
               if column_comments and f.name in column_comments else "")
            for f in m.schema.fields)
        parts = ""
        if m.partition_by:
            parts = " PARTITIONED BY (" + ", ".join(f"`{c}`" for c in m.partition_by) + ")"
        com = f" COMMENT {sql_string(comment)}" if comment else ""
        self.spark.sql(f"DROP {'TABLE' if self._is_table(name) else 'VIEW'} IF EXISTS {table}")
        self.spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet{parts}{com} "
                       f"LOCATION '{m.segments[0]}'")
        if m.partitions is not None:
            for path in self._leaf_folders([f"{s}/{n}" for n, s in m.partitions.items()], len(m.partition_by) - 1):
                values = [partition_value(n) for n in path.split("/")[-len(m.partition_by):]]
                spec = ", ".join(f"`{c}` = {'NULL' if v is None else sql_string(v)}" for c, v in zip(m.partition_by, values))
                self.spark.sql(f"ALTER TABLE {table} ADD PARTITION ({spec}) LOCATION {sql_string(path)}")
        elif m.partition_by:
            self.spark.sql(f"MSCK REPAIR TABLE {table}")
        return table

    def _leaf_folders(self, folders: list[str], levels: int) -> list[str]:
        for _ in range(levels):
            folders = [f"{f}/{n}" for f in folders for n in self.fs.list_names(f) if "=" in n]
        return folders


# Folder names have one name for both an empty text and NULL, so an empty text is
# written as this mark, and one that begins with the mark gets another.
_MARK = "\x01"


def to_partition(value: Column) -> Column:
    """A text as it is kept in a partition's folder name."""
    return F.when((value == "") | value.startswith(_MARK), F.concat(F.lit(_MARK), value)).otherwise(value)


def from_partition(value: Column) -> Column:
    """The reverse of :func:`to_partition`; filters on it still prune folders."""
    return F.when(value.startswith(_MARK), F.substring(value, 2, 1 << 30)).otherwise(value)


def partition_value(folder: str) -> str | None:
    """The value, as text, that a partition's folder name ``column=value`` stands for."""
    value = folder.split("=", 1)[1]
    return None if value == "__HIVE_DEFAULT_PARTITION__" else unquote(value).removeprefix(_MARK)


def merge_schemas(old: StructType, new: StructType) -> StructType:
    """Columns of ``old`` followed by columns only ``new`` has."""
    have = {f.name.lower() for f in old.fields}
    return StructType(list(old.fields) + [f for f in new.fields if f.name.lower() not in have])


def sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
