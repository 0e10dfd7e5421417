"""Feather (Arrow IPC file) reading and writing on executors.

Spark has no Feather format of its own. Writing uses `mapInArrow`: every task streams its
Arrow record batches into its own file, so nothing passes through the driver, and a retried
task rewrites the same file name. Every write goes to a folder of its own under the given one; a
small file there names the latest complete write, which is the one that readers see. Reading is a
Python data source with one input partition per range of record batches; `k=v` folder names
become partition columns, as in Hive-style layouts. A reader names the columns and the partition values
that it needs, and nothing else is opened. Filters alone don't do that: with this Spark version, a filter
pushed into a Python data source also cuts other queries on the same DataFrame.
"""

from __future__ import annotations

import json
import sys
import uuid
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

# The writer's task function and the data source classes run in Python workers; pickling
# this module by value means executors need no copy of the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


CURRENT = "_current"
BATCHES_PER_TASK = 16


def _filesystem(root: str):
    from pyarrow import fs

    if root.startswith("file:"):
        return fs.LocalFileSystem(), "/" + root[5:].lstrip("/")
    if "://" not in root:
        return fs.LocalFileSystem(), root
    return fs.FileSystem.from_uri("s3" + root[3:] if root.startswith("s3a:") else root)


def write_feather(df: DataFrame, root: str, partition_col: str | None = None) -> None:
    """Write `df` as Feather files under `root`, one file per task and partition value.

    The new files replace those of an earlier write for readers once all are complete. Earlier
    files stay on disk until their owner removes them.
    """
    from waitlens.sources.paths import qualified

    run_tag = uuid.uuid4().hex[:12]
    top = qualified(df.sparkSession, root)
    root = f"{top}/run-{run_tag}"
    data_cols = [c for c in df.columns if c != partition_col]

    def write_task(batches):
        import pyarrow as pa
        import pyarrow.compute as pc
        from pyspark import TaskContext

        filesystem, base = _filesystem(root)
        pid, attempt = TaskContext.get().partitionId(), TaskContext.get().taskAttemptId()
        writers: dict = {}
        try:
            for batch in batches:
                table = pa.Table.from_batches([batch])
                if partition_col is None:
                    groups = {None: table}
                else:
                    keys = table.column(partition_col)
                    groups = {}
                    for value in pc.unique(keys):
                        mask = pc.equal(keys, value) if value.is_valid else pc.is_null(keys)
                        groups[value.as_py()] = table.filter(mask).drop_columns([partition_col])
                for value, part in groups.items():
                    if value not in writers:
                        folder = base if value is None else f"{base}/{partition_col}={value}"
                        filesystem.create_dir(folder, recursive=True)
                        final = f"{folder}/part-{pid:05d}-{run_tag}.feather"
                        tmp = f"{folder}/.part-{pid:05d}-{attempt}.feather.tmp"
                        sink = filesystem.open_output_stream(tmp)
                        options = pa.ipc.IpcWriteOptions(compression="zstd")
                        writers[value] = (pa.ipc.new_file(sink, part.schema, options=options),
                                          sink, tmp, final, [0])
                    writer, _, _, _, count = writers[value]
                    writer.write_table(part)
                    count[0] += part.num_rows
        finally:
            for writer, sink, *_ in writers.values():
                writer.close()
                sink.close()
        for _, _, tmp, final, _ in writers.values():
            filesystem.move(tmp, final)
        rows = [(str(v) if v is not None else "", n[0]) for v, (_, _, _, _, n) in writers.items()]
        yield pa.RecordBatch.from_pylist([{"value": v, "rows": n} for v, n in rows],
                                         schema=pa.schema([("value", pa.string()), ("rows", pa.int64())]))

    written = df.select(*data_cols, *([partition_col] if partition_col else [])).mapInArrow(
        write_task, "value string, rows long")
    written.count()
    filesystem, base = _filesystem(top)
    filesystem.create_dir(f"{base}/run-{run_tag}", recursive=True)
    with filesystem.open_output_stream(f"{base}/{CURRENT}") as out:
        out.write(f"run-{run_tag}".encode())


class FeatherDataSource(DataSource):
    """`spark.read.format("feather").load(path)` over a folder of Feather files."""

    @classmethod
    def name(cls) -> str:
        return "feather"

    def _files(self) -> list[tuple[str, dict[str, str]]]:
        from pyarrow import fs

        root = self.options.get("path")
        filesystem, base = _filesystem(root)
        if filesystem.get_file_info(f"{base}/{CURRENT}").type == fs.FileType.File:
            with filesystem.open_input_stream(f"{base}/{CURRENT}") as current:
                base = f"{base.rstrip('/')}/{current.read().decode()}"
        only = json.loads(self.options.get("only", "{}"))
        infos = filesystem.get_file_info(fs.FileSelector(base, recursive=True))
        out = []
        for info in sorted(infos, key=lambda i: i.path):
            name = info.path.rsplit("/", 1)[-1]
            if info.type != fs.FileType.File or not name.endswith(".feather") or name.startswith("."):
                continue
            rel = info.path[len(base.rstrip("/")) + 1:]
            parts = dict(seg.split("=", 1) for seg in rel.split("/")[:-1] if "=" in seg)
            if all(parts.get(key) in values for key, values in only.items()):
                out.append((info.path, parts))
        return out

    def schema(self):
        import pyarrow as pa
        from pyspark.sql.pandas.types import from_arrow_schema
        from pyspark.sql.types import StringType, StructField

        files = self._files()
        if not files:
            raise FileNotFoundError(f"no Feather files under {self.options.get('path')}")
        filesystem, _ = _filesystem(self.options.get("path"))
        path, parts = files[0]
        with filesystem.open_input_file(path) as f:
            arrow_schema = pa.ipc.open_file(f).schema
        spark_schema = from_arrow_schema(arrow_schema)
        for key in parts:
            spark_schema = spark_schema.add(StructField(key, StringType()))
        return spark_schema

    def reader(self, schema):
        return _FeatherReader(self.options.get("path"), self._files(), schema)


class _FilePartition(InputPartition):
    def __init__(self, path: str, parts: dict[str, str], first: int, last: int):
        super().__init__(path)
        self.path = path
        self.parts = parts
        self.batches = (first, last)


class _FeatherReader(DataSourceReader):
    def __init__(self, root: str, files, schema):
        from pyspark.sql.pandas.types import to_arrow_schema

        self.root = root
        self.files = files
        self.types = {field.name: field.type for field in to_arrow_schema(schema)}

    def partitions(self):
        import pyarrow as pa

        filesystem, _ = _filesystem(self.root)
        found = []
        for path, parts in self.files:
            with filesystem.open_input_file(path) as f:
                count = pa.ipc.open_file(f).num_record_batches
            found += [_FilePartition(path, parts, i, min(count, i + BATCHES_PER_TASK))
                      for i in range(0, max(1, count), BATCHES_PER_TASK)]
        return found

    def read(self, partition):
        import pyarrow as pa

        if partition is None:  # Spark reads one partition even if no file is left
            return
        filesystem, _ = _filesystem(self.root)
        with filesystem.open_input_file(partition.path) as f:
            names = pa.ipc.open_file(f).schema.names
            wanted = [i for i, name in enumerate(names) if name in self.types]
            # An empty list would mean all columns.
            reader = pa.ipc.open_file(f, options=pa.ipc.IpcReadOptions(included_fields=wanted or [0]))
            for i in range(*partition.batches):
                batch = reader.get_batch(i)
                for key in partition.parts.keys() & self.types.keys():
                    value = pa.scalar(partition.parts[key]).cast(self.types[key])
                    batch = batch.append_column(key, pa.repeat(value, batch.num_rows))
                yield batch.select(list(self.types))


def register(spark: SparkSession) -> None:
    """Make format("feather") available in this session."""
    spark.dataSource.register(FeatherDataSource)


def partition_columns(spark: SparkSession, root: str) -> set[str]:
    """The columns that come from folder names."""
    from waitlens.sources.paths import qualified

    return {key for _, parts in FeatherDataSource({"path": qualified(spark, root)})._files() for key in parts}


def read_feather(spark: SparkSession, root: str, schema: StructType | None = None,
                 only: dict[str, Sequence] | None = None) -> DataFrame:
    """Read the Feather files under `root`: the columns of the schema, or all of them.

    Partition columns are texts unless the schema says otherwise. `only` names the values of
    partition columns to read; files of other values are not opened.
    """
    from waitlens.sources.paths import qualified

    register(spark)
    reader = spark.read.format("feather").option("only", json.dumps({k: [str(x) for x in v] for k, v in (only or {}).items()}))
    return (reader.schema(schema) if schema else reader).load(qualified(spark, root))
