"""Arrow files as a Spark data source, for tools that read tables without Spark.

``format("arrow_files")`` writes and reads a folder of Arrow IPC files, as a batch
or as the sink of a stream. Tasks write drafts; when all have succeeded, the commit
gathers them in a folder ``batch=...`` that appears in one step. So readers see
whole batches, a failed task leaves no rows behind, and a batch that a restarted
stream repeats is recognised by its number. Readers such as
``pyarrow.dataset.dataset(path, format="ipc")`` pass over the drafts, whose folder
starts with an underscore. A stream needs a folder of its own.

The folder must be on storage that all executors share and that renames folders
in one step, such as HDFS or a network drive.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    DataSourceStreamArrowWriter,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType


def storage(path: str) -> tuple[pafs.FileSystem, str]:
    """File system of a path or URI, and the path there."""
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path.removeprefix("file:")


@dataclass
class Draft(WriterCommitMessage):
    """The file that a task has written, and its folder; no name if there were no rows."""

    folder: str
    name: str | None


class _Writer:
    def __init__(self, path: str):
        self.path = path
        self.drafts = f"_drafts/{uuid.uuid4().hex}"  # of this write alone; a stream's commit runs in another copy of the writer

    def write(self, batches: Iterator[pa.RecordBatch]) -> Draft:
        files, root = storage(self.path)
        first = next(batches, None)
        if first is None:
            return Draft(self.drafts, None)
        name = f"{uuid.uuid4().hex}.arrow"
        files.create_dir(f"{root}/{self.drafts}")
        with files.open_output_stream(f"{root}/{self.drafts}/{name}") as out, pa.ipc.new_file(out, first.schema) as sink:
            sink.write_batch(first)
            for batch in batches:
                sink.write_batch(batch)
        return Draft(self.drafts, name)

    def publish(self, drafts: list[Draft | None], batch: str) -> None:
        """Make the drafts of all tasks visible as one batch, unless there is one of that name."""
        files, root = storage(self.path)
        final, ready = f"{root}/batch={batch}", f"{root}/{self.drafts}/ready"
        if files.get_file_info(final).type == pafs.FileType.NotFound:
            files.create_dir(ready)
            for draft in drafts:
                if draft and draft.name:
                    files.move(f"{root}/{draft.folder}/{draft.name}", f"{ready}/{draft.name}")
            files.move(ready, final)
        self.discard(drafts)

    def discard(self, drafts: list[Draft | None]) -> None:
        """Remove the drafts that this write has left, those of failed tasks included."""
        files, root = storage(self.path)
        for folder in {self.drafts, *(d.folder for d in drafts if d)}:
            if files.get_file_info(f"{root}/{folder}").type != pafs.FileType.NotFound:
                files.delete_dir(f"{root}/{folder}")


class _BatchWriter(_Writer, DataSourceArrowWriter):
    def commit(self, messages):
        self.publish(messages, uuid.uuid4().hex)

    def abort(self, messages):
        self.discard(messages)


class _StreamWriter(_Writer, DataSourceStreamArrowWriter):
    def commit(self, messages, batchId):
        self.publish(messages, f"{batchId:012d}")

    def abort(self, messages, batchId):
        self.discard(messages)


class _Reader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.names = path, schema.names

    def partitions(self):
        files, root = storage(self.path)
        found = files.get_file_info(pafs.FileSelector(root, recursive=True, allow_not_found=True))
        return [InputPartition(f.path) for f in found if f.path.endswith(".arrow") and "/_drafts/" not in f.path[len(root):]]

    def read(self, partition):
        if partition is None:  # there are no files
            return
        with storage(self.path)[0].open_input_file(partition.value) as file:
            rows = pa.ipc.open_file(file)
            for i in range(rows.num_record_batches):
                yield rows.get_batch(i).select(self.names)


class ArrowFiles(DataSource):
    """``format("arrow_files")``: see the module docstring. Reading needs a schema."""

    @classmethod
    def name(cls) -> str:
        return "arrow_files"

    def reader(self, schema):
        return _Reader(self.options["path"], schema)

    def writer(self, schema, overwrite):
        if overwrite:
            raise ValueError("arrow_files only appends")
        return _BatchWriter(self.options["path"])

    def streamWriter(self, schema, overwrite):
        return _StreamWriter(self.options["path"])


def register(spark) -> None:
    """Make ``format("arrow_files")`` available in ``spark``."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(ArrowFiles)
