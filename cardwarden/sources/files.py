"""Distributed file I/O, with files as rows of ``file_path``, ``arrived_at`` and ``file_bytes``.

Spark's built-in file sources collect the full listing on the driver and skip empty files. An inbox
may hold too many files for that, and an empty file still counts as a delivered drop.

Paths are relative to a root folder. Tasks access it through ``pyarrow.fs``, which supports shared
mounts, HDFS and the common object stores.
"""

import posixpath
import sys
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from cardwarden.model import Table
from cardwarden.sources.folders import Folder
from cardwarden.sources.frames import constant_frame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# In a listing, a null modification time marks a folder.
_FILE_ENTRIES = Table(
    "entries", "file_path string, modified_ns bigint, size_bytes bigint"
)
_BYTES_PER_BATCH = 16 * 2**20
CHUNK_BYTES = 2**20


def resolve_filesystem(location: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a ``Folder`` location to a PyArrow file system and path for use on executors."""
    if location.startswith("file:"):
        return arrow_fs.LocalFileSystem(), location.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def join_path(root: str, relative_path: str) -> str:
    if relative_path.startswith("/") or ".." in relative_path.split("/"):
        raise ValueError(f"{relative_path!r} leads out of its folder")
    return f"{root}/{relative_path}"


def _exists(fs: arrow_fs.FileSystem, path: str) -> bool:
    return fs.get_file_info(path).type != arrow_fs.FileType.NotFound


def _for_each_file(files: DataFrame, action: Callable[[pa.RecordBatch], None]) -> None:
    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            action(batch)
        yield from ()

    repartition_files(files).mapInArrow(process_partition, "done boolean").write.format(
        "noop"
    ).mode("append").save()


def repartition_files(files: DataFrame, min_tasks: int = 1) -> DataFrame:
    """Repartition files or blocks across all cores, since row size is a poor proxy for cost."""
    keys = [column for column in ("file_path", "offset") if column in files.columns]
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    return files.repartition(max(num_cores, min_tasks), *keys)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list the files under a folder with their ``size_bytes``, without reading them.

    The top levels are listed one at a time, repartitioning the discovered folders after each.
    """
    location = Folder(spark, root).location

    def expand_folders(batches: Batches, recursive: bool) -> Batches:
        fs, base_path = resolve_filesystem(location)
        for batch in batches:
            yield batch.filter(batch["modified_ns"].is_valid())
            for folder in (
                batch["file_path"].filter(batch["modified_ns"].is_null()).to_pylist()
            ):
                selector = arrow_fs.FileSelector(
                    f"{base_path}/{folder}", recursive=recursive
                )
                file_infos = fs.get_file_info(selector)
                paths = [entry.path[len(base_path) + 1 :] for entry in file_infos]
                mtimes = [
                    entry.mtime_ns if entry.is_file else None for entry in file_infos
                ]
                sizes = [entry.size for entry in file_infos]
                yield pa.record_batch([paths, mtimes, sizes], schema=batch.schema)

    entries = constant_frame(spark, _FILE_ENTRIES, [("", None, None)])
    for recursive in (False, False, True):
        list_level = partial(expand_folders, recursive=recursive)
        entries = repartition_files(
            entries.mapInArrow(list_level, _FILE_ENTRIES.schema)
        )
    return entries.filter("modified_ns is not null").selectExpr(
        "file_path",
        "cast(timestamp_micros(modified_ns div 1000) as timestamp_ntz) as arrived_at",
        "size_bytes",
    )


def with_content(files: DataFrame, root: str, min_tasks: int = 1) -> DataFrame:
    """Add a ``file_bytes`` column: the whole file, or ``size_bytes`` from ``offset`` if present."""
    location = Folder(files.sparkSession, root).location

    def read_partition(batches: Batches) -> Batches:
        fs, base_path = resolve_filesystem(location)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for rows_read, row in enumerate(batch.to_pylist(), start=1):
                with fs.open_input_file(join_path(base_path, row["file_path"])) as file:
                    file.seek(row.get("offset", 0))
                    contents.append(file.read(row.get("size_bytes")))
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or rows_read == len(batch):
                    rows = batch[rows_read - len(contents) : rows_read]
                    yield rows.append_column(
                        "file_bytes", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    schema = files.selectExpr("*", "binary(null) as file_bytes").schema
    return repartition_files(files, min_tasks).mapInArrow(read_partition, schema)


def split_into_chunks(files: DataFrame) -> DataFrame:
    """Split each file into consecutive byte chunks (``piece``) with a zero-based ``position``."""
    # The lambda reads the content from the row once, rather than once per chunk.
    starts_expr = f"sequence(1, greatest(length(content), 1), {CHUNK_BYTES})"
    split_lambda = f"content -> transform({starts_expr}, start -> substring(content, start, {CHUNK_BYTES}))"
    return files.selectExpr(
        "file_path",
        f"posexplode(transform(array(file_bytes), {split_lambda})[0]) as (position, piece)",
    )


def write_files(files: DataFrame, root: str) -> None:
    """Atomically write each row as a file. Existing files are skipped, so retries are safe."""
    location = Folder(files.sparkSession, root).create()

    def iter_chunks(batches: Batches) -> Iterator[tuple[int, str, pa.Buffer]]:
        file_index = 0
        for batch in batches:
            for path, position, chunk in zip(*batch.columns):
                file_index += position.as_py() == 0
                yield file_index, path.as_py(), chunk.as_buffer()

    def write_partition(batches: Batches) -> Batches:
        fs, base_path = resolve_filesystem(location)
        for (_, path), chunks in groupby(iter_chunks(batches), itemgetter(0, 1)):
            target_path = join_path(base_path, path)
            if _exists(fs, target_path):
                continue
            temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}"
            fs.create_dir(posixpath.dirname(target_path))
            with fs.open_output_stream(temp_path) as stream:
                for *_, chunk in chunks:
                    stream.write(chunk)
            fs.move(temp_path, target_path)
        yield from ()

    chunks_df = split_into_chunks(
        repartition_files(files.select("file_path", "file_bytes"))
    )
    chunks_df.mapInArrow(write_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()


def archive_files(
    files: DataFrame, root: str, archive_dir: str, suffix: str = ".backup"
) -> None:
    """Move files to the same relative paths in an archive on the same file system, adding a suffix.

    Missing files are treated as already archived, so the step is idempotent. On a name collision,
    the existing file is kept and the new one gets a sequence number.
    """
    source, target = (
        Folder(files.sparkSession, path).location for path in (root, archive_dir)
    )

    def archive_batch(batch: pa.RecordBatch) -> None:
        (fs, source_root), (_, target_root) = resolve_filesystem(
            source
        ), resolve_filesystem(target)
        for path in batch["file_path"].to_pylist():
            if _exists(fs, source_path := join_path(source_root, path)):
                stem = join_path(target_root, path)
                candidates = (
                    f"{stem}.{n}{suffix}" if n else stem + suffix for n in count()
                )
                fs.create_dir(posixpath.dirname(stem))
                fs.move(
                    source_path,
                    next(name for name in candidates if not _exists(fs, name)),
                )

    _for_each_file(files.select("file_path"), archive_batch)
