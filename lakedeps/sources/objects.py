"""List, read and write files directly in storage, with all I/O running on executors.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, and treat a
subfolder such as ``v=2`` as a partition. Scripts can have any of those names, so tasks use
Arrow file systems instead: local, HDFS, S3, GCS, ADLS and Azure Blob Storage, with the session's credentials.
"""

import os
import posixpath
import sys
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedeps.functions.names import file_name, folder_name, script_name
from lakedeps.operators.frames import union_all
from lakedeps.scratch import materialize_with_metric
from lakedeps.sources.stores import Store, resolve_store

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An entry is a file or folder, named relative to a root URI. Folders have a null size.
_ENTRY_COLUMNS = "root STRING, name STRING, size BIGINT"
_ENTRY_SCHEMA = pa.schema(
    [("root", pa.string()), ("name", pa.string()), ("size", pa.int64())]
)

_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 32 * 1024 * 1024
_REQUESTS_PER_TASK = 10


def scan_objects(
    spark: SparkSession, root: str, prefix: str = "", file_list: DataFrame | None = None
) -> DataFrame:
    """Return ``name``, ``length`` and ``content`` for each file whose path under ``root`` starts with ``prefix``.

    The prefix is a literal string, not a folder or a glob: ``ddl`` also matches ``ddl_backup/a.sql``. Folders are
    listed breadth-first, with each level distributed across the cluster. See ``scan_scripts`` for ``file_list``.
    """
    store = resolve_store(spark, root)
    stores = {store.uri: store}
    has_prefix = F.col("name").startswith(prefix)
    if file_list is None:
        is_prefix_ancestor = F.lit(prefix).startswith(F.concat("name", F.lit("/")))
        entries_df = _walk(
            _root_entries(spark, [store.uri]), stores, has_prefix | is_prefix_ancestor
        )
    else:
        entries_df = _deduplicate_files(file_list.withColumn("root", F.lit(store.uri)))
    files_df = _read_contents(entries_df.filter(has_prefix), stores)
    return files_df.select(
        "name", F.octet_length("content").cast("long").alias("length"), "content"
    )


def scan_scripts(
    spark: SparkSession,
    folders: Mapping[str, str],
    root: str = "",
    file_list: DataFrame | None = None,
) -> DataFrame:
    """Return ``layer``, ``path``, ``name`` and full ``query`` for each ``.sql`` file directly in a layer's folder.

    ``folders`` maps each layer to its folder. If the folders are relative to ``root``, so are the
    returned paths. A missing folder or an unreadable file fails the scan.

    Listing a folder is sequential, so it runs in a single task. Mounted folder listings are streamed, but Arrow
    loads a remote listing all at once. For folders too large for that, pass the storage inventory as
    ``file_list``, with each file's ``size`` and its path relative to ``root`` as ``name``.
    """
    files_df = scan_script_files(spark, folders, root, file_list)
    return files_df.select(
        "layer",
        "path",
        script_name().alias("name"),
        decode_script("content").alias("query"),
    )


def scan_script_files(
    spark: SparkSession,
    folders: Mapping[str, str],
    root: str = "",
    file_list: DataFrame | None = None,
) -> DataFrame:
    """Return ``layer``, ``path`` and binary ``content`` for the same files as ``scan_scripts``."""
    stores_by_layer = {
        layer: resolve_store(spark, posixpath.join(root, folder))
        for layer, folder in folders.items()
    }
    uris = {layer: store.uri for layer, store in stores_by_layer.items()}
    stores = {store.uri: store for store in stores_by_layer.values()}
    if file_list is None:
        entries_df = _list_entries(_root_entries(spark, sorted(stores)), stores)
    else:
        entries_df = _entries_from_file_list(
            file_list,
            {folder.rstrip("/"): uris[layer] for layer, folder in folders.items()},
        )
    files_df = _read_contents(entries_df.filter(F.col("name").endswith(".sql")), stores)
    layer_path_structs = [
        F.when(
            F.col("root") == uris[layer],
            F.struct(
                F.lit(layer).alias("layer"),
                F.concat(F.lit(posixpath.join(folder, "")), "name").alias("path"),
            ),
        )
        for layer, folder in folders.items()
    ]
    return files_df.select(
        F.inline(F.array_compact(F.array(*layer_path_structs))), "content"
    )


def decode_script(content_col: str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD. Line endings and BOMs are preserved."""
    return F.make_valid_utf8(F.col(content_col).cast("string"))


def write_objects(objects_df: DataFrame, root: str) -> int:
    """Write each row's ``content`` to the file ``name`` under ``root`` and return the number of files written.

    Combine with ``scan_objects`` to mirror a prefix from one store to another. Task retries
    are idempotent, and other files under ``root`` are left unchanged.
    """
    write_partition = partial(
        _write_files, resolve_store(objects_df.sparkSession, root)
    )
    file_counts_df = objects_df.select("name", "content").mapInArrow(
        write_partition, "files BIGINT"
    )
    return file_counts_df.agg(F.sum("files")).first()[0] or 0


def _root_entries(spark: SparkSession, uris: list[str]) -> DataFrame:
    """Return one entry per root folder, each in its own partition."""
    return spark.range(0, len(uris), 1, len(uris)).select(
        F.get(F.lit(uris), F.col("id").cast("int")).alias("root"),
        F.lit("").alias("name"),
        F.lit(None).cast("long").alias("size"),
    )


def _entries_from_file_list(file_list: DataFrame, uris: Mapping[str, str]) -> DataFrame:
    """Return entries for the listed files directly in the given folders. ``uris`` maps each folder to its root URI."""
    root_uri = F.coalesce(
        *(F.when(folder_name("name") == folder, uri) for folder, uri in uris.items())
    )
    entries_df = file_list.select(
        root_uri.alias("root"), file_name("name").alias("name"), "size"
    )
    return _deduplicate_files(entries_df.filter("root IS NOT NULL"))


def _deduplicate_files(files_df: DataFrame) -> DataFrame:
    return files_df.groupBy("root", "name").agg(
        F.expr("bigint(coalesce(max(size), 0)) AS size")
    )


def _repartition_entries(entries_df: DataFrame) -> DataFrame:
    return entries_df.repartition(
        entries_df.sparkSession.sparkContext.defaultParallelism, "root", "name"
    )


def _walk(
    folders: DataFrame, stores: Mapping[str, Store], predicate: Column
) -> DataFrame:
    """Recursively list the entries that match ``predicate``, descending only into matching folders."""
    level_dfs, is_folder = [], F.col("size").isNull()
    while True:
        entries_df, subfolder_count = materialize_with_metric(
            _list_entries(folders, stores).filter(predicate), F.count_if(is_folder)
        )
        level_dfs.append(entries_df)
        if not subfolder_count:
            return union_all(*level_dfs)
        folders = _repartition_entries(entries_df.filter(is_folder))


def _list_entries(folders: DataFrame, stores: Mapping[str, Store]) -> DataFrame:
    """List the direct children of each folder."""
    return folders.mapInArrow(partial(_list_folders, stores), _ENTRY_COLUMNS)


def _read_contents(entries_df: DataFrame, stores: Mapping[str, Store]) -> DataFrame:
    files_df = _repartition_entries(entries_df.filter(F.col("size").isNotNull()))
    return files_df.mapInArrow(
        partial(_read_files, stores), f"{_ENTRY_COLUMNS}, content BINARY"
    )


def _list_folders(
    stores: Mapping[str, Store], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for folder in batch.to_pylist():
            filesystem, base_path = stores[folder["root"]].connection
            children = _list_children(filesystem, base_path + folder["name"])
            rows = (
                {"root": folder["root"], "name": path[len(base_path) :], "size": size}
                for path, size in children
            )
            while page := list(islice(rows, _ENTRIES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(page, _ENTRY_SCHEMA)


def _list_children(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[tuple[str, int | None]]:
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (
                (entry.path, None if entry.is_dir() else entry.stat().st_size)
                for entry in entries
            )
    else:
        yield from (
            (info.path, info.size)
            for info in filesystem.get_file_info(fs.FileSelector(folder))
        )


def _read_files(
    stores: Mapping[str, Store], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def read_file(entry: dict) -> bytes:
        filesystem, base_path = stores[entry["root"]].connection
        with filesystem.open_input_file(base_path + entry["name"]) as stream:
            return stream.read()

    with ThreadPoolExecutor(_REQUESTS_PER_TASK) as pool:
        for batch in batches:
            for files in _split_by_size(batch):
                yield files.append_column(
                    "content",
                    pa.array(pool.map(read_file, files.to_pylist()), pa.binary()),
                )


def _split_by_size(files: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    start = batch_bytes = 0
    for end, size in enumerate(files["size"].to_pylist(), 1):
        batch_bytes += size
        if batch_bytes >= _BYTES_PER_BATCH or end == len(files):
            yield files.slice(start, end - start)
            start, batch_bytes = end, 0


def _write_files(
    root: Store, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = root.connection

    def write_file(name: str, content: bytes) -> None:
        with filesystem.open_output_stream(
            base_path + name, compression=None
        ) as stream:
            stream.write(content)

    with ThreadPoolExecutor(_REQUESTS_PER_TASK) as pool:
        for batch in batches:
            names = batch["name"].to_pylist()
            for name in names:
                if name.startswith("/") or ".." in name.split("/"):
                    raise ValueError(
                        f"The object name {name!r} leads outside its root."
                    )
            for folder in {posixpath.dirname(base_path + name) for name in names}:
                filesystem.create_dir(folder)
            file_count = len(
                list(pool.map(write_file, names, batch["content"].to_pylist()))
            )
            yield pa.RecordBatch.from_pydict({"files": [file_count]})
