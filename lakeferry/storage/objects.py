"""Write text objects to explicit paths.

Spark's writers generate their own file names and can't idempotently retry a partially written batch.
Instead, Spark builds each object's content and the task writes it to the path given in the row.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, length

from lakeferry.session import register_module_by_value
from lakeferry.storage.files import Folder

register_module_by_value(__name__)

# Characters that would hide a path from Spark, allow path traversal, or not round-trip through a Hadoop path.
_UNSAFE_IN_PATH = re.compile(r"[%:\x00]|(?:^|(?<=/))[_./]")

# File systems where uploads are atomic and a rename requires a copy.
_OBJECT_STORES = ("s3", "gcs")


def escape_path(path: str) -> str:
    """Percent-encode the unsafe characters in a path. Decoding restores the original."""
    return _UNSAFE_IN_PATH.sub(lambda match: f"%{ord(match[0]):02X}", path)


def put_objects(
    objects_df: DataFrame, output_dir: str, replace: bool = False
) -> DataFrame:
    """Write each row's `lines`, LF-terminated, to the file `object_path` under `output_dir`.

    Returns the rows with `object_bytes` in place of `lines`. Writes are lazy and run when the result is
    evaluated. Each file is written atomically. Existing files are skipped unless `replace` is set, so
    task and batch retries are idempotent.

    A large object can be split into several rows of one partition, each with its line offset (`lines_before`)
    and the total size (`object_bytes`). These chunks are written sequentially and never combined in memory.
    """
    system, root = _resolve_file_system(objects_df.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ExitStack() as stack:
            stream, remaining_bytes = None, 0
            for batch in batches:
                names, sizes = (
                    batch["object_path"].to_pylist(),
                    batch["object_bytes"].to_pylist(),
                )
                for name, size, body in zip(names, sizes, batch["body"]):
                    if not remaining_bytes:
                        path, remaining_bytes = (
                            root + re.sub(r"/\Z", "%2F", escape_path(name)),
                            size,
                        )
                        should_write = replace or not system.get_file_info(path).is_file
                        at_once = body.as_buffer().size == size
                        stream = (
                            stack.enter_context(
                                _open_atomic_output(system, path, at_once)
                            )
                            if should_write
                            else None
                        )
                    if stream is not None:
                        stream.write(body.as_buffer())
                    remaining_bytes -= body.as_buffer().size
                    if not remaining_bytes:
                        stack.close()
                yield batch.drop_columns("body")
            if remaining_bytes:
                raise OSError(f"the pieces of {path} don't add up to its size")

    bodies_df = objects_df.withColumn("body", object_body()).drop("lines")
    if "lines_before" in bodies_df.columns:
        bodies_df = bodies_df.sortWithinPartitions("object_path", "lines_before")
    else:
        bodies_df = bodies_df.withColumn("object_bytes", object_size("body"))
    return bodies_df.mapInArrow(write_partition, bodies_df.drop("body").schema)


def object_body() -> Column:
    return expr(r"binary(array_join(concat(lines, array('')), '\n'))")


def object_size(body: Column | str) -> Column:
    return length(body).cast("bigint")


@contextmanager
def _open_atomic_output(
    system: fs.FileSystem, path: str, at_once: bool
) -> Iterator[pa.NativeFile]:
    """Open an output stream that publishes `path` atomically.

    Closing a stream completes its upload even after an error, so only single-write (`at_once`) uploads
    can skip the temporary file.
    """
    parent = path.rpartition("/")[0]
    is_object_store = system.type_name in _OBJECT_STORES
    if not is_object_store:
        system.create_dir(parent)
    write_path = (
        path if is_object_store and at_once else f"{parent}/_draft-{uuid.uuid4().hex}"
    )
    with system.open_output_stream(write_path, compression=None) as stream:
        yield stream
    if write_path != path:
        system.move(write_path, path)


def _resolve_file_system(
    spark: SparkSession, directory: str
) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and a path within it. S3A paths use the Hadoop configuration."""
    uri = urlsplit(Folder(spark, directory).uri())
    if uri.scheme == "file":
        return fs.LocalFileSystem(), unquote(uri.path)
    if uri.scheme != "s3a":
        system, path = fs.FileSystem.from_uri(uri.geturl())
        return system, f"{path.rstrip('/')}/"

    hadoop_conf = spark._jsc.hadoopConfiguration()

    def get_s3a_option(name: str) -> str | None:
        return (
            hadoop_conf.get(f"fs.s3a.bucket.{uri.netloc}.{name}")
            or hadoop_conf.get(f"fs.s3a.{name}")
            or None
        )

    system = fs.S3FileSystem(
        access_key=get_s3a_option("access.key"),
        secret_key=get_s3a_option("secret.key"),
        endpoint_override=get_s3a_option("endpoint"),
        region=get_s3a_option("endpoint.region"),
        scheme=(
            "http"
            if str(get_s3a_option("connection.ssl.enabled")).lower() == "false"
            else "https"
        ),
    )
    return system, uri.netloc + unquote(uri.path)
