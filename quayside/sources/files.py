"""Read and write documents on the executors, one file per row."""

import shutil
import sys
from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem, S3FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import qualified

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop S3A config keys to Arrow S3FileSystem options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}

_COPY_BUFFER_BYTES = 1 << 22


def resolve_arrow_filesystem(spark: SparkSession, path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to an Arrow filesystem that tasks can use, and the path within that filesystem."""
    uri = qualified(spark, path)
    if not uri.startswith("s3a://"):
        return FileSystem.from_uri(quote(uri, safe=":/@"))
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    s3_path = uri.removeprefix("s3a://")
    conf_prefixes = ("fs.s3a", f"fs.s3a.bucket.{s3_path.partition('/')[0]}")
    settings = [
        (option, hadoop_conf.get(f"{prefix}.{name}"))
        for prefix in conf_prefixes
        for name, option in _S3_OPTIONS.items()
    ]
    return (
        S3FileSystem(**{option: value for option, value in settings if value}),
        s3_path,
    )


def write_documents(documents_df: DataFrame, output_dir: str) -> int:
    """Write each row's ``body`` as UTF-8 to ``<output_dir>/<name>``, and return the number of files.

    ``output_dir`` must be on shared storage, and names must be unique. Each file is written
    atomically and overwrites any existing file, so task retries are idempotent.
    """
    fs, root = resolve_arrow_filesystem(documents_df.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, body in zip(
                batch["name"].to_pylist(), batch["body"], strict=True
            ):
                _write_file(fs, root, name, body.as_buffer())
            yield pa.record_batch({"files": [batch.num_rows]})

    fs.create_dir(root)
    file_counts_df = documents_df.select("name", "body").mapInArrow(
        write_partition, "files BIGINT"
    )
    return file_counts_df.agg(F.sum("files")).first()[0] or 0


def concat_part_files(spark: SparkSession, input_dir: str, output_file: str) -> None:
    """Concatenate the Spark part files in ``input_dir`` into ``output_file``, in partition order.

    On a mounted filesystem, tasks copy the parts in parallel, each to its own offset. Other filesystems only support
    sequential writes, so a single task streams all parts. ``output_file`` is written atomically.
    """
    (source_fs, source_dir), (target_fs, target_path) = resolve_arrow_filesystem(
        spark, input_dir
    ), resolve_arrow_filesystem(spark, output_file)
    parts = [
        part
        for part in source_fs.get_file_info(FileSelector(source_dir))
        if part.base_name.startswith("part-")
    ]
    parts.sort(key=lambda part: (int(part.base_name.split("-")[1]), part.base_name))
    part_paths = [part.path for part in parts]
    offsets = [0, *accumulate(part.size for part in parts)]
    target_dir = target_path.rpartition("/")[0]
    is_local_fs = isinstance(target_fs, LocalFileSystem)
    temp_path = f"{target_dir}/.{uuid4().hex}.part"

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with (
            open(temp_path, "r+b")
            if is_local_fs
            else target_fs.open_output_stream(temp_path)
        ) as output_stream:
            for batch in batches:
                for part_index in batch["id"].to_pylist():
                    if is_local_fs:
                        output_stream.seek(offsets[part_index])
                    with source_fs.open_input_file(part_paths[part_index]) as part:
                        shutil.copyfileobj(part, output_stream, _COPY_BUFFER_BYTES)
                yield batch

    target_fs.create_dir(target_dir)
    target_fs.open_output_stream(temp_path).close()
    spark.range(len(part_paths), numPartitions=None if is_local_fs else 1).mapInArrow(
        copy_parts, "id BIGINT"
    ).collect()
    target_fs.move(temp_path, target_path)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the URI of each ``file`` that Spark lists under ``path``, including the empty files its scans skip."""
    return spark.createDataFrame(
        pa.table({"file": pa.array(spark.read.text(path).inputFiles(), pa.string())})
    )


def extract_file_name(uri: Column) -> Column:
    """Extract the decoded file name from a percent-encoded URI."""
    return F.url_decode(
        F.replace(F.substring_index(uri, "/", -1), F.lit("+"), F.lit("%2B"))
    )


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each file in ``input_dir``, including empty files, as a row with its ``name`` and UTF-8 ``body``."""
    name = F.substring_index("path", "/", -1).alias("name")
    body = F.col("content").cast("string").alias("body")
    non_empty_df = spark.read.format("binaryFile").load(input_dir).select(name, body)
    all_files_df = list_files(spark, input_dir).select(
        extract_file_name(F.col("file")).alias("name"), F.lit("").alias("body")
    )
    return non_empty_df.unionByName(
        all_files_df.join(non_empty_df, "name", "left_anti")
    )


def _write_file(fs: FileSystem, root: str, name: str, content: pa.Buffer) -> None:
    if "/" in name or name.startswith("."):
        raise ValueError(f"Not a plain file name: {name!r}")
    temp_path = f"{root}/.{uuid4().hex}.part"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(content)
    fs.move(temp_path, f"{root}/{name}")
