"""Spark session setup and checkpointing of intermediate results to shared storage."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# With one concurrent writer per checkpoint partition, a task can skip sorting by the partition column.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 8

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Jobs and micro-batches repeat the same stages, so share the codegen cache, including across sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of each expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Checkpoints written in the innermost ``releasing_checkpoints`` block, keyed by path.
_active_checkpoints: ContextVar[dict[str, DataFrame]] = ContextVar("held_checkpoints")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults, overridden by ``settings``.

    Omit ``master`` when using ``spark-submit``. The library also works with an externally created session.
    """
    builder = SparkSession.builder.appName("quayside").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="quayside-")
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return qualified(spark, checkpoint_dir)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with its scheme and authority. For example, ``/x`` may resolve to ``hdfs://host/x``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def checkpoint(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Materialise ``rows`` as Parquet in the checkpoint directory, so the data survives executor loss.

    Downstream reads get column pruning and accurate size statistics. ``DataFrame.checkpoint`` would keep the
    plan's size estimate, which multiplies with every join in a loop until planning itself takes minutes.
    The files are deleted when the enclosing :func:`releasing_checkpoints` block exits.

    ``split_by`` names a low-cardinality column to partition by, so filters on it benefit from partition
    pruning. That column comes last in the result.
    """
    spark = rows.sparkSession
    path = f"{get_checkpoint_dir(spark)}/quayside_checkpoints/{uuid4().hex}"
    registry = _active_checkpoints.get({})
    registry[path] = rows
    if split_by:
        with setting(spark, _OPEN_FILES_SETTING, _OPEN_FILES):
            rows.write.partitionBy(split_by).parquet(path)
    else:
        rows.write.parquet(path)
    registry[path] = spark.read.schema(rows.schema).parquet(path)
    return registry[path]


def release_checkpoints(*checkpoints: DataFrame) -> None:
    """Delete the given checkpoints before the current block exits, e.g. those from a loop's previous iteration."""
    registry = _active_checkpoints.get({})
    for path in [
        path
        for path, df in registry.items()
        if any(df is released_df for released_df in checkpoints)
    ]:
        fs, hadoop_path = resolve_hadoop_path(registry.pop(path).sparkSession, path)
        fs.delete(hadoop_path, True)


@contextmanager
def releasing_checkpoints() -> Iterator[None]:
    """On exit, delete the checkpoints this thread wrote inside the block. Can also be used as a decorator."""
    token = _active_checkpoints.set({})
    try:
        yield
    finally:
        try:
            release_checkpoints(*_active_checkpoints.get().values())
        finally:
            _active_checkpoints.reset(token)


def materialised(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a multi-step operator to run eagerly, checkpoint its result and delete its intermediate files."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        outer_registry = _active_checkpoints.get({})
        with releasing_checkpoints(), setting(
            rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"
        ):
            result_df, registry = (
                operator(rows, *args, **kwargs),
                _active_checkpoints.get(),
            )
            if not any(result_df is df for df in registry.values()):
                result_df = checkpoint(result_df)
            path = next(path for path, df in registry.items() if df is result_df)
            outer_registry[path] = registry.pop(path)
            return result_df

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within the block and unpersist on exit. Lost cached partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a Spark config value and restore it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
