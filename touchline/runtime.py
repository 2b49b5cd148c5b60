"""Spark session setup, shared scratch storage, and size limits for collects and broadcasts."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, GroupedData, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    lit,
    map_keys,
    map_values,
    octet_length,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SEED = 17
# A broadcast join's hash table takes several times as much memory as its input rows.
BROADCAST_THRESHOLD_BYTES = 16 * 2**20
_WORD_BYTES = 8
# Minimum and maximum input file bytes per task; rows are about 20x larger in memory.
_MIN_TASK_BYTES = 2**19
_MAX_TASK_BYTES = 8 * 2**20
_MAX_SAMPLED_FILES = 200

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on ids rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Late data is never dropped, so streaming state is unbounded and must be kept on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A study generates far more classes than the default cache size of 100, causing repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": "8",
    # Boosting runs hundreds of short Python tasks, which stall on loopback TCP when their input is small. Unix
    # domain sockets avoid this, but need a short path that may not be available in cluster containers.
    "spark.python.unix.domain.socket.enabled": "true",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default configuration; ``overrides`` take precedence."""
    builder = SparkSession.builder.appName("touchline").config(map=SESSION_DEFAULTS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_DEFAULTS if master.startswith("local") else {}
        )
    return builder.config(map=dict(overrides or {})).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting. It gets a temporary folder for the life of the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="touchline-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for output with no explicit destination."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so later passes see the same rows even if executors are lost."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_columns(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet. Prefer this to ``materialize`` for column pruning and iterative joins.

    A checkpoint inherits the planner's size estimate, whereas a Parquet table uses its actual size.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising ``ValueError`` rather than truncating if ``limit`` is exceeded."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"Expected at most {limit:,} {description}, but there are more."
        )
    return rows


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Materialize ``df`` and hint a broadcast join if it fits in ``max_bytes``, otherwise a sort-merge join."""
    df = materialize(df)
    row_bytes = sum(
        (_bytes_of(df[index], field.dataType) for index, field in enumerate(df.schema)),
        lit(_WORD_BYTES),
    )
    total_bytes = df.agg(F.sum(row_bytes)).collect()[0][0] or 0
    return broadcast(df) if total_bytes <= max_bytes else df.hint("merge")


def _bytes_of(col: Column, dtype: DataType) -> Column:
    """Estimate the in-memory size of a column value in bytes."""
    if isinstance(dtype, StringType | BinaryType):
        payload_bytes = octet_length(col)
    elif isinstance(dtype, StructType):
        payload_bytes = sum(
            _bytes_of(col[field.name], field.dataType) for field in dtype
        )
    elif isinstance(dtype, ArrayType):
        payload_bytes = aggregate(
            col, lit(_WORD_BYTES), lambda acc, x: acc + _bytes_of(x, dtype.elementType)
        )
    elif isinstance(dtype, MapType):
        keys_type = ArrayType(dtype.keyType)
        values_type = ArrayType(dtype.valueType)
        payload_bytes = _bytes_of(map_keys(col), keys_type) + _bytes_of(
            map_values(col), values_type
        )
    else:
        return lit(_WORD_BYTES)
    return coalesce(payload_bytes, lit(0)) + _WORD_BYTES


def estimate_num_tasks(*dfs: DataFrame) -> int:
    """Estimate a task count from the size of the input files, without running a Spark job.

    If any DataFrame has no input files, the result is at least the session's number of shuffle partitions.
    """
    spark = dfs[0].sparkSession
    sizes = [_estimate_input_bytes(df) for df in dfs]
    min_tasks = 1 if all(sizes) else int(spark.conf.get("spark.sql.shuffle.partitions"))
    parallelism = min(
        spark.sparkContext.defaultParallelism, sum(sizes) // _MIN_TASK_BYTES
    )
    return max(min_tasks, parallelism, math.ceil(sum(sizes) / _MAX_TASK_BYTES))


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input file size, extrapolating from an evenly spaced sample if there are many files."""
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    hadoop_conf = spark._jsc.hadoopConfiguration()
    jvm = spark._jvm
    path_cls = jvm.org.apache.hadoop.fs.Path
    uri_cls = jvm.java.net.URI
    paths = [
        path_cls(uri_cls(file))
        for file in files[:: 1 + len(files) // _MAX_SAMPLED_FILES]
    ]
    sampled_bytes = sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )
    return sampled_bytes * len(files) // max(len(paths), 1)


def repartition_and_group(df: DataFrame, *keys: str, min_tasks: int = 1) -> GroupedData:
    """Group rows for compute-intensive work, using an explicit partition count that Spark will not coalesce."""
    spark = df.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        min_tasks,
    )
    return df.repartition(num_tasks, *keys).groupBy(*keys)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame (e.g. of fitted parameters) via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 10,
) -> list[Result]:
    """Run the Spark jobs of independent ``func(item)`` calls concurrently and return results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
