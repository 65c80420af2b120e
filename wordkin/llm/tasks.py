"""Run NumPy and Arrow code in Spark tasks, on chunks small enough for temporary arrays to fit in executor memory."""

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 4 << 20


def iter_chunks[Rows: (pa.Array, pa.RecordBatch)](
    rows: Rows, max_bytes: int = CHUNK_BYTES
) -> Iterator[Rows]:
    """Yield non-empty slices of at most ``max_bytes``, in order. A row over the limit gets its own slice."""
    if len(rows) > 1 and rows.nbytes > max_bytes:
        step = -(-len(rows) // (1 + rows.nbytes * 9 // (8 * max_bytes)))
        for start in range(0, len(rows), step):
            yield from iter_chunks(rows.slice(start, step), max_bytes)
    elif len(rows):
        yield rows


def limit_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about one chunk, since both the JVM and Python buffer whole batches off-heap."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", CHUNK_BYTES)


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's chunks. Each item it yields must have one array per column of ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # By this point the worker has dropped the broadcast models from its previous task.
        release_memory()
        for columns in func(chunk for batch in batches for chunk in iter_chunks(batch)):
            yield pa.record_batch(
                list(map(pa.array, columns, arrow_schema.types)), schema=arrow_schema
            )
        release_memory()

    return df.mapInArrow(run, schema)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``func`` to each chunk. It must return one array per column of ``schema``."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_column(
    column: Column, func: Callable[[pa.Array], Sequence], return_type: str
) -> Column:
    """Apply ``func`` to each chunk of a column. It must return one value of ``return_type`` per row."""

    def run(values: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [pa.array(func(chunk)) for chunk in iter_chunks(values)]
        )
        release_memory()
        return results

    return arrow_udf(run, return_type)(column)


class _PickleByValue:
    """Unpickles as the wrapped value. Broadcasts use plain pickle, which omits this package's class definitions."""

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def share[Model](spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a fixed-size model. Each Python worker loads it once and reuses it, with its caches, across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
