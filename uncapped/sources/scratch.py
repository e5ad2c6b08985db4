"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from uncapped.session import is_local
from uncapped.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
_cleanup: ContextVar[ExitStack | None] = ContextVar("scratch_cleanup", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; afterwards ``DataFrame.checkpoint`` is ready for use too.

    A local session without the setting gets a temporary folder. On a cluster that would not be shared, so there
    the setting is required.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if sc.getCheckpointDir() is None:
            if not configured_dir and not is_local(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="uncapped-"))
        return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/uncapped-{label}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, reader: SparkSession | None = None, *, codec: str | None = None
) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and read it back, using the ``reader`` session if given.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the planner accurate size statistics. The
    table gets a unique path and is deleted when the enclosing ``scratch_scope`` or the application exits.
    For large tables, ``codec`` can select stronger compression than the session default.
    """
    spark = reader or rows.sparkSession
    with scratch_folder(spark) as path:
        return _write_and_read_back(rows, path, spark, codec)


def materialize_step(
    spark: SparkSession, step_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``step_fn`` and immediately delete its intermediate scratch tables."""
    with scratch_folder(spark) as path, scratch_scope():
        return _write_and_read_back(step_fn(), path, spark)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch path to write to. Its contents have the same lifetime as a materialized table."""
    path = new_scratch_path(spark, "scratch")
    yield path
    _schedule_cleanup(spark, path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Use this instead of ``materialize`` when partitioning must be preserved."""
    get_scratch_root(rows.sparkSession)
    checkpoint_df = rows.checkpoint()
    _schedule_cleanup(
        rows.sparkSession,
        checkpoint_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
    )
    return checkpoint_df


class RollingCheckpoint:
    """Caches an iterative job's state at every step and checkpoints it to shared storage every ``period`` steps.

    Losing an executor costs at most one period of recomputation. Only states that may still be read are retained.
    """

    def __init__(self, period: int):
        self.period = period
        self.steps = 0
        self.cached: deque[DataFrame] = deque()
        self.stored: deque[ExitStack] = deque()

    def __enter__(self) -> "RollingCheckpoint":
        return self

    def __exit__(self, *_: object) -> None:
        self._keep_last(0)

    def advance(self, rows: DataFrame) -> DataFrame:
        """Persist and return ``rows``, derived from the previous state, as the new state."""
        self.steps += 1
        if self.steps % self.period == 0:
            with scratch_scope():
                rows = checkpoint(rows)
                self.stored.append(_cleanup.get().pop_all())
        self.cached.append(rows.persist())
        self._keep_last(2)
        return rows

    def _keep_last(self, count: int) -> None:
        while len(self.cached) > count:
            self.cached.popleft().unpersist()
        while len(self.stored) > count:
            self.stored.popleft().close()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables created in this scope so that they do not accumulate in long jobs."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup.reset, _cleanup.set(cleanup_stack))
        yield


def _write_and_read_back(
    rows: DataFrame, path: str, reader: SparkSession, codec: str | None = None
) -> DataFrame:
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(path, mode="errorifexists", compression=codec)
    return reader.read.schema(rows.schema).parquet(path)


def _schedule_cleanup(spark: SparkSession, scratch_path: str) -> None:
    file_system, hadoop_path = files.resolve_hadoop_path(spark, scratch_path)
    if (cleanup_stack := _cleanup.get()) is not None:
        cleanup_stack.callback(lambda: file_system.delete(hadoop_path, True))
    else:
        file_system.deleteOnExit(hadoop_path)
