"""Temporary tables and checkpoints, written to shared storage so they survive executor loss."""

import atexit
import functools
import queue
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from urllib.parse import urlsplit
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridloom.sources.folders import get_filesystem_and_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_OBSERVATION_SECONDS = 10

FrameWithMetrics = tuple[DataFrame, dict[str, Any]]


class Scratch:
    """Tracks the temporary tables that ``materialize`` writes inside a ``scratch`` block."""

    def __init__(self) -> None:
        self.tables: dict[str, SparkSession] = {}

    def keep_only(self, *frames: DataFrame) -> None:
        """Delete the tracked tables that are not read by any of ``frames``."""
        referenced = {name for frame in frames for name in _input_folders(frame)}
        for path in [
            path for path in self.tables if path.rpartition("/")[2] not in referenced
        ]:
            fs, hadoop_path = get_filesystem_and_path(self.tables.pop(path), path)
            fs.delete(hadoop_path, True)


_active_scratch: ContextVar[Scratch | None] = ContextVar("scratch", default=None)
# (caller's session, compute session). The compute session is reused to keep its compiled code.
_sessions: ContextVar[tuple[SparkSession, SparkSession]] = ContextVar("sessions")
_sibling_sessions: WeakKeyDictionary[SparkSession, dict[tuple, SparkSession]] = (
    WeakKeyDictionary()
)


@contextmanager
def scratch() -> Iterator[Scratch]:
    """Track the temporary tables written in a block. Any left on exit pass to the enclosing block."""
    outer, inner = _active_scratch.get(), Scratch()
    token = _active_scratch.set(inner)
    try:
        yield inner
    finally:
        _active_scratch.reset(token)
        if outer is not None:
            outer.tables.update(inner.tables)


def tidy(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to delete its temporary tables, except those that its result reads."""

    @functools.wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        with scratch() as temp_tables:
            result = operator(*args, **kwargs)
            temp_tables.keep_only(result)
            return result

    return wrapper


@contextmanager
def computing_with(
    spark: SparkSession, options: Mapping[str, object]
) -> Iterator[None]:
    """Compute the results saved in a block in a sibling session, with ``options`` as overrides.

    The caller's session, and any other thread that uses it, is not affected.
    """
    siblings = _sibling_sessions.setdefault(spark, {})
    cache_key = tuple(options.items())
    session = siblings.get(cache_key) or siblings.setdefault(
        cache_key, spark.newSession()
    )
    current_conf = session.conf.getAll
    target_conf = spark.conf.getAll | options
    for name in current_conf.keys() - target_conf.keys():
        session.conf.unset(name)
    for name, value in target_conf.items():
        if current_conf.get(name) != value:
            session.conf.set(name, value)
    token = _sessions.set((spark, session))
    try:
        yield
    finally:
        _sessions.reset(token)


def as_computed(frame: DataFrame) -> DataFrame:
    """Rebind a DataFrame to the session that would be used to save it."""
    return _rebind_to_session(frame, computing_session(frame))


def computing_session(frame: DataFrame) -> SparkSession:
    """Return the session of the enclosing ``computing_with`` block, or else the DataFrame's own."""
    return _sessions.get((None, frame.sparkSession))[1]


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a local session may go without one. It gets a temporary folder for the life of the process.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="gridloom-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    shared_dir = shared_dir.rstrip("/")
    if current_dir is None or urlsplit(shared_dir).path not in current_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/gridloom-{app_id}/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, codec: str | None = None) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table and read it back.

    This truncates the lineage, enables column pruning and predicate pushdown on later reads, and
    gives the optimizer the actual size. ``codec`` overrides the session's compression codec.
    """
    spark = _calling_session(frame)
    path = new_temp_path(spark, "table")
    options = {"compression": codec} if codec else {}
    as_computed(frame).write.options(**options).parquet(path)
    if (scope := _active_scratch.get()) is not None:
        scope.tables[path] = spark
    return spark.read.schema(frame.schema).parquet(path)


def materialize_measured(
    frame: DataFrame, codec: str | None = None, /, **measures: Column
) -> FrameWithMetrics:
    """Materialize a DataFrame and collect aggregate metrics during the write."""
    return _save_with_metrics(
        lambda observed: materialize(observed, codec), frame, measures
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Save a DataFrame as a reliable checkpoint, which unlike a table preserves partitioning."""
    shared_folder(frame.sparkSession)
    return _rebind_to_session(as_computed(frame).checkpoint(), _calling_session(frame))


class LoopCheckpoints:
    """Manages a loop's checkpoints, deleting each one as soon as the next has been written."""

    def __init__(self) -> None:
        self._latest: DataFrame | None = None
        self._held: DataFrame | None = None

    def save(self, state: DataFrame) -> DataFrame:
        """Checkpoint ``state``, replacing the previous checkpoint."""
        previous, self._latest = self._latest, checkpoint(state)
        self._release(previous)
        return self._latest

    def save_measured(self, state: DataFrame, **measures: Column) -> FrameWithMetrics:
        """Call ``save`` and collect aggregate metrics during the write."""
        return _save_with_metrics(self.save, state, measures)

    def hold(self) -> DataFrame:
        """Return the latest checkpoint and protect it from deletion until another is held."""
        previous, self._held = self._held, self._latest
        self._release(previous)
        return self._held

    def _release(self, state: DataFrame | None) -> None:
        if state is not None and state is not self._latest and state is not self._held:
            path = (
                state._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
            )
            fs, hadoop_path = get_filesystem_and_path(state.sparkSession, path)
            fs.delete(hadoop_path, True)


def same_semantics(first: DataFrame, second: DataFrame) -> bool:
    """Return whether two DataFrames have equivalent optimized plans, and so are interchangeable."""
    plans = [frame._jdf.queryExecution().optimizedPlan() for frame in (first, second)]
    return plans[0].sameResult(plans[1])


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few driver-side rows, so reading it launches no tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _calling_session(frame: DataFrame) -> SparkSession:
    return _sessions.get((frame.sparkSession, None))[0]


def _rebind_to_session(frame: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a plan to a sibling session. A global temp view would hide its partitioning."""
    if frame.sparkSession is spark:
        return frame
    dataset_cls = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_cls.ofRows(spark._jsparkSession, frame._jdf.logicalPlan()), spark
    )


def _input_folders(frame: DataFrame) -> set[str]:
    return {file.rsplit("/", 2)[-2] for file in frame.inputFiles()}


def _save_with_metrics(
    save: Callable[[DataFrame], DataFrame],
    frame: DataFrame,
    measures: dict[str, Column],
) -> FrameWithMetrics:
    observation = Observation()
    metric_cols = [measure.alias(name) for name, measure in measures.items()]
    saved = save(as_computed(frame).observe(observation, *metric_cols))
    # Observed metrics arrive as a listener event, which Spark may drop under load.
    metrics_queue = queue.SimpleQueue()
    threading.Thread(
        target=lambda: metrics_queue.put(observation.get), daemon=True
    ).start()
    try:
        return saved, metrics_queue.get(timeout=_OBSERVATION_SECONDS)
    except queue.Empty:
        return saved, saved.agg(*metric_cols).first().asDict()
