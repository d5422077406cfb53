"""Intermediate tables in the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from coachyard.sources.files import TemporaryFolder

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_local_folders: dict[str, str] = {}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This library's part of ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = _get_local_checkpoint_folder(spark)
    return f"{root.rstrip('/')}/coachyard"


def _get_local_checkpoint_folder(spark: SparkSession) -> str:
    """Return a fallback checkpoint folder for local mode, deleted on application exit."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _local_folders:
        folder = TemporaryFolder(spark, Path(tempfile.gettempdir()).as_uri())
        folder.remove_at_exit()
        _local_folders[app_id] = folder.uri
    return _local_folders[app_id]


def materialize(
    rows: DataFrame,
    *,
    partition_by: str | None = None,
    session: SparkSession | None = None,
) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, using ``session`` if given.

    The result survives executor loss, has no lineage, and has size statistics that Spark uses to
    decide whether to broadcast it. Its files are deleted when the enclosing ``scratch_scope``
    exits, or on application exit if there is no scope.
    """
    spark = session or rows.sparkSession
    folder = TemporaryFolder(spark, f"{get_checkpoint_folder(spark)}/scratch")
    scope = _scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    rows.write.parquet(folder.uri, mode="append", partitionBy=partition_by)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.uri)
    _folders[materialized_df] = folder
    return materialized_df


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from ``materialize``. They must not be read again."""
    for df in dfs:
        _folders.pop(df).remove()


def replace_materialized(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Materialize ``rows``, then drop the previous version they were derived from."""
    materialized_df = materialize(rows)
    drop_materialized(previous_df)
    return materialized_df


def materialized[**P](build: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to materialize its result and clean up its intermediate tables."""

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope():
            return caller_context.run(materialize, build(*args, **kwargs))

    return wrapper


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the tables materialized inside the block and delete them on exit."""
    temp_folders: list[TemporaryFolder] = []
    token = _scope.set(temp_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in temp_folders:
            folder.remove()
