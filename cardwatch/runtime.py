"""Session-level helpers shared by every job: reliable checkpoints and
size-checked broadcast joins."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Sequence
from threading import Lock
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest size in bytes that a "small" side may have before a join falls back
# from a broadcast hash join to a shuffle join.
BROADCAST_BYTES = 64 << 20


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by the cluster.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on the
    SparkContext). On a cluster a checkpoint must live on shared storage that
    survives executor loss, so an unset folder is an error there; only a
    single-machine ``local`` session gets a scratch folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example on HDFS or object storage) before running this job"
            )
        configured = tempfile.mkdtemp(prefix="cardwatch-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where two actions must see exactly the same rows in the same
    partitions (for example range partitions whose per-partition counts
    become offsets), so recomputation after an executor loss cannot change
    the answer.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_folder(df: DataFrame, name: str) -> str:
    """Path of a folder that does not exist yet, in the shared checkpoint folder."""
    return f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid4().hex}"


def stored(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` once as Parquet to the shared folder and read it back. Later
    steps then start from the files, also when an executor is lost;
    ``checkpoint()`` would compute the rows twice."""
    path = new_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def results_table(spark: SparkSession, name: str, source: str) -> str:
    """Path of the table that keeps the ``name`` results of all runs over the data
    folder ``source``."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{shared}/{name}-{uuid5(NAMESPACE_URL, source).hex}"


def recorded(df: DataFrame, name: str, source: str) -> DataFrame:
    """Add the rows of ``df`` that it lacks to the results table, with the time, and
    return all rows of ``df``. A run repeated on the same data adds nothing."""
    spark, path = df.sparkSession, results_table(df.sparkSession, name, source)
    rows = new = stored(df, name)
    try:
        new = rows.subtract(spark.read.parquet(path).select(rows.columns))
    except AnalysisException as exc:  # the first run finds no table
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    new.withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(path)
    return rows


def lacking(rows: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """The rows whose ``keys`` the table at ``path`` doesn't have, all if there is no
    table. Missing values equal each other."""
    try:
        known = rows.sparkSession.read.parquet(path).select([F.col(k).alias(f"known_{k}") for k in keys])
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return rows
    same = [F.col(k).eqNullSafe(F.col(f"known_{k}")) for k in keys]
    return rows.join(known, same, "left_anti")


# Two writes that add to one table at the same time would clear each other's unfinished files.
_saving = Lock()


def saved(spark: SparkSession, name: str, source: str, make: Callable[[str], None], anew: bool = False) -> str:
    """Folder with the newest ``name`` made from the data folder ``source``. If there is
    none for its present files and rows, or ``anew`` is set, ``make`` fills a new folder,
    which counts from when it is complete. Rewrite data in place with as many rows
    as before only together with ``anew``."""
    tables = [spark.read.parquet(f"{source}/{t}.parquet") for t in ("card_txn", "txn_identity")]
    state = uuid5(NAMESPACE_URL, str([(t.count(), sorted(t.inputFiles())) for t in tables])).hex
    path = results_table(spark, "saved", source)
    if not anew:
        try:
            own = spark.read.parquet(path).where((F.col("name") == name) & (F.col("state") == state))
            newest = own.orderBy(F.desc("saved_at")).first()
            if newest is not None:
                return newest["path"]
        except AnalysisException as exc:  # nothing has been saved yet
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
    folder = f"{checkpoint_dir(spark)}/{name}-{uuid4().hex}"
    make(folder)
    row = spark.createDataFrame([(name, state, folder)], "name string, state string, path string")
    with _saving:
        row.withColumn("saved_at", F.current_timestamp()).write.mode("append").parquet(path)
    return folder


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner", limit: int = BROADCAST_BYTES) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its measured
    size is at most ``limit`` bytes; otherwise a shuffle join (with AQE skew
    handling) is used."""
    texts = [F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c, kind in small.dtypes if kind == "string"]
    width = sum(texts, F.lit(8 * len(small.columns)))
    size = small.agg(F.sum(width.cast("long"))).first()[0] or 0
    return big.join(F.broadcast(small) if size <= limit else small, on, how)


def shuffle_partitions(spark: SparkSession) -> int:
    """Configured number of shuffle partitions, used to size range splits."""
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return 200


_PACKAGE_ROOT = os.path.dirname(os.path.abspath(__file__))


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for pandas UDFs).

    Zips the package once per SparkContext and registers it with
    ``addPyFile``; Spark distributes it to every executor. Deployments that
    already pass the package with ``--py-files`` can skip this.
    """
    sc = spark.sparkContext
    if getattr(sc, "_cardwatch_shipped", False):
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="cardwatch-pkg-"), "cardwatch.zip")
    parent = os.path.dirname(_PACKAGE_ROOT)
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _, files in os.walk(_PACKAGE_ROOT):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    sc._cardwatch_shipped = True
