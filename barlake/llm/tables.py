"""Reading corpus tables, keeping intermediate tables and small helpers."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.session import new_run_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


#: Makes Spark delete the shuffle files of a write when it ends. Nothing reads them
#: afterwards, and otherwise they stay until the driver collects its garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


#: Folders written by ``stored``, by the table read back from them.
_folders: WeakKeyDictionary = WeakKeyDictionary()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the folder in ``spark.checkpoint.dir`` and read it back,
    so that later steps neither compute it again nor depend on an executor."""
    path = new_run_dir(df.sparkSession, label)
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``stored`` returned and that no later step reads."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def adding(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns that an operator is about to add."""
    return df.drop(*names)


#: Ids that may be sent to every executor (16 MB of numbers).
BROADCAST_IDS = 2_000_000


def whole_if_few(ids: DataFrame) -> DataFrame:
    """``ids``, marked to be sent to every executor if they are counted to be few."""
    return F.broadcast(ids) if ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS else ids


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is among the different ``ids``, with what
    else ``ids`` says of them.

    Ids counted to be few go to where the texts are; more of them make texts and
    ids meet in a shuffle."""
    return docs.join(whole_if_few(ids), "doc_id", "left_semi" if ids.columns == ["doc_id"] else "inner")
