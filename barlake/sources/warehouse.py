"""Warehouse tables on Parquet under one root folder.

A write never touches stored files: it adds a folder ``version=<n>`` to the
table, which counts once Spark has finished it with ``_SUCCESS``. A write that
dies leaves the table as it was, a reader keeps the version it started with,
and a plan may read the table that it writes.

Most tables are their newest version. The tables in ``PARTITIONED`` are, for
each value of their partition column, the newest version that holds it, so a
write replaces exactly the partitions it brings.

Any earlier state can be read by its version number. ``publish`` names one
version of each table as a set that belongs together. ``reading`` gives a job a
set that stays as it is until the job has ended, and ``remove_superseded``
deletes what neither the newest state nor the published set nor such a job needs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barlake import schemas

#: Tables whose columns are fixed. The others take theirs from the files.
TABLES = {
    "dim_company": schemas.DIM_COMPANY,
    "fact_price_intraday": schemas.FACT_PRICE_INTRADAY,
    "mv_price_intraday_stats": schemas.HOURLY_STATS,
    "hourly_stats_live": schemas.HOURLY_STATS,
    "price_profile": schemas.PRICE_PROFILE,
    "rejected_bars": schemas.REJECTED_BARS,
}

#: Partition column of each table that is replaced partition by partition.
PARTITIONED = {
    "fact_price_intraday": "trade_date",
    "hourly_stats_live": "stats_date",
    "price_profile": "trade_date",
    "rejected_bars": "load",
}


#: The table that names the published version of each table.
PUBLISHED = "published_versions"

#: Version folders that this process has written. It removes no others.
_written: set[str] = set()


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _file_system(spark: SparkSession, path: str):
    """The path as Hadoop takes it, and the file system it lies on."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths on the warehouse's file system that match ``pattern``."""
    path, files = _file_system(spark, pattern)
    return sorted(found.getPath().toString() for found in files.globStatus(path) or [])


def _number(folder: str) -> int:
    return int(folder.rsplit("=", 1)[1])


def _complete_versions(spark: SparkSession, location: str) -> list[str]:
    """Folders of the finished versions, oldest first."""
    marks = _matching(spark, f"{location}/version=*/_SUCCESS")
    return sorted((m.rsplit("/", 1)[0] for m in marks), key=_number)


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    """True when the table has a finished version."""
    return bool(_complete_versions(spark, table_location(root, name)))


def newest_version(spark: SparkSession, root: str, name: str) -> int:
    """Number of the table's newest finished version; 0 without one."""
    return max(map(_number, _complete_versions(spark, table_location(root, name))), default=0)


def write_table(df: DataFrame, root: str, name: str) -> None:
    """Store ``df`` as the table's next version."""
    spark, location = df.sparkSession, table_location(root, name)
    started = [_number(v) for v in _matching(spark, f"{location}/version=*")]
    folder = f"{location}/version={max(started, default=0) + 1}"
    writer = df.write.mode("errorifexists")
    if name in PARTITIONED:
        writer = writer.partitionBy(PARTITIONED[name])
    writer.parquet(folder)
    _written.update(_matching(spark, folder))


def _partitions(spark: SparkSession, root: str, name: str) -> dict[str, list[str]]:
    """The partition folders of each finished version, oldest version first."""
    location = table_location(root, name)
    held = {v: [] for v in _complete_versions(spark, location)}
    for folder in _matching(spark, f"{location}/version=*/{PARTITIONED[name]}=*"):
        version = folder.rsplit("/", 1)[0]
        if version in held:
            held[version].append(folder)
    return held


def _folders(spark: SparkSession, root: str, name: str, version: int | None = None) -> list[str]:
    """The folders that make up the table as of ``version`` (the newest by default)."""
    upto = lambda folder: version is None or _number(folder) <= version
    if name not in PARTITIONED:
        return [v for v in _complete_versions(spark, table_location(root, name)) if upto(v)][-1:]
    newest = {}
    for v, folders in _partitions(spark, root, name).items():
        if upto(v):
            newest.update((f.rsplit("/", 1)[1], f) for f in folders)
    return list(newest.values())


def changed_partitions(spark: SparkSession, root: str, name: str, since: int) -> list[str]:
    """Values, as text, of the partitions that versions after ``since`` have written."""
    later = [f for v, folders in _partitions(spark, root, name).items() if _number(v) > since for f in folders]
    return sorted({f.rsplit("=", 1)[1] for f in later})


def read_table(spark: SparkSession, root: str, name: str, version: int | None = None) -> DataFrame:
    """Scan a warehouse table as of now, or as of an earlier ``version``."""
    if not table_exists(spark, root, name):
        raise ValueError(f"no {name} under {root}")
    folders = _folders(spark, root, name, version)
    reader = spark.read.schema(TABLES[name]) if name in TABLES else spark.read
    if name not in PARTITIONED:
        return reader.parquet(*folders)
    if not folders:
        return spark.createDataFrame([], TABLES[name])
    return reader.option("basePath", table_location(root, name)).parquet(*folders).select(*schemas.field_names(TABLES[name]))


def note_versions(spark: SparkSession, root: str, note: str, versions: dict[str, int]) -> None:
    """Store one version number per table under the name ``note``."""
    write_table(spark.createDataFrame(sorted(versions.items()), "table_name string, version long").coalesce(1), root, note)


def noted_versions(spark: SparkSession, root: str, note: str) -> dict[str, int]:
    """What ``note_versions`` stored last; nothing if it never did."""
    return dict(map(tuple, read_table(spark, root, note).collect())) if table_exists(spark, root, note) else {}


def publish(spark: SparkSession, root: str, names: Iterable[str]) -> None:
    """Name the newest versions of these tables as the set to read together. It
    replaces the earlier set at once, when all of its tables are complete."""
    note_versions(spark, root, PUBLISHED, {name: newest_version(spark, root, name) for name in names})


@contextmanager
def reading(spark: SparkSession, root: str, *names: str) -> Iterator[Callable[[str], DataFrame]]:
    """Gives a function that reads a table by name, always in the same version: that of
    the published set, or the newest one of the tables ``names``. Until the block ends
    no clean-up removes these versions. A job that dies leaves its note below
    ``_readers``, and its versions stay until the note is deleted."""
    def wanted() -> dict[str, int]:
        return {n: newest_version(spark, root, n) for n in names} if names else noted_versions(spark, root, PUBLISHED)

    note = f"{table_location(root, '_readers')}/{uuid.uuid4().hex}"
    path, files = _file_system(spark, note)
    versions = None
    try:
        # A clean-up that missed the note knew newer versions, so look again once it is there.
        while versions != (now := wanted()):
            versions = now
            for name, version in versions.items():
                files.create(_file_system(spark, f"{note}/{name}={version}")[0]).close()
        yield lambda name: read_table(spark, root, name, versions[name])
    finally:
        files.delete(path, True)


def remove_superseded(spark: SparkSession, root: str, names: Iterable[str]) -> None:
    """Delete the versions of these tables (single partitions, where a table is replaced
    by partition) that nobody needs: not the newest state, not the published set, not a
    job inside ``reading``.

    Only what this process has written is deleted, so a job that loads again and again
    cleans up after itself. Everything needed stays in place at every moment: a clean-up
    that stops midway leaves all tables readable, and the next one goes on from there."""
    names = list(names)
    current = {name: set(_folders(spark, root, name)) for name in names}
    last = {name: newest_version(spark, root, name) for name in names}
    needed = [(n, v) for n, v in noted_versions(spark, root, PUBLISHED).items()]
    for note in _matching(spark, f"{table_location(root, '_readers')}/*/*"):
        name, version = note.rsplit("/", 1)[1].rsplit("=", 1)
        needed.append((name, int(version)))
    for name in names:
        keep = current[name].union(*(_folders(spark, root, n, v) for n, v in needed if n == name))
        for version in _complete_versions(spark, table_location(root, name)):
            if version not in _written or _number(version) >= last[name]:
                continue
            parts = _matching(spark, f"{version}/{PARTITIONED[name]}=*") if name in PARTITIONED else []
            unused = [p for p in parts if p not in keep]
            # A version goes as a whole once no part of it is needed.
            for folder in [version] if version not in keep and len(unused) == len(parts) else unused:
                path, files = _file_system(spark, folder)
                files.delete(path, True)


def stored_rows(spark: SparkSession, root: str, name: str) -> int:
    """Rows in everything stored for a table, superseded versions included."""
    versions = _matching(spark, f"{table_location(root, name)}/version=*/_SUCCESS")
    reader = spark.read.schema(TABLES[name]) if name in TABLES else spark.read
    return sum(reader.parquet(v.rsplit("/", 1)[0]).count() for v in versions)
