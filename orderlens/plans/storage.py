"""Table snapshots, clustered layouts and JSON line exports.

Parquet folders have no transactions, so a table is published as a
*snapshot*: the data is written to a fresh folder ``<root>/<name>/snap-<id>``.
A small manifest names the current folders of every table under ``<root>``;
each change writes a whole new manifest and renames it to the next number in
``<root>/_published``. Readers follow the newest manifest, so tables published
together change together, and nobody sees a half-written one; a job stopped
half-way leaves unused folders and the old manifest. A table may consist of
several folders, so appending writes only the new rows. One job at a time may
publish under a root. Old snapshots are kept for readers still using them;
removing them is a retention decision left to the operator.
"""

from __future__ import annotations

import json
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFESTS = "_published"
# Deletes the shuffle files of a query when it ends, not when the driver next collects its garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def _write_text_file(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _jvm_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text_file(spark: SparkSession, path: str) -> str:
    fs, hpath = _jvm_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_path(spark, path)
    return bool(fs.exists(hpath))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of a file, or of all files in a folder."""
    fs, hpath = _jvm_path(spark, path)
    return fs.getContentSummary(hpath).getLength()


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _jvm_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def entry_numbers(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """The numbers n of the entries ``<prefix><n>`` in ``folder``, ascending."""
    fs, hpath = _jvm_path(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return sorted(int(name.removeprefix(prefix)) for name in names if name.startswith(prefix))


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, old = _jvm_path(spark, source)
    _, new = _jvm_path(spark, target)
    if fs.exists(new) or not fs.rename(old, new):
        raise OSError(f"{source} could not be renamed to {target}")


def commit_folder(spark: SparkSession, df: DataFrame, final: str) -> bool:
    """Write ``df`` to a staging folder and rename it to ``final``, so the
    folder appears complete or not at all. Returns False, writing nothing,
    when ``final`` already exists (committed by an earlier run)."""
    fs, target = _jvm_path(spark, final)
    if fs.exists(target):
        return False
    # Readers skip names that start with an underscore, so rows left by a stopped run stay unseen.
    parent, _, name = final.rstrip("/").rpartition("/")
    staging = f"{parent}/_staging-{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    fs.mkdirs(target.getParent())
    _rename(spark, staging, final)
    return True


def cluster_by(df: DataFrame, key: str) -> DataFrame:
    """Range-partition on ``key`` and sort within partitions, so written files
    hold disjoint, ascending key ranges and a lookup of one key value can skip
    all other files and row groups by their min/max statistics. Rows that are
    already dealt to tasks in ranges of ``key``, like generated ones, are not shuffled."""
    return df.orderBy(key)


def write_part(df: DataFrame, root: str, name: str, cluster_key: str | None = None) -> str:
    """Write ``df`` to a new folder for table ``name`` that no reader sees until it is published."""
    folder = f"{root.rstrip('/')}/{name}/snap-{uuid.uuid4().hex}"
    (cluster_by(df, cluster_key) if cluster_key else df).write.mode("errorifexists").parquet(folder)
    return folder


def publish(spark: SparkSession, root: str, parts: dict[str, list[str]]) -> int:
    """Make ``parts`` the folders of their tables, all at once; other tables stay as they are.
    Returns the number of the new version."""
    folder = f"{root.rstrip('/')}/{MANIFESTS}"
    version = published_version(spark, root) + 1
    draft = f"{folder}/draft-{uuid.uuid4().hex}"
    _write_text_file(spark, draft, json.dumps(published_parts(spark, root) | parts))
    _rename(spark, draft, f"{folder}/version-{version}")
    return version


def cluster_by_all(df: DataFrame, keys: list[str], rows_per_file: int = 1_000_000, least_files: int = 64) -> DataFrame:
    """Deal rows to files so that a lookup by any of ``keys`` can skip most of them.

    The range of each key is cut into equal shares of the rows, 2^b of them. Interleaving the
    bits of a row's shares gives its place on a curve that keeps rows together which are close in all
    keys, and each file takes a stretch of that curve. So a file covers a small range of every
    key, where sorting by one key would spread the others over all files. Very many rows with
    one place are cut further by the first key. ``df`` is read three times."""
    files = max(least_files, df.count() // rows_per_file)
    bits = math.ceil(math.log2(files) / len(keys))
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = df.agg(*[F.percentile_approx(key, shares, 100 << bits).alias(key) for key in keys]).first()
    place = F.lit(0).cast("long")
    for number, key in enumerate(keys):
        share = F.lit(0)
        for cut in sorted(set(cuts[key] or [])):
            share = share + F.when(F.col(key) > F.lit(cut), 1).otherwise(0)
        for bit in range(bits):
            place = place + F.shiftleft(F.shiftright(share, bit).bitwiseAND(1).cast("long"), bit * len(keys) + number)
    return (df.withColumn("_place", place).repartitionByRange(files, "_place", keys[0])
            .sortWithinPartitions("_place", keys[0]).drop("_place"))


def append_parts(tables: dict[str, DataFrame], root: str) -> int:
    """Add rows to published tables, or start them, all at once. Only the new rows are written."""
    spark = next(iter(tables.values())).sparkSession
    new = {name: write_part(df, root, name) for name, df in tables.items()}
    old = published_parts(spark, root)
    return publish(spark, root, {name: [*old.get(name, []), folder] for name, folder in new.items()})


def write_snapshots(tables: dict[str, DataFrame], root: str, cluster_keys: dict[str, str] | None = None) -> dict[str, str]:
    """Write each table as a new snapshot under ``root``, then publish all of
    them at once. Returns the snapshot folders by table name."""
    folders = {name: write_part(df, root, name, (cluster_keys or {}).get(name)) for name, df in tables.items()}
    publish(next(iter(tables.values())).sparkSession, root, {name: [folder] for name, folder in folders.items()})
    return folders


def write_snapshot(df: DataFrame, root: str, name: str, cluster_key: str | None = None) -> str:
    """Write ``df`` as a new snapshot of table ``name`` under ``root`` and
    publish it. Returns the snapshot folder."""
    return write_snapshots({name: df}, root, {name: cluster_key} if cluster_key else None)[name]


def published_version(spark: SparkSession, root: str) -> int:
    """The number of the newest manifest under ``root``; 0 if nothing was published."""
    return max(entry_numbers(spark, f"{root.rstrip('/')}/{MANIFESTS}", "version-"), default=0)


def published_parts(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """The folders that hold the rows of every table published under ``root``."""
    version = published_version(spark, root)
    return json.loads(_read_text_file(spark, f"{root.rstrip('/')}/{MANIFESTS}/version-{version}")) if version else {}


def read_snapshot(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    folders = published_parts(spark, root).get(name)
    if folders is None:
        raise FileNotFoundError(f"no published snapshot of {name} under {root}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*folders)


def write_json_lines(df: DataFrame, folder: str) -> str:
    """Write one JSON object per row. NULL fields are written as JSON null,
    and timestamps keep their microseconds. The files are compressed, as keys and headers repeat on every line."""
    return write_json_shares([df], folder)


def write_json_shares(shares: list[DataFrame], folder: str) -> str:
    """Write several frames to one folder as in ``write_json_lines``, one after the other.

    The shuffle files of each are deleted when it is written, so the disk holds those of one
    share at a time. The folder gets its ``_SUCCESS`` file with the last share."""
    spark = shares[0].sparkSession
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        for number, share in enumerate(shares, 1):
            (share.write.mode("errorifexists" if number == 1 else "append")
             .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", str(number == len(shares)).lower())
             .option("compression", "gzip")
             .option("ignoreNullFields", "false")
             .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
             .json(folder))
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)
    return folder


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The written JSON lines as text, one ``json`` string per object."""
    return spark.read.text(folder).select(F.col("value").alias("json"))


def written_files(df: DataFrame, *keys: str) -> DataFrame:
    """Per data file of a written table: row count and min/max of each of ``keys``."""
    return (df.select(F.col("_metadata.file_path").alias("file_name"), *keys)
            .groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 *[bound(key).alias(f"{name}_{key}") for key in keys for name, bound in (("min", F.min), ("max", F.max))]))
