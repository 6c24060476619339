"""Reading the advert tables and writing result tables.

Every table is one Parquet dataset ``<root>/<name>.parquet``; the caller passes
the root folder. Reads are lazy, so Catalyst prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabkit.session import new_output_path, scratch_dir

# The 21 advert columns in their canonical order, with their Spark types.
ADVERT_SCHEMA = T.StructType(
    [
        T.StructField("index", T.LongType()),
        T.StructField("dateCrawled", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("seller", T.StringType()),
        T.StructField("offerType", T.StringType()),
        T.StructField("price", T.LongType()),
        T.StructField("abtest", T.StringType()),
        T.StructField("vehicleType", T.StringType()),
        T.StructField("yearOfRegistration", T.LongType()),
        T.StructField("gearbox", T.StringType()),
        T.StructField("powerPS", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("kilometer", T.LongType()),
        T.StructField("monthOfRegistration", T.LongType()),
        T.StructField("fuelType", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("notRepairedDamage", T.StringType()),
        T.StructField("dateCreated", T.StringType()),
        T.StructField("nrOfPictures", T.LongType()),
        T.StructField("postalCode", T.LongType()),
        T.StructField("lastSeen", T.StringType()),
    ]
)
ADVERT_COLUMNS = [f.name for f in ADVERT_SCHEMA.fields]
ADVERT_INTEGER_COLUMNS = [f.name for f in ADVERT_SCHEMA.fields if isinstance(f.dataType, T.LongType)]
ADVERT_TEXT_COLUMNS = [f.name for f in ADVERT_SCHEMA.fields if isinstance(f.dataType, T.StringType)]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_adverts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "adverts")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a DataFrame reading it back.

    Reading the written table cuts the lineage, so later stages start from the
    stored result instead of recomputing it.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_result(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh path below the scratch folder and read it back."""
    return write_table(df, new_output_path(df.sparkSession, name))


def source_signature(spark: SparkSession, paths: Sequence[str]) -> list[tuple[str, int, int]]:
    """(file, length, modification time) of every file below ``paths``, sorted.

    Listing file status touches only the file system's metadata, never the data,
    so the signature is cheap however large the tables are.
    """
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    out = []
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            out.append((path, -1, -1))
            continue
        files = fs.listFiles(p, True)
        while files.hasNext():
            status = files.next()
            out.append((status.getPath().toString(), int(status.getLen()), int(status.getModificationTime())))
    return sorted(out)


def _complete(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def stored_stage(
    spark: SparkSession,
    name: str,
    root: str,
    tables: Sequence[str],
    params: dict,
    build: Callable[[], DataFrame],
) -> DataFrame:
    """Read a stage's stored table, or build, write and read it back.

    The stored table is keyed by the stage name, its parameters and the
    signature of the input tables it is derived from, so jobs that share a stage
    (the split behind both models, the encoded table behind the split) compute it
    once per input, and a changed input gets a new table. A folder left by an
    unfinished write is never reused or overwritten; the stage is then written
    to a fresh path.
    """
    signature = source_signature(spark, [f"{root.rstrip('/')}/{t}.parquet" for t in tables])
    key = hashlib.sha256(json.dumps({"stage": name, "params": params, "inputs": signature}, sort_keys=True).encode())
    path = f"{scratch_dir(spark)}/stages/{name}-{key.hexdigest()[:20]}"
    if _complete(spark, path):
        return spark.read.parquet(path)
    if _exists(spark, path):
        return write_result(build(), name)
    return write_table(build(), path)
