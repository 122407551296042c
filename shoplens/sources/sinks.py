"""Writing tables, counting rows during the write, and completion markers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"
# The rich and monthly tables take 10 to 15% less room than with Spark's default, snappy.
PARQUET_COMPRESSION = "zstd"


def counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """``df`` with a row counter that is filled in by whatever action runs it."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def observed_rows(obs: Observation) -> int:
    return int(obs.get["rows"])


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", fmt: str = "parquet",
                partition_by: list[str] | None = None, **options) -> int:
    """Write ``df`` to ``path`` and return the number of rows written.

    ``mode`` is a save mode: the default refuses an existing target, and
    ``overwrite`` replaces it.  Rows are counted during the write itself.
    Parquet is packed with ``PARQUET_COMPRESSION`` unless ``compression`` is given.
    """
    if fmt == "parquet":
        options = {"compression": PARQUET_COMPRESSION, **options}
    df, obs = counted(df, f"written:{path}")
    writer = df.write.mode(mode).format(fmt).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return observed_rows(obs)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its success marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the Hadoop file system of ``path``."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside folder ``path`` (empty when it is absent)."""
    if not path_exists(spark, path):
        return []
    fs, jpath = _fs(spark, path)
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))



def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    fs, jsrc = _fs(spark, src)
    _, jdst = _fs(spark, dst)
    return bool(fs.rename(jsrc, jdst))



def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and return the table read back.

    Used where several passes (encoder fits, model training) read the same
    expensive result: the lineage is cut at a shared folder, later passes
    read only the columns they need, and a lost executor does not force the
    whole upstream plan to be recomputed.
    """
    df.write.mode("errorifexists").parquet(path, compression=PARQUET_COMPRESSION)
    return spark.read.parquet(path)
