"""Readers for the landed tables: broker messages, registries, device readings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

DEVICE_READING_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("id_patient", T.StringType()),
        T.StructField("id_praticien", T.StringType()),
        T.StructField("appareil", T.StringType()),
        T.StructField("mesure_le", T.TimestampType()),
        T.StructField("recu_le", T.TimestampType()),
        T.StructField("systolique", T.IntegerType()),
        T.StructField("diastolique", T.IntegerType()),
        T.StructField("niveau_stress", T.IntegerType()),
    ]
)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def spread(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    Decoding JSON is CPU-bound; a table landed as one or two large files
    would otherwise be parsed by one or two tasks. Wide scans (the normal
    case for large tables) are left as they are, so no extra shuffle is paid.
    """
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw broker records of the observation topic, as landed."""
    return spread(read_table(spark, base_dir, "bp_messages"), spark)


def patients(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "patients")


def practitioners(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "practitioners")


def device_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "device_readings")


def crisis_states(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "crisis_states")


def offset_commits(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "offset_commits")
