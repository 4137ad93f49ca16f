"""Metastore relations, from the backing database over JDBC or from an export.

An export folder holds one Parquet table per relation:
``hms_dbs``, ``hms_tbls``, ``hms_sds``, ``hms_partition_keys``,
``hms_partitions``, the column catalog ``info_columns`` and, for a restored
copy, ``restored_tbls`` and ``restored_partitions``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RELATIONS = ("DBS", "TBLS", "SDS", "PARTITION_KEYS", "PARTITIONS")

# Export table names of the metastore relations, per snapshot side.
EXPORT_TABLES = {
    "original": {"DBS": "hms_dbs", "TBLS": "hms_tbls", "SDS": "hms_sds",
                 "PARTITION_KEYS": "hms_partition_keys", "PARTITIONS": "hms_partitions"},
    "restored": {"DBS": "hms_dbs", "TBLS": "restored_tbls", "SDS": "hms_sds",
                 "PARTITION_KEYS": "hms_partition_keys", "PARTITIONS": "restored_partitions"},
}

# Integer id column used to split a JDBC scan into ranges, per relation.
JDBC_SPLIT_COLUMN = {"DBS": "DB_ID", "TBLS": "TBL_ID", "SDS": "SD_ID",
                     "PARTITION_KEYS": "TBL_ID", "PARTITIONS": "PART_ID"}


@dataclass(frozen=True)
class JdbcSource:
    """A metastore backing database reached over JDBC."""

    url: str
    properties: dict
    num_partitions: int = 8
    schema: str | None = None


def _relation_name(relation: str) -> str:
    name = relation.upper()
    if name not in RELATIONS:
        raise ValueError(f"unknown metastore relation {relation!r}; expected one of {RELATIONS}")
    return name


def read_export_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def read_jdbc_relation(spark: SparkSession, source: JdbcSource, relation: str) -> DataFrame:
    """Range-partitioned scan of one relation on its integer id column."""
    quoted = f'"{relation}"' if not source.schema else f'{source.schema}."{relation}"'
    split = JDBC_SPLIT_COLUMN[relation]
    bounds = spark.read.jdbc(
        source.url, f'(SELECT MIN("{split}") AS LO, MAX("{split}") AS HI FROM {quoted}) b',
        properties=source.properties).first()
    lo, hi = (bounds[0], bounds[1]) if bounds is not None else (None, None)
    if lo is None:
        return spark.read.jdbc(source.url, quoted, properties=source.properties)
    return spark.read.jdbc(source.url, quoted, column=split, lowerBound=int(lo),
                           upperBound=int(hi) + 1, numPartitions=source.num_partitions,
                           properties=source.properties)


def read_metastore(spark: SparkSession, source, relation: str, side: str = "original") -> DataFrame:
    """Scan one metastore relation unchanged: every row, every column, NULLs kept.

    ``source`` is an export folder path or a :class:`JdbcSource`; the relation
    name (DBS, TBLS, SDS, PARTITION_KEYS, PARTITIONS) is case-insensitive.
    """
    name = _relation_name(relation)
    if isinstance(source, JdbcSource):
        return read_jdbc_relation(spark, source, name)
    if side not in EXPORT_TABLES:
        raise ValueError(f"unknown snapshot side {side!r}")
    return read_export_table(spark, source, EXPORT_TABLES[side][name])


def live_relations(spark: SparkSession, source) -> dict[str, DataFrame]:
    """Every relation that a database holds now, by name; ``source`` as in :func:`read_metastore`."""
    if isinstance(source, JdbcSource):
        catalog = read_column_catalog(spark, source).where(
            (F.col("table_schema") == (source.schema or "public")) & (F.col("table_type") == "BASE TABLE"))
        names = [r[0] for r in catalog.select("table_name").distinct().collect()]
        return {n: spark.read.jdbc(source.url, f'{source.schema or "public"}."{n}"', properties=source.properties) for n in names}
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{source.rstrip('/')}/*.parquet")
    names = files.select(F.regexp_extract("path", r"/([^/]+)\.parquet(/|$)", 1)).distinct().collect()
    return {r[0]: read_export_table(spark, source, r[0]) for r in names}


@dataclass(frozen=True)
class Metastore:
    """The five metastore relations of one snapshot."""

    dbs: DataFrame
    tbls: DataFrame
    sds: DataFrame
    partition_keys: DataFrame
    partitions: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, source, side: str = "original") -> "Metastore":
        return cls(*(read_metastore(spark, source, r, side) for r in RELATIONS))

    def relation(self, name: str) -> DataFrame:
        return {"DBS": self.dbs, "TBLS": self.tbls, "SDS": self.sds,
                "PARTITION_KEYS": self.partition_keys, "PARTITIONS": self.partitions}[_relation_name(name)]

    def with_partitions(self, partitions: DataFrame) -> "Metastore":
        return Metastore(self.dbs, self.tbls, self.sds, self.partition_keys, partitions)


def read_column_catalog(spark: SparkSession, source) -> DataFrame:
    """The backing database's column catalog joined with table types.

    Columns: table_schema, table_name, table_type, column_name, data_type,
    ordinal_position.
    """
    if isinstance(source, JdbcSource):
        query = ("(SELECT c.table_schema, c.table_name, t.table_type, c.column_name, c.data_type, "
                 "c.ordinal_position FROM information_schema.columns c JOIN information_schema.tables t "
                 "ON c.table_schema = t.table_schema AND c.table_name = t.table_name) ic")
        return spark.read.jdbc(source.url, query, properties=source.properties)
    return read_export_table(spark, source, "info_columns").select(
        "table_schema", "table_name", "table_type", "column_name", "data_type",
        F.col("ordinal_position").cast("int").alias("ordinal_position"))


# Reference SQL (DuckDB): the PARTITIONS relation of an export, unchanged.
READ_PARTITIONS_SQL = "SELECT * FROM hms_partitions"
