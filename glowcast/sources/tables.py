"""Typed readers for the raw tables.

A raw table ``name`` lives at ``<data_dir>/<name>.parquet`` (a file or a
folder of part files). It is read with its declared schema: a missing
column or an incompatible type fails the read and names the table; extra
columns are dropped. The Parquet footer supplies the file schema, so the
check costs no data scan, and the ``select`` keeps column pruning and
filter pushdown intact.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    FloatType,
    IntegerType,
    LongType,
    DoubleType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from glowcast.sources.schemas import RAW_TABLES


class SchemaMismatch(ValueError):
    """A source lacks a declared column or holds it with an incompatible type."""


_WIDENING: dict[type, tuple[type, ...]] = {
    LongType: (ByteType, ShortType, IntegerType),
    DoubleType: (FloatType, ByteType, ShortType, IntegerType),
    TimestampType: (TimestampNTZType,),
}


def _compatible(actual: DataType, declared: DataType) -> bool:
    if actual == declared:
        return True
    return isinstance(actual, _WIDENING.get(type(declared), ()))


def conform_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select the declared columns in order, widened to the declared types.

    Fails naming ``table`` when a declared column is missing or its type
    cannot be widened safely to the declared one. Extra columns are dropped.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in actual]
    if missing:
        raise SchemaMismatch(f"table {table!r} lacks declared column(s) {missing}")
    wrong = [
        f"{f.name}: {actual[f.name].simpleString()} is not {f.dataType.simpleString()}"
        for f in schema.fields
        if not _compatible(actual[f.name], f.dataType)
    ]
    if wrong:
        raise SchemaMismatch(f"table {table!r} has incompatible column type(s): {wrong}")
    return df.select(
        [
            F.col(f.name) if actual[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one raw table with its declared schema."""
    schema = RAW_TABLES[name] if schema is None else schema
    return conform_schema(spark.read.parquet(table_path(data_dir, name)), schema, name)


#: Texts that stand for a number; a cast alone also takes '12d' and ' 12 '.
_NUMBERS = {LongType: r"^[+-]?[0-9]+$", DoubleType: r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$"}


def _typed(field: StructField, table: str) -> Column:
    """A text column in its declared type; null for an empty field, an error for a value that doesn't fit."""
    text = F.when(F.col(field.name) != "", F.col(field.name))
    if isinstance(field.dataType, StringType):
        return text.alias(field.name)
    value, pattern = text.try_cast(field.dataType), _NUMBERS.get(type(field.dataType))
    fits = value.isNotNull() & text.rlike(pattern) if pattern else value.isNotNull()
    problem = F.concat(F.lit(f"table {table!r}, column {field.name}: not a {field.dataType.simpleString()}: "), text)
    return F.when(text.isNull() | fits, value).otherwise(F.raise_error(problem).cast(field.dataType)).alias(field.name)


def read_csv(spark: SparkSession, path: str, schema: StructType, table: str | None = None) -> DataFrame:
    """Read headed UTF-8 CSV, a file or a folder of files with one header, as a typed table.

    Columns are found by their header names, in any order; others are ignored. Fields may be
    quoted, with quotes inside doubled, and quoted ones may hold line breaks. Texts come back
    character for character; an empty field is null. A missing column fails at once, and a value that
    doesn't fit its type fails the job that reads it. One task reads a file, so large data belongs in many files.
    """
    table = table or os.path.basename(path.rstrip("/"))
    # The line end is read off the header: guessing it from the data goes wrong with line breaks inside fields.
    header = spark.read.option("lineSep", "\n").text(path).first()
    line_end = "\r\n" if header and header.value.endswith("\r") else "\n"
    options = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "lineSep": line_end, "mode": "FAILFAST", "encoding": "UTF-8"}
    texts = spark.read.options(**options).csv(path)
    missing = [f.name for f in schema.fields if f.name not in texts.columns]
    if missing:
        raise SchemaMismatch(f"table {table!r} lacks declared column(s) {missing}")
    return texts.select(*(_typed(f, table) for f in schema.fields))


class RawTables:
    """Lazy, schema-checked access to the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self[name]
        raise AttributeError(name)


def load_raw_tables(spark: SparkSession, data_dir: str, names: list[str] | None = None) -> DataFrame:
    """Read every raw table with its declared schema and count its rows.

    Schemas are checked eagerly (footer only); the counts are one lazy
    union of global aggregates, so the whole inventory runs as one job.
    """
    names = list(RAW_TABLES) if names is None else names
    counts = [
        read_table(spark, data_dir, name)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), F.col("rows"))
        for name in names
    ]
    return reduce(DataFrame.unionByName, counts)


__all__ = [
    "RawTables",
    "SchemaMismatch",
    "conform_schema",
    "load_raw_tables",
    "read_csv",
    "read_table",
    "table_path",
]
