"""Reads a folder archive whose files gained, lost and widened columns over time as one table.

Spark reads files with one schema, but can't merge column types that differ, and can't read unsigned
numbers as signed ones. So the files are grouped until all of a group agree: Spark merges the schemas of many
files in one distributed job, and only a set that conflicts is cut in two. Each group is then read
with its own types, cast to the widest ones, and united; filters on the folder columns still prune folders.
"""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DataType, DateType, DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType, StringType, StructField, StructType

from transitflow.sources.fs import FileSystem
from transitflow.sources.manifest import live_paths

#: Folder columns of an archive.
PARTITION = StructType([StructField("date", DateType()), StructField("base64url", StringType())])
#: Numbers from narrow to wide. Unsigned 64-bit numbers are read as decimals.
_WHOLE = [ByteType(), ShortType(), IntegerType(), LongType(), DecimalType(20, 0)]
_FRACTIONS = [FloatType(), DoubleType()]


@dataclass(frozen=True)
class Part:
    """Files or folders below `base` whose files agree on the type of every column."""

    base: str
    paths: tuple[str, ...]
    columns: StructType


def _agreeing(spark: SparkSession, base: str, paths: list[str]) -> list[Part]:
    """Cut a set of files into as few parts as agree on their columns' types."""
    try:
        found = spark.read.option("mergeSchema", "true").option("basePath", base).parquet(*paths).schema
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # no data file below
            return []
        raise
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error.java_exception):
            raise
        while len(paths) == 1:
            paths = FileSystem(spark, base).children(paths[0])
        half = len(paths) // 2
        return _agreeing(spark, base, paths[:half]) + _agreeing(spark, base, paths[half:])
    return [Part(base, tuple(paths), StructType([f for f in found.fields if f.name not in PARTITION.names]))]


def _united(parts: list[Part]) -> list[Part]:
    """Join parts of one base that agree, as a later part can agree with an earlier one."""
    joined: list[Part] = []
    for part in parts:
        for k, other in enumerate(joined):
            known = {f.name: f.dataType for f in other.columns}
            if other.base == part.base and all(known.get(f.name, f.dataType) == f.dataType for f in part.columns):
                added = [f for f in part.columns if f.name not in known]
                joined[k] = Part(part.base, other.paths + part.paths, StructType(other.columns.fields + added))
                break
        else:
            joined.append(part)
    return joined


def widest(a: DataType, b: DataType) -> DataType:
    """The type that holds all values of both; text if no number does."""
    if a == b:
        return a
    for scale in (_WHOLE, _FRACTIONS):
        if a in scale and b in scale:
            return max(a, b, key=scale.index)
    return DoubleType() if all(t in _WHOLE + _FRACTIONS for t in (a, b)) else StringType()


@dataclass(frozen=True)
class ArchiveLayout:
    """The live files of an archive by the types of their columns.

    Made once by `examine_archive`, it reads any days of the archive with the same columns, without
    opening a file of another day.
    """

    parts: tuple[Part, ...]

    @property
    def columns(self) -> StructType:
        """All columns but the folders', in order of their first day, each with its widest type."""
        found: dict[str, DataType] = {}
        for part in self.parts:
            for field in part.columns:
                found[field.name] = widest(found.get(field.name, field.dataType), field.dataType)
        return StructType([StructField(name, kind) for name, kind in found.items()])

    def read(self, spark: SparkSession, columns: StructType | None = None, extra: dict[str, Column] | None = None) -> DataFrame:
        """All rows: the folder columns, then `columns` (all by default).

        A column that a file lacks is NULL in its rows, and so is a number too large for its column. `extra`
        adds expressions over a file's rows and its metadata; a column that they name must be in `columns`.
        """
        wanted = columns or self.columns
        tables = []
        for part in self.parts:
            stored = {f.name: f.dataType for f in part.columns}
            missing = [StructField(f.name, f.dataType) for f in wanted if f.name not in stored]
            rows = spark.read.schema(StructType(part.columns.fields + missing + PARTITION.fields)).option("basePath", part.base).parquet(*part.paths)
            own = [F.col(f"`{f.name}`") if stored.get(f.name, f.dataType) == f.dataType else F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in wanted]
            tables.append(rows.select(*PARTITION.names, *own, *[c.alias(name) for name, c in (extra or {}).items()]))
        if not tables:
            empty = spark.createDataFrame([], StructType(PARTITION.fields + wanted.fields))
            return empty.select("*", *[F.lit(None).cast("string").alias(name) for name in extra or {}])
        whole = tables[0]
        for table in tables[1:]:
            whole = whole.unionByName(table)
        return whole


def examine_archive(spark: SparkSession, root: str) -> ArchiveLayout:
    """Find out which columns the live files of the archive at `root` hold; reads their footers only."""
    parts = [part for base, paths in live_paths(spark, root) for part in _agreeing(spark, base, sorted(paths))]
    return ArchiveLayout(tuple(_united(parts)))
