"""Reading input tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulo.sources.schemas import INPUTS


class SchemaMismatchError(ValueError):
    """A stored table lacks a declared column or holds it in a lossy type."""


_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}
_INTEGRAL_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 19}


def lossless(src: T.DataType, dst: T.DataType) -> bool:
    """True when every value of ``src`` can be held by ``dst`` unchanged."""
    if src == dst:
        return True
    if isinstance(src, T.NullType):
        return True
    if type(src) in _INTEGRAL_RANK and type(dst) in _INTEGRAL_RANK:
        return _INTEGRAL_RANK[type(src)] <= _INTEGRAL_RANK[type(dst)]
    if type(src) in _INTEGRAL_RANK and isinstance(dst, T.DecimalType):
        return dst.precision - dst.scale >= _INTEGRAL_DIGITS[type(src)]
    if isinstance(src, T.DecimalType) and isinstance(dst, T.DecimalType):
        return dst.scale >= src.scale and dst.precision - dst.scale >= src.precision - src.scale
    if isinstance(src, T.FloatType) and isinstance(dst, T.DoubleType):
        return True
    if isinstance(src, (T.TimestampNTZType, T.TimestampType)) and type(dst) is type(src):
        return True
    if isinstance(src, T.ArrayType) and isinstance(dst, T.ArrayType):
        return lossless(src.elementType, dst.elementType)
    if isinstance(src, T.StructType) and isinstance(dst, T.StructType):
        fields = {f.name: f.dataType for f in src.fields}
        return all(f.name in fields and lossless(fields[f.name], f.dataType) for f in dst.fields)
    return False


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give ``df`` exactly the declared columns, in order, or fail.

    Unlike ``DataFrame.to``, a missing column is an error rather than a NULL
    fill, and a column whose stored type cannot hold every value of the
    declared one unchanged is rejected.  Extra columns are dropped.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise SchemaMismatchError(f"missing declared columns: {missing}")
    lossy = [f"{f.name}: {stored[f.name].simpleString()} -> {f.dataType.simpleString()}"
             for f in schema.fields if not lossless(stored[f.name], f.dataType)]
    if lossy:
        raise SchemaMismatchError(f"columns cannot be held without loss: {lossy}")
    return df.select([
        (F.col(f.name) if stored[f.name] == f.dataType else F.col(f.name).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, strict: bool = True) -> DataFrame:
    """Read input table ``name`` from ``data_dir``, conformed to its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    return conform(df, INPUTS[name]) if strict else df
