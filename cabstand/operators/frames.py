"""Small helpers for building, combining and describing DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.schema import to_ddl


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so Spark reads it literally, even if a source header has dots."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [expr.alias(name) for name, expr in columns.items()]


def lookup_array(key_col: str, mapping: Mapping[str, list[float]]) -> Column:
    """Look up the array for each row's ``key_col`` in a small mapping; null for unknown keys."""
    lookup_map = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.try_element_at(lookup_map, F.col(key_col))


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], columns: dict[str, str]
) -> DataFrame:
    """Create a small metadata DataFrame, using Arrow to avoid starting Python workers."""
    table = pa.table({name: [row[i] for row in rows] for i, name in enumerate(columns)})
    return spark.createDataFrame(table, to_ddl(columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, adding each one's mapping key as the leading column ``tag_col``."""
    return union_all(
        df.select(F.lit(key).alias(tag_col), "*") for key, df in dfs.items()
    )


def explode_records(*records: Mapping[str, Column]) -> Column:
    """Explode each input row into one row per record. All records must share their field names."""
    return F.inline(F.array(*(F.struct(*alias_columns(record)) for record in records)))


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Spark inlines a projected expression into every downstream filter that references it, but does
    not inline generator output. Filters on other columns are still pushed down to the scan.
    """
    return df.select("*", explode_records(columns))


def with_global_aggregate(df: DataFrame, name: str, aggregate: Column) -> DataFrame:
    """Add an aggregate of the whole DataFrame to every row, without shuffling the rows."""
    return df.withColumn(name, df.agg(aggregate).scalar())


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on shared column names, treating null join keys as equal."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def require_no_nulls(keys: DataFrame) -> None:
    """Raise ``ValueError`` on null join keys, whose rows would otherwise be silently dropped."""
    if not keys.filter(
        " OR ".join(f"{quote_identifier(name)} IS NULL" for name in keys.columns)
    ).isEmpty():
        raise ValueError(f"every row needs a value in each of {keys.columns}")


def stringify(df: DataFrame) -> DataFrame:
    """Cast every column to string, preserving names, order and nulls."""
    return df.select(
        *(
            F.col(quote_identifier(name)).cast("string").alias(name)
            for name in df.columns
        )
    )


def table_schema(df: DataFrame) -> DataFrame:
    """Return one row per column with its 0-based position, name and data type."""
    rows = [(i, name, data_type) for i, (name, data_type) in enumerate(df.dtypes)]
    columns = {"position": "int", "column_name": "string", "data_type": "string"}
    return create_local_df(df.sparkSession, rows, columns)
