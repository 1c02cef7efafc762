"""Helpers for reshaping, splitting, combining and creating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.time import HOLDOUT, TRAIN
from riskloom.sources.schemas import to_ddl


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    variable_col: str,
    value_type: str = "double",
) -> DataFrame:
    """Unpivot `value_cols` to long format, with the column name in `variable_col` and `value` cast to `value_type`."""
    cast_df = df.selectExpr(
        *id_cols,
        *(f"CAST({column} AS {value_type}) AS {column}" for column in value_cols),
    )
    return cast_df.unpivot(list(id_cols), list(value_cols), variable_col, "value")


def split_train_holdout(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into training and holdout sets by its `split` column."""
    return df.filter(f"split = '{TRAIN}'"), df.filter(f"split = '{HOLDOUT}'")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame of literal rows, embedded in the query plan."""
    rows = list(rows)
    table = pa.table({name: [row[i] for row in rows] for i, name in enumerate(schema)})
    return spark.createDataFrame(table, to_ddl(schema))
