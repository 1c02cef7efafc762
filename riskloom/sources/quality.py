"""Table-level data quality checks: column profiling and referential integrity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, isnotnull, isnull, lit, pmod

from riskloom.operators.ordering import choose_num_partitions
from riskloom.operators.reshape import literal_table, union_all
from riskloom.runtime import run_concurrently
from riskloom.sources.schemas import TABLES
from riskloom.sources.tables import Tables

# All columns are unpivoted into one table, with each value in a typed column that stores it losslessly.
_VALUE_TYPES = ("bigint", "double", "string", "timestamp_ntz")
_WIDER_TYPES = {"int": "bigint", "date": "timestamp_ntz"}
# Enough buckets for hash partitioning to distribute them evenly across tasks.
_BUCKETS_PER_TASK = 16


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the table dimensions, null count, distinct count and total string length for each column."""

    def build_struct_expr(idx: int, column: str, dtype: str) -> str:
        widened_type = _WIDER_TYPES.get(dtype, dtype)
        cast_exprs = (
            f"CAST({column if t == widened_type else 'NULL'} AS {t}) AS as_{t}"
            for t in _VALUE_TYPES
        )
        return f"struct({idx} AS column_no, {column} IS NULL AS is_null, {', '.join(cast_exprs)})"

    columns = [(idx, *column) for idx, column in enumerate(df.dtypes)]
    unpivoted_df = df.selectExpr(
        f"inline(array({', '.join(build_struct_expr(*column) for column in columns)}))"
    )
    stats_df = (
        unpivoted_df.groupBy(*unpivoted_df.columns)
        .count()
        .groupBy("column_no")
        .agg(
            expr("sum(count) AS n_rows"),
            expr("sum(IF(is_null, count, 0)) AS n_null"),
            expr("count_if(NOT is_null) AS n_distinct"),
            expr("sum(count * length(as_string)) AS text_length"),
        )
    )
    names_df = literal_table(
        df.sparkSession,
        columns,
        {"column_no": "int", "column_name": "string", "kind": "string"},
    )
    return (
        names_df.join(stats_df, "column_no", "left")
        .fillna(0)
        .selectExpr(
            "column_name",
            "n_rows",
            f"{len(columns)} AS n_columns",
            "n_null",
            "n_distinct",
            "IF(kind = 'string', text_length, NULL) AS text_length",
        )
    )


def audit_foreign_keys(tables: Tables, foreign_keys: Mapping[str, str]) -> DataFrame:
    """Return row, duplicate, null and orphan counts for each foreign key ('table.column').

    Keys compress so well that shuffle size is a poor estimate of aggregation memory, so partitions are
    sized by row count. Keys are pre-aggregated within hash buckets before matching to avoid hot-key skew.
    """
    sources = list(foreign_keys)
    targets = sorted(set(foreign_keys.values()))
    # Referenced keys are listed alongside the foreign keys, with a null `source_no`.
    key_specs = [
        (*source.split("."), idx, targets.index(foreign_keys[source]))
        for idx, source in enumerate(sources)
    ]
    key_specs += [
        (*target.split("."), "int(NULL)", idx) for idx, target in enumerate(targets)
    ]
    raw_dfs = {table: tables.raw(table) for table, *_ in key_specs}
    row_counts = dict(
        zip(
            raw_dfs,
            run_concurrently(tables.spark, *(df.count for df in raw_dfs.values())),
        )
    )

    def count_keys(table: str) -> DataFrame:
        specs = [spec[1:] for spec in key_specs if spec[0] == table]
        stack_args = ", ".join(
            f"{source_no}, {target_no}, {column}"
            for column, source_no, target_no in specs
        )
        columns = list(
            dict.fromkeys([*TABLES[table].key, *(column for column, *_ in specs)])
        )
        n_partitions = choose_num_partitions(tables.spark, row_counts[table])
        return (
            raw_dfs[table]
            .select(
                *columns,
                pmod(F.hash(*columns), lit(n_partitions * _BUCKETS_PER_TASK)).alias(
                    "bucket"
                ),
            )
            .repartition(n_partitions, "bucket")
            .groupBy("bucket", *columns)
            .count()
            .selectExpr(
                "bucket",
                "count AS copies",
                f"stack({len(specs)}, {stack_args}) AS (source_no, target_no, key)",
            )
            .groupBy("bucket", "source_no", "target_no", "key")
            .agg(count("*").alias("n"), F.sum("copies").alias("copies"))
            .drop("bucket")
        )

    exists_in_target = bool_or(isnull("source_no")).over(
        Window.partitionBy("target_no", "key")
    )
    stats_df = (
        union_all(map(count_keys, raw_dfs))
        .repartition(
            choose_num_partitions(
                tables.spark, sum(row_counts[table] for table, *_ in key_specs)
            ),
            "target_no",
            "key",
        )
        .groupBy("source_no", "target_no", "key")
        .agg(F.sum("n").alias("n"), F.sum("copies").alias("copies"))
        .withColumn("orphan", isnotnull("key") & ~exists_in_target)
        .groupBy("source_no")
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(copies - n) AS n_repeats"),
            expr("sum(IF(key IS NULL, n, 0)) AS n_null"),
            expr("sum(IF(orphan, n, 0)) AS n_orphan_rows"),
            expr("count_if(orphan) AS n_orphan_keys"),
        )
    )
    names_df = literal_table(
        tables.spark,
        enumerate(sources),
        {"source_no": "int", "source_column": "string"},
    )
    return names_df.join(stats_df, "source_no", "left").drop("source_no").fillna(0)
