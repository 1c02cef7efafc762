"""Parquet, CSV and JSON I/O: overwrite-mode writers and readers that apply a declared schema."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import (
    array,
    col,
    explode,
    format_string,
    from_csv,
    isnotnull,
    isnull,
    raise_error,
    struct,
    trim,
    when,
)

from riskloom.sources import filesystem
from riskloom.sources.csv_framing import RecordFormat, has_unclosed_lines, read_records
from riskloom.sources.schemas import COLUMN_ALIASES, to_ddl

# Set to true when no CSV field contains a line break, to skip the scan for multiline records.
SPLIT_CSV_CONF = "spark.riskloom.splitCsv"
# A quoted field spanning more lines than this is treated as malformed.
MAX_RECORD_LINES = 10_000

# RFC 4180 quoting without whitespace trimming, so that any string round-trips unchanged.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def column_types(rows: DataFrame) -> dict[str, str]:
    """Return the schema of `rows` as the name-to-type mapping used by this module's readers."""
    return dict(rows.dtypes)


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at `path` and read it back."""
    _overwrite_writer(rows).partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV directory at `path` and read it back."""
    _overwrite_writer(rows).options(
        **CSV_DIALECT, lineSep="\n", timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path)
    return (
        _csv_reader(rows.sparkSession, "\n")
        .schema(rows.schema)
        .csv(path, multiLine=True)
    )


def write_json(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the JSON Lines directory at `path` and read it back."""
    _overwrite_writer(rows).partitionBy(*partition_by).option(
        "ignoreNullFields", "false"
    ).json(path)
    return read_json(rows.sparkSession, path, column_types(rows))


def to_single_partition(df: DataFrame, *sort_cols: str | Column) -> DataFrame:
    """Repartition a small report for single-file output, optionally sorted by `sort_cols`."""
    repartitioned_df = df.repartition(1)
    return (
        repartitioned_df.sortWithinPartitions(*sort_cols)
        if sort_cols
        else repartitioned_df
    )


def read_json(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    """Read JSON Lines using the schema declared in `columns`."""
    return spark.read.schema(to_ddl(columns)).option("mode", "FAILFAST").json(path)


def read_table(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    required: Collection[str] = (),
    damaged: str | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read a CSV or Parquet file or directory, casting `columns` to their declared types.

    Columns are matched by name, and undeclared columns pass through (as strings for CSV). A missing
    `required` column raises an error. So does a malformed CSV record, unless `damaged` names a corrupt-record
    column to hold its `status` (`bad_shape` for invalid quoting or field count, `bad_value` for a type
    mismatch), `file_name`, `line_no` and `raw_line`. Every data line then belongs to exactly one row.

    Large CSV files are read in parallel, and a malformed line never affects other lines. `multi_line`
    allows line breaks in quoted fields. It is enabled by default only when malformed records raise an
    error, because two unmatched quotes could otherwise merge the lines between them into one field.
    """
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"No file or folder at {path}")
    if path.endswith((".csv", ".csv.gz")) or filesystem.any_match(
        spark, f"{path}/*.csv{{,.gz}}"
    ):
        if multi_line is None:
            multi_line = (
                not damaged
                and spark.conf.get(SPLIT_CSV_CONF, "false").lower() != "true"
            )
        rows = _read_csv(spark, path, columns, damaged, multi_line)
    elif path.endswith(".parquet") or filesystem.any_match(spark, f"{path}/[^_.]*"):
        rows = _read_parquet(spark, path, columns)
    else:
        rows = empty_table(spark, columns)
    require_columns(rows, required, path)
    return rows


def require_columns(rows: DataFrame, required: Collection[str], source: str) -> None:
    """Raise a `ValueError` naming `source` and all missing columns if `rows` lacks any `required` column."""
    if missing_cols := [name for name in required if name not in rows.columns]:
        raise ValueError(f"{source} lacks the columns {missing_cols}")


def conform_to_schema(
    rows: DataFrame,
    columns: Mapping[str, str],
    defaults: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select the declared `columns` in order, filling missing ones with their SQL default or null."""
    existing_cols, defaults = set(rows.columns), defaults or {}
    return rows.selectExpr(
        *(
            (
                name
                if name in existing_cols
                else f"CAST({defaults.get(name, 'NULL')} AS {dtype}) AS {name}"
            )
            for name, dtype in columns.items()
        )
    )


def empty_table(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Return an empty DataFrame with the schema declared in `columns`."""
    return conform_to_schema(spark.range(1).filter("false").select(), columns)


def _overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def _resolve_column_aliases(col_names: Sequence[str]) -> list[str]:
    return [
        (
            name
            if COLUMN_ALIASES.get(name) in col_names
            else COLUMN_ALIASES.get(name, name)
        )
        for name in col_names
    ]


def _read_parquet(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    rows = spark.read.parquet(path)
    rows = rows.toDF(*_resolve_column_aliases(rows.columns))
    cols_to_cast = [
        name for name, dtype in rows.dtypes if columns.get(name, dtype) != dtype
    ]
    return rows.withColumns(
        {name: col(name).cast(columns[name]) for name in cols_to_cast}
    )


def _read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    damaged: str | None,
    multi_line: bool,
) -> DataFrame:
    first_line = spark.read.text(path, lineSep="\n").head()
    if first_line is None:
        return empty_table(spark, columns)
    line_sep = "\r\n" if first_line.value.endswith("\r") else "\n"
    header = _csv_reader(spark, line_sep).csv(path).columns
    schema = {
        name: columns.get(name, "string") for name in _resolve_column_aliases(header)
    }
    max_lines = (
        MAX_RECORD_LINES if multi_line and has_unclosed_lines(spark, path) else 1
    )
    if max_lines == 1 and not damaged:
        return (
            _csv_reader(spark, line_sep)
            .schema(to_ddl(dict(zip(header, schema.values()))))
            .csv(path)
            .toDF(*schema)
        )

    record_format = RecordFormat(
        len(schema), max_lines, line_sep, bare_quotes=not damaged
    )
    parsed_df = _parse_records(
        read_records(spark, path, record_format), schema, record_format
    )
    if damaged:
        return parsed_df.select("values.*", col("damage").alias(damaged))
    error_msg = format_string(
        "Line %d of %s is damaged: %s",
        "damage.line_no",
        "damage.file_name",
        "damage.status",
    )
    is_blank = trim("damage.raw_line") == ""
    is_valid = (
        when(isnull("damage"), True)
        .when(is_blank, False)
        .otherwise(raise_error(error_msg))
    )
    return parsed_df.filter(is_valid).select("values.*")


def _parse_records(
    df: DataFrame, schema: Mapping[str, str], record_format: RecordFormat
) -> DataFrame:
    """Parse each record into a `values` struct, or a `damage` struct of error details if it is malformed."""
    options = {
        **CSV_DIALECT,
        "nullValue": _null_sentinel(),
        "columnNameOfCorruptRecord": "_unfit",
    }
    record = from_csv("raw_line", to_ddl({**schema, "_unfit": "string"}), options)
    # Use a generator (explode) to parse each record once; a projection would be re-evaluated for each field.
    df = df.withColumn(
        "record", explode(array(when(record_format.is_record(col("raw_line")), record)))
    )
    status = when(isnull("record"), "bad_shape").when(
        isnotnull("record._unfit"), "bad_value"
    )
    error_details = struct(status.alias("status"), "file_name", "line_no", "raw_line")
    return df.select(
        when(status.isNull(), col("record").dropFields("_unfit")).alias("values"),
        when(status.isNotNull(), error_details).alias("damage"),
    )


def _csv_reader(spark: SparkSession, line_sep: str) -> DataFrameReader:
    return spark.read.options(
        **CSV_DIALECT,
        lineSep=line_sep,
        nullValue=_null_sentinel(),
        enforceSchema="false",
        mode="FAILFAST",
    )


def _null_sentinel() -> str:
    """Return a unique null sentinel that does not occur in the input.

    Spark reads an unquoted empty field as the sentinel and converts any field equal to it to null. This
    distinguishes quoted empty strings from nulls.
    """
    return uuid.uuid4().hex
