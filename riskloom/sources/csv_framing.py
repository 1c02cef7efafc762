"""Detect CSV record boundaries in parallel and recover from malformed records.

A multiline CSV parser must read each file sequentially in a single task, and one unmatched quote makes
it treat the rest of the file as one field. This module reads files as lines instead, so parallelism
scales with file size, and treats each line as a record by default.

The first and last lines of a multiline record have an odd number of quotes, and the lines between them
do not. Lines are therefore merged only from one odd-quote line to the next, and only if the result is a
well-formed record. Otherwise they remain separate, which confines corruption to the affected line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    translate,
)

from riskloom.operators.joins import lookup
from riskloom.operators.ordering import DistributedOrdering
from riskloom.runtime import materialize

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_OPEN_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_LINE_KEY = ["file_name", "line_no"]


@dataclass(frozen=True)
class RecordFormat:
    """CSV record format: `n_fields` fields spanning at most `max_lines` lines, terminated by `line_end`.

    With `bare_quotes`, a quote inside an unquoted field is treated as a literal rather than as malformed input.
    """

    n_fields: int
    max_lines: int = 1
    line_end: str = "\n"
    bare_quotes: bool = False

    def is_record(self, text: Column) -> Column:
        """Check whether `text`, given without its line terminator, is exactly one well-formed record."""
        return text.rlike(
            rf"\A{self._field()}(?:,{self._field()}){{{self.n_fields - 1}}}+\z"
        )

    def opens_record(self, text: Column) -> Column:
        """Check whether `text` is a record prefix that ends inside a quoted field."""
        return text.rlike(
            rf"\A(?:{self._field()},){{0,{self.n_fields - 1}}}+{_OPEN_FIELD_PATTERN}\z"
        )

    def trimmed(self, text: Column) -> Column:
        """Strip the trailing carriage return left by splitting CRLF input on line feeds."""
        return regexp_replace(text, r"\r\z", "") if self.line_end == "\r\n" else text

    def _field(self) -> str:
        unquoted_pattern = r'(?!")[^,\n]*+' if self.bare_quotes else r'[^",\n]*+'
        return f'(?:{_OPEN_FIELD_PATTERN}"|{unquoted_pattern})'


def has_unclosed_lines(spark: SparkSession, path: str) -> bool:
    """Return whether any line in the files at `path` has an odd number of quotes. If not, each line is a record."""
    return (
        not spark.read.text(path, lineSep="\n").filter(_is_unclosed("value")).isEmpty()
    )


def read_records(
    spark: SparkSession, path: str, record_format: RecordFormat
) -> DataFrame:
    """Return the `file_name`, starting `line_no` and `raw_line` of each record at `path`, excluding headers.

    Every data line belongs to exactly one record, which may be malformed. Raises `ValueError` if
    the files have different headers.
    """
    lines = _read_numbered_lines(spark, path)
    header = translate("raw_line", '"\r', "").alias("header")
    if (
        len(
            distinct_headers := lines.filter("line_no = 1")
            .groupBy(header)
            .agg(F.min("file_name"))
            .take(2)
        )
        > 1
    ):
        raise ValueError(
            f"The files {sorted(name for _, name in distinct_headers)} have different headers"
        )
    if record_format.max_lines > 1:
        multiline = _find_multiline_records(lines, record_format)
        line_keys = multiline.select(
            "file_name", explode(sequence("line_no", "last_line_no")).alias("line_no")
        )
        lines = lines.join(materialize(line_keys), _LINE_KEY, "left_anti").unionByName(
            multiline.select(*lines.columns)
        )
    return lines.filter("line_no > 1").withColumn(
        "raw_line", record_format.trimmed(col("raw_line"))
    )


def _is_unclosed(line_col: str) -> Column:
    return (octet_length(line_col) - octet_length(replace(line_col, lit('"')))) % 2 == 1


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines with their 1-based line numbers within each file.

    Each task assigns sequential IDs within its input split, and the result is materialized to keep them
    stable. Each split is then offset by the number of lines in the preceding splits.
    """
    lines = materialize(
        spark.read.text(path, lineSep="\n").selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS serial",
            "value AS raw_line",
        )
    )
    running_total = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    split_stats = lines.groupBy("file_name", "split").agg(
        count("*").alias("n_lines"), F.max("serial").alias("last")
    )
    offsets = materialize(
        split_stats.select(
            "file_name", "split", (running_total - col("last")).alias("shift")
        )
    )
    lines_with_offsets = lookup(lines, offsets, ["file_name", "split"])
    return lines_with_offsets.selectExpr(
        "file_name", "serial + shift AS line_no", "raw_line"
    )


def _find_multiline_records(lines: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Return well-formed records spanning consecutive odd-quote lines, with the `lines` columns and `last_line_no`."""
    is_start = record_format.opens_record(col("raw_line")).alias("opens")
    unclosed = materialize(
        lines.filter(_is_unclosed("raw_line") & (col("line_no") > 1)).select(
            *_LINE_KEY, is_start
        )
    )
    spans = (
        DistributedOrdering(unclosed, ["file_name"], ["line_no"])
        .with_earlier_maximum("first", struct("line_no", "opens"))
        .numbered("span_no")
        .filter(f"first.opens AND line_no - first.line_no < {record_format.max_lines}")
        .select(
            "file_name",
            "span_no",
            explode(sequence("first.line_no", "line_no")).alias("line_no"),
        )
    )
    record_text = array_join(
        sort_array(collect_list(struct("line_no", "raw_line")))["raw_line"], "\n"
    )
    candidates = materialize(
        lines.join(materialize(spans), _LINE_KEY)
        .groupBy("file_name", "span_no")
        .agg(
            F.min("line_no").alias("line_no"),
            F.max("line_no").alias("last_line_no"),
            record_text.alias("raw_line"),
        )
        .filter(record_format.is_record(record_format.trimmed(col("raw_line"))))
    )
    # A record's last line can look like the start of another. Keep every other span in a chain of overlapping spans.
    return (
        DistributedOrdering(candidates, ["file_name"], ["span_no"])
        .with_earlier_maximum("previous", col("span_no"))
        .running(
            maxima={"chain_start": expr("IF(previous <=> span_no - 1, NULL, span_no)")}
        )
        .filter("(span_no - chain_start) % 2 = 0")
    )
