"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_sample_data_dir

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "scope",
        "kept",
        "n_words",
        "fingerprint",
        "size",
        "group",
        "member",
        "copy",
        "lot",
    ),
    *(
        "terms",
        "spans",
        "words",
        "host",
        "verdict",
        "payload",
        "digest",
        "count",
        "dotted.name",
    ),
    *(
        "vector",
        "code",
        "error",
        "score",
        "rank",
        "serial",
        "start",
        "file",
        "offset",
        "ids",
        "is_anchor",
    ),
)


def generate_text(seed: int, n_words: int = 120, syllables: int = 3) -> str:
    """Generate deterministic text made of random pseudo-words, 12 per line."""
    rng = random.Random(seed)
    words = [
        "".join(
            rng.choice("bdfgklmnprst") + rng.choice("aeiou")
            for _ in range(rng.randint(1, syllables))
        )
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    """Build a row for the documents table."""
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


def make_edge_case_documents(first_id: int = 10_000) -> list[dict]:
    """Build rows with nulls in each column, empty and very long texts, special characters, and duplicate rows and IDs."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two WORDS",
        "no\xa0break \N{EM SPACE} \x1c\x85 ÉCOLE école İ \N{KELVIN SIGN} \U0001f600\U0001f600 \x00 日本語",
        "again " * 400,
        "a line\n\na line\n \n \na line\r\n",
        "x" * 50_000,
        generate_text(-1, 40_000),
    ]
    rows = [make_document(first_id + i, text) for i, text in enumerate(texts)]
    rows += [
        make_document(-5, generate_text(9001), lang=None),
        make_document(2**62, generate_text(9002), source=None),
        make_document(None, None, None, None),
    ]
    return [
        *rows,
        make_document(None, generate_text(9003)),
        make_document(-7, generate_text(9004)),
        make_document(-7, generate_text(9004)),
        make_document(-7, generate_text(9005)),
    ]


def create_test_df(
    spark: SparkSession,
    rows: Iterable[dict | Sequence],
    schema: pa.Schema = DOCUMENTS_SCHEMA,
) -> DataFrame:
    """Create a multi-partition DataFrame from `rows`, adding `CONFLICTING_COLUMNS` to expose name collisions."""
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(rows, schema)).repartition(3)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def load_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{get_sample_data_dir(scale)}/{table}.parquet").to_pylist()


def count_rows_by(df: DataFrame, *columns: str) -> Counter[tuple]:
    """Count the rows for each distinct combination of values in `columns`."""
    return Counter(map(tuple, df.select(*columns).collect()))


def get_valid_vectors(rows: Iterable[Sequence], scale: int) -> list[tuple]:
    """Return (ID, scaled integer vector, label) for each `EMBEDDINGS_SCHEMA` row whose components are all finite."""
    return [
        (vec_id, [math.floor(scale * float(np.float32(x))) for x in vector], label)
        for vec_id, vector, label in rows
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]


def make_edge_case_embeddings(dim: int) -> list[tuple]:
    """Build rows with nulls in each column, non-finite components, short and empty vectors, and duplicate rows and IDs."""
    base_vector = [0.25] * dim
    rows = [
        (-9 + n, [*base_vector[1:], x], 1)
        for n, x in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    rows += [
        (-1, None, 1),
        (None, base_vector, 2),
        (None, None, None),
        (900, base_vector, None),
        (901, [], 0),
        (902, [-0.0, 1], 1),
    ]
    return [
        *rows,
        (905, base_vector, 0),
        (905, base_vector, 0),
        (905, [-0.3] * dim, 0),
        (-(2**63), base_vector, 2),
    ]
