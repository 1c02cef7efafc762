"""Test token records against the tokenizers library and a reference TFRecord reader."""

from __future__ import annotations

import os
import random
import struct
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models, pre_tokenizers

from riskloom.llm import jobs
from riskloom.llm.token_records.crc32c import crc32c
from riskloom.llm.token_records.dataset import TokenRecords, write_token_records
from riskloom.llm.token_records.encoding import Encoder
from riskloom.llm.token_records.framing import frame_records, unframe_records
from tests.llm.corpus import (
    make_document,
    create_test_df,
    make_edge_case_documents,
    generate_text,
    load_sample_rows,
)
from tests.support import CLUSTER_LIKE_CONF, get_sample_data_dir, spark_conf

EOS_TOKEN_ID = 50_256
ROWS = make_edge_case_documents() + [
    make_document(n * 37 % 101, generate_text(n, n)) for n in range(101)
]


def _get_tokenizer_path(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def _encode_with_reference_tokenizer(
    texts: list[str | None], tokenizer_path: Path | None = None
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path or _get_tokenizer_path()))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def _bitwise_crc32c(message: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (crc & 1) * 0x82F63B78
    return crc ^ 0xFFFFFFFF


def _masked_crc32c(message: bytes) -> bytes:
    checksum = _bitwise_crc32c(message)
    return struct.pack("<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) % 2**32)


def _read_token_sequences(dataset_dir: Path, id_type: str) -> list[list[int]]:
    sequences = []
    for file in sorted(dataset_dir.glob("records/*.tfrecord")):
        with file.open("rb") as stream:
            while length_prefix := stream.read(8):
                assert stream.read(4) == _masked_crc32c(length_prefix)
                payload = stream.read(*struct.unpack("<Q", length_prefix))
                assert stream.read(4) == _masked_crc32c(payload)
                sequences.append(np.frombuffer(payload, id_type).tolist())
    return sequences


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    dataset_dir = tmp_path_factory.mktemp("token records")
    with spark_conf(spark, CLUSTER_LIKE_CONF):
        write_token_records(
            create_test_df(spark, ROWS), str(dataset_dir), EOS_TOKEN_ID, file_bytes=1000
        )
    return dataset_dir


def test_crc32c_matches_bitwise_reference():
    messages = [
        b"123456789",
        bytes(32),
        *map(random.Random(0).randbytes, [*range(70), 1020, 1021, 5000]),
    ]
    assert crc32c(messages).tolist() == list(map(_bitwise_crc32c, messages))
    assert crc32c(messages[:2]).tolist() == [0xE3069283, 0x8A9136AA]


def test_unframing_detects_every_bit_flip_and_truncation():
    (record,) = frame_records([b"payload"])
    corrupted_records = [
        (int.from_bytes(record) ^ 1 << bit).to_bytes(len(record))
        for bit in range(8 * len(record))
    ]
    assert unframe_records([record]) == [b"payload"]
    assert set(
        unframe_records(
            corrupted_records + [record[:end] for end in range(len(record))]
        )
    ) == {None}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name):
    rng = random.Random(1)
    encoder = Encoder(_get_tokenizer_path(name).read_text())
    whitespace = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ] + [" ", " ", "\n"] * 10
    fragments = [
        *".,;:!?'\"<>0",
        "...",
        "'s",
        "'ll",
        "the",
        "Straße",
        "é",
        "×",
        "日本",
        "😀",
        "\x00",
        "<|endoftext|>",
    ] * 3
    texts = [
        "skipped",
        "",
        *(
            "".join(rng.choices(whitespace + fragments, k=rng.randrange(12)))
            for _ in range(20_000)
        ),
        "",
    ]
    actual = [
        np.frombuffer(ids, encoder.id_type).tolist()
        for ids in encoder.encode(pa.array(texts).slice(1))
    ]
    assert actual == _encode_with_reference_tokenizer(
        texts[1:], _get_tokenizer_path(name)
    )
    assert encoder.encode(pa.array(["", ""])) == [b"", b""]


def test_edge_case_rows_round_trip_in_doc_id_order(spark, folder):
    records = TokenRecords(spark, str(folder))
    actual = sorted(records.read().collect())
    expected = [
        (row["doc_id"], *ids, EOS_TOKEN_ID)
        for row, ids in zip(
            ROWS, _encode_with_reference_tokenizer([row["text"] for row in ROWS])
        )
    ]
    assert Counter((row.doc_id, *row.ids) for row in actual) == Counter(expected)
    assert [row.doc_id for row in actual] == sorted(
        (row["doc_id"] for row in ROWS),
        key=lambda doc_id: (doc_id is None, doc_id or 0),
    )
    assert [row.record_no for row in actual] == list(
        range(records.manifest["n_records"])
    )
    offsets = accumulate((len(row.ids) for row in actual), initial=0)
    assert [*(row.start for row in actual), records.manifest["n_tokens"]] == list(
        offsets
    )
    assert _read_token_sequences(folder, "<u2") == [row.ids for row in actual]
    assert len(list(folder.glob("records/*"))) > 16


def test_shuffled_reads_are_permutations_determined_by_seed(spark, folder):
    records = TokenRecords(spark, str(folder))
    seed1_rows, seed2_rows = (records.shuffled(seed).collect() for seed in (1, 2))
    with spark_conf(spark, {"spark.sql.shuffle.partitions": 3}):
        assert TokenRecords(spark, str(folder)).shuffled(1).collect() == seed1_rows
    assert sorted(seed1_rows) == sorted(seed2_rows) == sorted(records.read().collect())
    assert sum(a == b for a, b in zip(seed1_rows, seed2_rows)) < 6
    assert (
        abs(
            np.corrcoef([row.record_no for row in seed1_rows], range(len(seed1_rows)))[
                0, 1
            ]
        )
        < 0.3
    )


def test_finds_documents_by_id(spark, folder):
    lookup_df = create_test_df(
        spark, [make_document(doc_id, None) for doc_id in (-7, 5, 5, None, 12345)]
    )
    matches = TokenRecords(spark, str(folder)).find(lookup_df).collect()
    assert Counter(row.doc_id for row in matches) == {-7: 3, 5: 1, None: 2}


def test_ignores_orphan_files_and_raises_on_corrupt_records(spark, tmp_path):
    # Simulate a partial file left by a lost executor. The corruption below is also synthetic.
    (tmp_path / "records").mkdir()
    (tmp_path / "records" / "0000000-000000-lost.tfrecord").write_bytes(b"half a rec")
    with pytest.raises(FileNotFoundError, match="finished"):
        TokenRecords(spark, str(tmp_path))
    docs_df = create_test_df(spark, [make_document(1, "one"), make_document(2, "two")])
    records = write_token_records(docs_df, str(tmp_path), EOS_TOKEN_ID)
    assert records.read().count() == 2
    with pytest.raises(FileExistsError):
        write_token_records(docs_df, str(tmp_path), EOS_TOKEN_ID)

    last_entry = records.index.filter("doc_id = 2").first()
    (tmp_path / last_entry.file).write_bytes(
        (tmp_path / last_entry.file).read_bytes()[:-1]
    )
    assert records.find(docs_df.filter("doc_id = 1")).count() == 1
    with pytest.raises(
        PythonException,
        match=f"byte {last_entry.offset} of .*{last_entry.file} is damaged",
    ):
        records.read().collect()


def test_large_vocabulary_uses_uint32_ids(spark, tmp_path):
    tokenizer = Tokenizer(
        models.WordLevel({f"w{token_id}": token_id for token_id in range(70_000)}, "w0")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.enable_truncation(1)
    tokenizer.save(f"{tmp_path}/wide.json")
    records = write_token_records(
        create_test_df(spark, [make_document(1, "w69999 w7")]),
        f"{tmp_path}/out",
        3,
        f"{tmp_path}/wide.json",
    )
    assert (
        [records.read().first().ids]
        == _read_token_sequences(tmp_path / "out", "<u4")
        == [[69_999, 7, 3]]
    )


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    records = write_token_records(
        create_test_df(spark, []), str(tmp_path), EOS_TOKEN_ID
    )
    assert (records.read().collect(), records.manifest["n_tokens"]) == ([], 0)


def test_job_matches_reference_tokenizer(spark):
    rows = sorted(
        load_sample_rows("documents", "sf0.001"), key=lambda row: row["doc_id"]
    )
    sequences = [
        np.array([*ids, 0], "<u4")
        for ids in _encode_with_reference_tokenizer([row["text"] for row in rows])
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    expected = [
        (row["doc_id"], offset, len(ids), zlib.crc32(ids))
        for row, offset, ids in zip(rows, offsets, sequences)
    ]
    assert (
        sorted(
            map(
                tuple,
                jobs.token_record_round_trip(
                    spark, get_sample_data_dir("sf0.001")
                ).collect(),
            )
        )
        == expected
    )
