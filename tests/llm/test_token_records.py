"""Test token records with round trips and against the tokenizer's whole-text encoding."""

import os
import struct
import zlib
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridloom.llm import queries
from gridloom.llm.token_records import (
    frame_record,
    parse_record,
    read_index,
    read_records,
    read_shuffled,
    write_records,
)
from gridloom.llm.tokenizing import TextEncoder
from tests.frames import collect_rows
from tests.llm import corpora
from tests.llm.corpora import documents, make_table_df, generate_text

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　.,'!aZ7éЖω×語́",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def whole_text_encoder(path: str):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return whole_text_encoder(TOKENIZER_PATH)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_piecewise_encoding_matches_whole_text_encoding(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder = TextEncoder(path)
    reference_encode = whole_text_encoder(path)

    @settings(max_examples=600, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
            map(reference_encode, texts)
        )

    assert_matches_reference()


def test_edge_case_rows_round_trip(spark, tmp_path, encode):
    rows = [(None, "no id"), (-5, None), (0, ""), (3, "a"), (3, "a"), (3, "b")]
    rows.append((2**62, generate_text(300_000, 1)))
    docs_df = make_table_df(
        spark, "documents", [(*row, None, None, None) for row in reversed(rows)]
    )
    path = str(tmp_path / "set ä")
    write_records(
        corpora.with_clashing_columns(docs_df),
        path,
        TOKENIZER_PATH,
        end_id=70_000,
        n_files=3,
    )

    expected = [(doc_id, [*encode(text), 70_000]) for doc_id, text in rows]
    records = sorted(
        read_records(read_index(spark, path), path).collect(), key=lambda row: row.start
    )
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in records
    ] == expected
    assert [row.start for row in records] == [
        0,
        *np.cumsum([len(ids) for _, ids in expected[:-1]]),
    ]

    stream = b"".join(
        file.read_bytes() for file in sorted(Path(path, "records").iterdir())
    )
    for doc_id, ids in expected:
        record_size = struct.unpack_from("<Q", stream)[0] + 16
        parsed_doc_id, parsed_ids = parse_record(stream[:record_size])
        assert (parsed_doc_id, parsed_ids.tolist()) == (doc_id, ids)
        stream = stream[record_size:]
    assert not stream
    with pytest.raises(FileExistsError):
        write_records(docs_df, path, TOKENIZER_PATH, end_id=2)


def test_shuffled_read_order_is_determined_by_seed(spark, tmp_path):
    write_records(
        documents(spark, map(str, range(50))),
        str(tmp_path),
        TOKENIZER_PATH,
        2,
        n_files=2,
    )
    epochs = (read_shuffled(spark, str(tmp_path), seed).collect() for seed in (1, 1, 2))
    orders = [[row.doc_id for row in rows] for rows in epochs]
    assert orders[0] == orders[1] != orders[2]
    assert sorted(orders[2]) == list(range(50)) != orders[2]


def test_empty_table_writes_empty_dataset(spark, tmp_path):
    write_records(documents(spark, []), str(tmp_path), TOKENIZER_PATH, end_id=2)
    assert read_shuffled(spark, str(tmp_path), 0).isEmpty()


def test_detects_bit_flips_and_truncation():
    record = frame_record(7, np.array([1, 2, 3], "<u2"))
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 16]) + record[offset + 1 :],
        ):
            with pytest.raises(ValueError, match="damaged"):
                parse_record(corrupted)


def test_sample_documents_match_reference(spark, sample_dir, encode):
    expected, start = [], 0
    for row in sorted(
        corpora.read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*encode(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert collect_rows(queries.stored_token_ids(spark, sample_dir)) == expected
