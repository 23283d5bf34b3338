"""Round-trip tests for token IDs and token files, checked against full-text tokenization."""

import io
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    prose,
)
from windvane.llm import jobs, recipe
from windvane.llm.bitpacking import TokenReader, TokenWriter, pack, unpack
from windvane.llm.token_files import read_tokens, write_tokens
from windvane.llm.tokenizing import Encoder, token_count

EDGE_CASE_FRAGMENTS = [
    *"ab Z1.'\n\té\x00\x1c\x85  　😀",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
    "q" * 23,
]


def load_reference_tokenizer(filename: str = recipe.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], filename)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def whole_ids():
    return load_reference_tokenizer()


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_cached_encoding_matches_reference_tokenizer(encoder, whole_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        *map(whole_ids, texts)
    ]


@pytest.mark.parametrize("bits", range(1, 33))
def test_packing_round_trips_at_exact_bit_width(bits):
    for count in (0, 1, 7, 8, 9, 100):
        ids = (
            np.random.default_rng(count)
            .integers(1 << bits, size=count)
            .astype(np.uint32)
        )
        bitstream = sum(int(value) << index * bits for index, value in enumerate(ids))
        assert pack(ids, bits) == bitstream.to_bytes(-(-count * bits // 8), "little")
        assert unpack(pack(ids, bits), count, bits).tolist() == ids.tolist()


def test_pack_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="4 bits"):
        pack(np.array([16], np.uint32), 4)


def test_any_range_can_be_read_across_blocks():
    stream = io.BytesIO()
    ids = np.arange(5000, 5040, dtype=np.uint32)
    writer = TokenWriter(stream, 13)
    writer.add_block(pa.array([None, 4]), ids[:11], np.array([0, 2, 11]))
    writer.add_block(pa.array([9]), ids[11:], np.array([0, 29]))
    writer.finish()

    reader = TokenReader(stream)
    assert reader.doc_ids.to_pylist() == [None, 4, 9]
    assert reader.document(1).tolist() == ids[2:11].tolist()
    for start in range(41):
        for end in range(start, 41):
            assert reader.tokens(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(IndexError):
        reader.tokens(0, 41)
    with pytest.raises(ValueError, match="complete"):
        TokenReader(io.BytesIO(stream.getvalue()[:-1]))


def read_token_ids(spark, path):
    rows = read_tokens(spark, str(path)).orderBy("start").collect()
    assert [row.start for row in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[
        :-1
    ].tolist()
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


def test_edge_case_rows_round_trip_in_order(spark, encoder, whole_ids, tmp_path):
    manifest_df = write_tokens(
        make_edge_case_documents(spark), str(tmp_path), encoder, 0, file_tokens=100
    )
    text_hashes = dict(
        make_edge_case_documents(spark)
        .fillna("")
        .select("text", xxhash64("text"))
        .collect()
    )
    sorted_rows = sorted(
        EDGE_CASE_ROWS,
        key=lambda row: (row[0] is not None, row[0], text_hashes[row[1] or ""]),
    )
    expected = [(row[0], [*whole_ids(row[1]), 0]) for row in sorted_rows]
    assert read_token_ids(spark, tmp_path) == expected
    assert sum(row.n_documents for row in manifest_df.collect()) == len(EDGE_CASE_ROWS)

    token_counts = (
        make_edge_case_documents(spark).select(token_count(spark, encoder)).collect()
    )
    assert sorted(row[0] for row in token_counts) == sorted(
        len(ids) for _, ids in expected
    )


def test_supports_custom_tokenizer_and_bit_width_and_ignores_orphaned_files(
    spark, tmp_path
):
    tokenizer_file = "word_bpe_49k.json"
    texts = [prose(n) + " It's OVER." for n in range(5)]
    write_tokens(
        documents(spark, texts),
        str(tmp_path),
        Encoder.from_file(tokenizer_file),
        70_000,
    )
    (tmp_path / "tokens-00000000-00000-lost.bin").write_bytes(b"cut off")

    tokenize = load_reference_tokenizer(tokenizer_file)
    assert read_token_ids(spark, tmp_path) == [
        (n, [*tokenize(t), 70_000]) for n, t in enumerate(texts)
    ]
    with max(tmp_path.glob("*.bin"), key=os.path.getsize).open("rb") as stream:
        assert TokenReader(stream).bits == 17


def test_empty_input_writes_no_token_files(spark, encoder, tmp_path):
    assert (
        write_tokens(make_empty_documents(spark), str(tmp_path), encoder, 0).count()
        == 0
    )
    assert read_token_ids(spark, tmp_path) == [] == list(tmp_path.glob("*.bin"))


def test_path_resolution_matches_spark(spark, encoder, tmp_path):
    relative_path = os.path.relpath(tmp_path / "é 100% #1")
    write_tokens(documents(spark, [""]), relative_path, encoder, 7)
    assert read_token_ids(spark, relative_path) == [(0, [7])]
    assert len(list(tmp_path.glob("é 100% #1/*.bin"))) == 1


def test_job_returns_offset_and_checksum_per_document(spark, small, whole_ids):
    expected, offset = [], 0
    for row in pq.read_table(small / "documents.parquet").sort_by("doc_id").to_pylist():
        ids = np.array([*whole_ids(row["text"]), 0], "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted(jobs.packed_tokens(spark, str(small)).collect()) == expected
