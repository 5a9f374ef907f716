"""Test that the tokenizer's IDs round-trip through token files unchanged."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from lodgeflow.llm import bit_packing, token_files
from lodgeflow.llm.batches import Texts
from lodgeflow.llm.tokenizing import SharedTokenizer, default_tokenizer_path
from lodgeflow.session import setting
from tests.llm.support import (
    create_test_df,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    tokenize,
)
from tests.support import assert_same_rows

fragments = [
    *"aAZ1.,'!é海Σİ😀\0\1\x1c\x85 \t\n",
    "'s",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "The",
]
fragments += [
    "\N{COMBINING ACUTE ACCENT}",
    "\N{COMBINING RING ABOVE}",
    "W",
    "\N{NO-BREAK SPACE}",
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(fragments), max_size=12).map("".join), min_size=1
)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_matches_reference_tokenizer(spark, name):
    path = os.path.join(os.path.dirname(default_tokenizer_path()), name)
    shared_tokenizer = SharedTokenizer.load(spark, path)
    reference_tokenizer = Tokenizer.from_file(path)

    @settings(deadline=None, max_examples=400)
    @given(edge_case_texts)
    def assert_encodings_match(texts):
        texts = [*texts, "W\N{COMBINING RING ABOVE} I\N{COMBINING DOT ABOVE}"]
        ids, offsets = shared_tokenizer.encode(Texts.of(pa.array(texts)), end_id=7)
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids + [7]
            for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == expected

    assert_encodings_match()


@pytest.mark.parametrize("width", range(1, 33))
def test_random_access_reads_for_all_bit_widths(width):
    rng = np.random.default_rng(width)
    ids = np.append(rng.integers(0, 2**width, 300), 2**width - 1).astype(np.uint32)
    assert len(bit_packing.pack(ids, width)) == -(-301 * width // 8)
    stream = pa.BufferOutputStream()
    writer = bit_packing.PackedWriter(stream, width, block_ids=37)
    for batch in np.array_split(ids, 5):
        writer.append(batch)
    writer.finish()
    reader = bit_packing.PackedReader(pa.BufferReader(stream.getvalue()))
    for start, end in [
        (0, 301),
        (301, 301),
        *np.sort(rng.integers(0, 302, (20, 2))).tolist(),
    ]:
        assert reader.read(start, end - start).tolist() == ids[start:end].tolist()


def test_bit_layout_and_required_bit_width():
    assert bit_packing.pack(np.array([1, 2, 7]), 3) == bytes([0b11_010_001, 0b1])
    assert [bit_packing.required_bit_width(n) for n in (0, 31_999, 65_535, 65_536)] == [
        1,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        bit_packing.pack(np.array([8]), 3)


def test_sample_documents(spark, sample_dir):
    rows = [
        (doc_id, tokenize(text, 1))
        for doc_id, text in sorted(read_sample_rows(sample_dir))
    ]
    starts = accumulate((len(ids) for _, ids in rows), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(rows, starts)
    ]
    assert_same_rows(token_files.query_token_files(spark, sample_dir), expected)


def test_edge_case_rows_round_trip_across_shards_with_17_bit_ids(spark, tmp_path):
    rows = make_edge_case_rows() + [(7, prose(i, 5)) for i in range(30)]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        shards = token_files.write_token_files(
            create_test_df(spark, rows), tmp_path, end_id=70_000
        )
    assert shards.count() > 4
    actual = token_files.read_token_files(spark, tmp_path).orderBy("start").collect()
    expected = [(doc_id, tokenize(text, 70_000).tobytes()) for doc_id, text in rows]
    assert_same_rows([(row.doc_id, bytes(row.ids)) for row in actual], expected)
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == [None] * 3 + sorted(doc_ids[3:])
    *starts, total_tokens = accumulate((row.n_tokens for row in actual), initial=0)
    assert [row.start for row in actual] == starts
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("tokens/*"))
        < total_tokens * 17 / 8 + 1000
    )


def test_filtered_read_skips_unrelated_corrupt_blocks(spark, tmp_path):
    rows = [(i, prose(i)) for i in range(20)]
    shards = token_files.write_token_files(
        create_test_df(spark, rows), tmp_path, block_ids=64
    )
    # Corrupt the first block and simulate an orphaned file from a failed task.
    file = Path(tmp_path, "tokens", shards.orderBy("start").first().file)
    file.write_bytes(b"??" + file.read_bytes()[2:])
    Path(tmp_path, "tokens", "shard-000000-lost.bin").write_bytes(b"half")
    (actual,) = token_files.read_token_files(spark, tmp_path, "doc_id = 11").collect()
    assert actual.ids == tokenize(prose(11), 1).tobytes()
    with pytest.raises(Exception, match="block 0 of a token file is damaged"):
        token_files.read_token_files(spark, tmp_path).collect()


def test_empty_input_round_trips_and_overwrite_raises(spark, tmp_path):
    assert (
        token_files.write_token_files(create_test_df(spark, []), tmp_path).collect()
        == []
    )
    assert token_files.read_token_files(spark, tmp_path).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_token_files(create_test_df(spark, [(1, "a")]), tmp_path)
