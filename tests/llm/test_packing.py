"""Tests for sequence packing: reassembled chunks must match the tokenizer's token IDs."""

import json
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallybridge.llm import queries, tokens
from tallybridge.llm.packing import decompose, pack_documents
from tallybridge.llm.tokens import Encoder, read_tokenizer, resolve_tokenizer_path
from tests.compare import assert_same_rows, get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_rows,
)

FRAGMENTS = [
    *"aé語1.,'🙂\x00",
    *" \t\n\r\x1c\x85\xa0\u2003\u2029\u3000",
    " ",
    " ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer())


def encode_per_text(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def split_into_reference_chunks(ids, max_length):
    start = 0
    while start < len(ids):
        length = min(max_length, 1 << ((len(ids) - start).bit_length() - 1))
        yield start, length, np.array(ids[start : start + length], "<u4").tobytes()
        start += length


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        max_size=6,
    )
)
def test_word_cache_preserves_token_ids(encoder, encode, texts):
    assert encode_per_text(encoder, texts) == [encode(text) for text in texts]


def test_cache_eviction_preserves_token_ids(encode, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 500)
    encoder = Encoder(read_tokenizer())
    rng = random.Random(0)
    for text in (generate_text(rng, 600) for _ in range(4)):
        assert encode_per_text(encoder, [text]) == [encode(text)]


def test_other_tokenizers_encode_full_texts_without_truncation():
    config = json.loads(
        read_tokenizer(resolve_tokenizer_path(None, "word_bpe_49k.json"))
    )
    reference_tokenizer = Tokenizer.from_str(json.dumps(config))
    texts = [None, "Two  Words", "many words " * 50]
    config["truncation"] = {
        "direction": "Right",
        "max_length": 3,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert encode_per_text(Encoder(json.dumps(config)), texts) == expected


def test_missing_tokenizer_dir_raises_clear_error(monkeypatch):
    monkeypatch.delenv(tokens.TOKENIZER_DIR_ENV_VAR)
    with pytest.raises(ValueError, match="byte_bpe_50k.json"):
        read_tokenizer()


def test_decomposes_lengths_into_powers_of_two_up_to_max_length():
    doc_indices, lengths = decompose(np.array([2_700, 1, 4_096]), 2048)
    assert list(zip(doc_indices, lengths)) == [
        (0, 2048),
        (0, 512),
        (0, 128),
        (0, 8),
        (0, 4),
        (1, 1),
        (2, 2048),
        (2, 2048),
    ]


def test_packs_edge_case_and_long_documents_into_full_batches_without_token_loss(
    any_session, encode
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "all work and no play " * 160_000,
        *(generate_text(rng, rng.randrange(90)) for _ in range(300)),
    ]
    rows = [*enumerate(texts), (20, texts[20]), (None, "no id")]
    docs = documents(any_session, rows).selectExpr(
        "*", *(f"'mine' AS {name}" for name in ("ids", "length", "task"))
    )
    packed = pack_documents(
        docs, read_tokenizer(), max_length=64, end_id=7, batch_tokens=256
    ).collect()

    encoded = [(doc_id, [*encode(text), 7]) for doc_id, text in rows]
    expected = [
        (doc_id, len(ids), *chunk)
        for doc_id, ids in encoded
        for chunk in split_into_reference_chunks(ids, 64)
    ]
    assert_same_rows(
        [
            (row.doc_id, row.doc_tokens, row.start, row.length, bytes(row.ids))
            for row in packed
        ],
        expected,
    )
    packed.sort(key=lambda row: row.sequence_id)
    assert [row.sequence_id for row in packed] == list(range(len(packed)))
    assert packed == sorted(packed, key=lambda row: (-row.length, row.batch))
    n_tokens = Counter()
    last_batches = {row.length: row.batch for row in packed}
    for row in packed:
        n_tokens[row.length, row.batch] += row.length
    assert all(
        n == 256 or n < 256 and batch == last_batches[length]
        for (length, batch), n in n_tokens.items()
    )


def test_assigns_adjacent_chunks_to_different_batches_without_shuffle(spark):
    packed = pack_documents(
        documents(spark, [(1, " a" * 6_399)]),
        read_tokenizer(),
        max_length=16,
        batch_tokens=64,
    )
    batches = [row.batch for row in packed.orderBy("start").collect()]
    assert len(batches) == 400 and all(a != b for a, b in zip(batches, batches[1:]))
    assert "ShuffleQueryStage" not in get_executed_plan(packed)


@pytest.mark.parametrize(
    "options", [{"max_length": 0}, {"max_length": 1_000}, {"batch_tokens": 3_000}]
)
def test_rejects_invalid_sizes(spark, options):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(documents(spark, []), "", **options)


def test_report_includes_each_token_in_exactly_one_chunk(
    spark, small_data, empty_corpus, encode
):
    chunks_by_doc = defaultdict(list)
    for row in queries.build_packed_sequences(spark, small_data).collect():
        chunks_by_doc[row.doc_id].append(
            (row.start, row.length, row.ids_crc32, row.doc_tokens, row.offset)
        )
    for doc_id, text in read_sample_rows(small_data, "documents", "doc_id", "text"):
        ids = [*encode(text), 1]
        expected = [
            (start, length, zlib.crc32(data), len(ids), 0)
            for start, length, data in split_into_reference_chunks(ids, 2048)
        ]
        assert sorted(chunks_by_doc.pop(doc_id)) == expected
    assert (
        not chunks_by_doc
        and queries.build_packed_sequences(spark, empty_corpus).collect() == []
    )
