"""Test that byte-pair encoding matches tiktoken and that decoding round-trips exactly."""

import base64
import hashlib
import random
from dataclasses import replace

import duckdb
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starstreak.llm import byte_bpe, queries
from starstreak.llm.byte_bpe import (
    Codec,
    decode_documents,
    encode_documents,
    load_tokenizer,
)
from tests.llm.samples import sort_rows, make_documents, edge_case_rows, read_table_rows

FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0 '.-0²é字😀",
    "  ",
    "'s",
    "'LL",
    "the",
    "aaa",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return tiktoken.Encoding(
        "test",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    ).encode_ordinary


@pytest.fixture(scope="module")
def codec(tokenizer):
    with duckdb.connect(config={"threads": 1}) as conn:
        yield Codec(tokenizer, conn)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=5))
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(ids) == [text.encode() for text in texts]


def test_very_long_words(tokenizer, codec, expected_ids):
    assert tokenizer.merges_ascend
    rng = random.Random(8)
    words = [
        " x" + "a" * 5001,
        "=" * 3000 + "-" * 777,
        "0" * 1234,
        " " * 900,
        "ab" * 700,
    ]
    alphabets = "ab", "aaab", "etaoinshé", "-=*"
    words += ["".join(rng.choices(alphabet, k=1000)) for alphabet in alphabets]
    assert codec.encode(pa.array(words)).to_pylist() == list(map(expected_ids, words))


def test_out_of_order_ranks_match_tiktoken_across_word_lengths(tmp_path):
    # A synthetic vocabulary in which a token ranks before one of its constituent tokens.
    ranks = {
        token: rank
        for rank, token in enumerate([*(b"%c" % x for x in range(256)), b"aaa"])
    }
    ranks[b"aa"] = len(ranks)
    lines = (
        b"%s %d\n" % (base64.b64encode(token), rank) for token, rank in ranks.items()
    )
    (tmp_path / "ranks").write_bytes(b"".join(lines))
    reference = tiktoken.Encoding(
        "test", pat_str=r"\w+", mergeable_ranks=ranks, special_tokens={}
    )
    words = ["a" * 256, "a" * 257]
    with duckdb.connect(config={"threads": 1}) as conn:
        ids = Codec(load_tokenizer(str(tmp_path / "ranks")), conn).encode(
            pa.array(words)
        )
    assert ids.to_pylist() == list(map(reference.encode_ordinary, words))


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(tokenizer, kind):
    text = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    ranks = {b"%c" % byte: byte for byte in range(256)}
    reference = tiktoken.Encoding(
        "test", pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )
    with duckdb.connect() as conn:
        matches = Codec(replace(tokenizer, pattern=kind), conn).split(text)
    assert set(matches) == set(bytes(reference.encode_ordinary(text)).decode())


def test_cache_eviction_does_not_change_encoding(codec, expected_ids, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_REMEMBERED_BYTES", 0)
    for text in ("glimmering starlight", "starlight glimmering starlight"):
        assert codec.encode(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_edge_case_documents_round_trip(spark, tokenizer, expected_ids):
    rows = [(doc_id, text or "") for doc_id, text in edge_case_rows()]
    encoded = encode_documents(make_documents(spark, edge_case_rows()), tokenizer)
    assert sort_rows(encoded) == sort_rows(
        (doc_id, expected_ids(text)) for doc_id, text in rows
    )
    decoded = decode_documents(encoded, tokenizer)
    assert sort_rows(decoded) == sort_rows(
        (doc_id, text.encode()) for doc_id, text in rows
    )


def test_unknown_ids_decode_to_null(codec):
    assert codec.decode(pa.array([[64, 10**6], [64, None], None, [64]])) == [
        None,
        None,
        b"",
        b"a",
    ]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert encode_documents(make_documents(spark, []), tokenizer).collect() == []


def test_token_digests_query_matches_reference(spark, sample_folder, expected_ids):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text or "")
        hash_inputs = " ".join(map(str, ids)), text or ""
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    rows = read_table_rows(sample_folder, "documents", "doc_id", "text")
    assert sort_rows(queries.token_digests(spark, sample_folder)) == sort_rows(
        build_expected_row(*row) for row in rows
    )
