import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import make_documents_df, words
from tests.support import assert_same_rows, collect_rows
from topcut.llm import model_format, vocabulary
from topcut.llm.byte_bpe import (
    ByteBpe,
    decode_documents,
    encode_and_decode,
    encode_documents,
)
from topcut.llm.queries import PIECE_MODEL_FILE, RANK_FILE
from topcut.llm.token_counts import TokenCounter, count_tokens
from topcut.llm.vocabulary import PreTokenCache, resolve_tokenizer_file

# Synthetic texts that exercise tokenizer edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  two  spaces \n\n\tand a tail   ",
    "it's THEY'LL <|endoftext|> <s> </s> <unk> <0x41>",
    "▁already▁▁marked ▁ \x00\x1c\x85\xa0 ﻿�",
    "é é 😀👩‍💻 漢字かな 𝐀𝐁 12 ٣٤",
    "letters࢏of\U00011de0later౜versions",
    "a" * 20_000,
    " " * 5_000 + "x",
    " ".join(words(300_000, "long")),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (1, "twice"),
    (1, "twice"),
]
TEXTS_STRATEGY = st.lists(
    st.text() | st.text(" \n'sabe1.▁é😀"), min_size=1, max_size=20
)


@pytest.fixture(scope="module")
def codec():
    return ByteBpe.from_file(resolve_tokenizer_file(RANK_FILE))


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.from_file(resolve_tokenizer_file(PIECE_MODEL_FILE))


def test_token_ids_and_counts_match_reference_libraries(
    codec, counter, true_ids, true_count
):
    encode = codec.encoder()
    decode = codec.decoder()
    count = counter.counter()

    @settings(max_examples=200, deadline=None)
    @given(TEXTS_STRATEGY)
    def assert_matches_reference(texts):
        token_ids = encode(pa.array(texts))
        assert token_ids.to_pylist() == list(map(true_ids, texts))
        assert decode(token_ids).to_pylist() == list(map(str.encode, texts))
        assert count(pa.array(texts)).to_pylist() == list(map(true_count, texts))

    assert_matches_reference()


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, codec, true_ids, packed):
    def to_storage_format(token_ids):
        return struct.pack(f"<{len(token_ids)}I", *token_ids) if packed else token_ids

    documents_df = make_documents_df(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "1 AS token_ids"
    )
    chained_df = decode_documents(encode_documents(documents_df, codec, packed), codec)
    fused_df = encode_and_decode(documents_df, codec, packed)
    assert fused_df._jdf.queryExecution().sparkPlan().toString().count("apply(") == 1
    for result_df in (chained_df, fused_df):
        assert result_df.columns == [*documents_df.columns, "decoded"]
        assert_same_rows(
            result_df.select("doc_id", "token_ids", "decoded"),
            [
                (doc_id, to_storage_format(true_ids(text)), (text or "").encode())
                for doc_id, text in EDGE_CASE_ROWS
            ],
        )


def test_counts_tokens_in_edge_case_rows(spark, counter, true_count):
    counts_df = count_tokens(
        make_documents_df(spark, EDGE_CASE_ROWS).selectExpr("*", "'' AS n_tokens"),
        counter,
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, true_count(text)) for doc_id, text in EDGE_CASE_ROWS],
    )


def test_empty_tables(spark, codec, counter):
    encoded_df = encode_documents(
        count_tokens(make_documents_df(spark, []), counter), codec
    )
    assert collect_rows(decode_documents(encoded_df, codec)) == []


def test_unknown_ids_decode_to_null(codec):
    id_lists = pa.array(
        [None, [], [64], [64, None], [-1], [50_256]], pa.list_(pa.int32())
    )
    assert codec.decoder()(id_lists).to_pylist() == [b"", b"", b"a", None, None, None]


def test_token_unreachable_by_merges_only_matches_whole_pre_token():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256}
    encode = ByteBpe.from_ranks(ranks).encoder()
    assert encode(pa.array(["abc", "abcd"])).to_pylist() == [[256], [97, 98, 99, 100]]


def test_whole_tokens_only_include_pieces_that_encode_to_one_token(tmp_path):
    def build_counter(*pieces):
        fields = [
            model_format.encode_piece("<unk>", 0.0, model_format.UNKNOWN_PIECE),
            *(model_format.encode_piece(piece, -1.0) for piece in pieces),
            model_format.encode_bpe_model_type(),
        ]
        (tmp_path / "model").write_bytes(b"".join(fields))
        return TokenCounter.from_file(tmp_path / "model")

    token_counter = build_counter("▁", "a", "b", "▁a", "▁bb")
    assert (
        "▁a" in token_counter.whole_tokens and "▁bb" not in token_counter.whole_tokens
    )
    assert token_counter.counter()(pa.array(["a bb"])).to_pylist() == [4]
    with pytest.raises(ValueError, match="span several words"):
        build_counter("▁", "a", "a▁a")


def test_cached_pre_tokens_skip_merging_and_cache_is_bounded(monkeypatch):
    monkeypatch.setattr(vocabulary, "MAX_REMEMBERED", 1)
    recorded_misses = []
    cache = PreTokenCache(
        {"a": 1}, lambda misses: recorded_misses.extend(misses) or map(len, misses)
    )
    for _ in range(2):
        assert list(cache.look_up([["a", "bb", "ccc", "bb"]])[0]) == [1, 2, 3, 2]
    assert sorted(recorded_misses) == ["bb", "bb", "ccc", "ccc"]
