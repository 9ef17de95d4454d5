"""Byte-level BPE encoding and decoding using a SentencePiece model built from a rank file.

Each byte maps to a unique character, so every token can be stored as a piece. A piece's id is the
token's rank and its score is the negated rank. SentencePiece merges the highest-scoring pair first
and breaks ties from the left, which reproduces the merge order defined by the ranks.
"""

import codecs
import struct
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from topcut.llm import model_format
from topcut.llm.corpus import Kernel, lengths_to_offsets, make_chunked_udf
from topcut.llm.vocabulary import SPLIT_PATTERN, PreTokenCache, Splitter, read_ranks

# Byte-to-character mapping. None of these characters is whitespace or occurs in "<unk>".
BYTE_ALPHABET = "".join(chr(0x100 + byte) for byte in range(256))
ID_BYTES = 4


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer: a serialised SentencePiece `model` and a pre-token `splitter`."""

    model: bytes
    splitter: Splitter

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        return cls.from_ranks(read_ranks(path), pattern)

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "ByteBpe":
        """Build a tokenizer. Ranks must be contiguous from 0 and cover all 256 single bytes."""
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("the ranks must count from 0 without a gap")
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every single byte must be a token")
        tokens = sorted(ranks, key=ranks.get)
        proto_fields = [
            *(
                model_format.encode_piece(_token_to_piece(token), -float(ranks[token]))
                for token in tokens
            ),
            model_format.encode_piece("<unk>", 0.0, model_format.UNKNOWN_PIECE),
            model_format.encode_bpe_model_type(),
            model_format.encode_identity_normaliser(),
        ]
        return cls(b"".join(proto_fields), Splitter.of(pattern))

    def encoder(self, packed: bool = False) -> Kernel:
        """Return a kernel that encodes texts to token ids, as lists or packed binary."""
        processor = SentencePieceProcessor(model_proto=self.model)

        def encode_pre_tokens(pre_tokens: list[str]) -> list[bytes]:
            pieces = [_token_to_piece(pre_token.encode()) for pre_token in pre_tokens]
            return [_pack_ids(ids) for ids in processor.encode(pieces, num_threads=1)]

        # A pre-token in the vocabulary encodes to a single token, even if no merges produce it.
        packed_id_by_token = {
            token.decode(errors="surrogateescape"): _pack_ids([rank])
            for rank, token in enumerate(_get_token_bytes(processor))
        }
        cache = PreTokenCache(packed_id_by_token, encode_pre_tokens)

        def encode(texts: pa.Array) -> pa.Array:
            pre_tokens = [self.splitter(text or "") for text in texts.to_pylist()]
            packed_rows = [b"".join(parts) for parts in cache.look_up(pre_tokens)]
            return (
                pa.array(packed_rows, pa.binary())
                if packed
                else _unpack_ids(packed_rows)
            )

        return encode

    def decoder(self) -> Kernel:
        """Return a kernel that decodes token ids, given as lists or packed binary, to bytes."""
        tokens = pa.array(
            _get_token_bytes(SentencePieceProcessor(model_proto=self.model)),
            pa.binary(),
        )

        def decode(id_lists: pa.Array) -> pa.Array:
            if not pa.types.is_nested(id_lists.type):
                id_lists = _unpack_ids(id_lists.fill_null(b"").to_pylist())
            ids = id_lists.flatten()
            in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
            offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0))
            token_lists = pa.ListArray.from_arrays(
                offsets, tokens.take(pc.if_else(in_vocab, ids, None))
            )
            return pc.binary_join(token_lists, b"")

        return decode


def encode_documents(
    documents_df: DataFrame, tokenizer: ByteBpe, packed: bool = False
) -> DataFrame:
    """Tokenize the full text of each document into a `token_ids` column, without a shuffle.

    The ids are an array or, if `packed`, little-endian 32-bit integers for training data loaders.
    Null or empty text yields no ids. Special token strings are encoded as ordinary text.
    Rows are encoded independently, so null document ids and duplicate rows are preserved.
    """
    encode_udf = make_chunked_udf(
        lambda: tokenizer.encoder(packed), _get_token_ids_type(packed)
    )
    return documents_df.withColumn("token_ids", encode_udf("text"))


def decode_documents(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column. Truncated input may yield invalid UTF-8.

    A null or empty list yields empty bytes. A list containing a null or unknown id yields null.
    """
    return encoded_df.withColumn(
        "decoded", make_chunked_udf(tokenizer.decoder, "binary")("token_ids")
    )


def encode_and_decode(
    documents_df: DataFrame, tokenizer: ByteBpe, packed: bool = False
) -> DataFrame:
    """Fuse `encode_documents` and `decode_documents` to use one Python worker per task, not two."""

    def make_kernel() -> Kernel:
        encode = tokenizer.encoder(packed)
        decode = tokenizer.decoder()

        def round_trip(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            return pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "decoded"])

        return round_trip

    result = make_chunked_udf(
        make_kernel, f"ids {_get_token_ids_type(packed)}, decoded binary"
    )("text")
    return documents_df.withColumns(
        {"token_ids": result["ids"], "decoded": result["decoded"]}
    )


def _get_token_ids_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def _token_to_piece(token: bytes) -> str:
    return codecs.charmap_decode(token, "strict", BYTE_ALPHABET)[0]


def _get_token_bytes(processor: SentencePieceProcessor) -> list[bytes]:
    """Return the bytes of each token, indexed by id, by inverting the byte-to-character mapping."""
    byte_by_codepoint = {
        ord(character): byte for byte, character in enumerate(BYTE_ALPHABET)
    }
    pieces = processor.id_to_piece(list(range(processor.unk_id())))
    return [piece.translate(byte_by_codepoint).encode("latin-1") for piece in pieces]


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}i", *ids)


def _unpack_ids(packed_rows: list[bytes]) -> pa.Array:
    offsets = lengths_to_offsets([len(row) // ID_BYTES for row in packed_rows])
    return pa.ListArray.from_arrays(
        offsets, np.frombuffer(b"".join(packed_rows), "<i4")
    )
