"""Minimal Protocol Buffers encoder for writing SentencePiece models."""

import struct

# Field numbers and enum values from SentencePiece's public model schema.
MODEL_PIECE = 1
MODEL_TRAINER = 2
MODEL_NORMALISER = 3
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE = 1, 2, 3
NORMAL_PIECE, UNKNOWN_PIECE = 1, 2
TRAINER_MODEL_TYPE, BPE_MODEL = 3, 2
NORMALISER_NAME = 1
CHARACTER_MAP = 2
ADD_PREFIX = 3
SQUEEZE_SPACES = 4
ESCAPE_SPACES = 5


def encode_field(field_number: int, value: int | float | str | bytes) -> bytes:
    """Encode one protobuf field. Pass nested messages as serialised bytes."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    payload = value.encode() if isinstance(value, str) else value
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def encode_piece(text: str, score: float, piece_type: int = NORMAL_PIECE) -> bytes:
    """Encode one vocabulary piece. Ids are assigned in the order that pieces are written."""
    payload = (
        encode_field(PIECE_TEXT, text)
        + encode_field(PIECE_SCORE, score)
        + encode_field(PIECE_TYPE, piece_type)
    )
    return encode_field(MODEL_PIECE, payload)


def encode_bpe_model_type() -> bytes:
    return encode_field(MODEL_TRAINER, encode_field(TRAINER_MODEL_TYPE, BPE_MODEL))


def encode_identity_normaliser() -> bytes:
    """Encode a no-op normaliser spec. Appending it to a model overrides the existing settings."""
    flags = b"".join(
        encode_field(field_number, False)
        for field_number in (ADD_PREFIX, SQUEEZE_SPACES, ESCAPE_SPACES)
    )
    payload = (
        encode_field(NORMALISER_NAME, "identity")
        + encode_field(CHARACTER_MAP, b"")
        + flags
    )
    return encode_field(MODEL_NORMALISER, payload)


def _encode_varint(value: int) -> bytes:
    high_bits, low_bits = divmod(value, 128)
    return (
        bytes([low_bits | 128]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )
