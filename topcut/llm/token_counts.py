"""Token counting for SentencePiece BPE models that skips the merge step for most of the text.

Before the job runs, each vocabulary entry is encoded separately to find those that yield exactly
one token. Pre-tokens that match such an entry count as 1, and only the rest need BPE merges.
"""

import re
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from topcut.llm import model_format
from topcut.llm.corpus import Kernel, make_chunked_udf
from topcut.llm.vocabulary import PreTokenCache

# Matches a word and its leading spaces in normalised text, where U+2581 represents a space.
PRE_TOKEN_PATTERN = re.compile("▁*[^▁]+|▁+")


@dataclass(frozen=True)
class TokenCounter:
    """A serialised SentencePiece `model` and the pieces verified to encode as a single token."""

    model: bytes
    whole_tokens: frozenset[str]

    @classmethod
    def from_file(cls, path: str | Path) -> "TokenCounter":
        """Load a model file, raising ValueError if it does not support counting by pre-token.

        Counts are exact only if no piece, and therefore no merge, crosses a pre-token boundary,
        and if unknown characters on either side of a space remain separate tokens.
        """
        model = Path(path).read_bytes()
        processor = _build_merge_only_processor(model)
        pieces = processor.id_to_piece(list(range(processor.piece_size())))
        if multiword_pieces := [
            piece for piece in pieces if not PRE_TOKEN_PATTERN.fullmatch(piece)
        ]:
            raise ValueError(
                f"pieces such as {multiword_pieces[0]!r} span several words"
            )
        if "▁" not in pieces:
            raise ValueError("the model has no piece for a space")
        encoded = processor.encode(pieces, num_threads=1)
        return cls(
            model,
            frozenset(piece for piece, ids in zip(pieces, encoded) if len(ids) == 1),
        )

    def counter(self) -> Kernel:
        """Return a function that maps an array of texts to their token counts."""
        normalise = SentencePieceProcessor(model_proto=self.model).normalize
        processor = _build_merge_only_processor(self.model)
        cache = PreTokenCache(
            dict.fromkeys(self.whole_tokens, 1),
            lambda misses: map(len, processor.encode(misses, num_threads=1)),
        )

        def count_batch(texts: pa.Array) -> pa.Array:
            pre_tokens = [
                PRE_TOKEN_PATTERN.findall(normalise(text or ""))
                for text in texts.to_pylist()
            ]
            return pa.array(map(sum, cache.look_up(pre_tokens)), pa.int64())

        return count_batch


def count_tokens(documents: DataFrame, counter: TokenCounter) -> DataFrame:
    """Add `n_tokens`, the SentencePiece token count of each full text, without a shuffle.

    No BOS or EOS token is added, and strings such as "<s>" are treated as plain text. Null or
    empty text has 0 tokens. Rows are processed independently, so null ids and duplicate rows are
    preserved.
    """
    return documents.withColumn(
        "n_tokens", make_chunked_udf(counter.counter, "bigint")("text")
    )


def _build_merge_only_processor(model: bytes) -> SentencePieceProcessor:
    """Build a processor that applies only the BPE merges, for already normalised text."""
    return SentencePieceProcessor(
        model_proto=model + model_format.encode_identity_normaliser()
    )
