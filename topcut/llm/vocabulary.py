"""Tokenizer file loading, pre-tokenization and caching of pre-token encodings."""

import base64
import os
import re
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import tiktoken

# Pre-tokenization pattern for the byte-level BPE rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_REMEMBERED = 200_000

_MAX_BMP_CODE_POINT = 0xFFFF
_CHAR_CLASS_PATTERN = re.compile(r"\\p\{\w+\}|\\s")
_CHAR_SET_OR_CLASS_PATTERN = re.compile(r"\[(?:\\.|[^\]\\])*\]|\\p\{\w+\}|\\.")


def resolve_tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a file in `tokenizer_dir`, falling back to $TOKENIZER_DIR.

    The file is read on the driver, and its contents are shipped to executors with the tasks.
    """
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file in which each line holds a base64-encoded token followed by its rank."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


@dataclass(frozen=True)
class Splitter:
    """A regex pre-tokenizer that splits text exactly as tiktoken does.

    Character classes depend on the regex engine's Unicode version, so they are expanded into the
    explicit code point ranges that tiktoken's engine uses. Most texts stay within the Basic
    Multilingual Plane (BMP), where a BMP-only version of the pattern is several times faster.
    """

    basic: re.Pattern
    complete: re.Pattern

    @classmethod
    def of(cls, pattern: str) -> "Splitter":
        class_code_points = _code_points_by_class(
            {r"\s", *_CHAR_CLASS_PATTERN.findall(pattern)}
        )
        return cls(
            *(
                _compile_expanded_pattern(pattern, class_code_points, limit)
                for limit in (_MAX_BMP_CODE_POINT, sys.maxunicode)
            )
        )

    def __call__(self, text: str) -> list[str]:
        is_bmp_only = len(text.encode("utf-16-le")) == 2 * len(text)
        return (self.basic if is_bmp_only else self.complete).findall(text)


def _code_points_by_class(char_classes: Iterable[str]) -> dict[str, np.ndarray]:
    """Find each character class's code points by matching it against all of Unicode in tiktoken."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    all_chars = code_points.astype("<u4").tobytes().decode("utf-32-le")
    ranks = {bytes([byte]): byte for byte in range(256)}

    def match_code_points(name: str) -> np.ndarray:
        encoding = tiktoken.Encoding(
            name, pat_str=name, mergeable_ranks=ranks, special_tokens={}
        )
        matched_chars = bytes(encoding.encode_ordinary(all_chars)).decode()
        return np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")

    return {name: match_code_points(name) for name in char_classes}


def _compile_expanded_pattern(
    pattern: str, class_code_points: Mapping[str, np.ndarray], max_code_point: int
) -> re.Pattern:
    def expand_to_ranges(name: re.Match) -> str:
        code_points = class_code_points[name[0]][
            class_code_points[name[0]] <= max_code_point
        ]
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)

    def to_char_set(match: re.Match) -> str:
        if match[0] == r"\S":
            return r"[^\s]"
        return f"[{match[0]}]" if match[0] in class_code_points else match[0]

    return re.compile(
        _CHAR_CLASS_PATTERN.sub(
            expand_to_ranges, _CHAR_SET_OR_CLASS_PATTERN.sub(to_char_set, pattern)
        )
    )


class PreTokenCache[T]:
    """A cache of pre-token results, seeded from `precomputed`, that computes misses in batches.

    All results from `compute_batch` are evicted once there are more than `MAX_REMEMBERED` of them.
    """

    def __init__(
        self,
        precomputed: Mapping[str, T],
        compute_batch: Callable[[list[str]], Iterable[T]],
    ):
        self._known = precomputed
        self._merge = compute_batch
        self._table = dict(precomputed)

    def look_up(self, pre_tokenized_texts: list[list[str]]) -> list[Iterator[T]]:
        """Return one iterator per text over the results for its pre-tokens, in order."""
        if len(self._table) > len(self._known) + MAX_REMEMBERED:
            self._table = dict(self._known)
        if misses := list(set().union(*pre_tokenized_texts).difference(self._table)):
            self._table.update(zip(misses, self._merge(misses), strict=True))
        return [
            map(self._table.__getitem__, pre_tokens)
            for pre_tokens in pre_tokenized_texts
        ]
