"""A byte-level BPE vocabulary: pre-tokenization into pieces, rank-based byte merging, and decoding.

Token ids are packed as little-endian unsigned 32-bit integers, matching the storage format of training shards.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import struct
from collections.abc import Callable, Iterable, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import regex

# Pre-tokenization pattern for byte-level rank files. It has no lookbehind and reads at most two characters past the
# end of a piece.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LOOKAHEAD = 2

# Letters and digits added after Unicode 16. tiktoken does not recognise them and splits them as symbols.
NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CHAR_RANGES = "".join(
    "-".join(chr(int(bound, 16)) for bound in span.split("-"))
    for span in NEWER_CODE_POINTS.split()
)
# Excluding these code points slows the pattern down, so that variant is only used for texts that contain one.
_NEWER_CHAR_PATTERN = re.compile(
    f"[{_NEWER_CHAR_RANGES[0]}-{_NEWER_CHAR_RANGES[-1]}](?<=[{_NEWER_CHAR_RANGES}])"
)
_UNICODE_16_PATTERN = regex.compile(
    re.sub(r"\\p\{.}", rf"[\g<0>--[{_NEWER_CHAR_RANGES}]]", SPLIT_PATTERN.pattern),
    regex.V1,
)

TOKEN_DTYPE = np.dtype("<u4")
MAX_FILE_BYTES = 64 << 20
MAX_CACHED_PIECES = 340_000
SHORT_PIECE_LENGTH = 64
_UNRANKED = 1 << 32


def pretokenize(text: str, start: int = 0) -> list[str]:
    """Split ``text`` into pieces, beginning at offset ``start``. Tokens never cross piece boundaries."""
    has_newer_chars = not text.isascii() and _NEWER_CHAR_PATTERN.search(text)
    return (_UNICODE_16_PATTERN if has_newer_chars else SPLIT_PATTERN).findall(
        text, start
    )


class Vocabulary:
    """A mapping from byte strings to ranks, which serve as both token ids and merge priorities."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)
        self.n_ids = max(ranks.values()) + 1

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Vocabulary:
        """Load a file with one Base64 token and rank per line from ``directory`` (default: ``$TOKENIZER_DIR``)."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        if path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to be sent to every task")
        lines = filter(None, map(bytes.split, path.read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def __reduce__(self):
        return Vocabulary, (self.ranks,)

    def encode(self, text: str) -> bytes:
        """Encode text as packed token ids."""
        return self.encode_pieces(pretokenize(text))

    def encode_pieces(self, pieces: Iterable[str]) -> bytes:
        """Encode pieces as packed token ids, applying BPE to each piece independently."""
        return b"".join(map(self._known_pieces.__getitem__, pieces))

    def decode(self, packed_ids: bytes) -> bytes:
        """Decode packed token ids to bytes, which are valid UTF-8 only if they start and end on character boundaries."""
        ids = np.frombuffer(packed_ids, TOKEN_DTYPE)
        chunk_size = 1 << 16
        chunks = (
            map(self._tokens.__getitem__, ids[i : i + chunk_size].tolist())
            for i in range(0, len(ids), chunk_size)
        )
        try:
            return b"".join(map(b"".join, chunks))
        except KeyError as error:
            raise ValueError(f"token id {error} is not in the vocabulary") from None

    @cached_property
    def _tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    @cached_property
    def _known_pieces(self) -> _PieceCache:
        return _PieceCache(self._merge)

    def _merge(self, piece: bytes) -> bytes:
        """Merge the lowest-ranked adjacent pair (leftmost on ties) until no merge applies, and return packed ids."""
        if piece in self.ranks:
            parts = [piece]
        else:
            parts = (
                self._merge_by_scanning(piece)
                if len(piece) <= SHORT_PIECE_LENGTH
                else self._merge_by_heap(piece)
            )
        return struct.pack(f"<{len(parts)}I", *map(self.ranks.__getitem__, parts))

    def _merge_by_scanning(self, piece: bytes) -> list[bytes]:
        get_rank = self.ranks.get
        parts = [piece[i : i + 1] for i in range(len(piece))]
        pair_ranks = [
            get_rank(piece[i : i + 2], _UNRANKED) for i in range(len(piece) - 1)
        ]
        while (min_rank := min(pair_ranks)) != _UNRANKED:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i > 0:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], _UNRANKED)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], _UNRANKED)
        return parts

    def _merge_by_heap(self, piece: bytes) -> list[bytes]:
        """Apply the same merges as ``_merge_by_scanning`` in O(n log n).

        Parts are indexed by start offset. ``ends`` is 0 at offsets that no longer start a part.
        """
        size, get_rank = len(piece), self.ranks.get
        ends = memoryview(np.arange(1, size + 1))
        prev_starts = memoryview(np.arange(-1, size))

        def get_heap_key(start: int) -> int | None:
            if start < 0 or not 0 < ends[start] < size:
                return None
            rank = get_rank(piece[start : ends[ends[start]]])
            return None if rank is None else rank * size + start

        heap = [key for key in map(get_heap_key, range(size)) if key is not None]
        heapq.heapify(heap)
        while heap:
            min_key = heapq.heappop(heap)
            if get_heap_key(start := min_key % size) != min_key:
                continue
            right_start = ends[start]
            ends[start], ends[right_start] = ends[right_start], 0
            prev_starts[ends[start]] = start
            for key in (get_heap_key(prev_starts[start]), get_heap_key(start)):
                if key is not None:
                    heapq.heappush(heap, key)
        return [piece[start:end] for start, end in enumerate(ends) if end]


class _PieceCache(dict):
    """A bounded cache of packed token ids for short pieces, cleared when full."""

    def __init__(self, merge: Callable[[bytes], bytes]):
        self._merge = merge

    def __missing__(self, piece: str) -> bytes:
        packed_ids = self._merge(piece.encode())
        if len(piece) <= SHORT_PIECE_LENGTH:
            if len(self) >= MAX_CACHED_PIECES:
                self.clear()
            self[piece] = packed_ids
        return packed_ids
