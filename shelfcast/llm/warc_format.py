"""Read and write Zstandard-compressed WARC archives: a leading skippable dictionary frame, then one frame per record."""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import zstandard

# Frame magic numbers from RFC 8878. WARC stores its dictionary under the last of the 16 skippable magic numbers.
DATA_MAGIC = 0xFD2FB528
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D

VERSIONS = ("WARC/1.0", "WARC/1.1")
MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
TYPES_WITH_TARGET = (
    "request",
    "response",
    "resource",
    "revisit",
    "conversion",
    "continuation",
)
BLANK_LINE = b"\r\n\r\n"
MAX_RECORD_BYTES = 1 << 30
DICTIONARY_BYTES = 64 << 10


class CorruptArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the payload (the block minus any HTTP header)."""

    fields: dict[str, str]
    payload: bytes


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting None fields and adding the block digest and content length."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [
        VERSIONS[-1],
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE


def build_skippable_frame(content: bytes, magic: int = SKIPPABLE_MAGIC) -> bytes:
    """Wrap non-record content in a Zstandard skippable frame."""
    return struct.pack("<II", magic, len(content)) + content


def start_archive(
    samples: Sequence[bytes], level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a compression dictionary and return the archive's leading frame and a compressor for its records.

    If there are too few samples to train on, the frame is empty and the compressor uses no dictionary.
    """
    dict_size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 16)
    try:
        dictionary = zstandard.train_dictionary(
            dict_size, list(samples), k=256, d=8, f=18, steps=1, level=level
        )
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(level, write_checksum=True)
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return build_skippable_frame(
        compressed, DICTIONARY_MAGIC
    ), zstandard.ZstdCompressor(level, dictionary, write_checksum=True)


def read_records(
    archive: bytes | memoryview,
) -> Iterator[tuple[int, int, Record | CorruptArchiveError]]:
    """Yield the offset and length of each record's frame, along with the parsed record or its error.

    Reading continues after a corrupt record. If the dictionary or the framing is corrupt, the rest of the archive
    is reported as one final error.
    """
    view, offset = memoryview(archive), 0
    decompressor = zstandard.ZstdDecompressor()
    while offset < len(view):
        try:
            magic, length = _measure_frame(view[offset:])
            frame = view[offset : offset + length]
            if magic == DICTIONARY_MAGIC:
                decompressor = _load_dictionary(frame[8:], offset)
        except CorruptArchiveError as error:
            yield offset, len(view) - offset, error
            return
        if magic == DATA_MAGIC:
            try:
                yield offset, length, parse_record(_decompress(decompressor, frame))
            except CorruptArchiveError as error:
                yield offset, length, error
        offset += length


def parse_record(content: bytes) -> Record:
    """Parse the single record in a decompressed frame, validating its version, fields, length and digests."""
    header, _, body = content.partition(BLANK_LINE)
    fields = _parse_fields(header)
    length = fields["content-length"]
    if not (length.isascii() and length.isdigit() and len(length) < 20):
        raise CorruptArchiveError(f"Content-Length is no number: {length[:40]!r}")
    if len(body) != int(length) + len(BLANK_LINE) or not body.endswith(BLANK_LINE):
        raise CorruptArchiveError(
            f"Content-Length is {length}, but the frame holds {len(body)} bytes after the header"
        )
    block = payload = body[: int(length)]
    if fields.get("content-type", "").lower().startswith("application/http"):
        payload = block.partition(BLANK_LINE)[2]
    _check_digest(fields, "warc-block-digest", block)
    # Skip revisit, truncated and segmented records: their digest covers a full payload that they don't contain.
    if (
        fields["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & fields.keys()
    ):
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(fields, payload)


def _parse_fields(header: bytes) -> dict[str, str]:
    try:
        version, *lines = (
            header.decode().replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
        )
    except UnicodeDecodeError:
        raise CorruptArchiveError("the header is not UTF-8") from None
    if version not in VERSIONS:
        raise CorruptArchiveError(f"unknown version line {version[:40]!r}")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon or (name.lower() in fields and name.lower() in MANDATORY_FIELDS):
            raise CorruptArchiveError(
                f"malformed or repeated header line {line[:40]!r}"
            )
        fields[name.lower()] = value.strip(" \t")
    required_fields = MANDATORY_FIELDS + ("warc-target-uri",) * (
        fields.get("warc-type") in TYPES_WITH_TARGET
    )
    if missing := [name for name in required_fields if not fields.get(name)]:
        raise CorruptArchiveError(f"the header lacks {', '.join(missing)}")
    return fields


def _check_digest(fields: Mapping[str, str], field_name: str, content: bytes) -> None:
    """Verify a hex- or Base32-encoded digest. Digests that use an unknown algorithm are skipped."""
    algorithm, _, expected = fields.get(field_name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise CorruptArchiveError(f"{field_name} doesn't match")


def _measure_frame(view: memoryview) -> tuple[int, int]:
    """Return the magic number and length of the first frame in ``view``, reading only its headers."""
    try:
        magic, size = struct.unpack_from("<II", view)
        if magic & ~0xF == SKIPPABLE_MAGIC:
            end = 8 + size
        elif magic == DATA_MAGIC:
            end, is_last_block = zstandard.frame_header_size(view[:18]), False
            while not is_last_block and end <= len(view):
                header = int.from_bytes(view[end : end + 3], "little")
                is_last_block, is_rle_block = header & 1, header >> 1 & 3 == 1
                end += 3 + (1 if is_rle_block else header >> 3)
            end += 4 * zstandard.get_frame_parameters(view[:18]).has_checksum
        else:
            raise CorruptArchiveError("no Zstandard frame starts here")
    except (struct.error, zstandard.ZstdError) as error:
        raise CorruptArchiveError(
            f"the frame header is cut off or damaged: {error}"
        ) from None
    if end > len(view):
        raise CorruptArchiveError("the frame is cut off")
    return magic, end


def _load_dictionary(content: memoryview, offset: int) -> zstandard.ZstdDecompressor:
    if offset:
        raise CorruptArchiveError("a dictionary may only lead the archive")
    is_compressed = int.from_bytes(content[:4], "little") == DATA_MAGIC
    dictionary = (
        _decompress(zstandard.ZstdDecompressor(), content)
        if is_compressed
        else bytes(content)
    )
    try:
        return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    except zstandard.ZstdError as error:
        raise CorruptArchiveError(f"the dictionary can't be loaded: {error}") from None


def _decompress(decompressor: zstandard.ZstdDecompressor, frame: memoryview) -> bytes:
    chunks, size = [], 0
    try:
        with decompressor.stream_reader(frame) as reader:
            while chunk := reader.read(1 << 17):
                chunks.append(chunk)
                if (size := size + len(chunk)) > MAX_RECORD_BYTES:
                    raise CorruptArchiveError(
                        f"the frame holds more than {MAX_RECORD_BYTES} bytes"
                    )
    except zstandard.ZstdError as error:
        raise CorruptArchiveError(f"the frame can't be decoded: {error}") from None
    return b"".join(chunks)
