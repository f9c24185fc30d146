"""Detect a file's compression codec from its magic bytes, even if its extension is wrong, and decompress it."""

import io
import lzma
import re
from typing import BinaryIO

import pyarrow as pa

SIGNATURE_BYTES = 10

# Magic bytes for each codec.
_SIGNATURES = {
    "gzip": re.compile(rb"\x1f\x8b"),
    "zlib": re.compile(rb"\x78[\x01\x9c\xda]"),
    "bz2": re.compile(rb"BZh[1-9](1AY&SY|\x17rE8P\x90)"),
    "zstd": re.compile(rb"\x28\xb5\x2f\xfd"),
    "lz4": re.compile(rb"\x04\x22\x4d\x18"),
    "xz": re.compile(rb"\xfd7zXZ\x00"),
}
# Hadoop block formats have no magic bytes. They are detected by extension and the zero high byte of the block length.
BLOCK_FORMATS = {".lz4": "lz4_blocks", ".snappy": "snappy_blocks"}
# Extensions that Spark's readers use to select a codec.
_CODECS_BY_EXTENSION = {
    ".gz": "gzip",
    ".gzip": "gzip",
    ".deflate": "zlib",
    ".bz2": "bz2",
    ".zst": "zstd",
    ".zstd": "zstd",
}
# Header and end mark of an LZ4 frame without checksums.
_LZ4_FRAME_START = b"\x04\x22\x4d\x18\x60\x70\x73"
_LZ4_FRAME_END = bytes(4)


def get_extension(name: str) -> str:
    return name[name.rfind(".") :]


def detect_codec(first_bytes: bytes, name: str = "") -> str | None:
    """Return the codec indicated by a file's first bytes, or ``None`` for plain text."""
    if first_bytes.startswith(b"\0"):
        return BLOCK_FORMATS.get(get_extension(name))
    return next(
        (
            codec
            for codec, signature in _SIGNATURES.items()
            if signature.match(first_bytes)
        ),
        None,
    )


def extension_matches_codec(name: str, first_bytes: bytes) -> bool:
    """Return whether the extension implies the detected codec, or both indicate an uncompressed file."""
    return (_CODECS_BY_EXTENSION | BLOCK_FORMATS).get(
        get_extension(name)
    ) == detect_codec(first_bytes, name)


def open_decompressed(stream: pa.NativeFile, codec: str) -> BinaryIO:
    if codec in BLOCK_FORMATS.values():
        return io.BufferedReader(_BlockDecompressor(stream, codec))
    if codec == "xz":
        return lzma.open(stream)
    return pa.CompressedInputStream(stream, "gzip" if codec == "zlib" else codec)


class _BlockDecompressor(io.RawIOBase):
    """Reader for Hadoop blocks, each an uncompressed length followed by length-prefixed compressed chunks."""

    def __init__(self, stream: pa.NativeFile, codec: str):
        self._stream = stream
        self._expand = (
            _decompress_lz4_chunk if codec == "lz4_blocks" else _decompress_snappy_chunk
        )
        self._chunk, self._left_in_block = io.BytesIO(), 0

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (n_bytes := self._chunk.readinto(buffer)) and (
            length_prefix := self._stream.read(4)
        ):
            if self._left_in_block:
                decompressed = self._expand(
                    self._stream.read(int.from_bytes(length_prefix))
                )
                self._chunk, self._left_in_block = io.BytesIO(
                    decompressed
                ), self._left_in_block - len(decompressed)
            else:
                self._left_in_block = int.from_bytes(length_prefix)
        if self._left_in_block and not n_bytes:
            raise EOFError("A compressed file ends in the middle of a block")
        return n_bytes


def _decompress_lz4_chunk(chunk: bytes) -> bytes:
    frame = _LZ4_FRAME_START + len(chunk).to_bytes(4, "little") + chunk + _LZ4_FRAME_END
    return pa.CompressedInputStream(pa.BufferReader(frame), "lz4").read()


def _decompress_snappy_chunk(chunk: bytes) -> bytes:
    """Decompress a Snappy chunk, which starts with its uncompressed length as a varint."""
    varint_size = next(i for i, byte in enumerate(chunk, 1) if byte < 0x80)
    n_bytes = sum((byte & 0x7F) << 7 * i for i, byte in enumerate(chunk[:varint_size]))
    return pa.decompress(chunk, n_bytes, "snappy", asbytes=True)
