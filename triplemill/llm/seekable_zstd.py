"""Read and write the Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read these files sequentially. The seek table lists frame sizes, enabling random access.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import xxhash
import zstandard

# Magic numbers, checksum flag and little-endian struct layouts of the seek table, as defined by the format spec.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"


class FrameWriter:
    """Batches records into frames of at most ``frame_bytes``. An oversized record gets its own frame."""

    def __init__(self, file: pa.NativeFile, frame_bytes: int, level: int):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._pending, self._entries = bytearray(), []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within the decompressed frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        location = len(self._entries), len(self._pending)
        self._pending += record
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        self._file.write(
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._pending:
            self._file.write(frame := self._compressor.compress(self._pending))
            self._entries.append(
                struct.pack(
                    _ENTRY, len(frame), len(self._pending), _checksum(self._pending)
                )
            )
            self._pending = bytearray()


class FrameReader:
    """Reads individual frames from a file. Raises ``ValueError`` if the file is truncated or corrupt."""

    def __init__(self, file: pa.NativeFile):
        footer_size = struct.calcsize(_FOOTER)
        entry_size = struct.calcsize(_ENTRY)
        table_end = max(file.size() - footer_size, 0)
        num_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(footer_size, table_end).ljust(footer_size)
        )
        if (flags, magic) != (
            _HAS_CHECKSUMS,
            _SEEKABLE_MAGIC,
        ) or num_frames * entry_size > table_end:
            raise ValueError("the file does not end with a seek table")
        seek_table = file.read_at(
            num_frames * entry_size, table_end - num_frames * entry_size
        )
        self._file = file
        self._entries = list(struct.iter_unpack(_ENTRY, seek_table))
        self._starts = list(
            accumulate(
                (compressed_size for compressed_size, _, _ in self._entries), initial=0
            )
        )

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of the frame at ``index``."""
        compressed_size, decompressed_size, checksum = self._entries[index]
        try:
            content = zstandard.decompress(
                self._file.read_at(compressed_size, self._starts[index])
            )
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {index} is damaged") from error
        if (len(content), _checksum(content)) != (decompressed_size, checksum):
            raise ValueError(f"frame {index} is damaged")
        return content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
