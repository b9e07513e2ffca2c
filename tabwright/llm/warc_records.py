"""Serialise and parse individual WARC records, either uncompressed or as one gzip member per record."""

from __future__ import annotations

import base64
import io
import re
import zlib
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
BLANK_LINE = b"\r\n\r\n"
GZIP_WINDOW = 31

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MAX_HEADER_BYTES = 1 << 20
INFLATE_CHUNK_BYTES = 8192


class Record(NamedTuple):
    """A parsed record: header fields keyed by lowercase name, content block and the next record's offset."""

    fields: dict[str, str]
    block: bytes | None
    successor: int

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed. Content encodings are not decoded."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


def format_record(page: dict, date: str, compress: bool) -> bytes:
    """Serialise a page as a response record, or as a revisit record with no payload if ``refers_to`` is set."""
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}"
    block = http_header.encode() + BLANK_LINE + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']).decode()}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to"],
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    warc_header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    record = b"".join(
        [VERSION_LINES[-1], warc_header.encode(), BLANK_LINE, block, BLANK_LINE]
    )
    return zlib.compress(record, zlib.Z_BEST_SPEED, GZIP_WINDOW) if compress else record


def find_magic_offsets(file: BinaryIO, start: int, end: int) -> list[int]:
    """Return candidate record offsets in ``[start, end)``, marked by gzip magic bytes or a WARC version line."""
    file.seek(start)
    data = file.read(end - start + len(VERSION_LINES[0]))
    positions = (
        m.start()
        for magic in (GZIP_MAGIC, *VERSION_LINES)
        for m in re.finditer(re.escape(magic), data)
    )
    return sorted(start + pos for pos in positions if start + pos < end)


def parse_record(
    file: BinaryIO, offset: int, file_size: int, with_block: bool = True
) -> Record | None:
    """Parse the record at ``offset``, or return ``None`` if no complete record starts there."""
    file.seek(offset)
    if file.read(len(GZIP_MAGIC)) != GZIP_MAGIC:
        return _parse_plain(file, offset, file_size, with_block)
    file.seek(offset)
    decompressor = zlib.decompressobj(GZIP_WINDOW)
    decompressed = io.BytesIO()
    try:
        while not decompressor.eof and (data := file.read(INFLATE_CHUNK_BYTES)):
            decompressed.write(decompressor.decompress(data))
    except zlib.error:
        return None
    size = decompressed.tell()
    record = _parse_plain(decompressed, 0, size, with_block)
    if not decompressor.eof or record is None or record.successor != size:
        return None
    return record._replace(successor=file.tell() - len(decompressor.unused_data))


def _parse_plain(
    file: BinaryIO, offset: int, file_size: int, with_block: bool
) -> Record | None:
    file.seek(offset)
    if file.read(len(VERSION_LINES[0])) not in VERSION_LINES:
        return None
    fields, name = {}, None
    while (line := file.readline(MAX_HEADER_BYTES).decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            fields[name] += f" {line.strip()}"
            continue
        name, colon, value = line.partition(":")
        name = name.lower()
        if not colon or file.tell() - offset > MAX_HEADER_BYTES:
            return None
        fields[name] = value.strip(" \t\r\n")
    if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
        return None
    block_end = file.tell() + int(fields["content-length"])
    if block_end + len(BLANK_LINE) > file_size:
        return None
    block = file.read(block_end - file.tell()) if with_block else None
    file.seek(block_end)
    return (
        Record(fields, block, file.tell())
        if file.read(len(BLANK_LINE)) == BLANK_LINE
        else None
    )
