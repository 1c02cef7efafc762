"""Column expressions for building and parsing WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

from string import ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    conv,
    format_string,
    get,
    lit,
    lpad,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    substring,
    transform,
    translate,
    when,
)

from riskloom.llm.arrays import let
from riskloom.llm.text import extract_matches

RESPONSE, REVISIT = "response", "revisit"
# WARC extension field that stores the record's page id.
PAGE_ID = "WARC-Page-ID"

_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 of `payload` in uppercase base32, converted in four 40-bit groups."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        )
        return translate(
            concat(*groups), (digits + ascii_uppercase)[:32], ascii_uppercase + "234567"
        )

    return let(sha1(payload), hex_to_base32)


def target_uri(url: Column) -> Column:
    """Percent-encode spaces and control characters in `url`. Null or empty URLs become `about:blank`."""

    def percent_encode(token: Column) -> Column:
        return when(
            F.ascii(token) <= 0x20, format_string("%%%02X", F.ascii(token))
        ).otherwise(token)

    tokens = transform(
        extract_matches(url, r"[\x00-\x20]|[^\x00-\x20]+"), percent_encode
    )
    return when(url != "", array_join(tokens, "")).otherwise("about:blank")


def build_record_header(
    page: Column,
    original_page: Column,
    digest: Column,
    payload_bytes: Column,
    date: str,
) -> Column:
    """Build the WARC and HTTP headers that precede a record's payload.

    `page` and `original_page` are structs with `page_id` and `uri`. `original_page` is the page that
    a revisit refers to, and is null for a response.
    """
    is_revisit = original_page.isNotNull()
    http_header = concat(
        lit(_HTTP_HEADER_PREFIX),
        payload_bytes.cast("string"),
        lit(_BLANK_LINE.decode()),
    )
    fields = {
        "WARC-Type": when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": lit(date),
        "WARC-Target-URI": page["uri"],
        PAGE_ID: page["page_id"],
        "WARC-Payload-Digest": concat(lit("sha1:"), digest),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(original_page, digest, date)),
        "WARC-Refers-To-Target-URI": original_page["uri"],
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(payload_bytes),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_header)


def assemble_record(header: Column, payload: Column) -> Column:
    """Serialize `header` and `payload` into a complete binary record."""
    return concat(header.cast("binary"), payload, lit(_BLANK_LINE))


def split_record(record: bytes) -> tuple[bytes, bytes]:
    """Split a record into its WARC header fields and payload, discarding the HTTP header."""
    if not (record.startswith(b"WARC/1.") and record.endswith(_BLANK_LINE)):
        raise ValueError(f"Not a WARC record: {record[:40]!r}")
    fields, _, payload = record.split(_BLANK_LINE, 2)
    return fields, payload.removesuffix(_BLANK_LINE)


def extract_field(fields: Column, name: str) -> Column:
    """Return the value of the WARC header field `name`, or null if it is missing."""
    return get(extract_matches(fields, rf"\r\n{name}: ([^\r]*)", 1), 0)


def _record_id(page: Column, digest: Column, date: str) -> Column:
    """Build a deterministic, name-based UUID so a revisit can reference a response before it is written."""
    name_hash = md5(concat_ws(" ", page["page_id"], page["uri"], digest, lit(date)))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
