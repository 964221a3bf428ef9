"""Derived records of a web crawl: linked metadata and plain text for every response.

For each archived response two records are built that refer to it by its
record id: a ``metadata`` record with its headers, digests, title and links as
JSON, and a ``conversion`` record with the plain text of its page. Records are
rows with a header block and a payload; ``record_bytes`` puts them in the
standard archive format and ``parse_record`` reads that back.
"""

from __future__ import annotations

from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

VERSION = "WARC/1.0"
LINE = "\r\n"
HIDDEN = r"(?is)<!--.*?-->|<(script|style|noscript|template|head)\b.*?</\1\s*>"
BREAKS = r"(?i)<(?:/?(?:p|div|li|ul|ol|tr|table|h[1-6]|article|section|nav|footer|header|blockquote|pre)\b[^>]*|br\s*/?)>"
ANY_TAG = r"(?s)</?[a-zA-Z!][^>]*>"
LINK = r"""(?i)<a\b[^>]*?\bhref\s*=\s*["']([^"']*)["']"""


@arrow_udf(StringType())
def unescaped(text: pa.Array) -> pa.Array:
    """Texts with every named or numeric character reference replaced by its sign."""
    return pa.array([None if row is None else unescape(row) for row in text.to_pylist()], pa.string())


def plain_text(html: Column) -> Column:
    """Visible text of a page, one line per block element, white space collapsed and empty lines dropped."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), HIDDEN, " ")
    text = F.regexp_replace(F.regexp_replace(text, r"\s+", " "), BREAKS, "\n")
    text = F.regexp_replace(text, ANY_TAG, "")
    text = unescaped(F.replace(text, F.lit("&nbsp;"), F.lit(" ")))
    return F.trim(F.regexp_replace(text, r"[  ]*\n[  \n]*", "\n"), F.lit(" \n"))


def digest(payload: Column) -> Column:
    """Payload digest as archives write it."""
    return F.concat(F.lit("sha256:"), F.sha2(payload, 256))


def derived_id(record_id: Column, kind: str) -> Column:
    """A stable record id for the record of this kind that is derived from another."""
    name = F.md5(F.concat(F.lit(kind), F.lit(" "), record_id))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def response_digest() -> Column:
    """The digest the response came with, or else that of its payload."""
    return F.coalesce(F.col("payload_digest"), digest(F.encode(F.coalesce("payload", F.lit("")), "UTF-8")))


def derive_records(responses: DataFrame) -> DataFrame:
    """Build the metadata and the conversion record of every response.

    ``responses`` has ``record_id``, ``target_uri``, ``date``, ``http_headers``
    (text, one header a line), ``payload_digest`` and ``payload`` (the page).
    Any of them may be null: the header is then left out, and a null payload
    counts as empty. Responses that share an id each get their records. Returns
    two rows per response: ``refers_to``, ``warc_type``, ``record_id``,
    ``target_uri``, ``date``, ``source_digest``, ``source_headers`` (as they came),
    ``content_type``, ``block_digest`` and ``block``.
    """
    source = F.struct("target_uri", "date", "http_headers", response_digest().alias("payload_digest"))
    page = F.coalesce("payload", F.lit(""))
    metadata = F.to_json(
        F.struct(
            source.alias("source"),
            F.octet_length(page).alias("payload_bytes"),
            F.trim(F.regexp_extract(page, r"(?is)<title[^>]*>(.*?)</title", 1)).alias("title"),
            F.regexp_extract_all(page, F.lit(LINK), F.lit(1)).alias("links"),
        )
    )
    kinds = F.array(
        *(
            F.struct(F.lit(kind).alias("warc_type"), derived_id(F.col("record_id"), kind).alias("record_id"), F.lit(content_type).alias("content_type"), block.alias("block"))
            for kind, content_type, block in (("metadata", "application/json", metadata), ("conversion", "text/plain", plain_text(F.col("payload"))))
        )
    )
    made = responses.select(F.col("record_id").alias("refers_to"), "target_uri", "date", response_digest().alias("source_digest"), F.col("http_headers").alias("source_headers"), F.explode(kinds).alias("made"))
    block = F.encode("made.block", "UTF-8")
    return made.select("refers_to", "made.warc_type", "made.record_id", "target_uri", "date", "source_digest", "source_headers", "made.content_type", digest(block).alias("block_digest"), "made.block")


def record_bytes() -> Column:
    """A derived record in the archive format: version, named headers, an empty line, the block and two line ends.

    The digest and the headers of the response are named headers too, the
    latter as a JSON list of lines. Headers without a value are left out.
    """
    block = F.encode("block", "UTF-8")
    headers = {"WARC-Type": "warc_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to", "WARC-Target-URI": "target_uri", "WARC-Date": "date", "WARC-Block-Digest": "block_digest", "Content-Type": "content_type"}
    lines = [F.concat(F.lit(f"{name}: "), F.col(column).cast("string")) for name, column in headers.items()]
    lines.append(F.concat(F.lit("Source-Payload-Digest: "), "source_digest"))
    lines.append(F.concat(F.lit("Source-HTTP-Headers: "), F.to_json(F.split("source_headers", r"\r?\n"))))
    length = F.concat(F.lit("Content-Length: "), F.length(block).cast("string"))
    head = F.concat_ws(LINE, F.lit(VERSION), *lines, length, F.lit(LINE))
    return F.concat(F.encode(head, "UTF-8"), block, F.encode(F.lit(2 * LINE), "UTF-8"))


def parse_record(record: Column) -> Column:
    """Headers (a map) and block of a record made by ``record_bytes``."""
    text = F.decode(record, "UTF-8")
    end = F.instr(text, 2 * LINE)
    head = F.regexp_replace(F.substring(text, F.lit(1), end - 1), r"^[^\r]*\r\n", "")
    length = F.length(text) - end - 7
    return F.struct(F.str_to_map(head, F.lit(LINE), F.lit(": ")).alias("headers"), F.substring(text, end + 4, length).alias("block"))
