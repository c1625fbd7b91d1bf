"""Metadata and plain-text records derived from stored web responses.

Each response gives two WARC records: ``metadata`` with its title, links and
source digest, and ``conversion`` with its text. Both point back to the response
with ``WARC-Refers-To`` and to each other through it.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
from urllib.parse import urljoin
from uuid import NAMESPACE_URL, uuid5

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.batches import prepare_workers

COMMENT = r"<!--.*?(?:-->|\Z)"
# A head need not be closed. It ends before the first text or tag that cannot stand in it.
HEAD = (
    r"<head(?=[\s/>])[^>]*>(?:\s+|" + COMMENT + r"|<(title|script|style|noscript|noframes|template)\b.*?</\1\s*>"
    r"|<(?:base|basefont|bgsound|link|meta|html|head)(?=[\s/>])(?:(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*>)"
    r"|</(?!(?:head|body|html|br)\b)[a-z][^>]*>|<[!?][^>]*>)*+(?:</head\s*>)?"
)
HIDDEN = re.compile(COMMENT + "|" + HEAD + r"|<(script|style|noscript|template)\b.*?(?:</\2\s*>|\Z)", re.I | re.S)
BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|fieldset|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*>", re.I)
TAG = re.compile(r"</?[a-z!?][^>]*>", re.I)
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title\s*>", re.I | re.S)
LINK = re.compile(r"<a\b[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
SPACE = re.compile(r"[^\S\n]+")

# What a stored response may bring along.
SOURCE_COLUMNS = ("record_id", "date", "headers", "payload_digest")
RECORDS = "page_id long, record_type string, record_id string, refers_to string, target_uri string, content_type string, source_digest string, block_digest string, content_length long, record binary"


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def plain_text(page: str) -> str:
    """Visible text of an HTML page, one line per block element."""
    text = html.unescape(TAG.sub("", BREAK.sub("\n", HIDDEN.sub(" ", page))))
    lines = (line.strip() for line in SPACE.sub(" ", text).split("\n"))
    return "\n".join(line for line in lines if line)


def _one_line(text: str) -> str:
    return " ".join(html.unescape(TAG.sub("", text)).split())


def page_fields(url: str, page: str) -> list[tuple[str, str]]:
    """Title and distinct outgoing links of a page, links made absolute."""
    title = TITLE.search(page)
    fields = [("title", _one_line(title[1]))] if title else []
    links = {}
    for parts in LINK.findall(page):
        target = _one_line(next((p for p in parts if p), ""))
        try:
            links.setdefault(urljoin(url, target))
        except ValueError:  # not a URL, such as an unclosed IPv6 host
            links.setdefault(target)
    return fields + [("outlink", link) for link in links]


def warc_record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in [*headers, ("Content-Length", str(len(block)))])
    return b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def header_lines(headers: str | None) -> list[str]:
    """Lines of an HTTP header block, each continued line as one."""
    return [line.strip() for line in re.sub(r"\r?\n[ \t]+", " ", headers or "").split("\n") if line.strip()]


def derived_records(
    page_id: int | None, url: str | None, page: str | None, record_id: str | None, date: str | None, headers: str | None, payload_digest: str | None, default_date: str
) -> list[tuple]:
    """The metadata and the conversion record of one response."""
    target, source = _one_line(url or ""), (page or "").encode("utf-8", "replace")
    response = "".join((record_id or "").split()) or f"<urn:uuid:{uuid5(NAMESPACE_URL, f'response {page_id} {url}')}>"
    date = "".join((date or "").split()) or default_date
    source_digest = "".join((payload_digest or "").split()) or digest(source)
    fields = [("source-payload-digest", source_digest), ("source-length", str(len(source)))]
    fields += [*(("source-header", line) for line in header_lines(headers)), *page_fields(target, page or "")]
    metadata = "".join(f"{name}: {value}\r\n" for name, value in fields).encode("utf-8", "replace")
    rows = []
    for kind, content_type, block in (("metadata", "application/warc-fields", metadata), ("conversion", "text/plain; charset=utf-8", plain_text(page or "").encode("utf-8", "replace"))):
        own_id, block_digest = f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{kind} {response}')}>", digest(block)
        own = [("WARC-Type", kind), ("WARC-Record-ID", own_id), ("WARC-Refers-To", response), ("WARC-Date", date), ("WARC-Block-Digest", block_digest), ("Content-Type", content_type)]
        if target:
            own.insert(3, ("WARC-Target-URI", target))
        rows.append((page_id, kind, own_id, response, url, content_type, source_digest, block_digest, len(block), warc_record(own, block)))
    return rows


def derive_records(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Two rows for each row of ``pages`` (``page_id, url, html``), in the
    columns of ``RECORDS``; ``record`` is the whole WARC record.

    ``pages`` may also have these string columns of the stored response, which are
    carried over: ``record_id`` and ``date`` as in its WARC headers, ``headers``,
    its HTTP header block, and ``payload_digest``. Where one is absent or null, the
    id follows from ``page_id`` and ``url``, so that a rerun gives the same one, the
    date is the argument ``date``, and the digest is that of ``html``. Null pages give an empty text; records of null URLs have no target header.
    """
    prepare_workers(pages.sparkSession)
    names = [field.split()[0] for field in RECORDS.split(", ")]
    source = [F.col(c) if c in pages.columns else F.lit(None).cast("string").alias(c) for c in SOURCE_COLUMNS]

    def derive(frames):
        for frame in frames:
            ids = [None if pd.isna(i) else int(i) for i in frame["page_id"]]
            for lo in range(0, len(frame), 500):
                part = zip(ids[lo : lo + 500], *(frame[c][lo : lo + 500] for c in ("url", "html", *SOURCE_COLUMNS)), strict=True)
                yield pd.DataFrame([row for page in part for row in derived_records(*page, date)], columns=names).astype({"page_id": "Int64"})

    return pages.select("page_id", "url", "html", *source).mapInPandas(derive, RECORDS)
