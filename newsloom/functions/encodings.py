"""Decode feed and page bytes using each document's declared character encoding."""

import codecs
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from newsloom.functions.columns import ColumnOrName

_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF32_LE: "UTF-32",
    codecs.BOM_UTF32_BE: "UTF-32",
    codecs.BOM_UTF8: "UTF-8",
    codecs.BOM_UTF16_LE: "UTF-16",
    codecs.BOM_UTF16_BE: "UTF-16",
}
_XML_DECLARATION = re.compile(rb"""\A<\?xml[^>]*?\sencoding\s*=\s*["']([\w.-]+)""")
_META_CHARSET = re.compile(
    rb"""<meta[^>]*?charset\s*=\s*["']?([\w.-]+)""", re.IGNORECASE
)
_HEADER_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.-]+)""", re.IGNORECASE)

# Sites that declare EUC-KR actually use its superset, CP949. Browsers make the same assumption.
_CODECS = {"EUC-KR": "cp949", "KS_C_5601-1987": "cp949", "UTF-8": "utf-8-sig"}


def _detect_bom_encoding(body: bytes) -> str | None:
    return next(
        (
            encoding
            for bom, encoding in _BYTE_ORDER_MARKS.items()
            if body.startswith(bom)
        ),
        None,
    )


def _detect_declared_encoding(pattern: re.Pattern, body: bytes) -> str:
    match = pattern.search(body)
    return match[1].decode().upper() if match else "UTF-8"


def decode_page(body: bytes, content_type: str) -> str:
    """Decode HTML using, in order of precedence, its BOM, the Content-Type charset, its ``meta`` tag or UTF-8."""
    match = _HEADER_CHARSET.search(content_type)
    encoding = _detect_bom_encoding(body) or (
        match[1].upper() if match else _detect_declared_encoding(_META_CHARSET, body)
    )
    try:
        return body.decode(_CODECS.get(encoding, encoding), errors="replace")
    except (LookupError, UnicodeError):
        return body.decode(errors="replace")


def _decode_feed(body: bytes | None) -> tuple[str | None, bytes | None]:
    if body is None:
        return None, None
    encoding = _detect_bom_encoding(body) or _detect_declared_encoding(
        _XML_DECLARATION, body
    )
    try:
        return encoding, body.decode(_CODECS.get(encoding, encoding)).encode()
    except (LookupError, UnicodeError):
        return encoding, None


def decode_feed(body: ColumnOrName) -> Column:
    """Decode a feed into ``(encoding, feed_xml)`` using its BOM, falling back to the XML declaration, then UTF-8.

    Both fields are null for null input. ``feed_xml`` is null if decoding fails.
    """

    def decode(bodies: pa.Array) -> pa.Array:
        result_type = pa.struct([("encoding", pa.string()), ("feed_xml", pa.string())])
        return pa.array(
            [_decode_feed(raw_bytes) for raw_bytes in bodies.to_pylist()], result_type
        )

    return arrow_udf(decode, "encoding string, feed_xml string")(body)
