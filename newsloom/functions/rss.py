"""Parse items from RSS documents.

``from_xml`` cannot select the first of repeated child elements or validate a whole document, and ``xpath`` fails the
job on malformed XML, so this module runs the standard library's XML parser over Arrow batches. It parses incrementally
and retains only the extracted fields of completed items, so a large feed's full tree is never held in memory.
"""

from array import array
from collections.abc import Iterator
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from newsloom.functions.columns import ColumnOrName
from newsloom.functions.slices import sliced_udf
from newsloom.functions.text import WHITE_SPACE

#: Maps each output field to its source child elements, in order of preference.
_FIELD_ELEMENTS = {
    "link": ("link",),
    "title": ("title",),
    "author": ("author", "dc:creator"),
    "published": ("pubDate",),
}

_BYTES_PER_STEP = 32 * 1024


def parse_feed_items(feed_xml: ColumnOrName) -> Column:
    """Parse a feed into an array of ``(link, title, author, published, repeated)`` structs in document order.

    The array is empty unless the input is well-formed RSS. ``repeated`` flags items whose link duplicates that of an
    earlier item in the same document.
    """
    fields = ", ".join(f"{field}: string" for field in _FIELD_ELEMENTS)
    return sliced_udf(_parse_feeds, f"array<struct<{fields}, repeated: boolean>>")(
        feed_xml
    )


def _parse_feeds(documents: pa.Array) -> pa.Array:
    builders = [_StringArrayBuilder() for _ in _FIELD_ELEMENTS]
    duplicate_flags = bytearray()
    offsets = array("i", [0])
    for document in documents:
        seen_links: set[str | None] = set()
        try:
            for item in _iter_items(document.as_buffer() or b""):
                link, *_ = values = _fields(item)
                for builder, value in zip(builders, values):
                    builder.append(value)
                duplicate_flags.append(link in seen_links)
                seen_links.add(link)
        except expat.ExpatError:
            # Discard all items from a malformed document, including those parsed before the error.
            del duplicate_flags[offsets[-1] :]
            for builder in builders:
                builder.truncate(offsets[-1])
        offsets.append(len(duplicate_flags))
    field_arrays = [builder.finish() for builder in builders]
    flag_array = pa.Array.from_buffers(
        pa.bool_(), len(duplicate_flags), [None, _pack_bitmap(duplicate_flags)]
    )
    items = pa.StructArray.from_arrays(
        [*field_arrays, flag_array], [*_FIELD_ELEMENTS, "repeated"]
    )
    return pa.Array.from_buffers(
        pa.list_(items.type),
        len(documents),
        [None, pa.py_buffer(offsets)],
        children=[items],
    )


class _StringArrayBuilder:
    """Builds an Arrow string array incrementally in a contiguous UTF-8 buffer.

    ``pa.array`` would need all values as Python objects first, and it imports pandas, which doubles worker memory use.
    """

    def __init__(self):
        self.present = bytearray()
        self.ends = array("i", [0])
        self.data = bytearray()

    def append(self, text: str | None) -> None:
        if text:
            self.data += text.encode()
        self.present.append(text is not None)
        self.ends.append(len(self.data))

    def truncate(self, count: int) -> None:
        del self.present[count:], self.data[self.ends[count] :], self.ends[count + 1 :]

    def finish(self) -> pa.Array:
        buffers = [
            _pack_bitmap(self.present),
            pa.py_buffer(self.ends),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.string(), len(self.present), buffers)


def _pack_bitmap(flags: bytearray) -> pa.Buffer:
    return pa.py_buffer(np.packbits(np.frombuffer(flags, np.uint8), bitorder="little"))


def _iter_items(document: pa.Buffer | bytes) -> Iterator[Element]:
    """Yield items from a UTF-8 document as they are parsed. Raises ``ExpatError`` on malformed XML."""
    # With namespace processing disabled, the parser preserves tag names and accepts undeclared prefixes.
    parser = expat.ParserCreate("utf-8")
    tree = TreeBuilder()
    parser.buffer_text = True
    (
        parser.StartElementHandler,
        parser.EndElementHandler,
        parser.CharacterDataHandler,
    ) = (tree.start, tree.end, tree.data)
    document_node = tree.start("document", {})
    data = memoryview(document)
    for start in range(0, len(data), _BYTES_PER_STEP):
        is_final = start + _BYTES_PER_STEP >= len(data)
        parser.Parse(data[start : start + _BYTES_PER_STEP], is_final)
        for root in document_node:
            yield from _drain_completed_items(root, is_final)


def _drain_completed_items(root: Element, is_final: bool) -> Iterator[Element]:
    """Yield completed items and prune parsed elements. Until the final chunk, the last child may be incomplete."""
    for section in root:
        completed = slice(None if is_final or section is not root[-1] else -1)
        if (root.tag, section.tag) == ("rss", "channel"):
            yield from (child for child in section[completed] if child.tag == "item")
        del section[completed]
    del root[:-1]


def _fields(item: Element) -> tuple:
    first_child_by_tag = {child.tag: child for child in reversed(item)}

    def get_child_text(tags: tuple[str, ...]) -> str | None:
        for tag in tags:
            if tag in first_child_by_tag:
                return "".join(first_child_by_tag[tag].itertext()).strip(WHITE_SPACE)
        return None

    return tuple(map(get_child_text, _FIELD_ELEMENTS.values()))
