"""Extract text from the article container of an HTML page.

News pages are not well-formed XML, so no built-in function can parse them. This module only extracts text; building,
filtering and joining paragraphs is left to Spark expressions.
"""

import json
import re
from dataclasses import dataclass
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, to_json

from newsloom.functions.columns import ColumnOrName
from newsloom.functions.slices import sliced_udf
from newsloom.functions.text import WHITE_SPACE

#: HTML elements that never have content.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.I | re.A) for name in ("script", "style")
}
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|!--.*?(?:-->|\Z)|[!?/][^>]*>?)""",
    re.S | re.A,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.A
)
_SELECTOR_PART = re.compile(
    r"""\s*(>)\s*|([.#]?)([\w-]+)|\[([\w:-]+)=(["']?)(.*?)\5\]|.""", re.S
)


def selector_rules(
    body: ColumnOrName, remove: ColumnOrName, blocks: ColumnOrName
) -> Column:
    """Serialize a source's three CSS selector lists into the JSON rules that ``extract_container_text`` expects.

    Supports ``tag``, ``.class``, ``#id``, ``[attr="v"]``, compounds of these, and ``a > b``. Unsupported selectors
    match nothing.
    """
    return to_json(
        array(*(array_compact(selectors) for selectors in (body, remove, blocks)))
    )


def extract_container_text(html: ColumnOrName, rules: ColumnOrName) -> Column:
    """Return ``(selector, pieces, blocks)`` for the article container, or null if no body selector matches.

    ``pieces`` holds the container's trimmed text segments, excluding removed elements. ``blocks`` holds the ``slice``
    arguments into ``pieces`` for each remaining element that matches a block selector.
    """
    schema = "struct<selector: string, pieces: array<string>, blocks: array<struct<start: int, length: int>>>"
    return sliced_udf(_read_pages, schema)(html, rules)


@dataclass
class _Element:
    """An HTML element spanning text segments ``[start, end)``. Selectors match against the features in ``traits``."""

    name: str
    traits: frozenset
    parent: "_Element | None"
    start: int
    end: int | None = None


def _read_pages(pages: pa.Array, rules: pa.Array) -> pa.Array:
    compiled = {
        rule: [list(map(_parse_selector, group)) for group in json.loads(rule)]
        for rule in rules.unique().to_pylist()
    }
    feature_cache: dict[str, frozenset] = {}
    containers = [
        _container(*_scan(page or "", feature_cache), *compiled[rule])
        for page, rule in zip(pages.to_pylist(), rules.to_pylist())
    ]
    block_type = pa.struct([("start", pa.int32()), ("length", pa.int32())])
    fields = [
        ("selector", pa.string()),
        ("pieces", pa.list_(pa.string())),
        ("blocks", pa.list_(block_type)),
    ]
    return pa.array(containers, pa.struct(fields))


def _parse_selector(text: str) -> tuple[str, list[set]]:
    """Return the selector text and its required feature sets, ordered from the target element up to its ancestors."""
    steps: list[set] = [set()]
    for combinator, prefix, name, attribute, _, value in _SELECTOR_PART.findall(
        text.strip()
    ):
        if combinator:
            steps.insert(0, set())
        elif attribute:
            steps[0].add((attribute.lower(), value))
        else:
            steps[0].add({"": name.lower(), ".": f".{name}", "#": ("id", name)}[prefix])
    return text, [step or {""} for step in steps]


def _get_element_features(name: str, attributes: str) -> frozenset:
    values = {
        key.lower(): unescape("".join(value))
        for key, *value in _ATTRIBUTE.findall(attributes)
    }
    return frozenset(
        [
            name,
            *values.items(),
            *(f".{class_name}" for class_name in values.get("class", "").split()),
        ]
    )


def _matches(element: _Element | None, steps: list[set]) -> bool:
    for step in steps:
        if element is None or not step <= element.traits:
            return False
        element = element.parent
    return True


def _scan(
    page: str, feature_cache: dict[str, frozenset]
) -> tuple[list[_Element], list[str]]:
    """Parse HTML into elements in document order and the text segments around tags. Unmatched end tags are ignored."""
    elements = []
    texts = []
    open_elements = []
    open_names = []
    position = 0
    while tag := _MARKUP.search(page, position):
        texts.append(page[position : tag.start()])
        position = tag.end()
        closing, name, attributes = tag.groups()
        if name is None:
            continue
        name = name.lower()
        if closing:
            if name in reversed(open_names):
                while open_names.pop() != name:
                    open_elements.pop().end = len(texts)
                open_elements.pop().end = len(texts)
            continue
        features = feature_cache.get(tag[0]) or feature_cache.setdefault(
            tag[0], _get_element_features(name, attributes)
        )
        element = _Element(
            name, features, open_elements[-1] if open_elements else None, len(texts)
        )
        elements.append(element)
        if name in _VOID_ELEMENTS or attributes[-2:] in ("/", " /", '"/', "'/"):
            element.end = len(texts)
            continue
        open_elements.append(element)
        open_names.append(name)
        if name in _RAW_TEXT_END:
            end = _RAW_TEXT_END[name].search(page, position).start()
            texts.append(page[position:end].replace("&", "&amp;"))
            position = end
    texts.append(page[position:])
    for element in open_elements:
        element.end = len(texts)
    return elements, texts


def _container(
    elements: list[_Element], texts: list[str], body: list, remove: list, blocks: list
) -> tuple | None:
    matches = (
        (text, element)
        for text, steps in body
        for element in elements
        if _matches(element, steps)
    )
    selector, container = next(matches, (None, None))
    if container is None:
        return None
    segments = [
        unescape(text).strip(WHITE_SPACE)
        for text in texts[container.start : container.end]
    ]
    spans, resume_at = [], 1
    for element in elements:
        start, end = element.start - container.start, element.end - container.start
        if not resume_at <= start < len(segments):
            continue
        if any(_matches(element, steps) for _, steps in remove):
            segments[start:end], resume_at = [""] * (end - start), end
        elif any(_matches(element, steps) for _, steps in blocks):
            spans.append((start, end))
    output_offsets = list(accumulate(map(bool, segments), initial=0))
    slices = [
        (output_offsets[start] + 1, output_offsets[end] - output_offsets[start])
        for start, end in spans
    ]
    return selector, [segment for segment in segments if segment], slices
