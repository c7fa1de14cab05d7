"""Pure-Python reference implementation of collection, parsing one page at a time, used to verify the Spark jobs."""

import re
from datetime import datetime
from html.parser import HTMLParser
from xml.dom import expatbuilder
from xml.parsers.expat import ExpatError

import regex

VOID = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}


def strip(text: str) -> str:
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text)


def entries(polls: list[dict]) -> list[dict]:
    def find_children(node, name):
        return [child for child in node.childNodes if child.nodeName == name]

    def get_text(node):
        return (
            node.data
            if node.nodeName in ("#text", "#cdata-section")
            else "".join(map(get_text, node.childNodes))
        )

    def get_field(item, *names):
        matches = [child for name in names for child in find_children(item, name)]
        return strip(get_text(matches[0])) if matches else None

    rows = []
    for poll in polls:
        try:
            document = expatbuilder.parseString(
                poll["feed_xml"] or "", namespaces=False
            )
        except ExpatError:
            continue
        channels = [
            channel
            for rss in find_children(document, "rss")
            for channel in find_children(rss, "channel")
        ]
        for entry_no, item in enumerate(
            (item for channel in channels for item in find_children(channel, "item")), 1
        ):
            fields = {
                "entry_no": entry_no,
                "link": get_field(item, "link"),
                "title": get_field(item, "title"),
                "author": get_field(item, "author", "dc:creator"),
                "published": get_field(item, "pubDate"),
            }
            rows.append(poll | fields)
    return rows


def parse_entry_date(entry: dict, profile: str) -> tuple[str | None, str]:
    text = entry["published"]
    if text is None:
        return (
            datetime(2025, 1, 1).isoformat(" " if profile == "element" else "T"),
            "default",
        )
    try:
        if profile == "element":
            if str(datetime.strptime(text, "%Y-%m-%d %H:%M:%S")) == text:
                return text, "parsed"
        elif re.fullmatch(
            r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(Z|[+-]\d\d:[0-5]\d)?)?", text, re.A
        ):
            return datetime.fromisoformat(text).isoformat(), "parsed"
        elif match := re.fullmatch(
            r"([A-Z][a-z]{2}, )?\d\d? [A-Z][a-z]{2} \d{4} \d\d:\d\d(:\d\d)? (GMT|[+-]\d{4})",
            text,
        ):
            date_format = f"{'%a, ' if match[1] else ''}%d %b %Y %H:%M{':%S' if match[2] else ''} %z"
            return (
                datetime.strptime(
                    text.replace("GMT", "+0000"), date_format
                ).isoformat(),
                "parsed",
            )
    except ValueError:
        pass
    return (
        (str(entry["polled_at"].replace(microsecond=0)), "clock")
        if profile == "element"
        else (None, "rejected")
    )


class HtmlNode:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children = []

    def descendants(self):
        for child in self.children:
            if isinstance(child, HtmlNode):
                yield child
                yield from child.descendants()

    def pieces(self) -> list[str]:
        child_texts = (
            child.pieces() if isinstance(child, HtmlNode) else [strip(child)]
            for child in self.children
        )
        return [text for texts in child_texts for text in texts if text]

    def matches(self, selector: str) -> bool:
        parent_selector, _, target = selector.rpartition(" > ")
        checks = [self.tag == tag.lower() for tag in re.findall(r"^\w+", target)]
        checks += [
            name in self.attributes.get("class", "").split()
            for name in re.findall(r"\.([\w-]+)", target)
        ]
        checks += [
            name == self.attributes.get("id")
            for name in re.findall(r"#([\w-]+)", target)
        ]
        checks += [
            value == self.attributes.get(name)
            for name, value in re.findall(r'\[([\w-]+)="(.*?)"\]', target)
        ]
        return all(checks) and (
            not parent_selector
            or self.parent is not None
            and self.parent.matches(parent_selector)
        )


class HtmlTreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = ("script", "style")
    RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self, html: str):
        super().__init__()
        self.root = self.current = HtmlNode(None, {}, None)
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attributes):
        node = HtmlNode(
            tag, {name: value or "" for name, value in attributes}, self.current
        )
        self.current.children.append(node)
        if tag not in VOID:
            self.current = node

    def handle_endtag(self, tag):
        node = self.current
        while node is not None and node.tag != tag:
            node = node.parent
        self.current = self.current if node is None else node.parent
        self.current.children.append("")

    def handle_comment(self, data):
        self.current.children.append("")

    def handle_data(self, data):
        siblings = self.current.children
        siblings.append(
            siblings.pop() + data
            if siblings and isinstance(siblings[-1], str)
            else data
        )


def find_container(html: str, source: dict) -> tuple[str | None, HtmlNode | None]:
    nodes = list(HtmlTreeBuilder(html).root.descendants())
    for selector in filter(None, source["body_selectors"]):
        for node in nodes:
            if node.matches(selector):
                for element in list(node.descendants()):
                    if any(map(element.matches, source["remove_selectors"])):
                        element.parent.children.remove(element)
                return selector, node
    return None, None


def paragraphs(node: HtmlNode, source: dict) -> list[tuple[str, set[str]]]:
    """Return the paragraphs above the profile's length threshold, each with the skip phrases it matches."""
    phrases = {phrase for phrase in source["skip_phrases"] if phrase is not None}
    if source["profile"] == "element":
        texts = [
            "".join(element.pieces())
            for element in node.descendants()
            if element.tag in ("p", "div")
        ]
        candidates = [
            (
                regex.sub(r"\p{White_Space}+", " ", text),
                {p for p in phrases if p in text.lower()},
            )
            for text in texts
        ]
    else:
        selectors = (
            source["paragraph_selectors"] if source["profile"] == "fallback" else []
        )
        texts = [
            "".join(element.pieces())
            for element in node.descendants()
            if any(map(element.matches, selectors))
        ]
        texts = texts or [
            strip(line) for fragment in node.pieces() for line in fragment.split("\n")
        ]
        candidates = [(text, {p for p in phrases if p in text}) for text in texts]
    return [
        (text, hits)
        for text, hits in candidates
        if len(text) > (10 if source["profile"] == "line" else 20)
    ]


def pages(fetches: list[dict], sources: dict[str, dict]) -> list[dict]:
    rows = []
    for fetch in fetches:
        source = sources.get(fetch["source_name"])
        if (
            source
            and fetch["html"] is not None
            and fetch["http_status"] is not None
            and fetch["http_status"] < 400
        ):
            selector, node = find_container(fetch["html"], source)
            candidates = paragraphs(node, source) if node else []
            body_paragraphs = [text for text, hits in candidates if not hits]
            content = "\n\n".join(body_paragraphs)
            page = {
                "profile": source["profile"],
                "selector": selector,
                "pieces": node.pieces() if node else None,
                "screened": candidates,
                "paragraphs": len(body_paragraphs),
                "content": (
                    content
                    if len(content) >= (50 if source["profile"] == "line" else 100)
                    else None
                ),
            }
            rows.append(fetch | page)
    return rows


def trace_feed_entries(
    polls: list[dict], fetches: list[dict], sources: dict[str, dict]
) -> list[dict]:
    pages_by_id = {page["fetch_id"]: page for page in pages(fetches, sources)}
    sorted_fetches = sorted(fetches, key=lambda fetch: fetch["fetch_id"])
    latest_pages = {
        (f["source_name"], f["url"]): pages_by_id.get(f["fetch_id"])
        for f in sorted_fetches
    }
    rows, seen = [], set()
    for entry in entries(polls):
        source, page = sources.get(entry["source_name"]), latest_pages.get(
            (entry["source_name"], entry["link"])
        )
        write_date = source and parse_entry_date(entry, source["profile"])[0]
        outcome_conditions = {
            "unknown_source": not source,
            "no_link": not entry["link"],
            "repeat": source
            and source["profile"] == "element"
            and (entry["poll_id"], entry["link"]) in seen,
            "no_title": entry["title"] is None,
            "bad_date": write_date is None,
            "no_page": not page,
            "no_container": page and page["selector"] is None,
            "short_body": page and page["content"] is None,
            "sent": True,
        }
        seen.add((entry["poll_id"], entry["link"]))
        row = entry | {
            "outcome": next(
                outcome for outcome, applies in outcome_conditions.items() if applies
            )
        }
        if row["outcome"] == "sent":
            writer = (
                source["publisher_name"] if entry["author"] is None else entry["author"]
            )
            row |= {
                "writer": writer,
                "write_date": write_date,
                "content": page["content"],
                "url": entry["link"],
                "keywords": [],
            }
        rows.append(row)
    return rows
