"""Category labels and parsers for free-text LLM replies."""

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, isnotnull, split, transform, when

from newsloom.functions.columns import ColumnOrName
from newsloom.functions.text import strip

#: Allowed technology categories for an article. The last one means "other".
CATEGORIES = (
    "AI",
    "빅데이터",
    "블록체인",
    "사물인터넷",
    "클라우드",
    "로봇",
    "자율주행",
    "반도체",
    "스타트업",
    "핀테크",
    "보안",
    "메타버스",
    "양자컴퓨팅",
    "AR/VR",
    "기타",
)
FALLBACK_CATEGORY = CATEGORIES[-1]


def clamp_category(label: Column) -> Column:
    """Return the label if it exactly matches one of ``CATEGORIES``, otherwise ``FALLBACK_CATEGORY``."""
    return when(label.isin(*CATEGORIES), label).otherwise(FALLBACK_CATEGORY)


def parse_category_reply(reply: ColumnOrName) -> Column:
    """Parse a model reply into an allowed category label. Returns null if the reply is null."""
    return when(isnotnull(reply), clamp_category(strip(reply)))


def parse_keyword_list(reply: ColumnOrName) -> Column:
    """Split a comma-separated reply into trimmed, non-empty keywords, preserving order and duplicates."""
    return array_remove(transform(split(reply, ","), strip), "")
