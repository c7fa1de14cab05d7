"""Schemas for articles at each pipeline stage and for the input tables."""

#: Dimension of the embeddings written by enrichment.
EMBEDDING_DIM = 1536

#: Dimension of the external model's embeddings and of the learned embeddings.
SEARCH_DIM = 64

#: Maximum value lengths, in code points, accepted by the article table.
LENGTH_LIMITS = {"title": 200, "writer": 255, "category": 50, "url": 200}

#: The fields of a record in the landing and archive zones.
RECORD_FIELDS = ("title", "write_date", "category", "content", "keywords", "url")
RECORD_SCHEMA = "title string, write_date string, category string, content string, keywords array<string>, url string"

#: The fields of a search document, excluding its key.
DOCUMENT_FIELDS = (
    "title",
    "writer",
    "write_date",
    "category",
    "content",
    "url",
    "keywords",
)
DOCUMENT_SCHEMA = (
    "doc_key string, title string, writer string, write_date string, category string, content string, "
    "url string, keywords array<string>"
)

ARTICLE_SCHEMA = (
    "id bigint, title string, writer string, write_date timestamp_ntz, category string, content string, "
    "url string, keywords array<string>, embedding array<float>, updated_at timestamp_ntz"
)

#: A topic message: a JSON payload with its source, partition, offset and timestamp.
MESSAGE_SCHEMA = (
    "message_id bigint, source_name string, topic_partition int, topic_offset bigint, sent_at timestamp_ntz, "
    "payload string"
)

REJECTED_MESSAGE_SCHEMA = "message_id bigint, source_name string, topic_partition int, topic_offset bigint, reason string, payload string"

#: A term's frequency in one document field, plus the document metadata needed for scoring and filtering.
POSTING_SCHEMA = "doc_key string, field_name string, term string, tf bigint, length int, category string, news_day date"

REPORT_SCHEMA = "file_day date, section string, place int, label string, n bigint"

_LINE_SCHEMA = "line_id bigint, file_day date, line_text string"

#: Schemas of the tables in a dataset directory. The first column of each is its primary key.
INPUT_SCHEMAS = {
    "publishers": (
        "source_name string, host string, publisher_name string, profile string, body_selectors array<string>, "
        "remove_selectors array<string>, paragraph_selectors array<string>, skip_phrases array<string>"
    ),
    "lexicon": "term string, kind string, category string, weight int",
    "search_requests": (
        "request_id bigint, query_text string, keyword_fragment string, query_vector array<float>, "
        "viewed_url string, category string, date_from date, date_to date"
    ),
    "feed_polls": "poll_id bigint, source_name string, feed_url string, polled_at timestamp_ntz, feed_xml string",
    "page_fetches": (
        "fetch_id bigint, source_name string, url string, fetched_at timestamp_ntz, http_status int, "
        "fetch_error string, html string"
    ),
    "topic_messages": MESSAGE_SCHEMA,
    "articles": ARTICLE_SCHEMA,
    "search_docs": DOCUMENT_SCHEMA,
    "landing_lines": _LINE_SCHEMA,
    "archive_lines": _LINE_SCHEMA,
    "legacy_files": "file_path string, file_text string",
    "model_replies": "reply_id bigint, article_id bigint, task string, replied_at timestamp_ntz, reply_text string",
    "model_calls": (
        "call_id bigint, called_at timestamp_ntz, content_md5 string, category_reply string, keywords_reply string, "
        "embedding array<float>, call_error string"
    ),
}
