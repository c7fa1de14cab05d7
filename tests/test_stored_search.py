"""Test stem, n-gram and vector search over a store, and bulk requests for an external search server."""

import json
from collections import Counter
from datetime import datetime
from math import log

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from newsloom.jobs import indexing, searching
from newsloom.jobs.articles import fill_in
from newsloom.jobs.training import load_or_fit_local_model
from newsloom.operators.postings import KOREAN_ENDINGS
from newsloom.plans import search, sql
from newsloom.plans.indexing import SYNC_TIME
from newsloom.plans.scratch import load_store
from newsloom.schemas import DOCUMENT_FIELDS
from newsloom.streaming.ingest import Ingestion
from tests.support import (
    make_article,
    assert_same_rows,
    create_df,
    load,
    message,
    payload,
    records,
    run_sql,
    collect_tuples,
)
from tests.test_enrichment import reference_hash_embedding, words


def reference_stems(word: str) -> set[str]:
    stems = (
        word.removesuffix(suffix) for suffix in KOREAN_ENDINGS if word.endswith(suffix)
    )
    return {word}.union(*(reference_stems(stem) for stem in stems if stem))


def stem_terms(*texts: str | None) -> list[str]:
    return [
        stem
        for text in texts
        for word in words(text or "")
        for stem in reference_stems(word)
    ]


def gram_terms(*texts: str | None) -> list[str]:
    tokens = [word for text in texts for word in words(text or "")]
    return [
        token[start : start + size]
        for token in tokens
        for size in (2, 3)
        for start in range(len(token) - size + 1)
    ]


def matches_filters(request: dict, category: str | None, day: str | None) -> bool:
    return (
        request["category"] in (None, category)
        and (
            request["date_from"] is None
            or day is not None
            and day >= str(request["date_from"])
        )
        and (
            request["date_to"] is None
            or day is not None
            and day <= str(request["date_to"])
        )
    )


def rank_top_ten(scores: dict) -> list[tuple]:
    return list(
        enumerate(sorted(scores, key=lambda key: (-round(scores[key], 9), key))[:10], 1)
    )


def test_stem_and_ngram_search_match_brute_force_bm25(spark, small_data):
    documents, expected = load(small_data, "search_docs"), []
    modes = {
        "stem": (
            stem_terms,
            "query_text",
            lambda doc: [doc["title"], doc["content"], doc["writer"]],
        ),
        "gram": (gram_terms, "keyword_fragment", lambda doc: doc["keywords"] or []),
    }
    for mode, (analyse, query_field, get_texts) in modes.items():
        term_freqs = [Counter(analyse(*get_texts(doc))) for doc in documents]
        doc_freq = Counter(term for tf in term_freqs for term in tf)
        avg_doc_length = np.mean([tf.total() for tf in term_freqs])
        for request in load(small_data, "search_requests"):
            terms, scores = set(analyse(request[query_field])), Counter()
            for doc, tf in zip(documents, term_freqs):
                if matches_filters(
                    request,
                    doc["category"],
                    doc["write_date"] and doc["write_date"][:10],
                ):
                    for term in terms & tf.keys():
                        idf = log(
                            1
                            + (len(documents) - doc_freq[term] + 0.5)
                            / (doc_freq[term] + 0.5)
                        )
                        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
                        scores[doc["doc_key"]] += (
                            idf * 2.2 * tf[term] / (tf[term] + length_norm)
                        )
            expected += [
                (request["request_id"], mode, rank, key, scores[key])
                for rank, key in rank_top_ten(scores)
            ]
    assert len({row[1] for row in expected}) == 2
    assert_same_rows(search.search_stems_and_grams(spark, small_data), expected)


def test_search_matches_base_and_inflected_nouns_and_prunes_buckets(spark, store):
    titles = ["전문가는", "반도체에서는", "디스플레이", "다" * 3000]
    with pytest.raises(LookupError, match="not been built"):
        searching.search_postings(store, create_df(spark, "search_requests", []))
    documents = [
        {"doc_key": title, "title": title, "keywords": [title[:6]]} for title in titles
    ]
    store.documents.replace(create_df(spark, "search_docs", documents))
    indexing.rebuild_postings(store)
    requests = [
        {"request_id": n, "query_text": text}
        for n, text in enumerate(["전문가", "반도체", "디스플레이가"])
    ]
    results_df = searching.search_postings(
        store, create_df(spark, "search_requests", requests), "stem"
    )
    assert_same_rows(
        results_df.select("request_id", "doc_key"), list(enumerate(titles[:3]))
    )

    postings_df = searching.read_postings(
        store, create_df(spark, "term string", [{"term": "도체"}])
    )
    assert collect_tuples(postings_df.select("doc_key")) == [("반도체에서는",)]
    scanned_buckets, all_buckets = (
        {path.split("/")[-2] for path in df.inputFiles()}
        for df in (postings_df, store.postings.read())
    )
    assert len(scanned_buckets) == 1 and len(all_buckets) > 10


def test_repartition_by_size_limits_documents_per_partition(spark):
    doc_count = 6000 * spark.sparkContext.defaultParallelism
    documents_df = spark.range(doc_count).selectExpr(
        "string(id) AS doc_key", "repeat('word ', 200) AS content"
    )
    partition_sizes = [
        n
        for _, n in collect_tuples(
            indexing._repartition_by_size(documents_df)
            .groupBy(spark_partition_id())
            .count()
        )
    ]
    assert sum(partition_sizes) == doc_count and max(partition_sizes) < 4500


def test_vector_search_finds_ingested_enriched_and_backfilled_articles(spark, store):
    texts = {
        "filled": "quantum annealing trial",
        "earlier": "cloud outage report",
        "ingested": "robot arm factory",
    }
    rows = [
        make_article(1, url="filled", content=texts["filled"], embedding=[0.0] * 1536),
        make_article(2, url="earlier", content=texts["earlier"]),
        make_article(3, url="earlier", content=texts["ingested"]),
    ]
    store.articles.replace(create_df(spark, "articles", rows))
    model = load_or_fit_local_model(store, create_df(spark, "lexicon", []), width=256)
    topic_message = message(1, payload(url="ingested", content=texts["ingested"]))
    Ingestion(store, model).process(
        create_df(spark, "topic_messages", [topic_message]), "batch-1"
    )
    fill_in(store, model, datetime(2025, 5, 28))
    requests = [
        {"request_id": request_id, "query_text": text}
        for request_id, text in enumerate(texts.values())
    ]

    def run_search() -> list[tuple]:
        return collect_tuples(
            searching.search_vectors(
                store, create_df(spark, "search_requests", requests), width=256
            )
        )

    expected = [
        (0, "text", 1, "filled", False, 1.0),
        (2, "text", 1, "ingested", True, 1.0),
    ]
    assert_same_rows(run_search(), expected)
    assert [
        searching.backfill_hashed_embeddings(store, width=256).count() for _ in range(2)
    ] == [2, 0]
    assert_same_rows(run_search(), [*expected, (1, "text", 1, "earlier", False, 1.0)])
    assert collect_tuples(
        store.articles.read().filter("id = 2").select("embedding")
    ) == [(rows[1]["embedding"],)]


def test_vector_search_after_ingestion_matches_brute_force(spark, small_data):
    rows = records(run_sql(small_data, sql.render_statement("ingest_articles")))
    articles_by_url = {
        row["url"]: row for row in sorted(rows, key=lambda row: -row["id"])
    }

    def embed_text(text: str) -> np.ndarray:
        vector = reference_hash_embedding(text).astype(np.float32).astype(float)
        return vector / (np.linalg.norm(vector) or 1)

    embeddings, expected = (
        np.array([embed_text(row["content"]) for row in articles_by_url.values()]),
        [],
    )
    for request in load(small_data, "search_requests"):
        viewed_row = articles_by_url.get(request["viewed_url"], {})
        for query_type, text, excluded_row in (
            ("text", request["query_text"], None),
            ("viewed", viewed_row.get("content"), viewed_row),
        ):
            scores = {
                row["url"]: float(score)
                for row, score in zip(
                    articles_by_url.values(), embeddings @ embed_text(text or "")
                )
                if score > 1e-6
                and row is not excluded_row
                and matches_filters(
                    request, row["category"], str(row["write_date"])[:10]
                )
            }
            expected += [
                (
                    request["request_id"],
                    query_type,
                    rank,
                    url,
                    articles_by_url[url]["message_id"] is not None,
                    scores[url],
                )
                for rank, url in rank_top_ten(scores)
            ]
    assert len({(row[1], row[4]) for row in expected}) == 4
    assert_same_rows(search.ingest_to_vector_search(spark, small_data), expected)


@pytest.mark.parametrize("job", ["sync", "backfill", "rekey"])
def test_replaying_bulk_requests_produces_expected_documents(
    store, small_data, tmp_path, job
):
    load_store(store, small_data, "articles", "search_docs")
    requests_df = indexing.write_server_requests(
        store, job, "news", 40, SYNC_TIME, str(tmp_path / "out")
    )
    actions, batch_sizes = [], []
    for request_index in range(len(list(tmp_path.glob("out/request=*")))):
        (file,) = tmp_path.glob(f"out/request={request_index}/part-*")
        *raw_lines, trailing_bytes = file.read_bytes().split(b"\n")
        lines = map(json.loads, raw_lines)
        batch = [
            (action, metadata, {} if action == "delete" else next(lines))
            for line in lines
            for action, metadata in line.items()
        ]
        actions, batch_sizes = actions + batch, [*batch_sizes, len(batch)]
        assert trailing_bytes == b""
    delete_flags = [action == "delete" for action, _, _ in actions]
    assert (
        actions
        and set(batch_sizes[:-1]) <= {40}
        and delete_flags == sorted(delete_flags)
    )

    server_docs = {doc["doc_key"]: dict(doc) for doc in load(small_data, "search_docs")}
    for action, metadata, body in actions * 2:
        existing_doc = server_docs.pop(metadata["_id"], {})
        if action != "delete":
            server_docs[metadata["_id"]] = (
                existing_doc | body["doc"] if action == "update" else body
            )
    server_rows = [
        (key, *(doc[field] for field in DOCUMENT_FIELDS))
        for key, doc in server_docs.items()
    ]
    assert_same_rows(
        server_rows,
        run_sql(small_data, sql.render_statement(f"{job}_index")).select(
            ["doc_key", *DOCUMENT_FIELDS]
        ),
    )

    parsed_actions = [
        (action, metadata, body.get("doc_as_upsert", False), body.get("doc", body))
        for action, metadata, body in actions
    ]
    expected = [
        (
            metadata["_id"],
            action,
            metadata["_index"],
            upsert,
            sorted(fields),
            *map(fields.get, DOCUMENT_FIELDS),
        )
        for action, metadata, upsert, fields in parsed_actions
    ]
    assert_same_rows(requests_df, expected)
