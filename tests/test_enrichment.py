"""Tests for token truncation, embeddings, hosted models, morpheme indexing and trained models."""

import hashlib
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
import regex

from newsloom.functions.labels import CATEGORIES
from newsloom.functions.tokens import load_default_vocabulary
from newsloom.functions.vectors import SPARSE_VECTOR, sparse_embedding
from newsloom.jobs import training
from newsloom.jobs.articles import fill_in
from newsloom.operators.classifier import with_learned_category
from newsloom.operators.latent import latent_embedding
from newsloom.operators.postings import python_analyser
from newsloom.plans import enrichment, indexing, sql
from newsloom.sources.dataset import read_table
from newsloom.sources.store import Store
from newsloom.streaming.stages import Enrichment
from tests.support import (
    make_article,
    assert_same_rows,
    create_df,
    load,
    message,
    payload,
    records,
    collect_tuples,
    write_dataset,
)

TEXTS = [
    "",
    " …!? ",
    "a",
    "42 2025 x1",
    "Chip chip CHIP robot",
    "robot chip",
    "the the the chip",
    "the",
    "odd odd chip",
    "cafe\u0301 café ＡＩ７ x²y",
    "🧪" * 40,
    "<|endoftext|> 반도체 " * 30,
    "robot " * 20_000 + "lastword " * 3,
]
LEXICON = [
    ("the", "stop", None, None),
    ("the", "stop", None, None),
    ("the", "cue", "보안", 1),
    ("chip", "cue", "반도체", 1),
    ("chip", "cue", "반도체", 3),
    ("chip", "cue", "AI", 1),
    ("robot", "cue", "로봇", 3),
    ("robot", "cue", None, 5),
    ("a", "cue", "AI", 0),
    ("x1", "cue", "AI", None),
    ("odd", "cue", "unlisted", 5),
    ("café", "other", "AI", 5),
]


def words(text: str) -> list[str]:
    return regex.findall(r"[\p{L}\p{Nd}]+", text.lower())


def reference_hash_embedding(text: str) -> np.ndarray:
    vector = np.zeros(1536)
    for word, count in Counter(words(text)).items():
        digest = hashlib.md5(word.encode()).hexdigest()
        vector[int(digest[:8], 16) % 1536] += count * (-1) ** int(digest[8], 16)
    return vector / (np.linalg.norm(vector) or 1)


@pytest.fixture(scope="module")
def odd_data(spark, tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("odd"),
        articles=[
            make_article(i, content=text, title=["Robot news", "?!"][i % 2])
            for i, text in enumerate(TEXTS)
        ],
        lexicon=[
            dict(zip(("term", "kind", "category", "weight"), row)) for row in LEXICON
        ],
    )


@pytest.fixture(params=["small_data", "odd_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("limit", [7, 5000])
def test_truncates_content_to_token_limit(spark, data, limit):
    vocabulary = load_default_vocabulary()
    expected = []
    for row in load(data, "articles"):
        tokens = vocabulary.encode_ordinary(row["content"])
        text = b"".join(
            map(vocabulary.decode_single_token_bytes, tokens[:limit])
        ).decode(errors="replace")
        expected.append((row["id"], len(tokens), len(tokens) > limit, text))
    assert_same_rows(enrichment.truncate_tokens(spark, data, limit=limit), expected)


def test_hashed_embeddings_match_reference(spark, data):
    content_embeddings = dict(collect_tuples(enrichment.embed_text(spark, data)))
    combined_results = {
        article_id: rest
        for article_id, *rest in collect_tuples(
            enrichment.embed_title_content(spark, data)
        )
    }
    assert (
        len(content_embeddings) == len(combined_results) == len(load(data, "articles"))
    )
    for row in load(data, "articles"):
        content_vec = reference_hash_embedding(row["content"])
        combined_vec = reference_hash_embedding(f"{row['title']}\n{row['content']}")
        assert np.allclose(content_embeddings[row["id"]], content_vec, atol=1e-7)
        assert np.allclose(combined_results[row["id"]][0], combined_vec, atol=1e-7)
        assert combined_results[row["id"]][1] == (
            pytest.approx(content_vec @ combined_vec, abs=1e-12)
            if content_vec.any() and combined_vec.any()
            else None
        )


def test_sparse_embeddings_match_nonzero_reference_values(spark, data):
    for content, entries in collect_tuples(
        read_table(spark, data, "articles").select(
            "content", sparse_embedding("content")
        )
    ):
        assert dict(entries) == pytest.approx(
            {
                i: value
                for i, value in enumerate(reference_hash_embedding(content))
                if value
            }
        )


def test_streaming_enrichment_stores_correct_embedding_per_message(spark, store):
    model = training.load_or_fit_local_model(
        store, create_df(spark, "lexicon", []), embed=sparse_embedding
    )
    job = Enrichment(store, model, SPARSE_VECTOR)
    texts = ["robot robot arm", "chip", "chip", "?!"]
    messages = [
        message(message_id, payload(content=text))
        for message_id, text in enumerate(texts)
    ]
    job.process(create_df(spark, "topic_messages", messages), "batch-1")
    embeddings = dict(
        collect_tuples(job.output.read().select("message_id", "embedding"))
    )
    for message_id, text in enumerate(texts):
        assert dict(embeddings[message_id]) == pytest.approx(
            {
                i: value
                for i, value in enumerate(reference_hash_embedding(text))
                if value
            }
        )


def test_failed_model_call_does_not_affect_other_fields(spark, tmp_path):
    class FakeModelClient:
        """Fake model service client that times out or returns invalid values for specific inputs."""

        def category(self, text, labels):
            return {"plain": f" {labels[0]}\n", "silent": None}.get(text, "no idea")

        def keywords(self, text, count):
            if text == "slow":
                raise TimeoutError
            return f"{len(text.split())}, b,, c, d, e, f"

        def embedding(self, text):
            return ["broken"] if text == "silent" else [0.5, 1]

    texts = {
        "stored": "plain",
        "a": "plain",
        "b": "slow",
        "c": "silent",
        "d": " word" * 6000,
    }
    messages = [
        message(n, payload(name, content=text))
        for n, (name, text) in enumerate([*texts.items(), ("a", "edited")])
    ]
    data_dir = write_dataset(
        tmp_path,
        topic_messages=messages,
        articles=[make_article(1, url="https://news.example/stored")],
    )
    actual = {
        row[0]: row[2:]
        for row in collect_tuples(
            enrichment.enrich_new_articles(spark, data_dir, FakeModelClient)
        )
    }
    assert actual == {
        1: ("AI", ["1", "b", "c", "d", "e"], [0.5, 1], []),
        2: ("기타", [], [0.5, 1], ["keywords: TimeoutError"]),
        3: (
            "기타",
            ["1", "b", "c", "d", "e"],
            [0] * 1536,
            ["category: AttributeError", "embedding: ArrowInvalid"],
        ),
        4: ("기타", ["5000", "b", "c", "d", "e"], [0.5, 1], []),
    }


def test_inflected_words_are_indexed_under_same_stem(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        search_docs=[
            {"doc_key": "d", "title": "로봇이 로봇을 로봇에서 AI는 나이", "writer": ""}
        ],
    )
    term_counts = {
        row["term"]: row["tf"]
        for row in records(indexing.index_morphemes(spark, data_dir))
    }
    assert term_counts == {"로봇": 3} | dict.fromkeys(
        ["로봇이", "로봇을", "로봇에서", "ai는", "ai", "나이", "나"], 1
    )
    initials_analyser = python_analyser(
        lambda: lambda text: (word[0] for word in text.split())
    )
    expected = [
        ("d", "title", "로", 3),
        ("d", "title", "A", 1),
        ("d", "title", "나", 1),
    ]
    assert_same_rows(
        indexing.index_morphemes(spark, data_dir, initials_analyser), expected
    )


def test_classifier_is_accurate_on_held_out_articles(spark, large_data):
    rows = records(enrichment.train_text_classifier(spark, large_data))
    held_out = [row for row in rows if row["held_out"]]
    correct_counts = Counter(
        row["label"] for row in held_out if row["predicted"] == row["label"]
    )
    assert len(rows) == len(load(large_data, "articles"))
    assert all(
        row["predicted"] in CATEGORIES and 0 <= row["confidence"] <= 1 for row in rows
    )
    assert correct_counts.total() >= 0.7 * len(held_out)
    label_counts = Counter(row["label"] for row in held_out)
    expected = [
        (label, n, correct_counts[label], correct_counts[label] / n)
        for label, n in label_counts.items()
    ]
    assert_same_rows(enrichment.classifier_accuracy(spark, large_data), expected)


def test_held_out_articles_do_not_leak_into_training(spark, small_data, tmp_path):
    rows = records(enrichment.train_text_classifier(spark, small_data))
    majority_label = Counter(
        row["label"] for row in rows if not row["held_out"]
    ).most_common(1)[0][0]
    held_out = [row for row in rows if row["held_out"]]
    correct_count = sum(row["predicted"] == row["label"] for row in held_out)
    assert correct_count > sum(row["label"] == majority_label for row in held_out)
    training_rows = [
        row
        for row in load(small_data, "articles")
        if row["write_date"] < enrichment.HOLDOUT_START
    ]
    retrained_df = enrichment.train_text_classifier(
        spark, write_dataset(tmp_path, articles=training_rows)
    )
    assert_same_rows(retrained_df, [row for row in rows if not row["held_out"]])


def test_classifier_without_training_data_predicts_fallback_category(spark, odd_data):
    rows = records(
        enrichment.train_text_classifier(
            spark, odd_data, held_out_from=datetime(2000, 1, 1)
        )
    )
    assert len(rows) == len(TEXTS) and {row["predicted"] for row in rows} == {"기타"}


def test_learned_embeddings_cluster_by_category(spark, small_data):
    rows = load(small_data, "articles")
    embeddings = dict(
        collect_tuples(enrichment.learn_text_embedding(spark, small_data))
    )
    vectors = np.array([embeddings[row["id"]] for row in rows])
    categories = np.array([row["category"] for row in rows])
    is_nonzero = vectors.any(axis=1)
    assert vectors.shape == (len(rows), 64) and is_nonzero.mean() >= 0.98
    assert np.allclose(np.linalg.norm(vectors[is_nonzero], axis=1), 1, atol=1e-3)
    similarities = vectors[is_nonzero] @ vectors[is_nonzero].T - 2 * np.eye(
        is_nonzero.sum()
    )
    assert (
        np.mean(
            categories[is_nonzero][similarities.argmax(axis=1)]
            == categories[is_nonzero]
        )
        >= 0.5
    )


def test_learned_embeddings_cover_large_vocabulary(spark, tmp_path):
    def make_content(article_id: int) -> str:
        return " ".join(
            f"w{(article_id * 50 + offset) % 50_000}" for offset in range(100)
        )

    data_dir = write_dataset(
        tmp_path,
        articles=[
            make_article(n, title="", content=make_content(n)) for n in range(1000)
        ],
    )
    vectors = np.array(
        [
            vector
            for _, vector in collect_tuples(
                enrichment.learn_text_embedding(spark, data_dir)
            )
        ]
    )
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(np.ones(1000), abs=1e-3)


def test_saved_embedding_model_embeds_new_text(spark, odd_data, store):
    model = training.fit_text_vectors(store, read_table(spark, odd_data, "articles"))
    texts_df = create_df(
        spark,
        "text string",
        [{"text": text} for text in ("chip robot", "Robot, chip!", "unheard", None)],
    )
    vectors = np.array(
        [
            row[0]
            for row in collect_tuples(texts_df.select(latent_embedding("text", model)))
        ]
    )
    assert (
        np.linalg.norm(vectors, axis=1) == pytest.approx([1, 1, 0, 0])
        and (vectors[0] == vectors[1]).all()
    )


def test_saved_models_are_reused_across_runs(spark, small_data, store):
    articles_df = read_table(spark, small_data, "articles")
    next_run_store = Store(spark, store.root)
    with pytest.raises(LookupError, match="has not been trained"):
        training.load_classifier(next_run_store)
    predictions_df = training.fit_classifier(
        store, articles_df, enrichment.HOLDOUT_START
    )
    topics = training.fit_topic_centroids(store, articles_df)
    assert np.array_equal(training.load_topics(next_run_store).centres, topics.centres)

    local_model = training.load_or_fit_local_model(
        next_run_store, read_table(spark, small_data, "lexicon")
    )
    enriched_df = with_learned_category(
        local_model, training.load_classifier(next_run_store)
    )(articles_df.select("id", "content"), "id")
    assert_same_rows(
        enriched_df.select("id", "category"), predictions_df.select("id", "predicted")
    )
    assert_same_rows(
        enriched_df.select("id", "keywords"),
        local_model.with_labels(articles_df, "id").select("id", "keywords"),
    )
