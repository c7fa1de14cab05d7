"""A ``ModelClient`` for services with the widespread ``chat/completions`` and ``embeddings`` endpoints."""

import json
import os
from collections.abc import Callable, Sequence
from typing import Any

from newsloom.sources.http import http_session, post, with_retries

#: The environment variable from which each executor takes the service's key, so that it is in no plan or log.
API_KEY_ENV_VAR = "NEWSLOOM_MODEL_KEY"


class ModelServiceClient:
    """Asks the service at ``url`` about one text at a time. ``HostedModel`` makes one per task."""

    def __init__(
        self,
        url: str,
        chat_model: str,
        embedding_model: str,
        connect: Callable[[], Any] = http_session,
    ):
        self.url = url.rstrip("/")
        self.chat_model = chat_model
        self.embedding_model = embedding_model
        self._session = connect()
        self._headers = {"Content-Type": "application/json"}
        if key := os.environ.get(API_KEY_ENV_VAR):
            self._headers["Authorization"] = f"Bearer {key}"

    def category(self, text: str, labels: Sequence[str]) -> str:
        return self._chat(
            f"Which of these labels fits the article best: {', '.join(labels)}? Give only that.",
            text,
        )

    def keywords(self, text: str, count: int) -> str:
        question = f"Which {count} specific terms sum the article up? Give only them, in its language, with commas."
        return self._chat(question, text)

    def embedding(self, text: str) -> Sequence[float]:
        return self._call("embeddings", model=self.embedding_model, input=text)["data"][
            0
        ]["embedding"]

    def _chat(self, question: str, text: str) -> str:
        turns = [
            {"role": "system", "content": question},
            {"role": "user", "content": text},
        ]
        reply = self._call(
            "chat/completions", model=self.chat_model, messages=turns, temperature=0
        )
        return reply["choices"][0]["message"]["content"]

    def _call(self, endpoint: str, **fields: Any) -> Any:
        return with_retries(
            post,
            self._session,
            f"{self.url}/{endpoint}",
            json.dumps(fields).encode(),
            self._headers,
        )
