"""What the connectors to HTTP services have in common. These functions run inside tasks."""

import time
from collections.abc import Callable, Mapping
from typing import Any, TypeVar

Result = TypeVar("Result")

#: The statuses with which a server asks to be tried again later.
RETRYABLE_STATUSES = (429, 502, 503, 504)

_RETRY_DELAYS_SECONDS = (0.5, 2, 8, 30)
_POST_TIMEOUT_SECONDS = 120


class ServerBusyError(OSError):
    """The server could not take a request now, but may later."""


def http_session() -> Any:
    """A new ``requests`` session. That package is needed only by jobs that go to the network."""
    import requests

    return requests.Session()


def post(session: Any, url: str, body: bytes, headers: Mapping[str, str]) -> Any:
    """Send a request and return its JSON reply."""
    response = session.post(
        url, data=body, headers=headers, timeout=_POST_TIMEOUT_SECONDS
    )
    if response.status_code in RETRYABLE_STATUSES:
        raise ServerBusyError(f"Status {response.status_code}")
    if response.status_code >= 400:
        raise OSError(f"Status {response.status_code}")
    return response.json()


def with_retries(request: Callable[..., Result], *arguments: Any) -> Result:
    """Make a request, and repeat it after ever longer pauses while the server is busy."""
    for pause in _RETRY_DELAYS_SECONDS:
        try:
            return request(*arguments)
        except ServerBusyError:
            time.sleep(pause)
    return request(*arguments)
