"""The HTTP transport against a stand-in for the network: retries, and creating the index."""

from __future__ import annotations

import io
import json
import urllib.error

import pytest

from docfold.operators.bulk import HttpTransport


@pytest.fixture
def network(monkeypatch):
    """Answers requests from a list of replies: a status with a text, or an error to raise; keeps what was asked."""
    replies, asked = [], []

    def urlopen(request, timeout):
        asked.append((request.get_method(), request.full_url, request.data))
        reply = replies.pop(0)
        if isinstance(reply, Exception):
            raise reply
        status, text = reply
        if status >= 400:
            raise urllib.error.HTTPError(request.full_url, status, "", {}, io.BytesIO(text.encode()))
        answer = io.BytesIO(text.encode())
        answer.status = status
        return answer

    monkeypatch.setattr("urllib.request.urlopen", urlopen)
    return replies, asked


def test_requests_go_on_after_a_lost_connection(network):
    replies, asked = network
    server = HttpTransport("http://search/", attempts=4, base_delay=0)
    replies += [ConnectionResetError("lost"), (503, "busy"), (429, "slower"), (200, "{}")]
    assert server("lines\n", ["f1"]) == (200, "{}") and asked == [("POST", "http://search/_bulk", b"lines\n")] * 4
    replies += [(400, "bad")]
    assert server("lines\n", ["f1"]) == (400, "bad")  # sending it again would not help
    replies += [ConnectionResetError("lost")] * 4
    assert server("lines\n", ["f1"])[0] == 0
