"""Answers that break off, come slowly or aren't what they claim; no port is opened, the answers are made up."""

import http.client
import io
import time
import urllib.error
import urllib.request

import pytest

from strata.sources.fetch import fetch_uri

NOTHING = (None, None, None)


class Answer(io.BytesIO):
    """A made-up answer that may be slow or lack its end."""

    def __init__(self, body, status=200, kind="Application/JSON; charset=utf-8", wait=0.0, missing=0):
        super().__init__(body)
        self.status, self.wait, self.length = status, wait, missing
        self.headers = http.client.HTTPMessage()
        self.headers["Content-Type"] = kind

    def read1(self, size=-1):
        time.sleep(self.wait)
        return super().read1(1 if self.wait else size)


@pytest.fixture
def answers(monkeypatch):
    def serve(answer):
        def urlopen(uri, timeout):
            if answer.status >= 400:
                raise urllib.error.HTTPError(uri, answer.status, "made up", answer.headers, answer)
            return answer

        monkeypatch.setattr(urllib.request, "urlopen", urlopen)

    return serve


def test_whole_answers(answers):
    answers(Answer(b' {"a": 1}\n'))
    assert fetch_uri("http://made.up/1", 5) == (200, "application/json", ' {"a": 1}\n')
    answers(Answer(b"\xff", 200))
    assert fetch_uri("https://made.up/1", 5) == (200, "application/json", None)
    answers(Answer(b"gone", 404, "text/HTML"))
    assert fetch_uri("http://made.up/1", 5) == (404, "text/html", "gone")


def test_answers_that_break_off(answers):
    for status in (200, 500):
        answers(Answer(b'{"a"', status, missing=10))
        assert fetch_uri("http://made.up/1", 5) == NOTHING


def test_slow_answer_ends_at_the_deadline(answers):
    answers(Answer(b"x" * 1000, wait=0.2))
    start = time.monotonic()
    assert fetch_uri("http://made.up/1", 0.5) == NOTHING
    assert time.monotonic() - start < 2


@pytest.mark.parametrize(
    "uri, expected",
    [
        ("data:application/json;base64,eyJhIjoxfQ==", (200, "application/json", '{"a":1}')),
        ("data:application/json;base64,eyJhIjoxfQ%3D%3D", (200, "application/json", '{"a":1}')),
        ("DATA:,a%20b+c", (200, "text/plain", "a b+c")),
        ("data:;charset=utf-8,%C3%A9", (200, "text/plain", "é")),
        ("data:text/plain;base64,/w==", (200, "text/plain", None)),
        ("data:application/json;base64,eyJh!!oxfQ", NOTHING),
        ("data:application/json;base64,????", NOTHING),
        ("data:text/plain", NOTHING),
        ("http://[broken", NOTHING),
        ("file:///no/such/file", NOTHING),
        ("ftp://made.up/x", NOTHING),
        ("no scheme", NOTHING),
        ("", NOTHING),
    ],
)
def test_uris(uri, expected):
    assert fetch_uri(uri, 5) == expected
