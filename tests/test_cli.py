"""The job runner finds jobs by name."""

from __future__ import annotations

import pytest

from cofollow.__main__ import find_job
from cofollow.jobs import graph, streams, text


def test_finds_jobs_by_name():
    assert find_job("who_to_follow") is graph.who_to_follow
    assert find_job("word_count") is text.word_count
    assert find_job("streaming_word_count") is streams.streaming_word_count


@pytest.mark.parametrize("name", ["no_such_job", "read_table", "_source"])
def test_rejects_other_names(name):
    with pytest.raises(SystemExit):
        find_job(name)
