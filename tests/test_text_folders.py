"""Jobs over folders of plain text files."""

from __future__ import annotations

import pytest

from cofollow.jobs.files import recommend_from_index_folder
from cofollow.jobs.text import count_text_files
from tests.conftest import rows_of


@pytest.fixture(params=["plain", ".hidden", "with space"])
def folder(request, tmp_path):
    """A folder whose own name must not matter."""
    made = tmp_path / request.param / "in"
    made.mkdir(parents=True)
    return made


def test_counts_words_of_text_files(spark, tmp_path, folder):
    (folder / "a.txt").write_text("to be or\tnot\n\nto be\n")
    (folder / "b.txt").write_text("Be to")
    (folder / "_partial").write_text("unseen")
    out = str(tmp_path / "out")
    expected = [("Be", 1), ("be", 2), ("not", 1), ("or", 1), ("to", 3)]
    assert rows_of(count_text_files(spark, str(folder), out)) == expected
    assert [r.value for r in spark.read.text(out).collect()] == [f"{w}\t{n}" for w, n in expected]


def test_counts_words_of_one_file(spark, folder):
    (folder / "a.txt").write_text("b a b")
    assert rows_of(count_text_files(spark, str(folder / "a.txt"))) == [("a", 1), ("b", 2)]


def test_recommends_from_an_index_folder(spark, tmp_path, folder):
    # 1 follows 3; 2 follows 3 and 4: they share account 3, and neither follows the other.
    (folder / "deep" / "er").mkdir(parents=True)
    (folder / "_attempt").mkdir()
    (folder / "part-0").write_text("1\t-3\n2\t-3 -4\nbroken line\n")
    (folder / "deep" / "er" / "part-1").write_text("3\t1 2\r4\t2\r\n")
    (folder / "_attempt" / "part-2").write_text("3\t9\nbroken, too\n")
    final, rejected = str(tmp_path / "recs"), str(tmp_path / "rejected")
    got = rows_of(recommend_from_index_folder(spark, str(folder), final, rejected))
    assert got == [(1, 2, 1, 1), (2, 1, 1, 1)]
    assert [r.value for r in spark.read.text(final).collect()] == ["1\t2(1) ", "2\t1(1) "]
    assert [r.value for r in spark.read.parquet(rejected).collect()] == ["broken line"]
