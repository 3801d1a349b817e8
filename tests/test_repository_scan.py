import os

import pytest
from cwelake.sources.source_tree import read_source_tree


def _files(spark, rows):
    return spark.createDataFrame(rows, "repo string, path string, content binary")


def test_source_tree_edges(spark):
    # Made-up file bytes for the test: CRLF, a lone CR, invalid UTF-8 and skip words.
    rows = [("r", "src/a.c", b"int a;\r\nint b;\rx\xff\xfey"),
            ("r", "releases/latest/b.c", b"x"),
            ("r", "lib/c.C", b"x"),
            ("r", "lib/noext", b"x"),
            ("r", "lib/d.py", b"")]
    out = {r.path: r for r in read_source_tree(_files(spark, rows)).collect()}
    assert set(out) == {"src/a.c", "lib/d.py", "releases/latest/b.c"}
    assert out["src/a.c"].content == "int a;\nint b;\nxy"
    assert out["src/a.c"].line_count == 3
    assert out["lib/d.py"].line_count == 0
    assert out["lib/d.py"].language == "python"
    mining = read_source_tree(_files(spark, rows), skip_words=("test",))
    assert "releases/latest/b.c" not in {r.path for r in mining.collect()}
