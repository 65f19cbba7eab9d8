import tempfile

import pytest

from ridgeline.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", 8, extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="ridgeline-test-")})
    yield session


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, empty and very long texts, repeated rows and ids, and
    columns whose names operators use themselves."""
    long = " ".join(f"w{i}" for i in range(30_000))
    base = " ".join(f"word{i}" for i in range(60))
    rows = [(1, base, "en", "a1"), (2, base + " more", "en", "a1"), (2, base + " more", "en", "a1"), (3, None, None, None),
            (4, "", "en", "a2"), (5, " \n\t ", "de", ""), (6, long, "de", "b"), (7, "one two", "fr", "b"), (8, "one two", "fr", "b"),
            (None, base, "en", "a1"), (9, "Mail ann.lee@mail.example.com or +1 (017) 555-7713.", "en", "a2"),
            (10, "日本語 🎉 ▁x", None, "a2"), (1, "another text with the id of the first one", "en", "a1")]
    more = [(*r, len(r[1] or ""), "x", "x", "x") for r in rows]
    return spark.createDataFrame(more, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "node string, quality string, epoch string")
