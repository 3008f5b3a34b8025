import os

import pytest


@pytest.fixture(scope="session")
def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, empty and very long texts, repeated rows and ids, clashing column names."""
    base = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen"
    rows = [
        (1, base, "en", "a"), (1, base, "en", "a"), (2, base.replace(" ", "\t", 3), "en", "b"),
        (3, None, None, None), (4, "", "en", "a"), (5, " \n\t", "en", "a"), (None, base, "en", "a"),
        (None, None, None, "b"), (6, "É é word\nA shared line here\n  a SHARED line here ", "fr", "a"),
        (7, "a shared line here\nshort\nshort", "en", "b"), (8, base + " " + "long " * 50_000, "en", None),
        (9, base.upper() + " x", "en", "c"), (5, "another text under an id in use", "en", "a"),
    ]
    schema = "doc_id long, text string, lang string, source string"
    return spark.createDataFrame([(*r, 1, 2, 3, 4) for r in rows], schema + ", node long, key long, n long, size long")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
