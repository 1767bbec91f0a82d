import os

import pytest




@pytest.fixture(scope="session")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


ODD_SCHEMA = ("doc_id long, text string, lang string, source string, row string, bytes int, size string, "
              "_doc string, _metrics int")


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, empty, long, repeated and tied texts, and clashing column names."""
    words = " ".join(f"w{i % 97}x{i % 89}" for i in range(30_000))
    story = ("The quick brown fox jumps over the lazy dog near the river. It looked back twice before it left. "
             "Nobody in the village had seen it before that cold winter morning.")
    texts = [None, "", " \t\n", "one", story, story, story + " ", words, words + " end", "a b", "é ü 漢字 😀", story]
    rows = [(i, t, "en", "s" if i % 3 else None, "r", 1, None, "d", 2) for i, t in enumerate(texts)]
    rows += [rows[4], (None, story, None, None, None, None, None, None, None), (None,) * 9]
    return spark.createDataFrame(rows, ODD_SCHEMA)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
