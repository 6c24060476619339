import pytest

from tabkit.llm.encoding import default_tokenizer

# Odd texts made up for the tests: missing, empty, blank, repeated, foreign and very long ones.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "One two THREE four five",
    "One two THREE four five",
    "é日本 don't we'll 'r 'x  \n\n 12three <|endoftext|> end",
    "x" * 30_000,
    "the cat sat on the mat. " * 2_000,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with columns whose names the operators also use."""
    rows = [(k, text, "s", True, k) for k, text in enumerate(ODD_TEXTS)] + [(3, "one", "s", True, 3), (None, "lone", "s", None, 4)]
    return spark.createDataFrame(rows, "doc_id long, text string, bits string, kept boolean, n_tokens long")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def tokenizer():
    return default_tokenizer()
