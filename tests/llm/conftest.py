import pytest

#: Made-up documents with odd rows: a null and an empty text, a repeated row, a null id, and columns named like an operator's own.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, place int, row string"


def document(doc_id, text, lang="en"):
    return (doc_id, text, lang, "made up", len(text or ""), "w", 1, "r")


def sentence(seed: int, n: int) -> str:
    """`n` made-up words that differ for each seed."""
    return " ".join(f"w{seed}x{(seed * 7919 + i * i * 31 + i) % 99991}" for i in range(n))


@pytest.fixture(scope="session")
def odd_documents(spark):
    shared = sentence(1, 70)
    rows = [
        document(1, f"Start one. {shared} End."), document(2, f"Another start, {shared}; finish"), document(3, None), document(4, ""),
        document(5, sentence(5, 200)), document(5, sentence(5, 200)), document(None, "a row without id"), document(6, " \n\t "),
        document(7, "Ünï cödé 漢字 \U0001f600 Å T̈ <|endoftext|> it's,  two  spaces"), document(8, "word " * 30_000), document(9, sentence(5, 200)),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
