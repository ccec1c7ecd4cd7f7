import pytest

#: Made up for the tests: rows with nulls, blanks, ties, repeated rows and columns whose names operators use themselves.
ODD = [
    (1, "One two three four five six seven.", "b", "en"), (2, "One two  three four five six seven.", None, "en"),
    (3, None, "a", None), (4, "", "a", "en"), (5, " \n\t", None, None), (6, "word", "b", "de"), (6, "word", "b", "de"),
    (7, "x" * 50_000 + " y" * 20_000, "a", "en"), (8, "É ß 漢字 🙂 ends here", "é", "fr"), (None, "no id here at all", "a", "en"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(*row, 1, "x", True) for row in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long, component string, kept boolean")
