import os

import pytest

#: Made-up texts with nulls, ties, repeated rows and odd white space.
WORDS = "harbour lantern copper meadow violin thunder saddle pepper window marble".split()
PROSE = " ".join(WORDS * 3) + ". " + " ".join(reversed(WORDS)) + "."
ODD_ROWS = [
    (1, PROSE, "en"), (2, PROSE, "en"), (3, PROSE + " extra", None), (4, None, "en"), (5, "", None),
    (6, " \n\t\n", "de"), (7, "kurz", "de"), (8, "x" * 70_000, None), (9, "Zeile eins\n" * 9, "de"), (None, "no key", "en"),
    (7, "kurz", "de"), (10, "née à Évian 日本 😀 it's <|endoftext|>  two  spaces \n", "fr"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment["PYTHONPATH"] = root
    # columns whose names clash with those of results
    return spark.createDataFrame([(*row, "mine", 0.5) for row in ODD_ROWS], "doc_id long, text string, lang string, Shard string, score double")
