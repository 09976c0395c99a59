import pytest

# Made-up rows: nulls, empty, blank and repeated texts, ties, a repeated row and a clashing name.
WORDS = "in one old house by the sea there lived a man who kept seven grey cats and a parrot".split()
LONG = " ".join(f"{WORDS[i % len(WORDS)]}{i // 7}" for i in range(3000))
TEXTS = {
    1: " ".join(WORDS),
    2: " \t" + "  ".join(WORDS) + "\n",
    3: " ".join(WORDS).upper(),
    4: None,
    5: "",
    6: " \n\t ",
    7: LONG,
    8: LONG + " changed",
    9: "one two",
    10: "One  two",
    11: "x" * 5000,
    12: "日本語 😀 é ü",
    13: "A shared footer line, all rights\nfirst",
    14: "second\n  a SHARED footer line, all rights\t\na shared footer line, all rights",
    15: "a shared footer line, all rights",
}


@pytest.fixture()
def docs(spark):
    rows = [(i, text, "en", i) for i, text in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score bigint")


@pytest.fixture()
def no_docs(docs):
    return docs.filter("false")
