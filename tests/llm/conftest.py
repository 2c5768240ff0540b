import os
import random

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

SYLLABLES = {"en": ["the", "ing", "wh", "and", "er"], "de": ["sch", "ung", "ä", "ein", "ber"]}


def prose(seed, words=120, lang="en"):
    """Invented text for the tests."""
    pick = random.Random(f"{seed}")
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank and very long texts, repeated rows, a null id and columns with clashing names."""
    texts = [None, "", " \t\n", "...", "one", prose(1), prose(1), "x" * 200_000, prose(2, 30_000), "é 漢字 🎉 ß", prose(3, lang="de")]
    rows = [(number, text, "en", "web") for number, text in enumerate(texts)]
    rows += [rows[5], (None, prose(4), None, None)]
    extra = [(*row, 7, "kept", 0.5, 9) for row in rows]
    names = "doc_id long, text string, lang string, source string, n_words int, class string, score double, _found int"
    return spark.createDataFrame(extra, names)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
