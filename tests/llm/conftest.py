import os
import random

import pytest

WORDS = ("the of and in to river stone maple winter garden copper silver window engine paper "
         "market signal harbour violin meadow").split()


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes documents of texts; ids count from 0, and extra columns clash."""
    def make(texts):
        return spark.createDataFrame(
            [(i, t, "x", "y", 1, 2.0, "z") for i, t in enumerate(texts)],
            "doc_id long, text string, id string, label string, n long, score double, spans string")
    return make


@pytest.fixture(scope="session")
def prose():
    """A function that makes invented text of so many words from a seed."""
    def make(seed, words):
        pick = random.Random(seed)
        return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(words))
    return make


@pytest.fixture(scope="session")
def odd_texts(prose):
    return [None, "", " ", "\n \t", "word", "ABC abc", "é ß 漢字 \u00a0x", "a  b   c ", "\0 \0",
            prose(1, 30_000), prose(2, 12), prose(2, 12), "x" * 3000, "!" * 700, "a\n b\n\n c"]


@pytest.fixture(scope="session")
def tokenizers_folder():
    return os.environ["TOKENIZER_DIR"]
