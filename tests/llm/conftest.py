import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def texts() -> list:
    """Made-up texts: nulls, blanks, repeats, near copies, odd characters and a very long one."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    long = [" ".join(rng.choices(words, k=120)) for _ in range(12)]
    near = [t.replace(" ", "  ", 1) for t in long[:4]] + [t + " end" for t in long[4:8]]
    odd = [None, "", " ", "\t\n", "one", "One", "é ▁ 漢字 😀\x00 x", "a　b\xa0c", "<|endoftext|> </s>", "y" * 3000]
    return long + near + odd + [None, "", "one", long[0], long[0]] + [" ".join(rng.choices(words, k=30_000))]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts under descending ids, two of which repeat; sources include null."""
    rows = [(1000 - 7 * i, t, None, [None, "a", "b", "c"][i % 4], None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
