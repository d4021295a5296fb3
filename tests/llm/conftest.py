import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts with runs of white space, several scripts and special strings."""
    r = random.Random(5)
    parts = ["ab", "the ", " ", "  ", "é", "日本", "\n", ".", ", ", "it's", "1", "\t", "\x01", " <|endoftext|> "]
    return [None, "", " ", "\n\n", "a", "x" * 5000, " " * 3000] + [
        "".join(r.choice(parts) for _ in range(r.randint(1, 200))) for _ in range(150)]
