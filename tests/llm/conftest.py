import random

import pytest


@pytest.fixture(scope="session")
def make_text():
    """Texts of made-up words, repeatable by seed."""
    def make(seed: int, words: int, vocabulary: int = 400) -> str:
        rng = random.Random(seed)
        return " ".join("w" + format(int(vocabulary * rng.random() ** 2), "x") for _ in range(words))
    return make
