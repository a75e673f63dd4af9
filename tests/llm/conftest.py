import os
import random

import pytest

# Spark's Python workers import the library from this checkout.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture
def prose():
    """Makes texts of invented words; equal seeds give equal texts."""

    def make(seed, words=120, syllables="ka lo mi re tu sa ne vo"):
        draw = random.Random(seed)
        parts = syllables.split()
        return " ".join("".join(draw.choice(parts) for _ in range(draw.randint(1, 4))) for _ in range(words))

    return make
