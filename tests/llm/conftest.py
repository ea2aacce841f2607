"""Made-up texts for the corpus tests."""

from __future__ import annotations

import random

import pytest

WORDS = ["river", "stone", "Lamp", "été", "über", "run", "7", "x,", "the", "a", "of", "green", "日本"]


def invent(seed: int, n: int) -> str:
    """A made-up text of ``n`` words that no other seed gives."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(400)) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Plain, copied, nearly copied, blank, NULL and long made-up texts, some sharing a passage."""
    passage = invent(1000, 60)
    rows = [(i, invent(i, 20 + 7 * i)) for i in range(20)]
    rows += [(20 + i, invent(5, 55)) for i in range(5)]
    rows += [(30 + i, f"{invent(50 + i, 15)} {passage}\n\n  {invent(70 + i, 9)} ") for i in range(4)]
    rows += [(40, invent(3, 400)), (41, invent(3, 400) + " more"), (42, invent(90, 9_000))]
    rows += [(50, None), (51, ""), (52, " \n\t "), (53, "one"), (54, None), (None, "no id here")]
    return rows + [(1, invent(1, 27))]
