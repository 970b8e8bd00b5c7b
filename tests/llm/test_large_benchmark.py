"""A benchmark that needs several automata."""

import random
from types import SimpleNamespace

import pandas as pd
import pytest

from reelflow.llm import decontamination as D


@pytest.mark.parametrize("held_bytes, groups", [(10**9, 1), (1, 6)])
def test_several_automata_find_what_one_finds(spark, monkeypatch, held_bytes, groups):
    rng, built = random.Random(8), []
    prose = lambda n: " ".join(rng.choices(["ab", "Cd", "é", "f1", "gh", "ij"], k=n)).encode()
    items = [(str(i), prose(rng.choice([0, 3, 13, 40]))) for i in range(30)]
    texts = [prose(60) + b"\n" + rng.choice(items)[1] + b", " + prose(20) for _ in range(58)] + [b"", b" ."]
    batches = [tuple(pd.Series(column) for column in (texts[i : i + 10], [[]] * 10, [[]] * 10)) for i in range(0, 60, 10)]

    def found():
        search = D._search_part(SimpleNamespace(value=items)).func
        return pd.concat(search(iter(batches)), ignore_index=True).to_dict("records")

    want = found()
    assert sum(bool(r["items"]) for r in want) > 30
    monkeypatch.setattr(D, "AUTOMATON_BYTES", 500)
    monkeypatch.setattr(D, "HELD_BYTES", held_bytes)
    blocks = len(D._blocks(items))
    windows = D.Windows
    monkeypatch.setattr(D, "Windows", lambda block: built.append(1) or windows(block))
    assert found() == want
    assert blocks > 2 and len(built) == 1 + groups * blocks
