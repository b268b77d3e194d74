import random

import pyarrow as pa
import pytest

from fadeline.llm.lexicon import Lexicon


@pytest.mark.parametrize("n_known", [0, 1, 40, 3000])
def test_ranks_are_exact_for_similar_words(n_known):
    rng = random.Random(1)
    words = {"".join(rng.choices("ab\0\1é", k=rng.randrange(12))) for _ in range(8000)}
    words = sorted(words | {f"the-same-{n}-at-both-ends" for n in range(300)})
    rng.shuffle(words)
    ranks = {word: rank for rank, word in enumerate(words[:n_known])}
    lexicon = Lexicon(pa.array(list(ranks), pa.string()))
    for tokens in (
        pa.array(words * 2)[3:],
        pa.array(["", ""]),
        pa.array([], pa.string()),
    ):
        assert list(lexicon.ranks(tokens)) == [
            ranks.get(word, -1) for word in tokens.to_pylist()
        ]
