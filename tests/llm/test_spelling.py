import random
import re
from collections import Counter

import pytest

from landfall.llm.spelling import spelling_variants
from tests.llm.rows import documents_frame, odd_documents


def near(a, b):
    """Whether one letter inserted, deleted or replaced turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def by_hand(rows):
    lower = lambda run: "".join(c.lower() if c < "\x7f" else c for c in run)
    counts = Counter(lower(run) for _, text, *_ in rows for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    close, forms = {w: [v for v in counts if near(w, v)] for w in counts}, {}
    for w, others in close.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(forms[w]) if forms[w] else w

    return {w: (forms[w], root(w), n, len(close[w]), counts.get(forms[w])) for w, n in counts.items()}


def variants(spark, rows, **options):
    found = spelling_variants(documents_frame(spark, rows), **options).collect()
    assert len({r.word for r in found}) == len(found)
    return {r.word: tuple(r[1:]) for r in found}


def misspelt(seed, words=1500):
    """Invented words with a few letters, so that many are one edit apart, some written far more often."""
    rng = random.Random(seed)
    spell = lambda: "".join(rng.choices("abeéÉtz×", k=rng.randint(4, 8)))
    vocabulary = [spell() for _ in range(words)]
    vocabulary += [w[:k] + w[k + 1:] for w in vocabulary[:300] for k in [rng.randrange(len(w))]]
    return [(k, " ".join(rng.choices(vocabulary, weights=[1 / (i + 1) for i in range(len(vocabulary))], k=300)), None) for k in range(60)]


@pytest.mark.parametrize("block_words", [4096, 3])
def test_variants_as_found_by_comparing_all_words(spark, block_words):
    rows = misspelt(5)
    expected = by_hand(rows)
    assert sum(form is not None for form, *_ in expected.values()) > 30
    assert variants(spark, rows, block_words=block_words) == expected


def test_odd_texts(spark):
    long = "ab" * 3000
    rows = odd_documents() + [(900 + k, f"{long} {long}c x{long[1:]} Ā{long}€ WORD-word_Word", None) for k in range(3)]
    assert variants(spark, rows) == by_hand(rows)


def test_without_words(spark):
    assert variants(spark, []) == variants(spark, [(1, None, None), (2, "a b", None)]) == {}
