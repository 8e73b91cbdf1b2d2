"""Small made-up tables with odd rows, shared by the tests."""

from __future__ import annotations

import random

WORDS = "the of river stone quiet market ärger niño forêt seven lamp window bread winter coat paper".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


def odd_documents(seed: int = 3, rows: int = 120) -> list[tuple]:
    """(doc_id, text, source): shared lines and passages, copies, nulls, blanks, ties and one very long text."""
    rng = random.Random(seed)
    shared = [sentence(rng, 12) for _ in range(6)]
    out = []
    for doc_id in range(rows):
        lines = [rng.choice(shared) if rng.random() < 0.4 else sentence(rng, rng.randint(0, 40)) for _ in range(rng.randint(1, 6))]
        lines = [rng.choice([line, f" \t{line.upper()}\r"]) if rng.random() < 0.2 else line for line in lines]
        out.append((doc_id, "\n".join(lines), rng.choice(["a", "b", "b", "b", "c", None])))
    out += [(rows, None, "a"), (rows + 1, "", None), (rows + 2, "\n\n \n", "b"), (rows + 3, "one", "c"), (rows + 4, "ÉÀ ÉÀ\x00#", "c")]
    out += [(rows + 5, sentence(rng, 30_000), "a"), (rows + 6, out[1][1], "b"), (rows + 7, out[1][1], "b")]
    out += [(None, out[2][1], "a"), out[4], out[4]]  # a null id, and a row three times
    return out


def documents_frame(spark, rows: list[tuple]):
    """The rows as a table with further columns whose names the operators use themselves."""
    clashing = [(*row, "x", 1, None) for row in rows]
    return spark.createDataFrame(clashing, "doc_id bigint, text string, source string, size string, n_lines int, id string")
