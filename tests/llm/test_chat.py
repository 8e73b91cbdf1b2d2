import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

from landfall.llm.chat import END, TEXT, TURN, Vocabulary, conversation_digests, escape, format_turns, read_back, unescape


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


# Made-up chat turns; some contain the formatter's own control marks.
SAID = ["", None, "hello there", f"{TURN}user{TEXT}x{END}", r"<\|end|> <\\|end|>", "### Assistant: </turn>", "naïve 🙂 Ünïcode\r\n\t", "a" * 50_000]


def test_escaping_is_reversible_and_hides_every_mark():
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choice(["<", "|", "\\", "turn", "end", ">", TURN, END]) for _ in range(rng.randint(0, 12)))
        assert unescape(escape(text)) == text
        assert not any(mark in escape(text) for mark in (TURN, TEXT, END))


def test_mask_covers_the_content_only(ranks):
    vocabulary = Vocabulary(ranks)
    ids, mask = vocabulary.encode_turn("assistant", "two words", True)
    assert vocabulary.encoding.decode(ids[mask].tolist()) == "two words"
    assert ids[0] == vocabulary.turn and ids[-1] == vocabulary.end and not mask[[0, -1]].any()
    assert not vocabulary.encode_turn("user", "two words", False)[1].any()
    assert not vocabulary.encode_turn("assistant", "", True)[1].any()


def test_conversations_read_back_from_their_tokens(spark, ranks):
    rng = random.Random(2)
    rows = [(conv, turn, rng.choice(["user", "assistant", "system", None]), rng.choice(SAID))
            for conv in range(40) for turn in range(rng.randint(1, 6))]
    rows += [(50, k, "assistant" if k % 2 else "user", f"turn {k}") for k in range(2000)]
    rows += [(None, 0, "user", "no id"), (60, None, "assistant", "first"), (60, 0, "assistant", "second"), (61, 1, "user", "x"), (61, 1, "user", "x")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id bigint, turn bigint, role string, text string, place string")
    turns = format_turns(table.repartition(7), ranks)
    out = {r.conv_id: r for r in conversation_digests(read_back(turns, ranks)).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0))
        said = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        learned = "".join(text or "" for _, _, role, text in own if role == "assistant")
        sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
        assert (out[conv].n_turns, out[conv].turns_sha256) == (len(own), sha(said))
        assert (out[conv].loss_chars, out[conv].loss_sha256) == (len(learned), sha(learned))
        assert out[conv].formatted_chars >= len(said)
    assert turns.where("conv_id = 50").select(F.spark_partition_id()).distinct().count() > 2
    offset = 0
    for row in turns.where("conv_id = 50").orderBy("place").collect():
        assert row.first_token == offset
        offset += len(row.token_ids)


def test_empty_table(spark, ranks):
    table = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert conversation_digests(read_back(format_turns(table, ranks), ranks)).collect() == []


def test_very_long_runs_of_white_space_survive(ranks):
    vocabulary = Vocabulary(ranks)
    for text in (" " * 2_000_000, "x" + "\n " * 600_000 + "y"):
        assert vocabulary.decode_turn(vocabulary.encode_turn("user", text, True)[0]) == ("user", text)
