import random
import re
from collections import Counter, defaultdict
from math import log2

from landfall.llm.disclosure import find_disclosures, masked, passes_luhn, personal_spans, sanitise
from tests.llm.rows import documents_frame, odd_documents, sentence

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def by_pattern(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", *m.span()) for m in re.finditer(EMAIL, text)]
    found += [("ip", *m.span()) for m in re.finditer(IP, text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer(CARD, text) if 16 <= len(digits(m)) <= 19 and passes_luhn(digits(m))]
    return found + [("phone", *m.span()) for m in re.finditer(PHONE, text) if 8 <= len(digits(m)) <= 15]


def test_the_same_spans_as_by_the_plain_patterns():
    rng = random.Random(4)
    # Made-up scraps that look like personal data, run together at random.
    scraps = ["a.b@mail.example", "@", "%x", ".", "-", "+", "1.2.3.4", "256.1.1.1", "007.08.9.255", "4111 1111 1111 1111", "+1 (555) 010-0199",
              " ", "  ", "é", "12", "(", ")", "x@y", ".com", "\n", "4111-1111-1111-1112", "0"]
    for _ in range(20_000):
        text = "".join(rng.choices(scraps, k=rng.randint(1, 9)))
        assert personal_spans(text) == by_pattern(text), text


def test_long_runs_take_no_time():
    for text in ("a" * 2_000_000, "1" * 300_000, "1." * 300_000, "@a" * 300_000, "+1" + " " * 1_000_000, "+" * 1_000_000):
        assert not [s for s in personal_spans(text) if s[0] != "ip"]


def people():
    """Invented people: one name is written near one address only, the other near anything."""
    rng = random.Random(6)
    rows = [(k, f"{sentence(rng, 20)} Zorblatt writes from z.b@mail.example {sentence(rng, 20)} Zorblatt", None) for k in range(6)]
    rows += [(10 + k, f"{sentence(rng, 20)} Common c{k}@mail.example {sentence(rng, 20)}", None) for k in range(20)]
    copied = f"{sentence(rng, 15)} Onlyhere o@mail.example {sentence(rng, 15)}"
    return rows + [(50 + k, copied, None) for k in range(9)] + [(70 + k, f"{sentence(rng, 9)} writes", None) for k in range(9)]


def test_words_that_give_an_address_away_as_counted_by_hand(spark):
    rows = people() + [(None if k is None else k + 1000, *row) for k, *row in odd_documents()]
    spans = {(r.doc_id, r.version): r for r in find_disclosures(documents_frame(spark, rows)).collect()}
    holds, near, contexts = Counter(), Counter(), defaultdict(set)
    word = lambda text: [w for w in re.finditer(r"[^\W_]{3,}", text)]
    for _, text, _ in rows:
        holds.update({w[0].lower() for w in word(text or "")})
        pairs = set()
        for _, start, end in by_pattern(text or ""):
            before, after = [w[0].lower() for w in word(text[:start])][-10:], [w[0].lower() for w in word(text[end:])][:10]
            pairs |= {(text[start:end], w) for w in before + after}
            for w in before + after:
                contexts[text[start:end], w].add(" ".join(before + after))
        near.update(pairs)
    telling = {w for (e, w), n in near.items() if len(contexts[e, w]) >= 3 and log2(holds[w] / n) <= 1}
    assert telling == {"zorblatt", "from"}
    text_of = {k: text for k, text, _ in rows if k is not None}
    for r in spans.values():
        found = {text_of[r.doc_id][s.start:s.end].lower() for s in r.terms} if r.terms else set()
        assert found == (telling if r.doc_id is not None and r.doc_id < 6 and "Zorblatt" in text_of[r.doc_id] else set())


def test_one_row_a_document_and_masked_texts(spark):
    rows = people() + [(None, None, "x"), (1, "", None), (1, "", None)]
    documents = documents_frame(spark, rows)
    assert Counter(r.doc_id for r in find_disclosures(documents).collect()) == Counter(k for k, *_ in rows)
    clean = sanitise(documents)
    assert clean.columns == documents.columns
    texts = [r.text for r in clean.collect()]
    assert len(texts) == len(rows) and texts.count(None) == 1 and texts.count("") == 2
    everything = " ".join(t or "" for t in texts)
    assert "@" not in everything and "Zorblatt" not in everything and "Onlyhere" in everything and "[email]" in everything


def test_masking_overlaps():
    assert masked("call Ann 12345 now", [("generalised", 5, 8), ("card", 9, 14), ("phone", 11, 16)]) == "call [name] [card]ow"
    assert masked("no spans", []) == "no spans"


def test_an_empty_table(spark):
    assert find_disclosures(documents_frame(spark, [])).count() == sanitise(documents_frame(spark, [])).count() == 0
