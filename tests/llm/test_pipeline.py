"""The corpus pipeline on a small made-up corpus with one planted case of each kind."""

import random

import corpus_pipeline

FIELDS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_corpus(spark, folder, rows, labels, items, extra=()):
    fields = FIELDS + "".join(f", {name} string" for name in extra)
    documents = [(k, text, "en", "web", len(text or ""), *extra) for k, text in rows]
    spark.createDataFrame(documents, fields).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_out_its_planted_documents_and_leaves_the_clean_ones(spark, scratch):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(3, 9))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    clean = {k: prose(80) for k in range(400)}
    # The insults are invented for the test.
    toxic = {k: prose(60) + " you blorphead! you snargle! you grubwit!" * 3 for k in range(400, 600)}
    passage, shared = prose(20), prose(60)
    planted = {
        1000: clean[5] + " more",  # a near copy
        1001: f"{prose(30)} {passage} {prose(30)}",  # a benchmark passage
        1002: clean[6],  # an exact copy
        1003: None, 1004: "",
        1005: f"{shared}\n{prose(40)}", 1006: f"{shared}\n{prose(45)}",  # a long passage in two documents
    }
    labels = [(k, 1, int(k in toxic)) for k in [*clean, *toxic]]
    write_corpus(spark, scratch, (clean | toxic | planted).items(), labels, [("b1", passage), (None, "x"), ("b2", None)],
                 extra=("score", "n_lines", "bad", "keep", "document"))

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(found) == {*clean, 1005, 1006}
    assert all(r.copies == 1 for r in found.values())
    assert found[1005].text == planted[1005] and found[1006].text == planted[1006].split("\n")[1]
    assert found[1006].n_chars == len(found[1006].text)
    assert (found[0].score, found[0].n_lines, found[0].bad, found[0].document) == ("score", "n_lines", "bad", "document")


def test_near_copies_of_many_lines_go_whole_and_leave_no_scraps(spark, scratch):
    rng = random.Random(10)
    words = ["".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(3, 9))) for _ in range(900)]
    texts = {k: [" ".join(rng.choices(words, k=14)) for _ in range(12)] for k in range(50)}
    copies = {k + 100: [f"{line} more" if n == k % 12 else line for n, line in enumerate(lines)] for k, lines in texts.items()}
    write_corpus(spark, scratch, [(k, "\n".join(lines)) for k, lines in (texts | copies).items()], [], [])
    found = {r.doc_id: r.text for r in corpus_pipeline.run(spark, scratch).collect()}
    assert found == {k: "\n".join(lines) for k, lines in texts.items()}


def test_a_document_loses_all_shared_lines_even_if_they_are_most_of_it(spark, scratch):
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(3, 9))) for _ in range(900)]
    line = lambda: " ".join(rng.choices(words, k=14))
    shared, own, others = [line() for _ in range(6)], [line() for _ in range(4)], [line() for _ in range(4)]
    write_corpus(spark, scratch, [(1, "\n".join(shared + own)), (2, "\n".join(shared + others))], [], [])
    found = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.run(spark, scratch).collect()}
    assert found == {k: (text, len(text)) for k, text in ((1, "\n".join(shared + own)), (2, "\n".join(others)))}


def test_an_empty_corpus_stays_empty(spark, scratch):
    write_corpus(spark, scratch, [], [], [])
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_rows_with_null_or_repeated_ids_are_judged_one_by_one(spark, scratch):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(3, 9))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    # Short lines are never shared lines, so that copies reach the later stages whole.
    short = lambda n: "\n".join(w[:9] for w in rng.choices(words, k=n))
    passage, copied, twin = prose(20), short(80), short(80)
    kept = [(None, prose(70)), (None, prose(70)), (7, prose(70)), (7, prose(70))]
    gone = [(None, f"{prose(30)} {passage} {prose(30)}"), (7, f"{prose(30)} {passage} {prose(30)}")]
    copies = [(None, copied)] * 20 + [(8, twin)] * 20 + [(9, twin)]
    write_corpus(spark, scratch, kept + gone + copies, [], [("b1", passage)])

    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "size", "copies"]
    expected = [*kept, (None, copied), (8, twin)]
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == sorted(expected, key=str)
