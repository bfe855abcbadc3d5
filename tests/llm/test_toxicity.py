import numpy as np

from fleetpulse.llm import toxicity


def texts(count, seed):
    """Invented chat lines; those labelled 1 hold a made-up insult."""
    rng = np.random.default_rng(seed)
    words = ["the", "green", "river", "runs", "under", "old", "bridges", "Zürich", "today,", "we", "saw", "it"]
    rows = []
    for i in range(count):
        line, toxic = rng.choice(words, 12).tolist(), int(i % 5 == 0)
        if toxic:
            line[3] = str(rng.choice(["grobnik", "schmolt"])) + str(rng.choice(["", "", "en", "."]))
        rows.append((i, " ".join(line), toxic))
    return rows


def test_restores_disguised_insults_and_leaves_clean_texts(spark):
    rows = texts(900, 1)
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(frame, frame)
    assert {"grobnik", "schmolt"} <= set(model.terms)
    disguised = ["you gr0bn1k", "g r o b n i k", "what a GROBNIIIIK!", "s.c.h.m.o.l.t", "$chm0lt***", "grobniks"]
    clean = ["the river runs", "", None, " ", "room 1010, 3rd floor", "a b c d e f", "www.green-river.example", "bridges!!!"]
    held_out = texts(200, 2)
    cases = [(x, 1) for x in disguised] + [(x, 0) for x in clean] + [r[1:] for r in held_out]
    cases.append(("green " * 50_000 + "grobnik", 1))
    cases = spark.createDataFrame([(i, *c) for i, c in enumerate(cases)], "score long, text string, toxic int")
    scored = toxicity.with_scores(cases.withColumnRenamed("score", "doc_id"), model).collect()
    assert len(scored) == cases.count()
    for row in scored:
        assert 0 <= row.score <= 1 and (row.score >= 0.3) == row.toxic, row


def test_restores_doubled_letters_and_words_of_signs(spark):
    # Invented chat lines with made-up insults; "blottag" is an ordinary word in them.
    swap = {"grobnik": "blotag", "schmolt": "tashles"}
    rows = []
    for i, text, toxic in texts(900, 4):
        for a, b in swap.items():
            text = text.replace(a, b)
        rows.append((i, text + ("" if toxic else " balloon") + (" blottag" if i % 5 == 1 else ""), toxic))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(frame, frame)
    toxic = ["you bblotag", "blootag", "such a 8|07@9", "ttashles", "tasshles", "+@$#|€$", "blotagg"]
    clean = ["blottag", "balloon", "the green hills", "$17", "#1", "+49-170", "1010", "***", "17€", "look, a little book of poodles"]
    cases = spark.createDataFrame([(x, int(x in toxic)) for x in toxic + clean], "text string, toxic int")
    for row in toxicity.with_scores(cases.withColumn("written", cases.text), model).collect():
        assert (row.score >= 0.3) == row.toxic, row


def test_filter_keeps_columns_and_works_without_labels(spark):
    rows = texts(400, 3)
    documents = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    kept = toxicity.without_toxic(documents, labels)
    assert kept.columns == documents.columns and kept.count() == sum(1 - y for *_, y in rows)
    assert toxicity.without_toxic(documents, labels.limit(0)).count() == len(rows)
    assert toxicity.without_toxic(documents.limit(0), labels).count() == 0
