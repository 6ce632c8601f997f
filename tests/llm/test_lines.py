from tagpulse.llm import lines


def test_recurring_templates_stay_in_one_document(spark, tmp_path):
    # made-up boilerplate with changing fields
    rows = [(i, f"{' '.join('abcdefgh'[i] * k for k in range(1, 7))}\nPage {i} of 20\nok\n"
                f"posted on our website by {'ann bob cat dan eve fay gus hal'.split()[i]} smith , all rights reserved worldwide forever", "x")
            for i in range(8)]
    rows += [(20, None, "x"), (21, "", "x"), (None, "Page 7 of 20", "x"), (22, "1 2 3 4\nbut only two documents say this", "x"),
             (23, "1 2 3 4\nbut only two documents say this\n" + "word " * 100_000, "x"), (24, "5 6 7 8", "x"), (24, "Page 1 of 20", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string")
    got = lines.drop_recurring_lines(docs, f"{tmp_path}/l").collect()
    text = {(r.doc_id, r.line): r.text for r in got}
    assert text[0, "x"] == rows[0][1]
    for i in range(1, 8):
        assert text[i, "x"] == rows[i][1].split("\n")[0]
    assert text[24, "y"] == "" and all(text[d, x] == t for d, t, x in rows[8:-1])
    assert lines.drop_recurring_lines(docs.limit(0), f"{tmp_path}/none").count() == 0


def test_short_lines_and_lines_of_numbers_recur_by_their_text(spark, tmp_path):
    # made-up phone numbers
    rows = [(i, f"own{'abcd'[i]}\nRead more\n555 0100 22\n555 0199 {i}\n\n ") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    text = {r.doc_id: r.text for r in lines.drop_recurring_lines(docs, f"{tmp_path}/l").collect()}
    assert text == {0: rows[0][1]} | {i: f"own{'abcd'[i]}\n555 0199 {i}\n\n " for i in range(1, 4)}


def test_changing_words_are_found_wherever_they_stand(spark, tmp_path):
    names, places = "Ann Bob Cat Dan Eve".split(), "Rome Oslo Bonn Bern Kiev".split()
    # made-up boilerplate: one changing word, two in a short line, and two far apart in a long one
    rows = [(i, f"own{n}\nPosted by {n} in Sports\nSent from {n} to {p} by mail\n"
                f"This story of {n} was first told in our paper by people who live near {p} today")
            for i, (n, p) in enumerate(zip(names, places))]
    rows += [(10, "Posted by hand on every door"), (11, "Sent from here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    text = {r.doc_id: r.text for r in lines.drop_recurring_lines(docs, f"{tmp_path}/l").collect()}
    assert text == dict(rows) | {i: f"own{names[i]}" for i in range(1, 5)}
