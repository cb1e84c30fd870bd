"""Stages of the corpus preparation on documents whose ids are missing or repeated.

All texts and credentials here are made up for the tests.
"""

import corpus_pipeline


def test_secrets_are_masked_whatever_the_ids(spark):
    rows = [(None, "password = abcdefgh1", "a", "x"), (1, "one token: ijklmnop2 end", "b", "x"), (1, "another text, then secret=qrstuvwx3", "c", "x"),
            (2, None, "d", "x"), (3, "nothing", "e", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, spans string")
    got = corpus_pipeline.mask_secrets(spark, docs, "")
    assert got.columns == docs.columns
    want = [(None, "[secret]", "a", "x"), (1, "one [secret] end", "b", "x"), (1, "another text, then [secret]", "c", "x"), *rows[3:]]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    long, other, third = (" ".join(f"{w}{i}" for i in range(40)) for w in "abc")
    rows = [(5, long, "s"), (5, long, "s"), (7, long + " more", "s"), (8, other, "s"), (8, third, "s"), (9, third, "s"), (None, other, "s"), (10, None, "s"), (11, "", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([rows[0], rows[3], rows[4], rows[7], rows[8]], key=str)
