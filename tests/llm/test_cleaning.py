"""Which lines of a document fail, on small made-up texts."""

from __future__ import annotations

import pyarrow as pa

from starloom.llm.cleaning import clean_documents, judge_lines

PROSE = "The baker mixed flour with butter and left the dough to rest until the oven was hot enough for bread."


def left(text: str) -> str:
    return judge_lines(pa.array([text]))[1][0].as_py()


def test_notices_fail_short_lines_only():
    article = " ".join([PROSE, "Then a cookie was served.", PROSE, "Readers may subscribe.", PROSE])
    assert left(article) == article
    assert left(PROSE + "\nThis site uses cookies\n") == PROSE + "\n"
    notices = "Copyright 2020, all rights reserved. See our privacy policy and terms of use. " * 4
    assert left(notices) == ""


def test_menus_without_separators_fail():
    assert left("Home About Contact Login\n" + PROSE) == PROSE
    assert left("Garden Tools\nKitchen\nToys and Games\nShoes\n" + PROSE) == PROSE
    assert left("Garden Kitchen Toys Games Shoes Hats Coats Books Music Films Phones Cameras\n" + PROSE) == PROSE


def test_lines_without_closing_punctuation():
    assert left(PROSE + "\nread more here\n12 comments") == PROSE + "\n"
    wrapped = PROSE.replace(" the ", "\nthe ")
    for clean in ("How to Bake Bread\n" + PROSE, "Chapter One\n\nThe Oven\n\n" + PROSE, wrapped, PROSE[:-1]):
        assert left(clean) == clean


def test_texts_made_of_short_lines_stay():
    """A made-up poem, dialogue and recipe without closing marks."""
    poem = "\n".join(["The river takes the evening light", "And carries it beneath the stone", "No bird has ever sung so late",
                      "Nor any walker come alone", "The mill has stopped, the wheel is dry", "Its shadow lies across the reeds"] )
    dialogue = "Where were you all day\nOut by the harbour\nDid you see the boats\nOnly the blue one\nIt leaves tomorrow\nThen we should hurry"
    recipe = PROSE + "\n200 g flour\n2 eggs\nA pinch of salt\nMilk\nButter for the pan\nSugar and lemon juice"
    for text in (poem, dialogue, recipe):
        assert left(text) == text


def test_menus_with_accents_and_menus_alone_fail():
    assert left("Über uns\nÖffnungszeiten\nÄrzte\n" + PROSE) == PROSE
    assert left("Home\nAbout us\nContact\nLogin\nProducts") == ""


def test_table_with_clashing_names_and_no_rows(spark):
    docs = spark.createDataFrame([(1, PROSE * 3, True, "x"), (2, None, None, None)], "doc_id int, text string, kept boolean, n_words string")
    rows = {r.doc_id: r for r in clean_documents(docs).collect()}
    assert rows[1].n_words == len((PROSE * 3).split()) and rows[2].n_words == 0 and not rows[2].kept
    assert clean_documents(docs.limit(0)).collect() == []
    assert clean_documents(spark.createDataFrame([(1, "word " * 900_000)], "doc_id int, text string")).first().n_words == 900_000
