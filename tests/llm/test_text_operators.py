"""Language id, toxicity, token files, benchmark templates and main text.  All texts are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from venue_analytics.llm import language_id, main_text, template_match, token_files, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "documents.parquet"))


def test_languages_of_held_out_texts(spark, sf001, documents):
    found = language_id.document_languages(spark, sf001).join(documents, "doc_id").where("held_out AND lang IS NOT NULL")
    right = found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.97


def test_language_of_odd_texts(spark, documents):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?"), (4, "the and of " * 50_000), (5, "½ ² ① Ⅷ")], "id long, text string")
    models = language_id.learn_languages(documents)
    got = {r.id: r.found for r in rows.select("id", language_id.language_of(F.col("text"), models).alias("found")).collect()}
    assert [got[i].lang for i in (1, 2, 3, 5)] == ["und"] * 4 and got[4].lang == "en"
    assert language_id.learn_languages(documents.limit(0)) == {}
    assert rows.select(language_id.language_of(F.col("text"), {}).alias("f")).where("f.lang != 'und'").isEmpty()


def test_smallest_encoding_wins(spark, documents):
    """Against plain calls of the compressor; only sizes as good as equal may go to a more common language."""
    models = language_id.learn_languages(documents)
    rows = documents.where("text IS NOT NULL").select("text", language_id.language_of(F.col("text"), models)["lang"].alias("found")).collect()
    langs, _, compressors = language_id._loaded(models)
    for text, found in rows:
        sizes = [sum(len(c.compress(p)) for p in language_id._pieces(text)) for c in compressors]
        assert found == "und" or sizes[langs.index(found)] <= min(sizes) * 1.01 + 2


@pytest.mark.parametrize("unknown", ["es", "en"])
def test_texts_in_no_learned_language_are_rejected(spark, documents, unknown):
    models = language_id.learn_languages(documents.where(F.col("lang") != unknown))
    long = documents.where("lang IS NOT NULL AND length(text) > 1000").select("lang", "text")
    # Made up: random letters that form no language.
    random = np.random.default_rng(5)
    noise = [("noise", " ".join("".join(random.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(200))) for _ in range(20)]
    found = long.unionByName(spark.createDataFrame(noise, "lang string, text string")).select(
        "lang", language_id.language_of(F.col("text"), models)["accepted"].cast("int").alias("accepted"))
    kept = {r.lang: r.kept for r in found.groupBy("lang").agg(F.avg("accepted").alias("kept")).collect()}
    assert kept.pop("noise") == 0 and kept.pop(unknown) <= 0.05
    assert min(kept.values()) >= 0.97


def test_hidden_words_are_restored(documents):
    model = toxicity.character_model(documents)
    restore = toxicity._restorer(model)
    for hidden, word in (("1d10t", "idiot"), ("i d i o t", "idiot"), ("m0r0n", "moron"), ("idiooot", "idiot"), ("tr4sh", "trash"),
                         ("i,d,i,o,t", "idiot"), ("i/d/i/o/t", "idiot"), ("i  d  i\no\n\nt", "idiot"), ("idioot", "idiot"),
                         ("a s s", "ass"), ("д у р а к", "дурак"), ("s c h e i ß e", "scheiße")):
        assert word in restore(f"the {hidden} of")
    assert restore(None) == set() and restore("") == set()


def test_decoding_finds_the_likeliest_of_all_readings(documents):
    model = toxicity.character_model(documents)

    def readings(chars, last="", text="", cost=0.0):
        if not chars:
            yield cost, text
            return
        char, rest = chars[0], chars[1:]
        options = [(c, toxicity.SWAPPED) for c in toxicity.LOOK_ALIKES.get(char, "")] + [(char, 0.0)] * char.isalpha()
        for letter, more in options:
            yield from readings(rest, char, text + letter, cost + more)
        if not options or (char == last and text):
            yield from readings(rest, char, text, cost + (toxicity.DOUBLED if options else toxicity.PARTED))

    def score(cost, text):
        places = [0, 0, *map(toxicity._place, text), 0]
        return cost + sum(model[places[i - 2], places[i - 1], places[i]] for i in range(2, len(places)))

    for stretch in ("1d10t", "i d i o t", "idiooot", "6116", "s-t-u-p-1-d", "д у р а а к", "!!1", "x", "..."):
        best = max(readings(stretch), key=lambda r: (score(*r), r[1]))
        assert toxicity.decode(stretch, model) == best[1]


def test_toxicity_of_held_out_texts(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    rows = toxicity.document_toxicity(spark, sf001).join(labels, "doc_id").where("held_out AND toxic IS NOT NULL").collect()
    hits = sum(r.toxic == 1 and r.predicted == 1 for r in rows)
    assert hits >= 0.7 * sum(r.toxic for r in rows)
    assert hits >= 0.9 * sum(r.predicted for r in rows)


def test_toxicity_without_labels(documents):
    labels = documents.limit(0).select("doc_id", F.lit(1).alias("toxic"))
    lexicon = toxicity.learn_lexicon(documents, labels, toxicity.character_model(documents))
    assert lexicon == {"": 0.0}
    assert documents.select(toxicity.toxicity(F.col("text"), toxicity.character_model(documents.limit(0)), lexicon).alias(
        "s")).where("s != 0 OR s IS NULL").isEmpty()


def test_token_files_hold_what_the_library_gives(spark, tmp_path):
    from tokenizers import Tokenizer

    texts = [None, "", "one, two. two", "a  b", " lead", "tail ", "x\n\n y\n", "l'été, ª. ½ 中文。", "word " * 60_000, "one, two. two"]
    rows = [(i // 2 if i else None, t, "n", 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, part long")
    model = token_files.read_tokenizer()
    token_files.write_token_files(docs, str(tmp_path / "ids"), tokenizer_json=model, end_id=7)
    got = token_files.token_index(spark, str(tmp_path / "ids"), "tokens").orderBy("start").collect()
    library = Tokenizer.from_str(model)
    want = [(i, library.encode(t or "", add_special_tokens=False).ids + [7]) for i, t, *_ in rows]
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    assert sorted(((r.doc_id, r.tokens) for r in got), key=key) == sorted(want, key=key)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]
    assert [r.doc_id for r in got] == sorted((i for i, _ in want), key=lambda i: (i is not None, i or 0))
    assert "tokens" not in token_files.token_index(spark, str(tmp_path / "ids")).columns


def test_token_files_of_no_documents(spark, tmp_path):
    token_files.write_token_files(spark.createDataFrame([], DOCS), str(tmp_path / "none"), tokenizer_json=token_files.read_tokenizer())
    assert token_files.token_index(spark, str(tmp_path / "none")).isEmpty()


def test_changed_benchmark_questions_are_found(spark):
    item = "Then Anna had 12 apples and gave Ben 3 apples before Anna ate 4 apples with Ben at home"
    same = "intro words. " + item.replace("Anna", "Maria").replace("Ben", "Tom").replace("12", "57").replace("3", "8") + " and more"
    mixed = item.replace("Anna had", "Maria had").replace("Anna ate", "Otto ate").replace("gave Ben", "gave Kim").replace("with Ben", "with Lea")
    docs = spark.createDataFrame([(1, same), (2, mixed), (3, "nothing of the kind is in here at all"), (4, None), (5, ""), (6, item), (6, item)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, item, 0), (2, None, 0), (3, "too short", 0)], "item_id long, text string, doc_id int")
    got = template_match.benchmark_matches(docs, items, min_consistency=0.9).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 1), (6, 1)]
    assert template_match.benchmark_matches(docs.limit(0), items).isEmpty()
    assert template_match.benchmark_matches(docs, items.limit(0)).isEmpty()


def test_any_occurrence_of_a_question_counts(spark):
    item = "Then Anna had 12 apples and gave Ben 3 apples before Anna ate 4 apples with Ben at home"
    other = item.replace("Anna", "Maria").replace("Ben", "Tom").replace("12", "57").replace("3", "8").replace("4", "9")
    third = other.replace("Maria", "Lena").replace("Tom", "Kim").replace("57", "61").replace("8", "2")
    split = item.replace("apples before", "apples, all of them red and sweet, before")
    mixed = item.replace("Anna ate", "Otto ate").replace("with Ben", "with Lea")
    numbers = "Add 3 5 7 9 11 13 and 3 to get the sum of it"
    table = " ".join(str(i * 37 % 101) for i in range(300))
    docs = spark.createDataFrame([(1, f"{item}. {other}"), (2, f"{other}. {third}. {item}"), (3, f"{table}. {numbers}. {table}"),
                                  (4, f"{mixed}. {mixed}"), (5, split)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, numbers)], "item_id long, text string")
    got = template_match.benchmark_matches(docs, items, min_share=0.7, min_consistency=0.95).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 1), (2, 1), (3, 2), (5, 1)]


def test_names_at_sentence_starts_and_joined_units(spark):
    apples = "Tom has 5 apples. Tom gives 2 to Ann. How many apples does Tom have left?"
    capital = "What is the capital of France?"
    weight = "A box of 5kg and a bag of 20kg weigh how much"
    docs = spark.createDataFrame([
        (1, apples.replace("Tom", "Max")), (2, "3 " + capital), (3, weight.replace("5kg", "7 kg").replace("20", "31")),
        (4, apples.lower()), (5, apples.upper()), (6, "Paris is the capital of France.")], "doc_id long, text string")
    items = spark.createDataFrame([(1, apples), (2, capital), (3, weight)], "item_id long, text string")
    got = template_match.benchmark_matches(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(1, 1), (2, 2), (3, 3), (4, 1), (5, 1)]


def test_main_text_of_unseen_layouts_and_odd_pages(spark, sf001):
    labeller = main_text.learn_labeller(spark.read.parquet(os.path.join(sf001, "pages.parquet")))
    random, right = np.random.default_rng(77), 0
    for _ in range(100):
        blocks = main_text.page_blocks(main_text._layout(random, ["Alpha beta gamma. " * 9, "Delta epsilon", "Zeta eta theta."]))
        plain = [(names, text.lstrip("\1"), linked) for names, text, linked in blocks]
        scores = labeller.scores(main_text._features(plain)[None], np.ones((1, len(plain)), np.float32))[0]
        right += all((s >= 0.5) == text.startswith("\1") for s, (_, text, _) in zip(scores, blocks))
    assert right >= 95
    page = ("<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One<br>two  <b>three</b><p>Four &lt;five&gt;"
            "<script>var x = '</p>';</script></article><footer>&copy; me</footer")
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<div"), (5, "<article>" + "<p>word</p>" * 5000)], "id long, html string")
    got = {r.id: r.text for r in rows.select("id", main_text.main_text(F.col("html"), labeller).alias("text")).collect()}
    assert got[1] == "A & B\nOne two three\nFour <five>" and got[2] == got[3] == got[4] == ""
    assert got[5].count("word") == 5000
    assert main_text.learn_labeller(rows.limit(0)) is not None


#: Pages written by hand for the test, with what their articles say.
PAGES = {
    "table": ("<html><body><table width=100%><tr><td><a href=a.htm>Home</a><br><a href=b.htm>Products</a><br><a href=c.htm>Contact</a></td>"
              "<td><h1>Growing tomatoes</h1><p>Tomatoes need sun, water and patience. Plant them in May, when the nights are warm.</p>"
              "<p>Feed them every two weeks, and tie the shoots to a stick so that the fruit stays off the ground.</p></td></tr></table>"
              "</body></html>", ["Growing tomatoes", "Tomatoes need sun", "Feed them every"], ["Home", "Products", "Contact"]),
    "bare": ("<h1>A day at the lake</h1><p>We left early and reached the lake before the sun was up. Nobody else was there.</p>"
             "<p>By noon the wind had turned, and we rowed back to the shore with three small fish.</p>"
             "<p>Copyright 2018 Lake Diary. All rights reserved.</p>", ["A day at the lake", "We left early", "By noon"], ["Copyright"]),
    "named": ("<div class=topbar><a href=/>Start</a> <a href=/x>Shop</a></div><div id=content><h2>Bread</h2><p>Mix flour, water and salt, "
              "and let the dough rest overnight in a cool place.</p><p>Bake it for forty minutes.</p></div><div class=footer>Imprint</div>",
              ["Bread", "Mix flour", "Bake it"], ["Start", "Imprint"]),
}


def test_main_text_of_pages_written_by_hand(spark, sf001):
    labeller = main_text.learn_labeller(spark.read.parquet(os.path.join(sf001, "pages.parquet")))
    rows = spark.createDataFrame([(name, page) for name, (page, _, _) in PAGES.items()], "name string, html string")
    for name, text in rows.select("name", main_text.main_text(F.col("html"), labeller)).collect():
        _, inside, outside = PAGES[name]
        assert [t for t in inside if t not in text] == [] and [t for t in outside if t in text] == [], name


def test_all_words_of_a_block_count():
    blocks = [[(frozenset(), "word " * 500 + end, 0.0)] for end in ("alpha", "omega")]
    one, other = (main_text._features(b) for b in blocks)
    assert (one != other).any()
