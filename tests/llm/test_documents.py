"""Copies, leaks, personal data and classifiers; all texts, names and numbers are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from clickguard.llm import decontamination, language_id, near_duplicates, personal_data, toxicity
from clickguard.llm.word_arrays import labelled_shingles, word_hashes

RNG = random.Random(4)
VOCABULARY = ["".join(RNG.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(RNG.randint(2, 9))) for _ in range(3000)]


def words(count, rng=RNG):
    return [rng.choice(VOCABULARY) for _ in range(count)]


def edited(text, places):
    out = list(text)
    for p in places:
        out[p] = "changed"
    return out


def test_near_copies_share_a_class(spark):
    base = words(300)
    rows = [(1, base), (2, base), (3, edited(base, [50])), (4, edited(base, [120, 250])), (5, edited(base, range(0, 300, 9))),
            (6, words(300)), (9, base[150:] + base[:150])]
    rows = [(i, " ".join(w)) for i, w in rows] + [(7, None), (8, ""), (10, None)]
    crowd = [(100 + i, " ".join(edited(base, [i]))) for i in range(5, 60)]
    docs = spark.createDataFrame([(*r, "x") for r in rows + crowd], "doc_id long, text string, class_id string")
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(spark, docs).collect()}
    assert {got[i] for i in (1, 2, 3, 4, *[c[0] for c in crowd])} == {1}
    assert all(got[i] == i for i in (5, 6, 7, 8, 9, 10))
    assert near_duplicates.duplicate_classes(spark, docs.limit(0)).count() == 0


def test_leaks_are_found_through_small_edits(spark):
    items = [(i, " ".join(words(n))) for i, n in enumerate([5, 8, 15, 30, 60])] + [(90, None), (91, "too short")]
    docs, planted = [], set()
    for i, text in items[:5]:
        item = text.split()
        for edits in range(min(3, int(decontamination.allowed_edits(len(item))) + 1)):
            place = len(docs)
            spots = [len(item) // (edits + 1) * k for k in range(1, edits + 1)]
            docs.append((place, " ".join(words(40) + edited(item, spots) + words(25)).upper()))
            planted.add((place, i))
    docs += [(500 + i, " ".join(words(400))) for i in range(20)] + [(600, None), (601, ""), (602, "the " * 3000)]
    found = decontamination.find_leaks(spark, spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted
    assert all(r.word == 40 for r in found if r.edits == 0)


def test_contexts_reveal_identifiers(spark):
    texts = [f"write to member no. m{i}.x@example.org today" for i in range(40)]
    texts += ["the member no. 7731902 called", "order 7731555 shipped", None, "", "nothing here", "nothing here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    seeds = spark.createDataFrame([("no. ", v, True) for v in range(9)] + [("no. ", 50, False), ("order ", 51, False)],
                                  "context string, value long, known boolean")
    assert [r.context for r in personal_data.trusted_contexts(seeds).collect()] == ["no. "]
    docs = docs.withColumn("text", F.regexp_replace("text", r"m(\d+)\.x@", "user1000$1@"))
    got = {r.id: r for r in personal_data.find_personal_data(spark, docs).select(
        "id", personal_data.span_text(F.col("spans")).alias("spans")).collect()}
    assert got[0].spans.startswith("email:20:") and got[40].spans == "identifier:15:22"
    assert all(got[i].spans == "" for i in (41, 42, 43, 44, 45))
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(spark, docs).collect()}
    assert masked[0] == "write to member no. <email> today" and masked[40] == "the member no. <identifier> called"
    assert masked[42] is None and masked[44] == "nothing here" and len(masked) == len(texts)


def test_every_fixed_form_teaches_its_context(spark):
    # All addresses, numbers and account names are made up for the test.
    texts = [f"É, mail: {name}@example.org or call: +1 (555) 010-99{i} today" for i, name in enumerate("abcdefghijkl", 10)]
    texts += [f"paid with card 4111 1111 1111 {end} today" for end in (1111, 1129, 1137, 1145, 1152, 1160, 1178, 1186, 1194, 1202, 1210, 1228)]
    texts += ["é mail: jdoe called", "call: 482.", "card 77-12 was lost", "call: today", "I paid 482 today", "not today", "come today"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: r.spans for r in personal_data.find_personal_data(spark, docs).select(
        "id", personal_data.span_text(F.col("spans")).alias("spans")).collect()}
    assert [got[i] for i in range(24, 29)] == ["identifier:8:12", "identifier:6:9", "identifier:5:10", "", ""]
    assert all("identifier" not in got[i] for i in range(24))


@pytest.mark.parametrize("text, spans", [
    ("é a@b.co, 10.0.0.256 10.0.0.255", "email:2:8,ip:21:31"),
    ("4111 1111 1111 1111 and 4111 1111 1111 1112", "card:0:19"),
    ("+1 (555) 010-9999.", "phone:0:17"),
    ("x" * 50_000 + "@ 1.2.3", ""),
])
def test_fixed_forms(spark, text, spans):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    got = personal_data.find_personal_data(spark, docs).select(personal_data.span_text(F.col("base"))).first()[0]
    assert got == spans


def test_classifiers_on_unseen_texts(spark):
    rng = random.Random(8)
    tongues = {"aa": ["ka", "mo", "ti", "re"], "bb": ["sch", "ung", "ein", "ver"]}

    def text(tongue, extra=()):
        made = ["".join(rng.choices(tongues[tongue], k=3)) for _ in range(60)] + list(extra)
        rng.shuffle(made)
        return " ".join(made)

    rows = [(i, text(t := rng.choice("ab") * 2), t) for i in range(300)]
    model = language_id.fit_language_model(spark.createDataFrame(rows, "id long, text string, label string"))
    new = [(i, text(t), t) for i, t in enumerate(["aa", "bb"] * 20)] + [(97, None, None), (98, "", None), (99, "12 34 ½ ² ① !", None)]
    got = language_id.identify_languages(spark.createDataFrame(new, "doc_id long, text string, lang string"), model).collect()
    assert all(r.lang_pred == r.lang and not r.rejected for r in got if r.lang)
    assert all((r.lang_pred, r.score, r.rejected) == ("und", 0.0, True) for r in got if not r.lang)

    rows = [(i, text("aa", ["blockhead"] * 3 if i % 3 == 0 else ()), int(i % 3 == 0)) for i in range(600)]
    data = spark.createDataFrame(rows, "id long, text string, label int")
    model = toxicity.fit_toxicity_model(data.select("id", "label"), data.select("id", "text"))
    new = [(0, text("aa")), (1, text("aa", ["blockheaad"] * 3)), (2, None), (3, "")]
    got = {r.doc_id: r for r in toxicity.score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert got[1].predicted == 1 and got[0].predicted == 0 and all(0 <= r.score <= 1 for r in got.values())


def test_too_many_languages_are_an_error(spark):
    rows = spark.createDataFrame([(i, "some text", f"l{i}") for i in range(4)], "id long, text string, label string")
    assert len(language_id.fit_language_model(rows, most_languages=4).labels) == 4
    with pytest.raises(ValueError, match="over 3 distinct labels"):
        language_id.fit_language_model(rows, most_languages=3)


def test_classifiers_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "id long, text string, label string")
    for rows in (docs, docs.limit(0)):
        got = language_id.identify_languages(rows, language_id.fit_language_model(rows)).collect()
        assert [(r.lang_pred, r.score, r.rejected) for r in got] == [("und", 0.0, True)] * rows.count()
        model = toxicity.fit_toxicity_model(rows.select("id", F.col("label").cast("int").alias("label")), rows.select("id", "text"))
        got = toxicity.score_toxicity(rows, model).collect()
        assert [(r.score, r.predicted) for r in got] == [(None, None)] * rows.count()


@pytest.mark.parametrize("text, same", [
    ("one，two。“three”…four\u3000five", "one two three four five"),
    ("你好，世界 abc", "你 好 世 界 abc"),
    ("カナ・かな", "カ ナ か な"),
    ("Été déjà", "été déjà"),
])
def test_words_of_other_scripts(text, same):
    assert word_hashes(text).tolist() == word_hashes(same).tolist() and len(word_hashes(text)) == len(same.split())


def test_texts_far_from_the_leaders_of_a_crowd_are_still_linked(spark):
    rng = random.Random(9)
    base = words(300, rng)
    near = [edited(base, rng.sample(range(300), rng.randint(0, 6))) for _ in range(40)]
    far = [edited(text, rng.sample(range(300), 6)) for text in near] + [base[:60] + words(240, rng) for _ in range(20)]
    texts = dict(enumerate(near + far))
    shingles = {i: labelled_shingles(word_hashes(" ".join(t)).astype("uint32")) for i, t in texts.items()}
    linked = {(i, j) for i in texts for j in texts if i < j and near_duplicates.aligned_share(shingles[i], shingles[j])}

    rows = [(i, i, bytearray(near_duplicates.pack_words(word_hashes(" ".join(t))))) for i, t in texts.items()]
    pairs = near_duplicates.rare_shingle_pairs(spark.createDataFrame(rows, "id long, class long, words binary"))
    assert linked <= {tuple(p) for p in pairs.collect()}

    expected = {i: i for i in texts}
    for _ in texts:
        for i, j in linked:
            expected[i] = expected[j] = min(expected[i], expected[j])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(spark, docs).collect()} == expected


def test_texts_of_a_word_or_two_match_only_as_a_whole(spark):
    docs = spark.createDataFrame([(i, f"w{i % 3000}") for i in range(6000)], "doc_id long, text string")
    assert near_duplicates.duplicate_classes(spark, docs).where("class_id != doc_id % 3000").count() == 0


@pytest.mark.parametrize("text", ["payment received for invoice inv{}", "a letter with number {} about some other things and more words that go on for a while"])
def test_texts_on_one_template_stay_apart(spark, text):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.format_string(text.replace("{}", "%s"), F.col("id")).alias("text"))
    assert near_duplicates.duplicate_classes(spark, docs).where("class_id != doc_id").count() == 0


def test_found_identifiers_teach_new_contexts(spark):
    # All addresses and numbers are made up for the test.
    texts = [f"account: user{i}@example.org wrote" for i in range(60)] + [f"account: Q{i}77 wrote" for i in range(8)]
    texts += [f"badge: Q{i}77 was lost" for i in range(8)] + ["badge: ZX12 was lost", "table: ZX99 was sold", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: r.spans for r in personal_data.find_personal_data(spark, docs).select(
        "id", personal_data.span_text(F.col("spans")).alias("spans")).collect()}
    assert got[60] == "identifier:9:13" and got[68] == "identifier:7:11" and got[76] == "identifier:7:11"
    assert [got[i] for i in (77, 78, 79)] == ["", "", ""]
