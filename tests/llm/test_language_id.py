"""Language profiles: distance against a plain version, and held-out accuracy."""

import random
from collections import Counter

from faceoff.llm import language_id
from faceoff.llm.queries import languages

SCHEMA = "doc_id long, text string, lang string, score string"
# Invented languages: each has syllables of its own, and some are shared.
SYLLABLES = {"xa": "ka to mi re", "xb": "schu gra öl re", "xc": "да не ко ми", "xd": "zz qu ka ot"}


def sentence(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randrange(1, 4))) for _ in range(n))


def plain_distance(text, profile, size):
    clean = "".join(c if c.isalpha() else " " for c in text.lower())
    clean = f" {' '.join(clean.split())} "
    grams = Counter(clean[i : i + n] for n in (1, 2, 3) for i in range(len(clean) - n + 1))
    del grams[" "]
    code = lambda g: sum(ord(c) << 21 * (len(g) - 1 - i) for i, c in enumerate(g))
    top = sorted(((-n, code(g)) for g, n in grams.items()))[:size]
    return sum(abs(profile.index(g) - i) if g in profile else size for i, (_, g) in enumerate(top))


def test_distance_matches_plain_version():
    rng = random.Random(1)
    lists = {}
    for lang in SYLLABLES:
        grams, counts = language_id.count_grams(sentence(rng, lang, 400))
        lists[lang] = language_id.most_frequent(grams, counts, 50).tolist()
    profiles = language_id.Profiles(lists, 50)
    for _ in range(60):
        text = " 12, ".join(sentence(rng, rng.choice(list(lists)), rng.randrange(1, 12)) for _ in range(3)) + "!  ."
        away = {lang: plain_distance(text, p, 50) for lang, p in lists.items()}
        lang, score = profiles.identify(text)
        assert away[lang] == min(away.values()) and 0 <= score <= 1
    assert profiles.identify(" 1, 2!") == profiles.identify(None) == profiles.identify("") == ("und", 0.0)


def test_languages_are_learned(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, lang := rng.choice(list(SYLLABLES)), rng.randrange(5, 60)), lang, "c") for i in range(300)]
    rows += [(400, None, "xa", "c"), (401, "...", None, "c"), (402, "ka " * 100_000, None, "c"), (None, "schu öl", None, "c")]
    docs = spark.createDataFrame(rows, SCHEMA)
    profiles = language_id.learn_profiles(docs.where("doc_id < 200"), docs_per_language=20)
    got = {r.doc_id: r for r in language_id.identify_languages(docs.repartition(3), profiles).collect()}
    assert len(got) == len(rows) and got[400].lang_pred == got[401].lang_pred == "und"
    assert got[402].lang_pred in ("xa", "xd") and got[None].lang_pred == "xb"
    assert sum(got[i].lang_pred == lang for i, _, lang, _ in rows[200:300]) >= 97


def test_held_out_accuracy(spark, tables_sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables_sf001}/documents.parquet").collect()}
    got = [r for r in languages(spark, tables_sf001).collect() if r.held_out]
    assert len(got) > 150 and sum(r.lang_pred == truth[r.doc_id] for r in got) >= 0.97 * len(got)


def test_no_labels_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "ka to", None, "c")], SCHEMA)
    profiles = language_id.learn_profiles(docs)
    assert language_id.identify_languages(docs, profiles).first().lang_pred == "und"
    assert language_id.identify_languages(docs.limit(0), profiles).count() == 0
