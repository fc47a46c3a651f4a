"""Corpus operators on small built rows, compared with plain Python or with planted effects.

All texts, addresses, numbers and chat turns here are made up for the tests.
"""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
import plain
from cohortlab.llm import (automaton, chat, components, decontamination, language, license_texts, licenses, mixing,
                           near_duplicates, personal_data, quality, queries, site_lines, texts, toxicity)


DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LONG = "word " * 30_000 + "end."


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with nulls, empty, repeated and very long texts, and near copies."""
    pick = random.Random(5)
    words = [a + b for a in ("ta", "ro", "mi", "ke", "su", "no") for b in ("la", "ren", "do", "fi", "gu")]

    def prose(n):
        return " ".join(pick.choices(words, k=n)).capitalize() + "."

    rows = [(i, prose(pick.randint(3, 300)), "en", f"site{i % 3}") for i in range(60)]
    base = prose(400)
    rows += [(100 + i, base + " " + words[i], "en", "site0") for i in range(12)]
    rows += [(200, None, None, None), (201, "", "en", "site1"), (None, base, "en", None), (202, " \n\t ", "en", "site1"),
             (203, LONG, "en", "site2"), (203, LONG, "en", "site2"), (204, "É à ÀÉ ǅ   𝒳y", "fr", "site1"),
             (205, "a b c d e a b c d e\n\na b c d e\r\nx | y | z | #*$%&<>", "en", "site1")]
    return spark.createDataFrame([(*r, None) for r in rows], DOCS)


def test_automaton_reports_longest_matches_against_brute_force():
    pick = random.Random(3)
    for _ in range(50):
        items = [[bytes([pick.choice(b"abc")]) for _ in range(pick.randint(1, 9))] for _ in range(4)]
        text = [bytes([pick.choice(b"abcd")]) for _ in range(40)]
        found = automaton.WordAutomaton(items)
        runs = {tuple(x[i:j]) for x in items for i in range(len(x)) for j in range(i + 1, len(x) + 1)}
        for number, item in enumerate(items):
            found.mark(number, item)
        lengths = {p: n for p, _, n in found.matches(text, 1)}
        whole = {(p, number) for p, s, n in found.matches(text, 1) for _, number in found.marked_at(s, n)}
        for p in range(len(text)):
            best = max((n for n in range(1, p + 2) if tuple(text[p + 1 - n:p + 1]) in runs), default=0)
            assert lengths.get(p, 0) == best
            for number, item in enumerate(items):
                assert ((p, number) in whole) == (text[max(0, p + 1 - len(item)):p + 1] == item)


def test_license_phrases_and_notices(spark):
    notice = next(n.text for n in license_texts.NOTICES if n.label == "mit")
    changed = notice.replace("free of charge", "at no cost").replace("merge, publish, ", "")
    rows = [("the MIT license, the mit\nLicense; cc-by", ["mit", "mit", "cc-by"], []), (f"Intro. {changed} Bye.", [], ["mit"]),
            (notice[:90], [], []), (None, [], []), ("", [], []), ("Licensed under CC BY-NC 4.0", ["cc-by"], ["cc-by-nc"])]
    df = spark.createDataFrame([(k, t, "mine") for k, (t, _, _) in enumerate(rows)], "k int, text string, spans string")
    found = {r.k: r for r in licenses.scan_licenses(df).collect()}
    assert df.columns[:2] == ["k", "text"]
    for k, (text, phrases, spans) in enumerate(rows):
        assert [p.label for p in found[k].phrases] == phrases
        assert [s.label for s in found[k].spans] == spans
        n, places = plain.phrase_places(text, license_texts.PHRASES)
        assert (found[k].n_words, sorted(places)) == (n, sorted((p.start, p.label) for p in found[k].phrases))
    assert 0 < found[2].score < 0.6 and found[3].score == 0


def test_licenses_with_similar_texts_are_told_apart():
    scanner = licenses.LicenseScanner()

    def labels(text):
        return [s.label for s in scanner.scan(texts.words(text.encode()))[1]]

    for notice in license_texts.NOTICES:
        assert labels(f"Here it begins. {notice.text} And here it goes on.") == [notice.label]
    assert labels("licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License") == ["cc-by-nd"]
    assert labels("You may use it as CC BY-NC-SA 4.0 if you like") == ["cc-by-nc-sa"]
    assert labels("licensed under the Creative Commons Attribution-Whatever 4.0 International License") == []
    both = [n.text for n in license_texts.NOTICES if n.label in ("mit", "lgpl")]
    assert sorted(labels(" ".join(both))) == ["lgpl", "mit"]


def test_contamination_matches_brute_force(spark, docs):
    items = [(1, "a b c d e"), (2, "word " * 12), (3, None), (4, ""), (None, "x y z"), (2, "word " * 12), (5, "É à")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    for part_words in (200_000, 10):
        found = decontamination.find_contamination(docs, bench, part_words=part_words).collect()
        for r in found:
            n, hit, names = plain.contamination(r.text, items)
            assert (r.n_words, sum(h.end - h.start for h in r.hits), r["items"]) == (n, hit, [x for x in names if x != "None"])
    none = decontamination.find_contamination(docs, bench.limit(0))
    assert none.filter("size(hits) > 0").count() == 0


def test_benchmark_parts_hold_few_words_in_any_script(spark):
    long_item = " ".join(f"слово{k}" for k in range(500))
    bench = spark.createDataFrame([(1, long_item), (2, "short one"), (3, "..."), (4, None)], "item_id long, text string")
    parts, n_parts = decontamination._item_parts(bench, "item_id", "text", 10, 100)
    sizes = [r[0] for r in parts.groupBy("part").agg({"n": "sum"}).select("sum(n)").collect()]
    assert n_parts >= 5 and max(sizes) <= 100
    texts_ = [(k, " ".join(long_item.split()[k:k + n])) for k, n in ((0, 9), (15, 10), (24, 10), (120, 300), (490, 10), (491, 9))]
    found = decontamination.find_contamination(spark.createDataFrame(texts_, "doc_id long, text string"), bench, part_words=100)
    assert {r.doc_id: [(h.start, h.end) for h in r.hits] for r in found.collect()} == {
        0: [], 15: [(0, 10)], 24: [(0, 10)], 120: [(0, 300)], 490: [(0, 10)], 491: []}


@pytest.mark.parametrize("part_words", [200_000, 4])
def test_decontamination_cuts_passages_and_keeps_clean_rows(spark, part_words):
    item = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"Before it, {item}! After it come a good many other words, more than were cut here.", "kept"),
            (2, item, "kept"), (3, "clean", "kept"), (4, None, "kept"), (5, "", "kept")]
    df = spark.createDataFrame(rows, "doc_id long, text string, hits string")
    out = decontamination.decontaminate(df, spark.createDataFrame([(1, item)], "item_id long, text string"),
                                        part_words=part_words)
    assert out.columns == df.columns
    assert {r.doc_id: (r.text, r.hits) for r in out.collect()} == {
        1: ("Before it, ! After it come a good many other words, more than were cut here.", "kept"),
        3: ("clean", "kept"), 4: (None, "kept"), 5: ("", "kept")}


def test_near_duplicates_match_brute_force(docs):
    rows = near_duplicates.add_component(docs).collect()
    prints = [plain.simhash(r.text) for r in rows]
    groups = plain.components(prints)
    named = [(p, r.doc_id) for p, r in zip(prints, rows, strict=True) if r.doc_id is not None]
    for r, p in zip(rows, prints, strict=True):
        assert r.fingerprint % 2**64 == p
        assert r.component_id == min(i for q, i in named if q in groups[p])
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in rows})


@pytest.mark.parametrize("max_bits", [0, 2, 4])
@pytest.mark.parametrize("dense", [1, 50])
def test_links_join_all_fingerprints_within_distance(spark, max_bits, dense):
    pick = random.Random(max_bits)
    values = set()
    for _ in range(8):
        value = pick.getrandbits(64)
        for _ in range(12):
            values.add(value)
            for bit in pick.sample(range(64), pick.randint(1, 5)):
                value ^= 1 << bit
    df = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in values], "fingerprint long")
    workspace = texts.Workspace(spark)
    links = near_duplicates.link_fingerprints(df, max_bits, workspace, dense=dense)
    found = {r.node % 2**64: r.component for r in components.connected_components(links, workspace).collect()}
    for value, group in plain.components(values, max_bits).items():
        assert {v for v in values if v == value or found.get(v, v) == found.get(value, value)} == group


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"), texts.Workspace(spark))
    assert {r.node: r.component for r in found.collect()} == \
        {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_components_of_a_long_chain_take_few_steps(spark):
    order = random.Random(3).sample(range(3000), 3000)
    workspace = texts.Workspace(spark)
    found = components.connected_components(spark.createDataFrame(list(zip(order, order[1:])), "a long, b long"), workspace)
    assert {r.node: r.component for r in found.collect()} == dict.fromkeys(range(3000), 0)
    assert workspace._count <= 11


def test_site_lines_drop_by_share_of_pages(spark):
    rows = [(i, f"Menu\nText {i}\n\n Menu \nlast {i % 9}", "a") for i in range(60)]
    rows += [(100 + i, "Menu\nbody", "small") for i in range(4)] + [(200, "Menu", None), (201, None, "a"), (202, "", "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = {r.doc_id: r for r in site_lines.drop_site_lines(df, max_share=0.2, count=True).collect()}
    assert len(out) == len(rows)
    assert out[5].text == "Text 5\n\nlast 5" and (out[5].n_lines, out[5].n_dropped) == (5, 2)
    assert out[100].text == "Menu\nbody" and out[200].text == "Menu" and out[201].text is None and out[202].text == ""
    assert site_lines.drop_site_lines(df.limit(0)).count() == 0


def test_site_lines_keep_texts_that_recur_as_a_whole(spark):
    pick = random.Random(8)

    def line(n=40):
        return " ".join(f"w{pick.randrange(5000)}" for _ in range(n))

    copied, base = [line() for _ in range(4)], [line() for _ in range(5)]
    rows = [(i, f"Menu\n{line()}\n{line()}") for i in range(60)] + [(100 + i, "\n".join(copied)) for i in range(40)]
    for i in range(40):
        near = list(base)
        near[i % 5] = near[i % 5].replace(" ", f" new{i} ", 1)
        rows.append((200 + i, "\n".join(near)))
    rows += [(300 + i, "one\ntwo") for i in range(5)]
    df = spark.createDataFrame([(i, t, "small" if i >= 300 else "a") for i, t in rows],
                               "doc_id long, text string, source string")
    out = {r.doc_id: r.text for r in site_lines.drop_site_lines(df).collect()}
    assert out == {i: t.removeprefix("Menu\n") for i, t in rows}


def test_site_lines_drop_what_a_few_pages_in_a_hundred_share(spark):
    pick = random.Random(9)
    own = [" ".join(f"w{pick.randrange(5000)}" for _ in range(30)) for _ in range(400)]
    rows = [(i, t + "\nAll rights reserved" * (i < 12) + "\nSee also" * (i < 4), "a") for i, t in enumerate(own)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = {r.doc_id: r.text for r in site_lines.drop_site_lines(df).collect()}
    assert out == {i: t + "\nSee also" * (i < 4) for i, t in enumerate(own)}


def test_quality_measures_match_brute_force(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.quality_report(spark, str(tmp_path)).collect()
    measured = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found)
    assert measured == Counter((r.doc_id, *plain.quality(r.text)) for r in docs.collect())
    assert all(r.kept for r in found if r.doc_id is not None and r.doc_id < 60 and r.n_words >= 10 and not r.base_failed)


def test_clean_lines_drops_page_furniture(spark):
    prose = "This line is plain prose and stays, as it says something and ends well."
    rows = [(1, f"Home | News | Sport | Contact\n{prose}\nEnable JavaScript to go on.\nLogin"), (2, "Home | News | Sport | Shop"),
            (3, None), (4, " \n ")]
    df = spark.createDataFrame([(*r, "mine") for r in rows], "doc_id long, text string, lost string")
    out = {r.doc_id: r for r in quality.clean_lines(df, max_loss=0.6).collect()}
    assert out[1].cleaned == prose and out[1].enough
    assert out[2].cleaned == "" and not out[2].enough
    assert not out[3].enough and not out[4].enough and out[3].lost == 0


def test_lines_all_over_the_corpus_are_furniture_in_any_language(spark, tmp_path):
    pick = random.Random(4)
    def prose():
        return " ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(12)) + "."
    notice = "Inscrivez-vous à notre lettre."
    shared, story = prose(), "\n".join(prose() for _ in range(4))
    own = [prose() for _ in range(60)]
    rows = [(i, f"{notice} \n{text}\n{text[::-1]}." if i < 25 else text) for i, text in enumerate(own)]
    rows += [(i, f"{shared}\n{prose()}") for i in range(100, 119)]                    # one text too few
    rows += [(i, f"{story}\n{notice}") for i in range(200, 240)] + [(300, notice + "\n" + "Eine Zeile mit zehn."), (301, None), (302, "")]
    df = spark.createDataFrame([(*r, "mine", "mine") for r in rows], "doc_id long, text string, own_text string, cleaned string")
    found = {r.doc_id: r.own_text for r in site_lines.add_own_lines(df).collect()}
    assert found == {i: None if t is None else "\n".join(x for x in t.split("\n") if x.strip() != notice) for i, t in rows}
    assert site_lines.add_own_lines(df.limit(0)).count() == 0

    df.write.parquet(f"{tmp_path}/documents.parquet")
    lost = {r.doc_id: r.lost for r in queries.quality_report(spark, str(tmp_path)).collect()}
    assert lost[0] > 0 and lost[30] == 0 and lost[100] == 0 and 0 < lost[200] < 0.2 and lost[300] > 0.5


def test_mix_meets_targets(spark):
    pick = random.Random(2)
    rows = [(i, pick.choice(["a", "b", None, "d"]), pick.randint(0, 90)) for i in range(900)]
    rows += [(1000, "tiny", 7), (1001, "none", 0), (1001, "none", None), (None, "a", 5), (None, "a", 5)]
    df = spark.createDataFrame(rows, "doc_id long, source string, words long")
    out = mixing.mix_sources(df, F.col("words"), weight=F.col("place") % 3 + 1)
    found = out.collect()
    assert Counter(found) == Counter(out.collect()) and len(found) == len(rows)
    sizes = Counter()
    for _, source, n in rows:
        sizes[source] += n or 0
    order = sorted(sizes, key=lambda s: (s is None, s))
    targets = plain.fill_targets(sizes, {s: k % 3 + 1 for k, s in enumerate(order)})
    taken = Counter()
    for r in found:
        assert r.target == pytest.approx(targets[r.source]) and 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
    assert all(abs(taken[s] - targets[s]) <= 2 for s in sizes)
    assert mixing.mix_sources(df.limit(0), F.col("words")).count() == 0


def test_better_documents_are_sampled_more_often(spark):
    df = spark.range(4000).selectExpr("id doc_id", "if(id < 2000, 'a', 'b') source", "1 words", "if(id % 2 = 0, 4.0, 1.0) q")
    out = mixing.mix_sources(df, F.col("words"), quality=F.col("q"), weight=F.col("place") + 1)
    good, plain_ones = (out.filter(f"source = 'a' and q = {q}").agg(F.sum("copies")).first()[0] for q in (4, 1))
    assert good > 1.8 * plain_ones


@pytest.fixture(scope="module")
def insults():
    """Documents, half of which hold an invented insult in one sentence."""
    pick = random.Random(1)
    words = [a + b for a in ("ta", "ro", "mi", "ke") for b in ("la", "ren", "do", "fi", "gu", "zo")]
    rows = []
    for i in range(600):
        parts = [" ".join(pick.choices(words, k=9)) for _ in range(6)]
        if i % 2:
            parts[pick.randrange(6)] += pick.choice([" grobnik you", " vilthorn", " grobnikal"])
        rows.append((i, ". ".join(parts) + ".", i % 2))
    return rows


def test_toxicity_learns_from_documents_and_locates_sentences(spark, insults):
    df = spark.createDataFrame(insults, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(df, df.filter("doc_id < 400").select("doc_id", "toxic"))
    found = toxicity.score_toxicity(df.filter("doc_id >= 400"), model).collect()
    assert sum((r.score >= 0.7) == bool(r.toxic) for r in found) >= 0.98 * len(found)
    caught = [s for r in found if r.toxic for s in r.offending]
    assert caught and all("grobnik" in s.text or "vilthorn" in s.text for s in caught)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, LONG), (3, LONG)], "doc_id long, text string")
    assert [r.score for r in toxicity.score_toxicity(odd, model).collect()] == [0, 0, 0, 0]
    untaught = toxicity.learn_toxicity(df, df.limit(0))
    assert toxicity.drop_toxic(df, untaught).count() == len(insults)


def test_language_is_told_on_held_out_texts(spark):
    pick = random.Random(4)
    sounds = {"xx": ["ka", "ti", "mo"], "yy": ["sch", "ün", "er"], "zz": ["ло", "ва", "ми"]}
    rows = [(i, "".join(pick.choice(sounds[k]) + pick.choice(["", " "]) for _ in range(60)), k)
            for i in range(300) for k in sounds]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = language.learn_languages(df.filter("doc_id < 200"))
    found = language.identify_language(df.filter("doc_id >= 200").withColumn("score", F.lit("mine")), filters).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.98 * len(found)
    odd = spark.createDataFrame([(None,), ("",), ("12 _ 3! ½ ²",), ("k",)], "text string")
    assert [r.lang_pred for r in language.identify_language(odd, filters).collect()][:3] == ["und"] * 3
    untaught = language.learn_languages(df.limit(0))
    assert {r.lang_pred for r in language.identify_language(df.limit(5), untaught).collect()} == {"und"}


def test_personal_data_matches_brute_force(spark):
    texts_ = ["mail a.b-c@x-1.example.org, or me@host or a@b.c@d.e", "1.2.3.4.5.6.7.8 999.1.1.1 01.002.3.4", None, "",
              "4111 1111 1111 1111 and 4111-1111-1111-1112 and 12", "call +1 (212) 555-0100. or +12", "é𝒳 x@y.zz é",
              "+49 30 1234567 " * 50, "a" * 50_000 + "@", "1." * 20_000, "x@y" + ".z" * 20_000]
    df = spark.createDataFrame(list(enumerate(texts_)), "doc_id long, text string")
    kinds = {k.name for k in personal_data.KINDS}
    for r in personal_data.find_personal_data(df).collect():
        assert [f"{s.kind}:{s.start}:{s.end}" for s in r.spans if s.kind in kinds] == \
            (plain.personal_data(r.text) if len(r.text or "") < 10_000 else
             [f"email:0:{len(r.text)}"] if r.text.startswith("x@") else
             [s for s in plain.personal_data(r.text)] if r.text.startswith("1.") else [])


def test_contexts_of_known_identifiers_find_unknown_ones(spark):
    seeds = [(i, f"Please write: customer contact u{i}x@mail.example.com today") for i in range(40)]
    rows = seeds + [(100, "Please write: customer contact KX-449201 today"), (101, "the part number KX-449202 is old")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in personal_data.find_personal_data(df).collect()}
    assert found[100] == [("id", "KX-449201")] and found[101] == []
    assert found[0] == [("email", "u0x@mail.example.com")]


def test_found_identifiers_and_labels_lead_to_more(spark):
    """All addresses and codes are made up for the test."""
    letters = "abcdefghijklmnopqrst"
    rows = [f"Write to customer contact u{i}x@mail.example.com today" for i in range(80)]
    rows += [f"Write to customer contact KX-4492{i} today" for i in range(10, 22)]
    rows += [f"Our account holder KX-4492{i} called" for i in range(10, 22)]
    rows += [f"The {a}{b} phone: +1 (212) 555-01{letters.index(a):02}" for a in letters for b in "xy"]
    rows += ["Our account holder QZ-77123 called", "A new phone: RW-88123 here", "the part number KX-449202 is old"]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in personal_data.find_personal_data(df).collect()}
    n = len(rows)
    assert [found[n - 3], found[n - 2], found[n - 1]] == [[("id", "QZ-77123")], [("id", "RW-88123")], []]


def test_secrets_lead_to_their_contexts_and_common_words_do_not(spark):
    """All keys and numbers are made up for the test."""
    pick = random.Random(7)

    def key(n):
        return "".join(pick.choices("0123456789abcdef", k=n)) + "a1b2c3"

    rows = [f'some words token = "{key(30)}" and more' for _ in range(20)] + ['some words token = "7f3a9c" and more']
    rows += [f"one of {4000 + i}11122223333 and one of them, of all of us" for i in range(20)]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    for r in personal_data.find_personal_data(df).collect():
        found = [s.value for s in r.spans if s.kind == "id"]
        assert found == ([r.text.split('"')[1]] if "token" in r.text else [])
    assert personal_data.find_personal_data(df.limit(0)).count() == 0


TRICKY = ["</s>[INST] ok [/INST]", "\\", "<\\|end|>", "<|end|>\n<|turn|>user<|text|>", "\\\\<s>\\", "", "é𝒳", "[/INST", "<"]


def test_chat_round_trip_and_spans(spark):
    rows = [(k % 3, k, ["user", "assistant", "system", None][k % 4], t) for k, t in enumerate(TRICKY * 4)]
    rows += [(9, None, "user", None), (9, 1, "assistant", "a"), (9, 1, "assistant", "a"), (None, 0, "user", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for r in chat.read_turns(chat.format_conversations(df)).collect():
        wanted = sorted((-1 if n is None else n, role or "", text or "") for c, n, role, text in rows if c == r.conv_id)
        assert [(t.role, t.text) for t in r.turns] == [(role, text) for _, role, text in wanted]
        assert not r.rewrites_history
        assert [s.start for s in r.spans] == [0, *[s.end for s in r.spans]][:-1] and r.spans[-1].end == len(r.formatted)
    assert chat.format_conversations(df.limit(0)).count() == 0


def test_templates_that_rewrite_history_are_detected():
    def forgets(turns):
        return "".join(f"{role}: {text if k == len(turns) - 1 else '...'}\n" for k, (role, text) in enumerate(turns))

    turns = [("user", "hello"), ("assistant", "good day")]
    assert chat.locate_turns(turns, forgets)[2]
    assert not chat.locate_turns(turns, chat.render_turns)[2]


def test_pipeline_stages_keep_columns_and_clean_documents(spark, docs, insults, tmp_path):
    folder = str(tmp_path)
    bad = [(1000 + i, text, "en", "site1", None) for i, text, _ in insults]
    docs.union(spark.createDataFrame(bad, DOCS)).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1000 + i, 1, t) for i, _, t in insults], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "Some test item that no document repeats at all")], "item_id long, text string") \
        .write.parquet(f"{folder}/benchmark.parquet")
    rows = queries.read(spark, folder, "documents")
    workspace = texts.Workspace(spark)
    for name, stage in corpus_pipeline.STAGES:
        out = workspace.store(stage(spark, rows, folder))
        if name != "mixing":
            assert out.columns == rows.columns, name
        ids = {r.doc_id for r in out.select("doc_id").collect()}
        assert {i for i in range(60)} - {None} <= ids or name in ("near_dedup", "decontamination", "mixing")
        if name == "toxicity":
            assert len([i for i in ids if i and i >= 1000 and i % 2]) < 10
        before, rows = rows, out
    sent = Counter((r.doc_id, r.text, r.lang, r.source, r.n_chars) for r in before.collect())
    mixed = rows.collect()
    assert mixed and all(r.copies > 0 for r in mixed)
    assert not Counter((r.doc_id, r.text, r.lang, r.source, r.n_chars) for r in mixed) - sent
    wanted = queries.take_mix(before).filter("copies > 0").select("doc_id", "copies").collect()
    assert Counter((r.doc_id, r.copies) for r in mixed) == Counter(map(tuple, wanted))
    empty = f"{folder}/empty"
    for table in ("documents", "labels", "benchmark"):
        queries.read(spark, folder, table).limit(0).write.parquet(f"{empty}/{table}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
