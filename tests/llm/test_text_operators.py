"""Benchmark matches, classifiers, fingerprints, URL rules and notices on
small invented rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from netsift.llm import context_tree, decontaminate, fingerprints, jobs, language, licenses, quality, urls
from netsift.llm.storage import fold


def test_benchmark_items_are_found_when_their_values_change(spark, documents, words):
    item = "A train leaves the old town at 7 km with Anna and 12 more people who all pay 30 euros there"
    changed = item.replace("7", "19").replace("12", "45").replace("Anna", "Peter").replace("30 euros", "8 dollars")
    texts = {1: f"{words(50, 1)}. {item}. {words(9, 2)}", 2: f"{words(50, 3)}. {changed}", 3: words(300, 4), 4: None, 5: ""}
    benchmark = spark.createDataFrame([(8, item), (8, item), (9, None), (10, "too short")], "item_id long, text string")
    found = decontaminate.benchmark_matches(documents(texts), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["changed"]) for r in found) == [(1, 8, False), (2, 8, True)]


def test_benchmark_items_are_found_beside_letters_that_change_length(spark, documents, words):
    item = "In the old town Anna meets Peter and Maria who give Paul and Eva some of the bread from Bonn"
    texts = {1: f"{words(50, 1)} \u0130. {item}.", 2: f"\u1e9e {words(50, 2)}. {item}.", 3: f"\u0130 {item}. \u1e9e"}
    benchmark = spark.createDataFrame([(8, item)], "item_id long, text string")
    found = decontaminate.benchmark_matches(documents(texts), benchmark).collect()
    assert sorted((r["doc_id"], r["changed"]) for r in found) == [(1, False), (2, False), (3, False)]


def test_names_that_open_sentences_may_change(spark, documents, words):
    item = "Anna has 5 pens. Anna buys 3 more. Peter takes 2 of them. How many pens has Anna now?"
    changed = item.replace("Peter", "Maria").replace("Anna", "Karim")
    benchmark = spark.createDataFrame([(8, item), (9, "Say how the old bridge was built by hand")], "item_id long, text string")
    found = decontaminate.benchmark_matches(documents({1: f"{words(50, 1)}. {changed}", 2: item, 3: words(90, 2)}), benchmark)
    assert sorted(tuple(r) for r in found.select("doc_id", "item_id", "changed").collect()) == [(1, 8, True), (2, 8, False)]


def test_items_are_found_when_words_are_added_or_left_out(spark, documents, words):
    item = "The early train with all the mail and fresh bread leaves for New York before the sun is over the hills"
    edits = {1: item.replace("New York", "Paris"), 2: item.replace("fresh ", "fresh white "), 3: item.replace(" leaves", "")}
    texts = {k: f"{words(50, k)}. {text}. {words(20, 9 + k)}" for k, text in edits.items()}
    benchmark = spark.createDataFrame([(8, item), (9, "Where does Anna Maria Smith live")], "item_id long, text string")
    found = decontaminate.benchmark_matches(documents({**texts, 4: words(200, 40), 5: "Where does Anna Maria Smith live"}), benchmark)
    assert sorted((r["doc_id"], r["item_id"], r["changed"]) for r in found.collect()) == [(1, 8, True), (2, 8, False), (3, 8, False), (5, 9, False)]


def test_quality_and_language_learn_from_a_few_rows(spark, words):
    rows = []
    for k in range(300):
        plain = words(40, k)
        rows.append((k, plain if k % 2 else plain.upper().replace(" ", "!! "), "ab" if k % 3 else "yz", k % 2))
    rows = [(k, t if lang == "ab" else t.translate(str.maketrans("abcdeABCDE", "uvwxyUVWXY")), lang, q) for k, t, lang, q in rows]
    docs = spark.createDataFrame([*rows, (900, None, None, None), (901, "12 !", "ab", None)], "doc_id long, text string, lang string, quality int")
    model = quality.fit_quality(docs, docs.where("doc_id < 200").select("doc_id", "quality"))
    scores = {r[0]: r[1] for r in docs.select("doc_id", quality.quality_score(docs, model)).collect()}
    assert all((scores[k] > 0.5) == bool(k % 2) for k in range(200, 300)) and 0 <= scores[900] <= 1
    tongue = language.fit_language(docs.where("doc_id < 200"))
    found = {r[0]: r[1]["lang"] for r in docs.select("doc_id", language.language_of(docs, tongue)).collect()}
    assert all(found[k] == ("ab" if k % 3 else "yz") for k in range(200, 300))
    assert found[900] == found[901] == "und"


def test_byte_model_is_a_distribution(spark, documents, words):
    training = documents({1: words(3000, 1), 2: None})
    counts = context_tree.key_counts(training, lambda text: context_tree.grams(context_tree.coded_bytes(text)))
    context = int.from_bytes(b"abc a") << 8
    asked = spark.createDataFrame([(context | k, 0) for k in range(256)], "key long, n long")
    logs = context_tree.gram_logs(counts.union(asked).groupBy("key").agg({"n": "sum"}).toDF("key", "n"))
    found = [r["value"] for r in logs.collect() if r["key"] >> 8 == context >> 8]
    assert len(found) == 256 and abs(sum(10**v for v in found) - 1) < 1e-6
    docs = documents({1: words(200, 1), 2: "zzzz qqqq " * 100})
    scores = {r["doc_id"]: r["score"] for r in context_tree.context_tree_scores(docs, training).collect()}
    joined = {r["doc_id"]: r["score"] for r in context_tree.context_tree_scores(docs, training, frequent=50).collect()}
    assert scores[2] < scores[1] < 0
    assert all(abs(scores[k] - joined[k]) < 1e-6 for k in scores)


def test_rare_contexts_keep_their_length_beside_many_frequent_ones(documents):
    rng = np.random.default_rng(1)
    common, rare = (bytes(rng.integers(ord("a"), ord("z") + 1, n, np.uint8)).decode() for n in (600_000, 60))
    training = documents({**dict.fromkeys(range(40, 44), common), **dict.fromkeys(range(3), rare)})
    score = context_tree.context_tree_scores(documents({1: rare}), training).first()["score"]
    assert score / len(rare) > -0.5  # the letters alone would give -1.4


def test_fingerprint_likeness_follows_the_texts(documents, words):
    text = words(400, 1)
    near = text + " end"
    assert fingerprints.fingerprint(text) == fingerprints.fingerprint(str(text))
    assert fingerprints.likeness(*map(fingerprints.fingerprint, (text, near))) > 0.9
    assert fingerprints.likeness(*map(fingerprints.fingerprint, (text, words(400, 2)))) < 0.1
    pairs = fingerprints.similar_fingerprints(documents({1: text, 2: near, 3: text, 4: None, 5: "", 6: words(50, 9)}))
    assert [(r["a"], r["b"]) for r in pairs.collect()] == [(1, 2)]


def test_url_rules_and_mined_combinations(spark):
    pages = [(k, f"https://{'free-bets' if k % 10 == 0 else 'shop-' + 'abc'[k % 3]}.example.com/en/{k}?q", 1) for k in range(200)]
    pages += [(900, "http://A.Example.NET/en/x#t", 1), (901, None, 1), (902, "no url", 1), (903, "http://m.x.org/fr/", 1), (904, "http://badnet/", 1)]
    rules = [urls.Rule("net", "/", "block"), urls.Rule("example.net", "/en/", "allow"), urls.Rule("org", "/fr/", "allow")]
    found = {r["page_id"]: tuple(r)[1:] for r in urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string, host int"), rules, ["bets"]).collect()}
    assert found[900] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert found[901] == found[902] == ("", "", None, "allow") and found[904] == ("badnet", "/", None, "allow")
    assert found[903][2] == "org/fr/"
    assert all(found[k][3] == ("block" if k % 10 == 0 else "allow") for k in range(200))


def test_pages_with_a_rare_label_are_blocked(spark):
    pages = [(k, f"https://shop-{'abc'[k % 3]}.example.com/en/{k}") for k in range(3000)] + [(9000, "https://casino.example.com/en/1")]
    found = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), [urls.Rule("net", "/", "block")], ["bets", "casino"])
    assert [r["page_id"] for r in found.where("verdict = 'block'").collect()] == [9000]


def test_licence_notices_are_found_and_named(documents, words):
    texts = {k: "\n".join(words(12, 50 * k + j) for j in range(5)) for k in range(40)}
    texts |= {50: words(20, 1) + "\nReleased under the MIT License.\n" + words(9, 2), 51: "the license of the work is not known", 52: None}
    docs = documents(texts)
    found = licenses.licence_notices(docs, licenses.fit_licences(docs)).collect()
    assert [(r["doc_id"], r["line"], r["family"]) for r in found] == [(50, 1, "MIT")]


def test_wrapped_and_short_notices_are_found(documents, words):
    header = [
        "This library is free software; you can redistribute it and/or",
        "modify it under the terms of the GNU Lesser General Public",
        "License as published by the Free Software Foundation; either",
    ]
    permission = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that"
    texts = {k: "\n".join(words(12, 50 * k + j) for j in range(5)) for k in range(40)}
    texts |= {50: "\n".join([words(9, 1), *header, words(9, 2)]), 51: "// SPDX-License-Identifier: GPL-2.0-only\nint x;", 52: permission}
    texts |= {53: f"{words(9, 3)}\nReleased under the MIT License.\n{words(9, 4)}\nLicensed under CC BY 4.0.", 54: "\n\n", 55: None}
    docs = documents(texts)
    found = licenses.licence_notices(docs, licenses.fit_licences(docs)).collect()
    assert sorted((r["doc_id"], r["line"], r["family"], r["lines"]) for r in found) == [
        (50, 2, "LGPL", 2), (51, 0, "GPL", 1), (52, 0, "ISC", 2), (53, 1, "MIT", 1), (53, 3, "CC-BY", 1)
    ]


def test_only_learning_texts_move_language_scores(spark, data_root, tmp_path):
    rows = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    changed = rows.withColumn("text", F.when(fold("doc_id", 3) == 1, F.concat(F.upper("text"), F.lit(" zq zq"))).otherwise(F.col("text")))
    scores = []
    for name, table in (("plain", rows), ("changed", changed)):
        table.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        found = jobs.document_languages(spark, f"{tmp_path}/{name}").where("not held_out")
        scores.append({r["doc_id"]: (r["lang_pred"], r["score"]) for r in found.collect()})
    assert scores[0] == scores[1]


def test_digits_and_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(1, "abc", "en"), (2, "\u00bd \u00b2 \u2167 12 _", "en"), (3, "\u2167 a", None)], "doc_id long, text string, lang string")
    found = docs.select(language.language_of(docs, language.fit_language(docs)).alias("p")).select("p.lang").collect()
    assert [r["lang"] for r in found] == ["en", "und", "en"]


def test_lists_of_numbers_match_by_value_only(spark, documents):
    rng = np.random.default_rng(5)
    listed = lambda values: " ".join(map(str, values))
    powers = listed(2**k for k in range(30))
    texts = {1: listed(rng.integers(0, 10**6, 8000)), 2: listed(rng.integers(0, 10**6, 300)), 3: f"so {powers} end", 4: "na " * 9000}
    items = [(k, listed(rng.integers(0, 10**6, 40))) for k in range(5)] + [(8, powers), (9, "na " * 40)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.benchmark_matches(documents(texts), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["changed"]) for r in found) == [(3, 8, False), (4, 9, False)]


def test_empty_tables_match_nothing(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string, doc_id long")
    assert decontaminate.benchmark_matches(documents({1: "a b c d e f g"}), none).collect() == []
    assert decontaminate.benchmark_matches(none, documents({1: "a b c d e f g"}).withColumnRenamed("doc_id", "item_id")).collect() == []
