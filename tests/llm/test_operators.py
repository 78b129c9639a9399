"""Operators over text corpora, against plain computations on small made-up rows.

The rows include null and empty texts, repeated rows and ids, and columns that
clash with those an operator adds. Credentials and personal data are invented.
"""

from __future__ import annotations

import base64
import os
import random
import re
import struct
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from civicpulse.llm import (
    byte_pairs, components, decontamination, language, licenses, near_duplicates, personal_data, quality, repeated_passages,
    secrets, sharding,
)

SCHEMA = "doc_id long, text string, score string, size string"
EMPTY = [(None, None, "kept?", None), (7, "", None, "x"), (7, "", None, "x"), (8, " \n .", None, None)]


def docs(spark, *texts, odd=True):
    rows = [(i, t, "old", "old") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + (EMPTY if odd else []), SCHEMA).repartition(3)


def test_shards_are_contiguous_and_balanced(spark):
    sizes = [random.Random(3).randrange(1, 50) for _ in range(400)]
    rows = spark.createDataFrame([(i, s, "old") for i, s in enumerate(sizes)], "i int, n int, shard string").coalesce(4)
    found = sharding.balanced_shards(rows, F.col("n"), 8).toPandas().sort_values(["shard", "slot"])
    assert sorted(found["i"]) == list(range(400))
    totals = found.groupby("shard")["size"].sum()
    assert len(totals) == 8 and totals.max() - totals.min() <= 2 * max(sizes)
    assert all((group["slot"] == range(len(group))).all() for _, group in found.groupby("shard"))
    assert sharding.balanced_shards(rows.limit(0), F.col("n"), 8).count() == 0


def test_shards_follow_the_running_sum_of_all_rows(spark):
    sizes = [random.Random(5).choice([0, 1, 3, 900]) for _ in range(500)]
    for parts, shards in ((1, 7), (6, 3), (9, 60)):
        rows = spark.createDataFrame([(i, s) for i, s in enumerate(sizes)], "i int, n int").coalesce(1).repartitionByRange(parts, "i").sortWithinPartitions("i")
        found = [(r["i"], r["shard"], r["slot"]) for r in sharding.balanced_shards(rows, F.col("n"), shards).orderBy("i").collect()]
        done, filled, expected = 0, {}, []
        for i, size in enumerate(sizes):
            shard = min(shards - 1, int((done + size / 2) / sum(sizes) * shards))
            expected.append((i, shard, filled.setdefault(shard, 0)))
            done, filled[shard] = done + size, filled[shard] + 1
        assert found == expected


def test_documents_are_sharded_with_their_texts(spark, data_root, monkeypatch):
    given, shards = [], sharding.balanced_shards
    monkeypatch.setattr(sharding, "balanced_shards", lambda rows, *rest: given.append(rows.columns) or shards(rows, *rest))
    found = sharding.document_shards_job(spark, os.path.join(data_root, "sf0.001"))
    assert "text" in given[0] and found.groupBy("shard").count().count() == 40


def test_compression_bands(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(3000)]
    prose, repeated = " ".join(words), "the same words again " * 500
    rows = {r["doc_id"]: r for r in quality.compression_quality(docs(spark, prose, repeated)).collect()}
    assert rows[0]["in_band"] and not rows[1]["in_band"] and not rows[7]["in_band"] and not rows[None]["in_band"]
    assert quality.repeated_window_words(b"a b c d a b c e".split()) == 6
    assert quality.repeated_window_words(b"a b".split()) == 0


def test_encoded_stretches_inside_prose(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))[:n]
    encoded = base64.b64encode(rng.randbytes(5550)).decode()  # made up for the test
    texts = [prose(8900) + encoded, prose(40_000) + encoded + prose(8000), prose(16_300), prose(55_000)]
    judged = quality.compression_quality(docs(spark, *texts, odd=False))
    rows = {r["doc_id"]: r for r in judged.withColumn("whole", quality.within_band(F.col("n_bytes"), F.col("zstd_ratio"))).collect()}
    assert all(rows[i]["whole"] for i in range(4))
    assert [rows[i]["in_band"] for i in range(4)] == [False, False, True, True]


def test_limits_fitted_to_good_texts(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(2000)]
    prose = lambda: " ".join(rng.choices(words, k=300))
    listing = lambda: " | ".join(rng.choices(words[:120], k=230))
    fitted = quality.fit_limits(quality.text_measures(docs(spark, *[prose() for _ in range(200)])))
    found = docs(spark, *[prose() for _ in range(50)], *[listing() for _ in range(50)], odd=False)
    kept = lambda limits: [r["in_band"] for r in quality.compression_quality(found, limits).orderBy("doc_id").collect()]
    assert all(kept(None))
    assert sum(kept(fitted)[:50]) >= 48 and not any(kept(fitted)[50:])
    assert quality.fit_limits(quality.text_measures(docs(spark, prose()).limit(0))) == {}


def test_quality_measures_match_plain_counts(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    for row in quality.document_quality_job(spark, root).collect():
        text = texts[row["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert not (row["base_failed"] and row["kept"])


def test_language_from_held_out_texts(spark):
    rng = random.Random(2)
    sound = {"x": "ka ri to mu ne".split(), "y": "strø bæl før hæng".split(), "z": "quo uae ioa eiu".split()}
    make = lambda lang: " ".join("".join(rng.choices(sound[lang], k=3)) for _ in range(30))
    train = spark.createDataFrame([(make(k), k) for k in sound for _ in range(20)] + [(None, "x"), ("no label", None)], "text string, lang string")
    model = language.fit_language_model(train)
    tests = docs(spark, *[make(k) for k in sound], make("y").upper(), "123 !?")
    found = {r["doc_id"]: r for r in language.identify_language(tests, model).collect()}
    assert [found[i]["lang_pred"] for i in range(5)] == ["x", "y", "z", "y", "und"]
    assert found[None]["lang_pred"] == "und" and found[None]["ambiguous"] and found[0]["score"] > 0.9
    assert language.fit_language_model(train.limit(0)) is None
    assert {r["lang_pred"] for r in language.identify_language(tests, None).collect()} == {"und"}


@pytest.mark.parametrize("count", [1, 2, 4, 7, 8, 20])
def test_codewords_lie_apart(count):
    codes = language.codewords(count)
    distances = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
    assert min(distances, default=4) >= 4


def test_benchmark_hits(spark):
    item = "What does the quick brown fox jump over when it runs through the forest at night?"
    texts = [f"Intro,\n{item.upper()} end.", "only the quick brown fox", "Short ANSWER here", "éé " + item]
    benchmark = spark.createDataFrame([(1, item), (2, "short answer"), (3, None), (None, "nothing at all like it")], "item_id long, text string")
    rows = {r["doc_id"]: r for r in decontamination.benchmark_hits(docs(spark, *texts), benchmark).collect()}
    assert [rows[i]["n_hit"] for i in range(4)] == [16, 0, 2, 16]
    assert rows[0]["items"] == ["1"] and rows[2]["items"] == ["2"] and rows[None]["n_words"] == 0
    start, end = rows[3]["spans"][0]
    assert texts[3][start:end] == item[:-1]


def test_several_automata_give_the_same_hits(spark):
    items = [(str(i), f"word{i} alpha{i} beta{i}") for i in range(20)]
    texts = docs(spark, "x word3 alpha3 beta3 y word17 alpha17 beta17")
    run = lambda limit: sorted(map(str, texts.select(decontamination.scanner(items, limit=limit)("text")).collect()))
    assert run(10) == run(10**6)


def test_fingerprint_groups(spark):
    rng = np.random.default_rng(4)
    values = rng.integers(0, 2**64, 300, dtype=np.uint64)
    chain = values[0] ^ np.array([(1 << (3 * i)) - 1 for i in range(12)], np.uint64)  # neighbours differ in three bits
    cloud = values[1] ^ (np.uint64(1) << rng.integers(0, 64, 200, dtype=np.uint64))
    values = np.concatenate([values, chain, cloud, values[:20], [np.uint64(0)]])
    expected = list(range(len(values)))
    close = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    while True:
        spread = [min(expected[j] for j in np.flatnonzero(row)) for row in close]
        if spread == expected:
            break
        expected = spread
    rows = spark.createDataFrame([(i, int(v)) for i, v in enumerate(values.view(np.int64))], "doc_id long, fingerprint long")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(rows).collect()}
    assert found == dict(enumerate(expected))


def test_one_row_of_each_group_stays(spark):
    kept = near_duplicates.first_of_each_group(docs(spark, "a b c d e f", "A b c d e f", "something else is here now")).collect()
    assert sorted(r["doc_id"] for r in kept) == [0, 2, 7, 8]  # texts without words are one group


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {frozenset(r["node"] for r in found if r["component"] == c) for c in {r["component"] for r in found}}
    assert groups == {frozenset(range(1, 41)), frozenset(range(100, 130))}


def test_secrets(spark):
    rng = random.Random(6)
    noise = lambda n: "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789", k=n))
    labelled = [(noise(30), True) for _ in range(300)] + [(w, False) for w in "customer_account_number describe_the_value total_of_all_rows".split()] * 50
    model = secrets.train_secret_model(labelled)
    key = noise(40)
    text = f"é Password = 'hunter2x' and AKIA{'Q' * 16} or {'0af3' * 8}, token=abc; then {key} and total_of_all_customer_account_rows"
    found = secrets.find_secrets(text, model)
    assert [secrets.KINDS[k] for _, k, _ in found] == ["assign", "access", "hex", "random"]
    assert text[found[3][0]:found[3][2]] == key
    rows = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(docs(spark, text, "clean text"), model).collect()}
    assert key not in rows[0] and rows[1] == "clean text" and rows[None] is None


def test_rules_paths_and_numbers_are_no_secrets(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("aeiou" if i % 2 else "bcdfglmnprst", k=1)[0] for i in range(rng.randint(4, 9))) for _ in range(3000)]
    texts = [f"{' '.join(rng.choices(words, k=60))} 20{n % 90 + 10}-0{n % 9 + 1}-1{n % 9} {n * 7919} /{'/'.join(rng.choices(words, k=4))}" for n in range(300)]
    model = secrets.train_secret_model(secrets.labelled_strings(docs(spark, *texts)))
    clean = ["-" * 20, "=" * 60, "_" * 30, "+-----+--------+-----+", "/" + "/".join(words[:5]), "2021-03-14/2022-04-15", "31415926535897932384626"]
    assert not any(secrets.find_secrets(f"a {t} b", model) for t in clean)
    keys = ["".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789", k=32)) for _ in range(50)]  # made up for the test
    assert all(secrets.find_secrets(f"a {k} b", model) for k in keys)


def test_byte_pairs_match_the_reference_tokenizer(spark):
    ranks = byte_pairs.load_ranks()
    plain = tiktoken.Encoding("own", pat_str=byte_pairs.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["hello world, it's  fine\n\n  x", "ñandú 日本語 🙂🙂 \x00!", " " * 40, "a" * 200, "!!! ! mississippi"]
    table = docs(spark, *texts)
    tokenizer = byte_pairs.BytePairs(ranks)
    for t in (tokenizer, tokenizer.with_frequent_words(table.union(table))):
        rows = t.encode(table).select("doc_id", "text", "tokens", t.decode(F.col("tokens")).alias("back")).collect()
        for r in rows:
            ids = plain.encode_ordinary(r["text"] or "")
            assert bytes(r["tokens"]) == struct.pack(f"<{len(ids)}I", *ids)
            assert bytes(r["back"]).decode() == (r["text"] or "")


def test_merging_looks_up_a_pair_in_few_places(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"ab": 256, b"abab": 257}
    merged = spark.createDataFrame([([[*b"ababc"]],)], "words array<array<int>>").select(byte_pairs.BytePairs(ranks).merged(F.col("words")).alias("ids"))
    assert merged.first()["ids"] == [chr(257) + "c"]
    # Every mention of the ranks is evaluated for each pair: one finds a pair and one returns it, at the start and in a merge.
    assert merged._jdf.queryExecution().analyzed().toString().count(".offsets") <= 4


def test_licenses(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    texts = ["Under the MIT\nLicense or Apache license; MIT license.", notice, "a license to mit", "gnu general license"]
    rows = {r["doc_id"]: r for r in licenses.license_matches(docs(spark, *texts)).collect()}
    assert [(m["label"], m["at"]) for m in rows[0]["licenses"] if m["named"]] == [("apache", 5), ("mit", 2), ("mit", 7)]
    assert {m["label"] for m in rows[1]["licenses"]} == {"mit"} and not rows[1]["licenses"][0]["named"]
    assert not rows[2]["licenses"] and not rows[3]["licenses"] and rows[None]["n_words"] == 0


def plain_spans(text):
    luhn = lambda d: sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(map(int, reversed(d)))) % 10 == 0
    digits = lambda m: re.sub(r"\D", "", m[0])
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text) if 12 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return [(personal_data.BASE_KINDS[k], a, b) for a, k, b in sorted(found)]


def test_personal_data_patterns_on_random_strings(spark):
    rng = random.Random(5)
    parts = ["1", "12", "4111111111111111", ".", "-", " ", "@", "a.b", "+1", "+", "(", "é", "_", "com", "255", "256"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1500)] + ["a" * 20_000, "a@b" + ".c" * 20_000, "1 " * 15_000]
    model = personal_data.SpanClassifier((0.0, 0.0, 0.0), {})
    for r in personal_data.find_personal_data(docs(spark, *texts), model).collect():
        base = [tuple(s) for s in r["personal"] if s["kind"] in personal_data.BASE_KINDS]
        assert base == plain_spans(r["text"] or "")


def test_weak_labels_find_cued_numbers(spark):
    texts = [f"Call phone {n} 555 01{n % 90 + 10} today" for n in range(200, 260)] + [f"part {n} 22 333 44 in stock" for n in range(200, 320)]
    table = docs(spark, *texts)
    rows = {r["doc_id"]: r["personal"] for r in personal_data.find_personal_data(table, personal_data.fit_span_classifier(table)).collect()}
    assert not any(rows[i] for i in range(60, 180))


def test_rare_cued_numbers_are_found():
    posterior = personal_data.estimate_posteriors({(1, 0, 1): 1000, (0, 0, 0): 1_000_000})
    model = personal_data.fit_votes([("number", (1, 0, 1), 1000), ("number", (0, 0, 0), 1_000_000)])
    chance = lambda *pattern: 1 / (1 + np.exp(-model.bias["number"] - np.dot(model.weights, pattern)))
    assert chance(1, 0, 1) == pytest.approx(posterior[1, 0, 1], abs=0.01) and chance(1, 0, 1) > 0.9 and chance(0, 0, 0) < 0.01
    assert personal_data.fit_votes([]) == personal_data.SpanClassifier((0.0, 0.0, 0.0), {})


def test_gazetteer_words_propose_spans(spark):
    texts = ["Then Maria Rossi left.", "He lives in Via Roma 12 now.", "See 221 Old Baker Street, please.", "Juan García Pérez, Calle 8", "Maria went via Roma. Viaduct Nine Roads"]
    text = F.col("text")
    rows = docs(spark, *texts, odd=False).select("doc_id", personal_data.proposed_spans(text, personal_data.base_spans(text)).alias("s")).collect()
    assert {r["doc_id"]: [s["value"] for s in r["s"]] for r in rows} == {
        0: ["Maria Rossi"], 1: ["Via Roma 12"], 2: ["221 Old Baker Street"], 3: ["Juan García Pérez", "Calle 8"], 4: []}
    table = docs(spark, *[f"{t} {n}" for n in range(40) for t in texts[:2]], *[f"part {n} 22 333 44 in stock" for n in range(200, 400)], odd=False)
    found = personal_data.find_personal_data(table, personal_data.fit_span_classifier(table)).collect()
    assert all(len(r["personal"]) == (r["doc_id"] < 80) for r in found)


def test_repeated_passages_stay_once(spark):
    passage = "The river rose in the night. Nobody had seen such water before. By morning the lower town was gone, and boats lay on the roofs."
    texts = [f"First one. {passage} A new end.", f"Another start of text. {passage} Different close.", "Es. Er. It."]
    found = repeated_passages.remove_repeated_passages(docs(spark, *texts).coalesce(1).orderBy("doc_id"))
    rows = {r["doc_id"]: r for r in found.collect()}
    assert rows[0]["text"] == texts[0] and rows[2]["text"] == texts[2] and rows[None]["text"] is None
    assert rows[1]["text"] == "Another start of text. Different close." and len(rows[1]["removed"]) == 1
    assert found.count() == 7


def test_repeated_passages_go_to_their_last_sentence(spark):
    passage = "The river rose in the night and nobody had seen such water before. By morning the lower town was gone, and boats lay on the roofs. It rained on."
    texts = [f"First one. {passage} A new end.", f"Another start. {passage} Different close.", passage]
    found = repeated_passages.remove_repeated_passages(docs(spark, *texts).coalesce(1).orderBy("doc_id"))
    rows = {r["doc_id"]: r["text"] for r in found.collect()}
    assert [rows[i] for i in range(3)] == [texts[0], "Another start. Different close.", ""]


def test_repeated_passages_without_full_stops(spark):
    rng = random.Random(9)
    listed = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    passage, chinese = listed(60), "昨夜大雨不停河水一直上涨。镇上的人从来没有见过这么大的水。天亮的时候低处的房子都不见了。"
    texts = [f"{listed(70)} {passage} {listed(80)}", f"{listed(90)} {passage} {listed(75)}", passage, f"开始。{chinese}", f"另一个开头。{chinese}"]
    found = repeated_passages.remove_repeated_passages(docs(spark, *texts).coalesce(1).orderBy("doc_id"))
    rows = {r["doc_id"]: r["text"] for r in found.collect()}
    assert rows[0] == texts[0] and rows[3] == texts[3] and rows[4] == "另一个开头。"
    assert 165 <= len(rows[1].split()) <= 165 + 2 * repeated_passages.CUT_WORDS and len(rows[2].split()) <= 2 * repeated_passages.CUT_WORDS
    assert repeated_passages.sentences("क्या हुआ। कुछ नहीं।") == [(0, 10, "क्या हुआ"), (10, 19, "कुछ नहीं")]


def test_pipeline_over_small_tables(spark, data_root):
    import corpus_pipeline

    for name in ("sf0.001", "odd"):
        result = corpus_pipeline.run(spark, os.path.join(data_root, name))
        assert 0 < result.count() <= spark.read.parquet(os.path.join(data_root, name, "documents.parquet")).count()


def test_pipeline_stages_keep_given_columns(spark, data_root):
    import corpus_pipeline

    root = os.path.join(data_root, "sf0.001")
    given = {"score": "mine", "fingerprint": "7f", "n_words": "12", "items": "a,b", "spans": "0:3", "component": "x"}
    table = spark.read.parquet(os.path.join(root, "documents.parquet")).withColumns({name: F.lit(value) for name, value in given.items()})
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, table, root)
        assert kept.columns == table.columns, name
        rows = kept.select(*given).distinct().collect()
        assert [r.asDict() for r in rows] == [given], name


def test_secrets_in_a_long_list(spark):
    # Made-up hexadecimal keys.
    rng = random.Random(3)
    text = "\n".join("".join(rng.choices("0123456789abcdef", k=40)) for _ in range(30_000))
    model = secrets.train_secret_model([("a1B2c3D4e5F6", True), ("ordinary", False)])
    assert len(secrets.find_secrets(text, model)) == 30_000


def test_large_benchmarks_are_scanned_in_parts_or_refused(spark, monkeypatch):
    items = [f"question {i} " + " ".join(f"q{i}w{j}" for j in range(12)) for i in range(30)]
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", 400)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    monkeypatch.setattr(decontamination, "AUTOMATA", 5)
    with pytest.raises(ValueError):
        decontamination.benchmark_hits(docs(spark, "x"), benchmark)
    small = benchmark.where("item_id < 20")
    found = decontamination.benchmark_hits(docs(spark, *items[:20], odd=False), small)
    assert all(r["items"] == [str(r["doc_id"])] for r in found.collect())


def test_byte_pairs_refuse_ids_they_cannot_hold():
    with pytest.raises(ValueError):
        byte_pairs.BytePairs({b"a": 0, b"b": 60_000})
