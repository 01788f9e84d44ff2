"""Corpus operators on small built rows, odd ones included, against plain computations."""

from __future__ import annotations

import gzip
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfscope.llm import decontaminate, language, mixing, quality, scoring, secrets, simhash, urls, warc
from shelfscope.llm.common import hashed_words
from shelfscope.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, rate string, id string"
WORDS = "alder birch cedar dogwood elm fir ginkgo hazel ivy juniper kapok larch maple nutmeg oak pine quince rowan spruce teak".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def rows():
    long = prose(5, 3000)
    texts = [prose(1, 80), prose(1, 80), prose(2, 90), None, "", " \n\t ", "one", long, "!?", prose(3, 60) + "\nÜber ſtraße   K"]
    out = [(i, t, "en", "s", len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return out + [out[2], (None, prose(4, 70), None, None, None, None, None)]


@pytest.fixture()
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_statistics_match_plain_counts(spark, docs, no_docs, rows):
    texts = {r[0]: r[1] or "" for r in rows}
    found = quality.judge_documents(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id])
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert row.kept == (len(words) >= 20)
    assert quality.judge_documents(no_docs).count() == 0


def test_quality_removes_failing_lines(spark):
    text = f"{prose(1, 30)}\nHome | News | About us | Contact\nAll rights reserved.\nno end"
    row = quality.judge_documents(spark.createDataFrame([(1, text), (2, "Home | News | Shop\n" * 12)], "doc_id long, text string"))
    kept, lost = row.orderBy("doc_id").collect()
    assert kept.clean_text == prose(1, 30) and kept.kept and not lost.kept


def test_languages_and_mixed_spans(spark, docs, no_docs):
    vowels = {"aa": "abanolera timo suna kel", "bb": "xyrk vrzt grkh plmn wqst"}
    taught = [(i, " ".join(random.Random(i).choices(vowels[lang].split(), k=40)), lang) for i in range(60) for lang in vowels]
    model = language.learn_languages(spark.createDataFrame(taught + [(99, "zz", None)], "doc_id long, text string, lang string"))
    mixed = "abanolera timo suna kel " * 8 + "xyrk vrzt grkh plmn " * 5
    asked = spark.createDataFrame([("abanolera suna",), (mixed,), (None,), ("12 !?",)], "text string")
    one, two, none, marks = (r[0] for r in asked.select(language.language_spans("text", model)).collect())
    assert one.lang == two.lang == "aa" and two.span_langs == ["aa", "bb"] and two.span_starts[1] == mixed.index("xyrk")
    assert (none.lang, marks.lang, none.score) == ("und", "und", 0.0)
    assert language.keep_identified(docs, language.learn_languages(no_docs)).count() == docs.count()
    assert language.keep_identified(no_docs, model).columns == no_docs.columns


def test_language_path_equals_search_over_all_paths():
    rng = np.random.default_rng(3)
    for _ in range(30):
        scores = rng.normal(0, 4, (6, 2))
        got = language._paths(scores, np.zeros(6, int), 5.0)

        def value(path):
            return scores[np.arange(6), path].sum() - 5.0 * (np.diff(path) != 0).sum()

        assert math.isclose(value(got), max(value(np.array([n >> i & 1 for i in range(6)])) for n in range(64)))


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(1)
    marks = [rng.getrandbits(64) for _ in range(150)]
    for mark in marks[:60]:
        for _ in range(3):
            marks.append(mark ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 4, 5, 6]))))
    signed = [(i, m - (1 << 64) if m >> 63 else m) for i, m in enumerate(marks)]
    groups = {r.mark: r.component_id for r in simhash.near_duplicate_groups(
        spark.createDataFrame(signed + [signed[0]], "id long, mark long")).collect()}
    parent = list(range(len(marks)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(marks)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= 4:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    assert all(groups[m] == root(i) for i, m in signed)


def test_one_document_of_each_group_stays(docs, no_docs):
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=lambda i: (i is None, i)) == [0, 2, 3, 6, 7, 8, 9, None]
    assert simhash.keep_one_of_each(no_docs).count() == 0


def test_components_of_long_paths(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_decontamination_finds_reordered_items(spark, docs, no_docs):
    first, second = prose(11, 20)[:-1], prose(12, 20)[:-1]
    items = spark.createDataFrame([(1, f"{first}. {second}."), (2, "too short"), (3, None)], "item_id long, text string")
    texts = [(1, f"{prose(1, 50)} {second.upper()}, {first}! {prose(2, 50)}"), (2, prose(1, 100)), (3, first[:40]), (4, None)]
    asked = spark.createDataFrame(texts, "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontaminate.contaminated(asked, items).collect()] == [(1, 1)]
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(asked, items).collect()) == [2, 3, 4]
    assert decontaminate.drop_contaminated(docs, items.limit(0)).count() == docs.count()
    assert decontaminate.contaminated(no_docs, items).count() == 0


def test_items_in_scripts_without_spaces():
    items = decontaminate.Benchmark([(1, "水在多少度时会沸腾？"), (2, "น้ำเดือดที่อุณหภูมิเท่าไร"), (3, "水は何度で沸騰しますか。")])
    for key, text in ((1, "题目：水在多少度时会沸腾,请回答"), (2, "ถาม น้ำเดือดที่อุณหภูมิเท่าไร ตอบ"), (3, "質問「水は何度で沸騰しますか」です")):
        assert items.covered(text, 0.5) == [(key, 1.0)]
    assert items.covered("今天天气很好，我们去公园散步。", 0.5) == []
    assert decontaminate.words("Über, ſtraße!") == ["über".encode(), "ſtraße".encode()]


def test_tiles_are_longest_first():
    text, item = np.array([1, 2, 3, 4, 5, 6, 9, 7, 8, 1, 2, 3]), np.array([7, 8, 1, 2, 3, 4, 5, 6])
    assert decontaminate.tile(text, item, 2) == [(0, 2, 6), (7, 0, 2)]


def test_secrets(spark, docs, no_docs):
    # Every credential here is made up for the test.
    rng = random.Random(2)
    keys = ["".join(rng.choices("0123456789abcdef", k=32)) for _ in range(300)]
    taught = spark.createDataFrame([(i, f'{prose(i, 5)} token = "{k}" {prose(i, 3)[:-1]} {prose(i, 9).replace(" ", "")[:30]}')
                                    for i, k in enumerate(keys)], "doc_id long, text string")
    formats = secrets.learn_formats(secrets.examples(taught))
    text = f"é Password: abc123! secret=x {keys[0][:20]} AKIA{'A1' * 8} {keys[1]}"
    found = [(text[a:b], kind) for a, b, kind in secrets.spans_of(text, formats)]
    assert found == [("Password: abc123", "assign"), (keys[0][:20], "format"), (f"AKIA{'A1' * 8}", "access"), (keys[1], "hex")]
    assert secrets.masked(text, formats) == "é [secret]! secret=x [secret] [secret] [secret]"
    assert secrets.redact_secrets(docs).count() == docs.count()
    assert secrets.redact_secrets(docs).where("text IS NULL").count() == 1
    assert secrets.redact_secrets(no_docs).columns == no_docs.columns


def test_secrets_joined_to_others():
    # Every credential here is made up for the test.
    rng = random.Random(2)
    keys = ["".join(rng.choices("0123456789abcdef", k=20)) for _ in range(300)]
    formats = secrets.Formats([("hex", k) for k in keys] + [("ordinary", prose(i, 9).replace(" ", "")[:30]) for i in range(300)])
    access = f"AKIA{'A1' * 8}"
    for text in (f"{access}/{keys[0]}", f"{keys[0]}/{access}", f"x {keys[0]}.{access}/{keys[1]} y"):
        found = {(text[a:b], kind) for a, b, kind in secrets.spans_of(text, formats)}
        assert found == {(access, "access")} | {(k, "format") for k in keys[:2] if k in text}


def test_rates_meet_the_targets(spark, docs, no_docs):
    texts = [(i, prose(i, 40) + (" rude vile" if i % 4 == 0 else " kind calm"), "bad" if i % 4 == 0 else "fine") for i in range(200)]
    asked = spark.createDataFrame(texts, "doc_id long, text string, domain string")
    domains = mixing.learn_domains(asked, asked.select("doc_id", "domain"))
    judged = asked.select(mixing.domain_posteriors("text", domains).alias("f")).select("f.*")
    steps = mixing.fit_rates(judged, domains.names, {"bad": 0.1, "fine": 0.9})
    rows = judged.withColumn("rate", mixing.rate_after(steps)).collect()
    total = sum(r.n_tokens for r in rows)
    assert all(r.rate >= 0 for r in rows)
    assert abs(sum(r.n_tokens * r.rate * r.domains[0] for r in rows) / total - 0.1) < 0.002
    mixed = mixing.mix_documents(asked.select("doc_id", "text"), asked.select("doc_id", "domain"), {"bad": 0.1, "fine": 0.9})
    assert mixed.count() == sum(r.rate > 0 for r in rows) and mixed.where("rate < 1").count() > 0
    none = asked.select("doc_id", "domain").limit(0)
    assert mixing.mix_documents(docs, none, {"bad": 1.0}).count() == docs.count()
    assert mixing.mix_documents(no_docs, none, {"bad": 1.0}).count() == 0


def test_url_rules_and_reputation(spark):
    pages = [(1, "https://A.Example.org/es/x?q"), (2, "http://a.org"), (3, None), (4, "no scheme"), (5, "https://b.com/de/1#x")]
    pages += [(100 + i, f"https://{'bad' if i % 2 else 'good'}.net/{i}") for i in range(200)]
    labels = [(100 + i, i % 2) for i in range(100)] + [(1, None)]
    found = {r.page_id: r for r in urls.judge_pages(spark.createDataFrame(pages, "page_id long, url string"),
                                                    spark.createDataFrame(labels, "page_id long, bad int")).collect()}
    assert len(found) == len(pages)
    assert (found[1].host, found[1].path, found[1].rule, found[1].verdict) == ("a.example.org", "/es/x", "example.org/es/", "block")
    assert (found[2].path, found[2].rule) == ("", None) and (found[3].host, found[4].path) == ("", "")
    assert found[5].rule == "com/de/" and found[299].verdict == "block" and found[298].verdict == "allow"


def test_archives_round_trip(spark, out_dir):
    pages = [(3, "http://a/ä b", "<p>same</p>"), (1, None, "<p>same</p>"), (2, "http://b", None), (4, "http://c", "x\r\n\r\ny")]
    written = warc.normalise_archives(warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), out_dir))
    found = {r.record_id: r for r in warc.read_archives(written).collect()}
    assert bytes(found["<urn:page:4>"].payload) == b"x\r\n\r\ny" and bytes(found["<urn:page:2>"].payload) == b""
    assert (found["<urn:page:3>"].record_type, found["<urn:page:3>"].refers_to) == ("revisit", "<urn:page:1>")
    assert found["<urn:page:3>"].payload_bytes == 11 and found["<urn:page:1>"].record_type == "response"
    for row in written.collect():
        with gzip.open(row.path) as stream:
            assert sum(1 for _ in warc.read_records(stream)) == row.records
    assert warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), out_dir).count() == 0


def test_sampled_texts_are_distinct(spark):
    rows = [("often",)] * 500 + [(None,), ("",)] + [(f"text {i}",) for i in range(40)]
    texts = spark.createDataFrame(rows, "text string")
    drawn = scoring.sampled_texts(texts, 10)
    assert len(drawn) == len(set(drawn)) == 10 and set(drawn) < {r[0] for r in rows}
    assert len(scoring.sampled_texts(texts, 100)) == 41 and scoring.sampled_texts(texts.limit(0), 10) == []


def test_hashed_words_split_at_ascii_space_only():
    hashes, owner = hashed_words(["A b c a", "", "a"])
    assert owner.tolist() == [0, 0, 0, 2] and hashes[0] == hashes[2] == hashes[3] != hashes[1]
