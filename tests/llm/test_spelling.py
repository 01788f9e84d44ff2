"""Near words and spelling forms equal a comparison of every pair. The words are made up for the test."""

from __future__ import annotations

import random

from shelfscope.llm import spelling


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(counts, times=5):
    near = {w: [o for o in counts if o != w and abs(len(o) - len(w)) < 2 and edits(w, o) == 1] for w in counts}
    best = {w: min(near[w], key=lambda o: (-counts[o], o)) for w in counts if near[w]}
    form = {w: o for w, o in best.items() if counts[o] >= times * counts[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w
    return sorted((w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items())


def made_up(rng):
    words = {}
    for _ in range(60):
        word = "".join(rng.choice("aeiqrstéÿ÷") for _ in range(rng.randint(6, 9)))
        for n in (3_000, 600, 110, 20, 5, 5, 6):
            words[word] = n
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1:] + "n" * (len(word) < 7), word[:at] + "k" + word[at:],
                               word[:at] + "z" + word[at + 1:]])
    return words


def test_near_words_equal_comparing_every_pair(spark):
    counts = made_up(random.Random(4))
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    want = {r[0]: r[4] for r in expected(counts)}
    for most in (20_000, 3):  # the second cuts the trie at a deeper level
        found = {r.word: r.n_near for r in spelling.near_words(words, most).collect()}
        assert found == {w: n for w, n in want.items() if n}


def test_forms_and_roots_from_texts(spark):
    rng = random.Random(8)
    counts = {w: n // 4 + 5 for w, n in made_up(rng).items()}
    runs = [w for w, n in counts.items() for _ in range(n)] + ["short", "seldom"] * 4
    rng.shuffle(runs)
    texts = ["".join(w.upper() if w.isascii() and rng.random() < 0.2 else w for w in runs[i:i + 1]) for i in range(len(runs))]
    rows = [(" 1-".join(texts[i:i + 500]),) for i in range(0, len(texts), 500)] + [(None,), ("",), ("12 ,",)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "text string, word string").repartition(3)
    found = spelling.spelling_variants(docs).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == expected(counts)
    assert max(r.n for r in found) > 500 and any(r.root not in (r.word, r.form) for r in found)


def test_no_texts_give_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).isEmpty()
    assert spelling.spelling_variants(spark.createDataFrame([(None,)], "text string")).isEmpty()
