"""The similarity join against a comparison of all pairs."""

import random

from stratum.llm.jaccard_join import similar_groups


def brute_groups(rows, size, percent):
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return {(d, len(sets[i]), min(rows[j][0] for j in range(len(rows)) if group[j] == group[i]))
            for i, (d, _) in enumerate(rows)}


def sample_rows():
    rnd = random.Random(4)
    word = lambda: rnd.choice("aa bb cc dd ee ff gg hh ii jj kk ll mm nn oo".split()) + str(rnd.randint(0, 30))
    texts = []
    for _ in range(12):
        base = [word() for _ in range(rnd.randint(12, 90))]
        for _ in range(rnd.randint(1, 14)):  # near copies with more and more changed words
            texts.append(" ".join(base))
            base[rnd.randrange(len(base))] = word()
    texts += [None, "", " \n", "One two", "one\ttwo", "two one", "x" * 3_000_000, "X" * 3_000_000]
    texts += [texts[0]] * 40
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


def test_groups_equal_those_of_all_pairs(spark):
    rows = sample_rows()
    docs = spark.createDataFrame([(i, t, "own", 5) for i, t in rows], "doc_id long, text string, set_key string, gram int")
    for size, percent in ((5, 80), (2, 60)):
        got = [tuple(r) for r in similar_groups(docs.repartition(5), size, percent).collect()]
        assert len(got) == len(rows)
        assert set(got) == brute_groups(rows, size, percent)


def test_repeated_missing_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (None, "q r s t u v"),
                                  (None, None), (5, "other words"), (4, "other words")], schema)
    got = sorted(map(tuple, similar_groups(docs).collect()), key=str)
    assert got == sorted([(5, 2, 5), (5, 2, 5), (None, 2, 5), (None, 2, None), (None, 0, None), (5, 1, 4), (4, 1, 4)], key=str)
    assert similar_groups(docs.limit(0)).collect() == []


def test_copies_link_without_the_original_id(spark):
    text = " ".join(f"w{k}" for k in range(100))
    docs = spark.createDataFrame([(None, text), (1, f"{text} one more"), (2, f"{text} another end")], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in similar_groups(docs).collect()} == {None: None, 1: 1, 2: 1}
