"""The filter audit against every order run step by step, with copies spread over files."""

import random
import re
from itertools import permutations

from stratum.llm import filter_audit
from stratum.llm.filter_audit import audit_filters, audit_orders, count_failures

SCHEMA = "doc_id long, text string, source string, part string, failed int"


def made_up_documents(n, seed=1):
    """Few distinct texts, so that most have copies with smaller and larger ids."""
    rnd = random.Random(seed)
    words = ["word", "Word", "BIG", "a", "é", "x#y", "of", "50%"]
    texts = [None, "", " "] + [" ".join(rnd.choice(words[:k]) + (str(i) if k % 2 else "") for i in range(rnd.choice([5, 49, 50, 60, 300])))
                               for k in (1, 2, 3, 4, 5, 6, 7, 8) for _ in range(3)]
    ids = rnd.sample(range(-50, 10 * n), n)
    return [(i, rnd.choice(texts), rnd.choice(["web", "book", None, ""])) for i in ids]


def step_by_step(docs, labels):
    def failed(i, text):
        text = text or ""
        words = [w for w in re.split(r"[ \t-\r]+", text) if w]
        return {f for f, fails in zip("ABCDE", (
            len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            bool(re.search("[#$%&*|]", text)), i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in docs))) if fails}

    rows = [(part or "", failed(i, text), labels.get(i, (0, 0))) for i, text, part in docs]
    out, shapley = {}, {}
    for part in {r[0] for r in rows}:
        for order in permutations("ABCDE"):
            left = [(f, lab) for p, f, lab in rows if p == part]
            everything = left
            for k, own in enumerate(order, 1):
                gone = [(f, lab) for f, lab in left if own in f]
                left = [(f, lab) for f, lab in left if own not in f]
                fails = [f for f, _ in everything if own in f]
                shapley[part, own] = shapley.get((part, own), 0) + len(gone)
                out[part, "".join(order), k] = [len(left), len(gone), len(fails) - len(gone), sum(f == {own} for f in fails),
                                                sum(lab[0] == 1 for _, lab in gone), sum(lab[1] == 1 for _, lab in gone)]
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def test_every_order_equals_running_it(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(filter_audit, "TEXTS_PER_STATE", 40)
    docs = made_up_documents(240)
    docs += [docs[0], docs[0], (None, docs[1][1], "web"), (None, None, None)]
    labels = {i: (i % 2, i % 3 % 2) for i, _, _ in docs[:150] if i is not None}
    frame = spark.createDataFrame([(*d, "x", 9) for d in docs], SCHEMA)
    frame.repartition(7).write.parquet(str(tmp_path / "docs"))
    rows = [(i, q, t) for i, (q, t) in labels.items()] + [(None, 1, 1), (docs[0][0], None, None)]
    got = audit_filters(spark, str(tmp_path / "docs"), spark.createDataFrame(rows, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == step_by_step(docs, labels)
    assert len(got) == 3 * 600


def test_later_files_change_earlier_counts(spark, tmp_path):
    docs = sorted(made_up_documents(80, seed=2), key=lambda d: -d[0])  # smaller ids come later
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    folder, out, progress = (str(tmp_path / name) for name in ("docs", "out", "progress"))
    for at in (0, 30, 60):
        spark.createDataFrame([(*d, "x", 9) for d in docs[at:at + 30]], SCHEMA).coalesce(2).write.mode("append").parquet(folder)
        count_failures(spark, folder, labels, out, progress, state_keys=3, files_per_step=1)
        got = audit_orders(spark.read.parquet(out)).collect()
        assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == step_by_step(docs[:at + 30], {})


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "docs"))
    assert audit_filters(spark, str(tmp_path / "docs"), spark.createDataFrame([], "doc_id long, quality int, toxic int")).collect() == []
