"""Quality, toxicity, language, decontamination, URL and HTML filters on small made-up rows."""

import math
import random
import re
import time
from collections import Counter
from hashlib import sha256

from stratum.llm.decontaminate import cut_passages, find_contamination
from stratum.llm.html_text import extract_text, main_text
from stratum.llm.language import identify_languages
from stratum.llm.quality import COUNTS, judge_quality, keep_good
from stratum.llm.toxicity import Matcher, Term, drop_toxic, find_terms, score_toxicity
from stratum.llm.url_filter import judge_urls, path_templates

ODD = [None, "", " \n\n", "one", "a b a b a b a b a b a b a b a b a b a b a b a b", "x\ny\nx\nx \n#*$%&|<>", "é ü\tß", "w" * 2_000_000]


def prose(rnd, letters="abcdefgh", n=80):
    return " ".join("".join(rnd.choices(letters, k=rnd.randint(2, 7))) for _ in range(n))


def test_quality_counts_and_learned_verdicts(spark):
    rnd = random.Random(1)
    good, junk = [prose(rnd) for _ in range(60)], [re.sub(" ", "*** ", prose(rnd)) for _ in range(60)]
    texts = ODD + good + junk
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(i < len(ODD) + 60)) for i in range(len(ODD), len(texts), 2)] + [(None, 1), (1, None)],
                                   "doc_id long, quality int")
    got = {r.doc_id: r for r in judge_quality(docs, labels).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        seen = Counter(windows)
        repeated = {j for k, w in enumerate(windows) if seen[w] > 1 for j in range(k, k + 8)}
        lines = Counter(x for x in (text or "").split("\n") if x.strip(" \t\r\v\f"))
        assert [got[i][c] for c in COUNTS] == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                               sum(lines.values()) - len(lines), len(repeated)]
        assert got[i].base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        if i >= len(ODD):
            assert got[i].kept == (i < len(ODD) + 60)
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}
    assert judge_quality(docs.limit(0), labels.limit(0)).collect() == []
    assert judge_quality(docs, labels.limit(0)).count() == len(texts)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_finds_what_edit_distance_finds():
    terms = [Term("villain", False, 1.0, True), Term("vile", False, 1.0, False), Term("grump", True, 1.0, False)]
    matcher, rnd = Matcher(terms), random.Random(3)
    words = ["".join(rnd.choices("vilangrmpe", k=rnd.randint(1, 8))) for _ in range(3000)]
    words += ["vilain", "villains", "villian", "vvillain", "illain", "vilen", "vile", "grumpy", "grum", "villain"]
    for w in words:
        want = w == "vile" or w.startswith("grump") or (w[0] == "v" and distance(w, "villain") <= 1)
        assert (matcher[w] is not None) == want, w


def test_automaton_finds_misspelt_stems():
    matcher, rnd = Matcher([Term("villain", False, 1.0, True), Term("grump", True, 1.0, True)]), random.Random(4)
    words = ["".join(rnd.choices("grumpe", k=rnd.randint(1, 8))) for _ in range(3000)]
    words += ["grunpy", "grmpiest", "grummpy", "gump", "grum", "grumbling", "grumpy", "rumpy", "grxmpes", "villein", "villeins"]
    for w in words:
        bent = any(w[n - 1] == "p" and distance(w[:n - 1], "grum") <= 1 for n in range(1, len(w) + 1)) or distance(w, "grump") <= 1
        want = (w[0] == "g" and bent) or w == "villein"
        assert (matcher[w] is not None) == want, w
        assert not want or matcher[w][1] != w.startswith("grump"), w


def test_quotation_marks_count_wherever_a_long_text_is_cut(monkeypatch):
    matcher = Matcher([Term("blorgnak", False, 1.0, False)])  # an invented insult
    text = 'They wrote "you are a blorgnak indeed" to us. ' * 30
    for part in (7, 64, 1 << 20):
        monkeypatch.setattr("stratum.llm.toxicity.PART", part)
        assert find_terms(text, matcher) == {(0, False, True): 30}


def test_toxicity_finds_misspellings_of_inflected_terms(spark):
    rnd = random.Random(6)
    # "blorgnak" is an invented insult.
    texts = [f"{prose(rnd)} blorgnak{'s' * (k % 2)} {prose(rnd, n=9)}" if k % 3 == 0 else prose(rnd) for k in range(240)]
    texts += ["what a blorgnik he is", "those blorgniks again", "what a day it is"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)], "doc_id long, toxic int")
    got = {r.doc_id: r.predicted for r in score_toxicity(docs, labels).collect()}
    assert [got[240 + k] for k in range(3)] == [1, 1, 0]


def test_toxicity_learns_terms_finds_misspellings_and_respects_quotes(spark):
    rnd = random.Random(2)
    # "blorgnak" and words from "zzart" on are invented insults.
    insult = lambda k: ["blorgnak", "zzart" + "aeiou"[k % 5]][k % 2]
    texts = [f"{prose(rnd)} {insult(k)} {prose(rnd, n=9)} {insult(k)}" if k % 3 == 0 else prose(rnd) for k in range(240)]
    extra = [None, "", "you blorgnik and blorgnakk of a man", "he said \"what a day\" and left"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts + extra)], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(180)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    assert all(got[i].predicted == (i % 3 == 0) for i in range(240))
    assert [got[240 + k].predicted for k in range(4)] == [0, 0, 1, 0]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.doc_id for r in drop_toxic(docs, labels).collect()} == {i for i, r in got.items() if not r.predicted}
    assert score_toxicity(docs, labels.limit(0)).count() == 244 and score_toxicity(docs.limit(0), labels).count() == 0


def test_languages(spark):
    rnd = random.Random(5)
    letters = {"xa": "abcdefg", "xb": "mnopqrs", "xc": "äöüß中"}
    rows = [(k, prose(rnd, letters[lang], rnd.randint(3, 50)), lang) for k, lang in enumerate(list(letters) * 40)]
    rows += [(900, None, "xa"), (901, "12 -- !", None), (902, "", None), (None, "abc fed gab", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_languages(docs, docs.where("doc_id < 60").select("doc_id", "lang")).collect()}
    assert all(got[k].lang_pred == lang for k, _, lang in rows[:120])
    assert [(got[k].lang_pred, got[k].score) for k in (900, 901, 902)] == [("und", 0.0)] * 3 and got[None].lang_pred == "xa"
    assert {r.lang_pred for r in identify_languages(docs, docs.limit(0)).collect()} == {"und"}


def test_language_with_a_rare_second_script(spark):
    rnd = random.Random(8)
    # One text in ten of "xa" is written in letters that it partly shares with "xb"; two of "xb" have the wrong label.
    rows = [(k, prose(rnd, "mnopwvyz" if k % 20 == 0 else "abcdefg", 40), "xa") for k in range(0, 800, 2)]
    rows += [(k, prose(rnd, "mnopqrs", 40), "xa" if k in (1, 3) else "xb") for k in range(1, 800, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in identify_languages(docs, docs.where("doc_id < 600").select("doc_id", "lang")).collect()}
    assert all(got[k] == ("xb" if k % 2 else "xa") for k in range(800))


def test_contamination_equals_brute_force(spark, monkeypatch):
    rnd = random.Random(7)
    pool = "red blue green tree house river stone cloud été x1".split()
    text = lambda n: " ".join(rnd.choice(pool) for _ in range(n))
    items = [(1, text(25)), (2, text(12)), (3, text(4)), (4, None), (5, "?!"), (6, "unseen words only"), (7, text(12))]
    items.append((8, items[0][1]))
    texts = [None, "", text(300), f"Start, {items[1][1].replace('e', 'E')}! end", f"{items[2][1]}-{items[2][1]}", items[0][1] + text(90) + items[6][1]]
    texts += [text(60) for _ in range(40)]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    low = lambda t: word.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    want = {}
    for d, t in enumerate(texts):
        words, hit, found = low(t), set(), set()
        for item, other in items:
            w = low(other)
            size = min(10, len(w))
            for a in range(len(w) - size + 1 if w else 0):
                for b in range(len(words) - size + 1):
                    if words[b:b + size] == w[a:a + size]:
                        hit.update(range(b, b + size)), found.add(str(item))
        want[d] = (len(words), len(hit), len(found), sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    docs = spark.createDataFrame([(i, t, "h", "r") for i, t in enumerate(texts)], "doc_id long, text string, hits string, row string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (1 << 25, 60):  # in one pass, and in several
        monkeypatch.setattr("stratum.llm.decontaminate.BLOCK_BYTES", block)
        assert {r.doc_id: tuple(r)[1:6] for r in find_contamination(docs, benchmark).collect()} == want
        cut = cut_passages(docs, benchmark)
        kept = {r.doc_id: r for r in cut.collect()}
        assert cut.columns == docs.columns and all(kept[d].text == texts[d] for d, w in want.items() if not w[4])
        assert kept[3].text == "Start, ! end" and 4 not in kept
    assert find_contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert find_contamination(docs.limit(0), benchmark).collect() == []


def test_url_rules_and_templates(spark):
    urls = {1: "https://A.Example.com/en/1?x=/fr/", 2: "http://www.example.com/en/2#a", 3: "http://x.net/es/3", 4: "http://x.net",
            5: None, 6: "no scheme/en/", 7: "http://a.com/b://c/d", 8: "http://notexample.com/en/9"}
    more = [(100 + k, f"http://site.org/{'casino' if k % 2 else 'news'}/{k}") for k in range(60)]
    pages = spark.createDataFrame([(k, u, "z") for k, u in [*urls.items(), *more]], "page_id long, url string, template string")
    got = {r.page_id: r for r in judge_urls(pages).collect()}
    assert len(got) == 68
    assert [tuple(got[k])[1:5] for k in urls] == [
        ("a.example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        ("x.net", "/es/3", "net/es/", "block"), ("x.net", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("a.com", "/b://c/d", "com/", "allow"), ("notexample.com", "/en/9", "com/", "allow")]
    assert all(got[100 + k].verdict == ("block" if k % 2 else "allow") for k in range(60))
    assert got[101].template == "/casino/*"
    assert judge_urls(pages.limit(0)).collect() == []


def test_single_bad_urls_and_deep_branches(spark):
    urls = [f"http://site{k}.org/news/{k}" for k in range(60)] + ["http://lone.org/casino/1", "http://pair.org/casino", "http://pair.org/x/spam"]
    deep = [f"http://deep.org/a/b/c/d/e/f/g/{'casino' if k % 2 else 'news'}/x/{k}" for k in range(60)]
    pages = spark.createDataFrame(list(enumerate(urls + deep)), "page_id long, url string")
    got = {r.page_id: r for r in judge_urls(pages).collect()}
    assert [got[k].verdict for k in range(63)] == ["allow"] * 60 + ["block"] * 3
    assert all(got[63 + k].verdict == ("block" if k % 2 else "allow") for k in range(60))
    assert got[64].template.endswith("/casino/*/*")


PARAGRAPH = "The river rose, slowly at first; then, by noon, it had reached the old mill. Nobody was hurt. "


def test_main_text(spark):
    body = f"<h1>High &amp; low</h1><p>{PARAGRAPH * 3}</p><p>Short <b>one</b>s,\n too.<br>End</p>"
    want = " ".join(f"High & low {PARAGRAPH * 3} Short ones, too. End".split())
    menu = "<ul>" + "".join(f"<li><a href='/{k}'>Link {k}</a>" for k in range(30)) + "</ul>"
    around = (f"<html><head><title>T</title><script>if (a<b) x='</p>'</script></head><body><div id=top class='header'>Site</div>"
              f"<nav>{menu}</nav>%s<div class='sidebar'>{menu}</div><form>Name <input></form><div class='comments'><p>{PARAGRAPH}</p></div>"
              f"<footer>&copy; all</footer></body></html>")
    assert main_text(around % f"<article>{body}</article>") == want
    assert main_text(around % f"<div class='story'>{body}<div class='ad'>Buy, buy, buy!</div></div>") == want
    assert main_text(f"<nav>{menu}</nav><article>{body}") == want  # cut off
    pages = spark.createDataFrame([(1, "u", None, "t"), (2, None, "", "t"), (3, "u", f"<nav>{menu}</nav>", "t"), (4, "u", "<", "t"),
                                   (5, "u", f"<article>{body}</article>", "t")], "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in extract_text(pages).collect()}
    assert [got[k].text for k in (1, 2, 3)] == [""] * 3 and got[5].n_chars == len(want)


def test_main_text_keeps_all_parts_of_an_article():
    long, short = PARAGRAPH * 30, [f"Line {k} is short, but it belongs here as well." for k in range(100)]
    parts = f"<div><p>{long}</p></div>" + "".join(f"<p>{s}</p>" for s in short)
    want = " ".join([*long.split(), *short])
    menu = "<ul>" + "".join(f"<li><a href='/{k}'>Link {k}</a>" for k in range(30)) + "</ul>"
    assert main_text(f"<body>{menu}<article>{parts}</article></body>") == want
    assert main_text(f"<body>{menu}<div>{parts}</div></body>") == want
    lead = "<h1>High water</h1><h2>Mill</h2><p>A lead of one sentence, not long, stands above.</p>"
    assert main_text(f"<body>{menu}<div>{lead}<div><p>{long}</p></div></div>") == " ".join(
        f"High water Mill A lead of one sentence, not long, stands above. {long}".split())
    assert main_text(f"<body>{menu}<h1>High water</h1><div><p>{long}</p></div>") == " ".join(f"High water {long}".split())


def test_main_text_of_wrapped_pages():
    want = " ".join((PARAGRAPH * 3).split())
    body, comments = f"<p>{PARAGRAPH * 3}</p>", f"<div class='comments'><article class='comment'><p>{PARAGRAPH}</p></article></div>"
    for wrapper in ("div class='content has-sidebar'", "div class='post no-comments'", "div class='page sidebar-left'", "form", "form id=login"):
        for inner in (body, f"<article>{body}</article>", f"<article>{body}</article>{comments}", f"<div>{body}</div>{comments}"):
            assert main_text(f"<body><{wrapper}>{inner}</{wrapper.split()[0]}></body>") == want, (wrapper, inner)
    assert main_text(f"<article>{body}</article><div class='comments'>{f'<p>{PARAGRAPH}</p>' * 9}</div>") == want
    assert main_text(f"<main><article>{body}</article><div class='comments'>{f'<p>{PARAGRAPH}</p>' * 9}</div></main>") == want
    assert main_text(f"<main><h1>Mill</h1><form>{body}</form></main>") == f"Mill {want}"
    assert main_text("<div class='menu'><a href='/'>Home</a></div><form>Name <input></form>") == ""


def test_main_text_leaves_out_what_lies_beside_an_article():
    sentences = "They said, loudly, that it was wrong; nobody, they wrote, should ever have agreed to it. " * 6
    article = "<article><h1>Title</h1><p>The first sentence, which is short. The second one follows, as it should.</p><p>End.</p></article>"
    want = "Title The first sentence, which is short. The second one follows, as it should. End."
    for name in ("commentList", "userComments", "cookieBanner", "disclaimer", "gdpr", "legal", "respond", "responses", "thread"):
        for page in (f"{article}<div class='{name}'><p>{sentences}</p></div>", f"<div id={name}><p>{sentences}</p></div>{article}"):
            assert main_text(f"<html><body>{page}</body></html>") == want


def test_main_text_of_deeply_nested_pages():
    for tag in ("div", "article", "span", "form", "x"):
        started = time.process_time()
        assert main_text(f"<{tag}>" * 50_000 + "A sentence, at the very bottom." + "</b>" * 10_000) == "A sentence, at the very bottom."
        assert time.process_time() - started < 5


def test_one_bad_branch_among_many_good_ones(spark):
    urls = [f"http://host.org/section{chr(97 + k // 26)}{chr(97 + k % 26)}/page" for k in range(300)] + [f"http://host.org/casino/page{k}" for k in range(20)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in judge_urls(pages, rules=[]).collect()}
    assert [k for k in got if got[k].verdict == "block"] and all((got[k].verdict == "block") == (k >= 300) for k in got)
    assert {got[k].template for k in range(300)} == {"/*/*"}


def test_url_templates_equal_a_tree_built_branch_by_branch(spark):
    rnd = random.Random(3)
    rows = []
    for _ in range(600):
        shape = [rnd.choice("abcdef") for _ in range(rnd.randint(0, 3))]
        rows.append((rnd.choice(["h", "i"]), shape, int(rnd.random() < (0.9 if shape[:1] == ["a"] or shape[1:2] == ["f"] else 0.1))))

    def grow(members, level, template, out):
        """``members`` are (shape, bad) below one node."""
        for shape, _ in members:
            if len(shape) <= level:
                out[tuple(shape)] = template
        members = [m for m in members if len(m[0]) > level]
        n, bad = len(members), sum(b for _, b in members)
        if bad in (0, n) or len({tuple(s) for s, _ in members}) == 1:
            for shape, _ in members:
                out[tuple(shape)] = template + "/*" * (len(shape) - level)
            return
        branches = {s[level] for s, _ in members}
        merged = []
        for branch in branches:
            own = [m for m in members if m[0][level] == branch]
            k, b = len(own), sum(x for _, x in own)
            off = 0 if k == n else (b / k - (bad - b) / (n - k)) ** 2 * k * (n - k) / (n * bad / n * (1 - bad / n))
            if off > 4 + 2 * math.log(len(branches)):
                grow(own, level + 1, f"{template}/{branch}", out)
            else:
                merged += own
        if merged:
            grow(merged, level + 1, template + "/*", out)

    want = {}
    for host in "hi":
        out = {}
        grow([(s, b) for h, s, b in rows if h == host], 0, "", out)
        want |= {(host, shape): template for shape, template in out.items()}
    urls = spark.createDataFrame(rows, "host string, shape array<string>, bad int")
    assert {(r.host, tuple(r.shape)): r.template for r in path_templates(urls).collect()} == want
