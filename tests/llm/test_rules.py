"""URL rules and quality rules against direct loops over small invented inputs."""

import random
import re
from collections import Counter
from fnmatch import fnmatchcase

import pytest
from pyspark.sql import functions as F

from roadpulse.llm.quality import judge_documents, repeated_words, words
from roadpulse.llm.urls import PATTERN_RULES, SITE_RULES, PatternRule, judge_urls


def verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for r in SITE_RULES:
        site, start = r.site.split("/", 1)
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
            fits.append((len(r.site), r.site, r.verdict))
    if fits:
        return host, path, max(fits)[1], max(fits)[2]
    marked = {f"*^{word}^*/" for word in re.findall(r"[^\W_]+", host)} & {p.pattern for p in PATTERN_RULES}
    return host, path, None, "block" if marked else "allow"


def test_urls_match_a_loop_over_all_rules(spark):
    hosts = ["a.example.net", "Example.NET", "b.example.com", "xexample.com", "x.org", "org", "net", "cheap-pills.example.com", "", "é.NET:80", "spamfarm.io"]
    paths = ["", "/", "/en", "/en/", "/EN/", "/en/x/de/", "/de/1?x=/fr/", "/fr/#top", "?net/", "#/net/", "/fr/a://b.net/", "/pills/"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "net/", "example.net/en/", "://", "a\n://b.net/c\nd"]
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls * 2)], "page_id bigint, url string, rule int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert got == {i: verdict(u) for i, u in enumerate(urls * 2)}
    assert judge_urls(pages.limit(0)).collect() == []


def test_thousands_of_patterns_match_a_loop_over_all(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcé1", k=3)) for _ in range(60)]
    shapes = ["{}.{}/", "{}-*.{}/", "*.{}/{}/", "{}.*/{}", "*{}.{}/*/{}/", "{}.{}/*.{}/"]
    patterns = {rng.choice(shapes).format(*rng.choices(words, k=3)): rng.choice(["block", "allow"]) for _ in range(10_000)}
    urls = []
    for _ in range(150):
        a, b, c, d = rng.choices(words, k=4)
        urls += [f"{a}.{b}", f"{a}-{c}.{b}/{d}/", f"x.{a}.{b}/{c}/{d}/x", f"{a}.{b}/{c}.{d}/"]

    def fitting(url):
        host, slash, path = url.partition("/")
        names = [host.split(".", i)[i] for i in range(host.count(".") + 1)]
        for pattern in patterns:
            site, _, start = pattern.partition("/")
            if any(fnmatchcase(name, site) for name in names) and (not start or slash and fnmatchcase(path, start + "*")):
                yield pattern

    expected = [max(fitting(url), default=None) for url in urls]
    pages = spark.createDataFrame([(i, "http://" + url) for i, url in enumerate(urls)], "page_id bigint, url string")
    got = judge_urls(pages, (), [PatternRule(*item) for item in patterns.items()]).collect()
    assert {r.page_id: (r.pattern, r.verdict) for r in got} == {i: (p, patterns.get(p, "allow")) for i, p in enumerate(expected)}
    assert 50 < sum(p is not None for p in expected) < len(urls)


def test_patterns_must_name_a_whole_word(spark):
    pages = spark.createDataFrame([(1, "http://a.b/")], "page_id bigint, url string")
    with pytest.raises(ValueError, match="no whole word"):
        judge_urls(pages, (), [PatternRule("*casino*/")])


def figures(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(w, w[1:], w[2:]))
    covered = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(w) < 50 or 100 * len(covered) > 50 * len(w)
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_figures_match_direct_counts(spark):
    rng = random.Random(6)
    rows = []
    for i in range(150):
        vocabulary = [f"w{k}é🙂"[: rng.randrange(2, 6)] for k in range(rng.choice([2, 9, 60, 900]))] + ["#", "|x|", "\x85"]
        text = "".join(rng.choice(vocabulary) + rng.choice([" ", "  ", "\n", " \n", "\t", "\x0b", "\r\n"]) for _ in range(rng.randrange(300)))
        rows.append((i, text, rng.choice(["a", "b", None])))
    rows += [(200, None, "a"), (201, "", None), (202, "a a a a", "a"), (202, "a a a a", "a"), (203, "x y x y x", "a")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string").withColumn("kept", F.lit(3))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = judge_documents(documents).select("doc_id", *names).collect()
    assert sorted(map(tuple, got)) == sorted((d, *figures(t)) for d, t, _ in rows)
    assert judge_documents(documents.limit(0)).collect() == []


def test_millions_of_words(spark):
    n = 2_000_000
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: F.hex(i)), F.lit("1 2 3 x"))
    assert spark.range(1).select(repeated_words(words(text)).alias("n")).first().n == 6


def test_boilerplate_documents_are_rejected_and_copies_are_not(spark):
    rng = random.Random(7)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))

    menu = "\n".join(prose(20) for _ in range(4))
    rows = [(i, f"{menu}\n{prose(10)}", "site") for i in range(50)]  # almost nothing but the menu
    rows += [(100 + i, f"{menu}\n{prose(200)}", "site") for i in range(10)]
    copied = prose(60)
    rows += [(200 + i, copied, "site") for i in range(60)] + [(300, f"{menu}\n{prose(10)}", "other")]
    got = judge_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert {r.doc_id for r in got if not r.kept} == set(range(1, 50))


def test_boilerplate_lines_leave_all_texts_but_the_first(spark):
    rng = random.Random(8)
    prose = ["\n\n".join(" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(40)) for _ in range(2)) for _ in range(30)]
    rows = [(i, f"Share this {i}\n{p}\nshare  this 7", "site") for i, p in enumerate(prose)]
    got = judge_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert {r.doc_id: (r.clean_text, r.lost_words) for r in got} == {i: (p, 6) if i else (rows[0][1], 0) for i, p in enumerate(prose)}
