"""Repeated lines, benchmark leaks, shards and URL verdicts against plain versions."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

from reelkit.llm.balanced_shards import balanced_shards
from reelkit.llm.benchmark_leaks import alignment_scores, benchmark_leaks
from reelkit.llm.repeated_lines import remove_repeated_lines
from reelkit.llm.url_rules import RULES, judge_urls, page_verdicts


def test_repeated_lines(spark):
    rng = random.Random(2)
    pool = [" ".join(rng.choice("abcdéf") * 3 for _ in range(n)) for n in (2, 8, 9, 20) for _ in range(6)]
    rows = [(i, "\n".join(rng.choice([str.upper, str])(rng.choice(pool)) for _ in range(rng.randrange(9)))) for i in range(40)]
    rows += [(100, None), (101, ""), (102, "\n\n")]
    seen, expected = set(), {}
    for i, text in rows:
        kept, spans, at = [], [], 0
        for line in (text or "").split("\n"):
            key, size = line.lower(), len(line.encode())
            if line.split() and key in seen:
                spans.append((at, at + size))
            else:
                kept.append(line)
            seen.add(key)
            at += size + 1
        expected[i] = (len((text or "").split("\n")), len(spans), spans, "\n".join(kept))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, units int")
    got = {r.doc_id: (r.n_units, r.n_removed, [tuple(s) for s in r.removed], r.text) for r in remove_repeated_lines(docs).collect()}
    assert got == expected
    assert remove_repeated_lines(docs.limit(0)).collect() == []
    ranked = spark.createDataFrame([(1, "a a a a a a a a", 9), (2, "A a a a  a a a a", 3), (3, "a a a a a a a a", None)], "doc_id long, text string, age int")
    assert {r.doc_id: r.n_removed for r in remove_repeated_lines(ranked, rank_col="age").collect()} == {1: 1, 2: 0, 3: 1}


def test_short_lines_and_lines_without_spaces_repeat_too(spark):
    docs = spark.createDataFrame([(1, "Terms of use\n这是一个没有空格的句子\n\nnew"), (2, "terms of  use\n\n这是一个没有空格的句子\nother")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()} == {1: "Terms of use\n这是一个没有空格的句子\n\nnew", 2: "\nother"}


def test_repeated_sentences_go_from_longer_and_differently_broken_lines(spark):
    passage = "Yes. The ferry leaves the old harbour at six in the morning. It comes back on the evening tide."
    wrapped = passage.replace("harbour at", "harbour\nat")
    rows = [(1, f"First. {passage}"), (2, f"Another opening altogether. {passage} And another close."), (3, f"Timetable\n{wrapped}\n\nYes. It is new.")]
    got = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.text for i, r in got.items()} == {1: rows[0][1], 2: "Another opening altogether. And another close.", 3: "Timetable\n\nIt is new."}
    assert [tuple(s) for s in got[2].removed] == [(28, 28 + len(passage) + 1)]


def plain_score(item, passage):
    above, best = [0] * (len(passage) + 1), 0
    for a in item:
        now = [0]
        for j, b in enumerate(passage):
            now.append(max(0, above[j] + (1 if a == b else -1), above[j + 1] - 1, now[j] - 1))
        above, best = now, max(best, *now)
    return best


def test_alignment_equals_the_plain_recurrence():
    rng = np.random.default_rng(1)
    items = [rng.integers(5, 9, rng.integers(1, 30)).astype(np.uint64) for _ in range(150)]
    passages = [rng.integers(5, 9, rng.integers(1, 40)).astype(np.uint64) for _ in range(150)]
    assert alignment_scores(items, passages).tolist() == [plain_score(a.tolist(), b.tolist()) for a, b in zip(items, passages)]


def test_leaks_are_found_exact_and_edited(spark):
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(3000)}"
    items = {i: [word() for _ in range(rng.randrange(20, 50))] for i in range(20)}
    items[20] = ["few", "words"]
    docs, expected = [(900, None), (901, ""), (902, "few  WORDS"), (903, "few words more")], {(902, 20)}
    for i in range(200):
        text = [word() for _ in range(rng.randrange(200))]
        if i % 4 == 0:
            n = rng.randrange(20)
            copy = [w if k % 9 else "edited" for k, w in enumerate(items[n], 1)]
            text[len(text) // 2 : len(text) // 2] = copy if i % 8 else items[n]
            expected.add((i, n))
        docs.append((i, " ".join(text)))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(30, None), (31, "")], "item_id long, text string")
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert benchmark_leaks(spark.createDataFrame([], "doc_id long, text string"), benchmark).collect() == []
    assert benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark.limit(0)).collect() == []


def test_shards_are_balanced_and_keep_equal_texts_together(spark):
    rng = random.Random(6)
    texts = ["é" * rng.randrange(1, 400) + str(rng.randrange(700)) for _ in range(1500)]
    rows = [(i, rng.choice(texts)) for i in range(3000)] + [(5000, None), (5001, ""), (5001, "")]
    got = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), 7).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows)
    text, where, slots, sizes = dict(rows), defaultdict(set), defaultdict(list), Counter()
    for r in got:
        where[text[r.doc_id] or ""].add(r.shard)
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(len(s) == 1 for s in where.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 16
    assert balanced_shards(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_edited_items_from_a_template_and_short_items(spark):
    # Made up for the test: items that share all but two words, an edited copy without the two, and short items.
    rng = random.Random(6)

    def word() -> str:
        return "".join(rng.choice("abcdefgh") for _ in range(7))

    template = [word() for _ in range(28)]
    items = [(i, " ".join([word(), *template, word()])) for i in range(12)] + [(50, "largest moon of saturn"), (51, "paris"), (52, "")]
    edited = list(template)
    for i in (6, 13, 20, 27):
        edited[i] = word()
    prose = " ".join(word() for _ in range(60))
    docs = [(1, f"{prose} {' '.join(edited)} {prose}"), (2, f"{prose} the Largest moon of Saturn is {prose}"), (3, f"in paris {prose}"), (4, "Paris"), (5, prose)]
    found = benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {*((1, i) for i in range(12)), (2, 50), (4, 51)}


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split(r"[/?#]", rest)[0]
        path = re.split(r"[?#]", rest[len(host) :])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in RULES if f".{host}".endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
    rule = max(fits, key=len, default=None)
    return host, path, rule


def test_urls(spark, sf001):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url").collect()}
    got = page_verdicts(spark, sf001).collect()
    assert len(got) == len(urls)
    for r in got:
        host, path, rule = plain_verdict(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (RULES[rule] if rule else "block" if r.mined_rule else "allow")
        assert not r.mined_rule or rule is None


def test_mined_rules_block_what_resembles_blocked_pages(spark):
    # Made-up addresses: pages about pills are blocked by a fixed rule in one place and appear in others.
    rows = [(i, f"http://a{i % 5}.bad.net/pills/{i}") for i in range(40)] + [(100 + i, f"http://a{i % 5}.good.com/news/{i}") for i in range(40)]
    rows += [(200, "http://x.org/pills/7"), (201, "http://x.org/news/7"), (202, None), (203, "no scheme"), (204, "HTTP://X.ORG"), (200, "http://x.org/pills/7")]
    rules = {"bad.net/": "block", "com/": "allow"}
    got = [(r.page_id, r.host, r.verdict) for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("page_id >= 200").collect()]
    assert sorted(got) == [(200, "x.org", "block")] * 2 + [(201, "x.org", "allow"), (202, "", "allow"), (203, "", "allow"), (204, "x.org", "allow")]
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).collect() == []


def test_mined_rules_equal_a_search_of_all_token_sets(spark):
    # Made-up pages: random words below hosts that fixed rules block, allow or leave open.
    rng, words = random.Random(2), "abcdef"
    hosts = ("bad.org", "bad.org", "good.org", "open.org")
    rows = [(i, f"http://{rng.choice(hosts)}/" + "/".join(rng.sample(words, rng.randrange(1, 5)))) for i in range(120)]
    rules, support, confidence = {"bad.org/": "block", "good.org/": "allow"}, 0.04, 0.7
    held = {i: (url.split("/")[2], {"/" + w for w in url.split("/")[3:]}) for i, url in rows}
    labelled = [(tokens | set(host_tokens(host)), host == "bad.org") for host, tokens in held.values() if host != "open.org"]

    def blocks(tokens: set) -> bool:
        for size in range(1, len(tokens) + 1):
            for part in combinations(sorted(tokens), size):
                fits = [bad for own, bad in labelled if own.issuperset(part)]
                if sum(fits) >= support * len(labelled) and sum(fits) >= confidence * len(fits) > 0:
                    return True
        return False

    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules, support=support, confidence=confidence).where("rule is null").collect()
    assert {r.page_id: r.verdict == "block" for r in found} == {i: blocks(t | set(host_tokens(h))) for i, (h, t) in held.items() if h == "open.org"}
    assert len({r.verdict for r in found}) == 2


def host_tokens(host: str) -> list[str]:
    return [f"{i}.{label}" for i, label in enumerate(reversed(host.split(".")))]


def test_a_very_long_url_does_not_hold_up_mining(spark):
    # Made up for the test: one path of 40 words below a blocked and an allowed host.
    path = "/".join("word" + chr(97 + i // 26) + chr(97 + i % 26) for i in range(40))
    rows = [(i, f"http://{host}/{path}") for i, host in enumerate(("bad.org", "bad.org", "good.org", "open.org"))]
    rows += [(10 + i, f"http://good.org/{'abc'[i % 3]}") for i in range(50)]
    table = spark.createDataFrame(rows, "page_id long, url string")
    for confidence, verdict in ((0.6, "block"), (0.9, "allow")):
        found = judge_urls(table, {"bad.org/": "block", "good.org/": "allow"}, confidence=confidence)
        assert found.where("page_id = 3").first().verdict == verdict
