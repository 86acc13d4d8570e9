"""Address templates, integer clusters and phrases on small made-up rows, against brute force."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm import centroids, phrases, url_templates

RULES = {"org/": "allow", "example.org/es/": "block", "com/fr/": "allow", "com/de/": "block", "a.com/de/x": "allow"}


def test_rules_and_parts_of_addresses(spark):
    cases = [
        ("http://News.Example.ORG/es/1?x=/#y", "news.example.org", "/es/1", "example.org/es/", "block"),
        ("x://y://z", "y:", "//z", None, None),
        ("https://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
        ("https://a.com/de/xy", "a.com", "/de/xy", "a.com/de/x", "allow"),
        ("https://b.a.com/de/y#t", "b.a.com", "/de/y", "com/de/", "block"),
        ("https://org?/es/", "org", "", None, None),
        ("no scheme.org/es/", "", "", None, None),
        (None, "", "", None, None),
        (None, "", "", None, None),
    ]
    rows = [(i, c[0], "clash", True) for i, c in enumerate(cases)]
    urls = spark.createDataFrame(rows, "page_id long, url string, host string, open boolean")
    got = url_templates.filter_urls(urls, RULES).orderBy("page_id").collect()
    for row, (_, host, path, rule, verdict) in zip(got, cases, strict=True):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict in ("allow", "block") and (verdict is None or row.verdict == verdict)
    assert url_templates.filter_urls(urls.limit(0), RULES).count() == 0
    assert {r.verdict for r in url_templates.filter_urls(urls, {}).collect()} == {"allow"}


def test_templates_follow_labels_of_like_addresses(spark):
    rows = []
    for i in range(400):
        for section, wanted in (("shop", False), ("offers", False), ("news", True)):
            rows.append((len(rows), "h", f"/{section}/{i}/p{i % 3}/", wanted if i % 2 else None))
    rows.append((len(rows), "other", "/shop/1", None))
    table = spark.createDataFrame(rows, "page_id long, host string, path string, wanted boolean")
    got = url_templates.judge(table, table["wanted"]).collect()
    assert all((r.purity >= 0.5) == ("news" in r.path) for r in got if r.host == "h")
    # Articles are variable; the two unwanted sections are alike and become one branch.
    assert {r.template for r in got} == {f"/{s}/*/{p}" for s in ("news", "offers|shop") for p in ("p0|p1|p2",)} | {"/*/*"}


def brute_force_clusters(rows, clusters, rounds):
    kept = {i: tuple(math.floor(256 * float(np.float32(x))) for x in v) for i, v in rows.items()
            if v is not None and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]
    centres = [kept[i] for i in first]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    assign = lambda: {i: min(range(len(centres)), key=lambda c: (distance(v, centres[c]), c)) for i, v in kept.items()}
    for _ in range(rounds):
        at = assign()
        for c in set(at.values()):
            members = [kept[i] for i in at if at[i] == c]
            centres[c] = tuple(sum(x) // len(members) for x in zip(*members))
    return {i: (c, distance(kept[i], centres[c]), hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest())
            for i, c in assign().items()}


@pytest.mark.parametrize("spread", [0.0, 0.05, 2.0])
def test_clusters_equal_brute_force(spark, spread):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(6, 8))
    rows = {i: (centres[i % 6] + rng.normal(scale=spread, size=8)).astype(np.float32).tolist() for i in range(300)}
    rows |= {300: None, 301: [1.0] * 7, 302: [float("nan")] + [0.0] * 7, 303: [None] + [0.0] * 7, 304: [float("inf")] * 8,
             305: [-0.001] * 8, 306: [0.0] * 8, 307: [400_000.0] * 8}
    table = spark.createDataFrame([(i, v, 0) for i, v in rows.items()], "vec_id long, embedding array<float>, cluster int")
    got = centroids.cluster_vectors(table.repartition(5), 8, clusters=12).collect()
    want = brute_force_clusters(rows, 12, centroids.ROUNDS)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in got} == want
    assert {r.inertia for r in got} == {sum(d for _, d, _ in want.values())}
    by_cluster = Counter()
    for c, d, _ in want.values():
        by_cluster[c] += d
    assert all(r.cluster_inertia == by_cluster[r.cluster] for r in got)
    assert centroids.cluster_vectors(table.limit(0), 8).count() == 0


def test_apex_bounds_hold():
    rng = np.random.default_rng(12)
    vectors = rng.integers(-300, 300, size=(200, 16)).astype(float)
    simplex = centroids.build_simplex(vectors[:9], 6)
    apex = simplex.apexes(vectors)
    for i in range(0, 200, 7):
        true = ((vectors - vectors[i]) ** 2).sum(axis=1)
        base = ((apex[:, :-1] - apex[i, :-1]) ** 2).sum(axis=1)
        assert (base + (apex[:, -1] - apex[i, -1]) ** 2 <= true + 1e-4).all()
        assert (base + (apex[:, -1] + apex[i, -1]) ** 2 >= true - 1e-4).all()


def brute_force_phrases(rows, top):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    f, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                f[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= 30}
        absorbed = {p[i:j] for p, b in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                    if j - i < len(p) and 100 * b >= 80 * counts[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in absorbed:
                score, _, l, r = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("small", [False, True])
def test_phrases_equal_brute_force(spark, monkeypatch, small):
    if small:  # makes containers burst, tries spill, vocabularies start anew and texts fall into several stretches
        for name, value in {"BURST": 3, "SPILL": 200, "VOCABULARY": 30, "STEP": 37}.items():
            monkeypatch.setattr(phrases, name, value)
    rng = random.Random(13)
    words = ["The", "of", "É", "é", "x\u00a0y", "a", "b", "c", "\U0001f600", "d'e"]
    text = lambda n: "".join(rng.choices(words, [9, 7, 5, 3, 2, 2, 2, 1, 1, 1])[0] + rng.choices([" ", "\t", "  ", ". ", "\x0b", ", "], [20, 2, 1, 2, 1, 1])[0] for _ in range(n))
    rows = [(text(rng.randrange(80)), rng.choice(["xx", "yy", None, "und"])) for _ in range(150)]
    rows += [(text(4_000), "xx"), (None, "xx"), ("", None), (" ", "zz"), ("one " * 200, "zz"), ("same text here. " * 40, "yy")]
    docs = spark.createDataFrame([(i, t, l, 1, "p") for i, (t, l) in enumerate(rows)], "doc_id long, text string, lang string, n long, phrase string")
    got = sorted(map(tuple, phrases.collocations(docs.repartition(3), 25).collect()))
    assert got == brute_force_phrases(rows, 25) and len(got) > 60
    assert phrases.collocations(docs.limit(0)).count() == 0
