"""The corpus operators on small made-up rows, against brute force, round trips and held-out texts."""

import os
import random
import zipfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import (
    crc32c,
    decontamination,
    exact_dedup,
    key_filter,
    language_id,
    near_dedup,
    packing,
    page_text,
    secrets,
    sharding,
    shingles,
    token_records,
    web_archive,
    zip_members,
)
from tessera.llm.storage import file_system
from tessera.operators.components import components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, bucket string"


def words(rng, n, vocabulary=4_000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def documents(spark, *texts, ids=None):
    """Documents with an extra column that clashes with names the operators use inside."""
    ids = ids or range(1, len(texts) + 1)
    return spark.createDataFrame([(i, t, "en", "s", None, "x") for i, t in zip(ids, texts)], DOCS)


def pages(spark, *rows):
    return spark.createDataFrame(list(rows), "page_id long, url string, html string")


def test_shards_hold_every_row_once(spark, tmp_path):
    rng = random.Random(1)
    docs = documents(spark, None, "", *(words(rng, 30) for _ in range(201)), ids=[None, *range(202)])
    got = sharding.write_shards(docs, str(tmp_path / "a"), shards=7, bucket_bytes=2_000)
    rows = got.select("doc.doc_id", "doc.text", "shard", "slot").collect()
    assert sorted(repr((r.doc_id, r.text)) for r in rows) == sorted(repr((r.doc_id, r.text)) for r in docs.collect())
    by_shard = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    assert {len(slots) for slots in by_shard.values()} == {29}
    again = sharding.shuffled(docs, 7, bucket_bytes=2_000).select("doc.doc_id", "shard", "slot").collect()
    assert {tuple(r) for r in again} == {(r.doc_id, r.shard, r.slot) for r in rows}


def test_exact_copies(spark):
    docs = documents(spark, "Ab", "aB", "É", "é", None, "", "x", "x", ids=[1, 2, 3, 4, 5, 6, 7, 7])
    for heavy in (1, 100):
        got = exact_dedup.find_copies(docs, heavy).collect()
        assert sorted((r.doc_id, r.keep_id, r.group_size) for r in got) == [
            (1, 2, 2), (2, 2, 2), (3, 3, 1), (4, 4, 1), (5, 6, 2), (6, 6, 2), (7, 7, 2), (7, 7, 2)]
        assert sorted(r.doc_id for r in got if r.kept) == [2, 3, 4, 6, 7]
        assert sorted(r.doc_id for r in exact_dedup.drop_copies(docs, heavy).collect()) == [2, 3, 4, 6, 7]


def test_masked_checksum_of_known_value():
    crc = 0xE3069283  # CRC-32C of the digits 1 to 9
    want = ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF
    assert crc32c.masked_crc32c([b"123456789"]).tolist() == [want]


def test_token_records_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    texts = ["two  spaces ", "\n\n a\n b's \t c.\n", "é. É, ß!? ok?!", None, "", "a\0 b", "x <|endoftext|> y", "word " * 30_000]
    index = token_records.write_records(documents(spark, *texts), str(tmp_path / "r"), file, 2)
    got = token_records.read_records(index, token_records.ids_checksum, "ids_crc32 long").orderBy("doc_id").collect()
    start = 0
    for row, text in zip(got, texts, strict=True):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    with pytest.raises(ValueError):
        token_records.unframe([token_records.frame([b"abcd"])[0][:-1] + b"?"])


def test_web_archive_round_trip(spark, tmp_path):
    rows = pages(spark, (1, "http://a/x", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (None, "u", "é"))
    names = web_archive.write_packages(rows, str(tmp_path / "w"), "2026-01-01T00:00:00Z")
    got = {r.page_id: r for r in web_archive.read_packages(names).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in got.items()} == {
        1: ("revisit", 2, 4), 2: ("response", None, 4), 3: ("revisit", 4, 0), 4: ("response", None, 0), None: ("response", None, 2)}
    assert bytes(got[None].payload).decode() == "é"


def test_zip64_directory(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)  # makes a small archive use the 64-bit records
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2)
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as z:
        for i in range(5):
            z.writestr(f"m{i}", bytes([i]) * 100)
    system, path = file_system(str(tmp_path / "a.zip"))
    with system.open_input_file(path) as source:
        found = zip_members.members(source)
        assert [source.read_at(m.size, zip_members.data_offset(source, m)) for m in found] == [bytes([i]) * 100 for i in range(5)]


def test_page_text(spark):
    article = "<nav>Menu</nav><article><h1>T &amp;  t</h1><p>a<br>b <i>c</i>d<div class='comments'>no</div></article><footer>f</footer>"
    rows = pages(
        spark, (1, "http://h/x/1", "<div>Top</div><p>One</p><div>End</div>"), (2, "http://h/x/2", "<div>Top</div><p>Two</p><div>End</div>"),
        (3, "http://other/x/2", "<div>Top</div>"), (4, None, None), (5, "http://h/x/9", article),
    )
    got = {r.page_id: r.text for r in page_text.extract_text(rows).collect()}
    assert got == {1: "One", 2: "Two", 3: "Top", 4: "", 5: "T & t\na b cd"}


def test_pages_with_an_article_are_compared_too(spark):
    page = "<div>Shop of things</div><h1>{0}</h1><article><p>Quoted by both</p><p>Text {0}</p></article><div>All rights reserved</div>"
    rows = pages(
        spark, (1, "http://h/x/1", page.format("One")), (2, "http://h/x/2", page.format("Two")),
        (3, "http://h/y/3", "<div>Shop of things</div><p>Quoted by both</p><p>Three</p>"),
    )
    got = {r.page_id: (r.text, r.n_chars) for r in page_text.extract_text(rows).collect()}
    texts = {1: "One\nQuoted by both\nText One", 2: "Two\nQuoted by both\nText Two", 3: "Quoted by both\nThree"}
    assert got == {i: (text, len(text)) for i, text in texts.items()}


def test_common_lines_are_longest():
    def longest(a, b):
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        return table[-1][-1]

    rng = random.Random(2)
    for _ in range(500):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(9))] for _ in range(2))
        rest = iter(b)
        found = page_text.common_lines(a, b)
        assert len(found) == longest(a, b) and all(a[i] in rest for i in found)


def test_packing_fills_bins_and_places_every_unit(spark):
    rng = random.Random(3)
    docs = documents(spark, None, "", *("x" * rng.randrange(1, 3_000) for _ in range(300)))
    placed = packing.pack(docs, F.octet_length("text"), (256, 512, 1024)).toPandas()
    assert placed["length"].sum() == docs.select(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0]
    for (_, capacity), rows in placed.groupby(["sequence", "capacity"]):
        rows = rows.sort_values("offset")
        assert (rows["offset"] + rows["length"]).iloc[-1] <= capacity
        assert rows["offset"].tolist() == (rows["length"].cumsum() - rows["length"]).tolist()
    assert placed["length"].sum() > 0.97 * placed.drop_duplicates("sequence")["capacity"].sum()


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20) if i != 9] + [(3, 3)], "a long, b long")
    assert {r.node: r.component for r in components(links).collect()} == {i: 0 if i < 10 else 10 for i in range(1, 21) if i != 10}


def test_near_copies(spark):
    rng = random.Random(4)
    base = words(rng, 300).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(10, 290, 20)]
    others = [words(rng, 200) for _ in range(30)]
    docs = documents(spark, *near, *others, None, "", "one two", "One, two!")
    got = {r.doc_id: r.class_id for r in near_dedup.near_copies(docs).collect()}
    last = len(near) + len(others)
    assert got == {i: 1 if i <= len(near) else last + 3 if i == last + 4 else i for i in range(1, last + 5)}


def test_copies_that_resemble_only_their_original(spark):
    rng = random.Random(14)
    base = words(rng, 300).split()
    family = [" ".join(base)]
    for _ in range(80):
        copy = list(base)
        for at in range(rng.randrange(5, 60), 290, 65):
            copy[at] = words(rng, 1, 10**9)
        family.append(" ".join(copy))
    texts = family + [words(rng, 200) for _ in range(40)]
    docs = documents(spark, *texts)
    bags, idf = near_dedup.shingle_bags(texts), near_dedup.idf_weights(docs)
    spans = [slice(a, b) for a, b in zip(bags.first, bags.first[1:])]
    weights = [dict(zip(bags.shingles[s].tolist(), (bags.counts[s] * idf.of(bags.shingles[s])).tolist())) for s in spans]
    want = list(range(1, len(texts) + 1))
    for i, x in enumerate(weights):
        for j, y in enumerate(weights[:i]):
            common = sum(min(x[s], y[s]) for s in x.keys() & y.keys())
            if common >= 0.8 * (sum(x.values()) + sum(y.values()) - common):
                low, high = sorted((want[i], want[j]))
                want = [low if c == high else c for c in want]
    got = {r.doc_id: r.class_id for r in near_dedup.near_copies(docs).collect()}
    assert got == dict(enumerate(want, 1)) and want.count(1) > 30


def test_shingle_weights_go_by_exact_shares_of_documents(spark):
    rng = random.Random(17)
    everywhere, tenth, rare = (words(rng, 5) for _ in range(3))
    texts = [
        f"{everywhere} {words(rng, 400)} {tenth if i % 10 == 0 else ''} {words(rng, 5)} {rare if i == 7 else ''}"
        for i in range(3_000)
    ]
    idf = near_dedup.idf_weights(documents(spark, *texts).repartition(3))
    of = lambda text: idf.of(near_dedup.shingle_bags([text]).shingles)[0]
    assert np.allclose([of(everywhere), of(tenth), of(rare)], [1, 1 + 1.1 * 0.287594 / 0.387594, 2])
    assert len(idf.shingles) == 2


def test_rare_shingles_weigh_by_their_own_counts(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_GROUP_CHARS", 20_000)
    rng = random.Random(23)
    texts = [text for n in [2, 7, 19, 400] + [1] * 1_572 for text in [words(rng, 5, 10**6)] * n]
    rng.shuffle(texts)
    docs = documents(spark, *texts)
    signed = near_dedup.signatures(docs, near_dedup.idf_weights(docs)).collect()
    got = {r.doc_id: np.frombuffer(r.weights, np.float32).tolist() for r in signed}
    idf = {i: np.log(2_000 / texts.count(text)) / np.log(2_000) for i, text in enumerate(texts, 1)}
    want = {i: 1 + 1.1 * x / (x + 0.1) for i, x in idf.items()}
    assert got.keys() == want.keys() and all(np.allclose(got[i], [want[i]]) for i in want)


@pytest.mark.parametrize("block", [4, 500])
def test_members_of_a_bucket_meet_in_some_block(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rng = random.Random(15)
    twins = [words(rng, 50) for _ in range(15)]
    docs = documents(spark, *twins, *twins)
    members = spark.createDataFrame([(7, i, 0, 31) for i in range(1, 31)], "bucket long, node long, leader long, n long")
    classes = spark.createDataFrame([], "node long, component long")
    profiles = near_dedup._profiles(docs, near_dedup.idf_weights(docs))
    links = near_dedup.remaining_links(members, classes, profiles).distinct().collect()
    assert {(min(r), max(r)) for r in links} == {(i, i + 15) for i in range(1, 16)}


def test_weighted_samples_agree_as_often_as_texts_are_similar():
    rng = random.Random(5)
    a = words(rng, 2_000).split()
    bags = near_dedup.shingle_bags([" ".join(a[:1_500]), " ".join(a[250:])])
    weights = bags.counts.astype(np.float32)
    samples = [near_dedup.weighted_samples(bags, weights, k) for k in range(near_dedup.BANDS * near_dedup.BAND_ROWS)]
    assert abs(np.mean([s[0] == s[1] for s in samples]) - 1_246 / 1_996) < 0.2


def test_languages_of_held_out_texts(spark):
    rng = random.Random(6)
    syllables = {"xx": ["ka", "to", "mi", "re"], "yy": ["schu", "gen", "lich", "ver"]}
    rows = [
        (i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(12)), lang)
        for i, lang in enumerate(["xx", "yy"] * 100)
    ]
    docs = spark.createDataFrame([*rows, (900, None, "xx"), (901, "12 !", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.identify_languages(docs).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows) and any(r.held_out for r in got.values())
    assert got[900].lang_pred == got[901].lang_pred == "und"
    assert language_id.keep_identified(docs).count() == 200
    assert language_id.identify_languages(docs.limit(0)).count() == 0

    partly = docs.withColumn("lang", F.when(F.col("doc_id") % 7 > 1, F.col("lang")))
    kept = language_id.keep_identified(partly)
    assert kept.columns == docs.columns
    assert {r.doc_id: r.lang for r in kept.collect()} == {i: lang for i, _, lang in rows}
    unlabelled = language_id.keep_identified(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {(r.doc_id, r.lang) for r in unlabelled.collect()} == {(i, None) for i, _, _ in rows}


def test_benchmark_items_against_whole_shingle_sets(spark):
    rng = random.Random(7)
    items = [words(rng, n) for n in (3, 8, 20, 45, 120)]
    texts = [words(rng, 800) + f" {items[i % 5].upper()} " + words(rng, 50) for i in range(20)] + [words(rng, 900), None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, *texts)
    got = {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, benchmark).collect()}
    sets = [set(shingles.word_shingles(shingles.hash_words([t]), short=False).hashes.tolist()) for t in [*items, *texts]]
    want = {(d + 1, i) for d in range(len(texts)) for i in range(1, 5) if len(sets[i] & sets[5 + d]) >= 0.8 * len(sets[i])}
    want |= {(d + 1, 0) for d, text in enumerate(texts) if items[0] in (text or "").lower()}
    assert got == want and len(want) == 20
    assert decontamination.drop_contaminated(docs, benchmark).count() == len(texts) - 20
    assert decontamination.find_items(docs, benchmark.limit(0)).count() == 0


def test_no_short_benchmark_item_is_missed(spark):
    rng = random.Random(18)
    items = [words(rng, n, 10**6) for n in (1, 2, 3, 4, 5, 5, 5, 6, 7) for _ in range(40)]
    docs = documents(spark, *(f"{words(rng, 400)} {item} {words(rng, 400)}" for item in items))
    benchmark = spark.createDataFrame([*enumerate(items, 1), (0, None), (-1, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, benchmark).collect()}
    assert got == {(i, i) for i in range(1, len(items) + 1)}


def test_benchmark_item_with_text_in_its_middle(spark):
    rng = random.Random(16)
    item = words(rng, 36).split()
    texts = [
        " ".join([words(rng, before), *item[:18], words(rng, gap), *item[18:], words(rng, 300)])
        for gap in (12, 25, 200) for before in range(300, 316)
    ]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = {r.doc_id: r.containment for r in decontamination.find_items(documents(spark, *texts), benchmark).collect()}
    assert got == {i: 28 / 32 for i in range(1, len(texts) + 1)}


def test_secret_forest_tells_keys_from_long_words(spark):
    rng = random.Random(8)  # the keys are made up
    key = lambda: "".join(rng.choices("0123456789abcdef", k=32))
    texts = [f"some token = {key()} and averyverylongwordofletters here" for _ in range(60)] + [None, ""]
    docs = documents(spark, *texts)
    found = secrets.candidates(docs)
    assert found.count() == 120
    assert found.join(docs.select("doc_id", "text"), "doc_id").where("substr(text, start + 1, length(token)) <> token").count() == 0
    labelled = found.where("doc_id <= 40").withColumn("is_secret", F.col("token").rlike("[0-9]"))
    judged = secrets.scored(found, secrets.train(labelled, ["some", "long", "word"]), ["some", "long", "word"])
    assert judged.where((F.col("score") >= 0.5) != F.col("token").rlike("[0-9]")).count() == 0


#: All keys are made up for the test.
KEY_FORMATS = [
    ("AKIA" + "Q7" * 8, "", True),
    ("0123456789abcdef" * 2, "token", True),
    ("0123456789ABCDEF" * 2, "token", True),
    ("0123456789ABCDEF" * 2, "commit", None),
    ("ghx_9fK2" + "Zq7Lm" * 5, "token", None),
    ("kV9+x/Qe" * 4 + "==", "is", None),
    ("correcthorsebatterystaple", "password", None),
    ("Averyverylongwordofletters", "the", False),
    ("some/path/of/plain-words", "in", False),
    ("4916123412341234", "the", False),
]


def test_only_known_formats_are_labelled(spark):
    rows = [(i, token, before) for i, (token, before, _) in enumerate(KEY_FORMATS)]
    got = secrets.label_by_format(spark.createDataFrame(rows, "doc_id long, token string, before string")).orderBy("doc_id").collect()
    assert [r.is_secret for r in got] == [want for _, _, want in KEY_FORMATS]


def test_secrets_when_labels_are_of_one_kind_or_missing(spark):
    key = "0123456789abcdef" * 2  # made up
    find = lambda text: {r.token for r in secrets.find_secrets(documents(spark, *[text] * 20)).collect()}
    assert find(f"the token {key} and some words") == {key}
    assert find("averyverylongwordofletters here") == set()
    assert find(f"commit {key} here") == set()
    assert secrets.find_secrets(documents(spark, "x").limit(0)).count() == 0


def test_frequent_shingles_do_not_grow_with_a_short_rest(spark):
    rng = random.Random(19)
    texts = [words(rng, 60, 10**6) + (" one two three four five six" if i % 50 == 0 else "") for i in range(4_624)]
    listed = near_dedup._maybe_frequent(documents(spark, *texts).coalesce(1), len(texts))
    assert len(listed) == 2

    count = near_dedup.LossyCount(0.001)
    for at in range(0, len(texts), 300):
        bags = near_dedup.shingle_bags(texts[at : at + 300])
        count.add(bags.shingles, len(bags.first) - 1)
    found, n = count.often()
    assert sorted(n.tolist()) == [93, 93] and len(found) == 2


def test_bloom_filter_holds_every_key(spark):
    keys = np.random.default_rng(20).integers(-(2**63), 2**63 - 1, 50_000)
    found = key_filter.key_filter(spark.createDataFrame([(int(k),) for k in keys[:20_000]], "key long"))
    assert found.bits > key_filter.BLOCK_BITS
    passed = found.find(keys.view(np.uint64))
    assert set(range(20_000)) <= set(passed.tolist()) and len(passed) < 22_000


def test_article_text_with_ambiguous_class_names():
    article = (
        '<article><h2 class="section-header">Head</h2><p class="share-price">Price</p><div class="share">no</div>'
        '<div class="comment-list">no</div><p class="search-results">Found</p><aside>no</aside></article><div class="page-header">no</div>'
    )
    assert page_text.blocks(article) == (["Head", "Price", "Found"], [])


def test_alignment_of_long_pages_stays_small(monkeypatch):
    rng = random.Random(21)
    pairs = [[[rng.choice("abcdef") for _ in range(rng.randrange(40))] for _ in range(2)] for _ in range(200)]
    want = [len(page_text.common_lines(a, b)) for a, b in pairs]
    monkeypatch.setattr(page_text, "TABLE_CELLS", 20)
    for (a, b), n in zip(pairs, want):
        rest = iter(b)
        found = page_text.common_lines(a, b)
        assert len(found) == n and all(a[i] in rest for i in found)


def test_archives_are_read_by_several_tasks(spark, tmp_path):
    names = spark.createDataFrame([], "package string")
    for part in range(6):
        rows = pages(spark, *((i, f"http://a/{i}", f"page {i}") for i in range(part * 10, part * 10 + 10)))
        names = names.union(web_archive.write_packages(rows, str(tmp_path / f"w{part}"), "2026-01-01T00:00:00Z"))
    read = web_archive.read_packages(names).select("page_id", F.spark_partition_id().alias("task")).collect()
    assert len(read) == 60 and len({r.task for r in read}) > 1


def test_empty_tables_and_clashing_columns(spark):
    extra = "share int, text_key string, node int, bucket int, rank int, start int, label string, cluster int, key int, row int"
    rows = [(i, t, "en", "s", *[None] * 10) for i, t in enumerate(["a b c d e f", "a b c d e f", None])]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {extra}")
    web = spark.createDataFrame([(1, "http://a/b", "<p>x</p>", *[None] * 10)], f"page_id long, url string, html string, {extra}")
    items = docs.select(F.col("doc_id").alias("item_id"), "text", "key")
    jobs = [
        (sharding.shard_documents, docs), (exact_dedup.find_copies, docs), (near_dedup.near_copies, docs),
        (language_id.identify_languages, docs), (secrets.find_secrets, docs), (page_text.extract_text, web),
        (lambda d: packing.pack(d, F.octet_length("text")), docs), (lambda d: decontamination.find_items(d, items), docs),
    ]
    for job, table in jobs:
        job(table).collect()
        assert job(table.limit(0)).count() == 0


def test_pipeline_takes_effect(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
