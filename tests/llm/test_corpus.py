"""Corpus operators on small rows made up for the tests, compared with plain Python."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cyclekit.llm import archives, contamination, domain, grading, mixing, pages, passages, shingles, tokens, vectors

WORDS = [f"w{i}" for i in range(400)]
SCHEMA = "doc_id long, text string, source string, n_chars long, size string, row string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Random texts with copies, near copies, a shared passage, repeated rows and empty, null and long texts."""
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choices(WORDS, k=n))
    passage, base = text(70), text(120).split()
    texts = [text(rng.randint(1, 90)) for _ in range(30)] + [f"{text(20)} {passage}\n{text(9)}" for _ in range(6)]
    for _ in range(12):
        near = base.copy()
        near[rng.randrange(120)] = "changed"
        texts.append("\t".join(near))
    texts += [texts[0], texts[0].upper(), None, "", " \n ", "one", "one", "é ß 中文", text(30_000)]
    out = [(i, t, rng.choice(["a", "b", None]), len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return [*out, out[3], out[35], (None, texts[36], "a", 1, "x", "y"), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_shingle_components_match_brute_force(docs, rows):
    sets = []
    for r in rows:
        w = words((r[1] or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    expected = sorted(((r[0], len(s), min((q[0] for q, g in zip(rows, group) if g == group[i] and q[0] is not None), default=None))
                       for i, (r, s) in enumerate(zip(rows, sets))), key=str)
    assert sorted(map(tuple, shingles.ShingleJoin(docs).components().collect()), key=str) == expected
    kept = shingles.one_per_group(docs)
    assert kept.columns == docs.columns
    assert kept.where(F.col("text").rlike(r"\S")).count() == len({g for g, s in zip(group, sets) if s})


@pytest.mark.parametrize("bucket_strings", [1, 50_000])
def test_repeated_passages_match_brute_force(docs, rows, bucket_strings):
    last, owner, expected = 1 << 63, {}, []
    for r in rows:
        w = words(r[1])
        for i in range(len(w) - 49):
            key = tuple(w[i:i + 50])
            owner[key] = min(owner.get(key, last), last if r[0] is None else r[0])
    for r in rows:
        w = words(r[1])
        gone = {i + k for i in range(len(w) - 49) if owner[tuple(w[i:i + 50])] < (last if r[0] is None else r[0]) for k in range(50)}
        expected.append((r[0], len(w), len(gone)))
    got = passages.remove_repeats(docs, bucket_strings=bucket_strings).select("doc_id", "n_words", "n_removed").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_repeated_passages_of_the_largest_id_and_digests(spark):
    passage = " ".join(WORDS[:50])
    rows = [(2**63 - 1, f"x {passage}  y"), (5, passage), (None, f"{passage} z"), (None, "only")]
    got = passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(2**63 - 1, 52, 50, digest("x y")), (5, 50, 0, digest(passage)), (None, 51, 50, digest("z")), (None, 1, 0, digest("only"))], key=str)


def test_benchmark_windows_are_found_and_cut(spark):
    items = spark.createDataFrame([(1, "a b c d e f g h i j k l"), (2, "short item"), (3, None), (4, "")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "x A b-c d e f g h i J. y", 1), (2, "a b c d e f g h i", 2), (3, "Short, item!", 3), (4, None, 4)],
                                 "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in contamination.overlap_report(docs, items).collect()}
    assert got == {1: (12, 10, 1), 2: (9, 0, 0), 3: (2, 2, 1), 4: (0, 0, 0)}
    cut = {r.doc_id: r.text for r in contamination.remove_benchmark_text(docs, items, max_share=0.9).collect()}
    assert cut == {1: "x . y", 2: "a b c d e f g h i", 4: None}


@pytest.mark.parametrize("part_bytes", [1 << 20, 300])
def test_benchmark_overlap_matches_brute_force(spark, docs, rows, part_bytes):
    rng = random.Random(8)
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(None, "w7 w8"), (None, None), ("e", ""), ("s", "One"), ("s", "One")]
    for i in range(25):  # stretches of the documents between other words
        text = split(rng.choice(rows)[1]) or ["none"]
        at = rng.randrange(len(text))
        items.append((f"i{i}", " ".join(["before", *text[at:at + rng.randint(5, 40)], "after"])))
    found = {}
    for item, text in items:
        w = split(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            found.setdefault(tuple(w[i:i + 10]), set()).add(item)
    expected = []
    for r in rows:
        w, hit, held = split(r[1]), set(), set()
        for size in {len(x) for x in found}:
            for i in range(len(w) - size + 1):
                if (own := found.get(tuple(w[i:i + size]))) is not None:
                    hit.update(range(i, i + size))
                    held |= own
        names = sorted(held - {None})
        expected.append((r[0], len(w), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), bool(hit)))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = contamination.overlap_report(docs, benchmark, part_bytes=part_bytes).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str) and sum(r.contaminated for r in got) > 10
    clashing = docs.withColumn("hits", F.lit(1)).withColumn("row", F.lit("r"))
    cut = contamination.remove_benchmark_text(clashing, benchmark, max_share=1, part_bytes=part_bytes)
    assert cut.columns == clashing.columns
    assert sorted(len(split(r.text)) for r in cut.collect()) == sorted(x[1] - x[2] for x in expected)


def test_mix_meets_targets_and_keeps_columns(docs, rows):
    sized = mixing.document_sizes(docs).select("doc_id", "source", "size", "position")
    got = mixing.apply_mix(sized, mixing.mix_plan(sized)).collect()
    assert len(got) == len(rows)
    longest = max(r["size"] for r in got)
    for source in ("a", "b", None):
        own = [r for r in got if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= longest
    assert mixing.mix_targets({"a": 10, "b": 100, None: 100}) == {"a": 20, "b": 295 / 3, None: 590 / 3}
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_wavelet_matrix_round_trip():
    ids = np.random.default_rng(1).integers(0, 700, 5000)
    matrix = tokens.WaveletMatrix.from_bytes(tokens.WaveletMatrix.build(ids).to_bytes())
    assert (matrix.to_array() == ids).all() and all(matrix[i] == ids[i] for i in (0, 511, 512, 4999))
    for token in (int(ids[7]), 699, 5000):
        places = np.flatnonzero(ids == token)
        assert matrix.rank(token) == len(places) and matrix.rank(token, 2000) == (places < 2000).sum()
        assert [matrix.select(token, k) for k in range(len(places))] == places.tolist()


def test_token_shards_hold_what_the_tokenizer_gives(docs, rows):
    from tokenizers import Tokenizer
    encoder = Tokenizer.from_file(tokens.word_tokenizer())
    got = tokens.read_token_shards(tokens.write_token_shards(docs, tokens.word_tokenizer(), shard_tokens=500)).collect()
    texts = {r[0]: r[1] for r in rows}
    assert len(got) == len(rows)
    at = 0
    for r in sorted(got, key=lambda r: r.start):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == at and ids[-1] == 1
        if r.doc_id is not None:
            assert ids[:-1] == encoder.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        at += len(ids)


def test_any_letters_get_the_ids_that_the_tokenizer_gives():
    import pyarrow as pa
    from tokenizers import Tokenizer
    rng, tokenizer = random.Random(6), Tokenizer.from_file(tokens.word_tokenizer())
    letters = [c for c in map(chr, range(0x20000)) if c.isalpha()]
    texts = ["BELEDİYESİ. İ, ΣΑΣ. it's <|endoftext|>. \ufb1d. x"] + [
        " ".join("".join(rng.choice(rng.choice((letters, letters[:300], "İab'.,9"))) for _ in range(5)) + rng.choice(["", ".", ",."]) for _ in range(50))
        for _ in range(300)]
    encoder = tokens.PieceEncoder(tokens.word_tokenizer(), most=5000)
    for _, _, data, found in tokens.word_chunks(pa.array(texts), tokens.SPACED):
        ids, sizes = encoder.encode(data, found)
    ends = np.concatenate(([0], np.cumsum(sizes)))[found.offsets]
    assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(20, 16))
    data = np.concatenate([base, base + 0.12 * rng.normal(size=base.shape), base + 0.2 * rng.normal(size=base.shape), base[:3]])
    rows = [(i, v.tolist(), int(i % 20 % 2)) for i, v in enumerate(data[:60])] + [(60 + i, v.tolist(), i % 2) for i, v in enumerate(data[60:])]
    odd = [(90, None, 1), (91, [0.0] * 16, 1), (92, [float("nan")] * 16, 1), (93, data[0].tolist(), None), (94, [1.0], 1)]
    units = data / np.linalg.norm(data, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (units @ units.T >= 0.93) & (label[:, None] == label)
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in vectors.near_vectors(df).collect()}
    assert [got[i].n_links for i in range(len(rows))] == (linked.sum(axis=1) - 1).tolist()
    assert linked.sum() > len(rows) and all(got[r[0]].n_links == 0 and got[r[0]].kept for r in odd)


def test_vector_links_of_crowded_cells_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE_ROWS", 4)
    rng = np.random.default_rng(4)
    data = np.repeat(rng.normal(size=(3, 16)), 25, axis=0) + 0.2 * rng.normal(size=(75, 16))
    data = np.concatenate([data, data[:2]])
    units = data / np.linalg.norm(data, axis=1, keepdims=True)
    linked = units @ units.T >= 0.93
    group = np.linalg.matrix_power(linked.astype(float), 77) > 0
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(data)], "vec_id long, embedding array<double>, label int")
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in vectors.near_vectors(df).collect())
    assert got == [(i, int(linked[i].sum()) - 1, int(group[i].argmax())) for i in range(77)]


def test_visitors_of_a_crowded_cell_are_not_multiplied(spark):
    cells = spark.range(5000).selectExpr("id as node", "1 as label", "2 as dim", "0 as block", "0 as x", "0 as y", "id < 10 as home")
    tiles = vectors._tiles(cells)
    assert tiles.where("not home").count() == 4990 and tiles.where("home and first").count() == 30


def test_grades_hold_on_unseen_text_and_scores_follow_the_target(spark):
    rng = random.Random(5)
    rude = ["rude1", "rude2", "rude3"]  # stand for insults
    make = lambda kind: " ".join(rng.choices(WORDS, k=40) + (rng.sample(rude, 2) if kind == 0 else []) if kind != 1 else ["spam"] * 40)
    rows = [(i, make(i % 4), int(i % 4 != 1), int(i % 4 == 0)) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    model = grading.fit_from_labels(df.where("doc_id < 400"), df.where("doc_id < 400").select("doc_id", "quality", "toxic"))
    got = grading.grade_documents(df.where("doc_id >= 400"), model).collect()
    assert sum((r.top_probability >= 0.5) == (r.doc_id % 4 > 1) for r in got) >= 195
    scores = domain.loss_differences(df.select("doc_id", "text"), df.where("quality = 0").select("doc_id")).collect()
    spam = [r.loss_difference for r in scores if r.doc_id % 4 == 1]
    assert max(spam) < min(r.loss_difference for r in scores if r.doc_id % 4 != 1)


def test_main_text_leaves_the_frame_out(spark):
    page = ("<html><head><title>t</title></head><body><nav><a>menu</a></nav><div class='cookie-notice'>accept</div><article><h1>A &amp; B"
            "</h1><p>one<br>two <b>three</b><p>four<script>x<y</script><section id=comments><p>me too</section></article>"
            "<aside>more</aside><footer>end</footer>")
    plain = "<body><div class=menu>go</div><div>only\n text</div>"
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "http://b.example/", plain), (4, "x", "")]
    got = {r.page_id: r.text for r in pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "A & B\n\none two three\n\nfour", 2: "", 3: "only text", 4: ""}


def page_text(spark, *htmls, url="http://a.example/"):
    """Main texts of pages of one host, in order."""
    rows = [(i, f"{url}{i}", html) for i, html in enumerate(htmls)]
    got = pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in got.orderBy("page_id").collect()]


def test_page_text_after_nested_equal_elements_is_kept(spark):
    nested = "<div id=page><article><div><div><p>one</p></div></div><p>two</p></article></div>"
    menu = "<div class=menu><div><div><a>x</a></div></div><a>y</a></div><p>text</p>"
    assert page_text(spark, nested) == ["one\n\ntwo"]
    assert page_text(spark, menu) == ["text"]


def test_class_names_do_not_drop_whole_pages_or_articles(spark):
    assert page_text(
        spark,
        "<body class='has-sidebar'><p>one</p><div class='sidebar'>x</div></body>",
        "<body><article class='post category-social'><p>two</p></article></body>",
        "<body><main class='search-results'><p>three</p></main></body>",
        "<body><div class='has-sidebar'><article><p>four</p></article><div class='sidebar'>x</div></div></body>",
        "<body><div id='main' class='has-sidebar'><p>five</p></div></body>",
        "<body><article><p>six</p></article><ol class='comments'><li><article>me too</article></li></ol></body>",
    ) == ["one", "two", "three", "four", "five", "six"]


def test_parts_that_repeat_on_a_host_are_no_main_text(spark):
    # page texts made up for the test
    stories = ["Rain fell on the old bridge", "Nobody saw the second train", "Prices of tin went up", "A fox crossed our garden"]
    plain = [f"<div><ul><li>Home<li>News</ul></div><div>We use your data</div><div><p>{s}</div>" for s in stories]
    assert page_text(spark, *plain) == stories
    articles = [f"<article><p>{s}</p><p>Read on</p></article>" for s in stories]
    assert page_text(spark, *articles) == [f"{s}\n\nRead on" for s in stories]  # an article is kept whole
    # changed copies of one page keep the text they share
    copies = [" ".join(f"{w}{i}" for i in range(40)) for w in "abc"]
    edited = ["".join(f"<p>{c}{' end' * (i == k)}</p>" for k, c in enumerate(copies)) for i in range(4)]
    assert [t.count("\n\n") for t in page_text(spark, *edited)] == [2] * 4



def test_cut_off_tags_and_stray_quotes_take_no_time(spark):
    many = " ".join(f'a{i}="x" b{i}=\'y\' " c' for i in range(3000))
    assert page_text(spark, f"<p>one</p><p {many}", f"<p {many}>two", "<p title=5\">three</p> \"four\"",
                     '<a href="x>y">five</a> < 6') == ["one", "two", 'three\n\n"four"', "five < 6"]


def test_pages_of_one_host_are_judged_in_several_tasks(spark):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    rng = random.Random(5)
    # different markup on every page, made up for the test
    rows = [(i, f"http://a.example/{i}", "<div>fixed</div>" + "".join(f"<{t}>{i}{t}</{t}>" for t in rng.choices(["h1", "h2", "p", "pre"], k=9)))
            for i in range(60)]
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = (pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
               .select("text", F.spark_partition_id().alias("task")).collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len({r.task for r in got}) > 1
    assert len(got) == 60 and all(r.text.count("\n\n") == 8 and "fixed" not in r.text for r in got)



def test_arc_versions_convert_to_warc(spark):
    def arc(version, records):
        head = f"{version} 0 Test\n{archives.ARC_FIELDS[version]}\n".encode()
        out = f"filedesc://t.arc 0.0.0.0 19990101000000 text/plain {len(head)}\n".encode() + head
        more = " 200 - - 0 t.arc" if version == 2 else ""
        for url, date, body in records:
            out += f"\n{url} 192.0.2.9 {date} text/html{more} {len(body)}\n".encode() + body
        return bytearray(out)
    http = b"HTTP/1.0 200 OK\r\nServer: t\r\n\r\n"
    named = ("filedesc://x", "19990102030406", http + b"other")  # a capture, as no file begins there
    files = [("one", arc(1, [named, ("http://a/ b", "19990102030405", http + b"\xff\r\n\r\nsame"), ("dns:a", "19990102", b"1.2.3.4")])),
             ("two", arc(2, [("http://c/", "20000102030405", http + b"\xff\r\n\r\nsame")]))]
    path = archives.convert_archives(spark.createDataFrame(files, "path string, content binary"))
    got = {r.url: r for r in archives.read_warc(spark, path).collect()}
    assert bytes(got.pop("filedesc://x").payload) == b"other"
    assert {u: r.record_type for u, r in got.items()} == {"http://a/ b": "response", "dns:a": "resource", "http://c/": "revisit"}
    assert bytes(got["http://a/ b"].payload) == b"\xff\r\n\r\nsame" and got["http://a/ b"].date == "1999-01-02T03:04:05Z"
    assert got["http://c/"].refers_to == got["http://a/ b"].record_id and got["http://c/"].payload_bytes == 9


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (shingles.ShingleJoin(docs).components(), passages.remove_repeats(docs), contamination.overlap_report(docs, items),
                   mixing.mixed_documents(docs), tokens.token_digests(docs, tokens.word_tokenizer()), grading.good_documents(docs, labels),
                   domain.loss_differences(docs, labels), pages.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")),
                   vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))):
        assert result.count() == 0
