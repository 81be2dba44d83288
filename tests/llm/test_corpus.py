"""Corpus operators against brute force, on small tables with odd rows.  All texts are made
up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import tracemalloc
import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import fieldcount.llm.repeated_bytes as repeated_bytes
import fieldcount.llm.repeated_windows as repeated_windows
from fieldcount.llm import decontamination, language_id, main_text, near_duplicates, packing, quality_rules, sharding
from fieldcount.llm import web_archive
from fieldcount.llm.frames import shared_folder, with_chunks
from fieldcount.llm.hash_exchange import pack, unpack
from fieldcount.llm.text_arrays import BLOCK, Texts, window_hashes

_random = random.Random(3)
_VOCABULARY = ["".join(_random.choices("abcdeéöß", k=_random.randint(1, 7))) for _ in range(400)]


def _prose(words: int) -> str:
    return " ".join(_random.choice(_VOCABULARY) for _ in range(words))


PASSAGE = _prose(70)
BASE = _prose(150)
ROWS = [
    (1, BASE), (2, BASE), (3, BASE + " one more"), (4, None), (5, ""), (6, " \n\t "), (7, "word"), (8, "Word"),
    (9, _prose(40) + "\n" + PASSAGE + " " + _prose(30)), (10, _prose(5) + "  " + PASSAGE), (11, PASSAGE + "\n" + PASSAGE),
    (12, "ab " * 900), (13, _prose(20_000)), (None, PASSAGE), (14, "é" * 500), (15, BASE.upper()),
]
SCHEMA = "doc_id long, text string, chunk string, n_words long, hits int"


@pytest.fixture(scope="module")
def docs(spark):
    """Extra columns carry names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", -1, 5) for i, t in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _order(row):
    return (row[0] is None, row[0] or 0)


def test_packed_hashes_round_trip():
    hashes = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 500, dtype=np.uint64))
    assert (unpack(pack(hashes, 0), 0) == hashes).all()


def test_chunks_hold_equal_bytes_where_long_documents_are_neighbours(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "repeat('x', if(id between 1000 and 1099, 10000, 10)) text")
    chunked, total = with_chunks(docs, "chunk", "doc_id", "text", 100_000)
    sized = chunked.selectExpr("chunk", "doc_id", "length(text) n").groupBy("chunk").agg({"n": "sum", "doc_id": "min"})
    chunks = sized.select("chunk", "sum(n)", "min(doc_id)").orderBy("chunk").collect()
    assert total == sum(r[1] for r in chunks) == 1_029_000
    assert len(chunks) >= 9 and max(r[1] for r in chunks) <= 125_000
    assert [r[2] for r in chunks] == sorted(r[2] for r in chunks)


def test_repeated_windows(docs, empty, monkeypatch):
    monkeypatch.setattr(repeated_windows, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(repeated_windows, "BUCKET_BYTES", 9000)
    got = {r.doc_id: r for r in repeated_windows.remove_repeated_windows(docs).collect()}
    seen = set()
    for i, text in sorted(ROWS, key=_order):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        assert (got[i].n_words, got[i].n_removed) == (len(words), sum(gone)), i
        assert (got[i].text or "").encode().split() == [w for w, g in zip(words, gone) if not g]
        assert any(gone) or got[i].text == text
    assert repeated_windows.remove_repeated_windows(empty).count() == 0


def test_repeated_bytes(docs, empty, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(repeated_bytes, "BUCKET_BYTES", 9000)
    size = 100
    got = {r.doc_id: r for r in repeated_bytes.remove_repeated_bytes(docs, size=size).collect()}
    texts = {i: (t or "").encode() for i, t in ROWS}
    counts = Counter(b[k:k + size] for b in texts.values() for k in range(len(b) - size + 1))
    for i, data in texts.items():
        gone = bytearray(len(data))
        for k in range(len(data) - size + 1):
            if counts[data[k:k + size]] > 1:
                gone[k:k + size] = b"\1" * size
        assert got[i].text == bytes(b for b, g in zip(data, gone) if not g), i
        assert (got[i].n_removed, got[i].n_spans) == (sum(gone), len(re.findall(b"\1+", bytes(gone))))
    assert repeated_bytes.remove_repeated_bytes(empty).count() == 0


def test_steps_over_all_bytes_go_by_small_blocks():
    data = np.random.default_rng(1).integers(0, 3, 1_000_000, dtype=np.uint8)
    tracemalloc.start()
    grams = window_hashes(data, 8)
    smallest = repeated_bytes.sliding_minimum(grams, 93)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.3 * (grams.nbytes + smallest.nbytes)
    places = np.array([0, 5, BLOCK - 1, BLOCK, 3 * BLOCK - 7, len(grams) - 1])
    assert [window_hashes(data[k:k + 8], 8)[0] for k in places] == grams[places].tolist()
    assert window_hashes(data, 8, places).tolist() == grams[places].tolist()
    for k in (0, BLOCK - 50, BLOCK, len(smallest) - 1):
        assert smallest[k] == grams[k:k + 93].min()


def test_work_on_a_large_batch_takes_bounded_memory():
    texts = Texts.from_arrow(pa.array([_prose(2000)] * 1200))
    assert len(texts.data) > 12_000_000
    tracemalloc.start()
    for _, _, part in texts.slices():
        quality_rules.text_counts(part)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120_000_000


def test_near_duplicates(spark, empty):
    families = [_prose(60) for _ in range(12)]
    rows = [(i, t) for i, t in ROWS if i != 13]
    for n in range(160):
        words = _random.choice(families).split()
        for _ in range(_random.randint(0, 9)):
            words[_random.randrange(len(words))] = _random.choice(_VOCABULARY)
        rows.append((100 + n, " ".join(words)))
    got = {r[0]: r for r in near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = []
    for _, text in rows:
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        sets.append({tuple(words[k:k + 2]) for k in range(max(len(words) - 1, min(len(words), 1)))})
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[find(a)] = find(b)
    for a, (i, _) in enumerate(rows):
        members = [rows[b][0] for b in range(len(rows)) if find(b) == find(a) and rows[b][0] is not None]
        smallest = min(members, default=None)
        assert tuple(got[i])[1:] == (len(sets[a]), smallest, smallest == i), i
    assert near_duplicates.drop_near_duplicates(empty).count() == 0


def test_sets_with_only_common_word_pairs_are_not_posted(spark):
    words = random.Random(8)
    rows = [(i, " ".join(f"w{words.randrange(60)}" for _ in range(80))) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, rows[0][1] + " more")], "doc_id long, text string")
    sets = near_duplicates._distinct_sets(near_duplicates._describe(docs, "doc_id", "text"))
    posted = near_duplicates._postings(sets).groupBy("node").count()
    assert sets.count() == 601 and 2 <= posted.count() <= 60


def test_only_wanted_texts_are_read(spark):
    docs = spark.createDataFrame([(i, _prose(30)) for i in range(300)] + [(None, None), (300, "")], "doc_id long, text string")
    sets = near_duplicates._distinct_sets(near_duplicates._describe(docs, "doc_id", "text"))
    wanted = {r.node: r.id for r in sets.filter("id % 20 = 0 and id < 300").collect()}
    nodes = spark.createDataFrame([(n,) for n in wanted], "node long")
    got = {r.node: r.text for r in near_duplicates._texts(nodes, sets, docs, "doc_id", "text").collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(wanted) == 15 and all(got[n] == texts[i] for n, i in wanted.items()) and len(got) <= 45


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    one, two, three, four = [_prose(60) for _ in range(4)]
    rows = [(1, one), (2, one + " more"), (2, two), (None, one), (None, three), (None, three), (None, three + " more"),
            (None, four), (None, None), (None, None), (3, "")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = Counter((r.doc_id, r.text and r.text.removesuffix(" more")) for r in kept)
    assert got == Counter([(1, one), (2, two), (None, three), (None, four), (None, None), (None, None), (3, "")])


def test_decontamination(spark, docs, empty, monkeypatch):
    items = [(1, PASSAGE[:200]), (2, "Word!"), (3, None), (4, "..."), (4, PASSAGE[:200])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = {c: c + 32 for c in range(65, 91)}
    windows = set()
    for _, text in items:
        words = word.findall((text or "").translate(lower))
        windows |= {tuple(words[k:k + 10]) for k in range(max(len(words) - 9, 1)) if words}
    results = []
    for most in (200_000, 1):
        monkeypatch.setattr(decontamination, "MOST_WINDOWS", most)
        got = {r.doc_id: r for r in decontamination.decontaminate(docs, benchmark).collect()}
        results.append(got)
        for i, text in ROWS:
            words = word.findall((text or "").translate(lower))
            hit = {j for n in {len(w) for w in windows} for k in range(len(words) - n + 1)
                   if tuple(words[k:k + n]) in windows for j in range(k, k + n)}
            assert word.findall((got[i].text or "").translate(lower)) == [w for j, w in enumerate(words) if j not in hit], i
            assert hit or got[i].text == text
            assert (got[i].n_words, got[i].hits) == (-1, 5)
    assert results[0] == results[1]
    assert decontamination.decontaminate(empty, benchmark).count() == 0
    assert decontamination.decontaminate(docs, benchmark.limit(0)).count() == len(ROWS)


def test_packing(docs, empty):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, os.path.join(folder, packing.TOKENIZER)).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    for i, text in ROWS:
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(p.length & (p.length - 1) == 0 and p.length <= 2048 for p in own)
        assert [p.start for p in own] == np.cumsum([0, *[p.length for p in own]])[:-1].tolist()
    assert packing.pack_documents(empty, os.path.join(folder, packing.TOKENIZER)).count() == 0


@pytest.mark.parametrize("text", [
    "a  b", " \n x", "x  ", "it's  we'll", "a\r\n\r\n  b", "日本 語 。 x", "\x1c \x1d a \x7f b", "<|endoftext|> <|endoftext|>a",
    " 　 b", "1 2  33 !! ?", "a,b.\n\nC", "é,è \u0085 k"])
def test_wordwise_tokens_equal_whole_text(text):
    folder = os.environ["TOKENIZER_DIR"]
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    own, _ = packing.WordwiseTokenizer(os.path.join(folder, packing.TOKENIZER)).encode(Texts.from_arrow(pa.array([text])))
    assert own.tolist() == whole


def test_sharding(docs, empty):
    rows = sharding.assign_shards(docs.union(docs), 4).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.size
    assert sum(sizes.values()) == 2 * sum(len((t or "").encode()) + 1 for _, t in ROWS)
    largest = max(len((t or "").encode()) for _, t in ROWS) + 1
    assert max(sizes.values()) <= sum(sizes.values()) / 4 + largest
    for shard in sizes:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert sharding.assign_shards(empty, 4).count() == 0


def test_quality_rules(docs, empty, spark):
    counts = {r.doc_id: r for r in quality_rules.with_text_counts(docs).collect()}
    for i, text in ROWS:
        words = (text or "").encode().split()
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(k, k + 5)}
        lines = [line for line in (text or "").split("\n") if line.strip()]
        assert (counts[i].n_words, counts[i].word_chars) == (len(words), sum(len(w.decode()) for w in words)), i
        assert (counts[i].n_repeat_words, counts[i].n_dup_lines) == (len(repeated), len(lines) - len(set(lines))), i
    good = [(n, ". ".join(_prose(8).capitalize() for _ in range(12)) + ".") for n in range(60)]
    bad = [(100 + n, " ".join(w + "%%%" for w in _prose(90).split())) for n in range(20)]
    judged = quality_rules.judge_quality(spark.createDataFrame(good + bad, "doc_id long, text string")).collect()
    assert all(r.kept == (r.doc_id < 100) for r in judged)
    assert quality_rules.judge_quality(empty).count() == 0


def test_web_archive(spark):
    page = "<p>WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n" + BASE
    rows = [(3, "http://a.example/\r\nx", page), (1, "http://a.example/", page), (1, "http://a.example/", page), (2, None, ""),
            (5, "u", None), (6, "u", "short"), (7, "u", "short"), (None, "u", page), (8, "u", "é" * 50), (9, "v", "é" * 50)]
    folder = f"{shared_folder(spark)}/{uuid.uuid4().hex}"
    web_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    captures = web_archive.assemble_captures(web_archive.read_records(spark, folder)).collect()
    assert len(captures) == len(rows)
    found = Counter()
    for c in captures:
        page_id = re.search(rb"page-id: (\d*)", c.metadata.block)[1].decode()
        body = c.response.block.split(b"\r\n\r\n", 1)[1]
        found[page_id, c.response.type, body] += 1
        assert c.request.block.startswith(b"GET ")
        assert c.response.type == "revisit" or c.response.payload_digest == "sha256:" + hashlib.sha256(body).hexdigest()
    whole = page.encode()
    assert found == Counter({
        ("1", "response", whole): 2, ("3", "revisit", b""): 1, ("", "response", whole): 1, ("2", "response", b""): 1,
        ("5", "response", b""): 1, ("6", "response", b"short"): 1, ("7", "response", b"short"): 1,
        ("8", "response", "é".encode() * 50): 1, ("9", "revisit", b""): 1})


def test_main_text(spark):
    prose = "The cat sat on the mat and it was happy with all of the food in the house."
    page = (f"<html><head><title>T</title></head><body><nav><a href=/>Home of the brave and the free in a land</a></nav>"
            f"<aside>{prose}</aside><article><h1>Cats &amp;  dogs</h1><p>{prose}<br>More<p>Short end.</article>"
            f"<div class='comments'><p>{prose}</div><script>var x = '<p>the</p>'</script><footer>{prose}</footer>")
    assert main_text.extract_main_text(page) == f"Cats & dogs {prose} More Short end."
    frame = spark.createDataFrame([(1, None, "old"), (2, "", "old"), (3, page[:400], "old")], "page_id long, html string, text string")
    texts = {r.page_id: r.text for r in main_text.with_main_text(frame).collect()}
    assert texts[1] == texts[2] == "" and texts[3].startswith("Cats & dogs")


@pytest.mark.parametrize("page", [
    "<form id=page><nav>{other}</nav><div>{article}</div>{comments}</form><footer>{other}</footer>",
    "<form><article>{article}{comments}</article><aside>{other}</aside></form>",
    "<div class='content-sidebar-wrap'><main>{article}</main><div class=sidebar>{other}</div></div>",
    "<main><div class='content-sidebar-wrap'><article>{article}</article><div class=sidebar>{other}</div></div></main>",
    "<div class='has-sidebar'>{article}</div>{comments}",
    "<div class='cookie-bar-shown'><article>{article}</article></div>{comments}",
    "<main class='with-sidebar'>{article}{comments}</main>",
    "<main class='sidebar-right'>{article}{comments}</main>",
    "<main><div class=widget>{article}</div></main><div class=widget>{other}</div>",
    "<article>{article}</article><form>{other}</form><div class=sidebar>{other}</div>{comments}",
])
def test_marks_around_the_whole_article_do_not_count(page):
    prose = "The cat sat on the mat and it was happy with all of the food in the house."
    # Invented reader comments, longer than the article.
    other = "<p>" + "I was there and it is not as the author has said in the text. " * 9 + "</p>"
    comments = f"<section class=comments><article class=comment>{other}</article></section>"
    html = page.format(article=f"<h1>Cats</h1><p>{prose}</p><p>Short end.</p>", other=other, comments=comments)
    assert main_text.extract_main_text(html) == f"Cats {prose} Short end."


@pytest.mark.parametrize("prose", [
    "Вчера вечером жители города собрались на площади, чтобы обсудить новый план строительства моста через реку.",
    "Wczoraj wieczorem mieszkańcy miasta zebrali się na rynku, aby omówić nowy plan budowy mostu przez rzekę.",
    "Dün akşam şehir sakinleri nehrin üzerine yapılacak yeni köprünün planını görüşmek için meydanda bir araya geldi.",
    "昨天晚上，城里的居民聚集在广场上，讨论在河上修建新桥的计划，市长回答了大家提出的许多问题。",
])
def test_main_text_in_languages_without_known_stop_words(prose):
    english = "We use cookies on this site and it is up to you to say which of them are to be set."
    links = "<div><a href=/>" + prose + "</a></div>"
    # Its stop words reach the share by chance.
    chance = "To jest most, a to jest rzeka, to wszystko widać z okna na rynku miasta."
    page = f"{links}<div><p>{prose}</p><p>{chance}</p><p>{prose}</p><p>{prose}</p><p>{prose}</p></div>{links}"
    page += f"<div class=cookie>{english * 9}</div>"
    assert main_text.extract_main_text(page) == " ".join([prose, chance, prose, prose, prose])


def test_lists_beside_english_prose_are_no_main_text():
    prose = "The cat sat on the mat and it was happy with all of the food in the house."
    keywords = "cats dogs birds fish horses mice snakes frogs lizards rabbits hamsters turtles parrots ferrets"
    assert main_text.extract_main_text(f"<div>{prose}</div><div>{keywords}</div>") == prose


@pytest.mark.parametrize("insert", [
    "<p class=ad>Buy our new boots today and save a lot of money with this code for all of the shop</p>",
    "<p class='cookie-notice'>We use cookies.</p>", "<p class=ad>Buy<script>show()</script> boots</p>",
    "<p>The gulls <span class=ad>Buy <span>new</span> boots</span>left in the autumn of that year.</p>"])
def test_adverts_inside_an_article_go(insert):
    prose = "The birds of the coast were counted by the volunteers in all of the months from July to October."
    text = main_text.extract_main_text(f"<article><p>{prose}</p>{insert}<p>{prose}</p></article>")
    left = "The gulls left in the autumn of that year. " if "gulls" in insert else ""
    assert text == f"{prose} {left}{prose}"


def test_marks_inside_a_sentence_that_do_not_name_adverts():
    code = "<article><h1><span class=header>Title</span></h1><pre>x = 1 <span class=comment># one</span></pre></article>"
    assert main_text.extract_main_text(code) == "Title x = 1 # one"


@pytest.mark.parametrize("piece", ["<p>short</p>", "<div>open</section>", "<p class=ad>x<b>y</b></p>", "<span class=ad>z"])
def test_time_grows_in_proportion_to_the_page(piece):
    prose = "<p>The birds of the coast were counted by the volunteers in all of the months.</p>"

    def seconds(n):
        start = time.process_time()
        main_text.extract_main_text(prose + piece * n + prose)
        return time.process_time() - start

    assert seconds(80_000) < 16 * seconds(10_000) + 0.5


def test_language_id(spark, empty):
    samples = {"x": "the quick thing with that ", "y": "der schnelle und nicht das ", "z": "él niño que señor más "}
    texts = [(" ".join(_random.choices(s.split(), k=30)), lang) for lang, s in samples.items() for _ in range(60)]
    model = language_id.fit_languages([t for t, _ in texts], [lang for _, lang in texts])
    rows = [(1, "that thing", "x"), (2, "nicht schnelle der", "y"), (3, None, "und"), (4, "12 !?", "und"), (5, "más señor", "z")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = language_id.predict_languages(frame, model).collect()
    assert [r.lang_pred for r in got] == [r[2] for r in rows]
    assert all(0 <= r.score <= 1 for r in got)
    assert language_id.predict_languages(empty, None).count() == 0


def test_language_sample_is_bounded_and_takes_all_of_a_small_table(spark, monkeypatch):
    few = spark.range(40).selectExpr("id doc_id", "concat('text ', id) text", "if(id % 4 = 0, null, 'en') lang")
    texts, labels = language_id.sample_languages(few, lit(True))
    assert sorted(texts) == sorted(f"text {i}" for i in range(40) if i % 4) and set(labels) == {"en"}
    monkeypatch.setattr(language_id, "SAMPLE_DOCUMENTS", 500)
    many = spark.range(20_000).selectExpr("id doc_id", "concat('text ', id) text", "'en' lang")
    assert len(language_id.sample_languages(many, lit(True))[0]) == 500
