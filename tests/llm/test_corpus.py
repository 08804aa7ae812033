"""Corpus operations against brute force, round trips and held-out labels. All texts are made up."""

import gc
import os
import random
import re
import time
import tracemalloc
import weakref
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gapmap.llm import bpe, chats, decontamination, near_duplicates, pages, quality, token_files, toxicity, urls, vectors

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
WORDS = [a + b for a in "ka lo mi ne su tor vel ran".split() for b in "ba de fi go hu len mar".split()]
ODD_TEXTS = [None, "", " \n\t ", "one", "two words", "É ß 漢字 🙂 İ", "<|endoftext|> the end", "a" * 5000, "same same " * 3000]


def prose(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def table(spark, rows, schema):
    return spark.createDataFrame(rows, schema).repartition(3)


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    texts = [*ODD_TEXTS, prose(1), "it's  spaced \n\n out ", "    x"]
    automaton = bpe.load_automaton(spark, path)
    docs = table(spark, list(enumerate(texts)), "id int, text string").withColumn("ids", bpe.encode_text(F.col("text"), automaton))
    got = {r["id"]: r for r in docs.withColumn("back", bpe.decode_ids(F.col("ids"), automaton)).collect()}
    library = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        assert got[i]["ids"] == library.encode(text or "", add_special_tokens=False).ids
        assert got[i]["back"] == (text or "")


def test_repeated_words_are_encoded_once_and_spaces_keep_their_words(monkeypatch):
    from tokenizers import Tokenizer

    with open(os.path.join(TOKENIZERS, "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    library, automaton = Tokenizer.from_str(definition), bpe.TokenAutomaton(definition)
    seen, encode_word = [], automaton.encode_word
    monkeypatch.setattr(automaton, "encode_word", lambda word: seen.append(word) or encode_word(word))
    encoder = bpe.Encoder(automaton)
    spaces = ["a  b", "a \n", "a\u3000 b", "a \x1cb", "a\x1f b", "a\x85 b", "a \xa0b", " a", "\na b", "a\nb c.\nD"]
    marks = ["é, é! ñ?×, ÷.", "x\u0301?! y", "it's, 'S 1,2, 3.", ",,, ... a,b,", "<|endoftext|>, a", "ª º² ½, ß?"]
    texts = [*ODD_TEXTS, *spaces, *marks, prose(1)]
    for _ in range(2):
        ids, bounds = encoder.encode(pa.array(texts))
        got = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
        assert got == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    seen.clear()
    variants = [w + mark for w in prose(1).split()[1:] for mark in bpe.Encoder.MARKS]
    encoder.encode(pa.array(["so " + " ".join(variants)]))
    assert len(seen) < 30  # words that are known stay known with marks after them


def test_an_unused_encoder_is_freed_at_once():
    with open(os.path.join(TOKENIZERS, "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = bpe.Encoder(bpe.TokenAutomaton(file.read()))
    encoder.encode(pa.array([prose(1)]))
    left = weakref.ref(encoder)
    gc.disable()
    try:
        del encoder
        assert left() is None
    finally:
        gc.enable()


def test_token_files_keep_order_offsets_and_ids(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    rows = [(None, "no id"), *((i // 2, t) for i, t in enumerate([*ODD_TEXTS, "İ? Σ! don't", prose(2)]))]
    token_files.write_token_files(table(spark, rows, "doc_id long, text string"), str(tmp_path / "tokens"), path, end_id=2)
    got = token_files.read_token_files(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    library, at = Tokenizer.from_file(path), 0
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    assert len(got) == len(want)
    for row, (doc_id, text) in zip(got, want):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row["doc_id"], row["start"], row["n_tokens"], row["token_ids"]) == (doc_id, at, len(ids), ids)
        at += len(ids)


def test_known_words_take_little_memory_and_are_encoded_once(monkeypatch):
    from tokenizers import Tokenizer

    with open(os.path.join(TOKENIZERS, "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    library, encoder = Tokenizer.from_str(definition), token_files.ChunkEncoder(definition)
    words = [a + b + c for a in WORDS for b in WORDS for c in ("", "é", "ka")][:9000]
    texts = [*ODD_TEXTS, "İ? é! x\u0301, don't", *(" ".join(words[i : i + 90]) + "." for i in range(0, len(words), 90))]
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    tracemalloc.start()
    before = pa.total_allocated_bytes()
    for _ in range(2):
        ids, bounds = encoder.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == want
    del ids, bounds
    taken = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert taken < 100 * len(words)
    monkeypatch.setattr(encoder.store, "encode", None)  # nothing is left to learn
    encoder.encode(pa.array(texts))
    monkeypatch.undo()
    monkeypatch.setattr(encoder.store, "most", 100)  # the store starts afresh
    ids, bounds = encoder.encode(pa.array(texts[-1:]))
    assert ids.tolist() == want[-1] and len(encoder.store.pieces) < 100


def test_url_rules(spark):
    rules = [urls.UrlRule("org", "/", "allow"), urls.UrlRule("a.org", "/x", "block"), urls.UrlRule("a.org", "/x/y", "allow")]
    cases = {
        "http://A.org/x?q": ("a.org", "/x", "a.org/x", "block"),
        "https://b.a.ORG/x/yz": ("b.a.org", "/x/yz", "a.org/x/y", "allow"),
        "http://ba.org/x": ("ba.org", "/x", "org/", "allow"),
        "http://a.org": ("a.org", "", None, "hold"),
        "https://web.b.org/2020/http://www.a.org/x/1": ("web.b.org", "/2020/http://www.a.org/x/1", "org/", "allow"),
        "http://b.net/see/x.org/": ("b.net", "/see/x.org/", None, "hold"),
        "a.org/x": ("", "", None, "hold"),
        None: ("", "", None, "hold"),
    }
    # a column that is already called like a result is replaced
    found = urls.filter_urls(table(spark, [(u, 1) for u in cases], "url string, rule int"), "url", rules, default="hold").collect()
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found} == cases


def words_of(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_passages_equal_brute_force(spark, monkeypatch):
    items = [(1, prose(10, 30)), (2, prose(11, 13)), (10, "kaba, Lode!"), (3, None), (4, ""), (5, prose(10, 30))]
    texts = [*ODD_TEXTS, prose(12) + " " + prose(10, 30) + " end", prose(11, 13).upper(), "so kaba lode kaba lode", prose(13, 3000)]
    docs = table(spark, list(enumerate(texts)), "id int, text string")
    for size in (decontamination.TURN_BYTES, 200):  # in one turn and in several
        monkeypatch.setattr(decontamination, "TURN_BYTES", size)
        found = decontamination.find_benchmark_passages(F.col("text"), table(spark, items, "item_id int, text string"))
        got = {r["id"]: r for r in docs.select("id", found.alias("f"), decontamination.words_hit(found).alias("hit")).collect()}
        for i, text in enumerate(texts):
            words, hit, names = words_of(text), set(), set()
            for name, item in items:
                own = words_of(item)
                n = min(13, len(own))
                windows = {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if n else set()
                for k in range(len(words) - n + 1):
                    if n and tuple(words[k : k + n]) in windows:
                        hit.update(range(k, k + n))
                        names.add(str(name))
            assert (got[i]["f"]["n_words"], got[i]["hit"], got[i]["f"]["items"]) == (len(words), len(hit), sorted(names))


def test_signatures_are_small_and_agree_where_shingles_do():
    shingles = np.arange(1, 1001, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    kept = [near_duplicates._signature(part).tobytes() for part in (shingles, shingles[:900], shingles[:500])]
    assert {len(k) for k in kept} == {2 * near_duplicates.BANDS * near_duplicates.ROWS}
    whole, most, half = near_duplicates._read_signatures(pa.array(kept, pa.binary()))
    assert (whole == most).mean() > 0.8 > 0.7 > (whole == half).mean()


def test_near_duplicates_equal_brute_force(spark):
    chance = random.Random(5)
    texts = [*ODD_TEXTS, "", "one"]
    for group in range(4):  # copies with ever more words changed, so that chains of links arise
        words = prose(100 + group, 120).split()
        for _ in range(90 if group == 0 else 6):
            texts.append(" ".join(words))
            words = [chance.choice(WORDS) if chance.random() < 0.01 else w for w in words]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[-1]), (3, texts[3])]
    got = near_duplicates.find_near_duplicates(table(spark, rows, "doc_id long, text string"), 3, 0.85).collect()

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 3]) for i in range(max(len(w) - 2, 1))} if w else set()

    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in set(group)}
    key = str
    assert sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got), key=key) == sorted(
        ((doc_id, len(sets[i]), least[group[i]]) for i, (doc_id, _) in enumerate(rows)), key=key
    )
    kept = near_duplicates.keep_one_of_each(table(spark, rows, "doc_id long, text string"), shingle_words=3, similarity=0.85)
    assert kept.columns == ["doc_id", "text"]
    assert kept.count() == len({g for i, g in enumerate(group) if sets[i]}) + sum(not s for s in sets)


def test_vector_links_equal_brute_force(spark):
    random_numbers = np.random.default_rng(3)
    centres = random_numbers.normal(size=(12, 16))
    near = [(c + random_numbers.normal(size=16) * 0.08).tolist() for c in centres for _ in range(40)]
    rows = [(i, v, i % 2) for i, v in enumerate([*near, near[0], near[0], [0.0] * 16, [float("nan")] * 16, [1.0] * 3, [2.0] * 3, [1.0]])]
    rows += [(9000, None, 1), (9001, near[0], None), (9002, [None, 1.0], 1)]
    got = {r["vec_id"]: r for r in vectors.link_vectors(table(spark, rows, "vec_id long, embedding array<double>, label int"), 0.98).collect()}
    assert len(got) == len(rows)
    group = {i: i for i, _, _ in rows}
    links = dict.fromkeys(group, 0)
    usable = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if v and label is not None and None not in v and np.isfinite(v).all() and any(v)]
    for i, a, left in usable:
        for j, b, right in usable:
            if i != j and left == right and len(a) == len(b) and a @ b >= 0.98:
                links[i] += 1
                group = {k: min(group[i], group[j]) if g in (group[i], group[j]) else g for k, g in group.items()}
    assert {i: (r["n_links"], r["component_id"], r["kept"]) for i, r in got.items()} == {i: (links[i], group[i], group[i] == i) for i in group}


def test_chats_keep_the_longest_version(spark):
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello <|im_end|>"), (3, 0, "user", "hi"), (3, 1, "assistant", "hello <|im_end|>")]
    turns += [(4, 0, None, None), (2, 0, "user", "hi")]
    got = {r["conv_id"]: r for r in chats.format_chats(table(spark, turns, "conv_id long, turn int, role string, text string")).collect()}
    assert set(got) == {2, 4} and (got[2]["n_turns"], got[2]["copies"]) == (2, 2)
    assert got[2]["text"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello <im_end|><|im_end|>\n"
    assert got[4]["text"] == "<|im_start|>unknown\n<|im_end|>\n"


def test_articles(spark):
    page = (
        "<html><head><title>t</title></head><body><div class='site-menu menu'>m{0}</div><div>Same line on each page.</div>"
        "<div id=main><h1>Title {0}</h1><p>First&nbsp;&amp; {0}<br>line, <b>bold</b><p>Second {0} {1}</div>"
        "<div class='comments'>nice {0}</div><script>x='<p>no</p>'</script><footer>f{0}</footer>"
    )
    rows = [(i, f"http://h.org/{i}", page.format(i, prose(i))) for i in range(8)] + [(8, None, None), (9, "http://h.org/", "")]
    got = {r["page_id"]: r["text"] for r in pages.extract_articles(table(spark, rows, "page_id int, url string, html string")).collect()}
    for i in range(8):
        assert got[i] == f"Title {i}\n\nFirst & {i} line, bold\n\nSecond {i} {prose(i)}"
    assert got[8] == got[9] == ""


def test_articles_keep_headings_and_leads(spark):
    layouts = {
        "nested": lambda i: f"<article><h1>Title {i}</h1><p>Lead {i}</p><div><p>{prose(i)}</p></div></article>",
        "copies": lambda i: f"<article><h1>{'Same title' if i % 3 else f'Title {i}'}</h1><p>{prose(i)}</p></article>",
        "plain": lambda i: f"<div><h1>Title {i}</h1><div><p>{prose(i)}</p></div></div>",
    }
    rows = [(name, i, f"http://{name}.org/{i}", f"<body><div>All our pages</div>{page(i)}</body>") for name, page in layouts.items() for i in range(9)]
    found = pages.extract_articles(table(spark, rows, "layout string, i int, url string, html string")).collect()
    got = {(r["layout"], r["i"]): r["text"] for r in found}
    for i in range(9):
        assert got["nested", i] == f"Title {i}\n\nLead {i}\n\n{prose(i)}"
        assert got["copies", i] == ("Same title" if i % 3 else f"Title {i}") + f"\n\n{prose(i)}"
        assert got["plain", i] == f"Title {i}\n\n{prose(i)}"


def test_articles_keep_what_only_looks_like_surroundings(spark):
    page = (
        "<body><div class='content has-sidebar'><article><h1>Title {0}</h1><p>{1}</p><h2>Summary</h2><div class='related-quote'>Quote {0}</div>"
        "<p>End {0}</p><div class='comment-list'>nice {0}</div></article></div><div class='sidebar'>s{0}</div></body>"
    )
    rows = [(i, "http://h.org/", page.format(i, prose(i)), f"own{i}") for i in range(8)]
    found = pages.extract_articles(table(spark, rows, "page_id int, url string, html string, _host string")).collect()
    for row in found:
        i = row["page_id"]
        assert row["text"] == f"Title {i}\n\n{prose(i)}\n\nSummary\n\nQuote {i}\n\nEnd {i}" and row["_host"] == f"own{i}"


def test_malformed_pages_are_read_in_time(spark):
    cases = {
        "<div>" * 5000 + "deep": "deep",
        "before " + "<a " * 100_000: "before",
        "<p>text<!-- a > b": "text",
        "<p>text<script>if (a > b) c": "text",
        "<p>1 < 2 and 3 > 2": "1 < 2 and 3 > 2",
        "<p>end</p><! " + "<! " * 50_000: "end",
    }
    rows = [(i, f"http://host{i}.org", page) for i, page in enumerate(cases)]
    begin = time.monotonic()
    for i, text in enumerate(cases.values()):
        assert " ".join(t for _, t in pages.read_blocks(rows[i][2])) == text
    assert time.monotonic() - begin < 10
    got = {r["id"]: r["text"] for r in pages.extract_articles(table(spark, rows, "id int, url string, html string")).collect()}
    assert got == dict(enumerate(cases.values()))


@pytest.mark.parametrize("kind", ["quality", "toxic"])
def test_classifiers_on_unseen_texts(spark, kind):
    marked = "### " if kind == "quality" else "vilebad "
    rows = []
    for i in range(900):
        words = prose(i, 50).split()
        if i % 3 == 0:
            for k in (5, 20, 35):
                words[k] = marked + words[k]
        rows.append((i, " ".join(words), int((i % 3 == 0) == (kind == "toxic"))))
    rows += [(2000 + i, t, None) for i, t in enumerate(ODD_TEXTS)]
    docs = table(spark, rows, "doc_id long, text string, label int")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = docs.where(~held).select("doc_id", "label")
    if kind == "quality":
        score = quality.quality_score(F.col("text"), quality.train_quality(docs, labels, "label"))
    else:
        score = toxicity.toxicity_score(F.col("text"), toxicity.train_toxicity(docs, labels, "label"))
    got = docs.withColumn("score", score).collect()
    assert all(0 <= r["score"] <= 1 for r in got)
    unseen = [r for r in got if r["label"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2]
    assert np.mean([(r["score"] >= 0.7) == r["label"] for r in unseen]) > 0.95


def test_toxic_pairs_of_ordinary_words(spark):
    rows = []
    for i in range(900):
        words = prose(i, 50).split()
        for k in (5, 20, 35):
            words[k : k + 2] = ["red", "hot"] if i % 3 == 0 else ["hot", "red"]
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = table(spark, rows, "doc_id long, text string, label int")
    model = toxicity.train_toxicity(docs, docs.where("doc_id % 4 != 2").select("doc_id", "label"), "label")
    unseen = docs.where("doc_id % 4 = 2").withColumn("score", toxicity.toxicity_score(F.col("text"), model)).collect()
    assert np.mean([(r["score"] >= 0.7) == r["label"] for r in unseen]) > 0.95


def test_copies_of_a_short_text_have_the_same_evidence():
    texts = pa.array(["so vile bad", "so vile bad", None, "so vile bad"])
    (_, words), = toxicity.hash_words(texts, toxicity.ALPHANUMERIC)
    evidence = toxicity._judge(words, np.ones(len(words.hashes)))
    assert evidence[0, 0] == 1
    assert (evidence[[1, 3]] == evidence[0]).all()


def test_a_toxic_passage_counts_the_same_wherever_it_stands():
    for at in range(20):
        (_, words), = toxicity.hash_words(pa.array([" ".join(f"word{i}" for i in range(30))]), toxicity.ALPHANUMERIC)
        known = np.zeros(30)
        known[at : at + toxicity.PASSAGE] = 1
        assert toxicity._judge(words, known)[0, 1] == 1


def test_all_labelled_texts_beyond_those_of_the_curve_are_counted(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "CURVE_ROWS", 10)
    docs = table(spark, [(i, f"own{i}", i % 2) for i in range(300)], "doc_id long, text string, label int")
    (words, _), _, _ = toxicity.train_toxicity(docs, docs, "label")
    assert words.rows == 290


def test_words_and_contexts_are_counted_exactly(spark):
    texts = [(f"before{i} common before{i % 700} common", i % 2) for i in range(1400)]
    grams = table(spark, texts, "text string, label int").mapInArrow(toxicity._count_grams, toxicity._COUNTS)
    grams = grams.groupBy("before", "word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    most = toxicity._word_table(grams).orderBy(F.desc("contexts")).first()
    assert (most["toxic"], most["ordinary"], most["contexts"]) == (700, 700, 1400)


def test_without_quality_labels_all_documents_are_kept(spark, tmp_path):
    docs = table(spark, [(i, prose(i)) for i in range(5)], "doc_id long, text string")
    for name, rows in (("empty", []), ("null", [(1, None), (2, None)])):
        spark.createDataFrame(rows, "doc_id long, quality int").write.parquet(str(tmp_path / name / "labels.parquet"))
        assert corpus_pipeline.keep_good(spark, docs, str(tmp_path / name)).count() == 5


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, label int")
    assert near_duplicates.find_near_duplicates(docs).count() == 0
    assert vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), 0.98).count() == 0
    assert chats.format_chats(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
    assert pages.extract_articles(spark.createDataFrame([], "url string, html string")).count() == 0
    quality.train_quality(docs, docs, "label")
    toxicity.train_toxicity(docs, docs, "label")
