"""The corpus operators against brute force, other libraries and exact round trips, on rows made up here."""

import gc
import os
import random
import re
import time
import weakref
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from scrubline.llm import (
    bpe, html_text, mixing, near_duplicates, nearest, quality_rules, rans, sharding, token_files, token_ledger,
    word_tokens,
)
from scrubline.llm.queries import tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, kept string, n_words string"
WORDS = "the old river runs past a quiet mill and many small boats wait there for rain or wind".split()


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n)) + "."


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, nulls, empty ones and a very long one; two columns have clashing names."""
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(60)]
    for i in range(25):
        words = texts[i].split()
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [texts[3], texts[3].upper(), None, "", " \t\n", "one", "ONE", "héé\x0bß", prose(rng, 30_000), "a b " * 40]
    made = [(i, t, rng.choice(["en", "fr", None]), rng.choice(["s1", "s2", "s3", None]), "x", "y") for i, t in enumerate(texts)]
    return [*made, made[5]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_near_duplicates_match_brute_force(docs, rows):
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    words = {r[0]: re.findall("[^\x20\x09-\x0d]+", lower(r[1])) for r in rows}
    sets = {i: {tuple(w[k : k + 2]) for k in range(len(w) - 1)} or ({tuple(w)} if w else set()) for i, w in words.items()}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                low = min(group[a], group[b])
                if sets[a] and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = low
                    changed = True
    found = near_duplicates.find_groups(docs, 2).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets
    }
    left = near_duplicates.keep_firsts(docs, near_duplicates.find_groups(docs, 2))
    assert sorted(r.doc_id for r in left.collect()) == sorted(i for i in group if group[i] == i)


def test_texts_with_one_template_are_not_all_compared(spark, monkeypatch):
    template = " ".join(f"form{i}" for i in range(109))
    texts = [f"{template} " + " ".join(f"own{i}x{k}" for k in range(32)) for i in range(150)]
    texts += [texts[i] + " more" for i in range(140, 150)]
    rows, link = [], near_duplicates._links_in_blocks
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 10)
    monkeypatch.setattr(near_duplicates, "BLOCK_ASKERS", 20)
    monkeypatch.setattr(near_duplicates, "_links_in_blocks", lambda df: rows.append(df.count()) or link(df))
    found = near_duplicates.find_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 2).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i if i < 150 else i - 10 for i in range(160)}
    assert sum(rows) < 20 * len(texts)


def test_only_close_texts_have_their_sets_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(8)
    # Made up for the test: texts with about half of their sentences in common, and one more that is close to the first.
    pool = [" ".join(f"w{i}x{k}" for k in range(6)) for i in range(200)]
    texts = [" ".join(s for s in pool if rng.random() < 0.7) for _ in range(60)]
    texts.append(texts[0] + " more")
    rows, link = [], near_duplicates._links_in_blocks
    monkeypatch.setattr(near_duplicates, "_links_in_blocks", lambda df: rows.append(df.count()) or link(df))
    found = near_duplicates.find_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 2).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i % 60 for i in range(61)}
    assert sum(rows) < len(texts)


def test_line_rules_count_as_stated(docs, rows):
    found = {r.row.doc_id: r for r in quality_rules.clean_lines(docs).collect()}
    for doc_id, text, *_ in rows:
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        runs = {}
        for i in range(len(words) - 2):
            runs.setdefault(tuple(words[i : i + 3]), []).append(i)
        repeated = {i + k for places in runs.values() if len(places) > 1 for i in places for k in range(3)}
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_line_rules_remove_menus_and_reject_what_is_left(spark):
    good = "\n".join(f"Line {i} of this report tells something new about river {i * 7}, mill {i * 3} and boat {i}." for i in range(8))
    texts = [good + "\nHome | News | Contact | Login\nAll rights reserved.", "buy### now*** this%%% " * 30]
    found = quality_rules.clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).filter("kept").collect()
    assert [(r.row.doc_id, r.cleaned) for r in found] == [(0, good)]


def test_line_rules_judge_long_lines(spark):
    said = [f"Report {i} tells something new about river {i * 7}, mill {i * 3} and boat {i}." for i in range(12)]
    good = " ".join([*said[:6], "It also names the privacy policy of the mill."]) + "\n" + " ".join(said[6:])
    # Made up for the test: a menu and a notice, each on one long line.
    menu = " » ".join(f"Topic {i} · News {i}" for i in range(13))
    notice = (
        "We and our partners use cookies to measure visits, to remember your choices on this site and to show you offers that suit "
        "you. By staying here you agree to this use. Our privacy policy says which data we keep, for how long we keep them, and how "
        "you can have them deleted at any time."
    )
    assert len(menu) > 240 and len(notice) > 240
    texts = [f"{menu}\n{good}\n{notice}", f"{menu}\n{notice}"]
    found = quality_rules.clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r.cleaned, r.kept) for r in sorted(found, key=lambda r: r.row.doc_id)] == [(good, True), ("", False)]


def test_line_rules_keep_texts_about_cookies_scripts_and_rights(spark):
    # Made up for the test: every line has a word that notices and menus also have.
    recipe = [f"Put the cookies on tray {i} and bake them for {i + 8} minutes, then search for a tin number {i * 3}." for i in range(12)]
    tutorial = [f"JavaScript copies value {i} into box {i * 5}; the next step prints share number {i + 2} of the home page." for i in range(12)]
    rights = [f"Chapter {i} asks how copyright law and a privacy policy of {1900 + i} served reader {i * 7} of the time." for i in range(12)]
    texts = ["\n".join(lines) for lines in (recipe, tutorial, rights)]
    found = quality_rules.clean_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r.cleaned, r.n_lines_removed) for r in sorted(found, key=lambda r: r.row.doc_id)] == [(t, 0) for t in texts]


def test_line_rules_know_menus_and_notices_in_several_languages(spark):
    lines = [
        "Accueil Actualités Contact Connexion", "Accueil | Actualités | Boutique | Contact", "Tous droits réservés.", "Lire la suite",
        "Nous utilisons des cookies.", "Startseite Suche Anmelden Impressum", "Alle Rechte vorbehalten", "Inicio Buscar Iniciar sesión",
        "© 2019 The Mill", "Home News Login", "Terms of use", "Please enable JavaScript.",
    ]
    prose = ["La suite de cette histoire se passe au moulin.", "Introduction", "Next Year at the Old Mill by the River"]
    found = quality_rules.clean_lines(spark.createDataFrame([("\n".join([*lines, *prose]),)], "text string")).first()
    assert found.cleaned.split("\n") == prose


def test_ledger_follows_changes_once(spark, tmp_path):
    path = str(tmp_path / "ledger")
    token_ledger.create_ledger(spark, path)
    change = lambda *rows: spark.createDataFrame(rows, "doc_id long, source string, lang string, version string, n_tokens long")
    totals = lambda: {tuple(r) for r in token_ledger.token_totals(spark, path).collect()}
    assert totals() == set()
    first = change((1, "a", "en", "v1", 10), (2, "a", "en", "v1", 5), (2, "a", "en", "v1", 5), (3, None, "en", "v1", 7), (None, "a", "en", "v1", 1))
    for _ in range(2):  # a repeated commit changes nothing
        token_ledger.commit_batch(path, 1, first)
        assert totals() == {("a", "en", "v1", 3, 16), (None, "en", "v1", 1, 7)}
    token_ledger.commit_batch(path, 2, change((1, "b", "en", "v1", 12), (2, "a", "en", "v1", None)))
    assert totals() == {("a", "en", "v1", 1, 1), ("b", "en", "v1", 1, 12), (None, "en", "v1", 1, 7)}


def test_ledger_takes_batches_in_order_and_one_of_two_runs(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "ledger")
    token_ledger.create_ledger(spark, path)
    change = lambda n: spark.createDataFrame([(i, "a", "en", "v1", n) for i in (1, 2)], "doc_id long, source string, lang string, version string, n_tokens long")
    token_ledger.commit_batch(path, 2, change(5))
    with pytest.raises(ValueError, match="comes after"):
        token_ledger.commit_batch(path, 1, change(4))

    # A second run of batch 3 commits while the first is at work.
    materialize, inner = token_ledger.materialize, []

    def meanwhile(df):
        if not inner:
            inner.append(True)
            token_ledger.commit_batch(path, 3, change(9))
        return materialize(df)

    monkeypatch.setattr(token_ledger, "materialize", meanwhile)
    token_ledger.commit_batch(path, 3, change(9))
    assert [tuple(r) for r in token_ledger.token_totals(spark, path).collect()] == [("a", "en", "v1", 2, 18)]


def test_counted_tokens_are_the_library_s(docs, rows):
    from tokenizers import Tokenizer

    spec = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_str(spec)
    for text, n in docs.select("text", token_ledger.count_tokens(F.col("text"), spec)).collect():
        assert n == len(library.encode(text or "", add_special_tokens=False).ids)


def test_word_tokenizer_forgets_parts_and_is_freed_at_once(monkeypatch):
    monkeypatch.setattr(word_tokens, "REMEMBERED_PARTS", 3)
    words = word_tokens.WordTokenizer(tokenizer("word_bpe_49k.json"))
    text = "Don't stop, \u0130stanbul! stop Caf\u00e9s 42x stop \u4e2d\u6587 don't" * 3
    ids = words.library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(words.encode(text.encode()), "<u4").tolist() == ids
    assert len(words.known) <= 3
    # A worker that gets another tokenizer must not keep the parts of this one.
    left = weakref.ref(words.known)
    gc.disable()
    try:
        del words
        assert left() is None
    finally:
        gc.enable()


def test_coder_round_trip_and_damage():
    rng = np.random.default_rng(1)
    for ids in (np.empty(0, int), np.array([7]), rng.zipf(1.3, 70_000) % 49_408, np.array([2**32 - 1, 0, 5])):
        assert (rans.decode(rans.encode(ids)) == ids).all()
    coded = rans.encode(ids := rng.integers(0, 900, 3 * rans.BLOCK))
    assert (rans.decode(coded, 1, 2) == ids[rans.BLOCK : 2 * rans.BLOCK]).all()
    with pytest.raises(ValueError):
        rans.decode(coded[:-4] + bytes([coded[-4] ^ 1]) + coded[-3:])


def test_token_files_hold_the_library_s_ids(spark, docs, rows, tmp_path, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "SEGMENT_IDS", 300)
    monkeypatch.setattr(token_files, "FILE_SEGMENTS", 2)
    spec = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_str(spec)
    once = docs.dropDuplicates(["doc_id"])
    token_files.write_token_files(once, str(tmp_path / "t"), spec, 2)
    found = {r.doc_id: tuple(r)[1:] for r in token_files.read_token_files(spark, str(tmp_path / "t")).collect()}
    start = 0
    for doc_id, text in sorted({r[0]: r[1] for r in rows}.items()):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert found[doc_id] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_bpe_matches_the_library_and_decodes(spark):
    from tokenizers import Tokenizer

    spec = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_str(spec)
    rng = random.Random(5)
    signs = [*"ab c\n\t'sdrel 12 .,!?é漢ßΣ ​\x1c\x85😀\r", "<|endoftext|>", "  ", " 're", " word"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 15))) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in [*texts, None]], "text string").select("text", bpe.encode_text(F.col("text"), spec).alias("ids"))
    for text, ids, decoded in df.select("*", bpe.decode_ids(F.col("ids"), spec)).collect():
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert decoded == (text or "")


def test_nearest_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(700, 8)).round(1)
    vectors[50:200] = vectors[0]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(700, None), (800, [float("nan")] * 8), (900, [None] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, v array<double>").select("vec_id", nearest.whole_numbers(F.col("v")).alias("vector"))
    found = {}
    for r in nearest.nearest(df, F.col("vec_id") % 100 == 0, 10).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    whole = np.floor(vectors * 1024).astype(int)
    for q in range(0, 700, 100):
        scores = whole @ whole[q]
        best = sorted((i for i in range(700) if i != q), key=lambda i: (-scores[i], i))[:10]
        assert found.pop(q) == {n + 1: (i, scores[i]) for n, i in enumerate(best)}
    assert not found


def test_nearest_takes_scattered_vectors_in_large_products():
    rng = np.random.default_rng(3)
    data, queries = rng.integers(-300, 300, (16_000, 64)), rng.integers(-300, 300, (1_000, 64))
    began = time.monotonic()
    found = list(nearest.top_k(queries, np.arange(1_000) + 50_000, data, np.arange(16_000), 10))
    assert time.monotonic() - began < 30  # Takes about a second.
    best = np.sort(queries @ data.T, axis=1)[:, :-11:-1]
    assert [score for _, _, score in found] == best.ravel().tolist()


def test_page_text(spark):
    page = (
        "<html><head><title>T</title><script>var t='</p>';</script></head><body><nav><a>Menu</a></nav><div class='ad'>Buy</div>"
        "<article><h1>Head &amp; more</h1><p>One<b> two\n three<br>four<p>Five<div class=comments>Nice!</div></article><footer>F</footer>"
    )
    plain = [(f"<body><div class=top>Same site</div><div class=body><p>Text {i}</p></div>", f"http://h.example/{i}") for i in range(8)]
    df = spark.createDataFrame([(page, "http://x.example/"), (None, None), ("", ""), *plain], "html string, url string")
    texts = [r.text for r in html_text.extract_text(df).collect()]
    assert texts == ["Head & more\n\nOne two three four\n\nFive", "", "", *(f"Text {i}" for i in range(8))]


def test_layout_classes_are_no_noise(spark):
    page = "<body class='no-sidebar'><main class='layout-sidebar'><article class='post has-comments'><p>Text</p><article class='comment'>Nice!</article></article></main>"
    df = spark.createDataFrame([(page, "http://x.example/")], "html string, url string")
    assert html_text.extract_text(df).first().text == "Text"


def test_what_a_site_repeats_inside_its_articles_goes(spark):
    page = "<article><h1>Title {0}</h1><p>Text {0}</p><div class=box><p>Join our trip to the mill.</p></div></article>"
    df = spark.createDataFrame([(page.format(i), f"http://h.example/{i}") for i in range(12)], "html string, url string")
    assert [r.text for r in html_text.extract_text(df).collect()] == [f"Title {i}\n\nText {i}" for i in range(12)]


def test_long_pages_of_unclosed_tags_take_little_time():
    parser = html_text.PageParser()
    began = time.process_time()
    for page in ("<b>x" * 40_000, "<i>x</b>" * 40_000, "<div>" + "<b>x</p>" * 40_000, "<b><li>x" * 20_000):
        assert list(parser.blocks(page))
    assert time.process_time() - began < 10


def test_copies_of_a_page_take_no_text_from_a_site(spark):
    page = "<body><div class=top>Same site</div><div class=body><p>{}</p></div>"
    said = ["Copied"] * 16 + [f"Text {i}" for i in range(4)]
    df = spark.createDataFrame([(page.format(t), f"http://h.example/{i}") for i, t in enumerate(said)], "html string, url string")
    assert [r.text for r in html_text.extract_text(df).collect()] == said


def test_shards_are_even_and_stable(docs, rows):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.lookup_table(names), sharding.lookup_table(names[:-1])
    sizes = np.bincount(before)
    assert sizes.max() - sizes.min() <= 1
    moved = sum(a != b for a, b in zip(before, after) if a != 9)
    assert moved < 0.2 * len(before)
    placed = sharding.place(docs, F.col("doc_id"), names).collect()
    assert len(placed) == len(rows) and all(r.shard == names[before[r.slot]] for r in placed)


def test_written_shards_hold_every_row_once(spark, docs, rows, tmp_path):
    clashing = docs.withColumnRenamed("kept", "Shard")
    placed = sharding.place(clashing, F.col("doc_id"), ["s0", "s1", "s2"])
    name = sharding.write_shards(placed, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert name == "shard_" and back.columns == [*clashing.columns, name]
    key = lambda r: repr(tuple(r))
    assert sorted(back.collect(), key=key) == sorted(placed.select("row.*", "shard").collect(), key=key)


def test_mix_meets_targets(docs, rows, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 10_000)
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 500)
    plan = [r.asDict(recursive=True) for r in mixing.plan_mix(docs).collect()]
    assert sorted(map(repr, plan)) == sorted(repr(r.asDict(recursive=True)) for r in mixing.plan_mix(docs).collect())
    assert len(plan) == len(rows)
    sizes, taken, target = {}, {}, {}
    for r in plan:
        source = r["row"]["source"]
        assert r["size"] == len(re.findall("[^\x20\x09-\x0d]+", r["row"]["text"] or "")) and len(r["shards"]) <= 2
        sizes[source] = sizes.get(source, 0) + r["size"]
        taken[source] = taken.get(source, 0) + r["size"] * len(r["shards"])
        target[source] = r["target"]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    limited = set()
    while True:
        level = (1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in limited)) / sum(weight[s] for s in order if s not in limited)
        more = {s for s in order if s not in limited and level * weight[s] > 2 * sizes[s]}
        if not more:
            break
        limited |= more
    for s in order:
        assert target[s] == pytest.approx(2 * sizes[s] if s in limited else level * weight[s])
        assert abs(taken[s] - target[s]) <= max(r["size"] for r in plan if r["row"]["source"] == s)


def test_pipeline_keeps_the_words_of_every_trusted_text(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(3)
    # Made up for the test: each text has a sentence of words that no other trusted text has.
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(10))
    texts = [*(f"{prose(rng, 60)} {own(i)}" for i in range(40)), *map(own, range(41))]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    spark.range(40).selectExpr("id AS doc_id", "1 AS quality").write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.keep_trusted_style(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(80))


def test_pipeline(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "sf0.001")
    docs = corpus_pipeline.read(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns, name
    result = corpus_pipeline.run(spark, folder)
    assert not result.isEmpty() and result.filter("not decodes").isEmpty()
