"""Phrase mining against a plain count of the same texts, made up here."""

import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np

from scrubline.llm import collocations
from scrubline.session import materialize

LEAST, COVER = 4, 80


def made_up_texts():
    rng = random.Random(5)
    words = "new york city is a big old town of Été and İstanbul".split()
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(80)]
    texts += ["New York City, new york city. NEW YORK city!", "new york\x0bcity\tis a", "...", "", " \t\n", None, "one", "a a a a a a a"] * 3
    texts.append("new york city is\r\na big " * 3000)
    return [(i, t, rng.choice(["en", "fr", None]), "x") for i, t in enumerate(texts)]


def counted(rows):
    """Every language's words, and its phrases of up to four words, counted one by one."""
    totals, counts = Counter(), Counter()
    for _, text, lang, _ in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                counts.update((lang or "und", *words[i : i + n]) for i in range(len(words) - n + 1))
    return totals, counts


def expected(rows, most):
    totals, counts = counted(rows)
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= LEAST}
    longer = Counter()
    for (lang, *words), a in candidates.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                part = (lang, *words[i : i + n])
                longer[part] = max(longer[part], a)
    found = []
    for (lang, *words), a in candidates.items():
        if longer[lang, *words] * 100 >= COVER * a:
            continue
        parts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((int(Fraction(2_000_000 * a, l + r)), k, l, r) for k, (l, r) in enumerate(parts))
        found.append((lang, -score, -a, " ".join(words).encode(), l, r))
    rank, rows = Counter(), []
    for lang, score, a, phrase, l, r in sorted(found):
        rank[lang] += 1
        if rank[lang] <= most:
            rows.append((lang, rank[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return rows


def test_phrases_match_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "CHUNK_BYTES", 2000)
    monkeypatch.setattr(collocations, "LEAST_SHARDS", 4)
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, words string").repartition(3)
    found = materialize(collocations.find_phrases(docs, LEAST, cover=COVER))
    for most in (7, 100_000):
        assert sorted(map(tuple, collocations.best_phrases(found, most).collect())) == expected(rows, most)


def test_no_documents_give_no_phrases(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert collocations.best_phrases(collocations.find_phrases(empty)).collect() == []


def test_filters_keep_every_key():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**64, 5000, dtype=np.uint64)
    assert (collocations.gather(collocations.scatter(keys)) == keys).all()
    for n, shard_bits in [(1, 8), (2, 8), (3, 20), (5000, 1), (4999, 30)]:
        own = np.unique((keys[:n] >> np.uint64(shard_bits)) | (np.uint64(1) << np.uint64(64 - shard_bits)))
        packed = collocations.pack_filter(own, shard_bits)
        assert (collocations.unpack_filter(*packed, len(own), 1, shard_bits) == own).all()
