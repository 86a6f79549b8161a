"""Source mixes, collocations and source divergence against plain readings of what they promise."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordflow.llm import collocations, source_divergence, source_mix

COLUMNS = "doc_id long, text string, lang string, source string"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def corpus(count: int = 150) -> list[tuple]:
    """Made-up texts of few different words, so that phrases recur, and odd rows."""
    rng = np.random.default_rng(7)
    words = ["New", "york", "CITY", "of", "the", "żółw", "a\0b", "1st", "internationalisation", "straßenbahnhaltestelle", "x" * 40, "É"]
    ends = [" ", " ", " ", " ", "\t ", ", ", ".\n", "! "]
    texts = ["".join(words[int(w * w / 12)] + ends[e] for w, e in zip(rng.integers(0, 12, n), rng.integers(0, 8, n), strict=True)) for n in rng.integers(1, 90, count)]
    rows = [(i, t, ["en", "de", None][i % 3], ["b", "a", None, "c", "ü", ""][i % 6]) for i, t in enumerate(texts)]
    odd = [(None, None, None, None), (5, "", "zz", "a"), (5, "long " * 20_000, "en", "d"), (5, "long " * 20_000, "en", "d"), (6, "y" * 100_000, "en", "a")]
    return rows + odd


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with columns whose names the operators use themselves."""
    names = ("row", "place", "phrase", "term", "size", "n")
    return spark.createDataFrame(corpus(), COLUMNS).select("*", *(F.lit("x").alias(c) for c in names)).repartition(5).persist()


def rows_of(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def expected_collocations(rows) -> set[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, n in counts.items():
        around = Counter()
        for phrase, a in n.items():
            if len(phrase) == 3 and a >= 10:
                for inner in (phrase[:2], phrase[1:]):
                    around[inner] = max(around[inner], a)
        scored = []
        for phrase, a in n.items():
            if len(phrase) > 1 and a >= 10 and (len(phrase) == 3 or 100 * around[phrase] < 50 * a):
                score, k = min((10**6 * a * a // (n[phrase[:k]] * n[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), n[phrase[:k]], n[phrase[k:]]))
        out |= {(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored), 1)}
    return out


def test_collocations_match_plain_counts(docs):
    want = expected_collocations(corpus())
    assert len(want) > 60
    assert rows_of(collocations.collocations(docs)) == want
    assert rows_of(collocations.collocations(docs, top=3)) == {r for r in want if r[1] <= 3}


def test_collocations_do_not_depend_on_ranges_and_shards(spark, docs, monkeypatch):
    want = rows_of(collocations.collocations(docs))
    monkeypatch.setattr(collocations, "SLICE_BYTES", 500)
    monkeypatch.setattr(collocations, "PENDING", 50)
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        assert rows_of(collocations.collocations(docs)) == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def expected_divergence(rows, top: int) -> set[tuple]:
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = [t.translate(LOWER) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = set()
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= 3]

        def shares(n):
            total = sum(n[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (n[t] + 1) // total for t in kept}

        of = {source: shares(n) for (l, source), n in counts.items() if l == lang}
        whole = shares(sum((n for (l, _), n in counts.items() if l == lang), Counter()))
        for source, p in of.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode()) for other, q in of.items() if other != source]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if counts[lang, source][t] and p[t] > whole[t]]
            for part, found in (("pair", pairs), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item.decode(), -v, i) for i, (v, item) in enumerate(sorted(found), 1)}
    return out


def test_divergence_matches_plain_counts(docs, monkeypatch):
    monkeypatch.setattr(source_divergence, "SLICE_BYTES", 3000)
    assert rows_of(source_divergence.source_divergence(docs, top=4)) == expected_divergence(corpus(), 4)


def test_shares_are_exact_for_large_counts():
    count, total = 10**15 - 7, 9 * 10**15
    assert source_divergence.parts_of(np.array([count]), np.array([total])) == 1 + 10**9 * count // total


def expected_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    targets, open_ = {}, set(names)
    while open_:
        each = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * each > 2 * sizes[s]}
        targets |= {s: 2 * sizes[s] for s in full} if full else {s: weight[s] * each for s in open_}
        open_ -= full or open_
    return targets


@pytest.mark.parametrize("block", [7, 512])
def test_mix_meets_its_targets(docs, monkeypatch, block):
    monkeypatch.setattr(source_mix, "BLOCK", block)
    monkeypatch.setattr(source_mix, "GROUP_DOCS", 20)
    monkeypatch.setattr(source_mix, "GROUP_DRAWS", 100)
    words = lambda text: len(re.findall(source_mix.WORD, text or ""))
    sizes = Counter()
    for _, text, _, source in corpus():
        sizes[source] += words(text)
    found = source_mix.words_taken(docs).collect()
    assert sorted(r["size"] for r in found) == sorted(words(t) for _, t, _, _ in corpus())
    assert all(0 <= r.taken <= 2 * r["size"] for r in found)
    taken = Counter()
    for r in found:
        taken[r.source_size, round(r.target, 3)] += r.taken
    assert taken.keys() == {(sizes[s], round(t, 3)) for s, t in expected_targets(sizes).items()}
    assert all(abs(n - target) <= 0.501 for (_, target), n in taken.items())
    assert sorted(map(str, found)) == sorted(map(str, source_mix.words_taken(docs.repartition(3)).collect()))


def test_mixed_texts_are_blocks_of_the_sources(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "BLOCK", 8)
    monkeypatch.setattr(source_mix, "SHARD_BLOCKS", 16)
    rows = [(i, " ".join(f"{s}{i}.{k}" for k in range(i % 13)), "en", s) for s in "abc" for i in range(80)]
    docs = spark.createDataFrame(rows, COLUMNS)
    mix = source_mix.mixed_texts(docs).collect()
    assert len({(r.shard, r.slot) for r in mix}) == len(mix) and max(r.slot for r in mix) == 15
    assert all(len({w[0] for w in r.text.split()}) == 1 and len(r.text.split()) <= 8 for r in mix)
    found = Counter(w for r in mix for w in r.text.split())
    assert max(found.values()) <= 2
    assert sum(found.values()) == pytest.approx(1.5 * sum(len(r[1].split()) for r in rows), abs=3)
    # Shards differ in their shares, as free draws do.
    assert len({sum(r.text[0] == "a" for r in mix if r.shard == k) for k in range(max(r.shard for r in mix))}) > 2


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000])
def test_permutations_hit_every_place_once(spark, size):
    places = spark.range(size).select(source_mix.permuted(F.col("id"), F.lit(size), F.lit(3)).alias("p"))
    assert sorted(r.p for r in places.collect()) == list(range(size))


def test_empty_tables(spark):
    docs = spark.createDataFrame([], COLUMNS)
    for operator in (collocations.collocations, source_divergence.source_divergence, source_mix.words_taken, source_mix.mixed_texts):
        assert operator(docs).collect() == []
