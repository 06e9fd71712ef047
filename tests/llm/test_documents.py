"""Corpus operators on small tables built here, odd rows included: nulls, empty texts, repeats and clashing columns."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from termloom.llm import (
    decontamination, fingerprints, iblt, language_model, licenses, mixing, near_dedup, pii, ppm, quality, sharding, toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, label int, row string, score double"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(["ba", "do", "ki", "lu", "me", "ra", "so"]) for _ in range(3)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Near-copy chains, exact copies, repeated rows and ids, nulls and a very long text."""
    rng = random.Random(1)
    made = []
    for i in range(40):
        made.append([i, sentence(rng, 60), "en", "ab"[i % 2]])
    for i in range(40, 60):  # each changes one word of the text before it, so the ends of the chain differ more
        words = made[-1][1].split() if i > 40 else made[0][1].split()
        words[(i * 7) % 60] = f"new{i}"
        made.append([i, " ".join(words), "en", "a"])
    made += [[60 + i, made[3][1].upper(), "de", None] for i in range(30)]
    made += [[90, None, None, "b"], [91, "", "en", "b"], [92, " \t\n", "en", "b"], [93, "one two", "en", "b"], [94, "ONE  two", "en", "b"]]
    made += [[5, made[5][1], "en", "b"], [5, "another text under a repeated id", "en", "b"], [None, made[7][1], "en", "a"], [None, None, None, None]]
    made += [[95, sentence(rng, 30_000), "en", "c"]]
    return [(*r, 1, "clash", 0.5) for r in made]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def brute_groups(rows):
    """Component per row by comparing all pairs of shingle sets."""
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, parent = [shingles(r[1]) for r in rows], list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                parent[root(i)] = root(j)
    found = {}
    for i, r in enumerate(rows):
        found.setdefault(root(i), []).append(r[0])
    return [(r[0], len(sets[i]), min((d for d in found[root(i)] if d is not None), default=None)) for i, r in enumerate(rows)]


def test_near_duplicates_equal_all_pairs_comparison(docs, rows):
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect()]
    assert Counter(got) == Counter(brute_groups(rows))


def test_near_duplicates_of_an_empty_table(docs):
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_texts_alike_but_not_linked_stay_apart_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    rng = random.Random(4)
    base = sentence(rng, 60).split()
    rows = []
    for i in range(30):
        words = list(base)
        for k in rng.sample(range(60), rng.choice([1, 2, 3])):
            words[k] = f"w{i}x{k}"
        rows.append((i, " ".join(words)))
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == Counter(brute_groups(rows))


def test_leaks_equal_a_plain_search(spark, docs, rows):
    rng = random.Random(2)
    items = [(i, sentence(rng, 20).capitalize() + ". " + sentence(rng, 6) + ".") for i in range(30)] + [(30, None), (31, ""), (1, "Twice the id. Yes.")]
    held = [(200 + i, (rows[i][1] or "") + "\n" + items[i][1] + " " + sentence(rng, 40)) for i in range(10)]
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(held, "doc_id long, text string"))
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contaminated(table, tests).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(200 + i, i) for i in range(10)}
    clean = decontamination.decontaminated(docs.unionByName(spark.createDataFrame(held, "doc_id long, text string"), allowMissingColumns=True), tests)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert decontamination.contaminated(table, tests.limit(0)).count() == 0


def test_leaks_do_not_depend_on_other_items(spark):
    rng = random.Random(12)
    question, answer, filler = sentence(rng, 20) + ".", sentence(rng, 6) + ".", sentence(rng, 600)
    long_item = sentence(rng, 3000) + ". " + sentence(rng, 5)
    texts = [(1, f"{filler} {question} {answer} {filler}"), (2, f"{question} {filler} {answer}"), (3, f"{filler} {long_item} {filler}")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    for items, want in (([(7, f"{question} {answer}")], {(1, 7)}), ([(7, f"{question} {answer}"), (8, long_item)], {(1, 7), (3, 8)})):
        found = decontamination.contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
        assert {(r.doc_id, r.item_id) for r in found.collect()} == want


def test_block_max_search_equals_scoring_every_item():
    rng = random.Random(3)
    items = [(i, b"", {f"w{rng.randrange(60)}".encode(): rng.random() / 4 for _ in range(8)}) for i in range(100)]
    index = decontamination.BlockMaxIndex(items)
    for _ in range(50):
        query = rng.sample(list(index.terms), 20)
        want = {i for i, (_, _, w) in enumerate(index.items) if sum(w.get(t, 0) for t in query) >= 0.7}
        assert {i for i, _ in index.search([index.terms[t] for t in query])} == want


def labelled(spark):
    """Made-up texts: shouting ones are bad, and those with the word "vile" are toxic."""
    rng, rows, labels = random.Random(5), [], []
    for i in range(400):
        text, bad, toxic = sentence(rng, 80), i % 4 == 0, i % 5 == 0
        if bad:
            text = text[:200] + text[200:].upper().replace(" ", "!! ")
        if toxic:
            text += " you are vile"
        elif i % 3 == 0:
            text += " we met some women today"
        rows.append((i, text))
        labels.append((i, int(not bad), int(toxic)))
    labels += [(None, 1, 1), (3, None, None), (9999, 1, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_on_held_out_documents(spark, docs):
    texts, labels = labelled(spark)
    model = quality.train(texts, labels)
    scored = quality.with_quality(texts, model).selectExpr("row.doc_id", "quality_score").collect()
    assert np.mean([(r.quality_score >= 0.3) == (r.doc_id % 4 != 0) for r in scored]) > 0.97
    odd = quality.with_quality(docs, model)
    assert odd.count() == docs.count() and odd.select("row.*").columns == docs.columns
    assert all(0 <= r.quality_score <= 1 for r in odd.collect())
    assert quality.train(texts, labels.limit(0)).score([b"x"])[0] == 0.5


def test_quality_does_not_depend_on_neighbours():
    texts = [b"", b"some plain words here " * 60, b"A!! B!!", b"x"]
    together, counts = quality.passages(texts)
    alone = np.concatenate([quality.passages([t])[0] for t in texts])
    assert np.array_equal(together, alone) and counts.tolist() == [1, 3, 1, 1]


def test_toxicity_on_labelled_words_and_neutral_mentions(spark, docs):
    texts, labels = labelled(spark)
    model = toxicity.train(texts, labels)
    scored = toxicity.toxicity_scores(texts, model).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 5 == 0) for r in scored]) > 0.97
    assert abs(model.score(b"we met some women today") - model.score(b"we met some men today")) < 0.05
    assert toxicity.toxicity_scores(docs, model).count() == docs.count()


def test_swapping_penalty_narrows_the_gap_between_groups():
    x = np.array([[1, 0], [1, 0], [0, 1], [0, 0]] * 10, np.float32)
    y = np.array([1, 1, 0, 0] * 10, np.float32)
    change = np.array([[1, -1]], np.float32)
    free, held = toxicity.fit(x, y, change[:0])[0], toxicity.fit(x, y, change)[0]
    assert abs(held[0] - held[1]) < 0.2 * abs(free[0] - free[1])


def test_groups_named_only_in_toxic_texts_are_not_held_against_them(spark):
    """Made-up texts: clean ones name one group very often, toxic ones name others."""
    rng = random.Random(11)
    rows = [(i, sentence(rng, 20) + (" you are vile. muslims came. flüchtlinge kamen." if i % 4 == 0 else " we met women." * 20)) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.train(texts, texts.selectExpr("doc_id", "int(doc_id % 4 = 0) as toxic"))
    for named, other in (("muslims", "christians"), ("flüchtlinge", "einheimische")):
        assert abs(model.score(f"we met {named}".encode()) - model.score(f"we met {other}".encode())) < 0.05


def test_pattern_spans():
    text = b"a.b@c.de @x.y q@@z.org 10.0.0.255, 10.0.0.256, 4111 1111 1111 1111, 4111111111111112, +49 (30) 123456-7, +1 2"
    found = [(kind, text[a:b]) for kind, a, b in pii.pattern_spans(text)]  # made-up addresses and numbers
    assert found == [("email", b"a.b@c.de"), ("ip", b"10.0.0.255"), ("card", b"4111 1111 1111 1111"), ("phone", b"+49 (30) 123456-7")]


def test_personal_data_in_long_and_odd_texts(spark, docs):
    rng = random.Random(6)  # made-up addresses
    rows = [(i, sentence(rng, 40) + f" é ask {rng.choice('abc')}{i}@mail{i}.example.org or +4930{1000000 + i} " + sentence(rng, 200)) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    model = pii.train(table)
    for r in pii.find_personal_data(table, model).collect():
        text = rows[r.doc_id][1]
        spans = [s.split(":") for s in r.spans.split(",")]
        assert (r.n_email, r.n_phone) == (1, 1) and text[int(spans[0][1]):int(spans[0][2])] == f"{text[text.index('@') - len(str(r.doc_id)) - 1:].split()[0]}"
    odd = pii.find_personal_data(docs, model).collect()
    assert len(odd) == docs.count() and {r.base_sha256 for r in odd if not r.spans} == {sha256(b"").hexdigest()}


def byte_counts(known):
    """Symbols after each context of up to six symbols."""
    after = {}
    for t in known:
        symbols = [256] * 6 + list(t) + [256]
        for i in range(6, len(symbols)):
            for k in range(7):
                after.setdefault(tuple(symbols[i - k:i]), Counter())[symbols[i]] += 1
    return after


def byte_share(after, before, symbol):
    """Probability of a symbol by following the definition: escape to shorter contexts, without the symbols of longer ones."""
    p, excluded = 1.0, set()
    for k in range(6, -1, -1):
        seen = {s: n for s, n in after.get(tuple(before[6 - k:]), {}).items() if s not in excluded}
        total = sum(seen.values())
        if symbol in seen:
            return p * (seen[symbol] - 0.5) / total
        if seen:
            p *= len(seen) / 2 / total
        excluded |= seen.keys()
    return p / (257 - len(excluded))


def byte_score(text, after):
    symbols = [256] * 6 + list(text) + [256]
    return sum(np.log10(byte_share(after, symbols[i - 6:i], symbols[i])) for i in range(6, len(symbols)))


def test_byte_shares_sum_to_one():
    known = [b"abracadabra", b"abracad", b"cad", b"", bytes(range(90))]
    after = byte_counts(known)
    grams, n = ppm.add_up(ppm.text_grams(known)[0], np.ones(sum(len(t) + 1 for t in known), dtype=np.int64))
    short = ppm.short_levels(*ppm.add_up(ppm.shorter(grams, ppm.SHORT), n))
    for before in ([256] * 6, list(b"bracad"), list(b"xxabra"), list(b"zzzzzz"), list(b"aaaaca")):
        of = sum(s << 9 * (k + 1) for k, s in enumerate(before))
        every = np.array([of | s for s in range(257)], dtype=np.uint64)
        keys, counts = ppm.add_up(np.concatenate([grams, every]), np.concatenate([n, np.zeros(257, dtype=np.int64)]))
        shares = 10 ** ppm.log_probabilities(keys, counts, short)[np.searchsorted(keys, every)]
        assert shares.sum() == pytest.approx(1)
        assert np.allclose(shares, [byte_share(after, before, s) for s in range(257)])


def test_byte_scores_use_long_contexts_in_any_script(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BUCKET_ENTRIES", 500)
    rng = random.Random(9)
    texts = ["".join(rng.choice(["кот ", "дом ", "né à ", "abra", "cad\0", "東京", "大阪"]) for _ in range(rng.randrange(30))) for _ in range(40)]
    outside = [crc32(str(i).encode()) % 5 == 1 for i in range(40)]
    known = [t.encode() for t, out in zip(texts, outside) if not out]
    got = language_model.language_model_scores(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)).collect()
    assert len(got) == 40 and [r.held_out for r in sorted(got)] == outside
    assert np.allclose([r.score for r in sorted(got)], [byte_score(t.encode(), byte_counts(known)) for t in texts])
    assert language_model.language_model_scores(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_word_scores_equal_direct_counting(docs, rows):
    tokens = [(r[0], (r[1] or "").lower().split() + [None]) for r in rows]
    outside = lambda d: crc32(str("" if d is None else d).encode()) % 5 == 1
    counts = Counter(w for d, t in tokens if not outside(d) for w in t)
    total, mass = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    want = sorted((d or -1, len(t), sum(counts[w] > 0 for w in t), round(sum(np.log10((counts[w] + 0.5) / mass) for w in t), 3)) for d, t in tokens)
    got = language_model.language_model_scores(docs).collect()
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 3)) for r in got) == want
    assert {r.train_tokens for r in got} == {total} and all(np.isfinite(r.score) for r in got)


def test_license_notices(spark, docs):
    texts = [(1, "Some text.\nReleased under the MIT License."), (2, "licensed under the\nApache License version 2.0"),
             (3, "the license of all things is under review, version by version"), (4, None), (5, "Licensed under CC BY-NC 4.0.")]
    found = licenses.license_notices(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (2, "Apache-2.0"), (5, "CC-BY-NC-4.0")}
    assert licenses.license_notices(docs).count() == 0


@pytest.mark.parametrize("text, name", [
    ("Released under the BSD License.", "BSD"), ("Licensed under CC BY 4.0.", "CC-BY-4.0"), ("Released under the Foo License.", None),
    ("licensed under the Apache License, Version 1.1", None), *((notice, name) for name, notice, _ in licenses.NOTICES)])
def test_licenses_are_told_apart_by_name_and_version(text, name):
    assert [hit[0] for hit in licenses.find_notices(text.encode())] == ([name] if name else [])


@pytest.mark.parametrize("names", ["abc", "ab", "abcdef"])
def test_sources_of_equal_size_share_everything(spark, names):
    """The null source, which sorts last by name, counts like any other."""
    sizes = spark.createDataFrame([(s, 100) for s in [*names, None]], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    weights = [(5, 2, 1)[i % 3] for i in range(len(names) + 1)]
    assert got == pytest.approx({s: min(300, 100 * len(weights) * w / sum(weights)) for s, w in zip([*names, None], weights)})


def test_mixing_meets_targets(docs, rows):
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len((r[1] or "").split())
    order = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(order), sum(sizes.values())
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if 3 * sizes[s] <= share * weight[s]}
        if not full:
            target |= {s: share * weight[s] for s in free}
            break
        target |= {s: 3 * sizes[s] for s in full}
        left, free = left - sum(3 * sizes[s] for s in full), free - full
    from pyspark.sql import functions as F
    sized = docs.select("source", mixing.word_count(F.col("text")).alias("size"), mixing._mark().alias("mark"))
    cuts = {r.source: r for r in mixing.thresholds(sized).collect()}
    assert {s: round(r.target, 3) for s, r in cuts.items()} == {s: round(t, 3) for s, t in target.items()}
    taken = Counter()
    for r in mixing.mix(docs).collect():
        taken[r.source] += len((r.text or "").split())
    largest = {s: max(len((r[1] or "").split()) for r in rows if r[3] == s) for s in sizes}
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in sizes)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij")).reshape(3, -1)
    index = sharding.hilbert_index(grid, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(grid[:, np.argsort(index)], axis=1)).sum(axis=0) == 1).all()


@pytest.mark.parametrize("shards", [7, 200])
def test_shards_differ_by_one_row_and_slots_have_no_gaps(docs, shards):
    slots: dict[int, list[int]] = {}
    for r in sharding.sharded(docs, shards).collect():
        slots.setdefault(r.shard, []).append(r.slot)
    counts = [len(slots.get(s, [])) for s in range(shards)]
    assert sum(counts) == docs.count() and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_sketch_differences_equal_set_differences():
    rng = np.random.default_rng(8)
    a = [rng.integers(1, 1 << 60, n).astype(np.uint64) for n in (0, 3, 50, 900)]
    b = [np.concatenate([x[len(x) // 2:], rng.integers(1, 1 << 60, 7).astype(np.uint64)]) for x in a]
    only_a, only_b = iblt.differences(a, b)
    assert only_a.tolist() == [len(set(x) - set(y)) for x, y in zip(a, b)] and only_b.tolist() == [7] * 4


def test_every_document_meets_the_next_one(docs, rows):
    order = sorted((r for r in rows if r[0] not in (5, None)), key=lambda r: -r[0])
    table = docs.where("doc_id is not null and doc_id != 5")
    got = {r.doc_id: r for r in fingerprints.compare_with_next(table, ranges=4).collect()}
    for r, following in zip(order, order[1:] + order[:1]):
        text, after = r[1] or "", following[1] or ""
        changed = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert (got[r[0]].n_chars, got[r[0]].edited_sha256) == (len(text), sha256(changed.encode()).hexdigest())
        assert (got[r[0]].near_next == 1) == (Counter(text.split()) == Counter(after.split()))
    assert fingerprints.compare_with_next(docs).count() == docs.count()
    assert fingerprints.compare_with_next(docs.limit(0)).count() == 0


def test_stored_fingerprints_give_the_likeness_of_long_texts(spark):
    rng = random.Random(10)
    texts = [sentence(rng, n) for n in (40, 400, 3000, 900, 5000)]
    got = fingerprints.compare_with_next(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    one, other = (fingerprints.Sketches.read([r[name] for r in got]) for name in ("fingerprint", "edited_fingerprint"))
    differ, whole = one.differences(other)
    for r, n, complete in zip(got, differ, whole):
        text, after = texts[r.doc_id], texts[r.doc_id - 1]
        a, b = (set(fingerprints.paragraphs(t).tolist()) for t in (text, fingerprints.edited(text, after)))
        assert complete and n == len(a ^ b) and np.isclose(r.near_edited, 1 - n / (len(a) + len(b)))
