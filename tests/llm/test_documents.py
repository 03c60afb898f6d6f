"""Text operations against brute force on small made-up documents, with NULLs,
empty and long texts, repeated rows, ties and clashing column names."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from dimforge.llm import (anonymize, language, licenses, markov, mixing, near_duplicates, packing, sharding)

SCHEMA = "doc_id long, text string, lang string, source string"


def _documents(seed: int = 3, n: int = 120) -> list[tuple]:
    """Made-up texts: near copies, exact copies, short, empty, NULL and long ones."""
    rng = random.Random(seed)
    vocabulary = {"en": ["the", "house", "With", "thing", "water", "over", "she", "why"],
                  "de": ["der", "Straße", "über", "nicht", "schön", "zwölf", "ich", "Öl"]}
    rows = []
    for i in range(n):
        lang = "de" if i % 3 == 0 else "en"
        if i % 10 == 9:
            words = rows[rng.randrange(len(rows))][1].split()
            for _ in range(rng.choice([0, 1, 3])):
                words[rng.randrange(len(words))] = f"new{rng.randrange(99)}"
        else:
            words = [rng.choice(vocabulary[lang]) + rng.choice(["", ",", "", str(rng.randrange(50))])
                     for _ in range(rng.choice([1, 2, 3, 40, 60, 200]))]
        rows.append((i, " ".join(words), lang, "big" if i % 2 else f"s{i % 5}"))
    rows += [(n, None, None, None), (n + 1, "", "en", "s0"), (n + 2, " \n\t", "de", "s1"), rows[3], rows[3],
             (None, "Some text without an id here", "en", "s1"), (n + 3, "12 34 ... 5", None, "s1"),
             (n + 4, "wort " * 30_000, "de", "s2")]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_documents(), SCHEMA).withColumns(
        {"length": F.lit("clash"), "score": F.lit(-1), "row": F.lit(0), "work": F.lit(2)}).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def _shingles(text: str | None, size: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(docs, size):
    rows = docs.select("doc_id", "text").collect()
    sets = [_shingles(r.text, size) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None)
                for g in set(group)}
    expect = Counter((r.doc_id, len(s), smallest[g]) for r, s, g in zip(rows, sets, group))
    got = near_duplicates.near_duplicates(docs, size).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == expect
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_one_document_of_each_group_stays(docs):
    kept = near_duplicates.drop_near_duplicates(docs)
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert kept.columns == docs.columns and len(ids) == len(set(ids))
    assert set(ids) == {r.component_id for r in near_duplicates.near_duplicates(docs).collect()}


def test_large_lists_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LIST_BLOCK", 5)
    monkeypatch.setattr(near_duplicates, "TEXT_BLOCK", 500)
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(base[:i] + ["x"] + base[i + 1:])) for i in range(40)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_packing_is_a_round_trip_without_gaps(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, 64).collect()
    expect = Counter()
    for r in docs.select("doc_id", "text").collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
        for k in range(0, len(ids), 64):
            part = np.array(ids[k:k + 64], "<u4")
            expect[r.doc_id, k // 64, k, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expect
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(sequences) <= math.ceil(sum(r.length for r in rows) / 64) + 1


def test_words_are_tokenized_as_in_their_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own, whole = packing.WordTokenizer(path), Tokenizer.from_file(path)
    for text in ["It's ÉTÉ, été... 12a\t\rx  y\n", "é ΑΣ İx ﬁn Å", "a\x01b <|endoftext|> c", "", "don't.!? «¿qué?»"]:
        ids = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.ids(text), "<u4").tolist() == ids


@pytest.mark.parametrize("blocks, weights", [
    ({"a": 900, "b": 500, None: 40}, {"a": 5.0, "b": 3.0, None: 2.0}),
    ({f"s{i:02}": 9000 if i else 90_000 for i in range(20)}, {f"s{i:02}": 1.0 if i else 3.0831 for i in range(20)}),
    ({f"s{i:02}": 200 if i else 90_000 for i in range(20)}, {f"s{i:02}": 0.1 / 19 if i else 0.9 for i in range(20)})])
def test_mixed_sources_stay_within_a_block_of_their_weights(blocks, weights):
    slots = defaultdict(list)
    for s, row, some in mixing.schedule(blocks, weights):
        assert len(slots[s]) == row * mixing.ROW
        slots[s].extend(some)
    assert {s: len(own) for s, own in slots.items()} == blocks
    assert sorted(x for own in slots.values() for x in own) == list(range(sum(blocks.values())))
    shared = min(own[-1] for own in slots.values()) + 1  # while all sources last
    for s, own in slots.items():
        done = np.searchsorted(np.array(own), np.arange(shared), "right")
        due = weights[s] / sum(weights.values()) * np.arange(1, shared + 1)
        assert abs(done - due).max() < 1


def test_every_document_gets_one_place(docs):
    rows = mixing.mix_sources(docs, block_bytes=500).collect()
    assert len(rows) == docs.count()
    blocks = defaultdict(set)
    for r in rows:
        blocks[r.mix_slot].add((r.source, r.mix_block))
    assert all(len(b) == 1 for b in blocks.values())
    with pytest.raises(ValueError):
        mixing.mix_sources(docs, {"big": 1.0})


def test_packed_sequences_keep_the_mix_of_sources(spark):
    # Texts of one source are much longer than those of the other.
    rows = [(i, "word " * 1500, "en", "long") for i in range(1200)]
    rows += [(i, "word " * 60, "en", "short") for i in range(1200, 31_200)]
    frame = spark.createDataFrame(rows, SCHEMA)
    source = {r[0]: r[3] for r in rows}
    stream = corpus_pipeline.mixed_stream(spark, frame, "")
    got = corpus_pipeline.packed(spark, stream, "").collect()
    assert Counter(r.doc_id for r in got if r.piece == 0) == Counter(list(source))
    filled = defaultdict(list)
    for r in got:
        filled[r.sequence_id].append((r.offset, r.length))
    assert sorted(filled) == list(range(len(filled)))
    for places in filled.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    tokens = Counter()
    for r in got:
        tokens[r.sequence_id * 4 // len(filled), source[r.doc_id]] += r.length
    for quarter in range(4):
        share = tokens[quarter, "long"] / (tokens[quarter, "long"] + tokens[quarter, "short"])
        assert 0.35 < share < 0.65


def test_surrogates_are_consistent_distinct_and_keep_format(spark):
    # Addresses, numbers and names are made up for the test.
    texts = ["Ask Anna.Ott@mail.test or anna.ott@mail.test, +1 (212) 555-0100.", "212.7.6.5 and 4000 1234 5678 9010",
             "+12125550100 again; Mrs. Anna Ott, Mr. Ott", "госпожа Анна Ким", None, "", "plain 12, v1.2.3",
             *[f"u{i}@a.test" for i in range(300)]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_replaced", F.lit("x"))
    rows = {r.doc_id: r for r in anonymize.anonymize(frame, "secret").collect()}
    first = re.findall(r"\S+@[\w.]+\w", rows[0].text)
    assert first[0].lower() == first[1] != "anna.ott@mail.test" and rows[0].n_replaced == 3
    phone = re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", rows[0].text)[0]
    assert re.sub(r"\D", "", phone) == re.match(r"\+(\d+) again", rows[2].text)[1] != "12125550100"
    assert re.fullmatch(r"[\d.]+ and \d{4} \d{4} \d{4} \d{4}", rows[1].text)
    assert re.search(r"Mrs\. (\w+) \w+, Mr\. \w+$", rows[2].text)[1] in anonymize.FIRST_NAMES["woman", "latin"]
    assert re.fullmatch("госпожа [А-яё]+ [А-яё]+", rows[3].text) and "Ким" not in rows[3].text
    assert rows[4].text is None and rows[5].text == "" and rows[6].text == texts[6]
    assert len({rows[i].text for i in range(7, 307)}) == 300  # 300 addresses for 260 first draws


def test_phone_numbers_and_names_of_many_countries(spark):
    # Numbers and names are made up for the test.
    phones = ["+49 30 12345678", "+33 1 23 45 67 89", "06 12 34 56 78", "+34 612 345 678", "+44 20 7946 0958",
              "+49 (0)30 1234-567", "0171 2345678", "(030) 12345678", "0033 1 23 45 67 89", "030 / 1234567",
              "06.12.34.56.78", "612 345 678", "912 34 56 78", "020 7946 0958", "+1 (212) 555-0100", "212-555-0100"]
    names = ["Mr O'Neill", "Mr McDonald", "Frau Mueller-Schmidt", "Señora Ana Maria Lopez Garcia Ruiz", "Mr. J. Smith"]
    plain = ["01.02.2024 10:30", "0.123456789", "3.0123456789", "1 612 345 678", "ISBN 0-306-40615-2", "2019-2024",
             "10 000 000", "Mr. and"]
    long = "Mr " + "Abc " * 20_000 + "ends"
    texts = [f"so {x}, yes" for x in [*phones, *names, *plain]] + [long, "Mr Smith's and Mr Smith", "0000 1234 5678 9010"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in sorted(anonymize.anonymize(frame, "secret").collect(), key=lambda r: r.doc_id)]
    shape = lambda text: re.sub(r"\d", "0", text)
    for old, new in zip(phones, got):
        assert new != f"so {old}, yes" and shape(new) == shape(f"so {old}, yes")
    for old, new in zip(names, got[len(phones):]):
        title, *rest = old.split()
        assert re.fullmatch(rf"so {re.escape(title)}( [A-Z][a-z]+){{{len(rest)}}}, yes", new)
        assert not any(word in new for word in rest)
    first = len(phones) + len(names)
    assert got[first:-3] == texts[first:-3]
    assert "Abc" not in got[-3] and got[-3].endswith(" ends")
    assert re.fullmatch(r"(Mr \w+)'s and \1", got[-2]) and "Smith" not in got[-2]
    assert shape(got[-1]) == "0000 0000 0000 0000" and not got[-1].endswith("9010")


def test_people_and_phones_keep_their_surrogates_in_every_notation(spark):
    # Names and numbers are made up for the test.
    texts = ["Mrs. Anna Ott|Mrs. Ott|Mrs Ott|Mr OTT|Frau Anna Ott|Mrs Anna Kim|Mr. Anton Ott",
             "+1 212-555-0100|212-555-0100|+12125550100|(212) 555-0100",
             "+49 30 12345678|0049 30 12345678|030 12345678|+49 (0)30 1234-5678|(030) 12345678",
             *[f"Mrs {a}{b} Ott" for a in "BCDFGHKLMN" for b in ("ana", "ela", "ina", "ola", "una")]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in sorted(anonymize.anonymize(frame, "secret").collect(), key=lambda r: r.doc_id)]
    people = [p.split() for p in got[0].split("|")]
    assert [p[0] for p in people] == ["Mrs.", "Mrs.", "Mrs", "Mr", "Frau", "Mrs", "Mr."]
    family = people[0][-1]
    assert family != "Ott" and [p[-1] == family for p in people] == [True] * 5 + [False, True]
    assert people[0][1] == people[4][1] == people[5][1] != people[6][1]
    digits = [re.sub(r"\D", "", p) for p in got[1].split("|")]
    assert len({d[-10:] for d in digits}) == 1 and digits[0][-10:] != "2125550100" and digits[0][0] == "1"
    german = got[2].split("|")
    assert len({re.sub(r"\D", "", p)[-10:] for p in german}) == 1 and german[0][-8:] != "12345678"
    assert german[0].startswith("+49 3") and german[1].startswith("0049 3") and german[3].startswith("+49 (0)3")
    assert len(set(got[3:])) == 50  # more first names than first draws
    other = anonymize.anonymize(frame, "another secret").where("doc_id = 0").first().text
    assert other != got[0]


def test_shards_fit_and_partition_the_hashes(docs, empty):
    rows = sharding.shard_documents(docs, 3000).collect()
    assert len(rows) == docs.count()
    size, count = Counter(), Counter()
    for r in rows:
        size[r.shard, r.volume] += len((r.text or "").encode())
        count[r.shard, r.volume] += 1
    assert all(n <= 3000 or count[s] == 1 for s, n in size.items())
    assert {(r.shard, r.volume): r.shard_bytes for r in rows} == dict(size)
    shards = {s for s, _ in size}
    assert not any(a != b and b.startswith(a) for a in shards for b in shards)


def test_likelihood_adds_up_and_beats_word_frequencies(spark):
    rng = random.Random(1)
    topics = [[f"a{i}" for i in range(40)], [f"b{i}" for i in range(40)]]
    rows = [(i, " ".join(rng.choices(topics[i % 2], k=60)).replace("a1 ", "A1\n")) for i in range(600)]
    rows += [(600, None), (601, "never seen before"), (601, "never seen before")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = markov.score_texts(frame, F.col("doc_id") % 10 == 0).collect()
    words = {i: [*(t or "").encode().lower().split(), None] for i, t in rows}
    count = Counter()
    for i, t in rows:
        if i % 10:
            count.update(words[i])
    total, known = sum(count.values()), len(count)
    for r in got:
        own = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in count for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 0.1) / (total + 0.1 * (known + 1))) for w in own),
                            rel_tol=1e-9)
    held = [r for r in got if r.held_out and r.n_tokens > 1]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) * 0.95 + 1


def test_words_beyond_the_frequent_ones_have_own_weights(spark):
    rng = random.Random(2)
    topics = [[f"{t}{i}" for i in range(60)] for t in "ab"]
    common = [1 / (i + 1) for i in range(60)]
    rows = [(i, " ".join(rng.choices(topics[i % 2], common, k=50))) for i in range(400)]
    rows += [(400, None), (410, "new words"), (411, "a1 a1 new b7")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    held_out = F.col("doc_id") % 10 == 0
    frequent = 30
    got = {r.doc_id: r for r in markov.score_texts(frame, held_out, frequent).collect()}

    # The same by one text at a time, with all weights in one table.
    counts = markov.word_counts(frame.where(~held_out)).orderBy(F.desc("n"), "word").collect()
    symbols = [r.word for r in counts[:frequent]]
    encoded = markov.encode(frame, held_out, np.array(symbols).astype(np.uint64), frequent).cache()
    ends = frame.where(~held_out).count()
    model = markov.train(encoded, np.array([r.n for r in counts[:frequent]] + [sum(r.n for r in counts[frequent:]), ends], float))
    others = markov.OtherWords.learn(encoded, model)
    learned = others.table.collect()
    assert {r.word: r.n for r in learned} == {r.word: r.n for r in counts[frequent:]}
    weights = others.probabilities(np.array([r.n for r in learned] + [0]), np.array([r.shares for r in learned] + [0]))
    assert np.allclose(weights.sum(0), 1)
    assert (weights.max(1) > 3 * weights.min(1))[:-1].mean() > 0.9  # most words prefer some states
    place = {r.word: i for i, r in enumerate(learned)}
    for r in encoded.collect():
        rest = iter(r.others)
        state, total = model.start, 0.0
        for symbol in np.frombuffer(r.symbols, np.uint16):
            seen = model.words[symbol] * (weights[place.get(next(rest), -1)] if symbol == frequent else 1)
            state = state * seen
            total += math.log10(state.sum())
            state = state / state.sum() @ model.moves
        assert math.isclose(got[r.doc_id].score, total, rel_tol=1e-6)
    texts = [r for r in got.values() if r.held_out and r.n_tokens > 3]
    assert sum(r.score for r in texts) > sum(r.base_score for r in texts) * 0.95


def test_all_training_texts_weigh_alike(spark):
    # The first sweep meets all texts of word 0 before those of word 1.
    rows = spark.createDataFrame([(i % 128, False, np.array([i % 128 >= 64], np.uint16).tobytes()) for i in range(512)],
                                 "fold long, held_out boolean, symbols binary")
    model = markov.train(rows, np.array([256.0, 256]))
    assert np.allclose(model.words @ model.start, 0.5, atol=0.01)


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(0)
    k = markov.STATES
    model = markov.Model(rng.dirichlet(np.ones(k)), rng.dirichlet(np.ones(k), k), rng.dirichlet(np.ones(5), k).T)
    texts = [np.array([1, 4, 2]), np.array([3]), np.array([0, 4])]
    for group, symbols, active in markov._steps(texts):
        for i, got in zip(group, markov.forward(model, symbols, active)):
            paths = model.start * model.words[texts[i][0]]
            for w in texts[i][1:]:
                paths = (paths[..., None] * model.moves * model.words[w])
            assert math.isclose(got, math.log(paths.sum()), rel_tol=1e-9)
        counts = markov.expected_counts(model, symbols, active)
        assert math.isclose(counts.words.sum(), 6) and math.isclose(counts.moves.sum(), 3)


def test_gradients_of_the_language_network():
    rng = np.random.default_rng(1)
    w = language.initial_weights(3, rng, np.float64)
    spans, target = rng.integers(97, 110, (7, 5)).astype(np.uint8), rng.integers(3, size=5)
    _, gradients = language.loss_and_gradients(w, spans, target)
    for name, at in [("in0", (spans[2, 1], 4)), ("in1", (spans[5, 0], 20)), ("hid0", (1, 9)), ("hid1", (0, 17)), ("out1", (2, 1))]:
        losses = []
        for step in (1e-5, -2e-5):
            w[name][at] += step
            losses.append(language.loss_and_gradients(w, spans, target)[0])
        w[name][at] += 1e-5
        assert math.isclose((losses[0] - losses[1]) / 2e-5, gradients[name][at], rel_tol=1e-4, abs_tol=1e-8)


def test_languages_of_held_out_documents(docs, empty):
    held_out = F.coalesce(F.col("doc_id") % 4 == 2, F.lit(True))
    network = language.learn_languages(docs, ~held_out)
    got = language.identify_languages(docs, network)
    assert got.columns == [c for c in docs.columns if c != "score"] + ["lang_pred", "score"]
    rows = got.where(held_out).collect()
    known = [r for r in rows if r.lang and re.search(r"[^\W\d]", r.text or "")]
    assert sum(r.lang == r.lang_pred for r in known) >= 0.9 * len(known)
    assert all(0 <= r.score <= 1 for r in rows)
    assert {r.lang_pred for r in got.collect() if not re.search(r"[^\W\d]", r.text or "")} == {"und"}
    assert language.learn_languages(empty, F.lit(True)) is None
    assert {r.lang_pred for r in language.identify_languages(docs, None).collect()} == {"und"}


def test_unlabelled_documents_with_letters_stay(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_languages(spark, unlabelled, "")
    expect = Counter(r.doc_id for r in docs.collect() if re.search(r"[^\W\d_]", r.text or ""))
    assert kept.columns == docs.columns and Counter(r.doc_id for r in kept.collect()) == expect


def test_license_notices_with_edits_and_places(spark):
    mit = licenses.NOTICES["MIT"]
    texts = [f"Été. {mit} ALL rights reserved", mit.replace("charge", "any charge").replace("publish, ", ""),
             "Permission is hereby granted to park here.", None, "", "all rights", "x " * 9000 + "Released under the MIT license"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("license", F.lit(1))
    got = sorted((r.doc_id, r.license, texts[r.doc_id][r.start:r.stop]) for r in licenses.scan_licenses(frame).collect())
    assert [(i, name) for i, name, _ in got] == [(0, "MIT"), (0, "all rights reserved"), (1, "MIT"), (6, "MIT mention")]
    assert got[0][2] == mit[:-1] and got[1][2] == "ALL rights reserved" and got[3][2] == "Released under the MIT license"


def test_every_notice_is_found_in_its_own_text(spark):
    names = list(licenses.NOTICES)
    frame = spark.createDataFrame([(i, f"Some words before. {licenses.NOTICES[n]} And after.") for i, n in enumerate(names)],
                                  "doc_id long, text string")
    got = sorted((r.doc_id, r.license, r.coverage) for r in licenses.scan_licenses(frame).collect())
    assert got == [(i, n, 1.0) for i, n in enumerate(names)]


def test_other_versions_and_variants_are_no_find(spark):
    gnu = licenses.GNU.format
    texts = [gnu("General Public License", "1"), "Licensed under CC BY 2.0.", "Licensed under CC BY-SA 2.5.",
             gnu("Lesser General Public License", "2.1").replace("program", "library"), "Licensed under CC BY-SA 4.0, 2024.",
             licenses.NOTICES["BSD-3-Clause"].split(" Neither the name")[0]]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r.doc_id, r.license) for r in licenses.scan_licenses(frame).collect())
    assert got == [(3, "LGPL-2.1-or-later"), (4, "CC-BY-SA-4.0 mention"), (5, "BSD-2-Clause")]


def test_empty_tables_give_empty_results(empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (near_duplicates.near_duplicates(empty), near_duplicates.drop_near_duplicates(empty),
                   packing.pack_documents(empty, path), mixing.mix_sources(empty),
                   packing.pack_stream(mixing.mix_sources(empty), path), anonymize.anonymize(empty, "secret"),
                   sharding.shard_documents(empty), markov.score_texts(empty, F.lit(False)),
                   language.identify_languages(empty, None), licenses.scan_licenses(empty)):
        assert result.collect() == []
