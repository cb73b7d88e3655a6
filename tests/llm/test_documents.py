"""Document operators against plain Python versions, on small made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from eventlens.llm import bpe, linededup, lm, mixing, neardup, sketch, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def corpus():
    """Invented texts: originals, edited copies, exact copies and odd rows."""
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.randrange(20, 90))]
        for edits in (0, 0, 1, 2, 4):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [None, "", " \n\t", "One", "one", "two words", "é中 \U0001F600", "x" * 70_000, "a b c d " * 5_000]
    rows = [(i * 3, t, rng.choice(["a", "b", "é", None])) for i, t in enumerate(texts)]
    return rows + [(None, "no id here", "a"), (6, texts[2], "b"), (6, texts[2], "b")]


def components(rows, width, percent):
    sets = {}
    for i, text, _ in rows:
        found = words(text)
        if i is not None:
            sets.setdefault(i, []).append({tuple(found[k:k + width]) for k in range(max(1, len(found) - width + 1))}
                                          if found else set())
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in sets:
        for j in sets:
            if i < j and any(x and y and 100 * len(x & y) >= percent * len(x | y) for x in sets[i] for y in sets[j]):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: top(i) for i in sets}


@pytest.mark.parametrize("block", [neardup.BLOCK_SHINGLES, 100])
def test_near_duplicates_equal_all_pairs(spark, corpus, block):
    got = neardup.near_duplicates(frame(spark, corpus), width=4, block_shingles=block).collect()
    expected = components(corpus, 4, 80)
    assert len(got) == len(corpus)
    for row in got:
        assert row.component_id == expected.get(row.doc_id)
        assert row.kept == (row.doc_id is None or row.doc_id == row.component_id)
    kept = neardup.keep_one(frame(spark, corpus), width=4)
    assert {r.doc_id for r in kept.collect()} == {None, *expected.values()}


@pytest.mark.parametrize("band_texts", [neardup.BAND_TEXTS, 2])
def test_texts_with_a_common_half_form_no_cluster(spark, band_texts):
    # Made-up texts: all begin with the same 60 words; every hundredth has a near copy.
    rng = np.random.default_rng(3)
    half = " ".join(f"c{i}" for i in range(60))
    texts = [half + " " + " ".join(f"w{w}" for w in rng.integers(0, 10**6, 60)) for _ in range(800)]
    texts += [t + " more" for t in texts[::100]]
    made = neardup._sketches(pa.array(texts), 5)
    sets = spark.createDataFrame(pa.table({"doc_id": pa.array(range(len(texts)), pa.int64()), **{
        name: made.field(name) for name in ("n_shingles", "bands", "registers")}}))
    found = {r.node: r.root for r in neardup.likely_clusters(sets, 80, band_texts).collect()}
    copies = {800 + i: 100 * i for i in range(8)}
    if band_texts > 2:
        assert found == copies
    else:  # bands too large for a task stay whole, so copies are still together
        assert all(found.get(a, a) == found.get(b, b) for a, b in copies.items())


def test_truncated_copies_at_the_threshold_are_linked():
    # 100 distinct shingles and a copy with the first 80 of them.
    pairs = 1000
    texts = [" ".join(f"w{i}x{k}" for k in range(n)) for i in range(pairs) for n in (104, 84)]
    sets, starts = sketch.shingle_sets(pa.array(texts), 5)
    sizes = np.diff(starts)
    registers = sketch.registers(sets, starts, 112)
    guess = sketch.similarity(registers[::2], registers[1::2], sizes[::2], sizes[1::2])
    assert abs(guess.mean() - 0.8) < 0.04
    assert np.allclose(guess, sketch.similarity(registers[1::2], registers[::2], sizes[1::2], sizes[::2]))
    left, right = neardup.linked_pairs(np.arange(2 * pairs), pa.array(texts), 5, 80)
    assert sorted(zip(left, right)) == [(i, i + 1) for i in range(0, 2 * pairs, 2)]


def test_mix_reaches_targets_and_drops_nothing(spark, corpus):
    docs = frame(spark, corpus)
    plan = mixing.plan_mix(docs).collect()
    assert len(plan) == len(corpus)
    sizes = Counter()
    for _, text, source in corpus:
        sizes[source] += len(words(text))
    weights = dict(zip([*sorted(s for s in sizes if s is not None), None], (3, 1, 2, 3)))
    targets, left, open_sources = {}, 1.5 * sum(sizes.values()), set(sizes)
    while True:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if 2 * sizes[s] < level * weights[s]}
        if not full:
            break
        for s in full:
            targets[s], left = 2 * sizes[s], left - 2 * sizes[s]
        open_sources -= full
    targets |= {s: level * weights[s] for s in open_sources}
    assert sorted({round(r.target, 6) for r in plan}) == sorted({round(t, 6) for t in targets.values()})
    assert all(0 <= r.copies <= 2 for r in plan)
    # Each source comes as near to its target as its longest text allows.
    sources = defaultdict(list)
    for r in plan:
        sources[r.source_size, r.target].append(r)
    assert len(sources) == len(sizes)
    for (_, target), rows in sources.items():
        assert abs(sum(r.size * r.copies for r in rows) - target) <= max(r.size for r in rows)
    assert sorted(mixing.plan_mix(docs).collect(), key=str) == sorted(plan, key=str)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in plan)


def test_encoding_whole_texts_and_decoding(spark, corpus):
    ranks = bpe.read_ranks()
    encoding = bpe.Codec(ranks).encoding
    both = bpe.decode(bpe.encode(frame(spark, corpus), ranks), ranks)
    digests = bpe.round_trip(frame(spark, corpus), ranks).collect()
    for row, digest in zip(both.collect(), digests):
        text = row.text or ""
        assert row.token_ids == encoding.encode_ordinary(text) and row.decoded == text.encode()
        assert digest.ids_sha256 == hashlib.sha256(",".join(map(str, row.token_ids)).encode()).hexdigest()
        assert digest.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("threads", [1, 3])
def test_chunks_meet_at_true_boundaries(threads):
    codec = bpe.Codec(bpe.read_ranks(), chunk_chars=40, overlap_chars=15, threads=threads)
    rng = random.Random(1)
    parts = ["a", "the ", "'re", "'", "s", " ", "\n", "12", "!?", "é", "中", "\x1c", "\x85", " "]
    for _ in range(600):
        text = "".join(rng.choice(parts) * rng.choice([1, 1, 2, 25]) for _ in range(rng.randrange(60)))
        assert codec.encode(text).tolist() == codec.encoding.encode_ordinary(text)


def test_repeated_chunks_stay_once(spark):
    passage = "\n".join(f"this passage line {i} is long enough to stand alone and to be found again anywhere " * 2
                        for i in range(3))
    short = "\n".join(["red", "green", "blue", "one more short line", "and another short line of text"] * 4)
    rows = [(1, f"own text\n{passage}\nend", "a"), (2, f"{passage}", "a"), (3, f"x\n\n{passage}\n", "a"),
            (4, None, "a"), (5, "", "a"), (6, "own text", "a"), (7, short, "a"), (8, passage.upper(), "a"),
            (None, "nothing repeated", "a")]
    got = {r.doc_id: r for r in linededup.drop_repeated(frame(spark, rows)).collect()}
    texts = {i: t for i, t, _ in rows}
    assert len(got) == len(rows)
    for same in (1, 4, 5, 6, 8, None):
        assert got[same].text == texts[same]
    assert got[2].text == "" and got[3].text == "x\n\n"
    assert set(got[7].text.split("\n")) == set(short.split("\n"))


@pytest.mark.parametrize("size", [25, 70])
def test_repeated_passages_of_short_lines_go_whole(spark, size):
    rng = random.Random(size)

    def lines(count):
        return ["".join(rng.choice("abcdefgh ") for _ in range(size)) + "." for _ in range(count)]
    common, rows, own = lines(1), [], {}
    passages = [lines(300 // size) for _ in range(20)]
    for i in range(60):
        before, after = lines(3) + common, lines(3)
        rows.append((i, "\n".join(before + passages[i % 20] + after), "a"))
        own[i] = "\n".join(before + after) if i >= 20 else rows[-1][1]
    got = {r.doc_id: r.text for r in linededup.drop_repeated(frame(spark, rows)).collect()}
    # The line that all texts share may go where it touches a removed passage.
    shared = common[0] + "\n"
    assert {i: t.replace(shared, "") for i, t in got.items()} == {i: t.replace(shared, "") for i, t in own.items()}
    assert shared in got[0]


def test_every_passage_of_some_length_holds_a_chunk():
    rng = random.Random(8)

    def line():
        return "".join(rng.choice("abcdefgh ") for _ in range(rng.choice([3, 20, 50, 98, 99, 100, 180]))) + "."
    for _ in range(400):
        passage = [line()]
        while len("\n".join(passage)) < 200:
            passage.append(line())
        passage = "\n".join(passage)
        texts = ["\n".join([line() for _ in range(rng.randrange(3))] + [passage] + [line() for _ in range(rng.randrange(3))])
                 + "\n" * rng.randrange(3) for _ in range(2)]
        inside = []
        for text, spans in zip(texts, linededup.line_chunks(pa.array(texts), 100).to_pylist()):
            at = text.index(passage)
            inside.append({(c["first"] - at, c["hash"]) for c in spans
                           if c["first"] >= at and text[c["first"]:c["last"]].rstrip("\n") in passage})
        assert inside[0] & inside[1]


def test_single_shared_lines_stay(spark):
    rng = random.Random(9)
    shared = "All rights reserved by the people who wrote this page, whoever and wherever they may be."
    rows = []
    for i in range(50):
        own = [" ".join(str(rng.random()) for _ in range(3)) for _ in range(4)]
        rows.append((i, "\n".join(own[:2] + [shared] + own[2:]), "a"))
    assert linededup.drop_repeated(frame(spark, rows)).where("removed_spans is not null").count() == 0


def test_long_texts_are_compared_whole(spark):
    rng = random.Random(10)
    passage = "\n".join(" ".join(str(rng.random()) for _ in range(6)) for _ in range(20_000))
    rows = [(1, passage + "\nends in one way", "a"), (2, passage + "\nends in another", "a"), (3, "x" * 2_000_000, "a"),
            (4, "x" * 2_000_000, "a")]
    got = {r.doc_id: r.text for r in linededup.drop_repeated(frame(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: "ends in another", 3: rows[2][1], 4: ""}


def test_language_model_scores(spark, corpus):
    got = lm.score(frame(spark, corpus)).collect()
    counts = Counter()
    for i, text, _ in corpus:
        if zlib.crc32(str("" if i is None else i).encode()) % 10:
            counts.update([*words(text), None])
    total, distinct = sum(counts.values()), len(counts)
    texts = {i: t for i, t, _ in corpus}
    assert len(got) == len(corpus)
    for row in got:
        tokens = [*words(texts[row.doc_id]), None]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens)
        assert row.base_score == pytest.approx(base) and row.n_tokens == len(tokens)
        assert row.n_known == sum(counts[t] > 0 for t in tokens) and row.train_tokens == total
        assert row.score < 0
    held = [r for r in got if r.held_out and r.n_tokens > 15]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_keeps_every_word_in_slices(spark, corpus, monkeypatch):
    monkeypatch.setattr(lm, "_BUCKET_BYTES", 12_000)
    whole = lm.score(frame(spark, corpus)).collect()
    probed, probe = [], lm._entry_levels
    monkeypatch.setattr(lm, "_entry_levels", lambda entries, *rest: probed.append(entries) or probe(entries, *rest))
    sliced = lm.score(frame(spark, corpus), slice_bytes=8_000).collect()
    assert "text" not in probed[0].columns  # slices read stored hashes, no texts
    assert sorted(map(str, sliced)) == sorted(map(str, whole))
    # Every trained word and pair has a level, those seen once included.
    texts = pa.array([t for _, t, _ in corpus])
    tokens = lm._tokens(texts)
    hashes = np.concatenate([lm._single(tokens[0]), lm._pairs(*tokens)])
    entries = lm._entries(texts, np.ones(len(texts), bool), 1)
    segment = lm._count_bucket(pa.table({"block": [0], **entries}))["segment"].to_pylist()[-1]
    assert lm.NgramFilter([segment]).levels(*lm.split_hashes(hashes, 1)).min() >= 1


def test_a_word_of_every_text_is_one_entry_of_a_block():
    texts = pa.array(["same words here"] * 500)
    entries = lm._entries(texts, np.arange(500) % 10 > 0, 4)
    words, _ = lm._numbers(entries["words"], np.uint64)
    times, _ = lm._numbers(entries["word_times"], np.uint32)
    assert len(words) == 4 and set(times) == {450}


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults stand in for toxic words.
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(900):
        text = [rng.choice(["the", "and", "of", *map(str, range(50))]) for _ in range(rng.randrange(5, 60))]
        if toxic := i % 4 == 0:
            text.insert(rng.randrange(len(text)), rng.choice(["Blorgface", "snizzle,"]))
        rows.append((i, " ".join(text), "a"))
        labels.append((i, int(toxic)))
    labels += [(None, 1), (3, None)]
    docs = frame(spark, [*rows, (9000, None, "a"), (9001, "", None)])
    network = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scores = {r.doc_id: r.score for r in toxicity.score(docs, network).collect()}
    held = [i for i in range(900) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert sum((scores[i] >= 0.5) == (i % 4 == 0) for i in held) >= 0.97 * len(held)
    assert scores[9000] == scores[9001] < 0.5 and len(scores) == len(rows) + 2


def test_toxicity_learns_from_every_label(spark):
    # Made-up insults, each in few texts; they are spread over several training tasks.
    rng = random.Random(9)
    rows = [(i, " ".join([*(str(rng.randrange(40)) for _ in range(12)), f"blorg{i % 20}" if i % 2 else "fine"]), "a")
            for i in range(1600)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(1600)], "doc_id long, toxic int")
    network = toxicity.train(frame(spark, rows), labels, toxicity.Settings(task_documents=300))
    learned = [i for i in range(1600) if zlib.crc32(str(i).encode()) % 5]
    assert 0.6 * len(learned) < network.totals.sum() < 0.73 * len(learned)  # the others set the thresholds
    scores = {r.doc_id: r.score for r in toxicity.score(frame(spark, rows), network).collect()}
    assert sum((scores[i] >= 0.5) == i % 2 for i in range(1600)) >= 1550


def test_toxicity_training_moves_each_document_once(spark):
    # Made-up insults among numbers.
    rng = random.Random(10)
    rows = [(i, " ".join([*(f"number{rng.randrange(3000)}" for _ in range(300)), "blorg" if i % 2 else "fine"]), "a")
            for i in range(1500)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(1500)], "doc_id long, toxic int")
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        files = disk.getAllFiles()
        found = [files.apply(i) for i in range(files.size())]
        return {f.getName(): f.length() for f in found if f.getName().startswith("shuffle_")}

    before = shuffle_files()
    toxicity.train(frame(spark, rows), labels, toxicity.Settings(task_documents=300))
    left = sum(size for name, size in shuffle_files().items() if name not in before)
    assert left < 0.4 * sum(len(text) for _, text, _ in rows)


def test_empty_tables(spark):
    docs = frame(spark, [])
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert neardup.near_duplicates(docs).count() == 0
    assert mixing.mix(docs).count() == 0
    assert linededup.drop_repeated(docs).count() == 0
    assert lm.score(docs).count() == 0
    assert toxicity.drop_toxic(docs, labels).count() == 0
    assert bpe.encode(docs, bpe.read_ranks()).count() == 0
