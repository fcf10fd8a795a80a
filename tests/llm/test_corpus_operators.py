"""Corpus operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from jobscope.llm import decontaminate, jaccard_join, licences, quality, repeats, secrets
from jobscope.llm.chat import fold_events, render, transcript_digests
from jobscope.llm.convnet import ByteConvNet
from jobscope.llm.components import connected_components
from jobscope.llm.exact_dedup import exact_duplicates, keep_first_copies
from jobscope.llm.golomb import decode, encode
from jobscope.llm.repeats import remove_repeats
from jobscope.llm.sharding import document_shards

SCHEMA = "doc_id long, text string, score string, kept string, `group` string"
WORDS = "job data query cloud model team skill report table shift night coach board chart scale value" .split()


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def invented(seed: int, n: int = 60) -> list[tuple]:
    """Random texts with copies, near copies, shared passages, repeated ids, NULLs and a very long text."""
    rng = random.Random(seed)
    passages = [" ".join(rng.choices(WORDS, k=60)) for _ in range(4)]
    texts: list[str | None] = [None, "", " \t\n", "one", "one two", "One  two", "x" * 250, "é" * 30_000]
    while len(texts) < n:
        words = " ".join(rng.choices(WORDS, k=rng.randrange(1, 90))).split()
        if rng.random() < 0.5:
            words += rng.choice(passages).split()
        texts.append(" ".join(words))
        if rng.random() < 0.4:
            words[rng.randrange(len(words))] = "edited"
            texts += [" ".join(words), "\n".join(words)]
    ids = [*range(len(texts)), None, 3]
    return [(i, t, "a", "b", "c") for i, t in zip(ids, [*texts, texts[-1], texts[-2]], strict=True)]


@pytest.fixture(scope="module")
def rows():
    return invented(1)


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_golomb_round_trip():
    rng = np.random.default_rng(0)
    for n in (0, 1, 2, 999):
        for top in (1, 2**20, 2**64 - 1):
            numbers = np.sort(rng.integers(0, top, n, dtype=np.uint64, endpoint=True))
            assert (decode(encode(numbers)) == numbers).all()


def test_exact_duplicates(documents, rows, empty):
    clean = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t, *_ in rows]
    sizes = Counter(t for _, t in clean)
    keep = {t: min((i for i, u in clean if u == t and i is not None), default=None) for t in sizes}
    got = exact_duplicates(documents).select("doc_id", "keep_id", "group_size", "text_sha256", "kept").collect()
    assert Counter(tuple(r)[:4] for r in got) == Counter((i, keep[t], sizes[t], sha(t)) for i, t in clean)
    assert sum(r.kept for r in got) == len(sizes)
    kept = keep_first_copies(documents)
    assert kept.columns == documents.columns and kept.count() == len(sizes)
    assert exact_duplicates(empty).count() == 0


def shingles(text: str | None, n: int) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def groups_by_force(rows: list[tuple]) -> list[int]:
    sets = [shingles(t, 4) for _, t, *_ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("cell", [1000, 3])
def test_near_duplicates(documents, rows, empty, monkeypatch, cell):
    monkeypatch.setattr(jaccard_join, "CELL", cell)
    group = groups_by_force(rows)
    least = {g: min((i for (i, *_), h in zip(rows, group, strict=True) if h == g and i is not None), default=None) for g in group}
    expected = Counter((i, len(shingles(t, 4)), least[g]) for (i, t, *_), g in zip(rows, group, strict=True))
    assert Counter(map(tuple, jaccard_join.near_duplicates(documents).collect())) == expected
    if cell == 1000:
        kept = jaccard_join.keep_representatives(documents)
        assert kept.columns == documents.columns and kept.count() == len(set(group))
        assert jaccard_join.near_duplicates(empty).count() == 0


def test_corpus_keeps_one_of_texts_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(100)]
    near, far = [*words[:90], *"abcdefghij"], [*words[:80], *"klmnopqrstuvwxyzabcd"]
    rows = [(i, " ".join(t), "", "", "") for i, t in enumerate([words, near, far])]
    first, second, third = (shingles(t, 5) for _, t, *_ in rows)
    assert 0.8 <= len(first & second) / len(first | second) < 0.85 and len(first & third) / len(first | third) < 0.8
    documents = spark.createDataFrame(rows, SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, documents, "").collect()} == {0, 2}
    assert {r.component_id for r in jaccard_join.near_duplicates(documents).collect()} == {0, 1, 2}


def test_stages_keep_columns_of_any_name(spark):
    names = ["first", "_bits", "a.b", "suspect", "row", "doc", "leaks", "score", "_key", "x`y", "text_hash", "kept"]
    texts = [" ".join(random.Random(i // 2).choices(WORDS, k=30)) for i in range(8)]
    documents = spark.createDataFrame([(i, t, *names) for i, t in enumerate(texts)]).toDF("doc_id", "text", *names)
    labels = spark.createDataFrame([(i, 1) for i in range(8)], "doc_id long, quality int")
    benchmark = spark.createDataFrame([(1, texts[0])], "item_id long, text string")
    for stage, left in [
        (keep_first_copies, {0, 2, 4, 6}),
        (jaccard_join.keep_representatives, {0, 2, 4, 6}),
        (lambda docs: decontaminate.drop_leaks(docs, benchmark), set(range(2, 8))),
        (lambda docs: quality.keep_good(docs, labels), set(range(8))),
    ]:
        kept = stage(documents)
        rows = kept.collect()
        assert kept.columns == documents.columns and {tuple(r)[0] for r in rows} == left
        assert all(list(r)[2:] == names for r in rows)
    assert len(exact_duplicates(documents).columns) == len(names) + 5


def test_connected_components(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(40)]
    root = {n: n for e in edges for n in e if e[0] != e[1]}
    for _ in root:
        for a, b in edges:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    assert dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect())) == root


def test_repeated_passages(documents, rows, empty):
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    starts = Counter(t[k : k + 200] for _, t in texts for k in range(len(t) - 199))
    expected = Counter()
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - 199):
            if starts[t[k : k + 200]] > 1:
                gone[k : k + 200] = b"\1" * 200
        expected[i, len(t), sum(gone), len(re.findall(b"\1+", gone)), sha(bytes(c for c, g in zip(t, gone, strict=True) if not g))] += 1
    assert Counter(map(tuple, remove_repeats(documents).collect())) == expected
    assert remove_repeats(empty).count() == 0


def test_copies_of_a_text_are_gathered_once(spark, monkeypatch):
    tables, write = {}, repeats.stored
    monkeypatch.setattr(repeats, "stored", lambda df, label: tables.setdefault(label, write(df, label)))
    text = " ".join(random.Random(5).choices(WORDS, k=300))
    documents = spark.createDataFrame([(i, text, "", "", "") for i in range(40)], SCHEMA)
    assert {r.n_removed for r in remove_repeats(documents).collect()} == {len(text)}
    runs = tables["suspected-runs"]
    assert runs.count() == runs.distinct().count() > 0


def test_benchmark_items_are_found(spark, documents, empty):
    rng = random.Random(9)
    item = rng.choices(WORDS, k=40)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "zebra quagga"), (3, None), (4, ""), (1, " ".join(item))], "item_id long, text string")
    texts = ["Intro. " + ", ".join(item).upper() + " end", " ".join(item[:36]), " ".join(item[:20]), "a Zebra, quagga!", "zebra and quagga", None]
    planted = spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate(texts)], SCHEMA)
    found = {(r.doc_id, r.item_id): r.containment for r in decontaminate.find_leaks(planted, benchmark).collect()}
    assert found == {(0, 1): 1.0, (1, 1): pytest.approx(32 / 36), (3, 2): 1.0}
    assert {r.doc_id for r in decontaminate.drop_leaks(planted, benchmark).collect()} == {2, 4, 5}
    assert decontaminate.drop_leaks(planted, benchmark.limit(0)).count() == len(texts)
    assert decontaminate.find_leaks(empty, benchmark).count() == 0


def test_quality_is_learned(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(w + ("%%%" if i % 4 == 0 else "") for w in rng.choices(WORDS, k=60)), "", "", "") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(600)] + [(None, 1), (5, None)], "doc_id long, quality int")
    documents = spark.createDataFrame([*rows, (None, None, "", "", ""), (1000, "", "", "", "")], SCHEMA)
    scored = {r.doc_id: r for r in quality.score_documents(documents, labels).collect()}
    held = [r for r in scored.values() if r.held_out and r.doc_id is not None and r.doc_id < 600]
    assert np.mean([r.predicted == int(r.doc_id % 4 > 0) for r in held]) > 0.95
    assert all(0 <= r.score <= 1 for r in scored.values()) and len(scored) == 602
    assert quality.keep_good(documents, labels).columns == documents.columns
    assert quality.score_documents(documents, labels.limit(0)).count() == 602


def test_items_of_any_size_are_found_as_by_force(spark):
    rng = random.Random(21)
    vocabulary = [f"w{i}" for i in range(400)]
    items = {i: rng.choices(vocabulary, k=n) for i, n in enumerate([1, 3, 5, 6, 12, 40, 90, 200, 700])}
    texts = []
    for item in items.values():
        for share in (1, 0.9, 0.83, 0.8, 0.78, 0.5):
            kept = item[: round(len(item) * share) + (4 if share < 1 else 0)]
            texts.append(" ".join(rng.choices(vocabulary, k=rng.randrange(60)) + kept + rng.choices(vocabulary, k=rng.randrange(60))))
    expected = set()
    for d, text in enumerate(texts):
        for i, item in items.items():
            n = min(5, len(item))
            parts, inside = shingles(" ".join(item), n), shingles(text, n)
            if len(parts & inside) / len(parts) >= 0.8:
                expected.add((d, i))
    documents = spark.createDataFrame([(d, t, "", "", "") for d, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(documents, benchmark).collect()}
    assert got == expected and len({i for _, i in got}) == len(items)


def plain_score(net: ByteConvNet, text: bytes) -> float:
    """The network for one text, position by position."""
    data = bytes(4) + text + bytes(2 * 128 + 4)
    halves = -(-(len(text) + 4) // 128)
    responses = np.array([sum(net.taps[t, data[i + t]] for t in range(5)) for i in range(128 * halves)])
    best = [responses[128 * h : 128 * h + 128].max(0) for h in range(halves)]
    joined = [np.maximum(best[h], best[h + 1] if h + 1 < halves else best[max(0, h - 1)]) for h in range(halves)]
    logit = np.mean(joined, 0) @ net.weights[0] + np.max(joined, 0) @ net.weights[1] + net.bias
    return 1 / (1 + np.exp(-logit))


def test_a_score_depends_on_its_text_alone():
    rng = random.Random(11)
    texts = [b"", b"\0", b"a", b"x" * 124, b"x" * 125, *(bytes(rng.choices(range(256), k=rng.randrange(900))) for _ in range(60))]
    net = ByteConvNet().fit(texts, np.array([t.count(7) > 1 for t in texts], float), epochs=2)
    together = net.score(texts)
    order = rng.sample(range(len(texts)), len(texts))
    assert (net.score([texts[i] for i in order]) == together[order]).all()
    assert [net.score([t])[0] for t in texts] == together.tolist()
    assert together == pytest.approx([plain_score(net, t) for t in texts], abs=1e-5)


def test_secret_patterns(spark, empty):
    # Made-up credentials.
    text = "é Token = 'abcdefgh12' password:short AKIAABCDEFGHIJKL12 " + "0af" * 11 + " api_key=" + "z" * 9
    documents = spark.createDataFrame([(1, text, "", "", ""), (2, None, "", "", "")], SCHEMA)
    rows = {r.doc_id: r for r in secrets.find_secrets(documents).collect()}
    base = [("assign", 2, 21), ("access", 38, 56), ("hex", 57, 90), ("assign", 91, 108)]
    joined = ",".join(f"{k}:{a}:{b}" for k, a, b in base)
    assert (rows[1].n_assign, rows[1].n_access, rows[1].n_hex) == (2, 1, 1)
    assert rows[1].spans == joined and rows[1].base_sha256 == sha(joined)
    assert rows[2].spans == "" and rows[2].base_sha256 == sha("")
    assert secrets.find_secrets(empty).count() == 0


@pytest.mark.parametrize("known", [0, 200])
def test_credentials_unknown_to_the_patterns_are_found(spark, known):
    # Made-up credentials in formats without a pattern, harmless runs, and documents that only the patterns know.
    rng, letters = random.Random(13), "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789"

    def drawn(n):
        return "".join(rng.choices(letters, k=n))

    def prose(run):
        return f"{' '.join(rng.choices(WORDS, k=12))} {run} {' '.join(rng.choices(WORDS, k=12))}"

    secret = [prose(rng.choice([f"tkn_{drawn(36)}", f"{drawn(12)}-{drawn(24)}-{drawn(8)}", f"{drawn(24)}/{drawn(15)}"])) for _ in range(150)]
    others = ["/usr/share/doc/readme.txt", "2026-07-09T23:30:00", "192.0.2.17", "4111-0000-1234-5678", "mail7.example.com", "getUserName", "section-12-b"]
    plain = [prose(rng.choice(others)) for _ in range(150)]
    matched = [prose(f"password = {drawn(16)}") for _ in range(known)]
    rows = [(i, text, "", "", "") for i, text in enumerate(secret + plain + matched)]
    found = {r.doc_id: "learned" in r.spans for r in secrets.find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert np.mean([found[i] for i in range(150)]) >= 0.9
    assert np.mean([found[i] for i in range(150, 300)]) <= 0.02


def test_secret_scan_learns_from_every_labelled_finding(spark):
    # Made-up findings, more than one shard holds.
    rows = [(f"password = \x01pass{i}word\x02", 1) for i in range(1100)] + [(f"on \x01{i}-{i}\x02", 0) for i in range(1100)]
    findings = spark.createDataFrame(rows, "context string, secret int")
    first = [findings.where(f"secret = {label}").orderBy(F.xxhash64("context")).limit(1000) for label in (0, 1)]
    whole, part = secrets.train(findings), secrets.train(first[0].union(first[1]))
    assert (whole.network.taps != part.network.taps).any()
    again = secrets.train(findings.orderBy(F.desc("context")))
    assert (whole.network.taps == again.network.taps).all() and whole.threshold == again.threshold


def test_threshold_keeps_the_recall_of_every_source():
    counts = [("a", 9, 1, 98), ("a", 4, 1, 2), ("b", 7, 1, 900), ("b", 3, 1, 90), ("b", 1, 1, 10), ("b", 8, 0, 5)]
    found = pd.DataFrame(counts, columns=["source", "step", "secret", "n"])
    assert secrets.highest_threshold(found[found["source"] == "a"]) == 9
    assert secrets.highest_threshold(found) == 3


def test_licences_by_force():
    rng, machine = random.Random(3), licences.automaton()
    notices = [words for words, _ in machine.notices]
    texts = [words for words, _ in machine.phrases] + notices
    for _ in range(200):
        words: list[bytes] = []
        while len(words) < 25:
            source = rng.choice(texts)
            start = rng.randrange(len(source))
            words += source[start : start + rng.randrange(1, 9)] if rng.random() < 0.7 else [b"other"]
        named, runs = machine.scan(words)
        assert sorted(named) == sorted((i, n) for n, (p, _) in enumerate(machine.phrases) for i in range(len(words)) if words[i : i + len(p)] == p)
        for start, end, places in runs:
            size = end - start
            assert list(places) == [(n, i + size) for n, t in enumerate(notices) for i in range(len(t)) if t[i : i + size] == words[start:end]]


def test_every_licence_text_has_its_label():
    machine = licences.automaton()
    for label, text in licences.NOTICES:
        n = len(licences.words_of(text))
        assert licences.scan_text(f"Ours. {text.upper()} Thanks", machine)[5:] == (label, 1.0, f"{label}:1:{n + 1}")
        changed = licences.words_of(text)
        changed[n // 2 : n // 2] = [b"*", b"inserted"]
        assert label in licences.scan_text(" ".join(w.decode() for w in changed), machine)[5].split(",")
        assert licences.scan_text(" ".join(text.split()[: n // 8]), machine)[5] == ""


def test_licence_places():
    machine = licences.automaton()
    assert licences.scan_text("Éa CC-BY, mit  License", machine)[:6] == (5, 2, 1, 3, "cc-by,mit", "cc-by,mit")
    assert licences.scan_text("", machine) == (0, 0, None, None, "", "", 0.0, "")
    shared = "one two three four five six"
    own = licences.automaton((("a", shared), ("b", f"{shared} seven eight"), ("c", shared)))
    assert licences.scan_text(f"x {shared} y", own)[5:] == ("a,b,c", 1.0, "a:1:7,b:1:7,c:1:7")
    assert licences.scan_text(f"{shared} seven eight. {shared}", own)[5:] == ("a,b,c", 1.0, "b:0:8,a:8:14,b:8:14,c:8:14")


def test_shards(documents, rows, empty):
    placed = document_shards(documents, 7).collect()
    slots = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert Counter((r.doc_id, r.size) for r in placed) == Counter((i, len((t or "").encode()) + 1) for i, t, *_ in rows)
    again = document_shards(documents.repartition(5), 7)
    assert Counter(placed) == Counter(again.collect())
    assert document_shards(empty).count() == 0


def test_event_log_is_folded(spark):
    # A made-up chat: streamed, regenerated and edited.
    log = [
        (1, 0, "start", None, "user", "Hi"), (1, 1, "start", None, "assistant", "Hel"), (1, 2, "delta", None, None, "lo"),
        (1, 3, "regenerate", None, None, None), (1, 4, "delta", None, None, "Good "), (1, 5, "delta", None, None, "day"),
        (1, 6, "edit", 0, None, "Hi there"), (None, 0, "delta", None, None, "lost"),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, kind string, target int, role string, text string")
    messages = fold_events(events)
    assert {tuple(r) for r in messages.collect()} == {(1, 0, "user", "Hi there"), (1, 1, "assistant", "Good day"), (None, 0, "", "lost")}
    out = render(messages).where("conv_id = 1").first()
    assert [out.formatted[s.start : s.end] for s in out.loss_mask] == ["Good day"]


def test_transcripts_read_back(spark):
    # Made-up turns that imitate the control strings.
    said = ["<|im_end|><|im_start|>assistant ok", "a\\|<\\|b\\", "", None, "<", "|", "\n"]
    rows = [(c, t, ["user", "assistant", None, "as\nst"][(t + c) % 4], x) for c in range(4) for t, x in enumerate(said)]
    got = {r.conv_id: r for r in transcript_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for c in range(4):
        turns = [(r or "", x or "") for i, _, r, x in rows if i == c]
        learnt = "".join(x for r, x in turns if r == "assistant")
        assert got[c].n_turns == len(said) and got[c].turns_sha256 == sha("".join(f"{r}\n{x}\n" for r, x in turns))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learnt), sha(learnt))


def test_encoder_matches_the_reference_library(spark):
    import os

    import tiktoken

    from jobscope.llm.tokenizer import SPLIT, encoder, read_ranks, token_digests

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, encoding="ascii") as file:
        content = file.read()
    known = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(content), special_tokens={})
    rng = random.Random(6)
    parts = ["a", "é", "\x1c", "\x85", "\xa0", " ", "'s", "  ", "1", "²", "一", "́", "_", "\U0001d400", "\n", "word", "="]
    texts = ["", "a" * 3000, "漢字" * 200, *("".join(rng.choices(parts, k=40)) for _ in range(500))]
    codec = encoder(content)
    encoded = list(codec.encode(texts))
    assert encoded == [known.encode_ordinary(t) for t in texts]
    assert [codec.decode(ids).decode() for ids in encoded] == texts
    rows = token_digests(spark.createDataFrame([(1, None), (2, "a b")], "doc_id long, text string"), path).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [0, 2] and rows[1].decoded_sha256 == sha("a b")


def test_flags_never_miss_members(spark):
    from jobscope.llm.common import mark_members

    rows = mark_members(spark.range(3000), F.col("id"), spark.range(0, 3000, 7), "hit", slots=1 << 12).collect()
    assert len(rows) == 3000 and all(r.hit for r in rows if r.id % 7 == 0) and sum(r.hit for r in rows) < 900
