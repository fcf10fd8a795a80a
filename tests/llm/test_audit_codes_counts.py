"""Filter audit, vector codes and token counts against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from jobscope.llm import filter_audit, token_counts, vector_codes

WORDS = "job data query cloud Model team skill report table shift".split()


def audit_by_force(rows, labels):
    """Each order run filter by filter over the documents."""
    seen, fails = {}, {}
    for i, text, part in rows:
        text = text or ""
        seen[text] = min(seen.get(text, i), i)
    for i, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": seen[text] < i,
        }
    out, removed_by = {}, Counter()
    for order in permutations("ABCDE"):
        for part in {p or "" for _, _, p in rows}:
            left = gone = [i for i, _, p in rows if (p or "") == part]
            everything = left
            for step, name in enumerate(order, 1):
                gone = [i for i in left if fails[i][name]]
                redundant = sum(fails[i][name] for i in everything) - len(gone)
                left = [i for i in left if not fails[i][name]]
                only = sum(fails[i][name] and sum(fails[i].values()) == 1 for i in everything)
                removed_by[part, name] += len(gone)
                quality = [sum(labels.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1)]
                out[part, "".join(order), step] = [len(left), len(gone), redundant, only, *quality]
    return {(p, o, s): (*v, removed_by[p, o[s - 1]]) for (p, o, s), v in out.items()}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    made = [None, "", " ", "a", "A", "ab", "abc", "é" * 5000, "W" * 300]
    for _ in range(40):
        words = rng.choices(WORDS, k=rng.choice([3, 150, 250])) + [f"w{i}" for i in range(rng.choice([0, 300]))]
        made += [" ".join(words) + rng.choice(["", "#", " €"])] * rng.choice([1, 1, 3])
    made += [made[-1] + "x", made[-1][:-1], "same start " * 30 + "1", "same start " * 30 + "2"]
    rng.shuffle(made)
    return made


@pytest.mark.parametrize("limit", [filter_audit.RANGE_BYTES, 200])
def test_filters_in_every_order(spark, texts, monkeypatch, limit):
    monkeypatch.setattr(filter_audit, "RANGE_BYTES", limit)
    rows = [(i, text, [None, "", "de", "en"][i % 4]) for i, text in enumerate(texts)]
    labels = {i: (i % 2, i % 3 % 2) for i in range(0, len(rows), 2)} | {1: (None, 1), 9999: (1, 1)}
    documents = spark.createDataFrame([(*row, "extra") for row in rows], "doc_id long, text string, lang string, good string").repartition(5)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(documents, marks).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == audit_by_force(rows, labels) and len(got) == 3 * 600


def test_filters_with_missing_and_repeated_ids(spark):
    rows = [(None, "a", "x"), (3, "a", "x"), (3, "a", "x"), (5, "a", None), (None, "b", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    last = {r.part: r for r in filter_audit.audit_filters(documents, labels).where("filter_order = 'EABCD' AND step = 1").collect()}
    assert (last["x"].removed, last["x"].kept, last[""].removed) == (1, 3, 1)
    assert filter_audit.audit_filters(documents.limit(0), labels).count() == 0


def codes_by_force(rows):
    """Every part compared with every entry."""
    kept = sorted((i, [int(np.floor(256 * float(x))) for x in v], label) for i, v, label in rows)
    data = np.array([v for _, v, _ in kept]).reshape(len(kept), 16, -1)
    books = data[:64].transpose(1, 0, 2).copy()
    for turn in range(3):
        distance = ((data[:, :, None] - books[None]) ** 2).sum(-1)
        best = distance.argmin(2)
        if turn < 2:
            for p in range(16):
                for e in range(books.shape[1]):
                    own = data[best[:, p] == e, p]
                    if len(own):
                        books[p, e] = own.sum(0) // len(own)
    errors = distance.min(2).sum(1)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    by_label = Counter()
    for (_, _, label), error in zip(kept, errors, strict=True):
        by_label[label] += int(error)
    return {i: (bytes(b.astype(np.uint8)).hex(), int(e), by_label[label], digest) for (i, _, label), b, e in zip(kept, best, errors, strict=True)}


@pytest.mark.parametrize("n", [5, 400])
def test_codes_equal_a_full_search(spark, n):
    rng = np.random.default_rng(n)
    vectors = np.concatenate([rng.normal(0, 0.2, (n, 32)), np.zeros((3, 32)), rng.normal(0, 50, (4, 32))]).astype(np.float32)
    rows = [(10 * i, v.tolist(), [None, 1, 2][i % 3]) for i, v in enumerate(vectors)]
    odd = [(1, None, 1), (2, [None] * 32, 1), (3, [float("nan")] * 32, 1), (4, [0.0] * 31 + [float("-inf")], None)]
    schema = "vec_id long, embedding array<float>, label int, code string"
    table = spark.createDataFrame([(*r, "extra") for r in rows + odd], schema).repartition(4)
    assert {r.vec_id: tuple(r)[1:] for r in vector_codes.compress_vectors(table).collect()} == codes_by_force(rows)
    assert vector_codes.compress_vectors(table.where("vec_id < 5 AND vec_id > 0")).count() == 0


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_counts_of_texts_and_prefixes_equal_the_library(spark, model):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=model)
    rng = random.Random(8)
    parts = ["a", "é", "\x1c", "\x85", " ", "  ", "'s", "1", "一", "́", "_", "\U0001d400", "\n", "word", "▁", "ing", "<s>", "\r", "\t", "ation", "\x00"]
    texts = ["", "x" * 5000, " " * 70, "漢字" * 300, *("".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1500))]
    steps = list(token_counts.PrefixCounter(token_counts.read_scores(model)).steps(texts))
    assert [s.sum(dtype=int) for s in steps] == [len(ids) for ids in library.encode(texts)]
    for text, changes in zip(texts[4:60], steps[4:60], strict=True):
        assert np.cumsum(changes).tolist() == [len(library.encode(text[: i + 1])) for i in range(len(text))]


def test_texts_are_cut_to_their_budget(spark, model):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=model)
    rows = [(1, None, 0), (2, "", 0), (3, "one two  three four\n" * 9, 0), (4, "short", 0), (None, "x", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    counted = {r.doc_id: tuple(r)[1:] for r in token_counts.count_tokens(documents, model, limit=20).collect()}
    assert counted == {i: (len((t or "").encode()), len(library.encode(t or "")), len(library.encode(t or "")) > 20) for i, t, _ in rows}
    cut = {r.doc_id: r.text for r in token_counts.cut_to_budget(documents, model, 20).collect()}
    whole = rows[2][1]
    longest = max(i for i in range(len(whole) + 1) if len(library.encode(whole[:i])) <= 20)
    assert cut == {1: "", 2: "", 3: whole[:longest], 4: "short", None: "x"}
    assert token_counts.count_tokens(documents.limit(0), model).count() == 0
