"""Operators on words, against brute force. All texts are made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tipoff.llm import resampling, spellings, text_quality
from tipoff.llm.text import span_hashes
from tipoff.llm.tokens import byte_bpe_encoder

SMALL = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
DOCS = "doc_id long, text string, lang string, n int, word string"


def corpus(spark, texts, lang="en"):
    """Documents with extra columns whose names the operators use themselves, the last row twice."""
    rows = [(i, text, lang, 1, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    common = ["the", "of", "and", "to", "in", "a", "is"]
    rare = ["".join(rng.choices("aeinrstoéß", k=rng.choice((4, 5, 6, 7, 8)))) for _ in range(400)]
    found = [None, "", " \t\n", "x", "Ärger\x0bA-b c \n\n x\nx\nx", "#" * 5000, "ab " * 3000]
    for i in range(60):
        said = [rng.choice(common) if rng.random() < 0.5 else rng.choice(rare) for _ in range(rng.randrange(5, 300))]
        text = " ".join(w.capitalize() if rng.random() < 0.1 else w for w in said)
        found.append(text + "\n" + "\n".join([text[:50]] * (i % 4)))
    return found


def test_pieces_whose_polynomial_hashes_collide_get_their_own_ids():
    word = "a"
    while len(word) < 2048:
        word += word.translate(str.maketrans("ab", "ba"))
    texts = [word.encode(), word.translate(str.maketrans("ab", "ba")).encode()]
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text, ids in zip(texts, byte_bpe_encoder().each(texts)):
        assert ids.tolist() == tokenizer.encode(text.decode(), add_special_tokens=False).ids


def test_hashes_tell_all_ranges_apart():
    data = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz" * 2 + bytes(40), np.uint8)
    places = [(a, b) for a in range(len(data)) for b in range(a, len(data) + 1)]
    starts, ends = np.array(places).T
    for seed in (0, 1):
        hashes = span_hashes(data, starts, ends, seed).tolist()
        by_text = {data[a:b].tobytes(): h for (a, b), h in zip(places, hashes)}
        assert all(by_text[data[a:b].tobytes()] == h for (a, b), h in zip(places, hashes))
        assert len(set(hashes)) == len(by_text)


def near(a, b):
    shorter = {a[:i] + a[i + 1:] for i in range(len(a))}
    return a != b and (b in shorter or any(b[:i] + b[i + 1:] == a for i in range(len(b))) or len(a) == len(b) and sum(
        x != y for x, y in zip(a, b)) == 1)


@pytest.mark.parametrize("list_words", [spellings.LIST_WORDS, 20])
def test_spelling_groups_equal_all_pairs(spark, monkeypatch, list_words):
    monkeypatch.setattr(spellings, "LIST_WORDS", list_words)  # also with lists that are split
    rng = random.Random(8)
    words = {"".join(rng.choices("aeén", k=rng.choice((4, 5, 6, 7)))) for _ in range(300)}
    for size in (62, 63, 64, 65, 66, 300):
        words |= {"a" * size, "b" + "a" * (size - 1), "a" * (size - 2) + "cc", "a" * 31 + "c" + "a" * (size - 32)}
    n = {w: rng.choice((3, 4, 6, 9, 20)) for w in sorted(words)}
    rows = [(w, k - 1, "x") for w, k in n.items()] + [(w, 1, "y") for w in n] + [
        ("rare", 2, "z"), (None, 9, "z"), ("nulls", None, "z"), ("abc", 9, "z")]
    found = spellings.group_spellings(spark.createDataFrame(rows, "word string, n long, form string")).collect()
    form, near_of = {}, {w: [x for x in n if near(w, x)] for w in n}
    for word, others in near_of.items():
        best = min(others, key=lambda x: (-n[x], x), default=None)
        if best and n[best] >= 2 * n[word]:
            form[word] = best
    assert sorted(r.word for r in found) == sorted(n)
    for r in found:
        root = r.word
        while root in form:
            root = form[root]
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (
            form.get(r.word), root, n[r.word], len(near_of[r.word]), n.get(form.get(r.word)))


def test_counted_words(spark, texts):
    expected = Counter(w for t in [*texts, texts[-1]] for w in re.findall(r"[A-Za-zÀ-ÿ]+", (t or "").translate(SMALL))
                       if len(w) >= 5)
    docs = corpus(spark, texts)
    assert {r.word: r.n for r in spellings.count_words(docs).collect()} == expected
    assert spellings.group_spellings(spellings.count_words(docs.limit(0))).count() == 0


def quality(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    again = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(again), len(words) < 20 or 100 * len(again) > 30 * len(words))


def test_quality_counts_and_verdicts(spark, texts):
    shouted = texts[10].upper().replace(" ", "!! ")
    docs = corpus(spark, [*texts, shouted, "%% ".join(["word"] + [f"w{i}" for i in range(300)])])
    rows = {r.doc_id: r for r in text_quality.judge_texts(docs).collect()}
    for i, text in enumerate([*texts, shouted]):
        assert tuple(rows[i])[1:7] == quality(text)
    prose = [i for i in range(7, len(texts)) if not rows[i].base_failed]
    assert len(prose) > 20 and all(rows[i].kept for i in prose)
    assert not any(r.kept for r in rows.values() if r.base_failed)
    assert not rows[len(texts)].kept and not rows[len(texts) + 1].kept
    assert text_quality.judge_texts(docs.limit(0)).count() == 0
    without = text_quality.judge_texts(corpus(spark, texts, lang=None)).collect()  # only the plain rules are left
    assert all(r.kept != r.base_failed and r.language is None for r in without)


def test_distance_of_mixes():
    mixes = np.array([[0.5, 0.5, 0.0], [0.0, 0.0, 1.0], [1.0, 0.0, 0.0]])
    got = text_quality.jensen_shannon(mixes, np.array([0.5, 0.5, 0.0]))
    assert got[0] == 0 and got[1] == 1 and got[2] == pytest.approx(math.sqrt(0.5 * (math.log2(4 / 3)
                                                                                  + 0.5 * math.log2(2 / 3) + 0.5)))


@pytest.mark.parametrize("width, head", [(1, 50_000), (2, 50_000), (2, 5), (1, 0)])
def test_draw_equals_brute_force(spark, texts, monkeypatch, width, head):
    monkeypatch.setattr(resampling, "HEAD_WORDS", head)
    monkeypatch.setattr(resampling, "HEAD_PAIRS", head)
    target = texts[8:12] + [None]

    def buckets(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(SMALL))
        runs = words + ([" ".join(p) for p in zip(words, words[1:])] if width == 2 else [])
        return [zlib.crc32(run.encode()) % 10_000 for run in runs], len(words)

    every = [buckets(t) for t in [*texts, texts[-1]]]
    s, t = Counter(b for found, _ in every for b in found), Counter(b for x in target for b in buckets(x)[0])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
            for b in s}
    expected = []
    for i, (found, n_words) in zip([*range(len(texts)), len(texts) - 1], every):
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        expected.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    able = sorted((e for e in expected if e[4] >= 20), key=lambda e: (-e[3], e[0]))
    ranks = {(e[0], i) for i, e in enumerate(able[:10 * len(able) // 100], 1)}
    got = resampling.resample(corpus(spark, texts), corpus(spark, target), width).collect()
    assert sorted(tuple(r)[:4] for r in got) == sorted(e[:4] for e in expected)
    assert {(r.doc_id, r.rank) for r in got if r.rank} == ranks
    assert resampling.resample(corpus(spark, texts).limit(0), corpus(spark, target), width).count() == 0
