"""Spelling variants against a comparison of all words with all others."""

import re
import zlib
from collections import Counter

import pytest

from aqiflow.llm.spelling import _NodeNumbers, count_words, spelling_variants


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected_counts(rows):
    total = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            total[run if h % 31 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    return {w: n for w, n in total.items() if len(w) >= 7 and n >= 2}


def expected_variants(words):
    form, rows = {}, {}
    for w, n in words.items():
        near = [v for v in words if one_apart(w, v)]
        best = min(near, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * n else None
        rows[w] = n, len(near)
    out = set()
    for w, (n, n_near) in rows.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, n_near, words.get(form[w])))
    return out


def test_counts_equal_a_plain_count(texts, documents):
    odd = [(1, None), (2, ""), (3, "Étérnelle Étérnelle ABCDEFG abcdefg x" + "y" * 5000), (4, "abc-defghij " * 40),
           (5, "x" + "y" * 5000)]
    for docs in (texts(odd), documents["odd"]):
        rows = docs.select("doc_id", "text").collect()
        assert dict(count_words(docs).collect()) == expected_counts(rows)


def test_variants_equal_all_pairs(spark, documents):
    words = {"letters": 4000, "leters": 30, "lettters": 40, "lettera": 400, "aaaaaaa": 2, "aaaaaaaa": 20, "aaaaaaaaa": 200,
             "baaaaaa": 2, "réelleme": 5, "rèelleme": 50, "reelleme": 50, "alone": 9, "z": 1, "": 3, "zz": 1,
             "e" * 3000: 2, "e" * 2999: 30}
    made = spark.createDataFrame([(w, n, 1) for w, n in words.items()], "word string, n long, id int")
    assert {tuple(r) for r in spelling_variants(made).collect()} == expected_variants(words)
    counted = count_words(documents["sf0.001"])
    words = dict(counted.collect())
    got = [tuple(r) for r in spelling_variants(counted).collect()]
    assert len(got) == len(set(got)) == len(words) > 300
    assert set(got) == expected_variants(words)
    assert spelling_variants(counted.limit(0)).collect() == []


@pytest.mark.parametrize("parts", [1, 3])
def test_equal_beginnings_have_equal_numbers(parts):
    words = sorted({"abc", "abd", "ab", "b", "bcd", "bce", "abcde", "c"})
    starts = words[2::3] if parts > 1 else []
    nodes = {}
    for part in range(len(starts) + 1):
        numbers = _NodeNumbers(starts)
        for w in (w for w in words if sum(s <= w for s in starts) == part):
            for i, node in enumerate(numbers.path_of(w, part)):
                nodes.setdefault(w[:i], set()).add(node)
    assert all(len(v) == 1 for v in nodes.values())
    assert len({n for v in nodes.values() for n in v}) == len(nodes)
