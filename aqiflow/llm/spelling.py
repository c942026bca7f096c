"""Spelling variants: words one letter apart, found through pairs of numbered trie nodes.

All words form two tries, one over their letters from the front and one from
the back, whose nodes are numbered.  A word cut at a position is a pair of
integers: the node of what stands before and the node of what stands after.
Cuts that skip a letter and cuts between letters are joined on these pairs.
Two words that share a pair across a skipped letter differ in that letter; a
cut that skips a letter meets an uncut word if that has one letter less.  The
pairs are exact, so no candidate needs another look.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqiflow.llm.common import ship_package, stored

# Words held in a worker before their counts are passed on.
_COUNTED_AT_ONCE = 500_000
# Ranges of the alphabet that number their own nodes; a node's range stands above this bit of its number.
_RANGES = 128
_RANGE_BIT = 44


def count_words(docs: DataFrame, *, min_length: int = 7, min_count: int = 2, damage_every: int | None = 31) -> DataFrame:
    """``word`` and ``n``: how often each run of Latin letters occurs, A-Z in lower case.

    ``docs`` has doc_id and text; null has no words.  One in ``damage_every`` pairs of document and word,
    chosen by a checksum, loses one letter, which makes misspellings with a known
    origin.  Shorter and rarer words are left out.
    """
    ship_package(docs.sparkSession)
    run = re.compile(f"[a-zÀ-ÿ]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())],
                                               names=["word", "n"])
            total.clear()
            return batch

        for b in batches:
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                # Bytes lower-case ASCII letters only.
                found = Counter(run.findall((text or "").encode("utf-8", "replace").lower().decode("utf-8")))
                start = zlib.crc32(f"{doc_id}:".encode())
                for word, n in found.items():
                    if damage_every:
                        h = zlib.crc32(word.encode("utf-8"), start)
                        if h % damage_every == 0:
                            at = h % len(word)
                            word = word[:at] + word[at + 1:]
                            if len(word) < min_length:
                                continue
                    total[word] += n
                if len(total) >= _COUNTED_AT_ONCE:
                    yield counted()
        if total:
            yield counted()

    return (docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


class _NodeNumbers:
    """Numbers the nodes on the way to each of a range's words, which come in order.

    A node is new where a word parts from the one before.  Nodes that reach
    into several ranges lie on the way to a word that starts a range, so every
    task numbers those ways alike, by ``shared``.
    """

    def __init__(self, starts: list[str]):
        self.shared: dict[tuple[int, str], int] = {}
        for word in starts:
            node = 0
            for letter in word:
                node = self.shared.setdefault((node, letter), -1 - len(self.shared))
        self.path, self.word, self.part, self.made = [0], "", -1, 0

    def path_of(self, word: str, part: int) -> list[int]:
        """Numbers of the nodes after 0, 1, 2 ... letters of ``word`` in range ``part``."""
        if part != self.part:
            self.part, self.made = part, part << _RANGE_BIT
        same = len(os.path.commonprefix((self.word, word)))
        path = self.path[:same + 1]
        for letter in word[same:]:
            node = self.shared.get((path[-1], letter)) if path[-1] <= 0 else None
            if node is None:
                self.made += 1
                node = self.made
            path.append(node)
        self.path, self.word = path, word
        return path


def _in_ranges(words: DataFrame, column: str, starts: list[str]) -> DataFrame:
    """Words dealt out by ranges of ``column``, in order; ``part`` numbers the ranges in order, too."""
    before = F.filter(F.array(*map(F.lit, starts)) if starts else F.array().cast("array<string>"), lambda s: s <= F.col(column))
    return words.withColumn("part", F.size(before).cast("long")).repartition("part").sortWithinPartitions(column)


def _cuts(words: DataFrame) -> DataFrame:
    """All cuts of all words: ``before`` and ``after`` (nodes), the word's id and n, and the ``kind`` of cut.

    Kind 0 lies between letters.  Kinds 1 and 2 skip a letter; of equal letters
    in a row, 1 skips the first and 2 another.
    """
    sample = [r[0] for r in words.select("word").orderBy(F.xxhash64("word")).limit(_RANGES - 1).collect()]
    fronts, backs = sorted(sample), sorted(w[::-1] for w in sample)

    def from_front(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, part, place = _NodeNumbers(fronts), -1, 0
        for b in batches:
            ids, paths = [], []
            for word, own in zip(b.column(0).to_pylist(), b.column(2).to_pylist()):
                place = place + 1 if own == part else 0
                part = own
                ids.append(part << _RANGE_BIT | place)  # ids are in the order of the words
                paths.append(numbers.path_of(word, part))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), b.column(0), b.column(1),
                                              pa.array(paths, pa.list_(pa.int64()))], names=["id", "word", "n", "nodes"])

    def from_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _NodeNumbers(backs)
        for b in batches:
            before, after, kinds, sizes = [], [], [], []
            for word, part, nodes in zip(b.column("back").to_pylist(), b.column("part").to_pylist(),
                                         b.column("nodes").to_pylist()):
                ends = numbers.path_of(word, part)[::-1]
                before += nodes + nodes[:-1]
                after += ends + ends[1:]
                word = word[::-1]
                kinds += [0] * len(nodes) + [1 + (i > 0 and letter == word[i - 1]) for i, letter in enumerate(word)]
                sizes.append(2 * len(nodes) - 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(before, pa.int64()), pa.array(after, pa.int64()),
                 *[pa.array(np.repeat(b.column(c).to_numpy(), sizes)) for c in ("id", "n")], pa.array(kinds, pa.int32())],
                names=["before", "after", "id", "n", "kind"])

    numbered = stored(_in_ranges(words, "word", fronts).select("word", "n", "part").mapInArrow(
        from_front, "id long, word string, n long, nodes array<long>"), "word-tries")
    turned = _in_ranges(numbered.select("id", "n", "nodes", F.reverse("word").alias("back")), "back", backs)
    return numbered.select("id", "word", "n"), turned.mapInArrow(
        from_back, "before long, after long, id long, n long, kind int")


def _meet(cuts: pa.Table) -> pa.RecordBatch:
    """Per cut that meets others: its word, how many words it meets and the most frequent of them (ties: least id).

    ``cuts`` holds whole groups of equal pairs.  A group has at most one uncut
    word, and at most as many others as there are letters.
    """
    before, after, ids, n, kind = (cuts.column(c).to_numpy() for c in ("before", "after", "id", "n", "kind"))
    order = np.lexsort((ids, -n, kind == 0, after, before))
    before, after, ids, n, kind = (x[order] for x in (before, after, ids, n, kind))
    new = np.ones(len(ids), bool)
    new[1:] = (before[1:] != before[:-1]) | (after[1:] != after[:-1])
    first = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    place = np.arange(len(ids))
    # Words that differ in the skipped letter: each meets all others, best the group's first, and that one the second.
    skips = np.add.reduceat((kind > 0).astype(np.int64), first)
    one = np.flatnonzero((kind > 0) & (skips[group] > 1))
    best = first[group[one]]
    best = best + (best == one)
    # The uncut word comes last; words that have one letter more meet it where they skip the first of equal letters.
    last = np.append(first[1:], len(ids)) - 1
    uncut = kind[last] == 0
    longer = np.flatnonzero((kind == 1) & uncut[group])
    n_longer = np.bincount(group[longer], minlength=len(first))
    top = np.full(len(first), len(ids))
    np.minimum.at(top, group[longer], place[longer])
    short = np.flatnonzero(n_longer > 0)
    at = np.concatenate((one, longer, last[short]))
    near = np.concatenate((best, last[group[longer]], top[short]))
    met = np.concatenate((skips[group[one]] - 1, np.ones(len(longer), np.int64), n_longer[short]))
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids[at], met, n[near], ids[near])],
                                      names=["id", "n_near", "near_n", "near_id"])


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """:func:`_meet` over cuts in order of their pairs; the last group of a batch waits for the next one."""
    waiting = None
    for b in batches:
        if not b.num_rows:
            continue
        cuts = pa.Table.from_batches([b] if waiting is None else [*waiting.to_batches(), b])
        before, after = cuts.column("before").to_numpy(), cuts.column("after").to_numpy()
        whole = int(np.flatnonzero((before != before[-1]) | (after != after[-1]))[-1:].sum() + 1) if (
            before[0] != before[-1] or after[0] != after[-1]) else 0
        waiting = cuts.slice(whole)
        if whole:
            yield _meet(cuts.slice(0, whole))
    if waiting is not None:
        yield _meet(waiting)


def spelling_variants(words: DataFrame, *, times: int = 10) -> DataFrame:
    """Each word with its likely correct form: the most frequent word one letter apart, if ``times`` as frequent.

    ``words`` has distinct ``word`` and ``n``; other columns are ignored.  ``root`` follows forms to the last one, ``n_near``
    counts all words one letter apart.  Ties go to the first word in code-point order.  No words give no rows.
    """
    ship_package(words.sparkSession)
    words = stored(words.select("word", "n").filter("word is not null"), "words")
    numbered, cuts = _cuts(words)
    near = (cuts.repartition("before", "after").sortWithinPartitions("before", "after")
            .mapInArrow(_meetings, "id long, n_near long, near_n long, near_id long")
            .groupBy("id").agg(F.sum("n_near").alias("n_near"),
                               F.max(F.struct("near_n", (-F.col("near_id")).alias("least"))).alias("best")))
    is_form = F.col("best.near_n") >= times * F.col("n")
    found = stored(numbered.join(near, "id", "left").select(
        "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.least")).alias("form_id"), F.when(is_form, F.col("best.near_n")).alias("form_n")),
        "near-words")
    # A form is `times` as frequent as its word, which bounds the way to the root; each pass doubles the steps taken.
    steps = math.log(max(found.agg(F.max("n")).first()[0] or 1, 1), times)
    roots = found.filter("form_id is not null").select("id", F.col("form_id").alias("root_id"))
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        ahead = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("ahead"))
        roots = stored(roots.join(ahead, "root_id", "left").select("id", F.coalesce("ahead", "root_id").alias("root_id")),
                       "word-roots")
    names = found.select("id", "word")
    return (found.join(roots, "id", "left")
            .join(names.select(F.col("id").alias("form_id"), F.col("word").alias("form")), "form_id", "left")
            .join(names.select(F.col("id").alias("root_id"), F.col("word").alias("last")), "root_id", "left")
            .select("word", "form", F.coalesce("last", "word").alias("root"), "n", "n_near", "form_n"))
