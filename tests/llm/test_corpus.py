"""Operators over whole corpora, compared with plain Python or known parts of the input."""

import io
import re
from collections import Counter
from contextlib import redirect_stdout

import pytest

from aqiflow.llm import decontamination, jaccard_join, line_dedup, mixing, toxicity
from aqiflow.llm.common import mark_likely, stored


def test_proximity_matches(texts):
    docs = texts([(1, "red x x green blue"), (2, "red x x x x green blue"), (3, "blue green red")])
    phrases = decontamination.phrases_of(texts([(1, "red green blue")], "item_id long, text string"))
    index = decontamination.build_index(docs, phrases.selectExpr("explode(phrase) as term").distinct())
    assert {r.doc_id for r in decontamination.proximity_matches(index, phrases, 4).collect()} == {1, 3}


def test_repeated_passages_go(texts):
    passage = " ".join(f"word{i}" for i in range(55))
    lines = "\n".join(f"line {i} of a passage that two documents share" for i in range(40))
    docs = {1: (f"alpha beta {passage} gamma", None), 2: (f"own start {passage} own end", "own start own end"),
            3: (f"One line.\n{passage}\nLast line.", "One line.\n\nLast line."), 4: (passage, ""), 5: (None, None),
            6: (lines, None), 7: (f"own start\n{lines}\nown end", "own start\n\nown end"), 8: ("", None), 9: ("\ta\n\n b\n", None),
            10: ("one line only, but more than forty characters", None), 11: ("one line only, but more than forty characters", None),
            12: ("two short lines that\nrepeat in full elsewhere\nA", None), 13: ("B\ntwo short lines that\nrepeat in full elsewhere\nC", "B\nC")}
    got = {r.doc_id: r for r in line_dedup.remove_repeated_passages(texts([(i, t) for i, (t, _) in docs.items()])).collect()}
    for doc_id, (text, left) in docs.items():
        assert (got[doc_id].text, got[doc_id].removed_chunks) == ((text, 0) if left is None else (left, 1))


def moved_unfiltered(df):
    """Whether the plan moves rows with a text that no bitmap has picked."""
    with redirect_stdout(io.StringIO()) as out:
        df.explain()
    lines = out.getvalue().splitlines()
    depth = [re.search(r"[A-Za-z(*]", line).start() if re.search(r"[A-Za-z(*]", line) else 0 for line in lines]
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            below = next((k for k in range(i + 1, len(lines)) if depth[k] <= depth[i]), len(lines))
            part = "\n".join(lines[i:below])
            if re.search(r"(Scan|FileScan)[^\n]*\btext#", part) and "bit_get" not in part:
                return True
    return False


@pytest.fixture
def no_small_tables(spark):
    """Join as if all tables were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_only_texts_with_repeats_move(documents, no_small_tables):
    assert not moved_unfiltered(line_dedup.remove_repeated_passages(documents["sf0.001"]))


def test_only_candidates_texts_move(documents, no_small_tables, monkeypatch):
    moved = {}

    def watched(df, name):
        moved[name] = moved_unfiltered(df)
        assert "shingles" not in df.columns
        return stored(df, name)

    monkeypatch.setattr(jaccard_join, "stored", watched)
    jaccard_join.similar_components(documents["sf0.001"])
    assert moved["links"] is False


def test_marks_miss_no_key(spark):
    rows = spark.range(20_000).selectExpr("cast(id as int) as id")
    marked = mark_likely(rows, "id", spark.range(0, 20_000, 7).withColumnRenamed("id", "key"), "mark").filter("mark")
    found = {r.id for r in marked.collect()}
    assert found >= set(range(0, 20_000, 7)) and len(found) < 2_900


def test_no_long_passage_stands_in_two_documents(documents):
    for docs in documents.values():
        before = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
        after = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(docs).collect()}
        assert before.keys() == after.keys()
        assert {w for t in before.values() for w in (t or "").split()} == {w for t in after.values() for w in (t or "").split()}
        home = {}
        for doc_id, text in sorted(after.items()):
            w = (text or "").split()
            for i in range(len(w) - 49):
                assert home.setdefault(tuple(w[i:i + 50]), doc_id) == doc_id
        # Only repeated text goes: words stay where each three-word run around them is the corpus's only one.
        runs = Counter(tuple(w[i:i + 3]) for t in before.values() for w in [(t or "").split()] for i in range(len(w) - 2))
        for doc_id, text in before.items():
            w = (text or "").split()
            own = Counter(w[i] for i in range(2, len(w) - 2) if all(runs[tuple(w[k:k + 3])] == 1 for k in (i - 2, i - 1, i)))
            assert own <= Counter((after[doc_id] or "").split())


def test_exact_copies_are_found_without_comparing_words(texts):
    from pyspark.sql import functions as F
    lines = "One line of some length\nand another line of text\n"
    docs = texts([(1, "w " * 60), (2, "too short"), (3, lines)])
    nowhere = F.array().cast("array<struct<at:int,first_at:int>>")
    found = docs.select("doc_id", line_dedup._found(F.col("text"), F.col("text"), nowhere, F.lit(False), 50, 2, 40).alias("found"))
    assert {r.doc_id: [tuple(f) for f in r.found] for r in found.collect()} == {1: [(0, 120)], 2: [], 3: [(0, len(lines))]}


def test_budgets_go_to_siblings_first(texts):
    leaves = texts([("a", "x", 100), ("a", "y", 1000), ("b", "x", 300), ("b", "z", 10)], "domain string, lang string, supply long")
    weights = {"domain": {}, "lang": {"y": 3}}
    def budgets(target):
        return {(r.domain, r.lang): r.budget for r in mixing.leaf_budgets(leaves, weights, target).collect()}
    assert budgets(100.0) == {("a", "x"): 12.5, ("a", "y"): 37.5, ("b", "x"): 40.0, ("b", "z"): 10.0}
    assert budgets(1000.0) == {("a", "x"): 100.0, ("a", "y"): 590.0, ("b", "x"): 300.0, ("b", "z"): 10.0}


def test_mix_takes_prefixes_of_epochs(texts):
    from pyspark.sql import functions as F
    rows = [(i, "big" if i < 900 else "small" if i < 999 else None, "t " * 4 + "t") for i in range(1000)]
    docs = texts(rows, "doc_id long, source string, text string")
    taken = mixing.mix(docs, {"source": {}}, F.lit(5), target_tokens=3000, max_epochs=2).toPandas()
    sizes = taken.groupby([taken.source.fillna("-"), "epoch"]).size().to_dict()
    assert sizes == {("-", 0): 1, ("-", 1): 1, ("small", 0): 99, ("small", 1): 99, ("big", 0): 400}
    again = mixing.mix(docs, {"source": {}}, F.lit(5), target_tokens=3000, max_epochs=2).toPandas()
    assert set(zip(taken.doc_id, taken.epoch)) == set(zip(again.doc_id, again.epoch))
    assert mixing.mix(texts([], docs.schema), {"source": {}}, F.lit(5), target_share=1.0).count() == 0


def test_toxicity_on_held_out_documents(spark, documents, data_root):
    # The larger table has enough labelled rows to learn from.
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    rows = toxicity.toxicity_scores(docs, labels).join(labels, "doc_id").filter("held_out").toPandas()
    assert rows.score.between(0, 1).all()
    assert rows[rows.toxic == 1].predicted.mean() > 0.85 and rows[rows.toxic == 0].predicted.mean() < 0.01


def test_toxicity_without_two_classes(texts):
    rows = texts([(1, "fine", 0), (2, None, 0), (3, "x", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(rows)
    assert 0 < model.score("anything") == model.score(None) < 0.5
