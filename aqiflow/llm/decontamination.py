"""Finds benchmark passages in a corpus with a positional inverted index.

The index holds a posting (document, position) for every occurrence of a term.
A phrase is looked up by its rarest terms: the postings of the rarest one,
moved back by its offset in the phrase, are intersected with those of the next
rarest.  What is left is compared word by word.  Terms are therefore counted
first, and those that are no phrase's rarest two are left out of the index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqiflow.llm.common import stored
from aqiflow.llm.native_words import words


def phrases_of(items: DataFrame, size: int = 10) -> DataFrame:
    """phrase (words), n (their number) and item_ids: all windows of ``size`` words of the items.

    An item of fewer words, but not none, is one phrase.  Items without an id
    keep their phrases, with no id to report.
    """
    own = F.col("words")
    starts = F.sequence(F.lit(0), F.greatest(F.size(own) - size, F.lit(0)))
    return (items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("words"))
            .filter(F.size("words") > 0)
            .select("item_id", F.explode(F.transform(starts, lambda i: F.slice(own, i + 1, size))).alias("phrase"))
            .groupBy("phrase").agg(F.collect_set("item_id").alias("item_ids"))
            .withColumn("n", F.size("phrase")))


def _postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    postings = docs.select("doc_id", F.posexplode(words(F.col("text"))).alias("pos", "term"))
    return postings.join(terms, "term").select("term", "doc_id", "pos")


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (term, doc_id, pos) of the given terms in all documents, stored in the shared folder."""
    return stored(_postings(docs, terms), "postings")


def _frequencies(postings: DataFrame) -> DataFrame:
    return postings.groupBy("term").agg(F.count(F.lit(1)).alias("postings"))


def _ranked_terms(phrases: DataFrame, frequency: DataFrame) -> DataFrame:
    """Every phrase's terms and offsets, the rarest first; phrases with a term no document holds are left out."""
    each = phrases.select("phrase", "n", F.posexplode("phrase").alias("offset", "term")).join(frequency, "term")
    own = Window.partitionBy("phrase")
    return (each.withColumn("present", F.count(F.lit(1)).over(own)).filter("present = n")
            .withColumn("rank", F.row_number().over(own.orderBy("postings", "offset"))))


def phrase_candidates(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """doc_id, start, phrase: places where a phrase's two rarest terms stand at the right distance."""
    terms = stored(phrases.select(F.explode("phrase").alias("term")).distinct(), "test-terms")
    ranked = _ranked_terms(phrases, _frequencies(_postings(docs, terms)))
    rarest = stored(ranked.filter("rank <= 2").groupBy("phrase").agg(
        F.min_by(F.struct("term", "offset"), "rank").alias("first"),
        F.max_by(F.struct("term", "offset"), "rank").alias("second")), "rarest-terms")
    index = build_index(docs, stored(rarest.select(F.explode(F.array("first.term", "second.term")).alias("term")).distinct(),
                                     "indexed-terms"))
    first = (index.join(rarest.select("phrase", "second", F.col("first.term").alias("term"),
                                      F.col("first.offset").alias("offset")), "term")
             .select("doc_id", "phrase", (F.col("pos") - F.col("offset")).alias("start"), "second")
             .filter("start >= 0")
             .withColumns({"term": F.col("second.term"), "pos": F.col("start") + F.col("second.offset")}))
    second = index.join(rarest.select(F.col("second.term").alias("term")).distinct(), "term", "left_semi")
    return first.join(second, ["doc_id", "pos", "term"], "left_semi").select("doc_id", "start", "phrase")


def proximity_matches(index: DataFrame, phrases: DataFrame, within: int) -> DataFrame:
    """doc_id, pos, phrase: places of a phrase's rarest term with all its other terms at most ``within`` words away.

    Order and repeats of the terms don't matter.
    """
    ranked = _ranked_terms(phrases, _frequencies(index))
    rarest = ranked.filter("rank = 1").select("phrase", "term")
    distinct = F.array_distinct("phrase")
    centres = index.join(rarest, "term").select("doc_id", "pos", "phrase", F.explode(distinct).alias("term"))
    # Positions are cut into blocks, so that documents of any length join by equality.
    block = F.floor(F.col("pos") / (within + 1))
    probes = centres.withColumn("block", F.explode(F.array(block - 1, block, block + 1)))
    near = index.select("doc_id", "term", F.col("pos").alias("other"), block.alias("block"))
    return (probes.join(near, ["doc_id", "term", "block"])
            .filter(F.abs(F.col("pos") - F.col("other")) <= within)
            .groupBy("doc_id", "pos", "phrase").agg(F.count_distinct("term").alias("found"))
            .filter(F.col("found") == F.size(distinct)).drop("found"))


def _covered(matches: Column) -> Column:
    """Number of words inside any of the matches, which are sorted by start."""
    def add(state: Column, m: Column) -> Column:
        end = m["start"] + F.size(m["phrase"])
        return F.struct((state["n"] + F.greatest(end - F.greatest(m["start"], state["end"]), F.lit(0))).alias("n"),
                        F.greatest(end, state["end"]).alias("end"))

    return F.aggregate(matches, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), add, lambda s: s["n"])


def contamination_report(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Words of every document inside benchmark phrases, and the items they come from.

    Null and empty texts have no words and aren't contaminated; nor is anything
    if there are no items.  doc_id must be unique.
    """
    phrases = stored(phrases_of(items, size), "phrases")
    # At most one candidate per position and phrase of a document.
    candidates = (phrase_candidates(docs, phrases).join(phrases.select("phrase", "item_ids"), "phrase")
                  .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "phrase", "item_ids")))
                                         .alias("candidates")))
    own = F.col("words")
    matched = (docs.select("doc_id", "text").join(candidates, "doc_id", "left")
               .withColumn("words", words(F.col("text")))
               .select("doc_id", F.size(own).cast("long").alias("n_words"),
                       F.coalesce(F.filter("candidates", lambda c: F.slice(own, c["start"] + 1, F.size(c["phrase"]))
                                           == c["phrase"]),
                                  F.array().cast(candidates.schema["candidates"].dataType)).alias("matches")))
    ids = F.array_sort(F.array_distinct(F.flatten("matches.item_ids")))
    return (matched.select("doc_id", "n_words", _covered(F.col("matches")).cast("long").alias("n_hit"), ids.alias("ids"))
            .select("doc_id", "n_words", "n_hit", F.size("ids").cast("long").alias("n_items"),
                    F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))
