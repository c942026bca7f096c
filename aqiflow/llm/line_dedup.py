"""Removes passages that occur more than once in a corpus, wherever in a line they start or end.

Rolling hashes over neighbouring words choose places to look from: the smallest
hash of every stretch of 32 words.  The choice depends on the words around a place
only, so every copy of a passage has the same places, wherever it stands.  Where
the words from a place on also stand earlier in the corpus, both texts are compared
in both directions, word by word, to the edges of what they share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqiflow.llm.common import free_name, mark_likely, stored


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def spaced_words(text: Column) -> Column:
    """A text's words in order, each with the space or line end after it; together they are the text."""
    return F.split(text, r"(?<=[ \n])")


def _smallest_places(words: Column, window: int) -> Column:
    """Index of the smallest hash of two neighbouring words in every stretch of ``window`` words, a power of two."""
    # The index fills the lower half, so that a minimum names its place.
    least = F.transform(words, lambda w, i: F.shiftleft(F.hash(w, F.get(words, i + 1)).cast("long"), 32) + i)
    for k in range(window.bit_length() - 1):
        least = _let(least, lambda x: F.zip_with(x, F.slice(x, (1 << k) + 1, F.size(x)), lambda a, b: F.least(a, b)))
    return F.transform(F.array_distinct(least), lambda x: x.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int"))


def _keys(text: Column, min_words: int, min_chars: int) -> Column:
    """Places in a text with a hash of what follows: 18 words of 50 at chosen places, ``min_chars`` characters at line starts."""
    window = 1 << max(0, (min_words * 2 // 3).bit_length() - 1)
    follow = max(1, min_words - window)

    def of(words: Column) -> Column:
        chosen = F.filter(_smallest_places(words, window), lambda at: at + follow <= F.size(words))
        starts = F.concat(F.array(F.lit(0)), F.array_compact(F.transform(words, lambda w, i: F.when(w.endswith("\n"), i + 1))))
        lines = F.transform(starts, lambda at: F.struct(at.alias("at"), F.substring(
            F.array_join(F.slice(words, at + 1, min_chars), ""), 1, min_chars).alias("line")))
        return F.concat(
            F.transform(chosen, lambda at: F.struct(at.alias("at"), F.xxhash64(
                F.slice(words, at + 1, follow)).alias("key"))),
            F.transform(F.filter(lines, lambda s: F.length(s["line"]) == min_chars), lambda s: F.struct(
                s["at"].alias("at"), F.xxhash64(s["line"]).alias("key"))))

    return _let(spaced_words(text), of)


def _shared(a: Column, i: Column, b: Column, j: Column, step: int) -> Column:
    """How many elements are equal from ``a[i]`` and ``b[j]`` on, or before them if ``step`` is -1."""
    def add(n: Column, more: Column) -> Column:
        if step > 0:
            inside = (i + n + more <= F.size(a)) & (j + n + more <= F.size(b))
            x, y = i + n + 1, j + n + 1
        else:
            inside = (n + more <= i) & (n + more <= j)
            x, y = i - n - more + 1, j - n - more + 1
        return F.when((more <= n + 1) & inside, F.when(F.slice(a, x, more) == F.slice(b, y, more), n + more).otherwise(n)).otherwise(n)

    # Steps double while all is equal, then halve to the exact length, so the work depends on that length alone.
    return F.aggregate(F.array(*[F.lit(1 << k) for k in [*range(30), *range(29, -1, -1)]]), F.lit(0), add)


def _worth_removing(text: Column, min_words: int, min_lines: int, min_chars: int) -> Column:
    """Whether a passage, with the line end after it, has enough words, or enough lines and characters."""
    return _let(text, lambda t: (F.size(F.split(F.trim(F.translate(t, "\n", " ")), " +")) >= min_words)
                | ((F.length(t) - F.length(F.replace(t, F.lit("\n"), F.lit(""))) >= min_lines) & (F.length(t) > min_chars)))


def _passages(a: Column, b: Column, places: Column, min_words: int, min_lines: int, min_chars: int) -> Column:
    """Passages of ``a``, in characters, that ``b`` shares around the given words."""
    def bare(word: Column) -> Column:
        return F.rtrim(F.coalesce(word, F.lit("")), F.lit(" \n"))

    def long_enough(r: Column) -> Column:
        # A line may end right after the passage, also by the end of the text.
        words = F.slice(a, r["from"] + 1, r["upto"] - r["from"] + F.when(r["rest"] > 0, 1).otherwise(0))
        text = F.concat(F.array_join(words, ""), F.when(r["upto"] + 1 >= F.size(a), "\n").otherwise(""))
        return _worth_removing(text, min_words, min_lines, min_chars)

    def add(found: Column, p: Column) -> Column:
        last = F.get(found, F.size(found) - 1)
        shift = p["at"] - p["first_at"]
        # A passage that reaches beyond the last one also has places just before its end, so only those are compared anew.
        known = F.coalesce(p["at"] + F.when(last["shift"] == shift, 0).otherwise(min_words) < last["upto"], F.lit(False))
        run = F.struct((p["at"] - _shared(a, p["at"], b, p["first_at"], -1)).alias("from"),
                       (p["at"] + _shared(a, p["at"], b, p["first_at"], 1)).alias("upto"))

        def passage(r: Column) -> Column:
            # The last word may have another space after it, or none.
            word = bare(F.get(a, r["upto"]))
            rest = F.when(word == bare(F.get(b, r["upto"] - shift)), F.length(word)).otherwise(0)
            return F.struct(r["from"].alias("from"), r["upto"].alias("upto"), rest.alias("rest"), shift.alias("shift"))

        return F.when(known, found).otherwise(F.concat(found, F.filter(F.array(_let(run, passage)), long_enough)))

    def length(n: Column) -> Column:
        return F.length(F.array_join(F.slice(a, 1, n), ""))

    found = F.aggregate(places, F.array().cast("array<struct<from:int,upto:int,rest:int,shift:int>>"), add)
    return F.transform(found, lambda r: F.struct(length(r["from"]).alias("start"), (length(r["upto"]) + r["rest"]).alias("end")))


def _found(text: Column, first_text: Column, places: Column, same: Column, min_words: int, min_lines: int, min_chars: int) -> Column:
    """Passages of ``text``, in characters, that an earlier text or, if ``same``, an earlier part of it holds."""
    limits = min_words, min_lines, min_chars
    # An exact copy shares all its words, so it needn't be cut into them.
    whole = F.array(F.struct(F.lit(0).alias("start"), F.length(text).alias("end")))
    cut = F.struct(spaced_words(text).alias("a"), spaced_words(first_text).alias("b"))
    return (F.when(~same & (text == first_text), F.filter(whole, lambda _: _worth_removing(F.concat(text, F.lit("\n")), *limits)))
            .otherwise(_let(cut, lambda c: _passages(c["a"], c["b"], places, *limits))))


def _merged(stretches: Column) -> Column:
    """Overlapping and touching stretches as one, in order."""
    def add(done: Column, s: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        return (F.when(F.coalesce(s["start"] <= last["end"], F.lit(False)),
                       F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))
                .otherwise(F.concat(done, F.array(s))))

    return F.aggregate(F.array_sort(stretches), F.array().cast("array<struct<start:int,end:int>>"), add)


def _without(text: Column, gone: Column) -> Column:
    """The text without separate stretches, given in order."""
    def between(stretch: Column, i: Column) -> Column:
        before = F.coalesce(F.get(gone, i - 1)["end"], F.lit(0))
        return F.substr(text, before + 1, stretch["start"] - before)

    end = F.length(text)
    return F.array_join(F.transform(F.concat(gone, F.array(F.struct(end.alias("start"), end.alias("end")))), between), "")


def remove_repeated_passages(docs: DataFrame, *, min_words: int = 50, min_lines: int = 2, min_chars: int = 40) -> DataFrame:
    """All columns of ``docs``, the text without repeated passages, and ``removed_chunks``, their number.

    A column of that name is replaced.

    A passage has at least ``min_words`` words, or ``min_lines`` whole lines and
    ``min_chars`` characters.  The first by doc_id and position is the one kept.
    Null texts stay null; a text of nothing but repeats becomes empty.  doc_id must
    be unique.
    """
    texts = docs.select("doc_id", "text").filter("text is not null")
    keys = stored(texts.select("doc_id", F.inline(_keys(F.col("text"), min_words, min_chars))), "passage-keys")
    repeated = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_id")).filter("n > 1").drop("n")
    hits = stored(keys.join(repeated, "key"), "repeated-keys")
    first = hits.filter("doc_id = first_id").groupBy("key").agg(F.min("at").alias("first_at"))
    pairs = stored(hits.join(first, "key").filter("doc_id <> first_id or at <> first_at").groupBy("doc_id", "first_id")
                   .agg(F.array_sort(F.collect_list(F.struct("at", "first_at"))).alias("places")), "passage-pairs")
    # Only texts of pairs move. Both are cut again after the joins, which then move plain texts.
    later = mark_likely(texts, "doc_id", pairs.select("doc_id"), "paired").filter("paired").drop("paired")
    earlier = (mark_likely(texts, "doc_id", pairs.select("first_id"), "paired").filter("paired").drop("paired")
               .withColumnsRenamed({"doc_id": "first_id", "text": "first_text"}))
    compared = (pairs.join(earlier, "first_id").join(later, "doc_id")
                .select("doc_id", _found(F.col("text"), F.col("first_text"), F.col("places"), F.col("doc_id") == F.col("first_id"),
                                         min_words, min_lines, min_chars).alias("found")))
    gone = (compared.groupBy("doc_id").agg(_merged(F.flatten(F.collect_list("found"))).alias("gone")).filter(F.size("gone") > 0))
    found, touched = free_name(docs, "gone"), free_name(docs, "touched")
    gone = stored(gone.withColumnRenamed("gone", found), "repeated-passages")
    marked = mark_likely(docs, "doc_id", gone.select("doc_id"), touched)
    cleaned = marked.filter(F.col(touched)).join(gone, "doc_id", "left").select(*[
        F.when(F.col(found).isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col(found))).alias("text")
        if c == "text" else F.col(c) for c in docs.columns if c != "removed_chunks"],
        F.coalesce(F.size(found), F.lit(0)).alias("removed_chunks"))
    whole = marked.filter(~F.col(touched)).select(
        *[c for c in docs.columns if c != "removed_chunks"], F.lit(0).alias("removed_chunks"))
    return cleaned.union(whole)
