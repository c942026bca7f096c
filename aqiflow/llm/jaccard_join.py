"""Similarity join of documents by the Jaccard similarity of their word shingles.

Documents with equal shingle sets count as one.  The others meet through
tokens: similar sets must share one of their first few shingles in any order
common to all documents, and an order that puts widespread shingles last leaves
little else to meet by.  Similar documents are dealt into small groups, and a
token-group matrix says which groups hold a token, so a document is matched
with groups rather than with every other document.  A group's token union
bounds what any member can share with the document; only where that suffices
is the group opened and its members compared.

First every document meets its own group and the first group of each of its
tokens, and what is linked becomes one component.  Then tokens whose documents
are still in different components bring those together, so no link between
components is missed, while a family of thousands of near copies never meets
pair by pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqiflow.llm.common import mark_likely, ship_package, stored
from aqiflow.llm.components import components
from aqiflow.llm.hashing import shingles

GROUP_SIZE = 64
_MARK_BITS = 20


def _widespread(docs: DataFrame, size: int, at_least: int = 8) -> np.ndarray:
    """Marks of shingles that many documents of one partition share, a fixed 2**20 bits.

    Marks only order shingles; a wrong one costs time, not links.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << _MARK_BITS, np.int32)
        for b in batches:
            for text in b.column(0).to_pylist():
                seen[np.unique(shingles(text, size) >> np.uint64(64 - _MARK_BITS))] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(seen >= at_least + 4 * seen.mean()))], names=["mark"])

    marks = np.zeros(1 << _MARK_BITS, bool)
    marks[docs.select("text").mapInArrow(count, "mark long").distinct().toPandas().mark.to_numpy(int)] = True
    return marks


def _needed(n: int, percent: int) -> int:
    """Shingles that a set of n must share with any set similar to it."""
    return -(-n * percent // 100)


def _to_share(n: int) -> int:
    """Shingles that the first tokens of similar sets have in common, for the smaller set's size n.

    Taking so many more first tokens than needed to share one lets documents
    drop out that have only a chance phrase in common with others.
    """
    return 1 + n // 20


def shingle_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, a key of the whole set, and the first tokens, of which similar sets share some."""
    marks = np.packbits(_widespread(docs, size))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        widespread = np.unpackbits(marks).astype(bool)
        for b in batches:
            sizes, keys, firsts = [], [], []
            for text in b.column(1).to_pylist():
                s = shingles(text, size)
                last = widespread[s >> np.uint64(64 - _MARK_BITS)]
                sizes.append(len(s))
                keys.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                firsts.append(np.concatenate([s[~last], s[last]])[:len(s) - _needed(len(s), percent) + _to_share(len(s))].view(np.int64)
                              if len(s) else s.view(np.int64))
            offsets = np.concatenate(([0], np.cumsum([len(f) for f in firsts]))).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(firsts) if firsts else
                                                                          np.empty(0, np.int64)))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), tokens],
                                             names=["doc_id", "n_shingles", "set_key", "tokens"])

    return stored(docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, set_key binary, tokens array<long>"), "shingle-sets")


def _open_groups(docs: DataFrame, groups: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Edges (a, b) between similar documents: group members and the documents paired with their group.

    ``groups``: doc, gid.  ``pairs``: doc, gid of documents from elsewhere.
    Only edges that connect what isn't yet connected within a group are returned.
    Texts move, as they take less room than their shingles.
    """
    rows = groups.select("doc", "gid", F.lit(0).alias("guest")).union(pairs.select("doc", "gid", F.lit(1).alias("guest")))
    meeting = rows.groupBy("gid").count().filter("count > 1").select("gid")
    rows = stored(rows.join(meeting, "gid", "left_semi").select("gid", "guest", "doc"), "meetings")
    texts = mark_likely(docs.select(F.col("doc_id").alias("doc"), "text"), "doc", rows.select("doc"), "meets").filter("meets")
    rows = (rows.join(texts, "doc").select("gid", "guest", "doc", "text")
            .repartition("gid").sortWithinPartitions("gid", "guest", "doc"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gid, group = None, None
        for b in batches:
            edges: list[tuple[int, int]] = []
            for g, guest, doc, text in zip(*(c.to_pylist() for c in b.columns)):
                if g != gid:
                    gid, group = g, _Group(percent)
                edges += group.links(doc, shingles(text, size), bool(guest))
            yield pa.RecordBatch.from_arrays([pa.array([e[i] for e in edges], pa.int64()) for i in (0, 1)],
                                             names=["a", "b"])

    return rows.mapInArrow(compare, "a long, b long")


class _Group:
    """The members of one group, their token union, and which of them are connected."""

    def __init__(self, percent: int):
        self.percent = percent
        self.docs: list[int] = []
        self.sizes = np.empty(0, np.int64)
        self.tokens = np.empty(0, np.uint64)  # of all members, sorted, with the owner of each
        self.owners = np.empty(0, np.int64)
        self.union = self.tokens
        self.component = np.empty(0, np.int64)

    def links(self, doc: int, own: np.ndarray, guest: bool) -> list[tuple[int, int]]:
        """Edges from a document to one similar member of each component; members then join the group."""
        found = np.empty(0, np.int64)
        if self.docs:
            at = np.minimum(np.searchsorted(self.union, own), len(self.union) - 1)
            if np.count_nonzero(self.union[at] == own) >= _needed(len(own), self.percent):
                at = np.minimum(np.searchsorted(own, self.tokens), len(own) - 1)
                shared = np.bincount(self.owners[own[at] == self.tokens], minlength=len(self.docs))
                similar = 100 * shared >= self.percent * (self.sizes + len(own) - shared)
                found = np.unique(self.component[similar], return_index=True)
                found = np.column_stack([found[0], np.flatnonzero(similar)[found[1]]])
        edges = [(self.docs[i], doc) for _, i in found] if len(found) else []
        if not guest:
            joined = found[:, 0] if len(found) else found
            self.component = np.append(self.component, len(self.docs))
            self.component[np.isin(self.component, joined)] = len(self.docs)
            self.owners = np.append(self.owners, np.full(len(own), len(self.docs)))
            self.docs.append(doc)
            self.sizes = np.append(self.sizes, len(own))
            self.tokens = np.append(self.tokens, own)
            self.union = np.unique(np.append(self.union, own))
        return edges


def similar_components(docs: DataFrame, *, size: int = 4, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable over links.

    Two documents link when their sets of ``size``-word shingles, A-Z in lower
    case, have a Jaccard similarity of at least ``percent`` hundredths.  Null texts
    and texts without words have no shingles and link with nothing.  doc_id must
    be unique.  Shingles are compared by 64-bit hashes.
    """
    ship_package(docs.sparkSession)
    described = shingle_sets(docs, size, percent)
    full = described.filter("n_shingles > 0")
    classes = full.groupBy("set_key").agg(F.min("doc_id").alias("doc"))
    members = stored(full.select("doc_id", "set_key").join(classes, "set_key").select("doc_id", "doc"), "copies")

    token = Window.partitionBy("token")
    # Only documents that may be copies are looked up; the others' tokens stay where they are.
    marked = mark_likely(full, "doc_id", members.filter("doc_id <> doc").select("doc_id"), "copy")
    firsts = marked.filter("not copy").union(
        marked.filter("copy").join(members.filter("doc_id = doc").select("doc_id"), "doc_id", "left_semi"))
    postings = (firsts.select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"), F.explode("tokens").alias("token"))
                .withColumn("times", F.count(F.lit(1)).over(token)).filter("times > 1"))
    postings = stored(postings, "shared-tokens")
    # The smallest similar set has percent hundredths of the size; fewer shared tokens than with it rule out any link.
    smallest = F.ceil(F.col("n") * percent / 100)
    enough = postings.groupBy("doc", "n").count().filter(F.col("count") >= 1 + F.floor(smallest / 20)).select("doc")
    postings = postings.join(stored(enough, "candidates"), "doc", "left_semi")

    # A document's group: others with the same most widespread token, dealt into parts of about GROUP_SIZE.
    postings = stored(postings, "candidate-tokens")
    widest = postings.groupBy("doc").agg(F.max_by("token", F.struct("times", "token")).alias("widest"))
    parts = widest.groupBy("widest").agg(F.ceil(F.count(F.lit(1)) / GROUP_SIZE).alias("parts"))
    groups = stored(widest.join(parts, "widest").select(
        "doc", F.xxhash64("widest", F.pmod(F.xxhash64("doc"), "parts")).alias("gid")), "groups")
    matrix = stored(postings.drop("times").join(groups, "doc"), "token-groups")

    # Of these meetings, only those that many tokens call for are worth moving whole texts; the second round sees to the rest.
    first = matrix.select("doc", "n", "gid", F.min("gid").over(token).alias("other")).filter("gid <> other")
    pairs = stored(first.groupBy("doc", "n", F.col("other").alias("gid")).count()
                   .filter(F.col("count") >= 1 + F.floor(smallest / 20)).select("doc", "gid"), "first-pairs")
    links = stored(_open_groups(docs, groups, pairs, size, percent), "links")
    found = components(links)

    # Tokens whose documents are all connected have nothing more to tell.
    matrix = (matrix.join(found.withColumnRenamed("node", "doc"), "doc", "left")
              .withColumn("component", F.coalesce("component", "doc"))
              .withColumns({"low": F.min("component").over(token), "high": F.max("component").over(token),
                            "spread": F.count(F.lit(1)).over(token)})
              .filter("low <> high").drop("low", "high"))
    # Similar documents still share as many of these tokens as before. Without so many less one of each document's
    # most widespread tokens, in an order common to all, both keep the rarest that they share.
    rarest = Window.partitionBy("doc").orderBy("spread", "token")
    matrix = (matrix.select("*", F.row_number().over(rarest).alias("at"), F.count(F.lit(1)).over(Window.partitionBy("doc")).alias("of"))
              .filter(F.col("at") <= F.col("of") - F.floor(smallest / 20)).drop("spread", "at", "of"))
    matrix = stored(matrix, "open-tokens")
    hosts = matrix.groupBy("token", F.col("gid").alias("host")).agg(
        F.min("n").alias("least"), F.max("n").alias("most"), F.min("component").alias("low"), F.max("component").alias("high"))
    # Tokens held by the same groups lead to the same places, so each set of groups is looked up once, by its hash.
    # Sets whose hashes are equal by chance would only add pairs to compare.
    kinds = hosts.groupBy("token").agg(F.bit_xor(F.xxhash64("host")).alias("kind"))
    # Of two documents in different components at least one is outside a token's largest.
    largest = (matrix.groupBy("token", "component").count()
               .groupBy("token").agg(F.max_by("component", F.struct("count", "component")).alias("largest")))
    guests = (matrix.join(largest, "token").filter("component <> largest").join(kinds, "token")
              .select("kind", "doc", "n", "gid", "component").distinct())
    hosts = (hosts.join(kinds, "token").groupBy("kind", "host")
             .agg(F.min("least").alias("least"), F.max("most").alias("most"), F.min("low").alias("low"), F.max("high").alias("high")))
    more = (guests.join(hosts, "kind")
            .filter(((F.col("low") != F.col("component")) | (F.col("high") != F.col("component"))) & (F.col("gid") != F.col("host"))
                    & (100 * F.col("most") >= percent * F.col("n")) & (percent * F.col("least") <= 100 * F.col("n")))
            .select("doc", F.col("host").alias("gid")).distinct().join(pairs, ["doc", "gid"], "left_anti"))
    more = stored(more, "more-pairs")
    if not more.isEmpty():
        hosts = groups.join(more.select("gid").distinct(), "gid", "left_semi")
        late = stored(_open_groups(docs, hosts, more, size, percent), "late-links")
        found = components(late.union(found.select(F.col("component").alias("a"), F.col("node").alias("b"))))

    linked = (members.join(found.withColumnRenamed("node", "doc"), "doc", "left")
              .select("doc_id", F.coalesce("component", "doc").alias("component_id")))
    return (described.select("doc_id", "n_shingles").join(linked, "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id")))
