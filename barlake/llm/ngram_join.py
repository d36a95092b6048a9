"""Joining documents whose sets of word n-grams are nearly the same.

Two documents link when their sets reach a Jaccard similarity. A set whose
n-grams are ordered rarest first shares one of its first few with every set
that it can link to, so only those prefixes are joined. What is joined is
filtered by size, by the positions of the shared n-gram and by a lower bound of
the n-grams that only one of the sets has, and each remaining pair is compared once.

Large sets are cut into parts by the hashes of their n-grams. Two similar sets
have a part in which they are as similar, so parts are joined in place of sets.
The lower bound tells unlike parts apart at any length of the texts, where one
for whole sets would let all pairs of long texts pass.

Equal sets are one node from the start. Within a group of near copies, members
are first compared with the group's smallest node, then with others of its
largest component; only nodes that are still in different components are then
compared in full. So a group of n copies costs about n comparisons, and no link
between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.components import link_components
from barlake.llm.tables import discard, read_table, stored, whole_if_few, with_ids
from barlake.llm.words import hash_words, mix, shingles, slices

#: Cells of the table of n-gram frequencies, which every executor gets whole.
#: Its size is fixed. n-grams that share a cell are taken as equally frequent;
#: any order gives the right result, rare first gives the fewest candidates.
CELLS = 1 << 18
#: Bits of a set's marks: each says whether an odd number of n-grams fell on it. Two
#: sets differ in at least as many n-grams as their marks differ in bits.
MARKS = 512
#: The most n-grams in one part, on average. The marks of much larger ones tell little.
PART = 800


def _cell(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams >> np.uint64(64 - 18)).astype(np.int64)


def ngram_frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """How many n-grams of all ``texts`` fall into each cell."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, dtype=np.int64)
        for batch in batches:
            for _, part in slices(batch.column("text")):
                total += np.bincount(_cell(shingles(hash_words(part, fold_case=True), size)[0]), minlength=CELLS)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(total[cells], pa.int64())], names=["cell", "n"])

    counts = texts.mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(CELLS, dtype=np.int64)
    table[counts["cell"]] = counts["n"]
    return table


def part_counts(n: int, percent: int) -> list[int]:
    """Into how many parts a set of ``n`` n-grams is cut: as many as any similar set
    of its size or smaller, so that two similar sets have one of these numbers in common."""
    counts, smallest = [], -(-percent * n // 100)
    count = 1
    while not counts or n > PART * counts[-1]:
        if smallest <= PART * count:
            counts.append(count)
        count *= 4
    return counts


def set_parts(rare_first: np.ndarray, percent: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Each part of a set: its number, its size, its prefix and its marks. In the
    prefixes, the n-grams of sets cut into different numbers of parts differ."""
    for count in part_counts(len(rare_first), percent):
        which = ((rare_first >> np.uint64(20)) % np.uint64(count)).astype(np.int64)
        cuts = np.cumsum(np.bincount(which, minlength=count))[:-1]
        for k, own in enumerate(np.split(rare_first[np.argsort(which, kind="stable")], cuts)):
            n = len(own)
            if n:
                odd = np.bincount((own % np.uint64(MARKS)).astype(np.int64), minlength=MARKS) % 2
                prefix = mix(own[: n + (-percent * n // 100) + 1] + np.uint64(count))
                yield count + k, n, prefix.view(np.int64), np.packbits(odd.astype(bool)).view(np.int64)


def ngram_sets(docs: DataFrame, size: int, percent: int, frequencies) -> DataFrame:
    """For each row doc_id, ``n`` (size of its set), a 128-bit hash of the set and
    its ``parts``, each with its ``prefix`` and its ``marks``."""
    part = pa.struct([("part", pa.int64()), ("n", pa.int64()), ("prefix", pa.list_(pa.int64())), ("marks", pa.list_(pa.int64()))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = frequencies.value
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                ngrams, offsets = shingles(hash_words(texts, fold_case=True), size)
                rows, parts, ends = [], [], [0]
                for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                    own = np.unique(ngrams[a:b])
                    rows.append((len(own), own.sum(), mix(own).sum()))
                    if len(own):
                        parts.extend(set_parts(own[np.argsort(frequency[_cell(own)], kind="stable")], percent))
                    ends.append(len(parts))
                n, one, two = zip(*rows, strict=True)
                columns = zip(*parts, strict=True) if parts else [[]] * len(part)
                flat = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, part, strict=True)], fields=list(part))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(texts)),
                        pa.array(n, pa.int64()),
                        pa.array(np.array(one, np.uint64).view(np.int64)),
                        pa.array(np.array(two, np.uint64).view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat),
                    ],
                    names=["doc_id", "n", "set_1", "set_2", "parts"],
                )

    schema = "doc_id long, n long, set_1 long, set_2 long, parts array<struct<part:long,n:long,prefix:array<long>,marks:array<long>>>"
    return docs.select("doc_id", "text").mapInArrow(describe, schema)


def reaches(overlap: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    """Whether sets of these sizes with this overlap are similar enough."""
    return 100 * overlap >= percent * (n_a + n_b - overlap)


def can_link(a: str, b: str, percent: int) -> Column:
    """Length and positional filter for two members that share an n-gram: before it
    they share no more than the shorter prefix, after it no more than the shorter rest."""
    c = lambda side, name: F.col(f"{side}.{name}")
    most = F.least(c(a, "at"), c(b, "at")) + 1 + F.least(c(a, "n") - c(a, "at"), c(b, "n") - c(b, "at")) - 1
    return reaches(most, c(a, "n"), c(b, "n"), percent)


def may_agree(n_a: Column, marks_a: Column, n_b: Column, marks_b: Column, percent: int) -> Column:
    """Suffix filter: with d n-grams in only one of two sets, they share (n_a + n_b - d) / 2."""
    apart = sum(F.bit_count(marks_a[i].bitwiseXOR(marks_b[i])) for i in range(MARKS // 64))
    return (100 - percent) * (n_a + n_b) >= (100 + percent) * apart


def similar_texts(a: Column, b: Column, size: int, percent: int) -> Column:
    """Compare the n-gram sets of two texts."""

    @F.arrow_udf("boolean")
    def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in batches:
            verdicts = []
            for first, part in slices(left):
                x, x_at = shingles(hash_words(part, fold_case=True), size)
                for k in range(len(part)):
                    if k == 0 or right[first + k].as_py() != right[first + k - 1].as_py():
                        y = np.unique(shingles(hash_words(right.slice(first + k, 1), fold_case=True), size)[0])
                    own = np.unique(x[x_at[k] : x_at[k + 1]])
                    both = len(np.intersect1d(own, y, assume_unique=True))
                    verdicts.append(100 * both >= percent * (len(own) + len(y) - both))
            yield pa.array(verdicts, pa.bool_())

    return compare(a, b)


def verified(
    pairs: DataFrame, marks: DataFrame, docs: DataFrame, size: int, percent: int, label: str
) -> tuple[DataFrame, DataFrame]:
    """Those different (a, b) of node ids whose marks may agree in the part of one of
    the ``pairs``, and those of them whose texts link, as ``src`` and ``dst``."""
    near = (
        pairs.join(marks.toDF("a", "part", "n_a", "marks_a"), ["a", "part"]).join(marks.toDF("b", "part", "n_b", "marks_b"), ["b", "part"])
        .filter(may_agree(F.col("n_a"), F.col("marks_a"), F.col("n_b"), F.col("marks_b"), percent))
        .select("a", "b").distinct()
    )
    compared = stored(near, f"{label}-pairs")
    ends = compared.select(F.col("a").alias("doc_id")).union(compared.select("b")).distinct()
    texts = stored(with_ids(docs.select("doc_id", "text"), ends), f"{label}-texts")
    both = compared.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    alike = both.filter(similar_texts(F.col("text_a"), F.col("text_b"), size, percent))
    links = stored(alike.select(F.col("a").alias("src"), F.col("b").alias("dst")), f"{label}-links")
    discard(texts)
    return compared, links


def still_apart(members: DataFrame, links: DataFrame) -> DataFrame:
    """The members of n-grams whose nodes the links leave in several components,
    each with its ``component``."""
    placed = (
        members.select("ngram", "member", F.col("member.node").alias("node")).join(link_components(links), "node", "left")
        .select("ngram", "member", F.coalesce("component", "node").alias("component"))
    )
    several = placed.groupBy("ngram").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    return stored(placed.join(several, "ngram", "left_semi").select("ngram", "member", "component"), "ngram-apart")


def pairs_of(joined: DataFrame, x: str, y: str, percent: int) -> DataFrame:
    """Different pairs (a, b), a > b, of the members in columns ``x`` and ``y`` that may
    link, with the ``part`` in which they share an n-gram."""
    nodes = F.col(f"{x}.node"), F.col(f"{y}.node")
    possible = joined.filter((nodes[0] != nodes[1]) & can_link(x, y, percent))
    return possible.select(F.greatest(*nodes).alias("a"), F.least(*nodes).alias("b"), F.col(f"{x}.part").alias("part")).distinct()


def join_similar(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group the rows of ``docs`` by links between similar texts.

    Words are taken in lower case (A-Z only). A text with fewer than ``size``
    words has them all as its only n-gram; NULL, empty and blank texts have none
    and link with nothing. Rows that share an id are one document, which has the
    links of each of its texts; rows without an id are grouped with nothing.
    Returns for every row doc_id, ``n_shingles`` and ``component_id``, the
    smallest id that links lead to."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    frequencies = docs.sparkSession.sparkContext.broadcast(ngram_frequencies(docs.select("text"), size))
    sets = stored(ngram_sets(docs, size, percent, frequencies), "ngram-sets")
    ids = stored(sets.select("doc_id", "n", "set_1", "set_2"), "ngram-ids")
    filled = "n > 0 and doc_id is not null"
    classes = stored(ids.filter(filled).groupBy("set_1", "set_2").agg(F.min("doc_id").alias("node")), "ngram-classes")
    # Few rows repeat a set, so that these are sent to where the sets are, not the sets shuffled.
    row = ["doc_id", "set_1", "set_2"]
    copies = stored(ids.filter(filled).join(classes, ["set_1", "set_2"]).filter("doc_id <> node").select(*row).distinct(), "ngram-copies")
    first = sets.filter(filled).join(whole_if_few(copies), row, "left_anti").select(F.col("doc_id").alias("node"), F.explode("parts").alias("p"))
    nodes = stored(first.select("node", "p.*"), "ngram-nodes")
    discard(sets, copies)
    marks = stored(nodes.select("node", "part", "n", "marks"), "ngram-marks")

    # n-grams in the prefixes of two nodes or more, each with its smallest node. Both sides
    # of the join read the one shuffle of all prefixes.
    rows = nodes.select("node", "part", "n", F.posexplode("prefix").alias("at", "ngram")).repartition("ngram")
    member = F.struct("node", "part", "n", "at")
    held = F.min(member).alias("lead"), F.max("node").alias("last"), F.count(F.lit(1)).alias("held")
    shared = rows.groupBy("ngram").agg(*held).filter("lead.node < last").drop("last")
    members = stored(rows.join(shared, "ngram").select("ngram", "lead", "held", member.alias("member")), "ngram-members")
    discard(nodes)

    tried, links = verified(pairs_of(members, "member", "lead", percent), marks, docs, size, percent, "ngram-lead")

    # Those that this leaves apart meet a member of the n-gram's largest component,
    # another one for each n-gram that they share with it. The only pair of an
    # n-gram with two members has been compared.
    apart = still_apart(members.filter("held > 2"), links)
    discard(members)
    picked = F.min_by("member", F.xxhash64("ngram", "member.node")).alias("other")
    sizes = apart.groupBy("ngram", "component").agg(F.count(F.lit(1)).alias("held"), picked)
    largest = sizes.groupBy("ngram").agg(F.max_by(F.struct("component", "other"), F.struct("held", "component")).alias("top"))
    outside = apart.join(largest, "ngram").filter("component != top.component").select("member", "top.other")
    more = pairs_of(outside, "member", "other", percent).join(tried, ["a", "b"], "left_anti")
    more_tried, more_links = verified(more, marks, docs, size, percent, "ngram-largest")
    tried, links = tried.union(more_tried), links.union(more_links)

    # What is in different components even now is compared in full.
    left = still_apart(apart, links)
    discard(apart)
    marked = left.withColumns({"node": F.col("member.node"), "part": F.col("member.part")}).join(marks.drop("n"), ["node", "part"])
    x, y = (
        marked.select("ngram", F.col("member").alias(s), F.col("component").alias(f"{s}_in"), F.col("marks").alias(f"{s}_marks"))
        for s in "xy"
    )
    possible = may_agree(F.col("x.n"), F.col("x_marks"), F.col("y.n"), F.col("y_marks"), percent)
    rest = pairs_of(x.join(y, "ngram").filter("x.node > y.node and x_in != y_in").filter(possible), "x", "y", percent)
    _, last_links = verified(rest.join(tried, ["a", "b"], "left_anti"), marks, docs, size, percent, "ngram-rest")
    links = links.union(last_links)
    discard(left, marks)

    groups = classes.join(link_components(links), "node", "left").select(
        "set_1", "set_2", F.coalesce("component", "node").alias("component")
    )
    return ids.join(groups, ["set_1", "set_2"], "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return join_similar(read_table(spark, root, "documents"), size=4, percent=85)
