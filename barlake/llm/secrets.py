"""Secret scans with DataFrame functions only.

Three known kinds are found by pattern: assigned passwords and tokens, access
key ids and long hexadecimal strings. Beyond these, any long run of key
characters is a candidate: a window slides over it, the Shannon entropy of the
window is kept up to date from the counts of the one character that enters and
the one that leaves, and the run is reported when some window is as random as
its character class can be expected to be. An allow list suppresses runs that
look random but are public, such as UUIDs and file names.

Spans count characters (code points) from 0, the end exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.tables import adding, read_table

KINDS = ("assign", "access", "hex", "entropy")
#: A whole match is taken first; those that fail the second pattern are dropped.
#: So a short value still hides what it covers.
ASSIGNED = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
    r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}$""",
)
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
LONG_HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

#: Characters in a window, and the bits of entropy from which a window of a
#: class counts as random: digits and a-f, or letters of both cases and digits.
WINDOW = 20
MIN_BITS = {"hex": 3.0, "mixed": 3.6}
#: Runs that are random looking but no secrets.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUID
    r"^[0-9+/_-]+$",  # phone numbers, dates, rules of dashes
    r"^[A-Za-z+/_-]+$",  # words, paths and identifiers without digits
    # Plain words and short numbers joined by / - _ +, as in dated paths and file names: no
    # part mixes letters and digits (but v2), changes case within a word or has nine digits.
    r"^(?!.*([a-z][A-Z]|[A-Z]{2}[a-z]|[A-Za-uw-z][0-9]|[A-Za-z]v[0-9]|[0-9][A-Za-z]|[0-9]{9}))",
    r"(?i)example|sample|dummy|placeholder|x{6}|1234567890",
)

#: Matches are worked through in blocks of this many, so that a text full of them
#: costs about n * sqrt(n) at worst, not n * n.
BLOCK = 256


def running(values: Column, combine, start: int) -> Column:
    """For each element of an array of integers, it and all before it, combined from ``start`` on."""
    totals = lambda xs: F.aggregate(
        xs,
        F.array().cast("array<int>"),
        lambda done, x: F.concat(done, F.array(combine(F.coalesce(F.element_at(done, F.when(F.size(done) > 0, -1)), F.lit(start)), x))),
    )
    starts = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int"))
    blocks = F.transform(starts, lambda b: totals(F.slice(values, b * BLOCK + 1, BLOCK)))
    before = totals(F.concat(F.array(F.lit(start)), F.transform(blocks, lambda b: F.element_at(b, -1))))
    joined = F.zip_with(F.slice(before, 1, F.size(blocks)), blocks, lambda so_far, b: F.transform(b, lambda x: combine(so_far, x)))
    return F.when(F.size(values) > 0, F.flatten(joined)).otherwise(F.array().cast("array<int>"))


def spans_of(text: Column, pattern: str, kind: int, keep=None) -> Column:
    """Array of (start, end, kind) of the leftmost non-overlapping matches, those
    that ``keep`` accepts if given."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    lengths = F.transform(found, F.length)
    ends = running(F.zip_with(F.slice(between, 1, F.size(found)), lengths, lambda a, b: a + b), lambda a, b: a + b, 0)
    spans = F.zip_with(
        found, ends,
        lambda m, end: F.struct((end - F.length(m)).alias("start"), end.alias("end"), F.lit(kind).alias("kind"), m.alias("match")),
    )
    if keep is not None:
        spans = F.filter(spans, lambda s: keep(s["match"]))
    spans = F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"]))
    none = F.array().cast("array<struct<start:int,end:int,kind:int>>")
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(none)


def is_random(run: Column, window: int = WINDOW) -> Column:
    """True if some window of ``run`` reaches the entropy of its character class.

    With c(x) the count of x in the window of w characters, the entropy is
    log2(w) - sum(c log2 c) / w. The state of the fold is the counts by
    character and that sum; each step changes one or two counts."""
    chars = F.split(run, "")
    weight = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))
    count = lambda counts, c: F.length(counts) - F.length(F.replace(counts, c, F.lit("")))

    def step(state: Column, i: Column) -> Column:
        # The window is a string of its characters in order; the counts that
        # change are those of the character that leaves and the one that enters.
        full = F.length(state["held"]) >= window
        leaving = F.substring(state["held"], 1, 1)
        n_out = F.when(full, count(state["held"], leaving)).otherwise(0)
        rest = F.when(full, F.substring(state["held"], 2, window)).otherwise(state["held"])
        entering = F.get(chars, i)
        n_in = count(rest, entering)
        total = state["total"] - weight(n_out) + weight(n_out - 1) - weight(n_in) + weight(n_in + 1)
        held = F.concat(rest, entering)
        least = F.when(F.length(held) >= window, F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(held.alias("held"), total.alias("total"), least.alias("least"))

    start = F.struct(F.lit("").alias("held"), F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"))
    bits = F.aggregate(
        F.sequence(F.lit(0), F.length(run) - 1), start, step, lambda s: F.lit(math.log2(window)) - s["least"] / window
    )
    is_hex = F.regexp_like(run, F.lit("^([0-9a-f]+|[0-9A-F]+)$"))
    return bits >= F.when(is_hex, MIN_BITS["hex"]).otherwise(MIN_BITS["mixed"])


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``: the spans (start, end, kind) found in each row's text,
    ordered by start, then by the order of ``KINDS``; ``kind`` is an index into it.

    A NULL or empty text has none. An entropy span that lies within a span of
    another kind is left out. Repeated rows give the same spans; a column of the
    same name is replaced."""
    docs = adding(docs, "secrets")
    whole = F.coalesce(docs[text], F.lit(""))
    allowed = lambda run: F.exists(F.array(*map(F.lit, ALLOWED)), lambda p: F.regexp_like(run, p))
    base = docs.withColumn(
        "secrets",
        F.concat(
            spans_of(whole, ASSIGNED[0], 0, lambda m: F.regexp_like(m, F.lit(ASSIGNED[1]))),
            spans_of(whole, ACCESS_KEY, 1),
            spans_of(whole, LONG_HEX, 2),
        ),
    ).withColumn("__runs", spans_of(whole, CANDIDATE, 3, lambda m: ~allowed(m) & is_random(m)))
    new = F.filter(
        "__runs", lambda r: ~F.exists("secrets", lambda s: (s["start"] <= r["start"]) & (s["end"] >= r["end"]))
    )
    by_start = lambda a, b: (
        F.when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(F.signum(a["kind"] - b["kind"])).cast("int")
    )
    return base.withColumn("secrets", F.array_sort(F.concat("secrets", new), by_start)).drop("__runs")


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    name = lambda kind: F.element_at(F.array(*map(F.lit, KINDS)), kind + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s["kind"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Put ``mark`` in place of every stretch of text that its ``secrets`` cover."""
    # How far the spans up to each one reach; a span that starts beyond opens a new stretch.
    reach = running(F.transform("secrets", lambda s: s["end"]), F.greatest, -1)
    before = F.slice(F.concat(F.array(F.lit(-1)), reach), 1, F.size(reach))
    kept = F.zip_with("secrets", before, lambda s, end: F.struct(F.greatest(end, F.lit(0)).alias("from"), s["start"].alias("to"), (s["start"] > end).alias("opens")))
    kept = F.concat(F.filter(kept, lambda k: k["opens"]), F.array(F.struct(F.element_at(reach, -1).alias("from"), F.length(text).alias("to"), F.lit(True).alias("opens"))))
    cut = lambda whole, start, end: F.substring(whole, start + 1, end - start)

    def pieces_of(block: Column) -> Column:
        # A block's part of the text is cut out once, so that no piece is looked for from the text's start.
        first = F.element_at(block, 1)["from"]
        part = F.array(cut(F.col(text), first, F.element_at(block, -1)["to"]))
        return F.flatten(F.transform(part, lambda p: F.transform(block, lambda k: cut(p, k["from"] - first, k["to"] - first))))

    blocks = F.transform(F.array(kept), lambda all_kept: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_kept) - 1) / BLOCK).cast("int")), lambda b: F.slice(all_kept, b * BLOCK + 1, BLOCK)
    ))
    pieces = F.flatten(F.transform(F.flatten(blocks), pieces_of))
    return docs.withColumn(text, F.when(F.size("secrets") > 0, F.array_join(pieces, mark)).otherwise(F.col(text)))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by kind, the spans and a digest of the known kinds."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    of_kind = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long")
    known = span_text(F.filter("secrets", lambda s: s["kind"] < 3))
    return found.select(
        "doc_id",
        of_kind(0).alias("n_assign"),
        of_kind(1).alias("n_access"),
        of_kind(2).alias("n_hex"),
        F.sha2(known, 256).alias("base_sha256"),
        span_text(F.col("secrets")).alias("spans"),
        of_kind(3).alias("n_entropy"),
    )
