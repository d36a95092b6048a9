"""URL filter: host rules first, then weighted terms found with Aho-Corasick.

An address is blocked when it holds one strict term, or several different soft
terms, be it in the host, the path, the query string or the fragment. Terms count only where they stand as words of their own:
``sex`` matches ``/sex-shop`` but not ``essex``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.tables import adding, read_table

#: One of these blocks an address: English, then German, French, Spanish and Italian terms
#: that hardly stand in any harmless address.
STRICT_TERMS = (
    "adultx", "bestiality", "camgirls", "casino", "hentai", "milf", "nsfw", "porn", "porno", "pornhub", "sexcam",
    "viagra", "warez", "xvideos", "xxx",
    "pornos", "sexkontakte", "spielautomaten",
    "pornographique", "sexcams",
    "pornografia", "tragaperras",
    "scommesse",
)
#: Several different ones of these block an address. Each has harmless uses as well.
SOFT_TERMS = (
    "ads", "adult", "babes", "bet", "bets", "betting", "bonus", "cheap", "cialis", "crack", "dating", "drugs", "escort",
    "escorts", "farm", "free", "gamble", "gambling", "girls", "hookup", "hot", "jackpot", "keygen", "loan", "loans",
    "lottery", "malware", "nude", "nudes", "payday", "pharmacy", "phishing", "pill", "pills", "poker", "replica", "sex",
    "sexy", "slots", "spam", "torrent", "track", "tracker", "win",
    "gratis", "kredit", "nackt", "wetten",
    "gratuit", "nue", "paris-sportifs", "sexe",
    "apuestas", "desnudas", "sexo",
    "nuda", "sesso",
)
#: Terms that a vocabulary may hold; the automaton over them is built in every Python worker.
MAX_TERMS = 1_000_000


@dataclass(frozen=True)
class Rule:
    """Allows or blocks ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


HOST_RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


@lru_cache(maxsize=4)
def automaton(strict: tuple[str, ...], soft: tuple[str, ...]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term, (term, False))
    for term in strict:
        found.add_word(term, (term, True))
    found.make_automaton()
    return found


def term_hits(address: str, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """Numbers of different strict and soft terms that stand in ``address``
    between characters that are neither letters nor digits."""
    hits: tuple[set, set] = (set(), set())
    for last, (term, is_strict) in automaton(strict, soft).iter(address):
        first = last - len(term) + 1
        if (first == 0 or not address[first - 1].isalnum()) and not address[last + 1 : last + 2].isalnum():
            hits[is_strict].add(term)
    return len(hits[1]), len(hits[0])


def read_terms(vocabulary: DataFrame) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """The strict and the soft terms of a table (``term``, ``weight``), for ``filter_urls``.

    A weight of 1 or more makes a term strict, a smaller one above 0 soft. Terms are
    taken in lower case; empty ones and those without a weight are left out, and the
    larger weight of a repeated term counts."""
    term = F.lower(F.trim("term"))
    terms = vocabulary.filter("weight > 0").groupBy(term.alias("term")).agg(F.max("weight").alias("weight")).filter("term <> ''")
    rows = terms.limit(MAX_TERMS + 1).collect()
    if len(rows) > MAX_TERMS:
        raise ValueError(f"the vocabulary has more than {MAX_TERMS} terms")
    return tuple(sorted(r.term for r in rows if r.weight >= 1)), tuple(sorted(r.term for r in rows if r.weight < 1))


def count_terms(address: Column, strict: tuple[str, ...], soft: tuple[str, ...]) -> Column:
    @F.arrow_udf("struct<strict:int,soft:int>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for addresses in batches:
            hits = [term_hits((a or "").lower(), strict, soft) for a in addresses.to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array([h[k] for h in hits], pa.int32()) for k in (0, 1)], names=["strict", "soft"]
            )

    return count(address)


def filter_urls(
    pages: DataFrame,
    url: str = "url",
    rules: tuple[Rule, ...] = HOST_RULES,
    strict: tuple[str, ...] = STRICT_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS,
    min_soft: int = 2,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and the
    numbers of different ``strict_terms`` and ``soft_terms``.

    The longest fitting rule decides; without one, the terms do. A NULL address
    or one without ``://`` has an empty host and path and fits no rule; the terms
    are looked for in the whole address. Repeated rows are judged alike; columns of the same names are
    replaced."""
    kept = [pages[c] for c in adding(pages, "host", "path", "rule", "verdict", "strict_terms", "soft_terms").columns]
    whole = F.coalesce(pages[url], F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    host = F.translate(F.regexp_extract(whole, pattern, 1), upper, lower)
    path = F.regexp_extract(whole, pattern, 2)
    found = pages.select(*kept, host.alias("host"), path.alias("path"), whole.alias("__whole"))
    fits = [
        (r, ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path))
        for r in sorted(rules, key=lambda r: -len(r.name))
    ]
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule, fit in reversed(fits):
        name = F.when(fit, rule.name).otherwise(name)
        verdict = F.when(fit, rule.verdict).otherwise(verdict)
    terms = count_terms(F.col("__whole"), strict, soft)
    judged = found.select("*", name.alias("rule"), verdict.alias("verdict"), terms.alias("__terms"))
    by_terms = F.when((F.col("__terms.strict") >= 1) | (F.col("__terms.soft") >= min_soft), "block").otherwise("allow")
    return judged.select(
        *(c for c in found.columns if c != "__whole"),
        "rule",
        F.coalesce("verdict", by_terms).alias("verdict"),
        F.col("__terms.strict").alias("strict_terms"),
        F.col("__terms.soft").alias("soft_terms"),
    )


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the address of every crawled page."""
    return filter_urls(read_table(spark, root, "pages").select("page_id", "url")).drop("url")
