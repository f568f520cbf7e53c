"""Filtering pages by their URLs.

Site rules come first: a rule names a host and the beginning of a path, holds
for the host and its subdomains, and the longest fitting rule decides. Other
URLs are searched for a vocabulary of suspicious terms in one pass of an
Aho-Corasick automaton. A term counts only between characters that are
neither letters nor digits. One strict term, or two different soft terms,
reject a page.

The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the
end, with A-Z lower-cased; the path follows up to ``?``, ``#`` or the end. A
null URL or one without ``://`` has an empty host and path; no rule fits it,
and its terms are searched like any other's (a null URL has none and is
allowed). Very long URLs are searched whole. Repeated rows are judged alike,
one result per row, and an empty table has no results.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybayes.llm.texts import struct_array

#: Terms that no acceptable address contains: in any language, then English, German, Spanish and French ones.
STRICT_TERMS = (
    "bdsm", "casino", "hentai", "porn", "porno", "sex", "viagra", "xxx",
    "adult", "camgirls", "escort", "escorts", "nudes", "sportsbook",
    "erotik", "hure", "huren", "nutten", "sexkontakte",
    "prostitutas", "putas", "sexo",
    "putes", "salope", "sexe",
)
#: Terms that are suspicious only together, in the same languages.
SOFT_TERMS = (
    "ads", "bet", "bets", "bonus", "cheap", "click", "deal", "farm", "free", "jackpot", "loan", "loans", "lottery", "pill", "pills",
    "poker", "prize", "promo", "slots", "spam", "track", "tracker", "win", "winner",
    "gewinn", "gewinnspiel", "gratis", "kostenlos", "kredit", "lotto", "wetten",
    "apuestas", "barato", "ganar", "premio", "prestamos",
    "gagner", "gratuit", "loterie", "paris-sportifs", "pas-cher",
)
FEWEST_SOFT = 2

#: Rules of this crawl: host and beginning of the path, and what becomes of the page.
SITE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

ADDRESS = re.compile(r"([^/?#]*)([^?#]*)", re.DOTALL)
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_url(url: str | None) -> tuple[str, str]:
    """Host and path."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    host, path = ADDRESS.match(rest).groups()
    return host.translate(LOWER), path


def fitting_rule(rules: dict[str, dict[str, str]], host: str, path: str) -> str | None:
    """The longest rule (grouped by host: path to rule) that fits."""
    labels = host.split(".")
    fitting = [
        rule
        for i in range(len(labels))
        for begin, rule in rules.get(".".join(labels[i:]), {}).items()
        if path.startswith(begin)
    ]
    return max(fitting, key=len, default=None)


@lru_cache(maxsize=4)
def automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for terms, is_strict in ((soft, False), (strict, True)):
        for term in terms:
            found.add_word(term, (term, is_strict))
    found.make_automaton()
    return found


def suspicious_terms(url: str, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[set[str], set[str]]:
    """The different strict and soft terms that stand between characters other than letters and digits."""
    text = url.translate(LOWER)
    hits: tuple[set[str], set[str]] = (set(), set())
    for end, (term, is_strict) in automaton(strict, soft).iter(text):
        start = end + 1 - len(term)
        if not (start and text[start - 1].isalnum()) and not text[end + 1 : end + 2].isalnum():
            hits[0 if is_strict else 1].add(term)
    return hits


def judge_url(
    rules: dict[str, str] = SITE_RULES, strict: tuple[str, ...] = STRICT_TERMS, soft: tuple[str, ...] = SOFT_TERMS
) -> Callable[[str], Column]:
    """A function from a URL column to a struct of its host, path, fitting rule, terms and verdict (allow or block)."""
    by_host: dict[str, dict[str, str]] = {}
    for rule in rules:
        host, slash, path = rule.partition("/")
        by_host.setdefault(host, {})[slash + path] = rule

    @F.arrow_udf("struct<host:string,path:string,rule:string,terms:array<string>,verdict:string>")
    def judged(urls: pa.Array) -> pa.Array:
        addresses, found, terms, verdicts = [], [], [], []
        for url in urls.to_pylist():
            addresses.append(split_url(url))
            found.append(fitting_rule(by_host, *addresses[-1]))
            strict_hits, soft_hits = suspicious_terms(url or "", strict, soft)
            terms.append(sorted(strict_hits | soft_hits))
            rejected = bool(strict_hits) or len(soft_hits) >= FEWEST_SOFT
            verdicts.append(rules[found[-1]] if found[-1] else "block" if rejected else "allow")
        text = pa.string()
        return struct_array(
            host=pa.array([h for h, _ in addresses], text),
            path=pa.array([p for _, p in addresses], text),
            rule=pa.array(found, text),
            terms=pa.array(terms, pa.list_(text)),
            verdict=pa.array(verdicts, text),
        )

    return judged
