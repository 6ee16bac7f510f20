"""Judge web addresses: rules for hosts and paths first, then a weighted vocabulary of unwanted terms."""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The vocabulary by weight. Other forms of a word stand behind it; plurals in -s count as the word itself.
#: ``strict``: one is enough to reject an address. ``topic``: one is enough in the host, which speaks for the whole site; elsewhere it is like a soft one.
#: ``soft``: several different words are needed. ``everyday``: a soft word that is common elsewhere too; such words alone never reject.
VOCABULARY = """
strict porn/porno xxx hentai camgirl milf onlinecasino warez viagra cialis escorts
topic adult sex/sexy nude naked erotic/erotica fetish webcams hookup nsfw
topic casino poker bet/betting gambling/gamble slots jackpot roulette blackjack baccarat bingo lotto
topic pill meds levitra kamagra tramadol xanax steroids
topic spam/spammer crack/cracked keygen torrent
soft dating escort wager lottery/lotteries rx pharma pharmacy/pharmacies
everyday hot girls bonus/bonuses slot win odds free cheap/cheapest prize
"""
SOFT_NEEDED = 2
HOST = re.compile(r"(?s).*?://([^/?#]*)")
#: (host and path, verdict): a rule holds for its host and all subdomains where the path starts with the rule's.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does. Rules are a short list in code."""

    def fits(rule: str) -> Column:
        of, _, start = rule.partition("/")
        return F.concat(F.lit("."), host).endswith("." + of) & path.startswith("/" + start)

    longest = sorted(rules, key=lambda r: (-len(r[0]), r[0]))
    return F.coalesce(*(F.when(fits(r), F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict"))) for r, v in longest))


@lru_cache(maxsize=4)
def automaton(vocabulary: str) -> ahocorasick.Automaton:
    """Finds all forms of all words, each with the word and its weight."""
    found = ahocorasick.Automaton()
    for line in vocabulary.splitlines():
        weight, *words = line.split() or [""]
        for word, *others in (w.split("/") for w in words):
            for form in (word, *others):
                if form + "s" not in found:  # it may have a weight of its own
                    found.add_word(form + "s", (len(form) + 1, word, weight))
                found.add_word(form, (len(form), word, weight))
    found.make_automaton()
    return found


def is_unwanted(url: str, terms: ahocorasick.Automaton, needed: int) -> bool:
    """Whether one word is enough where it stands, or ``needed`` different ones stand in an address, not all of them everyday ones.

    No letter or digit touches a term.
    """
    text, seen = url.lower(), {}
    authority = HOST.match(text)
    first, last = authority.span(1) if authority else (0, 0)
    for end, (size, word, weight) in terms.iter(text):
        start = end + 1 - size
        if not (text[start - 1 : start].isalnum() or text[end + 1 : end + 2].isalnum()):
            if weight == "strict" or weight == "topic" and first <= start < last:
                return True
            seen[word] = weight
    return len(seen) >= needed and any(weight != "everyday" for weight in seen.values())


def vocabulary_verdict(url: Column, vocabulary: str = VOCABULARY, needed: int = SOFT_NEEDED) -> Column:
    """``block`` for one strict word, one topic in the host or ``needed`` different words, else ``allow``. Null and empty addresses are allowed.

    ``vocabulary``: lines of a weight and its words, such as a file's text; see ``VOCABULARY``.
    """

    @F.arrow_udf("string")
    def judged(urls: pa.Array) -> pa.Array:
        terms = automaton(vocabulary)
        return pa.array(["block" if is_unwanted(u or "", terms, needed) else "allow" for u in urls.to_pylist()], pa.string())

    return judged(url)


def judge(pages: DataFrame, key: str = "page_id", url: str = "url", rules: tuple[tuple[str, str], ...] = RULES, vocabulary: str = VOCABULARY) -> DataFrame:
    """Every address's ``host, path, rule, verdict``: the longest fitting rule's verdict, else the vocabulary's."""
    parts = pages.select(F.col(key).alias("key"), F.col(url).alias("url")).withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    ruled = parts.withColumn("ruled", rule_for(F.col("host"), F.col("path"), rules))
    return ruled.withColumn("found", vocabulary_verdict(F.col("url"), vocabulary)).select(
        F.col("key").alias(key), "host", "path", "ruled.rule", F.coalesce("ruled.verdict", "found").alias("verdict")
    )
