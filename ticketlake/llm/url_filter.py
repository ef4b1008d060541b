"""URL filter with weighted vocabularies and per-site rules.

An Aho-Corasick automaton finds all vocabulary terms of a URL in one pass.  A term counts if it
stands alone between characters that are not letters or digits.  Its inflected forms count as the
same term.  One strict term rejects the URL, as do several
different soft terms.  Rules for a host and path prefix override the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Terms that reject a URL on their own.
STRICT_TERMS = (
    "adult", "casino", "escort", "gambling", "hentai", "malware", "phishing", "pills", "porn", "porno", "spam",
    "viagra", "warez", "xxx",
)
#: Terms that clean sites use too; several different ones reject a URL.
SOFT_TERMS = (
    "ads", "bet", "bonus", "cheap", "click", "coupon", "crack", "dating", "deal", "farm", "free", "jackpot", "keygen",
    "loan", "nude", "poker", "promo", "sex", "slots", "torrent", "track", "tracker", "win",
)
#: Inflected forms of the terms.  `date` is none of `dating`: in URLs it stands for a day.
FORMS = {
    "adult": ("adults",), "casino": ("casinos",), "escort": ("escorts", "escorted", "escorting"),
    "gambling": ("gamble", "gambles", "gambled"), "hentai": ("hentais",), "malware": ("malwares",),
    "phishing": ("phish", "phishes", "phished"), "pills": ("pill",), "porn": ("porns",), "porno": ("pornos",),
    "spam": ("spams", "spammed", "spamming"), "viagra": ("viagras",),
    "ads": ("ad",), "bet": ("bets", "betted", "betting"), "bonus": ("bonuses",), "cheap": ("cheaper", "cheapest"),
    "click": ("clicks", "clicked", "clicking"), "coupon": ("coupons",), "crack": ("cracks", "cracked", "cracking"),
    "deal": ("deals", "dealt", "dealing"), "farm": ("farms", "farmed", "farming"),
    "free": ("frees", "freed", "freeing", "freer", "freest"), "jackpot": ("jackpots",), "keygen": ("keygens",),
    "loan": ("loans", "loaned", "loaning"), "nude": ("nudes",), "poker": ("pokers",), "promo": ("promos",),
    "sex": ("sexes", "sexed"), "slots": ("slot",), "torrent": ("torrents", "torrented", "torrenting"),
    "track": ("tracks", "tracked", "tracking"), "tracker": ("trackers",), "win": ("wins", "won", "winning"),
}

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """The part between the first `://` and the next `/`, `?` or `#`, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to `?` or `#`; empty if there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of `rules`, written as host and path (`example.com/de/`), that fits; else null.

    A rule fits its host and all subdomains, for paths that start with the rule's path."""
    choices = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)
        choices.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*choices, F.lit(None).cast("string"))


def count_terms(url: Column, strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS) -> Column:
    """The different strict and soft terms in a URL, as struct<strict int, soft int>.

    A form in `FORMS` counts as its term, unless it is listed as a term itself.  A-Z count as lower case.  Null and empty URLs hold no terms."""

    def batches(urls: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import ahocorasick

        terms = ahocorasick.Automaton()
        kinds = (("soft", soft), ("strict", strict))
        forms = [(form, word, kind) for kind, words in kinds for word in words for form in FORMS.get(word, ())]
        for form, word, kind in forms + [(word, word, kind) for kind, words in kinds for word in words]:
            terms.add_word(form, (len(form), word, kind))
        terms.make_automaton()

        def found(url: str) -> set[tuple[str, str]]:
            hits = set()
            for end, (length, word, kind) in terms.iter(url):
                start = end - length + 1
                if not (url[start - 1:start].isalnum() or url[end + 1:end + 2].isalnum()):
                    hits.add((word, kind))
            return hits

        for batch in urls:
            hits = [found((url or "").lower()) for url in batch.to_pylist()]
            counts = ([sum(kind == k for _, kind in h) for h in hits] for k in ("strict", "soft"))
            yield pa.StructArray.from_arrays([pa.array(c, pa.int32()) for c in counts], ["strict", "soft"])

    return F.arrow_udf(batches, "strict int, soft int")(url)


def rejected(terms: Column, soft_limit: int = 2) -> Column:
    """Whether counted terms reject a URL: one strict term, or `soft_limit` different soft ones."""
    return (terms["strict"] >= 1) | (terms["soft"] >= soft_limit)
