"""URL filtering with allow/block rules and weighted keyword matching."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from shoptally.llm.text import ascii_lower, null_to_empty

# A single match on any of these terms flags an adult, gambling, pharma spam or piracy site.
STRICT_TERMS = (
    "camgirl",
    "camgirls",
    "cialis",
    "hentai",
    "keygen",
    "livesex",
    "onlinecasino",
    "porn",
    "porno",
    "pornography",
    "sportsbook",
    "viagra",
    "warez",
    "xxx",
)

# Terms used by those sites and ad or link farms, but also benign sites, weighted by signal strength.
SOFT_TERMS = {
    **dict.fromkeys(
        ("betting", "casino", "erotic", "escort", "jackpot", "nude", "payday"), 0.8
    ),
    **dict.fromkeys(
        ("adult", "bet", "bets", "pills", "poker", "roulette", "sex", "spam"), 0.7
    ),
    **dict.fromkeys(
        ("ads", "backlinks", "crack", "popunder", "replica", "slots", "torrent"), 0.6
    ),
    **dict.fromkeys(
        ("bonus", "cams", "dating", "loans", "pharmacy", "track", "tracker"), 0.4
    ),
    **dict.fromkeys(
        ("buy", "cash", "cheap", "click", "farm", "free", "hot", "win", "x"), 0.3
    ),
}

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

_TERM_HITS_TYPE = pa.struct(
    {
        "strict_hits": pa.int32(),
        "soft_hits": pa.int32(),
        "soft_weight": pa.float64(),
        "terms": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class Rule:
    """An allow/block rule for a host and its subdomains, restricted to the ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        rule_host = self.host.lower()
        return ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    strict_terms: Sequence[str] = STRICT_TERMS,
    soft_terms: Mapping[str, float] = SOFT_TERMS,
    min_soft_hits: int = 2,
    min_soft_weight: float = 1.0,
) -> DataFrame:
    """Classify each ``page_id, url`` row as allowed or blocked, without a shuffle.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a URL
    is blocked if it contains a strict term, or at least ``min_soft_hits`` distinct soft terms with
    a total weight of at least ``min_soft_weight``. Terms are matched case-insensitively against the
    full percent-decoded URL and must not be adjacent to a letter: "sex" doesn't match "essex".

    Returns ``page_id, host, path, rule, verdict``, followed by ``strict_hits`` (occurrences),
    ``soft_hits`` (distinct terms), ``soft_weight`` and the matched ``terms``. The host is the text
    between the first ``://`` and the next ``/``, ``?`` or ``#``. A null URL, or one without
    ``://``, has an empty host and path. All input rows are preserved, including duplicates and rows
    with a null id.
    """
    url = null_to_empty(col("url"))
    parsed_urls = pages.select(
        "page_id",
        ascii_lower(regexp_extract(url, _HOST_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path"),
        _term_hits(url, strict_terms, soft_terms).alias("hits"),
    ).withColumn("winner", _match_longest_rule(rules))
    hits = col("hits")
    meets_soft_thresholds = (hits.soft_hits >= min_soft_hits) & (
        hits.soft_weight >= min_soft_weight
    )
    term_verdict = when(
        (hits.strict_hits > 0) | meets_soft_thresholds, "block"
    ).otherwise("allow")
    verdict = coalesce("winner.verdict", term_verdict).alias("verdict")
    return parsed_urls.select(
        "page_id", "host", "path", "winner.rule", verdict, "hits.*"
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block", str(rule))
    )
    rule_matches = [
        when(
            rule.fits(col("host"), col("path")),
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted_rules
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _term_hits(
    url: Column, strict_terms: Sequence[str], soft_terms: Mapping[str, float]
) -> Column:
    strict_set = {term.lower() for term in strict_terms}
    soft_weights = {term.lower(): weight for term, weight in soft_terms.items()}

    def summarise_hits(term_counts: Counter) -> dict:
        weights = [
            soft_weights[term] for term in sorted(term_counts.keys() - strict_set)
        ]
        return {
            "strict_hits": sum(
                term_counts[term] for term in strict_set.intersection(term_counts)
            ),
            "soft_hits": len(weights),
            "soft_weight": round(sum(weights), 9),
            "terms": sorted(term_counts),
        }

    @arrow_udf(from_arrow_type(_TERM_HITS_TYPE))
    def term_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in strict_set | soft_weights.keys():
            automaton.add_word(term, term)
        automaton.make_automaton()
        for urls in batches:
            term_counts = (
                Counter(_find_whole_terms(automaton, url)) for url in urls.to_pylist()
            )
            yield pa.array(map(summarise_hits, term_counts), _TERM_HITS_TYPE)

    return term_hits(url)


def _find_whole_terms(automaton: ahocorasick.Automaton, url: str) -> Iterator[str]:
    padded = f" {unquote(url).lower()} "
    for end, term in automaton.iter(padded) if len(automaton) else ():
        if not padded[end - len(term)].isalpha() and not padded[end + 1].isalpha():
            yield term
