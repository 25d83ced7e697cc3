"""URL verdicts from host rules and, where none fits, from the words in the URL.

Names such as ``bestcasinobonus`` are split into words by the likeliest path
through word frequencies (Viterbi); multinomial naive Bayes scores the words.
It learns from hosts that are known to be unwanted by the texts of their pages or by name.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.batches import map_rows, text_rows
from meterflow.sources.storage import materialized

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words that mark a host as unwanted when examples are labelled, in its name or as a large
#: part of its pages' texts: gambling, adult content, sham pharmacies, advertising and spam.
UNWANTED = ("ads adserver adult bet bets betting bingo bonus casino cialis escort gambling hentai "
            "jackpot loan loans lottery malware nude payday phishing pharmacy pills poker popunder "
            "porn roulette sex slots spam tracker viagra warez xxx").split()
#: A word of page texts is known from this share of all words on: 500,000 at most.
LEAST_SHARE = 2e-6
LONGEST_WORD = 24
#: Unwanted words are at least this share of all words on the pages of an unwanted host.
UNWANTED_SHARE = 0.02
#: How many words of the average host each class is taken to have besides its own.
PRIOR_WORDS = 20
_MARKUP = re.compile(rb"(?s)<(script|style)\b.*?</\1>|<[^>]*>")
_LETTERS = re.compile(rb"[a-z]+")
_NAMES = re.compile("[a-z]+")


def url_parts(url: Column) -> tuple[Column, Column]:
    """A URL's host (A-Z lower-cased) and path; both empty without ``://``."""
    found = lambda group: F.coalesce(
        F.regexp_extract(url, r"(?s)://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(found(1), UPPER, LOWER), found(2)


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null.

    ``rules`` maps a host with a path, such as ``example.net/en/``, to a verdict.
    One fits its host and all subdomains where the path starts with the rule's.
    """
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = (((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start))
        fitting = F.when(fits, F.lit(rule)).otherwise(fitting)
    return fitting


def page_words(pages: DataFrame, unwanted: list[str] = UNWANTED) -> DataFrame:
    """The words of all pages' visible text (``html``), counted in one pass and stored.

    Rows without ``host`` have each ``word`` and how often all pages have it (``n``).  Each host
    has one row with ``n``, all words on its pages, and ``n_unwanted``, those of ``unwanted``.
    """
    marks = frozenset(word.encode() for word in unwanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        for batch in batches:
            sizes = []
            for html in batch.column(1).to_pylist():
                own = _LETTERS.findall(_MARKUP.sub(b" ", html or b"").lower())
                sizes.append((len(own), sum(word in marks for word in own)))
                words.update(own)
                if len(words) > 500_000:
                    yield flush(words)
            n, n_unwanted = zip(*sizes) if sizes else ((), ())
            yield rows(batch.column(0), [None] * len(n), n, n_unwanted)
        yield flush(words)

    def rows(host, word, n, n_unwanted) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(host, pa.string()), pa.array(word, pa.binary()).cast(pa.string()),
             pa.array(n, pa.int64()), pa.array(n_unwanted, pa.int64())], ["host", "word", "n", "n_unwanted"])

    def flush(words: Counter) -> pa.RecordBatch:
        batch = rows([None] * len(words), list(words), words.values(), [0] * len(words))
        words.clear()
        return batch

    return materialized(
        text_rows(pages, url_parts(F.col("url"))[0].alias("host"), text="html")
        .mapInArrow(count, "host string, word string, n long, n_unwanted long")
        .groupBy("host", "word").agg(F.sum("n").alias("n"), F.sum("n_unwanted").alias("n_unwanted")), "url_words")


def word_shares(words: DataFrame) -> dict[str, float]:
    """Frequent words of ``page_words``, each with its share."""
    counts = words.where("host is null")
    total = counts.agg(F.sum("n")).first()[0] or 1
    often = counts.where((F.col("n") >= LEAST_SHARE * total) & (F.length("word") <= LONGEST_WORD))
    return {r.word: r.n / total for r in often.collect()}


class Segmenter:
    """Splits names into known words; letters that fit no word stay together."""

    def __init__(self, shares: dict[str, float]):
        self.cost = {word: -log(share) for word, share in shares.items()}
        self.split = lru_cache(100_000)(self._split)

    def _split(self, name: str) -> tuple[str, ...]:
        best, last = [0.0], [0]
        for end in range(1, len(name) + 1):
            choices = ((best[start] + self.cost.get(name[start:end], 12.0 + 8.0 * (end - start)),
                        start) for start in range(max(0, end - LONGEST_WORD), end))
            cost, start = min(choices)
            best.append(cost)
            last.append(start)
        words, end = [], len(name)
        while end:
            words.append(name[last[end]:end])
            end = last[end]
        return tuple(reversed(words))

    def words(self, text: str) -> list[str]:
        """The words of a host or path; digits and punctuation separate names."""
        return [word for name in _NAMES.findall(text) for word in self.split(name)]


@dataclass(frozen=True)
class UrlModel:
    """Word shares for splitting, and how much each word speaks for blocking."""

    shares: dict[str, float]
    odds: dict[str, float]
    prior: float


def known_hosts(words: DataFrame, shares: dict[str, float], unwanted: list[str] = UNWANTED) -> DataFrame:
    """Whether each host of ``page_words`` is unwanted (``block``), and why.

    ``by_text`` is true where ``unwanted`` words are a large share of its pages' texts,
    whatever it is called; ``by_name`` where one is in its name.
    """
    shared = words.sparkSession.sparkContext.broadcast(_with(shares, unwanted))
    marks = frozenset(unwanted)

    def named(hosts: list, by_text: list):
        segmenter = Segmenter(shared.value)
        for host, full in zip(hosts, by_text):
            by_name = not marks.isdisjoint(segmenter.words(host))
            yield host, full or by_name, full, by_name

    full = (F.col("n_unwanted") >= F.greatest(F.lit(1.0), UNWANTED_SHARE * F.col("n"))).alias("by_text")
    return map_rows(words.where("host is not null").select("host", full), named,
                    "host string, block boolean, by_text boolean, by_name boolean")


def _with(shares: dict[str, float], unwanted: list[str]) -> dict[str, float]:
    return {**shares, **{word: max(shares.get(word, 0), 1e-5) for word in unwanted}}


def train(urls: DataFrame, known: DataFrame, shares: dict[str, float],
          unwanted: list[str] = UNWANTED) -> UrlModel:
    """Learn what unwanted hosts are called.

    ``urls`` has ``host`` and ``path``, ``known`` the hosts to learn from with ``block``.  Each
    host counts once, and each of its words and those of its paths once, so a busy host weighs
    no more than others.  A word that is as common on wanted hosts as on unwanted ones, such as
    ``html`` or a language code, speaks for neither, however few the unwanted hosts are.
    Words are kept if in ``shares`` or ``unwanted``, which bounds the model.
    """
    shares = _with(shares, unwanted)
    shared = urls.sparkSession.sparkContext.broadcast(shares)

    def words(hosts: list, paths: list):
        segmenter = Segmenter(shared.value)
        for host, path in zip(hosts, paths):
            for word in {*segmenter.words(host), *segmenter.words(path)}:
                if word in shared.value:
                    yield host, word

    letters = F.regexp_replace(F.translate("path", UPPER, LOWER), "[^a-z]+", " ").alias("path")
    seen = map_rows(urls.select("host", letters).distinct(), words, "host string, word string").distinct()
    counts = seen.join(known.select("host", "block"), "host").groupBy("word").agg(
        F.count_if("block").alias("block"), F.count_if(~F.col("block")).alias("allow")).collect()
    of = {r.block: r.n for r in known.groupBy("block").agg(F.count("*").alias("n")).collect()}
    block, allow = sum(r.block for r in counts), sum(r.allow for r in counts)

    def share(n: int, total: int, r) -> float:
        return (n + PRIOR_WORDS * (r.block + r.allow) / (block + allow)) / (total + PRIOR_WORDS)

    odds = {r.word: log(share(r.block, block, r)) - log(share(r.allow, allow, r)) for r in counts}
    return UrlModel(shares, odds, log((of.get(True, 0) + 1) / (of.get(False, 0) + 1)))


def judge(urls: DataFrame, rules: dict[str, str], model: UrlModel) -> DataFrame:
    """``urls`` with ``rule``, ``verdict`` (allow or block) and ``block_odds``.

    ``urls`` has ``host`` and ``path``; other columns are kept, but equal names
    are replaced.  The verdict is the rule's, or else block where the words' log
    odds are above 0.  A URL without known words is judged by the share of
    unwanted hosts alone.
    """
    shared = urls.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def odds(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        segmenter = _segmenter(shared)
        score = lambda text: sum(shared.value.odds.get(w, 0.0) for w in segmenter.words(text))
        return pa.array([shared.value.prior + score(f"{h or ''} {(p or '').lower()}")
                         for h, p in zip(hosts.to_pylist(), paths.to_pylist())], pa.float64())

    by_rule = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else None
    verdict = F.when(F.col("block_odds") > 0, "block").otherwise("allow")
    return (urls.withColumns({"rule": rule_for(F.col("host"), F.col("path"), rules),
                              "block_odds": odds("host", "path")})
            .withColumn("verdict", verdict if by_rule is None
                        else F.coalesce(by_rule[F.col("rule")], verdict)))


@lru_cache(maxsize=1)
def _segmenter(shared) -> Segmenter:
    return Segmenter(shared.value.shares)
