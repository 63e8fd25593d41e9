"""URL filtering by allow and block rules that are indexed by their rarest literal token.

A rule is either ``host/path`` (the host, all its subdomains, and every
path with that beginning) or a free pattern of words with ``*`` between
them.  Every rule is filed under one token that its URLs must contain: the
one that is rarest in the URLs at hand.  A URL's tokens fetch the rules
filed under them, and only those run their regular expression.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words in a URL that mark link farms, shops for pills and the like; decides where no host rule fits.
SUSPECT_PATTERNS = (
    "spam-farm", "link-farm", "cheap-pills", "cheap*viagra", "buy*viagra", "buy*cialis", "online-casino", "casino-bonus",
    "free-slots", "payday-loans", "replica-watches", "adult", "porn", "work-from-home", "free-followers", "crack-download",
)
_TOKEN = re.compile(r"[a-z0-9]+")


@dataclass(frozen=True)
class Rule:
    """``text`` is ``host/path`` for a host rule, else a free pattern; ``verdict`` is allow or block."""

    text: str
    verdict: str
    on_host: bool = True

    def expression(self) -> str:
        if self.on_host:
            return rf"(?:[^/]*\.)?{re.escape(self.text)}"
        return r"(?<![a-z0-9])" + ".*".join(map(re.escape, self.text.split("*"))) + r"(?![a-z0-9])"

    def tokens(self) -> list[str]:
        """Tokens that every URL of the rule contains whole."""
        text = self.text.lower()
        if not self.on_host:
            return [t for part in text.split("*") for t in _TOKEN.findall(part)] if "*" not in text else self._inner(text)
        cut = max(text.rfind(c) for c in "/-._~%?=&")  # what follows the last separator may be the start of a longer token
        return _TOKEN.findall(text if text[-1:] and not text[-1].isalnum() else text[: cut + 1])

    @staticmethod
    def _inner(text: str) -> list[str]:
        """Tokens that no ``*`` touches."""
        return [m[0] for m in _TOKEN.finditer(text) if text[m.start() - 1 : m.start()] != "*" and text[m.end() : m.end() + 1] != "*"]


def _index(urls: DataFrame, url: str, rules: Sequence[Rule]) -> dict[str, list[int]]:
    """Rule numbers by the rarest of each rule's tokens; rules without one are filed under the empty token."""
    wanted = sorted({t for r in rules for t in r.tokens()})
    spark = urls.sparkSession
    seen = urls.select(F.explode(F.array_distinct(F.split(F.lower(url), "[^a-z0-9]+"))).alias("token"))
    counts = dict(seen.join(F.broadcast(spark.createDataFrame([(t,) for t in wanted], "token string")), "token").groupBy("token").count().collect()) if wanted else {}
    filed = defaultdict(list)
    for number, rule in enumerate(rules):
        filed[min(rule.tokens(), key=lambda t: (counts.get(t, 0), t), default="")].append(number)
    return dict(filed)


def judge_urls(urls: DataFrame, rules: Sequence[Rule], patterns: Sequence[str] = SUSPECT_PATTERNS, url: str = "url") -> DataFrame:
    """Add columns host, path, rule and verdict (allow or block); columns of these names are replaced.

    The longest host rule that fits decides.  Where none fits, ``rule`` is
    NULL and the URL is blocked if it contains one of ``patterns``.  A NULL
    URL, or one without ``://``, has an empty host and path and no host rule.
    """
    every = [*rules, *(Rule(p, "block", on_host=False) for p in patterns)]
    shared = urls.sparkSession.sparkContext.broadcast((every, _index(urls, url, every)))
    added = "host string, path string, rule string, verdict string"

    @F.pandas_udf(added)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        rules, filed = shared.value
        compiled = [re.compile(r.expression()) for r in rules]
        for batch in batches:
            yield pd.DataFrame([_judge(u or "", rules, filed, compiled) for u in batch], columns=["host", "path", "rule", "verdict"])

    names = ["host", "path", "rule", "verdict"]
    found = urls.withColumn("_judged", judge(url))
    return found.select(*[c for c in urls.columns if c not in names], *[F.col(f"_judged.{n}").alias(n) for n in names])


def split_url(url: str) -> tuple[str, str]:
    """Host (A-Z in lower case) and path of a URL."""
    _, mark, rest = url.partition("://")
    host = re.match(r"[^/?#]*", rest)[0] if mark else ""
    path = re.match(r"[^?#]*", rest[len(host) :])[0] if mark else ""
    return re.sub("[A-Z]+", lambda m: m[0].lower(), host), path


def _judge(url: str, rules: Sequence[Rule], filed: dict[str, list[int]], compiled: list[re.Pattern]) -> tuple[str, str, str | None, str]:
    host, path = split_url(url)
    place, whole = host + path, url.lower()
    best, blocked = None, False
    for token in {"", *_TOKEN.findall(whole)}:
        for number in filed.get(token, ()):
            rule = rules[number]
            if not rule.on_host:
                blocked = blocked or bool(compiled[number].search(whole))
            elif (best is None or len(rule.text) > len(best.text)) and host and compiled[number].match(place):
                best = rule
    return host, path, best.text if best else None, best.verdict if best else "block" if blocked else "allow"
