"""Allow and block rules for page addresses, fetched by their rarest word.

A rule is a host and the beginning of a path, as in ``example.org/es/``: it fits
the host and all its subdomains.  ``*`` stands for any characters, and a rule
that starts with ``*/`` fits every host.

Each rule is filed under one whole word of its text, the one that fewest
addresses have.  The words of an address fetch the rules filed under them, and
only those are tried as regular expressions.  A rule without a whole word is
tried on every address.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.llm.texts import free_name

#: All rules travel to every task; longer lists have to be judged in parts.
RULE_BYTES = 32 << 20
WORD = "[0-9A-Za-z]+"
ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    text: str
    verdict: str


#: Addresses that seldom lead to running text: forms, carts, sign-in pages, scripts and advert servers.
NO_ARTICLE = tuple(Rule(text, BLOCK) for text in (
    "*/account/login", "*/admin/login", "*/cart/", "*/cgi-bin/", "*/checkout/", "*/login/", "*/signin/", "*/signup/",
    "*/wp-admin/", "*/wp-login.php", "*/xmlrpc.php", "adserver.*/", "ads.*/",
))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both are empty for null and without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], others: Sequence[Rule] = NO_ARTICLE, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``pattern`` and ``verdict`` to every page; columns of those names are replaced.

    ``rule`` is the longest of ``rules`` that fits; of equally long ones a block
    rule wins, then the later text.  Where none fits it is null, and the longest of
    ``others`` decides, named in ``pattern``.  Where that fails too the page is
    allowed, as are null and malformed addresses.
    """
    if sum(len(r.text) for r in (*rules, *others)) > RULE_BYTES:
        raise ValueError(f"more than {RULE_BYTES} characters of rules; judge them in parts")
    host, path = host_and_path(F.col(url_col))
    address = F.concat(host, path)
    counts = _word_counts(pages.select(address.alias("address")), {w for r in (*rules, *others) for w in _whole_words(r.text)})
    best = free_name(pages, "judged")
    judged = pages.withColumn(best, _longest_match(rules, others, counts)(address))
    return judged.withColumns({
        "host": host, "path": path, "rule": F.col(best)["rule"], "pattern": F.col(best)["pattern"],
        "verdict": F.coalesce(F.col(best)["verdict"], F.lit(ALLOW))}).drop(best)


def _whole_words(rule: str) -> list[str]:
    """Words of a rule that any fitting address has as whole words: no wildcard or open end touches them."""
    return re.findall(rf"(?<![0-9A-Za-z*]){WORD}(?![0-9A-Za-z*]|\Z)", rule if "/" in rule else rule + "/")


def _word_counts(addresses: DataFrame, words: set[str]) -> dict[str, int]:
    """How often each of ``words`` stands in all addresses."""
    if not words:
        return {}
    wanted = addresses.sparkSession.createDataFrame([(w,) for w in sorted(words)], "word string")
    found = addresses.select(F.explode(F.regexp_extract_all("address", F.lit(f"({WORD})"), 1)).alias("word"))
    return {r.word: r.n for r in found.join(F.broadcast(wanted), "word").groupBy("word").agg(F.count("*").alias("n")).collect()}


def _expression(rule: str) -> str:
    """The regular expression of a rule, for a host followed by a path."""
    host, slash, path = rule.partition("/")
    host = "[^/]*" if host == "*" else r"(?:[^/]*\.)?" + "[^/]*".join(map(re.escape, host.split("*")))
    return host + ("/" + ".*".join(map(re.escape, path.split("*"))) if slash else r"(?:/|\Z)")


def _longest_match(rules: Sequence[Rule], others: Sequence[Rule], counts: dict[str, int]):
    filed: dict[str | None, list[tuple]] = defaultdict(list)
    for own, group in ((True, rules), (False, others)):
        for text, verdict in group:
            word = min(_whole_words(text), key=lambda w: (counts.get(w, 0), w), default=None)
            filed[word].append(((own, len(text), verdict == BLOCK, text), verdict, _expression(text)))
    filed = dict(filed)
    compiled: dict[str, re.Pattern] = {}

    def fits(expression: str, address: str) -> bool:
        if expression not in compiled:
            compiled[expression] = re.compile(expression, re.S)
        return compiled[expression].match(address) is not None

    @F.pandas_udf("rule string, pattern string, verdict string")
    def judge(addresses: pd.Series) -> pd.DataFrame:
        found = []
        for address in addresses:
            fetched = [r for word in {None, *re.findall(WORD, address)} for r in filed.get(word, ())]
            fitting = [(order, verdict) for order, verdict, expression in fetched if fits(expression, address)]
            (own, _, _, text), verdict = max(fitting, default=((None, 0, 0, None), None))
            found.append((text if own else None, None if own else text, verdict))
        return pd.DataFrame(found, columns=["rule", "pattern", "verdict"])

    return judge
