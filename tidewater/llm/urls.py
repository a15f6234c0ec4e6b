"""Allow and block rules for URLs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import schema_with
from tidewater.session import ship_package

_TOKEN = re.compile(r"[^./]+")


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with all its subdomains and all
    paths that start with ``path``."""

    verdict: str
    host: str
    path: str


class RuleIndex:
    """Rules by their rarest literal token.

    A token is a label of the host or a whole segment of the path.  A URL that
    a rule fits has all of the rule's tokens, so the rule is kept under the one
    that the fewest rules share, and a URL looks up its own tokens only.
    """

    def __init__(self, rules: list[Rule]):
        tokens = {rule: self.literals(rule) for rule in rules}
        use = Counter(token for own in tokens.values() for token in own)
        self.by_token: dict[str, list] = defaultdict(list)
        self.anywhere = []
        for rule, own in tokens.items():
            entry = (rule, re.compile(rf"(?:[^/]*\.)?{re.escape(rule.host)}{re.escape(rule.path)}", re.DOTALL))
            key = min(own, key=lambda t: (use[t], -len(t), t), default=None)
            (self.anywhere if key is None else self.by_token[key]).append(entry)

    @staticmethod
    def literals(rule: Rule) -> set[str]:
        """Tokens that stand whole in every URL that the rule fits; the last
        segment of the path may go on, so it is none."""
        return {*_TOKEN.findall(rule.host), *_TOKEN.findall(rule.path[:rule.path.rfind("/") + 1].replace(".", "/"))}

    def find(self, host: str, path: str) -> Rule | None:
        """The longest rule that fits."""
        url = host + path
        found = list(self.anywhere)
        for token in set(_TOKEN.findall(url)):
            found += self.by_token.get(token, ())
        fits = [rule for rule, pattern in found if pattern.match(url)]
        return max(fits, key=lambda r: (len(r.host) + len(r.path), r), default=None)


def judge_urls(pages: DataFrame, rules: list[Rule], otherwise: str = "allow", most_rules: int = 1_000_000) -> DataFrame:
    """Judge ``url`` by the longest rule that fits its host and path.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the
    end, in lower case; the path from there to ``?``, ``#`` or the end.  A null
    url, or one without ``://``, has an empty host and path.  The rules travel
    with the tasks, so more than ``most_rules`` are refused.

    Returns the columns of ``pages`` with ``host``, ``path``, ``rule`` (as
    host and path, null if none fits) and ``verdict`` (``otherwise`` if none
    fits), which replace columns of these names.
    """
    if len(rules) > most_rules:
        raise ValueError(f"{len(rules)} rules are more than the {most_rules} that tasks may carry")
    ship_package(pages.sparkSession)
    keep = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    part = lambda group: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    split = pages.select(*keep, F.translate(part(1), upper, upper.lower()).alias("host"), part(2).alias("path"))

    names = [*split.columns, "rule", "verdict"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(rules)
        for batch in batches:
            found = [index.find(host, path) for host, path in
                     zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([r and r.host + r.path for r in found], pa.string()),
                 pa.array([r.verdict if r else otherwise for r in found], pa.string())],
                names)

    return split.mapInArrow(judge, schema_with(split, rule="string", verdict="string"))
