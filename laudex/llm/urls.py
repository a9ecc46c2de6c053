"""URL filtering by allow and block rules in a trie of host labels and path segments."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass
class _Node:
    children: dict[str, _Node] = field(default_factory=dict)
    #: Rules that end here, by the start of the next path segment that they ask for.
    ends: dict[str, Rule] = field(default_factory=dict)
    #: Where the path begins, for a node that stands for a host label.
    path: _Node | None = None


class RuleTrie:
    """Rules by reversed host labels, then path segments.

    The deepest host with a fitting rule wins, and on one host the longest path; of two equal
    rules, the one that blocks.
    """

    def __init__(self, rules: Sequence[Rule]):
        self.root = _Node()
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.split(".")) if rule.host else ():
                node = node.children.setdefault(label, _Node())
            node.path = node.path or _Node()
            node = node.path
            *closed, start = rule.path.split("/")
            for segment in closed:
                node = node.children.setdefault(segment, _Node())
            if start not in node.ends or rule.verdict == BLOCK:
                node.ends[start] = rule

    def match(self, host: str, path: str) -> Rule | None:
        """The winning rule for a lower-case host and a path, or None."""
        best, node = None, self.root
        segments = path.split("/")
        for label in [None, *reversed(host.split("."))] if host else [None]:
            node = node if label is None else node.children.get(label)
            if node is None:
                break
            if node.path:
                best = self._longest(node.path, segments) or best
        return best

    @staticmethod
    def _longest(node: _Node, segments: list[str]) -> Rule | None:
        best = None
        for segment in segments:
            fitting = [start for start in node.ends if segment.startswith(start)]
            if fitting:
                best = node.ends[max(fitting, key=len)]
            node = node.children.get(segment)
            if node is None:
                break
        return best


def url_parts(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path of a URL without query and fragment.

    The host follows the first ``://`` up to ``/``, ``?``, ``#`` or the end. Both are empty for
    null and for texts without ``://``.
    """
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def _judge(shared: Broadcast):
    """A function of host and path that gives the winning rule of a trie, best of structs first."""

    @F.pandas_udf("depth int, length int, blocks int, rule string, verdict string")
    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        hits = [shared.value.match(h, p) for h, p in zip(hosts, paths)]
        rows = [(h.host.count(".") + bool(h.host), len(h.path), int(h.verdict == BLOCK), h.host + h.path, h.verdict) if h else (-1, -1, -1, None, None) for h in hits]
        return pd.DataFrame(rows, columns=["depth", "length", "blocks", "rule", "verdict"])

    return judge


def filter_urls(pages: DataFrame, rules: Sequence[Rule], default: str = ALLOW, rules_at_once: int = 200_000) -> DataFrame:
    """Judge the ``url`` of every row: adds ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the winning rule as host and path, or null where none fits and ``default`` holds.
    Null, empty and malformed URLs have an empty host and path, which only a rule for every host
    and path fits. Columns of ``pages`` with the names of the new ones are replaced. A trie of at
    most ``rules_at_once`` rules is broadcast; longer lists are matched in turns over the same
    rows, and the deeper match is kept.
    """
    host, path = url_parts(F.col("url"))
    context = pages.sparkSession.sparkContext
    tries = [RuleTrie(rules[at : at + rules_at_once]) for at in range(0, max(1, len(rules)), rules_at_once)]
    found = [_judge(context.broadcast(trie))("host", "path") for trie in tries]
    out = pages.withColumns({"host": host, "path": path})
    best = found[0] if len(found) == 1 else F.greatest(*found)
    return out.withColumn("__hit", best).withColumns({"rule": F.col("__hit.rule"), "verdict": F.coalesce("__hit.verdict", F.lit(default))}).drop("__hit")
