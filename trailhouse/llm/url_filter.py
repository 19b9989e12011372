"""Allow and block rules for web addresses, matched by a trie.

The trie runs over the host's labels from the right, then over the path's
segments. The longest fitting rule decides, whether it allows or blocks, so a
section of a blocked site can be allowed and the other way round.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``verdict`` is ``allow`` or ``block``; ``path`` starts and ends with a slash."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block") or not self.host or self.path[:1] != "/" or self.path[-1:] != "/":
            raise ValueError(f"not a rule: {self}")


@dataclass
class Node:
    """``labels`` continue the host to the left, ``segments`` continue the path."""

    labels: dict[str, Node] = field(default_factory=dict)
    segments: dict[str, Node] = field(default_factory=dict)
    rule: Rule | None = None


def build_trie(rules: list[Rule]) -> Node:
    """A trie of the rules; of two rules for one place, a block wins."""
    root = Node()
    for rule in rules:
        node = root
        for label in reversed(rule.host.split(".")):
            node = node.labels.setdefault(label, Node())
        for segment in rule.path.split("/")[:-1]:
            node = node.segments.setdefault(segment, Node())
        if node.rule is None or rule.verdict == "block":
            node.rule = rule
    return root


def longest_match(root: Node, host: str, path: str) -> Rule | None:
    """The fitting rule with most host labels, and among those the longest path."""
    found, node = None, root
    segments = path.split("/")[:-1]
    for label in reversed(host.split(".")):
        node = node.labels.get(label)
        if node is None:
            break
        place = node
        for segment in segments:
            place = place.segments.get(segment)
            if place is None:
                break
            found = place.rule or found
    return found


def url_part(url: str | Column, part: int) -> Column:
    """Host (1) or path (2) as written after the first ``://``; empty for a null or a text without it."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    The host's A-Z are lower-cased. A rule fits its host and all subdomains
    when the path starts with the rule's path. Pages that no rule fits, null
    addresses included, get a null rule and the ``default`` verdict. The four
    columns replace input columns of those names. The rules are a list that
    the caller holds in memory; their trie is sent to each executor once.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judged(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [longest_match(trie.value, host, path) for host, path in zip(hosts, paths)]
        return pd.DataFrame(
            {"rule": [r and r.host + r.path for r in found], "verdict": [r.verdict if r else default for r in found]}, dtype=object
        )

    host = F.translate(url_part(url, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.select(F.struct(*kept).alias("page"), host.alias("host"), url_part(url, 2).alias("path"))
    return parts.withColumn("judged", judged("host", "path")).select("page.*", "host", "path", "judged.*")
