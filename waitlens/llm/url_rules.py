"""Allow and block rules for URLs, matched by a trie over reversed host labels and path segments."""

from __future__ import annotations

from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waitlens.llm.frames import free_name, with_arrow_column

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
JUDGED = "struct<host:string,path:string,rule:string,verdict:string>"


@dataclass
class Node:
    """One host label or path segment. `ends` are rules that end inside a segment below the node."""

    labels: dict[str, Node] = field(default_factory=dict)
    segments: dict[str, Node] = field(default_factory=dict)
    ends: dict[str, tuple[str, str]] = field(default_factory=dict)


def build_trie(block: list[str], allow: list[str]) -> Node:
    """Rules are written host/path, like `example.net/en/`; a rule both allowed and blocked blocks."""
    root = Node()
    for verdict, rules in (("allow", allow), ("block", block)):
        for rule in rules:
            host, slash, path = rule.partition("/")
            node = root
            for label in reversed(host.split(".") if host else []):
                node = node.labels.setdefault(label, Node())
            *whole, last = (slash + path).split("/")
            for segment in whole:
                node = node.segments.setdefault(segment, Node())
            node.ends[last] = (rule, verdict)
    return root


def longest_match(root: Node, host: str, path: str) -> tuple[str, str] | None:
    """The rule with the longest host, and among those with the longest path, that fits."""
    hosts = [root]
    for label in reversed(host.split(".")):
        below = hosts[-1].labels.get(label)
        if below is None:
            break
        hosts.append(below)
    for node in reversed(hosts):
        best = None
        for segment in path.split("/"):
            fits = [end for end in node.ends if segment.startswith(end)]
            best = node.ends[max(fits, key=len)] if fits else best
            node = node.segments.get(segment)
            if node is None:
                break
        if best:
            return best
    return None


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?`, `#` or the end, A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, block: list[str], allow: list[str], url_column: str = "url",
               default: str = "allow") -> tuple[DataFrame, str]:
    """Every row with a struct (host, path, rule, verdict) in a new column, whose name is returned too.

    A rule fits its host and all subdomains if the path starts with the rule's path. The longest
    host wins, then the longest path; without a fitting rule, `rule` is null and the verdict is
    `default`. A null url, or one without `://`, has an empty host and path. The rules come as
    lists held by the caller, so their trie is small enough to send to every task.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(block, allow))
    host, path = free_name(pages, "_host"), free_name(pages, "_path")
    rows = pages.withColumns({host: host_of(F.col(url_column)), path: path_of(F.col(url_column))})

    def judge(batch: pa.RecordBatch) -> pa.Array:
        out = []
        for h, p in zip(batch[host].to_pylist(), batch[path].to_pylist()):
            rule, verdict = longest_match(trie.value, h, p) or (None, default)
            out.append({"host": h, "path": p, "rule": rule, "verdict": verdict})
        return pa.array(out, pa.struct([(x, pa.string()) for x in ("host", "path", "rule", "verdict")]))

    name = free_name(rows, "_judged")
    return with_arrow_column(rows, name, JUDGED, judge).drop(host, path), name
