"""Allow and block rules for URLs, matched by the most specific rule.

A rule names a host, which stands for its subdomains too, and the beginning of a path. The rules
form a trie over the host's labels from the last to the first, then over the path's segments. A rule
list of checked size is broadcast as such a trie; a longer one is joined instead.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civic_analytics.llm.selection import free_name
from civic_analytics.sources.sinks import staged

ALLOW, BLOCK = "allow", "block"
#: A trie of so many rules takes about 100 MB in a task.
MAX_BROADCAST_RULES = 200_000


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


class Trie:
    """The rules by host labels, last label first, then by path segments.

    A node holds its children and, by the begun segment with which a rule's path ends, the rules
    that end there.
    """

    def __init__(self, rules: list[tuple[str, str, str]]):
        self.root = self._node()
        for action, host, path in rules:
            node = self.root
            for label in reversed(host.split(".")) if host else ():
                node = node["labels"].setdefault(label, self._node())
            *segments, begun = path.split("/")
            for segment in segments:
                node = node["segments"].setdefault(segment, self._node())
            if node["rules"].get(begun, (BLOCK,))[0] == BLOCK:
                node["rules"][begun] = (action, host + path)

    @staticmethod
    def _node() -> dict:
        return {"labels": {}, "segments": {}, "rules": {}}

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """(action, rule) of the rule with the most host labels and, among these, the longest path."""
        hosts = [self.root]
        for label in reversed(host.split(".")) if host else ():
            if label not in hosts[-1]["labels"]:
                break
            hosts.append(hosts[-1]["labels"][label])
        segments = path.split("/")
        for node in reversed(hosts):
            found = None
            for segment in segments:
                fitting = [begun for begun in node["rules"] if segment.startswith(begun)]
                found = node["rules"][max(fitting, key=len)] if fitting else found
                node = node["segments"].get(segment)
                if node is None:
                    break
            if found:
                return found
        return None


def judge(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = ALLOW, max_broadcast_rules: int = MAX_BROADCAST_RULES) -> DataFrame:
    """``urls`` with host, path, rule and verdict, which replace columns of these names.

    ``rules`` has the columns action (allow or block), host and path. A rule fits its host and all
    subdomains if the URL's path starts with the rule's. The rule with the most host labels wins,
    then the one with the longest path, then an allow rule over an equal block rule. URLs that no
    rule fits get a NULL rule and the ``default`` verdict. So do NULL and texts without ``://``,
    whose host and path are empty. Rows are judged each for itself, so repeated rows stay.
    """
    rules = rules.select(F.lower("action").alias("action"), F.lower(F.coalesce("host", F.lit(""))).alias("host"), F.coalesce("path", F.lit("")).alias("path")).distinct()
    urls = urls.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})
    known = rules.limit(max_broadcast_rules + 1).collect()
    found = free_name(urls, "found")
    urls = _by_trie(urls, [tuple(r) for r in known], found) if len(known) <= max_broadcast_rules else _by_join(urls, rules, found)
    return urls.withColumns({"rule": F.col(found)["rule"], "verdict": F.coalesce(F.col(found)["action"], F.lit(default))}).drop(found)


def _by_trie(urls: DataFrame, rules: list[tuple[str, str, str]], found: str) -> DataFrame:
    trie = urls.sparkSession.sparkContext.broadcast(Trie(rules))

    @F.arrow_udf("struct<action:string,rule:string>")
    def match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = [trie.value.match(h, p) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        rows = [m and {"action": m[0], "rule": m[1]} for m in matches]
        return pa.array(rows, pa.struct([("action", pa.string()), ("rule", pa.string())]))

    return urls.withColumn(found, match("host", "path"))


def _by_join(urls: DataFrame, rules: DataFrame, found: str) -> DataFrame:
    """Each URL's host suffixes and whole leading segments are the keys of the rules that may fit."""
    row = free_name(urls, "row")
    urls = staged(urls.withColumn(row, F.monotonically_increasing_id()))
    labels, segments = F.split("host", r"\."), F.split("path", "/")
    hosts = F.array_union(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")), F.array(F.lit("")))
    heads = F.transform(F.sequence(F.lit(0), F.size(segments) - 1), lambda i: F.array_join(F.slice(segments, 1, i), "/"))
    keys = urls.select(row, F.col("path").alias("own_path"), F.explode(hosts).alias("host"), heads.alias("heads")).withColumn("head", F.explode("heads")).drop("heads")
    keyed = rules.withColumn("head", F.regexp_extract("path", r"(?s)^(.*)/[^/]*$", 1))
    fitting = keys.join(keyed, ["host", "head"]).where(F.startswith("own_path", "path"))
    rank = F.struct(F.when(F.col("host") == "", 0).otherwise(F.size(F.split("host", r"\."))), F.length("path"), F.col("action") == ALLOW)
    best = fitting.groupBy(row).agg(F.max_by(F.struct("action", F.concat("host", "path").alias("rule")), rank).alias(found))
    return urls.join(best, row, "left").drop(row)
