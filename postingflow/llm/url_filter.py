"""Judge URLs by allow and block rules on hosts and path prefixes.

With its labels reversed, a host and all its subdomains form one interval of
keys.  Each batch of URLs is sorted by that key and merged with the sorted
rules, keeping a stack of the rules whose interval is open.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingflow.llm.arrow import add_columns, ascii_lower

MAX_RULE_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class Rule:
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host = F.coalesce(F.regexp_extract(rest, r"^[^/?#]*", 0), F.lit(""))
    path = F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))
    return ascii_lower(host), path


def reversed_host(host: str) -> tuple[str, ...]:
    return tuple(reversed(host.split(".")))


def sweep(hosts: Iterable[str], rules: list[tuple[tuple[str, ...], list[Rule]]]) -> Iterator[tuple[str, list[Rule]]]:
    """Each distinct host with the rules that cover it, longest rule first.

    ``rules`` holds (reversed host, its rules) in key order.
    """
    active: list[tuple[tuple[str, ...], list[Rule]]] = []
    at = 0
    for key, host in sorted((reversed_host(h), h) for h in set(hosts)):
        while at < len(rules) and rules[at][0] <= key:
            opened = rules[at]
            while active and opened[0][: len(active[-1][0])] != active[-1][0]:
                active.pop()
            active.append(opened)
            at += 1
        while active and key[: len(active[-1][0])] != active[-1][0]:
            active.pop()
        fitting = [r for _, group in active for r in group]
        yield host, sorted(fitting, key=lambda r: (-len(r.text), -len(r.host), r.verdict != "block", r.text))


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow", url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides; of equally long ones the one with the
    longer host, then a blocking one.  Without a fitting rule, ``rule`` is
    null and the verdict is ``default``.  A null URL has an empty host and
    path.  Existing columns of these four names are replaced.  The rules
    travel to every task, so lists above 64 MB are refused.
    """
    if sum(len(r.text.encode()) for r in rules) > MAX_RULE_BYTES:
        raise ValueError(f"the rules exceed {MAX_RULE_BYTES} bytes; judge the pages by one part of them after the other")
    grouped: dict[tuple[str, ...], list[Rule]] = {}
    for r in rules:
        grouped.setdefault(reversed_host(r.host), []).append(r)
    ordered = sorted(grouped.items())

    def make():
        def judge(batch: pa.RecordBatch) -> list:
            hosts, paths = batch.column("host").to_pylist(), batch.column("path").to_pylist()
            fitting = dict(sweep(hosts, ordered))
            found = [next((r for r in fitting[h] if p.startswith(r.path)), None) for h, p in zip(hosts, paths, strict=True)]
            return [
                pa.array([r and r.text for r in found], pa.string()),
                pa.array([r.verdict if r else default for r in found], pa.string()),
            ]

        return judge

    host, path = host_and_path(F.col(url))
    return add_columns(pages.withColumns({"host": host, "path": path}), "rule string, verdict string", make)
