"""Allow and block lists for URLs, as a trie over reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from wakeline.llm.columns import append_columns

FIELDS = [T.StructField("host", T.StringType()), T.StructField("path", T.StringType()),
          T.StructField("rule", T.StringType()), T.StructField("verdict", T.StringType())]
_ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    for end in "?#":
        rest = rest.partition(end)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_ASCII_LOWER), slash + path


class UrlTrie:
    """Entries such as ``example.com/de/``: a host with its subdomains, and a start of the path.

    A node's children are keyed by the next host label from the right, then by
    whole path segments with their slash. An entry that ends inside a segment
    is kept at the segment's node as a stub and matches by prefix.
    """

    def __init__(self, block: Iterable[str] = (), allow: Iterable[str] = ()):
        self.root: dict = {}
        for verdict, entries in (("block", block), ("allow", allow)):
            for entry in entries:
                self._add(entry, verdict)

    def _add(self, entry: str, verdict: str) -> None:
        host, slash, path = entry.partition("/")
        node = self.root
        for label in reversed(host.translate(_ASCII_LOWER).split(".")):
            node = node.setdefault(("host", label), {})
        *whole, stub = (slash + path).split("/")
        for segment in whole:
            node = node.setdefault(("path", segment), {})
        # A block entry and an allow entry that are the same: allow holds.
        node.setdefault("stubs", {})[stub] = (entry, verdict)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The entry with the most host labels that fits, and of those the one with the longest path."""
        node, best = self.root, None
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.get(("host", label))
            if node is None:
                break
            best = self._match_path(node, segments) or best
        return best

    @staticmethod
    def _match_path(node: dict, segments: Sequence[str]) -> tuple[str, str] | None:
        best = None
        for segment in segments:
            stubs = node.get("stubs")
            if stubs:
                fits = [s for s in stubs if segment.startswith(s)]
                best = stubs[max(fits, key=len)] if fits else best
            node = node.get(("path", segment))
            if node is None:
                break
        return best


def filter_urls(pages: DataFrame, block: Sequence[str], allow: Sequence[str], url: str = "url",
                default: str = "allow") -> DataFrame:
    """Judge each row's URL: columns ``host``, ``path``, ``rule`` and ``verdict`` are added.

    The lists are arguments, so their size is what the caller holds; the trie
    built from them is broadcast once. A URL that no entry fits, also a null
    or malformed one, gets the ``default`` verdict and a null rule.
    """
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(block, allow))

    def start():
        def judge(urls: pa.Array):
            split = [split_url(u) for u in urls.to_pylist()]
            found = [trie.value.match(*s) if s[0] else None for s in split]
            return ([s[0] for s in split], [s[1] for s in split], [f and f[0] for f in found],
                    [f[1] if f else default for f in found])

        return judge

    return append_columns(pages, url, FIELDS, start)
