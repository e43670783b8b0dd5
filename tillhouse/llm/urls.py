"""URL allowlists and blocklists, in which the most specific rule takes precedence."""

import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    make_valid_utf8,
    regexp_extract,
    translate,
    when,
)

from tillhouse.llm.frames import map_slices
from tillhouse.sources.workspace import stage

VERDICTS = ("allow", "block")
# Maximum total rule length per broadcast trie, roughly 200,000 rules.
MAX_TRIE_CHARS = 2**22
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_PATH_SEGMENT_PATTERN = re.compile(r"[^/]*/|[^/]+")
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True, slots=True)
class UrlRule:
    """A rule that allows or blocks paths starting with ``path`` on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if (
            self.verdict not in VERDICTS
            or not self.host
            or self.path[:1] not in ("", "/")
        ):
            raise ValueError(
                f"a rule needs a verdict of {VERDICTS}, a host, and a path from the root: {self}"
            )


# A matching rule as (length, blocks, text). The largest tuple wins, so block overrides allow at equal length.
_RuleMatch = tuple[int, bool, str]


@dataclass(slots=True)
class _Node:
    """A trie node. Host labels and path segments can share ``children`` because only segments end with a slash."""

    children: dict[str, "_Node"] = field(default_factory=dict)
    endings: dict[str, _RuleMatch] = field(default_factory=dict)


class RuleTrie:
    """A trie of rules, keyed by host labels from right to left and then by path segments."""

    def __init__(self, rules: Iterable[UrlRule]) -> None:
        self._root = _Node()
        for rule in rules:
            host = rule.host.translate(_ASCII_LOWER_TABLE)
            segments = _PATH_SEGMENT_PATTERN.findall(rule.path)
            partial_segment = (
                segments.pop() if segments and not rule.path.endswith("/") else ""
            )
            node = self._root
            for key in [*reversed(host.split(".")), *segments]:
                node = node.children.setdefault(key, _Node())
            rule_match = (
                len(host + rule.path),
                rule.verdict == "block",
                host + rule.path,
            )
            node.endings[partial_segment] = max(
                rule_match, node.endings.get(partial_segment, rule_match)
            )

    def longest_match(self, host: str, path: str) -> _RuleMatch | None:
        """Return the longest matching rule, if any. Cost scales with URL length, not the number of rules."""
        return max(
            self._fits(host, [*_PATH_SEGMENT_PATTERN.findall(path), ""]), default=None
        )

    def _fits(self, host: str, segments: list[str]) -> Iterator[_RuleMatch]:
        domain_node = self._root
        for label in reversed(host.split(".")):
            node = domain_node = domain_node.children.get(label)
            if domain_node is None:
                return
            for segment in segments:
                prefixes = (segment[:size] for size in range(len(segment) + 1))
                candidates = (
                    prefixes
                    if len(segment) < len(node.endings)
                    else filter(segment.startswith, node.endings)
                )
                yield from filter(None, map(node.endings.get, candidates))
                node = node.children.get(segment) if segment.endswith("/") else None
                if node is None:
                    break


def _chunk_rules(rules: Iterable[UrlRule], max_chars: int) -> Iterator[list[UrlRule]]:
    chunk, n_chars = [], 0
    for rule in rules:
        if n_chars >= max_chars:
            yield chunk
            chunk, n_chars = [], 0
        chunk.append(rule)
        n_chars += len(rule.host) + len(rule.path)
    yield chunk


def _update_best_matches(urls: DataFrame, trie: RuleTrie) -> DataFrame:
    broadcast_trie = urls.sparkSession.sparkContext.broadcast(trie)

    def match_batch(batch: pa.RecordBatch) -> list:
        hosts, paths = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("host", "path")
        )
        return [
            *batch.columns,
            list(map(broadcast_trie.value.longest_match, hosts, paths)),
        ]

    matched = map_slices(
        urls,
        match_batch,
        f"{urls.schema.toDDL()}, found {urls.schema['fit'].dataType.simpleString()}",
    )
    return matched.withColumn("fit", greatest("fit", "found")).drop("found")


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    default: str = "allow",
    max_trie_chars: int = MAX_TRIE_CHARS,
) -> DataFrame:
    """Return each ``page_id`` with the ``host`` and ``path`` of its ``url``, the matched ``rule`` and the ``verdict``.

    The host follows the first ``://``, has ASCII letters lowercased, and includes any port or user name. A null URL,
    or one without ``://``, has an empty host and path. If no rule matches, ``rule`` is null and ``default`` applies.
    Rows are evaluated independently, without a shuffle. Rule lists longer than ``max_trie_chars`` are split into
    several tries and applied sequentially, with the same result.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}, got {default!r}")
    url = make_valid_utf8(coalesce("url", lit("")))
    urls = pages.select(
        "page_id",
        translate(
            regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
            string.ascii_uppercase,
            string.ascii_lowercase,
        ),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        lit(None).cast("struct<length: int, blocks: boolean, text: string>"),
    ).toDF("page_id", "host", "path", "fit")
    for chunk_index, chunk in enumerate(_chunk_rules(rules, max_trie_chars)):
        urls = _update_best_matches(
            stage(urls) if chunk_index else urls, RuleTrie(chunk)
        )
    verdict = (
        when(col("fit").isNull(), default)
        .when(col("fit.blocks"), "block")
        .otherwise("allow")
    )
    return urls.select(
        "page_id",
        "host",
        "path",
        col("fit.text").alias("rule"),
        verdict.alias("verdict"),
    )
