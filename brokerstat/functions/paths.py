"""Dotted metric paths: node access, node removal and glob matching.

A path such as ``servers.<host>.KafkaBrokerTopicMetrics.<topic>.<measure>.<rate>``
is a list of nodes separated by dots.  Nodes are counted from 0 and empty nodes
count as nodes.  A topic name holding a dot shifts every later node, which is
why topic selectors match a fixed node count.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nodes(path="path") -> Column:
    """The path split into its nodes (a literal-dot split, empty nodes kept).

    The pattern is an escaped single character, which the JVM splits without
    running the regex engine.
    """
    return F.split(_col(path), "\\.", -1)


def node(path="path", n: int = 3) -> Column:
    """Node ``n`` (0-based) of the path, or null when the path is shorter."""
    return F.get(nodes(path), n)


def node_count(path="path") -> Column:
    return F.size(nodes(path))


def drop_node(path="path", n: int = 1, known_nodes: int | None = None) -> Column:
    """The path with node ``n`` removed and the remaining nodes re-joined.

    Written as two anchored replacements (node ``n`` followed by a dot, or node
    ``n`` as the last node) so it compiles to plain code instead of a lambda
    over an array.  A path with ``n`` or fewer nodes is returned unchanged.
    ``known_nodes`` skips counting when the caller already knows the count
    (paths that matched a glob of fixed length).
    """
    p = _col(path)
    if known_nodes is not None and known_nodes > n + 1:
        return F.regexp_replace(p, "^((?:[^.]*\\.){%d})[^.]*\\." % n, "$1")
    count = node_count(p)
    inner = F.regexp_replace(p, "^((?:[^.]*\\.){%d})[^.]*\\." % n, "$1")
    if n == 0:
        last = F.lit("")
    else:
        last = F.regexp_replace(p, "^((?:[^.]*\\.){%d}[^.]*)\\.[^.]*$" % (n - 1), "$1")
    return F.when(count > n + 1, inner).when(count == n + 1, last).otherwise(p)


def _glob_body(pattern: str) -> str:
    out = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            out.append("[^.]*")
        elif ch == "{":
            depth, j = 1, i + 1
            while j < len(pattern) and depth:
                depth += {"{": 1, "}": -1}.get(pattern[j], 0)
                j += 1
            if depth:
                raise ValueError(f"unbalanced brace in glob {pattern!r}")
            inner = pattern[i + 1:j - 1]
            alternatives, depth, start = [], 0, 0
            for pos, c in enumerate(inner):
                if c == "{":
                    depth += 1
                elif c == "}":
                    depth -= 1
                elif c == "," and depth == 0:
                    alternatives.append(inner[start:pos])
                    start = pos + 1
            alternatives.append(inner[start:])
            out.append("(?:" + "|".join(_glob_body(a) for a in alternatives) + ")")
            i = j
            continue
        else:
            out.append(re.escape(ch))
        i += 1
    return "".join(out)


def glob_to_regex(pattern: str) -> str:
    """A fully anchored Java regex for a path glob.

    ``*`` matches any run of characters without a dot (so node counts must
    agree), ``{a,b}`` matches one of the alternatives, every other character
    matches itself, case-sensitively.
    """
    return "^" + _glob_body(pattern) + "$"


def glob_node_count(pattern: str) -> int | None:
    """Nodes every path matching the glob has, or None when alternatives vary it."""
    depth, dots = 0, 0
    for ch in pattern:
        if ch == "{":
            depth += 1
        elif ch == "}":
            depth -= 1
        elif ch == "." and depth == 0:
            dots += 1
        elif ch == "." and depth > 0:
            return None
    return dots + 1


def glob_literal_suffix(pattern: str) -> str:
    """The literal text after the last wildcard (empty when the glob ends in one)."""
    cut = -1
    for ch in "*}]?":
        cut = max(cut, pattern.rfind(ch))
    return pattern[cut + 1:]


def glob_literal_prefix(pattern: str) -> str:
    """The literal text before the first wildcard; Parquet can skip on it."""
    cut = len(pattern)
    for ch in "*{[?":
        pos = pattern.find(ch)
        if pos >= 0:
            cut = min(cut, pos)
    return pattern[:cut]


def literal_ends(pattern: str, dropped: int) -> tuple[str, str]:
    """The text that starts and ends every path matching the glob once node ``dropped`` is removed.

    Both are whole nodes with their dots and leave at least one node between them.  The glob has no
    dots inside braces.
    """
    parts = pattern.split(".")
    rest = ".".join(parts[:dropped] + parts[dropped + 1:])
    head, tail = glob_literal_prefix(rest), glob_literal_suffix(rest)
    if tail == rest or "." not in tail:
        tail = ""
    return head[:head.rfind(".") + 1], tail[tail.find("."):] if tail else ""


def path_matches_glob(pattern: str, path="path") -> Column:
    """True when the glob matches the whole path.

    The literal prefix is tested with ``startswith`` as well, which Spark
    pushes into the Parquet scan as a row-group filter.
    """
    cond = _col(path).rlike(glob_to_regex(pattern))
    # Cheap literal tests first: conjuncts short-circuit, so the regex only
    # runs on rows that already have the right head and tail.
    suffix = glob_literal_suffix(pattern)
    if suffix and suffix != pattern:
        cond = _col(path).endswith(suffix) & cond
    prefix = glob_literal_prefix(pattern)
    if prefix:
        cond = _col(path).startswith(prefix) & cond
    return cond
