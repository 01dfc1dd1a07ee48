"""Boolean trigram queries that a regular expression implies.

Any match of ``secret[=:]`` holds the trigrams ``sec``, ``ecr``, ``cre`` and
``ret``. A query is a list of alternatives, each a set of trigrams that must
all occur in the text, lower-cased. Texts that meet no alternative cannot
match. None stands for "every text may match".
"""

from __future__ import annotations

from re import _parser

# More literal spellings, or more alternatives, than this and the part of the
# expression is left out of the query, which then only lets more texts pass.
MAX_SPELLINGS = 64

Query = list[frozenset[str]]


def _spellings(nodes) -> set[str] | None:
    """Every text the nodes can match, or None if there are too many."""
    texts = {""}
    for kind, value in nodes:
        options = _node_spellings(str(kind), value)
        if options is None or len(texts) * len(options) > MAX_SPELLINGS:
            return None
        texts = {a + b for a in texts for b in options}
    return texts


def _node_spellings(kind: str, value) -> set[str] | None:
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind == "SUBPATTERN":
        return _spellings(value[3])
    if kind == "BRANCH":
        parts = [_spellings(branch) for branch in value[1]]
        return None if None in parts else set().union(*parts)
    if kind == "MAX_REPEAT" and value[1] <= 4:
        once = _spellings(value[2])
        found: set[str] = set()
        for times in range(value[0], value[1] + 1):
            texts = {""}
            for _ in range(times):
                texts = {a + b for a in texts for b in once or ()}
                if len(texts) > MAX_SPELLINGS:
                    return None
            found |= texts
        return found if once is not None else None
    return None


def _require(texts: set[str]) -> Query | None:
    """One of these texts occurs: its trigrams all do."""
    if any(len(text) < 3 for text in texts):
        return None
    sets = {frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in texts}
    return [s for s in sets if not any(other < s for other in sets)]


def _both(left: Query | None, right: Query | None) -> Query | None:
    if left is None or right is None:
        return left if right is None else right
    if len(left) * len(right) > MAX_SPELLINGS:
        return min(left, right, key=len)
    return [a | b for a in left for b in right]


def trigram_query(pattern: str) -> Query | None:
    """The query implied by ``pattern``; None if it has no mandatory trigram."""

    def walk(nodes) -> Query | None:
        query, run = None, {""}
        for kind, value in nodes:
            options = _node_spellings(str(kind), value)
            if options is not None and len(run) * len(options) <= MAX_SPELLINGS:
                run = {a + b for a in run for b in options}
                continue
            query, run = _both(query, _require(run)), options or {""}
            if options is None and str(kind) == "SUBPATTERN":
                query = _both(query, walk(value[3]))
            elif options is None and str(kind) == "MAX_REPEAT" and value[0] > 0:
                query = _both(query, walk(value[2]))
        return _both(query, _require(run))

    found = walk(_parser.parse(pattern))
    return sorted(found, key=sorted) if found else None
