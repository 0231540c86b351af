"""Fingerprints of documents as Merkle trees, in Spark's own functions.

The leaves are paragraphs: lines, or 32 characters of longer ones, so that
text without line breaks has branches too. A section ends after a paragraph
whose digest ends in 0, about every sixteenth, so that an inserted paragraph
changes its own section and leaves the others as they are. The sections'
digests make the root. A fingerprint holds all three levels.

Fingerprints are compared from the root down: equal roots mean equal texts,
sections that agree from either end are passed over, and only the paragraphs
of the sections between them are looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import free_name

#: A paragraph with its line break.
PARAGRAPH = r"[^\n]{1,32}\n?|\n"
#: Hex digits of a digest, and those kept of it in the fingerprint: the last ones.
WHOLE, SHORT = 32, 8
#: Paragraphs in a section at most.
SECTION = 64


def _pieces(digests: Column, width: int) -> Column:
    return F.regexp_extract_all(digests, F.lit(f".{{{width}}}"), F.lit(0))


def _sections(leaves: Column, width: int) -> Column:
    """Joined paragraph digests of ``width`` hex digits, cut into sections."""
    inner = f"(?:.{{{width - 1}}}[^0])"
    return F.regexp_extract_all(leaves, F.lit(f"{inner}{{0,{SECTION - 1}}}+.{{{width}}}|{inner}{{1,{SECTION - 1}}}+"), F.lit(0))


def add_fingerprint(documents: DataFrame, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """``documents`` with a fingerprint of column ``text``: the root's SHA-256, the
    sections' short digests and the paragraphs', with colons between. A null
    text counts as empty; repeated rows get the same fingerprint."""
    leaves, branches = free_name(documents, "leaves"), free_name(documents, "branches")
    short = lambda digests: F.array_join(F.transform(digests, lambda x: F.right(x, F.lit(SHORT))), "")
    digests = F.transform(F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(PARAGRAPH), F.lit(0)), F.md5)
    tree = documents.withColumn(leaves, digests)
    tree = tree.withColumn(branches, F.transform(_sections(F.array_join(leaves, ""), WHOLE), F.md5))
    root = F.sha2(F.array_join(branches, "").cast("binary"), 256)
    return tree.withColumn(into, F.concat_ws(":", root, short(F.col(branches)), short(F.col(leaves)))).drop(leaves, branches)


def _level(fingerprint: Column, level: int) -> Column:
    return F.split_part(fingerprint, F.lit(":"), F.lit(level))


def _agreeing(x: Column, y: Column) -> Column:
    """How many items two arrays have in common from their start on."""
    both = F.least(F.size(x), F.size(y))
    same = F.zip_with(F.slice(x, 1, both), F.slice(y, 1, both), lambda a, b: a == b)
    first = F.array_position(same, F.lit(False))
    return F.when(first == 0, both).otherwise(first - 1).cast("int")


def _between(x: Column, y: Column) -> tuple[Column, Column]:
    """How many items of ``x`` and ``y`` agree at the start, and at the end of what follows."""
    start = _agreeing(x, y)
    rest = lambda a: F.reverse(F.slice(a, start + 1, F.size(a)))
    return start, _agreeing(rest(x), rest(y))


def _with(values: list[Column], use) -> Column:
    """``use`` applied to ``values``, each worked out once."""
    named = F.struct(*(v.alias(f"v{i}") for i, v in enumerate(values)))
    return F.transform(F.array(named), lambda s: use(*(s[f"v{i}"] for i in range(len(values)))))[0]


def _differing(a: Column, b: Column, use) -> Column:
    """``use(before, x, y, after)`` for two fingerprints: the paragraphs of the
    sections in which they differ, and the number of those before and after."""

    def inside(digests_a, digests_b, own_a, own_b):
        def cut(start, end):
            count = lambda sections: (F.length(F.array_join(sections, "")) / SHORT).cast("int")
            middle = lambda own: _pieces(F.array_join(F.slice(own, start + 1, F.size(own) - start - end), ""), SHORT)
            return _with([count(F.slice(own_a, 1, start)), middle(own_a), middle(own_b), count(F.slice(own_a, F.size(own_a) - end + 1, end))], use)

        return _with([*_between(digests_a, digests_b)], cut)

    return _with([_pieces(_level(a, 2), SHORT), _pieces(_level(b, 2), SHORT), _sections(_level(a, 3), SHORT), _sections(_level(b, 3), SHORT)], inside)


def likeness(a: Column, b: Column) -> Column:
    """The share of paragraphs that two documents have in common, from their
    fingerprints: 1 for equal ones, 0 for documents without a common paragraph.
    In the sections that differ, a repeated paragraph counts once."""

    def share(before, x, y, after):
        kept = before + after
        larger = F.greatest(F.size(F.array_distinct(x)), F.size(F.array_distinct(y)), F.lit(1) - kept)
        return (kept + F.size(F.array_intersect(x, y))) / (kept + larger)

    return F.when(_level(a, 1) == _level(b, 1), 1.0).otherwise(_differing(a, b, share))


def edited_paragraphs(a: Column, b: Column) -> Column:
    """Numbers, from 0, of the paragraphs of ``b`` that are new or changed since ``a``.
    A paragraph that only moved counts as kept, and one that was taken out has no number."""

    def edited(before, x, y, after):
        numbered = F.transform(y, lambda p, i: F.struct(p.alias("p"), (i + before).alias("i")))
        return _with([F.array_except(y, x), numbered], lambda new, all_: F.transform(F.filter(all_, lambda s: F.array_contains(new, s["p"])), lambda s: s["i"]))

    return F.when(_level(a, 1) == _level(b, 1), F.array().cast("array<int>")).otherwise(_differing(a, b, edited))
