"""Metrics computed over an essay's array of words.

Counts are computed by sorting or hashing within each row, so no shuffle is needed and the cost is
at most ``O(n log n)`` in the essay length.
"""

from __future__ import annotations

from collections.abc import Sequence

from inkgrade.functions.sql import Sql, let, literal

MTLD_THRESHOLD = 0.72


def join_with_spaces(items: Sequence[Sql]) -> Sql:
    """Concatenate the items with spaces, returning null if any item is null."""
    return "concat(" + ", ' ', ".join(items) + ")"


def ngrams(items: Sql, n: int) -> Sql:
    """Return all overlapping ``n``-grams as space-separated strings."""
    if n == 1:
        return items
    ngram = join_with_spaces(
        [
            "source[k]",
            *(f"source[k + {offset}]" for offset in range(1, n - 1)),
            "closing",
        ]
    )
    return let(
        "source", items, f"transform({tail('source', n - 1)}, (closing, k) -> {ngram})"
    )


def tail(array_name: str, offset: int = 1) -> Sql:
    """Drop the first ``offset`` elements of the named array."""
    return f"slice({array_name}, {offset + 1}, size({array_name}))"


def sliding_windows(array_name: str, n: int) -> Sql:
    """Return a struct for each element of the named array, holding it and the next ``n - 1``.

    Positions past the end are null. The expression has no lambda, so exploding it stays within
    whole-stage codegen.
    """
    return f"arrays_zip({', '.join(tail(array_name, offset) for offset in range(n))})"


def ngram_repeat_rate(items: Sql, n: int) -> Sql:
    """Return the fraction of ``n``-grams that repeat an earlier one, or null if there are no n-grams."""
    rate = "try_divide(size(grams) - size(array_distinct(grams)), size(grams))"
    return let("grams", ngrams(items, n), rate)


def _run_length_encode(items: Sql, template: str) -> Sql:
    """Sort the items and evaluate ``template`` for each distinct ``item`` and its count ``n``."""
    run_ends = (
        "transform(ordered, (item, i) -> if(item = get(ordered, i + 1), 0, i + 1))"
    )
    run = template.format(
        item="ordered[stop - 1]", n="(stop - coalesce(get(stops, k - 1), 0))"
    )
    runs = let(
        "stops",
        f"filter({run_ends}, e -> e > 0)",
        f"transform(stops, (stop, k) -> {run})",
    )
    return let("ordered", f"sort_array({items})", runs)


def item_counts(items: Sql) -> Sql:
    """Count the occurrences of each distinct item, returning an array of ``(item, n)`` structs."""
    return _run_length_encode(items, "named_struct('item', {item}, 'n', bigint({n}))")


def total(values: Sql) -> Sql:
    """Return the sum of an array as a double."""
    return f"aggregate({values}, 0D, (so_far, term) -> so_far + term)"


def mean(values: Sql) -> Sql:
    """Return the mean of an array, or null if it is empty."""
    return let("sample", values, f"try_divide({total('sample')}, size(sample))")


def adjacent_cosine_similarities(bags: Sql) -> Sql:
    """Compute the cosine similarity of each pair of adjacent bags of words; 0 if either is empty.

    The dot product of the term counts is derived from three squared norms:
    ``2 a.b = |a + b|^2 - |a|^2 - |b|^2``.
    """

    def squared_norm(bag: Sql) -> Sql:
        return total(_run_length_encode(bag, "pow({n}, 2)"))

    bags_with_norms = f"""transform(
        transform({bags}, bag -> sort_array(bag)),
        bag -> named_struct('terms', bag, 'square', {squared_norm("bag")}))"""
    combined_squared_norm = squared_norm("concat(measured[j].terms, later.terms)")
    cosine = f"""coalesce(try_divide(
        {combined_squared_norm} - measured[j].square - later.square,
        2 * sqrt(measured[j].square * later.square)), 0D)"""
    similarities = f"transform({tail('measured')}, (later, j) -> {cosine})"
    return let("measured", bags_with_norms, similarities)


def concordance(items: Sql) -> Sql:
    """Pair each ``item`` with its position ``i``, sorted so that equal items are adjacent."""
    indexed = f"arrays_zip({items}, sequence(0, size({items}) - 1))"
    return f"""CAST(
        sort_array(slice({indexed}, 1, size({items}))) AS ARRAY<STRUCT<item: STRING, i: INT>>)"""


# Each repeat is packed into one long for fast sorting: its position in the high 32 bits, and the
# position of the item's previous occurrence in the low bits.
_PLACE = "shiftright(repeat, 32)"
_EARLIER = "(repeat & 2147483647)"


def _encode_repeat(position: Sql, previous_position: Sql) -> Sql:
    return f"shiftleft(bigint({position}), 32) + {previous_position}"


def _mtld_factor_count(repeats: Sql, length: Sql, threshold: float) -> Sql:
    """Count MTLD factors: segments that end when their type-token ratio falls to ``threshold``.

    The ratio only falls at an item whose previous occurrence is in the current segment, so only
    repeats are visited and two counters replace a set of seen words.
    """
    segment_length = f"({_PLACE} - segment.start + 1)"
    return f"""aggregate(
        sort_array({repeats}),
        named_struct('closed', 0, 'start', 0L, 'repeats', 0L),
        (segment, repeat) -> CASE
            WHEN {_EARLIER} < segment.start THEN segment
            WHEN ({segment_length} - segment.repeats - 1) / {segment_length} <= {literal(threshold)}
            THEN named_struct('closed', segment.closed + 1, 'start', {_PLACE} + 1, 'repeats', 0L)
            ELSE named_struct(
                'closed', segment.closed, 'start', segment.start, 'repeats', segment.repeats + 1)
        END,
        segment -> segment.closed + coalesce(
            try_divide(segment.repeats, {length} - segment.start) / {literal(1 - threshold)}, 0))"""


def mtld(concordance_col: str, threshold: float = MTLD_THRESHOLD) -> Sql:
    """Compute the measure of textual lexical diversity (McCarthy and Jarvis, 2010).

    The result is the mean of a forward and a backward pass. ``concordance_col`` names a column that
    holds the ``concordance`` of the words.
    """
    length = f"size({concordance_col})"
    previous = f"get({concordance_col}, k - 1)"
    encoded_repeat = (
        f"if({previous}.item = e.item, {_encode_repeat('e.i', f'{previous}.i')}, -1)"
    )
    repeats = f"filter(transform({concordance_col}, (e, k) -> {encoded_repeat}), repeat -> repeat >= 0)"
    reversed_repeat = _encode_repeat(
        f"{length} - 1 - {_EARLIER}", f"{length} - 1 - {_PLACE}"
    )
    forward, backward = (
        f"coalesce(try_divide({length}, {_mtld_factor_count(pass_repeats, length, threshold)}), {length})"
        for pass_repeats in (
            "repeats",
            f"transform(repeats, repeat -> {reversed_repeat})",
        )
    )
    return let("repeats", repeats, f"({forward} + {backward}) / 2")
