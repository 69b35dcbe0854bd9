"""Direct identifiers in a text, found by pattern with built-in functions.

A *span* is a struct of ``start``, ``rank``, ``end``, ``kind``, ``value`` and ``replacement``, in
code points from 0 with the end exclusive. Spans sort by start and then by the rank of their kind.
"""

import codecs
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    concat,
    concat_ws,
    decode,
    encode,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    when,
    zip_with,
)

from fundsift.llm.lambdas import let, prefix_scan


def _digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_address(match: Column) -> Column:
    at_most_255 = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return match.rlike(rf"^{at_most_255}(?:\.{at_most_255}){{3}}$")


def _is_card(match: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add(total: Column, from_end: Column) -> Column:
            digit = substring(digits, -from_end, 1).cast("int")
            doubled = when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
            return total + when(from_end % 2 == 0, doubled).otherwise(digit)

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add)
        return length(digits).between(14, 19) & (checksum % 10 == 0)

    return (length(match) >= 14) & let(_digits(match), passes_luhn)


def _is_phone(match: Column) -> Column:
    return length(_digits(match)).between(10, 15)


@dataclass(frozen=True)
class _Kind:
    pattern: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


# The patterns never give back what they took and never restart inside a run that has failed. That
# changes no match, but keeps time linear and the stack flat on very long runs of letters or digits.
_KINDS = {
    "email": _Kind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        lower,
    ),
    "ip": _Kind(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_address, lower),
    "card": _Kind(r"[0-9](?:[ -]?[0-9])++", _is_card, _digits),
    "phone": _Kind(r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, _digits),
}
KINDS = tuple(_KINDS)


def span(
    kind: str, match: Column, end: Column, value: Column, replacement: Column
) -> Column:
    """The span of a ``match`` that stops at ``end``. Kinds that are no identifiers rank last."""
    return struct(
        (end - length(match)).alias("start"),
        lit((*KINDS, kind).index(kind)).alias("rank"),
        end.alias("end"),
        lit(kind).alias("kind"),
        value.alias("value"),
        replacement.alias("replacement"),
    )


def located(
    text: Column, pattern: str, describe: Callable[[Column, Column], Column]
) -> Column:
    """What ``describe`` makes of each match and its end, leaving out nulls."""

    def placed(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        steps = zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        described = zip_with(matches, prefix_scan(steps, lambda a, b: a + b), describe)
        return when(size(matches) > 0, array_compact(described)).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), placed)


def identifier_spans(text: Column) -> Column:
    """The sorted spans of email and IP addresses, card numbers and phone numbers.

    Each kind is matched by itself, leftmost first and without overlap. A match that fails its
    check is dropped, and no part of it is tried again. A null text has none.
    """

    def spans_of(name: str, kind: _Kind) -> Column:
        def describe(match: Column, end: Column) -> Column:
            found = span(name, match, end, kind.canonical(match), lit(f"[{name}]"))
            return when(kind.is_valid(match), found)

        return located(text, kind.pattern, describe)

    spans = sort_array(concat(*(spans_of(*each) for each in _KINDS.items())))
    return when(text.rlike("[0-9@]"), spans).otherwise(array())


def gaps_between(text: Column, spans: Column) -> Column:
    """The ``start`` and ``text`` of what lies before, between and after sorted spans."""
    # Four bytes a character allow cutting anywhere at once, where UTF-8 is walked from the start.
    byte_order_mark = lit(codecs.BOM_UTF32_BE)

    def cut(wide: Column) -> Column:
        def gap(start: Column, end: Column) -> Column:
            part = substring(wide, 4 * start + 1, 4 * greatest(end - start, lit(0)))
            plain = decode(concat(byte_order_mark, part), "UTF-32")
            return struct(start.alias("start"), plain.alias("text"))

        starts = array_prepend(prefix_scan(spans["end"], greatest), 0)
        return zip_with(starts, array_append(spans["start"], length(text)), gap)

    return let(encode(text, "UTF-32"), cut)


def replaced(text: Column, spans: Column) -> Column:
    """The text with each of the sorted spans, which may overlap, given its replacement."""
    pieces = zip_with(
        gaps_between(text, spans),
        spans,
        lambda gap, following: concat_ws("", gap["text"], following["replacement"]),
    )
    return array_join(pieces, "")
