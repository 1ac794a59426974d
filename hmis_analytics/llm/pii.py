"""Personal data in texts: patterns propose, checksums confirm, context scores.

Each kind has a regular expression that proposes spans, a validator (digit
counts, number ranges, Luhn, mod 97) that confirms them, and context words
whose presence close by raises the score. Kinds with a strong form pass
without context; a national identity number needs a context word.

Everything is column expressions over one row, so the work splits with the
rows. Texts without a digit or an at sign are settled by one scan. Positions
count code points, ends are exclusive.

Defined results: a NULL or empty text has no spans; repeated rows give
repeated results; an input column named like the result is replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hmis_analytics.llm.expressions import let, total

#: Hits are summed up in blocks of this many, so that positions in texts with very many hits stay cheap.
_BLOCK = 256
#: Characters of a page, by which places in long texts are reached.
_PAGE = 4_000


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _digit_count(hit: Column, least: int, most: int) -> Column:
    return F.length(_digits(hit)).between(least, most)


def luhn_valid(hit: Column) -> Column:
    """The digits pass the Luhn checksum."""

    def add(digit: Column, i: Column) -> Column:
        doubled = digit.cast("long") * F.when(i % 2 == 1, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return total(F.transform(F.split(F.reverse(_digits(hit)), ""), add)) % 10 == 0


def mod97_valid(hit: Column) -> Column:
    """The account number, its first four characters moved to the end, leaves 1 modulo 97."""
    text = F.upper(F.regexp_replace(hit, " ", ""))
    moved = F.concat(F.substr(text, F.lit(5)), F.substring(text, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        value = F.ascii(char) - F.when(char <= "9", 48).otherwise(55)
        return (rest * F.when(value > 9, 100).otherwise(10) + value).cast("long") % 97

    return F.aggregate(F.split(moved, ""), F.lit(0).cast("long"), step) == 1


def _small_parts(hit: Column) -> Column:
    """Each dotted part is at most 255; leading zeros don't count."""
    parts = F.transform(F.split(hit, r"\."), lambda p: F.lpad(F.ltrim(p, F.lit("0")), 3, "0"))
    lengths = F.transform(F.split(hit, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))))
    return F.forall(parts, lambda p: p <= "255") & F.forall(lengths, lambda n: n <= 3)


#: Countries by the length of their account numbers.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FK FI FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers in groups of four, as long as their country has them; other countries' as long as they go."""

    def body(length: int) -> str:
        groups, rest = divmod(length - 4, 4)
        return f"[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}" + (f" ?[A-Z0-9]{{{rest}}}" if rest else "")

    known = "|".join(" ".join(_IBAN_COUNTRIES.values()).split())
    sized = "|".join(f"(?:{names.replace(' ', '|')}){body(length)}" for length, names in _IBAN_COUNTRIES.items())
    other = rf"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{sized}|{other})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data; ``score`` is what a valid hit has without context."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


# A run is only entered at its start or where the last hit ended: the same
# leftmost hits as without the guard, without rescanning long runs.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda hit: F.lit(True),
        0.9,
        "mail|contact|write",
    ),
    Kind(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _small_parts,
        0.7,
        "ip|address|server|host",
    ),
    Kind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        lambda hit: _digit_count(hit, 14, 19) & luhn_valid(hit),
        0.8,
        "card|credit|debit|visa|pay",
    ),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda hit: _digit_count(hit, 10, 15), 0.7, "phone|call|tel|mobile|fax"),
    Kind(
        "iban",
        _iban_pattern(),
        mod97_valid,
        0.8,
        "iban|account|bank",
    ),
    Kind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda hit: F.lit(True),
        0.4,
        "ssn|social|security|identity",
    ),
)

SPAN = "struct<kind:string,start:int,end:int,score:double>"
BASE_KINDS = ("email", "ip", "card", "phone")


def _positions(gaps: Column, hits: Column) -> Column:
    """(hit, start) of each hit, from the texts between hits and the hits."""

    def of_sizes(sizes: Column) -> Column:
        blocks = F.transform(
            F.sequence(F.lit(0), F.floor((F.size(sizes) - 1) / _BLOCK).cast("int")),
            lambda b: total(F.slice(sizes, b * _BLOCK + 1, F.lit(_BLOCK))),
        )

        def of_blocks(sums: Column) -> Column:
            def of_bases(bases: Column) -> Column:
                def place(hit: Column, i: Column) -> Column:
                    block = F.floor(i / _BLOCK).cast("int")
                    before = total(F.slice(sizes, block * _BLOCK + 1, i % _BLOCK))
                    start = F.get(bases, block) + before + F.length(F.get(gaps, i))
                    return F.struct(hit.alias("hit"), start.cast("int").alias("start"))

                return F.transform(hits, place)

            return let(F.transform(sums, lambda s, b: total(F.slice(sums, F.lit(1), b))), of_bases)

        return let(blocks, of_blocks)

    sizes = F.transform(hits, lambda hit, i: (F.length(hit) + F.length(F.get(gaps, i))).cast("long"))
    return let(sizes, of_sizes)


def _pages(text: Column) -> Column:
    """A text cut into pages of ``_PAGE`` characters, which are found without counting from its start."""
    return F.when(F.length(text) > _PAGE, F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE}}}"), F.lit(0))).otherwise(F.array(text))


def _cut(text: Column, pages: Column, start: Column, size: Column) -> Column:
    """``size`` characters of the text from ``start``, counted from 0."""
    page = F.floor(start / _PAGE).cast("int")
    near = F.concat(F.coalesce(F.get(pages, page), F.lit("")), F.coalesce(F.get(pages, page + 1), F.lit("")))
    return F.when(size <= _PAGE, F.substr(near, start - page * _PAGE + 1, size)).otherwise(F.substr(text, start + 1, size))


def _spans(text: Column, pages: Column, kind: Kind, window: int) -> Column:
    """Confirmed and scored spans of one kind."""

    def scored(found: Column) -> Column:
        start, end = found["start"], found["start"] + F.length(found["hit"])
        left = F.greatest(start - window, F.lit(0))
        around = F.concat_ws(" ", _cut(text, pages, left, start - left), _cut(text, pages, end, F.lit(window)))
        near = F.lower(around).rlike(rf"\b(?:{kind.context})")
        score = F.lit(kind.score) + F.when(near, 0.1 if kind.score > 0.5 else 0.4).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))

    def located(hits: Column) -> Column:
        positions = let(F.split(text, kind.pattern, -1), lambda gaps: _positions(gaps, hits))
        placed = F.filter(positions, lambda found: kind.valid(found["hit"]))
        return F.when(F.size(hits) > 0, F.transform(placed, scored)).otherwise(F.array().cast(f"array<{SPAN}>"))

    return let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), located)


def find_pii(
    docs: DataFrame, text_col: str = "text", result_col: str = "pii", window: int = 40, min_score: float = 0.5
) -> DataFrame:
    """Add ``result_col``: the spans of personal data, by start and then kind.

    ``window`` is how many characters on either side context words may stand
    in; spans under ``min_score`` are left out.
    """

    def search(text: Column) -> Column:
        spans = let(_pages(text), lambda pages: F.flatten(F.array(*(_spans(text, pages, kind, window) for kind in KINDS))))
        accepted = F.filter(spans, lambda s: s["score"] >= min_score)
        order = F.create_map(*(F.lit(x) for i, k in enumerate(KINDS) for x in (k.name, i)))
        keyed = F.transform(accepted, lambda s: F.struct(s["start"].alias("at"), order[s["kind"]].alias("no"), s.alias("span")))
        return F.transform(F.array_sort(keyed), lambda k: k["span"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    found = F.when(text.rlike("[0-9@]"), let(text, search)).otherwise(F.array().cast(f"array<{SPAN}>"))
    return docs.withColumn(result_col, found)


def redact(docs: DataFrame, text_col: str = "text", spans_col: str = "pii") -> DataFrame:
    """Replace each span in ``text_col`` by its kind in brackets; overlapping spans give one mark."""

    def rebuilt(text: Column, pages: Column, ends: Column, blocks: Column, spans: Column) -> Column:
        def end_before(i: Column) -> Column:
            # The greatest end in the whole blocks before, and in the begun one.
            block = F.floor(i / _BLOCK).cast("int")
            whole, begun = F.slice(blocks, F.lit(1), block), F.slice(ends, block * _BLOCK + 1, i % _BLOCK)
            return F.greatest(F.array_max(whole), F.array_max(begun), F.lit(0))

        def piece(span: Column, i: Column) -> Column:
            return let(
                end_before(i),
                lambda done: F.when(
                    span["start"] >= done,
                    F.concat(_cut(text, pages, done, span["start"] - done), F.lit("["), F.upper(span["kind"]), F.lit("]")),
                ).otherwise(""),
            )

        return F.concat(F.array_join(F.transform(spans, piece), ""), F.substr(text, end_before(F.size(spans)) + 1))

    def masked(row: Column) -> Column:
        def with_blocks(ends: Column) -> Column:
            numbers = F.sequence(F.lit(0), F.floor((F.size(ends) - 1) / _BLOCK).cast("int"))
            blocks = F.transform(numbers, lambda b: F.array_max(F.slice(ends, b * _BLOCK + 1, F.lit(_BLOCK))))
            return let(blocks, lambda b: let(_pages(row["t"]), lambda pages: rebuilt(row["t"], pages, ends, b, row["s"])))

        return let(F.transform(row["s"], lambda s: s["end"]), with_blocks)

    changed = let(F.struct(F.col(text_col).alias("t"), F.col(spans_col).alias("s")), masked)
    return docs.withColumn(text_col, F.when(F.size(spans_col) > 0, changed).otherwise(F.col(text_col)))
