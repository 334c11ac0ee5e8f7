"""Personal data in texts: patterns propose, checksums confirm, context scores."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of an account number by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD", 28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _iban(length: int, countries: str) -> str:
    """An account number of just this length, in groups of four that may have a space between them."""
    fours, rest = divmod(length - 4, 4)
    return rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{fours}}}" + (rf"\x20?[A-Z0-9]{{{rest}}}" if rest else "")


# Each pattern starts only where its first run of characters starts, or where
# the last match ended, and gives back nothing of a run: the time stays in
# proportion to the text, also for very long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(_iban(*x) for x in IBAN_LENGTHS.items()) + r")(?![A-Za-z0-9])",
    "secret": r"\b[A-Za-z0-9_+/=-]{20,}+",
}
KINDS = tuple(PATTERNS)
# A text without this character holds no match of the kind.
NEEDS = {"email": "@", "phone": "+"}
CONTEXT = {
    "email": "mail|contact|write to",
    "ip": r"\bip\b|address|host|server",
    "card": "card|visa|master|credit|payment",
    "phone": "phone|call|tel|mobile|fax",
    "iban": "iban|bank|account|transfer",
    "secret": r"token|secret|passw|credential|(?:api|access|private|auth)[\x20_-]?key",
}
# Score of a confirmed match without such a word near it.
ALONE = {"iban": 0.5, "secret": 0.3}
CONTEXT_CHARS = 40
# Long lists and texts are taken in pieces of these sizes, so that the time for many matches stays in proportion.
LIST_PIECE = 128
TEXT_PIECE = 1000


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _mod97(match: Column) -> Column:
    """The account number's check remainder: first four characters last, letters as 10 to 35."""
    plain = F.upper(F.translate(match, " ", ""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))
    code = lambda c: F.when(F.ascii(c) >= 65, F.ascii(c) - 55).otherwise(F.ascii(c) - 48)
    return F.aggregate(F.split(turned, ""), F.lit(0),
                       lambda sum_, c: F.when(c == "", sum_).otherwise(
                           (sum_ * F.when(F.ascii(c) >= 65, 100).otherwise(10) + code(c)) % 97))


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        # Parts may have leading zeros and any length.
        return F.forall(F.split(match, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
            F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(0)) <= 255)
    if kind == "card":
        return F.length(_digits(match)).between(14, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    if kind == "iban":
        return _mod97(match) == 1
    if kind == "secret":
        return match.rlike("[0-9]") & match.rlike("[A-Za-z]")
    return F.lit(True)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once."""
    return F.get(F.transform(F.array(value), body), 0)


def _sums(values: Column) -> Column:
    """Running sums of a short list."""
    return F.aggregate(values, F.array().cast("array<int>"), lambda sums, x: F.concat(
        sums, F.array(F.coalesce(F.get(sums, F.size(sums) - 1), F.lit(0)) + x)))


def running_sums(values: Column) -> Column:
    """Running sums of a list of any length: within pieces, then over the pieces' totals."""
    def joined(pieces: Column) -> Column:
        totals = _sums(F.transform(pieces, lambda piece: F.get(piece, F.size(piece) - 1)))
        return F.flatten(F.zip_with(pieces, F.concat(F.array(F.lit(0)), totals), lambda piece, before: F.transform(
            F.coalesce(piece, F.array().cast("array<int>")), lambda x: x + before)))

    starts = lambda list_: F.sequence(F.lit(1), F.greatest(F.size(list_), F.lit(1)), F.lit(LIST_PIECE))
    in_pieces = lambda list_: _let(F.transform(starts(list_), lambda at: _sums(F.slice(list_, at, F.lit(LIST_PIECE)))), joined)
    return _let(values, lambda list_: F.when(F.size(list_) <= LIST_PIECE, _sums(list_)).otherwise(in_pieces(list_)))


def _ends(text: Column, matches: Column, kind: str) -> Column:
    """Where the matches end, from the lengths of what lies between them."""
    gaps = F.split(text, PATTERNS[kind], -1)
    return running_sums(F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches, lambda gap, match: F.length(gap) + F.length(match)))


def _before(start: Column) -> Column:
    """The characters before a place, from the column ``_pieces``."""
    piece = F.floor(start / TEXT_PIECE).cast("int")
    near = F.concat(F.coalesce(F.get("_pieces", piece - 1), F.lit("")), F.coalesce(F.get("_pieces", piece), F.lit("")))
    end = start - F.greatest(piece - 1, F.lit(0)) * TEXT_PIECE
    first = F.greatest(end - CONTEXT_CHARS, F.lit(0))
    return F.substr(near, first + 1, end - first)


def _entries(kind: str) -> Column:
    """Confirmed matches of a kind, from the columns ``_text``, ``_pieces`` and ``_<kind>`` (its raw matches)."""
    matches = F.col(f"_{kind}")
    placed = F.zip_with(matches, _ends(F.col("_text"), matches, kind), lambda match, end: F.struct(
        match.alias("match"), (end - F.length(match)).alias("start"), end.alias("end")))

    def entry(x: Column) -> Column:
        near = F.lower(_before(x["start"]))
        return F.struct(x["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"), F.lit(kind).alias("kind"), x["end"].alias("end"),
                        F.when(near.rlike(CONTEXT[kind]), 0.9).otherwise(ALONE.get(kind, 0.6)).alias("score"))

    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int,score:double>>")
    confirmed = F.filter(placed, lambda x: _valid(kind, x["match"]))
    return F.when(F.size(matches) > 0, F.transform(confirmed, entry)).otherwise(none)


def find_pii(frame: DataFrame, text: str = "text", least_score: float = 0.6) -> DataFrame:
    """Add ``pii``: the personal data of each text, ordered by start, then by kind.

    Each entry has ``kind``, ``start``, ``end`` (characters, end exclusive) and
    ``score``. A confirmed match scores 0.6 by itself and 0.9 with a word of
    its kind in the 40 characters before it. A bank account number, whose
    checksum is short, needs such a word or else scores 0.5, and so does a
    secret (a key, token or password of 20 characters or more with letters
    and digits), which else scores 0.3. Entries below
    ``least_score`` are left out. Null and empty texts have an empty list; a
    column named ``pii`` is replaced; other columns and repeated rows pass
    unchanged.
    """
    rows = frame.select(F.struct(*[F.col(f"`{c}`") for c in frame.columns if c != "pii"]).alias("_row"),
                        F.coalesce(F.col(text), F.lit("")).alias("_text"))
    none = F.array().cast("array<string>")
    rows = rows.select("*", F.regexp_extract_all("_text", F.lit(f"(?s).{{1,{TEXT_PIECE}}}"), 0).alias("_pieces"), *[
        (F.when(F.contains("_text", F.lit(NEEDS[kind])), F.regexp_extract_all("_text", F.lit(PATTERNS[kind]), 0))
         .otherwise(none) if kind in NEEDS else
         F.regexp_extract_all("_text", F.lit(PATTERNS[kind]), 0)).alias(f"_{kind}") for kind in KINDS])
    pii = F.array_sort(F.filter(F.concat(*[_entries(kind) for kind in KINDS]), lambda x: x["score"] >= least_score))
    kept = [c for c in frame.columns if c != "pii"]
    return rows.select(*[F.col("_row").getField(c).alias(c) for c in kept], F.transform(pii, lambda x: F.struct(
        x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["score"].alias("score"))).alias("pii"))


def span_list(pii: Column) -> Column:
    """Entries as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(pii, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
