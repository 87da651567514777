"""Format-preserving pseudonyms for personal data, as one projection in SQL.

Numbers and dates that pass validation are permuted by a keyed Feistel network
within their own format: a card number stays a number of the same length and
grouping with a valid check digit, an address of four octets stays
one, a calendar date stays a calendar date. The permutation depends on the
value and the key only, so equal values stay linked across documents, however
they are punctuated, and different values never collide.

E-mail names and long hexadecimal credentials are not numbers of a fixed size;
a keyed hash replaces them.

Odd input: a null text stays null, an empty one empty; a text without personal
data is returned unchanged to the byte; all other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_END = r"(?![0-9A-Za-z])"
EMAIL = r"[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+"
ADDRESS = rf"(?<![0-9]\.){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9A-Za-z]|\.[0-9])"
#: A time of day may follow a date.
_DATE_END = r"(?![0-9A-SU-Za-z]|T(?![0-9]))"
YEAR_FIRST = rf"(?:19|20)[0-9]{{2}}([-/.])[0-9]{{1,2}}\1[0-9]{{1,2}}{_DATE_END}"
YEAR_LAST = rf"[0-9]{{1,2}}([-/.])[0-9]{{1,2}}\2(?:19|20)[0-9]{{2}}{_DATE_END}"
SOCIAL = rf"[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_END}"
PHONE = rf"(?:\+[0-9]{{1,3}}[ .-]?)?(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-])[0-9]{{3}}[ .-]?[0-9]{{4}}{_END}"
_DATED = r"(?:(?:19|20)[0-9]{2}[-/.][0-9]{1,2}[-/.]|[0-9]{1,2}[-/.][0-9]{1,2}[-/.](?:19|20)[0-9]{2})"
#: A country code and 7 to 15 digits in all, grouped in any way; a date after it is not part of it.
INTERNATIONAL = rf"\+[1-9](?:(?:[ .()/-]{{1,3}}(?!{_DATED}))?[0-9]){{6,14}}{_END}"
#: Country codes of one and two digits; all others have three.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
IBAN = rf"[A-Z]{{2}}[0-9]{{2}}(?: ?[0-9A-Z]{{4}}){{2,7}}(?: ?[0-9A-Z]{{1,3}})?{_END}"
#: 13 to 19 digits in groups of two or more: single digits with spaces between are tables, not accounts.
ACCOUNT = rf"[0-9](?:(?:(?<=[0-9]{{2}})[ -](?=[0-9]{{2}}))?[0-9]){{12,18}}{_END}"
SECRET = rf"[0-9A-Fa-f]{{32,64}}{_END}"
#: Alternatives in order of precedence; none starts inside a word or number.
PERSONAL = "(?<![0-9A-Za-z])(?:" + "|".join(
    [EMAIL, ADDRESS, YEAR_FIRST, YEAR_LAST, SOCIAL, PHONE, INTERNATIONAL, IBAN, ACCOUNT, SECRET]) + ")"

#: Characters of the shortest account number.
SHORTEST = 13

#: Days from 1900-01-01 to 2099-12-31: 73049 = 17 * 4297.
FIRST_DAY, DAY_HALVES = "1900-01-01", (17, 4297)


def _keyed(key: str, *parts: Column) -> Column:
    """64 hexadecimal digits that depend on the key and all parts."""
    return F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts)), 256)


def _feistel(left: Column, right: Column, sizes: tuple[Column, Column], key: str, kind: Column) -> Column:
    """Permute the pairs (left, right) with left < sizes[0] and right < sizes[1]."""

    def step(state: Column, i: Column) -> Column:
        def moved(value: Column, other: Column, size: Column) -> Column:
            noise = F.conv(F.substring(_keyed(key, kind, i, other), 1, 15), 16, 10).cast("long")
            return (value + noise % size) % size

        even = i % 2 == 0
        return F.struct(
            F.when(even, moved(state["l"], state["r"], sizes[0])).otherwise(state["l"]).alias("l"),
            F.when(even, state["r"]).otherwise(moved(state["r"], state["l"], sizes[1])).alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _permuted_digits(digits: Column, key: str) -> Column:
    """Another string of as many digits; 2 to 36 digits."""
    cut = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - cut
    sizes = tuple(F.pow(F.lit(10.0), n).cast("long") for n in (cut, rest))
    halves = _feistel(F.substr(digits, F.lit(1), cut), F.substr(digits, cut + 1), sizes, key, F.length(digits))
    return _with(halves, lambda h: F.concat(F.lpad(h["l"].cast("string"), cut, "0"),
                                            F.lpad(h["r"].cast("string"), rest, "0")))


def _check_digit(body: Column) -> Column:
    """The digit that makes ``body`` plus itself pass the Luhn test."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(body, F.length(body) - i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 0, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(0), F.length(body) - 1), F.lit(0), add)
    return (10 - total % 10) % 10


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)
    return F.right(digits, F.lit(1)).cast("int") == _check_digit(body)


def _replace_valid(text: Column, valid, replace) -> Column:
    """``text`` with its longest run of whole groups that is valid replaced; unchanged without one.

    A number may stand beside others, as a card number beside its expiry date.
    """
    groups = F.split(text, "[ -]")
    ends = lambda g: F.transform(F.sequence(F.lit(1), F.size(g)), lambda n: F.length(F.array_join(F.slice(g, 1, n), " ")))

    def runs(end: Column) -> Column:
        start = F.concat(F.array(F.lit(1)), F.transform(end, lambda e: e + 2))
        return F.flatten(F.transform(end, lambda e: F.transform(
            F.filter(start, lambda s: s <= e + 1 - SHORTEST), lambda s: F.struct((e - s + 1).alias("n"), (-s).alias("from")))))

    part = lambda run: F.substr(text, -run["from"], run["n"])
    best = F.array_max(F.filter(_with(ends(groups), runs), lambda run: valid(part(run))))
    changed = _with(best, lambda run: F.concat(F.substr(text, F.lit(1), -run["from"] - 1), replace(part(run)),
                                               F.substr(text, run["n"] - run["from"])))
    return F.when(valid(text), replace(text)).otherwise(F.coalesce(changed, text))


def _account(text: Column, key: str) -> Column:
    """Permute all but the check digit of a valid number, and make that one fit again."""
    def valid(part: Column) -> Column:
        return _with(_digits(part), lambda d: F.when(F.length(d).between(SHORTEST, 19), _passes_luhn(d)).otherwise(False))

    def moved(part: Column) -> Column:
        digits = _digits(part)
        body = _permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key)
        return _refilled(part, _with(body, lambda new: F.concat(new, _check_digit(new).cast("string"))))

    return _replace_valid(text, valid, moved)


def _iban_rest(text: Column) -> Column:
    """The number, its first four characters moved to the end and letters read as 10 to 35, modulo 97."""
    def add(rest: Column, sign: Column) -> Column:
        return F.when(sign.between("0", "9"), rest * 10 + sign.try_cast("int")).otherwise(rest * 100 + F.ascii(sign) - 55) % 97

    signs = F.concat(F.substr(text, F.lit(5)), F.substr(text, F.lit(1), F.lit(4)))
    return F.aggregate(F.split(signs, ""), F.lit(0), add)


def _iban(text: Column, key: str) -> Column:
    """Permute the digits after the check digits, and make these fit again; country and letters stay."""
    plain = lambda part: F.replace(part, F.lit(" "), F.lit(""))

    def valid(part: Column) -> Column:
        return F.when(plain(part).rlike("^[A-Z]{2}[0-9]{2}[0-9A-Z]{11,30}$") & (F.length(_digits(part)) >= 4),
                      _iban_rest(plain(part)) == 1).otherwise(False)

    def moved(part: Column) -> Column:
        own = F.substr(_digits(part), F.lit(3))
        new = _with(_permuted_digits(own, key), lambda d: _refilled(part, F.concat(F.lit("00"), d)))
        return _with(new, lambda n: F.concat(F.substr(n, F.lit(1), F.lit(2)), F.lpad(
            (98 - _iban_rest(plain(n))).cast("string"), 2, "0"), F.substr(n, F.lit(5))))

    return _replace_valid(text, valid, moved)


def _refilled(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced by ``digits``, punctuation kept."""
    def place(done: Column, i: Column) -> Column:
        own = F.substr(text, i, F.lit(1))
        is_digit = own.between("0", "9")
        return F.struct(F.concat(done["text"], F.when(is_digit, F.substr(digits, done["next"], F.lit(1)))
                                 .otherwise(own)).alias("text"),
                        (done["next"] + is_digit.cast("int")).alias("next"))

    return F.aggregate(F.sequence(F.lit(1), F.length(text)),
                       F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), place)["text"]


def _address(text: Column, key: str) -> Column:
    octets = F.transform(F.split(text, r"\."), lambda o: o.cast("long"))
    half = F.lit(65536).cast("long")
    moved = _with(octets, lambda o: _feistel(o[0] * 256 + o[1], o[2] * 256 + o[3], (half, half), key, F.lit("address")))
    return _with(moved, lambda h: F.concat_ws(".", *(F.floor(h[side] / 256).cast("string") if high else
                                                     (h[side] % 256).cast("string")
                                                     for side in "lr" for high in (True, False))))


def _social(text: Column, key: str) -> Column:
    """Another social security number; one that is never given out stays.

    No part of a number is all zeros, and none begins with 666.
    """
    parts = F.transform(F.split(text, "-"), lambda p: p.cast("long"))
    sizes = F.lit(998).cast("long"), F.lit(99 * 9999).cast("long")

    def moved(p: Column) -> Column:
        area = p[0] - F.when(p[0] > 666, 2).otherwise(1)
        return F.when((p[0] != 666) & F.forall(p, lambda n: n > 0),
                      _feistel(area, (p[1] - 1) * 9999 + p[2] - 1, sizes, key, F.lit("social")))

    def written(h: Column) -> Column:
        area = h["l"] + F.when(h["l"] >= 665, 2).otherwise(1)
        return F.concat_ws("-", *(F.lpad(n.cast("string"), width, "0") for n, width in (
            (area, 3), (F.floor(h["r"] / 9999) + 1, 2), (h["r"] % 9999 + 1, 4))))

    return _with(_with(parts, moved), lambda h: F.when(h.isNull(), text).otherwise(written(h)))


def _date(text: Column, key: str) -> Column:
    """The permuted date in the same order and punctuation, or null if no such day exists."""
    parts, mark = F.split(text, "[-/.]"), F.regexp_extract(text, "[-/.]", 0)
    year_first = F.length(parts[0]) == 4
    as_date = lambda y, m, d: F.concat_ws("-", parts[y], F.lpad(parts[m], 2, "0"), F.lpad(parts[d], 2, "0")).try_cast("date")
    day_first = as_date(2, 1, 0)
    order = F.when(year_first, "y").when(day_first.isNotNull(), "d").otherwise("m")
    date = F.when(year_first, as_date(0, 1, 2)).otherwise(F.coalesce(day_first, as_date(2, 0, 1)))
    short = F.length(text) < 10  # days and months without a leading zero
    low, high = DAY_HALVES
    number = F.datediff(date, F.lit(FIRST_DAY).cast("date")).cast("long")
    halves = _feistel(F.floor(number / high), number % high, (F.lit(low).cast("long"), F.lit(high).cast("long")),
                      key, F.lit("date"))
    new = _with(halves, lambda h: F.date_add(F.lit(FIRST_DAY).cast("date"), (h["l"] * high + h["r"]).cast("int")))

    def written(d: Column) -> Column:
        y = F.date_format(d, "yyyy")
        m, n = (F.when(short, F.date_format(d, f)).otherwise(F.date_format(d, f * 2)) for f in "Md")
        return F.when(order == "y", F.concat(y, mark, m, mark, n)) \
            .when(order == "d", F.concat(n, mark, m, mark, y)).otherwise(F.concat(m, mark, n, mark, y))

    return F.when(date.isNotNull(), _with(new, written))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``PERSONAL``."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    country = F.regexp_extract(value, COUNTRY, 0)
    number = F.substr(value, F.length(country) + 1)
    secret = F.substr(_keyed(key, F.lit("secret"), F.lower(value)), F.lit(1), F.length(value))
    return F.when(F.contains(value, F.lit("@")), F.concat(
        F.lit("u"), F.substring(_keyed(key, F.lit("mail"), F.lower(value)), 1, 15), F.lit("@"),
        F.substring_index(value, "@", -1))) \
        .when(whole(ADDRESS), _address(value, key)) \
        .when(whole(YEAR_FIRST.replace(r"\2", r"\1")) | whole(YEAR_LAST.replace(r"\2", r"\1")),
              F.coalesce(_date(value, key), value)) \
        .when(whole(SOCIAL), _social(value, key)) \
        .when(whole(PHONE) | whole(INTERNATIONAL), F.concat(country, _refilled(number, _permuted_digits(
            _digits(number), key)))) \
        .when(whole(IBAN), _iban(value, key)) \
        .when(whole(ACCOUNT), _account(value, key)) \
        .otherwise(F.when(value == F.upper(value), F.upper(secret)).otherwise(secret))


def pseudonymise_text(text: Column, key: str) -> Column:
    """``text`` with every personal value replaced by its pseudonym."""
    values = F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))
    between = F.split(text, PERSONAL, -1)
    joined = F.zip_with(between, values, lambda own, value: F.concat(
        own, F.when(value.isNull(), "").otherwise(pseudonym(value, key))))
    return F.when(text.rlike(PERSONAL), F.array_join(joined, "")).otherwise(text)


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """The documents with pseudonyms in ``text``; nothing else changes."""
    return documents.withColumn("text", pseudonymise_text(F.col("text"), key))
