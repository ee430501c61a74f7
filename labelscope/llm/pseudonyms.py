"""Format-preserving pseudonyms for personal data in text.

Card, account, social security and phone numbers, IP addresses and dates are
first validated, then replaced by a value of the same format: a keyed Feistel
network permutes the set of valid values, so equal values get equal pseudonyms
in every document, different ones stay different, and nobody without the key
can go back. A date keeps its pseudonym in every notation. E-mail addresses,
IPv6 addresses and long hexadecimal secrets, whose notations have no fixed set
of values, get keyed digests. Everything is a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMAIL = r"(?<![\w.+-])[\w.+-]{1,64}+@[\w-]{1,63}+(?:\.[\w-]{1,63}+){1,8}+"
# Ten national digits with a bracketed area code, or with dashes or dots and perhaps a 1 before them.
NATIONAL = r"\(\d{3}\)[ .-]?\d{3}[.-]\d{4}(?!\d)|(?<!\d)(?<!\d[.-])(?:1[ .-])?(?:\d{3}-\d{3}-|\d{3}\.\d{3}\.)\d{4}(?![.-]?\d)"
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_GAP = r"(?:[ .-]?\(|\)[ .-]?|[ .-])?"
# After +: the ten digits of country 1, then 8 to 15 digits however grouped, then shorter numbers in groups.
INTERNATIONAL = rf"\+1{_GAP}\d{{3}}{_GAP}\d{{3}}{_GAP}\d{{4}}(?!\d)|\+\d(?:{_GAP}\d){{7,14}}(?!\d)|\+\d{{1,3}}(?:[ -]\d{{2,4}}){{2,3}}(?!\d)"
PHONE = f"{INTERNATIONAL}|{NATIONAL}"
DATE = r"(?<![\d-])(?:19|20)\d\d-\d\d-\d\d(?![\d-])"
MONTH = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
WRITTEN_DATE = rf"(?<![\d./])\d\d(?<mark>[./])\d\d\k<mark>(?:19|20)\d\d(?![\d/])|(?<!\w){MONTH} \d{{1,2}}, (?:19|20)\d\d(?!\d)|(?<!\d)\d{{1,2}} {MONTH} (?:19|20)\d\d(?!\d)"
# The first that fits a date gives its notation too.
NOTATIONS = ("dd/MM/yyyy", "MM/dd/yyyy", "dd.MM.yyyy", "MMM d, yyyy", "MMMM d, yyyy", "d MMM yyyy", "d MMMM yyyy")
SOCIAL = r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])"
ACCOUNT = r"(?<![0-9A-Za-z])[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])"
_HEX = "[0-9A-Fa-f]{1,4}"
# All eight groups, or fewer around a double colon; with a digit, so that no program's name is one.
LONG_ADDRESS = rf"(?<![\w:.])(?=[A-Fa-f:]*\d)(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}:(?:{_HEX}(?::{_HEX}){{0,5}})?)(?![\w:])"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
SECRET = r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,64}+(?![0-9A-Za-z])"
ANY = "|".join((SECRET, EMAIL, DATE, WRITTEN_DATE, SOCIAL, ACCOUNT, LONG_ADDRESS, ADDRESS, CARD, PHONE))

ROUNDS = 8
FIRST_DAY = "1900-01-01"
# The days from 1900 to 2099, as a product.
DAYS = (17, 4297)


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def permuted(value: Column, a: Column, b: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the whole numbers from 0 to a * b - 1.

    The value is split as (value div b, value mod b). Each round adds a keyed
    digest of one half to the other, modulo its range, so it can be undone
    and no two values collide.
    """

    def digest(half: Column, k: Column) -> Column:
        text = F.concat_ws("|", F.lit(key), F.lit(kind), a.cast("string"), b.cast("string"), k.cast("string"), half.cast("string"))
        return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")

    def turn(s: Column, k: Column) -> Column:
        left = F.when(k % 2 == 0, F.pmod(s["l"] + F.pmod(digest(s["r"], k), a), a)).otherwise(s["l"])
        right = F.when(k % 2 == 1, F.pmod(s["r"] + F.pmod(digest(s["l"], k), b), b)).otherwise(s["r"])
        return F.struct(left.alias("l"), right.alias("r"))

    start = F.struct(F.round((value - F.pmod(value, b)) / b).cast("long").alias("l"), F.pmod(value, b).alias("r"))
    steps = F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return F.aggregate(steps, start, turn, lambda s: s["l"] * b + s["r"])


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, r"\D", "")


def _refilled(match: Column, digits: Column) -> Column:
    """The match with its digits replaced in order; other characters stay."""
    places = F.sequence(F.lit(1), F.length(match))

    def char(k: Column) -> Column:
        own = match.substr(k, F.lit(1))
        before = F.length(_digits(match.substr(F.lit(1), k)))
        return F.when(own.rlike(r"\d"), digits.substr(before, F.lit(1))).otherwise(own)

    return F.array_join(F.transform(places, char), "")


def _number(digits: Column, key: str, kind: str) -> Column:
    """A permutation of the digit strings of one length (18 at most)."""
    n = F.length(digits)
    a = F.pow(F.lit(10), F.ceil(n / 2)).cast("long")
    b = F.pow(F.lit(10), F.floor(n / 2)).cast("long")
    return F.lpad(permuted(digits.cast("long"), a, b, key, kind).cast("string"), n, "0")


def _card(match: Column, key: str) -> Column:
    """Permutes all digits but the last and sets the check digit anew."""

    def checked(body: Column) -> Column:
        tens = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(body, d.cast("string")))
        return F.element_at(F.filter(tens, _luhn), 1)

    digits = _digits(match)
    body = digits.substr(F.lit(1), F.length(digits) - 1)
    return _let(_let(_number(body, key, "card"), checked), lambda d: _refilled(match, d))


def _phone(match: Column, key: str) -> Column:
    """Permutes the digits after the country code, so a number has one pseudonym in all its forms."""
    code = F.regexp_extract(match, rf"^(?:{COUNTRY}|1(?=[ .-]))", 0)
    rest = match.substr(F.length(code) + 1, F.length(match))
    return F.concat(code, _let(_number(_digits(rest), key, "phone"), lambda d: _refilled(rest, d)))


def _address(match: Column, key: str) -> Column:
    parts = F.transform(F.split(match, r"\."), lambda p: p.cast("long"))
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda s, p: s * 256 + p)
    new = permuted(value, F.lit(65536), F.lit(65536), key, "address")
    return _let(new, lambda x: F.concat_ws(".", *[F.pmod(F.shiftright(x, s), F.lit(256)).cast("string") for s in (24, 16, 8, 0)]))


def _date(match: Column, key: str, notation: str = "yyyy-MM-dd") -> Column:
    day = F.datediff(F.try_to_date(match, notation), F.lit(FIRST_DAY).cast("date")).cast("long")
    new = permuted(day, F.lit(DAYS[0]), F.lit(DAYS[1]), key, "date")
    return F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), new.cast("int")), notation)


def _social(match: Column, key: str) -> Column:
    """Permutes the valid numbers: 898 areas, 99 groups and 9,999 serials."""
    area, group, serial = (F.split(match, "-")[k].cast("long") for k in range(3))
    value = ((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1) * 9999 + serial - 1

    def shown(new: Column) -> Column:
        area = F.floor(new / 989901)
        parts = ((area + F.when(area >= 665, 2).otherwise(1), 3), (F.floor(F.pmod(new, F.lit(989901)) / 9999) + 1, 2), (F.pmod(new, F.lit(9999)) + 1, 4))
        return F.concat_ws("-", *[F.lpad(x.cast("string"), n, "0") for x, n in parts])

    return _let(permuted(value, F.lit(898), F.lit(989901), key, "social"), shown)


def _remainder(account: Column) -> Column:
    """An account number's value modulo 97, with its first four characters last and letters from A as 10."""
    turned = F.concat(account.substr(F.lit(5), F.length(account)), account.substr(F.lit(1), F.lit(4)))

    def add(total: Column, c: Column) -> Column:
        return F.when(c.rlike("[0-9]"), total * 10 + c.cast("int")).otherwise(total * 100 + F.ascii(c) - 55) % 97

    return F.aggregate(F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0), lambda total, c: add(total, c).cast("int"))


def _account(match: Column, key: str) -> Column:
    """Permutes the digits after the check digits, in two parts if there are many, and sets those anew."""

    def renewed(body: Column) -> Column:
        digits = _digits(body)
        rest = digits.substr(F.lit(16), F.length(digits))
        more = F.when(F.length(rest) > 0, _number(rest, key, "account end")).otherwise("")
        return F.when(digits != "", _let(F.concat(_number(F.left(digits, F.lit(15)), key, "account"), more), lambda d: _refilled(body, d))).otherwise(body)

    def checked(body: Column) -> Column:
        bare = F.concat(F.left(match, F.lit(2)), F.lit("00"), F.replace(body, F.lit(" "), F.lit("")))
        return F.concat(F.left(match, F.lit(2)), F.lpad((98 - _remainder(bare)).cast("string"), 2, "0"), body)

    return _let(_let(match.substr(F.lit(5), F.length(match)), renewed), checked)


def _long_address(match: Column, key: str) -> Column:
    """Other hexadecimal digits in the same places."""
    digest, places = _digest(match, key), F.sequence(F.lit(1), F.length(match))
    return F.array_join(F.transform(places, lambda k: F.when(match.substr(k, F.lit(1)) == ":", ":").otherwise(digest.substr(k, F.lit(1)))), "")


def _digest(match: Column, key: str) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lower(match)), 512)


def pseudonym(match: Column, key: str) -> Column:
    """The replacement of one matched string; one that fails its check stays as it is."""
    whole = lambda p: match.rlike(f"^(?:{p})$")
    octets = F.forall(F.split(match, r"\."), lambda p: p.cast("int") < 256)
    secret = F.substring(_digest(match, key), 1, 128).substr(F.lit(1), F.length(match))
    return (
        F.when(match.contains("@"), F.concat(F.lit("user"), F.substring(_digest(match, key), 1, 12), F.regexp_extract(match, "@.*$", 0)))
        .when(whole(DATE), F.coalesce(_date(match, key), match))
        .when(whole(WRITTEN_DATE), F.coalesce(*[_date(match, key, notation) for notation in NOTATIONS], match))
        .when(whole(SOCIAL), _social(match, key))
        .when(whole(LONG_ADDRESS), _long_address(match, key))
        .when(whole(ACCOUNT), F.when(_remainder(F.replace(match, F.lit(" "), F.lit(""))) == 1, _account(match, key)).otherwise(match))
        .when(whole(ADDRESS), F.when(octets, _address(match, key)).otherwise(match))
        .when(match.startswith("+") | whole(NATIONAL), _phone(match, key))
        .when(whole(CARD) & _luhn(_digits(match)), _card(match, key))
        .when(whole(SECRET) & match.rlike("[A-Fa-f]"), F.when(F.upper(match) == match, F.upper(secret)).otherwise(secret))
        .otherwise(match)
    )


def pseudonymised(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced; all other columns and rows stay.

    Null and empty texts stay as they are, and repeated rows each return a
    row with equal pseudonyms. Texts without any candidate are only searched.
    """
    text = F.col(text_col)
    between = F.split(text, ANY, -1)
    found = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda m: pseudonym(m, key))
    woven = F.array_join(F.flatten(F.transform(F.arrays_zip(between.alias("text"), F.concat(found, F.array(F.lit(""))).alias("name")), lambda p: F.array(p["text"], p["name"]))), "")
    return docs.withColumn(text_col, F.when(text.rlike(ANY), woven).otherwise(text))
