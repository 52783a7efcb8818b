"""Personal data replaced by pseudonyms of the same format.

A keyed Feistel permutation maps each value to another valid value of its kind.
Being a permutation, it gives equal values equal pseudonyms in every document
and different values different ones, without a table of what was replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What may be personal, by kind. Values that fail their kind's check stay.
_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_MON = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
# Ways to write a date. Where a value fits several, the first one that gives a date counts.
DATES = {
    _DATE: "yyyy-MM-dd", "[0-9]{4}/[0-9]{2}/[0-9]{2}": "yyyy/MM/dd", r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}": "dd.MM.yyyy",
    "[0-9]{2}/[0-9]{2}/[0-9]{4}": "dd/MM/yyyy", "(?:0[0-9]|1[0-2])/(?:1[3-9]|2[0-9]|3[01])/[0-9]{4}": "MM/dd/yyyy",
    f"{_MONTH} [0-9]{{1,2}}, [0-9]{{4}}": "MMMM d, yyyy", f"[0-9]{{1,2}} {_MONTH} [0-9]{{4}}": "d MMMM yyyy",
    f"{_MON} [0-9]{{1,2}}, [0-9]{{4}}": "MMM d, yyyy", f"[0-9]{{1,2}} {_MON} [0-9]{{4}}": "d MMM yyyy",
}
_PHONES = [
    # With a country code: North America, three-digit area codes, then any other grouping of 8 to 15 digits.
    r"\+1[ .-]?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}",
    r"\+[0-9]{1,3} \([0-9]{3}\) [0-9]{3}-[0-9]{4}",
    rf"\+[1-9](?:[ ./()-]{{0,2}}(?!{_DATE})[0-9]){{7,14}}(?<=[0-9]{{2}})",
    # Without one: area code in brackets, North American numbers, then those with a leading 0.
    r"(?:1[ .-])?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}",
    *[rf"(?:1{sep})?[2-9][0-9]{{2}}{sep}[2-9][0-9]{{2}}{sep}[0-9]{{4}}" for sep in ("-", r"\.", " ")],
    *[rf"0[1-9](?:{sep}[0-9]{{2}}){{4}}" for sep in ("-", r"\.", " ")],
    r"\(?0[1-9][0-9]{1,3}\)?[ /-][0-9]{6,8}",
    r"\(?0[1-9][0-9]{0,3}\)?[ -][0-9]{3,4}[ -][0-9]{3,4}",
]
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "secret": r"(?<![A-Za-z0-9])(?:[0-9a-f]{40}|[0-9A-F]{40})(?![A-Za-z0-9])",
    "account": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "card": r"(?<![0-9A-Za-z])(?:[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9A-Za-z])",
    "phone": rf"(?<![0-9A-Za-z])(?<![0-9][.-])(?:{'|'.join(_PHONES)})(?![0-9A-Za-z]|\.[0-9])",
    "social": (r"(?<![0-9A-Za-z])(?<![0-9]-)(?!000|666|9)[0-9]{3}(?:-(?!00)[0-9]{2}-| (?!00)[0-9]{2} )(?!0000)[0-9]{4}"
               r"(?![0-9A-Za-z]|-[0-9])"),
    "date": rf"(?<![0-9A-Za-z-])(?<![0-9][./])(?:{'|'.join(DATES)})(?:(?![0-9A-Za-z-]|[./][0-9])|(?=[Tt][0-9]{{2}}))",
    "address": r"(?<![0-9A-Za-z.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9A-Za-z]|\.[0-9])",
}
ANY = "|".join(KINDS.values())
# Country codes of phone numbers have one digit, two, or else three.
COUNTRY = "^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
FIRST_DAY, DAYS = "1900-01-01", (270, 271)  # 73,170 days, up to 2100-05-01


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def permuted(value: Column, low: int | Column, high: int | Column, key: str, rounds: int = 8) -> Column:
    """A keyed permutation of the whole numbers below ``low * high``."""
    low, high = (F.lit(x).cast("long") if isinstance(x, int) else x.cast("long") for x in (low, high))

    def noise(i: Column, half: Column) -> Column:
        return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), i, low, high, half), 256), 1, 14), 16, 10).cast("long")

    def step(s: Column, i: Column) -> Column:
        return F.when(i % 2 == 0, F.struct(((s["l"] + noise(i, s["r"])) % low).alias("l"), s["r"].alias("r"))).otherwise(
            F.struct(s["l"].alias("l"), ((s["r"] + noise(i, s["l"])) % high).alias("r")))

    start = F.struct((value % low).alias("l"), F.floor((value - value % low) / low).cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, step, lambda s: s["r"] * low + s["l"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def permuted_digits(digits: Column, key: str) -> Column:
    """A string of up to 18 digits as another of the same length."""
    def power(n: Column) -> Column:
        return F.pow(F.lit(10.0), n).cast("long")

    half = F.floor(F.length(digits) / 2)
    sizes = F.struct(power(half).alias("low"), power(F.length(digits) - half).alias("high"))
    turned = bound(sizes, lambda s: permuted(digits.cast("long"), s["low"], s["high"], key))
    return F.lpad(turned.cast("string"), F.length(digits), "0")


def refilled(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by those of ``digits``."""
    def at(i: Column) -> Column:
        own = F.substr(shape, i, F.lit(1))
        return F.when(own.between("0", "9"), F.substr(digits, F.length(_digits(F.substr(shape, F.lit(1), i))), F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(shape)), at), "")


def check_sum(digits: Column) -> Column:
    """Luhn's sum of a card number: every second digit from the right doubled."""
    def value(i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(F.transform(places, value), F.lit(0), lambda a, b: a + b)


def _card(value: Column, key: str) -> Column:
    def checked(payload: Column) -> Column:
        return F.concat(payload, ((10 - check_sum(F.concat(payload, F.lit("0"))) % 10) % 10).cast("string"))

    def turned(digits: Column) -> Column:
        payload = permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key)
        return F.when(F.length(digits).between(13, 19) & (check_sum(digits) % 10 == 0),
                      bound(bound(payload, checked), lambda new: refilled(value, new)))

    return bound(_digits(value), turned)


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    turned = permuted(F.aggregate(parts, F.lit(0).cast("long"), lambda a, p: a * 256 + p), 65536, 65536, key)
    octets = bound(turned, lambda v: F.array(*[(F.shiftright(v, n) % 256).cast("string") for n in (24, 16, 8, 0)]))
    return F.when(F.forall(parts, lambda p: p < 256), F.array_join(octets, "."))


def _date(value: Column, key: str) -> Column:
    first = F.lit(FIRST_DAY).cast("date")

    def turned(day: Column) -> Column:
        return F.date_add(first, permuted(F.datediff(day, first).cast("long"), *DAYS, key).cast("int"))

    new = F.lit(None).cast("string")
    for pattern, form in reversed(DATES.items()):
        day = F.try_to_date(value, form)
        known = F.datediff(day, first).between(0, DAYS[0] * DAYS[1] - 1)
        new = F.when(value.rlike(f"^{pattern}$") & known, F.date_format(bound(day, turned), form)).otherwise(new)
    return new


def remainder_97(account: Column) -> Column:
    """An international account number modulo 97, its first four characters moved
    to the end and letters read as 10 to 35; 1 for valid numbers."""
    moved = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))
    codes = F.transform(F.filter(F.split(moved, ""), lambda c: c != ""), lambda c: F.ascii(c))
    return F.aggregate(codes, F.lit(0), lambda rest, c: F.when(c >= 65, rest * 100 + c - 55).otherwise(rest * 10 + c - 48) % 97)


def _account(value: Column, key: str) -> Column:
    """Country, letters and all but the last 18 digits stay; the check digits follow."""
    def turned(account: Column) -> Column:
        digits = _digits(F.substr(account, F.lit(5)))
        n = F.least(F.length(digits), F.lit(18))
        new = F.concat(F.substr(digits, F.lit(1), F.length(digits) - n), permuted_digits(F.substr(digits, F.length(digits) - n + 1), key))
        unchecked = bound(new, lambda d: refilled(F.concat(F.substr(account, F.lit(1), F.lit(2)), F.lit("00"), F.substr(account, F.lit(5))),
                                                  F.concat(F.lit("00"), d)))
        checked = bound(unchecked, lambda a: F.concat(F.lpad((98 - remainder_97(a)).cast("string"), 2, "0"), _digits(F.substr(a, F.lit(5)))))
        return F.when((remainder_97(account) == 1) & (n > 5), bound(checked, lambda d: refilled(value, d)))

    return bound(F.replace(value, F.lit(" "), F.lit("")), turned)


def _phone(value: Column, key: str) -> Column:
    def turned(digits: Column) -> Column:
        code = F.when(value.startswith("+"), F.length(F.regexp_extract(digits, COUNTRY, 0))).otherwise(
            F.when(digits.startswith("1"), 1).otherwise(0))
        return bound(F.struct(F.substr(digits, F.lit(1), code).alias("code"), F.substr(digits, code + 1).alias("own")), national)

    def national(number: Column) -> Column:
        own = number["own"]
        # Ten digits have an area code and an exchange, whose first digits say whether they are valid.
        ten = (F.length(own) == 10) & ~own.startswith("0")
        first = F.when(own.startswith("0"), 2).otherwise(1)
        rest = F.when(ten, F.concat(F.substr(own, F.lit(2), F.lit(2)), F.substr(own, F.lit(5)))).otherwise(F.substr(own, first + 1))
        return F.concat(number["code"], F.substr(own, F.lit(1), first), bound(permuted_digits(rest, key), lambda new: F.when(
            ten, F.concat(F.substr(new, F.lit(1), F.lit(2)), F.substr(own, F.lit(4), F.lit(1)), F.substr(new, F.lit(3)))).otherwise(new)))

    return bound(bound(_digits(value), turned), lambda new: refilled(value, new))


def _social(value: Column, key: str) -> Column:
    """Areas 001 to 899 without 666, groups 01 to 99, serial numbers 0001 to 9999."""
    def number(digits: Column) -> Column:
        area = F.substr(digits, F.lit(1), F.lit(3)).cast("long")
        area = area - F.when(area > 666, 2).otherwise(1)
        group, serial = F.substr(digits, F.lit(4), F.lit(2)).cast("long") - 1, F.substr(digits, F.lit(6), F.lit(4)).cast("long") - 1
        return permuted((area * 99 + group) * 9999 + serial, 99 * 9999, 898, key)

    def written(n: Column) -> Column:
        area = F.floor(n / (99 * 9999)) + 1
        area = area + F.when(area >= 666, 1).otherwise(0)
        parts = ((area, 3), (F.floor(n / 9999) % 99 + 1, 2), (n % 9999 + 1, 4))
        return F.concat(*[F.lpad(x.cast("string"), size, "0") for x, size in parts])

    return bound(bound(bound(_digits(value), number), written), lambda new: refilled(value, new))


def _secret(value: Column, key: str) -> Column:
    code = F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lower(value)), 256), 1, 40)
    return F.when(value == F.lower(value), code).otherwise(F.upper(code))


def _email(value: Column, key: str) -> Column:
    return F.concat(F.lit("user."), F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lower(value)), 256), 1, 16), F.lit("@mail.invalid"))


PSEUDONYM: dict[str, Callable[[Column, str], Column]] = {
    "email": _email, "secret": _secret, "account": _account, "card": _card, "phone": _phone, "social": _social, "date": _date, "address": _address}


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, and ``replaced``:
    how many values were, as a long.

    Card numbers must pass Luhn's check and stay valid; network addresses and
    dates (1900 to 2100) must exist and do so afterwards, as must the parts of
    social security numbers. Phone numbers keep their country code, punctuation
    and the digits that make them valid, so a number has the same pseudonym with
    and without the code +1. Dates keep their way of writing, and one day has the same
    pseudonym in all of them; ``03/04/2024`` is read day first, and only if that gives
    no date, month first. International account numbers keep their country and get
    valid check digits. Mail addresses and 40-digit hexadecimal
    secrets have no numbering to permute and get keyed hashes of a fixed form.
    Anything else, and NULL or empty texts, stays as it is. Other columns are
    kept; one already named ``replaced`` is overwritten. Keep ``key`` secret:
    who has it can reverse the permutations.
    """
    text = F.col("text")

    def changed(value: Column) -> Column:
        kind = F.lit(None).cast("string")
        for name, pattern in reversed(KINDS.items()):
            kind = F.when(value.rlike(f"^(?:{pattern})$"), PSEUDONYM[name](value, f"{key}/{name}")).otherwise(kind)
        return F.struct(value.alias("old"), kind.alias("new"))

    values = F.when(text.rlike("[0-9@]"), F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), changed))
    # Columns of ``docs`` may have any names, so they are kept apart from the values.
    found = docs.select(F.struct("*").alias("row"), values.alias("values"))
    text = F.col("row.text")
    pieces = F.zip_with(F.split(text, ANY, -1), "values",
                        lambda piece, value: F.concat(piece, F.coalesce(value["new"], value["old"], F.lit(""))))
    out = F.when(F.size("values") > 0, F.array_join(pieces, "")).otherwise(text)
    n = F.coalesce(F.size(F.filter("values", lambda v: v["new"].isNotNull())), F.lit(0)).cast("long")
    columns = [c for c in docs.columns if c != "replaced"]
    return found.select(*[out.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns], F.greatest(n, F.lit(0)).alias("replaced"))
