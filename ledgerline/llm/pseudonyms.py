"""Replace personal values in text by pseudonyms of the same format.

Numbers and dates are found by their shape, validated, and moved to another
valid value of that shape by a keyed Feistel network: a permutation, so equal
values get equal pseudonyms in every document and different values stay
different.  E-mail addresses and secrets are no numbers; they get a keyed hash
in their format.

=============  =======================================  ==========================================
kind           counts as one if                         what changes
=============  =======================================  ==========================================
card           13 to 19 digits, check digit right       all digits; the check digit is made right
phone          national or international notation       the last ten digits
address (IP)   four numbers up to 255                   all four
social         US number with a valid area              all digits; the area stays valid
date           a real day from 1800 to 2199             the day; order of parts stays
e-mail         name@host.domain                         name and host
secret         password, token or key with its value    the value
=============  =======================================  ==========================================

All of it is built from DataFrame functions, so no Python runs on the data.
Null text stays null, text without such values stays as it is, and repeated
rows give repeated results.  An existing column of an output's name is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

EMAIL = r"(?<![\w.+-])[\w.+-]{1,64}+@[\w-]{1,63}(?:\.[\w-]{1,63}){1,8}"
SECRET_NAME = r"(?i:password|passwd|pwd|(?:api|access|secret)[_-]?key|secret|token)[\"']?\s{0,3}[:=]\s{0,3}[\"']?"
SECRET = SECRET_NAME + r"[^\s\"',;]{8,}+"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?<![\d-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\d-])"
SOCIAL = r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
PHONE = r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)|\+\d{1,3}(?:[ .-]?\d){7,12}(?!\d)"
ANY = f"{EMAIL}|{SECRET}|(?=[\\d(+])(?:{ADDRESS}|{DATE}|{SOCIAL}|{CARD}|{PHONE})"

#: The days from 1800 to 2199, and those of them after the 12th of a month, as products of two sizes.
FIRST_DAY, DAYS, LATE_DAYS = "1800-01-01", (189, 773), (9, 9833)


def keyed(key: str, *parts: Column | str) -> Column:
    """A keyed digest (hex) of some values."""
    return F.sha2(F.concat_ws("|", F.lit(key), *[F.lit(p) if isinstance(p, str) else p for p in parts]), 256)


def permute(left: Column, right: Column, sizes: tuple[int, int], key: str, kind: str) -> tuple[Column, Column]:
    """A keyed permutation of the pairs below ``sizes``: each round shifts one half by a keyed digest of the other."""
    whole = lambda x: F.lit(x).cast("bigint")
    first = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"), whole(sizes[0]).alias("m"), whole(sizes[1]).alias("n"))

    def turn(pair: Column, k: Column) -> Column:
        shift = F.conv(F.substring(keyed(key, kind, k, pair["r"]), 1, 15), 16, 10).cast("bigint") % pair["m"]
        return F.struct(pair["r"].alias("l"), ((pair["l"] + shift) % pair["m"]).alias("r"), pair["n"].alias("m"), pair["m"].alias("n"))

    last = F.aggregate(F.array(*[F.lit(k) for k in range(ROUNDS)]), first, turn)
    return last["l"], last["r"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _padded(number: Column, width: Column | int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _permute_digits(digits: Column, key: str, kind: str, width: int) -> Column:
    """Permute a string of exactly ``width`` digits."""
    half = width // 2
    left, right = permute(F.substring(digits, 1, half), F.substring(digits, half + 1, width), (10**half, 10 ** (width - half)), key, kind)
    return F.concat(_padded(left, half), _padded(right, width - half))


def _fill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced by the given ones, in order."""
    sign = lambda k: F.substr(shape, k, F.lit(1))
    seen = lambda k: F.length(_digits(F.substr(shape, F.lit(1), k)))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(shape)), lambda k: F.when(sign(k).rlike(r"\d"), F.substr(digits, seen(k), F.lit(1))).otherwise(sign(k))), "")


def luhn_sum(digits: Column) -> Column:
    """The sum that is a multiple of ten if the last digit is the right check digit."""
    signs = F.split(F.reverse(digits), "")
    return F.aggregate(F.transform(signs, lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise(F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1))), F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))


def _card(value: Column, key: str) -> Column:
    digits, moved = _digits(value), F.lit(None).cast("string")
    for width in range(13, 20):
        moved = F.when(F.length(digits) == width, _permute_digits(F.substring(digits, 1, width - 1), key, f"card{width}", width - 1)).otherwise(moved)
    filled = F.transform(F.array(moved), lambda body: F.concat(body, ((10 - luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10).cast("string")))[0]
    return F.when(luhn_sum(digits) % 10 == 0, _fill(value, filled))


def _phone(value: Column, key: str) -> Column:
    digits = _digits(value)
    kept = F.greatest(F.length(digits) - 10, F.lit(0))
    last = F.substr(digits, kept + 1, F.lit(10))
    moved = F.when(F.length(last) == 10, _permute_digits(last, key, "phone10", 10))
    for width in (8, 9):
        moved = moved.when(F.length(last) == width, _permute_digits(last, key, f"phone{width}", width))
    return _fill(value, F.concat(F.substr(digits, F.lit(1), kept), moved))


def _address(value: Column, key: str) -> Column:
    part = [F.split(value, r"\.")[k].cast("int") for k in range(4)]
    left, right = permute(part[0] * 256 + part[1], part[2] * 256 + part[3], (65536, 65536), key, "address")
    pair = F.array(left, right)
    parts = F.flatten(F.transform(pair, lambda x: F.array(F.shiftright(x, 8), x % 256)))
    return F.when(F.greatest(*part) <= 255, F.array_join(parts.cast("array<string>"), "."))


def _social(value: Column, key: str) -> Column:
    area, group, serial = (F.substring(value, a, n).cast("int") for a, n in ((1, 3), (5, 2), (8, 4)))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    place = F.when(area > 666, area - 2).otherwise(area - 1)
    left, right = permute(place * 99 + group - 1, serial - 1, (898 * 99, 9999), key, "social")
    back = F.transform(F.array(F.struct(left.alias("l"), right.alias("r"))), lambda p: F.concat_ws("-", _padded(F.floor(p["l"] / 99) + F.when(p["l"] >= 665 * 99, 2).otherwise(1), 3), _padded(p["l"] % 99 + 1, 2), _padded(p["r"] + 1, 4)))
    return F.when(valid, back[0])


def _late_before(month: Column) -> Column:
    """Days after the 12th of a month that lie before the given month, counted from the first one."""
    first = F.lit(FIRST_DAY).cast("date")
    return F.datediff(F.add_months(first, month), first) - 12 * month


def _date_in(value: Column, key: str, form: str, late: bool = False) -> Column:
    """Move a date written in ``form`` to another day; with ``late``, only among those after the 12th of a month."""
    first, sizes = F.lit(FIRST_DAY).cast("date"), LATE_DAYS if late else DAYS
    day = F.to_date(F.try_to_timestamp(value, F.lit(form)))
    number, valid = F.datediff(day, first), F.year(day).between(1800, 2199)
    if late:
        number = _late_before((F.year(day) - 1800) * 12 + F.month(day) - 1) + F.dayofmonth(day) - 13
        valid &= F.dayofmonth(day) > 12
    left, right = permute(F.floor(number / sizes[1]), number % sizes[1], sizes, key, "late date" if late else "date")

    def back(pair: Column) -> Column:
        moved = (pair["l"] * sizes[1] + pair["r"]).cast("int")
        if not late:
            return F.date_add(first, moved)
        near = F.floor(moved * 4800 / (sizes[0] * sizes[1])).cast("int")  # the month, or one beside it
        month = F.array_max(F.filter(F.sequence(near - 1, near + 1), lambda m: _late_before(m) <= moved))
        return F.date_add(F.add_months(first, month), moved - _late_before(month) + 12)

    return F.when(valid, F.date_format(F.transform(F.array(F.struct(left.alias("l"), right.alias("r"))), back)[0], form))


def _date(value: Column, key: str) -> Column:
    """With slashes the day comes first, or the month if that gives no date."""
    return (F.when(value.rlike(r"^\d{4}-"), _date_in(value, key, "yyyy-MM-dd"))
            .when(value.rlike(r"^\d\d\."), _date_in(value, key, "dd.MM.yyyy"))
            .otherwise(F.coalesce(_date_in(value, key, "dd/MM/yyyy"), _date_in(value, key, "MM/dd/yyyy", late=True))))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value, or null if the value isn't valid."""
    name = F.substring(keyed(key, "mail", F.lower(value)), 1, 16)
    secret = F.regexp_replace(value, f"^{SECRET_NAME}", "")
    hidden = F.repeat(keyed(key, "secret", secret), F.ceil(F.length(secret) / 64).cast("int"))
    opening = F.substr(value, F.lit(1), F.length(value) - F.length(secret))
    return (F.when(value.rlike(f"^(?:{EMAIL})$"), F.concat(name, F.lit("@mail.invalid")))
            .when(value.rlike(f"^(?:{SECRET})$"), F.concat(opening, F.substr(hidden, F.lit(1), F.length(secret))))
            .when(value.rlike(f"^(?:{ADDRESS})$"), _address(value, key))
            .when(value.rlike(f"^(?:{DATE})$"), _date(value, key))
            .when(value.rlike(f"^(?:{SOCIAL})$"), _social(value, key))
            .when(value.rlike(f"^(?:{CARD})$"), _card(value, key))
            .otherwise(_phone(value, key)))


def pseudonymise(docs: DataFrame, key: str, text: str = "text", count: str = "n_replaced") -> DataFrame:
    """``docs`` with the personal values in column ``text`` replaced, and how many were, in column ``count``."""
    source = F.col(text)
    found = F.when(source.rlike(ANY), F.regexp_extract_all(source, F.lit(ANY), F.lit(0)))
    marked = docs.withColumn("__values", found).withColumn("__new", F.when(F.col("__values").isNotNull(), F.transform("__values", lambda v: pseudonym(v, key))))
    written = F.zip_with("__values", "__new", lambda old, new: F.coalesce(new, old))
    joined = F.array_join(F.zip_with(F.split(source, ANY), written, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    return (marked.withColumn("__text", F.when(F.col("__new").isNull(), source).otherwise(joined))
            .withColumn(count, F.coalesce(F.size(F.filter("__new", lambda new: new.isNotNull())), F.lit(0)).cast("bigint"))
            .withColumn(text, F.col("__text")).drop("__values", "__new", "__text"))
