r"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

A value is read as a row of digits, each with its own base: decimal digits of a
number, the four parts of an IP address, letters of an e-mail name, the day
count of a date.  A keyed Feistel network permutes all rows of that shape: the
row is cut in two, and in turn each half is shifted by digits derived from the
other half and the key.  The result has the same format, equal values get equal
pseudonyms in every document, and different values get different ones.

Only values that pass their check are touched: payment cards by their check
digit (pseudonyms get a right one too), IP parts up to 255, dates that exist.
Everything is expressed with built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
EMAIL = r"[A-Za-z0-9][\w.+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
IP = r"\d{1,3}(?:\.\d{1,3}){3}"
ISO_DATE = r"\d{4}-\d\d-\d\d"
DAY_FIRST_DATE = r"\d\d[./]\d\d[./]\d{4}"
PHONE = r"\+\d{1,3}[ -]?(?:\(\d{1,4}\)|\d{1,4})(?:[ -]?\d{2,4}){2,4}"
SOCIAL = r"\d{3}-\d\d-\d{4}"
CARD = r"\d{4}(?:[ -]\d{4}){3}|\d{13,19}"
#: Values stand alone: not inside words, longer numbers or version numbers.
CANDIDATE = rf"(?<![\w.+-])(?:{EMAIL}|{IP}|{ISO_DATE}|{DAY_FIRST_DATE}|{PHONE}|{SOCIAL}|{CARD})(?![\w-]|\.\d)"

#: Days from 1800 to 2199, counted from the first: 400 years are 7 * 20871 days.
FIRST_DAY, DATE_BASES = -62091, (7, 20871)


def _shift(half: Column, other: Column, bases: Column, key: Column, turn: Column) -> Column:
    """``half`` with digits added that depend on the other half, the key, the round and the place."""
    seed = F.concat_ws(",", key, turn.cast("string"), F.transform(other, lambda d: d.cast("string")))

    def place(digit: Column, i: Column) -> Column:
        drawn = F.conv(F.substring(F.sha2(F.concat_ws("/", seed, i.cast("string")).cast("binary"), 256), 1, 12), 16, 10).cast("long")
        return F.pmod(digit + drawn, F.get(bases, i)).cast("int")
    return F.transform(half, place)


def permute(digits: Column, bases: Column, key: Column) -> Column:
    """A keyed permutation of all digit rows with these bases; a single digit has no other half and is shifted by the key alone."""
    cut = F.floor(F.size(digits) / 2).cast("int")
    left, right = F.slice(digits, F.lit(1), cut), F.slice(digits, cut + 1, F.size(digits))
    left_bases, right_bases = F.slice(bases, F.lit(1), cut), F.slice(bases, cut + 1, F.size(bases))

    def round_of(halves: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        return F.struct(
            F.when(even, halves["left"]).otherwise(_shift(halves["left"], halves["right"], left_bases, key, turn)).alias("left"),
            F.when(even, _shift(halves["right"], halves["left"], right_bases, key, turn)).otherwise(halves["right"]).alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), F.struct(left.alias("left"), right.alias("right")), round_of,
                       lambda halves: F.concat(halves["left"], halves["right"]))


def _characters(text: Column) -> Column:
    return F.split(text, "")


def _refill(text: Column, new: Column, changed: Column) -> Column:
    """``text`` with the characters for which ``changed`` holds replaced, in order, by those of the array ``new``."""
    start = F.struct(F.lit(0).alias("next"), F.lit("").alias("out"))
    return F.aggregate(_characters(text), start, lambda done, c: F.when(
        changed(c), F.struct((done["next"] + 1).alias("next"), F.concat(done["out"], F.get(new, done["next"])).alias("out")))
        .otherwise(F.struct(done["next"].alias("next"), F.concat(done["out"], c).alias("out"))))["out"]


def _is_digit(c: Column) -> Column:
    return c.between("0", "9")


def _digits(text: Column) -> Column:
    return F.transform(F.filter(_characters(text), _is_digit), lambda c: c.cast("int"))


def _bases(digits: Column, base: int) -> Column:
    return F.transform(digits, lambda _: F.lit(base))


def check_sum(digits: Column) -> Column:
    """The payment-card sum: every second digit from the right, the last excluded, doubles; its digits are added."""
    doubled = F.transform(F.reverse(digits), lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d)


def pseudonym_of_number(value: Column, key: Column, keep: int = 0) -> Column:
    """All digits but the first ``keep`` permuted."""
    digits = _digits(value)
    own = F.slice(digits, F.lit(keep + 1), F.size(digits))
    new = F.concat(F.slice(digits, F.lit(1), F.lit(keep)), permute(own, _bases(own, 10), key))
    return _refill(value, F.transform(new, lambda d: d.cast("string")), _is_digit)


def pseudonym_of_card(value: Column, key: Column) -> Column:
    """All digits but the last permuted, the last made to fit; a number with a wrong check digit stays."""
    digits = _digits(value)
    own = F.slice(digits, F.lit(1), F.size(digits) - 1)
    new = permute(own, _bases(own, 10), key)
    whole = F.transform(F.array(new), lambda n: F.concat(n, F.array(F.pmod(-check_sum(F.concat(n, F.array(F.lit(0)))), F.lit(10)).cast("int"))))[0]
    return F.when(check_sum(digits) % 10 == 0, _refill(value, F.transform(whole, lambda d: d.cast("string")), _is_digit)).otherwise(value)


def pseudonym_of_ip(value: Column, key: Column) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    new = F.array_join(F.transform(permute(parts, _bases(parts, 256), key), lambda p: p.cast("string")), ".")
    return F.when(F.forall(parts, lambda p: p < 256), new).otherwise(value)


def pseudonym_of_date(value: Column, layout: str, key: Column) -> Column:
    """Another date in the same layout; the same day gets the same pseudonym in every layout."""
    day = F.unix_date(F.try_to_timestamp(value, F.lit(layout)).cast("date")) - FIRST_DAY
    weeks, days = DATE_BASES[1], DATE_BASES[0]
    new = permute(F.array((day % days).cast("int"), F.floor(day / days).cast("int")), F.array(F.lit(days), F.lit(weeks)), key)
    date = F.transform(F.array(new), lambda n: F.date_format(F.date_from_unix_date(n[1] * days + n[0] + FIRST_DAY), layout))[0]
    return F.when(day.between(0, days * weeks - 1), date).otherwise(value)


def pseudonym_of_email(value: Column, key: Column) -> Column:
    """Letters and digits before the @ permuted in kind; the domain stays."""
    name = F.substring_index(value, "@", 1)
    known = lambda c: c.rlike("[A-Za-z0-9]")
    code = lambda c: F.ascii(F.lower(c))
    own = F.filter(_characters(name), known)
    digits = F.transform(own, lambda c: F.when(_is_digit(c), F.ascii(c) - 48).otherwise(code(c) - 97))
    bases = F.transform(own, lambda c: F.when(_is_digit(c), 10).otherwise(26))
    letter = lambda d, c: F.when(_is_digit(c), F.char(d + 48)).when(c == F.lower(c), F.char(d + 97)).otherwise(F.char(d + 65))
    new = F.zip_with(permute(digits, bases, key), own, letter)
    return F.concat(_refill(name, new, known), F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one candidate, or the candidate itself where its check fails."""
    kind = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (F.when(F.contains(value, F.lit("@")), pseudonym_of_email(value, key))
            .when(kind(IP), pseudonym_of_ip(value, key))
            .when(kind(ISO_DATE), pseudonym_of_date(value, "yyyy-MM-dd", key))
            .when(kind(r"\d\d\.\d\d\.\d{4}"), pseudonym_of_date(value, "dd.MM.yyyy", key))
            .when(kind(r"\d\d/\d\d/\d{4}"), pseudonym_of_date(value, "dd/MM/yyyy", key))
            .when(value.startswith("+"), pseudonym_of_number(value, key, keep=1))
            .when(kind(SOCIAL), pseudonym_of_number(value, key))
            .when(kind(CARD), pseudonym_of_card(value, key)).otherwise(value))


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Each row of ``docs`` as the struct ``doc``, with ``replaced``: its ``text`` with pseudonyms, and their number.

    ``docs`` needs ``text``; other columns may have any names.  A null text
    stays null.  Equal values get equal pseudonyms under one ``key``, which
    should be kept as secret as the texts.
    """
    text = F.col("doc.text")
    found = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    new = F.transform(found, lambda value: pseudonym(value, F.lit(key)))
    parts = F.zip_with(F.split(text, CANDIDATE, -1), new, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
    changed = F.size(F.filter(F.zip_with(found, new, lambda a, b: a != b), lambda x: x))
    some = text.rlike("[@0-9]") & text.rlike(CANDIDATE)  # most texts have neither an @ nor a digit
    return docs.select(F.struct("*").alias("doc")).select(
        "doc", F.when(some, F.struct(F.array_join(parts, "").alias("text"), changed.alias("n_replaced")))
        .otherwise(F.struct(text.alias("text"), F.lit(0).alias("n_replaced"))).alias("replaced"))
