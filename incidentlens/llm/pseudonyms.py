"""Format-preserving pseudonyms for personal data inside texts, in SQL functions alone.

A keyed Feistel network permutes the values of each format: card numbers stay
card numbers with a right check digit, dates stay dates, social security
numbers stay valid, phone numbers keep their layout and country code. Equal values get equal pseudonyms in every document, so records
stay linked, and different numbers or dates of a format never collide. The
names in email addresses and credentials, which have no fixed range of values,
become keyed hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)  # 17 x 4297 days end with 2099-12-31

OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
EMAIL = r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
CREDENTIAL = r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,64}(?![0-9A-Za-z])"
DATE = r"(?<![\w-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\w-])"
DAY_FIRST = r"(?<![\w/])(?:0[1-9]|[12]\d|3[01])/(?:0[1-9]|1[0-2])/(?:19|20)\d\d(?![\w/])"
ADDRESS = rf"(?<![\w.]){OCTET}(?:\.{OCTET}){{3}}(?![\w]|\.\d)"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])"
SOCIAL = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
PERSONAL = "|".join((EMAIL, CREDENTIAL, DATE, DAY_FIRST, ADDRESS, PHONE, SOCIAL))

# Matches of CARD are empty, so that one can start at every number of a row; group 1 is the card number. Rows of years are none.
LAYOUT = r"\d{13,19}|(?!19|20)\d{4}([ -])(?:\d{4}\2\d{4}\2\d{4}(?:\2\d{3}(?!\w))?|\d{6}\2\d{4,5})"
CARD = rf"(?:(?<![\w-])|(?<=(?<![\w-])\d{{1,4}}-))(?=({LAYOUT})(?!\w|-(?!\d{{1,4}}(?!\w))))"
SPACED_CARD = r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])"


def _number(digest: Column) -> Column:
    """48 bits of a hex digest as a long."""
    return F.conv(F.substr(digest, F.lit(1), F.lit(12)), 16, 10).cast("long")


def permute(left: Column, right: Column, sizes: tuple[Column, Column], key: Column) -> Column:
    """Permute the pairs with ``left`` below ``sizes[0]`` and ``right`` below ``sizes[1]``, as a struct of both.

    Rounds add a keyed hash of one half to the other in turn, so any two sizes do.
    """
    def step(state: Column, i: Column) -> Column:
        odd = F.pmod(i, F.lit(2)) == 1
        noise = _number(F.sha2(F.concat_ws(":", key, i.cast("string"), F.when(odd, state["r"]).otherwise(state["l"]).cast("string")), 256))
        return F.struct(F.when(odd, F.pmod(state["l"] + noise, sizes[0])).otherwise(state["l"]).alias("l"),
                        F.when(odd, state["r"]).otherwise(F.pmod(state["r"] + noise, sizes[1])).alias("r"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(left.cast("long").alias("l"), right.cast("long").alias("r")), step)


def _ten_to(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("long")


def permute_digits(digits: Column, key: Column) -> Column:
    """Permute strings of the same number of digits, at least two."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    found = permute(F.substr(digits, F.lit(1), half).cast("long"), F.substr(digits, half + 1, rest).cast("long"), (_ten_to(half), _ten_to(rest)),
                    F.concat_ws(":", key, F.length(digits).cast("string")))
    return F.aggregate(F.array(found), F.lit(""), lambda _, x: F.concat(F.lpad(x["l"].cast("string"), half, F.lit("0")), F.lpad(x["r"].cast("string"), rest, F.lit("0"))))


def permute_social(digits: Column, key: Column) -> Column:
    """Permute the nine digits of valid social security numbers: areas 001 to 899 without 666, groups from 01, serials from 0001."""
    area = F.substr(digits, F.lit(1), F.lit(3)).cast("long")
    rest = (F.substr(digits, F.lit(4), F.lit(2)).cast("long") - 1) * 9999 + F.substr(digits, F.lit(6), F.lit(4)).cast("long") - 1
    moved = permute(area - F.when(area > 666, 2).otherwise(1), rest, (F.lit(898), F.lit(99 * 9999)), key)
    return F.aggregate(F.array(moved), F.lit(""), lambda _, x: F.concat(
        F.lpad((x["l"] + F.when(x["l"] >= 665, 2).otherwise(1)).cast("string"), 3, "0"),
        F.lpad((F.floor(x["r"] / 9999) + 1).cast("string"), 2, "0"), F.lpad((F.pmod(x["r"], F.lit(9999)) + 1).cast("string"), 4, "0")))


def luhn_sum(digits: Column) -> Column:
    """The check sum of card numbers; a valid number's is divisible by 10."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(F.pmod(i, F.lit(2)) == 0, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _any_of(numbers: Column) -> Column:
    """A pattern for these card numbers; the first that fits wins."""
    return F.concat(F.lit(r"(?<!\w)(?:"), F.array_join(numbers, "|"), F.lit(r")(?!\w)"))


def card_numbers(text: Column) -> Column:
    """The card numbers in ``text`` with a right check digit, whatever numbers stand beside them.

    Numbers in other groups than those of ``LAYOUT`` are looked for in what is left between the others.
    """
    def valid(card: Column) -> Column:
        return luhn_sum(F.regexp_replace(card, r"\D", "")) % 10 == 0

    def add_spaced(_: Column, known: Column) -> Column:
        rest = F.when(F.size(known) > 0, F.regexp_replace(text, _any_of(known), F.lit("|"))).otherwise(text)
        return F.array_distinct(F.concat(known, F.filter(F.regexp_extract_all(rest, F.lit(SPACED_CARD), F.lit(0)), valid)))

    found = F.regexp_extract_all(text, F.lit(CARD), F.lit(1))
    short = F.transform(found, lambda x: F.substr(x, F.lit(1), F.lit(19)))  # three digits after four groups of four may be a security code
    return F.aggregate(F.array(F.filter(F.concat(short, found), valid)), F.array().cast("array<string>"), add_spaced)


def _lay_out(digits: Column, like: Column) -> Column:
    """Put ``digits`` where ``like`` has digits and keep its other characters."""
    def put(state: Column, c: Column) -> Column:
        digit = c.between("0", "9")
        return F.struct(F.concat(state["out"], F.when(digit, F.substr(digits, state["k"], F.lit(1))).otherwise(c)).alias("out"), (state["k"] + digit.cast("int")).alias("k"))

    return F.aggregate(F.split(like, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("k")), put)["out"]


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of a card number or a string that ``PERSONAL`` matched; a number or date that is not valid stays as it is."""
    def whole(pattern: str) -> Column:
        return F.regexp_like(value, F.lit(rf"\A(?:{pattern})\z"))

    def tag(kind: str) -> Column:
        return F.concat(key, F.lit(f":{kind}"))

    digits = F.regexp_replace(value, r"\D", "")
    digest = F.sha2(F.concat_ws(":", tag("text"), F.lower(value)), 256)
    at = F.instr(value, "@")
    country = F.substr(digits, F.lit(1), F.length(digits) - 10)  # a phone number keeps its country code

    payload = permute_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), tag("card"))
    card = F.aggregate(F.array(payload), F.lit(""), lambda _, x: F.concat(x, F.pmod(-luhn_sum(F.concat(x, F.lit("0"))), F.lit(10)).cast("string")))

    iso = whole(DATE)
    day = F.datediff(F.when(iso, F.try_to_date(value, "yyyy-MM-dd")).otherwise(F.try_to_date(value, "dd/MM/yyyy")), F.lit(FIRST_DAY).cast("date"))
    moved = permute(F.floor(day / DAYS[1]), F.pmod(day, F.lit(DAYS[1])), (F.lit(DAYS[0]), F.lit(DAYS[1])), tag("date"))
    date = F.aggregate(F.array(moved), F.lit(""), lambda _, x: F.date_format(
        F.date_add(F.lit(FIRST_DAY).cast("date"), (x["l"] * DAYS[1] + x["r"]).cast("int")), "yyyy-MM-dd"))
    day_first = F.regexp_replace(date, r"(\d+)-(\d+)-(\d+)", "$3/$2/$1")

    octet = F.split(value, r"\.")
    moved = permute(octet[0].cast("long") * 256 + octet[1].cast("long"), octet[2].cast("long") * 256 + octet[3].cast("long"), (F.lit(65536), F.lit(65536)), tag("address"))
    address = F.aggregate(F.array(moved), F.lit(""), lambda _, x: F.concat_ws(
        ".", *(y.cast("long").cast("string") for h in ("l", "r") for y in (F.floor(x[h] / 256), F.pmod(x[h], F.lit(256))))))

    return F.coalesce(
        F.when(at > 0, F.concat(F.substr(digest, F.lit(1), F.lit(16)), F.substr(value, at)))
        .when(whole(CREDENTIAL), F.substr(digest, F.lit(1), F.length(value)))
        .when(iso, date).when(whole(DAY_FIRST), day_first).when(whole(ADDRESS), address)
        .when(whole(PHONE), _lay_out(F.concat(country, permute_digits(F.right(digits, F.lit(10)), tag("phone"))), value))
        .when(whole(SOCIAL), _lay_out(permute_social(digits, tag("social")), value))
        .when(luhn_sum(digits) % 10 == 0, _lay_out(card, value)), value)


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced and ``n_replaced``, how many values were.

    Emails, long hexadecimal credentials, dates, IPv4 addresses, phone, social
    security and card numbers are found. Validation spares digits that only
    look like a card number or a date. Null texts stay null.
    """
    secret = F.lit(key)
    found = docs.withColumn("_cards", card_numbers(F.col(text)))
    found = found.withColumn("_personal", F.when(F.size("_cards") > 0, F.concat(_any_of(F.col("_cards")), F.lit(f"|{PERSONAL}"))).otherwise(F.lit(PERSONAL)))
    found = found.withColumn("_found", F.regexp_extract_all(text, F.col("_personal"), F.lit(0)))
    found = found.withColumn("_new", F.when(F.size("_found") > 0, F.transform("_found", lambda x: pseudonym(x, secret))))
    between = F.split(F.col(text), F.col("_personal"), -1)
    joined = F.array_join(F.flatten(F.zip_with(between, F.concat("_new", F.array(F.lit(""))), lambda a, b: F.array(a, b))), "")
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x))
    many = F.col("_new").isNotNull()
    return found.withColumn(text, F.when(many, joined).otherwise(F.col(text))).withColumn(
        "n_replaced", F.when(many, changed).otherwise(0)).drop("_cards", "_personal", "_found", "_new")
