"""Replace personal numbers, dates and addresses by keyed pseudonyms of the same format.

Values are found by pattern and then validated: card numbers by issuer and check digit,
account numbers by their remainder, network addresses and dates by range.  A keyed Feistel
permutation maps each to another valid value of its format, so equal values stay equal in
all documents, different values stay different, and the rest of a text is left as it is.
All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.feistel import permute_pair
from shoplens.llm.storage import whole_row

TEXT_ROUNDS = 8
EMAIL = r"(?<![\w.%+\-])[A-Za-z0-9][\w.%+\-]{0,63}@[A-Za-z0-9][A-Za-z0-9.\-]{0,250}\.[A-Za-z]{2,24}"
SECRET = r"(?<![0-9A-Za-z])[0-9a-fA-F]{32,128}(?![0-9A-Za-z])"
IBAN = r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])"
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
DATE = (r"(?<![0-9./\-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4})"
        r"(?![0-9]|[./\-][0-9])")
PHONE = r"(?<![0-9+])\+[0-9]{1,3}[ .\-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .\-]?[0-9]{2,4}){2,3}(?![0-9])"
# Country codes of one and two digits; all others have three.
COUNTRY = r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
SOCIAL = r"(?<![0-9\-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9]|-[0-9])"
CARD = (r"(?<![0-9])(?:[0-9]{4}[ \-][0-9]{4}[ \-][0-9]{4}[ \-][0-9]{4}|[0-9]{4}[ \-][0-9]{6}[ \-][0-9]{5}|[0-9]{13,19})"
        r"(?![0-9])")
# In this order: the first that matches at a place wins.
ANY = "|".join([EMAIL, SECRET, IBAN, ADDRESS, DATE, PHONE, SOCIAL, CARD])
# First digits and lengths that card issuers use, tested before the check digit.
ISSUED = (r"^(?:4(?:[0-9]{12}|[0-9]{15}|[0-9]{18})|5[1-5][0-9]{14}|2(?:22[1-9]|2[3-9][0-9]|[3-6][0-9]{2}|7[01][0-9]|720)[0-9]{12}"
          r"|3[47][0-9]{13}|3(?:0[0-5]|[689][0-9])[0-9]{11}|35(?:2[89]|[3-8][0-9])[0-9]{12}|6(?:011|5[0-9]{2}|4[4-9][0-9]|2[0-9]{2})[0-9]{12})$")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _shift(char: Column, by: Column, letters: int) -> Column:
    """``char`` moved by ``by`` within its kind: digits, or the first ``letters`` lower or upper case letters."""
    code = F.ascii(char)
    moved = lambda first, size: F.char((first + F.pmod(code - first + F.pmod(by, F.lit(size)), F.lit(size))).cast("long"))
    return (F.when(char.between("0", "9"), moved(48, 10)).when(char.between("a", "z"), moved(97, letters))
            .when(char.between("A", "Z"), moved(65, letters)).otherwise(char))


def permute_text(text: Column, key: str, letters: int = 26) -> Column:
    """A keyed permutation of texts that keeps every character's kind and place.

    A Feistel network over the characters at even and at odd places: each round moves one
    half by a hash of the other.  Hashes ignore case, so a value keeps its pseudonym when
    it is written in capitals.
    """
    def step(s: Column, i: Column) -> Column:
        def half(changed: Column, other: Column) -> Column:
            seed = F.translate(F.array_join(other, ""), UPPER, LOWER)
            return F.transform(changed, lambda c, at: _shift(c, F.xxhash64(seed, i, at, F.lit(key)), letters))
        return F.struct(F.when(i % 2 == 0, half(s.a, s.b)).otherwise(s.a).alias("a"),
                        F.when(i % 2 == 1, half(s.b, s.a)).otherwise(s.b).alias("b"))

    def run(chars: Column) -> Column:
        start = F.struct(F.filter(chars, lambda c, i: i % 2 == 0).alias("a"),
                         F.filter(chars, lambda c, i: i % 2 == 1).alias("b"))
        end = F.aggregate(F.sequence(F.lit(0), F.lit(TEXT_ROUNDS - 1)), start, step)
        return _let(end, lambda s: F.array_join(F.flatten(F.zip_with(
            s.a, s.b, lambda x, y: F.array(x, F.coalesce(y, F.lit(""))))), ""))

    return _let(F.split(text, ""), run)


def luhn_sum(digits: Column, doubled: int) -> Column:
    """Sum of the digits, every second one doubled; ``doubled`` 1 leaves the last digit as it is, 0 doubles it."""
    reverse = F.split(F.reverse(digits), "")
    def add(total: Column, d: Column) -> Column:
        return total + d
    values = F.transform(reverse, lambda d, i: F.when(i % 2 == doubled, (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5))
                         .otherwise(d.cast("int")).cast("int"))
    return F.aggregate(values, F.lit(0), add)


def _fill(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced, in order, by ``digits``."""
    def char(c: Column, i: Column) -> Column:
        place = F.length(F.regexp_replace(F.substring(form, F.lit(1), i + 1), "[^0-9]", ""))
        return F.when(c.between("0", "9"), F.substring(digits, place, F.lit(1))).otherwise(c)
    return F.array_join(F.transform(F.split(form, ""), char), "")


def _card(value: Column, key: str) -> Column:
    """The issuer's digits kept (one after a 4, else four), the others permuted, check digit renewed."""
    def renew(digits: Column) -> Column:
        kept = F.when(digits.startswith("4"), 1).otherwise(4)
        body = F.concat(F.substring(digits, F.lit(1), kept),
                        permute_text(F.substring(digits, kept + 1, F.length(digits) - kept - 1), key))
        return _let(body, lambda b: _fill(value, F.concat(b, F.pmod(-luhn_sum(b, 0), F.lit(10)).cast("string"))))
    digits = F.regexp_replace(value, "[^0-9]", "")
    valid = digits.rlike(ISSUED) & (luhn_sum(digits, 1) % 10 == 0)
    return F.when(valid, _let(digits, renew)).otherwise(value)


def _address(value: Column, key: str) -> Column:
    """Four numbers up to 255, permuted as one 32-bit number."""
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    def renew(p: Column) -> Column:
        half = F.lit(65536)
        moved = permute_pair(p[0] * 256 + p[1], p[2] * 256 + p[3], half, half, F.lit(key))
        return _let(moved, lambda m: F.concat_ws(".", F.floor(m.l / 256), m.l % 256, F.floor(m.r / 256), m.r % 256))
    return _let(parts, lambda p: F.when(F.array_max(p) <= 255, renew(p)).otherwise(value))


def _date(value: Column, key: str) -> Column:
    """A day from 1900 to 2099, which are 319 * 229 days, in the format it was written in.

    With slashes the month comes first where that reads as a date.  Other days, above the 12th, are permuted
    again until they are above the 12th once more, so that no two dates meet in one text.
    """
    first = F.to_date(F.lit("1900-01-01"))

    def moved(days: Column) -> Column:
        pair = permute_pair(F.pmod(days, F.lit(319)), F.floor(days / 319), F.lit(319), F.lit(229), F.lit(key))
        return _let(pair, lambda m: (m.r * 319 + m.l).cast("int"))

    def moved_late(days: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(64)), moved(days), lambda x, _: F.when(
            F.dayofmonth(F.date_add(first, x)) > 12, x).otherwise(moved(x)))

    out = value
    for shape, form, move in ((r"^\d{4}-", "yyyy-MM-dd", moved), (r"\.", "dd.MM.yyyy", moved),
                              (r"^(?:0\d|1[0-2])/", "MM/dd/yyyy", moved), (r"^(?:1[3-9]|[23]\d)/", "dd/MM/yyyy", moved_late)):
        days = F.datediff(F.try_to_date(value, form), first)
        new = F.date_format(F.date_add(first, move(days)), form)
        out = F.when(value.rlike(shape) & days.between(0, 319 * 229 - 1), new).otherwise(out)
    return out


def _phone(value: Column, key: str) -> Column:
    """The country code kept and the other digits permuted, in the form that the number was written in."""
    def renew(digits: Column) -> Column:
        code = F.regexp_extract(digits, COUNTRY, 0)
        rest = permute_text(F.substring(digits, F.length(code) + 1, F.length(digits)), key)
        return _let(F.concat(code, rest), lambda new: _fill(value, new))
    return _let(F.regexp_replace(value, "[^0-9]", ""), renew)


def _iban_rest(value: Column) -> Column:
    """Remainder by 97 of an account number with its first four characters moved to the end."""
    moved = F.concat(F.substring(value, F.lit(5), F.length(value)), F.substring(value, 1, 4))
    def add(rest: Column, c: Column) -> Column:
        letter = F.ascii(c) - 55
        return F.when(c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + letter) % 97).cast("int")
    return F.aggregate(F.split(moved, ""), F.lit(0), add)


def _iban(value: Column, key: str) -> Column:
    """Country kept, the account permuted, check digits renewed."""
    def renew(v: Column) -> Column:
        body = permute_text(F.substring(v, F.lit(5), F.length(v)), key)
        def finish(b: Column) -> Column:
            check = F.lpad((98 - _iban_rest(F.concat(F.substring(v, 1, 2), F.lit("00"), b))).cast("string"), 2, "0")
            return F.concat(F.substring(v, 1, 2), check, b)
        return _let(body, finish)
    def spaced(new: Column) -> Column:  # blanks go back to where they were
        return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c == " ", c).otherwise(F.substring(
            new, F.length(F.replace(F.substring(value, F.lit(1), i + 1), F.lit(" "), F.lit(""))), F.lit(1)))), "")
    return _let(F.replace(value, F.lit(" "), F.lit("")),
                lambda v: F.when(_iban_rest(v) == 1, _let(renew(v), spaced)).otherwise(value))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; a value that fails its validation is returned unchanged."""
    name = F.substring_index(value, "@", 1)
    whole = lambda pattern: f"^(?:{pattern})$"
    return (F.when(value.contains("@"), F.concat(permute_text(name, key), F.substring(value, F.length(name) + 1, F.length(value))))
            .when(value.rlike(whole(SECRET)), permute_text(value, key, 6))
            .when(value.rlike(r"^[A-Z]{2}[0-9]{2}"), _iban(value, key))
            .when(value.startswith("+"), _phone(value, key))
            .when(value.rlike(whole(ADDRESS)), _address(value, key))
            .when(value.rlike(whole(DATE)), _date(value, key))
            .when(value.rlike(whole(SOCIAL)), permute_text(value, key))
            .otherwise(_card(value, key)))


def pseudonymise(docs: DataFrame, key: str, text: str = "text", changed: str = "n_replaced") -> DataFrame:
    """``docs`` with personal values in ``text`` replaced, and their number in ``changed``.

    The key decides the permutations; keep it secret and use one key for all tables whose
    values should stay linked.  Null texts stay null.  A column named ``changed`` is replaced.
    """
    docs = docs.drop(changed)
    whole = F.col(f"row.`{text}`")
    likely = whole.rlike(r"@|[0-9][0-9.\-/ ()]*[0-9]|[0-9a-fA-F]{32}")
    rows = docs.select(whole_row(docs)).withColumn("found", F.when(likely, F.regexp_extract_all(whole, F.lit(f"({ANY})"), 1)))
    hit = F.size("found") > 0
    rows = rows.withColumn("new", F.when(hit, F.transform("found", lambda v: pseudonym(v, key))))
    joined = F.array_join(F.zip_with(F.split(whole, ANY, -1), "new", lambda x, y: F.concat(x, F.coalesce(y, F.lit("")))), "")
    count = F.size(F.filter(F.zip_with("found", "new", lambda x, y: x != y), lambda d: d))
    columns = [F.when(hit, joined).otherwise(whole).alias(text) if c == text else F.col(f"row.`{c}`") for c in docs.columns]
    return rows.select(*columns, F.when(hit, count).otherwise(0).alias(changed))
