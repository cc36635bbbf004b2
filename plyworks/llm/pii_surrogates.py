"""Making up an entity like a given one from a secret key, with built-in expressions only.

Each attempt gives another candidate. Early attempts stay closest to the original; later ones draw
from a wider range, so that even a crowded format has a free surrogate for every entity.
"""

import hashlib
from collections.abc import Mapping
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from plyworks.functions.arrays import indices, let
from plyworks.llm import names
from plyworks.llm.pii_detection import (
    CARD,
    EMAIL,
    IP,
    NAME,
    NUMERIC_KINDS,
    PHONE,
    SECRET,
)

FORMAT_PRESERVING_ATTEMPTS = 8

_HMAC_BLOCK = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# Classes of characters, and what a character of each class may become. The first that fits counts.
ALPHABETS = {
    r"\p{N}": digits,
    r"[A-Z]": ascii_uppercase,
    r"\p{IsCyrillic}": _char_range("а", "я"),
    r"\p{IsGreek}": _char_range("α", "ρ"),
    r"\p{IsArabic}": _char_range("ب", "غ"),
    r"\p{IsHebrew}": _char_range("א", "ת"),
    r"\p{IsDevanagari}": _char_range("क", "ह"),
    r"\p{IsHan}": _char_range("一", "仿"),
    r"\p{L}": ascii_lowercase,
}
HEX_ALPHABETS = {r"\d": digits, "[a-f]": "abcdef", "[A-F]": "ABCDEF"}


def keyed_hash(key: bytes, message: Column) -> Column:
    """HMAC-SHA256 of a string, in hexadecimal."""
    short_key = hashlib.sha256(key).digest() if len(key) > _HMAC_BLOCK else key
    block = short_key.ljust(_HMAC_BLOCK, b"\0")
    inner, outer = (
        F.lit(bytes(byte ^ pad for byte in block)) for pad in (_INNER_PAD, _OUTER_PAD)
    )
    inner_hash = F.unhex(F.sha2(F.concat(inner, message.cast("binary")), 256))
    return F.sha2(F.concat(outer, inner_hash), 256)


def _random_index(seed: Column, place: Column, choices: Column) -> Column:
    return F.pmod(F.xxhash64(seed, place), choices).cast("int")


def _random_char(seed: Column, place: Column, letters: Column) -> Column:
    return F.substr(
        letters, _random_index(seed, place, F.length(letters)) + 1, F.lit(1)
    )


def _scramble(
    text: Column, seed: Column, alphabets: Mapping[str, str] = ALPHABETS
) -> Column:
    """Each letter and digit replaced by one of its own class; other characters stay."""

    def replace(character: Column, at: Column) -> Column:
        fitting = [
            F.when(character.rlike(kind), letters)
            for kind, letters in alphabets.items()
        ]
        return let(
            F.coalesce(*fitting, character),
            lambda letters: _random_char(seed, at, letters),
        )

    return F.concat_ws("", F.transform(F.split(text, ""), replace))


def _surrogate_card(number: Column, seed: Column) -> Column:
    """A number of the same network and length, with a valid Luhn check digit."""

    def weighed(digit: Column, at: Column) -> Column:
        return F.when(at % 2 == 0, F.translate(digit, digits, "0246813579")).otherwise(
            digit
        )

    def with_check_digit(body: Column) -> Column:
        terms = F.transform(F.split(F.reverse(body), ""), weighed)
        total = F.aggregate(
            terms, F.lit(0), lambda so_far, term: so_far + term.cast("int")
        )
        return F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))

    middle = _scramble(F.substr(number, F.lit(3)), seed)
    return let(F.concat(F.left(number, F.lit(1)), middle), with_check_digit)


def _surrogate_phone(number: Column, seed: Column) -> Column:
    """A national number as long, which keeps a trunk 0 and starts no code with 0 or 1."""

    def replace(digit: Column, at: Column) -> Column:
        choices = F.when(at.isin(0, 3), digits[2:]).otherwise(digits)
        return F.when((at == 0) & (digit == "0"), digit).otherwise(
            _random_char(seed, at, choices)
        )

    return F.concat_ws("", F.transform(F.split(number, ""), replace))


def _surrogate_ip(address: Column, seed: Column, stay_close: Column) -> Column:
    """A valid address; in close attempts each part has as many digits as before."""

    def replace(part: Column, at: Column) -> Column:
        width = F.when(stay_close, F.length(part)).otherwise(0)
        low = F.lit([0, 0, 10, 100])[width]
        high = F.lit([256, 10, 100, 256])[width]
        return (low + _random_index(seed, at, high - low)).cast("string")

    return F.concat_ws(".", F.transform(F.split(address, r"\."), replace))


def _surrogate_email(
    address: Column, seed: Column, stay_close: Column, key: bytes
) -> Column:
    """An address of the same shape and top-level domain. Colleagues stay on a common domain."""
    domain = F.substring_index(address, "@", -1)
    domain_seed = keyed_hash(key, F.when(stay_close, domain).otherwise(seed))
    return F.concat(
        _scramble(F.substring_index(address, "@", 1), seed),
        F.lit("@"),
        let(
            domain_seed,
            lambda drawn: _scramble(F.regexp_extract(domain, r".*\.", 0), drawn),
        ),
        F.substring_index(domain, ".", -1),
    )


def _surrogate_name(
    name: Column, titled: Column, seed: Column, attempt: Column
) -> Column:
    """A given or family name of the same script and gender; invented ones grow by attempt."""
    listed = {key: text.lower().split() for key, text in names.GIVEN_NAMES.items()}
    known_gender = F.coalesce(
        *[F.when(name.isin(each), key[1]) for key, each in listed.items()]
    )
    given_gender = F.coalesce(known_gender, titled)
    family_gender = F.when(
        name.rlike(names.FEMALE_FAMILY_NAME), names.FEMALE
    ).otherwise(names.MALE)
    scripts = [F.when(name.rlike(rf"\p{{Is{each}}}"), each) for each in names.VOWELS]

    def made_up(traits: Column) -> Column:
        script = traits["script"]
        gender = traits["gender"]
        is_given = traits["is_given"]

        def by_script(table: Mapping[str, str]) -> Column:
            return F.coalesce(
                *[F.when(script == key, value) for key, value in table.items()]
            )

        def by_both(table: Mapping[tuple[str, str], object]) -> Column:
            return F.coalesce(
                *[
                    F.when((script == s) & (gender == g), F.lit(v))
                    for (s, g), v in table.items()
                ]
            )

        def letter(at: Column) -> Column:
            either = F.when(at % 2 == 0, by_script(names.CONSONANTS))
            return _random_char(seed, at, either.otherwise(by_script(names.VOWELS)))

        syllables = 2 + (attempt / FORMAT_PRESERVING_ATTEMPTS).cast("int")
        stem = F.concat_ws("", F.transform(indices(F.lit(0), 2 * syllables), letter))
        ending = F.when(is_given, by_both(names.GIVEN_ENDINGS))
        real = let(
            by_both(listed),
            lambda pool: pool[_random_index(seed, F.lit(0), F.size(pool))],
        )
        return F.when(
            is_given & (attempt < FORMAT_PRESERVING_ATTEMPTS), real
        ).otherwise(F.concat(stem, ending.otherwise(by_both(names.FAMILY_ENDINGS))))

    traits = F.struct(
        F.coalesce(*scripts, F.lit(names.LATIN)).alias("script"),
        F.coalesce(given_gender, family_gender).alias("gender"),
        given_gender.isNotNull().alias("is_given"),
    )
    return let(traits, made_up)


def surrogate_candidate(
    key: bytes, kind: Column, identity: Column, gender: Column, attempt: Column
) -> Column:
    """The identity that an entity proposes for its surrogate in one attempt."""
    stay_close = attempt < FORMAT_PRESERVING_ATTEMPTS
    is_hex_secret = (kind == SECRET) & identity.rlike(r"\A\p{XDigit}+\z")

    def from_seed(seed: Column) -> Column:
        cases = (
            (kind == NAME, _surrogate_name(identity, gender, seed, attempt)),
            (kind == EMAIL, _surrogate_email(identity, seed, stay_close, key)),
            (kind == CARD, _surrogate_card(identity, seed)),
            (kind == PHONE, _surrogate_phone(identity, seed)),
            (kind == IP, _surrogate_ip(identity, seed, stay_close)),
        )
        first = F.when(is_hex_secret, _scramble(identity, seed, HEX_ALPHABETS))
        chosen = reduce(lambda so_far, case: so_far.when(*case), cases, first)
        return chosen.otherwise(_scramble(identity, seed))

    return let(
        keyed_hash(key, F.concat_ws(" ", kind, attempt.cast("string"), identity)),
        from_seed,
    )


def apply_original_format(kind: Column, original: Column, surrogate: Column) -> Column:
    """A surrogate identity with the separators or the capitals of one mention of the original."""

    def in_case_of(new: Column, old: Column) -> Column:
        return F.when(old != F.lower(old), F.upper(new)).otherwise(new)

    characters = F.split(surrogate, "")
    separators = F.split(original, r"\d")
    between_digits = F.zip_with(
        separators, characters, lambda a, b: F.concat_ws("", a, b)
    )
    capitalised = F.concat(
        F.upper(F.left(surrogate, F.lit(1))), F.substr(surrogate, F.lit(2))
    )
    cased = F.zip_with(characters, F.split(original, ""), in_case_of)
    return (
        F.when(kind.isin(*NUMERIC_KINDS), F.concat_ws("", between_digits))
        .when(kind == NAME, capitalised)
        .when(kind == EMAIL, F.concat_ws("", cased))
        .otherwise(surrogate)
    )
