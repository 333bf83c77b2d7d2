"""Column expressions that generate format-preserving surrogates for PII entities from a secret seed."""

import hashlib
import hmac
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    conv,
    element_at,
    greatest,
    left,
    lit,
    lpad,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    reverse,
    sha2,
    split,
    str_to_map,
    substr,
    substring_index,
    transform,
    translate,
    try_element_at,
    unhex,
    upper,
    when,
    xxhash64,
)

from tillhouse.llm.entities import (
    CASE_INSENSITIVE_KINDS,
    DIGIT_KINDS,
    GIVEN_NAMES,
    LEADING_ZERO,
)

DIGITS = "0123456789"
# Consonants and vowels for synthetic surnames, followed by the pattern for gendered surname endings.
SURNAME_LETTERS = {
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "Greek": ("βγδζκλμνπρτφ", "αειου"),
    "Latin": ("bdfghklmnprstvz", "aeiou"),
}
GENDERED_ENDING = "(?<=.)([ое]ва?|ина?|ск(?:ий|ая)|ος|ου|ης|η|ας|ski|ska|ová)$"
# Inclusive code point ranges of the basic letters in non-Latin scripts.
SCRIPT_RANGES = {
    "Cyrillic": (0x0430, 0x044F),
    "Greek": (0x03B1, 0x03C1),
    "Hebrew": (0x05D0, 0x05EA),
    "Arabic": (0x0627, 0x063A),
    "Devanagari": (0x0915, 0x0928),
    "Hiragana": (0x304B, 0x3062),
    "Katakana": (0x30AB, 0x30C2),
    "Han": (0x4E00, 0x4EFF),
    "Hangul": (0xAC00, 0xACFF),
}
# Attempt thresholds for allowing IP octets of any length, and for extending surrogates by one character per retry.
LOOSER_FROM, LONGER_FROM = 4, 8


def keyed_seed(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 (RFC 2104) of a string column."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner, outer = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer, unhex(sha2(concat(inner, message.cast("binary")), 256))), 256
    )


def generate_surrogate(
    kind: Column, entity: Column, seed: Column, attempt: Column
) -> Column:
    """Generate a candidate in the format of ``entity``. Late retries are longer to avoid exhausting the value space."""
    candidate = (
        when(kind == "email", _email_surrogate(entity, seed))
        .when(
            kind == "ip_address",
            _ip_address_surrogate(entity, seed, attempt >= LOOSER_FROM),
        )
        .when(
            kind == "ipv6_address",
            regexp_replace(_scramble_text(entity, seed), LEADING_ZERO, "1"),
        )
        .when(kind == "card", _card_surrogate(entity, seed))
        .when(kind == "iban", _iban_surrogate(entity, seed))
        .when(
            kind == "surname",
            _surname_surrogate(
                entity, seed, greatest(attempt - LONGER_FROM + 1, lit(0))
            ),
        )
        .otherwise(_scramble_text(entity, seed))
    )
    alphabet = when(kind == "email", SURNAME_LETTERS["Latin"][0]).otherwise(DIGITS)
    padding = _map_characters(
        repeat(lit("?"), attempt - LONGER_FROM + 1),
        lambda _, i: _pick_character(alphabet, seed, -1 - i),
    )
    return when((attempt < LONGER_FROM) | (kind == "surname"), candidate).otherwise(
        concat(candidate, padding)
    )


def surrogate_given_name(key: bytes, name: Column) -> Column:
    """Map a given name to another of the same script and gender. A keyed cyclic permutation prevents collisions."""
    pairs = []
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names.lower().split(),
            key=lambda given_name: hmac.digest(key, given_name.encode(), "sha256"),
        )
        pairs += zip(cycle, [*cycle[1:], cycle[0]])
    return try_element_at(str_to_map(lit(",".join(map(":".join, pairs)))), name)


def apply_original_format(
    kind: Column, value: Column, entity: Column, surrogate: Column
) -> Column:
    """Format the surrogate with the separators, leading zeros and casing of the original ``value``."""

    def fill_template(template: Column, chars: Column) -> Column:
        """Substitute ``chars`` into ``value``, in order, wherever ``template`` has a digit or uppercase letter."""

        def substitute_char(char: Column, i: Column) -> Column:
            new_char = substr(
                chars, regexp_count(left(template, i + 1), lit("[0-9A-Z]")), lit(1)
            )
            return when(char.rlike("[0-9A-Z]"), match_case(new_char, i)).otherwise(
                substr(value, i + 1, lit(1))
            )

        return concat(
            _map_characters(template, substitute_char),
            substr(surrogate, F.length(entity) + 1),
        )

    def match_case(char: Column, i: Column) -> Column:
        return when(
            substr(value, i + 1, lit(1)).rlike(r"\p{Lu}"), upper(char)
        ).otherwise(char)

    ipv6_template = upper(regexp_replace(value, LEADING_ZERO, ":"))
    return (
        when(kind.isin(*DIGIT_KINDS), fill_template(value, surrogate))
        .when(
            kind == "ipv6_address",
            fill_template(ipv6_template, replace(surrogate, lit(":"))),
        )
        .when(
            kind.isin(*CASE_INSENSITIVE_KINDS), _map_characters(surrogate, match_case)
        )
        .otherwise(surrogate)
    )


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return array_join(transform(split(text, ""), func), "")


def _seeded_index(n_choices: Column, seed: Column, position: Column) -> Column:
    return pmod(xxhash64(seed, position), n_choices).cast("int")


def _pick_character(alphabet: Column, seed: Column, position: Column) -> Column:
    return substr(
        alphabet, _seeded_index(F.length(alphabet), seed, position) + 1, lit(1)
    )


def _scramble_text(text: Column, seed: Column) -> Column:
    """Randomize digits and letters, preserving character class, script and case. A-F map to A-F to keep hex valid."""
    alphabets = {r"\p{N}": DIGITS, "[a-fA-F]": "abcdef"}
    for script, (first, last) in SCRIPT_RANGES.items():
        alphabets[rf"\p{{Is{script}}}"] = "".join(map(chr, range(first, last + 1)))
    alphabets[r"\p{L}"] = "ghijklmnopqrstuvwxyz"

    def scramble_char(char: Column, i: Column) -> Column:
        alphabet = coalesce(
            *[
                when(char.rlike(pattern), letters)
                for pattern, letters in alphabets.items()
            ]
        )
        cased_alphabet = when(char.rlike(r"\p{Lu}"), upper(alphabet)).otherwise(
            coalesce(alphabet, char)
        )
        return transform(
            array(cased_alphabet), lambda letters: _pick_character(letters, seed, i)
        )[0]

    return _map_characters(text, scramble_char)


def _scramble_digits(text: Column, seed: Column) -> Column:
    return _map_characters(
        text,
        lambda char, i: when(
            char.rlike(r"\d"), _pick_character(lit(DIGITS), seed, i)
        ).otherwise(char),
    )


def _email_surrogate(address: Column, seed: Column) -> Column:
    tld = substring_index(address, ".", -1)
    return concat(
        _scramble_text(left(address, F.length(address) - F.length(tld)), seed), tld
    )


def _ip_address_surrogate(
    address: Column, seed: Column, allow_any_length: Column
) -> Column:
    def scramble_octet(octet: Column, i: Column) -> Column:
        start = when(allow_any_length, 0).otherwise(
            element_at(lit([0, 10, 100]), F.length(octet))
        )
        stop = when(allow_any_length, 256).otherwise(
            element_at(lit([10, 100, 256]), F.length(octet))
        )
        return (start + _seeded_index(stop - start, seed, i)).cast("string")

    return array_join(transform(split(address, r"\."), scramble_octet), ".")


def _luhn_sum(number: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        return (
            when(index_from_right % 2 == 1, translate(digit, DIGITS, "0246813579"))
            .otherwise(digit)
            .try_cast("int")
        )

    return aggregate(
        transform(split(reverse(number), ""), luhn_term), lit(0), lambda acc, x: acc + x
    )


def _card_surrogate(number: Column, seed: Column) -> Column:
    """Generate a card number with the same network digit that is Luhn-valid if and only if the original is."""
    body = concat(left(number, lit(1)), _scramble_digits(substr(number, lit(3)), seed))
    return concat(
        body,
        pmod(_luhn_sum(number) - _luhn_sum(concat(body, lit("0"))), lit(10)).cast(
            "string"
        ),
    )


def _iban_surrogate(iban: Column, seed: Column) -> Column:
    """Generate an IBAN with the original country code and letters, and valid check digits (ISO 7064, mod 97)."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = conv(char, 36, 10).try_cast("int")
        return (remainder * when(char_value < 10, 10).otherwise(100) + char_value) % 97

    country = left(iban, lit(2))
    account = _scramble_digits(substr(iban, lit(5)), seed)
    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_remainder
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _surname_surrogate(name: Column, seed: Column, extra_letters: Column) -> Column:
    """Generate a surname of alternating consonants and vowels in the same script, preserving any gendered ending."""
    ending = regexp_extract(name, GENDERED_ENDING, 1)
    length = greatest(F.length(name) - F.length(ending), lit(3)) + extra_letters
    by_script = [
        when(name.rlike(rf"\p{{Is{script}}}"), lit(list(alphabets)))
        for script, alphabets in SURNAME_LETTERS.items()
    ]
    letters = coalesce(*by_script, lit(list(SURNAME_LETTERS["Latin"])))
    return concat(
        _map_characters(
            repeat(lit("?"), length),
            lambda _, i: _pick_character(letters[i % 2], seed, i),
        ),
        ending,
    )
