"""Generate keyed, format-preserving surrogates for PII entities."""

import hmac
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    conv,
    element_at,
    get,
    left,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    right,
    sha2,
    split,
    substr,
    transform,
    upper,
    when,
    xxhash64,
)

from churnledger.llm.documents import bind
from churnledger.llm.pii.names import GENDERED_ENDINGS, Lexicon

# After this many consecutive collisions, treat the format as exhausted and lengthen surrogates by one character.
ATTEMPTS_PER_WIDTH = 6

# Inclusive code point ranges of ordinary letters, for scripts whose vowels are not handled separately.
_SCRIPT_CODE_POINT_RANGES = {
    "Arabic": (0x062A, 0x063A),
    "Armenian": (0x0561, 0x0586),
    "Devanagari": (0x0915, 0x0939),
    "Georgian": (0x10D0, 0x10F0),
    "Han": (0x4E00, 0x4EFF),
    "Hangul": (0xAC00, 0xACFF),
    "Hebrew": (0x05D0, 0x05EA),
    "Hiragana": (0x3042, 0x3093),
    "Katakana": (0x30A2, 0x30F3),
    "Thai": (0x0E01, 0x0E2E),
}

# Replacement alphabets by character class. A lowercased character uses the first class it matches.
_PRONOUNCEABLE_ALPHABETS = {
    r"\d": string.digits,
    "[aeiouyà-æè-ïò-öø-ü]": "aeiou",
    "[аеёиоуыэюя]": "аеиоу",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsCyrillic}": "бвгдзклмнпрстф",
    r"\p{IsGreek}": "βγδζθκλμνπρτ",
    **{
        rf"\p{{Is{name}}}": "".join(map(chr, range(first, last + 1)))
        for name, (first, last) in _SCRIPT_CODE_POINT_RANGES.items()
    },
    r"\p{L}": "bcdfghjklmnprstvz",
}
_CODE_ALPHABETS = {
    "[a-f]": string.ascii_lowercase[:6],
    "[g-z]": string.ascii_lowercase[6:],
}
_PRONOUNCEABLE_KINDS = ("email", "family_name", "street")

# Patterns that split an identity into a preserved prefix, a body to replace, and a preserved suffix.
_FORMAT_PATTERNS = {
    "email": r"()(.+)(\.[^.]+)",
    "access_key": r"(A[KS]IA|gh._|sk-)(.+)()",
    "iban": r"(....)(.+)()",
    "card": r"(.)(.+)(.)",
    "phone": r"(.)(.+)()",
    "street": r"(.)(.+)( \S+)",
    "family_name": rf"()(.{{2,}}?)({'|'.join(GENDERED_ENDINGS)}|)",
}
_DEFAULT_FORMAT_PATTERN = "()(.+)()"


def given_name_surrogates(key: str, lexicon: Lexicon) -> dict[str, str]:
    """Build a keyed cyclic permutation of names per script and gender, with no self-mappings or collisions."""
    surrogates = {}
    for names in lexicon.given_names.values():
        cycle = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        surrogates.update(zip(cycle, cycle[1:] + cycle[:1], strict=True))
    return surrogates


def generate_surrogate(
    pii_type: Column, identity: Column, key: str, attempt: int
) -> Column:
    """Generate a candidate surrogate for an identity. The result is unpredictable without the key.

    Digits map to digits and hex letters to hex letters. Names and addresses keep their script, case
    and vowel pattern. Card numbers and IBANs get valid check digits, and IPv4 addresses get valid octets.
    """
    extra_width = attempt // ATTEMPTS_PER_WIDTH
    attempt_key = hmac.new(key.encode(), str(attempt).encode(), "sha256").hexdigest()
    format_pattern = coalesce(
        *(
            when(pii_type == name, pattern)
            for name, pattern in _FORMAT_PATTERNS.items()
        ),
        lit(_DEFAULT_FORMAT_PATTERN),
    )
    anchored_pattern = concat(lit("(?s)^"), format_pattern, lit(r"\z"))
    prefix, body, suffix = (
        get(regexp_extract_all(identity, anchored_pattern, group), 0)
        for group in (1, 2, 3)
    )
    padded_body = concat(body, repeat(right(body, lit(1)), extra_width))

    def with_check_digits(candidate: Column) -> Column:
        return (
            when(pii_type == "card", _with_luhn_check_digit(candidate))
            .when(pii_type == "iban", _with_iban_check_digits(candidate))
            .otherwise(candidate)
        )

    def generate_from_seed(seed: Column) -> Column:
        scrambled = concat(
            prefix,
            _scramble(padded_body, pii_type.isin(*_PRONOUNCEABLE_KINDS), seed),
            suffix,
        )
        return when(
            pii_type == "ipv4", _generate_ip_address(identity, seed, extra_width)
        ).otherwise(bind(scrambled, with_check_digits))

    return bind(
        sha2(concat_ws(":", lit(attempt_key), pii_type, body), 256), generate_from_seed
    )


def format_like_mention(
    mention: Column, pii_type: Column, identity: Column, surrogate: Column
) -> Column:
    """Format a surrogate to match the mention's separators and country code, or its capitalisation."""
    identity_length = F.length(identity)

    def replace_character(character: Column, index: Column) -> Column:
        remaining_length = F.length(
            regexp_replace(substr(mention, index + 1), r"\W", "")
        )
        should_replace = character.rlike(r"\w") & (remaining_length <= identity_length)
        return when(
            should_replace, _character_at(surrogate, identity_length - remaining_length)
        ).otherwise(character)

    def restore_case(character: Column, index: Column) -> Column:
        return _match_case(_character_at(mention, index), character)

    formatted_number = concat(
        array_join(transform(_split_characters(mention), replace_character), ""),
        substr(surrogate, identity_length + 1),
    )
    return (
        when(pii_type.isin("phone", "card", "ssn", "iban"), formatted_number)
        .when(
            pii_type.isin("email", "ipv6"),
            array_join(transform(_split_characters(surrogate), restore_case), ""),
        )
        .otherwise(surrogate)
    )


def _scramble(body: Column, is_pronounceable: Column, seed: Column) -> Column:
    def replace_character(character: Column, index: Column) -> Column:
        lowercase = lower(character)
        alphabet = coalesce(
            *(
                when(~is_pronounceable & lowercase.rlike(pattern), letters)
                for pattern, letters in _CODE_ALPHABETS.items()
            ),
            *(
                when(lowercase.rlike(pattern), letters)
                for pattern, letters in _PRONOUNCEABLE_ALPHABETS.items()
            ),
            character,
        )
        replacement = bind(
            alphabet,
            lambda letters: _character_at(
                letters, pmod(xxhash64(seed, index), F.length(letters))
            ),
        )
        return _match_case(character, replacement)

    return array_join(transform(_split_characters(body), replace_character), "")


def _generate_ip_address(identity: Column, seed: Column, extra_width: int) -> Column:
    """Generate an IPv4 surrogate, preserving each octet's length unless ``extra_width`` is nonzero."""

    def generate_octet(octet: Column, index: Column) -> Column:
        length = F.length(octet)
        min_value = element_at(lit([1, 10, 100]), length)
        max_value = element_at(lit([9, 99, 223]), length)
        if extra_width:
            min_value = lit(1)
            max_value = lit(223 * 10 ** (extra_width - 1))
        return (
            min_value + pmod(xxhash64(seed, index), max_value - min_value + 1)
        ).cast("string")

    return array_join(transform(split(identity, r"\."), generate_octet), ".")


def _with_luhn_check_digit(number: Column) -> Column:
    payload = left(number, F.length(number) - 1)
    weighted_digits = transform(
        _split_characters(reverse(payload)),
        lambda digit, index: digit.cast("int") * (2 - index % 2),
    )
    total = aggregate(
        weighted_digits,
        lit(0),
        lambda acc, value: acc + value - when(value > 9, 9).otherwise(0),
    )
    return concat(payload, pmod(-total, lit(10)).cast("string"))


def _with_iban_check_digits(iban: Column) -> Column:
    country = left(iban, lit(2))
    account = substr(iban, lit(5))
    numbers = transform(
        _split_characters(concat(account, country, lit("00"))),
        lambda character: conv(character, 36, 10),
    )
    remainder = aggregate(
        numbers,
        lit(0),
        lambda acc, digits: concat(acc.cast("string"), digits).cast("int") % 97,
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _character_at(text: Column, index: Column) -> Column:
    return substr(text, (index + 1).cast("int"), lit(1))


def _match_case(reference: Column, character: Column) -> Column:
    return when(reference != lower(reference), upper(character)).otherwise(character)
