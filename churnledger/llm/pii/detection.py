"""Detect PII mentions and normalise them so that mentions of the same entity match."""

from collections.abc import Iterable
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    when,
)

from churnledger.llm.pii.names import Lexicon

# Uncased letters act as word boundaries, so a mention can match directly next to Chinese or Japanese text.
_START = r"(?<![\p{LC}\d_])"
_END = r"(?![\p{LC}\d_])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"[0-9A-Fa-f]{1,4}+"
_CAPITALISED_WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}{1,30}(?:-?\p{Lu}\p{Ll}{1,30})?"

# PII types identifiable by format alone. If several patterns match, the first takes precedence.
_PII_PATTERNS = {
    "email": r"[\p{LC}\d_][\p{LC}\d._%+-]{0,63}+@(?:[\p{LC}\d-]{1,63}+\.){1,8}\p{LC}{2,24}",
    "access_key": r"A[KS]IA[A-Z\d]{16}|gh[oprsu]_[A-Za-z\d]{36}|sk-[A-Za-z\d]{20,200}",
    "iban": r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "card": r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "ipv4": rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": rf"{_HEXTET}:(?:{_HEXTET}(?::{_HEXTET}){{6}}|(?:{_HEXTET}:){{1,5}}(?::{_HEXTET}){{1,5}})",
    "street": rf"[1-9]\d{{0,4}} (?:{_CAPITALISED_WORD} ){{1,3}}(?:Avenue|Boulevard|Lane|Road|Street)",
    "phone": (
        r"(?=[+(\d])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,12}(?![.-]\d)"
    ),
}

_SECRET_LABEL_PATTERN = r"""(?i:password|passwd|pwd|secret|token|api[_-]?key)["']? ?"""
# Match a value after "label=", or one containing a digit after "label:". The first lookbehind is a cheap pre-check.
_SECRET_PATTERN = (
    rf"""(?<=[=:] ?["']?)(?:(?<={_SECRET_LABEL_PATTERN}= ?["']?)|(?<={_SECRET_LABEL_PATTERN}: ?["']?)(?=\S{{0,99}}\d))"""
    r"""(?=\S{0,3}[\p{L}\d])[^\s"',;]{3,}[^\s"',;.)]"""
)


def extract_full_names(text: Column, lexicon: Lexicon) -> Column:
    """Extract person names that start with a title or a known given name."""
    given_name_pattern = _build_trie_pattern(lexicon.all_given_names)
    title_pattern = _build_trie_pattern(lexicon.titles)
    pattern = (
        rf"(?=\p{{Lu}}){_START}(?:{title_pattern}\.? (?:{_CAPITALISED_WORD} )?|{given_name_pattern} )"
        rf"(?:{given_name_pattern} |{title_pattern}\.? |\p{{Lu}}\. ){{0,2}}{_CAPITALISED_WORD}{_END}"
    )
    return regexp_extract_all(text, lit(pattern), 0)


def extract_name_words(text: Column, full_names: Column, lexicon: Lexicon) -> Column:
    """Extract the words of ``full_names`` and, if there are any, all known given names in the text.

    An unreplaced standalone given name could collide with another name's surrogate, conflating two people.
    """
    words = regexp_extract_all(array_join(full_names, " "), lit(_CAPITALISED_WORD), 0)
    given_names = regexp_extract_all(
        text,
        lit(
            rf"(?=\p{{Lu}}){_START}{_build_trie_pattern(lexicon.all_given_names)}{_END}"
        ),
        0,
    )
    titles = lit(list(lexicon.titles)).cast("array<string>")
    return when(
        size(full_names) > 0, array_except(concat(words, given_names), titles)
    ).otherwise(full_names)


def mention_pattern(name_words: Column) -> Column:
    """Build a regex for all PII mentions in a text, including standalone occurrences of its ``name_words``."""
    static_pattern = lit("|".join([*_PII_PATTERNS.values(), _SECRET_PATTERN]))
    names_descending = sort_array(name_words, asc=False)
    return concat(
        lit(f"{_START}(?:"),
        concat_ws("|", static_pattern, names_descending),
        lit(f"){_END}"),
    )


def classify_mention(mention: Column, name_words: Column, lexicon: Lexicon) -> Column:
    """Return the PII type of a ``mention_pattern`` match."""
    is_given_name = mention.rlike(f"^{_build_trie_pattern(lexicon.all_given_names)}$")
    name_type = when(is_given_name, "given_name").otherwise("family_name")
    pii_type = when(array_contains(name_words, mention), name_type)
    for name, pattern in _PII_PATTERNS.items():
        pii_type = pii_type.when(mention.rlike(f"^(?:{pattern})$"), name)
    return pii_type.otherwise("secret")


def normalise_mention(mention: Column, pii_type: Column) -> Column:
    """Strip separators and phone country codes from numbers, and lowercase email and IPv6 addresses."""
    national_number = regexp_replace(
        mention, r"^(?:\+\d{1,3}(?=\D)|\+[17]|\+\d\d|1(?=(?:\D*\d){10}$))", ""
    )
    return (
        when(pii_type == "phone", regexp_replace(national_number, r"\D", ""))
        .when(pii_type.isin("card", "ssn", "iban"), regexp_replace(mention, "[ -]", ""))
        .when(pii_type.isin("email", "ipv6"), lower(mention))
        .otherwise(mention)
    )


def _build_trie_pattern(words: Iterable[str]) -> str:
    """Build a regex matching any of the words. Its trie structure keeps matching fast for long lists."""
    by_first_letter = groupby(sorted(words, reverse=True), key=lambda word: word[:1])
    branches = [
        letter and letter + _build_trie_pattern(word[1:] for word in group)
        for letter, group in by_first_letter
    ]
    if not branches:
        return "(?!)"
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"
