"""Lexicon for detecting person names."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

# Common given names that are not also everyday words, by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Hannah Isabel Jane Jennifer Jessica "
        "Julia Karen Laura Linda Lisa Lucía Maria Marie Mary María Monika Olivia Patricia Sabine Sarah Sophie Susan"
    ).split(),
    ("Latin", "male"): (
        "Andreas Antonio Carlos Charles Daniel David François George Hans Henry Jacques James Javier John Joseph "
        "José Juan Klaus Louis Luis Matthew Michael Miguel Paul Pedro Peter Pierre Richard Robert Stefan Thomas William"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

# Honorifics that precede a name in English, German, French and Spanish.
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Mme Sr Sra Señor Señora".split()

# Gendered suffixes of Slavic, Greek and Icelandic family names.
GENDERED_ENDINGS = (
    "ов ова ев ева ин ина ский ская ski ska ová ος ου ης ας son dóttir".split()
)


@dataclass(frozen=True)
class Lexicon:
    """Words that can start a person's name: ``given_names``, grouped by script and gender, and ``titles``.

    Each given name is replaced by another from the same group. Put unisex names in a separate group.
    """

    given_names: Mapping[tuple[str, str], Sequence[str]]
    titles: Sequence[str] = tuple(TITLES)

    def __post_init__(self):
        words = [*self.all_given_names, *self.titles]
        if not all(
            len(word) > 1 and word.isalpha() and word.istitle() for word in words
        ):
            raise ValueError(
                "a given name or title is a capital letter followed by small letters"
            )
        if len(set(words)) < len(words):
            raise ValueError("a given name or title may be listed only once")
        if any(len(names) < 2 for names in self.given_names.values()):
            raise ValueError(
                "a group needs at least two given names, so that each has a surrogate"
            )

    @property
    def all_given_names(self) -> list[str]:
        return list(chain.from_iterable(self.given_names.values()))


DEFAULT_LEXICON = Lexicon(GIVEN_NAMES)
