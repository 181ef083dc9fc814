"""Per-language profiles of character class and common word frequencies in typical prose."""

from collections.abc import Mapping
from typing import NamedTuple

# Each character is assigned to the first matching class, or to 'symbol' if none match.
CHARACTER_CLASSES = {
    "space": r"\x20\x09-\x0D",
    "letter": r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}",
    "capital": r"\p{Lu}\p{Lt}",
    "digit": r"\p{N}",
    "punctuation": r""".,;:?!'"()¿¡\p{Pd}\p{Pi}\p{Pf}""",
}


class LanguageProfile(NamedTuple):
    """Relative frequencies of the character classes ('symbol' last) and of common words among all words."""

    characters: tuple[float, ...]
    words: Mapping[str, float]


# Approximate frequencies in general written text, with the 20 most common words per language.
LANGUAGES = {
    "en": LanguageProfile(
        (0.17, 0.765, 0.03, 0.006, 0.028, 0.001),
        {
            "the": 0.06,
            "of": 0.03,
            "and": 0.027,
            "to": 0.025,
            "a": 0.021,
            "in": 0.018,
            "is": 0.01,
            "that": 0.01,
            "it": 0.009,
            "for": 0.008,
            "was": 0.008,
            "on": 0.007,
            "with": 0.006,
            "as": 0.006,
            "be": 0.006,
            "by": 0.005,
            "at": 0.005,
            "are": 0.004,
            "this": 0.004,
            "from": 0.004,
        },
    ),
    "fr": LanguageProfile(
        (0.165, 0.77, 0.023, 0.006, 0.035, 0.001),
        {
            "de": 0.05,
            "la": 0.027,
            "le": 0.022,
            "et": 0.02,
            "les": 0.017,
            "à": 0.017,
            "des": 0.015,
            "en": 0.013,
            "un": 0.01,
            "du": 0.01,
            "une": 0.009,
            "que": 0.009,
            "est": 0.008,
            "pour": 0.007,
            "qui": 0.007,
            "dans": 0.007,
            "par": 0.006,
            "pas": 0.005,
            "au": 0.005,
            "sur": 0.005,
        },
    ),
    "de": LanguageProfile(
        (0.14, 0.775, 0.052, 0.006, 0.026, 0.001),
        {
            "der": 0.032,
            "die": 0.031,
            "und": 0.024,
            "in": 0.017,
            "den": 0.011,
            "von": 0.01,
            "zu": 0.009,
            "das": 0.009,
            "mit": 0.009,
            "sich": 0.007,
            "des": 0.007,
            "auf": 0.007,
            "für": 0.007,
            "ist": 0.007,
            "im": 0.007,
            "dem": 0.006,
            "nicht": 0.006,
            "ein": 0.006,
            "eine": 0.005,
            "als": 0.005,
        },
    ),
    "es": LanguageProfile(
        (0.168, 0.775, 0.026, 0.006, 0.024, 0.001),
        {
            "de": 0.062,
            "la": 0.038,
            "que": 0.028,
            "el": 0.028,
            "en": 0.026,
            "y": 0.025,
            "a": 0.02,
            "los": 0.016,
            "se": 0.012,
            "del": 0.011,
            "las": 0.01,
            "un": 0.01,
            "por": 0.01,
            "con": 0.009,
            "no": 0.008,
            "una": 0.008,
            "su": 0.007,
            "para": 0.007,
            "es": 0.006,
            "al": 0.006,
        },
    ),
}
