"""PII detection rules: regex patterns that extract candidates, and labeling functions that vote on them.

Every pattern runs in linear time and without recursion, even on very long runs of digits or letters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    forall,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from terrafold.llm.expressions import any_word_regex

# Gazetteers: common given names and surnames in English, German, French and Spanish, and public mail providers.
GIVEN_NAMES = """Alice Amanda Andrea Andreas Andrew Anna Anthony Antonio Barbara Bob Brian Camille Carlos Carmen Carol
    Charles Christopher Claire Daniel David Elena Elizabeth Emily Emma Francisco François George Hannah Hans Helen
    Isabel Jacques James Jane Javier Jean Jennifer Jessica John Jorge José Joseph Juan Julia Jürgen Karen Kevin Klaus
    Laura Linda Lisa Louis Lucía Luis Manuel Margaret Maria María Marie Mark Mary Matthew Michael Michel Monika Nancy
    Nathalie Nicolas Olivia Pablo Patricia Paul Pedro Peter Petra Philippe Pierre Richard Robert Sabine Sandra Sarah
    Sophie Stefan Steven Susan Thomas Ursula William Wolfgang"""
SURNAMES = """Anderson Bauer Becker Bernard Brown Chen Clark Davis Doe Dubois Dupont Durand Fernández Fischer Garcia
    García Gómez González Harris Hernández Hoffmann Jackson Johnson Jones Khan Kim Koch Laurent Lee Lefebvre Leroy
    Lewis López Martin Martínez Meyer Miller Moore Moreau Müller Nguyen Patel Pérez Petit Richter Robinson Rodríguez
    Sánchez Schmidt Schneider Schulz Singh Smith Taylor Thompson Wagner Walker Wang Weber Williams Wilson"""
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud orange outlook proton protonmail yahoo"
# Capitalised words that indicate places, organisations and works, and words that precede a name but are not part of it.
NON_PERSONAL_WORDS = """Airport Association Avenue Bank Bridge Church City College Commons Company Corporation County
    Foundation Hospital Hotel Inc Institute Island Lake Licence License Ltd Museum New North Park Public River Road
    Saint San School Software South States Station Street United University Version"""
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Monsieur Madame Sr Sra Señor Señora"
LEADING_WORDS = f"""{TITLES} And Ask But By Call Contact Dear Email For From Hello Hi If In Meet Patient Signed The To
    When With"""
STREET_WORDS = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Way"
)
MONTHS = "January February March April May June July August September October November December"

# Context keywords that precede each kind of PII, and keywords that precede non-personal numbers and names.
CONTEXT_KEYWORDS = {
    "email": "e-?mail contact write reach",
    "ip": "ip host client address login",
    "card": "card visa mastercard amex karte carte tarjeta",
    "phone": "phone telephone tel call mobile cell fax reach telefon téléphone teléfono",
    "ssn": "ssn social security taxpayer",
    "iban": "iban account konto compte cuenta",
    "birthdate": "born birth birthday birthdate dob geboren naissance nacimiento",
    "address": "lives? living resides? address home ship deliver",
    "name": f"{TITLES} name named dear contact signed sincerely regards patient customer author",
}
CONTEXT_KEYWORDS |= {
    "mailbox": CONTEXT_KEYWORDS["email"],
    "telephone": CONTEXT_KEYWORDS["phone"],
}
NON_PERSONAL_CONTEXT_KEYWORDS = "version release build order invoice isbn serial part model ticket under published updated"

# Matches that pass `is_well_formed` are PII regardless of the labeling functions' votes. An email address can only
# start at the beginning of a run of valid characters, or where the previous match ended.
HIGH_CONFIDENCE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

_CAPITALISED = r"\p{Lu}\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"
_MONTH = any_word_regex(MONTHS)
_AT = r"(?: ?[\[(]at[\])] ?)"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
# Matches are PII only if the classifier confirms them. The first matching pattern determines the kind.
AMBIGUOUS_PATTERNS = {
    "ssn": r"\d{3}-\d\d-\d{4}",
    "telephone": r"(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|0\d{1,4}(?:[ /.-]\d{2,8}){1,4}(?<=[\d /.-]{11})",
    "birthdate": rf"\d{{4}}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{{4}}|(?:\d\d? {_MONTH}|{_MONTH} \d\d?,) \d{{4}}",
    "address": rf"\d{{1,5}}(?: {_CAPITALISED}){{1,3}} {any_word_regex(STREET_WORDS)}",
    "iban": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?",
    "name": (
        rf"(?=\p{{Lu}})(?!{any_word_regex(LEADING_WORDS)}\b)"
        rf"(?:{_CAPITALISED}(?: (?:\p{{Lu}}\. )?{_CAPITALISED}){{1,2}}|(?<=\b(?:Mrs?|Ms|Dr)\.? ){_CAPITALISED})"
    ),
}
# An email address spelt out with "at" and "dot" to evade scrapers.
OBFUSCATED_EMAIL_PATTERN = (
    r"(?<![\w.+-])[\w.+-]{1,64}+"
    rf"(?:{_AT}[\w-]++(?:(?:{_DOT}|\.)[\w-]++){{1,4}}| at [\w-]++(?:{_DOT}[\w-]++){{1,4}})"
)
HIGH_CONFIDENCE_KINDS = tuple(HIGH_CONFIDENCE_PATTERNS)
KINDS = (*HIGH_CONFIDENCE_KINDS, "mailbox", *AMBIGUOUS_PATTERNS)


def is_well_formed(kind: Column, value: Column) -> Column:
    """Return whether a value passes validation for its kind, or null if the kind has no validation rule."""
    digits = regexp_replace(value, "[^0-9]", "")
    has_valid_octets = forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )
    return (
        when(kind.isin("email", "mailbox", "address"), True)
        .when(kind == "ip", has_valid_octets)
        .when(kind == "card", length(digits).between(14, 19) & _passes_luhn(digits))
        .when(kind.isin("phone", "telephone"), length(digits).between(10, 15))
        .when(kind == "ssn", ~value.rlike("^(000|666|9)|-00-|-0000"))
        .when(kind == "iban", _passes_mod_97(regexp_replace(value, " ", "")))
    )


def votes(kind: Column, value: Column, left_context: Column) -> dict[str, Column]:
    """Return each labeling function's vote on a candidate: 1 for PII, -1 for not PII, and 0 to abstain."""

    def vote_if(condition: Column, label: int) -> Column:
        return when(condition, label).otherwise(0)

    def is_preceded_by(keywords: str, max_gap_words: int) -> Column:
        return left_context.rlike(
            rf"(?iu)\b{any_word_regex(keywords)}\b\W*+(?:\w++\W++){{0,{max_gap_words}}}$"
        )

    has_pii_context = lit(False)
    for context_kind, keywords in CONTEXT_KEYWORDS.items():
        has_pii_context |= (kind == context_kind) & is_preceded_by(
            keywords, 1 if context_kind == "name" else 3
        )
    is_name = kind == "name"
    return {
        "regex_format": coalesce(
            is_well_formed(kind, value).cast("int") * 2 - 1, lit(0)
        ),
        "regex_filler": vote_if(
            value.rlike(
                r"^(\p{L}++) \1\b|^\W*+(\d)(?:\W*+\2)++$|^no-?reply@|^(127|0)\.0\."
            ),
            -1,
        ),
        "gazetteer_given_name": vote_if(
            is_name & substring_index(value, " ", 1).isin(GIVEN_NAMES.split()), 1
        ),
        "gazetteer_surname": vote_if(
            is_name & substring_index(value, " ", -1).isin(SURNAMES.split()), 1
        ),
        "gazetteer_provider": vote_if(
            kind.isin("email", "mailbox")
            & value.rlike(rf"\b{any_word_regex(MAIL_PROVIDERS)}\b"),
            1,
        ),
        "gazetteer_impersonal": vote_if(
            is_name & value.rlike(rf"\b{any_word_regex(NON_PERSONAL_WORDS)}\b"), -1
        ),
        "context_personal": vote_if(has_pii_context, 1),
        "context_impersonal": vote_if(
            is_preceded_by(NON_PERSONAL_CONTEXT_KEYWORDS, 1), -1
        ),
    }


def traits(value: Column, left_context: Column) -> list[Column]:
    """Return a candidate's classifier features: the preceding word, its first and last word, and its word shape."""
    shape = value
    for pattern, replacement in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), (r"\d", "0")):
        shape = regexp_replace(shape, pattern, replacement)
    previous_word = lower(
        regexp_extract(left_context, r"(?<!\p{L})(\p{L}++)\P{L}*+$", 1)
    )
    return [
        previous_word,
        substring_index(value, " ", 1),
        substring_index(value, " ", -1),
        shape,
    ]


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_term(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (1 + position % 2)
        return when(product > 9, product - 9).otherwise(product)

    return (
        aggregate(
            transform(split(reverse(digits), ""), to_luhn_term),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def _passes_mod_97(iban: Column) -> Column:
    rotated = split(concat(substr(iban, lit(5)), left(iban, lit(4))), "")
    numbers = transform(rotated, lambda character: conv(character, 36, 10).cast("int"))
    return (
        aggregate(
            numbers,
            lit(0),
            lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )
