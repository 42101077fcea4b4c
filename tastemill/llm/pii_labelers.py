"""PII candidate patterns and the weak labeling functions that vote on their matches.

A candidate has a ``kind``, a ``value``, the ``digits`` of that value and its preceding context (``before``). Each
labeler is a column expression that returns 1 for PII, -1 for non-PII and 0 to abstain.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names and family names in English, German, French and Spanish.
GIVEN_NAMES = """
    alice ana andrea andrew anna anne antonio barbara bob carlos carmen charles claire daniel david elena elizabeth
    emily emma george hans isabel james jane javier jean jennifer jessica john jose josé joseph juan julia karen klaus
    laura linda lisa luis manuel maria marie mark mary matthew michael michel nicolas patricia paul peter petra pierre
    richard robert sarah sophie stefan susan thomas ursula william wolfgang
""".split()
FAMILY_NAMES = """
    anderson becker bernard brown davis doe dubois dupont durand fernandez fischer garcia garcía gonzalez hernandez
    hoffmann jackson johnson jones lee leroy lopez lópez martin martinez meyer miller moore moreau müller perez petit
    rodriguez sanchez schmidt schneider smith taylor thompson wagner weber williams wilson
""".split()
# Words indicating that a capitalised phrase names a thing or place, or is not a name at all.
IMPERSONAL_WORDS = """
    and avenue bank city college company corporation county east foundation inc institute license new north of public
    road saint san school south street the united university version west
""".split()
# Titles and greetings that precede a person's name and are excluded from it.
SALUTATIONS = "Call Contact Dear Dr Frau Hello Herr Hi Madame Monsieur Mr Mrs Ms Prof Señor Señora Thanks".split()
STREET_TYPES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Street St Way".split()
)
# Access key prefixes of widely used services.
KEY_PREFIXES = (
    "AIza AKIA ASIA gho_ ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-".split()
)
TOP_LEVEL_DOMAINS = "com de edu es fr gov io net org uk".split()


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``pattern`` extracts candidates from texts that pass the prefilter named by ``needed``, and ``cue`` matches context
    keywords that precede a candidate. A well-formed candidate of a ``certain`` kind is reported regardless of votes.
    """

    name: str
    pattern: str
    needed: str
    cue: str
    certain: bool = False


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long character runs.
PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "at_sign",
        "mail|contact|write to",
        certain=True,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "digit",
        "ip|host|server|address",
        certain=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        "digit",
        "card|visa|mastercard|credit",
        certain=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "digit",
        "phone|tel|call|fax|mobile",
        certain=True,
    ),
    PiiKind(
        "localphone",
        r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        "digit",
        "phone|tel|call|fax|mobile",
    ),
    PiiKind("ssn", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", "digit", "ssn|social security"),
    PiiKind(
        "address",
        rf"\b[0-9]{{1,5}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}}? (?:{'|'.join(STREET_TYPES)})\b",
        "digit",
        "address|lives? at|ship to",
    ),
    PiiKind(
        "secret",
        r"(?<![\w+/-])(?=[\w+/-]{8})(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[\w+/-]++",
        "digit",
        "password|passwd|secret|token|key|bearer",
    ),
    PiiKind(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!{'|'.join(SALUTATIONS)})(?: \p{{Lu}}\p{{Ll}}++){{1,2}}",
        "anything",
        f"name is|name|signed|{'|'.join(SALUTATIONS)}",
    ),
)


def build_prefilters(text: Column) -> dict[str, Column]:
    """Build cheap predicates that let most texts skip most of the regex patterns."""
    return {
        "at_sign": text.contains("@"),
        "digit": text.rlike("[0-9]"),
        "anything": text.isNotNull(),
    }


def is_well_formed() -> Column:
    """Return whether a candidate passes format validation for its kind, or null if no rule applies."""
    value = F.col("value")
    n_digits = F.length("digits")
    digit = "ascii(substr(digits, -place, 1)) - 48"
    luhn_term = f"if(place % 2 = 1, {digit}, 2 * ({digit}) - if({digit} > 4, 9, 0))"
    passes_luhn = F.expr(
        f"aggregate(sequence(1, length(digits)), 0, (total, place) -> total + {luhn_term}) % 10 = 0"
    )
    return _by_kind(
        {
            "email": F.lit(True),
            "ip": value.rlike(
                r"^(?:(?=[0-9])0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)(?:\.|$)){4}$"
            ),
            "card": F.when(n_digits.between(16, 19), passes_luhn).otherwise(False),
            "phone": n_digits.between(8, 15),
            "localphone": value.rlike(r"^\(?[2-9][0-9]{2}[) .-]+[2-9][0-9]{2}[.-]"),
            "ssn": value.rlike("^(?!000|666|9)...-(?!00)..-(?!0000)"),
            "address": F.lit(True),
            "secret": F.when(
                value.rlike("^(?=.{20})(?=.*?[a-z])(?=.*?[A-Z])(?:[^0-9]++[0-9]++){3}"),
                True,
            ),
        }
    )


def labeler_votes() -> dict[str, Column]:
    """Return a vote column for each labeler: two pattern-based, three gazetteer-based and two context-based."""
    value = F.col("value")
    before = F.col("before")
    words = F.split(F.lower("value"), " ")
    has_given_name = _any_in_gazetteer(F.slice(words, 1, 2), GIVEN_NAMES)
    has_family_name = _any_in_gazetteer(F.slice(words, -1, 1), FAMILY_NAMES)
    prefix_rules = {
        "card": value.rlike("^(?:4|5[1-5]|2[2-7]|3[47]|6)"),
        "ip": ~value.rlike(r"^(?:0|127|255)\."),
        "secret": F.when(value.rlike(f"^(?:{'|'.join(KEY_PREFIXES)})"), True),
        "name": F.when(has_given_name, True).when(~has_family_name, False),
    }
    suffix_rules = {
        "email": F.when(
            value.rlike(rf"(?i)\.(?:{'|'.join(TOP_LEVEL_DOMAINS)})$"), True
        ),
        "name": F.when(has_family_name, True),
    }
    is_placeholder = F.col("digits").rlike(r"^([0-9])\1{5,}+$") | (
        (F.col("kind") == "name") & (F.size(F.array_distinct(words)) < F.size(words))
    )
    cue_suffix = r"(?: number| is| at)*\W{1,4}$"
    cue_rules = {
        kind.name: before.rlike(rf"(?iu)(?<!\p{{L}})(?:{kind.cue}){cue_suffix}")
        for kind in PII_KINDS
    }
    has_technical_cue = before.rlike(
        r"(?i)\b(?:version|isbn|order|invoice|commit|checksum|sha[0-9]*|md5|serial)\W{1,4}$"
    )
    votes = {
        "format": F.col("well_formed"),
        "placeholder": F.when(is_placeholder, False),
        "known_start": _by_kind(prefix_rules),
        "known_end": _by_kind(suffix_rules),
        "impersonal": F.when(
            (F.col("kind") == "name") & _any_in_gazetteer(words, IMPERSONAL_WORDS),
            False,
        ),
        "announced": F.when(_by_kind(cue_rules), True),
        "technical": F.when(has_technical_cue, False),
    }
    return {
        name: F.coalesce(2 * vote.cast("int") - 1, F.lit(0))
        for name, vote in votes.items()
    }


def candidate_features() -> dict[str, Column]:
    """Return the binary (0/1) features that the final classifier uses alongside the votes."""
    value, before = F.col("value"), F.col("before")
    features = {
        **{kind.name: F.col("kind") == kind.name for kind in PII_KINDS},
        "long": F.length(value) >= 16,
        "mostly_digits": 2 * F.length("digits") > F.length(value),
        "assigned": before.rlike("[=:] ?[\"']?$"),
        "opens_sentence": before.rlike(r"(?:^|[.!?] |\n)\z"),
    }
    return {name: feature.cast("int") for name, feature in features.items()}


def _by_kind(rules: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("kind") == name, rule) for name, rule in rules.items())
    )


def _any_in_gazetteer(words: Column, gazetteer: list[str]) -> Column:
    return F.arrays_overlap(words, F.split(F.lit(" ".join(gazetteer)), " "))
