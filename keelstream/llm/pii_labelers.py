"""PII kind definitions and the labeling functions that vote on each candidate span.

Search patterns use possessive quantifiers and are anchored at the start of a run. They match the
same text as their backtracking equivalents, but in linear time and constant stack space on runs of
any length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers: common given names and surnames in English, German, French and Spanish, words that
# mark a capitalised pair as a place or an organisation, and frequent top-level domains.
_GIVEN_NAMES = """Alice Amanda Ana Andrea Anna Antonio Barbara Bob Camille Carlos Carmen Charles
    Christian Claire Daniel David Elena Elizabeth Emily Emma Francisco Hans Isabel James Jane Javier
    Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucas Luis
    Manuel Maria María Marie Mark Martin Mary Michael Monika Nathalie Nicolas Patricia Paul Peter
    Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William"""
_SURNAMES = """Anderson Becker Bernard Brown Davis Dubois Dupont Durand Fernández Fischer García
    González Hoffmann Jackson Johnson Jones Lee Leroy López Martínez Meyer Miller Moore Moreau
    Müller Pérez Rodríguez Sánchez Schmidt Schneider Smith Taylor Wagner Weber Williams Wilson"""
_NON_PERSON_WORDS = """Airport Avenue Bank Church City College Commons Company Corporation Foundation
    Hospital Institute Island Kingdom Lake License New Public River Road Saint San School Software
    States Street The United University"""
_DOMAINS = "at ca ch co com de edu es eu fr gov info io it net nl org uk us"

# Negative context cues: words that mark the following number as a non-personal identifier.
_COUNTER_CUES = (
    "build checksum commit invoice isbn order part release serial sku ticket version"
)


def _any_of(words: str) -> str:
    return "(?:" + "|".join(words.split()) + ")"


def _has_word(words: str) -> str:
    return rf"(?<!\p{{L}}){_any_of(words)}(?!\p{{L}})"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (1 + position % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    digits = _digits(value)
    terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
    return F.when(F.length(digits).between(14, 19), checksum % 10 == 0).otherwise(False)


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(10, 15)


def _is_iban(value: Column) -> Column:
    def mod97_step(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), mod97_step) == 1


@dataclass(frozen=True)
class PiiKind:
    """The search pattern and labeler rules for one kind of PII.

    ``needs`` is a prefilter: texts that do not match this character class are skipped. Matches of a
    ``base`` kind are accepted if and only if they pass ``check``; other kinds go to the classifier.
    """

    name: str
    search: str
    needs: str | None
    cues: str
    base: bool = False
    check: Callable[[Column], Column] | None = None
    strict: str | None = None
    known: str | None = None
    placeholder: str | None = None


_LOCAL_PART = "[A-Za-z0-9._%+-]"
_SPELLED_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_SECRET_NAMES = "apikey key passwd password secret token"

KINDS = (
    PiiKind(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        cues="contact correo courriel e-mail email mail write",
        base=True,
        strict=r"^[^@]{1,64}@.*\.[A-Za-z]{2,}$",
        known=rf"(?i)\.{_any_of(_DOMAINS)}$",
        placeholder="(?i)^(?:no-?reply|name|test|user)@",
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        needs="[0-9]",
        cues="address client host ip server",
        base=True,
        check=_is_ip,
        strict=r"^(?:(?:0|[1-9][0-9]{0,2})(?:\.|$)){4}$",
        placeholder=r"^(?:0|127|255)\.",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        needs="[0-9]",
        cues="amex card carte karte mastercard tarjeta visa",
        base=True,
        check=_is_card,
        strict="^(?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{3,6}){2,4})$",
        known="^(?:4|5[1-5]|3[47]|6011)[0-9 -]{12}",
        placeholder=r"^([0-9])(?:[ -]?\1)++$",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs="[0-9]",
        cues="call fax mobile phone tel telefon teléfono téléphone",
        base=True,
        check=_is_phone,
        strict=r"^\+[1-9][0-9]{0,2}(?:[ .-]?\([0-9]{1,4}\))?(?:[ .-]?[0-9]){5,14}$",
        known=r"^\+(?:1|33|34|44|49)",
    ),
    PiiKind(
        "local_phone",
        r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        needs="[0-9]",
        cues="call fax mobile phone tel telefon teléfono téléphone",
        strict=r"^\(?[2-9][0-9]{2}(?:\) ?|[.-])[2-9]",
    ),
    PiiKind(
        "ssn",
        "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        needs="[0-9]",
        cues="security ssn taxpayer",
        strict="^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
    ),
    PiiKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        needs="[0-9]",
        cues="account compte cuenta iban konto",
        check=_is_iban,
    ),
    PiiKind(
        "birth_date",
        "(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        needs="[0-9]",
        cues="birth birthday born dob geboren nacido né née",
    ),
    PiiKind(
        "street_address",
        r"(?<![0-9.,-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,3}",
        needs="[0-9]",
        cues="address lives resides ship",
        known=_any_of("Ave Avenue Boulevard Drive Lane Road Street") + "$",
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        needs="[0-9]",
        cues=_SECRET_NAMES,
        known="^(?:AKIA|gh[opsu]_|sk-|xox[abp]-)",
        placeholder="(?i)example|xxxx|your",
    ),
    PiiKind(
        "spelled_email",
        rf"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:{_SPELLED_DOT}[\w-]++)++",
        needs=r"[\[(]",
        cues="contact correo courriel e-mail email mail write",
        known=rf"(?i){_SPELLED_DOT}{_any_of(_DOMAINS)}$",
    ),
    PiiKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++ (?:\p{Lu}\. )?\p{Lu}\p{Ll}++(?! \p{Lu}\p{Ll})",
        needs=None,
        cues="dear dr frau herr madame monsieur mr mrs ms name señor señora signed sincerely",
        known=rf"^{_any_of(_GIVEN_NAMES)} | {_any_of(_SURNAMES)}$",
        placeholder=_has_word(_NON_PERSON_WORDS),
    ),
)

LABELERS = (
    "regex_shape",
    "regex_checksum",
    "gazetteer_known",
    "gazetteer_placeholder",
    "context_cue",
    "context_counter_cue",
    "context_inside_word",
)


def apply_labelers(
    kind: PiiKind, value: Column, before: Column, after: Column
) -> Column:
    """Return the votes of ``LABELERS`` on a candidate: 1 for PII, -1 for not PII, 0 to abstain."""

    def vote(condition: Column | None, if_true: int, if_false: int = 0) -> Column:
        return (
            F.lit(0)
            if condition is None
            else F.when(condition, if_true).otherwise(if_false)
        )

    def matches(pattern: str | None) -> Column | None:
        return value.rlike(pattern) if pattern else None

    counter_cue = rf"(?iu){_has_word(_COUNTER_CUES)}\W*(?:(?:id|no|number)\W*)?\z"
    return F.array(
        vote(matches(kind.strict), 1, -1),
        vote(kind.check(value) if kind.check else None, 1, -1),
        vote(matches(kind.known), 1),
        vote(matches(kind.placeholder), -1),
        vote(before.rlike(rf"(?iu){_has_word(kind.cues)}[^\n]{{0,16}}\z"), 1),
        vote(before.rlike(counter_cue), -1),
        vote(before.rlike(r"[\p{L}_]\z") | after.rlike(r"\A[\p{L}_]"), -1),
    )
