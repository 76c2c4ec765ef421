"""PII type definitions: the regexes that extract candidate spans, and the labeling functions that vote on them.

Patterns use Java regex syntax. Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows
on arbitrarily long runs of letters or digits. A labeler reads a candidate's ``kind``, its ``surface`` (the matched
text) and its ``before`` and ``after`` context. It votes for or against the candidate being PII, or abstains.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    conv,
    forall,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    substr,
    transform,
    translate,
    when,
)

FOR, ABSTAIN, AGAINST = 1, 0, -1

# Gazetteers: common given names, street suffixes, and words that indicate a place or organisation name.
GIVEN_NAMES = (
    "Ahmed Alejandro Alice Ana Andrea Andreas Anna Anne Antonio Barbara Camille Carlos Carmen Charles Claire Daniel "
    "David Elena Elizabeth Emily Emma Fatima Francisco François Hans Isabel Jacques James Jane Javier Jean Jennifer "
    "Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Louis Lucía Luis Manuel Maria María Marie Mary "
    "Matthew Michael Michel Miguel Mohammed Monika Nathalie Nicolas Olga Patricia Paul Peter Philippe Pierre Priya "
    "Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula Wei William Wolfgang Yuki"
)
STREET_WORDS = "Ave Avenue Blvd Boulevard Close Court Drive Lane Place Rd Road Square St Street Terrace Way"
NON_PERSON_WORDS = (
    "Airport Association Bank Bridge Church City College Company Corporation County Foundation Hospital Inc Institute "
    "Island Lake License Ltd Museum New North Park Public River Saint San School South States The United University"
)
# Common top-level domains, country calling codes, card issuer prefixes, and published API key prefixes.
TOP_LEVEL_DOMAINS = "at be ca ch com de edu es eu fr gov info io it mx net nl org uk us"
CALLING_CODES = (
    "1 7 20 27 31 32 33 34 39 41 43 44 46 48 49 52 54 55 57 61 81 82 86 90 91"
)
CARD_ISSUER_PREFIXES = "34 35 37 4 51 52 53 54 55 6011 62 65"
API_KEY_PREFIXES = "AIza AKIA ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"
# Preceding words that mark a number as a non-personal identifier, and trailing units that mark it as a quantity.
NON_PII_CUES = "article build doi ean invoice isbn item order release section serial sku timestamp tracking version"
UNITS = "bytes dollars eur euros kg km miles ms ns percent seconds usd"


def _alternation_pattern(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _whole_word_pattern(words: str) -> str:
    return rf"(?<!\p{{L}}){_alternation_pattern(words)}(?!\p{{L}})"


def _digit_run_pattern(min_digits: int, max_digits: int) -> str:
    """Build a regex for a complete digit run of the given length, allowing single spaces or hyphens as separators."""
    return rf"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){{{min_digits - 1},{max_digits - 1}}}+(?![ -]?[0-9])"


def _extract_digits(surface: Column) -> Column:
    return regexp_replace(surface, "[^0-9]+", "")


def _has_valid_octets(surface: Column) -> Column:
    return forall(split(surface, r"\."), lambda octet: octet.try_cast("double") <= 255)


def _has_phone_length(surface: Column) -> Column:
    return length(_extract_digits(surface)).between(9, 15)


def _passes_luhn(surface: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    reversed_digits = reverse(regexp_extract_all(surface, lit("[0-9]"), 0))
    return (
        aggregate(
            transform(reversed_digits, luhn_value), lit(0), lambda acc, x: acc + x
        )
        % 10
        == 0
    )


def _passes_mod_97(surface: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = concat(substr(surface, lit(5)), left(surface, lit(4)))
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[0-9A-Z]"), 0), lit(0), update_remainder
        )
        == 1
    )


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one type of PII.

    Candidates are the leftmost matches of ``pattern``, which only runs on texts that match the cheaper ``sign``
    prefilter. ``check`` validates a checksum or range. ``typical``, ``listed`` and ``excluded`` are regexes applied to
    the matched text; the last two come from gazetteers. ``cues`` and ``counter_cues`` are positive and negative
    context words that may appear shortly before the match.
    """

    name: str
    pattern: str
    sign: str = "[0-9]"
    check: Callable[[Column], Column] | None = None
    typical: str = ""
    listed: str = ""
    excluded: str = ""
    cues: str = ""
    counter_cues: str = NON_PII_CUES


_EMAIL_CUES = "contact contacto correo courriel email kontakt mail write"
_PHONE_CUES = (
    "call cell fax mobile móvil phone tel telefon telephone teléfono téléphone"
)
_HOST_CUES = "address client host ip login server"
_ACCOUNT_CUES = (
    "account amex card carte compte cuenta iban karte konto mastercard tarjeta visa"
)
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"
_CAPITALISED = r"\p{Lu}\p{Ll}{1,30}+"

# Matches of these types are PII if and only if they pass validation (where defined), regardless of the votes.
BASE_PII_TYPES = (
    PiiType(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        sign="@",
        typical=r"\A[A-Za-z][^@]{0,63}@.{1,250}\.[A-Za-z]{2,12}\z",
        listed=rf"(?i)\.{_alternation_pattern(TOP_LEVEL_DOMAINS)}\z",
        cues=_EMAIL_CUES,
    ),
    PiiType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        check=_has_valid_octets,
        typical=r"\A[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}\z",
        excluded=r"\A(?:0|127|255)\.",
        cues=_HOST_CUES,
    ),
    PiiType(
        "card",
        _digit_run_pattern(13, 19),
        check=_passes_luhn,
        typical=r"\A[0-9]{4}(?:[ -][0-9]{4}){3}\z",
        listed=rf"\A{_alternation_pattern(CARD_ISSUER_PREFIXES)}",
        excluded=r"\A[01789]",
        cues=_ACCOUNT_CUES,
    ),
    PiiType(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        check=_has_phone_length,
        typical=r"\A\+[0-9]{1,3}(?:[ .-]\(?[0-9]{1,8}\)?){1,5}\z",
        listed=rf"\A\+{_alternation_pattern(CALLING_CODES)}",
        cues=_PHONE_CUES,
    ),
)
# The classifier decides whether matches of these types are PII.
SCORED_PII_TYPES = (
    PiiType(
        "spelled_email",
        rf"(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
        sign=r"[\[(]at",
        listed=rf"(?i){_whole_word_pattern(TOP_LEVEL_DOMAINS)}\z",
        cues=_EMAIL_CUES,
    ),
    PiiType(
        "ipv6",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])",
        typical=r"\A\p{XDigit}{4}(?:.*::|(?::\p{XDigit}+){7})",
        cues=_HOST_CUES,
    ),
    PiiType(
        "local_phone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}+(?:[ .-][0-9]{2,6}+){1,3}+(?!\w)",
        typical=r"\A(?:(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|0[1-9](?:[ .][0-9]{2}){4})\z",
        excluded=r"\A\(?8(?:00|66|77|88)[^0-9]",
        cues=_PHONE_CUES,
    ),
    PiiType(
        "account_number",
        rf"(?<!\w){_digit_run_pattern(10, 19)}(?!\w)",
        typical=r"\A[0-9]{4}(?:[ -]?[0-9]{4}){3}\z",
        cues=_ACCOUNT_CUES,
    ),
    PiiType(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        check=_passes_mod_97,
        cues=_ACCOUNT_CUES,
    ),
    PiiType(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        check=lambda surface: ~surface.rlike(r"\A(?:000|666|9)|-00-|-0000"),
        cues="security ssn taxpayer",
    ),
    PiiType(
        "birth_date",
        r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?!\w)",
        cues="birth birthday born dob geboren nacida nacido naissance né née",
        counter_cues="due posted published released since until updated",
    ),
    PiiType(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        listed=rf"\A{_alternation_pattern(API_KEY_PREFIXES)}",
        cues="apikey authorization bearer credential key passwd password secret token",
        counter_cues="checksum commit digest hash md5 public revision sha sha1 sha256 uuid",
    ),
    PiiType(
        "address",
        rf"(?<![\w.,-])[0-9]{{1,5}}+(?: {_CAPITALISED}){{2,4}}+(?!\p{{L}})",
        listed=rf" {_alternation_pattern(STREET_WORDS)}\z",
        cues="address deliver home lives resides ship",
    ),
    PiiType(
        "name",
        rf"(?<!\p{{L}})(?!(?:Dear|Hello|Mr|Mrs|Ms|Dr) ){_CAPITALISED}(?: \p{{Lu}}\.)?(?: {_CAPITALISED}){{1,3}}+",
        sign=r" \p{Lu}",
        listed=rf"{_whole_word_pattern(GIVEN_NAMES)} ",
        excluded=_whole_word_pattern(f"{NON_PERSON_WORDS} {STREET_WORDS}"),
        cues="dear dr frau hello herr madame monsieur mr mrs ms name patient señor señora signed",
    ),
)
PII_TYPES = (*BASE_PII_TYPES, *SCORED_PII_TYPES)


def passes_check() -> Column:
    """Return whether a candidate passes its checksum or range validation, or null if its type has none."""
    return _dispatch_by_pii_type(
        lambda pii_type: pii_type.check and pii_type.check(col("surface"))
    )


def labeler_votes() -> Mapping[str, Column]:
    """Return each labeler's vote expression by name. Candidates must already have a ``passes_check`` column."""
    surface, before, after, is_valid = map(
        col, ("surface", "before", "after", "passes_check")
    )

    def matches_surface(field: str) -> Column:
        return _dispatch_by_pii_type(
            lambda pii_type: (
                surface.rlike(pattern)
                if (pattern := getattr(pii_type, field))
                else None
            )
        )

    def has_preceding_cue(field: str) -> Column:
        def cue_pattern(words: str) -> str:
            return rf"(?iu){_whole_word_pattern(words)}(?:[^\p{{L}}\n]++\p{{L}}++){{0,2}}[^\p{{L}}\n]*+\z"

        return _dispatch_by_pii_type(
            lambda pii_type: before.rlike(cue_pattern(getattr(pii_type, field)))
        )

    is_placeholder = surface.rlike(
        r"(\w)\1{7}|123456789|(?i:your[_-]|\A(?:john|jane) doe\z)"
    )
    is_fragment_or_quantity = before.rlike(r"[/#$€£]\z") | after.rlike(
        rf"(?i)\A(?:[.,][0-9]|%(?!%)| ?{_whole_word_pattern(UNITS)})"
    )
    return {
        "format": _vote(matches_surface("typical"), against=is_placeholder),
        "checksum": _vote(is_valid, against=~is_valid),
        "gazetteer": _vote(
            matches_surface("listed"), against=matches_surface("excluded")
        ),
        "cue": _vote(has_preceding_cue("cues"), against=lit(False)),
        "counter_cue": _vote(lit(False), against=has_preceding_cue("counter_cues")),
        "neighbours": _vote(lit(False), against=is_fragment_or_quantity),
    }


def _dispatch_by_pii_type(build_expr: Callable[[PiiType], Column | None]) -> Column:
    branches = ((pii_type.name, build_expr(pii_type)) for pii_type in PII_TYPES)
    return coalesce(
        *(
            when(col("kind") == name, expr)
            for name, expr in branches
            if expr is not None
        )
    )


def _vote(in_favour: Column, against: Column) -> Column:
    return when(against, AGAINST).when(in_favour, FOR).otherwise(ABSTAIN)
