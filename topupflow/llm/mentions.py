"""Detect PII in a single text. All formats of the same value share a normalised ``identity``."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

from topupflow.llm import names


class Mention(NamedTuple):
    start: int
    end: int
    kind: str
    identity: str


def luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(account: str) -> int:
    return (
        int("".join(str(int(character, 36)) for character in account[4:] + account[:4]))
        % 97
    )


def _extract_digits(written: str) -> str:
    return re.sub(r"\D", "", written)


def _card(written: str) -> str | None:
    digits = _extract_digits(written)
    return digits if luhn_remainder(digits) == 0 and len(set(digits)) > 1 else None


def _iban(written: str) -> str | None:
    account = written.replace(" ", "")
    return account if iban_remainder(account) == 1 else None


def _ipv4(written: str) -> str | None:
    octets = [int(octet) for octet in written.split(".")]
    return ".".join(map(str, octets)) if max(octets) <= 255 else None


def _ipv6(written: str) -> str | None:
    try:
        return ipaddress.IPv6Address(written).compressed
    except ValueError:
        return None


def _phone(written: str) -> str | None:
    """Normalise a phone number to its last nine digits, so that country and trunk prefixes are ignored."""
    digits = _extract_digits(written)
    return digits[1:][-9:] if 8 <= len(digits) <= 15 else None


def _with_number_boundaries(pattern: str) -> str:
    """Wrap the pattern so that it cannot match inside a longer word or number."""
    return rf"(?<!\w)(?<!\d[.-])(?:{pattern})(?!\w|[.-]\d)"


# Digits, and the letters of the Latin, Greek and Cyrillic scripts.
_EMAIL_CHARS = r"0-9A-Za-z_À-ɏͰ-ӿ"

# (kind, pattern, normaliser). A normaliser returns the identity, or None to reject. Earlier patterns take precedence.
_FORMATS: tuple[tuple[str, str, Callable[[str], str | None]], ...] = (
    (
        "email",
        rf"(?<![{_EMAIL_CHARS}.%+-])[{_EMAIL_CHARS}.%+-]++@(?:[{_EMAIL_CHARS}-]++\.)+(?!\d)[{_EMAIL_CHARS}]{{2,}}",
        str.lower,
    ),
    (
        "iban",
        r"\b[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)\b",
        _iban,
    ),
    ("ipv4", r"(?<!\w)(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)", _ipv4),
    (
        "ipv6",
        r"(?i)(?<![\w:])[0-9a-f]{4}(?::[0-9a-f]{0,4}){1,6}:[0-9a-f]{1,4}(?![\w:])",
        _ipv6,
    ),
    (
        "phone",
        _with_number_boundaries(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        ),
        _phone,
    ),
    (
        "card",
        _with_number_boundaries(
            r"\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})|\d{16}|(?<!\+)[3-6]\d{12,18}"
        ),
        _card,
    ),
    ("ssn", _with_number_boundaries(r"\d{3}-\d\d-\d{4}"), _extract_digits),
    (
        "phone",
        _with_number_boundaries(r"\+\d(?:[ .-]?\(\d{1,4}\)|[ .-]?\d){6,14}"),
        _phone,
    ),
    (
        "phone",
        _with_number_boundaries(
            r"0[1-9](?:[ .]\d\d){4}|0[1-9]\d{1,3}[ /-]\d{3,4} ?\d{3,4}"
        ),
        _phone,
    ),
)
_COMPILED_FORMATS = [
    (kind, re.compile(pattern, re.ASCII), normalize)
    for kind, pattern, normalize in _FORMATS
]

_TITLE = "|".join(names.GENDER_OF_TITLE)
_GIVEN = "|".join(names.GENDER_OF_NAME)
_HAN_TITLE = "|".join(names.GENDER_OF_HAN_TITLE)
_NAME_WORD = (
    rf"(?!(?:{_TITLE})\b)"
    + r"(?:\p{Lu}['’])?(?:\p{Lu}\p{Ll}++)++(?:-\p{Lu}\p{Ll}++)?\b"
)
_HAN_SURNAME = f"[{names.HAN.surnames.replace(' ', '')}]"
_PERSON = regex.compile(
    rf"\b(?:(?:(?<title>{_TITLE})\.? ){{1,3}}+(?:(?<given>{_NAME_WORD}) )?|(?:(?<given>{_GIVEN}) ){{1,2}})"
    rf"(?:\p{{Lu}}\. )?(?:(?:von|van|de) )?(?<surname>{_NAME_WORD})(?: (?<surname>{_NAME_WORD}))?"
    rf"|(?<surname>{_HAN_SURNAME})(?<given>\p{{Han}}{{1,2}}?)??(?<title>{_HAN_TITLE})"
)
_FULL_NAME = regex.compile(rf"\b(?<given>{_NAME_WORD}) (?<surname>{_NAME_WORD})")
_NAME_IN_EMAIL = regex.compile(r"(?<!\p{L})(\p{L}{2,}+)[._](\p{L}{2,}+)\d*+@")
_NAME_CANDIDATE = regex.compile(
    rf"\b(?:{_NAME_WORD}" + r"|(?:\p{Lu}['’])?\p{Lu}{3,}+(?:-\p{Lu}++)?\b)"
)
# Gender and case suffixes of Russian surnames, which are preserved in the surrogate.
_INFLECTION = re.compile("(?<=ов|ев|ин)(?:а|у|е|ы|ой|ым)$")

# RE2 prefilters. Every line that contains a mention matches at least one of them.
VALUE_PREFILTER = r"@|[0-9][^a-zA-Z\n]{5}|[0-9a-fA-F]{4}:|[A-Z]{2}[0-9]{2}"
NAME_PREFILTER = rf"(?:{_TITLE}|{_GIVEN})\.? |{_HAN_TITLE}|[._][^0-9\s.@]+[0-9]*@"


def find_structured_pii(text: str) -> list[Mention]:
    """Find emails, IPs, IBANs, SSNs, and phone and card numbers. Accepted matches are masked for later patterns."""
    mentions, offset = [], 0
    for line in text.split("\n"):
        for kind, pattern, normalize in (
            _COMPILED_FORMATS if re.search("[0-9@:]", line) else ()
        ):

            def record_and_mask(
                match: re.Match, kind=kind, normalize=normalize, offset=offset
            ) -> str:
                if (identity := normalize(match[0])) is None:
                    return match[0]
                mentions.append(
                    Mention(
                        offset + match.start(), offset + match.end(), kind, identity
                    )
                )
                return "\0" * len(match[0])

            line = pattern.sub(record_and_mask, line)
        offset += len(line) + 1
    return mentions


def _given_name(name: str, span: tuple[int, int], default_gender: str) -> Mention:
    return Mention(
        *span, "given_name", f"{names.GENDER_OF_NAME.get(name, default_gender)}:{name}"
    )


def _parts(match: regex.Match) -> Iterator[Mention]:
    titles = match.capturesdict().get("title", ())
    title_genders = (
        (names.GENDER_OF_TITLE | names.GENDER_OF_HAN_TITLE)[title] for title in titles
    )
    gender = min(title_genders, default=names.UNSTATED)
    for name, span in zip(match.captures("given"), match.spans("given")):
        yield _given_name(name, span, gender)
    for name, span in zip(match.captures("surname"), match.spans("surname")):
        if name in names.GENDER_OF_NAME and not match["given"]:
            yield _given_name(name, span, gender)
        else:
            yield Mention(*span, "surname", _INFLECTION.sub("", name))


def _find_names_matching_emails(text: str) -> list[regex.Match]:
    """Find two-word names that match an email address in the same text, such as ``first.last@``."""
    local_parts = _NAME_IN_EMAIL.findall(text.lower()) if "@" in text else ()
    email_names = {
        " ".join(parts) for parts in local_parts if names.ROLE_WORDS.isdisjoint(parts)
    }
    candidates = _FULL_NAME.finditer(text, overlapped=True) if email_names else ()
    return [match for match in candidates if match[0].lower() in email_names]


def _stem(name: str) -> str:
    return _INFLECTION.sub("", name.lower())


def find_names(text: str) -> list[Mention]:
    """Find names by title, common given name or matching email, plus other occurrences of their parts.

    Other occurrences may be uppercase. Chinese has no word boundaries, so its names only match again in full.
    """
    matches = [*_find_names_matching_emails(text), *_PERSON.finditer(text)]
    mentions_by_start = {
        part.start: part for match in matches for part in _parts(match)
    }
    mentions_by_stem = {
        _stem(text[part.start : part.end]): part for part in mentions_by_start.values()
    }
    full_names = {
        match["surname"] + match["given"] for match in matches if match["given"]
    }
    spans = [word.span() for word in _NAME_CANDIDATE.finditer(text)] if matches else []
    for start in (
        (surname.start() for surname in re.finditer(_HAN_SURNAME, text))
        if matches
        else ()
    ):
        for end in (
            end
            for end in (start + 3, start + 2)
            if end <= len(text) and text[start:end] in full_names
        ):
            spans += [(start, start + 1), (start + 1, end)]
    for start, end in spans:
        if part := mentions_by_stem.get(_stem(text[start:end])):
            mentions_by_start.setdefault(start, part._replace(start=start, end=end))
    return list(mentions_by_start.values())


def without_overlaps(mentions: list[Mention]) -> list[Mention]:
    """Sort mentions by position and drop overlaps, preferring the earlier mention and then the longer one."""
    non_overlapping: list[Mention] = []
    for mention in sorted(mentions, key=lambda mention: (mention.start, -mention.end)):
        if not non_overlapping or non_overlapping[-1].end <= mention.start:
            non_overlapping.append(mention)
    return non_overlapping
