"""Keyed surrogate values for PII that preserve its type, gender, script and format."""

import hmac
import ipaddress
import random
import string

from topupflow.llm import names
from topupflow.llm.mentions import iban_remainder, luhn_remainder

# Attempt limits for preserving the exact shape and the format. Later attempts fall back to a collision-safe tag.
SAME_SHAPE_ATTEMPTS = 16
SAME_FORMAT_ATTEMPTS = 48
_LISTED_NAME_ATTEMPTS = 3
_ALPHABETS = (
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчш",
    "αεηιουω",
    "βγδζθκλμνξπρτφχψ",
)


def _randomize_characters(text: str, rng: random.Random) -> str:
    """Replace each digit with a random digit, and each letter with a vowel or consonant of the same script."""

    def get_alphabet(character: str) -> str:
        if not character.isalnum():
            return character
        alphabet = next(
            (letters for letters in _ALPHABETS if character in letters), None
        )
        return alphabet or names.detect_script(character).vowels.replace(" ", "")

    return "".join(rng.choice(get_alphabet(character)) for character in text)


def _generate_name(
    script: names.Script, endings: str, attempt: int, rng: random.Random
) -> str:
    """Generate a synthetic name, adding a syllable every few attempts so that candidates never run out."""
    syllables = (
        rng.choice(script.consonants.split()) + rng.choice(script.vowels.split())
        for _ in range(2 + attempt // 8)
    )
    return ("".join(syllables) + rng.choice(endings.split())).capitalize()


class SurrogateGenerator:
    """Generates surrogate identities that cannot be reversed or reproduced without the secret."""

    def __init__(self, secret: bytes):
        self._secret = secret

    def _draw(self, *seed_parts: object) -> random.Random:
        return random.Random(
            hmac.digest(
                self._secret, "\0".join(map(str, seed_parts)).encode(), "sha256"
            )
        )

    def propose(self, kind: str, identity: str, attempt: int) -> str:
        rng = self._draw(kind, identity, attempt)
        if attempt >= SAME_FORMAT_ATTEMPTS:
            return f"<{kind}-{rng.getrandbits(64):016x}>"
        generators = {
            "email": self._email,
            "phone": self._phone,
            "card": self._card,
            "iban": self._iban,
            "ssn": self._ssn,
            "ipv4": self._ipv4,
            "ipv6": self._ipv6,
            "given_name": self._given_name,
            "surname": self._surname,
        }
        return generators[kind](identity, attempt, rng)

    def _email(self, address: str, attempt: int, rng: random.Random) -> str:
        """Generate an email address, mapping each domain consistently and preserving the top-level domain."""
        mailbox, _, domain = address.partition("@")
        host, _, tld = domain.rpartition(".")
        padding = "0" * max(attempt - SAME_SHAPE_ATTEMPTS + 1, 0)
        return f"{_randomize_characters(mailbox + padding, rng)}@{_randomize_characters(host, self._draw('domain', domain))}.{tld}"

    def _phone(self, digits: str, attempt: int, rng: random.Random) -> str:
        """Generate a phone number. The seventh-last digit starts the exchange code, so it is never 0 or 1."""
        return _randomize_characters(digits[:-7], rng) + str(
            rng.randrange(2_000_000, 10_000_000)
        )

    def _card(self, digits: str, attempt: int, rng: random.Random) -> str:
        body = digits[0] + _randomize_characters(digits[1:-1], rng)
        return body + str(-luhn_remainder(body + "0") % 10)

    def _iban(self, account: str, attempt: int, rng: random.Random) -> str:
        country = account[:2]
        body = _randomize_characters(account[4:].lower(), rng).upper()
        return f"{country}{98 - iban_remainder(f'{country}00{body}'):02}{body}"

    def _ssn(self, digits: str, attempt: int, rng: random.Random) -> str:
        return f"{rng.randrange(1, 666):03}{rng.randrange(1, 100):02}{rng.randrange(1, 10_000):04}"

    def _ipv4(self, address: str, attempt: int, rng: random.Random) -> str:
        ranges = (
            {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}
            if attempt < SAME_SHAPE_ATTEMPTS
            else {}
        )
        return ".".join(
            str(rng.choice(ranges.get(len(octet), range(256))))
            for octet in address.split(".")
        )

    def _ipv6(self, address: str, attempt: int, rng: random.Random) -> str:
        prefix, *groups = address.split(":")
        widths = (
            len(group) if attempt < SAME_SHAPE_ATTEMPTS else 4 for group in groups
        )
        random_groups = (
            f"{rng.randrange(16**width // 16, 16**width):x}" for width in widths
        )
        return ":".join(
            [
                prefix,
                *(
                    group if group in ("", "0") else new
                    for group, new in zip(groups, random_groups)
                ),
            ]
        )

    def _given_name(self, identity: str, attempt: int, rng: random.Random) -> str:
        gender, _, name = identity.partition(":")
        script = names.detect_script(name)
        known_names = script.given_names[gender].split()
        if script is names.HAN:
            return f"{gender}:{''.join(rng.choices(known_names, k=len(name) + attempt // 8))}"
        if attempt < _LISTED_NAME_ATTEMPTS:
            return f"{gender}:{rng.choice(known_names)}"
        return f"{gender}:{_generate_name(script, script.given_endings[gender], attempt, rng)}"

    def _surname(self, name: str, attempt: int, rng: random.Random) -> str:
        script = names.detect_script(name)
        if script is names.HAN or attempt < _LISTED_NAME_ATTEMPTS:
            parts = (
                "".join(rng.choices(script.surnames.split(), k=1 + attempt // 16))
                for _ in name.split("-")
            )
        else:
            parts = (
                _generate_name(script, script.surname_endings, attempt, rng)
                for _ in name.split("-")
            )
        return "-".join(parts)


def format_like_original(
    original: str, kind: str, identity: str, surrogate: str
) -> str:
    """Format a surrogate to match the original's prefix, separators, case and suffix."""
    if surrogate.startswith("<") or kind == "ipv4":
        return surrogate
    if kind in ("given_name", "surname") and original.isupper():
        return format_like_original(
            original.capitalize(), kind, identity, surrogate
        ).upper()
    if kind == "given_name":
        return surrogate.partition(":")[2]
    if kind == "surname":
        return surrogate + (
            "а" if original.endswith("ая") else original[len(identity) :]
        )
    if kind == "ipv6":
        is_exploded = len(original) == len(ipaddress.IPv6Address(identity).exploded)
        surrogate = (
            ipaddress.IPv6Address(surrogate).exploded if is_exploded else surrogate
        )
        return surrogate.upper() if original.isupper() else surrogate
    if kind == "email":
        return "".join(
            new.upper() if old.isupper() else new
            for old, new in zip(original.rjust(len(surrogate)), surrogate)
        )
    remaining = list(surrogate)
    return "".join(
        remaining.pop() if remaining and old.isalnum() else old
        for old in reversed(original)
    )[::-1]
