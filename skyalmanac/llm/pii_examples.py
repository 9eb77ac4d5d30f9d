"""Synthetic labeled sentences for training the PII model without real personal data.

Examples mix random values in common PII formats with hard negatives that only resemble PII.
"""

import random
import string
from collections.abc import Iterator

from skyalmanac.llm.pii_features import (
    GIVEN_NAMES,
    MONTHS,
    SECRET_WORDS,
    STREET_WORDS,
    TITLES,
    luhn_sum,
)

Example = tuple[str, list[tuple[str, int, int]]]

# Entity kind -> (context templates, value formats). Placeholders: # is any digit, % a digit 1-9, {name} a field.
_FORMATS = {
    "email": (
        ["{}", "{}", "write to {}", "email: {}", "<{}>"],
        [
            "{word}@{word}.{domain}",
            "{word}.{word}@{word}.{domain}",
            "{word}.%#@{word}#.{word}.{domain}",
            "{word}_{word}##@{word}-{word}.{domain}",
            "{word} at {word} dot {domain}",
            "{word}.{word} at {word} dot {domain}",
            "{word}.%# at {word}# dot {word} dot {domain}",
            "{word} dot {word} at {word} dot {domain}",
            "{word} [at] {word} [dot] {domain}",
            "{word} (at) {word} (dot) {domain}",
            "{word}(at){word}.{domain}",
            "{word}[at]{word}.{domain}",
            "{word} @ {word}.{domain}",
        ],
    ),
    "ip": (
        ["{}", "{}", "from {}", "host {}"],
        [
            "{byte}.{byte}.{byte}.{byte}",
            "{byte}.{byte}.{byte}.{byte}",
            "{byte}[.]{byte}[.]{byte}[.]{byte}",
            "2001:db8:{quad}:{quad}:{quad}:{quad}:{quad}:{quad}",
            "fe80::{quad}:{quad}:{quad}",
        ],
    ),
    "card": (["{}", "{}", "card {}", "paid with {}"], ["{card}"]),
    "phone": (
        ["{}", "{}", "call {}", "tel. {}", "phone: {}"],
        [
            "+% (%##) ###-####",
            "+% %## ### ####",
            "+%-%##-###-####",
            "+%# %# #### ####",
            "+%# %## #######",
            "+%##########",
            "(%##) ###-####",
            "%##-###-####",
            "%##.###.####",
            "%## ### ####",
            "0%# #### ####",
            "0%## #######",
            "0% ## ## ## ##",
        ],
    ),
    "ssn": (["{}", "SSN {}", "social security number: {}"], ["###-##-####"]),
    "iban": (
        ["{}", "IBAN {}", "account {}"],
        ["{country}## #### #### #### #### ##", "{country}" + "#" * 20],
    ),
    "birthdate": (
        ["born {}", "born on {}", "date of birth: {}", "DOB {}"],
        [
            "19##-0%-1#",
            "1#/0%/19##",
            "2#.0%.19##",
            "% {month} 19##",
            "{month} 1#, 19##",
        ],
    ),
    "address": (
        ["{}", "lives at {}", "ship to {}"],
        ["{byte} {name} {street}", "%### {name} {name} {street}"],
    ),
    "name": (
        [
            "{}",
            "{}",
            "my name is {}",
            "Dear {},",
            "signed {}",
            "(c) 20## {}",
            "19##-20## {}",
        ],
        [
            "{given} {surnames}",
            "{given} {surnames}",
            "{title} {name}",
            "{title} {given} {name}",
            "{title} {person}",
        ],
    ),
    "secret": (
        [
            "{secret}={}",
            '{secret} = "{}"',
            "{secret}: {}",
            "{word}_{secret}='{}'",
            "{secret} {}",
        ],
        ["{hex}", "{hex}", "{key}"],
    ),
    "key": (
        ["{}", "{}", "id {}"],
        ["AKIA{capitals}", "AKIA{capitals}", "ghp_{key}", "sk-{key}"],
    ),
}
# Contexts that mark capitalised words as a name, even if they are not in a name list.
_INTRODUCTIONS = [
    "my name is {}",
    "My name is {}",
    "Dear {},",
    "Author: {}",
    "Regards, {}",
    "Sincerely, {}",
]
_INTRODUCTIONS += ["written by {}", "Written by {}"]
# Prefixes for mailboxes in "Name <email>" format.
_MAILBOX_PREFIXES = [
    "",
    "",
    "From: ",
    "{name}: ",
    "{name}-{name}: ",
    "20## ",
    "19##-20##, ",
    "(C) 20## ",
    "by ",
]
_HARD_NEGATIVES = [
    *[
        "%",
        "%#",
        "%##",
        "%###",
        "%####",
        "%#####",
        "#.#",
        "#.##",
        "#.#.#",
        "#.##.##",
        "v#.#",
        "$%#.##",
        "%,###",
    ],
    *["%,###,###", "1#:##", "1#:##:##", "19##-20##", "%#-%#"],
    *[
        "Version #.#.",
        "version %.",
        "{WORD}-{WORD} #.#.",
        "20##-0%-1#",
        "on 1#/0%/20##",
        "{month} 1#, 20##",
    ],
    *[
        "on % {month} 20##",
        "(c) 20## {name}",
        "order %#########",
        "ISBN 978-#-####-####-#",
        "page %#",
        "{word}#",
    ],
    *[
        "{wrong_card}",
        "{wrong_card}",
        "{wrong_card}",
        "{byte}.9##.{byte}.{byte}",
        "4##.{byte}.{byte}.7##",
    ],
    *["commit {hex}", "{hex}", "{WORD} {WORD}", "{long_word}"],
    *["{name} {name}", "{name} {name} {name}", "{word}={word}"],
    *[
        "the {secret} {word}",
        "at {word}. {name}",
        "{word}.{domain}",
        "@{word}",
        "{word} at {word}",
        "dot {word}",
    ],
    *["% %# %## %", "%.% %.% %#.%", "{name} {street}"],
    *[
        "{identifier}",
        "{identifier}",
        "{identifier}",
        "{word}/{identifier}",
        "0x{quad}{quad}",
        "0b10#1#01",
    ],
    *[
        "{name} {name} <https://{word}.{domain}>",
        "the name is {word}",
        "{name}: {name} {name}",
    ],
]
_COMMON_WORDS = "the of and to in is it that for on with as at by from this be or are was de la der und le".split()
KINDS = tuple(_FORMATS)


class _RandomFields:
    """Mapping that generates a random value on each template field lookup."""

    def __init__(self, rng: random.Random):
        choice, randint = rng.choice, rng.randint
        self._source = rng
        self._makers = {
            "word": lambda: self._run(
                "aeiou" * 2 + string.ascii_lowercase + "éüñ", randint(2, 10)
            ),
            "WORD": lambda: self["word"].upper(),
            "long_word": lambda: self._run(string.ascii_uppercase, randint(16, 24)),
            "name": lambda: self["word"].title(),
            "surnames": lambda: choice(
                ["", "", "", f"{self['name']} ", f"{self['name'][0]}. "]
            )
            + self["name"],
            "person": lambda: f"{self['name']} {self['surnames']}",
            "stem": lambda: self[choice(["word", "word", "name", "WORD"])][:7],
            "identifier": lambda: self["stem"]
            + str(randint(1, choice([9, 99, 9999])))
            + choice(["", self["stem"]]),
            "given": lambda: choice(GIVEN_NAMES).title(),
            "title": lambda: choice(TITLES).title() + choice([".", ""]),
            "street": lambda: choice(STREET_WORDS).title(),
            "month": lambda: choice(MONTHS).title(),
            "secret": lambda: choice([str.lower, str.lower, str.upper, str.title])(
                choice(SECRET_WORDS)
            ),
            "domain": lambda: choice(
                ["com", "com", "org", "net", "edu", "de", "fr", "io"]
            ),
            "country": lambda: choice(["DE", "FR", "GB", "ES", "NL"]),
            "byte": lambda: str(randint(1, choice([9, 99, 255, 255]))),
            "quad": lambda: self._run("0123456789abcdef", 4),
            "hex": lambda: self._run(
                string.digits + choice(["abcdef", "abcdef", "ABCDEF"]), randint(12, 40)
            ),
            "key": lambda: self._run(
                string.ascii_letters + string.digits * 2, randint(12, 36)
            ),
            "capitals": lambda: self._run(
                string.ascii_uppercase + choice(["234567", "234567", ""]), 16
            ),
            "card": lambda: self._card(0),
            "wrong_card": lambda: self._card(randint(1, 9)),
        }

    def __getitem__(self, field: str) -> str:
        return self._makers[field]()

    def _run(self, alphabet: str, length: int) -> str:
        return "".join(self._source.choices(alphabet, k=length))

    def _card(self, checksum_offset: int) -> str:
        digits = self._run("345", 1) + self._run(string.digits, 14)
        digits += str((checksum_offset - luhn_sum([*map(int, digits), 0])) % 10)
        return self._source.choice(["", "", " ", "-", "."]).join(
            digits[i : i + 4] for i in range(0, 16, 4)
        )

    def fill(self, template: str) -> str:
        """Fill a template's placeholders with random digits and field values."""
        digits = {"#": string.digits, "%": string.digits[1:]}
        return "".join(
            self._source.choice(digits.get(char, char)) for char in template
        ).format_map(self)

    def prose(self) -> str:
        """Generate up to four random filler words."""
        choice = self._source.choice
        num_words = choice([0, 1, 2, 4])
        words = (
            choice([choice(_COMMON_WORDS), self["word"], self["word"], self["name"]])
            for _ in range(num_words)
        )
        return "".join(
            word + choice(["", "", "", "", ",", "."]) + " " for word in words
        )


def _sample_phrase_templates(
    rng: random.Random, kind: str | None
) -> list[tuple[str | None, str]]:
    """Sample one phrase as (entity kind, template) pairs, with a kind of ``None`` for non-entity text."""
    if not kind:
        return [(None, rng.choice(_HARD_NEGATIVES))]
    contexts, formats = _FORMATS[kind]
    if kind == "name":
        variant = rng.choice(["listed", "introduced", "mailbox"])
        if variant == "mailbox":
            name = rng.choice(["{person}"] * 3 + formats[:1])
            email = rng.choice(_FORMATS["email"][1][:4])
            return [
                (None, rng.choice(_MAILBOX_PREFIXES)),
                (kind, name),
                (None, " <"),
                ("email", email),
                (None, ">"),
            ]
        if variant == "introduced":
            contexts, formats = _INTRODUCTIONS, ["{person}"]
    prefix, suffix = rng.choice(contexts).split("{}")
    return [(None, prefix), (kind, rng.choice(formats)), (None, suffix)]


def generate_synthetic_examples(num_examples: int, seed: int = 0) -> Iterator[Example]:
    """Yield synthetic sentences with their entity spans as (kind, start, end)."""
    rng = random.Random(seed)
    fields = _RandomFields(rng)
    weights = [
        len(formats) + 4 + 2 * len(_INTRODUCTIONS) * (kind == "name")
        for kind, (_, formats) in _FORMATS.items()
    ]
    for _ in range(num_examples):
        text, entities = fields.prose(), []
        for sampled_kind in rng.choices(
            [*KINDS, None], [*weights, 0.7 * sum(weights)], k=rng.randint(1, 3)
        ):
            for kind, template in _sample_phrase_templates(rng, sampled_kind):
                value = fields.fill(template)
                if kind:
                    entities.append((kind, len(text), len(text) + len(value)))
                text += value
            text += rng.choice(["", "", "", ",", "."]) + " " + fields.prose()
        yield text.rstrip(), entities
