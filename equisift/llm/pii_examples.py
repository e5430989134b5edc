"""Labelled training sentences for the PII model: synthetic values embedded in corpus text.

This requires no real PII, while still teaching the model what ordinary context looks like.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping, Sequence
from random import Random

from equisift.llm.pii_patterns import (
    Span,
    extract_digits,
    iban_remainder,
    is_card_number,
)
from equisift.llm.pii_words import WORD_CLASSES

Templates = Mapping[str | None, tuple[Sequence[str], Sequence[str]]]

# Maps each PII kind to (prefix templates, value templates). In both, # is a random digit, ~ is one
# of `_SEPARATORS` (the same throughout a template), and {name} is expanded by
# `_PLACEHOLDER_GENERATORS` and capitalised if the name is. The `None` entry holds hard negatives:
# values that resemble PII but are not.
TEMPLATES: Templates = {
    "email": (
        ["", "", "", "email: ", "contact ", "write to ", "<"],
        [
            "{user}@{host}",
            "{user}@{host}",
            "{user}@{word}#.{host}",
            "{user} [at] {host}",
        ]
        + [
            "{user} [at] {word} [dot] {domain}",
            "{user}(at){host}",
            "{user} (at) {host}",
        ]
        + [
            "{user} at {word} dot {domain}",
            "{word} [dot] {word} [at] {word} [dot] {domain}",
        ],
    ),
    "email, disguised": (
        ["", "", "email: ", "contact "],
        [
            "{user}{at}{host}",
            "{user}{at}{word}{dot}{domain}",
            "{user} at {word} dot {domain}",
        ],
    ),
    "ip": (
        ["", "", "", "from ", "IP ", "host "],
        ["{byte}.{byte}.{byte}.{byte}"] * 3
        + [
            ":".join(["{hex4}"] * 8),
            "2001:{hex4}::{hex4}:{hex4}",
            "fe80::{hex4}:{hex4}:{hex4}",
        ]
        + ["{hex4}:{hextets}::{hextets}", "{hex4}::{hex4}:{hextets}"],
    ),
    "card": (
        ["", "", "", "card ", "card number: ", "visa "],
        ["#" * 16, "#" * 16, "#" * 15, "#### #### #### ####", "####-####-####-####"]
        + ["####.####.####.####", "#### ###### #####"],
    ),
    "phone": (
        ["", "", "", "call ", "phone: ", "tel. ", "fax ", "{phone} ", "{Phone}: "],
        ["+# (###) ###-####", "+## ## #### ####", "+## ##########", "+#-###-###-####"]
        + ["(###) ###-####", "###-###-####", "###.###.####", "0## #### ####"]
        + [
            "###~###~####",
            "0#~##~##~##~##",
            "0{digits}~###~{digits}#",
            "(0{digits}) ###~####",
        ]
        + ["+##~{digits}~{digits}~####", "0{digits} #####{digits}", "1~8##~###~####"],
    ),
    "ssn": (
        ["", "SSN ", "ssn: ", "social security number "],
        ["###-##-####", "###~##~####"],
    ),
    "secret": (
        [
            "{credential} = ",
            '{credential} = "',
            "{credential}: ",
            "{credential}='",
            "Bearer ",
        ]
        + [
            "{credential}=",
            '"{credential}": "',
            "{word}_{credential}=",
            "{Credential}: ",
        ],
        [
            "{hex32}",
            "{hex40}",
            "{key}",
            "{word}_{key}",
            "{Word}####",
            "{letters}",
            "{phrase}",
        ]
        + ["{word}-{key}", "{word}_{word}_{key}", "{key}/{key}", "{word}#{word}##"],
    ),
    "person": (
        [
            "Mr. ",
            "Mrs. ",
            "Ms. ",
            "Dr. ",
            "Prof. ",
            "Mr ",
            "Dr ",
            "my name is ",
            "Her name is ",
        ]
        + [
            "Professor ",
            "Doctor ",
            "{Title} ",
            "{Title}. ",
            "{Greeting} ",
            "{Greeting}, ",
        ]
        * 2,
        ["{Word} {Word}", "{Word} {Word}", "{Word}", "{Given}", "{Given} {surname}"],
    ),
    "person, unannounced": (
        ["", "", "", "by ", "with ", "from ", "(", "{Word}: "],
        ["{Given} {surname}"] * 4
        + ["{Given} {initial}. {Word}", "{Given} {Given} {Word}"],
    ),
    "address": (
        ["", "", "at ", "to ", "address: ", "lives at "],
        [
            "{house} {Word} {Street}",
            "{house} {Word} {Street}",
            "{house} {Word} {Word} {Street}",
        ]
        + [
            "{house} {road} {Word}",
            "{house} {road} de la {Word}",
            "{Road} {Word} {house}",
        ],
    ),
    "iban": (
        ["", "", "IBAN ", "IBAN: ", "account ", "to "],
        ["{iban}", "{spaced_iban}"],
    ),
    None: (
        [
            "",
            "",
            "",
            "",
            "version ",
            "Version ",
            "page ",
            "order ",
            "commit ",
            "$",
            "ISBN ",
            "(",
        ]
        + ["it is ", "it is. ", "{Word} Is ", "{label} ", "{Label}: "],
        [
            "#",
            "##",
            "###",
            "####",
            "######",
            "#" * 13,
            "#" * 16,
            "#" * 16,
            "#### #### #### ####",
        ]
        + [
            "#.#",
            "#.##.#",
            "###.##",
            "#,###,###",
            "##%",
            "19##-20##",
            "20##-##-##",
            "##/##/20##",
        ]
        + [
            "##:##",
            "##:##:##",
            "978-#-###-#####-#",
            "{byte}.9##.{byte}.{byte}",
            "## ## ## ##",
        ]
        + [
            "{hex32}",
            "{hex40}",
            "{word}#",
            "@{word}",
            "{Word} {Word} ####",
            "## {Word} 20##",
        ]
        + [
            "{Word} {word} ##",
            "{word} at {word}",
            "{credential} {word}",
            "{credential}. {Word}",
        ]
        + [
            "{word}: {word}",
            '{word} = "{word}"',
            "{Word} {Word}",
            "{word}. {Word} {Word}",
        ]
        + [
            "{Title} {Common}",
            "{Greeting} {Common}",
            "{title} {word}",
            "{greeting} {word}",
        ]
        * 2
        + [
            "{Given} {word}",
            "{given} {word}",
            "{given}. {Word}",
            "{Word} {Street}",
            "{Street}",
        ]
        + [
            "## {word} {street}",
            "## {Word} {Word}",
            "{road} {word} ##",
            "{initial}{initial}####",
        ]
        + ["{initial}{initial}## #### #### ##", "{word}::{word}", "{phone} {word} ###"]
        + ["{house} {word} {Word}", "{house} {word} {word} {Word}"],
    ),
}


def _parse_pii_kind(template_key: str | None) -> str | None:
    """Return the PII kind of a template key, which has the format "kind" or "kind, variant"."""
    return template_key and template_key.partition(",")[0]


PII_KINDS = tuple(dict.fromkeys(_parse_pii_kind(key) for key in TEMPLATES if key))

_NEGATIVE_EXAMPLE_RATE = 0.4
_UPPER_CASE_RATE = 0.1
_SEPARATORS = " -."
_ENDINGS = ["", "", "", "", ".", ",", ";", ")", '"', "!!", "***", "\n", ".\n", " at"]
_FALLBACK_WORDS = "we sent the report to a colleague and It was read On time".split()
_WORD_CLASS_VOCABULARY = {word for words in WORD_CLASSES.values() for word in words}


def generate_labelled_sentences(
    passages: Sequence[str],
    n_sentences: int,
    seed: int = 0,
    templates: Templates = TEMPLATES,
) -> Iterator[tuple[str, list[Span]]]:
    """Yield sentences that each embed one synthetic PII value or hard negative in passage text."""
    rng = Random(seed)
    words = [word for passage in passages for word in passage.split()] + _FALLBACK_WORDS
    vocabulary = [word.lower() for word in words if word.isalpha() and len(word) > 1]
    vocabulary = [word for word in vocabulary if word not in _WORD_CLASS_VOCABULARY]
    pii_keys = [key for key in templates if key]
    for _ in range(n_sentences):
        key = None if rng.random() < _NEGATIVE_EXAMPLE_RATE else rng.choice(pii_keys)
        kind, (prefix, template) = _parse_pii_kind(key), map(rng.choice, templates[key])
        value = _fill_template(template, vocabulary, rng)
        while kind in ("card", None) and is_card_number(extract_digits(value)) != (
            kind == "card"
        ):
            value = _fill_template(template, vocabulary, rng)

        pos = rng.randrange(len(words))
        before = [
            *words[max(pos - rng.randint(0, 5), 0) : pos],
            _fill_template(prefix, vocabulary, rng),
        ]
        after = [rng.choice(_ENDINGS), *words[pos : pos + rng.randint(0, 5)]]
        before, after = " ".join(before), " ".join(after)
        if kind == "person" and after.startswith(" "):
            after = after.lower()
        if rng.random() < _UPPER_CASE_RATE:
            before, value = before.upper(), value.upper()
        spans = [Span(kind, len(before), len(before) + len(value))] if kind else []
        yield before + value + after, spans


def _fill_template(template: str, vocabulary: Sequence[str], rng: Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        if match[0] == "#":
            return rng.choice(string.digits)
        value = _fill_template(
            _PLACEHOLDER_GENERATORS[match[1].lower()](rng, vocabulary), vocabulary, rng
        )
        return value.capitalize() if match[1].istitle() else value

    return re.sub(
        r"#|\{(\w+)\}",
        expand_placeholder,
        template.replace("~", rng.choice(_SEPARATORS)),
    )


def _generate_iban(rng: Random) -> str:
    """Generate an IBAN with valid check digits, without following any real country's format."""
    country = "".join(rng.choices(string.ascii_uppercase, k=2))
    bank_code = "".join(
        rng.choices(rng.choice([string.ascii_uppercase, string.digits]), k=4)
    )
    bban = bank_code + "".join(rng.choices(string.digits, k=rng.randint(8, 20)))
    return f"{country}{98 - iban_remainder(f'{country}00{bban}'):02}{bban}"


def _make_choice_generator(*choices: str):
    return lambda rng, _: rng.choice(choices)


def _make_string_generator(alphabet: str, *lengths: int):
    return lambda rng, _: "".join(rng.choices(alphabet, k=rng.choice(lengths)))


_HEX_DIGITS = "0123456789abcdef"
_PLACEHOLDER_GENERATORS = {
    **{name: _make_choice_generator(*words) for name, words in WORD_CLASSES.items()},
    "word": lambda rng, vocabulary: rng.choice(vocabulary),
    "surname": _make_choice_generator(*["{Word}"] * 6, "{Word}-{Word}", "O'{Word}"),
    "initial": _make_string_generator(string.ascii_uppercase, 1),
    "house": _make_choice_generator("#", "##", "##", "###", "####"),
    "digits": _make_string_generator(string.digits, 2, 3, 4),
    "hextets": _make_choice_generator(
        "#", "{hex4}", "{hex4}:{hex4}", "{hex4}:#:{hex4}"
    ),
    "iban": lambda rng, _: _generate_iban(rng),
    "spaced_iban": lambda rng, _: " ".join(re.findall(".{1,4}", _generate_iban(rng))),
    "byte": lambda rng, _: str(rng.randrange(256)),
    "user": _make_choice_generator(
        "{word}", "{word}.{word}", "{word}##", "{word}.##", "{word}_{word}"
    ),
    "at": _make_choice_generator(" [at] ", " (at) ", "[at]", "(at)", " <at> "),
    "dot": _make_choice_generator(" [dot] ", " (dot) ", "[dot]", "(dot)", " dot "),
    "host": _make_choice_generator(
        "{word}.{domain}", "{word}.{domain}", "{word}.co.uk"
    ),
    "domain": _make_choice_generator("com", "org", "net", "de", "fr", "io"),
    "credential": _make_choice_generator(
        *WORD_CLASSES["credential"], *["api_key", "access key", "password"] * 2
    ),
    "hex4": _make_string_generator(_HEX_DIGITS, 3, 4, 4),
    "hex32": _make_string_generator(_HEX_DIGITS, 32),
    "hex40": _make_string_generator(_HEX_DIGITS, 40),
    "key": _make_string_generator(string.ascii_letters + string.digits * 2, 20, 24, 36),
    "letters": _make_string_generator(string.ascii_letters, 16, 20, 32),
    "phrase": _make_choice_generator("{word}{word}", "{word}{word}{word}"),
}
