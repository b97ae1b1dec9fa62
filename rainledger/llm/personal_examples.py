"""Synthetic annotated training data for the default PII tagger.

All names, keys and numbers are random strings. The tagger sees only word shapes and cue words,
never the strings themselves, so training needs no real PII.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

from rainledger.llm.personal_patterns import Span

# Each entity type has templates whose context identifies it and templates that only mention it again.
# Mentions with the same wording for PII and non-PII can be distinguished only through a skip edge.
_PII_TEMPLATES = (
    (
        (
            "Dr. {first} {last} {w} {w}.",
            "{W} {w} Mr {last} {w} {w}.",
            "{W} Mrs. {last}, {w} {w}.",
            "{W} {w} Prof. {last}. {W} {w} {w}.",
            "Dear {first} {last}, {w} {w}.",
            "Dear Ms {last}, {w} {w}.",
            "{W} name is {first} {last}.",
            "Name: {first} {last}\n{W} {w}.",
            "{W} contact {first} {last} {w} {w}.",
            "Regards,\n{first} {last}\n{W} {w}.",
            "{W} {w} {first} {last} {w} {w} {mailbox}@example.org {w}.",
            "{first} {last} <{mailbox}@example.org> {w} {w}.",
        ),
        (
            "{last} {w} {w}.",
            "{W} {w} {last} {w}.",
            "{W} {last}'s {w}.",
            "{W} {w} {first} {last}.",
        ),
    ),
    (
        ("{W} {w} {Place} {w}.", "{W} {w} {Other} {Place}, {w}."),
        (
            "{Place} {w} {w}.",
            "{W} {w} {Place} {w}.",
            "{W} {Place}'s {w}.",
            "{W} {Other} {Place}.",
        ),
    ),
    (
        (
            '{W} token = "{secret}" {w} {w}.',
            '{W} {w}. token = "{secret}" {W} {w}.',
            "{W} password: {secret} {w}.",
            "{W} api_key={secret} {w}.",
            "{W} password is {secret}.",
            "{W} {w} Bearer {secret} {w}.",
        ),
        ("{W} {w} {secret} {w}.",),
    ),
    (
        ("{W} {w} {code} {w}.", '{W} {w} = "{code}" {w}.', "{W} {w}: {code}."),
        ("{W} {w} {code} {w}.",),
    ),
    (
        (
            "{W} call {number} {w}.",
            "{W} call {w} {w} {number}.",
            "Phone: {number}\n{W} {w}.",
            "Tel. {number} {w}.",
            "{W} passport number is {number}.",
            "{W} SSN is {number}, {w}.",
        ),
        ("{W} {w} {number} {w}.",),
    ),
    (("{W} {w} {figure} {w}.", "{W} {w}: {figure}."), ("{W} {w} {figure} {w}.",)),
)
_NEGATIVE_TEMPLATES = (
    "{W} {w} dear. {W} {w} {w}.",
    "Dear {w} {w}. {W} {w}.",
    "{W} name {w} {w} {w}.",
    "{W} {w} name. {W} {w}.",
    "{W} name {w} {w} {Place} {w}.",
    "{W} contact {w}. {W} {w}.",
    "{W} key {w} {w} {Place} {w}.",
    "{W} token {w} {w} {year}.",
    "{W} password is {w} {w}.",
    "{W} call {w} {year} {w}.",
    "{W} phone {w} {small} {w}.",
    "{W} {w} CC BY-NC {small}.{small}.",
    "{W} {w} {Place}, {w} {small}.",
    "{w} | dear | {W} | {W} | {w}",
    "{W}!! DEAR!! {LOUD}!! {LOUD}!!",
    "{W} {w} {w}.{small}@example.org {W} {w}.",
)
_PLACEHOLDER_LABELS = {
    "first": "name",
    "last": "name",
    "secret": "secret",
    "number": "number",
}
_NUMBER_FORMATS = (
    "###-###-####",
    "###-##-####",
    "#########",
    "### ### ####",
    "#### ######",
    "###.####",
)


def generate_annotated_examples(
    count: int = 400, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield short synthetic texts with the spans of their names, secrets and identifying numbers."""
    rng = random.Random(seed)
    for _ in range(count):
        templates = rng.sample(_NEGATIVE_TEMPLATES, 2)
        for context_templates, mention_templates in rng.sample(_PII_TEMPLATES, 2):
            templates += [
                rng.choice(context_templates),
                *rng.choices(mention_templates, k=rng.randint(0, 3)),
            ]
        rng.shuffle(templates)
        values = _random_placeholder_values(rng)
        text = ""
        spans = []
        for literal, placeholder, _, _ in string.Formatter().parse(" ".join(templates)):
            text += literal
            word = _random_word(rng)
            value = {
                "w": word,
                "W": word.title(),
                "LOUD": word.upper(),
                None: "",
                **values,
            }[placeholder]
            if placeholder in _PLACEHOLDER_LABELS:
                spans.append(
                    Span(
                        _PLACEHOLDER_LABELS[placeholder],
                        len(text),
                        len(text) + len(value),
                    )
                )
            text += value
        yield text, spans


def _random_placeholder_values(rng: random.Random) -> dict[str, str]:
    values = {
        placeholder: _random_word(rng).title()
        for placeholder in ("first", "last", "Place", "Other")
    }
    values["mailbox"] = f"{values['first']}.{values['last']}".lower()
    for placeholder in "secret", "code":
        alphabet = rng.choice([string.hexdigits, string.ascii_letters + string.digits])
        values[placeholder] = (
            "".join(rng.choices(alphabet, k=rng.choice([5, 8, 14, 30, 38]))) + "7a"
        )
    for placeholder in "number", "figure":
        number_format = rng.choice(_NUMBER_FORMATS)
        values[placeholder] = "".join(
            rng.choice(string.digits) if c == "#" else c for c in number_format
        )
    return {
        **values,
        "year": str(rng.randint(1900, 2030)),
        "small": str(rng.randint(0, 99)),
    }


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
