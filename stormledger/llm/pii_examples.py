"""Synthetic sentences for training the PII span model when no labelled data is available.

All values are randomly generated; none comes from a real person. In a template, ``#`` is a digit,
``{name}`` is a placeholder, and ``«`` and ``»`` delimit the entity if context is included.
"""

import random
import re
import string

from stormledger.llm.pii_rules import Span, is_card_number
from stormledger.llm.segments import ACCESS_KEY_PREFIX, CUES, LEXICON

# Templates for each PII entity type.
ENTITY_TEMPLATES = {
    "email": (
        "{mailbox}@{host}.{domain}",
        "{mailbox}@{host}.{word}.{domain}",
        "{mailbox}@{host}.{word}",
        "{mailbox} at {word} dot {domain}",
        "{word} [at] {word} [dot] {domain}",
        "{word}(at){word}(dot){domain}",
    ),
    "ip": ("{octet}.{octet}.{octet}.{octet}", ":".join(["{hextet}"] * 8)),
    "card": (
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "37## ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+#-###-###-####",
        "+## ## #### ####",
        "+## ### #######",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "{dialling} «### ### ####»",
    ),
    "ssn": ("###-##-####",),
    "address": ("{number} {Word} {Street}", "{number} {Word} {Word} {Street}"),
    "name": (
        "{Title}. «{Word}»",
        "{Title}. «{Word} {Word}»",
        "{Title} «{Word} {Word}»",
    ),
    "secret": (
        "{credential}=«{code}»",
        "{credential}: «{code}»",
        "{credential} = «{code}»",
        '{credential} = "«{code}»"',
        '"{credential}": "«{code}»"',
        "{word}_{credential}='«{code}»'",
        "{access_key}",
    ),
}
# Hard negatives: text that resembles PII but is not.
NEGATIVE_TEMPLATES = (
    "{number}",
    "{number} {number} {number} {number}",
    "{number} {Word} {Word}",
    "{number}.##",
    "{number}%",
    "$#,###.##",
    "#,###,###",
    "19##-20##",
    "20##-0#-1#",
    "1#/0#/20##",
    "1#.0#.20##",
    "1#:3#:5#",
    "(20##)",
    "(c) 20## {Word}",
    "pp. ###-###",
    "##.####, -##.####",
    "+{number}",
    "{Word} #.#",
    "{word} #.##.#",
    "{Word}-#.#",
    "{WORD} {WORD}-{WORD} #.#",
    "{WORD}-#-{Word}",
    "{octet}.9##.{octet}.{number}",
    "#########",
    "ISBN 978-#-###-#####-#",
    "{failed_card}",
    "{code}",
    "{word}={code}",
    "{host}",
    "@{word}",
    "https://{host}.{domain}/{word}/{number}",
    "{credential} {word}",
    "{credential}. {Word}",
    "{credential}, {number}",
    "{title} {word}",
    "{Title} {word}",
    "{dialling} {number}",
    "{word} dot {word}",
    "at {Word} {street}",
)
# (prefix, suffix) pairs placed around an entity or hard negative; usually empty.
SURROUNDING_PUNCTUATION = (*[("", "")] * 6, ("", "."), ("", ","), ("(", ")"), ("", "!"))


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate (sentence, entity spans) pairs from random words, entities and hard negatives."""
    rng = random.Random(seed)
    return [_generate_sentence(rng) for _ in range(count)]


def _generate_sentence(rng: random.Random) -> tuple[str, list[Span]]:
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        follows_name = bool(spans) and spans[-1].kind == "name"
        for _ in range(rng.randint(follows_name, 2)):
            fillers = ("{word} ", "{word} ", "{word}, ", "{word}. ", "at ")
            text += _fill_template(
                rng.choice(fillers if follows_name else (*fillers, "{Word} ")), rng
            )
        prefix, suffix = rng.choice(SURROUNDING_PUNCTUATION)
        text += prefix
        if rng.random() < 0.45:
            text += _fill_template(rng.choice(NEGATIVE_TEMPLATES), rng)
        else:
            kind, template = rng.choice(
                [
                    (kind, template)
                    for kind in ENTITY_TEMPLATES
                    for template in ENTITY_TEMPLATES[kind]
                ]
            )
            rendered = (
                _generate_card_number(rng, True)
                if kind == "card"
                else _fill_template(template, rng)
            )
            before, entity, after = re.split(
                "[«»]", rendered if "«" in template else f"«{rendered}»"
            )
            spans.append(Span(kind, len(text + before), len(text + before + entity)))
            text += before + entity + after
        text += suffix + " "
    return (
        text + _fill_template(rng.choice(("", "{word}", "{word} {word}.")), rng),
        spans,
    )


def _fill_template(template: str, rng: random.Random) -> str:
    return re.sub(
        r"#|\{(\w+)\}",
        lambda match: _generate_placeholder_value(match[1] or "digit", rng),
        template,
    )


def _generate_card_number(rng: random.Random, is_valid: bool) -> str:
    template = rng.choice(ENTITY_TEMPLATES["card"])
    while is_card_number(number := _fill_template(template, rng)) != is_valid:
        pass
    return number


def _generate_placeholder_value(name: str, rng: random.Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    hex_digits = string.hexdigits[:16]
    match name:
        case "digit":
            return rng.choice(string.digits)
        case "number":
            return str(rng.randrange(1, 10 ** rng.randint(1, 4)))
        case "octet":
            return str(rng.randrange(rng.choice((10, 100, 256, 256))))
        case "hextet":
            return random_string(hex_digits, 3, 3) + rng.choice(string.digits)
        case "word":
            return random_string(string.ascii_lowercase, 4, 9)
        case "host":
            return _fill_template(
                rng.choice(("{word}", "{word}#", "{word}-{word}")), rng
            )
        case "mailbox":
            templates = (
                "{word}",
                "{word}##",
                "{word}.{word}",
                "{word}.##",
                "{Word}_{word}",
            )
            return _fill_template(rng.choice(templates), rng)
        case "code":
            alphabet = rng.choice((hex_digits, string.ascii_letters + string.digits))
            return random_string(alphabet, 6, 44) + rng.choice(string.digits)
        case "access_key":
            return ACCESS_KEY_PREFIX + random_string(
                string.ascii_uppercase + string.digits, 16, 16
            )
        case "failed_card":
            return _generate_card_number(rng, False)
        case _ if name.islower():
            return rng.choice((CUES | LEXICON)[name])
    value = _generate_placeholder_value(name.lower(), rng)
    return value.upper() if name.isupper() else value.capitalize()
