"""Synthetic annotated sentences for bootstrapping a PII model when no annotated corpus exists.

All values are randomly generated, not taken from real people. They are surrounded by random filler words, so that
the model learns formats and a few context cues rather than a specific language, and mixed with hard negatives that
resemble PII.
"""

import random
import string
from collections.abc import Iterator

from airledger.llm.pii_kinds import extract_digits, iban_remainder, luhn_remainder

Example = tuple[str, list[tuple[str, int, int]]]

# Placeholders: # is any digit, N a digit from 2 to 8, H a hex digit, X a letter or digit, B a byte and W a word.
_VALUE_TEMPLATES = {
    "email": (
        "W@W.com",
        "W.W@W.org",
        "W.##@W#.W.com",
        "W_W+W@W-W.co.uk",
        "W [at] W [dot] net",
        "W(at)W.de",
    ),
    "ip": ("B.B.B.B", "B.B.B.B", "2001:db8::HHHH", "2001:db8:HHH:HHHH:H:HHHH:HH:HHHH"),
    "card": (
        "N###############",
        "N### #### #### ####",
        "N###-####-####-####",
        "N###.####.####.####",
        "3### ###### #####",
    ),
    "phone": (
        "+1 (N##) N##-####",
        "+N# ## #### ####",
        "+N# N ## ## ## ##",
        "+N##########",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "0N ## ## ## ##",
        "0N#/#######",
        "0N## ### ####",
    ),
    "iban": (
        "DE00####################",
        "DE00 #### #### #### #### ##",
        "FR00 #### #### #### #### #### ###",
        "IE00 ACDE #### #### #### ##",
    ),
    "ssn": ("1##-N#-N###", "4##-N#-###N", "5## N# N###"),
    "secret": (
        "H" * 18,
        "H" * 32,
        "H" * 40,
        "X" * 11 + "#",
        "W_" + "X" * 24 + "#",
        "XXXX#-XXXXXXXX-XXXXXX",
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    "#",
    "##",
    "19##",
    "#.#",
    "#.##.#",
    "N##.B.N####.B",
    "B.B.9##.B",
    "20##-0N-1#",
    "1#/0N/20##",
    "1#.0N.20##",
    "1#:3#:4#",
    "20##-0N-1# 1#:3#",
    "N,###,###",
    "N ### ###",
    "N####.##",
    "#.########",
    "19##-20##",
    "N#######",
    "N#########",
    "N############",
    "N###############",
    "19## 19## 20## 20##",
    "## ## ## ## ##",
    "978-#-###-#####-#",
    "W#W",
    "W####",
    "W-##",
    "W_W#",
    "W/W/##",
    "@W",
    "H" * 8,
    "H" * 40,
    "HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH",
)
_CONTEXT_TEMPLATES = {
    "email": ("email: {}", "write to {}", "mailto:{}", "<{}>"),
    "ip": ("IP {}", "from host {}"),
    "card": ("card {}", "card number: {}"),
    "phone": ("call {}", "tel: {}", "phone {}"),
    "iban": ("IBAN {}", "account: {}"),
    "ssn": ("SSN {}", "social security number {}"),
    "secret": (
        "password={}",
        "password: {}",
        'token = "{}"',
        "token={}",
        "api_key='{}'",
        '"secret": "{}"',
        "Bearer {}",
    ),
    None: (
        "version {}",
        "order {}",
        "ISBN {}",
        "commit {}",
        "id={}",
        'checksum = "{}"',
        "page {}",
        "total: {}",
    ),
}
_PUNCTUATION_TEMPLATES = (
    "{}",
    "{}",
    "{}",
    "{}",
    "{}.",
    "{},",
    "{};",
    "{}!",
    "({})",
    '"{}"',
    "- {} -",
    "{}\n",
)


def generate_annotated_examples(num_examples: int, seed: int) -> Iterator[Example]:
    """Yield sentences of one to three PII values or hard negatives, with their PII spans as (label, start, end)."""
    rng = random.Random(seed)
    for _ in range(num_examples):
        text, spans = "", []
        for _ in range(rng.randint(1, 3)):
            label = rng.choice(list(_VALUE_TEMPLATES)) if rng.random() < 0.5 else None
            context = (
                rng.choice(_CONTEXT_TEMPLATES[label])
                if label == "secret" or rng.random() < 0.3
                else "{}"
            )
            prefix, suffix = (
                rng.choice(_PUNCTUATION_TEMPLATES).replace("{}", context).split("{}")
            )
            text += (
                "".join(f"{_generate_word(rng)} " for _ in range(rng.randint(0, 4)))
                + prefix
            )
            value = _generate_value(label, rng)
            if label:
                spans.append((label, len(text), len(text) + len(value)))
            text += f"{value}{suffix} "
        yield text + _generate_word(rng) if rng.random() < 0.8 else text.rstrip(), spans


def _generate_value(label: str | None, rng: random.Random) -> str:
    value = "".join(
        _fill_placeholder(char, rng)
        for char in rng.choice(
            _VALUE_TEMPLATES[label] if label else _HARD_NEGATIVE_TEMPLATES
        )
    )
    if label == "card":
        return value[:-1] + str(-luhn_remainder(extract_digits(value[:-1]) + "0") % 10)
    if label == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    return value


def _fill_placeholder(char: str, rng: random.Random) -> str:
    if char == "W":
        return _generate_word(rng)
    if char == "B":
        return str(rng.randrange(256))
    charsets = {
        "#": string.digits,
        "N": "2345678",
        "H": "0123456789abcdef",
        "X": string.ascii_letters + string.digits,
    }
    return rng.choice(charsets.get(char, char))


def _generate_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
